"""Versions of records across tables: their history, and how two tables differ.

A record has a key and a time at which a version of it was written. Both jobs
first bring equal rows together, so repeated loads cost nothing later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from ..functions.export import NULL_MARK, format_field
from .merge import merge_inputs


def one_zero(df: DataFrame) -> DataFrame:
    """``df`` with every zero of a floating-point column as 0.0, never -0.0."""
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return df.withColumns({c: F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)) for c in floats})


def _same(left: str, right: str, columns: list[str]) -> Column:
    """Whether two aliased frames agree in ``columns``; NULL equals NULL."""
    out = F.lit(True)
    for c in columns:
        out &= F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return out


def record_history(df: DataFrame, key: str = "rec_id", ts: str = "updated_at") -> DataFrame:
    """Every state of each record and when it was valid.

    The state at a moment ``ts`` is the set of different contents that the record's rows
    have there. Moments that follow each other with equal states are one period. There
    is one row per key, period and content: the columns of ``df`` without ``ts``, then
    ``valid_from`` (the period's first moment) and ``valid_to`` (the next period's, NULL
    for the last). A NULL moment comes before all others. Rows without a key are left out.

    States are compared by their number of contents and 128 bits of hashes, so a moment
    is one small row whatever it holds. Only these rows meet in a window per key; the
    contents join again afterwards.
    """
    contents = [c for c in df.columns if c not in (key, ts)]
    rows = one_zero(df.where(F.col(key).isNotNull())).distinct()
    # A column's own hash skips NULLs, so each is hashed together with whether it is there.
    fields = [x for c in contents for x in (F.col(c).isNull(), F.col(c))]
    state = F.struct(F.count(F.lit(1)), *(F.bit_xor(F.xxhash64(F.lit(salt), *fields)) for salt in (1, 2)))
    moments = rows.groupBy(key, ts).agg(state.alias("_state"))
    in_time = Window.partitionBy(key).orderBy(F.col(ts).asc_nulls_first())
    begins = ~F.col("_state").eqNullSafe(F.lag("_state").over(in_time))
    periods = (moments.withColumn("_begins", begins).where("_begins")
               .select(key, F.col(ts).alias("valid_from"), F.lead(ts).over(in_time).alias("valid_to")))
    same = (F.col(f"r.{key}") == F.col(f"p.{key}")) & F.col(f"r.{ts}").eqNullSafe(F.col("p.valid_from"))
    return rows.alias("r").join(periods.alias("p"), same).select(f"r.{key}", *(f"r.{c}" for c in contents), "valid_from", "valid_to")


def reconcile_tables(a: DataFrame, b: DataFrame, key: str = "rec_id", ts: str = "updated_at",
                     names: tuple[str, str] = ("A", "B")) -> DataFrame:
    """Where two tables differ, first in versions, then in the values of shared versions.

    A version is a pair of ``key`` and ``ts``. One that a single table has gives one row,
    with ``column_name`` and ``value`` NULL. For each other column of a version in both
    tables, every value that only one table's rows have gives one row. ``only_in`` is the
    table's name, ``value`` the value as text: strings unchanged, NULL as NULL, other types
    as in an export. Repeated rows and the order of columns don't matter.
    """
    version = [key, ts]
    columns = [c for c in a.columns if c not in version]
    types = {f.name: f.dataType for f in a.schema.fields}
    held = merge_inputs(*(one_zero(df.select(*a.columns)).distinct().withColumn("_held", F.lit(bit)) for df, bit in ((a, 1), (b, 2))))
    # Rows that both tables have are alike in every column and are printed once.
    rows = held.groupBy(*a.columns).agg(F.bit_or("_held").alias("_held"))

    def text(c: str) -> Column:
        return F.col(c) if isinstance(types[c], T.StringType) else F.nullif(format_field(F.col(c), types[c]), F.lit(NULL_MARK))

    entries = F.array(*(F.struct(F.lit(c).alias("column_name"), text(c).alias("value")) for c in columns))
    values = (rows.select(*version, "_held", F.inline(entries))
              .groupBy(*version, "column_name", "value").agg(F.bit_or("_held").alias("_held")).where("_held < 3"))
    versions = rows.groupBy(*version).agg(F.bit_or("_held").alias("_held"))
    shared = versions.where("_held = 3").select(*version)
    inside = values.alias("v").join(shared.alias("s"), _same("v", "s", version), "left_semi")
    alone = versions.where("_held < 3").select(*version, F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("string").alias("value"), "_held")
    only_in = F.when(F.col("_held") == 1, F.lit(names[0])).otherwise(F.lit(names[1])).alias("only_in")
    return alone.unionByName(inside).select(*version, "column_name", only_in, "value")
