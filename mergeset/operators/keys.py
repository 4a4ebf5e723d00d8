"""Which columns can serve as the key of a deduplication."""

from __future__ import annotations

import sys
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from ..session import checkpoint_root

register_pickle_by_value(sys.modules[__name__])

#: A value with more rows than this isn't counted by one task.
GROUP_ROWS = 1_000_000
#: Rows that a task counts at once, about.
TASK_ROWS = 250_000


def _quoted(name: str):
    return F.col("`" + name.replace("`", "``") + "`")


def _frequent(rows: DataFrame, n_rows: int) -> list:
    """For each column, a condition that holds for the values with more than GROUP_ROWS rows.

    Some others may be taken for frequent; that changes no count.
    """
    if n_rows <= GROUP_ROWS:
        return [F.lit(False) for _ in rows.columns]
    hashes = rows.select(*(F.xxhash64(c).alias(c) for c in rows.columns))
    found = hashes.freqItems(rows.columns, max(GROUP_ROWS / n_rows, 1e-3)).first()
    return [F.xxhash64(c).isin(list(values)) if values else F.lit(False) for c, values in zip(rows.columns, found)]


def deal_rows(rows: DataFrame, frequent: list) -> DataFrame:
    """Each row once for each column whose value isn't frequent: ``_column`` (its number),
    ``_value`` (the value's hash) and ``_frequent`` (a bit for each column with a frequent value)."""
    places = [F.when(~often, F.struct(F.lit(i).alias("_column"), F.xxhash64(c).alias("_value")))
              for i, (c, often) in enumerate(zip(rows.columns, frequent))]
    bits = sum((F.when(often, F.lit(1 << i)).otherwise(0) for i, often in enumerate(frequent)), F.lit(0))
    return rows.select(F.inline(F.array_compact(F.array(*places))), bits.cast("int").alias("_frequent"), "*")


def _count_sets(n_columns: int):
    """Counts a task's distinct keys for each set of columns.

    A key belongs to the first of its columns whose value isn't frequent. All
    rows with that value are in this task, so no other task counts the key.
    """
    def count(key: np.ndarray, column: int, at: int, chosen: int, codes: list, frequent: np.ndarray, out: dict) -> None:
        """Add the keys of all sets made of ``chosen`` and some of the columns from number ``at`` on."""
        if not len(key):
            return
        if at == n_columns:
            out[chosen] = out.get(chosen, 0) + int(key.max()) + 1
            return
        count(key, column, at + 1, chosen, codes, frequent, out)
        if at == column:
            return
        if at < column:
            inside = np.flatnonzero(frequent >> at & 1)
            key, codes, frequent = key[inside], [c[inside] for c in codes], frequent[inside]
        if len(key):
            longer = np.unique(key * (int(codes[at].max()) + 1) + codes[at], return_inverse=True)[1]
            count(longer, column, at + 1, chosen | 1 << at, codes, frequent, out)

    def run(batches):
        batches = list(batches)
        if not batches:
            return
        table, out = pa.Table.from_batches(batches), {}
        place, frequent = table.column(0).to_numpy(), table.column(2).to_numpy()
        codes = [c.combine_chunks().dictionary_encode("encode").indices.to_numpy().astype(np.int64) for c in table.columns[3:]]
        for column in range(n_columns):
            own = np.flatnonzero(place == column)
            if len(own):
                key = np.unique(codes[column][own], return_inverse=True)[1]
                count(key, column, 0, 1 << column, [c[own] for c in codes], frequent[own], out)
        yield pa.RecordBatch.from_pydict({"chosen": pa.array(out.keys(), pa.int32()), "n": pa.array(out.values(), pa.int64())})
    return run


def _frequent_keys(rows: DataFrame, frequent: list) -> DataFrame:
    """For each set of columns (``chosen``), the number of keys ``n`` made of frequent values only."""
    names = [f"c{i}" for i in range(len(frequent))]
    only = rows.select(*(F.when(often, F.struct(c)).alias(name) for c, often, name in zip(rows.columns, frequent, names))).distinct()
    sets = [s for size in range(1, len(names) + 1) for s in combinations(names, size)]
    keys = only.groupingSets(sets, *names).agg(*(F.grouping(name).alias(f"_{name}") for name in names))
    whole = F.lit(True)
    for name in names:
        whole &= (F.col(f"_{name}") == 1) | F.col(name).isNotNull()
    chosen = sum(((1 - F.col(f"_{name}")) * (1 << i) for i, name in enumerate(names)), F.lit(0))
    return keys.where(whole).groupBy(chosen.cast("int").alias("chosen")).agg(F.count("*").alias("n"))


def compare_keys(df: DataFrame) -> DataFrame:
    """For every set of columns, what keeping one row per key would lose.

    One row per non-empty set: ``key_columns`` (comma-joined, in the order of
    ``df``), ``n_keys`` distinct keys, ``n_lost`` distinct rows beyond one per
    key, and ``is_minimal``: the set loses nothing, but each smaller set
    inside it does. NULL equals NULL, NaN equals NaN and -0.0 equals 0.0.
    Repeated rows don't matter; an empty table loses nothing.

    Distinct rows are dealt out once for each column, by its value. A task
    then has all rows with that value and counts the keys of every set around
    the column, so a row is sent once a column, not once a set. Keys of very
    frequent values only are few and grouped by Spark.
    The result has 2^columns - 1 rows.
    """
    spark, names = df.sparkSession, df.columns
    checkpoint_root(spark)
    rows = df.distinct().checkpoint()
    n_rows = rows.count()
    plain = rows.select(*(
        (F.to_json(F.struct(_quoted(f.name)), {"ignoreNullFields": "false"})
         if isinstance(f.dataType, (ArrayType, MapType, StructType, VariantType)) else _quoted(f.name)).alias(f"c{i}")
        for i, f in enumerate(rows.schema.fields)))
    frequent = _frequent(plain, n_rows)
    tasks = n_rows * len(names) // TASK_ROWS + 1
    found = (deal_rows(plain, frequent).repartition(tasks, "_column", "_value")
             .mapInArrow(_count_sets(len(names)), "chosen int, n long"))
    if n_rows > GROUP_ROWS:
        found = found.union(_frequent_keys(plain, frequent))
    counts = {r.chosen: r.n for r in found.groupBy("chosen").agg(F.sum("n").alias("n")).collect()}
    out, lossless = [], []
    for size in range(1, len(names) + 1):
        for places in combinations(range(len(names)), size):
            n = counts.get(sum(1 << i for i in places), 0)
            minimal = n == n_rows and not any(set(places) > key for key in lossless)
            if minimal:
                lossless.append(set(places))
            out.append((",".join(names[i] for i in places), n, n_rows - n, minimal))
    return spark.createDataFrame(out, "key_columns string, n_keys bigint, n_lost bigint, is_minimal boolean")
