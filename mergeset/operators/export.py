"""Table rows to text lines, and text lines back to typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions import parse as P
from ..functions.export import export_line


def export_table_text(df: DataFrame, columns: list[str] | None = None, sep: str = "\t",
                      keep: list[str] | None = None) -> DataFrame:
    """One text line per row (``value``), fields in ``columns`` order, matched
    by name. Distinct rows give distinct lines: NULL is ``\\N`` and text
    fields escape backslash, tab, LF and CR (see ``functions.export``).
    Repeats are kept; ``keep`` lists extra columns to carry along.
    """
    columns = columns or df.columns
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in the table: {missing}")
    return df.select(*(keep or []), export_line(df, columns, sep).alias("value"))


def parse_exported_lines(lines: DataFrame, schema_fields: list[tuple[str, str]],
                         header: str | None, value: str = "value", sep: str = "\t") -> DataFrame:
    """Split exported lines back into typed fields.

    Returns every input column plus the typed fields and ``reason``: NULL for
    a valid line, else why it is rejected. Lines equal to ``header`` are
    dropped. A field exactly ``\\N`` is NULL; a non-NULL field that does not
    match its type's pattern makes the line invalid. Nothing is trimmed.
    """
    parsers = {
        "bigint": P.parse_bigint,
        "decimal(18,2)": P.parse_decimal,
        "double": P.parse_double,
        "date": P.parse_date,
        "timestamp_ntz": P.parse_timestamp_ntz,
        "string": P.unescape_text,
    }
    src = lines if header is None else lines.where(F.col(value) != F.lit(header))
    # The optimiser copies a plain column into every place that reads it, and each copy would
    # split the line again. It doesn't copy what a generator returns.
    with_fields = src.withColumn("_f", F.explode(F.array(F.split(F.col(value), sep, -1))))
    typed, checks = [], []
    for i, (name, dtype) in enumerate(schema_fields):
        raw = F.get(F.col("_f"), i)
        is_null = P.is_null_mark(raw)
        parsed = parsers[dtype](raw)
        typed.append(F.when(is_null, F.lit(None).cast(dtype)).otherwise(parsed).cast(dtype).alias(name))
        checks.append((f"bad_{name}", ~is_null & parsed.isNull()))
    reason = F.when(F.size("_f") != len(schema_fields), F.lit("field_count"))
    for label, bad in checks:
        reason = reason.when(bad, F.lit(label))
    return with_fields.select(*lines.columns, *typed, reason.alias("reason"))


def export_round_trip_check(df: DataFrame, fields: list[tuple[str, str]], sep: str = "\t") -> DataFrame:
    """Rows whose exported line does not read back to the same row.

    Each row is exported (``line``) and parsed back with
    ``parse_exported_lines``. A row is reported when parsing rejects its line
    or a field differs from the original; ``reason`` says which. NULL equals
    NULL, NaN equals NaN, and the two zeros of a double differ. An empty
    result proves the export keeps every row. No shuffle: it is one
    projection over the table.
    """
    names = [n for n, _ in fields]
    original = F.struct(*names).alias("_original")
    printed = df.select(original, export_line(df, names, sep).alias("line"))
    parsed = parse_exported_lines(printed, fields, header=None, value="line", sep=sep)
    reason = F.col("reason")
    for name in names:
        before, after = F.col("_original")[name], F.col(name)
        same = before.eqNullSafe(after.cast(df.schema[name].dataType))
        if dict(df.dtypes)[name] in ("double", "float"):
            same = same & before.cast("double").cast("string").eqNullSafe(after.cast("string"))
        reason = F.coalesce(reason, F.when(~same, F.lit(f"changed_{name}")))
    return parsed.select("line", reason.alias("reason")).where(F.col("reason").isNotNull())
