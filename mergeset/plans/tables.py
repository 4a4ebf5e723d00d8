"""Jobs over the two typed tables ``table_a`` and ``table_b`` of a data folder."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.dedup import dedup_records, duplicate_groups, latest_by_key, source_bits
from ..operators.export import export_table_text
from ..operators.history import reconcile_tables, record_history
from ..operators.keys import compare_keys
from ..operators.merge import merge_dedup_tables, merge_inputs
from ..operators.parties import group_by_party
from ..session import scratch_dir
from ..sources.tables import read_table
from ..sources.text import read_text_output, write_text_lines

# Field order of an exported table line.
EXPORT_COLUMNS = ["rec_id", "name", "amount", "ratio", "booked_on", "updated_at", "note"]


def _ab(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    a = read_table(spark, data_dir, "table_a")
    b = read_table(spark, data_dir, "table_b")
    return a, b.select(*a.columns)


def merge_dedup_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set union of table_a and table_b as typed rows, columns matched by name."""
    a, b = _ab(spark, data_dir)
    return merge_dedup_tables(a, b)


def dedup_table_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct typed row of table_a."""
    a, _ = _ab(spark, data_dir)
    return dedup_records(a)


def dedup_by_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest row (greatest updated_at, NULL lowest) of each rec_id of table_a."""
    a, _ = _ab(spark, data_dir)
    return latest_by_key(a, "rec_id", "updated_at")


def _tagged(a: DataFrame, b: DataFrame) -> DataFrame:
    return merge_inputs(a.withColumn("_src", F.lit("A")), b.withColumn("_src", F.lit("B")))


def duplicate_groups_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each typed row occurring more than once across both tables, with its
    copies and the number of tables holding it."""
    a, b = _ab(spark, data_dir)
    return duplicate_groups(_tagged(a, b), a.columns, source="_src", source_names=["A", "B"])


def conflicting_key_versions(a: DataFrame, b: DataFrame, key: str = "rec_id",
                             ts: str = "updated_at") -> DataFrame:
    """Keys with at least two different rows across both tables: rows,
    versions (classes of equal rows), tables holding the key, latest ``ts``.

    First aggregation per whole row collapses exact repeats (float keys are
    normalised, so NaN and -0.0 group as equal); the second per key.
    """
    tagged = _tagged(a, b).where(F.col(key).isNotNull())
    per_row = tagged.groupBy(*a.columns).agg(
        F.count(F.lit(1)).alias("_n"), F.bit_or(source_bits(F.col("_src"), ["A", "B"])).alias("_mask"))
    per_key = per_row.groupBy(key).agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.bit_count(F.bit_or("_mask")).cast("int").alias("n_sources"),
        F.max(ts).alias("last_updated_at"),
    )
    return per_key.where(F.col("n_versions") >= 2)


def conflicting_key_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """rec_ids with two or more different rows across table_a and table_b, to audit versions."""
    a, b = _ab(spark, data_dir)
    return conflicting_key_versions(a, b)


def _committed(spark: SparkSession, table_root: str) -> dict[int, str]:
    """The attempt that counts for each version."""
    try:
        rows = spark.read.text(f"{table_root}/versions").select(F.col("_metadata.file_name").alias("version"), "value").collect()
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return {}
        raise
    return {int(r.version): r.value for r in rows}


def _commit(spark: SparkSession, table_root: str, version: int, attempt: str) -> bool:
    """Make ``attempt`` the one that counts for ``version``; False if another is first.

    The file system creates the record only if there is none, so of several
    writers exactly one succeeds.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{table_root}/versions/{version}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    try:
        record = fs.create(path, False)
    except Py4JJavaError as e:
        if "FileAlreadyExistsException" in str(e.java_exception) or fs.exists(path):
            return False
        raise
    record.write(attempt.encode())
    record.close()
    return True


def latest_version(spark: SparkSession, table_root: str) -> int:
    """Highest committed version of a versioned table (0 if none)."""
    return max(_committed(spark, table_root), default=0)


def read_version(spark: SparkSession, table_root: str, version: int | None = None) -> DataFrame:
    """One committed version of a versioned table (the latest by default)."""
    attempts = _committed(spark, table_root)
    version = max(attempts, default=0) if version is None else version
    if version not in attempts:
        raise ValueError(f"no version {version} at {table_root}")
    return spark.read.parquet(f"{table_root}/rows/version={version}/attempt={attempts[version]}")


def merge_latest_by_key(target: DataFrame, updates: DataFrame, table_root: str,
                        key: str = "rec_id", ts: str = "updated_at") -> int:
    """Upsert ``updates`` into ``target`` by ``key`` so each key keeps only its
    latest row, and write the result as the next version of the table at
    ``table_root``. Returns the new version.

    Rows go to ``rows/version=<n>/attempt=<a>``; a record under ``versions``,
    written last, makes them count. A write that stopped is never read and
    doesn't hinder the next. If another upsert commits the version first, this one merges
    its updates into those rows and tries the version after it, so both runs' rows stay.
    Ties are broken by the whole row, so rerunning over the same inputs writes
    the same rows. Earlier versions stay readable.
    """
    spark = target.sparkSession
    version = latest_version(spark, table_root) + 1
    while True:
        attempt = uuid.uuid4().hex[:16]
        merged = latest_by_key(merge_inputs(target, updates.select(*target.columns)), key, ts)
        merged.write.mode("errorifexists").parquet(f"{table_root}/rows/version={version}/attempt={attempt}")
        if _commit(spark, table_root, version, attempt):
            return version
        if version in _committed(spark, table_root):
            target = read_version(spark, table_root, version).select(*target.columns)
        version += 1


def merge_latest_by_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """table_b merged into table_a by rec_id, read back from the written version."""
    a, b = _ab(spark, data_dir)
    root = scratch_dir(spark, "latest")
    version = merge_latest_by_key(a, b, root)
    return read_version(spark, root, version)


def record_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of each record of table_a and table_b and when it was valid.

    Rows without a rec_id can't be followed over time. They are written to a
    table of their own next to the history, so that someone can look into them.
    """
    rows = merge_inputs(*_ab(spark, data_dir))
    out = scratch_dir(spark, "history")
    rows.where("rec_id IS NULL").write.parquet(f"{out}/without_key")
    record_history(rows).write.parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history")


def group_records_by_party_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The party of each record of table_a and table_b, followed through its names and keys."""
    a, b = _ab(spark, data_dir)
    return group_by_party(merge_inputs(a, b))


def reconcile_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record versions and column values that only one of table_a and table_b has, to
    settle before a merge."""
    return reconcile_tables(*_ab(spark, data_dir))


def export_tables(tables: dict[str, DataFrame], output: str, columns: list[str] | None = None,
                  partition_by: str | None = "source") -> str:
    """Export each table's rows as tab-separated text lines into ``output``.

    With ``partition_by`` every table gets its own folder in ``output``; with ``None`` all lines land directly in
    ``output`` as one input directory.
    """
    columns = columns or EXPORT_COLUMNS
    parts = [export_table_text(df, columns, keep=[]).withColumn("source", F.lit(name))
             for name, df in tables.items()]
    lines = merge_inputs(*parts)
    write_text_lines(lines, output, partition_by=partition_by, keys=list(tables))
    return output


def export_round_trip_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of table_a and table_b (``source``) whose exported line does not
    read back to the same row; empty when the export loses nothing."""
    from ..operators.export import export_round_trip_check
    from .lines import EXPORT_FIELDS

    a, b = _ab(spark, data_dir)
    checks = [export_round_trip_check(t, EXPORT_FIELDS).select(F.lit(name).alias("source"), "*")
              for name, t in (("A", a), ("B", b))]
    return merge_inputs(*checks)


def compare_dedup_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every set of columns, how many distinct rows of both tables keeping one row per key would lose."""
    a, b = _ab(spark, data_dir)
    return compare_keys(merge_inputs(a, b).select(*EXPORT_COLUMNS))


def export_table_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """table_a and table_b as text lines, written as files and read back:
    ``source`` ('A' or 'B') and ``value``."""
    a, b = _ab(spark, data_dir)
    out = export_tables({"A": a, "B": b}, scratch_dir(spark, "export"))
    back = read_text_output(spark, out, partition_by="source")
    return back.select("source", F.col("value").cast("string").alias("value"))


# SQL (DuckDB dialect, tables registered under their names) stating
# what the typed-table jobs return; tests compare each job with it.
ROW_COLUMNS_SQL = "rec_id, name, amount, ratio, booked_on, updated_at, note"

MERGE_DEDUP_TABLES_SQL = f"""
SELECT {ROW_COLUMNS_SQL} FROM table_a
UNION
SELECT {ROW_COLUMNS_SQL} FROM table_b
"""

DEDUP_TABLE_ROWS_SQL = f"SELECT DISTINCT {ROW_COLUMNS_SQL} FROM table_a"

DUPLICATE_GROUPS_TABLES_SQL = f"""
SELECT {ROW_COLUMNS_SQL}, count(*) AS n_copies, CAST(count(DISTINCT tbl) AS INTEGER) AS n_sources
FROM (SELECT {ROW_COLUMNS_SQL}, 'A' AS tbl FROM table_a
      UNION ALL
      SELECT {ROW_COLUMNS_SQL}, 'B' AS tbl FROM table_b)
GROUP BY {ROW_COLUMNS_SQL}
HAVING count(*) > 1
"""

CONFLICTING_KEY_VERSIONS_SQL = f"""
WITH both_tables AS (
  SELECT {ROW_COLUMNS_SQL}, 'A' AS tbl FROM table_a WHERE rec_id IS NOT NULL
  UNION ALL
  SELECT {ROW_COLUMNS_SQL}, 'B' AS tbl FROM table_b WHERE rec_id IS NOT NULL),
versions AS (
  SELECT rec_id, max(updated_at) AS ts, count(*) AS n
  FROM both_tables GROUP BY {ROW_COLUMNS_SQL}),
holders AS (
  SELECT rec_id, count(DISTINCT tbl) AS n_sources FROM both_tables GROUP BY rec_id)
SELECT v.rec_id, CAST(sum(v.n) AS BIGINT) AS n_rows, count(*) AS n_versions,
       CAST(any_value(h.n_sources) AS INTEGER) AS n_sources, max(v.ts) AS last_updated_at
FROM versions v JOIN holders h USING (rec_id)
GROUP BY v.rec_id
HAVING count(*) >= 2
"""

# Latest row per rec_id, ties broken by the whole row in the same order as
# ``operators.dedup.dedup_by_key`` (signed zeros by their text).
LATEST_ORDER_SQL = """updated_at DESC NULLS LAST, name ASC NULLS FIRST, amount ASC NULLS FIRST,
  ratio ASC NULLS FIRST, CAST(ratio AS VARCHAR) ASC NULLS FIRST, booked_on ASC NULLS FIRST,
  note ASC NULLS FIRST"""

DEDUP_BY_KEY_SQL = f"""
SELECT {ROW_COLUMNS_SQL} FROM table_a
QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY {LATEST_ORDER_SQL}) = 1
"""

MERGE_LATEST_BY_KEY_SQL = f"""
SELECT {ROW_COLUMNS_SQL}
FROM (SELECT {ROW_COLUMNS_SQL} FROM table_a UNION ALL SELECT {ROW_COLUMNS_SQL} FROM table_b)
QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY {LATEST_ORDER_SQL}) = 1
"""

# Every set of columns is a bit mask; bit 0 is the last column.
COMPARE_DEDUP_KEYS_SQL = f"""
WITH both_tables AS (
  SELECT DISTINCT rec_id, name, amount, ratio + 0.0 AS ratio, booked_on, updated_at, note
  FROM (SELECT {ROW_COLUMNS_SQL} FROM table_a UNION ALL SELECT {ROW_COLUMNS_SQL} FROM table_b)),
keys AS (
  SELECT 127 - GROUPING({ROW_COLUMNS_SQL}) AS mask FROM both_tables GROUP BY CUBE ({ROW_COLUMNS_SQL})),
sets AS (
  SELECT m.mask, count(k.mask) AS n_keys, (SELECT count(*) FROM both_tables) - count(k.mask) AS n_lost
  FROM range(1, 128) m(mask) LEFT JOIN keys k ON k.mask = m.mask GROUP BY m.mask)
SELECT array_to_string(list_filter(list_transform(string_split('{ROW_COLUMNS_SQL}', ', '),
         lambda c, i: CASE WHEN (s.mask >> (7 - i)) & 1 = 1 THEN c END), lambda c: c IS NOT NULL), ',') AS key_columns,
       n_keys, n_lost,
       n_lost = 0 AND NOT EXISTS (SELECT 1 FROM sets o WHERE o.n_lost = 0 AND o.mask <> s.mask AND o.mask & s.mask = o.mask) AS is_minimal
FROM sets s
"""
