"""Line-level jobs over a data folder's ``input_files`` listing and
``file_lines`` table.

Each job reads the tables it needs from ``data_dir`` and returns one lazy
DataFrame; nothing is collected on the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.lines import line_bytes
from ..operators import stats
from ..operators.dedup import dedup_records
from ..operators.export import parse_exported_lines
from ..operators.normalize import near_duplicates, normalized_dedup, trace_damaged
from ..operators.rank import sorted_rank
from ..session import enable_java_charsets, scratch_dir
from ..sources.manifest import line_records, line_texts
from ..sources.tables import read_table


def _tables(spark: SparkSession, data_dir: str):
    enable_java_charsets(spark)
    return read_table(spark, data_dir, "input_files"), read_table(spark, data_dir, "file_lines")


def dedup_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct line (as bytes) across all visible files of
    all input directories."""
    listing, lines = _tables(spark, data_dir)
    return dedup_records(line_records(listing, lines, file_columns=()), ["value"])


def merge_inputs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the visible files exported from table A and from table
    B, repeats kept. Both inputs come from one scan of the lines (the A and B
    files are selected together), not one scan per input."""
    listing, lines = _tables(spark, data_dir)
    return line_records(listing, lines, file_columns=(), sources=("A", "B")).select("value")


def duplicate_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line occurring more than once across all visible files, with its
    copies, files and sources."""
    listing, lines = _tables(spark, data_dir)
    return stats.repeated_lines(listing, lines)


def sort_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All distinct lines with their bytewise rank ``pos`` (1..n)."""
    listing, lines = _tables(spark, data_dir)
    distinct_lines = dedup_records(line_records(listing, lines, file_columns=()), ["value"])
    return sorted_rank(distinct_lines, "value").select("pos", "value")


def dedup_stats_per_dir_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input directory: files listed and read, lines, distinct lines and lines removed."""
    listing, lines = _tables(spark, data_dir)
    return stats.dedup_stats_per_dir(listing, lines)


def write_file_manifest(manifest: DataFrame, output: str) -> str:
    """Write the manifest with read and skipped files in separate folders
    (``{output}/status=read``, ``status=skipped_hidden``, ``status=skipped_subdir``)."""
    manifest.write.mode("errorifexists").partitionBy("status").parquet(output)
    return output


def input_file_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed file: status, line count and exact byte size, written with
    skipped files apart from read ones and read back."""
    listing, lines = _tables(spark, data_dir)
    out = write_file_manifest(stats.input_file_manifest(listing, lines),
                              scratch_dir(spark, "manifest"))
    back = spark.read.schema("file_id bigint, input_dir string, name string, n_lines bigint, "
                             "n_bytes bigint, status string").parquet(out)
    return back.select("file_id", "input_dir", "name", "status", "n_lines", "n_bytes")


def top_repeated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most repeated lines (by copies, then bytes) with their rank."""
    listing, lines = _tables(spark, data_dir)
    return stats.top_repeated_lines(listing, lines, 100)


def first_occurrence_of_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each distinct line, the file, line number and arrival time of its first occurrence."""
    listing, lines = _tables(spark, data_dir)
    return stats.first_occurrence_of_lines(listing, lines)


def new_lines_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: visible files and lines that arrived, and lines new to the merged corpus."""
    listing, lines = _tables(spark, data_dir)
    return stats.new_lines_per_day(listing, lines)


def file_novelty_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visible file, how many of its distinct lines were new to its directory."""
    listing, lines = _tables(spark, data_dir)
    return stats.file_novelty(listing, lines)


def source_overlap_per_dir_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per directory, distinct lines only in A files, only in B files, in both, or neither."""
    listing, lines = _tables(spark, data_dir)
    return stats.source_overlap_per_dir(listing, lines)


def repeated_file_openings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose first three lines repeat the opening of an earlier file."""
    listing, lines = _tables(spark, data_dir)
    return stats.repeated_file_openings(listing, lines, 3)


def late_arrivals_per_dir_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per directory, files that arrived over a day after they were written and what they added."""
    listing, lines = _tables(spark, data_dir)
    return stats.late_arrivals_per_dir(listing, lines, "1 day")


def approx_distinct_lines_per_dir_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct lines per directory (HyperLogLog++, 1 % standard error)."""
    listing, lines = _tables(spark, data_dir)
    return stats.approx_distinct_lines_per_dir(listing, lines)


def normalized_dedup_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines grouped by normalised text (case, outer white space and Unicode
    form ignored) with one representative each."""
    listing, lines = _tables(spark, data_dir)
    return normalized_dedup(line_texts(listing, lines, file_columns=()))


def near_duplicate_lines_per_dir_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input directory, line texts that equal another line of the directory
    once case, outer white space and Unicode form are ignored."""
    listing, lines = _tables(spark, data_dir)
    return near_duplicates(line_texts(listing, lines, file_columns=("input_dir",)), "input_dir")


# Column names and types of an exported table line, in field order.
EXPORT_FIELDS = [
    ("rec_id", "bigint"), ("name", "string"), ("amount", "decimal(18,2)"),
    ("ratio", "double"), ("booked_on", "date"), ("updated_at", "timestamp_ntz"),
    ("note", "string"),
]
EXPORT_HEADER = "\t".join(name for name, _ in EXPORT_FIELDS)


def load_exported_lines(listing: DataFrame, lines: DataFrame, output: str) -> tuple[str, str]:
    """Read the lines of visible table-A and table-B files back into typed
    rows. Header lines are skipped; valid rows are written as a Parquet table
    at ``{output}/rows`` and every other line, with ``file_id``, ``line_no``
    and a ``reason``, at ``{output}/quarantine``. Returns both paths.
    """
    texts = line_texts(listing, lines, file_columns=("source",), sources=("A", "B"))
    parsed = parse_exported_lines(texts, EXPORT_FIELDS, EXPORT_HEADER)
    # Both outcomes come from one parse: the parsed lines are persisted
    # (memory, spilling to disk) for the two writes. A lost block is simply
    # recomputed from the lineage.
    rows_path, bad_path = f"{output}/rows", f"{output}/quarantine"
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    (parsed.where(F.col("reason").isNull())
        .select("file_id", "line_no", "source", *[n for n, _ in EXPORT_FIELDS])
        .write.mode("errorifexists").parquet(rows_path))
    (parsed.where(F.col("reason").isNotNull())
        .select("file_id", "line_no", "source", "value", "reason")
        .write.mode("errorifexists").parquet(bad_path))
    parsed.unpersist()
    return rows_path, bad_path


def load_exported_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows parsed from exported lines, read back from the written table."""
    listing, lines = _tables(spark, data_dir)
    rows_path, _ = load_exported_lines(listing, lines, scratch_dir(spark, "load-exported"))
    return spark.read.parquet(rows_path)


def trace_quarantined_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text that ``load_exported_lines`` quarantines, with the good lines it is a
    damaged copy of. Texts without any hold content that would be lost."""
    listing, lines = _tables(spark, data_dir)
    texts = (line_texts(listing, lines, file_columns=(), sources=("A", "B"))
             .groupBy("value").agg(F.count(F.lit(1)).alias("n_lines")))
    parsed = parse_exported_lines(texts, EXPORT_FIELDS, EXPORT_HEADER)
    return trace_damaged(parsed.withColumn("is_good", F.col("reason").isNull()))


def encoding_twins_per_dir_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input directory, texts that a UTF-8 and a GBK file both hold in
    different bytes. A merge that compares bytes keeps such a text twice."""
    listing, lines = _tables(spark, data_dir)
    texts = line_texts(listing, lines, file_columns=("input_dir", "encoding"))
    # ASCII texts, most of the lines, have the same bytes in both. No other
    # character does.
    texts = texts.where(F.octet_length("value") > F.length("value"))
    both = texts.groupBy("input_dir", F.col("value").alias("text")).agg(
        F.bool_or(F.col("encoding") == "UTF-8").alias("_utf8"), F.bool_or(F.col("encoding") == "GBK").alias("_gbk"))
    return (both.where("_utf8 AND _gbk")
                .select("input_dir", "text", line_bytes("text", F.lit("UTF-8")).alias("utf8_value"),
                        line_bytes("text", F.lit("GBK")).alias("gbk_value")))


# SQL (DuckDB dialect) stating the file manifest a job must return. A GBK line's size is
# one byte per ASCII character or euro sign and two per other character.
INPUT_FILE_MANIFEST_SQL = r"""
WITH per_file AS (
  SELECT l.file_id, count(*) AS n_lines,
         sum(CASE WHEN upper(f.encoding) = 'GBK'
                  THEN length(l.value) + length(regexp_replace(l.value, '[\x00-\x7F€]', '', 'g'))
                  ELSE strlen(l.value) END) AS text_bytes
  FROM file_lines l JOIN input_files f USING (file_id)
  GROUP BY l.file_id)
SELECT f.file_id, f.input_dir, f.name,
       CASE WHEN contains(f.name, '/') THEN 'skipped_subdir'
            WHEN starts_with(f.name, '_') OR starts_with(f.name, '.') THEN 'skipped_hidden'
            ELSE 'read' END AS status,
       CAST(coalesce(p.n_lines, 0) AS BIGINT) AS n_lines,
       CAST((CASE WHEN f.bom THEN 3 ELSE 0 END) + coalesce(p.text_bytes, 0)
            + CASE WHEN coalesce(p.n_lines, 0) = 0 THEN 0
                   ELSE (p.n_lines - 1 + CASE WHEN f.final_newline THEN 1 ELSE 0 END)
                        * CASE f.line_end WHEN 'CRLF' THEN 2 ELSE 1 END END AS BIGINT) AS n_bytes
FROM input_files f LEFT JOIN per_file p USING (file_id)
"""
