"""Reports over merged lines: per-directory counts, file manifests, repeats,
first arrivals and daily novelty.

All of them take a file listing and a lines table (see ``sources.manifest``)
and aggregate with map-side partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.lines import encoded_length, file_status, is_visible, line_bytes, terminator_length
from ..session import enable_java_charsets
from ..sources.manifest import line_records, visible_files
from .dedup import source_bits


def dedup_stats_per_dir(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Per input directory: files listed and read, lines read, distinct lines
    and lines removed by deduplication (zeros for a directory with no line)."""
    files = listing.groupBy("input_dir").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum(F.when(is_visible("name"), 1).otherwise(0)).cast("bigint").alias("n_read"),
    )
    recs = line_records(listing, lines, file_columns=("input_dir",))
    per_value = recs.groupBy("input_dir", "value").agg(F.count(F.lit(1)).alias("_n"))
    per_dir = per_value.groupBy("input_dir").agg(
        F.sum("_n").alias("n_lines"), F.count(F.lit(1)).alias("n_distinct"))
    out = files.join(per_dir, "input_dir", "left")
    n_lines = F.coalesce("n_lines", F.lit(0)).cast("bigint")
    n_distinct = F.coalesce("n_distinct", F.lit(0)).cast("bigint")
    return out.select("input_dir", "n_files", "n_read", n_lines.alias("n_lines"),
                      n_distinct.alias("n_distinct"), (n_lines - n_distinct).alias("n_removed"))


def input_file_manifest(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Per listed file: whether a directory read takes it (``status``), its
    line count and its exact size in bytes as laid out (byte-order mark,
    encoded lines, terminators between lines and after the last one if the
    file ends with one).

    Lines are summed per file before meeting the listing, so a large file
    costs one partial-aggregate row per task, not a skewed join.
    """
    per_file = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.octet_length("value")).alias("_utf8"),
        F.sum(encoded_length(F.col("value"), F.lit("GBK"))).alias("_gbk"),
    )
    j = listing.join(per_file, "file_id", "left")
    n = F.coalesce("n_lines", F.lit(0)).cast("bigint")
    text_bytes = F.when(F.upper("encoding") == "GBK", F.col("_gbk")).otherwise(F.col("_utf8"))
    terminators = F.when(n == 0, F.lit(0)).otherwise(
        (n - 1 + F.when(F.col("final_newline"), 1).otherwise(0)) * terminator_length("line_end"))
    n_bytes = (F.when(F.col("bom"), 3).otherwise(0) + F.coalesce(text_bytes, F.lit(0)) + terminators)
    return j.select("file_id", "input_dir", "name", file_status("name").alias("status"),
                    n.alias("n_lines"), n_bytes.cast("bigint").alias("n_bytes"))


def repeated_lines(listing: DataFrame, lines: DataFrame, source_names: tuple[str, ...] = ("A", "B")) -> DataFrame:
    """Each line that occurs more than once in visible files, with ``n_copies``,
    ``n_files`` and ``n_sources`` (those of ``source_names`` among its files).

    Lines are counted per file before they meet the listing. That first
    shuffle goes by file and text, which spreads even a huge file over all tasks. The
    join brings only a file's different lines together, and as nothing after it
    relies on its partitioning, adaptive execution may split a large one.
    """
    enable_java_charsets(lines.sparkSession)
    in_file = lines.groupBy("file_id", "value").agg(F.count(F.lit(1)).alias("_n"))
    files = visible_files(listing).select("file_id", "encoding", "source")
    out = in_file.join(files, "file_id").groupBy(line_bytes("value", "encoding").alias("value")).agg(
        F.sum("_n").alias("n_copies"), F.count(F.lit(1)).alias("n_files"),
        F.bit_count(F.bit_or(source_bits(F.col("source"), list(source_names)))).cast("int").alias("n_sources"))
    return out.where(F.col("n_copies") >= 2)


def line_counts(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """``value`` and ``n_copies`` for every distinct line of visible files."""
    recs = line_records(listing, lines, file_columns=())
    return recs.groupBy("value").agg(F.count(F.lit(1)).alias("n_copies"))


def top_repeated_lines(listing: DataFrame, lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most repeated lines: ``rank``, ``value``, ``n_copies``, ordered
    by copies descending then bytes ascending.

    ``orderBy().limit()`` runs as a per-partition top-k followed by one merge
    of at most k rows per partition; only those k rows are ranked.
    """
    top = line_counts(listing, lines).orderBy(F.col("n_copies").desc(), F.col("value").asc()).limit(k)
    w = Window.orderBy(F.col("n_copies").desc(), F.col("value").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "value", "n_copies")


def first_occurrence_of_lines(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """For each distinct line, where it first arrived: the earliest occurrence
    by the file's ``arrived_at``, then ``file_id``, then ``line_no``."""
    recs = line_records(listing, lines, file_columns=("arrived_at",))
    first = recs.groupBy("value").agg(
        F.min(F.struct("arrived_at", "file_id", "line_no")).alias("_first"))
    return first.select("value", "_first.file_id", "_first.line_no", "_first.arrived_at")


def new_lines_per_day(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Per calendar day of arrival: visible files and lines that arrived, and
    lines new to the merged corpus (whose earliest arrival is that day)."""
    files = visible_files(listing).select("file_id", F.to_date("arrived_at").alias("day"))
    # Lines per file need only the file_id column of the lines table.
    per_file = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("_n"))
    daily = (files.join(per_file, "file_id", "left")
                  .groupBy("day").agg(F.count(F.lit(1)).alias("n_files"),
                                       F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_lines")))
    recs = line_records(listing, lines, file_columns=("arrived_at",))
    first_day = (recs.groupBy("value").agg(F.min("arrived_at").alias("_first"))
                     .groupBy(F.to_date("_first").alias("day"))
                     .agg(F.count(F.lit(1)).alias("n_new")))
    out = daily.join(first_day, "day", "left")
    return out.select("day", "n_files", "n_lines",
                      F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new"))


def approx_distinct_lines_per_dir(listing: DataFrame, lines: DataFrame,
                                  rsd: float = 0.01) -> DataFrame:
    """Estimated distinct lines per directory (HyperLogLog++, relative
    standard deviation ``rsd``; 1 % keeps every directory well inside 5 %).

    One sketch per directory is merged from per-task partial sketches: no
    shuffle of lines at all, only of sketches. At ``rsd=0.01`` a sketch is
    about 12 KB, so a task's partial sketches take 12 KB per directory it
    sees; the aggregation falls back to sorting when they do not fit.
    """
    recs = line_records(listing, lines, file_columns=("input_dir",))
    return recs.groupBy("input_dir").agg(
        F.approx_count_distinct("value", rsd).cast("double").alias("n_distinct_est"))


def file_novelty(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Per visible file: its lines, distinct lines, and how many of those
    were new to its directory when it arrived (first seen in this file, in
    order of arrival time then file id). A file with lines but ``n_new = 0``
    added nothing to the merge, such as a re-export of earlier files.

    No window over a (directory, line) group: the first file of each line is
    an aggregate (collapsed map-side even for a line in every file), and new
    lines are counted per first file, so no line-level join is needed.
    """
    recs = line_records(listing, lines, file_columns=("input_dir", "arrived_at"))
    # One scan: occurrences per (directory, line, file); both the first file
    # of each line and the per-file counts read that result.
    pairs = recs.groupBy("input_dir", "value", "file_id", "arrived_at").agg(
        F.count(F.lit(1)).alias("_n"))
    first = pairs.groupBy("input_dir", "value").agg(
        F.min(F.struct("arrived_at", "file_id")).alias("_first"))
    new_per_file = first.groupBy(F.col("_first.file_id").alias("file_id")).agg(
        F.count(F.lit(1)).alias("n_new"))
    per_file = pairs.groupBy("file_id").agg(F.sum("_n").alias("n_lines"),
                                            F.count(F.lit(1)).alias("n_distinct"))
    files = visible_files(listing).select("file_id", "input_dir", "name", "arrived_at")
    out = files.join(per_file, "file_id", "left").join(new_per_file, "file_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("file_id", "input_dir", "name", "arrived_at",
                      F.coalesce("n_lines", zero).alias("n_lines"),
                      F.coalesce("n_distinct", zero).alias("n_distinct"),
                      F.coalesce("n_new", zero).alias("n_new"))


def source_overlap_per_dir(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Per directory, how its distinct lines split between the two exports:
    only in table-A files, only in table-B files, in both, or only in files
    of unknown source. Sources fold into a bit mask per (directory, line)."""
    recs = line_records(listing, lines, file_columns=("input_dir", "source"))
    bit = (F.when(F.col("source") == "A", 1).when(F.col("source") == "B", 2).otherwise(0))
    masks = recs.groupBy("input_dir", "value").agg(F.bit_or(bit).alias("_m"))
    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return masks.groupBy("input_dir").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        count_if(F.col("_m") == 1).alias("n_only_a"),
        count_if(F.col("_m") == 2).alias("n_only_b"),
        count_if(F.col("_m") == 3).alias("n_both"),
        count_if(F.col("_m") == 0).alias("n_no_source"),
    )


def repeated_file_openings(listing: DataFrame, lines: DataFrame, k: int = 3) -> DataFrame:
    """Visible files whose first ``k`` lines (as bytes) are the first ``k``
    lines of an earlier visible file, in any directory: ``file_id``,
    ``input_dir``, ``name``, ``first_file_id`` (the earliest file with that
    opening, by arrival time then file id) and ``n_files`` (files sharing
    it). A shorter file is compared whole, with other files of the same lines.

    Each file contributes at most ``k`` lines, gathered into a bounded list;
    files are then grouped by that list with an aggregate, so no pairs of
    files are ever formed.
    """
    recs = line_records(listing, lines.where(F.col("line_no") <= k),
                        file_columns=("arrived_at",))
    openings = (recs.groupBy("file_id", "arrived_at")
                    .agg(F.array_sort(F.collect_list(F.struct("line_no", "value"))).alias("_o"))
                    .select("file_id", "arrived_at", F.transform("_o", lambda x: x["value"]).alias("opening")))
    groups = openings.groupBy("opening").agg(
        F.min(F.struct("arrived_at", "file_id")).alias("_first"),
        F.count(F.lit(1)).alias("n_files"))
    repeated = (openings.join(groups.where(F.col("n_files") > 1), "opening")
                        .where(F.col("file_id") != F.col("_first.file_id")))
    files = visible_files(listing).select("file_id", "input_dir", "name")
    return repeated.join(files, "file_id").select(
        "file_id", "input_dir", "name", F.col("_first.file_id").alias("first_file_id"), "n_files")


def late_arrivals_per_dir(listing: DataFrame, lines: DataFrame, min_delay: str = "1 day") -> DataFrame:
    """Per directory with visible files: ``n_files``, ``n_late`` (files that
    arrived more than ``min_delay`` after they were written), ``n_late_lines``
    (their lines) and ``n_late_new`` (distinct lines of the directory whose
    first arrival, by arrival time then file id, was a late file).

    Late files still have to be merged; this measures how much of the merged
    output depends on them.
    """
    late = F.col("arrived_at") > F.col("written_at") + F.expr(f"INTERVAL {min_delay}")
    files = visible_files(listing).select("file_id", "input_dir", late.alias("late"))
    per_file = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("_n"))
    file_stats = (files.join(per_file, "file_id", "left").groupBy("input_dir").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum(F.when(F.col("late"), 1).otherwise(0)).cast("bigint").alias("n_late"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("_n"))), F.lit(0)).cast("bigint").alias("n_late_lines")))
    recs = line_records(listing, lines, file_columns=("input_dir", "arrived_at", "written_at"))
    first = recs.groupBy("input_dir", "value").agg(
        F.min(F.struct("arrived_at", "file_id", late.alias("late"))).alias("_first"))
    late_new = first.groupBy("input_dir").agg(
        F.sum(F.when(F.col("_first.late"), 1).otherwise(0)).cast("bigint").alias("n_late_new"))
    out = file_stats.join(late_new, "input_dir", "left")
    return out.select("input_dir", "n_files", "n_late", "n_late_lines",
                      F.coalesce("n_late_new", F.lit(0)).cast("bigint").alias("n_late_new"))
