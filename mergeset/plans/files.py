"""Jobs over real directories of text files.

These are the merge-and-deduplicate job itself and its variants: they take
input directories and an output folder, read every visible file with one
scan, and write one output folder per input directory. Folders are named by a
hash of the directory's path; ``read_merged_output`` gives the paths back. An
existing output folder is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.rank import rank_within, sort_records
from ..session import checkpoint_root, scratch_dir
from ..sources.text import distinct_text_lines, read_text_output, scan_text_lines, write_text_lines
from .tables import _ab, export_tables

DIR_COLUMN = "input_dir"


def merge_dedup_files(spark: SparkSession, input_dirs, output: str | None = None,
                      recursive: bool = False, per_dir: bool = True, sort: bool = False) -> DataFrame:
    """For each input directory, the distinct lines (bytes) of all its
    visible files: ``input_dir``, ``value``. Written to ``output`` when given;
    with ``sort=True`` each directory's lines are written as one file in
    bytewise order (see ``merge_dedup_single_sorted_file``).

    Plan: one scan of all directories, one hash aggregation on
    (directory, line) with map-side partial aggregation, so repeated lines
    are collapsed before the shuffle and a large directory is spread over
    all tasks. For writing, a rebalance by directory lets adaptive execution
    split a large directory and pack small ones, so each task writes few
    directories and files stay few and large.
    """
    if per_dir:
        deduped = distinct_text_lines(spark, input_dirs, recursive)
    else:
        deduped = scan_text_lines(spark, input_dirs, recursive, with_dir=False).distinct()
    if output is not None:
        dirs = [input_dirs] if isinstance(input_dirs, str) else list(input_dirs)
        if sort and per_dir:
            _write_sorted_per_dir(deduped, output, dirs, suffix="")
        elif sort:
            write_text_lines(sort_records(deduped, ["value"], single_partition=True), output)
        elif per_dir:
            write_text_lines(deduped, output, partition_by=DIR_COLUMN, keys=dirs, rebalance=True)
        else:
            write_text_lines(deduped, output)
    return deduped


def _write_sorted_per_dir(deduped: DataFrame, output: str, dirs: list[str], suffix: str) -> DataFrame:
    """Rank each directory's distinct lines and write them as one sorted file
    per directory; returns the ranked rows (``input_dir``, ``value``, ``pos``)."""
    ordered = (deduped.repartition(DIR_COLUMN)
                      .sortWithinPartitions(DIR_COLUMN, "value"))
    checkpoint_root(deduped.sparkSession)
    ranked = rank_within(ordered, DIR_COLUMN, "value").checkpoint()
    write_text_lines(ranked, output, suffix=suffix, partition_by=DIR_COLUMN, keys=dirs, position="pos")
    return ranked


def read_merged_output(spark: SparkSession, output: str) -> DataFrame:
    """Read per-directory output back: ``input_dir``, ``value`` (BINARY)."""
    return read_text_output(spark, output, partition_by=DIR_COLUMN)


def write_dir_lines(spark: SparkSession, input_dirs, output: str, suffix: str = "\t") -> None:
    """Copy every line of each directory's visible files, repeats kept, into
    one output folder per directory, each line followed by ``suffix`` (a tab
    by default, the key/empty-value form of a MapReduce text output).

    Lines are rebalanced by directory before they are written, as in
    ``merge_dedup_files``: a small directory becomes one file and a large one
    is spread over several tasks. Without that each scan task would open a
    file for every directory it meets, which takes longer than the shuffle.
    """
    lines = scan_text_lines(spark, input_dirs)
    dirs = [input_dirs] if isinstance(input_dirs, str) else list(input_dirs)
    write_text_lines(lines, output, suffix=suffix, partition_by=DIR_COLUMN, keys=dirs, rebalance=True)


def merge_dedup_single_sorted_file(spark: SparkSession, input_dirs, output: str) -> DataFrame:
    """Each directory's distinct lines as exactly one file, sorted by
    unsigned bytes, each line followed by a tab. Returns ``input_dir``,
    ``pos`` (1-based rank in the file) and ``record`` (line bytes plus tab).

    One file per directory means one writer per directory, so rows are
    hash-partitioned by directory after the (balanced) deduplication; the
    sort, the rank and the write then share that partitioning and order. The
    ranked rows are checkpointed, so the input is read once for the files and
    the result.
    """
    deduped = merge_dedup_files(spark, input_dirs)
    dirs = [input_dirs] if isinstance(input_dirs, str) else list(input_dirs)
    ranked = _write_sorted_per_dir(deduped, output, dirs, suffix="\t")
    tab = F.lit(bytearray(b"\t"))
    return ranked.select(DIR_COLUMN, "pos", F.concat("value", tab).alias("record"))


def export_merge_dedup_tables(spark: SparkSession, tables: dict[str, DataFrame],
                              work_dir: str) -> DataFrame:
    """The whole job from tables: export every table as text files into one
    input directory ``{work_dir}/input``, merge them and keep each distinct
    line once in ``{work_dir}/output``. Returns the written lines (``value``)."""
    input_dir, output = f"{work_dir}/input", f"{work_dir}/output"
    export_tables(tables, input_dir, partition_by=None)
    merge_dedup_files(spark, [input_dir], output, per_dir=False)
    back = read_text_output(spark, output)
    return back.select(F.col("value").cast("string").alias("value"))


def export_merge_dedup_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """table_a and table_b exported into one input directory, merged and
    deduplicated, in a fresh folder under the checkpoint root."""
    a, b = _ab(spark, data_dir)
    return export_merge_dedup_tables(spark, {"A": a, "B": b}, scratch_dir(spark, "export-merge"))
