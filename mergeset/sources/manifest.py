"""Lines of files described by a listing table and a lines table.

A *listing* has one row per file found in an input directory (``file_id``,
``input_dir``, ``name`` relative to the directory, ``source``, ``encoding``,
``line_end``, ``bom``, ``final_newline``, ``written_at``, ``arrived_at``). A
*lines* table has one row per line (``file_id``, ``line_no``, ``value``), the
text without terminator or byte-order mark. Together they describe the same
bytes a directory reader would see, so line-level jobs can run on them
directly without laying the files out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.lines import is_visible, line_bytes
from ..session import enable_java_charsets

LISTING_COLUMNS = ("file_id", "input_dir", "name", "source", "encoding", "line_end",
                   "bom", "final_newline", "written_at", "arrived_at")


def visible_files(listing: DataFrame, recursive: bool = False) -> DataFrame:
    """The listed files a directory read takes (see ``functions.lines.is_visible``)."""
    return listing.where(is_visible("name", recursive))


def line_records(listing: DataFrame, lines: DataFrame, recursive: bool = False,
                 file_columns: tuple[str, ...] = ("input_dir", "source", "arrived_at"),
                 sources: tuple[str, ...] | None = None) -> DataFrame:
    """One row per line of every visible file: ``file_id``, ``line_no``, the
    requested file columns and ``value`` as BINARY, the line's bytes in its
    file's encoding.

    The join on ``file_id`` is left to Catalyst: a small listing is broadcast
    by the size-checked threshold, a large one is joined by shuffle, and
    adaptive execution splits a hot file's partition.
    """
    enable_java_charsets(lines.sparkSession)
    files = visible_files(listing, recursive)
    if sources is not None:
        files = files.where(F.col("source").isin(list(sources)))
    files = files.select("file_id", "encoding", *[c for c in file_columns if c != "file_id"])
    joined = lines.join(files, "file_id")
    return joined.select(
        "file_id", "line_no", *[c for c in file_columns if c != "file_id"],
        line_bytes("value", "encoding").alias("value"),
    )


def line_texts(listing: DataFrame, lines: DataFrame, recursive: bool = False,
               file_columns: tuple[str, ...] = ("input_dir", "source"),
               sources: tuple[str, ...] | None = None) -> DataFrame:
    """Like ``line_records`` but keeps ``value`` as text (for text-level jobs)."""
    files = visible_files(listing, recursive)
    if sources is not None:
        files = files.where(F.col("source").isin(list(sources)))
    files = files.select("file_id", *[c for c in file_columns if c != "file_id"])
    return lines.join(files, "file_id").select(
        "file_id", "line_no", *[c for c in file_columns if c != "file_id"], "value")
