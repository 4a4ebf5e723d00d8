"""Column expressions about files and their lines."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The text a plain directory read skips: names starting with '_' or '.'.
HIDDEN_PREFIXES = ("_", ".")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_visible(name, recursive: bool = False) -> Column:
    """True when a directory read takes the file ``name`` (a path relative to
    the input directory).

    A plain read takes only files directly in the directory whose name starts
    with neither '_' nor '.'. A recursive read also descends into
    subdirectories, but skips any file one of whose path components starts
    with '_' or '.'.
    """
    name = _col(name)
    if not recursive:
        return (~name.contains("/")
                & ~name.startswith(HIDDEN_PREFIXES[0])
                & ~name.startswith(HIDDEN_PREFIXES[1]))
    parts = F.split(name, "/")
    return ~F.exists(parts, lambda p: p.startswith(HIDDEN_PREFIXES[0]) | p.startswith(HIDDEN_PREFIXES[1]))


def file_status(name) -> Column:
    """'skipped_subdir', 'skipped_hidden' or 'read' for a listed file name."""
    name = _col(name)
    return (F.when(name.contains("/"), F.lit("skipped_subdir"))
            .when(name.startswith("_") | name.startswith("."), F.lit("skipped_hidden"))
            .otherwise(F.lit("read")))


def line_bytes(value, encoding) -> Column:
    """The bytes of a line: its text encoded in its file's charset.

    Spark strings are UTF-8 already, so UTF-8 lines are a free cast; other
    charsets go through the JVM encoder (needs ``spark.sql.legacy.javaCharsets``).
    """
    value, encoding = _col(value), _col(encoding)
    return (F.when(F.upper(encoding).isin("UTF-8", "UTF8"), value.cast("binary"))
            .otherwise(F.call_function("encode", value, encoding)))


def gbk_byte_length(value) -> Column:
    """Length in bytes of a GBK-encoded text: one byte for ASCII and for the
    euro sign (GBK code 0x80), two for every other character GBK can encode."""
    value = _col(value)
    chars = F.length(value)
    # Pure ASCII (as many UTF-8 bytes as characters) needs no regex.
    return F.when(F.octet_length(value) == chars, chars).otherwise(
        chars + F.length(F.regexp_replace(value, "[\\x00-\\x7F\\u20AC]", "")))


def encoded_length(value, encoding) -> Column:
    """Byte length of ``value`` in ``encoding`` (UTF-8 or GBK) without building
    the bytes, so per-file sizes can be summed before any join."""
    value, encoding = _col(value), _col(encoding)
    return (F.when(F.upper(encoding).isin("UTF-8", "UTF8"), F.octet_length(value))
            .when(F.upper(encoding) == "GBK", gbk_byte_length(value)))


def terminator_length(line_end) -> Column:
    """Bytes of one line terminator: LF 1, CRLF 2, CR 1."""
    line_end = _col(line_end)
    return (F.when(line_end == "CRLF", F.lit(2))
            .when(line_end.isin("LF", "CR"), F.lit(1)))
