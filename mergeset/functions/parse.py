"""Column expressions that read exported text fields back into typed values.

They invert ``functions.export``: a field that is exactly ``\\N`` is NULL, text
fields are unescaped, and each typed field must match a strict pattern before
it is cast, so a malformed field gives NULL plus a reason instead of a guess.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

NULL_MARK = "\\N"

# Strict shapes of the printed fields, as regular expressions.
BIGINT_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
DOUBLE_PATTERN = r"^(NaN|-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?)\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def is_null_mark(field: Column) -> Column:
    return field == F.lit(NULL_MARK)


def unescape_text(field: Column) -> Column:
    r"""Undo ``escape_text`` in one left-to-right reading: ``\\`` is a
    backslash, ``\t``, ``\n`` and ``\r`` are tab, LF and CR, and any other
    backslash is kept as it is.

    An escape letter counts only when an even number of backslashes (possibly
    none) stands before its own backslash; pairs of backslashes are collapsed
    last, scanning from the left.
    """
    even_run = r"(?<!\\)((?:\\\\)*)\\"
    out = F.regexp_replace(field, even_run + "t", "$1\t")
    out = F.regexp_replace(out, even_run + "n", "$1\n")
    out = F.regexp_replace(out, even_run + "r", "$1\r")
    out = F.regexp_replace(out, r"\\\\", r"\\")
    # Most fields hold no backslash at all; they skip the four passes.
    return F.when(field.contains("\\"), out).otherwise(field)


def parse_bigint(field: Column) -> Column:
    return F.when(field.rlike(BIGINT_PATTERN), field.try_cast("bigint"))


def parse_decimal(field: Column, precision: int = 18, scale: int = 2) -> Column:
    return F.when(field.rlike(DECIMAL_PATTERN), field.try_cast(f"decimal({precision},{scale})"))


def parse_double(field: Column) -> Column:
    return F.when(field.rlike(DOUBLE_PATTERN), field.try_cast("double"))


def parse_date(field: Column) -> Column:
    return F.when(field.rlike(DATE_PATTERN), field.try_cast("date"))


def parse_timestamp_ntz(field: Column) -> Column:
    return F.when(field.rlike(TIMESTAMP_PATTERN), field.try_cast("timestamp_ntz"))
