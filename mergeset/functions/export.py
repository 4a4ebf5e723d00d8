"""Column expressions that print typed fields as text for a line export.

Every field is printed so that different values give different text: NULL
becomes ``\\N``; in text fields a backslash is escaped first and then tab, LF
and CR, so a printed field never holds the separator or a line break.
"""

from __future__ import annotations

import sys
from decimal import Decimal

import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import Column, functions as F, types as T

NULL_MARK = "\\N"

# Executors run this module's Python functions; ship them by value so the
# workers do not need the package installed.
register_pickle_by_value(sys.modules[__name__])


def escape_text(c: Column) -> Column:
    """Backslash first, then tab, LF and CR, each as a two-character escape."""
    c = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    c = F.replace(c, F.lit("\t"), F.lit("\\t"))
    c = F.replace(c, F.lit("\n"), F.lit("\\n"))
    return F.replace(c, F.lit("\r"), F.lit("\\r"))


def _plain_double(x: float) -> str:
    """Shortest round-trip digits of a double in plain notation, with at
    least one digit after the point; NaN as 'NaN', infinities as 'Infinity'."""
    if x != x:
        return "NaN"
    if x in (float("inf"), float("-inf")):
        return "Infinity" if x > 0 else "-Infinity"
    text = format(Decimal(repr(x)), "f")
    return text if "." in text else text + ".0"


@F.pandas_udf(T.StringType())
def _format_double(s: pd.Series) -> pd.Series:
    """Vectorised (Arrow batch) printing of doubles; see ``_plain_double``.

    The JVM's own double-to-text is not always the shortest round-trip form
    on JDK 17, so this one column is printed in Python. Arrow hands NULLs over
    as NaN, so callers mask NULLs on the JVM side (see ``format_field``).
    """
    return s.map(_plain_double)


# Marked nondeterministic only so Catalyst never copies the call into a
# pushed-down filter or a collapsed projection: each row is printed once.
format_double = _format_double.asNondeterministic()


def format_field(c: Column, dtype: T.DataType) -> Column:
    """Print one typed column as export text (NULL as ``\\N``)."""
    if isinstance(dtype, T.StringType):
        text = escape_text(c)
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = F.when(c.isNotNull(), format_double(c.cast("double")))
    elif isinstance(dtype, T.DecimalType):
        text = c.cast("string")
    elif isinstance(dtype, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(dtype, T.TimestampNTZType):
        # The value's own text; date_format would take it through the
        # session's time zone, where some local times don't exist.
        text = c.cast("string")
        micros = F.when(F.contains(text, F.lit(".")), F.substring_index(text, ".", -1)).otherwise(F.lit(""))
        text = F.concat(F.substring_index(text, ".", 1), F.lit("."), F.rpad(micros, 6, "0"))
    elif isinstance(dtype, T.TimestampType):
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    elif isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.BooleanType)):
        text = c.cast("string")
    else:
        raise TypeError(f"cannot export a column of type {dtype.simpleString()} as text")
    return F.coalesce(text, F.lit(NULL_MARK))


def export_line(df, columns: list[str], sep: str = "\t") -> Column:
    """One text line per row: the named columns printed and joined by ``sep``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.concat_ws(sep, *[format_field(F.col(c), types[c]) for c in columns])
