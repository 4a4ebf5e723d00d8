"""Text normalisation for near-duplicate detection.

The normal form of a text is: Unicode NFC, then Unicode default full case
folding, then leading and trailing Unicode White_Space removed. Zero-width
space and the byte-order mark are not White_Space and stay.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import Column, functions as F, types as T

# Executors run this module's Python functions; ship them by value so the
# workers do not need the package installed.
register_pickle_by_value(sys.modules[__name__])

# Characters with the Unicode White_Space property, listed as code points.
WHITE_SPACE = "".join(chr(c) for c in (
    0x0009, 0x000A, 0x000B, 0x000C, 0x000D, 0x0020, 0x0085, 0x00A0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008,
    0x2009, 0x200A, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
))

_WS_CLASS = "[" + "".join("\\u%04X" % ord(c) for c in WHITE_SPACE) + "]"


def _fold(text: str) -> str:
    return unicodedata.normalize("NFC", text).casefold()


@F.pandas_udf(T.StringType())
def nfc_casefold(s: pd.Series) -> pd.Series:
    """NFC followed by full case folding, over an Arrow batch of texts.

    Neither step exists as a JVM function, so this is the one Python step;
    callers apply it to distinct texts only.
    """
    return s.str.normalize("NFC").str.casefold()


@F.pandas_udf(T.StringType())
def nfd_casefold(s: pd.Series) -> pd.Series:
    """Full case folding between two decompositions, so texts that differ only in
    case or in how accents are composed become equal."""
    return s.str.normalize("NFD").str.casefold().str.normalize("NFD")


def fold_text(c: Column) -> Column:
    """``c`` without differences in case and composition. ASCII texts are folded on
    the JVM; the Python step gets NULL in their place."""
    other = F.when(~c.rlike("^[\\x00-\\x7F]*\\z"), c)
    return F.coalesce(nfd_casefold(other), F.lower(c))


def without_damage(c: Column) -> Column:
    """``c`` without what careless editing changes: case, composition of accents, white
    space of any kind, and whether numbers have commas or points."""
    return F.translate(F.regexp_replace(fold_text(c), _WS_CLASS, ""), ",", ".")


def strip_white_space(c: Column) -> Column:
    """Remove leading and trailing White_Space characters (JVM side)."""
    return F.regexp_replace(c, "^" + _WS_CLASS + "+|" + _WS_CLASS + "+$", "")


def normalize_text(c: Column) -> Column:
    """The normal form used by ``operators.normalize``."""
    return strip_white_space(nfc_casefold(c))


def normalize_text_local(text: str) -> str:
    """The same normal form for one Python string (for checks and small inputs)."""
    return _fold(text).strip(WHITE_SPACE)
