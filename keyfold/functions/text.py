"""Text helpers shared by the word and character operators.

Words are maximal runs of characters that are not Unicode white space. The
white-space set is the Unicode ``White_Space`` property, listed here so the
JVM regex, the Python helpers and any SQL check agree exactly.
"""

from __future__ import annotations

import re

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

WHITE_SPACE_CLASS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITE_SPACE) + "]"
_PY_SPLIT = re.compile("[" + re.escape(WHITE_SPACE) + "]+")


def split_words_py(text: str | None) -> list[str]:
    """Python form of :func:`words`: the non-empty runs between white space."""
    if text is None:
        return []
    return [w for w in _PY_SPLIT.split(text) if w]


def words(text: Column) -> Column:
    """Array of the words of ``text``; empty for blank text, null for null."""
    return F.filter(F.split(text, WHITE_SPACE_CLASS + "+"), lambda w: w != F.lit(""))


def first_char(s: Column) -> Column:
    """First Unicode code point of ``s`` ('' for '', null for null)."""
    return F.substring(s, 1, 1)


def last_char(s: Column) -> Column:
    """Last Unicode code point of ``s`` ('' for '', null for null)."""
    return F.substring(s, -1, 1)


def length(s: Column) -> Column:
    """Number of Unicode code points of ``s``."""
    return F.char_length(s)


def _nfc_batch(s: pd.Series) -> pd.Series:
    return s.str.normalize("NFC")


def nfc(s: Column) -> Column:
    """Unicode NFC form of each string (null stays null), in Arrow batches.

    The UDF object is made per call so that this module holds no Spark
    objects and can be shipped inside user functions.
    """
    return F.pandas_udf(_nfc_batch, T.StringType())(s)
