"""Keyed mapping: one-to-many maps, keying, projections and filters.

A mapper is a function from the input columns to a Column holding an array
of structs; each struct becomes one output row (zero or more per input row,
duplicates kept). Everything here is a narrow transformation: no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.functions import text


def flat_map(df: DataFrame, f: Callable[..., Column], *columns: str) -> DataFrame:
    """Apply ``f`` to ``columns`` of each row and emit the structs it returns.

    ``f`` returns an ``array<struct<...>>`` Column; the struct fields become the
    output columns. A null or empty array emits nothing.
    """
    return df.select(F.inline(f(*[F.col(c) for c in columns])))


def empty_pairs(key_type: str, value_type: str) -> Column:
    """A typed empty array of (key, value) structs: the mapper that drops all."""
    return F.array().cast(f"array<struct<key:{key_type},value:{value_type}>>")


def line_words(df: DataFrame, key: str = "doc", text_col: str = "text") -> DataFrame:
    """``(key, word)`` for every word occurrence of every row's text."""
    return flat_map(
        df,
        lambda k, t: F.transform(
            text.words(t), lambda w: F.struct(k.alias(key), w.alias("word"))
        ),
        key,
        text_col,
    )


def key_by(df: DataFrame, key: Column, value: str, keep: Sequence[str] = ()) -> DataFrame:
    """``(keep..., key, value)``: each row keyed by a derived value."""
    return df.select(*keep, key.alias("key"), F.col(value).alias("value"))


def key_by_first_char(df: DataFrame, value: str, keep: Sequence[str] = ()) -> DataFrame:
    """Key each string by its first code point ('' for '', null for null)."""
    return key_by(df, text.first_char(F.col(value)), value, keep)


def key_constant(df: DataFrame, value: str, constant=1, keep: Sequence[str] = ()) -> DataFrame:
    """Put every row under one constant key."""
    return key_by(df, F.lit(constant), value, keep)


def map_values(df: DataFrame, f: Callable[[Column], Column], value: str = "value",
               output: str = "value") -> DataFrame:
    """Keep every other column and replace ``value`` by ``f(value)``."""
    out = df.withColumn(output, f(F.col(value)))
    return out.drop(value) if output != value else out


def rekey(df: DataFrame, f: Callable[[Column], Column], source: str, key: str = "key",
          keep: Sequence[str] = ()) -> DataFrame:
    """``(keep..., key)``: a new key computed from ``source``, with no value."""
    return df.select(*keep, f(F.col(source)).alias(key))


def project_values(df: DataFrame, value: str = "value") -> DataFrame:
    """Drop the key, keeping only the value column."""
    return df.select(value)


def drop_rows(df: DataFrame, keep_when: Column) -> DataFrame:
    """Rows for which ``keep_when`` is true; null counts as false.

    A plain filter, so Catalyst can derive null checks and push them into
    the scan.
    """
    return df.where(keep_when)


def distinct_pairs(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Distinct (key, value) rows; two nulls are equal."""
    return df.select(key, value).distinct()
