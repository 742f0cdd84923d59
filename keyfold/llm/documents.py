"""The documents table and the expressions that several operators share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.session import cut_lineage
from keyfold.sources.tables import table_path

# A word is a run of characters other than the six ASCII white-space ones.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of ``folder``."""
    return spark.read.parquet(table_path(folder, "documents"))


def text_or_empty(text: str = "text") -> Column:
    """The text, null counting as empty."""
    return F.coalesce(F.col(text), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def column(name: str) -> Column:
    """The column of that name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def all_columns(df: DataFrame) -> list[Column]:
    return [column(name) for name in df.columns]


def count_words(text: Column) -> Column:
    """Number of words in ``text`` (null: 0), as a long."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def integer_names(df: DataFrame, columns: Sequence[str], name: str, split_by: Sequence[Column] = ()) -> DataFrame:
    """Distinct rows of ``df[columns]`` in sorted order, each with its own integer.

    Names are unique, follow the sort order and are stored, so every later
    read sees the same ones. Repeats are removed before the sort, which keeps
    a value that fills a third of the rows from filling one task. Long values come with
    ``split_by``, short keys that the sort goes by first: samples of the sort keys pass through
    the driver.
    """
    first = split_by or columns
    ordered = df.select(*columns).distinct().repartitionByRange(*first).sortWithinPartitions(*split_by, *columns)
    return cut_lineage(ordered.withColumn(name, F.monotonically_increasing_id()))
