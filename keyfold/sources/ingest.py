"""Clean ingest: declared schema, replay removal, quarantine with a reason.

Each job reads raw files with their declared schema (a file whose columns
or types differ fails the load), keeps one row per id, and writes two
tables in one pass: the clean rows and a quarantine of rejected rows with a
``reason``. Both go into one folder partitioned by ``outcome``, so the data
is read and deduplicated once; ``<out>/outcome=clean`` holds the clean rows.
Deduplication shuffles on the id, which is spread evenly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.functions import text
from keyfold.sources.tables import read_checked

CLEAN = "clean"
QUARANTINE = "quarantine"


def split_and_write(deduped: DataFrame, reason: Column, out: str) -> None:
    """Write rows with a null ``reason`` as clean, the others to quarantine."""
    tagged = deduped.withColumn("reason", reason).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
    )
    tagged.write.mode("overwrite").partitionBy("outcome").parquet(out)


def _read_outcome(spark: SparkSession, out: str, schema: T.StructType, outcome: str, extra: Sequence[str] = ()) -> DataFrame:
    """Rows with one ``outcome``. The filter prunes to its folder, which is missing when it has no rows."""
    text_fields = [T.StructField(name, T.StringType()) for name in ("reason", "outcome")]
    stored = spark.read.schema(T.StructType([*schema.fields, *text_fields])).parquet(out)
    return stored.where(F.col("outcome") == outcome).select(*schema.names, *extra)


def read_clean(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """The clean table written by an ingest job (the reason column dropped)."""
    return _read_outcome(spark, out, schema, CLEAN)


def read_quarantine(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    return _read_outcome(spark, out, schema, QUARANTINE, ["reason"])


def _first_null(checks: Sequence[tuple[Column, str]]) -> Column:
    expr = F.lit(None).cast("string")
    for cond, name in reversed(checks):
        expr = F.when(cond, F.lit(name)).otherwise(expr)
    return expr


def ingest(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    id_column: str,
    checks: Sequence[tuple[Column, str]],
    out: str,
    transform=None,
) -> DataFrame:
    """Generic clean ingest; ``checks`` are ``(condition, reason)`` pairs tried
    in order, the first true one naming the reason. Returns the clean table."""
    raw = read_checked(spark, path, schema)
    deduped = raw.dropDuplicates([id_column])
    if transform is not None:
        deduped = transform(deduped)
    split_and_write(deduped, _first_null(checks), out)
    return read_clean(spark, out, schema)


def ingest_numbers(spark: SparkSession, path: str, schema: T.StructType, out: str) -> DataFrame:
    return ingest(spark, path, schema, "num_id", [(F.col("n").isNull(), "null_value")], out)


def ingest_pairs(spark: SparkSession, path: str, schema: T.StructType, out: str) -> DataFrame:
    checks = [(F.col("key").isNull(), "null_key"), (F.col("value").isNull(), "null_value")]
    return ingest(spark, path, schema, "pair_id", checks, out)


def normalize_word(word: Column) -> Column:
    """Trim Unicode white space at both ends and put the word in NFC form.

    Spark has no built-in Unicode normalisation, so NFC runs in an
    Arrow-batched pandas UDF; trimming stays a JVM regex.
    """
    ws = text.WHITE_SPACE_CLASS
    trimmed = F.regexp_replace(word, f"^{ws}+|{ws}+$", "")
    return text.nfc(trimmed)


def ingest_words(spark: SparkSession, path: str, schema: T.StructType, out: str) -> DataFrame:
    checks = [(F.col("word").isNull(), "null_word"), (F.col("word") == "", "blank_word")]
    return ingest(
        spark, path, schema, "word_id", checks, out,
        transform=lambda df: df.withColumn("word", normalize_word(F.col("word"))),
    )


def ingest_text_lines(spark: SparkSession, path: str, schema: T.StructType, out: str) -> DataFrame:
    return ingest(spark, path, schema, "line_id", [(F.col("text").isNull(), "null_text")], out)
