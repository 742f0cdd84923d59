"""Declared schemas of the input tables and their loaders.

Each table lives as ``<folder>/<name>.parquet``. Reading always goes through
the declared schema, so Spark skips footer inference and a column pruned by a
query never leaves the file.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMBERS = T.StructType([
    T.StructField("num_id", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("slice_no", T.IntegerType()),
])

KEYED_PAIRS = T.StructType([
    T.StructField("pair_id", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.LongType()),
    T.StructField("ord", T.LongType()),
])

WORDS = T.StructType([
    T.StructField("word_id", T.LongType()),
    T.StructField("word", T.StringType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("doc", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

RECORD_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("value", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("arrival_time", T.TimestampType()),
])

RUN_GRID = T.StructType([
    T.StructField("grid_id", T.LongType()),
    T.StructField("n_max", T.LongType()),
    T.StructField("partitions", T.IntegerType()),
    T.StructField("pass_no", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "numbers": NUMBERS,
    "keyed_pairs": KEYED_PAIRS,
    "words": WORDS,
    "text_lines": TEXT_LINES,
    "record_updates": RECORD_UPDATES,
    "run_grid": RUN_GRID,
}


class SchemaMismatch(ValueError):
    """A stored file's columns or types differ from the declared schema."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _files_with_an_empty_column(stored: DataFrame) -> list[str]:
    """Files of which some column holds no value, as one that lacks the column would seem to."""
    counts = [F.count(c).alias(c) for c in stored.columns]
    per_file = stored.groupBy(F.col("_metadata.file_path").alias("_file")).agg(*counts)
    return [r["_file"] for r in per_file.where(F.least(*stored.columns) == 0).select("_file").collect()]


def read_checked(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read ``path`` with ``schema`` after checking that every file's schema matches.

    A distributed job merges the schemas of all file footers, which shows other
    types and further columns. A missing column reads as null, so files with a
    column without any value are looked at one by one; there are few. Any difference
    fails the load instead of letting the reader coerce values.
    """

    def check(where: str, stored: T.StructType) -> None:
        if _shape(stored) != _shape(schema):
            raise SchemaMismatch(f"{where}: stored columns {_shape(stored)} differ from declared {_shape(schema)}")

    try:
        merged = spark.read.option("mergeSchema", "true").parquet(path).schema
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise SchemaMismatch(f"{path}: files differ in column types") from error
    check(path, merged)
    table = spark.read.schema(schema).parquet(path)
    for file in _files_with_an_empty_column(table):
        check(file, spark.read.parquet(file).schema)
    return table
