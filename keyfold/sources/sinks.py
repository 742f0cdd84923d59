"""Result sinks: named results written as Parquet tables.

``write_results`` is a thin, explicit use of ``DataFrameWriter``: ``replace``
rewrites the table, ``append`` adds files next to the existing ones. The
append-per-group writer keeps one folder per group value so a rerun can
replace exactly the groups it redoes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MODES = {"replace": "overwrite", "append": "append"}


def write_results(df: DataFrame, path: str, mode: str = "replace") -> None:
    """Write ``df`` to the Parquet table at ``path``; ``mode`` is replace or append."""
    df.write.mode(MODES[mode]).parquet(path)


def read_results(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def replace_groups(df: DataFrame, path: str, group: str) -> None:
    """Write ``df`` partitioned by ``group``, replacing only the group folders
    present in ``df`` and leaving the others as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(group)
        .parquet(path)
    )
