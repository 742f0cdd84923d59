"""Generated sources: integer ranges, hand-built rows and ordered slices.

A range ``1..N`` cut into ``P`` contiguous slices puts ``n`` in slice
``floor((n * P - 1) / N)``; an ordered list of ``L`` elements puts position
``pos`` in slice ``floor((pos * P - 1) / L)``. Slices differ in size by at
most one, and some are empty when ``P > L``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.operators.folding import segment_index
from keyfold.operators.ranking import ordered_positions


def integers(spark: SparkSession, n: int, partitions: int | None = None, column: str = "n") -> DataFrame:
    """The integers ``1..n``, each once, as one long column, in ``partitions``
    contiguous partitions (Spark's default parallelism when not given)."""
    if partitions is None:
        return spark.range(1, n + 1).withColumnRenamed("id", column)
    return spark.range(1, n + 1, 1, partitions).withColumnRenamed("id", column)


def slice_of(position: Column, size: Column | int, slices: Column | int) -> Column:
    """Slice number of a 1-based ``position`` among ``size`` items in ``slices``."""
    return segment_index(position, F.lit(size) if isinstance(size, int) else size,
                         F.lit(slices) if isinstance(slices, int) else slices)


def range_slices(spark: SparkSession, n: int, slices: int, column: str = "n") -> DataFrame:
    """``(n, slice)`` for ``1..n`` cut into ``slices`` contiguous slices."""
    return integers(spark, n, slices, column).withColumn(
        "slice", slice_of(F.col(column), n, slices)
    )


def slice_summary(ranged: DataFrame, column: str = "n") -> DataFrame:
    """One row per non-empty slice: its row count, minimum and maximum."""
    return ranged.groupBy("slice").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(column).alias(f"min_{column}"),
        F.max(column).alias(f"max_{column}"),
    )


def from_rows(
    spark: SparkSession, rows: Sequence[tuple], schema: T.StructType | str, partitions: int | None = None
) -> DataFrame:
    """Distribute hand-built rows (possibly none) with a declared schema."""
    df = spark.createDataFrame(list(rows), schema)
    return df.repartition(partitions) if partitions else df


def ordered_slices(df: DataFrame, order_by: Sequence[str], slices: int) -> DataFrame:
    """Number the rows of ``df`` as one list in ``order_by`` order (``pos``,
    from 1) and cut it into ``slices`` contiguous slices (``slice``).

    Positions come from :func:`ordered_positions`, so no task holds the list.
    """
    ranked = ordered_positions(df, order_by=list(order_by), position="pos", group_size="_len")
    return ranked.withColumn("slice", slice_of(F.col("pos"), F.col("_len"), slices)).drop("_len")
