"""Run parameters read from the run_grid table."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from keyfold.sources.tables import read_table

# The full-size run: 10^8 integers in 100 slices.
DEFAULT_N = 100_000_000
DEFAULT_P = 100


def grid_row(spark: SparkSession, folder: str, grid_id: int | None = None) -> tuple[int, int, int]:
    """``(grid_id, n_max, partitions)`` of one run_grid row; the last row
    (largest grid_id) when ``grid_id`` is not given."""
    grid = read_table(spark, folder, "run_grid")
    if grid_id is None:
        row = grid.orderBy(F.col("grid_id").desc()).select("grid_id", "n_max", "partitions").first()
    else:
        row = grid.where(F.col("grid_id") == grid_id).select("grid_id", "n_max", "partitions").first()
    if row is None:
        raise ValueError(f"run_grid has no row {grid_id}")
    return int(row.grid_id), int(row.n_max), int(row.partitions)


def largest_size(spark: SparkSession, folder: str) -> int:
    return int(read_table(spark, folder, "run_grid").agg(F.max("n_max")).first()[0])


def size_and_slices(
    spark: SparkSession, folder: str, grid_id: int | None, n: int | None, partitions: int | None
) -> tuple[int, int]:
    """N and P given directly, or from a run_grid row.

    N alone is cut into the default number of slices. P alone cuts the full size
    into P slices.
    """
    if n is not None or (partitions is not None and grid_id is None):
        size, slices = DEFAULT_N if n is None else n, DEFAULT_P if partitions is None else partitions
        if size < 1 or slices < 1:
            raise ValueError("N and P must be positive")
        return size, slices
    _, n_max, p = grid_row(spark, folder, grid_id)
    return n_max, p
