"""Exact 1-based positions in a sort order, without one task per group.

``row_number()`` over ``partitionBy(key)`` sends every row of a key to one
task, and over no partition sends the whole table to one task. Here the
rows are range-partitioned on ``(group keys, order)``, so a hot key is spread
over several partitions, and sorted within each partition. Each
``(partition, group)`` run is counted; the runs of a group are few (at most
the partitions it spans), and a running sum over them gives each run's
offset. A row's position is its run's offset plus its place in the run.

The sorted, numbered rows are checkpointed into the shared checkpoint
folder first, so the counts and the final join read the very same rows even
if a task is retried, and equal sort keys cannot be numbered twice in
different orders.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.session import cut_lineage


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ordered_positions(
    df: DataFrame,
    order_by: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    position: str = "position",
    group_size: str | None = None,
) -> DataFrame:
    """Add ``position``, the 1-based place of each row in ``order_by`` order
    within its ``partition_by`` group (nulls first), and optionally the
    group's row count as ``group_size``. Rows equal in every sort column
    get consecutive positions in an arbitrary order.
    """
    keys = list(partition_by)
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + [
        _col(c).asc_nulls_first() if isinstance(c, str) else _col(c) for c in order_by
    ]
    numbered = (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    numbered = cut_lineage(numbered)

    runs = numbered.groupBy("_pid", *keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first")
    )
    by_group = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    runs = runs.withColumn(
        "_before",
        F.coalesce(
            F.sum("_n").over(by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    if group_size:
        runs = runs.withColumn(group_size, F.sum("_n").over(by_group))
    runs = _renamed_runs(runs.drop("_n"), keys)
    joined = numbered.join(_run_table(runs, keys), on=_run_match(keys), how="inner")
    extra = [F.col(group_size)] if group_size else []
    return joined.select(
        *df.columns,
        (F.col("_before") + (F.col("_rid") - F.col("_first")) + 1).alias(position),
        *extra,
    )


def _renamed_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Run table with its key columns renamed, so joining it back to the rows
    it was computed from is unambiguous."""
    return runs.select(
        F.col("_pid").alias("_run_pid"),
        *[F.col(k).alias(f"_run_k{i}") for i, k in enumerate(keys)],
        *[c for c in runs.columns if c != "_pid" and c not in keys],
    )


def _run_match(keys: list[str]) -> Column:
    cond = F.col("_pid") == F.col("_run_pid")
    for i, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_run_k{i}"))
    return cond


def _run_table(runs: DataFrame, keys: list[str]) -> DataFrame:
    """The run table as a join side.

    Without group keys it has one row per partition, so it is broadcast. With
    keys it may be as long as the list of groups, and Spark picks the join from
    its size at run time.
    """
    return runs if keys else F.broadcast(runs)


def _exclusive_running(
    df: DataFrame, value: str, order_by: Sequence[str | Column], partition_by: Sequence[str], output: str,
    aggregate: Callable[[str], Column], combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add ``output``: the ``aggregate`` of ``value`` over the rows before each row of its group.

    Same layout as :func:`ordered_positions`: a range partition on
    ``(group, order)`` spreads a hot group over several partitions; the scan
    runs inside each ``(partition, group)`` run, and the results of earlier
    runs come from a small per-run table.
    """
    keys = list(partition_by)
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + [
        _col(c).asc_nulls_first() if isinstance(c, str) else _col(c) for c in order_by
    ]
    numbered = (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    numbered = cut_lineage(numbered)

    in_run = Window.partitionBy("_pid", *keys).orderBy("_rid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    scanned = numbered.withColumn("_run_prior", aggregate(value).over(in_run))

    runs = numbered.groupBy("_pid", *keys).agg(aggregate(value).alias("_run_all"))
    by_group = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    runs = runs.withColumn(
        "_before",
        aggregate("_run_all").over(by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
    ).drop("_run_all")
    runs = _renamed_runs(runs, keys)
    joined = scanned.join(_run_table(runs, keys), on=_run_match(keys), how="inner")
    return joined.select(*df.columns, combine(F.col("_before"), F.col("_run_prior")).alias(output))


def exclusive_running_min(
    df: DataFrame, value: str, order_by: Sequence[str | Column], partition_by: Sequence[str] = (), output: str = "prior_min"
) -> DataFrame:
    """Add ``output``: the minimum of ``value`` over the rows before each row
    in ``order_by`` order within its ``partition_by`` group (null for the first)."""
    return _exclusive_running(df, value, order_by, partition_by, output, F.min, F.least)


def exclusive_running_sum(
    df: DataFrame, value: str, order_by: Sequence[str | Column], partition_by: Sequence[str] = (), output: str = "prior_sum"
) -> DataFrame:
    """Add ``output``: the sum of ``value`` over the rows before each row
    in ``order_by`` order within its ``partition_by`` group (0 for the first)."""

    def add(a: Column, b: Column) -> Column:
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))

    return _exclusive_running(df, value, order_by, partition_by, output, F.sum, add)
