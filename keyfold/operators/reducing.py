"""Keyed reductions: one row per key (null keys form one group).

Every reducer with a built-in aggregate form is expressed as one, so Spark
aggregates partially on the map side and a hot key costs one row per map
task in the shuffle. A user binary function given as a Column lambda is
folded in levels (per key and short run of rows, per key and input partition,
then per key), so no task holds more than a run of a key's rows at once. Order-sensitive folds
live in :mod:`keyfold.operators.folding`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.operators.ranking import ordered_positions

EXACT = "decimal(38,0)"

# Rows whose values a user's binary function folds at once.
FOLD_RUN = 4096


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def fold_array(arr: Column, f: Callable[[Column, Column], Column]) -> Column:
    """Left fold of ``f`` over ``arr`` seeded with its first element; null if empty."""
    rest = F.slice(arr, 2, F.greatest(F.size(arr) - 1, F.lit(0)))
    return F.aggregate(rest, F.get(arr, 0), f)


def reduce_by_key(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str,
    reducer: Column | Callable[[Column, Column], Column],
    output: str | None = None,
) -> DataFrame:
    """Combine each key's non-null values into one.

    ``reducer`` is either a built-in aggregate Column (``F.max("value")``),
    which Spark aggregates partially, or a binary function of two Columns
    that is associative and commutative (``lambda a, b: F.greatest(a, b)``).
    The binary function is applied in whatever order values meet: in runs of
    ``FOLD_RUN`` rows of an input partition, then over the runs of a partition,
    then across partitions. A key whose values are all null gets null.
    """
    ks, out = _keys(keys), output or value
    if isinstance(reducer, Column):
        return df.groupBy(*ks).agg(reducer.alias(out))
    # The low 33 bits of the id number the rows of a partition.
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    folded = df.select(
        *ks, F.col(value).alias("_value"), F.spark_partition_id().alias("_part"), F.floor(row / FOLD_RUN).alias("_run")
    )
    for level in (["_part", "_run"], ["_part"], []):
        # collect_list skips nulls, so an all-null key folds an empty list to null.
        folded = folded.groupBy(*ks, *level).agg(fold_array(F.collect_list("_value"), reducer).alias("_value"))
    return folded.withColumnRenamed("_value", out)


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``rows``, the number of rows, nulls included."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def sum_by_key(df: DataFrame, keys: str | Sequence[str], value: str, output: str = "total") -> DataFrame:
    """Sum of the non-null values per key; null when all are null."""
    return df.groupBy(*_keys(keys)).agg(
        F.sum(F.col(value).cast(EXACT)).cast("bigint").alias(output)
    )


def mean(df: DataFrame, value: str) -> DataFrame:
    """One row: ``count`` of non-null values, their ``sum`` and ``mean``.

    The sum is exact (38 digits) until the final cast; with no values the
    count is 0 and sum and mean are null.
    """
    return df.agg(
        F.count(value).alias("count"), F.sum(F.col(value).cast(EXACT)).alias("_s")
    ).select(
        "count",
        F.col("_s").cast("bigint").alias("sum"),
        F.try_divide(F.col("_s").cast("double"), F.col("count")).alias("mean"),
    )


def concat_by_key(
    df: DataFrame, keys: str | Sequence[str], value: str, order_by: Sequence[str], output: str = "body"
) -> DataFrame:
    """Per key, the non-null strings joined in ``order_by`` order with no separator.

    A key whose strings are all null gets ''. The whole group is assembled in
    one task, so this is for keys of bounded size such as documents.
    """
    v = F.col(value)
    item = F.when(v.isNotNull(), F.struct(*[F.col(c) for c in order_by], v.alias("_v")))
    ordered = F.array_sort(F.collect_list(item))
    return df.groupBy(*_keys(keys)).agg(
        F.array_join(F.transform(ordered, lambda s: s["_v"]), "").alias(output)
    )


def mark_collisions(
    df: DataFrame, keys: str | Sequence[str], value: str, constant: str = "hello", output: str = "value"
) -> DataFrame:
    """Constant reducer: a key with one row keeps its value (as text), others get ``constant``."""
    return df.groupBy(*_keys(keys)).agg(
        F.when(F.count(F.lit(1)) == 1, F.min(F.col(value)).cast("string"))
        .otherwise(F.lit(constant))
        .alias(output)
    )


def last_by_key(df: DataFrame, keys, value: str, order_by: Sequence[str], output: str = "last_value") -> DataFrame:
    """Value of each key's last row by ``order_by``, ties by value (nulls first).

    A null value on that row is returned as null.
    """
    order = F.struct(*[F.col(c) for c in order_by], F.col(value))
    return df.groupBy(*_keys(keys)).agg(F.max_by(F.col(value), order).alias(output))


def first_by_key(df: DataFrame, keys, value: str, order_by: Sequence[str], output: str = "first_value") -> DataFrame:
    """Value of each key's first row by ``order_by``, ties by value (nulls first)."""
    order = F.struct(*[F.col(c) for c in order_by], F.col(value))
    return df.groupBy(*_keys(keys)).agg(F.min_by(F.col(value), order).alias(output))


def value_stats(df: DataFrame, keys, value: str) -> DataFrame:
    """Per key: rows, non-null count, sum, min, max and mean of the values."""
    v = F.col(value)
    return df.groupBy(*_keys(keys)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(v).alias("count"),
        F.sum(v.cast(EXACT)).alias("_s"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    ).select(
        *_keys(keys), "rows", "count",
        F.col("_s").cast("bigint").alias("sum"), "min", "max",
        F.try_divide(F.col("_s").cast("double"), F.col("count")).alias("mean"),
    )


def median_by_key(df: DataFrame, keys: str | Sequence[str], value: str) -> DataFrame:
    """Per key, the ``count`` of its non-null values and their exact ``median``.

    Values are numbered within their key by a range sort, which spreads a hot key over many
    tasks, and the one or two in the middle are averaged. A key without values has
    count 0 and a null median.
    """
    ks = _keys(keys)
    values = df.where(F.col(value).isNotNull()).select(*ks, F.col(value).alias("_value"))
    ranked = ordered_positions(values, ["_value"], ks, position="_place", group_size="_size")
    twice = 2 * F.col("_place")
    middle = ranked.where((twice >= F.col("_size")) & (twice <= F.col("_size") + 2)).drop("_place")
    every = df.select(*ks).distinct().select(*ks, F.lit(None).cast(values.schema["_value"].dataType).alias("_value"), F.lit(0).alias("_size"))
    return middle.unionByName(every).groupBy(*ks).agg(F.max("_size").alias("count"), F.avg("_value").alias("median"))
