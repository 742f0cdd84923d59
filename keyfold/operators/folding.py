"""Order-sensitive folds made reproducible.

Subtraction is neither associative nor commutative, so its result depends
on the order and the grouping of values. Here the order is explicit
(``order_by``, ties by value) and segmentation is explicit: with ``m`` values
and 1-based position ``i``, value ``i`` falls in segment
``floor((i * P - 1) / m)`` of ``P``. Each non-empty segment is folded from the
left, then the segment results are folded the same way.

A left fold by subtraction has the closed form ``2 * first - sum``, so each
level is a pair of ordinary aggregates (``min_by`` and ``sum``) that Spark
computes partially on the map side; no group is ever collected into one
task. Sums are exact 38-digit decimals until the final cast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.operators.ranking import exclusive_running_sum, ordered_positions
from keyfold.operators.reducing import EXACT, _keys


def _fold(first: Column, total: Column) -> Column:
    return F.lit(2) * first.cast(EXACT) - total


def subtract_fold(
    df: DataFrame, keys, value: str, order_by: Sequence[str], output: str = "result"
) -> DataFrame:
    """Per key, ``v1 - v2 - ... - vm`` over the non-null values in order.

    A single value is returned as is; a key with no non-null value gets null.
    """
    v = F.col(value)
    order = F.when(v.isNotNull(), F.struct(*[F.col(c) for c in order_by], v))
    return df.groupBy(*_keys(keys)).agg(
        _fold(F.min_by(v, order), F.sum(v.cast(EXACT))).cast("bigint").alias(output)
    )


def segment_index(position: Column, size: Column, segments: Column) -> Column:
    """``floor((position * segments - 1) / size)`` in exact integer arithmetic."""
    num = position * segments - 1
    return ((num - num % size) / size).cast("int")


def segmented_fold(
    df: DataFrame,
    keys,
    value: str,
    order_by: Sequence[str],
    segments: int | Sequence[int],
    output: str = "result",
) -> DataFrame:
    """Subtraction fold per key in ``segments`` ordered segments, then combined.

    With one segment count the result has ``(keys..., output)``; with a list
    it has ``(keys..., segments, output)``, one row per key and count. Keys
    without a non-null value get null.
    """
    ks = _keys(keys)
    v = F.col(value)
    values = df.where(v.isNotNull()).select(*ks, value, *order_by)
    ranked = ordered_positions(
        values, order_by=[*order_by, value], partition_by=ks, position="_i", group_size="_m"
    )
    folded = fold_positioned(ranked, ks, value, "_i", "_m", segments, output)
    counts = [segments] if isinstance(segments, int) else list(segments)
    all_keys = _with_counts(df.select(*ks).distinct(), counts)
    # Rename the fold side so the self-join on the key columns is unambiguous.
    renamed = folded.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(ks)],
        F.col("segments").alias("_segments"),
        output,
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(ks)]
    out = all_keys.join(renamed, on=cond + [F.col("segments") == F.col("_segments")], how="left").select(
        *ks, "segments", output
    )
    return out.drop("segments") if isinstance(segments, int) else out


def fold_positioned(
    ranked: DataFrame,
    keys: Sequence[str],
    value: str,
    position: str,
    size: str,
    segments: int | Sequence[int] | str,
    output: str = "result",
) -> DataFrame:
    """Segmented subtraction fold of rows that already carry their 1-based
    ``position`` and their group's ``size`` (a range, a numbered list).

    ``segments`` is a count, a list of counts, or the name of a column
    holding each row's count. The result has ``(keys..., segments, output)``
    for every group and count with values.
    """
    v = F.col(value)
    if isinstance(segments, str):
        with_counts = ranked.withColumn("segments", F.col(segments))
    else:
        counts = [segments] if isinstance(segments, int) else list(segments)
        with_counts = ranked.withColumn("segments", F.explode(F.array(*[F.lit(p) for p in counts])))
    per_segment = (
        with_counts.withColumn("_seg", segment_index(F.col(position), F.col(size), F.col("segments")))
        .groupBy(*keys, "segments", "_seg")
        .agg(_fold(F.min_by(v, F.col(position)), F.sum(v.cast(EXACT))).alias("_r"))
    )
    return per_segment.groupBy(*keys, "segments").agg(
        _fold(F.min_by(F.col("_r"), F.col("_seg")), F.sum("_r")).cast("bigint").alias(output)
    )


def _with_counts(keys_df: DataFrame, counts: Sequence[int]) -> DataFrame:
    return keys_df.withColumn("segments", F.explode(F.array(*[F.lit(p) for p in counts])))


def partition_sensitivity(
    df: DataFrame, keys, value: str, order_by: Sequence[str], segment_counts: Sequence[int] = (2, 4, 6)
) -> DataFrame:
    """Per key, the segmented fold for each count and whether they differ.

    ``sensitive`` is true when the non-null results are not all equal.
    """
    ks = _keys(keys)
    folds = segmented_fold(df, ks, value, order_by, list(segment_counts))
    cols = [
        F.max(F.when(F.col("segments") == p, F.col("result"))).alias(f"fold_p{p}")
        for p in segment_counts
    ]
    wide = folds.groupBy(*ks).agg(*cols)
    present = F.filter(F.array(*[F.col(f"fold_p{p}") for p in segment_counts]), lambda x: x.isNotNull())
    return wide.withColumn("sensitive", F.size(F.array_distinct(present)) > 1)


def layout_sensitivity(
    df: DataFrame, keys, value: str, order_by: Sequence[str], segment_counts: Sequence[int] = (2, 4, 6)
) -> DataFrame:
    """Per key and ``reducer``, whether the segmented result differs between the segment counts (``changed``).

    Reducers: ``subtract``, ``concat`` (the values' texts joined) and ``last``. Each is folded per segment and
    then over the segments. The joined text itself isn't built: a checksum adds up each text's hash times
    the place where it begins, which segments can compute apart. Null values are left out; a key
    without values has no result that could change.
    """
    ks = _keys(keys)
    v = F.col(value)
    ranked = ordered_positions(
        df.where(v.isNotNull()).select(*ks, value, *order_by), [*order_by, value], ks, "_i", "_m"
    ).withColumn("_chars", F.char_length(v.cast("string")))
    placed = exclusive_running_sum(ranked, "_chars", ["_i"], ks, "_before")
    counted = placed.withColumn("_p", F.explode(F.array(*map(F.lit, segment_counts))))
    weight = F.pmod(F.xxhash64(v.cast("string")), F.lit(1 << 32)).cast(EXACT)
    segments = counted.groupBy(*ks, "_p", segment_index(F.col("_i"), F.col("_m"), F.col("_p")).alias("_seg")).agg(
        _fold(F.min_by(v, "_i"), F.sum(v.cast(EXACT))).cast(EXACT).alias("_left"), F.max_by(v, "_i").alias("_last"),
        F.sum("_chars").alias("_chars"), F.min("_before").alias("_start"), F.sum(weight).alias("_weight"),
        F.sum((weight * F.col("_before")).cast(EXACT)).alias("_placed"),
    )
    # A few segments for each key and count.
    earlier = Window.partitionBy(*ks, "_p").orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.sum("_chars").over(earlier), F.lit(0)) - F.col("_start")
    whole = segments.withColumn("_joined", (F.col("_placed") + F.col("_weight") * begins).cast(EXACT)).groupBy(*ks, "_p").agg(
        _fold(F.min_by("_left", "_seg"), F.sum("_left")).cast("string").alias("subtract"),
        F.sum("_joined").cast("string").alias("concat"), F.max_by("_last", "_seg").cast("string").alias("last"),
    )
    every = df.select(*ks).distinct()
    names = ("subtract", "concat", "last")
    differ = whole.unionByName(every, allowMissingColumns=True).groupBy(*ks).agg(
        *[F.coalesce(F.min(n) != F.max(n), F.lit(False)).alias(n) for n in names]
    )
    entries = [F.struct(F.lit(n).alias("reducer"), F.col(n).alias("changed")) for n in names]
    return differ.select(*ks, F.inline(F.array(*entries)))


REDUCERS = ("sum", "max", "subtract", "first", "last")


def reducer_order_audit(df: DataFrame, keys, value: str, order_by: Sequence[str]) -> DataFrame:
    """Per key and reducer, the result forward and backward in value order.

    Reducers: sum, max, subtract (left fold), first and last. Null values are
    left out; keys without values give no rows. Every result is a closed
    form over ``min_by``, ``max_by``, ``sum`` and ``max``.
    """
    ks = _keys(keys)
    v = F.col(value)
    order = F.struct(*[F.col(c) for c in order_by], v)
    stats = df.where(v.isNotNull()).groupBy(*ks).agg(
        F.sum(v.cast(EXACT)).alias("_s"),
        F.max(v).alias("_max"),
        F.min_by(v, order).alias("_first"),
        F.max_by(v, order).alias("_last"),
    )
    pairs = {
        "sum": (F.col("_s"), F.col("_s")),
        "max": (F.col("_max"), F.col("_max")),
        "subtract": (_fold(F.col("_first"), F.col("_s")), _fold(F.col("_last"), F.col("_s"))),
        "first": (F.col("_first"), F.col("_last")),
        "last": (F.col("_last"), F.col("_first")),
    }
    entries = F.array(*[
        F.struct(
            F.lit(name).alias("reducer"),
            fwd.cast("bigint").alias("forward"),
            bwd.cast("bigint").alias("backward"),
        )
        for name, (fwd, bwd) in pairs.items()
    ])
    return stats.select(*ks, F.inline(entries)).withColumn(
        "stable", F.col("forward").eqNullSafe(F.col("backward"))
    )
