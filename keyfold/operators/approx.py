"""Approximate counts with bounded memory.

* Distinct values: HyperLogLog++ (``approx_count_distinct``), whose sketch
  has a fixed size whatever the input.
* Heavy keys: the frequent-items pass of Spark's ``freqItems`` keeps at most
  ``1 / support`` counters per partition and returns every key above
  ``support`` (plus some false positives). Those candidates are at most
  ``1 / support`` keys, so broadcasting them is safe, and one more scan
  counts their rows exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.01) -> DataFrame:
    """One row: ``estimate`` of distinct non-null values of ``column``."""
    return df.agg(F.approx_count_distinct(column, rsd=rsd).cast("double").alias("estimate"))


def heavy_keys(
    df: DataFrame, key: str, share: float = 0.01, candidate_share: float = 0.005
) -> DataFrame:
    """``(key, estimate)`` for the non-null keys holding at least ``share`` of
    the rows with a non-null key.

    Candidates come from ``freqItems`` at ``candidate_share`` (no false
    negatives above it); their counts are exact, so every reported key is
    above ``share`` and the estimate equals the true count.
    """
    keyed = df.select(key).where(F.col(key).isNotNull())
    candidates = keyed.stat.freqItems([key], support=candidate_share).select(
        F.explode(F.col(f"{key}_freqItems")).alias(key)
    )
    rows = keyed.count()
    counted = keyed.join(F.broadcast(candidates), on=key, how="left_semi").groupBy(key).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return counted.where(F.col("_n") >= F.lit(share * rows)).select(
        key, F.col("_n").cast("double").alias("estimate")
    )
