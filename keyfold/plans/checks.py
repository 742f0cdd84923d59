"""Self-checks of the keyed map and reduce operators on real data.

The words table (non-null words, replays included) is keyed by first
character; each check runs an operator and compares its result with the
same quantity computed directly from the input, as a named pass/fail row.
Every comparison is a signed count per distinct row, and the five rows are
one lazy plan; nothing is compared on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions import text
from keyfold.operators import mapping, reducing
from keyfold.sources.tables import read_table


# Rows whose words the concatenation check joins into one string.
CONCAT_ROWS = 1000


def multiset_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows whose number of copies differs between ``a`` and ``b``.

    One shuffle: the two sides are tagged +1 and -1, unioned and summed per
    distinct row, so no side is collected or compared on the driver.
    """
    cols = a.columns
    tagged = a.select(*cols, F.lit(1).alias("_side")).unionByName(
        b.select(*cols, F.lit(-1).alias("_side"))
    )
    return tagged.groupBy(*cols).agg(F.sum("_side").alias("_excess")).where(F.col("_excess") != 0)


def _check(name: str, mismatches: DataFrame) -> DataFrame:
    """One ``(check, passed)`` row: passed when ``mismatches`` has no rows."""
    return mismatches.agg(F.count(F.lit(1)).alias("_bad")).select(
        F.lit(name).alias("check"), (F.col("_bad") == 0).alias("passed")
    )


def _char_counts(df: DataFrame, key: str, s: str) -> DataFrame:
    return (
        df.select(key, F.explode(F.split(F.col(s), "")).alias("c"))
        .where(F.col("c") != "")
        .groupBy(key, "c")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def keyed_map_reduce_checks(words: DataFrame, word: str = "word") -> DataFrame:
    """The five map and reduce checks on a column of words, as one plan."""
    keyed = mapping.key_by_first_char(words.where(F.col(word).isNotNull()), word)
    lengths = mapping.map_values(keyed, text.length)

    empty = mapping.flat_map(keyed, lambda k, v: mapping.empty_pairs("string", "string"), "key", "value")
    total = mapping.project_values(lengths).agg(F.sum("value").cast("bigint").alias("t"))
    direct_total = keyed.agg(F.sum(text.length(F.col("value"))).cast("bigint").alias("t"))

    parity = mapping.flat_map(
        keyed,
        lambda k, v: F.array(F.struct((text.length(v) % 2).alias("key"), F.lit("").alias("value"))),
        "key", "value",
    ).distinct()
    direct_parity = keyed.select((text.length(F.col("value")) % 2).alias("key"), F.lit("").alias("value")).distinct()

    # A common initial is joined in runs of rows, so that no string grows with the table.
    runs = keyed.withColumn("run", F.floor(F.monotonically_increasing_id() / CONCAT_ROWS))
    concat = reducing.reduce_by_key(runs, ["key", "run"], "value", lambda a, b: F.concat(a, b))
    # Each key and run must appear once, and they must hold exactly the key's characters.
    concat_bad = multiset_difference(_char_counts(concat, "key", "value"), _char_counts(keyed, "key", "value")).select(
        "key"
    ).unionByName(concat.groupBy("key", "run").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"))

    summed = reducing.reduce_by_key(lengths, "key", "value", lambda a, b: a + b)
    direct_sums = keyed.groupBy("key").agg(F.sum(text.length(F.col("value"))).alias("value"))

    checks = [
        _check("empty_map", empty),
        _check("total_length", multiset_difference(total, direct_total)),
        _check("parity", multiset_difference(parity, direct_parity)),
        _check("concat", concat_bad),
        _check("length_sum", multiset_difference(
            summed.select("key", F.col("value").cast("bigint")),
            direct_sums.select("key", F.col("value").cast("bigint")),
        )),
    ]
    result = checks[0]
    for one in checks[1:]:
        result = result.unionByName(one)
    return result


def operator_self_check(spark: SparkSession, folder: str) -> DataFrame:
    """Pass or fail of each map and reduce check on the words table."""
    return keyed_map_reduce_checks(read_table(spark, folder, "words"))
