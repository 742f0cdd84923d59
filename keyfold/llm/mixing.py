"""Mix sources to target weights by Sainte-Lague apportionment.

Words are handed out in blocks of equal size. The blocks of the whole mix go to
the sources one by one, each to the source with the highest quotient
``target / (2 * blocks so far + 1)``, and a source's blocks go to its shards in
the same way, so every shard knows an integer quota before any document is
chosen. A shard then puts its documents in a seeded order and takes its quota of
blocks from the front, starting again at the first document when the quota is
more than the shard holds.

Documents are dealt to shards by a hash of their id, so a source with a third of
all rows is spread over thousands of shards. Only word counts are shuffled,
never texts.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.llm.documents import all_columns, count_words, read_documents
from keyfold.session import cut_lineage

BLOCK_WORDS = 2
MAX_SHARDS = 4096
SHARD_BLOCKS = 8192  # a source gets another shard for about this many blocks
SEED = 20_260_101

# Weights that the sources take in turn, in code-point order with null last.
WEIGHT_CYCLE = (3, 1, 2)


def apportion(votes: Sequence[float], seats: int, most: Sequence[int] | None = None) -> list[int]:
    """Sainte-Lague seats for ``votes``: each seat goes to the highest ``v / (2 * s + 1)``.

    No entry gets more than its ``most``. Ties go to the earlier entry. If all
    entries are full or without votes, seats are left over. The start is every
    entry's rounded fair share, which the quotients then correct, so the cost
    depends on the number of entries and not of seats.
    """
    total = sum(votes)
    limit = list(most) if most is not None else [seats] * len(votes)
    got = [min(int(v * seats / total + 0.5), m) if total else 0 for v, m in zip(votes, limit)]
    open_seats = seats - sum(got)
    step = 1 if open_seats > 0 else -1

    def entry(i: int) -> tuple[float, int]:
        """Next seat to give (highest quotient first) or to take back (lowest first)."""
        return (-votes[i] / (2 * got[i] + 1), i) if step > 0 else (votes[i] / (2 * got[i] - 1), -i)

    def movable(i: int) -> bool:
        return votes[i] > 0 and got[i] < limit[i] if step > 0 else got[i] > 0

    queue = [entry(i) for i in range(len(votes)) if movable(i)]
    heapq.heapify(queue)
    while open_seats and queue:
        i = abs(heapq.heappop(queue)[1])
        got[i] += step
        open_seats -= step
        if movable(i):
            heapq.heappush(queue, entry(i))
    return got


def share_out(sizes: Sequence[int], weights: Sequence[float], share: float, repeat: float) -> list[float]:
    """Targets that split ``share`` of all sizes by weight, none above ``repeat`` times
    its size; what is above is shared again by weight among the others."""
    targets = [0.0] * len(sizes)
    rest, free = share * sum(sizes), [i for i, w in enumerate(weights) if w > 0]
    while free:
        per_weight = rest / sum(weights[i] for i in free)
        full = [i for i in free if weights[i] * per_weight > repeat * sizes[i]]
        for i in full or free:
            targets[i] = repeat * sizes[i] if full else weights[i] * per_weight
        if not full:
            break
        rest -= sum(targets[i] for i in full)
        free = [i for i in free if i not in set(full)]
    return targets


def cycled_weights(sizes: Mapping[str | None, int]) -> dict[str | None, float]:
    """Weights 3, 1, 2 in turn for the sources in code-point order, null last."""
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    return {source: float(WEIGHT_CYCLE[i % len(WEIGHT_CYCLE)]) for i, source in enumerate(ordered)}


def tempered_weights(sizes: Mapping[str | None, int], power: float = 0.7) -> dict[str | None, float]:
    """Weights that grow more slowly than the sources, so small ones gain."""
    return {source: float(size) ** power for source, size in sizes.items()}


def mix_sources(
    docs: DataFrame,
    weigh: Callable[[Mapping[str | None, int]], Mapping[str | None, float]] = cycled_weights,
    share: float = 1.5,
    repeat: float = 2.0,
    block_words: int = BLOCK_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """How many words of each row of ``docs`` (``doc_id``, ``source``, ``text``) a mix takes.

    ``weigh`` gets the words of every source and returns its weights. The sources
    share ``share`` times all words, and no source gives more than ``repeat``
    times its own. Returns ``doc_id``, ``source``, ``size`` (words; null text: 0),
    ``source_size``, ``target`` and ``taken``, which is at most ``repeat`` times
    ``size`` and adds up to the target within about a block per source and shard. Null is a source like any other. Repeated rows are taken separately.
    The same rows and seed give the same mix; an empty table gives no rows.

    The table of word counts per source and shard comes to the driver. It has one
    row for each weight that someone chose, times at most ``MAX_SHARDS``.
    """
    sized = cut_lineage(
        docs.select(
            "doc_id", "source", count_words(F.col("text")).alias("size"),
            F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(MAX_SHARDS)).cast("int").alias("part"),
        )
    )
    parts: dict[str | None, list[tuple[int, int]]] = {}
    for source, part, words in sized.groupBy("source", "part").agg(F.sum("size")).collect():
        parts.setdefault(source, []).append((part, words))
    sizes = {source: sum(words for _, words in own) for source, own in parts.items()}
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = weigh(sizes)
    targets = share_out([sizes[s] for s in sources], [weights.get(s, 0.0) for s in sources], share, repeat)

    def most(words: int) -> int:
        """Blocks that ``words`` can fill; the limit of each document cuts what is beyond."""
        return math.ceil(repeat * words / block_words)

    blocks = apportion(targets, round(sum(targets) / block_words), [most(sizes[s]) for s in sources])

    quotas = []
    for source, target, quota in zip(sources, targets, blocks):
        # A power of two that divides MAX_SHARDS, so shards are unions of parts.
        shards = min(MAX_SHARDS, 1 << (sizes[source] // (block_words * SHARD_BLOCKS)).bit_length())
        words = [0] * shards
        for part, own in parts[source]:
            words[part % shards] += own
        given = apportion(words, quota, list(map(most, words)))
        quotas += [
            (source, shards, shard, words[shard], given[shard] * block_words, sizes[source], float(target))
            for shard in range(shards)
        ]
    table = docs.sparkSession.createDataFrame(quotas, _QUOTAS)
    by_source = table.select("q_source", "shards").distinct()
    sharded = sized.join(by_source, F.col("source").eqNullSafe(F.col("q_source"))).select(
        "doc_id", "source", "size", (F.col("part") % F.col("shards")).alias("shard")
    )
    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    placed = sharded.withColumn(
        "before", F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    rounds = F.when(F.col("words") > 0, F.floor(F.col("quota") / F.col("words"))).otherwise(0)
    rest = F.col("quota") - rounds * F.col("words")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    match = F.col("source").eqNullSafe(F.col("q_source")) & (F.col("shard") == F.col("q_shard"))
    return placed.join(table, match).select(
        "doc_id", "source", "size", "source_size", "target",
        F.least(rounds * F.col("size") + part, F.floor(F.lit(repeat) * F.col("size"))).cast("bigint").alias("taken"),
    )


_QUOTAS = T.StructType([
    T.StructField("q_source", T.StringType()),
    T.StructField("shards", T.IntegerType()),
    T.StructField("q_shard", T.IntegerType()),
    T.StructField("words", T.LongType()),
    T.StructField("quota", T.LongType()),
    T.StructField("source_size", T.LongType()),
    T.StructField("target", T.DoubleType()),
])


def draw_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents that ``mix`` (from :func:`mix_sources` over ``docs``) takes, with the columns of ``docs``.

    Documents are taken whole, and one taken twice gives two rows. The document at the
    end of a shard's quota is taken if at least half of it is within the quota, so a source
    stays within about half a document per shard of its target. Rows that share a doc_id
    are taken in the same proportion. Documents without words take no part in a mix and
    are left out.
    """
    shares = mix.groupBy(F.coalesce(F.col("doc_id").cast("string"), F.lit("-")).alias("_mix_id")).agg(
        F.try_divide(F.sum("taken"), F.sum("size")).alias("_mix_share"), F.count(F.lit(1)).alias("_mix_rows")
    ).filter("_mix_share > 0")
    rows = docs.withColumn("_mix_id", F.coalesce(F.col("doc_id").cast("string"), F.lit("-"))).join(shares, "_mix_id")
    # Rows that share an id differ in where they are rounded up, so that some of them are taken and not all or none.
    even = (F.pmod(F.xxhash64(F.lit(SEED), "text"), F.lit(1000)) + 0.5) / 1000
    copies = F.floor(F.col("_mix_share") + F.when(F.col("_mix_rows") == 1, 0.5).otherwise(even) + 1e-9).cast("int")
    return (
        rows.filter(count_words(F.col("text")) > 0)
        .withColumn("_mix_copy", F.explode(F.array_repeat(F.lit(1), copies)))
        .select(*all_columns(docs))
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each of the ``documents`` a mix of their sources takes."""
    return mix_sources(read_documents(spark, folder))
