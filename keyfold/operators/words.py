"""Word jobs over text lines: counts per word and totals per document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyfold.functions import text
from keyfold.operators.ranking import ordered_positions
from keyfold.session import cut_lineage

# Steps after which the change of word ranks shrinks by a steady ratio.
STEADY_AFTER = 8


def word_count(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, count)``: occurrences of each word over all rows of ``lines``.

    Counting is partial per map task, so a very common word costs one row
    per task in the shuffle.
    """
    words = lines.select(F.explode(text.words(F.col(text_col))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def doc_word_totals(
    lines: DataFrame, doc: str = "doc", line_id: str = "line_id", text_col: str = "text"
) -> DataFrame:
    """Per document: distinct lines, word occurrences and distinct words.

    ``lines`` may hold replayed rows (equal ``line_id``). They are dropped by
    a shuffle on ``(doc, line_id)``, which the line id spreads evenly however
    large one document is. Lines and words are summed from the line rows; distinct
    words are counted after a shuffle on ``(doc, word)``, so no task ever holds a whole
    document.
    """
    distinct_lines = lines.select(doc, line_id, text_col).dropDuplicates([doc, line_id])
    held = distinct_lines.select(doc, text.words(F.col(text_col)).alias("_words"))
    totals = held.groupBy(doc).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.when(F.col("_words").isNotNull(), F.size("_words"))), F.lit(0)).cast("bigint").alias("words"),
    )
    words = held.select(F.col(doc).alias("_of"), F.explode("_words").alias("_word")).distinct()
    distinct = words.groupBy("_of").agg(F.count(F.lit(1)).alias("_distinct"))
    return totals.join(distinct, F.col(doc).eqNullSafe(F.col("_of")), "left").select(
        doc, "lines", "words", F.coalesce("_distinct", F.lit(0)).cast("bigint").alias("distinct_words")
    )


def rank_words(words: DataFrame, following: DataFrame, damping: float = 0.85, error: float = 1e-4) -> DataFrame:
    """Importance of each of ``words`` (``word``, distinct), as ``rank``; ranks add up to 1.

    ``following`` (``first``, ``second``, ``share``) tells how the followers of a word divide. A reader goes on
    to a follower with probability ``damping``, and else, or where nothing follows, to any word; the
    rank is the share of time spent at a word. Up to a common factor it is the solution of
    ``weight = 1 + damping * (weights that lead here)``, found by repeating that step. After some steps, what
    each still adds shrinks by a steady ratio, so the rest is estimated and added at once. The work
    ends when a step changes no weight by more than ``error`` of it.
    """
    links = cut_lineage(following.select("first", "second", (damping * F.col("share")).alias("_part")))
    weights, steps, change = words.select("word", F.lit(1.0).alias("weight")), 0, 0.0
    while True:
        led = links.join(weights, F.col("first") == F.col("word")).groupBy(F.col("second").alias("_to")).agg(
            F.sum(F.col("_part") * F.col("weight")).alias("_led")
        )
        stepped = cut_lineage(
            weights.join(led, F.col("word") == F.col("_to"), "left")
            .select("word", F.col("weight").alias("_old"), (1 + F.coalesce("_led", F.lit(0.0))).alias("weight"))
        )
        moved = F.col("weight") - F.col("_old")
        worst, total, latest = stepped.agg(F.max(F.abs(moved) / F.col("weight")), F.sum("weight"), F.sum(moved)).first()
        if worst is None or worst <= error:
            return stepped.select("word", (F.col("weight") / F.lit(total)).alias("rank"))
        steps, ratio, change = steps + 1, latest / change if change else 0.0, latest
        weights = stepped.select("word", "weight")
        if steps % STEADY_AFTER == 0 and 0 < ratio < 1:
            weights = stepped.select("word", (F.col("weight") + moved * ratio / (1 - ratio)).alias("weight"))


# Characters of words that are taken apart at once (about 150 bytes each), to bound memory. One
# longer word is taken apart on its own.
TAKEN_APART = 1 << 18

_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # odd, so that each has an inverse


def _digests(codes: np.ndarray, place: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """A digest of each word without each of its characters, and of each whole word.

    A digest is the sum of the mixed characters, each times a power of ``base`` for its place. Running
    sums give all of them in time linear in the length of the words.
    """
    powers = np.full(int(place.max(initial=0)) + 1, base, np.uint64)
    powers[0] = 1
    mixed = (codes + np.uint64(1)) * np.uint64(base)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed * np.multiply.accumulate(powers)[place])])
    sizes = ends - starts
    before = sums[:-1] - np.repeat(sums[starts], sizes)
    after = np.repeat(sums[ends], sizes) - sums[1:]
    return before + after * np.uint64(pow(base, -1, 1 << 64)), sums[ends] - sums[starts]


def _short_runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in runs whose words have about ``TAKEN_APART`` characters."""
    ends = np.cumsum(pc.utf8_length(batch.column("word")).to_numpy().astype(np.int64))
    first = 0
    while first < batch.num_rows:
        limit = (ends[first - 1] if first else 0) + TAKEN_APART
        end = max(int(np.searchsorted(ends, limit, "right")), first + 1)
        yield batch.slice(first, end - first)
        first = end


def _left_without_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word, digests of the whole (``place`` 0) and of what is left without each character (from 1)."""
    for batch in (part for whole in batches for part in _short_runs(whole)):
        words, ranks = batch.column("word").to_pylist(), batch.column("rank").to_numpy()
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        sizes = np.array([len(w) for w in words], np.int64)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        place = np.arange(len(codes)) - np.repeat(starts, sizes)
        columns = [np.concatenate(_digests(codes, place, starts, ends, base)).view(np.int64) for base in _BASES]
        places = np.concatenate([place + 1, np.zeros(len(words), np.int64)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (np.concatenate([np.repeat(ranks, sizes), ranks]), places, *columns)], names=["rank", "place", "a", "b"]
        )


def likely_misspellings(counts: DataFrame) -> DataFrame:
    """Each word of ``counts`` (``word``, ``count``) that is one typing error away from a more frequent one.

    An error is one character too many, too few or replaced. Returns ``word``, ``count``, and the most frequent such
    neighbour as ``suggestion``, ties in code point order, with ``suggestion_count``.

    Every word is taken without each of its characters in turn. Two words that leave the same at the same
    place differ in one character, and a word that is what another leaves is one character shorter. Words are
    numbered by frequency, so the best neighbour is the least number among those that leave the same, and no pairs are
    formed. Words of any length take part as digests.
    """
    ranked = cut_lineage(ordered_positions(counts, [F.col("count").desc(), "word"], position="rank"))

    rows = ranked.where("word <> ''").select("rank", "word").mapInArrow(
        _left_without_each, "rank bigint, place bigint, a bigint, b bigint"
    )
    # Few words leave the same: at most one for each character and place.
    alike = Window.partitionBy("a", "b")
    shorter = F.min(F.when(F.col("place") == 0, F.col("rank"))).over(alike)
    longer = F.min(F.when(F.col("place") > 0, F.col("rank"))).over(alike)
    replaced = F.min("rank").over(Window.partitionBy("a", "b", "place"))
    best = rows.select("rank", F.when(F.col("place") == 0, longer).otherwise(F.least(shorter, replaced)).alias("best"))
    found = best.groupBy(F.col("rank").alias("_rank")).agg(F.min("best").alias("_best")).where("_best < _rank")
    better = ranked.select(F.col("rank").alias("_better"), F.col("word").alias("suggestion"), F.col("count").alias("suggestion_count"))
    return (
        ranked.join(found, F.col("rank") == F.col("_rank")).join(better, F.col("_best") == F.col("_better"))
        .where("suggestion_count > count").select("word", "count", "suggestion", "suggestion_count")
    )
