"""A quality classifier made of a few readable rules.

Statistics of a text, such as its share of symbols or of repeated words, are split by
small decision trees. Every path from a root to a node is a rule: a conjunction of
limits on statistics. A logistic regression with a lasso penalty gives weights to the
rules and drops most of them. What remains is compiled into one Spark column
expression over the statistics, so scoring needs no model at run time.

The trees and weights are fitted on a sample of labelled rows whose size is bounded by a
parameter. Scoring reads every whole text once and shuffles nothing.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.llm.documents import all_columns, column, read_documents
from keyfold.llm.line_frequency import ASCII_SPACE, SYMBOLS, repeated_words
from keyfold.session import cut_lineage
from keyfold.sources.tables import table_path

# Most labelled rows that the trees and weights are fitted on.
TRAINING_ROWS = 20_000
TREES = 16
DEPTH = 3
PENALTY = 0.002
THRESHOLD = 0.3
SEED = 17

STATISTICS = (
    "log_words", "word_length", "longest_word", "distinct_words", "repeated_words", "repeated_lines",
    "words_per_line", "symbols", "upper_case", "digits", "stops", "exclamations", "other_marks",
)

_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_MARKS = b"\"'()+-/=@[\\]^_`{}~;:"


def text_statistics(text: str) -> list[float]:
    """The ``STATISTICS`` of a text. Shares are of its words, lines or bytes; 0 if it has none."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    n, size = max(len(words), 1), max(len(data), 1)
    lines = [x for x in text.split("\n") if x.strip(ASCII_SPACE)]

    def share(characters: bytes) -> float:
        return (len(data) - len(data.translate(None, characters))) / size

    return [
        math.log1p(len(words)),
        sum(map(len, words)) / n,
        float(max(map(len, words), default=0)),
        len(set(words)) / n,
        repeated_words(words) / n,
        1 - len(set(lines)) / len(lines) if lines else 0.0,
        len(words) / max(len(lines), 1),
        share(SYMBOLS),
        share(_UPPER),
        share(_DIGITS),
        share(b".,"),
        share(b"!?"),
        share(_MARKS),
    ]


def with_statistics(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and its texts' ``statistics`` as an array."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([text_statistics(x.as_py() or "") for x in batch.column(batch.num_columns - 1)])
            edges = np.arange(batch.num_rows + 1, dtype=np.int32) * len(STATISTICS)
            found = pa.ListArray.from_arrays(pa.array(edges), pa.array(values.ravel(), pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], names=[*plain, "_statistics"])

    # Spark hands columns to Python by name, which fails for names with a dot.
    plain = [f"_{i}" for i in range(len(keep))]
    fields = [T.StructField(name, docs.schema[c].dataType) for name, c in zip(plain, keep)]
    schema = T.StructType([*fields, T.StructField("_statistics", T.ArrayType(T.DoubleType()))])
    texts = docs.select(*[column(c).alias(name) for name, c in zip(plain, keep)], F.col("text").alias("_text"))
    return texts.mapInArrow(run, schema).toDF(*keep, "_statistics")


Limit = tuple[int, str, float]  # statistic, "<=" or ">", bound


def tree_rules(description: str) -> list[frozenset[Limit]]:
    """All distinct paths of a forest, from its printed form.

    A path with several limits on the same side of a statistic keeps the tightest.
    """
    rules: dict[frozenset[Limit], None] = {}
    path: list[Limit] = []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if not found:
            continue
        depth = len(found[1]) - 4  # nodes below a tree's heading start at four blanks
        path = [*path[:depth], (int(found[2]), found[3], float(found[4]))]
        tightest: dict[tuple[int, str], float] = {}
        for statistic, side, bound in path:
            pick = min if side == "<=" else max
            tightest[statistic, side] = pick(bound, tightest.get((statistic, side), bound))
        rules[frozenset((s, side, b) for (s, side), b in tightest.items())] = None
    return list(rules)


def _holds(rule: frozenset[Limit]) -> Column:
    met = F.lit(True)
    for statistic, side, bound in sorted(rule):
        value = F.col("_statistics")[statistic]
        met = met & (value <= bound if side == "<=" else value > bound)
    return met


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; without any, every text gets the score of the intercept."""

    intercept: float
    weights: tuple[tuple[frozenset[Limit], float], ...]

    def score(self) -> Column:
        """The probability of label 1, as an expression over ``_statistics``."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights:
            total = total + F.when(_holds(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))

    def describe(self) -> list[str]:
        """The rules in words, the heaviest first."""
        return [
            f"{weight:+.2f} if " + " and ".join(f"{STATISTICS[s]} {side} {bound:.4g}" for s, side, bound in sorted(rule))
            for rule, weight in sorted(self.weights, key=lambda x: -abs(x[1]))
        ]


def held_out() -> Column:
    """Whether a row is kept from training, by its doc_id: one in five."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_rules(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> RuleEnsemble:
    """Learn ``labels`` (``doc_id``, ``quality`` 0 or 1) from the texts of ``docs``.

    Held-out rows are never used. If more than ``most_rows`` rows are labelled, a seeded
    sample of about that many is. With one label only, the ensemble has no rules and
    scores its share; without labelled rows it scores one half.
    """
    known = labels.filter(F.col("quality").isin(0, 1) & ~held_out()).select(
        F.col("doc_id").alias("_labelled"), F.col("quality").cast("double").alias("_label")
    )
    kept = min(1.0, 0.95 * most_rows / max(known.count(), 1))
    draw = F.pmod(F.xxhash64(F.lit(SEED), "_labelled"), F.lit(1_000_000))
    sample = known.filter(draw < int(kept * 1_000_000)) if kept < 1 else known
    # At most most_rows short rows, so every task can hold them.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_labelled"))
    rows = cut_lineage(with_statistics(rows, ["_label"]))
    shares = rows.agg(F.avg("_label"), F.count(F.lit(1))).first()
    if not shares[1]:
        return RuleEnsemble(0.0, ())
    if shares[0] in (0.0, 1.0):
        return RuleEnsemble(math.copysign(math.log(shares[1] + 1), shares[0] - 0.5), ())

    forest = RandomForestClassifier(
        labelCol="_label", featuresCol="_features", numTrees=TREES, maxDepth=DEPTH, seed=SEED, minInstancesPerNode=5,
        featureSubsetStrategy="0.5",
    ).fit(rows.select("_label", array_to_vector("_statistics").alias("_features")).coalesce(4))
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return RuleEnsemble(math.log(shares[0] / (1 - shares[0])), ())
    held = F.array(*[_holds(rule).cast("double") for rule in rules])
    lasso = LogisticRegression(
        labelCol="_label", featuresCol="_features", elasticNetParam=1.0, regParam=PENALTY, maxIter=60, standardization=False
    ).fit(rows.select("_label", array_to_vector(held).alias("_features")).coalesce(4))
    weights = [(rule, float(w)) for rule, w in zip(rules, lasso.coefficients) if abs(w) > 1e-6]
    return RuleEnsemble(float(lasso.intercept), tuple(weights))


def score_quality(docs: DataFrame, ensemble: RuleEnsemble, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` of each row of ``docs``.

    Null text counts as empty and is scored like any other. Repeated rows score alike. An
    empty table gives no rows.
    """
    scored = with_statistics(docs, ["doc_id"]).select("doc_id", held_out().alias("held_out"), ensemble.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, ensemble: RuleEnsemble, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with all their columns."""
    return with_statistics(docs, docs.columns).filter(ensemble.score() >= threshold).select(*all_columns(docs))


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The ``labels`` table of ``folder``."""
    return spark.read.parquet(table_path(folder, "labels"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each of the ``documents`` for quality with rules learned from ``labels``."""
    docs = read_documents(spark, folder)
    return score_quality(docs, fit_rules(docs, read_labels(spark, folder)))
