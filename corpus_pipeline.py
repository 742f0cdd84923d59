"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. :func:`run` writes
what a stage returns as Parquet and gives it to the next one, so a lost executor
repeats part of one stage at most. ``docs`` has the columns of the ``documents`` table,
and so has the result of every stage but the last.

    python -c "import corpus_pipeline as c, pyspark.sql as s; c.run(s.SparkSession.builder.getOrCreate(), '/data').show()"
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyfold.llm import exact_dedup, mixing, near_dedup, packing, pretokens, quality
from keyfold.llm.documents import read_documents
from keyfold.session import fresh_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the rules learned from ``labels`` don't reject."""
    return quality.keep_good(docs, quality.fit_rules(docs, quality.read_labels(spark, folder)))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of small sources more often, up to twice, and those of large ones less often."""
    return mixing.draw_mix(docs, mixing.mix_sources(docs, mixing.tempered_weights))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's place in the training sequences."""
    return packing.pack_documents(docs, pretokens.vocabulary(packing.VOCABULARY))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder`` and return the packed pieces."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        out = fresh_folder(spark, f"pipeline-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
