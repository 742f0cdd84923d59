"""Small tables of documents, made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """``rows`` are (doc_id, text) or (doc_id, text, source)."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", len(r[1] or "")) for r in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(partitions)


def crowded(docs: DataFrame) -> DataFrame:
    """``docs`` with more columns, named like those that operators use."""
    return docs.selectExpr(
        "*", "1 AS size", "'x' AS row", "2.0 AS score", "'y' AS text_key", "3 AS tag", "true AS kept", "4 AS length"
    )


def prose(seed: int, words: int = 80) -> str:
    """Text of invented words, the same for the same seed."""
    draw = random.Random(seed)
    parts = ["ban", "del", "mor", "tik", "sul", "ra", "ven", "o", "hin", "pal"]
    return " ".join("".join(draw.choices(parts, k=draw.randint(2, 4))) for _ in range(words))


# Null, empty and blank texts, other scripts, a very long word and a long text.
ODD_TEXTS = [None, "", " \t\n", "a", "Ünïcödé ÀÉ straße İI", "日本語 テキスト", "x" * 30_000, prose(1, 6_000), "é \U0001f600 end"]


def odd_documents(spark: SparkSession) -> DataFrame:
    """Odd texts, each twice under different ids, a repeated row and rows without an id or source."""
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS * 2)]
    return documents(spark, [*rows, rows[5], (None, "lost row", None), (None, None, None)])
