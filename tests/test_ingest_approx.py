"""Clean ingest (schema check, replays, quarantine reasons) and the
approximate counts checked against exact ones."""

import tempfile

import pytest
from pyspark.sql import functions as F

from keyfold.operators import approx
from keyfold.plans import jobs
from keyfold.sources import ingest
from keyfold.sources.tables import SCHEMAS, SchemaMismatch, read_table

from .helpers import rows_of


def test_quarantine_reasons(spark, odd):
    out = tempfile.mkdtemp(prefix="keyfold-ingest-") + "/pairs"
    clean = jobs.ingest_pairs(spark, odd, out=out)
    quarantine = ingest.read_quarantine(spark, out, SCHEMAS["keyed_pairs"])
    raw = read_table(spark, odd, "keyed_pairs").distinct()
    assert clean.count() + quarantine.count() == raw.count()
    reasons = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"null_key", "null_value"}
    both_null = quarantine.where(F.col("key").isNull() & F.col("value").isNull())
    assert both_null.where(F.col("reason") != "null_key").count() == 0
    assert quarantine.groupBy("pair_id").count().where("count > 1").count() == 0


def test_words_trimmed_and_normalised(spark):
    folder = tempfile.mkdtemp(prefix="keyfold-ingest-")
    # Made-up raw words: padded with no-break and ideographic spaces, a
    # decomposed accent, blanks and a null.
    rows = [(1, " café "), (2, "　"), (3, None), (3, None), (4, "Sol\t"), (5, "")]
    spark.createDataFrame(rows, SCHEMAS["words"]).write.parquet(f"{folder}/words.parquet")
    out = f"{folder}/out"
    clean = {r.word_id: r.word for r in jobs.ingest_words(spark, folder, out=out).collect()}
    assert clean == {1: "café", 4: "Sol"}
    q = {r.word_id: r.reason for r in ingest.read_quarantine(spark, out, SCHEMAS["words"]).collect()}
    assert q == {2: "blank_word", 3: "null_word", 5: "blank_word"}


def test_schema_mismatch_fails(spark):
    folder = tempfile.mkdtemp(prefix="keyfold-ingest-")
    spark.createDataFrame([(1, "7", 0)], "num_id long, n string, slice_no int").write.parquet(
        f"{folder}/numbers.parquet"
    )
    with pytest.raises(SchemaMismatch):
        jobs.ingest_numbers(spark, folder, out=f"{folder}/out")


def test_approx_distinct_within_bound(spark, small):
    words = read_table(spark, small, "words")
    exact = words.where(F.col("word").isNotNull()).select("word").distinct().count()
    est = approx.approx_distinct(words, "word").first().estimate
    assert abs(est - exact) <= 0.05 * exact


def test_heavy_keys_bounds(spark, small):
    pairs = read_table(spark, small, "keyed_pairs").where(F.col("key").isNotNull())
    total = pairs.count()
    exact = {r.key: r["count"] for r in pairs.groupBy("key").count().collect()}
    got = {r.key: r.estimate for r in approx.heavy_keys(pairs, "key").collect()}
    for k, c in exact.items():
        if c >= 0.01 * total:
            assert k in got and abs(got[k] - c) <= 0.1 * c
        if c < 0.005 * total:
            assert k not in got
