"""Ordered reductions, medians, as-of lookups and sweeps against plain Python and SQL."""

import random
import statistics
from collections import Counter
from datetime import datetime, timedelta, timezone
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyfold.functions.spelling import read_number, spell, spell_int
from keyfold.operators import ordered, records, reducing, words
from keyfold.plans import analyses, jobs

from .conftest import duck
from .helpers import assert_same_rows, rows_of, rows_sql

UPDATES = "update_id long, record_key string, value long, seq long, event_time timestamp, arrival_time timestamp"


@pytest.fixture
def many_tasks(spark):
    """A small table is spread over as many tasks as a large one."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def hot_rows(count=3000):
    draw = random.Random(4)
    keys = [draw.choice(["hot"] * 6 + [None, "a", "b", f"k{i % 50}"]) for i in range(count)]
    return [(k, draw.choice([None, *"xyz"]), i) for i, k in enumerate(keys)] + [("nothing", None, 1), ("nothing", None, 2)]


def by_key(rows):
    found = {}
    for key, value, place in sorted(rows, key=lambda r: r[2]):
        found.setdefault(key, []).append((place, value))
    return found


def test_texts_are_joined_in_order(spark, many_tasks):
    rows = hot_rows()
    df = spark.createDataFrame(rows, "k string, v string, place int").repartition(7)
    found = {r.k: r.v for r in ordered.ordered_reduce(df, "k", "v", ["place"], lambda a, b: a + b).collect()}
    assert found == {k: "".join(v or "" for _, v in own) or None for k, own in by_key(rows).items()}


def test_every_intermediate_result(spark, many_tasks):
    rows = hot_rows()
    df = spark.createDataFrame(rows, "k string, v string, place int").repartition(7)
    found = ordered.running_reduce(df, ["k"], "v", ["place"], {"joined": lambda a, b: a + b, "last": lambda a, b: b})
    expected = []
    for key, own in by_key(rows).items():
        for i, (place, value) in enumerate(own):
            so_far = [v for _, v in own[: i + 1] if v is not None]
            expected.append((key, value, place, reduce(lambda a, b: a + b, so_far, "") or None, so_far[-1] if so_far else None))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


def test_a_table_without_rows(spark):
    df = spark.createDataFrame([], "k string, v long, place int")
    assert ordered.ordered_reduce(df, "k", "v", ["place"], max).count() == 0
    assert ordered.running_reduce(df, "k", "v", ["place"], {"most": max}).columns == ["k", "v", "place", "most"]
    assert reducing.median_by_key(df, "k", "v").count() == 0


def test_medians_of_hot_and_empty_keys(spark, many_tasks):
    rows = [("hot", i * 7 % 1001) for i in range(2000)] + [("two", 1), ("two", 4), ("one", 9), ("none", None), (None, 5), (None, None)]
    found = {r.k: (r["count"], r["median"]) for r in reducing.median_by_key(spark.createDataFrame(rows, "k string, v long"), "k", "v").collect()}
    hot = statistics.median([v for k, v in rows if k == "hot"])
    assert found == {"hot": (2000, hot), "two": (2, 2.5), "one": (1, 9.0), "none": (0, None), None: (1, 5.0)}


@pytest.mark.parametrize("which", ["tiny", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (analyses.running_reduce, analyses.RUNNING_REDUCE_SQL),
        (analyses.ordered_python_reduce, analyses.ORDERED_PYTHON_REDUCE_SQL),
        (analyses.median_by_key, analyses.MEDIAN_BY_KEY_SQL),
        (analyses.silent_records, analyses.SILENT_RECORDS_SQL),
    ],
)
def test_jobs_match_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), rows_sql(duck(folder), sql))


def made_up_updates(seed, count=400):
    """Updates of a few records, one of them hot, with ties in time."""
    draw, start = random.Random(seed), datetime(2026, 1, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(count):
        at = start + timedelta(hours=i // 2)
        rows.append((i, draw.choice(["hot", "hot", "a", "b", "c", "d"]), draw.choice([None, 1, 2]), 10 * i, at, at))
    return rows + rows[5:9]


def held(rows, key, at):
    """The update that is valid for a record at a time."""
    return max((r for r in rows if r[1] == key and r[4] <= at), key=lambda r: (r[3], r[0]), default=None)


def test_questions_get_the_value_of_their_time(spark, many_tasks):
    rows = made_up_updates(1)
    times = [rows[0][4] - timedelta(hours=1), None, *(r[4] + timedelta(minutes=m) for r in rows[::40] for m in (0, 7))]
    asked = [(i, key, at) for i, (key, at) in enumerate((k, t) for k in ("hot", "a", "unknown", None) for t in times)]
    questions = spark.createDataFrame(asked + asked[:3], "id int, record_key string, asked_at timestamp")
    found = records.value_as_of(questions, spark.createDataFrame(rows, UPDATES)).collect()
    assert len(found) == len(asked) + 3
    for r in found:
        _, key, at = asked[r.id]
        valid = held(rows, key, at) if at else None
        assert (r.update_id, r.value) == ((valid[0], valid[2]) if valid else (None, None))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_busiest_periods_are_those_of_every_moment(spark, seed):
    rows = made_up_updates(seed)
    moments = sorted({r[4] for r in rows})
    counts = [sum((held(rows, k, at) or [None] * 3)[2] is not None for k in {r[1] for r in rows}) for at in moments]
    most, expected = max(counts), []
    for i, at in enumerate(moments):
        if counts[i] == most and (i == 0 or counts[i - 1] != most):
            expected.append((at, next((m for m, c in zip(moments[i:], counts[i:]) if c != most), None), most))
    found = records.busiest_periods(spark.createDataFrame(rows, UPDATES))
    assert rows_of(found) == rows_of(spark.createDataFrame(expected, "a timestamp, b timestamp, c long"))
    nothing = spark.createDataFrame([(1, "a", None, 1, moments[0], moments[0])], UPDATES)
    assert records.busiest_periods(nothing).count() == records.busiest_periods(nothing.limit(0)).count() == 0


def test_names_are_read_back(spark):
    numbers = [0, 7, -13, 100, 513, 1001, 999_999, -1_000_001, 10**12, 2**63 - 1, -(2**63), 40_000_000_000_000_105]
    df = spark.createDataFrame([(n,) for n in numbers], "n long")
    ways = [spell(F.col("n")), F.upper(F.replace(spell(F.col("n")), F.lit(" "), F.lit("-"))), F.replace(spell(F.col("n")), F.lit(" and "), F.lit(" "))]
    for way in ways:
        assert all(r[0] == r[1] for r in df.select("n", read_number(way)).collect())


def test_other_texts_are_no_numbers(spark):
    wrong = ["", " ", "onex", "one two", "hundred", "one and two", "five hundred and", "zero one", "minus", "minus zero", "twenty twelve",
             "one thousand thousand", "one hundred and thousand", "hundred " * 40, "nine quintillion " * 9, "five hundred and and one",
             spell_int(2**63 - 1).replace("seven", "eight"), "seventy and two", None]
    found = spark.createDataFrame([(w,) for w in wrong], "w string").select("w", read_number(F.col("w")).alias("n")).where("n IS NOT NULL")
    assert found.collect() == []


def test_word_sets_are_closed_and_complete(spark, tiny):
    found = {tuple(r.words): r.lines for r in analyses.frequent_word_sets(spark, tiny, 0.02).collect()}
    lines = {r.line_id: r.text for r in spark.read.parquet(f"{tiny}/text_lines.parquet").collect()}
    held_words = [w for w in (set((t or "").split()) - {""} for t in lines.values()) if w]
    assert all(sum(set(words) <= w for w in held_words) == n >= 0.02 * len(held_words) for words, n in found.items())
    assert not any(set(a) < set(b) and n == m for a, n in found.items() for b, m in found.items())
    for word in set().union(*held_words):
        n = sum(word in w for w in held_words)
        assert n < 0.02 * len(held_words) or any(word in words and m == n for words, m in found.items())


def test_days_are_utc_days(spark, odd):
    expected = rows_of(analyses.daily_record_totals(spark, odd))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert rows_of(analyses.daily_record_totals(spark, odd)) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_word_ranks_solve_their_equations(spark, tiny):
    found = {r.word: r["rank"] for r in analyses.word_rank(spark, tiny).collect()}
    place = {w: i for i, w in enumerate(found)}
    links = analyses.next_word_counts(spark, tiny).collect()
    share = np.array([r.share for r in links])
    first, second = (np.array([place[r[c]] for r in links]) for c in ("first", "second"))
    ranks = np.full(len(found), 1 / len(found))
    for _ in range(200):
        nowhere = np.delete(ranks, np.unique(first)).sum()
        led = np.bincount(second, share * ranks[first], len(found))
        ranks = 0.15 / len(found) + 0.85 * (nowhere / len(found) + led)
    assert np.allclose(list(found.values()), ranks, rtol=1e-3, atol=0)
    assert abs(sum(found.values()) - 1) < 1e-9


def test_ranks_of_no_words(spark):
    nothing = spark.createDataFrame([], "first string, second string, share double")
    assert words.rank_words(nothing.selectExpr("first AS word"), nothing).count() == 0
    alone = spark.createDataFrame([("a",), ("b",)], "word string")
    assert {r["rank"] for r in words.rank_words(alone, nothing).collect()} == {0.5}


def one_error_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def test_suggestions_are_the_most_frequent_neighbours(spark):
    draw = random.Random(6)
    counts = Counter("".join(draw.choices("aábB ", k=draw.randint(1, 5))) for _ in range(900))
    counts |= Counter({"x" * 3000: 3, "x" * 2999: 5, "x" * 1500 + "y" + "x" * 1499: 4, "sol": 50, "Sol": 3, "so": 1})
    expected = {}
    for word, count in counts.items():
        near = [w for w in counts if counts[w] > count and one_error_apart(word, w)]
        if near:
            expected[word] = min(near, key=lambda w: (-counts[w], w))
    found = words.likely_misspellings(spark.createDataFrame(list(counts.items()), "word string, count long")).collect()
    assert {r.word: r.suggestion for r in found} == expected and len(found) == len(expected)
    assert all(counts[r.word] == r["count"] < r.suggestion_count == counts[r.suggestion] for r in found)


# ------------------------------------------------------------ ranges and estimates

def test_ranges_and_estimates(spark, tiny):
    integers = jobs.range_source(spark, tiny)
    assert integers.selectExpr("count(*)", "count(DISTINCT n)", "min(n)", "max(n)").first() == (1_000_000, 1_000_000, 1, 1_000_000)
    for job, spelled in ((jobs.digit_extremes_range, str), (jobs.letter_extremes_range, lambda n: spell_int(n).replace(" ", ""))):
        counts = Counter("".join(map(spelled, range(1, 1235))))
        most, least = min(counts, key=lambda c: (-counts[c], c)), min(counts, key=lambda c: (counts[c], c))
        assert tuple(job(spark, tiny, n=1234, partitions=5).first()) == (most, counts[most], least, counts[least])
    distinct = spark.read.parquet(f"{tiny}/words.parquet").select("word").distinct().where("word IS NOT NULL").count()
    assert abs(jobs.approx_distinct_words(spark, tiny).first()[0] / distinct - 1) < 0.04
    keys = Counter(r.key for r in spark.read.parquet(f"{tiny}/keyed_pairs.parquet").select("key").where("key IS NOT NULL").collect())
    heavy = {k: n for k, n in keys.items() if n >= 0.01 * keys.total()}
    assert {r.key: r.estimate for r in jobs.approx_frequent_keys(spark, tiny).collect()} == heavy


def test_long_words_are_taken_apart_in_short_runs():
    sizes = [3, 150_000, 150_000, 400_000, 2, 100_000]
    batch = pa.RecordBatch.from_arrays([pa.array(range(6)), pa.array(["é" * n for n in sizes])], names=["rank", "word"])
    found = list(words._left_without_each(iter([batch])))
    assert max(part.num_rows for part in found) == 400_001
    counts = Counter(rank for part in found for rank in part.column("rank").to_pylist())
    assert [counts[i] for i in range(6)] == [n + 1 for n in sizes]
