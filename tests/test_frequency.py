"""Digit and letter frequencies: recorded range results, and block counting
checked against a per-character count in plain Python on dirty data."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyfold.functions.spelling import spell_int
from keyfold.operators import frequency
from keyfold.sources.generated import integers
from keyfold.sources.tables import read_table


def _extremes(df):
    r = df.first()
    return None if r is None else (r.most_symbol, r.most_count, r.least_symbol, r.least_count)


@pytest.mark.parametrize(
    "n, digits, letters",
    [
        (1, ("1", 1, "1", 1), ("e", 1, "e", 1)),
        (10, ("1", 2, "0", 1), ("e", 9, "g", 1)),
        (100, ("1", 21, "0", 11), ("e", 148, "d", 2)),
        (1000, ("1", 301, "0", 192), ("e", 3161, "l", 20)),
        (1000000, ("1", 600001, "0", 488895), ("n", 7141002, "m", 1)),
    ],
)
def test_range_extremes(spark, n, digits, letters):
    ints = integers(spark, n, 4)
    assert _extremes(frequency.extremes(frequency.digit_frequency(ints, "n"))) == digits
    assert _extremes(frequency.extremes(frequency.letter_frequency(ints, "n"))) == letters


def test_letters_one_to_ten(spark):
    freq = frequency.letter_frequency(integers(spark, 10), "n")
    got = {r.symbol: r["count"] for r in freq.collect()}
    assert got["e"] == 9 and got["g"] == got["u"] == got["w"] == got["x"] == 1


def test_clamp_only_changes_large_values(spark):
    ints = integers(spark, 2_000_000, 8)
    plain = frequency.extremes(frequency.letter_frequency(ints, "n"))
    clamped = frequency.extremes(frequency.letter_frequency(ints, "n", clamp_thousands=True))
    assert _extremes(plain) != _extremes(clamped)

    def clamped_text(n):
        return spell_int(999_000 + n % 1000 if n > 1_000_000 else n)

    expected = Counter(c for n in range(990_001, 1_010_001) for c in clamped_text(n) if c.isalpha())
    near = spark.range(990_001, 1_010_001).withColumnRenamed("id", "n")
    got = frequency.letter_frequency(near, "n", clamp_thousands=True)
    assert {r.symbol: r["count"] for r in got.collect()} == dict(expected)
    small = integers(spark, 1_000_000, 4)
    assert _extremes(frequency.extremes(frequency.letter_frequency(small, "n", clamp_thousands=True))) == (
        "n", 7141002, "m", 1)


def test_empty_input_gives_no_extremes(spark):
    empty = spark.createDataFrame([], "n long")
    assert frequency.extremes(frequency.digit_frequency(empty, "n")).count() == 0
    assert frequency.digit_frequency(empty, "n").count() == 0


def _python_counts(values, letters):
    c = Counter()
    for v in values:
        if v is None:
            continue
        text = spell_int(v) if letters else str(abs(v))
        c.update(ch for ch in text if ch.isalpha() or ch.isdigit())
    return c


@pytest.mark.parametrize("letters", [False, True])
def test_block_counting_matches_per_character(spark, odd, letters):
    nums = read_table(spark, odd, "numbers")
    values = [r.n for r in nums.select("n").collect()]
    op = frequency.letter_frequency if letters else frequency.digit_frequency
    got = {r.symbol: r["count"] for r in op(nums, "n").collect()}
    assert got == dict(_python_counts(values, letters))


def test_grouped_extremes_pick_smallest_tied_symbol(spark):
    df = spark.createDataFrame([(1, 12), (1, 21), (2, 5), (3, None)], "g int, n long")
    ext = frequency.extremes(frequency.digit_frequency(df, "n", by=["g"]), ["g"])
    got = {r.g: (r.most_symbol, r.most_count, r.least_symbol, r.least_count) for r in ext.collect()}
    assert got == {1: ("1", 2, "1", 2), 2: ("5", 1, "5", 1)}


def test_layout_does_not_change_counts(spark, small):
    nums = read_table(spark, small, "numbers")
    base = sorted(frequency.letter_frequency(nums, "n").collect())
    for layout in (nums.repartition(1), nums.repartition(7), nums.orderBy(F.rand(3))):
        assert sorted(frequency.letter_frequency(layout, "n").collect()) == base
