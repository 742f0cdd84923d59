"""Ordered folds: recorded subtraction results, exact positions against a
brute-force numbering, and independence from the physical layout."""

import random

import pytest
from pyspark.sql import functions as F

from keyfold.operators import folding
from keyfold.operators.ranking import exclusive_running_min, ordered_positions
from keyfold.sources.generated import integers
from keyfold.sources.tables import read_table

FIVE = [(1, 0, 10), (2, 0, 20), (3, 0, 30), (4, 0, 40), (5, 0, 50)]


@pytest.mark.parametrize("p, expected", [(1, -130), (2, 50), (4, -30), (6, -130)])
def test_five_values(spark, p, expected):
    df = spark.createDataFrame(FIVE, "ord long, key long, value long")
    assert folding.segmented_fold(df, "key", "value", ["ord"], p).first().result == expected


RANGE_FOLDS = {
    10: {1: -53, 2: 15, 4: 17, 8: -23, 16: -53},
    100: {1: -5048, 2: 2400, 4: 4096, 8: 4186, 16: 3492},
    1000: {1: -500498, 2: 249000, 4: 434746, 8: 477738, 16: 481574},
}


@pytest.mark.parametrize("n", sorted(RANGE_FOLDS))
def test_range_folds_by_ranking(spark, n):
    ints = integers(spark, n, 3).withColumn("k", F.lit(1)).withColumn("ord", F.col("n"))
    got = folding.segmented_fold(ints, "k", "n", ["ord"], [1, 2, 4, 8, 16])
    assert {r.segments: r.result for r in got.collect()} == RANGE_FOLDS[n]


def test_subtract_fold_closed_form(spark):
    df = spark.createDataFrame(FIVE + [(6, 1, None), (7, 2, 9)], "ord long, key long, value long")
    got = {r.key: r.result for r in folding.subtract_fold(df, "key", "value", ["ord"]).collect()}
    assert got == {0: -130, 1: None, 2: 9}


def _brute_positions(rows, key_idx, order_idx):
    groups = {}
    for r in rows:
        groups.setdefault(r[key_idx], []).append(r)
    out = {}
    for k, members in groups.items():
        members.sort(key=lambda r: tuple((x is not None, x) for x in (r[i] for i in order_idx)))
        for i, r in enumerate(members, 1):
            out.setdefault(r, []).append(i)
    return out


def test_positions_match_brute_force_with_hot_key(spark):
    rng = random.Random(7)
    # Made-up rows: one hot key holding half the rows, ties and a null key.
    rows = [(("hot" if rng.random() < 0.5 else rng.choice(["a", "b", None])), rng.randint(0, 50), i)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "key string, ord long, id long").repartition(6)
    got = ordered_positions(df, ["ord", "id"], partition_by=["key"], group_size="m").collect()
    expected = _brute_positions(rows, 0, (1, 2))
    sizes = {}
    for r in rows:
        sizes[r[0]] = sizes.get(r[0], 0) + 1
    for r in got:
        assert r.position in expected[(r.key, r.ord, r.id)]
        assert r.m == sizes[r.key]
    assert len(got) == len(rows)


def test_global_positions_are_a_permutation(spark, small):
    words = read_table(spark, small, "words")
    pos = ordered_positions(words, ["word", "word_id"])
    n = words.count()
    agg = pos.agg(F.min("position"), F.max("position"), F.countDistinct("position")).first()
    assert tuple(agg) == (1, n, n)


def test_running_min_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["x", "y", "x", "x"]), i, rng.randint(0, 1000)) for i in range(2000)]
    df = spark.createDataFrame(rows, "key string, seq long, t long").repartition(5)
    got = {(r.key, r.seq): r.prior for r in exclusive_running_min(df, "t", [F.col("seq").desc()], ["key"], "prior").collect()}
    for key in ("x", "y"):
        members = sorted((r for r in rows if r[0] == key), key=lambda r: -r[1])
        best = None
        for r in members:
            assert got[(key, r[1])] == best
            best = r[2] if best is None else min(best, r[2])


def test_layout_does_not_change_folds(spark, odd):
    pairs = read_table(spark, odd, "keyed_pairs")
    base = sorted(folding.partition_sensitivity(pairs, "key", "value", ["ord"]).collect(), key=repr)
    for layout in (pairs.repartition(1), pairs.repartition(7), pairs.orderBy(F.rand(11))):
        again = folding.partition_sensitivity(layout, "key", "value", ["ord"])
        assert sorted(again.collect(), key=repr) == base


def test_order_audit(spark):
    df = spark.createDataFrame([(1, "a", 10), (2, "a", 20), (3, "a", 30), (1, "b", 5)], "ord long, key string, value long")
    got = {(r.key, r.reducer): (r.forward, r.backward, r.stable)
           for r in folding.reducer_order_audit(df, "key", "value", ["ord"]).collect()}
    assert got[("a", "subtract")] == (-40, 0, False)
    assert got[("a", "sum")] == (60, 60, True)
    assert got[("a", "first")] == (10, 30, False)
    assert got[("b", "last")] == (5, 5, True)
