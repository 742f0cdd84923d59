import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from keyfold.llm import components, near_dedup
from tests.llm.rows import SCHEMA, crowded, documents, odd_documents, prose


def shingles(text):
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def classes(rows):
    """Smallest id of each document's class, from all pairs."""
    sets = {i: shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in combinations(sets, 2):
        a, b = sets[i], sets[j]
        if len(a & b) >= 0.8 * len(a | b):
            low, high = sorted((root(i), root(j)))
            parent[high] = low
    return {i: root(i) for i in sets}


def edited(text, seed, edits):
    draw, words = random.Random(seed), text.split()
    for place in draw.sample(range(len(words)), edits):
        words[place] = f"new{seed}"
    return " ".join(words)


def test_classes_are_those_of_all_pairs(spark):
    rows = [(i, prose(i % 60, 120)) for i in range(60)]
    rows += [(100 + i, edited(prose(i % 20, 120), i, 1 + i % 4)) for i in range(90)]
    # A large group of near copies of one text, and texts of fewer than five words.
    rows += [(300 + i, edited(prose(500, 150), i, 2)) for i in range(60)] + [(400, prose(500, 150))]
    rows += [(500, "one two"), (501, "One  two"), (502, "one three")]
    found = near_dedup.near_duplicates(documents(spark, rows)).collect()
    assert {r.doc_id: r.class_id for r in found} == classes(rows)
    assert sum(r.kept for r in found) == len(set(classes(rows).values()))


def test_links_within_a_large_family_of_less_similar_pages(spark):
    # Pages of one template share 79% of their shingles; every fifth has a copy that is just similar enough.
    template = prose(900, 264)
    rows = [(i, f"{template} {prose(1000 + i, 35)}") for i in range(200)]
    rows += [(1000 + i, f"{template} {prose(1000 + i, 5)} {prose(2000 + i, 30)}") for i in range(0, 200, 5)]
    expected = classes(rows)
    assert len(set(expected.values())) == 200
    found = near_dedup.near_duplicates(documents(spark, rows)).collect()
    assert {r.doc_id: r.class_id for r in found} == expected


def test_repeats_do_not_hide_what_texts_share(spark):
    rows = [(2 * i + k, f"{prose(i, 400)} " + f"{prose(2000 + 2 * i + k, 38)} " * 50) for i in range(20) for k in range(2)]
    found = near_dedup.near_duplicates(documents(spark, rows)).collect()
    assert {r.doc_id: r.class_id for r in found} == classes(rows) == {i: i - i % 2 for i, _ in rows}


def test_signatures_estimate_probability_jaccard():
    draw = np.random.default_rng(5)
    hashes = draw.integers(0, 2**63, 900, np.uint64)
    weights = draw.uniform(0.5, 4, 900)
    first, second = np.arange(600), np.arange(200, 800)
    signed = near_dedup.prob_min_hash(
        hashes[np.r_[first, second]], np.repeat([0, 1], 600), np.r_[weights[first], weights[second]], 2, 4096
    )
    a, b = np.where(np.arange(900) < 600, weights, 0), np.where((np.arange(900) >= 200) & (np.arange(900) < 800), weights, 0)
    both = np.flatnonzero((a > 0) & (b > 0))
    expected = sum(1 / np.maximum(a / a[i], b / b[i]).sum() for i in both)
    assert abs((signed[0] == signed[1]).mean() - expected) < 0.035


def test_odd_rows(spark):
    docs = odd_documents(spark)
    found = near_dedup.near_duplicates(crowded(docs)).collect()
    assert len(found) == docs.count()
    by_class = defaultdict(list)
    for r in found:
        by_class[r.class_id].append(r)
    assert all(sum(r.kept for r in rows) == 1 and len(rows) == rows[0].class_size for rows in by_class.values())
    classes_of = {r.doc_id: r.class_id for r in found if r.doc_id is not None}
    # Null and empty texts are equal; a blank one has no words to compare and stays apart.
    assert classes_of[0] == classes_of[1] == classes_of[9] == 0 and classes_of[2] == classes_of[11] == 2


def test_dropping_keeps_one_of_each_class(spark):
    docs = documents(spark, [(1, prose(1)), (2, edited(prose(1), 7, 1)), (3, prose(2))])
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 3}


@pytest.mark.parametrize("per_task", [20, components.EDGES_PER_TASK])
def test_components_of_long_chains_and_stars(spark, monkeypatch, per_task):
    monkeypatch.setattr(components, "EDGES_PER_TASK", per_task)
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7), (300, 299)]
    found = components.connected_components(spark.createDataFrame(edges, "u bigint, v bigint"))
    expected = {i: 0 for i in range(41)} | {100 + i: 100 for i in range(50)} | {299: 299, 300: 299}
    assert {r.node: r.component for r in found.collect()} == expected


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_dedup.near_duplicates(docs).count() == 0
