"""The prefix trie against one that is built turn by turn."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyfold.llm.prefix_trie import DoubleArray, prefix_trie

TURNS = "conv_id bigint, turn bigint, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]], words=str.split) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    below, under, rows = {p[:-1] for p in members if p}, {}, []
    for path in members:
        under.setdefault(path[:1], []).append(path)
    for path, convs in members.items():
        subtree = [p for p in under[path[:1]] if p[: len(path)] == path] if path else list(members)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        rows.append((
            min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
            sum(len(p) == len(path) + 1 for p in subtree), sum(p not in below for p in subtree),
            sum((len(members[p]) - 1) * len(words(p[-1][1])) for p in subtree if p), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def made_up(draw: random.Random, count: int) -> dict[int, list[tuple[str, str]]]:
    """Chat turns made up for the test, with one opening and one whole conversation that many share."""
    said = [("user", "hello there"), ("bot", "hi"), ("user", ""), ("user", "tell me more please"), ("", "hi")]
    found = {}
    for conv in range(count):
        turns = [said[0]] * draw.choice([0, 1, 6]) + [draw.choice(said) for _ in range(draw.randrange(5))]
        found[conv * 3] = [said[0], said[1], said[3]] if conv % 3 == 0 else turns
    return found


@pytest.mark.parametrize("seed, shards", [(1, 1), (2, 7), (3, 40), (4, 7)])
def test_nodes_are_those_of_a_plain_trie(spark, seed, shards):
    conversations = made_up(random.Random(seed), 60)
    rows = [(c, i, role or None, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost")], TURNS).withColumn("shard", F.lit("x")).repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = prefix_trie(turns, ids).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((tuple(r) for r in found), key=str) == plain_trie(conversations)


def test_turns_without_a_number_come_first(spark):
    turns = spark.createDataFrame([(1, 2, "user", "b"), (1, None, "user", "a"), (2, 0, "user", "a")], TURNS)
    found = {(r.conv_id, r.depth): (r.n_convs, r.n_children) for r in prefix_trie(turns).collect()}
    assert found == {(1, 0): (2, 1), (1, 1): (2, 1), (1, 2): (1, 0)}


def test_no_conversations_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_wide_spread_children_pack_without_clashes():
    draw = np.random.default_rng(5)
    sequences = sorted({tuple(draw.choice([0, 1, 900, 5000, *range(40)], draw.integers(1, 6)).tolist()) for _ in range(3000)})
    ids, lengths = np.concatenate(sequences), np.array([len(s) for s in sequences])
    starts = np.cumsum(lengths) - lengths
    trie = DoubleArray(ids, starts, lengths)
    nodes = {}
    for sequence in sequences:
        at = np.zeros(1, np.int64)
        for depth, turn in enumerate(sequence, 1):
            at = trie.follow(at, np.array([turn]))
            assert nodes.setdefault(int(at[0]), sequence[:depth]) == sequence[:depth]
    assert len(nodes) == len({s[:d] for s in sequences for d in range(1, len(s) + 1)}) == (trie.check >= 0).sum() - 1
    assert trie.follow(np.zeros(1, np.int64), np.array([4999]))[0] == -1
