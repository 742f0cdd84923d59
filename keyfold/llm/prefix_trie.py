"""A trie over conversations: which openings they share, and what sharing them saves.

Every distinct sequence of first turns is a node. Conversations are put in order of
their turns and cut into shards, so that a shard holds neighbouring prefixes and an
opening that a third of all conversations share is spread over many shards. Each
shard packs its own double-array trie over dense turn ids: the child of node ``s``
by turn ``c`` is at ``BASE[s] + c``, and ``CHECK`` names its parent there.
Traversing it gives the shard's nodes.

Only prefixes of a shard's first or last conversation can go on in the next shard.
A shard knows how many turns it has in common with its neighbours, so it counts such
an upper node's own turns, children and leaves in one place only. What shards say of an
upper node then adds up, in one aggregation whatever the depth of the trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyfold.llm.documents import count_words, text_or_empty
from keyfold.session import cut_lineage

# A turn within a path: its number of words in 4 bytes, then 16 bytes of a digest of role and text.
TURN_BYTES = 20

_NODES = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string, shard int, node binary, parent binary, ends binary"
)
_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_COLUMNS = [column.split()[0] for column in _NODES.split(", ")]
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path``, the digests of its turns end to end, of each conversation.

    Texts are digested where they are read and never shuffled.
    """
    role, text = text_or_empty("role"), text_or_empty("text")
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text), 256)
    turn = F.concat(F.lpad(F.hex(count_words(text)), 8, "0"), F.substring(digest, 1, 32))
    rows = turns.select("conv_id", F.struct(F.col("turn"), turn.alias("digest")).alias("item"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    items = F.sort_array(F.collect_list("item"))
    return rows.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(
        F.unhex(F.array_join(F.transform(items, lambda x: x["digest"]), "")).alias("path")
    )


def _common_turns(a: bytes | None, b: bytes | None) -> int:
    """Turns that two paths have in common from the start; -1 if one of them is missing."""
    if a is None or b is None:
        return -1
    size = min(len(a), len(b))
    differ = np.flatnonzero(np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size))
    return int(differ[0] if len(differ) else size) // TURN_BYTES


class DoubleArray:
    """A double-array trie over sorted sequences of dense ids, packed one depth at a time.

    Slot 0 is the root. A slot is free while its ``check`` is negative.
    """

    def __init__(self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.base = np.zeros(1, np.int64)
        self.check = np.zeros(1, np.int64)
        self.free = 1  # every slot before this one is taken
        at = np.zeros(len(starts), np.int64)
        for depth in range(int(lengths.max(initial=0))):
            going = np.flatnonzero(lengths > depth)
            parents, turns = at[going], ids[starts[going] + depth]
            # In sorted order, equal children stand next to each other.
            new = np.append(True, (parents[1:] != parents[:-1]) | (turns[1:] != turns[:-1]))
            self._place(parents[new], turns[new])
            at[going] = self.base[parents] + turns

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size - len(self.check), len(self.check))
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1))

    def _place(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Give each parent a base at which the slots of all its ``turns`` are free."""
        first = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        sizes = np.diff(np.append(first, len(parents)))
        for begin, size in zip(first[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            own = turns[begin : begin + size]
            gaps = own - own.min()
            slot, width, fits = self.free, 64, np.zeros(0, np.int64)
            while not len(fits):
                self._grow(slot + width + int(gaps.max()) + 1)
                fits = np.arange(slot, slot + width)
                for gap in gaps:
                    fits = fits[self.check[fits + gap] < 0]
                    if not len(fits):
                        break
                slot, width = slot + width, width * 2
            self.check[fits[0] + gaps] = parents[begin]
            self.base[parents[begin]] = fits[0] - own.min()
            self._skip_taken()
        # Single children fill the slots that are left.
        single = first[sizes == 1]
        slots = self.free + np.flatnonzero(self.check[self.free :] < 0)[: len(single)]
        if len(slots) < len(single):
            size = len(self.check)
            self._grow(size + len(single) - len(slots))
            slots = np.append(slots, np.arange(size, size + len(single) - len(slots)))
        self.check[slots] = parents[single]
        self.base[parents[single]] = slots - turns[single]
        self._skip_taken()

    def _skip_taken(self) -> None:
        while self.free < len(self.check) and self.check[self.free] >= 0:
            taken = self.check[self.free : self.free + 4096] >= 0
            self.free += len(taken) if taken.all() else int(np.argmin(taken))

    def follow(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The children of ``nodes`` by ``turns``; -1 where there is none."""
        to = self.base[nodes] + turns
        inside = (to > 0) & (to < len(self.check))
        return np.where(inside & (self.check[np.where(inside, to, 0)] == nodes), to, -1)


def _prefix_names(path: bytes, depth: int) -> list[bytes]:
    """A digest of each of the first prefixes of ``path``, from the empty one to that of ``depth`` turns."""
    running, names = hashlib.sha256(), []
    for place in range(depth + 1):
        names.append(running.digest()[:16])
        running.update(path[place * TURN_BYTES : (place + 1) * TURN_BYTES])
    return names


def _joined(ids: np.ndarray) -> bytes:
    return ",".join(map(str, ids.tolist())).encode()


def _dense_ids(paths: list[bytes], starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A dense id for each turn of ``paths``, and each id's number of words.

    Ids follow the depth, so a node's children mostly get neighbouring ones and pack well.
    """
    depth = np.arange(lengths.sum()) - np.repeat(starts, lengths)
    by_depth = np.argsort(depth, kind="stable")
    turns = np.frombuffer(b"".join(paths), f"V{TURN_BYTES}")[by_depth].tobytes()
    kind = pa.binary(TURN_BYTES)
    found = pa.FixedSizeBinaryArray.from_buffers(kind, len(depth), [None, pa.py_buffer(turns)]).dictionary_encode()
    ids = np.empty(len(depth), np.int64)
    ids[by_depth] = found.indices.to_numpy()
    return ids, np.frombuffer(b"".join(x[:4] for x in found.dictionary.to_pylist()), ">u4").astype(np.int64)


def shard_nodes(convs: np.ndarray, paths: list[bytes], shard: int, before: int, after: int) -> pa.RecordBatch:
    """The nodes of one shard of conversations, which are sorted by path and id.

    ``before`` and ``after`` are the turns that its first and last path have in common
    with the neighbouring shards (-1: none there). Nodes that go on there get a name
    (``node``), and only this shard's part of every count.
    """
    lengths = np.array([len(p) for p in paths], np.int64) // TURN_BYTES
    starts = np.cumsum(lengths) - lengths
    ids, words = _dense_ids(paths, starts, lengths)
    trie = DoubleArray(ids, starts, lengths)
    size = len(trie.check)
    least, members, level, node_words = (np.zeros(size, np.int64) for _ in range(4))
    least[0], members[0] = convs.min(), len(convs)
    at = np.zeros(len(convs), np.int64)
    levels = [np.zeros(1, np.int64)]
    # Whether a conversation is the start of the next one, which then stands right after it.
    goes_on = np.append(lengths[:-1] == 0, after == lengths[-1])
    for depth in range(1, int(lengths.max(initial=0)) + 1):
        going = np.flatnonzero(lengths >= depth)
        turns = ids[starts[going] + depth - 1]
        at[going] = nodes = trie.follow(at[going], turns)
        first = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1]))
        own = nodes[first]
        least[own] = np.minimum.reduceat(convs[going], first)
        members[own] = np.diff(np.append(first, len(nodes)))
        level[own], node_words[own] = depth, words[turns[first]]
        levels.append(own)
        ended = going[lengths[going] == depth]
        ended = ended[ended < len(convs) - 1]
        goes_on[ended] = at[ended] == at[ended + 1]

    def along(row: int, turns: int) -> np.ndarray:
        """The nodes down to depth ``turns`` on the path of ``row``; none if it is negative."""
        found = [0][: turns + 1]
        for turn in ids[starts[row] : starts[row] + max(turns, 0)]:
            found.append(int(trie.base[found[-1]] + turn))
        return np.array(found, np.int64)

    left, right = along(0, before), along(len(convs) - 1, after)
    new = np.ones(size, np.int64)
    new[left] = 0
    children, leaves, saved = np.zeros(size, np.int64), np.zeros(size, np.int64), (members - new) * node_words
    leaves[at[~goes_on]] = 1
    for own in reversed(levels[1:]):
        np.add.at(children, trie.check[own], new[own])
        np.add.at(leaves, trie.check[own], leaves[own])
        np.add.at(saved, trie.check[own], saved[own])

    names: dict[int, bytes] = {}
    for row, shared in ((0, left), (-1, right)):
        names.update(zip(shared.tolist(), _prefix_names(paths[row], len(shared) - 1)))
    ends = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    ending = {int(at[a]): _joined(convs[a:b]) for a, b in zip(ends, np.append(ends[1:], len(convs)))}
    nodes = np.concatenate(levels)
    above = trie.check[nodes]
    alone = [int(n) not in names for n in nodes]
    parents = [None if n == 0 else names.get(int(p)) for n, p in zip(nodes, above)]
    closed = np.array([n != 0 and int(p) not in names for n, p in zip(nodes, above)])
    digests = [hashlib.sha256(ending[n]).hexdigest() if a and n in ending else None for n, a in zip(nodes.tolist(), alone)]
    columns = [
        least[nodes], level[nodes], pa.array(least[above], mask=~closed), members[nodes], children[nodes], leaves[nodes],
        saved[nodes], pa.array(digests, pa.string()), pa.array(np.full(len(nodes), shard, np.int32)),
        pa.array([names.get(n) for n in nodes.tolist()], pa.binary()), pa.array(parents, pa.binary()),
        pa.array([ending.get(n) if n in names else None for n in nodes.tolist()], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=_COLUMNS)


def _sorted_shards(paths: DataFrame) -> tuple[DataFrame, dict[int, tuple[int, int]]]:
    """``paths`` in order, cut into shards, and what each shard has in common with its neighbours.

    Two small numbers for each shard come to the driver, never a path.
    """
    order = ["path", "conv_id"]
    ordered = cut_lineage(paths.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("shard", F.spark_partition_id()))
    ends = ordered.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    # One row per shard.
    by_shard = Window.orderBy("shard")
    around = ends.select("shard", "first", "last", F.lag("last").over(by_shard).alias("left"), F.lead("first").over(by_shard).alias("right"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, first, last, left, right = (c.to_pylist() for c in batch.columns)
            before, after = list(map(_common_turns, left, first)), list(map(_common_turns, last, right))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int32()) for x in (shard, before, after)], names=["shard", "before", "after"])

    found = around.mapInArrow(compare, "shard int, before int, after int").collect()
    return ordered, {r["shard"]: (r["before"], r["after"]) for r in found}


def _ends_of_upper_nodes(parts: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256`` of the conversations that end there, read as a stream in order of their ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, running = None, None
        done: list[tuple[bytes, str]] = []
        for batch in batches:
            for node, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
                if node != name:
                    if name is not None:
                        done.append((name, running.hexdigest()))
                    name, running = node, hashlib.sha256(ends)
                else:
                    running.update(b"," + ends)
        if name is not None:
            done.append((name, running.hexdigest()))
        nodes, digests = zip(*done) if done else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], names=["node", "ends_sha256"])

    ordered = parts.filter("ends IS NOT NULL").repartition("node").sortWithinPartitions("node", "shard")
    return ordered.select("node", "ends").mapInArrow(run, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A conversation's turns are ordered by ``turn``, null first, ties by a digest of the turn.
    Null role or text counts as empty. ``conversations`` (``conv_id``) may name ones without turns, which
    belong to the root. Rows without a conv_id belong to no conversation and are left out;
    without any conversation there are no rows.

    Returns ``conv_id`` (the smallest of the conversations that start this way), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in the
    subtree), ``saved_tokens`` (words that needn't be read again in the subtree when each node is read once)
    and ``ends_sha256`` of the comma-joined ids that end here.
    """
    ordered, common = _sorted_shards(conversation_paths(turns, conversations))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            shard = table.column("shard")[0].as_py()
            yield shard_nodes(table.column("conv_id").to_numpy(), table.column("path").to_pylist(), shard, *common[shard])

    found = cut_lineage(ordered.mapInArrow(run, _NODES))
    parts = found.filter("node IS NOT NULL")
    upper = parts.groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in _COUNTS])
    upper = cut_lineage(upper.join(_ends_of_upper_nodes(parts), "node", "left"))
    names = upper.select(F.col("node").alias("name"), F.col("conv_id").alias("above"))
    # Children look their upper parent up within their shard, so none has too many.
    near = parts.select("node", F.col("shard").alias("near")).join(names, F.col("node") == F.col("name")).select("near", "name", "above")
    below = found.filter("node IS NULL AND parent IS NOT NULL").join(
        near, (F.col("shard") == F.col("near")) & (F.col("parent") == F.col("name"))
    )
    columns = ["conv_id", "depth", "parent_conv_id", *_COUNTS, F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256")]
    return (
        found.filter("node IS NULL AND parent IS NULL").select(*columns)
        .unionByName(below.withColumn("parent_conv_id", F.col("above")).select(*columns))
        .unionByName(upper.join(names, F.col("parent") == F.col("name"), "left").withColumn("parent_conv_id", F.col("above")).select(*columns))
    )
