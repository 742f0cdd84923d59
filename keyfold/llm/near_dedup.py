"""Near-duplicate documents by ProbMinHash.

A text is a set of shingles of five words, each with a weight. Every shingle sends out
arrivals of a Poisson process whose rate is its weight; each arrival falls on one
of the signature's registers, and a register keeps the shingle that arrived first.
Two texts agree in a register with the probability Jaccard similarity of their
shingles. A shingle stops as soon as its next arrival is later than every register's
first, so most shingles send out one or two. Links are defined on plain sets, so here every
shingle weighs 1, however often a text repeats it.

Registers are grouped into bands. Texts that agree in a whole band share a bucket and
are candidates; a candidate pair is a link if the exact Jaccard similarity of the
two shingle sets reaches the threshold. The classes are the connected components of
the links.

A bucket is never expanded into all its pairs. Copies of a text enter it once. In the
first round, all texts of a bucket are compared with the one that shares most
buckets with others. As long as a bucket holds several components, each of its texts
is compared with the leading text of the next component there. Rounds go on until
one finds no new link.

What is left are buckets of texts that mostly aren't similar enough, such as pages made
from one template. There, every pair of texts in different components is ruled out or
compared. Put each text's shingles in one common order, rare ones first: two similar
texts must share one near the start, where a template's shingles don't stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.llm.components import connected_components
from keyfold.llm.documents import read_documents, text_or_empty
from keyfold.llm.pretokens import slices
from keyfold.llm.shingles import mix, weighted_shingles
from keyfold.session import cut_lineage

SIMILARITY = 0.8
BANDS = 24
BAND_REGISTERS = 5

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def prob_min_hash(
    hashes: np.ndarray, text: np.ndarray, weights: np.ndarray, texts: int, registers: int
) -> np.ndarray:
    """Signatures (``texts`` x ``registers``) of weighted elements.

    ``hashes``, ``text`` and ``weights`` describe the elements of all texts. A text
    without elements gets zeros.
    """
    best = np.full(texts * registers, np.inf)
    signature = np.zeros(texts * registers, np.uint64)
    element, owner, rate = hashes, text, weights.astype(float)
    time, sent, each = np.zeros(len(hashes)), 0, 1
    while len(element):
        # Later rounds hold few elements, so each sends twice as many arrivals.
        numbers = np.arange(sent, sent + each, dtype=np.uint64) * _GOLDEN
        drawn = mix(element[:, None] + numbers[None, :])
        waits = -np.log(((drawn >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / rate[:, None]
        arrivals = time[:, None] + np.cumsum(waits, axis=1)
        slots = owner[:, None] * registers + (mix(drawn ^ _GOLDEN) % np.uint64(registers)).astype(np.int64)
        arrivals_flat, slots = arrivals.ravel(), slots.ravel()
        np.minimum.at(best, slots, arrivals_flat)
        first = best[slots] == arrivals_flat
        signature[slots[first]] = np.repeat(element, each)[first]
        latest = best.reshape(texts, registers).max(axis=1)
        going = arrivals[:, -1] < latest[owner]
        element, owner, rate, time = element[going], owner[going], rate[going], arrivals[going, -1]
        sent, each = sent + each, min(each * 2, 256)
    return signature.reshape(texts, registers)


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One key per band of each signature, as signed 64-bit integers."""
    grouped = signature.reshape(len(signature), bands, -1)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), grouped.shape[:2]).copy()
    for k in range(grouped.shape[2]):
        keys = mix(keys * _GOLDEN + grouped[:, :, k])
    return keys.view(np.int64)


def _lists(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values))


def signatures(docs: DataFrame, bands: int = BANDS, band_registers: int = BAND_REGISTERS) -> DataFrame:
    """``doc_id``, ``text_key``, the number of distinct ``shingles`` and the ``bands`` of each row.

    A text without words has no bands.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=1 << 20):
            hashes, text, _ = weighted_shingles(batch.column("text"))
            rows = batch.num_rows
            # Links compare sets, so a shingle that repeats weighs no more than others.
            signed = prob_min_hash(hashes, text, np.ones(len(hashes)), rows, bands * band_registers)
            distinct = np.bincount(text, minlength=rows)
            keys = band_keys(signed, bands)[distinct > 0]
            edges = np.concatenate([[0], np.cumsum((distinct > 0) * bands)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), distinct, _lists(keys.ravel(), edges)],
                names=["doc_id", "text_key", "shingles", "bands"],
            )

    return _keyed(docs).mapInArrow(
        run, f"doc_id {_id_type(docs)}, text_key string, shingles bigint, bands array<bigint>"
    )


def _id_type(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows with ``text_key``, a digest that stands for the text."""
    return docs.select("doc_id", text_or_empty().alias("text")).withColumn("text_key", F.md5("text"))


def _shingle_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The distinct shingles of ``nodes`` (``node``, ``doc_id``, ``text_key``), more than once for repeated rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=1 << 20):
            hashes, text, _ = weighted_shingles(batch.column("text"))
            edges = np.searchsorted(text, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), _lists(hashes.view(np.int64), edges)], names=["node", "set"]
            )

    wanted = nodes.select("node", F.col("doc_id").alias("wanted_id"), "text_key")
    texts = _keyed(docs).join(
        wanted.withColumnRenamed("text_key", "wanted_key"),
        (F.col("text_key") == F.col("wanted_key")) & F.col("doc_id").eqNullSafe(F.col("wanted_id")),
    )
    return texts.select("node", "text").mapInArrow(run, "node bigint, set array<bigint>")


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (``u``, ``v``) whose shingle sets have at least the given Jaccard similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column("set_u"), batch.column("set_v")
            same = [
                len(np.intersect1d(x.values.to_numpy(), y.values.to_numpy(), assume_unique=True)) for x, y in zip(a, b)
            ]
            total = a.value_lengths().to_numpy() + b.value_lengths().to_numpy() - np.array(same, np.int64)
            linked = pa.array(np.array(same) >= similarity * total)
            yield batch.select(["u", "v"]).filter(linked)

    u = sets.select(F.col("node").alias("u"), F.col("set").alias("set_u"))
    v = sets.select(F.col("node").alias("v"), F.col("set").alias("set_v"))
    return pairs.join(u, "u").join(v, "v").select("u", "v", "set_u", "set_v").mapInArrow(run, "u bigint, v bigint")


def _star_pairs(buckets: DataFrame, texts: DataFrame) -> DataFrame:
    """Each text of a bucket with the one that shares most buckets with others."""
    ranked = cut_lineage(buckets.join(texts.select("node", "shingles", "company"), "node"))
    text = F.struct("node", "shingles")
    leaders = cut_lineage(
        ranked.groupBy("bucket").agg(F.max_by(text, F.struct("company", -F.col("node"))).alias("other"))
    )
    return ranked.join(leaders, "bucket").select(text.alias("text"), "other")


def _labelled(texts: DataFrame, components: DataFrame) -> DataFrame:
    """``node``, ``shingles`` and ``component`` of each text; one without links is its own component."""
    return texts.join(components, "node", "left").select(
        "node", "shingles", F.coalesce("component", "node").alias("component")
    )


def _next_pairs(buckets: DataFrame, texts: DataFrame, components: DataFrame) -> DataFrame:
    """Each text of a bucket that holds several components with the leading text of the next one there."""
    placed = cut_lineage(buckets.join(_labelled(texts, components), "node"))
    text = F.struct("node", "shingles")
    within = placed.groupBy("bucket", "component").agg(F.min(text).alias("lead"))
    around = Window.partitionBy("bucket")
    order = around.orderBy("component")
    ring = within.select(
        "bucket", "component",
        F.coalesce(F.lead("lead").over(order), F.first("lead").over(order)).alias("other"),
        F.count(F.lit(1)).over(around).alias("components"),
    )
    ring = cut_lineage(ring.filter("components > 1").drop("components"))
    return placed.join(ring, ["bucket", "component"]).select(text.alias("text"), "other")


def _remaining_pairs(
    buckets: DataFrame, texts: DataFrame, components: DataFrame, sets: DataFrame, similarity: float
) -> DataFrame:
    """All pairs (``u``, ``v``) of different components in a bucket that can have the similarity.

    Buckets of up to three texts are left out: :func:`_next_pairs` gives all their pairs.
    Similar texts of different buckets may be among the pairs too.
    """
    labelled = _labelled(texts, components)
    several = F.min("component") < F.max("component")
    mixed = (
        buckets.join(labelled, "node").groupBy("bucket")
        .agg(several.alias("several"), F.count(F.lit(1)).alias("size")).filter("several AND size > 3").select("bucket")
    )
    nodes = buckets.join(mixed, "bucket").select("node").distinct()
    held = cut_lineage(sets.join(labelled.join(nodes, "node"), "node").dropDuplicates(["node"]))
    items = held.select("node", "component", "shingles", F.explode("set").alias("shingle"))
    # Shingles of a single component come first in the order; no pair shares them.
    shared = items.groupBy("shingle").agg(several.alias("several"), F.count(F.lit(1)).alias("texts")).filter("several")
    ordered = items.join(shared, "shingle").groupBy("node", "component", "shingles").agg(
        F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("common")
    )
    # Shingles from this one on, which bound what a pair can share if it is their first common one.
    left = F.size("common") - F.col("place")
    starts = cut_lineage(
        ordered.select("*", F.posexplode("common").alias("place", "item"))
        .select("node", "component", "shingles", F.col("item.shingle").alias("shingle"), left.alias("left"))
        .filter(F.col("left") >= similarity * F.col("shingles") - 1e-6)
    )
    u, v = (starts.select("shingle", F.struct("node", "component", "shingles", "left").alias(name)) for name in "uv")
    enough = (1 + similarity) * F.least("u.left", "v.left") >= similarity * (F.col("u.shingles") + F.col("v.shingles")) - 1e-6
    return (
        u.join(v, "shingle").filter((F.col("u.component") < F.col("v.component")) & enough)
        .select(F.col("u.node").alias("u"), F.col("v.node").alias("v")).distinct()
    )


def _candidates(pairs: DataFrame, similarity: float) -> DataFrame:
    """Distinct pairs whose numbers of shingles allow the similarity."""
    sizes = F.col("text.shingles"), F.col("other.shingles")
    nodes = F.col("text.node"), F.col("other.node")
    return (
        pairs.filter((nodes[0] != nodes[1]) & (F.least(*sizes) >= similarity * F.greatest(*sizes)))
        .select(F.greatest(*nodes).alias("u"), F.least(*nodes).alias("v"))
        .distinct()
    )


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class of near-duplicates that each row of ``docs`` (``doc_id``, ``text``) is in.

    Texts are linked when the Jaccard similarity of their five-word shingles (A-Z as
    a-z, any white space) is at least ``similarity``; equal texts are always linked.
    Returns ``doc_id``, ``class_id`` (the smallest doc_id of the class), ``class_size``
    (rows) and ``kept``, true for one row of each class, which has that doc_id. Null
    text counts as empty, and texts without words are linked to equal ones only. An empty
    table gives no rows.
    """
    rows = cut_lineage(signatures(docs).withColumn("row", F.monotonically_increasing_id()))
    texts = cut_lineage(
        rows.groupBy("text_key").agg(F.min(F.struct("row", "doc_id", "shingles", "bands")).alias("t")).select("text_key", "t.*")
    ).withColumnRenamed("row", "node")
    buckets = texts.select("node", F.explode("bands").alias("bucket"))
    sizes = cut_lineage(buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1"))
    buckets = cut_lineage(buckets.join(sizes, "bucket"))
    company = buckets.groupBy("node").agg(F.sum("size").alias("company"))
    buckets = buckets.drop("size")
    shared = cut_lineage(texts.drop("bands").join(company, "node"))
    sets = cut_lineage(_shingle_sets(docs, shared))

    links = cut_lineage(_similar(_candidates(_star_pairs(buckets, shared), similarity), sets, similarity))
    components = cut_lineage(connected_components(links))
    while True:
        found = cut_lineage(_similar(_candidates(_next_pairs(buckets, shared, components), similarity), sets, similarity))
        if found.isEmpty():
            break
        links = links.unionByName(found)
        components = cut_lineage(connected_components(links))
    found = cut_lineage(_similar(_remaining_pairs(buckets, shared, components, sets, similarity), sets, similarity))
    if not found.isEmpty():
        components = cut_lineage(connected_components(links.unionByName(found)))

    labelled = cut_lineage(
        texts.select("text_key", "node").join(components, "node", "left")
        .select("text_key", F.coalesce("component", "node").alias("component"))
    )
    members = cut_lineage(rows.select("row", "doc_id", "text_key").join(labelled, "text_key"))
    # Nulls last, so that a class has a null id only if all its ids are null.
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    classes = cut_lineage(
        members.groupBy("component").agg(
            F.min_by(F.struct("doc_id", "row"), order).alias("first"), F.count(F.lit(1)).alias("class_size")
        )
    )
    return members.join(classes, "component").select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "class_size", (F.col("row") == F.col("first.row")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each class of near-duplicates, with all its columns.

    Rows that share a doc_id with a kept one of another text stay too.
    """
    kept = near_duplicates(docs, similarity).filter("kept").select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept_id"]), "left_semi")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the ``documents`` nearly repeat others, and which one of each class stays."""
    return near_duplicates(read_documents(spark, folder))
