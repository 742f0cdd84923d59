"""Connected components of a graph stored as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.session import cut_lineage


# Edges that a task takes, at 16 bytes each. The steps are many and short, so small graphs are kept in few tasks.
EDGES_PER_TASK = 500_000


def component_labels(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct nodes of the edges from ``u`` to ``v``, and the least node that each is connected with."""
    nodes, codes = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = codes[: len(u)], codes[len(u) :]
    label = np.arange(len(nodes))
    while True:
        ends = label[a], label[b]
        if (ends[0] == ends[1]).all():
            return nodes, nodes[label]
        np.minimum.at(label, np.maximum(*ends), np.minimum(*ends))
        while (label[label] != label).any():
            label = label[label]


def _within_a_task(edges: DataFrame) -> DataFrame:
    """Components of a graph whose edges one task takes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            found = component_labels(table.column("u").to_numpy(), table.column("v").to_numpy())
            yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), names=["node", "component"])

    return edges.coalesce(1).select("u", "v").mapInArrow(run, "node bigint, component bigint")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is connected with, for the ends of ``edges`` (``u``, ``v``).

    Alternates two steps that replace edges by edges to the least neighbour: first
    for larger neighbours, then for smaller ones. Trees become stars in a number of
    rounds that grows with the logarithm of the largest component; when every edge
    leads to the least node of its component, the work is done. Each step combines a
    node's neighbours before the shuffle, and stored tables are joined, so a node with
    very many neighbours is split over tasks. A graph of up to ``EDGES_PER_TASK`` edges
    needs no shuffle: one task gives the same result.
    """
    edges = cut_lineage(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u <> v"))
    tasks = 1 + edges.count() // EDGES_PER_TASK
    if tasks == 1:
        return _within_a_task(edges)

    def stored(df: DataFrame) -> DataFrame:
        return cut_lineage(df.coalesce(tasks))

    def with_least(some: DataFrame) -> DataFrame:
        """``some`` edges with the least of ``u`` and all its neighbours ``v`` as ``least``."""
        least = stored(some.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("least")))
        return some.join(least, "u")

    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        known = stored(with_least(both))
        if known.filter("least <> least(u, v)").isEmpty():
            break
        larger = stored(known.filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct())
        edges = stored(
            with_least(larger)
            .select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v")).filter("u <> v").distinct()
        )
    return known.select(F.col("u").alias("node"), F.col("least").alias("component")).distinct()
