"""Pack documents into fixed-length training sequences by best fit.

Best fit decreasing looks only at lengths, and a piece is at most one sequence
long. So the plan is made from a histogram with one count per length, whatever
the number of documents: counts of equal pieces are placed into counts of
equal gaps. Each run of the plan says where the pieces of one length with ranks
from a to b go. The pieces are then ranked within their length and look up
their slot by (length, rank).

Ranks come from a range partition on (length, document), so a length that a
large group of copies shares is spread over many tasks.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.documents import read_documents
from keyfold.llm.pretokens import piece_table, pre_tokens, slices, vocabulary
from keyfold.operators.ranking import ordered_positions
from keyfold.session import cut_lineage

VOCABULARY = "word_bpe_49k.json"
CAPACITY = 4096
END_ID = 1

PLAN_COLUMNS = ("length", "first_rank", "per_sequence", "sequence_id", "offset")


def best_fit_plan(histogram: Mapping[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Slots for ``histogram`` (length: number of pieces) by best fit decreasing.

    A row places the pieces of ``length`` with ranks (from 0) ``first_rank`` up to
    the next row's: ``per_sequence`` of them side by side in each sequence from
    ``sequence_id`` on, the first at ``offset``. Its rows depend on the number of
    distinct lengths, not of pieces.
    """
    plan: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # room left: runs of (first sequence, how many)
    rooms: list[int] = []  # the keys of gaps in order
    opened = 0

    def leave(room: int, first: int, how_many: int) -> None:
        if room and how_many:
            if room not in gaps:
                gaps[room] = []
                insort(rooms, room)
            gaps[room].append((first, how_many))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, how_many = gaps[room].pop()
                if not gaps[room]:
                    del gaps[room], rooms[at]
            else:
                room, first = capacity, opened
                how_many = -(-left // (capacity // length))
                opened += how_many
            # A gap that took one piece is the tightest for the next, until none fits.
            fit = room // length
            filled = min(how_many, left // fit)
            taken, used = (fit, filled) if filled else (left, 1)
            plan.append((length, rank, taken, first, capacity - room))
            leave(room - taken * length, first, used)
            leave(room, first + used, how_many - used)
            rank, left = rank + taken * used, left - taken * used
    return pd.DataFrame(plan, columns=PLAN_COLUMNS, dtype="int64")


def tokenized_pieces(docs: DataFrame, contents: str, capacity: int = CAPACITY) -> DataFrame:
    """The documents as token runs of at most ``capacity``: ``doc_id``, ``piece``,
    ``start``, ``length`` and ``ids_crc32`` of the little-endian 32-bit ids.

    A document is its tokenizer ids and an end id. A null or empty text is the end
    id alone. Only documents longer than ``capacity`` have several pieces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(contents)
        for batch in slices(batches):
            found = pre_tokens(batch.column("text"))
            ids = table.ids(found.distinct)
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            known = np.frombuffer(b"".join(ids), "<u4")
            first = np.cumsum(sizes) - sizes
            each = sizes[found.codes] if len(ids) else np.zeros(0, np.int64)
            ends = np.concatenate([[0], np.cumsum(each)])
            all_ids = known[np.repeat(first[found.codes] - ends[:-1], each) + np.arange(ends[-1])] if len(ids) else known
            bounds = ends[found.starts]
            out: list[tuple[int, int, int, int, int]] = []
            for row in range(batch.num_rows):
                own = np.append(all_ids[bounds[row] : bounds[row + 1]], np.array([END_ID], "<u4"))
                for piece, start in enumerate(range(0, len(own), capacity)):
                    part = own[start : start + capacity]
                    out.append((row, piece, start, len(part), zlib.crc32(part.tobytes())))
            row, piece, start, length, crc = np.array(out, np.int64).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), piece.astype(np.int32), start, length, crc],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id``, ``piece``, ``length``, ...).

    Every piece gets a place, and the pieces of a sequence follow each other
    without gaps from offset 0. Repeated rows are packed once each.
    """
    ranked = ordered_positions(pieces, ["doc_id", "piece"], partition_by=["length"], position="rank")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = best_fit_plan(counts, capacity)
    # One sortable key per run, for a binary search by (length, rank).
    keys = (plan["length"].to_numpy() << 48) + plan["first_rank"].to_numpy()
    order = np.argsort(keys)
    keys, plan = keys[order], plan.iloc[order].reset_index(drop=True)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rank = batch.pop("rank").to_numpy() - 1
            run = plan.iloc[np.searchsorted(keys, (batch["length"].to_numpy() << 48) + rank, "right") - 1]
            nth = rank - run["first_rank"].to_numpy()
            per_sequence = run["per_sequence"].to_numpy()
            batch["sequence_id"] = run["sequence_id"].to_numpy() + nth // per_sequence
            batch["offset"] = run["offset"].to_numpy() + nth % per_sequence * batch["length"].to_numpy()
            yield batch

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInPandas(place, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, contents: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and pack them into sequences of ``capacity`` ids.

    One row per piece; an empty table gives none.
    """
    return pack_pieces(cut_lineage(tokenized_pieces(docs, contents, capacity)), capacity)


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The place of each of the ``documents`` in the packed training sequences."""
    return pack_documents(read_documents(spark, folder), vocabulary(VOCABULARY, tokenizers))
