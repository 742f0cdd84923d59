"""Remove passages that repeat an earlier one, by sorting suffixes.

In a sorted suffix array, equal passages stand next to each other. An array of every
suffix would be many times larger than the text, so it is built in two steps that
together find every repeated string of ``WINDOW`` bytes:

1. Each window of 100 bytes picks an anchor inside it, the 32-byte gram with the
   smallest hash. Equal windows pick the same gram, and neighbouring windows mostly
   share theirs, so one suffix in about 35 is enough. Its windows form a unit.
   Sampled splitters deal the suffixes out by their leading bytes, and each partition is
   sorted key by key. A unit next to an equal, earlier one is a repeat with all its
   windows.
2. Units that share a gram and differ elsewhere, at the edge of a shared passage or
   around an edit, may still share some windows. A window reaches at least 34 bytes to
   the left or to the right of its gram, so only units that also agree there are opened,
   and those at the border of two partitions. Their single windows are sorted and compared
   in the same way, and equal windows across a border are matched from a table with two
   rows per partition.

Documents and places are part of the sort key, so a passage that a third of all texts
hold is spread over many partitions. Texts are shuffled only where a unit was opened or
a passage is removed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.llm.documents import read_documents, text_or_empty
from keyfold.llm.pretokens import text_bytes
from keyfold.llm.shingles import mix
from keyfold.session import cut_lineage

WINDOW = 100
GRAM = 32
SIDE = (WINDOW - GRAM) // 2  # a window reaches this far beyond its gram on one side at least
BLOCK = 1 << 19  # windows handled at once by a task

_BYTE = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 20) - 1)  # room for a place in a block
_SIDE_BITS = 12  # of the hash of what is left and right of a gram
_MOST_WAITING = 1 << 16  # units of one gram that a task compares with each other
_FILTER_BITS = 1 << 25  # of the filter for texts with units, 4 MB


class _Ranges:
    """Hashes of byte ranges of ``data``, from running sums of a polynomial."""

    _up = _down = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(_Ranges._up) <= len(data):
            for name, factor in (("_up", _BASE), ("_down", pow(_BASE, -1, 2**64))):
                powers = np.full(max(len(data) + 1, BLOCK + WINDOW), factor, np.uint64)
                powers[0] = 1
                setattr(_Ranges, name, np.multiply.accumulate(powers))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * _Ranges._up[: len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self._down[: len(self.sums)][starts])


def _leading(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as integers that sort like the bytes."""
    lead = np.zeros(len(places), np.uint64)
    for k in range(8):
        lead = (lead << np.uint64(8)) | data[places + k]
    return (lead ^ np.uint64(1 << 63)).view(np.int64)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def anchored_units(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Units of the texts that lie end to end in ``data``, block by block.

    Yields the leading bytes and hash of each unit's gram, the hash of the unit, its
    surroundings, the place of its first window in ``data``, and how many windows it has.
    The surroundings hold, from the lowest bit on, the gram's place in the first window (7
    bits) and short hashes of the ``SIDE`` bytes to its left and right.
    """
    for begin in range(0, len(data) - WINDOW + 1, BLOCK):
        part = data[begin : begin + BLOCK + WINDOW - 1]
        windows = len(part) - WINDOW + 1
        # Windows that start less than WINDOW bytes before the end of their text run over it.
        ends = offsets[1:][(offsets[1:] > begin) & (offsets[1:] < begin + windows + WINDOW)] - begin
        over = np.zeros(windows + 1, np.int64)
        np.add.at(over, np.clip(ends - WINDOW + 1, 0, windows), 1)
        np.add.at(over, np.minimum(ends, windows), -1)
        inside = np.cumsum(over)[:-1] == 0

        ranges = _Ranges(part)
        grams = len(part) - GRAM + 1
        gram = ranges.hashes(slice(0, grams), slice(GRAM, None))
        ranked = (gram & ~_PLACE) | np.arange(grams, dtype=np.uint64)
        anchor = (_sliding_min(ranked, WINDOW - GRAM + 1) & _PLACE).astype(np.int64)
        anchor[~inside] = -1
        change = np.flatnonzero(np.diff(anchor, prepend=-2))
        count = np.diff(np.append(change, windows))
        first, count = change[anchor[change] >= 0], count[anchor[change] >= 0]
        at = anchor[first]
        unit = ranges.hashes(first, first + count + WINDOW - 1)
        unit = mix(unit + (count * 128 + at - first).astype(np.uint64))
        # Bytes beyond the block count for no window that needs them.
        left = ranges.hashes(np.maximum(at - SIDE, 0), at)
        right = ranges.hashes(at + GRAM, np.minimum(at + GRAM + SIDE, len(part)))
        short = np.uint64((1 << _SIDE_BITS) - 1)
        sides = (left & short | (right & short) << np.uint64(_SIDE_BITS)).astype(np.int64)
        around = (at - first | sides << 7).astype(np.int32)
        yield _leading(part, at), gram[at].view(np.int64), unit.view(np.int64), around, first + begin, count


_SUFFIX = ["lead", "gram", "unit", "doc_id", "tag", "start", "windows", "around"]


def _suffix_schema(texts: DataFrame) -> str:
    return (
        f"lead bigint, gram bigint, unit bigint, doc_id {_id_type(texts)}, tag int, start bigint, windows int, around int"
    )


def _suffixes(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for lead, gram, unit, around, start, count in anchored_units(data, offsets):
                row = np.searchsorted(offsets, start, "right") - 1
                rows = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [lead, gram, unit, batch.column("doc_id").take(rows), batch.column("tag").take(rows),
                     start - offsets[row], count.astype(np.int32), around],
                    names=_SUFFIX,
                )

    return texts.mapInArrow(run, _suffix_schema(texts))


def _id_type(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def _opened(units: pa.RecordBatch, new_gram: np.ndarray, border: np.ndarray) -> pa.RecordBatch:
    """Those of ``units`` that may share windows, cut to these windows.

    ``new_gram`` marks where another gram starts, ``border`` the units whose gram may go on in
    another partition.
    """
    around = units.column("around").to_numpy().astype(np.int64)
    place, run = around & 127, np.cumsum(new_gram) << _SIDE_BITS
    shared = []
    for shift in (7, 7 + _SIDE_BITS):
        side = run | (around >> shift & (1 << _SIDE_BITS) - 1)
        _, inverse, count = np.unique(side, return_inverse=True, return_counts=True)
        shared.append(border | (count[inverse] > 1))
    start, windows = units.column("start").to_numpy(), units.column("windows").to_numpy()
    # The first windows reach far to the left of the gram, the last ones to the right.
    first = np.where(shared[0], 0, np.clip(place - SIDE, 0, windows))
    end = np.where(shared[1], windows, np.clip(place - SIDE + 1, 0, windows))
    end = np.where(shared[0] | shared[1], end, 0)
    cut = units.set_column(_SUFFIX.index("start"), "start", pa.array(start + first))
    cut = cut.set_column(_SUFFIX.index("windows"), "windows", pa.array((end - first).astype(np.int32)))
    return cut.filter(pa.array(end > first))


def _compared(suffixes: DataFrame) -> DataFrame:
    """Sort ``suffixes`` and keep those that repeat an earlier one or must be opened.

    ``open`` is false for a suffix whose unit equals that of the suffix before it. It is
    true for the first suffix of a unit if another unit shares its gram and one side of it, or if the
    gram is the first or last of its partition.
    """
    keys = ["lead", "gram", "unit", "doc_id", "tag", "place"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def marked(rows: pa.RecordBatch, opened: bool) -> pa.RecordBatch:
            return rows.append_column("open", pa.array(np.full(rows.num_rows, opened)))

        last = None  # gram and unit of the row before
        waiting = None  # the units of the latest gram
        border = True  # whether that gram may go on elsewhere
        for batch in batches:
            if not batch.num_rows:
                continue
            gram = np.stack([batch.column(k).to_numpy() for k in ("lead", "gram")])
            unit = batch.column("unit").to_numpy()
            before = last if last is not None else (gram[:, 0], ~unit[0])
            same_gram = (gram == np.concatenate([np.reshape(before[0], (2, 1)), gram[:, :-1]], axis=1)).all(axis=0)
            same_unit = same_gram & (unit == np.concatenate([[before[1]], unit[:-1]]))
            last = gram[:, -1], unit[-1]
            yield marked(batch.filter(pa.array(same_unit)), False)

            units, new_gram = batch.filter(pa.array(~same_unit)), ~same_gram[~same_unit]
            if waiting is not None:
                new_gram = np.concatenate([np.zeros(waiting.num_rows, bool), new_gram])
                units = pa.concat_batches([waiting, units])
            starts = np.flatnonzero(new_gram)
            if len(starts):
                done = int(starts[-1])
                first = np.arange(done) < starts[0]
                yield marked(_opened(units.slice(0, done), new_gram[:done], first & border), True)
                units, border = units.slice(done), False
            waiting = units
            if waiting.num_rows > _MOST_WAITING:
                border = True
                yield marked(_opened(waiting, np.zeros(waiting.num_rows, bool), np.ones(waiting.num_rows, bool)), True)
                waiting = waiting.slice(0, 0)
        if waiting is not None:
            yield marked(_opened(waiting, np.zeros(waiting.num_rows, bool), np.ones(waiting.num_rows, bool)), True)

    # Start and number of windows (below 128) travel as one column, in the order of the start.
    packed = suffixes.select(*keys[:-1], (F.col("start") * 128 + F.col("windows")).alias("place"), "around")
    dealt = packed.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        *keys[:-1], F.shiftright("place", 7).alias("start"), F.col("place").bitwiseAND(127).cast("int").alias("windows"), "around"
    )
    return dealt.mapInArrow(
        run, f"{_suffix_schema(suffixes)}, open boolean"
    )


def _may_have(units: DataFrame) -> Column:
    """A filter for texts that passes all with ``units`` and few others.

    Its size is fixed. With very many units it passes more texts, which only costs time.
    """
    def bit(doc_id: str = "doc_id", tag: str = "tag") -> Column:
        return F.pmod(F.xxhash64(doc_id, tag), F.lit(_FILTER_BITS)) + 1

    pieces = units.select(bit().alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")
    )
    held = np.zeros(_FILTER_BITS // 8, np.uint8)
    for row in pieces.collect():
        piece = np.frombuffer(row["bits"], np.uint8)
        held[(row["bucket"] - 1) * len(piece) :][: len(piece)] = piece

    def test(bits: pd.Series) -> pd.Series:
        place = bits.to_numpy() - 1
        return pd.Series(held[place >> 3] >> (place & 7).astype(np.uint8) & 1 > 0)

    return F.pandas_udf(test, "boolean")(bit())


def _single_windows(texts: DataFrame, units: DataFrame) -> DataFrame:
    """The windows of opened ``units`` (per text: ``opened``), each as a suffix of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, opened in enumerate(batch.column("opened").to_pylist()):
                if not opened:
                    continue
                data, _ = text_bytes(batch.column("text").slice(row, 1))
                start = np.concatenate([np.arange(u["start"], u["start"] + u["windows"]) for u in opened])
                whole = _Ranges(data).hashes(start, start + WINDOW).view(np.int64)
                ids = pa.array(np.full(len(start), row))
                yield pa.RecordBatch.from_arrays(
                    [_leading(data, start), whole, np.zeros(len(start), np.int64), batch.column("doc_id").take(ids), batch.column("tag").take(ids),
                     start, np.ones(len(start), np.int32), np.zeros(len(start), np.int32)],
                    names=_SUFFIX,
                )

    units = units.select("doc_id", "tag", "opened").filter(F.size("opened") > 0)
    texts = texts.filter(_may_have(units))
    return _with_units(texts, units).select("doc_id", "tag", "text", "opened").mapInArrow(
        run, _suffix_schema(texts)
    )


def _with_units(texts: DataFrame, units: DataFrame, how: str = "inner") -> DataFrame:
    """``texts`` with the columns of their ``units``."""
    units = units.withColumnsRenamed({"doc_id": "u_doc_id", "tag": "u_tag"})
    match = texts["doc_id"].eqNullSafe(units["u_doc_id"]) & (texts["tag"] == units["u_tag"])
    return texts.join(units, match, how).drop("u_doc_id", "u_tag")


def _across_borders(edges: DataFrame) -> DataFrame:
    """Single windows from the edges of partitions that equal an earlier one there."""
    order = Window.partitionBy("lead", "gram").orderBy("doc_id", "tag", "start")
    return edges.withColumn("place", F.row_number().over(order)).filter("place > 1").drop("place")


def _removed_runs(length: int, units: Sequence[dict]) -> list[tuple[int, int]]:
    """Maximal runs of bytes that the windows of ``units`` cover."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted((u["start"], u["start"] + u["windows"] + WINDOW - 1) for u in units):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((start, min(end, length)))
    return runs


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """What is left of each row of ``docs`` (``doc_id``, ``text``) without repeated passages.

    Removes each byte (UTF-8) covered by a string of ``WINDOW`` bytes that also starts
    earlier: in a text with a smaller doc_id, or further up in the same text. Matches stay
    within texts and may overlap. Returns ``doc_id``, ``n_bytes``, the ``removed`` runs as
    ``start`` and ``end``, and ``kept_sha256`` of the bytes left. Null text counts as
    empty; a null doc_id comes first. Rows that share a doc_id are ordered by a hash of their
    text, and repeated rows count as one text with the same result. An empty table gives no
    rows.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    # Tells apart rows that share a doc_id. Where none do, a constant keeps shuffles smaller.
    shared = not docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").isEmpty()
    texts = texts.select("doc_id", (F.hash("text") if shared else F.lit(0)).alias("tag"), "text")
    first = cut_lineage(
        _compared(_suffixes(texts)).groupBy("doc_id", "tag").agg(
            F.collect_list(F.when(~F.col("open"), F.struct("start", "windows"))).alias("repeats"),
            F.collect_list(F.when(F.col("open"), F.struct("start", "windows"))).alias("opened"),
        )
    )
    windows = cut_lineage(_compared(_single_windows(texts, first)))
    single = windows.filter("not open").select("doc_id", "tag", "start", "windows").unionByName(
        _across_borders(windows.filter("open")).select("doc_id", "tag", "start", "windows")
    )
    more = single.groupBy("doc_id", "tag").agg(F.collect_list(F.struct("start", "windows")).alias("repeats"))
    units = cut_lineage(
        first.select("doc_id", "tag", "repeats").filter(F.size("repeats") > 0).unionByName(more)
        .groupBy("doc_id", "tag").agg(F.flatten(F.collect_list("repeats")).alias("repeats"))
    )
    touched = _may_have(units)
    judged = _with_units(texts.filter(touched), units, "left").select("doc_id", "text", "repeats").unionByName(
        texts.filter(~touched).select("doc_id", "text"), allowMissingColumns=True
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            removed, digests = [], []
            for row, units in enumerate(batch.column("repeats").to_pylist()):
                own = data[offsets[row] : offsets[row + 1]]
                runs = _removed_runs(len(own), units or ())
                kept, at = sha256(), 0
                for start, end in runs:
                    kept.update(own[at:start])
                    at = end
                kept.update(own[at:])
                removed.append([{"start": a, "end": b} for a, b in runs])
                digests.append(kept.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), np.diff(offsets), pa.array(removed, _RUNS), pa.array(digests, pa.string())],
                names=["doc_id", "n_bytes", "removed", "kept_sha256"],
            )

    return judged.mapInArrow(
        run,
        f"doc_id {_id_type(docs)}, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept_sha256 string",
    )


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each of the ``documents`` repeats earlier text, and a digest of the rest."""
    lengths = F.transform("removed", lambda r: r["end"] - r["start"])
    return remove_repeated_passages(read_documents(spark, folder)).select(
        "doc_id", "n_bytes",
        F.aggregate(lengths, F.lit(0).cast("bigint"), lambda a, b: a + b).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        "kept_sha256",
    )
