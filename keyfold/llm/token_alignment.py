"""Which tokens of two tokenizers cover the same text, and which pairs of them often do.

One tokenizer is a byte-level BPE, the other a piece model with byte fallback. Both cut
a text where a pre-token begins, so each distinct pre-token is aligned once. The tokenizers' own
spans tell where a token ends. Where several tokens share a character, or a character is
spelled in bytes, spans are too coarse and the tokens' decoded bytes tell.

Two tokens are linked if they share a byte. How many documents hold a pair of ids linked is
counted over the whole corpus: first within blocks of texts, then between them. Each block
gets back the counts of its own pairs, so no pair, however common, gathers documents in
one place, and nothing is broadcast.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.documents import read_documents
from keyfold.llm.pretokens import FILLER, SLICE_BYTES, TOGETHER, joined_runs, pre_tokens, slices, still_held, vocabulary
from keyfold.session import cut_lineage

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Pre-tokens whose alignment a Python worker remembers before it forgets those not in the texts at
# hand (about 500 bytes each). This only saves work; it changes no result.
REMEMBERED = 150_000


class Aligned(NamedTuple):
    """The tokens of one pre-token under both tokenizers."""

    a: int = 0  # tokens of the byte-level tokenizer
    b: int = 0  # tokens of the piece model
    parts: int = 0  # runs between places where both end a token
    groups: str = ""  # ids of each such run, as a1,a2|b1;a3|b2;
    links: tuple[int, ...] = ()  # id pairs, as a * 2**32 + b
    exact: bool = False  # whether both give back its text


def refined_ends(coarse: np.ndarray, clean: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each token ends: at its ``coarse`` place if that is ``clean``, else its decoded ``sizes`` after the last clean one."""
    running = np.cumsum(sizes)
    anchor = np.maximum.accumulate(np.where(clean, np.arange(len(sizes)), -1))
    return running + np.where(anchor >= 0, coarse[anchor] - running[anchor], 0)


def _byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible characters stand for themselves, the other bytes take those from 256 on.
    """
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordAligner:
    """Alignments of distinct pre-tokens, remembered within a Python worker."""

    def __init__(self, vocabulary: str, model: bytes):
        # Spark runs one task per core; threads inside a task would compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.by_bytes = Tokenizer.from_str(vocabulary)
        self.by_bytes.encode_special_tokens = True  # such strings in a text are ordinary text
        self.by_pieces = pieces = SentencePieceProcessor(model_proto=model)
        letters = _byte_letters()
        tokens = [self.by_bytes.id_to_token(i) or "" for i in range(self.by_bytes.get_vocab_size())]
        self.a_bytes = [bytes(letters.get(c, 0) for c in token) for token in tokens]
        self.b_byte = np.array([pieces.is_byte(i) for i in range(pieces.get_piece_size())])
        self.b_bytes = [
            bytes([int(piece[1:-1], 16)]) if byte else piece.replace("▁", " ").encode()
            for piece, byte in zip(map(pieces.id_to_piece, range(len(self.b_byte))), self.b_byte)
        ]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in table]) for table in (self.a_bytes, self.b_bytes))
        self.known: dict[str, Aligned] = {}

    def __call__(self, words: list[str]) -> list[Aligned]:
        if len(self.known) > REMEMBERED:
            self.known = still_held(self.known, words)
        new = [w for w in words if w not in self.known]
        # Every run starts with a blank: that of its first word, or of one put before punctuation.
        self._align([run if run[0][0] == " " else [FILLER, *run] for run in joined_runs(new)])
        return [self.known[w] for w in words]

    def _align(self, runs: list[list[str]]) -> None:
        """Learn the words of each run, which is tokenized as one text."""
        for first in range(0, len(runs), TOGETHER):
            part = runs[first : first + TOGETHER]
            texts = ["".join(run) for run in part]
            ours = self.by_bytes.encode_batch(texts, add_special_tokens=False)
            # The piece model puts a blank before a text, so the text's own is left out.
            theirs = self.by_pieces.encode([t[1:] for t in texts], return_type="proto", num_threads=1)
            found = []
            for run, text, a, b in zip(part, texts, ours, theirs):
                raw = text.encode()
                a, b = self._by_bytes(a, text, raw), self._by_pieces(b.pieces)
                if b"".join([self.a_bytes[i] for i in a[0].tolist()]) == raw == b"".join([self.b_bytes[i] for i in b[0].tolist()]):
                    found.append((run, len(raw), a, b))
                elif sum(w != FILLER for w in run) > 1:
                    self._align([[FILLER, w][w[0] == " " :] for w in run])
                else:
                    self.known[run[-1]] = Aligned()
            if found:
                self._link(found)

    def _by_bytes(self, encoding, text: str, raw: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Ids and byte offsets of the ends of the byte-level tokens."""
        ids, spans = np.array(encoding.ids, np.int64), np.array(encoding.offsets, np.int64).reshape(-1, 2)
        if len(raw) == len(text):
            return ids, spans[:, 1]
        places = np.append(np.flatnonzero(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80), len(raw))
        clean = np.append(spans[1:, 0] >= spans[:-1, 1], True)
        return ids, refined_ends(places[spans[:, 1]], clean, self.a_sizes[ids])

    def _by_pieces(self, pieces) -> tuple[np.ndarray, np.ndarray]:
        """Ids and byte offsets of the ends of the piece model's tokens."""
        if not pieces:  # an empty text gets no blank of its own
            return np.array([self.by_pieces.piece_to_id("▁")]), np.ones(1, np.int64)
        ids, ends = np.array([(p.id, p.end) for p in pieces], np.int64).T
        return ids, refined_ends(ends + 1, ~self.b_byte[ids], self.b_sizes[ids])

    def _link(self, found: list) -> None:
        """Learn the words of tokenized runs, laid end to end."""
        words = [w for run, *_ in found for w in run]
        starts = np.cumsum([0, *[size for _, size, *_ in found]])[:-1]
        a, a_ends, b, b_ends = (
            np.concatenate([x[side][k] + (start if k else 0) for x, start in zip(found, starts)]) for side in (2, 3) for k in (0, 1)
        )
        ends = np.cumsum([len(w.encode()) for w in words])
        # Between two neighbouring ends, of either tokenizer, one token of each covers the text.
        cuts = np.union1d(a_ends, b_ends)
        links = (a[np.searchsorted(a_ends, cuts)] << 32 | b[np.searchsorted(b_ends, cuts)]).tolist()
        both = np.intersect1d(a_ends, b_ends)
        a_part, b_part = np.searchsorted(both, a_ends), np.searchsorted(both, b_ends)
        a_last, b_last = np.append(a_part[1:] > a_part[:-1], True), np.append(b_part[1:] > b_part[:-1], True)
        told = [f"{i}|" if last else f"{i}," for i, last in zip(a.tolist(), a_last.tolist())]
        told += [f"{i};" if last else f"{i}," for i, last in zip(b.tolist(), b_last.tolist())]
        order = np.argsort(np.concatenate([a_part * 2, b_part * 2 + 1]), kind="stable").tolist()
        told = [told[i] for i in order]
        edges = [np.append(0, np.searchsorted(x, ends, "right")).tolist() for x in (a_ends, b_ends, both, cuts)]
        for k, word in enumerate(words):
            (a0, a1), (b0, b1), (p0, p1), (l0, l1) = ((x[k], x[k + 1]) for x in edges)
            self.known[word] = Aligned(a1 - a0, b1 - b0, p1 - p0, "".join(told[a0 + b0 : a1 + b1]), tuple(links[l0:l1]), True)


@lru_cache(maxsize=1)
def word_aligner(vocabulary: str, model: bytes) -> WordAligner:
    """The aligner of two tokenizer files with the given contents, one per Python worker."""
    return WordAligner(vocabulary, model)


def _ragged(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(values))


_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def _block(batch: pa.RecordBatch, aligner: WordAligner, block: int) -> pa.RecordBatch:
    """A row for each text, and a last one with the id pairs that are linked in any of them.

    ``places`` point into that list of pairs; ``times`` tells how often each is linked in the text.
    """
    text, rows = batch.column("text"), batch.num_rows
    empty = pc.fill_null(pc.equal(text, ""), True)
    spaced = pc.if_else(empty, "", pc.binary_join_element_wise(" ", text, ""))
    found = pre_tokens(spaced)
    words = aligner(found.distinct)
    row = np.repeat(np.arange(rows), np.diff(found.starts))
    inexact = np.array([not w.exact for w in words], bool)
    good = np.ones(rows, bool)
    if len(words):
        good[row[inexact[found.codes]]] = False

    def total(each: list[int]) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(np.array(each, np.int64)[found.codes])]) if len(words) else np.zeros(1, np.int64)
        return np.where(good, np.diff(sums[found.starts]), 0)

    # How often each text holds each word, and from that its pairs.
    seen, often = np.unique(row[good[row]] * max(len(words), 1) + found.codes[good[row]], return_counts=True)
    owner, word = np.divmod(seen, max(len(words), 1))
    sizes = np.array([len(w.links) for w in words], np.int64)
    flat = np.fromiter((x for w in words for x in w.links), np.int64, int(sizes.sum()))
    pairs, place = np.unique(flat, return_inverse=True)
    each = sizes[word]
    taken = np.repeat((np.cumsum(sizes) - sizes)[word] - (np.cumsum(each) - each), each) + np.arange(each.sum())
    keys, back = np.unique(np.repeat(owner, each) * max(len(pairs), 1) + place[taken], return_inverse=True)
    times = np.bincount(back, weights=np.repeat(often, each), minlength=len(keys)).astype(np.int32)
    owner, place = np.divmod(keys, max(len(pairs), 1))
    edges = np.searchsorted(owner, np.arange(rows + 1))

    texts, codes = [w.groups for w in words], found.codes.tolist()
    digests = [
        hashlib.sha256("".join([texts[c] for c in codes[a:b]])[:-1].encode()).hexdigest() if ok and a < b else ""
        for a, b, ok in zip(found.starts[:-1], found.starts[1:], good)
    ]
    kinds = [[w.a for w in words], [w.b for w in words], [w.parts for w in words], sizes]
    held_by = np.bincount(place, minlength=len(pairs)).astype(np.int32)
    own = pa.RecordBatch.from_arrays(
        [pa.array(np.full(rows, block)), batch.column("doc_id"), *[pa.array(total(k)) for k in kinds], pa.array(digests),
         _ragged(place.astype(np.int32), edges), _ragged(times, edges), pa.nulls(rows, pa.list_(pa.int64())), pa.nulls(rows, pa.list_(pa.int32()))],
        names=["block", "doc_id", *_COUNTS, "groups_sha256", "places", "times", "pairs", "held_by"],
    )
    last = [None] * len(own.schema)
    last[0], last[-2], last[-1] = block, pairs, held_by
    shared = pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(last, own.schema.types)], schema=own.schema)
    return pa.Table.from_batches([own, shared]).combine_chunks().to_batches()[0]


def _sums(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """The texts of a block with what the corpus-wide counts of their linked pairs come to."""
    order = np.argsort(pairs.column("place").to_numpy())
    count, best = (pairs.column(c).to_numpy()[order] for c in ("count", "best"))
    lists = texts.column("places").combine_chunks()
    place, times = (texts.column(c).combine_chunks().flatten().to_numpy() for c in ("places", "times"))
    edges = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])

    def total(weight: np.ndarray) -> pa.Array:
        running = np.concatenate([[0], np.cumsum(times * weight)]).astype(np.int64)
        return pa.array(np.diff(running[edges]))

    kept = texts.select(["doc_id", *_COUNTS])
    sums = (total(best[place]), total(count[place])) if len(place) else (pa.array(np.zeros(len(texts), np.int64)),) * 2
    for name, values in (("n_best", sums[0]), ("count_sum", sums[1]), ("groups_sha256", texts.column("groups_sha256"))):
        kept = kept.append_column(name, values)
    return kept


def align_tokens(docs: DataFrame, vocabulary: str, model: bytes, block_bytes: int = SLICE_BYTES) -> DataFrame:
    """How the tokens of two tokenizers line up in each row of ``docs`` (``doc_id``, ``text``).

    ``vocabulary`` is a byte-level tokenizer file (A), ``model`` a piece model file (B); both read the text
    with a blank before it. Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups`` (runs of
    text between places where both end a token), ``n_links`` (pairs of an A and a B token that share a
    byte), ``n_best`` (links whose id pair is held by as many texts as any pair of its A id),
    ``count_sum`` (over the links, the number of texts that hold the id pair linked) and
    ``groups_sha256``. A text that is null or empty, or that a tokenizer doesn't give back
    exactly, has no tokens: zeros and ''. Texts are handled in blocks of ``block_bytes``. Repeated rows count as texts of their own; an
    empty table gives no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{c} bigint" for c in _COUNTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = word_aligner(vocabulary, model)
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches, limit=block_bytes)):
            yield _block(batch, aligner, first + number)

    blocks = cut_lineage(docs.select("doc_id", "text").mapInArrow(
        run, f"block bigint, doc_id {kind}, {counts}, groups_sha256 string, places array<int>, times array<int>, "
        "pairs array<bigint>, held_by array<int>"
    ))
    held = blocks.filter("pairs IS NOT NULL").select("block", F.posexplode(F.arrays_zip("pairs", "held_by")).alias("place", "x")).select(
        "block", "place", F.col("x.pairs").alias("pair"), F.col("x.held_by").alias("held_by")
    )
    counted = cut_lineage(held.groupBy("pair").agg(F.sum("held_by").alias("count")))
    most = counted.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("count").alias("most"))
    ranked = counted.join(most, F.shiftright("pair", 32) == F.col("a")).select(
        F.col("pair").alias("counted"), "count", (F.col("count") == F.col("most")).cast("int").alias("best")
    )
    told = held.join(ranked, F.col("pair") == F.col("counted")).select(
        F.col("block").alias("home"), "place", "count", "best"
    )
    texts = blocks.filter("pairs IS NULL").drop("pairs", "held_by")
    return texts.groupBy("block").cogroup(told.groupBy("home")).applyInArrow(
        _sums, f"doc_id {kind}, {counts}, n_best bigint, count_sum bigint, groups_sha256 string"
    )


def piece_model(name: str = PIECE_MODEL, folder: str | None = None) -> bytes:
    """Contents of the piece model ``name`` in ``folder`` (default: $TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies line up in each of the ``documents``."""
    return align_tokens(read_documents(spark, folder), vocabulary(BYTE_VOCABULARY, tokenizers), piece_model(PIECE_MODEL, tokenizers))
