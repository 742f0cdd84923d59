"""Cut texts into pre-tokens that a tokenizer handles independently.

A pre-token is a word together with the white space before it, or punctuation
after a word. No token of the supported tokenizers runs from a visible character
into the blank after it, nor from a letter into a full stop or comma, so
tokenizing each distinct pre-token once gives the same ids as tokenizing the
whole text. Words repeat, so this saves most of the tokenizer's work.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are handled in slices of about this many bytes, to bound memory. One
# longer text is a slice of its own.
SLICE_BYTES = 4 << 20

# Pre-tokens whose ids a Python worker remembers before it forgets those not in the texts at
# hand (about 100 bytes each). This only saves work; it changes no result.
REMEMBERED = 300_000

# Pre-tokens that are tokenized as one text, which costs less than one by one.
TOGETHER = 100

# A word put before a pre-token that continues one, such as a full stop.
FILLER = " a"

PUNCTUATION = np.isin(np.arange(256), [ord(c) for c in ".,;:!?"])


class PreTokens(NamedTuple):
    """Pre-tokens of consecutive texts, in text order."""

    codes: np.ndarray  # for each pre-token, its place in ``distinct``
    distinct: list[str]
    starts: np.ndarray  # for each text, its first pre-token; one more entry ends the last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of ``texts`` (null: empty), end to end, and the offset of each; no copy if none is null."""
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32) if len(texts) else np.zeros(1, np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in runs whose texts take about ``limit`` bytes."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(text))
        first = 0
        while first < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
            end = min(max(end, first + 1), batch.num_rows)
            yield batch.slice(first, end - first)
            first = end


def _cuts(data: np.ndarray) -> np.ndarray:
    """Places in UTF-8 ``data`` where a blank follows a visible character, or
    sentence punctuation follows an ASCII letter."""
    blanks = np.flatnonzero(data == 0x20)
    last, lead = data[blanks - 1], data[blanks - 2]
    # A visible ASCII character, or a two-byte letter from U+00C0 on.
    blanks = blanks[((last > 0x20) & (last < 0x7F)) | ((last >= 0x80) & (lead >= 0xC3) & (lead <= 0xDF))]
    marks = np.flatnonzero(PUNCTUATION[data])
    letter = data[marks - 1] | 0x20
    return np.concatenate([blanks, marks[(letter >= ord("a")) & (letter <= ord("z"))]])


def pre_tokens(texts: pa.Array) -> PreTokens:
    """Pre-tokens of ``texts``; an empty text has none."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return PreTokens(np.zeros(0, np.int64), [], np.zeros(len(offsets), np.int64))
    cut = np.zeros(len(data), bool)
    cut[_cuts(data)] = True
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    places = np.flatnonzero(cut)
    edges = np.append(places, len(data)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(places), pa.py_buffer(edges), pa.py_buffer(data)).dictionary_encode()
    return PreTokens(words.indices.to_numpy(), words.dictionary.to_pylist(), np.searchsorted(places, offsets))


def _joins(word: str) -> bool:
    """Whether ``word`` is cut alike within a longer text, which some words at a text's start or end are not."""
    starts = word[0] == " " or word[0] in ".,;:!?"
    return starts and ("!" <= word[-1] <= "~" or "À" <= word[-1] < "\u0800")


def joined_runs(words: list[str]) -> list[list[str]]:
    """``words`` in runs that are cut at the same places when they are joined to one text.

    Punctuation gets a word before it (``FILLER``), as it has in texts.
    """
    joining = [(w,) if w[0] == " " else (FILLER, w) for w in words if _joins(w)]
    runs = [[w for some in joining[i : i + TOGETHER] for w in some] for i in range(0, len(joining), TOGETHER)]
    return [*runs, *[[w] for w in words if not _joins(w)]]


def vocabulary(name: str, folder: str | None = None) -> str:
    """Contents of the tokenizer file ``name`` in ``folder`` (default: $TOKENIZER_DIR).

    Read where the job is planned and sent to the tasks, so executors need no
    copy of the file; a vocabulary is a few MB however large the corpus is.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def still_held(known: dict, words: list[str]) -> dict:
    """What is ``known`` of ``words``; frequent words are in most texts and so aren't learnt again."""
    return {word: known[word] for word in words if word in known}


class PieceTable:
    """Token ids of distinct pre-tokens, remembered within a Python worker."""

    def __init__(self, contents: str):
        # Spark runs one task per core; threads inside a task would compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(contents)
        self.known: dict[str, bytes] = {}
        self.pieces: dict[str, int] = {}

    def counts(self, distinct: list[str]) -> np.ndarray:
        """The number of tokens of each pre-token; their ids aren't kept."""
        if len(self.pieces) > REMEMBERED:
            self.pieces = still_held(self.pieces, distinct)
        new = [word for word in distinct if word not in self.pieces]
        self.pieces.update((word, last - first) for word, _, first, last in self._tokens(new))
        return np.array([self.pieces[word] for word in distinct], np.int64)

    def ids(self, distinct: list[str]) -> list[bytes]:
        """The ids of each pre-token, as little-endian 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known = still_held(self.known, distinct)
        new = [word for word in distinct if word not in self.known]
        of_run, as_bytes = None, b""
        for word, ids, first, last in self._tokens(new):
            if ids is not of_run:
                of_run, as_bytes = ids, np.array(ids, "<u4").tobytes()
            self.known[word] = as_bytes[4 * first : 4 * last]
        return [self.known[word] for word in distinct]

    def _tokens(self, words: list[str]) -> Iterator[tuple[str, list[int], int, int]]:
        """Each of ``words``, the ids of the run it is in, and where its own begin and end."""
        runs = joined_runs(words)
        for first in range(0, len(runs), TOGETHER):
            part = runs[first : first + TOGETHER]
            found = self.tokenizer.encode_batch(["".join(run) for run in part], add_special_tokens=False)
            for run, tokens in zip(part, found):
                starts = np.array(tokens.offsets, np.int64).reshape(-1, 2)[:, 0]
                edges = np.searchsorted(starts, np.cumsum([0, *map(len, run)])).tolist()
                edges[-1] = len(starts)
                ids = tokens.ids
                yield from ((word, ids, first, last) for word, first, last in zip(run, edges, edges[1:]))


@lru_cache(maxsize=2)
def piece_table(contents: str) -> PieceTable:
    """The table for the tokenizer file with the given contents, one per Python worker."""
    return PieceTable(contents)
