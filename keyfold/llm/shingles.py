"""Word and shingle hashes of many texts at once, as numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from keyfold.llm.pretokens import text_bytes

SHINGLE_WORDS = 5

_RANDOM = np.random.default_rng(7)
_BYTE = _RANDOM.integers(1, 2**63, 256, np.uint64)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(count: int) -> np.ndarray:
    powers = np.full(count, _STEP)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of ``texts`` (A-Z as a-z), and the first word of each text, with the end."""
    data, offsets = text_bytes(texts)
    solid = ~_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    starts = offsets[:-1][np.diff(offsets) > 0]
    first[starts] = solid[starts]
    places = np.flatnonzero(first)
    edges = np.searchsorted(places, offsets)
    if not len(places):
        return np.zeros(0, np.uint64), edges
    letters = np.flatnonzero(solid)
    # Place of each word among the visible bytes, and of each byte in its word.
    begin = np.searchsorted(letters, places)
    lengths = np.diff(np.append(begin, len(letters)))
    inside = np.arange(len(letters)) - np.repeat(begin, lengths)
    weighted = _BYTE[data[letters]] * _powers(int(lengths.max()))[inside]
    return mix(np.add.reduceat(weighted, begin)), edges


def shingle_hashes(texts: pa.Array, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words, and the text each is from.

    A text with fewer words has one shingle of them all, and one without words has
    none.
    """
    hashes, edges = word_hashes(texts)
    sizes = np.diff(edges)
    text = np.repeat(np.arange(len(sizes)), sizes)
    padded = np.append(hashes, np.zeros(words - 1, np.uint64))
    place = np.arange(len(hashes))
    joined = np.zeros(len(hashes), np.uint64)
    ends = np.repeat(edges[1:], sizes)
    for k in range(words):
        inside = place + k < ends
        joined = joined * _STEP + np.where(inside, padded[k : k + len(hashes)], np.uint64(k + 1))
    whole = (place + words <= ends) | (place == np.repeat(edges[:-1], sizes))
    return mix(joined[whole]), text[whole]


def weighted_shingles(texts: pa.Array, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: hash, text and how often it occurs there, ordered by text and hash."""
    hashes, text = shingle_hashes(texts, words)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    places = np.flatnonzero(new)
    return hashes[places], text[places], np.diff(np.append(places, len(hashes)))
