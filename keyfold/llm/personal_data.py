"""Find personal data with patterns and a conditional random field.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers in their
usual form. A linear-chain conditional random field finds further ones, such as a
phone number without a country code: it labels the words of a text from their shape
(digits, dots, brackets) and from the labels next to them. It is trained in a moment on
the small table of examples below and decoded by Viterbi's algorithm for many runs of
words at once.

Only words with a digit or an at sign can be personal data here, so a run of plain words
ends a chain, and texts without such words are passed over. Nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.documents import read_documents

KINDS = ("email", "ip", "card", "phone")
LABELS = ("", *KINDS)

# Made-up sentences for training; personal data is marked with its kind.
EXAMPLES = """
write to [email ann.lee@mail.example.org] or call [phone (212) 555-0143] today
my number is [phone (020) 555-7713] and the office has [phone 555-0199-20]
phone [phone 0171 555 0123] after six
ring [phone 212-555-0188] or [phone 212.555.0177] before noon
tel [phone +44 20 5550 1234] fax [phone +1 (303) 555-0100] now
reach us on [phone (415) 555-0132] , room 12
the host [ip 10.20.30.40] answered and [ip 192.0.2.17] did not
login from [ip 203.0.113.9] at 10:30 on 2024-05-17
paid with [card 4111 1111 1111 1111] last week
card [card 5500-0000-0000-0004] expires 12/27
use [card 4012888888881881] for the order
contact [email j_smith99@example.com] about version 2.0 of the licence
mail [email info@shop-7.example.net] please
in 2019 there were 1200 people and 35 dogs
page 12 of 300 shows figure 4.2 and table 7
the price rose 3.5 percent to 1,250.00 in 2021
section 5.2.1 of version 2.0 was changed on 17.05.2024
order 4481-22 left at 09:45 with 3 boxes
token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" was removed
commit 9b0b3c6a43eb and build 20240517 passed
see chapters 1 2 3 4 and 5 on pages 10 11 12
scores were 12 14 15 17 19 21 and 22 points
from 1990 to 2005 and 2010 to 2020 it grew 10 20 30 times
the ratio 16:9 and the size 1920x1080 are common
he ran 100 m in 9.58 s and 200 m in 19.19 s
id 7536784127813050484516 is not a date
follow @someone or @else42 for more
Licensed under the Apache License, Version 2.0.
"""

_MARKED = re.compile(r"\[(email|ip|card|phone) ([^\]]+)\]")
_WORD = re.compile(r"\S+")
_TRIM = ".,;:!?|\"'<>[]{}"
_CHAIN_GAP = 2  # plain words between two others that still link them


def shape_features(word: str) -> list[str]:
    """What a word looks like, without what it says."""
    word = word.strip(_TRIM)
    digits = sum(c.isdigit() for c in word)
    if not digits and "@" not in word:
        return ["plain"]
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"\d", "0", word))
    size = next(str(most) for most in (0, 2, 3, 4, 6, 9, 12, 15, 19, len(word)) if digits <= most)
    features = [f"digits {size}", f"groups {len(re.findall('0+', shape))}"]
    features += [f"starts {shape[:1]}", f"ends {shape[-1:]}", f"shape {shape[:24]}"]
    features += [f"has {mark}" for mark in "@.-()+:/=" if mark in shape]
    return features + ["letters"] * ("a" in shape)


@dataclass(frozen=True)
class Chain:
    """A trained field: weights of features and of neighbouring labels."""

    features: dict[str, int]
    emission: np.ndarray  # feature x label
    transition: np.ndarray  # label x next label

    def scores(self, words: Sequence[str]) -> np.ndarray:
        known = ([self.features[f] for f in shape_features(w) if f in self.features] for w in words)
        return np.array([self.emission[ids].sum(axis=0) for ids in known])


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def train_chain(examples: str = EXAMPLES, steps: int = 300, rate: float = 0.1, penalty: float = 0.01) -> Chain:
    """Fit a chain to marked sentences, one a line, by gradient ascent on their likelihood."""
    sentences = []
    for line in filter(None, examples.strip().splitlines()):
        labelled, at = [], 0
        for found in [*_MARKED.finditer(line), None]:
            labelled += [(w, 0) for w in line[at : found.start() if found else None].split()]
            if found:
                labelled += [(w, LABELS.index(found[1])) for w in found[2].split()]
                at = found.end()
        sentences.append(labelled)
    length = max(map(len, sentences)) + 1
    # Shorter sentences go on with plain words.
    sentences = [s + [("and", 0)] * (length - len(s)) for s in sentences]
    names = sorted({f for s in sentences for w, _ in s for f in shape_features(w)})
    features = {name: i for i, name in enumerate(names)}
    x = np.zeros((len(sentences), length, len(names)))
    for i, sentence in enumerate(sentences):
        for j, (word, _) in enumerate(sentence):
            x[i, j, [features[f] for f in shape_features(word)]] = 1
    truth = np.eye(len(LABELS))[[[label for _, label in s] for s in sentences]]
    pairs = np.einsum("stj,stk->jk", truth[:, :-1], truth[:, 1:])

    emission, transition = np.zeros((len(names), len(LABELS))), np.zeros((len(LABELS),) * 2)
    for _ in range(steps):
        score = x @ emission
        forward, backward = np.zeros_like(score), np.zeros_like(score)
        forward[:, 0] = score[:, 0]
        for t in range(1, length):
            forward[:, t] = score[:, t] + _log_sum(forward[:, t - 1, :, None] + transition, 1)
        for t in range(length - 2, -1, -1):
            backward[:, t] = _log_sum(transition + (score[:, t + 1] + backward[:, t + 1])[:, None], 2)
        total = _log_sum(forward[:, -1], 1)[:, None, None]
        likely = np.exp(forward + backward - total)
        moves = forward[:, :-1, :, None] + transition + (score[:, 1:] + backward[:, 1:])[:, :, None]
        expected = np.exp(moves - total[..., None]).sum(axis=(0, 1))
        emission += rate * (np.einsum("stf,stk->fk", x, truth - likely) - penalty * emission)
        transition += rate * (pairs - expected - penalty * transition)
    return Chain(features, emission, transition)


def viterbi(scores: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """The best labels of many chains of one length (chains x words x labels)."""
    best, back = scores[:, 0], []
    for t in range(1, scores.shape[1]):
        ways = best[:, :, None] + transition
        back.append(ways.argmax(axis=1))
        best = ways.max(axis=1) + scores[:, t]
    labels = [best.argmax(axis=1)]
    for step in reversed(back):
        labels.append(np.take_along_axis(step, labels[-1][:, None], axis=1)[:, 0])
    return np.array(labels[::-1]).T


Span = tuple[int, str, int]  # start, kind, end

_CAN_HOLD = re.compile(r"[0-9@]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number that doesn't lead to an address isn't tried again from its second digit.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(c), 10)) for c in even)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Personal data in its usual form, in code points, by start and kind.

    Matches of a kind are leftmost and don't overlap. One that fails its check (numbers up
    to 255, 14 to 19 digits with a valid check digit, 10 to 15 digits) is dropped, and the search
    goes on behind it. The time grows with the length of the text only.
    """
    spans: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            spans.append((start, "email", end))
        at = text.find("@", max(at + 1, end))
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in found[0].split(".")):
            spans.append((found.start(), "ip", found.end()))
    for found in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", found[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((found.start(), "card", found.end()))
    for found in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGIT.sub("", found[0])) <= 15:
            spans.append((found.start(), "phone", found.end()))
    return sorted(spans, key=_order)


def _order(span: Span) -> tuple[int, int]:
    return span[0], KINDS.index(span[1])


def _chains(text: str) -> list[list[re.Match]]:
    """Runs of words around those with a digit or an at sign."""
    chains: list[list[re.Match]] = []
    gap: list[re.Match] = []
    for word in _WORD.finditer(text):
        if not _CAN_HOLD.search(word[0]):
            gap.append(word)
        elif chains and len(gap) <= _CHAIN_GAP:
            chains[-1] += [*gap, word]
            gap = []
        else:
            chains.append([word])
            gap = []
    return chains


# Digits that a number of each kind has.
_DIGIT_COUNTS = {"ip": range(4, 13), "card": range(14, 20), "phone": range(7, 16)}


def _can_be(kind: str, piece: str) -> bool:
    """Whether ``piece`` has the characters of its ``kind``: an at sign in an address, digits and no letters in a number."""
    if kind == "email":
        return "@" in piece
    return len(_NOT_DIGIT.sub("", piece)) in _DIGIT_COUNTS[kind] and not any(c.isalpha() for c in piece)


# Words that one item of a kind may have, and the digits that longer ones mostly have.
_MOST_WORDS = {"email": 1, "ip": 1, "card": 19, "phone": 15}
_USUAL_DIGITS = {"card": 16, "phone": 10}


def _items(text: str, kind: str, words: Sequence[re.Match]) -> list[Span]:
    """The single items of a ``kind`` in neighbouring ``words``.

    Cuts at word borders so that as few words as possible are left out and the items have
    about the usual number of digits. An item ends at a comma or semicolon, and holds
    at most one word that could be an item by itself.
    """

    def trimmed(first: int, last: int) -> tuple[int, int]:
        start, end = words[first].start(), words[last].end()
        start += len(text[start:end]) - len(text[start:end].lstrip(_TRIM))
        return start, start + len(text[start:end].rstrip(_TRIM))

    alone = [_can_be(kind, text[slice(*trimmed(i, i))]) for i in range(len(words))]
    # For the words from each place on: words left out, distance from the usual digits, and the first item's last word.
    best: list[tuple[int, int, int]] = [(0, 0, -1)] * (len(words) + 1)
    for i in range(len(words) - 1, -1, -1):
        best[i] = (best[i + 1][0] + 1, best[i + 1][1], -1)
        for j in range(i, min(len(words), i + _MOST_WORDS[kind])):
            if sum(alone[i : j + 1]) > 1:
                break
            piece = text[slice(*trimmed(i, j))]
            if _can_be(kind, piece):
                digits = len(_NOT_DIGIT.sub("", piece))
                off = (digits - _USUAL_DIGITS.get(kind, digits)) ** 2
                best[i] = min(best[i], (best[j + 1][0], best[j + 1][1] + off, j))
            if words[j][0][-1] in ",;":
                break
    spans, i = [], 0
    while i < len(words):
        last = best[i][2]
        if last >= 0:
            start, end = trimmed(i, last)
            spans.append((start, kind, end))
        i = max(i, last) + 1
    return spans


def chain_spans(texts: Sequence[str], chain: Chain) -> list[list[Span]]:
    """Personal data that ``chain`` sees in each text."""
    runs = [(i, run) for i, text in enumerate(texts) for run in _chains(text)]
    spans: list[list[Span]] = [[] for _ in texts]
    for _, same in groupby(sorted(runs, key=lambda r: len(r[1])), key=lambda r: len(r[1])):
        same = list(same)
        scores = np.array([chain.scores([w[0] for w in run]) for _, run in same])
        for (i, run), labels in zip(same, viterbi(scores, chain.transition)):
            for label, part in groupby(zip(labels, run), key=lambda x: x[0]):
                if label:
                    spans[i] += _items(texts[i], LABELS[label], [w for _, w in part])
    return spans


def _further(base: list[Span], more: list[Span]) -> list[Span]:
    """Those of ``more`` that overlap none of ``base``."""
    taken = sorted((start, end) for start, _, end in base)
    free, k = [], 0
    for span in sorted(more):
        while k < len(taken) and taken[k][1] <= span[0]:
            k += 1
        if k == len(taken) or taken[k][0] >= span[2]:
            free.append(span)
    return free


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32()), ("base", pa.bool_())]))


def find_personal_data(docs: DataFrame, chain: Chain | None = None) -> DataFrame:
    """Spans of personal data in each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id`` and ``spans``: ``start``, ``kind``, ``end`` (exclusive, in code points)
    and ``base``, true if a pattern found it, ordered by start, then kind. What the chain
    adds never overlaps what a pattern found. Null text counts as empty and has no spans.
    Repeated rows each give a row; an empty table gives none.
    """
    chain = chain or train_chain()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x.as_py() or "" for x in batch.column("text")]
            held = [i for i, text in enumerate(texts) if _CAN_HOLD.search(text)]
            found: list[list[dict]] = [[] for _ in texts]
            for i, more in zip(held, chain_spans([texts[i] for i in held], chain)):
                base = pattern_spans(texts[i])
                marked = [(s, True) for s in base] + [(s, False) for s in _further(base, more)]
                found[i] = [
                    {"start": s[0], "kind": s[1], "end": s[2], "base": b} for s, b in sorted(marked, key=lambda x: _order(x[0]))
                ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, _SPANS)], names=["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, spans array<struct<start: int, kind: string, end: int, base: boolean>>"
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where the ``documents`` hold personal data.

    One row per document: how many spans of each kind the patterns found, a digest of those
    (``base_sha256``) and all spans as ``kind:start:end``, comma-joined.
    """
    found = find_personal_data(read_documents(spark, folder))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
