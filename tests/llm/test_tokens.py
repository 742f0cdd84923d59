"""Token counts and packing against the tokenizer over whole texts."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from keyfold.llm import packing, pretokens, token_counts
from keyfold.llm.pretokens import vocabulary
from tests.llm.rows import SCHEMA, crowded, documents, odd_documents

TRICKY = [
    "Hello,  world!\n\n  It's   fine. don't\tstop ", " lead", "trail \n ", "a.b.c, d;e: 12,345.67 ¿qué? é à ñ.",
    "one<|endoftext|>two <|endoftext|> three<|startoftext|>.", " x 　 y   z\x85 w \x1c v", "é  ü\n ö", "A" * 500 + " " * 300 + "b",
]


def whole(name: str, texts: list[str]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]


def tricky_documents(spark):
    return odd_documents(spark).unionByName(documents(spark, list(enumerate(TRICKY, 100))))


def test_counts_are_those_of_the_whole_text(spark):
    docs = tricky_documents(spark)
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    found = token_counts.token_counts(crowded(docs), vocabulary(token_counts.VOCABULARY), limit=50).collect()
    expected = sorted(
        (str(i), len(t.encode()), len(ids), len(ids) > 50) for (i, t), ids in zip(rows, whole(token_counts.VOCABULARY, [t for _, t in rows]))
    )
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens, r.over_limit) for r in found) == expected


def test_packing_holds_every_token_once(spark):
    docs = tricky_documents(spark)
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    found = packing.pack_documents(crowded(docs), vocabulary(packing.VOCABULARY), capacity=64).collect()
    expected = []
    for (i, _), ids in zip(rows, whole(packing.VOCABULARY, [t for _, t in rows])):
        ids = [*ids, packing.END_ID]
        for piece, start in enumerate(range(0, len(ids), 64)):
            part = ids[start : start + 64]
            expected.append((str(i), piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in found) == sorted(expected)
    ends = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64


@pytest.mark.parametrize("seed", range(4))
def test_plan_places_as_best_fit_does(seed):
    draw = np.random.default_rng(seed)
    lengths = np.sort(draw.integers(1, 51, 400))[::-1]
    rooms = []
    for length in lengths:
        fits = [i for i, room in enumerate(rooms) if room >= length]
        best = min(fits, key=lambda i: rooms[i]) if fits else len(rooms)
        if not fits:
            rooms.append(50)
        rooms[best] -= length
    values, counts = np.unique(lengths, return_counts=True)
    plan = packing.best_fit_plan(dict(zip(values.tolist(), counts.tolist())), 50)
    assert plan["sequence_id"].max() < len(rooms)


def test_plan_size_depends_on_lengths_only():
    few = packing.best_fit_plan({n: 10 for n in range(1, 200)}, 256)
    many = packing.best_fit_plan({n: 10_000_000 for n in range(1, 200)}, 256)
    assert len(many) < 3 * len(few)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert token_counts.token_counts(docs, vocabulary(token_counts.VOCABULARY)).count() == 0
    assert packing.pack_documents(docs, vocabulary(packing.VOCABULARY)).count() == 0


def test_words_at_hand_are_not_tokenized_again(monkeypatch):
    monkeypatch.setattr(pretokens, "REMEMBERED", 2)
    table, asked = pretokens.PieceTable(vocabulary(packing.VOCABULARY)), []
    tokens = table._tokens
    monkeypatch.setattr(table, "_tokens", lambda words: asked.append(words) or tokens(words))
    first = table.ids([" the", " of", " house"])
    assert table.ids([" the", " of", " tree"])[:2] == first[:2]
    assert asked == [[" the", " of", " house"], [" tree"]]
    assert set(table.known) == {" the", " of", " tree"}
