"""All names, addresses and numbers here are made up for the tests."""

import re
import time

import numpy as np
import pytest

from keyfold.llm import personal_data
from tests.llm.rows import SCHEMA, crowded, documents, odd_documents

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

TEXTS = [
    "é a.b@c.de, x@y, @z.com me@@host.org a@b.c@d.e 34@mail7.example.com.",
    "1.2.3.4.5.6.7.8 256.1.1.1 010.020.030.040 1.2.3 9.9.9.9",
    "4111 1111 1111 1111 4111-1111-1111-1112 4012888888881881 1 2",
    "+1 (017) 555-7713 +44 20 5550 1234. +12 +1-2 +(0)12345678901 ++49 170 1234567",
    "+1 4111 1111 1111 1111 and 10.0.0.1@example.org",
]


def plain(text):
    spans = [(m.start(), 0, "email", m.end()) for m in EMAIL.finditer(text)]
    spans += [(m.start(), 1, "ip", m.end()) for m in IP.finditer(text) if all(int(x) < 256 for x in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        total = sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits)))
        if 14 <= len(digits) <= 19 and total % 10 == 0:
            spans.append((m.start(), 2, "card", m.end()))
    spans += [(m.start(), 3, "phone", m.end()) for m in PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return [(s, kind, e) for s, _, kind, e in sorted(spans)]


@pytest.mark.parametrize("text", TEXTS + ["".join(np.random.default_rng(i).choice(list("a1.@+- 23("), 300)) for i in range(40)])
def test_patterns(text):
    assert personal_data.pattern_spans(text) == plain(text)


def test_patterns_take_time_in_proportion():
    began = time.monotonic()
    for unit in ("1", "a", "+1", "1.", "a.", "@", "1 "):
        personal_data.pattern_spans(unit * 300_000)
    assert time.monotonic() - began < 20


def test_chain_finds_numbers_in_other_forms():
    # Sentences that the training examples don't hold.
    held_out = [
        ("please phone (646) 555-0171 after lunch", "(646) 555-0171", "phone"),
        ("fax 914-555-0122, open daily", "914-555-0122", "phone"),
        ("bill it to 5500 0000 0000 0004 then", "5500 0000 0000 0004", "card"),
        ("mail bob.ray@news.example.com soon", "bob.ray@news.example.com", "email"),
    ]
    chain = personal_data.train_chain()
    found = personal_data.chain_spans([text for text, *_ in held_out], chain)
    assert [[(text[s:e], kind) for s, kind, e in spans] for (text, *_), spans in zip(held_out, found)] == [
        [(piece, kind)] for _, piece, kind in held_out
    ]
    clean = ["chapter 12 has 340 pages from 2021", "version 3.1 came out at 11:15", "they sold 20 or 30 boxes at 4.50 each",
             'token = "cb1a9fee807a05366fcb8b6c95c7c565ede51a72" here', "see @else7 or a1b2c3d4e5f6a7b8"]
    assert [[x for x in found if x[1] != "email"] for found in personal_data.chain_spans(clean, chain)] == [[]] * 5
    assert personal_data.chain_spans(clean[:4], chain) == [[]] * 4


@pytest.mark.parametrize(
    "text, kind, items",
    [
        ("call 212-555-0188, 212-555-0177", "phone", ["212-555-0188", "212-555-0177"]),
        ("call (212) 555-0143 (303) 555-0100 now", "phone", ["(212) 555-0143", "(303) 555-0100"]),
        ("paid with 4111 1111 1111 1111 5500 0000 0000 0004 then", "card", ["4111 1111 1111 1111", "5500 0000 0000 0004"]),
    ],
)
def test_numbers_side_by_side(text, kind, items):
    found = personal_data.chain_spans([text], personal_data.train_chain())[0]
    assert [(k, text[s:e]) for s, k, e in found] == [(kind, item) for item in items]


def test_viterbi_finds_the_best_path():
    draw = np.random.default_rng(2)
    scores, moves = draw.normal(size=(5, 4, 3)), draw.normal(size=(3, 3))
    for one, labels in zip(scores, personal_data.viterbi(scores, moves)):
        paths = np.array(np.meshgrid(*[range(3)] * 4)).reshape(4, -1).T
        totals = [sum(one[t, p[t]] for t in range(4)) + sum(moves[p[t], p[t + 1]] for t in range(3)) for p in paths]
        assert tuple(labels) == tuple(paths[int(np.argmax(totals))])


def test_odd_rows(spark):
    docs = crowded(odd_documents(spark).unionByName(documents(spark, [(100 + i, t) for i, t in enumerate(TEXTS)])))
    found = [(str(r.doc_id), [(s["start"], s["kind"], s["end"]) for s in r.spans if s["base"]]) for r in personal_data.find_personal_data(docs).collect()]
    assert sorted(found) == sorted((str(r.doc_id), plain(r.text or "")) for r in docs.collect())


def test_empty_table(spark):
    assert personal_data.find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0


def test_very_long_numbers_are_read():
    text = "0" * 5000 + "1.1.1.1 and 00256.1.1.1"
    assert personal_data.pattern_spans(text) == [(0, "ip", 5007)]
