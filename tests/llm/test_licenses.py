"""Licence notices against a word-by-word search, and the order of rules."""

import re
import time

from keyfold.llm import licenses
from tests.llm.rows import SCHEMA, crowded, documents, odd_documents

NOTICES = [
    "Released under the MIT License.", "under the mit license under-the-MIT-license CC BY-NC 4.0, cc by nc", "Apache License, Version 2.0",
    "nothing here", "submit license under the mit licenses", "under the mit license\n\nÉcc by nc cc  by\tnc", "UNDER THE mit LICENSE",
]


def words_of(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_phrases_are_found_at_their_words(spark):
    docs = odd_documents(spark).unionByName(documents(spark, list(enumerate(NOTICES, 100))))
    expected = []
    for row in docs.collect():
        words, places = words_of(row.text), []
        for rule in licenses.PHRASES:
            phrase = rule.pattern.split()
            places += [(i, i + len(phrase), rule.label) for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
        expected.append((str(row.doc_id), len(words), sorted(places)))
    found = licenses.find_licenses(crowded(docs)).collect()
    assert sorted((str(r.doc_id), r.n_words, [tuple(p)[:3] for p in r.phrases]) for r in found) == sorted(expected)


def test_longer_matches_and_earlier_rules_win(spark):
    cases = {
        "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
        "GNU Lesser General Public License v2.1 or later": ["lgpl-2.1"],
        "Licensed under CC BY-NC-SA 4.0 and the MIT licence": ["cc-by-nc-sa-4", "mit"],
        "SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"], "two-clause BSD license": ["bsd-2-clause"],
        "distributed under the terms of the Apache License, Version 2.0": ["apache-2"], "mit dem Auto": [], "Unlicense": ["unlicense"],
        "Mozilla Public License 2.0; general public licensees": ["mpl-2"],
    }
    docs = documents(spark, list(enumerate(cases)))
    found = {r.doc_id: [x.label for x in r.licenses] for r in licenses.find_licenses(docs).collect()}
    assert list(found[i] for i in range(len(cases))) == list(cases.values())


def test_every_rule_finds_its_keyword(spark):
    plain = re.compile(r"[a-z0-9]+")
    for rule in licenses.RULES:
        assert rule.keyword in plain.findall(rule.pattern) or rule.keyword in rule.pattern
        re.compile(rule.pattern)


def test_very_many_notices_in_one_text(spark):
    docs = documents(spark, [(1, "Under the MIT License! " * 50_000)])
    began = time.monotonic()
    row = licenses.find_licenses(docs).first()
    assert (row.n_words, len(row.phrases), row.phrases[-1].start, len(row.licenses)) == (200_000, 50_000, 199_996, 50_000)
    assert time.monotonic() - began < 60


def test_no_documents(spark):
    assert licenses.find_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
