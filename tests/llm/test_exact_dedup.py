import random
from collections import defaultdict

import pytest

from keyfold.llm import exact_dedup
from tests.conftest import duck
from tests.helpers import assert_same_rows, rows_sql
from tests.llm.rows import SCHEMA, crowded, documents, odd_documents


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")].append(doc_id)
    return {
        (i, max((x for x in ids if x is not None), default=None), len(ids)) for ids in groups.values() for i in ids
    }


def test_same_result_as_grouping_by_text(spark, small):
    assert_same_rows(exact_dedup.exact_duplicate_documents(spark, small), rows_sql(duck(small), exact_dedup.EXACT_DUPLICATES_SQL))


def test_texts_that_differ_in_one_block_only(spark):
    draw = random.Random(3)
    base = "".join(draw.choices("ab", k=700))
    rows = [(i, base[: 17 * (i % 41)] + "X" * (i % 3) + base[17 * (i % 41) :]) for i in range(120)]
    found = exact_dedup.exact_duplicates(documents(spark, rows), block_chars=16)
    assert {(r.doc_id, r.keep_id, r.group_size) for r in found.collect()} == expected(rows)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    found = exact_dedup.exact_duplicates(crowded(docs)).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.keep_id, r.group_size) for r in found} == expected(rows)
    kept = [r for r in found if r.kept]
    assert len(kept) == len({r.text_sha256 for r in found})


def test_dropping_keeps_whole_rows(spark):
    docs = documents(spark, [(1, "Same"), (2, "same"), (2, "same"), (3, None), (4, ""), (5, "other")])
    assert {(r.doc_id, r.text) for r in exact_dedup.drop_exact_duplicates(docs).collect()} == {(2, "same"), (4, ""), (5, "other")}
    assert exact_dedup.drop_exact_duplicates(docs).count() == 3


@pytest.mark.parametrize("apply", [exact_dedup.exact_duplicates, exact_dedup.drop_exact_duplicates])
def test_empty_table(spark, apply):
    assert apply(spark.createDataFrame([], SCHEMA)).count() == 0
