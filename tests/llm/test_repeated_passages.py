import random
from hashlib import sha256

from keyfold.llm import repeated_passages
from tests.llm.rows import ODD_TEXTS, SCHEMA, crowded, documents, odd_documents, prose


def covered(rows):
    """Removed runs and what is left, by looking at every window of 100 bytes in order."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data) + 1)
        for start in range(len(data) - 99):
            window = data[start : start + 100]
            if window in seen:
                gone[start : start + 100] = b"\1" * 100
            seen.add(window)
        edges = [i for i in range(len(data) + 1) if gone[i] != (gone[i - 1] if i else 0)]
        left = bytes(c for c, g in zip(data, gone) if not g)
        out[doc_id] = (len(data), list(zip(edges[::2], edges[1::2])), sha256(left).hexdigest())
    return out


def check(docs, rows):
    found = repeated_passages.remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_bytes, [tuple(x) for x in r.removed], r.kept_sha256) for r in found} == covered(rows)


def test_passages_shared_by_many_documents(spark):
    draw = random.Random(1)
    shared = [prose(900 + i, 8 + 4 * i) for i in range(6)]
    rows = []
    for i in range(150):
        parts = [prose(i, 30), draw.choice(shared), prose(1000 + i, 5), draw.choice(shared)[draw.randrange(30) :]]
        rows.append((i, "é".join(parts)))
    rows += [(200 + i, "For " * (20 + i) + "ab" * 60 * (i % 3)) for i in range(12)]
    rows += [(300, "z" * 99), (301, "z" * 100), (302, "z" * 101)]
    check(documents(spark, rows, 5), rows)


def test_odd_rows(spark):
    rows = list(enumerate(ODD_TEXTS * 2))
    check(crowded(documents(spark, rows)), rows)
    docs = odd_documents(spark)
    assert repeated_passages.remove_repeated_passages(docs).count() == docs.count()


def test_empty_table(spark):
    assert repeated_passages.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
