import re
from collections import Counter

from keyfold.llm import line_frequency
from tests.conftest import duck
from tests.llm.rows import SCHEMA, crowded, documents, odd_documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    seen = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if seen[w] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered), failed
    )


def test_counts(spark):
    rows = [(i, t) for i, t in enumerate(["a b a b a b", "x # y\n\nx # y\n x # y", "u v w\x1cx\x85y", "p q r p q r s t u"])]
    docs = crowded(odd_documents(spark).unionByName(documents(spark, [(100 + i, t) for i, t in rows])))
    found = sorted((str(r[0]), *r[1:7]) for r in line_frequency.line_frequency_rules(docs).collect())
    assert found == sorted((str(r.doc_id), *counts(r.text)) for r in docs.collect())


def test_counts_match_sql(spark, small):
    found = line_frequency.document_line_rules(spark, small).select("doc_id", "n_words", "word_chars", "n_symbols")
    assert sorted(map(tuple, found.collect())) == sorted(duck(small).execute(line_frequency.TEXT_COUNTS_SQL).fetchall())


def test_common_lines_go_and_depleted_documents_are_rejected(spark):
    footer = prose(77, 45)
    full = [(i, f"{prose(i, 60)}\n{footer.upper()}\n{prose(100 + i, 20)}", "a") for i in range(30)]
    poor = [(100 + i, f"{footer}\n{prose(200 + i, 8)}", "a") for i in range(5)]
    elsewhere = [(200 + i, f"{footer}\n{prose(300 + i, 8)}", "b") for i in range(5)]
    # Copies of one document don't make its lines common.
    copies = [(300 + i, f"{prose(55, 40)}\n{prose(56, 40)}", "a") for i in range(60)]
    docs = documents(spark, full + poor + elsewhere + copies)
    judged = line_frequency.line_frequency_rules(docs, max_documents=20, min_left=0.3)
    found = {r.doc_id: r for r in judged.collect()}
    assert all(found[i].kept and found[i].removed_lines == [1] for i, *_ in full)
    assert all(not found[i].kept and not found[i].base_failed for i, *_ in poor)
    assert all(found[i].kept and found[i].removed_words == 0 for i, *_ in elsewhere + copies)
    texts = {r.doc_id: r.text for r in line_frequency.without_removed_lines(docs, judged).collect()}
    assert texts[3] == f"{prose(3, 60)}\n{prose(103, 20)}"
    assert 100 not in texts


def test_pages_with_many_shared_lines_count_as_different_documents(spark):
    # Header, menu and footer of ten lines around two lines of each page's own.
    shared = [prose(700 + i, 6) for i in range(10)]
    pages = [(i, "\n".join([*shared[:6], prose(i, 8), prose(800 + i, 8), *shared[6:]]), "a") for i in range(21)]
    found = line_frequency.line_frequency_rules(documents(spark, pages), max_documents=20, min_left=0.3).collect()
    assert all(r.removed_lines == [0, 1, 2, 3, 4, 5, 8, 9, 10, 11] and not r.kept for r in found)
    fewer = line_frequency.line_frequency_rules(documents(spark, pages[:20]), max_documents=20).collect()
    assert all(r.removed_lines == [] for r in fewer)


def test_empty_table(spark):
    assert line_frequency.line_frequency_rules(spark.createDataFrame([], SCHEMA)).count() == 0
