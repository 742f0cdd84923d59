import pytest

from keyfold.llm import mixing
from tests.llm.rows import SCHEMA, crowded, documents, odd_documents, prose


def highest_quotients(votes, seats, most):
    got = [0] * len(votes)
    for _ in range(seats):
        free = [i for i in range(len(votes)) if got[i] < most[i] and votes[i] > 0]
        if not free:
            break
        got[max(free, key=lambda i: (votes[i] / (2 * got[i] + 1), -i))] += 1
    return got


@pytest.mark.parametrize(
    "votes, seats, most",
    [
        ([53, 24, 23], 7, [99] * 3),
        ([1, 1, 1], 2, [9] * 3),
        ([10, 1], 5, [2, 9]),
        ([5.5, 0, 3.2, 9.9], 41, [50, 50, 4, 50]),
        ([3, 2], 9, [1, 1]),
        ([0, 0], 4, [5, 5]),
    ],
)
def test_apportion_gives_each_seat_to_the_highest_quotient(votes, seats, most):
    assert mixing.apportion(votes, seats, most) == highest_quotients(votes, seats, most)


def test_targets_share_what_full_sources_leave():
    assert mixing.share_out([100, 100, 1000], [3, 1, 2], 1.5, 2.0) == pytest.approx([200, 200, 1400])
    assert mixing.share_out([0, 10], [1, 1], 1.5, 2.0) == pytest.approx([0, 15])


def test_sources_come_near_their_targets(spark):
    docs = documents(spark, [(i, prose(i, 5 + i % 90), "abc"[i % 7 % 3]) for i in range(600)])
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == 600
    for source in "abc":
        own = [r for r in rows if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2 * mixing.BLOCK_WORDS
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows)
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(5)).collect())


def test_small_sources_get_their_share(spark):
    rows = [(1, prose(1, 3), "x"), (2, prose(2, 7), "y"), (3, prose(3, 1), "z")]
    rows += [(10 + i, prose(i, 50), "big") for i in range(20)]
    found = {r.source: r for r in mixing.mix_sources(documents(spark, rows)).collect() if r.source != "big"}
    assert all(r.taken == r.target == 2 * r["size"] for r in found.values())


def test_taken_words_follow_a_shard_in_its_seeded_order(spark):
    # One source is one shard here: whole rounds for all, then the rest from the front.
    docs = documents(spark, [(i, prose(i, 1 + i % 30)) for i in range(80)])
    rows = mixing.mix_sources(docs, share=0.7).collect()
    some = [r for r in rows if 0 < r.taken < r["size"]]
    assert len(some) <= 1 and {r.taken for r in rows if r not in some} <= {x for r in rows for x in (0, r["size"])}
    order = {r.doc_id: r.place for r in docs.selectExpr("doc_id", f"xxhash64({mixing.SEED + 1}, doc_id) AS place").collect()}
    in_order = [r.taken == r["size"] for r in sorted(rows, key=lambda r: order[r.doc_id])]
    assert in_order == sorted(in_order, reverse=True)


def test_a_thousand_sources(spark):
    docs = documents(spark, [(i, prose(i, 9), f"s{i % 1000}") for i in range(2000)])
    found = mixing.mix_sources(docs).collect()
    assert len(found) == 2000 and all(r.taken <= 2 * r["size"] for r in found)
    assert abs(sum(r.taken for r in found) - 1.5 * 18_000) < 1000


def test_drawn_documents_are_whole_and_hold_about_the_words_taken(spark):
    docs = documents(spark, [(i, prose(i, 40) + "\n x", "ab"[i % 5 == 0]) for i in range(100)])
    mix = mixing.mix_sources(docs)
    drawn = mixing.draw_mix(docs, mix)
    assert drawn.columns == docs.columns
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = drawn.collect()
    assert all(r.text == texts[r.doc_id] for r in rows)
    for source in "ab":
        taken = sum(r.taken for r in mix.collect() if r.source == source)
        assert abs(sum(len(r.text.split()) for r in rows if r.source == source) - taken) <= 41 / 2


def test_odd_rows(spark):
    docs = odd_documents(spark)
    mix = mixing.mix_sources(crowded(docs))
    rows = mix.collect()
    assert len(rows) == docs.count()
    assert all(r.taken == 0 for r in rows if not r["size"])
    assert mixing.draw_mix(docs, mix).filter("text IS NULL").count() == 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mixing.draw_mix(docs, mixing.mix_sources(docs)).count() == 0
