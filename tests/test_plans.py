"""Plan checks: JVM-only jobs have no Python step, filters and columns reach
the Parquet scan, and a hot key is not gathered by a window."""

import re

import pytest

from keyfold.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    ["digit_frequency", "letter_frequency", "letter_extremes_by_key", "subtract_fold", "last_by_key",
     "mark_collisions", "spell_numbers", "word_count", "doc_word_totals", "record_first_last",
     "reduce_by_key", "drop_rows", "key_value_stats"],
)
def test_no_python_in_plan(spark, tiny, job):
    plan = _plan(getattr(jobs, job)(spark, tiny))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns(spark, tiny):
    plan = _plan(jobs.digit_frequency(spark, tiny))
    assert "ReadSchema: struct<n:bigint>" in plan


def test_filter_reaches_scan(spark, tiny):
    plan = _plan(jobs.drop_rows(spark, tiny))
    assert "PushedFilters: [IsNotNull(word)]" in plan


def test_self_check_passes_on_small_words(spark):
    from keyfold.plans import checks

    # Made-up words; the expected sums are worked out by hand: 3 + 3 + 3 + 5.
    words = spark.createDataFrame([("cat",), ("dog",), ("cow",), ("zebra",), (None,)], "word string")
    got = {r.check: r.passed for r in checks.keyed_map_reduce_checks(words).collect()}
    assert got == {name: True for name in ("empty_map", "total_length", "parity", "concat", "length_sum")}


def test_self_check_on_words_table(spark, tiny):
    from keyfold.plans import checks

    df = checks.operator_self_check(spark, tiny)
    assert df.columns == ["check", "passed"]
    assert all(r.passed for r in df.collect()) and df.count() == 5


def test_multiset_difference_counts_copies(spark):
    from keyfold.plans import checks

    a = spark.createDataFrame([("x", 1), ("x", 1), (None, 2)], "k string, v int")
    b = spark.createDataFrame([("x", 1), (None, 2)], "k string, v int")
    diff = checks.multiset_difference(a, b).collect()
    assert [(r.k, r.v, r._excess) for r in diff] == [("x", 1, 1)]
    assert checks.multiset_difference(a, a).isEmpty()
    assert checks.multiset_difference(b, b.union(b)).count() == 2


def test_doc_totals_do_not_gather_documents(spark, tiny):
    plan = _plan(jobs.doc_word_totals(spark, tiny))
    # A hot document must not be gathered into one list or one task's hash map.
    assert "collect_list" not in plan and "array_distinct" not in plan
    # Distinct words are counted after a shuffle that also goes by word.
    assert re.search(r"hashpartitioning\(_of#\d+, _word#\d+", plan)


@pytest.mark.parametrize("job", ["letter_extremes_by_key", "digit_extremes_by_key"])
def test_extremes_per_key_shuffle_once_after_replay_removal(spark, tiny, job):
    assert _plan(getattr(jobs, job)(spark, tiny)).count("Exchange hashpartitioning") == 2
