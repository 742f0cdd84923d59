"""Every job that has an SQL statement of its result is compared with it,
run by DuckDB over the same tables, at the smallest scale and on the copy
of the tables with nulls, replays and repeated keys."""

import pytest

from keyfold.plans import jobs

from .conftest import duck
from .helpers import rows_of, rows_sql

PAIRS = {
    "reduce_by_key": "LARGEST_VALUE_PER_KEY_SQL",
    "python_reduce_max": "LARGEST_VALUE_PER_KEY_SQL",
    "general_reduce_unordered": "SUM_PER_KEY_UNORDERED_SQL",
    "row_count": "ROW_COUNT_SQL",
    "sum_by_key": "SUM_BY_KEY_SQL",
    "mean": "MEAN_SQL",
    "mark_collisions": "MARK_COLLISIONS_SQL",
    "empty_reduce": "EMPTY_REDUCE_SQL",
    "last_by_key": "LAST_BY_KEY_SQL",
    "first_by_key": "FIRST_BY_KEY_SQL",
    "key_value_stats": "KEY_VALUE_STATS_SQL",
    "subtract_fold": "SUBTRACT_FOLD_SQL",
    "segmented_fold": "SEGMENTED_FOLD_SQL",
    "partition_sensitivity": "PARTITION_SENSITIVITY_SQL",
    "digit_frequency": "DIGIT_FREQUENCY_SQL",
    "digit_extremes": "DIGIT_EXTREMES_SQL",
    "most_frequent": "MOST_FREQUENT_SQL",
    "least_frequent": "LEAST_FREQUENT_SQL",
    "slice_profile": "SLICE_PROFILE_SQL",
    "key_by": "KEY_BY_SQL",
    "key_constant": "KEY_CONSTANT_SQL",
    "map_values": "MAP_VALUES_SQL",
    "rekey": "REKEY_SQL",
    "project_values": "PROJECT_VALUES_SQL",
    "drop_rows": "DROP_ROWS_SQL",
    "python_map_length": "PYTHON_MAP_SQL",
    "distinct_pairs": "DISTINCT_PAIRS_SQL",
    "collision_marks_by_initial": "COLLISION_MARKS_BY_INITIAL_SQL",
    "word_lengths_by_initial": "WORD_LENGTHS_BY_INITIAL_SQL",
    "words_concat_by_initial_range": "WORDS_CONCAT_BY_INITIAL_RANGE_SQL",
    "concat_by_key": "CONCAT_BY_KEY_SQL",
    "record_first_last": "RECORD_FIRST_LAST_SQL",
    "update_conflicts": "UPDATE_CONFLICTS_SQL",
    "range_partitioned": "RANGE_PARTITIONED_SQL",
    "collection_source": "COLLECTION_SOURCE_SQL",
    "result_sink": "RESULT_SINK_SQL",
    "ingest_numbers": "INGEST_NUMBERS_SQL",
    "ingest_pairs": "INGEST_PAIRS_SQL",
    "ingest_text_lines": "INGEST_TEXT_LINES_SQL",
    "flat_map": "FLAT_MAP_SQL",
    "python_flat_map": "FLAT_MAP_SQL",
    "word_count": "WORD_COUNT_SQL",
    "doc_word_totals": "DOC_WORD_TOTALS_SQL",
    "sort_pairs": "SORT_PAIRS_SQL",
    "last_characters": "LAST_CHARACTERS_SQL",
    "reducer_order_audit": "REDUCER_ORDER_AUDIT_SQL",
    "hot_key_subtract_fold": "HOT_KEY_SUBTRACT_FOLD_SQL",
    "letter_frequency": "LETTER_FREQUENCY_SQL",
    "letter_extremes": "LETTER_EXTREMES_SQL",
    "spell_numbers": "SPELL_NUMBERS_SQL",
    "spell_numbers_clamped": "SPELL_NUMBERS_CLAMPED_SQL",
    "letter_extremes_by_key": "LETTER_EXTREMES_BY_KEY_SQL",
    "digit_extremes_by_key": "DIGIT_EXTREMES_BY_KEY_SQL",
}


@pytest.mark.parametrize("job", sorted(PAIRS))
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_job_matches_sql(spark, request, job, which):
    folder = request.getfixturevalue(which)
    sql = getattr(jobs, PAIRS[job])
    got = rows_of(getattr(jobs, job)(spark, folder))
    expected = rows_sql(duck(folder), sql)
    assert got == expected, (
        f"missing {list((expected - got).items())[:3]} extra {list((got - expected).items())[:3]}"
    )


def test_initial_jobs_on_small_words(spark):
    import tempfile

    from keyfold.sources.tables import SCHEMAS

    folder = tempfile.mkdtemp(prefix="keyfold-words-")
    # Made-up words: a replay of word 1, an empty word and a null word.
    rows = [(1, "cat"), (2, "dog"), (3, "cow"), (4, "zebra"), (1, "cat"), (5, ""), (6, None)]
    spark.createDataFrame(rows, SCHEMAS["words"]).write.parquet(f"{folder}/words.parquet")
    lengths = {r.initial: (r.words, r.total_length) for r in jobs.word_lengths_by_initial(spark, folder).collect()}
    assert lengths == {"c": (2, 6), "d": (1, 3), "z": (1, 5)}
    joined = {(r.initial, r.first_id): r.joined for r in jobs.words_concat_by_initial_range(spark, folder).collect()}
    assert joined == {("c", 0): "catcow", ("d", 0): "dog", ("z", 0): "zebra"}
    joined = {(r.initial, r.first_id): r.joined for r in jobs.words_concat_by_initial_range(spark, folder, 2).collect()}
    assert joined == {("c", 0): "cat", ("d", 2): "dog", ("c", 2): "cow", ("z", 4): "zebra"}
