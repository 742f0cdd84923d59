"""Tables stored as folders, tables without rows, hot keys and recorded full-size values."""

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.functions import pyfuncs
from keyfold.operators import records, reducing
from keyfold.plans import analyses, jobs, profile
from keyfold.plans.params import size_and_slices
from keyfold.sources.tables import SCHEMAS, SchemaMismatch, read_table
from keyfold.streaming import history
from keyfold.streaming import jobs as streams

from .conftest import duck
from .helpers import rows_of, rows_sql


def _new_folder() -> str:
    return tempfile.mkdtemp(prefix="keyfold-tables-")


def _write(spark, folder, name, rows, files=1):
    spark.createDataFrame(rows, SCHEMAS[name]).repartition(files).write.parquet(f"{folder}/{name}.parquet")


def test_updates_stored_as_a_folder_are_all_ingested(spark, odd):
    folder = _new_folder()
    feed = read_table(spark, odd, "record_updates")
    feed.repartition(5).write.parquet(f"{folder}/record_updates.parquet")
    assert rows_of(streams.ingest_updates(spark, folder)) == rows_of(feed.distinct())


@pytest.mark.parametrize(
    "name, load, rows",
    [
        ("numbers", jobs.ingest_numbers, [(1, None, 0)]),
        ("keyed_pairs", jobs.ingest_pairs, [(1, None, 3, 1)]),
        ("words", jobs.ingest_words, [(1, " ")]),
        ("text_lines", jobs.ingest_text_lines, [(1, "d", 1, None)]),
    ],
)
def test_ingest_where_nothing_is_clean(spark, name, load, rows):
    for some in (rows, []):
        folder = _new_folder()
        _write(spark, folder, name, some)
        assert load(spark, folder).collect() == []


@pytest.mark.parametrize("other", ["num_id long, slice_no int", "num_id long, n int, slice_no int", "num_id long, n long, slice_no int, x int"])
def test_one_file_of_another_schema_fails_the_load(spark, other):
    folder = _new_folder()
    _write(spark, folder, "numbers", [(i, i, 0) for i in range(20)], files=2)
    row = (1,) * len(T._parse_datatype_string(other).fields)
    spark.createDataFrame([row], other).coalesce(1).write.mode("append").parquet(f"{folder}/numbers.parquet")
    with pytest.raises(SchemaMismatch):
        jobs.ingest_numbers(spark, folder)


def test_reports_of_an_empty_table(spark):
    folder = _new_folder()
    _write(spark, folder, "numbers", [])
    report = {r.metric: (r.symbol, r.int_value, r.real_value) for r in profile.profile_report(spark, folder).collect()}
    assert len(report) == 8
    assert report["row_count"] == (None, 0, None) and report["empty_reduce"] == (None, 0, None)
    assert report["digit_most"] == report["mean"] == report["subtract_fold"] == (None, None, None)
    folds = jobs.hot_key_subtract_fold(spark, folder).collect()
    assert sorted(map(tuple, folds)) == [(p, None) for p in (1, 2, 4, 8, 16)]


def test_python_reduce_with_struct_and_array_keys(spark):
    rows = [((i % 3, "x"), [i % 2, None], i) for i in range(60)] + [((9, None), None, None)]
    df = spark.createDataFrame(rows, "k struct<a: int, b: string>, l array<int>, v long").repartition(4)
    got = pyfuncs.python_reduce(df, ["k", "l"], "v", max, T.LongType())
    assert rows_of(got.select("k.*", F.col("l").cast("string"), "v")) == rows_of(
        df.groupBy("k", "l").agg(F.max("v").alias("v")).select("k.*", F.col("l").cast("string"), "v")
    )


def test_python_reduce_with_many_keys_and_a_hot_one(spark, monkeypatch):
    monkeypatch.setattr(pyfuncs, "PARTIAL_KEYS", 50)
    df = spark.range(40_000).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 9_000).alias("k"), F.col("id").alias("v"))
    got = pyfuncs.python_reduce(df, "k", "v", lambda a, b: a + b, T.LongType())
    assert rows_of(got) == rows_of(df.groupBy("k").agg(F.sum("v")))


def test_reduce_by_key_folds_a_hot_key_in_runs(spark, monkeypatch):
    monkeypatch.setattr(reducing, "FOLD_RUN", 16)
    df = spark.range(5_000).select((F.col("id") % 7 == 0).alias("k"), F.when(F.col("id") % 5 > 0, F.col("id")).alias("v"))
    got = reducing.reduce_by_key(df, "k", "v", lambda a, b: a + b)
    assert rows_of(got) == rows_of(df.groupBy("k").agg(F.sum("v")))


def test_a_common_last_letter_is_split(spark):
    folder = _new_folder()
    _write(spark, folder, "words", [(i, "ba" if i % 10 else "bo") for i in range(8_000)], files=4)
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")
    try:
        sizes = [r[1] for r in jobs.last_characters(spark, folder).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset(merge)
    assert max(sizes) < 8_000 / 3


def test_conflicts_sort_only_the_records_they_report(spark, odd):
    found = records.conflicts(read_table(spark, odd, "record_updates"))
    assert rows_of(found) == rows_sql(duck(odd), jobs.UPDATE_CONFLICTS_SQL)


# ------------------------------------------------------------ recorded values

def test_size_and_slices(spark, tiny):
    assert size_and_slices(spark, tiny, None, None, 7) == (100_000_000, 7)
    assert size_and_slices(spark, tiny, None, 50, None) == (50, 100)
    assert size_and_slices(spark, tiny, 1, None, None)[0] == 1
    with pytest.raises(ValueError):
        size_and_slices(spark, tiny, None, 0, 4)


def test_full_size_extremes(spark, tiny):
    assert tuple(jobs.letter_extremes_range_clamped(spark, tiny, partitions=100).first()) == ("n", 1_202_170_002, "m", 1)
    rows = {r.n_max: r for r in analyses.extremes_by_size(spark, tiny).collect()}
    full = rows[100_000_000]
    assert tuple(full)[1:9] == ("1", 80_000_001, "0", 68_888_897, "n", 901_100_003, "g", 80_000_000)
    assert not rows[1].changed and len(rows) == 1 + read_table(spark, tiny, "run_grid").select("n_max").distinct().count()


def test_fixed_lists_fold_alike_on_every_run(spark):
    for _ in range(2):
        found = {r.metric: r.int_value for r in profile.fixed_list_metrics(spark).collect()}
        assert found == {"fold_p2": 50, "fold_p4": -30, "fold_p6": -130, "last_value": 30}


# ------------------------------------------------------------ analyses

@pytest.mark.parametrize(
    "job, sql",
    [
        (analyses.sales_by_country, analyses.SALES_BY_COUNTRY_SQL),
        (analyses.next_word_counts, analyses.NEXT_WORD_COUNTS_SQL),
        (analyses.search_index, analyses.SEARCH_INDEX_SQL),
        (history.record_history, analyses.RECORD_HISTORY_SQL),
    ],
)
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_analysis_matches_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)

    def plain(rows):
        return sorted(tuple(f"{v:.5g}" if isinstance(v, float) else str(v).removesuffix("+00:00") for v in r) for r in rows)

    assert plain(job(spark, folder).collect()) == plain(duck(folder).execute(sql).fetchall())


def test_layout_sensitivity_of_each_reducer(spark):
    folder = _new_folder()
    rows = [(i, "five", 10 * i, i) for i in range(1, 6)] + [(7, "two", 1, 1), (8, "two", 2, 2), (9, None, None, 1)]
    _write(spark, folder, "keyed_pairs", rows)
    found = {(r.key, r.reducer): r.changed for r in analyses.partition_sensitivity_by_layout(spark, folder).collect()}
    assert found == {(k, r): (k, r) == ("five", "subtract") for k in ("five", "two", None) for r in ("subtract", "concat", "last")}


def test_daily_totals_follow_every_record(spark, odd):
    updates = {r.update_id: r for r in read_table(spark, odd, "record_updates").collect()}.values()
    found = analyses.daily_record_totals(spark, odd).orderBy("day").collect()
    assert sum(r.updates for r in found) == len(updates)
    for row in (found[0], found[len(found) // 2], found[-1]):
        last = {}
        for u in sorted(updates, key=lambda u: (u.seq, u.update_id)):
            if u.event_time.date() <= row.day:
                last[u.record_key] = u.value
        held = [v for v in last.values() if v is not None]
        assert (row.records, row.total) == (len(held), sum(held) if held else None)


def test_loading_accounts_for_every_row(spark, odd):
    for r in analyses.load_all_tables(spark, odd).collect():
        table = read_table(spark, odd, r.table_name)
        assert r.rows_read == table.count() == r.replays + r.quarantined + r.clean
        assert r.quarantined + r.clean == table.select(table.columns[0]).distinct().count()
