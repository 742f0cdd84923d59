"""Profile reports: recorded values, replace and append, and a sweep that
resumes after a stop without repeating or losing grid rows."""

import tempfile

from pyspark.sql import functions as F

from keyfold.plans import profile
from keyfold.sources import sinks


def _metrics(df):
    return {r.metric: (r.symbol, r.int_value, r.real_value) for r in df.collect()}


def test_parametric_values(spark, tiny):
    out = tempfile.mkdtemp(prefix="keyfold-test-")
    # grid row 2 is N = 10, P = 1
    m = _metrics(profile.profile_parametric(spark, tiny, grid_id=2, out=f"{out}/t"))
    assert m["row_count"][1] == 10 and m["mean"][2] == 5.5
    assert m["subtract_fold"][1] == -53
    assert m["digit_most"][:2] == ("1", 2) and m["digit_least"][:2] == ("0", 1)
    assert m["letter_most"][:2] == ("e", 9) and m["letter_least"][:2] == ("g", 1)
    assert (m["fold_p2"][1], m["fold_p4"][1], m["fold_p6"][1], m["last_value"][1]) == (50, -30, -130, 30)
    assert m["empty_reduce"][1] == 0


def test_parametric_appends(spark, tiny):
    path = tempfile.mkdtemp(prefix="keyfold-test-") + "/t"
    profile.profile_parametric(spark, tiny, grid_id=2, out=path)
    both = profile.profile_parametric(spark, tiny, grid_id=3, out=path)
    assert both.count() == 2 * len(profile.PARAMETRIC_METRICS)


def test_report_replaces(spark, tiny):
    path = tempfile.mkdtemp(prefix="keyfold-test-") + "/r"
    # Collect before the second run: the returned frame reads the folder it replaces.
    first = profile.profile_report(spark, tiny, out=path).collect()
    again = profile.profile_report(spark, tiny, out=path)
    assert sorted(first) == sorted(again.collect())
    assert {r.metric for r in again.collect()} == set(profile.METRICS)
    assert again.count() == len(profile.METRICS)


def test_report_of_no_values(spark):
    empty = spark.createDataFrame([(1, None), (2, None)], "num_id long, n long")
    m = _metrics(profile.profile(empty, "n", ["num_id"]))
    assert m["row_count"][1] == 2
    assert m["mean"] == (None, None, None) and m["subtract_fold"][1] is None
    assert m["digit_most"] == (None, None, None) and m["letter_least"] == (None, None, None)


def test_sweep_resumes(spark, tiny):
    path = tempfile.mkdtemp(prefix="keyfold-test-") + "/sweep"
    # Simulate a stop: grid row 3 half-written, grid row 4 complete.
    partial = spark.createDataFrame(
        [(100, 1, 1, "row_count", None, 100, None, 3)], profile.SWEEP_SCHEMA
    )
    sinks.replace_groups(partial, path, "grid_id")
    runs = spark.createDataFrame([(1000, 1)], "n_max bigint, partitions int")
    four = profile.range_profiles(spark, runs).select(
        F.lit(1000).cast("bigint").alias("n_max"), F.lit(1).alias("partitions"), F.lit(1).alias("pass_no"),
        "metric", "symbol", "int_value", "real_value", F.lit(4).cast("bigint").alias("grid_id"),
    )
    sinks.replace_groups(four, path, "grid_id")
    swept = profile.profile_sweep(spark, tiny, out=path)
    per_row = {r.grid_id: r["count"] for r in swept.groupBy("grid_id").count().collect()}
    assert len(per_row) == 70 and set(per_row.values()) == {len(profile.PARAMETRIC_METRICS)}
    folds = {r.partitions: r.int_value for r in swept.where("metric = 'subtract_fold' AND n_max = 100").collect()}
    assert folds == {1: -5048, 2: 2400, 4: 4096, 8: 4186, 16: 3492}


def test_range_folds_of_stated_sizes(spark):
    runs = spark.createDataFrame([(10, 8), (1000, 1), (10, 1)], "n_max bigint, partitions int")
    got = {
        (r.n_max, r.partitions): r.int_value
        for r in profile.range_profiles(spark, runs).where("metric = 'subtract_fold'").collect()
    }
    assert got == {(10, 8): -23, (1000, 1): -500498, (10, 1): -53}
