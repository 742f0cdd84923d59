"""Profile reports: named results about an integer column, stored as a table.

A profile has one row per metric with columns ``metric, symbol, int_value,
real_value``:

=============  ==========================================================
row_count      rows, nulls included
mean           mean of the non-null values
digit_most     most frequent decimal digit and its count (ties: smallest)
digit_least    least frequent occurring digit and its count
letter_most    most frequent letter of the English names, and its count
letter_least   least frequent occurring letter, and its count
empty_reduce   rows left after mapping every row to nothing and reducing
subtract_fold  the values folded by subtraction in order (segmented for
               the parametric report)
=============  ==========================================================

The parametric report runs over the integers 1..N for one run_grid row and
adds fold_p2, fold_p4, fold_p6 (the hand-built list 10, 20, 30, 40, 50
folded in 2, 4 and 6 segments) and last_value (the last of 10, 20, 30).
The sweep runs it for every run_grid row into one table, resumably.

All metrics of all groups come from one plan of partial aggregates: counts,
sums and ``min_by`` per group, block counts for digits and letters, and
per-segment folds whose segment follows from the value itself on a range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.operators import folding, frequency, mapping, reducing
from keyfold.operators.folding import segment_index
from keyfold.plans.jobs import DIGIT_FREQUENCY_SQL, letter_counts_sql
from keyfold.plans.params import grid_row
from keyfold.session import fresh_folder
from keyfold.sources import generated, sinks
from keyfold.sources.tables import read_table

METRICS = (
    "row_count", "mean", "digit_most", "digit_least", "letter_most", "letter_least",
    "empty_reduce", "subtract_fold",
)
FIXED_LIST_METRICS = ("fold_p2", "fold_p4", "fold_p6", "last_value")
PARAMETRIC_METRICS = METRICS + FIXED_LIST_METRICS

REPORT_FIELDS = [
    T.StructField("metric", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("int_value", T.LongType()),
    T.StructField("real_value", T.DoubleType()),
]
REPORT_SCHEMA = T.StructType(REPORT_FIELDS)
PARAMETRIC_SCHEMA = T.StructType(
    [T.StructField("n_max", T.LongType()), T.StructField("partitions", T.IntegerType())] + REPORT_FIELDS
)
SWEEP_SCHEMA = T.StructType(
    [
        T.StructField("n_max", T.LongType()),
        T.StructField("partitions", T.IntegerType()),
        T.StructField("pass_no", T.IntegerType()),
    ]
    + REPORT_FIELDS
    + [T.StructField("grid_id", T.LongType())]
)


def _metric(name: str, symbol: Column | None = None, int_value: Column | None = None,
            real_value: Column | None = None) -> Column:
    return F.struct(
        F.lit(name).alias("metric"),
        (symbol if symbol is not None else F.lit(None)).cast("string").alias("symbol"),
        (int_value if int_value is not None else F.lit(None)).cast("bigint").alias("int_value"),
        (real_value if real_value is not None else F.lit(None)).cast("double").alias("real_value"),
    )


def _left(base: DataFrame, other: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per-group tables joined on the group keys; a group missing on the
    right (no digits, say) keeps nulls."""
    return base.join(other, on=list(by), how="left")


def _extreme_rows(freq: DataFrame, by: Sequence[str], prefix: str) -> DataFrame:
    ext = frequency.extremes(freq, by)
    return ext.select(
        *by,
        F.col("most_symbol").alias(f"{prefix}_most_symbol"),
        F.col("most_count").alias(f"{prefix}_most_count"),
        F.col("least_symbol").alias(f"{prefix}_least_symbol"),
        F.col("least_count").alias(f"{prefix}_least_count"),
    )


def profile_columns(
    values: DataFrame, column: str, by: Sequence[str], order_by: Sequence[str] = (), with_fold: bool = True
) -> DataFrame:
    """One wide row per group of ``by`` holding every metric's inputs.

    Digits and letters come from one block count of ``column``; the
    ``empty_reduce`` count maps every row to nothing and reduces by key
    inside the same plan. With ``with_fold`` the plain subtraction fold of
    ``column`` in ``order_by`` order is added as ``fold``.
    """
    v = F.col(column)
    order = F.when(v.isNotNull(), F.struct(*[F.col(c) for c in order_by], v))
    scalars = values.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(v).alias("count"),
        F.sum(v.cast(reducing.EXACT)).alias("total"),
        *([F.min_by(v, order).alias("first")] if with_fold else []),
    )
    if with_fold:
        scalars = scalars.withColumn(
            "fold", (F.lit(2) * F.col("first").cast(reducing.EXACT) - F.col("total")).cast("bigint")
        ).drop("first")

    blocks = frequency.block_counts(values, column, by)
    digits = _extreme_rows(frequency.digit_counts_from_blocks(blocks, by), by, "digit")
    letters = _extreme_rows(frequency.letter_counts_from_blocks(blocks, by), by, "letter")

    pair_type = (
        "array<struct<"
        + ",".join(f"{b}:{values.schema[b].dataType.simpleString()}" for b in by)
        + ",key:int,value:bigint>>"
    )
    dropped = mapping.flat_map(values, lambda *cols: F.array().cast(pair_type), *by, column)
    empty = reducing.reduce_by_key(dropped, [*by, "key"], "value", F.sum("value")).groupBy(*by).agg(
        F.count(F.lit(1)).alias("empty_rows")
    )
    wide = _left(_left(_left(scalars, digits, by), letters, by), empty, by)
    return wide.withColumn("empty_rows", F.coalesce(F.col("empty_rows"), F.lit(0)))


def _metric_rows(wide: DataFrame, by: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    entries = [
        _metric("row_count", int_value=F.col("rows")),
        _metric("mean", real_value=F.try_divide(F.col("total").cast("double"), F.col("count"))),
        _metric("digit_most", F.col("digit_most_symbol"), F.col("digit_most_count")),
        _metric("digit_least", F.col("digit_least_symbol"), F.col("digit_least_count")),
        _metric("letter_most", F.col("letter_most_symbol"), F.col("letter_most_count")),
        _metric("letter_least", F.col("letter_least_symbol"), F.col("letter_least_count")),
        _metric("empty_reduce", int_value=F.col("empty_rows")),
        _metric("subtract_fold", int_value=F.col("fold")),
        *extra,
    ]
    return wide.select(*by, F.inline(F.array(*entries)))


def profile(values: DataFrame, column: str, order_by: Sequence[str]) -> DataFrame:
    """The eight-metric profile of ``column``, folded in ``order_by`` order.

    The whole input is one group; a constant group column lets the metric
    tables (each one row) meet through ordinary keyed joins. That group is there
    even if the input has no rows, and then counts are 0 and the rest null.
    """
    grouped = values.withColumn("_g", F.lit(1))
    wide = profile_columns(grouped, column, ["_g"], order_by=order_by)
    group = values.sparkSession.range(1).select(F.lit(1).alias("_g"))
    wide = group.join(wide, "_g", "left").na.fill(0, ["rows", "count", "empty_rows"])
    return _metric_rows(wide, ["_g"]).drop("_g")


def profile_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Profile numbers.n (num_id order) and write it, replacing the previous report."""
    path = out or fresh_folder(spark, "profile-report")
    report = profile(read_table(spark, folder, "numbers"), "n", ["num_id"])
    sinks.write_results(report, path, "replace")
    return sinks.read_results(spark, path, REPORT_SCHEMA)


_EXTREMES_SQL = """
dx AS (SELECT arg_min(symbol, (-count, symbol)) AS ms, max(count) AS mc,
              arg_min(symbol, (count, symbol)) AS ls, min(count) AS lc FROM digits),
lx AS (SELECT arg_min(symbol, (-count, symbol)) AS ms, max(count) AS mc,
              arg_min(symbol, (count, symbol)) AS ls, min(count) AS lc FROM letters)"""

_REPORT_ROWS_SQL = """
SELECT 'row_count' AS metric, NULL::VARCHAR AS symbol, rows::BIGINT AS int_value, NULL::DOUBLE AS real_value FROM base
UNION ALL SELECT 'mean', NULL, NULL, mean FROM base
UNION ALL SELECT 'digit_most', ms, mc, NULL FROM dx
UNION ALL SELECT 'digit_least', ls, lc, NULL FROM dx
UNION ALL SELECT 'letter_most', ms, mc, NULL FROM lx
UNION ALL SELECT 'letter_least', ls, lc, NULL FROM lx
UNION ALL SELECT 'empty_reduce', NULL, 0, NULL
UNION ALL SELECT 'subtract_fold', NULL, fold, NULL FROM base"""

# The main report as one DuckDB statement over the numbers table, for checks
# by another engine. Aggregates without GROUP BY give one row of nulls when
# there are no digits or letters, as the report does.
PROFILE_REPORT_SQL = letter_counts_sql("SELECT * FROM numbers", "n") + f""",
digits AS ({DIGIT_FREQUENCY_SQL}),
{_EXTREMES_SQL},
base AS (SELECT count(*) AS rows, avg(n) AS mean,
                CAST(2 * arg_min(n, (num_id, n)) FILTER (WHERE n IS NOT NULL) - sum(n) AS BIGINT) AS fold
         FROM numbers)
{_REPORT_ROWS_SQL}
"""


# The parametric report of the last run_grid row, as one DuckDB statement:
# the integers 1..N, segments (i * P - 1) div N folded by subtraction and
# then folded in order, and the hand-built lists 10..50 and 10, 20, 30.
PROFILE_PARAMETRIC_SQL = letter_counts_sql(
    "SELECT range AS n FROM range(1, (SELECT n_max FROM run_grid ORDER BY grid_id DESC LIMIT 1) + 1)", "n"
) + f""",
g AS (SELECT n_max, partitions FROM run_grid ORDER BY grid_id DESC LIMIT 1),
digits AS (SELECT c AS symbol, count(*) AS count
           FROM (SELECT unnest(string_split(CAST(n AS VARCHAR), '')) AS c FROM src) GROUP BY c),
{_EXTREMES_SQL},
segs AS (SELECT (src.n * g.partitions - 1) // g.n_max AS seg, 2 * min(src.n) - sum(src.n) AS part
         FROM src, g GROUP BY 1),
base AS (SELECT count(*) AS rows, avg(n) AS mean,
                (SELECT CAST(2 * arg_min(part, seg) - sum(part) AS BIGINT) FROM segs) AS fold FROM src),
five(i, v) AS (VALUES (1, 10), (2, 20), (3, 30), (4, 40), (5, 50)),
fsegs AS (SELECT p, (i * p - 1) // 5 AS seg, 2 * arg_min(v, i) - sum(v) AS part
          FROM five, (VALUES (2), (4), (6)) ps(p) GROUP BY p, seg),
ffold AS (SELECT p, CAST(2 * arg_min(part, seg) - sum(part) AS BIGINT) AS result FROM fsegs GROUP BY p),
three(i, v) AS (VALUES (1, 10), (2, 20), (3, 30)),
report AS ({_REPORT_ROWS_SQL}
  UNION ALL SELECT 'fold_p' || p, NULL, result, NULL FROM ffold
  UNION ALL SELECT 'last_value', NULL, arg_max(v, i), NULL FROM three)
SELECT g.n_max, g.partitions, report.* FROM g, report
"""


# ------------------------------------------------------------------ ranges

def fixed_list_metrics(spark: SparkSession) -> DataFrame:
    """Metric rows for the hand-built lists: the folds of 10, 20, 30, 40, 50 in 2, 4 and
    6 segments, and the last of 10, 20, 30 under one key.

    The lists carry their positions, so the folds need no ranking.
    """
    five = generated.from_rows(
        spark, [(1, i + 1, 5, v) for i, v in enumerate([10, 20, 30, 40, 50])],
        "key long, pos long, size long, value long",
    )
    three = generated.from_rows(
        spark, [(1, i + 1, v) for i, v in enumerate([10, 20, 30])], "key long, ord long, value long"
    )
    folds = folding.fold_positioned(five, ["key"], "value", "pos", "size", [2, 4, 6])
    last = reducing.last_by_key(three, "key", "value", ["ord"])
    rows = folds.select(
        F.concat(F.lit("fold_p"), F.col("segments").cast("string")).alias("metric"), F.col("result").alias("int_value")
    ).unionByName(last.select(F.lit("last_value").alias("metric"), F.col("last_value").alias("int_value")))
    return rows.select(
        "metric", F.lit(None).cast("string").alias("symbol"), F.col("int_value").cast("bigint"),
        F.lit(None).cast("double").alias("real_value"),
    )


def _range_values(spark: SparkSession, sizes: Sequence[int], slices: int | None = None) -> DataFrame:
    """``(n_max, n)`` for 1..N of every size N."""
    parts = [generated.integers(spark, n, slices).withColumn("n_max", F.lit(n).cast("bigint")) for n in sizes]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def range_profiles(spark: SparkSession, runs: DataFrame, slices: int | None = None) -> DataFrame:
    """Parametric profiles for each ``(n_max, partitions)`` row of ``runs``.

    The distinct sizes of the run table are read to the driver to build one
    range for each. On a range the position of ``n`` is ``n`` itself, so the
    segmented fold needs no ranking. Spark picks the joins with the run table by
    its size.
    """
    runs = runs.select(F.col("n_max").cast("bigint"), F.col("partitions").cast("int")).distinct()
    sizes = sorted(r.n_max for r in runs.select("n_max").distinct().collect())
    values = _range_values(spark, sizes, slices)
    wide = profile_columns(values, "n", ["n_max"], with_fold=False).join(runs, on="n_max")
    folds = folding.fold_positioned(
        values.join(runs, on="n_max"), ["n_max"], "n", "n", "n_max", "partitions", "fold"
    ).withColumnRenamed("segments", "partitions")
    wide = wide.join(folds, on=["n_max", "partitions"], how="left")
    # The same few rows for every run.
    fixed = runs.withColumn("_all", F.lit(1)).join(fixed_list_metrics(spark).withColumn("_all", F.lit(1)), "_all")
    return _metric_rows(wide, ["n_max", "partitions"]).unionByName(fixed.drop("_all"))


def profile_parametric(spark: SparkSession, folder: str, grid_id: int | None = None,
                       out: str | None = None) -> DataFrame:
    """Parametric profile of 1..N in P slices for one run_grid row, appended
    to the results table (earlier rows stay); returns the table."""
    _, n_max, partitions = grid_row(spark, folder, grid_id)
    path = out or fresh_folder(spark, "profile-parametric")
    runs = spark.createDataFrame([(n_max, partitions)], "n_max bigint, partitions int")
    report = range_profiles(spark, runs, partitions)
    sinks.write_results(report, path, "append")
    return sinks.read_results(spark, path, PARAMETRIC_SCHEMA)


def _complete_grid_ids(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        stored = sinks.read_results(spark, path, SWEEP_SCHEMA)
        stored.limit(1).collect()
    except AnalysisException:
        return None
    return stored.groupBy("grid_id").agg(F.count_distinct("metric").alias("_m")).where(
        F.col("_m") == len(PARAMETRIC_METRICS)
    ).select("grid_id")


def profile_sweep(spark: SparkSession, folder: str, out: str | None = None,
                  rows_per_chunk: int = 35) -> DataFrame:
    """Parametric profile of every run_grid row, appended per grid row.

    Pending grid rows are processed in chunks of ``rows_per_chunk`` (in
    grid_id order), each one plan and one write that replaces exactly the
    ``grid_id`` folders it holds. A restart first reads which grid rows are
    complete and skips them; a grid row left half-written by a stop is
    redone and replaced, so each grid row's metrics appear exactly once.
    """
    path = out or fresh_folder(spark, "profile-sweep")
    grid = read_table(spark, folder, "run_grid")
    done = _complete_grid_ids(spark, path)
    pending = grid if done is None else grid.join(done, on="grid_id", how="left_anti")
    ids = [r.grid_id for r in pending.select("grid_id").orderBy("grid_id").collect()]
    for start in range(0, len(ids), rows_per_chunk):
        chunk = ids[start:start + rows_per_chunk]
        # From the run table itself: what is pending depends on the results, which each chunk rewrites.
        rows = grid.where(F.col("grid_id").isin(chunk))
        reports = range_profiles(spark, rows.select("n_max", "partitions"))
        tagged = reports.join(
            F.broadcast(rows.select("grid_id", "n_max", "partitions", "pass_no")),
            on=["n_max", "partitions"],
        )
        sinks.replace_groups(tagged.select(*SWEEP_SCHEMA.names), path, "grid_id")
    return sinks.read_results(spark, path, SWEEP_SCHEMA).select(
        "grid_id", "n_max", "partitions", "pass_no", "metric", "symbol", "int_value", "real_value"
    )
