"""Jobs that build a further product from the input tables: an index, a history, totals.

Each takes ``(spark, folder)``. The SQL constants state the same results for an
independent engine over the same tables.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.functions import text
from keyfold.operators import folding, frequency, ordered, records, reducing
from keyfold.operators import words as word_ops
from keyfold.plans.params import DEFAULT_N, DEFAULT_P
from keyfold.session import cut_lineage, fresh_folder
from keyfold.sources import generated, ingest
from keyfold.sources.tables import SCHEMAS, read_table, table_path
from keyfold.streaming import jobs as streams


def sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Number and total price of the orders of each country.

    Orders without a known customer or nation are one row with null country.
    """
    orders, customer, nation = (spark.read.parquet(table_path(folder, t)) for t in ("orders", "customer", "nation"))
    sales = orders.join(customer, orders.o_custkey == customer.c_custkey, "left").join(
        nation, customer.c_nationkey == nation.n_nationkey, "left"
    )
    return sales.groupBy(F.col("n_name").alias("country")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("o_totalprice").cast("double").alias("sales")
    )


SALES_BY_COUNTRY_SQL = """
SELECT n_name AS country, count(*) AS orders, CAST(sum(o_totalprice) AS DOUBLE) AS sales
FROM orders LEFT JOIN customer ON o_custkey = c_custkey LEFT JOIN nation ON c_nationkey = n_nationkey GROUP BY 1
"""


def _distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines").dropDuplicates(["line_id"])


def next_word_counts(
    spark: SparkSession, folder: str, add=lambda a, b: a + b
) -> DataFrame:
    """How often each word is followed by each other word on a line, and with what share.

    Pairs are counted per input partition first; the user's function ``add`` then
    combines these counts under the two-part key.
    """
    words = _distinct_lines(spark, folder).select(text.words(F.col("text")).alias("w")).where(F.size("w") > 1)
    following = F.arrays_zip(
        F.slice("w", F.lit(1), F.size("w") - 1).alias("first"), F.slice("w", F.lit(2), F.size("w") - 1).alias("second")
    )
    counted = (
        words.select(F.inline(following)).groupBy("first", "second", F.spark_partition_id().alias("part"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    pairs = reducing.reduce_by_key(counted, ["first", "second"], "count", add)
    totals = pairs.groupBy(F.col("first").alias("of")).agg(F.sum("count").alias("total"))
    return pairs.join(totals, F.col("first") == F.col("of")).select(
        "first", "second", "count", (F.col("count") / F.col("total")).alias("share")
    )


_LINE_WORDS_SQL = (
    f"SELECT *, list_filter(regexp_split_to_array(text, '{text.WHITE_SPACE_CLASS}+'), lambda x: x <> '') AS w "
    "FROM (SELECT DISTINCT * FROM text_lines)"
)

NEXT_WORD_COUNTS_SQL = f"""
WITH p AS (SELECT unnest(w[:-2]) AS first, unnest(w[2:]) AS second FROM ({_LINE_WORDS_SQL}) WHERE len(w) > 1),
c AS (SELECT first, second, count(*) AS count FROM p GROUP BY 1, 2)
SELECT first, second, count, count / sum(count) OVER (PARTITION BY first) AS share FROM c
"""


def extremes_by_size(spark: SparkSession, folder: str, partitions: int = DEFAULT_P, largest: int = DEFAULT_N) -> DataFrame:
    """The most and least common digit and letter of the integers 1..N for growing N.

    N takes the sizes of run_grid and ``largest``, which is cut into ``partitions``
    slices. ``changed`` tells whether a symbol differs from the next smaller size.
    """
    sizes = {r[0] for r in read_table(spark, folder, "run_grid").select("n_max").distinct().collect()} - {largest}
    values = generated.integers(spark, largest, partitions).withColumn("n_max", F.lit(largest).cast("bigint"))
    for size in sorted(sizes):
        values = values.unionByName(generated.integers(spark, size).withColumn("n_max", F.lit(size).cast("bigint")))

    def named(kind: str, counts: DataFrame) -> DataFrame:
        found = frequency.extremes(counts, ["n_max"])
        return found.select(
            "n_max",
            F.col("most_symbol").alias(f"{kind}_most"), F.col("most_count").alias(f"{kind}_most_count"),
            F.col("least_symbol").alias(f"{kind}_least"), F.col("least_count").alias(f"{kind}_least_count"),
        )

    both = named("digit", frequency.digit_frequency(values, "n", ["n_max"])).join(
        named("letter", frequency.letter_frequency(values, "n", ["n_max"])), "n_max"
    )
    # One row per size.
    symbols = F.struct("digit_most", "digit_least", "letter_most", "letter_least")
    before = F.lag(symbols).over(Window.orderBy("n_max"))
    return both.withColumn("changed", before.isNotNull() & ~symbols.eqNullSafe(before))


def partition_sensitivity_by_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Per key and reducer, whether cutting the key's rows into 2, 4 or 6 segments changes the result."""
    pairs = read_table(spark, folder, "keyed_pairs")
    return folding.layout_sensitivity(pairs, "key", "value", ["ord"], (2, 4, 6))


def search_index(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write an inverted index of the text lines to a new folder, and return it.

    One row per word and document: ``occurrences``, the ``lines`` that hold the word, the
    number of ``docs`` with it, and its tf-idf ``weight``.
    """
    lines = _distinct_lines(spark, folder)
    held = (
        lines.select("doc", "line_no", F.explode(text.words(F.col("text"))).alias("word"))
        .groupBy("word", "doc", "line_no").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("word", "doc").agg(F.sum("n").alias("occurrences"), F.sort_array(F.collect_list("line_no")).alias("lines"))
    )
    spread = held.groupBy(F.col("word").alias("of")).agg(F.count(F.lit(1)).alias("docs"))
    total = lines.agg(F.count_distinct("doc").alias("total"))
    index = held.join(spread, F.col("word") == F.col("of")).join(F.broadcast(total)).select(
        "word", "doc", "occurrences", "lines", "docs",
        (F.col("occurrences") * F.log(F.col("total") / F.col("docs"))).alias("weight"),
    )
    path = out or fresh_folder(spark, "search-index")
    index.write.parquet(path)
    return spark.read.schema(index.schema).parquet(path)


SEARCH_INDEX_SQL = f"""
WITH l AS ({_LINE_WORDS_SQL}), x AS (SELECT doc, line_no, unnest(w) AS word FROM l),
h AS (SELECT word, doc, count(*) AS occurrences, list_sort(list(DISTINCT line_no)) AS lines FROM x GROUP BY 1, 2)
SELECT *, count(*) OVER (PARTITION BY word) AS docs,
       occurrences * ln((SELECT count(DISTINCT doc) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS weight FROM h
"""


def daily_record_totals(spark: SparkSession, folder: str) -> DataFrame:
    """For each day in UTC, the updates on it, and how many records held a value at its end and their total.

    A record adds to a day only what changed since its last one, so a day's total is a
    running sum over days and no record is repeated for days without updates.
    """
    updates = read_table(spark, folder, "record_updates").dropDuplicates(["update_id"])
    last = F.struct("seq", "update_id", "value")
    # Days since 1970 in UTC, whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("event_time") / F.lit(86_400_000_000)).cast("int"))
    daily = updates.groupBy("record_key", day.alias("day")).agg(
        F.max(last).alias("last"), F.count(F.lit(1)).alias("updates")
    )
    # Within a record there is one row per day.
    days = Window.partitionBy("record_key").orderBy("day")
    held = daily.withColumn("now", F.max("last").over(days.rowsBetween(Window.unboundedPreceding, 0))["value"])
    held = held.withColumn("was", F.lag("now").over(days))

    def exact(value: Column) -> Column:
        return F.coalesce(value.cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))

    changes = held.groupBy("day").agg(
        F.sum("updates").alias("updates"),
        F.sum(F.col("now").isNotNull().cast("bigint") - F.col("was").isNotNull().cast("bigint")).alias("more"),
        F.sum(exact(F.col("now")) - exact(F.col("was"))).alias("change"),
    )
    span = changes.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a IS NOT NULL")
    calendar = span.select(F.explode(F.expr("sequence(a, b, interval 1 day)")).alias("day"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    filled = calendar.join(changes, "day", "left").select(
        "day", F.coalesce("updates", F.lit(0)).alias("updates"),
        F.coalesce(F.sum("more").over(running), F.lit(0)).alias("records"), F.sum("change").over(running).alias("sum"),
    )
    return filled.select("day", "updates", "records", F.when(F.col("records") > 0, F.col("sum").cast("bigint")).alias("total"))


RECORD_HISTORY_SQL = """
SELECT update_id, record_key, value, event_time AS valid_from,
       lead(event_time) OVER (PARTITION BY record_key ORDER BY seq, update_id) AS valid_to
FROM (SELECT DISTINCT * FROM record_updates)
"""


def load_all_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the five raw tables into clean and quarantined rows, and account for every row read."""
    base = out or fresh_folder(spark, "load-all")

    def ingest_updates(spark, path, schema, to):
        return ingest.ingest(spark, path, schema, "update_id", [], to)

    loaders = {
        "numbers": ingest.ingest_numbers, "keyed_pairs": ingest.ingest_pairs, "words": ingest.ingest_words,
        "text_lines": ingest.ingest_text_lines, "record_updates": ingest_updates,
    }
    report = None
    for name, load in loaders.items():
        to = f"{base}/{name}"
        clean = load(spark, table_path(folder, name), SCHEMAS[name], to).agg(F.count(F.lit(1)).alias("clean"))
        rejected = ingest.read_quarantine(spark, to, SCHEMAS[name]).agg(F.count(F.lit(1)).alias("quarantined"))
        read = read_table(spark, folder, name).agg(F.count(F.lit(1)).alias("rows_read"))
        # Three one-row tables.
        row = read.join(F.broadcast(rejected)).join(F.broadcast(clean)).select(
            F.lit(name).alias("table_name"), "rows_read",
            (F.col("rows_read") - F.col("quarantined") - F.col("clean")).alias("replays"), "quarantined", "clean",
        )
        report = row if report is None else report.unionByName(row)
    return report


def _distinct_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "keyed_pairs").dropDuplicates(["pair_id"])


def _add(a, b):
    return a + b


def _later(a, b):
    return b


def running_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """For each row of keyed_pairs, the running total and the latest value of its key."""
    found = ordered.running_reduce(
        _distinct_pairs(spark, folder), "key", "value", ["ord", "pair_id"], {"total": _add, "last": _later}
    )
    return found.select("pair_id", "key", "total", "last")


RUNNING_REDUCE_SQL = """
SELECT pair_id, key, CAST(sum(value) OVER w AS BIGINT) AS total, last_value(value IGNORE NULLS) OVER w AS last
FROM (SELECT DISTINCT * FROM keyed_pairs)
WINDOW w AS (PARTITION BY key ORDER BY ord, pair_id ROWS UNBOUNDED PRECEDING)
"""


def ordered_python_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """The latest non-null value of each key, by a Python function to which order matters."""
    return ordered.ordered_reduce(_distinct_pairs(spark, folder), "key", "value", ["ord", "pair_id"], _later)


ORDERED_PYTHON_REDUCE_SQL = """
SELECT key, arg_max(value, (ord, pair_id)) FILTER (value IS NOT NULL) AS value FROM keyed_pairs GROUP BY key
"""


def median_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return reducing.median_by_key(_distinct_pairs(spark, folder), "key", "value")


MEDIAN_BY_KEY_SQL = """
SELECT key, count(value) AS count, CAST(median(value) AS DOUBLE) AS median
FROM (SELECT DISTINCT * FROM keyed_pairs) GROUP BY key
"""


def busiest_moment(spark: SparkSession, folder: str) -> DataFrame:
    """When the most records held a value at the same time, and how many."""
    return records.busiest_periods(read_table(spark, folder, "record_updates"))


def silent_records(
    spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Records that went 14 days without an update, and when they came back.

    The feed is read as a stream into a stored table, exactly once however often the job
    stops, and silences are told from all updates so far. Run again as the feed grows, it reports silences
    while they last and corrects those into which a late update falls.
    """
    return records.silences(streams.ingest_updates(spark, folder, out, checkpoint))


SILENT_RECORDS_SQL = """
SELECT record_key, event_time AS silent_from, after AS silent_to FROM (
  SELECT *, lead(event_time) OVER (PARTITION BY record_key ORDER BY event_time) AS after
  FROM (SELECT DISTINCT record_key, event_time FROM record_updates))
WHERE coalesce(after, (SELECT max(event_time) FROM record_updates)) >= event_time + INTERVAL 336 HOURS
"""


def frequent_word_sets(spark: SparkSession, folder: str, least_share: float = 0.01) -> DataFrame:
    """Sets of words that at least ``least_share`` of the lines with words hold, and how many lines do.

    A set that is part of a larger one held by as many lines is left out. Lines are shuffled by
    their frequent words only.
    """
    held = _distinct_lines(spark, folder).select(F.array_distinct(text.words(F.col("text"))).alias("items")).where(F.size("items") > 0)
    lines = held.count()
    # Half a line less, so that rounding doesn't exclude a set that just reaches the share.
    enough = max(math.ceil(round(least_share * lines, 6)) - 0.5, 0.5) / max(lines, 1)
    found = FPGrowth(itemsCol="items", minSupport=enough).fit(held).freqItemsets
    sets = cut_lineage(found.select(F.array_sort("items").alias("words"), F.col("freq").alias("lines")))
    parts = sets.where(F.size("words") > 1).select(
        F.explode(F.transform("words", lambda w: F.array_remove("words", w))).alias("words"), "lines"
    )
    return sets.join(parts.distinct(), ["words", "lines"], "left_anti")


def word_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every word of the text lines, ranked by how important the words are that lead to it."""
    words = _distinct_lines(spark, folder).select(F.explode(text.words(F.col("text"))).alias("word")).distinct()
    return word_ops.rank_words(words, next_word_counts(spark, folder))


def spelling_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Likely misspellings in the words table: words that are one error away from a more frequent one."""
    words = read_table(spark, folder, "words").dropDuplicates(["word_id"]).where("word <> ''")
    return word_ops.likely_misspellings(words.groupBy("word").agg(F.count(F.lit(1)).alias("count")))
