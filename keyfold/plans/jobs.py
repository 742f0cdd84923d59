"""Batch jobs over the input tables, one function per named result.

Each job takes ``(spark, folder)`` and returns a DataFrame. Jobs read only
the columns they use (the scan prunes the rest) and leave every physical
choice to Spark. The SQL constants beside some jobs state the same result
for an independent engine over the same tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions import spelling, text
from keyfold.functions.text import split_words_py
from keyfold.functions import pyfuncs
from keyfold.operators import approx, folding, frequency, mapping, records, reducing, words
from keyfold.operators.ranking import ordered_positions
from keyfold.plans.params import largest_size, size_and_slices
from keyfold.session import fresh_folder
from keyfold.sources import generated, ingest, sinks
from keyfold.sources.tables import SCHEMAS, read_table, table_path


def _pairs(spark, folder) -> DataFrame:
    return read_table(spark, folder, "keyed_pairs")


def _distinct_pairs(spark, folder) -> DataFrame:
    """keyed_pairs with replays removed (rows equal in pair_id are copies)."""
    return _pairs(spark, folder).dropDuplicates(["pair_id"])


def _numbers(spark, folder) -> DataFrame:
    return read_table(spark, folder, "numbers")


def _words(spark, folder) -> DataFrame:
    return read_table(spark, folder, "words")


def _lines(spark, folder) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def _updates(spark, folder) -> DataFrame:
    return read_table(spark, folder, "record_updates")


# ---------------------------------------------------------------- keyed reduce

def reduce_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Largest value per key of keyed_pairs, given as a binary function."""
    return reducing.reduce_by_key(_pairs(spark, folder), "key", "value", lambda a, b: F.greatest(a, b))


LARGEST_VALUE_PER_KEY_SQL = "SELECT key, max(value) AS value FROM keyed_pairs GROUP BY key"


def general_reduce_unordered(spark: SparkSession, folder: str) -> DataFrame:
    """Sum per key of keyed_pairs through the general binary-function reduce,
    applied in whatever order values meet."""
    return reducing.reduce_by_key(_pairs(spark, folder), "key", "value", lambda a, b: a + b)


SUM_PER_KEY_UNORDERED_SQL = "SELECT key, CAST(sum(value) AS BIGINT) AS value FROM keyed_pairs GROUP BY key"


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    return reducing.row_count(_pairs(spark, folder))


ROW_COUNT_SQL = "SELECT count(*) AS rows FROM keyed_pairs"


def sum_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return reducing.sum_by_key(_pairs(spark, folder), "key", "value", "total")


SUM_BY_KEY_SQL = "SELECT key, CAST(sum(value) AS BIGINT) AS total FROM keyed_pairs GROUP BY key"


def mean(spark: SparkSession, folder: str) -> DataFrame:
    return reducing.mean(_numbers(spark, folder), "n")


MEAN_SQL = (
    "SELECT count(n) AS count, CAST(sum(n) AS BIGINT) AS sum, "
    "sum(n)::DOUBLE / nullif(count(n), 0) AS mean FROM numbers"
)


def mark_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return reducing.mark_collisions(_pairs(spark, folder), "key", "value", "hello")


MARK_COLLISIONS_SQL = (
    "SELECT key, CASE WHEN count(*) = 1 THEN CAST(min(value) AS VARCHAR) ELSE 'hello' END AS value "
    "FROM keyed_pairs GROUP BY key"
)


def empty_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Map every pair to nothing, then reduce by key: no rows."""
    pairs = _pairs(spark, folder)
    dropped = mapping.flat_map(pairs, lambda k, v: mapping.empty_pairs("string", "bigint"), "key", "value")
    return reducing.reduce_by_key(dropped, "key", "value", F.sum("value"))


EMPTY_REDUCE_SQL = "SELECT key, CAST(sum(value) AS BIGINT) AS value FROM keyed_pairs WHERE false GROUP BY key"


def last_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return reducing.last_by_key(_pairs(spark, folder), "key", "value", ["ord"], "last_value")


LAST_BY_KEY_SQL = (
    "SELECT key, arg_max_null(value, (ord, coalesce(value, -9223372036854775808), value IS NOT NULL)) "
    "AS last_value FROM keyed_pairs GROUP BY key"
)


def first_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return reducing.first_by_key(_pairs(spark, folder), "key", "value", ["ord"], "first_value")


FIRST_BY_KEY_SQL = (
    "SELECT key, arg_min_null(value, (ord, value IS NOT NULL, coalesce(value, -9223372036854775808))) "
    "AS first_value FROM keyed_pairs GROUP BY key"
)


def key_value_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reducing.value_stats(_distinct_pairs(spark, folder), "key", "value")


KEY_VALUE_STATS_SQL = """
SELECT key, count(*) AS rows, count(value) AS count, CAST(sum(value) AS BIGINT) AS sum,
       min(value) AS min, max(value) AS max, sum(value)::DOUBLE / nullif(count(value), 0) AS mean
FROM (SELECT DISTINCT * FROM keyed_pairs) GROUP BY key
"""


def python_reduce_max(spark: SparkSession, folder: str) -> DataFrame:
    """Largest value per key through a user Python binary function."""
    from pyspark.sql import types as T

    return pyfuncs.python_reduce(_pairs(spark, folder), "key", "value", max, T.LongType())


# ---------------------------------------------------------------- ordered folds

def subtract_fold(spark: SparkSession, folder: str) -> DataFrame:
    return folding.subtract_fold(_pairs(spark, folder), "key", "value", ["ord"])


SUBTRACT_FOLD_SQL = (
    "SELECT key, CAST(2 * arg_min(value, (ord, value)) - sum(value) AS BIGINT) AS result "
    "FROM keyed_pairs GROUP BY key"
)


def segmented_fold(spark: SparkSession, folder: str, segments: int = 4) -> DataFrame:
    return folding.segmented_fold(_pairs(spark, folder), "key", "value", ["ord"], segments)


def _segmented_sql(p: int) -> str:
    return f"""
WITH v AS (
  SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY ord, value) AS i,
         count(*) OVER (PARTITION BY key) AS m
  FROM keyed_pairs WHERE value IS NOT NULL),
s AS (SELECT key, (i * {p} - 1) // m AS seg, 2 * arg_min(value, i) - sum(value) AS r
      FROM v GROUP BY key, seg),
f AS (SELECT key, CAST(2 * arg_min(r, seg) - sum(r) AS BIGINT) AS result FROM s GROUP BY key)
SELECT k.key, f.result FROM (SELECT DISTINCT key FROM keyed_pairs) k
LEFT JOIN f ON k.key IS NOT DISTINCT FROM f.key
"""


SEGMENTED_FOLD_SQL = _segmented_sql(4)


def partition_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    return folding.partition_sensitivity(_pairs(spark, folder), "key", "value", ["ord"], (2, 4, 6))


PARTITION_SENSITIVITY_SQL = f"""
WITH p2 AS ({_segmented_sql(2)}), p4 AS ({_segmented_sql(4)}), p6 AS ({_segmented_sql(6)})
SELECT p2.key, p2.result AS fold_p2, p4.result AS fold_p4, p6.result AS fold_p6,
       coalesce(list_unique(list_filter([p2.result, p4.result, p6.result], lambda x: x IS NOT NULL)) > 1, false)
         AS sensitive
FROM p2 JOIN p4 ON p2.key IS NOT DISTINCT FROM p4.key JOIN p6 ON p2.key IS NOT DISTINCT FROM p6.key
"""


def reducer_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    return folding.reducer_order_audit(_distinct_pairs(spark, folder), "key", "value", ["ord"])


def hot_key_subtract_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Subtraction fold of all of numbers.n under one key, in num_id order,
    for 1, 2, 4, 8 and 16 segments."""
    values = _numbers(spark, folder).dropDuplicates(["num_id"]).select("num_id", "n")
    values = values.withColumn("_all", F.lit(1))
    counts = [1, 2, 4, 8, 16]
    folds = folding.segmented_fold(values, "_all", "n", ["num_id"], counts).select(
        F.col("segments").alias("partitions"), "result"
    )
    # Every segment count has a row, also where there is nothing to fold.
    return spark.createDataFrame([(p,) for p in counts], folds.select("partitions").schema).join(folds, "partitions", "left")


# ---------------------------------------------------------------- digits and letters

def digit_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return frequency.digit_frequency(_numbers(spark, folder), "n")


DIGIT_FREQUENCY_SQL = """
SELECT c AS symbol, count(*) AS count
FROM (SELECT unnest(string_split(CAST(abs(n::HUGEINT) AS VARCHAR), '')) AS c FROM numbers WHERE n IS NOT NULL)
GROUP BY c
"""


def letter_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return frequency.letter_frequency(_numbers(spark, folder), "n")


def digit_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return frequency.extremes(frequency.digit_frequency(_numbers(spark, folder), "n"))


DIGIT_EXTREMES_SQL = f"""
WITH f AS ({DIGIT_FREQUENCY_SQL})
SELECT arg_min(symbol, (-count, symbol)) AS most_symbol, max(count) AS most_count,
       arg_min(symbol, (count, symbol)) AS least_symbol, min(count) AS least_count
FROM f HAVING count(*) > 0
"""


def letter_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return frequency.extremes(frequency.letter_frequency(_numbers(spark, folder), "n"))


def most_frequent(spark: SparkSession, folder: str) -> DataFrame:
    freq = frequency.digit_frequency(_numbers(spark, folder), "n", by=["slice_no"])
    return frequency.most_frequent(freq, ["slice_no"])


def least_frequent(spark: SparkSession, folder: str) -> DataFrame:
    freq = frequency.digit_frequency(_numbers(spark, folder), "n", by=["slice_no"])
    return frequency.least_frequent(freq, ["slice_no"])


_SLICE_DIGITS_SQL = """
WITH f AS (
  SELECT slice_no, c AS symbol, count(*) AS count
  FROM (SELECT slice_no, unnest(string_split(CAST(abs(n::HUGEINT) AS VARCHAR), '')) AS c
        FROM numbers WHERE n IS NOT NULL)
  GROUP BY slice_no, c)
"""

MOST_FREQUENT_SQL = _SLICE_DIGITS_SQL + (
    "SELECT slice_no, arg_min(symbol, (-count, symbol)) AS symbol, max(count) AS count "
    "FROM f GROUP BY slice_no"
)
LEAST_FREQUENT_SQL = _SLICE_DIGITS_SQL + (
    "SELECT slice_no, arg_min(symbol, (count, symbol)) AS symbol, min(count) AS count "
    "FROM f GROUP BY slice_no"
)


def digit_extremes_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return frequency.digit_extremes_by(_distinct_pairs(spark, folder), "value", ["key"])


def letter_extremes_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return frequency.letter_extremes_by(_distinct_pairs(spark, folder), "value", ["key"])


def spell_numbers(spark: SparkSession, folder: str) -> DataFrame:
    nums = _numbers(spark, folder)
    return nums.select("num_id", "n", spelling.spell(F.col("n")).alias("name"))


def spell_numbers_clamped(spark: SparkSession, folder: str) -> DataFrame:
    nums = _numbers(spark, folder)
    return nums.select("num_id", "n", spelling.spell(F.col("n"), clamp_thousands=True).alias("name"))


def _range(spark, folder, grid_id, n, partitions) -> DataFrame:
    size, slices = size_and_slices(spark, folder, grid_id, n, partitions)
    return generated.integers(spark, size, slices)


def digit_extremes_range(spark: SparkSession, folder: str, grid_id: int | None = None,
                         n: int | None = None, partitions: int | None = None) -> DataFrame:
    return frequency.extremes(frequency.digit_frequency(_range(spark, folder, grid_id, n, partitions), "n"))


def letter_extremes_range(spark: SparkSession, folder: str, grid_id: int | None = None,
                          n: int | None = None, partitions: int | None = None) -> DataFrame:
    return frequency.extremes(frequency.letter_frequency(_range(spark, folder, grid_id, n, partitions), "n"))


def letter_extremes_range_clamped(spark: SparkSession, folder: str, grid_id: int | None = None,
                                  n: int | None = None, partitions: int | None = None) -> DataFrame:
    ints = _range(spark, folder, grid_id, n, partitions)
    return frequency.extremes(frequency.letter_frequency(ints, "n", clamp_thousands=True))


_LAST_GRID_RANGE = "range(1, (SELECT n_max FROM run_grid ORDER BY grid_id DESC LIMIT 1) + 1)"

DIGIT_EXTREMES_RANGE_SQL = f"""
WITH f AS (SELECT c AS symbol, count(*) AS count
           FROM (SELECT unnest(string_split(CAST(range AS VARCHAR), '')) AS c FROM {_LAST_GRID_RANGE})
           GROUP BY c)
SELECT arg_min(symbol, (-count, symbol)) AS most_symbol, max(count) AS most_count,
       arg_min(symbol, (count, symbol)) AS least_symbol, min(count) AS least_count FROM f
"""


def slice_profile(spark: SparkSession, folder: str) -> DataFrame:
    nums = _numbers(spark, folder).dropDuplicates(["num_id"])
    n = F.col("n")
    return nums.groupBy("slice_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(n).alias("count"),
        F.min(n).alias("min_n"),
        F.max(n).alias("max_n"),
        F.sum(n.cast(reducing.EXACT)).cast("bigint").alias("sum_n"),
        F.min("num_id").alias("first_id"),
        F.max("num_id").alias("last_id"),
    )


SLICE_PROFILE_SQL = """
SELECT slice_no, count(*) AS rows, count(n) AS count, min(n) AS min_n, max(n) AS max_n,
       CAST(sum(n) AS BIGINT) AS sum_n, min(num_id) AS first_id, max(num_id) AS last_id
FROM (SELECT DISTINCT * FROM numbers) GROUP BY slice_no
"""


# ---------------------------------------------------------------- words

def key_by(spark: SparkSession, folder: str) -> DataFrame:
    return mapping.key_by_first_char(_words(spark, folder), "word", keep=["word_id"])


KEY_BY_SQL = "SELECT word_id, substring(word, 1, 1) AS key, word AS value FROM words"


def key_constant(spark: SparkSession, folder: str) -> DataFrame:
    return mapping.key_constant(_words(spark, folder), "word", 1).select(
        F.col("key").cast("bigint").alias("key"), "value"
    )


KEY_CONSTANT_SQL = "SELECT CAST(1 AS BIGINT) AS key, word AS value FROM words"


def map_values(spark: SparkSession, folder: str) -> DataFrame:
    keyed = mapping.key_by_first_char(_words(spark, folder), "word", keep=["word_id"])
    return mapping.map_values(keyed, text.length, "value", "length")


MAP_VALUES_SQL = "SELECT word_id, substring(word, 1, 1) AS key, CAST(length(word) AS INTEGER) AS length FROM words"


def rekey(spark: SparkSession, folder: str) -> DataFrame:
    return mapping.rekey(_words(spark, folder), lambda w: text.length(w) % 2, "word", "parity", keep=["word_id"])


REKEY_SQL = "SELECT word_id, CAST(length(word) % 2 AS INTEGER) AS parity FROM words"


def project_values(spark: SparkSession, folder: str) -> DataFrame:
    keyed = map_values(spark, folder)
    return mapping.project_values(keyed, "length")


PROJECT_VALUES_SQL = "SELECT CAST(length(word) AS INTEGER) AS length FROM words"


def drop_rows(spark: SparkSession, folder: str) -> DataFrame:
    w = _words(spark, folder)
    return mapping.drop_rows(w, text.length(F.col("word")) % 2 == 1)


DROP_ROWS_SQL = "SELECT word_id, word FROM words WHERE length(word) % 2 = 1"


def _code_points(s):
    return None if s is None else len(s)


def python_map_length(spark: SparkSession, folder: str) -> DataFrame:
    w = _words(spark, folder)
    return w.select("word_id", pyfuncs.python_map("word", _code_points, "int").alias("length"))


PYTHON_MAP_SQL = "SELECT word_id, CAST(length(word) AS INTEGER) AS length FROM words"


def distinct_pairs(spark: SparkSession, folder: str) -> DataFrame:
    keyed = mapping.key_by_first_char(_words(spark, folder), "word")
    return mapping.distinct_pairs(keyed, "key", "value")


DISTINCT_PAIRS_SQL = "SELECT DISTINCT substring(word, 1, 1) AS key, word AS value FROM words"


def sort_pairs(spark: SparkSession, folder: str) -> DataFrame:
    keyed = mapping.key_by_first_char(_words(spark, folder), "word", keep=["word_id"])
    ranked = ordered_positions(keyed, ["key", "value", "word_id"])
    return ranked.select("position", "key", "value", "word_id")


def last_characters(spark: SparkSession, folder: str) -> DataFrame:
    w = _words(spark, folder).where(text.length(F.col("word")) > 0)
    keyed = w.select(F.lit(1).cast("bigint").alias("key"), text.last_char(F.col("word")).alias("last_char"), "word_id")
    # The word_id lets the range partition split a common last letter.
    return ordered_positions(keyed, ["last_char", "word_id"]).select("position", "key", "last_char")


def collision_marks_by_initial(spark: SparkSession, folder: str) -> DataFrame:
    w = _words(spark, folder).dropDuplicates(["word_id"]).where(text.length(F.col("word")) > 0)
    keyed = w.select(text.first_char(F.col("word")).alias("initial"), "word")
    return reducing.mark_collisions(keyed, "initial", "word", "hello", "value")


COLLISION_MARKS_BY_INITIAL_SQL = """
SELECT substring(word, 1, 1) AS initial,
       CASE WHEN count(*) = 1 THEN min(word) ELSE 'hello' END AS value
FROM (SELECT DISTINCT * FROM words) WHERE length(word) > 0 GROUP BY 1
"""


def word_lengths_by_initial(spark: SparkSession, folder: str) -> DataFrame:
    """Per first character: the number of words and the sum of their lengths.

    Rows with the same word_id are one word; null and empty words are left
    out. Replays are removed by a shuffle on word_id, which is balanced, and
    the per-initial sums are partial aggregates, so a common initial costs
    one row per task in the second shuffle.
    """
    w = _words(spark, folder).where(text.length(F.col("word")) > 0).dropDuplicates(["word_id"])
    keyed = w.select(text.first_char(F.col("word")).alias("initial"), text.length(F.col("word")).alias("length"))
    return keyed.groupBy("initial").agg(
        F.count(F.lit(1)).cast("bigint").alias("words"), F.sum("length").cast("bigint").alias("total_length")
    )


WORD_LENGTHS_BY_INITIAL_SQL = """
SELECT substring(word, 1, 1) AS initial, count(*) AS words, CAST(sum(length(word)) AS BIGINT) AS total_length
FROM (SELECT DISTINCT * FROM words) WHERE length(word) > 0 GROUP BY 1
"""


# Width of the word_id ranges over which an initial's words are joined.
CONCAT_RANGE = 1000


def words_concat_by_initial_range(spark: SparkSession, folder: str, width: int = CONCAT_RANGE) -> DataFrame:
    """Per first character and range of word_id, the words joined in word_id order.

    One word per word_id; null and empty words are left out. ``first_id`` starts the
    range, a multiple of ``width``. Ranges keep every row and task small however common an
    initial is, and in their order they give all its words.
    """
    w = _words(spark, folder).where(text.length(F.col("word")) > 0).dropDuplicates(["word_id"])
    first_id = (F.floor(F.col("word_id") / width) * width).cast("bigint").alias("first_id")
    keyed = w.select(text.first_char(F.col("word")).alias("initial"), first_id, "word_id", "word")
    return reducing.concat_by_key(keyed, ["initial", "first_id"], "word", ["word_id"], "joined")


WORDS_CONCAT_BY_INITIAL_RANGE_SQL = f"""
SELECT substring(word, 1, 1) AS initial, word_id // {CONCAT_RANGE} * {CONCAT_RANGE} AS first_id,
       string_agg(word, '' ORDER BY word_id) AS joined
FROM (SELECT DISTINCT * FROM words) WHERE length(word) > 0 GROUP BY 1, 2
"""


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct(_words(spark, folder), "word", rsd=0.01)


def approx_frequent_keys(spark: SparkSession, folder: str) -> DataFrame:
    return approx.heavy_keys(_pairs(spark, folder), "key", share=0.01, candidate_share=0.005)


# ---------------------------------------------------------------- text lines

def _distinct_lines_by_doc(spark, folder) -> DataFrame:
    """text_lines without replays, hash-partitioned by doc for later doc aggregates."""
    return _lines(spark, folder).repartition("doc").dropDuplicates(["doc", "line_id"])


def flat_map(spark: SparkSession, folder: str) -> DataFrame:
    return mapping.line_words(_lines(spark, folder), "doc", "text")


def python_flat_map(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every line keyed by document, split by a user Python function."""

    def split_line(doc, line):
        return [(doc, w) for w in split_words_py(line)]

    return pyfuncs.python_flat_map(_lines(spark, folder), split_line, ["doc", "text"], "doc string, word string")


def concat_by_key(spark: SparkSession, folder: str) -> DataFrame:
    lines = _distinct_lines_by_doc(spark, folder)
    return reducing.concat_by_key(lines, "doc", "text", ["line_no", "line_id"], "body")


CONCAT_BY_KEY_SQL = """
SELECT doc, coalesce(string_agg(text, '' ORDER BY line_no, line_id), '') AS body
FROM (SELECT DISTINCT * FROM text_lines) GROUP BY doc
"""


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    return words.word_count(_lines(spark, folder).dropDuplicates(["line_id"]), "text")


def doc_word_totals(spark: SparkSession, folder: str) -> DataFrame:
    return words.doc_word_totals(_lines(spark, folder))


# ---------------------------------------------------------------- record updates

def record_first_last(spark: SparkSession, folder: str) -> DataFrame:
    return records.first_last(_updates(spark, folder))


RECORD_FIRST_LAST_SQL = """
SELECT record_key, arg_min_null(value, seq) AS first_value, arg_max_null(value, seq) AS last_value,
       count(DISTINCT update_id) AS updates
FROM record_updates GROUP BY record_key
"""


def update_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return records.conflicts(_updates(spark, folder))


UPDATE_CONFLICTS_SQL = """
WITH u AS (SELECT DISTINCT * FROM record_updates),
s AS (SELECT record_key, arg_max_null(value, seq) AS by_seq,
             arg_max_null(value, (arrival_time, seq)) AS by_arrival
      FROM u GROUP BY record_key),
l AS (SELECT record_key, arrival_time > min(arrival_time) OVER (
          PARTITION BY record_key ORDER BY seq DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS is_late
      FROM u)
SELECT s.record_key, by_seq, by_arrival,
       (SELECT count(*) FROM l WHERE l.record_key = s.record_key AND l.is_late) AS late
FROM s WHERE by_seq IS DISTINCT FROM by_arrival
"""


# ---------------------------------------------------------------- sources and sinks

def range_source(spark: SparkSession, folder: str) -> DataFrame:
    return generated.integers(spark, largest_size(spark, folder))


RANGE_SOURCE_SQL = "SELECT range AS n FROM range(1, (SELECT max(n_max) FROM run_grid) + 1)"


def range_partitioned(spark: SparkSession, folder: str, grid_id: int | None = None,
                      n: int | None = None, partitions: int | None = None) -> DataFrame:
    size, slices = size_and_slices(spark, folder, grid_id, n, partitions)
    return generated.slice_summary(generated.range_slices(spark, size, slices)).select(
        "slice", "rows", "min_n", "max_n"
    )


RANGE_PARTITIONED_SQL = """
WITH g AS (SELECT n_max, partitions FROM run_grid ORDER BY grid_id DESC LIMIT 1)
SELECT CAST((range * partitions - 1) // n_max AS INTEGER) AS slice, count(*) AS rows,
       min(range) AS min_n, max(range) AS max_n
FROM g, range(1, g.n_max + 1) GROUP BY 1
"""


def collection_source(spark: SparkSession, folder: str, slices: int = 4) -> DataFrame:
    pairs = _pairs(spark, folder).select("ord", "pair_id", "key", "value")
    return generated.ordered_slices(pairs, ["ord", "pair_id"], slices).select("pos", "key", "value", "slice")


COLLECTION_SOURCE_SQL = """
WITH r AS (SELECT row_number() OVER (ORDER BY ord, pair_id) AS pos, key, value,
                  count(*) OVER () AS l FROM keyed_pairs)
SELECT pos, key, value, CAST((pos * 4 - 1) // l AS INTEGER) AS slice FROM r
"""


def result_sink(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the digit frequency of numbers.n into a new folder, append the
    same rows once more and read the folder back."""
    path = out or fresh_folder(spark, "digit-frequency")
    freq = frequency.digit_frequency(_numbers(spark, folder), "n")
    sinks.write_results(freq, path, "replace")
    sinks.write_results(freq, path, "append")
    return sinks.read_results(spark, path)


RESULT_SINK_SQL = f"WITH f AS ({DIGIT_FREQUENCY_SQL}) SELECT * FROM f UNION ALL SELECT * FROM f"


def _ingest_out(spark, out, label):
    return out or fresh_folder(spark, label)


def ingest_numbers(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return ingest.ingest_numbers(spark, table_path(folder, "numbers"), SCHEMAS["numbers"],
                                 _ingest_out(spark, out, "numbers-clean"))


INGEST_NUMBERS_SQL = "SELECT DISTINCT * FROM numbers WHERE n IS NOT NULL"


def ingest_pairs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return ingest.ingest_pairs(spark, table_path(folder, "keyed_pairs"), SCHEMAS["keyed_pairs"],
                               _ingest_out(spark, out, "pairs-clean"))


INGEST_PAIRS_SQL = "SELECT DISTINCT * FROM keyed_pairs WHERE key IS NOT NULL AND value IS NOT NULL"


def ingest_words(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return ingest.ingest_words(spark, table_path(folder, "words"), SCHEMAS["words"],
                               _ingest_out(spark, out, "words-clean"))


def ingest_text_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return ingest.ingest_text_lines(spark, table_path(folder, "text_lines"), SCHEMAS["text_lines"],
                                    _ingest_out(spark, out, "lines-clean"))


INGEST_TEXT_LINES_SQL = "SELECT DISTINCT * FROM text_lines WHERE text IS NOT NULL"


# ---------------------------------------------------------------- SQL statements of more results

_WS = text.WHITE_SPACE_CLASS + "+"
_LINE_WORDS = f"regexp_split_to_array(text, '{_WS}')"

FLAT_MAP_SQL = f"""
SELECT doc, word FROM (SELECT doc, unnest({_LINE_WORDS}) AS word FROM text_lines) WHERE word <> ''
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({_LINE_WORDS}) AS word FROM (SELECT DISTINCT * FROM text_lines))
WHERE word <> '' GROUP BY word
"""

DOC_WORD_TOTALS_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM text_lines),
w AS (SELECT doc, word FROM (SELECT doc, unnest({_LINE_WORDS}) AS word FROM l) WHERE word <> ''),
c AS (SELECT doc, count(*) AS words, count(DISTINCT word) AS distinct_words FROM w GROUP BY doc)
SELECT d.doc, d.lines, coalesce(c.words, 0) AS words, coalesce(c.distinct_words, 0) AS distinct_words
FROM (SELECT doc, count(*) AS lines FROM l GROUP BY doc) d LEFT JOIN c USING (doc)
"""

SORT_PAIRS_SQL = """
SELECT row_number() OVER (ORDER BY key NULLS FIRST, value NULLS FIRST, word_id) AS position, key, value, word_id
FROM (SELECT substring(word, 1, 1) AS key, word AS value, word_id FROM words)
"""

LAST_CHARACTERS_SQL = """
SELECT row_number() OVER (ORDER BY last_char) AS position, CAST(1 AS BIGINT) AS key, last_char
FROM (SELECT substring(word, length(word), 1) AS last_char FROM words WHERE length(word) > 0)
"""

REDUCER_ORDER_AUDIT_SQL = """
WITH u AS (SELECT DISTINCT * FROM keyed_pairs WHERE value IS NOT NULL),
s AS (SELECT key, sum(value) AS s, max(value) AS mx, arg_min(value, (ord, value)) AS f,
             arg_max(value, (ord, value)) AS l FROM u GROUP BY key)
SELECT key, reducer, CAST(forward AS BIGINT) AS forward, CAST(backward AS BIGINT) AS backward,
       forward IS NOT DISTINCT FROM backward AS stable
FROM s, LATERAL (VALUES ('sum', s, s), ('max', mx, mx), ('subtract', 2 * f - s, 2 * l - s),
                        ('first', f, l), ('last', l, f)) r(reducer, forward, backward)
"""

HOT_KEY_SUBTRACT_FOLD_SQL = """
WITH v AS (SELECT n, row_number() OVER (ORDER BY num_id) AS i, count(*) OVER () AS m
           FROM (SELECT DISTINCT * FROM numbers) WHERE n IS NOT NULL),
p AS (SELECT unnest([1, 2, 4, 8, 16]) AS partitions),
s AS (SELECT partitions, (i * partitions - 1) // m AS seg, 2 * arg_min(n, i) - sum(n) AS r
      FROM v, p GROUP BY partitions, seg)
SELECT CAST(partitions AS INTEGER) AS partitions, CAST(2 * arg_min(r, seg) - sum(r) AS BIGINT) AS result
FROM s GROUP BY partitions
"""


def _values_sql(pairs) -> str:
    return ", ".join(f"({i}, '{w}')" for i, w in pairs)


def _spelled_sql(source: str, value: str, clamp: bool = False) -> str:
    """CTEs ``src`` (source rows numbered by ``rid``) and ``spelled`` (rid,
    name): an SQL speller of its own, from the word lists of 0-19, the tens
    and the scale words."""
    ones = _values_sql(enumerate(spelling.ONES))
    tens = _values_sql((i, w) for i, w in enumerate(spelling.TENS) if w)
    scales = _values_sql(enumerate(spelling.SCALES))
    v = f"CASE WHEN {value} > 1000000 THEN 999000 + {value} % 1000 ELSE {value} END" if clamp else value
    return f"""
ones(i, w) AS (VALUES {ones}),
tens(i, w) AS (VALUES {tens}),
scales(p, w) AS (VALUES {scales}),
names AS (
  SELECT r.range AS b, concat_ws(' ',
      CASE WHEN r.range >= 100 THEN h.w || ' hundred' END,
      CASE WHEN r.range >= 100 AND r.range % 100 > 0 THEN 'and' END,
      CASE WHEN r.range % 100 BETWEEN 1 AND 19 THEN lo.w
           WHEN r.range % 100 >= 20 THEN t.w || CASE WHEN r.range % 10 > 0 THEN ' ' || u.w ELSE '' END END) AS name
  FROM range(1, 1000) r
  LEFT JOIN ones h ON h.i = r.range // 100
  LEFT JOIN ones lo ON lo.i = r.range % 100
  LEFT JOIN tens t ON t.i = (r.range % 100) // 10
  LEFT JOIN ones u ON u.i = r.range % 10),
src AS (SELECT row_number() OVER () AS rid, *, ({v})::HUGEINT AS _v FROM ({source})),
parts AS (
  SELECT src.rid, s.p, names.name || CASE WHEN s.w <> '' THEN ' ' || s.w ELSE '' END AS piece
  FROM src, scales s, names
  WHERE src._v IS NOT NULL AND names.b = (abs(src._v) // (1000::HUGEINT ** s.p)::HUGEINT) % 1000),
spelled AS (
  SELECT src.rid, CASE WHEN src._v IS NULL THEN NULL WHEN src._v = 0 THEN 'zero'
                       ELSE (CASE WHEN src._v < 0 THEN 'minus ' ELSE '' END)
                            || string_agg(parts.piece, ' ' ORDER BY parts.p DESC) END AS name
  FROM src LEFT JOIN parts ON parts.rid = src.rid GROUP BY src.rid, src._v)
"""


def letter_counts_sql(source: str, value: str, by: str = "", clamp: bool = False) -> str:
    """DuckDB ``WITH`` clauses ending in ``letters(symbol, count)`` for ``value`` of ``source``."""
    group = f"{by}, " if by else ""
    return f"""
WITH {_spelled_sql(source, value, clamp)},
letters AS (
  SELECT {group}c AS symbol, count(*) AS count
  FROM (SELECT {"src." + by + ", " if by else ""}unnest(string_split(regexp_replace(spelled.name, '[^a-z]', '', 'g'), '')) AS c
        FROM spelled JOIN src USING (rid) WHERE spelled.name IS NOT NULL)
  WHERE c <> '' GROUP BY {group}c)
"""


LETTER_FREQUENCY_SQL = letter_counts_sql("SELECT * FROM numbers", "n") + "SELECT symbol, count FROM letters"

DISTINCT_LETTER_FREQUENCY_SQL = (
    letter_counts_sql("SELECT DISTINCT * FROM numbers", "n") + "SELECT symbol, count FROM letters"
)

LETTER_EXTREMES_SQL = letter_counts_sql("SELECT * FROM numbers", "n") + """
SELECT arg_min(symbol, (-count, symbol)) AS most_symbol, max(count) AS most_count,
       arg_min(symbol, (count, symbol)) AS least_symbol, min(count) AS least_count
FROM letters HAVING count(*) > 0
"""

LETTER_EXTREMES_BY_KEY_SQL = letter_counts_sql("SELECT DISTINCT * FROM keyed_pairs", "value", by="key") + """
SELECT key, arg_min(symbol, (-count, symbol)) AS most_symbol, max(count) AS most_count,
       arg_min(symbol, (count, symbol)) AS least_symbol, min(count) AS least_count
FROM letters GROUP BY key
"""

DIGIT_EXTREMES_BY_KEY_SQL = """
WITH f AS (
  SELECT key, c AS symbol, count(*) AS count
  FROM (SELECT key, unnest(string_split(CAST(abs(value::HUGEINT) AS VARCHAR), '')) AS c
        FROM (SELECT DISTINCT * FROM keyed_pairs) WHERE value IS NOT NULL)
  GROUP BY key, c)
SELECT key, arg_min(symbol, (-count, symbol)) AS most_symbol, max(count) AS most_count,
       arg_min(symbol, (count, symbol)) AS least_symbol, min(count) AS least_count
FROM f GROUP BY key
"""

SPELL_NUMBERS_SQL = f"""
WITH {_spelled_sql("SELECT * FROM numbers", "n")}
SELECT src.num_id, src.n, spelled.name FROM src JOIN spelled USING (rid)
"""

SPELL_NUMBERS_CLAMPED_SQL = f"""
WITH {_spelled_sql("SELECT * FROM numbers", "n", clamp=True)}
SELECT src.num_id, src.n, spelled.name FROM src JOIN spelled USING (rid)
"""

INGEST_WORDS_SQL = f"""
SELECT word_id, word FROM (
  SELECT DISTINCT word_id,
         nfc_normalize(regexp_replace(word, '^{text.WHITE_SPACE_CLASS}+|{text.WHITE_SPACE_CLASS}+$', '', 'g')) AS word
  FROM words)
WHERE word IS NOT NULL AND word <> ''
"""

_LAST_GRID_RANGE_SOURCE = (
    "SELECT range AS n FROM range(1, (SELECT n_max FROM run_grid ORDER BY grid_id DESC LIMIT 1) + 1)"
)

LETTER_EXTREMES_RANGE_SQL = letter_counts_sql(_LAST_GRID_RANGE_SOURCE, "n") + """
SELECT arg_min(symbol, (-count, symbol)) AS most_symbol, max(count) AS most_count,
       arg_min(symbol, (count, symbol)) AS least_symbol, min(count) AS least_count
FROM letters HAVING count(*) > 0
"""

LETTER_EXTREMES_RANGE_CLAMPED_SQL = letter_counts_sql(_LAST_GRID_RANGE_SOURCE, "n", clamp=True) + """
SELECT arg_min(symbol, (-count, symbol)) AS most_symbol, max(count) AS most_count,
       arg_min(symbol, (count, symbol)) AS least_symbol, min(count) AS least_count
FROM letters HAVING count(*) > 0
"""
