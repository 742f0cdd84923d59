"""The keyed map and reduce checks on the four-word example, plus the
three reducer tiers agreeing on real data with null keys and values."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.functions import pyfuncs, text
from keyfold.operators import mapping, reducing
from keyfold.sources.tables import read_table

WORDS = ["cat", "dog", "cow", "zebra"]


@pytest.fixture()
def keyed(spark):
    words = spark.createDataFrame([(w,) for w in WORDS], "word string")
    return mapping.key_by_first_char(words, "word")


def test_map_to_nothing(keyed):
    out = mapping.flat_map(keyed, lambda k, v: mapping.empty_pairs("string", "string"), "key", "value")
    assert out.collect() == []
    assert out.columns == ["key", "value"]


def test_total_length(keyed):
    lengths = mapping.map_values(keyed, text.length)
    assert mapping.project_values(lengths).agg(F.sum("value")).first()[0] == 14


def test_parity_keys(keyed):
    parity = mapping.flat_map(
        keyed, lambda k, v: F.array(F.struct((text.length(v) % 2).alias("key"), F.lit(None).alias("value"))),
        "key", "value",
    )
    assert {r.key for r in parity.distinct().collect()} == {1}


def test_concat_per_key_either_order(keyed):
    out = {r.key: r.value for r in reducing.reduce_by_key(keyed, "key", "value", lambda a, b: F.concat(a, b)).collect()}
    assert out["c"] in ("catcow", "cowcat") and out["d"] == "dog" and out["z"] == "zebra"


def test_length_sums(keyed):
    lengths = mapping.map_values(keyed, text.length)
    out = sorted(reducing.reduce_by_key(lengths, "key", "value", lambda a, b: a + b).collect())
    assert [tuple(r) for r in out] == [("c", 6), ("d", 3), ("z", 5)]


def test_last_characters_and_constant_reducer(spark, keyed):
    last = mapping.key_constant(keyed.select(text.last_char(F.col("value")).alias("c")), "c")
    assert sorted(tuple(r) for r in last.collect()) == [(1, "a"), (1, "g"), (1, "t"), (1, "w")]
    marks = {r.key: r.value for r in reducing.mark_collisions(keyed, "key", "value", "hello").collect()}
    assert marks == {"c": "hello", "d": "dog", "z": "zebra"}


def test_empty_reduce_has_no_rows_even_grouped(spark):
    nums = spark.range(1, 1001).withColumnRenamed("id", "n").withColumn("k", F.lit(None).cast("string"))
    dropped = mapping.flat_map(nums, lambda k, v: mapping.empty_pairs("string", "bigint"), "k", "n")
    assert reducing.reduce_by_key(dropped, "key", "value", F.sum("value")).count() == 0


def test_last_and_first_value(spark):
    rows = spark.createDataFrame([(1, 1, 10), (2, 1, 20), (3, 1, 30)], "ord long, key long, value long")
    assert reducing.last_by_key(rows, "key", "value", ["ord"]).first().last_value == 30
    assert reducing.first_by_key(rows, "key", "value", ["ord"]).first().first_value == 10


def test_order_ties_put_null_values_first(spark):
    rows = spark.createDataFrame([("a", 5, 7), ("a", 5, None), ("a", 1, 3)], "key string, ord long, value long")
    assert reducing.last_by_key(rows, "key", "value", ["ord"]).first().last_value == 7
    assert reducing.first_by_key(rows, "key", "value", ["ord"]).first().first_value == 3


def test_reducer_tiers_agree(spark, odd):
    pairs = read_table(spark, odd, "keyed_pairs")
    builtin = reducing.reduce_by_key(pairs, "key", "value", F.max("value"))
    column_fn = reducing.reduce_by_key(pairs, "key", "value", lambda a, b: F.greatest(a, b))
    python_fn = pyfuncs.python_reduce(pairs.repartition(5), "key", "value", max, T.LongType())
    expected = sorted(builtin.collect(), key=repr)
    assert sorted(column_fn.collect(), key=repr) == expected
    assert sorted(python_fn.collect(), key=repr) == expected
    assert any(r.key is None for r in expected)


def test_python_map_and_flat_map_equal_native(spark, odd):
    words = read_table(spark, odd, "words")
    native = words.select("word_id", text.length(F.col("word")).alias("length"))
    py = words.select("word_id", pyfuncs.python_map("word", lambda s: None if s is None else len(s), "int").alias("length"))
    assert sorted(native.collect(), key=repr) == sorted(py.collect(), key=repr)

    lines = read_table(spark, odd, "text_lines")
    native_words = mapping.line_words(lines)
    py_words = pyfuncs.python_flat_map(
        lines, lambda d, t: [(d, w) for w in text.split_words_py(t)], ["doc", "text"], "doc string, word string"
    )
    assert sorted(native_words.collect(), key=repr) == sorted(py_words.collect(), key=repr)


def test_sum_and_mean_skip_nulls(spark):
    df = spark.createDataFrame([("a", None), ("a", 4), ("b", None)], "key string, value long")
    sums = {r.key: r.total for r in reducing.sum_by_key(df, "key", "value").collect()}
    assert sums == {"a": 4, "b": None}
    m = reducing.mean(spark.createDataFrame([(None,)], "n long"), "n").first()
    assert (m["count"], m["sum"], m["mean"]) == (0, None, None)


def test_python_reduce_hot_key_and_all_null_key(spark):
    from pyspark.sql import types as T

    rows = [("hot", i) for i in range(1, 2001)] + [("nulls", None)] * 30 + [(None, 7), (None, None)]
    pairs = spark.createDataFrame(rows, "key string, value long").repartition(7)
    got = {r.key: r.value for r in pyfuncs.python_reduce(pairs, "key", "value", max, T.LongType()).collect()}
    assert got == {"hot": 2000, "nulls": None, None: 7}
