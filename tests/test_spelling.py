"""English names: the worked examples, the clamp, and a cross-check of the
Spark expression against an independently written recursive speller."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyfold.functions.spelling import spell, spell_int

EXAMPLES = {
    0: "zero",
    71: "seventy one",
    513: "five hundred and thirteen",
    801: "eight hundred and one",
    999: "nine hundred and ninety nine",
    1001: "one thousand one",
    500501: "five hundred thousand five hundred and one",
    555555: "five hundred and fifty five thousand five hundred and fifty five",
    1000000: "one million",
    1000001: "one million one",
    2000000: "two million",
    -5: "minus five",
}

SMALL = ("zero one two three four five six seven eight nine ten eleven twelve thirteen "
         "fourteen fifteen sixteen seventeen eighteen nineteen").split()
DECADES = "_ _ twenty thirty forty fifty sixty seventy eighty ninety".split()
POWERS = [(10**18, "quintillion"), (10**15, "quadrillion"), (10**12, "trillion"),
          (10**9, "billion"), (10**6, "million"), (10**3, "thousand")]


def other_speller(n: int) -> str:
    """A second speller written recursively, for cross-checking."""
    if n < 0:
        return "minus " + other_speller(-n)
    if n < 20:
        return SMALL[n]
    if n < 100:
        return DECADES[n // 10] + ("" if n % 10 == 0 else " " + SMALL[n % 10])
    if n < 1000:
        rest = n % 100
        return SMALL[n // 100] + " hundred" + ("" if rest == 0 else " and " + other_speller(rest))
    for size, word in POWERS:
        if n >= size:
            head, rest = divmod(n, size)
            return other_speller(head) + " " + word + ("" if rest == 0 else " " + other_speller(rest))
    raise AssertionError(n)


def test_examples(spark):
    df = spark.createDataFrame([(k,) for k in EXAMPLES], "n long")
    got = {r.n: r.name for r in df.select("n", spell(F.col("n")).alias("name")).collect()}
    assert got == EXAMPLES


def test_null_gives_null(spark):
    df = spark.createDataFrame([(None,)], "n long")
    assert df.select(spell(F.col("n")).alias("s")).first().s is None


def test_clamped_examples(spark):
    cases = {
        1000001: "nine hundred and ninety nine thousand one",
        5000000: "nine hundred and ninety nine thousand",
        1000000: "one million",
        999999: "nine hundred and ninety nine thousand nine hundred and ninety nine",
        -2000000: "minus two million",
    }
    df = spark.createDataFrame([(k,) for k in cases], "n long")
    got = {r.n: r.name for r in df.select("n", spell(F.col("n"), clamp_thousands=True).alias("name")).collect()}
    assert got == cases


def test_smallest_long(spark):
    n = -(2**63)
    df = spark.createDataFrame([(n,)], "n long")
    assert df.select(spell(F.col("n")).alias("s")).first().s == other_speller(n)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-(2**63), max_value=2**63 - 1), min_size=1, max_size=40))
def test_matches_other_speller(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "n long")
    rows = df.select("n", spell(F.col("n")).alias("s")).collect()
    for r in rows:
        assert r.s == other_speller(r.n) == spell_int(r.n)
