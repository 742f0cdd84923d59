"""Digit and letter frequencies of integer columns, and their extremes.

Counting a symbol per character per row would emit one row per digit (or
about 50 per letter-spelled number). Instead every value is cut into its
base-1000 blocks first, and the rows are counted per ``(position, block)``:
at most seven blocks per value, aggregated map-side into at most a few
thousand groups (times the grouping keys). Only those few distinct blocks
are then written out, as digits or as English words, and their characters
are counted with the block counts as weights. The answer is exact and the
per-row work is a handful of integer operations inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.functions import spelling

MINUS_POSITION = -1


def _block_entries(n: Column) -> Column:
    """Array of (pos, block, lead) for each base-1000 block of ``n``.

    Block 0 is always present (it carries the single digit of zero); a
    higher block is present when ``|n| >= 1000^pos``; ``lead`` marks the most
    significant present block. A negative ``n`` adds a marker at position
    -1 for the word "minus". Absent entries are null.
    """
    entries = []
    for pos in range(spelling.BLOCKS_PER_LONG):
        present = F.lit(True) if pos == 0 else _at_least(n, pos)
        higher = (
            F.lit(False) if pos == spelling.BLOCKS_PER_LONG - 1 else _at_least(n, pos + 1)
        )
        entries.append(
            F.when(
                present,
                F.struct(
                    F.lit(pos).alias("pos"),
                    spelling.block(n, pos).alias("block"),
                    (~higher).alias("lead"),
                ),
            )
        )
    entries.append(
        F.when(
            n < 0,
            F.struct(
                F.lit(MINUS_POSITION).alias("pos"),
                F.lit(0).alias("block"),
                F.lit(False).alias("lead"),
            ),
        )
    )
    return F.array(*entries)


def _at_least(n: Column, pos: int) -> Column:
    """``|n| >= 1000^pos`` without abs(n), which overflows for the smallest long."""
    bound = 1000**pos
    return (n >= F.lit(bound)) | (n <= F.lit(-bound))


def block_counts(
    df: DataFrame, column: str, by: Sequence[str] = (), clamp_thousands: bool = False
) -> DataFrame:
    """Rows per ``(by..., pos, block, lead)`` over the non-null values of ``column``.

    With ``clamp_thousands`` each value above one million is first replaced
    by ``999,000 + n mod 1000``, as the clamped speller does.
    """
    n = F.col(column)
    if clamp_thousands:
        n = F.when(
            n > spelling.CLAMP_LIMIT, F.lit(spelling.CLAMPED_THOUSANDS * 1000) + n % 1000
        ).otherwise(n)
    exploded = (
        df.where(F.col(column).isNotNull())
        .select(*by, F.explode(_block_entries(n)).alias("e"))
        .where(F.col("e").isNotNull())
        .select(*by, "e.pos", "e.block", "e.lead")
    )
    return exploded.groupBy(*by, "pos", "block", "lead").agg(F.count(F.lit(1)).alias("rows"))


def _symbol_counts(blocks: DataFrame, text: Column, by: Sequence[str]) -> DataFrame:
    chars = (
        blocks.select(*by, "rows", F.explode(F.split(text, "")).alias("symbol"))
        .where(F.col("symbol") != "")
    )
    return chars.groupBy(*by, "symbol").agg(F.sum("rows").alias("count"))


def digit_counts_from_blocks(blocks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    # A minus has no digits. Leaving it to the text keeps the blocks the same for
    # digits and letters, so a plan that needs both counts them once.
    digits = (
        F.when(F.col("pos") == MINUS_POSITION, F.lit(""))
        .when(F.col("lead"), F.col("block").cast("string"))
        .otherwise(F.lpad(F.col("block").cast("string"), 3, "0"))
    )
    return _symbol_counts(blocks, digits, by)


def letter_counts_from_blocks(blocks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    pos, blk = F.col("pos"), F.col("block")
    word = F.concat_ws(" ", F.get(spelling.names_array(), blk), F.get(spelling.scales_array(), pos))
    name = (
        F.when(pos == MINUS_POSITION, F.lit("minus"))
        .when((blk == 0) & F.col("lead"), F.lit("zero"))
        .when(blk == 0, F.lit(""))
        .otherwise(word)
    )
    return _symbol_counts(blocks, F.regexp_replace(name, "[^a-z]", ""), by)


def digit_frequency(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., symbol, count)``: occurrences of each decimal digit of ``column``.

    Values are written without sign or leading zeros (0 is the digit 0);
    nulls add nothing and only digits that occur get a row.
    """
    return digit_counts_from_blocks(block_counts(df, column, by), by)


def letter_frequency(
    df: DataFrame, column: str, by: Sequence[str] = (), clamp_thousands: bool = False
) -> DataFrame:
    """``(by..., symbol, count)``: letters in the English names of ``column``.

    Spaces are not counted, nulls add nothing, negatives add "minus".
    """
    return letter_counts_from_blocks(block_counts(df, column, by, clamp_thousands), by)


def extremes(freq: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Most and least frequent symbol per group of ``by``, with their counts.

    ``freq`` has ``symbol`` and ``count`` columns with one row per symbol that
    occurs. Ties go to the smallest symbol. A group without symbols gives no
    row, and so does an empty input without grouping.
    """
    sym, cnt = F.col("symbol"), F.col("count")
    out = freq.groupBy(*by).agg(
        F.min_by(sym, F.struct(-cnt, sym)).alias("most_symbol"),
        F.max(cnt).alias("most_count"),
        F.min_by(sym, F.struct(cnt, sym)).alias("least_symbol"),
        F.min(cnt).alias("least_count"),
    )
    return out if by else out.where(F.col("most_count").isNotNull())


def _extremes_by_text(df: DataFrame, text: Column, symbols: str, by: Sequence[str]) -> DataFrame:
    """Most and least frequent of ``symbols`` in ``text`` per group, by one sum for each symbol.

    With many groups, counts per block and symbol are nearly as many as the rows. Sums
    are one row per group and task, and need a single shuffle.
    """
    texts = df.select(*by, text.alias("_text")).where(F.col("_text").isNotNull())
    without = {s: F.replace(F.col("_text"), F.lit(s), F.lit("")) for s in symbols}
    sums = texts.groupBy(*by).agg(
        *[F.sum(F.octet_length("_text") - F.octet_length(rest)).alias(f"_n_{s}") for s, rest in without.items()]
    )
    counts = F.array(*[F.struct(F.col(f"_n_{s}").alias("count"), F.lit(s).alias("symbol")) for s in symbols])
    held = F.filter(counts, lambda c: c["count"] > 0)
    most = F.array_min(F.transform(held, lambda c: F.struct((-c["count"]).alias("count"), c["symbol"].alias("symbol"))))
    return (
        sums.select(*by, most.alias("_most"), F.array_min(held).alias("_least"))
        .where(F.col("_most").isNotNull())
        .select(
            *by,
            F.col("_most.symbol").alias("most_symbol"), (-F.col("_most.count")).alias("most_count"),
            F.col("_least.symbol").alias("least_symbol"), F.col("_least.count").alias("least_count"),
        )
    )


def digit_extremes_by(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """:func:`extremes` of the digits of ``column`` for many groups."""
    return _extremes_by_text(df, F.col(column).cast("string"), "0123456789", by)


def letter_extremes_by(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """:func:`extremes` of the letters in the English names of ``column`` for many groups."""
    return _extremes_by_text(df, spelling.spell(F.col(column)), "abcdefghijklmnopqrstuvwxyz", by)


def most_frequent(freq: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., symbol, count)`` of the most frequent symbol per group."""
    return extremes(freq, by).select(
        *by, F.col("most_symbol").alias("symbol"), F.col("most_count").alias("count")
    )


def least_frequent(freq: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., symbol, count)`` of the least frequent occurring symbol per group."""
    return extremes(freq, by).select(
        *by, F.col("least_symbol").alias("symbol"), F.col("least_count").alias("count")
    )
