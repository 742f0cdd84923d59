"""Where a pattern matches within a text, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Items handled together. Folding an array copies what has been gathered at every item, so a
# long one is folded in runs and costs in proportion to its length.
RUN = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def scan(
    items: Column, carry: Column, advance: Callable[[Column, Column], Column],
    find: Callable[[Column, Column], Column], kind: str,
) -> Column:
    """An array of what ``find`` gives (of type ``kind``, null: nothing) for each of ``items`` and what was carried up to it.

    ``advance`` gives what is carried on from what was carried up to an item, and the item.
    """

    def within(run: Column, start: Column) -> Column:
        def add(state: Column, item: Column) -> Column:
            found = find(state["carry"], item)
            grown = F.when(found.isNotNull(), F.array_append(state["found"], found)).otherwise(state["found"])
            return F.struct(advance(state["carry"], item).alias("carry"), grown.alias("found"))

        zero = F.struct(start.alias("carry"), F.array().cast(f"array<{kind}>").alias("found"))
        return F.aggregate(run, zero, add, lambda state: state["found"])

    def starts(runs: Column) -> Column:
        """What is carried up to each of ``runs``."""
        zero = F.struct(carry.alias("carry"), F.slice(F.array(carry), 1, 0).alias("starts"))
        return F.aggregate(
            runs, zero,
            lambda state, run: F.struct(
                F.aggregate(run, state["carry"], advance).alias("carry"),
                F.array_append(state["starts"], state["carry"]).alias("starts"),
            ),
            lambda state: state["starts"],
        )

    def cut(all_items: Column) -> Column:
        firsts = F.when(F.size(all_items) > 0, F.sequence(F.lit(1), F.size(all_items), F.lit(RUN)))
        return F.transform(F.coalesce(firsts, F.array().cast("array<int>")), lambda i: F.slice(all_items, i, F.lit(RUN)))

    return let(
        let(items, cut),
        lambda runs: let(starts(runs), lambda at: F.flatten(F.transform(runs, lambda run, i: within(run, F.get(at, i))))),
    )


def match_spans(
    text: Column, pattern: Column, measure: Callable[[Column], Column], group: int | Column = 0, least: int | Column = 1
) -> Column:
    """``start`` and ``end`` of each match of ``pattern`` whose ``group`` has ``least`` characters or more.

    Places are sums of ``measure``, such as the number of characters, over what stands before.
    The text between matches and the matches take turns, so running sums over both give them.
    """
    as_column = [F.lit(x) if isinstance(x, int) else x for x in (group, least)]
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, as_column[0]).alias("value"),
    )

    def after(at: Column, part: Column) -> Column:
        return at + measure(part["gap"]) + F.coalesce(measure(part["match"]), F.lit(0))

    def span(at: Column, part: Column) -> Column:
        found = F.struct((at + measure(part["gap"])).alias("start"), after(at, part).alias("end"))
        return F.when(F.char_length(part["value"]) >= as_column[1], found)

    return scan(parts, F.lit(0), after, span, "struct<start: int, end: int>")
