"""English names of integers as Spark column expressions.

Names are lower case, words joined by single spaces, with no hyphens. An
integer is cut into base-1000 blocks; each non-zero block is spelled and
followed by its scale word, highest block first, and zero blocks are left
out. Inside a block, ``and`` follows ``hundred`` only when the block has a
non-zero rest: 513 is "five hundred and thirteen", 1001 is "one thousand
one". Zero is "zero" and a negative number is prefixed by "minus".

The clamped variant matches results recorded by a speller that capped the
thousands block at 999 above one million: such ``n`` is spelled as
``999,000 + n mod 1000``; one million itself and smaller numbers are spelled
normally.

Everything is a built-in expression (a 1,000-entry literal array looked up
with ``get``), so spelling runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words for 0 to 19.
ONES = [
    "zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine",
    "ten", "eleven", "twelve", "thirteen", "fourteen", "fifteen", "sixteen",
    "seventeen", "eighteen", "nineteen",
]
# Words for the tens 20 to 90; the first two places are unused.
TENS = ["", "", "twenty", "thirty", "forty", "fifty", "sixty", "seventy", "eighty", "ninety"]
# Scale word of each base-1000 block, lowest block first (a long has seven).
SCALES = ["", "thousand", "million", "billion", "trillion", "quadrillion", "quintillion"]

BLOCKS_PER_LONG = len(SCALES)
CLAMP_LIMIT = 1_000_000
CLAMPED_THOUSANDS = 999


def block_name(block: int) -> str:
    """Name of one base-1000 block, 0 to 999; the empty string for 0."""
    hundreds, rest = divmod(block, 100)
    words = []
    if hundreds:
        words.append(f"{ONES[hundreds]} hundred")
        if rest:
            words.append("and")
    if rest:
        if rest < 20:
            words.append(ONES[rest])
        else:
            tens, unit = divmod(rest, 10)
            words.append(TENS[tens] + (f" {ONES[unit]}" if unit else ""))
    return " ".join(words)


BLOCK_NAMES = [block_name(b) for b in range(1000)]


def spell_int(n: int | None, clamp_thousands: bool = False) -> str | None:
    """Plain Python speller with the same rules as :func:`spell`."""
    if n is None:
        return None
    if n == 0:
        return "zero"
    if clamp_thousands and n > CLAMP_LIMIT:
        n = CLAMPED_THOUSANDS * 1000 + n % 1000
    magnitude = abs(n)
    words = []
    for pos in range(BLOCKS_PER_LONG - 1, -1, -1):
        block = (magnitude // 1000**pos) % 1000
        if block:
            words.append(BLOCK_NAMES[block] + (f" {SCALES[pos]}" if SCALES[pos] else ""))
    name = " ".join(words)
    return f"minus {name}" if n < 0 else name


def names_array() -> Column:
    """The 1,000 block names as one literal array, indexed by block."""
    return F.array(*[F.lit(s) for s in BLOCK_NAMES])


def scales_array() -> Column:
    return F.array(*[F.lit(s) for s in SCALES])


def block(n: Column, pos: int) -> Column:
    """Magnitude (0 to 999) of base-1000 block ``pos`` of the long ``n``.

    ``n % 1000^(pos+1) - n % 1000^pos`` is ``b * 1000^pos`` with ``|b| < 1000``
    and the sign of ``n``; it and the quotient by ``1000^pos`` are exact in a
    double, so no ``abs(n)`` is taken and the smallest long works too.
    """
    low = F.lit(0) if pos == 0 else n % F.lit(1000**pos)
    high = n if pos == BLOCKS_PER_LONG - 1 else n % F.lit(1000 ** (pos + 1))
    return F.abs((high - low) / F.lit(1000**pos)).cast("int")


def _named_block(b: Column, pos: int, names: Column) -> Column:
    word = F.get(names, b)
    if SCALES[pos]:
        word = F.concat(word, F.lit(" " + SCALES[pos]))
    return F.when(b != 0, word)


def spell(n: Column, clamp_thousands: bool = False) -> Column:
    """English name of the long column ``n``; null for null."""
    names = names_array()
    parts = [_named_block(block(n, pos), pos, names) for pos in range(BLOCKS_PER_LONG - 1, -1, -1)]
    name = F.concat_ws(" ", *parts)
    if clamp_thousands:
        low = block(n, 0)
        clamped = F.concat_ws(
            " ",
            F.lit(BLOCK_NAMES[CLAMPED_THOUSANDS] + " thousand"),
            F.when(low != 0, F.get(names, low)),
        )
        name = F.when(n > CLAMP_LIMIT, clamped).otherwise(name)
    return (
        F.when(n.isNull(), F.lit(None).cast("string"))
        .when(n == 0, F.lit("zero"))
        .when(n < 0, F.concat(F.lit("minus "), name))
        .otherwise(name)
    )


# What each word of a name stands for; a hundred and the scales multiply.
WORD_VALUES = {word: n for n, word in enumerate(ONES)} | {word: 10 * n for n, word in enumerate(TENS) if word}


def _name_pattern() -> str:
    """A pattern for the names that :func:`spell` gives, also without "and"."""
    unit, small = "|".join(ONES[1:10]), "|".join(ONES[1:])
    rest = f"(?:(?:{'|'.join(TENS[2:])})(?: (?:{unit}))?|{small})"
    block = f"(?:(?:{unit}) hundred(?: (?:and )?{rest})?|{rest})"
    scaled = "".join(f"(?:{block} {scale}(?: |$))?" for scale in reversed(SCALES[1:]))
    return f"^(?:zero|(?:minus )?(?=[a-z]){scaled}(?:{block})?)$"


NAME_PATTERN = _name_pattern()


def read_number(name: Column) -> Column:
    """The long that ``name`` spells in English, null if it isn't the name of one as a whole.

    Case doesn't matter, hyphens count as blanks, blanks may repeat, and "and" may be missing
    after "hundred". Numbers beyond a long give null too, and no text gives an error.
    """
    plain = F.trim(F.regexp_replace(F.lower(name), "[ -]+", " "))
    words = F.split(plain, " ")
    sign = F.when(F.startswith(plain, F.lit("minus")), F.lit(-1)).otherwise(F.lit(1)).cast("bigint")
    ones = F.create_map(*[F.lit(x) for pair in WORD_VALUES.items() for x in pair]).cast("map<string, bigint>")
    sizes = F.create_map(*[F.lit(x) for i, scale in enumerate(SCALES) if scale for x in (scale, 1000**i)]).cast("map<string, bigint>")

    def read(state: Column, word: Column) -> Column:
        """Whole blocks are in ``total``, with the sign, and the one that is being read in ``block``."""
        scale = F.try_element_at(sizes, word)
        block = F.when(word == "hundred", state["block"] * 100).otherwise(
            state["block"] + F.coalesce(F.try_element_at(ones, word), F.lit(0))
        )
        whole = F.try_add(state["total"], F.try_multiply(sign * state["block"], scale))
        return F.struct(
            F.when(scale.isNull(), state["total"]).otherwise(whole).alias("total"),
            F.when(scale.isNull(), block).otherwise(F.lit(0).cast("bigint")).alias("block"),
        )

    zero = F.struct(F.lit(0).cast("bigint").alias("total"), F.lit(0).cast("bigint").alias("block"))
    number = F.aggregate(words, zero, read, lambda s: F.try_add(s["total"], sign * s["block"]))
    return F.when(F.rlike(plain, F.lit(NAME_PATTERN)), number)
