"""Find licence notices in documents by ordered signature rules.

A rule is a pattern over a text's words, the label of the licence it stands for, and
how certain a match is. A rule runs only on texts that hold its keyword, so most
texts run none. Matches of all rules are then settled in one pass: one that lies
within a longer match says nothing new ("general public license" within "lesser
general public license version 3") and is dropped, and of two rules with the same
span the earlier wins.

Each text is handled where it is read, with built-in functions only; nothing is shuffled.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.documents import lower_ascii, read_documents, text_or_empty
from keyfold.llm.matches import let, match_spans, scan

# Characters that stand between words: all of ASCII but letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


# Every notice holds one of these: a word for licence, or a short name that needs none.
TRIGGERS = ("licen", "cc", "gpl", "creative commons")


class Rule(NamedTuple):
    """``pattern`` matches lower-case words with one blank between them; every match holds the word or words ``keyword``."""

    label: str
    keyword: str
    pattern: str
    certainty: float


# Phrases that always count, also within longer matches.
PHRASES = (
    Rule("mit", "mit license", "under the mit license", 1.0),
    Rule("apache-2", "apache license", "apache license version 2", 1.0),
    Rule("cc-by-nc", "cc by nc", "cc by nc", 1.0),
)

L = "licen[sc]e"
GNU = "(?:gnu )?"
# Label, keyword and pattern of each licence's name.
NAMES = (
    ("agpl", "affero", f"{GNU}affero (?:general )?public {L}"),
    ("agpl", "agpl", f"{GNU}agpl"),
    ("lgpl", "lesser", f"{GNU}lesser (?:general )?public {L}"),
    ("lgpl", "library", f"{GNU}library (?:general )?public {L}"),
    ("lgpl", "lgpl", f"{GNU}lgpl"),
    ("gpl", "general public", f"{GNU}general public {L}"),
    ("gpl", "gpl", f"{GNU}gpl"),
    ("gfdl", "free documentation", f"{GNU}free documentation {L}"),
    ("gfdl", "gfdl", f"{GNU}gfdl"),
    ("apache", "apache", f"apache(?: software)?(?: {L})?"),
    ("mpl", "mozilla public", f"mozilla public {L}"),
    ("mpl", "mpl", "mpl"),
    ("epl", "eclipse public", f"eclipse public {L}"),
    ("epl", "epl", "epl"),
    ("edl", "eclipse distribution", f"eclipse distribution {L}"),
    ("eupl", "european union public", f"european union public {L}"),
    ("eupl", "eupl", "eupl"),
    ("cddl", "common development and distribution", f"common development and distribution {L}"),
    ("cddl", "cddl", "cddl"),
    ("cpl", "common public", f"common public {L}"),
    ("cpal", "common public attribution", f"common public attribution {L}"),
    ("cecill-b", "cecill", f"cecill b(?: {L})?"),
    ("cecill-c", "cecill", f"cecill c(?: {L})?"),
    ("cecill", "cecill", f"cecill(?: {L})?"),
    ("artistic", "artistic", f"(?:perl )?artistic {L}"),
    ("afl", "academic free", f"academic free {L}"),
    ("osl", "open software", f"open software {L}"),
    ("ofl", "open font", f"(?:sil )?open font {L}"),
    ("ofl", "ofl", "(?:sil )?ofl"),
    ("odbl", "database", f"open (?:data commons open )?database {L}"),
    ("odbl", "odbl", "odbl"),
    ("odc-by", "open data commons", f"open data commons attribution {L}"),
    ("pddl", "public domain dedication", f"public domain dedication and {L}"),
    ("ogl-uk", "open government", f"(?:uk )?open government {L}"),
    ("ms-pl", "microsoft public", f"microsoft public {L}"),
    ("ms-rl", "microsoft reciprocal", f"microsoft reciprocal {L}"),
    ("bsd-2-clause", "bsd", f"(?:simplified bsd|bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {L})?"),
    ("bsd-2-clause", "freebsd", f"freebsd {L}"),
    ("bsd-3-clause", "bsd", f"(?:(?:new|modified|revised) bsd|bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {L})?"),
    ("bsd-4-clause", "bsd", f"(?:original bsd|bsd (?:4|four) clause|(?:4|four) clause bsd)(?: {L})?"),
    ("bsd-0-clause", "bsd", f"(?:zero clause bsd|bsd (?:0|zero) clause)(?: {L})?"),
    ("bsd-0-clause", "0bsd", f"0bsd(?: {L})?"),
    ("bsd", "bsd", f"bsd(?: style)? {L}"),
    ("mit-0", "mit", f"mit (?:no attribution(?: {L})?|0)"),
    ("mit", "mit", f"mit(?: style)? {L}"),
    ("mit", "expat", f"expat {L}"),
    ("x11", "x11", f"x11 {L}"),
    ("isc", "isc", f"isc {L}"),
    ("zlib", "zlib", f"zlib(?: libpng)? {L}"),
    ("libpng", "libpng", f"libpng {L}"),
    ("boost", "boost software", f"boost software {L}"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("python", "python", f"python(?: software foundation)? {L}"),
    ("php", "php", f"php {L}"),
    ("ruby", "ruby", f"ruby {L}"),
    ("openssl", "openssl", f"openssl {L}"),
    ("postgresql", "postgresql", f"postgresql {L}"),
    ("ncsa", "ncsa", f"(?:university of illinois )?ncsa(?: open source)? {L}"),
    ("w3c", "w3c", f"w3c(?: software)?(?: notice and)? {L}"),
    ("upl", "universal permissive", f"universal permissive {L}"),
    ("bsl", "business source", f"business source {L}"),
    ("sspl", "server side public", f"server side public {L}"),
    ("elastic", "elastic", f"elastic {L}"),
    ("lppl", "latex project public", f"latex project public {L}"),
    ("qpl", "q public", f"q public {L}"),
    ("zpl", "zope public", f"zope public {L}"),
    ("ipl", "ibm public", f"ibm public {L}"),
    ("apsl", "apple public source", f"apple public source {L}"),
    ("rpl", "reciprocal public", f"reciprocal public {L}"),
    ("ecl", "educational community", f"educational community {L}"),
    ("hpnd", "historical permission", "historical permission notice and disclaimer"),
    ("mulan-psl", "mulan permissive", f"mulan permissive software {L}"),
    ("openrail", "openrail", f"(?:creativeml |bigscience )?openrail(?: m)?(?: {L})?"),
    ("cc0", "cc0", "cc0"),
    ("cc0", "creative commons", "creative commons (?:cc )?zero"),
    ("cc-by-nc-nd", "cc by nc nd", "cc by nc nd"),
    ("cc-by-nc-sa", "cc by nc sa", "cc by nc sa"),
    ("cc-by-nc", "cc by nc", "cc by nc"),
    ("cc-by-nd", "cc by nd", "cc by nd"),
    ("cc-by-sa", "cc by sa", "cc by sa"),
    ("cc-by", "cc by", "cc by"),
    ("cc-by-nc-nd", "creative commons attribution", "creative commons attribution non ?commercial no ?deriv(?:ative)?s"),
    ("cc-by-nc-sa", "creative commons attribution", "creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "creative commons attribution", "creative commons attribution non ?commercial"),
    ("cc-by-nd", "creative commons attribution", "creative commons attribution no ?deriv(?:ative)?s"),
    ("cc-by-sa", "creative commons attribution", "creative commons attribution share ?alike"),
    ("cc-by", "creative commons attribution", "creative commons attribution"),
    ("cc", "creative commons", f"creative commons {L}"),
)
# Versions that a licence has. A name followed by one of them gets a label of its own.
VERSIONS = {
    "gpl": ("1", "2", "3"), "lgpl": ("2", "2.1", "3"), "agpl": ("1", "3"), "gfdl": ("1.1", "1.2", "1.3"),
    "apache": ("1", "1.1", "2"), "mpl": ("1", "1.1", "2"), "epl": ("1", "2"), "eupl": ("1.1", "1.2"), "cddl": ("1", "1.1"),
    "cecill": ("1", "2", "2.1"), "artistic": ("1", "2"), "afl": ("2.1", "3"), "osl": ("2.1", "3"), "ofl": ("1", "1.1"),
    "ogl-uk": ("1", "2", "3"), "python": ("2",), "php": ("3", "3.01"), "zpl": ("2", "2.1"), "ecl": ("1", "2"),
    "mulan-psl": ("1", "2"), "lppl": ("1.3",), "upl": ("1",), "elastic": ("2",), "cc0": ("1",),
    **{f"cc-by{x}": ("1", "2", "2.5", "3", "4") for x in ("", "-sa", "-nc", "-nd", "-nc-sa", "-nc-nd")},
}
# What stands before a name where a text is put under the licence.
GRANT = (
    "(?:licensed|licenced|released|distributed|redistributed|available|published|provided|offered|shared|covered|used)"
    "(?: (?!under )[a-z]{1,12}){0,3} (?:under|by)(?: the)?(?: terms(?: and conditions)? of)?(?: the)? "
)
SPDX = "spdx license identifier "


def _rules() -> tuple[Rule, ...]:
    """Rules for every name: with its versions before without, and as a grant before alone."""
    rules = []
    for label, keyword, name in NAMES:
        versions = [
            (f"{label}-{v}", rf"{name}(?: version| v| ver)? ?v?{v.replace('.', ' ')}(?: 0)?") for v in VERSIONS.get(label, ())
        ]
        for full, pattern in [*versions, (label, name)]:
            rules += [Rule(full, keyword, GRANT + pattern, 1.0), Rule(full, keyword, pattern, 0.6)]
    for label in dict.fromkeys(r.label for r in rules):
        rules.append(Rule(label, "spdx", SPDX + label.replace("-", " ").replace(".", " ") + "(?: 0)?(?: only| or later)?", 1.0))
    return tuple(rules)


RULES = _rules()

_SPAN = "struct<start: int, end: int, label: string, certainty: double>"


def _words_in(piece: Column) -> Column:
    """Words that begin in ``piece``, in which every word has a blank before it."""
    return F.char_length(piece) - F.char_length(F.replace(piece, F.lit(" "), F.lit("")))


def _table(rules: tuple[Rule, ...]) -> Column:
    """``rules`` as a constant array, each pattern with the blank before it and one after."""
    rows = [r._asdict() | {"rank": i, "pattern": f" (?:{r.pattern})(?= )"} for i, r in enumerate(rules)]
    kind = "array<struct<rank: int, label: string, keyword: string, pattern: string, certainty: double>>"
    return F.from_json(F.lit(json.dumps(rows)), kind)


def _matches(words: Column, held: Column, rules: tuple[Rule, ...]) -> Column:
    """Matches in ``words`` of the rules whose keyword is ``held``, in order of start, the longest first."""
    run = F.filter(_table(rules), lambda r: F.array_contains(held, r["keyword"]) & F.rlike(words, r["pattern"]))
    each = F.transform(run, lambda r: F.transform(
        match_spans(words, r["pattern"], _words_in),
        lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("longest"), r["rank"].alias("rank"),
                           r["label"].alias("label"), r["certainty"].alias("certainty")),
    ))
    return F.array_sort(F.flatten(each))


def _span(match: Column) -> Column:
    return F.struct(match["start"].alias("start"), (-match["longest"]).alias("end"), match["label"].alias("label"),
                    match["certainty"].alias("certainty"))


def _outermost(found: Column) -> Column:
    """Those of the sorted matches ``found`` that don't lie within one before them."""
    return scan(
        found, F.lit(0), lambda reach, x: F.greatest(reach, -x["longest"]), lambda reach, x: F.when(-x["longest"] > reach, _span(x)), _SPAN
    )


def find_licenses(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, phrases: tuple[Rule, ...] = PHRASES, triggers: tuple[str, ...] = TRIGGERS
) -> DataFrame:
    """What each row of ``docs`` (``doc_id``, ``text``) says of licences, and at which words.

    Only texts that hold one of ``triggers``, in any case, are searched.

    Words are runs of ASCII letters (in either case), digits and characters beyond ASCII.
    Returns ``doc_id``, ``n_words``, ``phrases`` (every match of ``phrases``) and ``licenses`` (matches of
    ``rules`` that no longer one holds), both as ``start``, ``end`` (exclusive, in words from 0),
    ``label`` and ``certainty``, in order. Null text counts as empty and has none.
    Repeated rows each give a row; an empty table gives none.
    """
    keywords = F.array(*[F.lit(k) for k in sorted({r.keyword for r in rules + phrases})])
    none = F.array().cast(f"array<{_SPAN}>")

    def look(words: Column) -> Column:
        return let(F.filter(keywords, lambda k: F.contains(words, F.concat(F.lit(" "), k, F.lit(" ")))), lambda held: F.struct(
            F.transform(_matches(words, held, phrases), _span).alias("phrases"), _outermost(_matches(words, held, rules)).alias("licenses")
        ))

    triggered = let(F.lower(text_or_empty()), lambda t: F.exists(F.array(*map(F.lit, triggers)), lambda k: F.contains(t, k)))
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(lower_ascii(text_or_empty()), BETWEEN_WORDS, " ")), F.lit(" "))
    found = F.when(triggered, let(words, look)).otherwise(F.struct(none.alias("phrases"), none.alias("licenses")))
    return docs.select(
        "doc_id", F.size(F.array_remove(F.split(text_or_empty(), BETWEEN_WORDS), "")).cast("bigint").alias("n_words"), found.alias("found")
    ).select("doc_id", "n_words", "found.*")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences the ``documents`` name, where the basic phrases stand, and how certain the clearest match is."""
    base = F.transform("phrases", lambda p: p["label"])
    more = F.transform("licenses", lambda p: p["label"])
    clearest = F.array_max(F.transform(F.concat("phrases", "licenses"), lambda p: p["certainty"]))
    return find_licenses(read_documents(spark, folder)).select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.get("phrases", F.lit(0))["start"].cast("bigint").alias("first_word"),
        F.get("phrases", F.size("phrases") - 1)["start"].cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(base, more))), ",").alias("labels"),
        F.coalesce(clearest, F.lit(0.0)).alias("score"),
    )
