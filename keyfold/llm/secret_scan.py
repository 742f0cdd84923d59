"""Find secrets in documents through a trigram index.

A pattern such as ``AKIA[A-Z0-9]+`` can only match a text that holds the trigrams
``aki`` and ``kia``. From every rule's pattern a Boolean query over such mandatory
trigrams is derived. An inverted index lists the documents of each trigram that
the rules mention, the lists are intersected per document, and a rule's pattern runs
only on the documents that its query leaves. A rule without mandatory trigrams,
like a long run of hexadecimal digits, scans every text.

All of it is built-in DataFrame functions. The index holds short ids; documents
meet their candidate rules in one join on doc_id, which no hot key can skew.
"""

from __future__ import annotations

from itertools import product
from re import _parser as regex_parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.documents import read_documents, text_or_empty
from keyfold.llm.matches import match_spans


class Rule(NamedTuple):
    """Leftmost non-overlapping matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# Runs of one character class are found at their full length by a minimum count
# in the pattern. In an assignment, a value that is too short still uses up its
# characters, so its length is checked after the match.
BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
TOKEN_RULES = (
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)
RULES = BASE_RULES + TOKEN_RULES

# Alternatives followed side by side while deriving a query; with more, the text
# read so far becomes one condition and the derivation starts afresh.
MAX_ALTERNATIVES = 16

Condition = frozenset[frozenset[str]]  # one of these sets of trigrams must be there in full


def _choices(node) -> set[str] | None:
    """All strings that a parsed piece of a pattern can match, or None if they are many."""
    kind, value = node
    name = str(kind)
    if name == "LITERAL":
        return {chr(value)}
    if name == "IN" and len(value) <= MAX_ALTERNATIVES and all(str(k) == "LITERAL" for k, _ in value):
        return {chr(v) for _, v in value}
    if name == "SUBPATTERN":
        return _sequence_choices(value[-1])
    if name == "BRANCH":
        parts = [_sequence_choices(x) for x in value[1]]
        return None if None in parts else set().union(*parts)
    if name == "MAX_REPEAT" and value[1] == 1:
        inner = _sequence_choices(value[2])
        return None if inner is None else inner | ({""} if value[0] == 0 else set())
    if name == "MAX_REPEAT" and value[0] == value[1] <= MAX_ALTERNATIVES:
        return _sequence_choices(list(value[2]) * value[0])
    return None


def _sequence_choices(nodes) -> set[str] | None:
    found = {""}
    for node in nodes:
        more = _choices(node)
        if more is None or len(found) * len(more) > MAX_ALTERNATIVES:
            return None
        found = {a + b for a, b in product(found, more)}
    return found


def trigrams(text: str) -> frozenset[str]:
    text = text.lower()
    return frozenset(text[i : i + 3] for i in range(len(text) - 2))


def trigram_query(pattern: str) -> list[Condition]:
    """Conditions that the lower-cased text of every match of ``pattern`` meets; none if it can't be told."""
    conditions: list[Condition] = []
    found = {""}
    for node in [*regex_parser.parse(pattern), None]:
        more = _choices(node) if node else None
        if more is not None and len(found) * len(more) <= MAX_ALTERNATIVES:
            found = {a + b for a, b in product(found, more)}
            continue
        if all(len(x) >= 3 for x in found):
            conditions.append(frozenset(map(trigrams, found)))
        found = more or {""}
    return conditions


def trigram_index(docs: DataFrame, wanted: set[str]) -> DataFrame:
    """One row (``trigram``, ``doc_id``) for each of the ``wanted`` trigrams in each text, in any case."""
    lowered = docs.select("doc_id", F.lower(text_or_empty()).alias("lowered"))
    held = F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in sorted(wanted)])
    return lowered.select("doc_id", F.explode(F.array_compact(held)).alias("trigram"))


def candidates(docs: DataFrame, queries: dict[str, list[Condition]]) -> DataFrame:
    """``doc_id`` and the ``kinds`` whose trigram query its postings satisfy."""
    wanted = {t for conditions in queries.values() for c in conditions for s in c for t in s}
    held = trigram_index(docs, wanted).groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))

    def meets(condition: Condition) -> Column:
        ways = [F.size(F.array_except(F.array(*map(F.lit, sorted(s))), "held")) == 0 for s in condition]
        return F.greatest(*ways) if len(ways) > 1 else ways[0]

    kinds = []
    for kind, conditions in queries.items():
        met = meets(conditions[0])
        for condition in conditions[1:]:
            met = met & meets(condition)
        kinds.append(F.when(met, F.lit(kind)))
    return held.select("doc_id", F.array_compact(F.array(*kinds)).alias("kinds")).filter(F.size("kinds") > 0)


_SPANS = "array<struct<start: int, rank: int, kind: string, end: int>>"


def _spans(text: str, rule: Rule, rank: int) -> Column:
    """Spans of ``rule`` in column ``text``, in code points."""
    found = match_spans(F.col(text), F.lit(rule.pattern), F.char_length, rule.group, rule.least)
    return F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), s["end"].alias("end")
    ))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Spans of every rule in each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id`` and ``spans``, an array of ``start``, ``rank`` (place of the rule in
    ``rules``), ``kind`` and ``end`` (exclusive) in code points, ordered by start, then
    rank. Null text counts as empty and has no spans. Spans of different kinds may
    overlap. Repeated rows each give a row; an empty table gives none.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    found = candidates(docs, queries).select(F.col("doc_id").alias("candidate"), "kinds")
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    joined = texts.join(found, F.col("doc_id").eqNullSafe(F.col("candidate")), "left")
    none = F.array().cast(_SPANS)
    each = []
    for rank, rule in enumerate(rules):
        scan = F.array_contains("kinds", rule.kind) if rule.kind in queries else F.col("text").rlike(rule.pattern)
        each.append(F.when(F.coalesce(scan, F.lit(False)), _spans("text", rule, rank)).otherwise(none))
    return joined.select("doc_id", F.array_sort(F.concat(*each)).alias("spans"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where the ``documents`` hold passwords, keys and tokens.

    One row per document: how many spans of each basic kind, a digest of those
    spans (``base_sha256``) and all spans as ``kind:start:end``, comma-joined.
    """
    found = find_secrets(read_documents(spark, folder))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("bigint").alias(f"n_{rule.kind}")
        for rule in BASE_RULES
    ]
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
