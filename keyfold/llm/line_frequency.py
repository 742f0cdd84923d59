"""Quality rules for documents, with lines that many documents of a host share.

Menus, footers and licence notes repeat across the pages of a host. Each line is
normalised and hashed, the distinct documents that hold it are counted per host,
and lines above the limit are removed. A document of which too little is left is
rejected, as is one that fails the simpler rules on length and repetition.

Copies of one document are not boilerplate, so they count once: documents are told
apart by a hash of all their normalised lines.

Text is read once, by Arrow batch; after that only hashes and counts move. Counts
are combined before each shuffle, and the line table is joined from storage so
that adaptive execution can split a line that a third of all documents hold.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.documents import read_documents
from keyfold.session import cut_lineage

MAX_DOCUMENTS = 20  # a line in more documents of one host than this is removed
MIN_LEFT = 0.3  # a document with a smaller share of its words left is rejected
MIN_WORDS = 50
MAX_REPEATED = 0.5

ASCII_SPACE = " \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in ``words``."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, end = 0, 0
    for place, window in enumerate(windows):
        if counts[window] > 1:
            covered += place + 3 - max(place, end)
            end = place + 3
    return covered


def line_hashes(lines: list[str]) -> list[int]:
    """A signed 64-bit hash of each line, equal for lines that differ in case or spacing only."""
    return [
        int.from_bytes(blake2b(" ".join(x.lower().split()).encode(), digest_size=8).digest(), "little", signed=True)
        for x in lines
    ]


def text_measures(text: str) -> tuple:
    """The counts of a text, a hash of all its lines, and each line with a word: place, hash and words."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [(i, line) for i, line in enumerate(text.split("\n")) if line.strip(ASCII_SPACE)]
    hashes = line_hashes([line for _, line in lines])
    whole = blake2b(b"".join(h.to_bytes(8, "little", signed=True) for h in hashes), digest_size=8).digest()
    found = [(i, h, len(line.encode("utf-8", "surrogatepass").split())) for (i, line), h in zip(lines, hashes)]
    return (
        len(words),
        len(text) - sum(map(text.count, ASCII_SPACE)),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len({line for _, line in lines}),
        repeated_words(words),
        int.from_bytes(whole, "little", signed=True),
        found,
    )


_MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "document bigint, lines array<struct<place: int, line: bigint, words: int>>"
)
_LINES = pa.list_(pa.struct([("place", pa.int32()), ("line", pa.int64()), ("words", pa.int32())]))


def _measured(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_measures(x.as_py() or "") for x in batch.column("text")]
            *counts, lines = zip(*rows) if rows else [[]] * 7
            lines = [[dict(zip(("place", "line", "words"), x)) for x in row] for row in lines]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("host"), *(pa.array(c, pa.int64()) for c in counts), pa.array(lines, _LINES)],
                names=[
                    "doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "document", "lines"
                ],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("host"), "text")
    return rows.mapInArrow(run, f"doc_id {kind}, host string, {_MEASURES}")


def line_frequency_rules(
    docs: DataFrame, max_documents: int = MAX_DOCUMENTS, min_left: float = MIN_LEFT
) -> DataFrame:
    """Judge every row of ``docs`` (``doc_id``, ``source`` as the host, ``text``).

    Returns ``doc_id``, the counts ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one) and
    ``n_repeat_words``; ``base_failed`` for fewer than 50 words or more than half of
    them repeated; ``kept``, false for a failed document and for one with less than
    ``min_left`` of its words outside removed lines; ``removed_lines``, the places
    (from 0) of lines found in more than ``max_documents`` documents of the host; and
    ``removed_words`` in them. Null text counts as empty and fails; null hosts are one
    host. Repeated rows are judged alike. An empty table gives no rows.
    """
    rows = cut_lineage(_measured(docs).withColumn("row", F.monotonically_increasing_id()))
    lines = rows.select("row", "host", "document", F.explode("lines").alias("l")).select("row", "host", "document", "l.*")
    common = cut_lineage(
        lines.select("host", "line", "document").distinct()
        .groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents"))
        .filter(F.col("documents") > max_documents).select("host", "line")
    )
    removed = lines.join(common, ["host", "line"]).groupBy("row").agg(
        F.sum("words").alias("removed_words"), F.sort_array(F.collect_list("place")).alias("removed_lines")
    )
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("removed_words", F.lit(0))
    return rows.drop("lines", "host", "document").join(removed, "row", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (left >= min_left * F.col("n_words"))).alias("kept"),
        F.coalesce("removed_words", F.lit(0)).cast("bigint").alias("removed_words"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
    )


def without_removed_lines(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The kept rows of ``docs`` (unique ``doc_id``) with the removed lines taken out of ``text``."""
    cuts = judged.filter("kept").select(F.col("doc_id").alias("_cut_id"), F.col("removed_lines").alias("_cut_lines"))
    text = F.array_join(
        F.filter(F.split("text", "\n", -1), lambda _, place: ~F.array_contains(F.col("_cut_lines"), place)), "\n"
    )
    return docs.join(cuts, docs["doc_id"] == cuts["_cut_id"]).withColumn("text", text).select(*docs.columns)


def document_line_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for each of the ``documents``."""
    return line_frequency_rules(read_documents(spark, folder))


# The counts and the simple rules, without the verdict on shared lines.
TEXT_COUNTS_SQL = r"""
WITH w AS (
  SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(list_sum(list_transform(words, lambda x: length(x))), 0)::BIGINT AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols
FROM w
"""
