"""Exact duplicates by deterministic block naming.

Equal texts are found without trusting a hash. Every text is cut into blocks
of a fixed number of characters. The distinct blocks are sorted and numbered,
so equal blocks, and only those, share an integer name. Names of adjacent
blocks are then paired, the distinct pairs are sorted and numbered in turn, and
so on until one name is left per document: two documents share that name only
if their texts are equal.

The first block and the length already tell most documents apart. A document
that is alone with its first name and length has its identity there and takes no
part in the later rounds, so only texts that still look alike are shuffled
again.

Everything runs as DataFrame operations. Names are joined from stored tables,
which lets adaptive execution split a name that many documents share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.documents import all_columns, integer_names, lower_ascii, read_documents, text_or_empty
from keyfold.session import cut_lineage

BLOCK_CHARS = 4096
LEAD_CHARS = 128


def _row_key(sha: str = "text_sha256") -> Column:
    """Key of a row: its doc_id (or none) and text. Only rows that repeat both share it."""
    return F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.col(sha))


def _normalised(docs: DataFrame) -> DataFrame:
    norm = docs.select("doc_id", lower_ascii(text_or_empty()).alias("norm"))
    return norm.withColumn("text_sha256", F.sha2("norm", 256)).withColumn("row_key", _row_key())


def _blocks(alike: DataFrame, block_chars: int) -> DataFrame:
    """One row per block; an empty text is one empty block."""
    cut = F.regexp_extract_all("norm", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    return alike.select(
        "row_key", F.posexplode(F.when(F.col("norm") == "", F.array(F.lit(""))).otherwise(cut)).alias("place", "block")
    )


def block_identities(alike: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``row_key``, ``level`` and ``name`` of each row of ``alike`` (``row_key``,
    ``norm``). Two rows agree in level and name exactly if their texts are equal.
    """
    blocks = _blocks(alike, block_chars)
    names = integer_names(blocks, ["block"], "name", [F.substring("block", 1, 32), F.xxhash64("block")])
    named = cut_lineage(blocks.join(names, "block").select("row_key", "place", "name"))
    done, level = None, 0
    while True:
        # A document is done when its only name is the one at place 0.
        last = named.groupBy("row_key").agg(F.max("place").alias("last"), F.min("name").alias("name"))
        ready = last.filter("last = 0").select("row_key", F.lit(level).alias("level"), "name")
        done = ready if done is None else done.unionByName(ready)
        open_rows = named.join(last.filter("last > 0").select("row_key"), "row_key", "left_semi")
        pairs = cut_lineage(
            open_rows.groupBy("row_key", F.floor(F.col("place") / 2).alias("place")).agg(
                F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
                # -1 stands for no right neighbour; names start at 0.
                F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
            )
        )
        if pairs.isEmpty():
            return done
        names = integer_names(pairs, ["left", "right"], "name")
        named = cut_lineage(pairs.join(names, ["left", "right"]).select("row_key", "place", "name"))
        level += 1


def exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``) the group of equal texts it is in.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. Returns ``doc_id``, ``keep_id`` (the largest doc_id of the group, null
    only if all are null), ``group_size``, ``kept`` and ``text_sha256`` of the
    lower-cased text. Exactly one row of a group is kept: where several rows
    repeat the largest doc_id, one of them. An empty table gives no rows.
    """
    rows = _normalised(docs)
    seen = cut_lineage(
        rows.groupBy(
            "row_key", "doc_id", "text_sha256",
            F.octet_length("norm").alias("bytes"), F.substring("norm", 1, LEAD_CHARS).alias("lead"),
        ).agg(F.count(F.lit(1)).alias("copies"))
    )
    leads = cut_lineage(seen.groupBy("bytes", "lead").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    alike_keys = seen.join(leads, ["bytes", "lead"], "left_semi").select("row_key")
    alike = cut_lineage(rows.join(alike_keys, "row_key", "left_semi").select("row_key", "norm").dropDuplicates(["row_key"]))

    members = cut_lineage(
        block_identities(alike, block_chars).join(seen.select("row_key", "doc_id", "copies"), "row_key")
    )
    groups = cut_lineage(
        members.groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    )
    grouped = members.join(groups, ["level", "name"]).select("row_key", "keep_id", "group_size")
    return (
        seen.join(grouped, "row_key", "left")
        .select(
            "doc_id",
            F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", "copies").alias("group_size"),
            F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
            "text_sha256",
        )
        .select(
            "doc_id", "keep_id", "group_size",
            ((F.col("copy") == 1) & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps, with all their columns."""
    kept = exact_duplicates(docs, block_chars).filter("kept").select(_row_key().alias("_kept_row"))
    marked = docs.withColumn("_kept_row", F.concat_ws(
        ":", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.sha2(lower_ascii(text_or_empty()), 256)
    ))
    return marked.join(kept, "_kept_row", "left_semi").dropDuplicates(["_kept_row"]).select(*all_columns(docs))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the ``documents`` repeat another one's text, and which one stays."""
    return exact_duplicates(read_documents(spark, folder))


EXACT_DUPLICATES_SQL = r"""
WITH t AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS norm
  FROM documents
)
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY norm) AS keep_id,
       count(*) OVER (PARTITION BY norm) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY norm) AS kept,
       sha256(norm) AS text_sha256
FROM t
"""
