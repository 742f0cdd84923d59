"""Streaming jobs: running counts and current record values.

Input tables are read as a stream of Parquet files: all that match
``<name>*.parquet`` in a folder, each one file or a folder of part files, and
``files_per_batch`` of them per micro-batch. Replayed rows are dropped by a streaming deduplication on the
row id, so the final stored table equals the batch result whatever the
batch cuts or restarts. Every job runs until the available input is
consumed, then returns its current table (see :mod:`keyfold.streaming.current`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions import text
from keyfold.operators import frequency
from keyfold.session import fresh_folder
from keyfold.sources.tables import SCHEMAS
from keyfold.streaming.current import run_available

# Files per micro-batch. A table of 100 TB has hundreds of thousands of part files.
FILES_PER_BATCH = 1000


def table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream of table ``name``'s files in ``folder``, with its declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{folder.rstrip('/')}/{name}*.parquet")
    )


def _paths(spark: SparkSession, label: str, out: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = fresh_folder(spark, label) if out is None or checkpoint is None else None
    return out or f"{base}/table", checkpoint or f"{base}/checkpoint"


def word_counts(spark: SparkSession, folder: str, out: str | None = None,
                checkpoint: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Running occurrences of each word over the distinct text lines."""
    table, ckpt = _paths(spark, "stream-word-count", out, checkpoint)
    lines = table_stream(spark, folder, "text_lines", files_per_batch).dropDuplicates(["line_id"])
    counts = (
        lines.select(F.explode(text.words(F.col("text"))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return run_available(counts, table, ckpt)


def _block_counts_stream(spark, folder, files_per_batch, table, ckpt) -> DataFrame:
    numbers = table_stream(spark, folder, "numbers", files_per_batch).dropDuplicates(["num_id"])
    blocks = frequency.block_counts(numbers, "n")
    return run_available(blocks, table, ckpt)


def digit_counts(spark: SparkSession, folder: str, out: str | None = None,
                 checkpoint: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Running decimal digit counts of numbers.n over distinct num_id.

    The stored running state is the count per base-1000 block (a few
    thousand rows at most); the digit counts are derived from it.
    """
    table, ckpt = _paths(spark, "stream-digits", out, checkpoint)
    blocks = _block_counts_stream(spark, folder, files_per_batch, table, ckpt)
    return frequency.digit_counts_from_blocks(blocks)


def letter_counts(spark: SparkSession, folder: str, out: str | None = None,
                  checkpoint: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Running letter counts of the English names of numbers.n over distinct num_id."""
    table, ckpt = _paths(spark, "stream-letters", out, checkpoint)
    blocks = _block_counts_stream(spark, folder, files_per_batch, table, ckpt)
    return frequency.letter_counts_from_blocks(blocks)


def key_sums(spark: SparkSession, folder: str, out: str | None = None,
             checkpoint: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Running rows and value sums per key of keyed_pairs over distinct pair_id."""
    table, ckpt = _paths(spark, "stream-key-sums", out, checkpoint)
    pairs = table_stream(spark, folder, "keyed_pairs", files_per_batch).dropDuplicates(["pair_id"])
    sums = pairs.groupBy("key").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("value").cast("decimal(38,0)")).alias("total")
    )
    return run_available(sums, table, ckpt).withColumn("total", F.col("total").cast("bigint"))


def _distinct_updates(spark, folder, files_per_batch) -> DataFrame:
    feed = table_stream(spark, folder, "record_updates", files_per_batch)
    # No watermark: an update is never dropped for arriving late, and a
    # replay is recognised however long after its original it comes. The
    # state keeps every update_id seen, spread over the state store by hash.
    return feed.dropDuplicates(["update_id"])


def latest_records(spark: SparkSession, folder: str, out: str | None = None,
                   checkpoint: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Current value of each record from the update feed.

    value, seq and event_time come from the record's update with the
    greatest seq, however late it arrived; ``updates`` counts its distinct
    updates. The state store holds one row per record.
    """
    table, ckpt = _paths(spark, "latest-records", out, checkpoint)
    updates = _distinct_updates(spark, folder, files_per_batch)
    state = updates.groupBy("record_key").agg(
        F.max_by(F.struct("value", "seq", "event_time"), "seq").alias("_last"),
        F.count(F.lit(1)).alias("updates"),
    ).select("record_key", "_last.value", "_last.seq", "_last.event_time", "updates")
    return run_available(state, table, ckpt)


def ingest_updates(spark: SparkSession, folder: str, out: str | None = None,
                   checkpoint: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Clean table of distinct updates, written by an exactly-once file sink.

    The sink's own log records committed batches, so reading the feed again
    after a stop adds no row twice.
    """
    table, ckpt = _paths(spark, "updates-clean", out, checkpoint)
    updates = _distinct_updates(spark, folder, files_per_batch)
    query = (
        updates.writeStream.format("parquet").outputMode("append")
        .option("path", table).option("checkpointLocation", ckpt)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.schema(SCHEMAS["record_updates"]).parquet(table)


def merge_latest_records(spark: SparkSession, folder: str, out: str | None = None,
                         checkpoint: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Merge the update feed into the current-state table in large batches.

    The same plan as :func:`latest_records`; rerunning it with the same
    table and checkpoint after a stop, or with more feed files, continues
    where it left off and leaves the table equal to a single-batch merge.
    """
    return latest_records(spark, folder, out, checkpoint, files_per_batch)


# SQL statements of the final stored tables, for checks by another engine.
LATEST_RECORDS_SQL = """
SELECT record_key, arg_max_null(value, seq) AS value, max(seq) AS seq, arg_max(event_time, seq) AS event_time,
       count(DISTINCT update_id) AS updates
FROM record_updates GROUP BY record_key
"""

DISTINCT_UPDATES_SQL = "SELECT DISTINCT * FROM record_updates"

KEY_SUMS_SQL = """
SELECT key, count(*) AS rows, CAST(sum(value) AS BIGINT) AS total
FROM (SELECT DISTINCT * FROM keyed_pairs) GROUP BY key
"""

DISTINCT_DIGIT_COUNTS_SQL = """
SELECT c AS symbol, count(*) AS count
FROM (SELECT unnest(string_split(CAST(abs(n::HUGEINT) AS VARCHAR), '')) AS c
      FROM (SELECT DISTINCT * FROM numbers) WHERE n IS NOT NULL)
GROUP BY c
"""
