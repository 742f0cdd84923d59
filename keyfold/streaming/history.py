"""The full history of every record, stored as periods and corrected as updates arrive.

Records are dealt into groups by a hash of their key. A micro-batch adds its updates to the
stored ones and then works out the periods anew for the groups that it touches, and for no others. So a
late update corrects the period into which it falls. A batch that is repeated after a stop replaces its own
updates and gives the same periods.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.operators.ranking import exclusive_running_min
from keyfold.session import fresh_folder
from keyfold.sources.tables import RECORD_UPDATES
from keyfold.streaming.jobs import FILES_PER_BATCH, table_stream

GROUPS = 64

PERIODS = T.StructType([
    *(RECORD_UPDATES[c] for c in ("update_id", "record_key", "value")),
    T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType()),
])


def _with(schema: T.StructType, *places: str) -> T.StructType:
    """``schema`` and the folder levels below a stored table."""
    return T.StructType([*schema.fields, *[T.StructField(p, T.LongType()) for p in places]])


def periods(updates: DataFrame) -> DataFrame:
    """From when to when the value of each of ``updates`` held: up to the record's next one by seq.

    The next one is looked up in a range-partitioned order, so a hot record is spread over
    several tasks. Further columns stay.
    """
    rows = updates.dropDuplicates(["update_id"]).withColumn("place", F.struct("seq", "update_id", "event_time"))
    followed = exclusive_running_min(rows, "place", [F.col("seq").desc(), F.col("update_id").desc()], ["record_key"], "next")
    return followed.withColumns({"valid_from": F.col("event_time"), "valid_to": F.col("next.event_time")})


def record_history(
    spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None,
    files_per_batch: int = FILES_PER_BATCH, groups: int = GROUPS,
) -> DataFrame:
    """Merge the record_updates of ``folder`` that are new into the history stored in ``out``, and return it.

    One row per update: ``update_id``, ``record_key``, ``value``, ``valid_from`` and ``valid_to`` (null: still
    valid). A run writes the groups that it touches into a folder of its own, so it never touches what
    another run wrote; each group's newest version counts.
    """
    base = fresh_folder(spark, "record-history") if out is None or checkpoint is None else ""
    table, state = out or f"{base}/table", checkpoint or f"{base}/checkpoint"
    own = f"{table}/periods/run={time.time_ns()}"

    def merge(batch: DataFrame, batch_id: int) -> None:
        told = batch.withColumn("part", F.pmod(F.xxhash64("record_key"), F.lit(groups)))
        told.write.mode("overwrite").partitionBy("part").parquet(f"{table}/updates/batch={batch_id}")
        stored = batch.sparkSession.read.schema(_with(RECORD_UPDATES, "batch", "part")).parquet(f"{table}/updates")
        # At most as many numbers as there are groups.
        touched = [r["part"] for r in stored.where(F.col("batch") == batch_id).select("part").distinct().collect()]
        found = periods(stored.where(F.col("part").isin(touched))).select(*PERIODS.names, "part")
        found.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(own)

    feed = table_stream(spark, folder, "record_updates", files_per_batch)
    query = feed.writeStream.foreachBatch(merge).option("checkpointLocation", state).trigger(availableNow=True).start()
    query.awaitTermination()
    stored = spark.read.schema(_with(PERIODS, "run", "part")).parquet(f"{table}/periods")
    newest = stored.groupBy(F.col("part").alias("_part")).agg(F.max("run").alias("_run"))
    # One row per group of records.
    current = stored.join(F.broadcast(newest), (F.col("part") == F.col("_part")) & (F.col("run") == F.col("_run")))
    return current.select(*PERIODS.names)
