"""A result table kept current by a streaming aggregation.

Spark's state store holds the current row of every key, and each micro-batch writes
them all as plain Parquet. Every run of a job has a folder of its own in the table, named by the time
at which it began, so no run touches what another one wrote; the newest holds the current rows.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def run_available(aggregated: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Take in everything that is available now, stop, and return the current rows of ``table``.

    The checkpoint records the files that were read and the state. A restart with the
    same one goes on behind the last complete batch, repeats one that was cut short, and reads no
    other file twice.
    """
    spark = aggregated.sparkSession
    own = f"{table.rstrip('/')}/run={time.time_ns()}"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(own)

    query = (
        aggregated.writeStream.outputMode("complete").foreachBatch(write)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    stored = spark.read.schema(T.StructType([*aggregated.schema.fields, T.StructField("run", T.LongType())])).parquet(table)
    newest = stored.agg(F.max("run")).first()[0]
    return stored.where(F.col("run") == F.lit(newest)).drop("run")
