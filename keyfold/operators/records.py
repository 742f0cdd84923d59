"""Jobs over a feed of record updates: first, last and conflicting values.

Each update has a unique ``update_id``; a replay repeats an update exactly.
The order of updates is ``seq``. Every result here is an aggregate keyed by
record (``min_by`` / ``max_by`` over ``seq``), computed partially per map
task, so a hot record does not gather in one task. Distinct update counts
shuffle on ``(record, update_id)`` first, which is balanced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.operators.ranking import exclusive_running_min, exclusive_running_sum
from keyfold.session import cut_lineage


def first_last(updates: DataFrame, key: str = "record_key") -> DataFrame:
    """Per record: first and last value in ``seq`` order and distinct updates."""
    return updates.groupBy(key).agg(
        F.min_by("value", "seq").alias("first_value"),
        F.max_by("value", "seq").alias("last_value"),
        F.count_distinct("update_id").alias("updates"),
    )


def latest(updates: DataFrame, key: str = "record_key") -> DataFrame:
    """Per record: value, seq and event_time of its update with the greatest
    seq (a null value is kept), and its number of distinct updates."""
    last = F.max_by(F.struct("value", "seq", "event_time"), "seq")
    return updates.groupBy(key).agg(
        last.alias("_last"), F.count_distinct("update_id").alias("updates")
    ).select(key, "_last.value", "_last.seq", "_last.event_time", "updates")


def conflicts(updates: DataFrame, key: str = "record_key") -> DataFrame:
    """Records whose last value by ``seq`` differs from the last by arrival.

    ``by_arrival`` is the value of the update with the greatest arrival_time,
    ties by greatest seq; null counts as a value. ``late`` counts the
    record's updates that arrived after some update with a greater seq: an
    update is late when its arrival_time exceeds the minimum arrival_time of
    the updates after it in seq order, a running minimum computed by
    :func:`exclusive_running_min` without gathering a record in one task. Only
    the updates of records in the result are sorted for it.
    """
    distinct = updates.dropDuplicates(["update_id"]).select(key, "update_id", "value", "seq", "arrival_time")
    summary = distinct.groupBy(key).agg(
        F.max_by("value", "seq").alias("by_seq"),
        F.max_by("value", F.struct("arrival_time", "seq")).alias("by_arrival"),
    ).where(~F.col("by_seq").eqNullSafe(F.col("by_arrival")))
    summary = cut_lineage(summary)
    scanned = exclusive_running_min(
        distinct.join(summary.select(key), key, "left_semi").select(key, "seq", "arrival_time"),
        value="arrival_time",
        order_by=[F.col("seq").desc()],
        partition_by=[key],
        output="_later_min",
    )
    late = scanned.groupBy(key).agg(
        F.count(F.when(F.col("arrival_time") > F.col("_later_min"), F.lit(1))).alias("late")
    )
    return summary.join(late, on=key, how="left").select(
        key, "by_seq", "by_arrival", F.coalesce(F.col("late"), F.lit(0)).alias("late")
    )


# The latest update by seq, then update_id, is the least of these, as running minima need it.
_LATEST = "struct(-seq AS later, -update_id AS last, value, update_id)"


def value_as_of(questions: DataFrame, updates: DataFrame, key: str = "record_key", at: str = "asked_at") -> DataFrame:
    """``questions`` with the ``update_id`` and ``value`` of the update that was valid for ``key`` at the time ``at``.

    That is the one with the greatest seq among those whose event_time isn't later. Both are null
    where there is none, and where ``key`` or ``at`` is null. Updates and questions are put in one order of
    record and time, which is cut into ranges, so a hot record spans several tasks.
    """
    asked = questions.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct("*").alias("_question"))
    rows = (
        updates.dropDuplicates(["update_id"])
        .select(F.col("record_key").alias("_key"), F.col("event_time").alias("_at"), F.expr(_LATEST).alias("_valid"))
        .unionByName(asked, allowMissingColumns=True)
    )
    # Updates come before questions of the same time.
    found = exclusive_running_min(rows, "_valid", ["_at", F.col("_question").isNotNull()], ["_key"], "_found")
    return found.where("_question IS NOT NULL").select("_question.*", "_found.update_id", "_found.value")


def busiest_periods(updates: DataFrame) -> DataFrame:
    """When the most records held a value at once: ``busy_from``, ``busy_to`` (null: still so) and ``records``.

    A sweep over all moments at which a record gains or loses its value; gains and losses of
    one moment count together. No task holds all updates of a record or all moments.
    """
    states = updates.dropDuplicates(["update_id"]).groupBy("record_key", "event_time").agg(F.min(F.expr(_LATEST)).alias("told"))
    before = exclusive_running_min(states, "told", ["event_time"], ["record_key"], "was")
    holds = [F.coalesce(F.col(c)["value"].isNotNull(), F.lit(False)).cast("int") for c in ("now", "was")]
    changes = (
        before.withColumn("now", F.least("told", "was")).groupBy("event_time")
        .agg(F.sum(holds[0] - holds[1]).alias("more")).where("more <> 0")
    )
    counted = exclusive_running_sum(changes, "more", ["event_time"], output="before")
    counted = cut_lineage(counted.select("event_time", "before", (F.col("before") + F.col("more")).alias("records")))
    most = counted.agg(F.max("records")).first()[0]
    # At the highest count, each start is followed by its end.
    edges = counted.where((F.col("records") == most) | (F.col("before") == most))
    ended = exclusive_running_min(edges, "event_time", [F.col("event_time").desc()], output="busy_to")
    return ended.where(F.col("records") == most).select(F.col("event_time").alias("busy_from"), "busy_to", "records")


def silences(updates: DataFrame, least: str = "14 days") -> DataFrame:
    """Stretches of at least ``least`` in which a record had no update.

    ``silent_from`` is the event_time of the update before, ``silent_to`` that of the one that ended it,
    null if none did up to the latest event_time of all records.
    """
    times = updates.select("record_key", "event_time").distinct()
    followed = exclusive_running_min(times, "event_time", [F.col("event_time").desc()], ["record_key"], "silent_to")
    end = F.lit(updates.agg(F.max("event_time")).first()[0]).cast("timestamp")
    lasted = F.coalesce("silent_to", end) >= F.col("event_time") + F.expr(f"INTERVAL {least}")
    return followed.where(lasted).select("record_key", F.col("event_time").alias("silent_from"), "silent_to")
