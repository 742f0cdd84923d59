"""Streaming jobs: with the input cut into several files and read one file
per batch, and with a stop and restart in between, the stored table equals
the batch result."""

import os
import tempfile
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from keyfold.operators import frequency, records
from keyfold.operators import words as word_ops
from keyfold.plans import jobs
from keyfold.sources.tables import SCHEMAS, read_table
from keyfold.streaming import history
from keyfold.streaming import jobs as streams

from .helpers import rows_of


def _split_table(src_folder: str, name: str, parts: int, as_folder: bool = False) -> tuple[str, list[str]]:
    """Copy table ``name`` into ``parts`` files of consecutive rows, in a new folder.

    The files lie side by side, or ``as_folder`` in one folder named like the table.
    """
    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet"))
    folder = tempfile.mkdtemp(prefix="keyfold-stream-in-")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        file = f"{name}.parquet/part-{i:04d}.parquet" if as_folder else f"{name}-{i:04d}.parquet"
        path = os.path.join(folder, f"{file}.pending")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return folder, paths


def _release(paths):
    for p in paths:
        os.rename(p, p[: -len(".pending")])


@pytest.mark.parametrize(
    "name, run, batch",
    [
        ("numbers", streams.digit_counts,
         lambda s, f: frequency.digit_frequency(read_table(s, f, "numbers").dropDuplicates(["num_id"]), "n")),
        ("numbers", streams.letter_counts,
         lambda s, f: frequency.letter_frequency(read_table(s, f, "numbers").dropDuplicates(["num_id"]), "n")),
        ("text_lines", streams.word_counts, jobs.word_count),
        ("keyed_pairs", streams.key_sums, None),
        ("record_updates", streams.latest_records,
         lambda s, f: records.latest(read_table(s, f, "record_updates"))),
    ],
)
@pytest.mark.parametrize("as_folder", [False, True])
def test_stream_with_restart_equals_batch(spark, odd, name, run, batch, as_folder):
    folder, paths = _split_table(odd, name, 4, as_folder)
    work = tempfile.mkdtemp(prefix="keyfold-stream-")
    out, ckpt = f"{work}/table", f"{work}/checkpoint"
    _release(paths[:2])
    run(spark, folder, out=out, checkpoint=ckpt, files_per_batch=1)
    _release(paths[2:])
    final = run(spark, folder, out=out, checkpoint=ckpt, files_per_batch=1)
    # Running again with nothing new changes nothing.
    again = run(spark, folder, out=out, checkpoint=ckpt, files_per_batch=1)
    if batch is None:
        pairs = read_table(spark, odd, "keyed_pairs").dropDuplicates(["pair_id"])
        from pyspark.sql import functions as F

        batch_df = pairs.groupBy("key").agg(
            F.count(F.lit(1)).alias("rows"), F.sum("value").cast("bigint").alias("total")
        )
    else:
        batch_df = batch(spark, odd)
    assert rows_of(final.select(*batch_df.columns)) == rows_of(batch_df)
    assert rows_of(again) == rows_of(final)


def test_ingest_updates_exactly_once(spark, odd):
    folder, paths = _split_table(odd, "record_updates", 3)
    work = tempfile.mkdtemp(prefix="keyfold-stream-")
    _release(paths[:1])
    streams.ingest_updates(spark, folder, out=f"{work}/t", checkpoint=f"{work}/c")
    _release(paths[1:])
    clean = streams.ingest_updates(spark, folder, out=f"{work}/t", checkpoint=f"{work}/c")
    clean = streams.ingest_updates(spark, folder, out=f"{work}/t", checkpoint=f"{work}/c")
    expected = read_table(spark, odd, "record_updates").distinct()
    assert rows_of(clean) == rows_of(expected)


def test_upsert_table_equals_batch_latest(spark, tiny):
    got = streams.merge_latest_records(spark, tiny)
    assert rows_of(got) == rows_of(records.latest(read_table(spark, tiny, "record_updates")))


def test_doc_totals_count_lines_without_words(spark):
    lines = spark.createDataFrame(
        [(1, "d", 1, None), (2, "d", 2, "  "), (2, "d", 2, "  "), (3, "e", 1, "a a b")],
        "line_id long, doc string, line_no int, text string",
    )
    got = {r.doc: (r.lines, r.words, r.distinct_words) for r in word_ops.doc_word_totals(lines).collect()}
    assert got == {"d": (2, 0, 0), "e": (1, 3, 2)}


def test_a_batch_cut_short_is_repeated(spark, odd):
    folder, paths = _split_table(odd, "record_updates", 4)
    work = tempfile.mkdtemp(prefix="keyfold-stream-")
    out, ckpt = f"{work}/table", f"{work}/checkpoint"
    _release(paths[:2])
    streams.latest_records(spark, folder, out=out, checkpoint=ckpt, files_per_batch=1)
    # As after a stop between writing the second batch and recording it.
    for name in ("1", ".1.crc"):
        os.rename(f"{ckpt}/commits/{name}", f"{work}/{name}")
    _release(paths[2:])
    final = streams.latest_records(spark, folder, out=out, checkpoint=ckpt, files_per_batch=1)
    assert rows_of(final) == rows_of(records.latest(read_table(spark, odd, "record_updates")))


def test_tables_without_rows(spark):
    folder = tempfile.mkdtemp(prefix="keyfold-stream-in-")
    spark.createDataFrame([], SCHEMAS["text_lines"]).write.parquet(f"{folder}/text_lines.parquet")
    assert streams.word_counts(spark, folder).collect() == []


def test_a_late_update_corrects_a_stored_period(spark):
    folder, work = (tempfile.mkdtemp(prefix="keyfold-history-") for _ in range(2))
    day = [datetime(2026, 1, d, tzinfo=timezone.utc) for d in range(1, 9)]

    def arrive(name, rows):
        spark.createDataFrame(rows, SCHEMAS["record_updates"]).coalesce(1).write.parquet(f"{folder}/record_updates-{name}.parquet")
        found = history.record_history(spark, folder, f"{work}/table", f"{work}/checkpoint")
        return {r.update_id: (r.value, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found.collect()}

    first = [(1, "a", 5, 10, day[0], day[0]), (2, "a", 7, 30, day[4], day[4]), (3, "b", None, 20, day[1], day[1])]
    assert arrive("0", first) == {1: (5, 1, 5), 2: (7, 5, None), 3: (None, 2, None)}
    before = {p for p, _, files in os.walk(f"{work}/table/periods") if files}
    late = [(4, "a", 6, 20, day[2], day[6]), first[1]]
    assert arrive("1", late) == {1: (5, 1, 3), 2: (7, 5, None), 3: (None, 2, None), 4: (6, 3, 5)}
    # Only the group of the touched record is written again.
    after = {p for p, _, files in os.walk(f"{work}/table/periods") if files} - before
    assert len([p for p in after if "part=" in p]) == 1


def test_history_in_small_batches_with_a_stop(spark, odd):
    folder, paths = _split_table(odd, "record_updates", 4)
    work = tempfile.mkdtemp(prefix="keyfold-history-")
    _release(paths[:2])
    history.record_history(spark, folder, f"{work}/t", f"{work}/c", files_per_batch=1, groups=5)
    for name in ("1", ".1.crc"):
        os.rename(f"{work}/c/commits/{name}", f"{work}/{name}")
    _release(paths[2:])
    final = history.record_history(spark, folder, f"{work}/t", f"{work}/c", files_per_batch=1, groups=5)
    assert rows_of(final) == rows_of(history.record_history(spark, odd))
