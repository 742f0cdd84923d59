"""Reductions in order with the user's own Python functions.

The functions must be associative, but order may matter to them: joining texts, keeping
the last value, composing steps. Rows are range-partitioned on (key, order) and
sorted, so a key with very many rows spans several tasks. Each task folds its own
stretch of rows. Only the first key of a task can have begun in an earlier one, so what
the tasks tell each other is one value per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from keyfold.functions.pyfuncs import _folded, _hashable
from keyfold.session import cut_lineage

Reducer = Callable[[object, object], object]


def _in_order(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """``df`` sorted by key and order, with ``_task``, the stretch that each row is in."""
    columns = [F.col(c).asc_nulls_first() for c in (*keys, *order_by)]
    ordered = df.repartitionByRange(*columns).sortWithinPartitions(*columns)
    return cut_lineage(ordered.withColumn("_task", F.spark_partition_id()))


def _rows(batch: pa.RecordBatch, keys: Sequence[str], value: str) -> Iterator[tuple[tuple, object]]:
    for *key, v in zip(*(batch.column(c).to_pylist() for c in [*keys, value])):
        yield tuple(map(_hashable, key)), v


def _batch(columns: Sequence[Sequence], schema: T.StructType) -> pa.RecordBatch:
    arrays = [pa.array(list(c), type=to_arrow_type(f.dataType)) for c, f in zip(columns, schema.fields)]
    return pa.RecordBatch.from_arrays(arrays, names=schema.names)


def ordered_reduce(
    df: DataFrame, keys: str | Sequence[str], value: str, order_by: Sequence[str], f: Reducer, output: str | None = None
) -> DataFrame:
    """Per key, the non-null values folded with ``f`` in ``order_by`` order, nulls first.

    ``f`` is associative and gives values of the type of ``value``; it needn't commute. A key
    whose values are all null gets null. Rows that are equal in ``order_by`` come in any order, so
    name columns that tell them apart.
    """
    ks = [keys] if isinstance(keys, str) else list(keys)
    fields = df.select(*ks, value).schema.fields
    parts = T.StructType([*fields, T.StructField("_task", T.IntegerType())])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each stretch of equal keys."""
        last: list | None = None  # the key to compare, its columns, the result so far and the task
        for batch in batches:
            done = []
            columns = [batch.column(c).to_pylist() for c in ks]
            for row, (known, v) in enumerate(_rows(batch, ks, value)):
                if last is not None and last[0] == known:
                    last[2] = _folded(f, last[2], v)
                    continue
                if last is not None:
                    done.append((*last[1], *last[2:]))
                last = [known, [c[row] for c in columns], v, batch.column("_task")[row].as_py()]
            yield _batch(list(zip(*done)) or [[]] * len(parts), parts)
        if last is not None:
            yield _batch([[x] for x in (*last[1], *last[2:])], parts)

    stretches = _in_order(df.select(*ks, value, *[F.col(c).alias(f"_order{i}") for i, c in enumerate(order_by)]),
                          ks, [f"_order{i}" for i in range(len(order_by))]).mapInArrow(fold, parts)
    # A key has one stretch in each of the tasks that it spans.
    whole = stretches.repartition(*ks).sortWithinPartitions(*ks, "_task").mapInArrow(fold, parts)
    return whole.drop("_task").withColumnRenamed(value, output or value)


def running_reduce(
    df: DataFrame, keys: str | Sequence[str], value: str, order_by: Sequence[str], functions: Mapping[str, Reducer]
) -> DataFrame:
    """``df`` with every intermediate result of an ordered reduce.

    Each of ``functions`` (new column: associative function) folds the non-null values of a row's
    key from its first row up to this one, in ``order_by`` order. The result is null until the
    key's first non-null value, and stays where a value is null.
    """
    ks = [keys] if isinstance(keys, str) else list(keys)
    names, reducers = list(functions), list(functions.values())
    ordered = _in_order(df, ks, order_by)
    kind = df.schema[value].dataType
    key_type = T.StructType([T.StructField(f"k{i}", df.schema[k].dataType) for i, k in enumerate(ks)])
    results = [T.StructField(f"r{i}", kind) for i in range(len(names))]
    ends = T.StructType([
        T.StructField("task", T.IntegerType()), T.StructField("first", key_type), T.StructField("last", key_type), *results
    ])

    def last_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The first and the last key of a task, and the results of the last one's rows there."""
        task = first = last = None
        now: list = [None] * len(reducers)
        for batch in batches:
            for known, v in _rows(batch, ks, value):
                if known != last:
                    now = [None] * len(reducers)
                now = [_folded(f, a, v) for f, a in zip(reducers, now)]
                last = known
            if task is None and batch.num_rows:
                task = batch.column("_task")[0].as_py()
                first = tuple(batch.column(k)[0].as_py() for k in ks)
            if batch.num_rows:
                end = tuple(batch.column(k)[batch.num_rows - 1].as_py() for k in ks)
        if task is not None:
            as_rows = [{f"k{i}": x for i, x in enumerate(key)} for key in (first, end)]
            yield _batch([[x] for x in (task, *as_rows, *now)], ends)

    # One row per task.
    carried: dict[int, list] = {}
    before, results_before = None, [None] * len(reducers)
    for row in sorted(ordered.select(*ks, value, "_task").mapInArrow(last_results, ends).collect()):
        task, first, last, *own = row
        if first == before:
            carried[task] = results_before
        joined = [_folded(f, a, b) for f, a, b in zip(reducers, results_before, own)] if last == before else own
        before, results_before = last, joined

    out = T.StructType([*df.schema.fields, *[T.StructField(name, kind) for name in names]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, now, begun = None, [None] * len(reducers), False
        for batch in batches:
            found = []
            for known, v in _rows(batch, ks, value):
                if not begun:
                    now, begun = carried.get(batch.column("_task")[0].as_py(), now), True
                elif known != last:
                    now = [None] * len(reducers)
                now = [_folded(f, a, v) for f, a in zip(reducers, now)]
                last = known
                found.append(now)
            columns = list(zip(*found)) or [[]] * len(reducers)
            new = [pa.array(list(c), type=to_arrow_type(kind)) for c in columns]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *new], names=out.names)

    return ordered.mapInArrow(run, out)
