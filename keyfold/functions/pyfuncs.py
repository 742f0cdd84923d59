"""User Python functions as Spark operators, for logic Columns cannot express.

All three move data to Python in Arrow batches, never one row at a time:

* :func:`python_map` - a scalar function as an Arrow-optimised UDF.
* :func:`python_flat_map` - a function returning a list of tuples per row,
  run per Arrow batch with ``mapInArrow``; a narrow step, no shuffle.
* :func:`python_reduce` - an associative, commutative binary function. Each
  map task first folds its own rows per key (``mapInArrow``) and passes the
  results on whenever it holds many keys. After a hash shuffle on the key each
  partition is sorted and folded as a stream, so neither a hot key nor many
  distinct keys fill a task's memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


def python_map(column: str | Column, f: Callable, return_type: T.DataType | str) -> Column:
    """Column applying ``f`` to each value (Arrow-batched)."""
    col = F.col(column) if isinstance(column, str) else column
    return F.udf(f, return_type, useArrow=True)(col)


def python_flat_map(
    df: DataFrame, f: Callable[..., list[tuple]], columns: Sequence[str], schema: T.StructType | str
) -> DataFrame:
    """Rows of ``f(*row)`` for every row of ``df[columns]``; ``f`` returns a list
    of tuples matching ``schema`` (possibly empty)."""
    out_schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    names = out_schema.names
    arrow_schema = pa.schema([(fld.name, _arrow_type(fld.dataType)) for fld in out_schema.fields])
    cols = list(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = [batch.column(c).to_pylist() for c in cols]
            produced = [row for args in zip(*inputs) for row in f(*args)]
            columns_out = list(zip(*produced)) if produced else [[] for _ in names]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(vals), type=arrow_schema.field(i).type) for i, vals in enumerate(columns_out)],
                schema=arrow_schema,
            )

    return df.select(*cols).mapInArrow(run, out_schema)


# Keys that a map task folds side by side before it passes their results on.
PARTIAL_KEYS = 100_000


def _hashable(value):
    """``value`` of a key column as something equal values share as a dictionary key."""
    if isinstance(value, dict):
        return tuple((k, _hashable(v)) for k, v in value.items())
    if isinstance(value, list):
        return tuple(map(_hashable, value))
    return value


def _folded(f: Callable, a, b):
    return b if a is None else a if b is None else f(a, b)


def python_reduce(
    df: DataFrame, keys: str | Sequence[str], value: str, f: Callable, value_type: T.DataType
) -> DataFrame:
    """Per key, fold the non-null values with ``f`` (associative and commutative).

    Keys may be of any type that Spark can sort, structs and arrays included. A key
    whose values are all null gets null.
    """
    ks = [keys] if isinstance(keys, str) else list(keys)
    in_schema = df.select(*ks, value).schema
    partial_schema = T.StructType([*in_schema.fields[:-1], T.StructField(value, value_type)])
    arrow_partial = pa.schema(
        [(fld.name, _arrow_type(fld.dataType)) for fld in partial_schema.fields]
    )

    def rows(batch: pa.RecordBatch) -> Iterator[tuple[tuple, tuple, object]]:
        """Each row's key as a dictionary key, the key itself and the value."""
        for *key, v in zip(*(batch.column(c).to_pylist() for c in [*ks, value])):
            yield tuple(map(_hashable, key)), tuple(key), v

    def as_batch(folded: Sequence[tuple[tuple, object]]) -> pa.RecordBatch:
        columns = zip(*((*key, v) for key, v in folded)) if folded else [[] for _ in arrow_partial]
        arrays = [pa.array(list(c), type=field.type) for c, field in zip(columns, arrow_partial)]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_partial)

    def fold_some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fold values as they come; a key may be passed on more than once."""
        acc: dict = {}
        for batch in batches:
            for known, key, v in rows(batch):
                acc[known] = (key, _folded(f, acc[known][1], v) if known in acc else v)
            if len(acc) >= PARTIAL_KEYS:
                yield as_batch(list(acc.values()))
                acc = {}
        yield as_batch(list(acc.values()))

    def fold_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fold rows sorted by key, holding one key at a time besides the batch."""
        last = None
        for batch in batches:
            done = []
            for known, key, v in rows(batch):
                if last is not None and last[0] == known:
                    last = known, key, _folded(f, last[2], v)
                    continue
                if last is not None:
                    done.append(last[1:])
                last = known, key, v
            yield as_batch(done)
        yield as_batch([last[1:]] if last is not None else [])

    partial = df.select(*ks, value).mapInArrow(fold_some, partial_schema)
    return partial.repartition(*ks).sortWithinPartitions(*ks).mapInArrow(fold_sorted, partial_schema)


def _arrow_type(dt: T.DataType) -> pa.DataType:
    return to_arrow_type(dt)
