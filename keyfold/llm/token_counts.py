"""Token counts of whole documents without keeping their ids.

Each task sends every distinct pre-token through the tokenizer once and keeps its
number of pieces. How often each document holds each pre-token is joined to that small table,
and the pieces are summed. Distinct words are far fewer than words, documents stay where
they are read, and nothing is shuffled, so a source or group of copies of any size costs
nothing extra.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from keyfold.llm.documents import read_documents
from keyfold.llm.pretokens import piece_table, pre_tokens, slices, text_bytes, vocabulary

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024


def token_counts(docs: DataFrame, contents: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_bytes`` in UTF-8, ``n_tokens``
    and whether they are more than ``limit`` (``over_limit``).

    ``contents`` is a tokenizer file as text. Counts are those of the tokenizer
    over the whole text, without added begin or end tokens; special tokens
    written out in a text count as the tokenizer takes them. Null counts as
    empty, with 0 tokens. Repeated rows each give a row; an empty table gives
    none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(contents)
        for batch in slices(batches):
            found = pre_tokens(batch.column("text"))
            pieces = table.counts(found.distinct)
            # One key for each document and pre-token that it holds.
            row = np.repeat(np.arange(batch.num_rows), np.diff(found.starts))
            held, frequency = np.unique(row * max(len(pieces), 1) + found.codes, return_counts=True)
            row, word = np.divmod(held, max(len(pieces), 1))
            tokens = np.bincount(row, weights=frequency * pieces[word], minlength=batch.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), np.diff(text_bytes(batch.column("text"))[1]), tokens, pa.array(tokens > limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean"
    )


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How many tokens each of the ``documents`` takes, and which exceed the limit."""
    return token_counts(read_documents(spark, folder), vocabulary(VOCABULARY, tokenizers))
