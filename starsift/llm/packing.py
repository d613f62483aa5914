"""Build training sequences by power-of-two dataset decomposition (Pouransari et al., 2024).

Each document is split into sequences whose lengths follow the binary representation of its token count.
Sequences of equal length form a bucket from which batches are sampled. Sequences never cross document
boundaries and need no padding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.buffers import (
    binary_column,
    sizes_to_offsets,
    counts_to_row_indices,
    concat_ranges,
)
from starsift.llm.tokens import ID_TYPE, EncodedBatch, map_encoded
from starsift.workspace import resolve_output_dir

_PIECES_SCHEMA = "shard int, slot bigint, doc_id bigint, start bigint, doc_tokens bigint, ids binary, length bigint"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int = 2048,
    out_dir: str | None = None,
    in_id_order: bool = True,
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split the token ids into sequences, longest first.

    Buckets are written to ``<out_dir>/buckets/length=<n>``, which must not already exist. Returns one row
    per sequence with ``sequence_id`` (consecutive from 0, ordered by descending length, document and start),
    ``length``, ``doc_id``, the ``start`` offset in the document, the document's ``doc_tokens``, and ``ids`` as
    little-endian unsigned 32-bit integers. With ``in_id_order=False`` the sequences are the same but are
    numbered in read order, which avoids a shuffle when document ids are unique.

    Every token belongs to exactly one sequence, regardless of text length; a null or empty text produces
    only ``end_id``. Rows with a null id are dropped, and rows with the same id are treated as one document.
    Empty input gives empty output. Other columns are ignored.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    buckets_path = f"{resolve_output_dir(docs.sparkSession, out_dir)}/buckets"
    decompose = partial(_decompose_shard, max_length=max_length)
    sequences = map_encoded(
        docs, tokenizer_path, end_id, decompose, _PIECES_SCHEMA, in_id_order
    )
    sequences.write.partitionBy("length").parquet(buckets_path, compression="zstd")

    stored = docs.sparkSession.read.schema(_PIECES_SCHEMA).parquet(buckets_path)
    # Small enough to broadcast: one row per bucket and shard, and the shard count is bounded.
    sequence_counts = stored.groupBy("length", "shard").count()
    id_offsets = sequence_counts.selectExpr(
        "length",
        "shard",
        "sum(count) OVER (ORDER BY length DESC, shard) - count AS first",
    )
    with_offsets = stored.join(F.broadcast(id_offsets), ["length", "shard"], "left")
    return with_offsets.selectExpr(
        "first + slot AS sequence_id", "length", "doc_id", "start", "doc_tokens", "ids"
    )


def _decompose_shard(
    shard: Iterable[EncodedBatch], max_length: int
) -> Iterator[pa.RecordBatch]:
    """Split one shard's documents into sequences; ``slot`` is the shard-local index within each bucket."""
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    bucket_counts = np.zeros(len(bucket_lengths), np.int64)
    for batch in shard:
        n_sequences = batch.counts[:, None] // bucket_lengths
        n_sequences[:, 1:] &= 1
        first_slots = bucket_counts + np.cumsum(n_sequences, axis=0) - n_sequences
        bucket_counts += n_sequences.sum(axis=0)

        doc_indices, buckets = np.divmod(
            counts_to_row_indices(n_sequences.ravel()), len(bucket_lengths)
        )
        offsets = sizes_to_offsets(bucket_lengths[buckets])
        yield pa.record_batch(
            {
                "shard": np.full(len(doc_indices), batch.shard, np.int32),
                "slot": concat_ranges(first_slots.ravel(), n_sequences.ravel()),
                "doc_id": batch.doc_ids[doc_indices],
                "start": offsets[:-1] - sizes_to_offsets(batch.counts)[doc_indices],
                "doc_tokens": batch.counts[doc_indices],
                "ids": binary_column(batch.ids, offsets * ID_TYPE.itemsize),
                "length": bucket_lengths[buckets],
            }
        )
