"""Duplicate key detection for records that are too numerous and too small to be individual Spark rows.

Each task packs its records for a bucket into a single binary value, and Spark shuffles those values.
Values are byte-transposed (all first bytes, then all second bytes, and so on) so that everything but the
keys compresses well. Each record has a 64-bit ``key`` (extended by ``key_tail`` if 64 bits are not enough),
a position given by ``doc_id`` and ``start``, and a ``repeated`` flag.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from starsift.llm.buffers import (
    combine_hashes,
    list_column,
    iter_row_chunks,
    find_run_boundaries,
)
from starsift.operators.linalg.blocks import by_number

POSITION_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4")])

# Records that a task checks for duplicates and packs at once. Larger batches shuffle fewer, larger values.
RECORDS_PER_BATCH = 1 << 19

_PACKED_SCHEMA = "bucket int, records binary"

RecordBuilder = Callable[[pa.RecordBatch, list[bytes]], np.ndarray]
ColumnBuilder = Callable[[np.ndarray], dict]


def find_duplicate_records(
    texts: DataFrame,
    build_records: RecordBuilder,
    dtype: np.dtype,
    n_buckets: int,
    build_columns: ColumnBuilder,
    schema: str,
) -> DataFrame:
    """Return the records whose key occurs more than once.

    ``build_records`` creates records from chunks of ``texts``, and ``build_columns`` converts the duplicates
    to output columns.
    """

    def extract_duplicate_rows(bucket: pa.Table) -> pa.Table:
        return pa.table(
            build_columns(_find_bucket_duplicates(bucket, dtype, spare_first=False))
        )

    return _shuffle_by_key(
        texts, build_records, n_buckets, spare_first=False, keep_keys=True
    ).applyInArrow(extract_duplicate_rows, schema)


def find_duplicate_starts(
    texts: DataFrame,
    build_records: RecordBuilder,
    dtype: np.dtype,
    n_buckets: int,
    spare_first: bool,
) -> DataFrame:
    """Like :func:`find_duplicate_records`, but return the positions as ``(doc_id, starts)``.

    ``spare_first`` excludes each key's first occurrence, ordered by ``(doc_id, start)``.
    """

    def bucket_duplicates_by_doc(bucket: pa.Table) -> pa.Table:
        positions = _find_bucket_duplicates(bucket, dtype, spare_first)[
            list(POSITION_DTYPE.names)
        ].astype(POSITION_DTYPE)
        positions = positions.take(np.argsort(positions["doc_id"], kind="stable"))
        return pa.table(_pack_records(positions, _document_hash(positions), n_buckets))

    positions_df = _shuffle_by_key(
        texts, build_records, n_buckets, spare_first, keep_keys=False
    ).applyInArrow(bucket_duplicates_by_doc, _PACKED_SCHEMA)
    return by_number(positions_df, "bucket", n_buckets).applyInArrow(
        _group_starts_by_doc, "doc_id bigint, starts array<int>"
    )


def _shuffle_by_key(
    texts: DataFrame,
    build_records: RecordBuilder,
    n_buckets: int,
    spare_first: bool,
    keep_keys: bool,
) -> GroupedData:
    """Flag duplicates map-side, sending only one record per key and batch to that key's bucket.

    The other records are partitioned by document hash, so a hot key does not skew a single bucket.
    """

    def partition_records(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in _rebatch_records(
            starmap(build_records, iter_row_chunks(batches))
        ):
            is_local_duplicate = _flag_duplicates(records, spare_first)
            partition_keys = np.where(
                is_local_duplicate, _document_hash(records), records["key"]
            )
            for field in () if keep_keys else _key_fields(records):
                records[field][is_local_duplicate] = 0
            yield _pack_records(records, partition_keys, n_buckets)

    return by_number(
        texts.mapInArrow(partition_records, _PACKED_SCHEMA), "bucket", n_buckets
    )


def _rebatch_records(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(map(len, buffer)) >= RECORDS_PER_BATCH:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _find_bucket_duplicates(
    bucket: pa.Table, dtype: np.dtype, spare_first: bool
) -> np.ndarray:
    records = _unpack_records(bucket, dtype)
    _flag_duplicates(records, spare_first)
    return records[records["repeated"]]


def _key_fields(records: np.ndarray) -> list[str]:
    return [field for field in ("key", "key_tail") if field in records.dtype.names]


def _flag_duplicates(records: np.ndarray, spare_first: bool) -> np.ndarray:
    """Set ``repeated`` in place on duplicates within ``records``, and return a mask of non-first occurrences."""
    keys = [np.ascontiguousarray(records[field]) for field in _key_fields(records)]
    order = np.lexsort(keys)
    bounds = find_run_boundaries(*(key[order] for key in keys))
    group_sizes = np.diff(bounds)
    duplicate_indices, group_sizes = (
        order[np.repeat(group_sizes > 1, group_sizes)],
        group_sizes[group_sizes > 1],
    )

    def is_group_min(values: np.ndarray) -> np.ndarray:
        return values == np.repeat(
            np.minimum.reduceat(values, np.cumsum(group_sizes) - group_sizes),
            group_sizes,
        )

    in_first_document = is_group_min(records["doc_id"][duplicate_indices])
    is_later_occurrence = np.zeros(len(records), bool)
    is_later_occurrence[duplicate_indices] = ~is_group_min(
        np.where(
            in_first_document,
            records["start"][duplicate_indices],
            np.iinfo(np.int32).max,
        )
    )
    records["repeated"][
        is_later_occurrence if spare_first else duplicate_indices
    ] = True
    return is_later_occurrence


def _document_hash(records: np.ndarray) -> np.ndarray:
    return combine_hashes(records["doc_id"].astype(np.uint64), np.uint64(0))


def _pack_records(
    records: np.ndarray, partition_keys: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    buckets = (partition_keys % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    bounds = find_run_boundaries(buckets[order])
    byte_planes = records.take(order).view(np.uint8).reshape(-1, records.itemsize).T
    packed = pa.array(
        [
            byte_planes[:, start:stop].copy().tobytes()
            for start, stop in pairwise(bounds)
        ],
        pa.binary(),
    )
    return pa.record_batch(
        {"bucket": buckets[order[bounds[:-1]]].astype(np.int32), "records": packed}
    )


def _unpack_records(bucket: pa.Table, dtype: np.dtype) -> np.ndarray:
    buffers = (packed.as_buffer() for packed in bucket["records"])
    chunks = [
        np.frombuffer(byte_planes, np.uint8).reshape(dtype.itemsize, -1).T.ravel()
        for byte_planes in buffers
    ]
    return np.concatenate([np.empty(0, np.uint8), *chunks]).view(dtype)


def _group_starts_by_doc(bucket: pa.Table) -> pa.Table:
    positions = _unpack_records(bucket, POSITION_DTYPE)
    order = np.argsort(positions["doc_id"], kind="stable")
    doc_ids = positions["doc_id"][order]
    bounds = find_run_boundaries(doc_ids)
    starts = list_column(np.diff(bounds), positions["start"][order])
    return pa.table({"doc_id": doc_ids[bounds[:-1]], "starts": starts})
