"""On-disk storage of token ids as compressed bit planes or byte planes.

The high bits of token ids vary far less than the low bits, so each block of ids is transposed into planes
and each plane is compressed as its own Zstandard frame. Spark writes and reads the data as two Parquet tables:

``chunks``
    One row per batch of complete documents: their ``doc_ids``, token ``counts``, and token ids in
    fixed-size ``blocks`` (the last may be shorter). Each block is a list of frames, least significant
    plane first. Planes above a block's largest id are omitted.
``index``
    One row per chunk: its ``file``, the ids of its first and last documents, and its offset in the
    global token stream.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.buffers import binary_column, sizes_to_offsets
from starsift.llm.tokens import ID_TYPE, EncodedBatch, map_encoded
from starsift.workspace import resolve_output_dir

_ENTRY_SCHEMA = "shard int, shard_offset bigint, n_ids bigint, first_doc_id bigint, last_doc_id bigint"
_CHUNKS_SCHEMA = (
    f"{_ENTRY_SCHEMA}, block_ids bigint, plane_bits bigint, doc_ids array<bigint>, counts array<bigint>, "
    "blocks array<array<binary>>"
)
_INDEX_SCHEMA = f"{_ENTRY_SCHEMA}, file string, start bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
# The frames are already compressed, and small row groups let readers load only a few chunks at a time.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    out_dir: str | None = None,
    block_ids: int = 65_536,
    plane_bits: int = 8,
    level: int = 3,
) -> str:
    """Tokenize the documents, write their token ids in ascending ``doc_id`` order, and return the output directory.

    Each document is followed by ``end_id``. ``plane_bits`` is 8 for byte planes or 1 for bit planes, and
    ``level`` is the Zstandard compression level. The output tables must not already exist. The index is
    written last, so its presence marks the output as complete.

    A null or empty text produces only ``end_id``, and long texts span multiple blocks without truncation.
    Rows with a null id are dropped, and the rest are deduplicated by id. Empty input gives empty tables.
    Other columns are ignored.
    """
    if plane_bits not in (1, 8) or block_ids < 1:
        raise ValueError("plane_bits must be 1 or 8, and block_ids positive")
    spark = docs.sparkSession
    token_dir = resolve_output_dir(docs.sparkSession, out_dir)
    compress = partial(
        _compress_shard, block_ids=block_ids, plane_bits=plane_bits, level=level
    )
    chunks = map_encoded(docs, tokenizer_path, end_id, compress, _CHUNKS_SCHEMA)
    chunks.write.options(**_PARQUET_OPTIONS).parquet(f"{token_dir}/chunks")

    entries = (
        spark.read.schema(_ENTRY_SCHEMA)
        .parquet(f"{token_dir}/chunks")
        .selectExpr("*", "_metadata.file_name AS file")
    )
    # The unpartitioned window and broadcast are safe: there is one row per shard, and the shard count is bounded.
    shard_sizes = entries.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    shard_starts = shard_sizes.selectExpr(
        "shard", "sum(size) OVER (ORDER BY shard) - size AS start"
    )
    index = entries.join(F.broadcast(shard_starts), "shard").withColumn(
        "start", F.expr("start + shard_offset")
    )
    index.write.parquet(f"{token_dir}/index")
    return token_dir


def read_chunk_index(spark: SparkSession, token_dir: str) -> DataFrame:
    """Read the chunk index that :func:`write_token_files` wrote to ``token_dir``."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{token_dir}/index")


def read_token_files(
    spark: SparkSession,
    token_dir: str,
    first_doc_id: int = -(2**63),
    last_doc_id: int = 2**63 - 1,
) -> DataFrame:
    """Read the stored documents with ids from ``first_doc_id`` to ``last_doc_id``, inclusive.

    Returns one row per document with ``doc_id``, its ``start`` offset in the global token stream,
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers). Only chunks that overlap the range
    are decompressed, and a corrupt frame fails checksum verification.
    """
    overlaps_range = (F.col("last_doc_id") >= first_doc_id) & (
        F.col("first_doc_id") <= last_doc_id
    )
    shard_starts = (
        read_chunk_index(spark, token_dir)
        .filter(overlaps_range)
        .selectExpr("shard", "start - shard_offset AS shard_start")
    )
    chunks = (
        spark.read.schema(_CHUNKS_SCHEMA)
        .parquet(f"{token_dir}/chunks")
        .filter(overlaps_range)
    )
    documents = chunks.join(F.broadcast(shard_starts.distinct()), "shard").mapInArrow(
        _decompress_chunks, _DOCUMENTS_SCHEMA
    )
    return documents.filter(F.col("doc_id").between(first_doc_id, last_doc_id))


def to_planes(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """Split a block of token ids into planes, least significant first, omitting all-zero high planes."""
    planes = (
        (ids >> shift).astype(np.uint8)
        for shift in range(0, int(ids.max()).bit_length(), plane_bits)
    )
    return [
        (np.packbits(plane & 1) if plane_bits == 1 else plane).tobytes()
        for plane in planes
    ]


def from_planes(planes: Sequence[bytes], plane_bits: int, n_ids: int) -> np.ndarray:
    """Reassemble token ids from their planes. This is the inverse of :func:`to_planes`."""
    ids = np.zeros(n_ids, ID_TYPE)
    for plane_index, plane in enumerate(planes):
        values = np.frombuffer(plane, np.uint8)
        values = np.unpackbits(values, count=n_ids) if plane_bits == 1 else values
        ids |= values.astype(ID_TYPE) << (plane_index * plane_bits)
    return ids


def _compress_shard(
    shard: Iterable[EncodedBatch], block_ids: int, plane_bits: int, level: int
) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor(level, write_checksum=True).compress
    offset = 0
    for batch in shard:
        blocks = (
            batch.ids[start : start + block_ids]
            for start in range(0, len(batch.ids), block_ids)
        )
        chunk = {
            "shard": np.int32(batch.shard),
            "shard_offset": offset,
            "n_ids": len(batch.ids),
            "first_doc_id": batch.doc_ids[0],
            "last_doc_id": batch.doc_ids[-1],
            "block_ids": block_ids,
            "plane_bits": plane_bits,
            "doc_ids": batch.doc_ids,
            "counts": batch.counts,
        }
        frames = [list(map(compress, to_planes(block, plane_bits))) for block in blocks]
        columns = {name: [value] for name, value in chunk.items()}
        yield pa.record_batch(
            columns | {"blocks": pa.array([frames], pa.list_(pa.list_(pa.binary())))}
        )
        offset += len(batch.ids)


def _decompress_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor().decompress
    for chunk in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        block_sizes = np.diff(
            [*range(0, chunk["n_ids"], chunk["block_ids"]), chunk["n_ids"]]
        )
        blocks = [
            from_planes(list(map(decompress, frames)), chunk["plane_bits"], size)
            for frames, size in zip(chunk["blocks"], block_sizes, strict=True)
        ]
        doc_offsets = sizes_to_offsets(np.array(chunk["counts"]))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_ids"],
                "start": chunk["shard_start"]
                + chunk["shard_offset"]
                + doc_offsets[:-1],
                "n_tokens": chunk["counts"],
                "ids": binary_column(
                    np.concatenate(blocks), doc_offsets * ID_TYPE.itemsize
                ),
            }
        )
