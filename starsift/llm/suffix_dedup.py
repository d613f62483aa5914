"""Exact substring deduplication with a sharded suffix array.

Suffixes are sharded by the minimizer (the n-gram with the lowest hash) of their first ``length`` bytes,
so all occurrences of a substring land in the same shard. Consecutive suffixes usually share a minimizer
and are shuffled together as one text segment. Segments whose minimizer occurs only once are skipped.
The rest are deduplicated, keeping track of which had copies, and suffix-sorted, so each run of adjacent
suffixes with a long common prefix shows whether its substring repeats. The spans found in a segment are
then joined back to all its copies. If a minimizer has too many distinct segments for one shard, those
segments are split again using a longer n-gram.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.buffers import (
    CHUNK_BYTES,
    combine_hashes,
    doubling_shifts,
    hash128,
    get_lengths,
    flatten_list_column,
    merge_spans,
    sizes_to_offsets,
    counts_to_row_indices,
    iter_row_chunks,
    find_run_boundaries,
    iter_byte_slices,
    rebatch_by_key,
    sliding_window_argmin,
)
from starsift.llm.corpus import Corpus, measure
from starsift.llm.repeats import POSITION_DTYPE, find_duplicate_records
from starsift.llm.spans import (
    SPANS_TYPE,
    total_span_lengths,
    delete_byte_spans,
    build_spans_column,
)
from starsift.llm.suffix_array import build_suffix_array
from starsift.operators.joins import broadcast_if_small, skew_join
from starsift.workspace import (
    run_concurrently,
    materialize_and_count,
    materialize_measured,
    store,
)

# Maximum bytes of text that a single minimizer may contribute to a suffix sort.
MAX_GROUP_BYTES = 1 << 20

_SEGMENT = np.dtype(
    [
        ("key", "<u8"),
        ("digest", "<u8", 2),
        *POSITION_DTYPE.descr,
        ("stop", "<i4"),
        ("copied", "?"),
        ("repeated", "?"),
    ]
)
_SEGMENT_ROWS = "minimiser bigint, head bigint, tail bigint, doc_id bigint, start int, stop int, copied boolean"
_FINDINGS = "head bigint, tail bigint, first int, last int"
_RESULT = f"doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, removed {SPANS_TYPE}, n_flagged bigint"


def remove_repeated_strings(
    docs: DataFrame, length: int = 400, flag_length: int | None = None
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``length`` bytes that occurs more than once.

    All occurrences are removed, including the first. Occurrences may overlap or be in the same document,
    but never cross document boundaries, and are matched against the original input. To report repeats
    that are too short to remove, a second search counts the bytes in repeated substrings of ``flag_length``.

    Returns one row per document with ``doc_id``, the ``kept`` bytes (a removal may split a multi-byte
    character), ``n_bytes``, ``n_removed``, the maximal ``removed`` spans, and the flagged byte count
    ``n_flagged``, which includes the removed bytes. Nothing is removed from null, empty or short texts.

    Rows with a null id are dropped, and the rest are deduplicated by id. Empty input gives an empty
    result. Texts are never truncated, and other columns are ignored.
    """
    flag_length = length if flag_length is None else flag_length
    if not 1 <= flag_length <= length:
        raise ValueError("length must be at least 1, and flag_length from 1 to length")
    corpus = measure(docs)
    corpus = corpus._replace(
        rows=corpus.rows.selectExpr("doc_id", "binary(text) AS text")
    )

    def find_spans(min_length: int) -> DataFrame:
        ngram_sizes = sorted(
            {(min_length + 2) // 3, min_length - min_length // 25, min_length}
        )
        return _find_repeated_spans(corpus, min_length, ngram_sizes).withColumn(
            "goes", F.lit(min_length == length)
        )

    searches = (
        partial(find_spans, min_length) for min_length in sorted({length, flag_length})
    )
    repeated_spans = reduce(
        DataFrame.union, run_concurrently(docs.sparkSession, *searches)
    )
    spans_by_doc = repeated_spans.groupBy("doc_id").agg(
        F.expr("collect_list((start, stop, goes)) AS spans")
    )
    return corpus.by_id.join(spans_by_doc.hint("merge"), "doc_id", "left").mapInArrow(
        _remove_spans, _RESULT
    )


def _find_repeated_spans(
    corpus: Corpus, length: int, ngram_sizes: Sequence[int]
) -> DataFrame:
    """Return possibly overlapping spans ``(doc_id, start, stop)`` that cover exactly the repeated substrings."""
    build_segments = partial(_segment_chunk, length=length, gram=ngram_sizes[0])
    segments = store(
        find_duplicate_records(
            corpus.rows,
            build_segments,
            _SEGMENT,
            corpus.n_parts,
            _segment_columns,
            _SEGMENT_ROWS,
        )
    )
    distinct_segments = store(
        segments.filter("minimiser IS NOT NULL")
        .groupBy("minimiser", "head", "tail")
        .agg(
            F.expr("count(*) > 1 OR any(copied) AS copied"),
            F.expr("min((doc_id, start, stop)) AS place"),
        )
    )
    skewed_keys = distinct_segments.groupBy("minimiser").agg(
        F.expr("sum(place.stop - place.start) AS crowd")
    )
    skewed_keys, n_skewed = materialize_and_count(
        skewed_keys.filter(f"crowd > {MAX_GROUP_BYTES} AND {len(ngram_sizes) > 1}")
    )
    candidates = skew_join(
        distinct_segments,
        skewed_keys,
        "minimiser",
        "head",
        "left",
        lookup_rows=n_skewed,
    )

    shards = _join_segment_text(
        corpus.by_id,
        _group_segments_by_doc(candidates.filter("crowd IS NULL")).hint("merge"),
    )
    shards = shards.repartition(corpus.n_partitions, "minimiser").sortWithinPartitions(
        "minimiser"
    )
    matches = shards.mapInArrow(partial(_search_shards, length=length), _FINDINGS)
    if n_skewed:
        matches = matches.unionByName(
            _search_skewed_segments(
                corpus, candidates.filter("crowd > 0"), length, ngram_sizes[1:]
            )
        )
    matched_segments = skew_join(
        segments.filter("minimiser IS NOT NULL"),
        matches,
        ["head", "tail"],
        "doc_id, start",
    )
    intra_doc_spans = segments.filter("minimiser IS NULL").select(
        "doc_id", "start", "stop"
    )
    return matched_segments.selectExpr(
        "doc_id", "start + first AS start", "start + last AS stop"
    ).union(intra_doc_spans)


def _search_skewed_segments(
    corpus: Corpus, skewed_segments: DataFrame, length: int, ngram_sizes: Sequence[int]
) -> DataFrame:
    """Recursively search ``skewed_segments`` as a separate corpus, since their substrings occur nowhere else."""
    segments_by_doc, metrics = materialize_measured(
        _group_segments_by_doc(skewed_segments),
        n_segments=F.expr("sum(size(segments))"),
        n_bytes=F.expr(
            "sum(aggregate(segments, 0L, (total, s) -> total + (s.stop - s.start) * (1 + int(s.copied))))"
        ),
    )
    segment_texts = _join_segment_text(
        corpus.rows, broadcast_if_small(segments_by_doc, metrics["n_segments"])
    )
    replicated = segment_texts.selectExpr(
        "head", "tail", "text", "explode(sequence(0, int(copied))) AS copy"
    )
    segments = store(replicated.withColumn("doc_id", F.monotonically_increasing_id()))
    subcorpus = Corpus(
        segments.select("doc_id", "text"), metrics["n_segments"], metrics["n_bytes"], 0
    )
    spans = _find_repeated_spans(subcorpus, length, ngram_sizes).join(
        segments.filter("copy = 0"), "doc_id"
    )
    return spans.selectExpr("head", "tail", "start AS first", "stop AS last")


def _group_segments_by_doc(segments: DataFrame) -> DataFrame:
    segment_expr = "(minimiser, head, tail, copied, place.start, place.stop)"
    return segments.groupBy("place.doc_id").agg(
        F.expr(f"collect_list({segment_expr}) AS segments")
    )


def _join_segment_text(texts: DataFrame, segments_by_doc: DataFrame) -> DataFrame:
    segment_expr = "struct(s.minimiser, s.head, s.tail, s.copied, substring(text, s.start + 1, s.stop - s.start))"
    return texts.join(segments_by_doc, "doc_id").selectExpr(
        f"inline(transform(segments, s -> {segment_expr})) AS (minimiser, head, tail, copied, text)"
    )


def _ngram_hashes(data: bytes, gram: int) -> np.ndarray:
    """Hash the n-gram of ``gram`` bytes starting at every position."""
    width = min(gram, 8)
    hashes = np.ndarray(
        len(data), "<u8", data + bytes(gram + 8), strides=1
    ) << np.uint64(64 - 8 * width)
    for shift in doubling_shifts(width, gram):
        hashes = combine_hashes(
            hashes[:-shift], hashes[shift:] * np.uint64(0xD6E8FEB86659FD93)
        )
    return combine_hashes(combine_hashes(hashes, np.uint64(0)), np.uint64(0))


def _segment_chunk(
    rows: pa.RecordBatch, texts: list[bytes], length: int, gram: int
) -> np.ndarray:
    """Split a chunk into segments. Only its last text can be very long, so it is processed in overlapping slices."""
    doc_ids = rows["doc_id"].to_numpy()
    slice_size = CHUNK_BYTES + length - 1
    parts = [
        _build_segment_records(
            doc_ids, [*texts[:-1], texts[-1][:slice_size]], length, gram
        )
    ]
    for offset in range(CHUNK_BYTES, len(texts[-1]) - length + 1, CHUNK_BYTES):
        parts.append(
            _build_segment_records(
                doc_ids[-1:], [texts[-1][offset : offset + slice_size]], length, gram
            )
        )
        parts[-1]["start"] += offset
        parts[-1]["stop"] += offset
    return np.concatenate(parts)


def _build_segment_records(
    doc_ids: np.ndarray, texts: list[bytes], length: int, gram: int
) -> np.ndarray:
    """Split the texts wherever the minimizer changes and build the segment records.

    A run of identical bytes yields a segment at every position, so later duplicates of a segment within
    the same text are merged into plain spans with no minimizer.
    """
    data = b"".join(texts)
    offsets = sizes_to_offsets(get_lengths(texts))
    hashes = _ngram_hashes(data, gram)
    minimizer_positions = sliding_window_argmin(
        hashes >> np.uint64(32), length - gram + 1
    )
    split_points = np.union1d(find_run_boundaries(minimizer_positions), offsets)
    row_indices = np.searchsorted(offsets, split_points[:-1], side="right") - 1
    starts, stops = split_points[:-1], np.minimum(
        split_points[1:] + length - 1, offsets[row_indices + 1]
    )
    row_indices, starts, stops = (
        column[stops - starts >= length] for column in (row_indices, starts, stops)
    )

    digests = hash128(iter_byte_slices(data, starts, stops))
    order = np.lexsort(digests)
    group_bounds = find_run_boundaries(*digests[:, order], row_indices[order])
    first = order[group_bounds[:-1]]
    duplicates = np.delete(order, group_bounds[:-1])
    keys = hashes[minimizer_positions[starts[first]]]
    starts, stops = starts - offsets[row_indices], stops - offsets[row_indices]
    merged = merge_spans(row_indices[duplicates], starts[duplicates], stops[duplicates])
    row_indices, starts, stops = (
        np.append(column[first], extra)
        for column, extra in zip((row_indices, starts, stops), merged)
    )

    records = np.zeros(len(row_indices), _SEGMENT)
    records["doc_id"], records["start"], records["stop"] = (
        doc_ids[row_indices],
        starts,
        stops,
    )
    records["key"][: len(first)], records["digest"][: len(first)] = (
        keys,
        digests.T[first],
    )
    records["copied"] = records["repeated"] = np.append(
        np.diff(group_bounds) > 1, np.ones(len(merged[0]), bool)
    )
    return records


def _segment_columns(records: np.ndarray) -> dict[str, np.ndarray | pa.Array]:
    head, tail = records["digest"].astype(np.int64).T
    minimizer = pa.array(records["key"].astype(np.int64), mask=(head | tail) == 0)
    return {"minimiser": minimizer, "head": head, "tail": tail} | {
        name: records[name].copy() for name in ("doc_id", "start", "stop", "copied")
    }


def _search_shards(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Find the repeated spans in each shard's segments using a suffix array.

    Suffixes with a common prefix of ``length`` bytes are adjacent in the array. A suffix counts as an
    occurrence only if at least ``length`` bytes remain in its segment.
    """
    for shard in rebatch_by_key(
        batches, "minimiser", max(CHUNK_BYTES // (8 * length), 1)
    ):
        texts = shard["text"].to_pylist()
        sizes = get_lengths(texts)
        offsets = sizes_to_offsets(sizes)
        suffix_array, lcp = build_suffix_array(b"".join(texts))
        row_indices = counts_to_row_indices(sizes)[suffix_array]
        substring_ids = np.cumsum(lcp < length)
        fits_in_segment = suffix_array + length <= offsets[row_indices + 1]
        occurrences = (
            fits_in_segment
            * (1 + shard["copied"].to_numpy(zero_copy_only=False))[row_indices]
        )
        is_repeated = fits_in_segment & (
            np.bincount(substring_ids, occurrences)[substring_ids] > 1
        )
        starts = suffix_array[is_repeated] - offsets[row_indices[is_repeated]]
        row_indices, span_starts, span_stops = merge_spans(
            row_indices[is_repeated], starts, starts + length
        )
        yield shard.select(["head", "tail"]).take(row_indices).append_column(
            "first", span_starts
        ).append_column("last", span_stops)


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_row_chunks(batches):
        row_indices, span_structs = flatten_list_column(rows["spans"])
        starts, stops, should_remove = (
            field.to_numpy(zero_copy_only=False) for field in span_structs.flatten()
        )
        spans = merge_spans(
            row_indices[should_remove], starts[should_remove], stops[should_remove]
        )
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "kept": pa.array(delete_byte_spans(texts, *spans), pa.binary()),
                "n_bytes": get_lengths(texts),
                "n_removed": total_span_lengths(len(texts), *spans),
                "removed": build_spans_column(len(texts), *spans),
                "n_flagged": total_span_lengths(
                    len(texts), *merge_spans(row_indices, starts, stops)
                ),
            }
        )
