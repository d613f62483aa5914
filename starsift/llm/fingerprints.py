"""Similarity digests from statistically improbable features (Roussev, 2010).

Every 64-byte window of a text gets an entropy level, and levels are ranked by how rare they are in a
corpus. A window that is the rarest in many of the neighbourhoods around it is a feature. Features
fill a chain of small Bloom filters in text order, and two chains are alike when they have more bits
in common than chance explains.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.buffers import (
    binary_column,
    combine_hashes,
    hash64,
    get_lengths,
    sizes_to_offsets,
    concat_ranges,
    iter_row_chunks,
    find_run_boundaries,
    iter_byte_slices,
    iter_text_chunks,
    sliding_window_argmin,
    iter_window_segments,
)

WINDOW_BYTES = 64
NEIGHBOURHOOD_SIZE = 64
# A window becomes a feature if it is the rarest in at least this many neighbourhoods.
MIN_VOTES = 16
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

_MAX_ENTROPY_LEVEL = 1000
_INVALID_WINDOW_LEVEL = _MAX_ENTROPY_LEVEL + 1
_FRACTION_BITS = 10
# count * log2(count) in fixed point, scaled so that a window of one repeated byte sums to the maximum level.
_BYTE_COUNTS = np.arange(WINDOW_BYTES + 1)
_ENTROPY_TERMS = _BYTE_COUNTS * np.log2(np.maximum(_BYTE_COUNTS, 1))
_ENTROPY_DELTAS = np.diff(
    np.rint(
        _ENTROPY_TERMS / _ENTROPY_TERMS[-1] * (_MAX_ENTROPY_LEVEL << _FRACTION_BITS)
    )
).astype(np.int32)
# Overlap is significant only beyond this many standard deviations above the mean for unrelated filters.
_CHANCE_OVERLAP_STDDEVS = 3
_FILTER_PAIRS_PER_BATCH = 1 << 14


def fit_entropy_ranks(docs: DataFrame) -> np.ndarray:
    """Rank entropy levels by frequency across all windows of ``docs``, rarest first; higher entropy wins ties.

    Fingerprints are comparable only if they were built with the same ranks, so store the ranks alongside them.
    Only ``text`` is read, and rows are not deduplicated. For empty input, levels are ranked by entropy alone.
    """
    partial_counts = docs.selectExpr("string(text) AS text").mapInArrow(
        _count_entropy_levels, "level bigint, n bigint"
    )
    counts = np.zeros(_MAX_ENTROPY_LEVEL + 1, np.int64)
    for level, n_windows in partial_counts.groupBy("level").sum("n").collect():
        counts[level] = n_windows
    return np.argsort(np.lexsort((-np.arange(len(counts)), counts)))


def fingerprint(text: Column, entropy_ranks: np.ndarray) -> Column:
    """Compute a text's fingerprint as concatenated Bloom filters: about 3% of its size, and at least one filter.

    The result depends only on the text and ``entropy_ranks``, so duplicate rows get the same fingerprint.
    A null or empty text has no filters, and a text shorter than a window is treated as a single feature.
    Ties between equally rare windows go to the leftmost. Very long texts are processed in segments,
    which does not affect the result.
    """
    ranks = np.append(entropy_ranks, _INVALID_WINDOW_LEVEL).astype(np.uint16)

    @F.arrow_udf("binary")
    def compute_fingerprints(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _build_bloom_filters(*_extract_feature_hashes(texts, ranks))
                for _, texts in iter_text_chunks(column)
            ]
        )

    return compute_fingerprints(text.cast("string"))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Score the containment of the smaller fingerprint in the larger one, from 0 to 1.

    Identical fingerprints score 1, including those of two empty texts. An empty or null fingerprint
    scores 0 against any non-empty one.
    """

    @F.arrow_udf("double")
    def compute_similarity(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(_batch_similarity(left_batch, right_batch))

    return compute_similarity(left, right)


def _entropy_levels(texts: Sequence[bytes]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return a zero-padded buffer of the texts, their start offsets, and the entropy level at each position."""
    sizes = get_lengths(texts)
    buffer = bytes(WINDOW_BYTES).join([b"", *texts, b"", b""])
    starts = sizes_to_offsets(sizes + WINDOW_BYTES)[:-1] + WINDOW_BYTES

    # Rolling update: each one-byte shift depends only on the counts of the outgoing and incoming byte values.
    data = np.frombuffer(buffer, np.uint8)
    equal_ahead, equal_behind = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        equal_ahead[:-distance] += is_equal
        equal_behind[distance:] += is_equal
    deltas = _ENTROPY_DELTAS.take(equal_ahead[:-WINDOW_BYTES]) - _ENTROPY_DELTAS.take(
        equal_behind[WINDOW_BYTES:]
    )
    levels = (
        np.cumulative_sum(deltas, dtype=np.int32, include_initial=True)
        >> _FRACTION_BITS
    )

    stops = starts + np.maximum(sizes - WINDOW_BYTES + 1, sizes > 0)
    gap_starts = np.append(0, stops)
    levels[concat_ranges(gap_starts, np.append(starts, len(levels)) - gap_starts)] = (
        _INVALID_WINDOW_LEVEL
    )
    return buffer, starts, levels


def _count_entropy_levels(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_INVALID_WINDOW_LEVEL + 1, np.int64)
    for _, texts in iter_row_chunks(batches):
        for _, segments, _ in iter_window_segments(texts, WINDOW_BYTES):
            counts += np.bincount(_entropy_levels(segments)[2], minlength=len(counts))
    observed_levels = np.flatnonzero(counts[:_INVALID_WINDOW_LEVEL])
    yield pa.record_batch({"level": observed_levels, "n": counts[observed_levels]})


def _extract_feature_hashes(
    texts: Sequence[bytes], ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature hashes of each text in text order, and the feature count per text."""
    features = []
    for row_offset, segments, core_range in iter_window_segments(
        texts, WINDOW_BYTES, NEIGHBOURHOOD_SIZE - 1
    ):
        text_indices, hashes = _select_windows_by_votes(segments, core_range, ranks)
        features.append((row_offset + text_indices, hashes))
    text_indices, hashes = map(np.concatenate, zip(*features))
    first_indices = np.sort(
        np.unique(
            combine_hashes(text_indices.astype(np.uint64), hashes), return_index=True
        )[1]
    )
    return hashes[first_indices], np.bincount(
        text_indices[first_indices], minlength=len(texts)
    )


def _select_windows_by_votes(
    texts: Sequence[bytes], core_range: range, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each window with at least ``MIN_VOTES`` votes.

    In the last text, only windows that start within ``core_range`` are included.
    """
    buffer, starts, levels = _entropy_levels(texts)
    rarest = sliding_window_argmin(ranks.take(levels), NEIGHBOURHOOD_SIZE)
    run_bounds = find_run_boundaries(rarest)
    selected = rarest[run_bounds[:-1][np.diff(run_bounds) >= MIN_VOTES]].astype(
        np.int64
    )
    offset_in_last = selected - starts[-1]
    selected = selected[
        (levels[selected] != _INVALID_WINDOW_LEVEL)
        & (
            (offset_in_last < 0)
            | (offset_in_last >= core_range.start) & (offset_in_last < core_range.stop)
        )
    ]

    text_indices = np.searchsorted(starts, selected, side="right") - 1
    stops = np.minimum(
        selected + WINDOW_BYTES, (starts + get_lengths(texts))[text_indices]
    )
    return text_indices, hash64(iter_byte_slices(buffer, selected, stops))


def _build_bloom_filters(hashes: np.ndarray, n_features: np.ndarray) -> pa.Array:
    filter_offsets = sizes_to_offsets(-(-n_features // FEATURES_PER_FILTER))
    filter_indices = (
        np.repeat(filter_offsets[:-1], n_features)
        + concat_ranges(0, n_features) // FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_indices = np.divmod(hashes, np.uint64(FILTER_BITS))
        bits[filter_indices, bit_indices] = True
    return binary_column(np.packbits(bits), filter_offsets * (FILTER_BITS // 8))


def _batch_similarity(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Score fingerprint pairs, with a vectorized fast path for the common case of one filter on each side."""
    sizes = np.array(
        [pc.binary_length(side).fill_null(0).to_numpy() for side in (left, right)]
    )
    is_single = (sizes == FILTER_BITS // 8).all(axis=0)
    scores = np.empty(len(left))
    scores[is_single] = _overlap_scores(
        *(
            _unpack_filters(b"".join(side.filter(is_single).to_pylist()))
            for side in (left, right)
        )
    )
    scores[~is_single] = list(
        map(
            _pair_similarity,
            left.filter(~is_single).to_pylist(),
            right.filter(~is_single).to_pylist(),
        )
    )
    return scores


def _unpack_filters(chain: bytes) -> np.ndarray:
    return np.frombuffer(chain, np.uint64).reshape(-1, FILTER_BITS // 64)


def _pair_similarity(left: bytes | None, right: bytes | None) -> float:
    if not left or not right or left == right:
        return float((left or b"") == (right or b""))
    chains = sorted(
        (left, right), key=lambda chain: (int.from_bytes(chain).bit_count(), chain)
    )
    smaller, larger = map(_unpack_filters, chains)
    batch_size = max(_FILTER_PAIRS_PER_BATCH // len(larger), 1)
    best_scores = [
        _overlap_scores(smaller[start : start + batch_size, None], larger).max(axis=1)
        for start in range(0, len(smaller), batch_size)
    ]
    bit_counts = _popcount(smaller)
    return float(np.concatenate(best_scores) @ bit_counts / bit_counts.sum())


def _overlap_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Score shared bits from 0 (no more than chance overlap) to 1 (all bits of the sparser filter)."""
    left_bits = _popcount(left)
    right_bits = _popcount(right)
    expected = left_bits * right_bits / FILTER_BITS
    max_overlap = np.minimum(left_bits, right_bits)
    stddev = np.sqrt(
        expected * (1 - left_bits / FILTER_BITS) * (1 - right_bits / FILTER_BITS)
    )
    threshold = np.minimum(expected + _CHANCE_OVERLAP_STDDEVS * stddev, max_overlap - 1)
    return np.maximum(_popcount(left & right) - threshold, 0) / (
        max_overlap - threshold
    )


def _popcount(filters: np.ndarray) -> np.ndarray:
    return np.bitwise_count(filters).sum(axis=-1, dtype=np.int64)
