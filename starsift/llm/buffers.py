"""NumPy and Arrow helpers for processing text in bounded-size chunks within a task."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text per kernel call. Working memory is tens of times this size, or that of a longer unsplit text.
CHUNK_BYTES = 1 << 20

_SPACE = 0x20
_TO_WORD_END = re.compile(rb"\s*\S*")
_EVERY_BYTE = [bytes([value]) for value in range(256)]

# Translation tables for bytes.translate that map word delimiters to spaces.
AS_WRITTEN = b"".join(b" " if byte.isspace() else byte for byte in _EVERY_BYTE)
LOWER_CASE = AS_WRITTEN.lower()
WITHOUT_PUNCTUATION = b"".join(
    b" " if byte.isascii() and not byte.isalnum() else byte for byte in _EVERY_BYTE
).lower()


def iter_text_chunks(column: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield ``(row slice, UTF-8 texts)`` chunks of about ``CHUNK_BYTES``, treating nulls as empty texts."""
    column = column.cast(pa.large_binary())
    sizes = pc.binary_length(column).fill_null(0).to_numpy()
    for start, stop in pairwise(
        find_run_boundaries(sizes_to_offsets(sizes)[:-1] // CHUNK_BYTES)
    ):
        yield slice(start, stop), [
            text or b"" for text in column[start:stop].to_pylist()
        ]


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Chunk record batches on their ``text`` column with :func:`iter_text_chunks`, yielding ``(rows, texts)``."""
    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch["text"]):
            yield batch[row_slice], texts


def iter_word_segments(
    texts: Sequence[bytes], overlap: int = 0
) -> Iterator[tuple[int, list[bytes]]]:
    """Split a chunk's last text, the only one that can be very long, at word boundaries about every ``CHUNK_BYTES``.

    Yields ``(first row index, texts)``: first the preceding texts together with the first segment, then
    each remaining segment alone. Consecutive segments share ``overlap`` words, so every n-gram of
    ``overlap + 1`` words falls in exactly one segment. Each segment of a split text has at least one such n-gram.
    """
    overlap_pattern = re.compile(rb"(?:\s++\S++){%d}(?=\s++\S)" % overlap)
    (*leading_texts, text), first_row, start = texts, 0, 0
    while (stop := start + CHUNK_BYTES) < len(text):
        stop = _TO_WORD_END.match(text, stop).end()
        if not (overlap_match := overlap_pattern.match(text, stop)):
            break
        yield first_row, [*leading_texts, text[start : overlap_match.end()]]
        leading_texts = []
        first_row = len(texts) - 1
        start = stop
    yield first_row, [*leading_texts, text[start:]]


def iter_window_segments(
    texts: Sequence[bytes], width: int, margin: int = 0
) -> Iterator[tuple[int, list[bytes], range]]:
    """Split a chunk like :func:`iter_word_segments`, but for sliding windows of ``width`` bytes.

    Also yields the range of window start offsets that belong to the segment. On either side of that
    range, the segment includes up to ``margin`` windows from the adjacent segments.
    """
    (*leading_texts, text), first_row = texts, 0
    for start in range(0, max(len(text) - width + 1, 1), CHUNK_BYTES):
        left_margin = min(margin, start)
        stop = start + CHUNK_BYTES + margin + width - 1
        yield first_row, [*leading_texts, text[start - left_margin : stop]], range(
            left_margin, left_margin + CHUNK_BYTES
        )
        leading_texts, first_row = [], len(texts) - 1


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by ``key`` to about ``n_rows`` each, keeping rows with the same key together."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        group_starts = find_run_boundaries(rows[key].to_numpy())[:-1]
        batch_starts = group_starts[find_run_boundaries(group_starts // n_rows)[:-1]]
        yield from (rows[start:stop] for start, stop in pairwise(batch_starts))
        pending = [rows[batch_starts[-1] :]]
    yield from pending


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, indexed consecutively across the batch."""

    spaced: bytes  # all words concatenated, each followed by one space
    offsets: (
        np.ndarray
    )  # byte offset of each word in ``spaced``, followed by the total length
    bounds: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count
    origins: np.ndarray  # byte offset of each word in its source text

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        return counts_to_row_indices(self.counts)

    def phrases(self, first: np.ndarray, length: np.ndarray | int) -> Iterator[bytes]:
        """Iterate over the space-separated n-grams of ``length`` words starting at the word indices ``first``."""
        return iter_byte_slices(
            self.spaced, self.offsets[first], self.offsets[first + length] - 1
        )

    def distinct(self) -> tuple[list[bytes], np.ndarray]:
        """Return the vocabulary, with trailing spaces included, and each word's index into it."""
        return dictionary_encode_slices(self.spaced, self.offsets)

    def hashes(self) -> np.ndarray:
        vocabulary, indices = self.distinct()
        return hash64(vocabulary)[indices]


def split_words(
    texts: Sequence[bytes], translation_table: bytes = AS_WRITTEN
) -> TokenizedTexts:
    """Split ``texts`` into words after normalizing their bytes with ``translation_table``."""
    data = np.frombuffer(
        b" ".join([b"", *texts, b""]).translate(translation_table), np.uint8
    )
    text_starts = sizes_to_offsets(get_lengths(texts) + 1) + 1
    word_mask = data != _SPACE
    transitions = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
    starts = transitions[0::2]
    ends = transitions[1::2]
    bounds = np.searchsorted(starts, text_starts)
    word_mask[ends] = True
    source_offsets = starts - np.repeat(text_starts[:-1], np.diff(bounds))
    return TokenizedTexts(
        data[word_mask].tobytes(),
        sizes_to_offsets(ends - starts + 1),
        bounds,
        source_offsets,
    )


def dictionary_encode_slices(
    data: bytes, offsets: np.ndarray
) -> tuple[list[bytes], np.ndarray]:
    """Split ``data`` at ``offsets`` and return the distinct slices and each slice's dictionary index."""
    encoded = binary_column(data, offsets).dictionary_encode()
    return (
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        encoded.indices.to_numpy(),
    )


def binary_column(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the slices of ``data`` between consecutive byte ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_column(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from flat ``values`` and the list lengths in ``counts``."""
    return pa.ListArray.from_arrays(sizes_to_offsets(counts).astype(np.int32), values)


def flatten_list_column(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column into ``(row indices, elements)``, treating null lists as empty."""
    return (
        counts_to_row_indices(column.value_lengths().fill_null(0).to_numpy()),
        column.flatten(),
    )


def iter_byte_slices(
    data: bytes, starts: np.ndarray, stops: np.ndarray
) -> Iterator[bytes]:
    return (data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist()))


def hash64(values: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64)


def hash128(values: Iterable[bytes]) -> np.ndarray:
    """Return 128-bit hashes as a ``(2, n)`` uint64 array. Collisions are negligible at any corpus size."""
    return (
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, values)), "<u8")
        .reshape(-1, 2)
        .T
    )


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two uint64 hashes into one order-dependent hash."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed


def get_lengths(items: Sequence) -> np.ndarray:
    return np.fromiter(map(len, items), np.int64, len(items))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each item's start offset, followed by the total size."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def counts_to_row_indices(counts: np.ndarray) -> np.ndarray:
    """Repeat each index ``i`` ``counts[i]`` times."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)`` into one array."""
    offsets = sizes_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all ``columns``, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def merge_spans(
    row_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row and return sorted ``(row_indices, starts, stops)``."""
    row_prefix = row_indices.astype(np.int64) << 32
    start_keys = np.sort(row_prefix + starts)
    stop_keys = np.sort(row_prefix + stops)
    is_boundary = np.ones(len(row_indices) + 1, bool)
    is_boundary[1:-1] = start_keys[1:] > stop_keys[:-1]
    start_keys = start_keys[is_boundary[:-1]]
    stop_keys = stop_keys[is_boundary[1:]]
    return start_keys >> 32, start_keys.astype(np.int32), stop_keys.astype(np.int32)


def sliding_window_argmin(ranks: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` 32-bit ``ranks``."""
    min_keys = ranks.astype(np.uint64) << np.uint64(32)
    min_keys |= np.arange(len(ranks), dtype=np.uint64)
    for shift in doubling_shifts(1, width):
        min_keys = np.minimum(min_keys[:-shift], min_keys[shift:])
    return min_keys.astype(np.uint32)


def doubling_shifts(current_width: int, width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from ``current_width`` to ``width`` by doubling."""
    while current_width < width:
        yield (shift := min(current_width, width - current_width))
        current_width += shift
