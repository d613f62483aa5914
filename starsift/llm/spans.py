"""Helpers for deleting spans from texts and reporting the deleted spans."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from starsift.llm.buffers import list_column, sizes_to_offsets

SPANS_TYPE = "array<struct<start: int, stop: int>>"


def delete_byte_spans(
    texts: Sequence[bytes],
    row_indices: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
) -> list[bytes]:
    """Return each text with its byte spans deleted. Spans must be sorted and non-overlapping."""
    offsets = sizes_to_offsets(np.bincount(row_indices, minlength=len(texts))).tolist()
    starts, stops = starts.tolist(), stops.tolist()
    return [
        b"".join(
            text[begin:end]
            for begin, end in zip(
                [0, *stops[first:last]], [*starts[first:last], len(text)]
            )
        )
        for text, (first, last) in zip(texts, pairwise(offsets))
    ]


def build_spans_column(
    n_texts: int, row_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Build a ``SPANS_TYPE`` column containing each text's spans."""
    spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    return list_column(np.bincount(row_indices, minlength=n_texts), spans)


def total_span_lengths(
    n_texts: int, row_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the total length of each text's spans."""
    return np.bincount(row_indices, stops - starts, n_texts).astype(np.int64)
