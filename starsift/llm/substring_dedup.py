"""Substring deduplication over word windows, using difference-cover sampling.

A difference cover modulo a period is a set of residues whose pairwise differences give every residue
(Burkhardt and Kärkkäinen, 2003). For any two occurrences of a window, some shift smaller than the period
therefore moves both starts onto cover positions. Hashing a shorter n-gram (an anchor) at those positions
is enough, because the two occurrences share one. Only duplicate anchors are expanded to their
surrounding windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starsift.llm.buffers import (
    hash64,
    hash128,
    get_lengths,
    flatten_list_column,
    merge_spans,
    counts_to_row_indices,
    concat_ranges,
    iter_row_chunks,
    split_words,
)
from starsift.llm.corpus import measure
from starsift.llm.repeats import POSITION_DTYPE, find_duplicate_starts
from starsift.llm.spans import (
    SPANS_TYPE,
    total_span_lengths,
    delete_byte_spans,
    build_spans_column,
)

# Perfect difference sets keyed by period: each non-zero residue occurs as a difference exactly once.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}
# A longer period gives fewer but shorter anchors, and anchors under this many words often repeat by chance.
_MIN_ANCHOR_WORDS = 8
# A hash collision between anchors only causes an unnecessary expansion, so the key space can be small.
_ANCHOR_KEYS_PER_PART = 1 << 28

_ANCHOR_DTYPE = np.dtype([("key", "<u8"), *POSITION_DTYPE.descr, ("repeated", "?")])
_WINDOW_DTYPE = np.dtype(
    [("key", "<u8"), ("key_tail", "<u8"), *POSITION_DTYPE.descr, ("repeated", "?")]
)
_RESULT_SCHEMA = f"doc_id bigint, text string, n_words bigint, n_removed bigint, removed {SPANS_TYPE}"


def remove_repeated_windows(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start position. Words are split on ASCII whitespace
    and compared without normalization. Windows are matched against the original input and are
    considered equal if their 128-bit hashes are equal.

    Returns one row per document with ``doc_id``, the remaining ``text`` (a word is removed along with its
    trailing whitespace), ``n_words``, ``n_removed`` and the ``removed`` spans as word offsets. Nothing is
    removed from null, empty or short texts, and a later duplicate of a longer text is emptied entirely.

    Rows with a null id are dropped, and the rest are deduplicated by id. Empty input gives an empty
    result. Texts are never truncated, and other columns are ignored.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    period = max(
        period
        for period in DIFFERENCE_COVERS
        if period <= max(window - _MIN_ANCHOR_WORDS + 1, 1)
    )
    corpus = measure(docs)
    build_anchors = partial(
        _build_anchor_records,
        window=window,
        period=period,
        n_keys=corpus.n_parts * _ANCHOR_KEYS_PER_PART,
    )
    duplicate_anchors = find_duplicate_starts(
        corpus.rows, build_anchors, _ANCHOR_DTYPE, corpus.n_parts, spare_first=False
    )
    candidate_docs = corpus.by_id.join(duplicate_anchors.hint("merge"), "doc_id")
    build_windows = partial(_build_window_records, window=window, period=period)
    duplicate_windows = find_duplicate_starts(
        candidate_docs, build_windows, _WINDOW_DTYPE, corpus.n_parts, spare_first=True
    )
    docs_with_starts = corpus.by_id.join(
        duplicate_windows.hint("merge"), "doc_id", "left"
    )
    return docs_with_starts.mapInArrow(
        partial(_remove_windows, window=window), _RESULT_SCHEMA
    )


def _build_anchor_records(
    rows: pa.RecordBatch, texts: list[bytes], window: int, period: int, n_keys: int
) -> np.ndarray:
    words = split_words(texts)
    anchor_length = window - period + 1
    n_starts = np.where(words.counts >= window, words.counts - anchor_length + 1, 0)
    row_indices = counts_to_row_indices(n_starts)
    starts = concat_ranges(0, n_starts)
    in_cover = np.isin(starts % period, DIFFERENCE_COVERS[period])
    row_indices = row_indices[in_cover]
    starts = starts[in_cover]

    records = np.zeros(len(starts), _ANCHOR_DTYPE)
    records["key"] = hash64(
        words.phrases(words.bounds[row_indices] + starts, anchor_length)
    ) % np.uint64(n_keys)
    records["doc_id"], records["start"] = rows["doc_id"].to_numpy()[row_indices], starts
    return records


def _build_window_records(
    rows: pa.RecordBatch, texts: list[bytes], window: int, period: int
) -> np.ndarray:
    words = split_words(texts)
    row_indices, anchors = flatten_list_column(rows["starts"])
    anchors = anchors.to_numpy()
    min_starts = np.maximum(anchors - period + 1, 0)
    max_starts = np.minimum(anchors, words.counts[row_indices] - window)
    row_indices, range_starts, range_stops = merge_spans(
        row_indices, min_starts, max_starts + 1
    )
    row_indices = np.repeat(row_indices, range_stops - range_starts)
    starts = concat_ranges(range_starts, range_stops - range_starts)

    records = np.zeros(len(starts), _WINDOW_DTYPE)
    records["key"], records["key_tail"] = hash128(
        words.phrases(words.bounds[row_indices] + starts, window)
    )
    records["doc_id"], records["start"] = rows["doc_id"].to_numpy()[row_indices], starts
    return records


def _remove_windows(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_row_chunks(batches):
        words = split_words(texts)
        row_indices, starts = flatten_list_column(rows["starts"])
        spans = row_indices, starts, stops = merge_spans(
            row_indices, starts.to_numpy(), starts.to_numpy() + window
        )
        next_word_offsets = words.origins.take(
            words.bounds[row_indices] + stops, mode="clip"
        )
        byte_stops = np.where(
            stops < words.counts[row_indices],
            next_word_offsets,
            get_lengths(texts)[row_indices],
        )
        deduped_texts = delete_byte_spans(
            texts,
            row_indices,
            words.origins[words.bounds[row_indices] + starts],
            byte_stops,
        )
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "text": pa.array(deduped_texts, pa.binary()).view(pa.string()),
                "n_words": words.counts,
                "n_removed": total_span_lengths(len(texts), *spans),
                "removed": build_spans_column(len(texts), *spans),
            }
        )
