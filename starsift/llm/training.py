"""Shared utilities for text classifiers: sparse features and bounded sampling of labelled documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.buffers import (
    list_column,
    flatten_list_column,
    sizes_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    iter_row_chunks,
)
from starsift.operators.joins import broadcast_if_small
from starsift.operators.ranking import first_per_group, seeded_sample


class SparseFeatures(NamedTuple):
    """Feature matrix in CSR format: row ``i`` holds the entries from ``bounds[i]`` to ``bounds[i + 1]``."""

    bounds: np.ndarray
    index: np.ndarray
    value: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        return counts_to_row_indices(self.counts)

    def take(self, rows: np.ndarray) -> SparseFeatures:
        counts = self.bounds[rows + 1] - self.bounds[rows]
        entries = concat_ranges(self.bounds[rows], counts)
        return SparseFeatures(
            sizes_to_offsets(counts), self.index[entries], self.value[entries]
        )


Featuriser = Callable[[pa.RecordBatch, list[bytes]], SparseFeatures]


def count_features(
    n_rows: int, row_indices: np.ndarray, feature_indices: np.ndarray
) -> SparseFeatures:
    """Count the occurrences of each feature per row. Feature indices must fit in 31 bits."""
    packed_keys, counts = np.unique(
        row_indices << 32 | feature_indices.astype(np.int64), return_counts=True
    )
    return SparseFeatures(
        np.searchsorted(packed_keys, np.arange(n_rows + 1) << 32),
        packed_keys.astype(np.int32),
        counts.astype("f4"),
    )


def merge_segment_counts(
    first: SparseFeatures, *continuations: SparseFeatures
) -> SparseFeatures:
    """Add the counts in ``continuations``, the remaining segments of the last text, to the last row of ``first``."""
    if not continuations:
        return first
    last_row_start = first.bounds[-2]
    index, inverse = np.unique(
        np.hstack(
            [
                first.index[last_row_start:],
                *(segment.index for segment in continuations),
            ]
        ),
        return_inverse=True,
    )
    value = np.bincount(
        inverse,
        np.hstack(
            [
                first.value[last_row_start:],
                *(segment.value for segment in continuations),
            ]
        ),
    ).astype("f4")
    bounds = np.append(first.bounds[:-1], last_row_start + len(index))
    return SparseFeatures(
        bounds,
        np.append(first.index[:last_row_start], index),
        np.append(first.value[:last_row_start], value),
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def is_held_out(doc_id: Column) -> Column:
    """Return true for the deterministic third of ids whose labels are held out for evaluation."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def sample_labelled_rows(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` labelled documents by id hash, attaching ``label_col`` as ``label``.

    Null labels and ids are ignored. Duplicate ids are reduced to one row with the maximum label and text.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("bigint"), F.col(label_col).cast("int").alias("label")
    ).dropna()
    max_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    matched_labels = max_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = seeded_sample(matched_labels, "doc_id", max_rows).drop("position")
    return first_per_group(
        docs.join(broadcast_if_small(sampled_labels, max_rows), "doc_id"),
        ["doc_id"],
        [F.desc("text")],
    )


def extract_feature_lists(sample: DataFrame, featurise: Featuriser) -> DataFrame:
    """Return ``(doc_id, label, index, value)``, with each row's sparse features as two array columns."""

    def featurise_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_row_chunks(batches):
            features = featurise(rows, texts)
            index, value = (
                list_column(features.counts, entries)
                for entries in (features.index, features.value)
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "label": rows["label"],
                    "index": index,
                    "value": value,
                }
            )

    return sample.mapInArrow(
        featurise_batches,
        "doc_id bigint, label int, index array<int>, value array<float>",
    )


def collect_features(feature_lists: DataFrame) -> tuple[SparseFeatures, np.ndarray]:
    """Collect the features and labels of a bounded sample to the driver, sorted by ``doc_id``."""
    table = feature_lists.toArrow().sort_by("doc_id")
    row_indices, index = flatten_list_column(table["index"].combine_chunks())
    bounds = np.searchsorted(row_indices, np.arange(len(table) + 1))
    features = SparseFeatures(
        bounds, index.to_numpy(), table["value"].combine_chunks().flatten().to_numpy()
    )
    return features, table["label"].to_numpy()
