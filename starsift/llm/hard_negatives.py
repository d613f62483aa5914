"""Hard negative mining for contrastive training: rows with a different label that score just below a positive.

A negative that outscores the positive is often mislabelled, and one far below it gives no training signal,
so negatives are selected from a score window below each positive. Each tile pairs a block of anchors with a
shard of candidate rows, and an :class:`~starsift.llm.anchor_tree.AnchorTree` prunes the pairs to score.
Vectors are quantised first, so scores are integers and ranks do not depend on summation order.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.anchor_tree import AnchorTree
from starsift.llm.buffers import flatten_list_column, concat_ranges
from starsift.operators.linalg import blocks
from starsift.operators.linalg.matrices import iter_slices
from starsift.operators.ranking import first_per_group, top_n_per_group

# Candidate batch size per tree traversal. Full windows tighten their bounds for subsequent batches.
CANDIDATES_AT_ONCE = 8192

# Maximum number of label hash buckets. Positives are searched for only within the anchor's bucket.
_LABEL_CELLS = 4096
# Squared norms below this limit guarantee that every score fits in a 64-bit integer.
_MAX_SQUARED_LENGTH = 2.0**62
_HITS = "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    window_percent: tuple[int, int] = (80, 100),
    scale: int = 256,
) -> DataFrame:
    """Mine training triplets from ``(vec_id, label, embedding)`` rows, with anchors selected by ``is_anchor``.

    Each component ``x`` is quantised to ``floor(scale * x)``, and a row's score is its inner product with
    the anchor. An anchor's positives are the top ``n_positives`` other rows with the same label. Each positive
    is paired with the top ``n_negatives`` rows with a different label that score within ``window_percent``
    of its own score, bounds inclusive. The result is exact, and ties are broken by ascending id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and
    ``negative_score``. A positive with a negative score has an empty window and produces no rows.

    A row is excluded if its id, label or vector is null, or if a component is null, non-finite or large
    enough to overflow a score. Shorter or empty vectors are zero-padded. Rows are deduplicated by id,
    keeping the one with the greatest label and vector. Empty input yields an empty result, and other
    columns are ignored.
    """
    if (
        min(n_positives, n_negatives, scale) < 1
        or not 0 <= window_percent[0] <= window_percent[1]
    ):
        raise ValueError(
            "the counts and the scale must be positive, and window_percent ascending from 0 or more"
        )
    rows = _quantise_embeddings(embeddings, is_anchor, scale)
    bucketed, cell_sizes = _assign_label_cells(rows)

    positive_hits = blocks.map_tiles(
        bucketed.filter("is_anchor"),
        bucketed,
        cell_sizes,
        TileMiner(n_positives, True, _unbounded_windows),
        _HITS,
    )
    positives = top_n_per_group(
        positive_hits, ["anchor_id"], [F.desc("score"), "id"], n_positives
    ).groupBy("anchor_id")
    positives = positives.agg(
        F.expr("collect_list((id, score)) AS positives")
    ).withColumnRenamed("anchor_id", "id")

    miner = TileMiner(
        n_negatives, False, partial(_windows_below_positives, percent=window_percent)
    )
    anchors = rows.filter("is_anchor").join(positives, "id")
    negative_hits = blocks.map_tiles(
        anchors, rows, [np.sum(cell_sizes, axis=0)], miner, _HITS
    )
    return top_n_per_group(
        negative_hits,
        ["anchor_id", "positive_id"],
        [F.desc("score"), "id"],
        n_negatives,
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Return the valid rows, quantised and deduplicated by id, as ``(id, label, vector, is_anchor)``."""
    typed = embeddings.select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.col("label").cast("string"),
        F.col("embedding").cast("array<double>"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).dropna(subset=["id", "label"])
    squared_norm = (
        f"aggregate(embedding, 0D, (total, x) -> total + x * x) * {scale**2}D"
    )
    rows = typed.filter(f"{squared_norm} < {_MAX_SQUARED_LENGTH!r}D").selectExpr(
        "id",
        "label",
        f"transform(embedding, x -> floor({scale:d} * x)) AS vector",
        "is_anchor",
    )
    (has_duplicate_ids,) = typed.selectExpr("count(*) > count(DISTINCT id)").first()
    return (
        first_per_group(rows, ["id"], list(map(F.desc, rows.columns[1:])))
        if has_duplicate_ids
        else rows
    )


def _assign_label_cells(rows: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Return ``rows`` hash-bucketed by label into a ``cell`` column, and the anchor and row counts per cell."""
    label_hash = F.expr(f"pmod(hash(label), {_LABEL_CELLS})")
    counts_by_hash = (
        rows.groupBy(label_hash).agg(F.count_if("is_anchor"), F.count("*")).collect()
    )
    hashes, counts = np.hsplit(np.array(counts_by_hash, np.int64).reshape(-1, 3), [1])
    cell_sizes = np.zeros(
        (
            min(math.ceil((counts[:, 1].sum() + 1) / CANDIDATES_AT_ONCE), _LABEL_CELLS),
            2,
        ),
        np.int64,
    )
    np.add.at(cell_sizes, hashes[:, 0] % len(cell_sizes), counts)
    return rows.withColumn("cell", label_hash % len(cell_sizes)), cell_sizes


class Window:
    """Running top-k of the candidates that score between ``low`` and ``high``, inclusive."""

    def __init__(
        self,
        low: float,
        high: float,
        positive_id: int | None = None,
        positive_score: int | None = None,
    ):
        self.low = low
        self.high = high
        self.positive = (positive_id, positive_score)
        self.ids = self.scores = np.empty(0, np.int64)

    def offer(self, ids: np.ndarray, scores: np.ndarray, size: int) -> None:
        """Merge candidates into the top ``size``.

        Ids must exceed all previously offered ids, so a full window accepts only strictly higher scores.
        """
        in_range = (scores >= self.low) & (scores <= self.high)
        ids = np.append(self.ids, ids[in_range])
        scores = np.append(self.scores, scores[in_range])
        top_indices = np.argsort(-scores, kind="stable")[:size]
        self.ids, self.scores = ids[top_indices], scores[top_indices]
        if len(top_indices) == size:
            self.low = int(self.scores[-1]) + 1


def _unbounded_windows(anchors: pa.Table) -> list[list[Window]]:
    return [[Window(-math.inf, math.inf)] for _ in range(len(anchors))]


def _windows_below_positives(
    anchors: pa.Table, percent: tuple[int, int]
) -> list[list[Window]]:
    def build_window(positive_id: int, score: int) -> Window:
        return Window(
            -(-percent[0] * score // 100), percent[1] * score // 100, positive_id, score
        )

    return [
        [build_window(*positive.values()) for positive in positives]
        for positives in anchors["positives"].to_pylist()
    ]


@dataclass(frozen=True)
class TileMiner:
    """Finds the top candidates in a shard for each score window of a block of anchors.

    ``same_label`` selects whether candidates must match or differ from the anchor's label.
    """

    size: int
    same_label: bool
    windows_of: Callable[[pa.Table], list[list[Window]]]

    def __call__(self, anchors: pa.Table, shard: pa.Table) -> pa.Table:
        shard, windows = shard.sort_by("id"), self.windows_of(anchors)
        width = max(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (anchors, shard)
        )
        tree = AnchorTree.spanning(_pad_vectors(anchors["vector"], width))
        distinct_labels = pc.unique(anchors["label"])
        anchor_ids = anchors["id"].to_numpy()
        anchor_labels = pc.index_in(anchors["label"], distinct_labels).to_numpy()

        def update_windows(candidates: pa.Table) -> None:
            ids = candidates["id"].to_numpy()
            labels = (
                pc.index_in(candidates["label"], distinct_labels)
                .fill_null(-1)
                .to_numpy()
            )

            def build_candidate_mask(
                anchor: int, low: np.ndarray, high: np.ndarray
            ) -> np.ndarray:
                overlaps = np.zeros(len(ids), bool)
                for window in windows[anchor]:
                    if window.low <= window.high:
                        overlaps |= (high >= window.low) & (low <= window.high)
                return (
                    overlaps
                    & ((labels == anchor_labels[anchor]) == self.same_label)
                    & (ids != anchor_ids[anchor])
                )

            for anchor, scored_indices, scores in tree.walk(
                _pad_vectors(candidates["vector"], width), build_candidate_mask
            ):
                meets_min_score = scores >= min(
                    window.low for window in windows[anchor]
                )
                for window in windows[anchor]:
                    window.offer(
                        ids[scored_indices[meets_min_score]],
                        scores[meets_min_score],
                        self.size,
                    )

        for batch_slice in iter_slices(len(shard), CANDIDATES_AT_ONCE):
            update_windows(shard[batch_slice])
        hits = [
            (anchor_id, *window.positive, *hit)
            for anchor_id, anchor_windows in zip(anchor_ids.tolist(), windows)
            for window in anchor_windows
            for hit in zip(window.ids.tolist(), window.scores.tolist())
        ]
        column_names = [column.split()[0] for column in _HITS.split(", ")]
        return pa.table(
            {
                name: pa.array([hit[i] for hit in hits], pa.int64())
                for i, name in enumerate(column_names)
            }
        )


def _pad_vectors(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    row_indices, components = flatten_list_column(vectors.combine_chunks())
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[row_indices, concat_ranges(0, np.bincount(row_indices))] = (
        components.to_numpy()
    )
    return matrix
