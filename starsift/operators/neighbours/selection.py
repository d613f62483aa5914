"""Top-k selection of members (indexed vectors) for each probe (query vector) within one tile."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import partial
from itertools import pairwise
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.functions.ordering import SCORE_SCALE
from starsift.operators.linalg.matrices import Block, DenseRows, Rows, as_rows

# Scores that differ by more than this cannot tie.
TIE_TOLERANCE = 2 / SCORE_SCALE
# An upper bound on the relative error of a sum of products in double precision.
ROUNDING_TOLERANCE = 1e-13
# Sentinel below any real similarity but above the -inf assigned to excluded pairs.
_NO_THRESHOLD = -1e300
# Ties can inflate a shortlist, so it is pruned whenever it exceeds this multiple of the requested hits.
_MAX_SHORTLIST_FACTOR = 6
_PAIR_DTYPE = np.dtype(
    [("probe", np.int32), ("member", np.int32), ("closeness", float), ("score", float)]
)
_EMPTY_PAIRS = (np.empty(0, int), np.empty(0, int), np.empty(0))

# Parallel arrays of probe row, member row and score, sorted best first per probe with ties broken by member row.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


class Metric(Enum):
    """Similarity or distance metric used to compare vectors."""

    INNER_PRODUCT = "inner_product"
    COSINE = "cosine"
    EUCLIDEAN = "euclidean"

    @property
    def lowest_wins(self) -> bool:
        return self is Metric.EUCLIDEAN

    def rows(self, vectors: pa.Array | pa.ChunkedArray) -> Rows:
        """Convert a vector column to matrix rows, normalizing them for cosine similarity."""
        return (
            as_rows(vectors).normalized() if self is Metric.COSINE else as_rows(vectors)
        )


@dataclass(frozen=True)
class TileSearch:
    """Exact search kernel that finds the top ``k`` members for each probe in a tile.

    Probes have ``copy_key`` and ``vector`` columns, and optionally ``bar`` (a score threshold that
    members must meet) and ``excluded`` (member ids to skip). Members have ``id`` and ``vector``.
    """

    metric: Metric
    k: int
    positive_only: bool = False

    # Extra output columns that identify the ranking when a search produces several.
    further_columns: ClassVar[tuple[str, ...]] = ()

    def __call__(self, probes: pa.Table, members: pa.Table) -> pa.Table:
        members, apply_mask = members.sort_by("id"), iter
        left = self.metric.rows(probes["vector"])
        right = self.metric.rows(members["vector"])
        thresholds = probes["bar"].to_numpy() if "bar" in probes.column_names else None
        if "excluded" in probes.column_names:
            apply_mask = partial(
                _mask_excluded_pairs,
                probes["excluded"].combine_chunks(),
                members["id"].combine_chunks(),
            )
        return self.hits(
            probes, members, self.rankings(left, right, thresholds, apply_mask)
        )

    def rankings(
        self,
        left: Rows,
        right: Rows,
        thresholds: np.ndarray | None,
        apply_mask: Callable = iter,
    ) -> list[Pairs]:
        """Return the top pairs for each ranking this search produces. The last ranking has the worst scores."""
        scorer = (
            _EuclideanScorer(left, right)
            if self.metric.lowest_wins
            else _InnerProductScorer(left, right, self.positive_only)
        )
        selector = _TopKSelector(self, scorer, thresholds)
        for block in apply_mask(scorer.closeness()):
            selector.add(block)
        return [selector.best()]

    def hits(
        self, probes: pa.Table, members: pa.Table, rankings: Sequence[Pairs]
    ) -> pa.Table:
        """Convert the output of :meth:`rankings`, which may be empty, to a table of hits."""
        return _hits(probes, members, *(rankings[0] if rankings else _EMPTY_PAIRS))

    def merged(self, partial_results: Sequence[Pairs]) -> Pairs:
        """Merge partial results into the top ``k`` per probe. Pairs must be distinct but may be in any order."""
        probe, member, score = map(np.concatenate, zip(*partial_results))
        sort_key = np.rint(score * SCORE_SCALE) * (1 if self.metric.lowest_wins else -1)
        order = np.lexsort((member, sort_key, probe))
        top = order[
            np.arange(len(order)) - np.searchsorted(probe[order], probe[order]) < self.k
        ]
        return probe[top], member[top], score[top]

    def reaches(self, scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return a mask of the scores that meet their thresholds, allowing for ties."""
        if self.metric.lowest_wins:
            return scores <= thresholds + TIE_TOLERANCE
        return scores >= np.maximum(
            thresholds - TIE_TOLERANCE,
            np.finfo(float).tiny if self.positive_only else -np.inf,
        )


@dataclass(frozen=True, kw_only=True)
class PrefixSearch(TileSearch):
    """Search that ranks by distance over the vector prefix of each of the ascending ``widths``.

    Squared distances are cumulative, so each prefix gives a lower bound for the next.
    """

    widths: tuple[int, ...]
    metric: Metric = Metric.EUCLIDEAN

    further_columns: ClassVar[tuple[str, ...]] = ("dim int",)

    def rankings(
        self,
        left: Rows,
        right: Rows,
        thresholds: np.ndarray | None,
        apply_mask: Callable = iter,
    ) -> list[Pairs]:
        def make_scorer(start: int, stop: int) -> _EuclideanScorer:
            return _EuclideanScorer(
                *(DenseRows(side.values[:, start:stop]) for side in (left, right))
            )

        selectors = [
            _TopKSelector(self, make_scorer(0, width), thresholds)
            for width in self.widths
        ]
        for blocks in zip(
            *(
                apply_mask(make_scorer(*span).closeness())
                for span in pairwise((0, *self.widths))
            )
        ):
            cumulative = 0
            for selector, block in zip(selectors, blocks):
                cumulative = np.add(block.values, cumulative, out=block.values)
                selector.add(block)
        return [selector.best() for selector in selectors]

    def hits(
        self, probes: pa.Table, members: pa.Table, rankings: Sequence[Pairs]
    ) -> pa.Table:
        results = zip(
            self.widths,
            (_hits(probes, members, *pairs) for pairs in rankings or [_EMPTY_PAIRS]),
        )
        return pa.concat_tables(
            hits.append_column("dim", pa.repeat(width, len(hits)))
            for width, hits in results
        )


@dataclass(frozen=True)
class MultiMetricSearch:
    """Like :class:`TileSearch`, but derives every metric in one pass from the inner product and the two norms."""

    k: int

    further_columns: ClassVar[tuple[str, ...]] = ("metric string",)

    def __call__(self, probes: pa.Table, members: pa.Table) -> pa.Table:
        members = members.sort_by("id")
        left = as_rows(probes["vector"])
        right = as_rows(members["vector"])
        dot_scorer = _InnerProductScorer(left, right, positive_only=False)
        distance_scorer = _EuclideanScorer(left, right)
        selectors = {
            m: _TopKSelector(
                TileSearch(m, self.k), distance_scorer if m.lowest_wins else dot_scorer
            )
            for m in Metric
        }
        left_sq_norms = left.squared_lengths[:, None]
        right_sq_norms = right.squared_lengths
        left_scale, right_scale = (
            np.where(sq > 0, sq, 1) ** -0.5 for sq in (left_sq_norms, right_sq_norms)
        )
        for rows, columns, values in dot_scorer.closeness():
            selectors[Metric.INNER_PRODUCT].add(Block(rows, columns, values))
            selectors[Metric.COSINE].add(
                Block(rows, columns, values * left_scale[rows] * right_scale[columns])
            )
            selectors[Metric.EUCLIDEAN].add(
                Block(
                    rows,
                    columns,
                    2 * values - left_sq_norms[rows] - right_sq_norms[columns],
                )
            )
        results = {
            metric.value: _hits(probes, members, *selector.best())
            for metric, selector in selectors.items()
        }
        return pa.concat_tables(
            hits.append_column("metric", pa.repeat(m, len(hits)))
            for m, hits in results.items()
        )


def _hits(
    probes: pa.Table,
    members: pa.Table,
    probe: np.ndarray,
    member: np.ndarray,
    score: np.ndarray,
) -> pa.Table:
    columns = {
        "copy_key": probes["copy_key"].take(probe),
        "neighbour": members["id"].take(member),
        "score": score,
    }
    return pa.table(columns)


class _TopKSelector:
    """Maintains the shortlists for all probes in a tile, with optional per-probe score ``thresholds``."""

    def __init__(
        self,
        search: TileSearch,
        scorer: _InnerProductScorer | _EuclideanScorer,
        thresholds: np.ndarray | None = None,
    ) -> None:
        self.search, self.scorer = search, scorer
        self.floors = np.full(len(scorer.left), _NO_THRESHOLD)
        if thresholds is not None:
            self.floors = np.maximum(self.floors, scorer.closeness_of(thresholds))
        self.shortlists: dict[int, _Shortlist] = {}

    def add(self, block: Block) -> None:
        if block.rows.start not in self.shortlists:
            self.shortlists[block.rows.start] = _Shortlist(
                self.search, self.scorer, self.floors[block.rows]
            )
        self.shortlists[block.rows.start].add(block)

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pairs = np.concatenate(
            [shortlist.best() for shortlist in self.shortlists.values()]
        )
        return pairs["probe"], pairs["member"], pairs["score"]


class _Shortlist:
    """Top-k candidate pairs for a range of probes, including ties.

    Members are processed in groups. At least ``k`` members meet the ``k``-th highest group maximum
    seen so far, so only the few groups that meet this threshold need to be scanned.
    """

    def __init__(
        self,
        search: TileSearch,
        scorer: _InnerProductScorer | _EuclideanScorer,
        threshold: np.ndarray,
    ) -> None:
        self.search, self.scorer = search, scorer
        self.leading = np.repeat(threshold[:, None], search.k, axis=1)
        self.needed, self.first_probe = threshold, 0
        self.pairs: list[np.ndarray] = []

    def add(self, block: Block) -> None:
        k, similarity = self.search.k, block.values
        n_groups = min(max(128, 1 << (2 * k).bit_length()), similarity.shape[1])
        if padding := -similarity.shape[1] % n_groups:
            similarity = np.pad(
                similarity, ((0, 0), (0, padding)), constant_values=-np.inf
            )
        grouped = similarity.reshape(len(similarity), -1, n_groups)
        maxima = grouped.max(axis=1)
        self.leading = np.partition(np.hstack([self.leading, maxima]), -k, axis=1)[
            :, -k:
        ].copy()
        self.needed, self.first_probe = (
            self.scorer.allow_ties(block.rows, self.leading[:, 0]),
            block.rows.start,
        )

        probe, group = np.nonzero(maxima >= self.needed[:, None])
        values = grouped[probe, :, group]
        hit, offset = np.nonzero(values >= self.needed[probe, None])
        pairs = np.empty(len(hit), _PAIR_DTYPE)
        pairs["probe"], pairs["closeness"] = (
            probe[hit] + block.rows.start,
            values[hit, offset],
        )
        pairs["member"] = block.columns.start + offset * n_groups + group[hit]
        self.pairs.append(pairs)
        if sum(map(len, self.pairs)) > _MAX_SHORTLIST_FACTOR * self.leading.size:
            self.pairs = [self.best()]

    def best(self) -> np.ndarray:
        """Return the current top ``k`` pairs per probe, scored and sorted."""
        pairs = np.concatenate(self.pairs)
        pairs = pairs[
            pairs["closeness"] >= self.needed[pairs["probe"] - self.first_probe]
        ]
        pairs["score"] = self.scorer.score(
            pairs["probe"], pairs["member"], pairs["closeness"]
        )
        sort_key = np.rint(pairs["score"] * SCORE_SCALE) * (
            1 if self.search.metric.lowest_wins else -1
        )
        pairs = pairs[np.lexsort((pairs["member"], sort_key, pairs["probe"]))]
        return pairs[
            np.arange(len(pairs)) - np.searchsorted(pairs["probe"], pairs["probe"])
            < self.search.k
        ]


def _mask_excluded_pairs(
    excluded: pa.ListArray, member_ids: pa.Array, blocks: Iterator[Block]
) -> Iterator[Block]:
    position = pc.index_in(excluded.flatten(), member_ids)
    probes = excluded.value_parent_indices().filter(position.is_valid()).to_numpy()
    members = position.drop_null().to_numpy()
    for block in blocks:
        span = slice(*np.searchsorted(probes, [block.rows.start, block.rows.stop]))
        probe = probes[span] - block.rows.start
        member = members[span] - block.columns.start
        in_block = (member >= 0) & (member < block.values.shape[1])
        block.values[probe[in_block], member[in_block]] = -np.inf
        yield block


@dataclass(frozen=True)
class _InnerProductScorer:
    """Scores pairs by inner product, which is already a similarity and needs no conversion."""

    left: Rows
    right: Rows
    positive_only: bool

    def closeness(self) -> Iterator[Block]:
        return self.left.inner_products(self.right)

    def closeness_of(self, scores: np.ndarray) -> np.ndarray:
        return scores

    def allow_ties(self, rows: slice, threshold: np.ndarray) -> np.ndarray:
        relaxed = threshold - TIE_TOLERANCE - ROUNDING_TOLERANCE * np.abs(threshold)
        return relaxed.clip(np.finfo(float).tiny) if self.positive_only else relaxed

    def score(
        self, probe: np.ndarray, member: np.ndarray, similarity: np.ndarray
    ) -> np.ndarray:
        return similarity


@dataclass(frozen=True)
class _EuclideanScorer:
    """Shortlists pairs with one matrix product, then recomputes Euclidean distances to avoid cancellation error."""

    left: DenseRows
    right: DenseRows

    def closeness(self) -> Iterator[Block]:
        return self.left.negated_squared_distances(self.right)

    def closeness_of(self, scores: np.ndarray) -> np.ndarray:
        return -(scores**2)

    def allow_ties(self, rows: slice, threshold: np.ndarray) -> np.ndarray:
        squared_distance = np.maximum(-threshold, 0)
        error = ROUNDING_TOLERANCE * (
            self.left.squared_lengths[rows] + squared_distance
        )
        return -((np.sqrt(squared_distance + error) + TIE_TOLERANCE) ** 2) - error

    def score(
        self, probe: np.ndarray, member: np.ndarray, similarity: np.ndarray
    ) -> np.ndarray:
        return self.left.distances(probe, self.right, member)
