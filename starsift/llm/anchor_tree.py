"""Inner-product scoring of candidates against many anchors, using bounds to prune most computations.

By the Cauchy-Schwarz inequality, a candidate's inner products with two anchors differ by at most the
distance between the anchors times the candidate's norm. The anchors are therefore arranged in a minimum
spanning tree, and each inherits its parent's score bounds, widened by that amount. A candidate is
rescored only if its bounds overlap the anchor's target score range. The exact score then tightens the
bounds passed to the anchor's descendants.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

# Bounds are stored in double precision and widened by this relative tolerance to absorb rounding error.
_MARGIN = 1e-9

# Maps (anchor index, lower score bounds, upper score bounds) to a mask of the candidates to score exactly.
CandidateFilter = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class AnchorTree:
    """Tree of integer ``anchors`` rooted at anchor 0, with each node's ``children`` and distance to its parent."""

    anchors: np.ndarray
    children: list[list[int]]
    edges: np.ndarray

    @classmethod
    def spanning(cls, anchors: np.ndarray) -> AnchorTree:
        """Build the minimum spanning tree with Prim's algorithm, using memory linear in the number of anchors."""
        points = anchors.astype(float)
        sq_norms = np.einsum("ij,ij->i", points, points)
        parents = np.zeros(len(points), np.int64)
        min_sq_dists = np.full(len(points), np.inf)
        unvisited = np.ones(len(points), bool)
        visit_order = []
        while len(visit_order) < len(points):
            visit_order.append(current := int(min_sq_dists.argmin()))
            unvisited[current], min_sq_dists[current] = False, np.inf
            sq_dists = sq_norms - 2 * (points @ points[current]) + sq_norms[current]
            is_closer = unvisited & (sq_dists < min_sq_dists)
            parents[is_closer], min_sq_dists[is_closer] = current, sq_dists[is_closer]

        children = [[] for _ in visit_order]
        subtree_sizes = np.ones(len(points), np.int64)
        for anchor in reversed(visit_order[1:]):
            children[parents[anchor]].append(anchor)
            subtree_sizes[parents[anchor]] += subtree_sizes[anchor]
        sorted_children = [
            sorted(siblings, key=lambda anchor: -subtree_sizes[anchor])
            for siblings in children
        ]
        return cls(
            anchors, sorted_children, np.linalg.norm(points - points[parents], axis=1)
        )

    def walk(
        self, candidates: np.ndarray, predicate: CandidateFilter
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Traverse depth-first, yielding each anchor's index, unpruned candidate indices and their exact scores.

        Each node's largest subtree is visited last, so only O(log n) arrays of bounds are held in memory.
        """
        candidate_norms, anchor_norms = (
            np.linalg.norm(vectors, axis=1) for vectors in (candidates, self.anchors)
        )
        dtype = _exact_sum_dtype(candidate_norms.max() * anchor_norms.max())
        candidates, anchors = candidates.astype(dtype), self.anchors.astype(dtype)
        unbounded = np.full(len(candidates), np.inf)
        stack = [(0, -unbounded, unbounded)]
        while stack:
            anchor, lower, upper = stack.pop()
            max_abs_scores = (1 + _MARGIN) * anchor_norms[anchor] * candidate_norms
            slack = (
                (1 + _MARGIN) * self.edges[anchor] + _MARGIN * anchor_norms[anchor]
            ) * candidate_norms
            lower, upper = np.maximum(lower - slack, -max_abs_scores), np.minimum(
                upper + slack, max_abs_scores
            )
            rescore_indices = np.flatnonzero(predicate(anchor, lower, upper))
            scores = (
                candidates.take(rescore_indices, axis=0) @ anchors[anchor]
            ).astype(np.int64)
            lower[rescore_indices] = upper[rescore_indices] = scores
            stack.extend((child, lower, upper) for child in self.children[anchor])
            yield anchor, rescore_indices, scores


def _exact_sum_dtype(max_sum: float) -> type:
    """Return the fastest dtype that represents integer sums up to ``max_sum`` exactly."""
    return (
        np.float32 if max_sum < 2**23 else np.float64 if max_sum < 2**52 else np.int64
    )
