"""Locality-sensitive filtering with random spherical caps (Becker et al., 2016).

A cap is defined by a direction. Each vector is assigned to the few caps with the highest dot product,
so similar vectors share a cap far more often than others. The space is split into orthogonal subspaces,
each with a small codebook of directions, and a cap combines one direction from every codebook. Finding
the best of millions of caps therefore takes only hundreds of dot products and requires no training.
Like pivots, caps affect search speed but never the reported scores.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Number of caps assigned to a vector per covering. Additional caps would mostly yield duplicate candidates.
CAPS_PER_COVERING = 8
# Maximum number of directions per subspace; more caps require more subspaces.
MAX_DIRECTIONS = 512


@dataclass(frozen=True)
class CapCovering:
    """Caps covering the unit sphere. ``parts`` holds each subspace's basis and unit directions, both as columns."""

    parts: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def draw(cls, width: int, n_caps: int, seed: int | Sequence[int]) -> CapCovering:
        """Sample at least ``n_caps`` caps if ``width`` allows enough subspaces. Deterministic for a given seed."""
        rng = np.random.default_rng(seed)
        n_subspaces = min(max(math.ceil(math.log(n_caps, MAX_DIRECTIONS)), 2), width)
        n_axes = min(math.ceil(n_caps ** (1 / n_subspaces) / 2), MAX_DIRECTIONS // 2)
        bases = np.array_split(_random_rotation(width, rng), n_subspaces, axis=1)
        return cls(
            [
                (basis, _sample_orthogonal_directions(basis.shape[1], n_axes, rng))
                for basis in bases
            ]
        )

    @property
    def n_directions(self) -> int:
        """The number of directions per subspace, which is also the radix used to encode cap ids."""
        return self.parts[-1][1].shape[1]

    @property
    def placing_cost(self) -> int:
        """The multiplications needed to assign a vector to its caps, in units of full-vector comparisons."""
        width = len(self.parts[0][0])
        return math.ceil(
            sum(basis.size + directions.size for basis, directions in self.parts)
            / width
        )

    def best_caps(self, points: np.ndarray) -> np.ndarray:
        """Return each point's top ``CAPS_PER_COVERING`` cap ids, best first, or all cap ids if there are fewer."""
        cap_ids = np.zeros((len(points), 1), np.int64)
        scores = np.zeros((len(points), 1))
        for basis, directions in self.parts:
            direction_ids, dots = _top_values_per_row(points @ basis @ directions)
            candidates = (
                cap_ids[:, :, None] * directions.shape[1] + direction_ids[:, None]
            ).reshape(len(points), -1)
            top_indices, scores = _top_values_per_row(
                (scores[:, :, None] + dots[:, None]).reshape(len(points), -1)
            )
            cap_ids = np.take_along_axis(candidates, top_indices, axis=1)
        return cap_ids


def _random_rotation(width: int, rng: np.random.Generator) -> np.ndarray:
    return np.linalg.qr(rng.normal(size=(width, width))).Q


def _sample_orthogonal_directions(
    width: int, n_axes: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the axes of random rotations and their negations, which overlap less than independent directions."""
    axes = np.hstack(
        [_random_rotation(width, rng) for _ in range(math.ceil(n_axes / width))]
    )[:, :n_axes]
    return np.hstack([axes, -axes])


def _top_values_per_row(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top column indices and values. Compares in float32 so ties are consistent across batches."""
    remaining = values.astype(np.float32)
    rows = np.arange(len(values))
    columns = []
    for _ in range(min(CAPS_PER_COVERING, values.shape[1])):
        columns.append(remaining.argmax(axis=1))
        remaining[rows, columns[-1]] = -np.inf
    columns = np.column_stack(columns)
    return columns, np.take_along_axis(values, columns, axis=1)
