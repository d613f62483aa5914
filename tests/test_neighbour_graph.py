"""Tests for spherical cap coverings and their use in building the k-NN graph."""

import re
from itertools import product

import numpy as np
import pytest

from starsift.operators.neighbours import caps, descent
from starsift.operators.neighbours.caps import CAPS_PER_COVERING, CapCovering
from starsift.operators.neighbours.selection import Metric, TileSearch
from tests.support import create_vector_df


def make_unit_vectors(n_points, dim):
    points = np.random.default_rng(5).normal(size=(n_points, dim))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def compute_recall(neighbours, points):
    """Compute recall@10 against brute force, sampling every tenth id."""
    tenth_best_scores = np.partition(points[::10] @ points.T, -11)[:, -11]
    sample = neighbours.where("id % 10 = 0").toPandas()
    return (sample.score >= tenth_best_scores[sample.id // 10] - 1e-9).sum() / (
        10 * len(tenth_best_scores)
    )


@pytest.mark.parametrize(("n_caps", "n_parts"), [(50, 2), (400, 3)])
def test_best_caps_match_brute_force(monkeypatch, n_caps, n_parts):
    monkeypatch.setattr(caps, "MAX_DIRECTIONS", 8)
    covering = CapCovering.draw(11, n_caps, 0)
    points = make_unit_vectors(200, 11)
    axes = np.array(
        [
            sum(combination)
            for combination in product(
                *((basis @ directions).T for basis, directions in covering.parts)
            )
        ]
    )
    assert len(covering.parts) == n_parts and len(axes) >= n_caps
    np.testing.assert_allclose(np.square(axes).sum(axis=1), n_parts)
    np.testing.assert_array_equal(
        covering.best_caps(points), np.argsort(-points @ axes.T)[:, :CAPS_PER_COVERING]
    )


@pytest.mark.parametrize(
    ("width", "n_caps"), [(1, 1), (1, 10**6), (2, 3), (64, 10**12)]
)
def test_vectors_are_assigned_distinct_caps_at_bounded_cost(width, n_caps):
    covering = CapCovering.draw(width, n_caps, 0)
    assigned_caps = covering.best_caps(
        np.vstack([np.zeros(width), make_unit_vectors(5, width)])
    )
    assert (
        all(len(set(row)) == len(row) > 0 for row in assigned_caps)
        and covering.placing_cost <= 600
    )


def test_tracker_selects_candidate_strategy_with_higher_recall_gain():
    tracker = descent.ConvergenceTracker(wanted=0.9)
    tracker.record(0.1, n_coverings=1, degree=24)
    assert tracker.next_coverings(24) == 0, "links are tried once"
    tracker.record(0.2, n_coverings=0, degree=24)
    assert tracker.next_coverings(24) == 6, "caps gained more per seat"
    tracker.record(0.21, n_coverings=6, degree=24)
    assert tracker.next_coverings(24) == 0, "caps have stopped gaining"


def test_tracker_limits_coverings_near_target_recall():
    tracker = descent.ConvergenceTracker(wanted=0.9)
    tracker.record(0.8, n_coverings=1, degree=24)
    assert tracker.next_coverings(24) == 1


def test_dense_cluster_is_split_into_small_buckets(spark):
    points = make_unit_vectors(3000, 16)
    points[:1000] = points[0] + 1e-6 * points[:1000]
    graph = descent._KnnGraph(
        create_vector_df(spark, points),
        3000,
        np.zeros(16),
        TileSearch(Metric.COSINE, 3),
        None,
        None,
    )
    assignments = graph.cap_circles(degree=10, n_coverings=2, seed=0).toPandas()
    assert (
        assignments.groupby("id").circle.nunique().tolist()
        == [2 * CAPS_PER_COVERING] * 3000
    )
    assert assignments.circle.value_counts().max() < 75
