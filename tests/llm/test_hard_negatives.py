"""Test hard negative mining against brute-force pairwise scoring, and AnchorTree in isolation."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.llm import hard_negatives
from starsift.llm.anchor_tree import AnchorTree
from starsift.llm.hard_negatives import mine_hard_negatives
from starsift.operators.linalg import blocks
from tests.support import create_df, to_sorted_tuples


@pytest.fixture(autouse=True)
def small_tiles(monkeypatch):
    monkeypatch.setattr(blocks, "TILE_PROBES", 25)
    monkeypatch.setattr(blocks, "TILE_MEMBERS", 250)
    monkeypatch.setattr(hard_negatives, "CANDIDATES_AT_ONCE", 90)


def mine_triples(spark, rows, anchor_stride=10, **settings):
    df = create_df(spark, rows, "vec_id bigint, label int, embedding array<double>")
    clashing_df = df.selectExpr(
        "*",
        *(
            f"'extra' AS {name}"
            for name in ("id", "vector", "score", "cell", "is_anchor")
        ),
    )
    return sorted(
        to_sorted_tuples(
            mine_hard_negatives(
                clashing_df, F.col("vec_id") % anchor_stride == 0, **settings
            )
        )
    )


def brute_force_triples(
    rows, anchor_stride=10, n_positives=5, n_negatives=5, window_percent=(80, 100)
):
    vectors = {key: [math.floor(256 * x) for x in vector] for key, _, vector in rows}
    labels = {key: label for key, label, _ in rows}
    triples = []
    for anchor in (key for key in vectors if key % anchor_stride == 0):
        scores = {
            key: sum(a * b for a, b in zip(vectors[anchor], vectors[key]))
            for key in vectors
            if key != anchor
        }
        ranking = sorted(scores, key=lambda key: (-scores[key], key))
        for positive in [key for key in ranking if labels[key] == labels[anchor]][
            :n_positives
        ]:
            low, high = (percent * scores[positive] for percent in window_percent)
            negatives = [
                key
                for key in ranking
                if labels[key] != labels[anchor] and low <= 100 * scores[key] <= high
            ]
            for rank, key in enumerate(negatives[:n_negatives], 1):
                triples.append(
                    (anchor, positive, rank, key, scores[positive], scores[key])
                )
    return sorted(triples)


def make_clustered_points(n_rows, n_clusters, spread):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(n_clusters, 24))
    points = centres[rng.integers(n_clusters, size=n_rows)] + spread * rng.normal(
        size=(n_rows, 24)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize(
    "settings", [{}, {"n_positives": 2, "n_negatives": 9, "window_percent": (50, 95)}]
)
def test_triples_match_brute_force_with_skewed_labels_and_vectors(spark, settings):
    points = make_clustered_points(700, 12, 0.4)
    rng = np.random.default_rng(1)
    points[::3] = points[0]
    labels = np.where(rng.random(700) < 0.4, 0, rng.integers(1, 30, 700))
    rows = [
        (key - 100, int(label), point.tolist())
        for key, (label, point) in enumerate(zip(labels, points))
    ]
    expected = brute_force_triples(rows, **settings)
    assert len(expected) > 1000 and mine_triples(spark, rows, **settings) == expected


@pytest.mark.parametrize(
    "size",
    [1 / 128, 40, 1e6],
    ids=["ties", "beyond single precision", "beyond double precision"],
)
def test_scores_are_exact_at_any_magnitude(spark, size):
    rows = [
        (key, key % 3, (size * point).tolist())
        for key, point in enumerate(make_clustered_points(200, 3, 1e-7 + 1 / size))
    ]
    expected = brute_force_triples(rows)
    assert expected and mine_triples(spark, rows) == expected


def test_score_window_bounds_are_inclusive(spark):
    scores = {1: 101, 2: 100, 3: 80, 4: 79}
    rows = [
        (0, 0, [1 / 256]),
        (5, 0, [100 / 256]),
        (6, 0, [-1.0]),
        *((key, 1, [n / 256]) for key, n in scores.items()),
    ]
    assert mine_triples(spark, [*rows, (7, 1, [-0.9])]) == [
        (0, 5, 1, 2, 100, 100),
        (0, 5, 2, 3, 100, 80),
    ]


def test_ignores_invalid_and_duplicate_rows(spark):
    valid = [
        (0, 1, [1.0, 0.5]),
        (1, 1, [1.0]),
        (2, 2, [0.9, 0.0, 7.0]),
        (3, 1, []),
        (4, 2, [0.0]),
        (10, 3, [1.0]),
    ]
    bad_vectors = ([1.0, None], [math.nan], [math.inf], [1e300], None)
    invalid = [
        (None, 2, [0.9]),
        (20, None, [0.9]),
        *((30 + 10 * n, 2, vector) for n, vector in enumerate(bad_vectors)),
    ]
    duplicates = [valid[1], (2, 1, [1.0]), (2, 2, [0.8])]
    expected = brute_force_triples(valid)
    assert (
        len(expected) == 3
        and mine_triples(spark, valid + invalid + duplicates) == expected
    )
    assert mine_triples(spark, invalid) == mine_triples(spark, []) == []


def test_anchor_tree_is_minimum_spanning_tree():
    anchors = np.array([[0, 0], [10, 0], [3, 4], [10, 1], [0, 0], [3, 5]])
    assert sorted(AnchorTree.spanning(anchors).edges) == pytest.approx(
        [0, 0, 1, 1, 5, 58**0.5]
    )


def test_bounds_hold_and_prune_most_candidates_for_clustered_anchors():
    candidates = np.floor(256 * make_clustered_points(4000, 10, 0.02)).astype(np.int64)
    exact = candidates[::10] @ candidates.T
    threshold = 0.9 * 256**2

    def may_reach_threshold(anchor, low, high):
        assert (low <= exact[anchor]).all() and (exact[anchor] <= high).all()
        return high >= threshold

    steps = list(
        AnchorTree.spanning(candidates[::10]).walk(candidates, may_reach_threshold)
    )
    assert sorted(anchor for anchor, _, _ in steps) == list(range(400))
    assert all(
        (scores == exact[anchor, rescored]).all() for anchor, rescored, scores in steps
    )
    assert sum(len(rescored) for _, rescored, _ in steps) < 0.15 * exact.size


def test_rejects_descending_score_window(spark):
    with pytest.raises(ValueError, match="ascending"):
        mine_triples(spark, [], window_percent=(100, 80))
