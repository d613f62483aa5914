"""Check neighbour searches against brute force, lowering thresholds so small inputs use the large-data code paths."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from starsift.operators import joins
from starsift.operators.neighbours import cell_tree, cooccurrence
from starsift.operators.neighbours.text import (
    find_approximate_text_neighbours,
    find_text_matches,
    text_neighbours,
)
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_entry_df,
    to_sorted_tuples,
    create_vector_df,
)


def make_edge_case_points():
    """Generate Gaussian blobs, a lattice with many ties, duplicates, zero vectors, near-duplicates and an outlier."""
    rng = np.random.default_rng(1)
    blobs = rng.normal(size=(300, 3)) * 0.3 + rng.integers(-2, 3, (6, 3)).repeat(
        50, axis=0
    )
    near_duplicates = blobs[1] + rng.normal(size=(12, 3)) * 1e-7
    parts = [
        blobs,
        rng.integers(-2, 3, (100, 3)),
        np.tile(blobs[0], (150, 1)),
        np.zeros((3, 3)),
        near_duplicates,
        [[900, 0, 1]],
    ]
    return rng.permutation(np.vstack(parts))


def make_skewed_ratings(seed, values=(1, 4, 5, 5)):
    """Generate ratings with three hot products, one user who rated nearly everything and a third of users identical."""
    rng = np.random.default_rng(seed)
    is_rated = rng.random((360, 90)) < np.concatenate(
        [[0.5, 0.3, 0.2], 0.25 / np.arange(3, 90) ** 0.7]
    )
    is_rated[0] = rng.random(90) < 0.9
    ratings = is_rated * rng.choice(values, is_rated.shape)
    ratings[240:] = 0
    ratings[240:, :2] = 5
    return rng.permutation(ratings).astype(float)


def make_text_vectors(seed, n_texts):
    rng = np.random.default_rng(seed)
    counts = rng.poisson(1.2 / np.arange(1, 301), (n_texts, 300)).astype(float)
    counts[::3] = counts[0]
    counts[1] = np.eye(300)[-1]
    counts = counts[counts.any(axis=1)]
    return counts / np.linalg.norm(counts, axis=1, keepdims=True)


@pytest.fixture(params=["all shards", "pruned by cells"])
def text_route(request, monkeypatch):
    if request.param == "all shards":
        monkeypatch.setattr(cell_tree, "MIN_PRUNED_ROWS", 10_000)


def test_sharded_text_search_is_exact(spark, text_route):
    vectors = make_text_vectors(3, 450)
    expected = brute_force.neighbours(vectors @ vectors.T, 7, positive_only=True)
    assert_same_rows(
        text_neighbours(create_vector_df(spark, vectors, sparse=True), 7), expected
    )


def test_approximate_text_search_has_exact_scores_and_meets_target_recall(spark):
    vectors = make_text_vectors(3, 450)
    scores = vectors @ vectors.T
    actual = find_approximate_text_neighbours(
        create_vector_df(spark, vectors, sparse=True), 7, recall=0.9
    ).toPandas()
    assert (
        not actual.duplicated(["id", "neighbour"]).any()
        and (actual.id != actual.neighbour).all()
    )
    np.testing.assert_allclose(actual.score, scores[actual.id, actual.neighbour])
    n_exact = brute_force.neighbours(scores, 7, positive_only=True).num_rows
    assert (
        actual.score >= np.sort(scores)[actual.id, -8] - 1e-12
    ).sum() >= 0.9 * n_exact


def test_matching_text_queries_against_corpus_is_exact(spark, text_route):
    corpus = make_text_vectors(3, 450)
    queries = make_text_vectors(4, 30)
    actual = find_text_matches(
        create_vector_df(spark, queries, sparse=True),
        create_vector_df(spark, corpus, sparse=True),
        7,
    )
    assert_same_rows(
        actual, brute_force.top_k_per_row(queries @ corpus.T, 7, queries @ corpus.T > 0)
    )


@pytest.mark.parametrize(
    "ratings",
    [
        make_skewed_ratings(5),
        make_skewed_ratings(6).T,
        make_skewed_ratings(7, values=(-3, 0, 2.5, 5, 5)),
    ],
    ids=["users", "products", "negative ratings"],
)
def test_cosine_search_with_hot_features_is_exact(spark, ratings):
    actual = cooccurrence.find_cooccurrence_neighbours(
        create_entry_df(spark, ratings), 4, cooccurrence.COSINE
    )
    assert_same_rows(
        actual.drop("dot"),
        brute_force.neighbours(brute_force.cosines(ratings), 4, positive_only=True),
    )


@pytest.mark.parametrize("n_shared", [1, 2])
def test_ties_after_score_rounding_are_broken_by_id(spark, n_shared):
    ratings = np.hstack([np.ones((90, n_shared)), np.diag(1 - 1e-13 * np.arange(90))])
    actual = cooccurrence.find_cooccurrence_neighbours(
        create_entry_df(spark, ratings), 4, cooccurrence.COSINE
    )
    assert_same_rows(
        actual.drop("dot"),
        brute_force.neighbours(brute_force.cosines(ratings), 4, positive_only=True),
    )


def test_jaccard_search_without_broadcast_is_exact(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "HARMLESS_KEY_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 40)
    is_rated = make_skewed_ratings(8) > 0
    actual = cooccurrence.find_cooccurrence_neighbours(
        create_entry_df(spark, is_rated), 4, cooccurrence.JACCARD
    )
    assert_same_rows(
        actual.drop("dot"),
        brute_force.neighbours(brute_force.jaccards(is_rated), 4, positive_only=True),
    )


def test_avoids_self_join_on_hot_features(spark):
    """A self-join of these 60,000 users would produce 3.6 billion rows."""
    entries = spark.range(60_000).selectExpr(
        "id", "explode(array(-1, -2, id)) AS feature", "1 AS value"
    )
    actual = cooccurrence.find_cooccurrence_neighbours(entries, 2, cooccurrence.JACCARD)
    assert to_sorted_tuples(actual.groupBy("neighbour", "score").count()) == [
        (0, 0.5, 59_999),
        (1, 0.5, 59_999),
        (2, 0.5, 2),
    ]
