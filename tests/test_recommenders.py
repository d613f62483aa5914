"""Check the recommenders against brute force, including users who have reviewed nearly every product."""

from dataclasses import replace

import numpy as np
import pytest

from starsift.operators.recommend import (
    baselines,
    latent,
    lists,
    metrics,
    neighbourhood,
    routing,
)
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_entry_df,
    create_df,
    to_sorted_tuples,
    create_vector_df,
)

LIST_COLUMNS = ("user_id", "rank", "parent_asin", "score")
N_USERS, N_PRODUCTS = 120, 80


@pytest.fixture(scope="module")
def matrix():
    rng = np.random.default_rng(0)
    is_rated = (
        rng.random((N_USERS, N_PRODUCTS))
        < np.append([1, 0.97, 0.6, 0.5], np.full(N_USERS - 4, 0.03))[:, None]
    )
    is_rated[np.arange(N_USERS), rng.integers(N_PRODUCTS, size=N_USERS)] = True
    return is_rated * rng.choice([-1.0, 3, 5, 5, 5], is_rated.shape)


@pytest.fixture
def ratings(spark, monkeypatch, matrix):
    for module in (lists, neighbourhood):
        monkeypatch.setattr(module, "MAX_SHORT_HISTORY", 10)
    return lists.RatingMatrix(
        create_entry_df(spark, matrix).toDF("user_id", "parent_asin", "rating_sum"),
        N_PRODUCTS,
        N_USERS,
    )


def build_neighbour_table(spark, vectors, k):
    """Return the top-k cosine neighbours as both a DataFrame and a similarity matrix."""
    table = brute_force.neighbours(brute_force.cosines(vectors), k, positive_only=True)
    weights = np.zeros((len(vectors), len(vectors)))
    weights[table["id"], table["neighbour"]] = table["score"]
    return spark.createDataFrame(table), weights


def test_user_knn_is_exact_when_long_histories_are_pruned(spark, matrix, ratings):
    neighbours, weights = build_neighbour_table(spark, matrix, 8)
    expected = brute_force.top_k_per_row(
        weights @ matrix,
        3,
        (weights @ (matrix != 0) > 0) & (matrix == 0),
        names=LIST_COLUMNS,
    )
    assert_same_rows(neighbourhood.recommend_by_users(ratings, neighbours, 3), expected)


def test_item_knn_is_exact_for_very_active_users(spark, matrix, ratings):
    neighbours, weights = build_neighbour_table(spark, matrix.T, 8)
    scores = (matrix != 0) @ weights
    expected = brute_force.top_k_per_row(
        scores, 3, (scores > 0) & (matrix == 0), names=LIST_COLUMNS
    )
    assert_same_rows(neighbourhood.recommend_by_items(ratings, neighbours, 3), expected)


def test_popularity_recommendations_extend_beyond_head_size(spark, matrix, ratings):
    scores = np.arange(N_PRODUCTS) % 13 * 1.0
    popularity = create_df(spark, enumerate(scores), "parent_asin bigint, score double")
    expected = brute_force.top_k_per_row(
        np.tile(scores, (N_USERS, 1)), 5, matrix == 0, names=LIST_COLUMNS
    )
    assert_same_rows(
        baselines.recommend_popular(popularity, ratings, 5, head_size=6), expected
    )


def test_random_recommendations_are_complete_unseen_uniform_and_deterministic(
    spark, matrix, ratings
):
    products = spark.range(N_PRODUCTS).toDF("parent_asin")
    recs = baselines.recommend_random(products, ratings).toArrow()
    repartitioned = replace(ratings, table=ratings.table.repartition(5))
    assert_same_rows(
        baselines.recommend_random(products.repartition(3), repartitioned), recs
    )
    rec_counts = np.zeros_like(matrix)
    np.add.at(
        rec_counts, (recs["user_id"].to_numpy(), recs["parent_asin"].to_numpy()), 1
    )
    n_unseen = (matrix == 0).sum(axis=1)
    assert (rec_counts <= (matrix == 0)).all() and (
        rec_counts.sum(axis=1) == np.minimum(n_unseen, 10)
    ).all()
    expected = (10 / np.maximum(n_unseen, 10)) @ (matrix == 0)
    assert (np.abs(rec_counts.sum(axis=0) - expected) < 4 * np.sqrt(expected)).all()


def test_banded_inner_product_search_is_exact(spark, monkeypatch, matrix, ratings):
    monkeypatch.setattr(latent, "BAND_PRODUCTS", 9)
    rng = np.random.default_rng(1)
    user_factors = rng.normal(size=(N_USERS, 4))
    product_factors = rng.normal(size=(N_PRODUCTS, 4)) * rng.lognormal(
        size=(N_PRODUCTS, 1)
    )
    user_factors[7] = product_factors[3] = 0
    actual = latent.recommend_by_factors(
        create_vector_df(spark, user_factors),
        create_vector_df(spark, product_factors),
        ratings.seen,
        4,
    )
    assert_same_rows(
        actual,
        brute_force.top_k_per_row(
            user_factors @ product_factors.T, 4, matrix == 0, names=LIST_COLUMNS
        ),
    )


def test_cold_start_routing_backfill_and_ranking_metrics(spark):
    users = [
        ("warm", "c", False, False),
        ("cold user", "b", True, True),
        ("cold target", "z", False, True),
    ]
    cases = create_df(
        spark,
        users,
        "user_id string, parent_asin string, cold_user boolean, cold_item boolean",
    )

    def recommend_to_all_users(products):
        rows = [
            (user, rank, product)
            for user, *_ in users
            for rank, product in enumerate(products, 1)
        ]
        return create_df(spark, rows, "user_id string, rank int, parent_asin string")

    recs_by_method = {
        routing.POPULARITY: recommend_to_all_users("bcde"),
        routing.CONTENT: recommend_to_all_users("ab"),
    }
    routed = routing.route(cases, recs_by_method, cold_items=["x"], k=4).filter(
        "method = 'content_tfidf'"
    )
    assert to_sorted_tuples(routed.select("user_id", "products", "sources")) == [
        ("cold target", ["x"], ["cold_items"]),
        ("cold user", list("bcde"), ["popularity"] * 4),
        ("warm", list("abcd"), ["model", "model", "popularity", "popularity"]),
    ]
    assert to_sorted_tuples(
        metrics.compute_ranking_metrics(routed).select(
            "user_id", "hit_rank", "hit10", "p10", "ndcg10"
        )
    ) == [
        ("cold target", None, 0, 0, 0),
        ("cold user", 1, 1, 0.1, 1),
        ("warm", 3, 1, 0.1, 0.5),
    ]
