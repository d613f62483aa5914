"""Jobs that split reviews, fit recommenders and generate recommendations.

All models are fitted on the training set of :func:`holdout_split`, and recommendations exclude products
the user reviewed in that set. Jobs that accept ``only`` compute results for just those ids; the results
match those of a full run.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.ordering import DEFAULT_SEED, score_order
from starsift.operators.neighbours.text import text_neighbours
from starsift.operators.ranking import seeded_sample, with_position
from starsift.operators.recommend import baselines, latent, routing, split
from starsift.operators.recommend.lists import LIST_LENGTH
from starsift.operators.recommend.study import (
    CONTENT_NEIGHBOURS,
    NEIGHBOURHOOD,
    SHOWN_USERS,
    ExperimentConfig,
    Experiment,
)
from starsift.operators.text_features import CONTENT_TEXT
from starsift.plans.shop import Shop
from starsift.plans.updates import open_content_model
from starsift.reporting import create_summary_df

Ids = Sequence[str] | None

TEST_SAMPLE_SIZE = 2000


def create_experiment(
    spark: SparkSession, data_dir: str, random_split: bool = False, **settings: object
) -> Experiment:
    """Create an :class:`Experiment` for a data directory; ``settings`` are :class:`ExperimentConfig` fields."""
    split_fn = split.split_at_random if random_split else split.split_by_time
    shop = Shop(spark, data_dir)
    get_tfidf_model = cache(lambda: shop.tfidf(CONTENT_TEXT))
    return Experiment(
        split_fn(shop.rated_reviews),
        lambda: get_tfidf_model().vectors(),
        ExperimentConfig(**settings),
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each user's latest review 'test' and the earlier ones 'train'."""
    return _load_split(spark, data_dir).labelled()


def holdout_split_random(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Label one random review per user 'test' and the others 'train', for reviews without usable timestamps."""
    return split.split_at_random(Shop(spark, data_dir).rated_reviews, seed).labelled()


def sample_test_reviews(
    spark: SparkSession,
    data_dir: str,
    size: int = TEST_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a reproducible random sample of the held-out reviews for quick evaluations."""
    sample = seeded_sample(_load_split(spark, data_dir).test, "line_no", size, seed)
    return sample.select("position", "line_no", "user_id", "parent_asin", "rating")


def id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map training users and products to the contiguous integer indices that matrix models require."""
    return split.build_id_index(_load_split(spark, data_dir).train)


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ordered training history, last five entries and products to exclude from recommendations."""
    return split.build_user_histories(_load_split(spark, data_dir))


def cold_start_flags(
    spark: SparkSession, data_dir: str, min_reviews: int = split.MIN_WARM_REVIEWS
) -> DataFrame:
    """Flag test rows whose user or product has fewer than ``min_reviews`` training reviews."""
    return split.add_cold_start_flags(_load_split(spark, data_dir), min_reviews).drop(
        "line_no", "rating"
    )


def popularity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products in the training set by mean rating weighted by log review count."""
    return with_position(
        baselines.popularity(_load_split(spark, data_dir).train),
        score_order("parent_asin"),
        name="rank",
    )


def item_neighbours(
    spark: SparkSession,
    data_dir: str,
    neighbours: int = NEIGHBOURHOOD,
    only: Ids = None,
) -> DataFrame:
    """Return each product's nearest neighbours by cosine similarity of ratings (item-based kNN)."""
    experiment = create_experiment(spark, data_dir, neighbours=neighbours)
    return experiment.fit_neighbours(
        of="parent_asin", by="user_id", only=only
    ).withColumnRenamed("id", "parent_asin")


def user_neighbours(
    spark: SparkSession,
    data_dir: str,
    neighbours: int = NEIGHBOURHOOD,
    only: Ids = None,
) -> DataFrame:
    """Return each user's nearest neighbours by cosine similarity of ratings (user-based kNN)."""
    experiment = create_experiment(spark, data_dir, neighbours=neighbours)
    return experiment.fit_neighbours(
        of="user_id", by="parent_asin", only=only
    ).withColumnRenamed("id", "user_id")


def content_neighbours(
    spark: SparkSession,
    data_dir: str,
    neighbours: int = CONTENT_NEIGHBOURS,
    only: Ids = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Return each product's nearest neighbours by TF-IDF cosine similarity of title and description.

    If ``store_dir`` is set, neighbours are read from the content model persisted there. That model is
    fitted on the first run and kept up to date by ``merge_content_model``.
    """
    shop = Shop(spark, data_dir)
    if store_dir is None:
        similarities = text_neighbours(
            shop.tfidf(CONTENT_TEXT).vectors(), neighbours, only
        )
    else:
        similarities = open_content_model(
            shop, store_dir, max(neighbours, CONTENT_NEIGHBOURS)
        ).lists(neighbours)
        similarities = (
            similarities
            if only is None
            else similarities.filter(similarities.id.isin(list(only)))
        )
    return similarities.withColumnRenamed("id", "parent_asin")


def rec_popularity(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH, only: Ids = None
) -> DataFrame:
    """Recommend the most popular products to each user."""
    return _recommend_with_method(spark, data_dir, routing.POPULARITY, only, k=k)


def rec_random(
    spark: SparkSession,
    data_dir: str,
    k: int = LIST_LENGTH,
    only: Ids = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Recommend random products to each user, as a baseline that any model should outperform."""
    return _recommend_with_method(spark, data_dir, routing.RANDOM, only, k=k, seed=seed)


def rec_item_knn(
    spark: SparkSession,
    data_dir: str,
    k: int = LIST_LENGTH,
    neighbours: int = NEIGHBOURHOOD,
    only: Ids = None,
) -> DataFrame:
    """Recommend the products most similar, by co-ratings, to those each user reviewed."""
    return _recommend_with_method(
        spark, data_dir, routing.ITEM_KNN, only, k=k, neighbours=neighbours
    )


def rec_user_knn(
    spark: SparkSession,
    data_dir: str,
    k: int = LIST_LENGTH,
    neighbours: int = NEIGHBOURHOOD,
    only: Ids = None,
) -> DataFrame:
    """Recommend the products rated highest by each user's nearest neighbours."""
    return _recommend_with_method(
        spark, data_dir, routing.USER_KNN, only, k=k, neighbours=neighbours
    )


def rec_content(
    spark: SparkSession,
    data_dir: str,
    k: int = LIST_LENGTH,
    only: Ids = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Recommend products by text similarity to the last five products each user reviewed.

    Set ``store_dir`` to reuse a persisted model and skip fitting and neighbour search; see :func:`content_neighbours`.
    """
    experiment = create_experiment(spark, data_dir, k=k)
    if store_dir is not None:
        experiment.content_neighbours = open_content_model(
            Shop(spark, data_dir), store_dir
        ).lists()
    return experiment.recommend(
        routing.CONTENT,
        users=_build_user_filter(spark, only),
        whole_models=store_dir is not None,
    )


def rec_cold_items(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the products with few reviews that every user is recommended in the item cold-start case."""
    return baselines.get_cold_products(_load_split(spark, data_dir).train, k)


def rec_latent_factors(
    spark: SparkSession,
    data_dir: str,
    k: int = LIST_LENGTH,
    width: int = latent.N_FACTORS,
    seed: int = DEFAULT_SEED,
    only: Ids = None,
) -> DataFrame:
    """Fit latent user and product factors and recommend the products with the largest inner product."""
    ratings = create_experiment(spark, data_dir).ratings
    (user_factors, product_factors), seen = (
        latent.fit_latent_factors(ratings, width, seed),
        ratings.seen,
    )
    if only is not None:
        user_factors = user_factors.filter(user_factors.id.isin(list(only)))
        seen = seen.filter(seen.user_id.isin(list(only)))
    return latent.recommend_by_factors(user_factors, product_factors, seen, k)


def rec_routed(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH, only: Ids = None
) -> DataFrame:
    """Return each user's final recommendations for four methods, with cold-start routing and popularity backfill."""
    return routing.explode_recommendations(
        create_experiment(spark, data_dir, k=k).routed(
            users=_build_user_filter(spark, only)
        )
    )


def rec_most_active_users(
    spark: SparkSession, data_dir: str, n_users: int = SHOWN_USERS, k: int = LIST_LENGTH
) -> DataFrame:
    """Return recommendations from all five methods side by side for the most active users."""
    return create_experiment(spark, data_dir, k=k).most_active_users(n_users)


def predict_item_knn(
    spark: SparkSession, data_dir: str, neighbours: int = NEIGHBOURHOOD
) -> DataFrame:
    """Predict each held-out rating from the user's ratings of similar products."""
    return create_experiment(spark, data_dir, neighbours=neighbours).predictions(
        routing.ITEM_KNN
    )


def predict_user_knn(
    spark: SparkSession, data_dir: str, neighbours: int = NEIGHBOURHOOD
) -> DataFrame:
    """Predict each held-out rating from similar users' ratings of that product."""
    return create_experiment(spark, data_dir, neighbours=neighbours).predictions(
        routing.USER_KNN
    )


def _load_split(spark: SparkSession, data_dir: str) -> split.TrainTestSplit:
    return split.split_by_time(Shop(spark, data_dir).rated_reviews)


def _recommend_with_method(
    spark: SparkSession, data_dir: str, method: str, only: Ids, **settings: object
) -> DataFrame:
    return create_experiment(spark, data_dir, **settings).recommend(
        method, users=_build_user_filter(spark, only)
    )


def _build_user_filter(spark: SparkSession, only: Ids) -> DataFrame | None:
    return (
        None
        if only is None
        else create_summary_df(spark, zip(set(only)), "user_id string")
    )
