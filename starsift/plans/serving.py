"""Batch serving jobs that process request tables and log the row count and duration of each query type."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.ordering import score_order
from starsift.operators import lookups, search
from starsift.operators.features import count_reviews
from starsift.operators.joins import KeyFilter, skew_join
from starsift.operators.ranking import top_n_global, with_position
from starsift.operators.recommend.lists import LIST_LENGTH
from starsift.operators.recommend.routing import CONTENT, POPULARITY
from starsift.operators.recommend.study import ROUTED_METHODS, Experiment
from starsift.plans.recommendation import create_experiment
from starsift.plans.shop import Shop, build_requests_table
from starsift.plans.tables import write_query_tables
from starsift.reporting import run_timed_queries
from starsift.workspace import materialize, resolve_output_dir

SIMILAR_ITEMS = 50


def serve_catalogue_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, load: bool = True
) -> DataFrame:
    """Serve all ``lookups`` and ``search_terms`` requests from the cleaned query tables under ``out_dir``.

    Pass ``load=False`` on later runs to reuse the tables written there by this job or
    ``load_query_tables`` without reading the raw tables.

    Each lookup returns the product's ``info``, ``recent`` reviews, rating ``stats`` and ``breakdown``, and
    the user's ``history``. Each term returns its matching products as ``search``. Rows within a result are
    numbered by ``position``.
    """
    shop, out_dir = Shop(spark, data_dir), resolve_output_dir(spark, out_dir)
    if load:
        write_query_tables(shop.reviews, shop.products, out_dir)
    requests = shop.table("lookups")
    products, reviews, reviews_by_user = (
        spark.read.parquet(f"{out_dir}/{name}")
        for name in ("products", "reviews", "reviews_by_user")
    )
    reviews = _filter_requested_keys(reviews, requests, "parent_asin")

    def join_to_requests(product_results: DataFrame) -> DataFrame:
        return skew_join(
            requests.drop("user_id"), product_results, "parent_asin", "lookup_id"
        )

    def get_info() -> DataFrame:
        details = lookups.get_product_details(
            requests, _filter_requested_keys(products, requests, "parent_asin")
        )
        return details.withColumn("position", F.lit(1))

    def get_recent_reviews() -> DataFrame:
        recent_reviews = lookups.get_recent_reviews(reviews)
        return join_to_requests(
            recent_reviews.selectExpr(
                "parent_asin", "rank AS position", "title", "text", "rating", "ts"
            )
        )

    def get_history() -> DataFrame:
        return lookups.get_review_histories(
            requests, _filter_requested_keys(reviews_by_user, requests, "user_id")
        ).drop("user_id", "line_no")

    def get_stats() -> DataFrame:
        stats = lookups.get_rating_stats(requests, reviews).withColumn(
            "position", F.lit(1)
        )
        return stats.withColumnsRenamed({"avg_rating": "rating", "n_reviews": "n"})

    def get_breakdown() -> DataFrame:
        counts = count_reviews(reviews, "parent_asin", "rating").withColumnRenamed(
            "n_reviews", "n"
        )
        return join_to_requests(
            with_position(counts, [F.asc_nulls_first("rating")], within=["parent_asin"])
        )

    def search_products() -> DataFrame:
        matches = search.keyword_search_batch(products, shop.table("search_terms"))
        matched_products = matches.join(products, "parent_asin").selectExpr(
            "term_id AS lookup_id", "parent_asin", "title"
        )
        return with_position(
            materialize(matched_products), ["parent_asin"], within=["lookup_id"]
        )

    queries = {
        "info": get_info,
        "recent": get_recent_reviews,
        "history": get_history,
        "stats": get_stats,
        "breakdown": get_breakdown,
    }
    results = run_timed_queries(
        "question", queries | {"search": search_products}
    ).withColumnRenamed("lookup_id", "request_id")
    return results.select(
        "question",
        "request_id",
        "position",
        "parent_asin",
        "title",
        "description",
        "text",
        "rating",
        "ts",
        "n",
    )


def serve_recommendation_requests(
    spark: SparkSession,
    data_dir: str,
    users: Sequence[str] = (),
    products: Sequence[str] = (),
    k: int = LIST_LENGTH,
    n_similar: int = SIMILAR_ITEMS,
) -> DataFrame:
    """Return ``k`` recommendations per user for each of four methods, and ``n_similar`` similar items per product.

    Requests are built from ``users`` followed by ``products``, numbered from 1, or read from the
    ``lookups`` table if both are empty. Users without training reviews get only the most popular products.
    Models are fitted on data for all users and products, so each result is independent of the other
    requests, but only the required results are computed. Users and products share one text similarity
    search, whose duration is logged under the content method.
    """
    request_pairs = [(user, None) for user in users] + [
        (None, product) for product in products
    ]
    requests = (
        Shop(spark, data_dir).table("lookups")
        if not request_pairs
        else build_requests_table(spark, request_pairs)
    )
    experiment = create_experiment(spark, data_dir, k=k)
    requested_users = materialize(requests.select("user_id").dropna().distinct())
    product_requests = requests.selectExpr("lookup_id", "parent_asin AS id")
    get_content_results = cache(
        partial(
            experiment.content_answers,
            requested_users,
            product_requests.select("id"),
            n_similar,
        )
    )

    def recommend_for_users(method: str) -> DataFrame:
        recommendations = (
            get_content_results()[0]
            if method == CONTENT
            else experiment.recommend(method, users=requested_users)
        )
        return _join_user_recommendations(
            experiment, requests, requested_users, method, recommendations
        )

    def get_similar_items() -> DataFrame:
        similar_items = skew_join(
            product_requests, get_content_results()[1], "id", "lookup_id"
        )
        return similar_items.selectExpr(
            "lookup_id", "rank", "neighbour AS parent_asin", "score"
        )

    queries = {
        method: partial(recommend_for_users, method) for method in ROUTED_METHODS
    }
    results = run_timed_queries(
        "method", queries | {"similar_items": get_similar_items}
    )
    return results.select("lookup_id", "method", "rank", "parent_asin", "score")


def _filter_requested_keys(df: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to rows whose ``key`` appears in ``requests``."""
    return KeyFilter(requests.select(key)).apply(df, key, "line_no")


def _join_user_recommendations(
    experiment: Experiment,
    requests: DataFrame,
    users: DataFrame,
    method: str,
    recommendations: DataFrame,
) -> DataFrame:
    recommendations = recommendations.withColumnRenamed("votes", "score")
    recommendations = recommendations.selectExpr(
        "user_id", "rank", "parent_asin", "double(score) AS score"
    )
    if method == POPULARITY:
        top_products = top_n_global(
            experiment.popularity, score_order("parent_asin"), experiment.settings.k
        )
        unknown_users = users.join(experiment.test, "user_id", "left_anti")
        user_ranks = unknown_users.selectExpr(
            "user_id", f"explode(sequence(1, {experiment.settings.k:d})) AS rank"
        )
        recommendations = recommendations.union(
            user_ranks.join(F.broadcast(top_products), "rank").select(
                recommendations.columns
            )
        )
    return skew_join(
        requests.select("lookup_id", "user_id"), recommendations, "user_id", "lookup_id"
    ).drop("user_id")
