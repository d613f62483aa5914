"""Review statistics per product, per user and per user-product pair.

Each is a single aggregation with a map-side combine, so hot keys add no extra cost, and
each supports both streaming and batch DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STAR_COLUMNS = {stars: f"star_{stars}" for stars in range(1, 6)}
PRODUCT_MEASURES = ("n_reviews", "avg_rating", "avg_helpful", *STAR_COLUMNS.values())
PRODUCT_FEATURES = ("parent_asin", "main_category", "title", *PRODUCT_MEASURES)
USER_MEASURES = ("n_reviews", "avg_rating", "pct_verified", "avg_helpful")

# The dimension of a user's rating vector when products are hashed into buckets.
PRODUCT_BUCKETS = 4096


def aggregate_product_totals(reviews: DataFrame) -> DataFrame:
    """Aggregate cleaned reviews into per-product counts and sums, which, unlike means, can be merged later."""
    return reviews.groupBy("parent_asin").agg(
        F.expr("count(rating) AS n_reviews"),
        F.expr("sum(rating) AS rating_sum"),
        F.expr("count(helpful_vote) AS n_voted"),
        F.expr("sum(double(helpful_vote)) AS vote_sum"),
        *(
            F.expr(f"count_if(rating = {stars}) AS {name}")
            for stars, name in STAR_COLUMNS.items()
        ),
    )


def merge_product_totals(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge the :func:`aggregate_product_totals` results of two disjoint sets of reviews."""
    sums = [F.sum(name).alias(name) for name in left.columns if name != "parent_asin"]
    return left.unionByName(right).groupBy("parent_asin").agg(*sums)


def with_product_means(totals: DataFrame) -> DataFrame:
    """Add ``avg_rating`` and ``avg_helpful`` to :func:`aggregate_product_totals` output; a zero count gives 0."""
    return totals.selectExpr(
        "*",
        "nvl(try_divide(rating_sum, n_reviews), 0D) AS avg_rating",
        "nvl(try_divide(vote_sum, n_voted), 0D) AS avg_helpful",
    )


def product_features(
    totals: DataFrame, listings: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return one feature row per listed product that has totals, plus any ``extra_columns`` from the listing."""
    return listings.join(with_product_means(totals), "parent_asin").select(
        *PRODUCT_FEATURES, *extra_columns
    )


def user_features(reviews: DataFrame) -> DataFrame:
    """Aggregate cleaned reviews per user, treating null ``verified_purchase`` as false and null votes as 0."""
    return (
        reviews.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.expr("count(rating) AS n_reviews"),
            F.expr("avg(rating) AS avg_rating"),
            F.expr("avg(if(verified_purchase, 1D, 0D)) AS pct_verified"),
            F.expr("avg(nvl(helpful_vote, 0)) AS avg_helpful"),
        )
    )


def rated_reviews(reviews: DataFrame) -> DataFrame:
    """Filter cleaned reviews to those with a user and a rating, as required by the rating models."""
    return reviews.filter("user_id IS NOT NULL AND rating IS NOT NULL")


def build_interaction_matrix(ratings: DataFrame) -> DataFrame:
    """Build the sparse user-product matrix with the count, sum and mean of each pair's ratings."""
    return ratings.groupBy("user_id", "parent_asin").agg(
        F.expr("count(*) AS n_reviews"),
        F.expr("sum(rating) AS rating_sum"),
        F.expr("avg(rating) AS rating_mean"),
    )


def count_reviews(reviews: DataFrame, *keys: str) -> DataFrame:
    """Count reviews grouped by ``keys`` as ``n_reviews``."""
    return reviews.groupBy(*keys).agg(F.expr("count(*) AS n_reviews"))
