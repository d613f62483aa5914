"""Batch catalogue lookups for request tables that are skewed towards a few hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.ordering import newest_first_order
from starsift.operators.features import count_reviews
from starsift.operators.joins import skew_join
from starsift.operators.ranking import top_n_per_group, with_position
from starsift.workspace import materialize, materialize_measured

RECENT_REVIEWS = 5
HISTORY_PAGE_ROWS = 1000
# Pagination is skipped if every user's output rows fit within this many pages.
_PAGES_PER_TASK = 50


def get_product_details(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return the title and description for each request that matches a known product."""
    details = products.select("parent_asin", "title", "description")
    joined = skew_join(
        requests.select("lookup_id", "parent_asin"), details, "parent_asin", "lookup_id"
    )
    return joined.select("lookup_id", *details.columns)


def get_rating_stats(requests: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the review count and mean rating for each request, or 0 and null for an unknown product."""
    stats = reviews.groupBy("parent_asin").agg(
        F.expr("count(*) AS n_reviews"), F.expr("avg(rating) AS avg_rating")
    )
    joined = skew_join(
        requests.select("lookup_id", "parent_asin"),
        stats,
        "parent_asin",
        "lookup_id",
        "left",
    )
    return joined.selectExpr(
        "lookup_id", "parent_asin", "nvl(n_reviews, 0) AS n_reviews", "avg_rating"
    )


def get_recent_reviews(reviews: DataFrame, limit: int = RECENT_REVIEWS) -> DataFrame:
    """Return the latest ``limit`` reviews for each product, numbered by ``rank``."""
    return top_n_per_group(reviews, ["parent_asin"], newest_first_order(), limit)


def get_review_histories(
    requests: DataFrame, reviews: DataFrame, page_rows: int = HISTORY_PAGE_ROWS
) -> DataFrame:
    """Return the user's full review history for each request, numbered newest first.

    Each history is ranked once, regardless of how often it is requested. The join to the requests
    is keyed by page, which spreads a very active user's output rows across many tasks.
    """
    columns = ("user_id", "line_no", "parent_asin", "rating", "ts")
    requests = requests.select("lookup_id", "user_id")
    request_counts = requests.groupBy("user_id").agg(F.expr("count(*) AS n_requests"))
    users, stats = materialize_measured(
        request_counts.join(count_reviews(reviews, "user_id"), "user_id"),
        n_users=F.expr("count(*)"),
        longest=F.expr("nvl(max(n_reviews), 0)"),
        most_answers=F.expr("nvl(max(double(n_reviews) * n_requests), 0)"),
    )
    reviews = reviews.select(*columns)
    users = users.select("user_id")
    user_reviews = skew_join(
        reviews, users, "user_id", "line_no", lookup_rows=stats["n_users"]
    )
    history = with_position(
        user_reviews,
        newest_first_order(),
        within=["user_id"],
        group_rows=stats["longest"],
    )
    if stats["most_answers"] <= page_rows * _PAGES_PER_TASK:
        return requests.join(history, "user_id").select(
            "lookup_id", "position", *columns
        )

    paged = history.selectExpr(
        "*", f"(user_id, (position - 1) div {page_rows:d} AS number) AS page"
    )
    pages = paged.select("user_id", "page").distinct()
    requested_pages = materialize(
        skew_join(requests, pages, "user_id", "lookup_id").select("lookup_id", "page")
    )
    return skew_join(requested_pages, paged, "page", "lookup_id").select(
        "lookup_id", "position", *columns
    )
