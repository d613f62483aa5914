"""Jobs that query products and their reviews."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.ordering import newest_first_order
from starsift.operators import cleaning, lookups, search
from starsift.operators.features import count_reviews
from starsift.operators.ranking import with_position
from starsift.plans.shop import Shop
from starsift.reporting import run_timed_queries

DEFAULT_KEYWORD = "headphone"


def product_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title and description for each request in ``lookups`` that matches a cleaned product."""
    shop = Shop(spark, data_dir)
    return lookups.get_product_details(shop.table("lookups"), shop.products)


def product_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and mean rating for each request in ``lookups``."""
    shop = Shop(spark, data_dir)
    return lookups.get_rating_stats(shop.table("lookups"), shop.reviews)


def user_review_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's full review history, newest first, for each request in ``lookups``."""
    shop = Shop(spark, data_dir)
    return lookups.get_review_histories(shop.table("lookups"), shop.reviews)


def recent_reviews(
    spark: SparkSession, data_dir: str, limit: int = lookups.RECENT_REVIEWS
) -> DataFrame:
    """Return the most recent reviews for each product."""
    latest_reviews = lookups.get_recent_reviews(Shop(spark, data_dir).reviews, limit)
    return latest_reviews.select(
        "parent_asin", "rank", "line_no", "rating", "title", "text", "ts"
    )


def product_rating_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by product and rating; unrated reviews are grouped under null."""
    return count_reviews(Shop(spark, data_dir).reviews, "parent_asin", "rating")


def keyword_search(
    spark: SparkSession,
    data_dir: str,
    keyword: str = DEFAULT_KEYWORD,
    columns: Sequence[str] = search.SEARCHED_COLUMNS,
    regex: bool = False,
) -> DataFrame:
    """Return products matching a keyword, with a match flag for each searched column."""
    shop = Shop(spark, data_dir)
    listings = shop.table("products").fillna("", ["title", "main_category", "store"])
    # Search before deduplicating to avoid shuffling descriptions.
    matches = search.keyword_search(listings, keyword, columns, regex)
    deduplicated = matches.join(
        cleaning.first_listing_keys(listings, shop.reviews), ["parent_asin", "line_no"]
    )
    return deduplicated.select(
        "parent_asin", "title", *(f"in_{name}" for name in columns)
    )


def keyword_search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each keyword in ``search_terms``, return the products whose title or description contains it."""
    shop = Shop(spark, data_dir)
    return search.keyword_search_batch(shop.products, shop.table("search_terms"))


def catalogue_query_suite(
    spark: SparkSession,
    data_dir: str,
    product: str | None = None,
    user: str | None = None,
    keyword: str = DEFAULT_KEYWORD,
    limit: int = lookups.RECENT_REVIEWS,
) -> DataFrame:
    """Register the cleaned tables as temp views and run the standard queries for one product, user and keyword.

    The views ``reviews_clean`` and ``products_clean`` stay available for further SQL. Product and
    user default to the first ones in the review dump.
    """
    shop = Shop(spark, data_dir)
    shop.reviews.createOrReplaceTempView("reviews_clean")
    shop.products.createOrReplaceTempView("products_clean")
    reviews = spark.table("reviews_clean")
    products = spark.table("products_clean")
    if product is None or user is None:
        first_product, first_user = reviews.selectExpr(
            "min_by(parent_asin, line_no)",
            "min_by(user_id, line_no) FILTER (WHERE user_id IS NOT NULL)",
        ).first()
        product = first_product if product is None else product
        user = first_user if user is None else user

    results = run_timed_queries(
        "question",
        _build_standard_queries(reviews, products, product, user, keyword, limit),
    )
    # A single sort order works for all queries because each leaves its unused sort columns null.
    sort_order = [*newest_first_order(), "parent_asin", F.asc_nulls_first("rating")]
    ranked = with_position(
        results, sort_order, within=["question"], group_rows=results.count()
    )
    return ranked.select(
        "question", "position", "parent_asin", "title", "rating", "ts", "n"
    )


def _build_standard_queries(
    reviews: DataFrame,
    products: DataFrame,
    product: str | None,
    user: str | None,
    keyword: str,
    limit: int,
) -> dict[str, Callable[[], DataFrame]]:
    """Map each query name to a DataFrame builder. Product and user filters are pushed down to the scans."""
    product_filter = F.col("parent_asin") == F.lit(product)
    product_reviews = reviews.filter(product_filter)
    latest_reviews = product_reviews.orderBy(*newest_first_order()).limit(limit)
    user_reviews = reviews.filter(F.col("user_id") == F.lit(user))
    count_expr = F.expr("count(*) AS n")
    return {
        "info": lambda: products.filter(product_filter).select("parent_asin", "title"),
        "recent": lambda: latest_reviews.select(
            "parent_asin", "title", "rating", "ts", "line_no"
        ),
        "search": lambda: search.keyword_search(products, keyword).select(
            "parent_asin", "title"
        ),
        "history": lambda: user_reviews.select(
            "parent_asin", "rating", "ts", "line_no"
        ),
        "stats": lambda: product_reviews.groupBy("parent_asin").agg(
            F.expr("avg(rating) AS rating"), count_expr
        ),
        "breakdown": lambda: product_reviews.groupBy("parent_asin", "rating").agg(
            count_expr
        ),
    }
