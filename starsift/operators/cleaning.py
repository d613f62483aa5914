"""Clean parsed dump records into the review and product tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starsift.functions.values import finite_or_null, parse_price
from starsift.operators.ranking import first_per_group

LISTING_COLUMNS = (
    "title",
    "description",
    "main_category",
    "features",
    "store",
    "price",
    "bought_together",
)


def ensure_columns(rows: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add any columns in ``defaults`` that are missing from ``rows``."""
    return rows.select(
        "*",
        *(
            value.alias(name)
            for name, value in defaults.items()
            if name not in rows.columns
        ),
    )


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Drop reviews without a product id, fill missing text and set non-finite ratings to null.

    Ids are left unchanged and duplicate reviews are kept. Also supports streaming DataFrames.
    """
    with_product = reviews.filter("parent_asin IS NOT NULL")
    return with_product.fillna("", ["title", "text"]).withColumn(
        "rating", finite_or_null("rating")
    )


def deduplicate_products(products: DataFrame) -> DataFrame:
    """Keep each product's first record by ``line_no``, fill missing text and convert the price to a number."""
    deduplicated = first_per_group(
        products.filter("parent_asin IS NOT NULL"), ["parent_asin"], ["line_no"]
    )
    price_is_string = isinstance(products.schema["price"].dataType, StringType)
    cleaned = deduplicated.fillna("", ["title", "main_category", "store"]).withColumns(
        {
            "description": F.coalesce("description", F.array()),
            "price": (
                parse_price("price") if price_is_string else finite_or_null("price")
            ),
        }
    )
    return cleaned.select("parent_asin", "line_no", *LISTING_COLUMNS)


def first_listing_keys(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return ``(parent_asin, line_no)`` for the listings :func:`clean_products` keeps, without reading text columns."""
    first_lines = products.groupBy("parent_asin").agg(F.expr("min(line_no) AS line_no"))
    return first_lines.join(reviews.select("parent_asin").distinct(), "parent_asin")


def clean_products(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the cleaned first listing of every reviewed product."""
    # Use an inner join: the optimiser would push a semi join below the deduplication and run it on duplicate rows.
    return deduplicate_products(products).join(
        reviews.select("parent_asin").distinct(), "parent_asin"
    )
