"""Jobs that build and write the cleaned tables and feature tables for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.hashing import hash_bucket
from starsift.functions.ordering import newest_first_order
from starsift.operators import cleaning, features
from starsift.operators.joins import skew_join
from starsift.operators.ranking import lowest_n_by_key
from starsift.plans.shop import Shop
from starsift.reporting import logger, log_metrics
from starsift.sources.documents import write_collection
from starsift.sources.tables import (
    range_partition_by,
    save_named_table,
    get_stored_columns,
    write_parquet,
)
from starsift.workspace import run_concurrently, materialize, resolve_output_dir

SUBSET_REVIEWS = 100_000
DOCUMENTS_PER_FILE = {"reviews": 5_000, "products": 2_000}


def clean_reviews(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the parsed reviews and write them to ``reviews_clean``."""
    shop = Shop(spark, data_dir)
    cleaned_df = write_parquet(
        shop.reviews, resolve_output_dir(spark, out_dir), "reviews_clean"
    )
    log_metrics(
        "Reviews",
        before_cleaning=shop.table("reviews").count(),
        after_cleaning=cleaned_df.count(),
    )
    return cleaned_df


def clean_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the reviewed products, clean their text and price, and write them to ``products_clean``."""
    shop = Shop(spark, data_dir)
    cleaned_df = write_parquet(
        shop.products, resolve_output_dir(spark, out_dir), "products_clean"
    )
    log_metrics(
        "Products",
        before_cleaning=shop.table("products").count(),
        after_cleaning=cleaned_df.count(),
    )
    return cleaned_df


def first_reviews_subset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_reviews: int = SUBSET_REVIEWS,
) -> DataFrame:
    """Clean and write the dump's first ``n_reviews`` reviews and their products, and return a manifest of them."""
    shop = Shop(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    subset = cleaning.clean_reviews(
        lowest_n_by_key(shop.table("reviews"), "line_no", n_reviews)
    )
    reviews = write_parquet(subset.drop("position"), out_dir, "reviews_clean")
    products = write_parquet(
        cleaning.clean_products(shop.table("products"), reviews),
        out_dir,
        "products_clean",
    )
    listings = products.selectExpr("parent_asin", "line_no AS listing_line_no")
    joined_df = skew_join(subset, listings, "parent_asin", "line_no", "left")
    return joined_df.select(
        "line_no", "position", "user_id", "parent_asin", "listing_line_no"
    )


def product_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each product's review count, mean rating, mean helpful votes and counts per star rating."""
    features_df = Shop(spark, data_dir).product_features.drop("line_no")
    return write_parquet(
        features_df, resolve_output_dir(spark, out_dir), "product_features"
    )


def user_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each user's review count, mean rating, verified purchase rate and mean helpful votes."""
    return write_parquet(
        Shop(spark, data_dir).user_features,
        resolve_output_dir(spark, out_dir),
        "user_features",
    )


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse user-product rating matrix, aggregating repeated reviews by sum and mean."""
    return features.build_interaction_matrix(Shop(spark, data_dir).rated_reviews)


def hashed_interactions(
    spark: SparkSession, data_dir: str, n_buckets: int = features.PRODUCT_BUCKETS
) -> DataFrame:
    """Return each user-product pair with its product hash bucket and the user's rating sum for that bucket."""
    interactions = interaction_matrix(spark, data_dir).withColumn(
        "bucket", hash_bucket("parent_asin", n_buckets)
    )
    bucket_sum = "sum(rating_sum) OVER (PARTITION BY user_id, bucket) AS bucket_sum"
    return interactions.selectExpr(
        "user_id", "parent_asin", "rating_sum", "bucket", bucket_sum
    )


def write_query_tables(
    reviews: DataFrame, products: DataFrame, out_dir: str
) -> dict[str, DataFrame]:
    """Create or replace the catalog tables that serve lookups, and return them by name.

    Data skipping on sorted files replaces indexes: ``products`` and ``reviews`` are range-partitioned by
    product, with reviews sorted newest first. ``reviews_by_user`` is a narrow copy range-partitioned by user.
    """
    partitioned_dfs = {
        "products": range_partition_by(materialize(products), "parent_asin"),
        "reviews": range_partition_by(reviews, "parent_asin", *newest_first_order()),
    }
    if "user_id" in reviews.columns:
        partitioned_dfs["reviews_by_user"] = range_partition_by(
            reviews.drop("title", "text"), "user_id", *newest_first_order()
        )
    else:
        logger.warning(
            "The reviews have no user_id column, so reviews_by_user is not stored."
        )
    return {
        name: save_named_table(df, out_dir, name)
        for name, df in partitioned_dfs.items()
    }


def load_query_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load cleaned reviews and products into catalog tables optimised for lookups, and return summary statistics."""
    shop = Shop(spark, data_dir)
    has_user_id = "user_id" in get_stored_columns(spark, data_dir, "reviews")
    reviews = shop.reviews if has_user_id else shop.reviews.drop("user_id")
    tables = write_query_tables(
        reviews, shop.products, resolve_output_dir(spark, out_dir)
    )
    common_aggs = (
        "count(*) AS n_rows",
        "count(DISTINCT parent_asin) AS n_products",
        "nvl(sum(length(title)), 0) AS title_chars",
    )
    review_stats = cleaning.ensure_columns(
        tables["reviews"], {"user_id": F.lit(None)}
    ).selectExpr(
        "'reviews' AS table_name",
        *common_aggs,
        "count(DISTINCT user_id) AS n_users",
        "min(ts) AS first_ts",
        "max(ts) AS last_ts",
    )
    product_stats = tables["products"].selectExpr(
        "'products' AS table_name", *common_aggs
    )
    return review_stats.unionByName(product_stats, allowMissingColumns=True)


def export_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export cleaned reviews and products as batches of JSON documents, and return each document with its metadata."""
    shop, out_dir = Shop(spark, data_dir), resolve_output_dir(spark, out_dir)

    def export_collection(name: str, df: DataFrame) -> DataFrame:
        documents = write_collection(
            df, f"{out_dir}/documents", name, DOCUMENTS_PER_FILE[name]
        )
        log_metrics(f"Collection {name}", documents=documents.count())
        return documents.selectExpr(
            "document", "from_json(document, 'map<string,string>') AS fields"
        ).selectExpr(
            f"'{name}' AS collection",
            "bigint(fields['line_no']) AS line_no",
            "fields['parent_asin'] AS parent_asin",
            "fields['ts'] AS ts_text",
            "size(fields) - size(array_compact(map_values(fields))) AS n_nulls",
            "document",
        )

    reviews, products = run_concurrently(
        spark,
        lambda: export_collection(
            "reviews",
            range_partition_by(shop.reviews, "parent_asin", *newest_first_order()),
        ),
        lambda: export_collection(
            "products", range_partition_by(materialize(shop.products), "parent_asin")
        ),
    )
    return reviews.union(products)
