"""Structured Streaming jobs.

These share their operators with the batch jobs, so their output matches a batch run over all files
regardless of arrival order, micro-batch size or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.values import utc_date
from starsift.operators import features
from starsift.operators.cleaning import clean_reviews, deduplicate_products
from starsift.operators.joins import skew_join
from starsift.operators.lookups import RECENT_REVIEWS, get_recent_reviews
from starsift.operators.recommend.lists import LIST_LENGTH
from starsift.operators.recommend.live import LiveModel
from starsift.sources.tables import read_table, write_parquet
from starsift.sources.versioned import VersionedTable
from starsift.streaming.streams import (
    FILES_PER_BATCH,
    StreamOutput,
    read_feed_stream,
    read_review_stream,
)
from starsift.workspace import materialize, materialize_and_count

_RECENT_SCHEMA = "parent_asin string, rank int, line_no bigint, rating double, title string, ts timestamp"
_HISTORY_SCHEMA = (
    "from_feed boolean, review_id bigint, user_id string, parent_asin string"
)
_LIST_SCHEMA = "user_id string, entries array<struct<rank: int, parent_asin: string, source: string>>"


def stream_append_reviews(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Clean and deduplicate incoming feed reviews and append them to ``reviews_delivered``."""
    return StreamOutput(out_dir, "reviews_delivered", interval).append(
        read_feed_stream(spark, landing_dir, files_per_batch)
    )


def stream_user_features(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update ``user_features_live`` from an at-least-once review feed."""
    reviews = read_feed_stream(
        spark,
        landing_dir,
        files_per_batch,
        "user_id",
        "rating",
        "verified_purchase",
        "helpful_vote",
    )
    changes = features.user_features(reviews)
    output = StreamOutput(out_dir, "user_features_live", interval)
    return output.upsert(
        changes, VersionedTable(spark, output.path, ("user_id",), changes.schema)
    )


def stream_reviews_per_day(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update ``reviews_per_day`` from a feed; late reviews count towards their UTC event date."""
    reviews = read_feed_stream(
        spark, landing_dir, files_per_batch, "ts", "rating"
    ).filter("ts IS NOT NULL")
    changes = reviews.groupBy(utc_date("ts").alias("review_date")).agg(
        F.expr("count(*) AS n_reviews"), F.expr("avg(rating) AS avg_rating")
    )
    output = StreamOutput(out_dir, "reviews_per_day", interval)
    return output.upsert(
        changes, VersionedTable(spark, output.path, ("review_date",), changes.schema)
    )


def stream_product_features(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Update ``product_features_live`` for the products under ``data_dir`` as review files arrive."""
    products = deduplicate_products(read_table(spark, data_dir, "products"))
    products = materialize(products.select("parent_asin", "main_category", "title"))
    totals = features.aggregate_product_totals(
        read_review_stream(spark, landing_dir, files_per_batch)
    )

    def build_features(changed_totals: DataFrame, _: int) -> DataFrame:
        # Materialize first: a join may not consume the whole micro-batch, leaving its state uncommitted.
        return features.product_features(materialize(changed_totals), products)

    output = StreamOutput(out_dir, "product_features_live", interval)
    table = VersionedTable(
        spark,
        output.path,
        ("parent_asin",),
        features.product_features(totals, products).schema,
    )
    return output.upsert(totals, table, build_features)


def stream_recent_reviews(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
    limit: int = RECENT_REVIEWS,
) -> DataFrame:
    """Maintain the latest reviews per product in ``recent_reviews_live``; files may arrive out of order."""
    output = StreamOutput(out_dir, "recent_reviews_live", interval)
    table = VersionedTable(spark, output.path, ("parent_asin", "rank"), _RECENT_SCHEMA)
    reviews = read_review_stream(spark, landing_dir, files_per_batch).select(
        "parent_asin", "line_no", "rating", "title", "ts"
    )

    def rerank_reviews(batch_df: DataFrame, version: int) -> DataFrame:
        """Rerank reviews only for the products in the micro-batch, using the output table as state."""
        existing = table.read(before=version)
        affected = existing.join(
            batch_df.select("parent_asin").distinct(), "parent_asin"
        ).drop("rank")
        return get_recent_reviews(batch_df.unionByName(affected), limit).select(
            existing.columns
        )

    return output.upsert(reviews, table, rerank_reviews)


def stream_recommendations(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Write per-user recommendations to ``recommendations_live`` and update them from a feed.

    The first run fits the item-based model and the popularity ranking on all reviews under
    ``data_dir`` and saves them. Each micro-batch recomputes its users' recommendations from that
    model and their updated histories. Later runs resume without refitting.
    """
    output = StreamOutput(out_dir, "recommendations_live", interval)
    # Store one row per user, so that upserting a shorter list leaves no stale entries.
    recommendations = VersionedTable(spark, output.path, ("user_id",), _LIST_SCHEMA)
    histories = VersionedTable(
        spark, f"{output.path}_histories", ("from_feed", "review_id"), _HISTORY_SCHEMA
    )
    model_dir = f"{output.path}_model"

    def build_recommendations(reviews: DataFrame) -> DataFrame:
        model = LiveModel(
            *(spark.read.parquet(f"{model_dir}/{name}") for name in LiveModel._fields)
        )
        by_user = model.lists(reviews.select("user_id", "parent_asin"), k).groupBy(
            "user_id"
        )
        user_entries = by_user.agg(
            F.expr("sort_array(collect_list((rank, parent_asin, source))) AS entries")
        )
        return (
            reviews.select("user_id").distinct().join(user_entries, "user_id", "left")
        )

    if not recommendations.versions():
        ratings = features.rated_reviews(
            clean_reviews(read_table(spark, data_dir, "reviews"))
        )
        for name, table in LiveModel.fit(ratings)._asdict().items():
            write_parquet(table, model_dir, name)
        histories.upsert(
            ratings.selectExpr(
                "false AS from_feed", "line_no AS review_id", "user_id", "parent_asin"
            ),
            0,
        )
        recommendations.upsert(build_recommendations(histories.read()), 0)

    def refresh_recommendations(batch_df: DataFrame, version: int) -> DataFrame:
        batch_df, n_rows = materialize_and_count(batch_df)
        histories.upsert(batch_df, version)
        history_df = histories.read(before=version + 1)
        users = batch_df.select("user_id").distinct()
        return build_recommendations(
            skew_join(
                history_df,
                users,
                "user_id",
                "review_id",
                "left_semi",
                lookup_rows=n_rows,
            )
        )

    feed = features.rated_reviews(
        read_feed_stream(
            spark, landing_dir, files_per_batch, "user_id", "parent_asin", "rating"
        )
    )
    reviews = feed.selectExpr(
        "true AS from_feed", "feed_id AS review_id", "user_id", "parent_asin"
    )
    return output.upsert(
        reviews, recommendations, refresh_recommendations, first_version=1
    ).selectExpr("user_id", "inline(entries)")
