"""Jobs that prepare chart data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.values import utc_date
from starsift.operators import charts
from starsift.operators.features import PRODUCT_MEASURES, USER_MEASURES, count_reviews
from starsift.operators.linalg.scaling import compute_principal_components, standardize
from starsift.plans.shop import Shop
from starsift.sources.tables import write_csv
from starsift.workspace import resolve_output_dir

HISTOGRAM_BINS = 50


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by rating."""
    return count_reviews(
        Shop(spark, data_dir).reviews.filter("rating IS NOT NULL"), "rating"
    )


def reviews_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by calendar year in UTC."""
    dated_reviews = Shop(spark, data_dir).reviews.filter("ts IS NOT NULL")
    return count_reviews(
        dated_reviews.select(F.year(utc_date("ts")).alias("year")), "year"
    )


def activity_histograms(
    spark: SparkSession, data_dir: str, n_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute histograms of review counts per user and per product."""
    reviews = Shop(spark, data_dir).reviews
    entity_ids = reviews.selectExpr(
        "stack(2, 'user', user_id, 'product', parent_asin) AS (entity, id)"
    )
    counts = (
        entity_ids.filter("id IS NOT NULL")
        .groupBy("entity", "id")
        .agg(F.count("*").alias("n"))
    )
    return charts.count_histograms(counts, n_bins)


def product_pca(spark: SparkSession, data_dir: str, scaled: bool = False) -> DataFrame:
    """Project the product features onto their first two principal components."""
    return _project_features(
        Shop(spark, data_dir).product_features, "parent_asin", PRODUCT_MEASURES, scaled
    )


def user_pca(spark: SparkSession, data_dir: str, scaled: bool = False) -> DataFrame:
    """Project the user features onto their first two principal components."""
    return _project_features(
        Shop(spark, data_dir).user_features, "user_id", USER_MEASURES, scaled
    )


def timing_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``timing_runs`` to CSV, read it back and return each method's runtimes by dataset size."""
    runs = Shop(spark, data_dir).table("timing_runs")
    return charts.timing_series(
        write_csv(runs, resolve_output_dir(spark, out_dir), "timing_runs")
    )


def _project_features(
    features: DataFrame, key: str, feature_cols: Sequence[str], scaled: bool
) -> DataFrame:
    points = features.select(key, *feature_cols)
    return compute_principal_components(
        standardize(points, feature_cols) if scaled else points, key, feature_cols
    )
