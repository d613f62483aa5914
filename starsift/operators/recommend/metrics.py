"""Offline metrics for leave-one-out evaluation, with one held-out review per user."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Metrics cover the top ten recommendations, hence the "10" in the metric names.
RANK_CUTOFF = 10


def compute_ranking_metrics(routed: DataFrame) -> DataFrame:
    """Replace each recommendation list with the rank of the held-out ``parent_asin`` and the derived metrics."""
    position_sql = f"array_position(slice(products, 1, {RANK_CUTOFF}), parent_asin)"
    ranked = routed.selectExpr(
        "* EXCEPT (products, sources)", f"int(nullif({position_sql}, 0)) AS hit_rank"
    )
    return ranked.selectExpr(
        "*",
        "nvl2(hit_rank, 1D, 0D) AS hit10",
        f"nvl2(hit_rank, 1D / {RANK_CUTOFF}, 0D) AS p10",
        "nvl(1 / log2(hit_rank + 1), 0D) AS ndcg10",
    )


def aggregate_metrics(case_metrics: DataFrame, *keys: str) -> DataFrame:
    """Compute the test case count and mean hit rate, precision and NDCG, grouped by ``keys``."""
    means = (F.avg(name).alias(name) for name in ("hit10", "p10", "ndcg10"))
    return case_metrics.groupBy(*keys).agg(F.count("*").alias("n"), *means)


def aggregate_metrics_by_slice(case_metrics: DataFrame) -> DataFrame:
    """Compute mean metrics per method for three slices: all cases, cold users and cold products."""
    slices_sql = "array_compact(array('all', if(cold_user, 'cold_user', NULL), if(cold_item, 'cold_item', NULL)))"
    return aggregate_metrics(
        case_metrics.withColumn("slice", F.expr(f"explode({slices_sql})")),
        "slice",
        "method",
    )


def compute_rating_errors(predictions: Mapping[str, DataFrame]) -> DataFrame:
    """Compute RMSE and MAE from each method's ``(actual, predicted)`` ratings."""
    errors = (
        df.select(F.lit(method).alias("method"), F.expr("predicted - actual AS error"))
        for method, df in predictions.items()
    )
    return (
        reduce(DataFrame.union, errors)
        .groupBy("method")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sqrt(avg(error * error)) AS rmse"),
            F.expr("avg(abs(error)) AS mae"),
        )
    )
