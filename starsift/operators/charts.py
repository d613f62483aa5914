"""Small aggregate tables for charts. Rendering is left to any plotting tool."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.values import finite_or_null


def count_histograms(counts: DataFrame, n_bins: int) -> DataFrame:
    """Compute an equal-width histogram of the integer column ``n`` per ``entity``, including empty bins.

    The bins span the minimum to the maximum count, padded by 0.5 on both sides if the two are
    equal. Counts are doubled so that the padding and bin assignment use integer arithmetic.
    """
    frequencies = counts.groupBy("entity", F.expr("2 * n AS doubled")).agg(
        F.expr("count(*) AS n_ids")
    )
    spans = frequencies.groupBy("entity").agg(
        F.expr("min(doubled) - int(min(doubled) = max(doubled)) AS low"),
        F.expr("greatest(max(doubled) - min(doubled), 2) AS span"),
    )
    binned = frequencies.join(spans, "entity").selectExpr(
        "entity",
        "low",
        "span",
        f"int(least({n_bins:d}, 1 + {n_bins:d} * (doubled - low) div span)) AS bin",
        "n_ids",
    )
    empty_bins = spans.selectExpr(
        "*", f"explode(sequence(1, {n_bins:d})) AS bin", "0L AS n_ids"
    )
    bins = (
        binned.unionByName(empty_bins)
        .groupBy("entity", "low", "span", "bin")
        .agg(F.expr("sum(n_ids) AS n_ids"))
    )
    return bins.selectExpr(
        "entity",
        "bin",
        f"(low + (bin - 1) * span / {n_bins:d}) / 2 AS bin_start",
        f"(low + bin * span / {n_bins:d}) / 2 AS bin_end",
        "n_ids",
    )


def timing_series(runs: DataFrame) -> DataFrame:
    """Return each method's valid timings as two parallel arrays, sorted by dataset size and then time."""
    valid_runs = runs.filter("method_name != '' AND dataset_size IS NOT NULL").filter(
        finite_or_null("time_sec").isNotNull()
    )
    series = valid_runs.groupBy("method_name").agg(
        F.expr("sort_array(collect_list((dataset_size, time_sec))) AS points")
    )
    return series.selectExpr(
        "method_name",
        "bigint(size(points)) AS n_points",
        "points.dataset_size AS sizes",
        "points.time_sec AS seconds",
    )
