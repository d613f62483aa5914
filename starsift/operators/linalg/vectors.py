"""Build ``(id, vector)`` DataFrames from numeric columns or long-format entries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_dense_vectors(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Assemble numeric columns into one dense vector per ``key``, replacing nulls with 0."""
    values_sql = ", ".join(f"nvl(double(`{name}`), 0D)" for name in columns)
    return df.selectExpr(f"`{key}` AS id", f"array({values_sql}) AS vector")


def build_sparse_vectors(entries: DataFrame, size: int) -> DataFrame:
    """Aggregate ``(id, feature, value)`` entries into one sparse vector per ID.

    Feature indices must be unique within each ID and less than ``size``.
    """
    grouped_df = entries.groupBy("id").agg(
        F.expr("sort_array(collect_list((feature, value))) AS entries")
    )
    return grouped_df.selectExpr(
        "id",
        f"({size:d} AS size, entries.feature AS indices, entries.value AS values) AS vector",
    )


def filter_valid_vectors(df: DataFrame, column: str, size: int) -> DataFrame:
    """Keep rows whose array ``column`` has exactly ``size`` finite values, cast to doubles and renamed ``vector``."""
    all_finite = f"forall(`{column}`, x -> abs(x) < double('Infinity'))"
    valid_df = df.filter(f"size(`{column}`) = {size:d} AND {all_finite}")
    return valid_df.withColumn(
        column, F.col(column).cast("array<double>")
    ).withColumnRenamed(column, "vector")
