"""Helpers for logging job metrics, timings and summary tables."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.workspace import materialize_and_count

logger = logging.getLogger("starsift")

MAX_LOGGED_ROWS = 100


def log_metrics(title: str, **metrics: object) -> None:
    """Log metrics as ``name=value`` pairs on one line."""
    logger.info(
        "%s: %s", title, ", ".join(f"{name}={value}" for name, value in metrics.items())
    )


def log_table(title: str, df: DataFrame) -> None:
    """Log up to ``MAX_LOGGED_ROWS`` rows of a summary table, adding an ellipsis if it is truncated."""
    rows = df.take(MAX_LOGGED_ROWS + 1)
    lines = [" | ".join(map(str, row)) for row in [df.columns, *rows[:MAX_LOGGED_ROWS]]]
    if len(rows) > MAX_LOGGED_ROWS:
        lines.append("...")
    logger.info("%s:\n  %s", title, "\n  ".join(lines))


def run_timed[T](title: str, step: Callable[[], T]) -> tuple[T, float]:
    """Run a step, log its duration, and return its result and the elapsed seconds."""
    start = time.perf_counter()
    result = step()
    log_metrics(title, seconds=(seconds := round(time.perf_counter() - start, 3)))
    return result, seconds


def run_timed_queries(
    label_col: str, queries: Mapping[str, Callable[[], DataFrame]]
) -> DataFrame:
    """Run queries sequentially, log row counts and durations, and union the results, named in ``label_col``."""
    results = []
    for name, query in queries.items():
        start = time.perf_counter()
        result_df, n_rows = materialize_and_count(
            query().withColumn(label_col, F.lit(name))
        )
        log_metrics(
            f"{label_col.capitalize()} {name}",
            rows=n_rows,
            seconds=round(time.perf_counter() - start, 3),
        )
        results.append(result_df)
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), results
    )


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
