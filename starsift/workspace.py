"""Helpers for materializing intermediate results and controlling parallelism.

All intermediate results are written to the shared directory set by
``spark.checkpoint.dir``, so they survive executor loss.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from weakref import WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_materialized: WeakSet[DataFrame] = WeakSet()


def shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It may be left unset only in local mode, where it defaults to a new temporary directory that is
    deleted on process exit.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="starsift-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_output_dir(spark: SparkSession, chosen: str | None = None) -> str:
    """Return the output directory: ``chosen`` if given, otherwise a unique path under the shared directory."""
    if chosen:
        return str(chosen).rstrip("/")
    return f"{shared_dir(spark).rstrip('/')}/starsift-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and truncate the lineage, unless already materialized."""
    if rows not in _materialized:
        shared_dir(rows.sparkSession)
        _materialized.add(rows := rows.checkpoint())
    return rows


def mark_materialized(rows: DataFrame) -> DataFrame:
    """Mark a cheap scan of immutable files as materialized, so that it is not checkpointed."""
    _materialized.add(rows)
    return rows


def is_materialized(rows: DataFrame) -> bool:
    """Return whether :func:`materialize` would be a no-op for ``rows``."""
    return rows in _materialized


def store(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write compressed Parquet: slower to start, far smaller for many narrow rows."""
    path = resolve_output_dir(rows.sparkSession)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_measured(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the aggregate metrics in ``measures`` in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in measures.items())
    )
    if rows in _materialized:
        observed_df.write.format("noop").mode("append").save()
        return rows, observation.get
    return materialize(observed_df), observation.get


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and compute the row count in the same pass."""
    materialized_df, metrics = materialize_measured(rows, n_rows=F.count("*"))
    return materialized_df, metrics["n_rows"]


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the application can run concurrently."""
    return spark.sparkContext.defaultParallelism


def shuffle_width(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the task slot count, to avoid idle cores."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), task_slots(spark))


def spread(rows: DataFrame, *keys: str | Column, at_least: int = 1) -> DataFrame:
    """Hash-partition ahead of a stage that is expensive relative to its input size.

    AQE coalesces partitions by size in bytes. An explicit partition count preserves parallelism for
    compute-heavy work on small inputs, such as tokenising or exploding neighbour lists. Stages that load
    a whole partition into memory can set a minimum partition count, ``at_least``, to limit its size.
    """
    return rows.repartition(max(shuffle_width(rows.sparkSession), at_least), *keys)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent chains of Spark jobs in separate threads and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
