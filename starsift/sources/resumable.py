"""Persisted tables that let a multi-step job resume after an interruption."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starsift.reporting import logger
from starsift.sources import files


class ResumableTables:
    """Track completed tables under ``out_dir`` with marker files that fingerprint their inputs.

    The fingerprint covers the path, size and modification time of every file in ``inputs``, and the
    ``settings`` that affect the result. If any of them changes, every table is rebuilt.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        inputs: Sequence[str],
        settings: Sequence[object] = (),
    ):
        dependencies = [*(files.list_files(spark, path) for path in inputs), *settings]
        self._spark, self._out_dir = spark, out_dir
        self._mark = f"_BUILT_FROM_{hashlib.sha256(repr(dependencies).encode()).hexdigest()[:16]}"

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read table ``name`` if complete and up to date; otherwise ``build`` must write it and read it back."""
        table_dir = f"{self._out_dir}/{name}"
        if all(
            files.exists(self._spark, f"{table_dir}/{marker}")
            for marker in (self._mark, "_SUCCESS")
        ):
            logger.info("Keeping the finished table %s.", name)
            return self._spark.read.parquet(table_dir)
        stored_df = build()
        files.touch(self._spark, f"{table_dir}/{self._mark}")
        return stored_df
