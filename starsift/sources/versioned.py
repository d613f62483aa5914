"""A versioned Parquet table with atomic upserts by key.

Each upsert writes a version directory containing only the changed rows, so its cost scales with the
delta rather than the table. A version is committed once Spark writes its ``_SUCCESS`` marker:
interrupted writes are invisible, and replaying a committed version is a no-op. Periodic full
snapshots bound the number of deltas a reader has to merge.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.operators.ranking import first_per_group
from starsift.sources.files import list_files, replacing

SNAPSHOT_EVERY = 8


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table stored under ``path``, unique on the ``key`` columns."""

    spark: SparkSession
    path: str
    key: tuple[str, ...]
    schema: StructType | str

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order, starting at 0."""
        markers = list_files(self.spark, f"{self.path}/v[0-9]*/_SUCCESS")
        return sorted(
            int(re.search(r"/v(\d+)/_SUCCESS$", marker.path)[1]) for marker in markers
        )

    def next_version(self) -> int:
        """Return the version number that the next upsert must use."""
        return max(self.versions(), default=-1) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table as of the latest version, or as of the version preceding ``before``."""
        latest = (self.next_version() if before is None else before) - 1
        if latest < 0:
            return self.spark.createDataFrame([], self.schema).limit(0)
        snapshot = latest - latest % SNAPSHOT_EVERY
        if snapshot == latest:
            return self._read_version(snapshot)
        deltas = [
            self._read_version(v).withColumn("_version", F.lit(v))
            for v in range(snapshot + 1, latest + 1)
        ]
        changes = first_per_group(
            reduce(DataFrame.union, deltas), self.key, [F.desc("_version")]
        ).drop("_version")
        return self._overlay(self._read_version(snapshot), changes)

    def upsert(self, rows: DataFrame, version: int) -> bool:
        """Upsert ``rows`` as ``version``. Return False if that version is already committed."""
        expected = self.next_version()
        if version < expected:
            return False
        if version > expected:
            raise ValueError(
                f"{self.path} expects update {expected}, not {version}: earlier updates are missing."
            )
        if version and version % SNAPSHOT_EVERY == 0:
            rows = self._overlay(self.read(before=version), rows)
        with replacing(self.spark, self._folder(version)) as target:
            rows.write.parquet(target)
        return True

    def _overlay(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        return (
            rows.join(changes, list(self.key), "left_anti")
            .select(*rows.columns)
            .unionByName(changes)
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version:08d}"

    def _read_version(self, version: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._folder(version))
