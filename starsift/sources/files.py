"""Helpers for inspecting and replacing files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import SparkSession

# Spark's readers skip names that begin with an underscore.
REPLACED_FOLDER = "_replaced"


class FileInfo(NamedTuple):
    """File metadata used for change detection."""

    path: str
    size: int
    modified: int


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified absolute path, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_files(spark: SparkSession, pattern: str) -> list[FileInfo]:
    """List the files matching a path or glob, sorted by path. Directories are expanded one level."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = []
    for match in file_system.globStatus(hadoop_path) or []:
        statuses.extend(
            file_system.listStatus(match.getPath()) if match.isDirectory() else [match]
        )
    return sorted(
        FileInfo(file.getPath().toString(), file.getLen(), file.getModificationTime())
        for file in statuses
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an unused path to write to; the output is available at ``path`` once the block exits.

    Nothing is deleted. If ``path`` exists, the write is staged so that a failure leaves the existing
    data intact. On success, the previous version is moved to the sibling ``_replaced`` directory.
    """
    if not exists(spark, path):
        yield path
        return
    parent, _, name = qualify_path(spark, path).rpartition("/")
    backup_path = f"{parent}/{REPLACED_FOLDER}/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_path = f"{backup_path}.unfinished"
    yield staging_path
    _move(spark, path, backup_path)
    _move(spark, staging_path, path)
    spark.catalog.refreshByPath(path)


def _move(spark: SparkSession, source: str, target: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}.")
