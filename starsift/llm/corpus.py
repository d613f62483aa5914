"""Helpers for document tables: deduplication by id, size statistics and range partitioning."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.operators.ranking import first_per_group
from starsift.sources.files import list_files
from starsift.workspace import shuffle_width, task_slots

# Target size of the corpus part whose records a task holds in memory at once.
PART_BYTES = 16 << 20
# Caps the size of tables with one row per id range. Ranges are streamed, so each can be arbitrarily large.
MAX_RANGES = 1 << 15
_SAMPLED_IDS_PER_RANGE = 32
# Minimum amount of text that justifies the overhead of launching a task.
_LEAST_TASK_BYTES = 256 << 10


class Corpus(NamedTuple):
    """Documents ``(doc_id, text)`` with unique ids and no nulls."""

    rows: DataFrame
    n_documents: int
    n_bytes: int
    lowest_id: int

    @property
    def n_parts(self) -> int:
        """Number of parts needed to bound task memory and, given enough data, to use every core."""
        parallelism = min(
            shuffle_width(self.rows.sparkSession), self.n_bytes // _LEAST_TASK_BYTES
        )
        return max(parallelism, math.ceil(self.n_bytes / PART_BYTES), 1)

    @property
    def n_partitions(self) -> int:
        """Partition count for steps that stream rows, and so can be capped by session parallelism at any size."""
        return min(self.n_parts, 4 * shuffle_width(self.rows.sparkSession))

    @property
    def by_id(self) -> DataFrame:
        """Rows hash-partitioned by ``doc_id``, so that all joins in a plan reuse a single shuffle of the texts."""
        return self.rows.repartition(self.n_partitions, "doc_id")


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "nvl(string(text), '') AS text")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table stored as one small file, which would otherwise be processed by a single task."""
    spark, paths = df.sparkSession, df.inputFiles()
    n_bytes = (
        sum(file.size for file in list_files(spark, paths[0])) if len(paths) == 1 else 0
    )
    n_tasks = min(task_slots(spark), n_bytes // _LEAST_TASK_BYTES)
    return (
        df.repartition(n_tasks)
        if n_tasks > 1 and n_bytes <= n_tasks * PART_BYTES
        else df
    )


def deduplicate_by_doc_id(rows: DataFrame, order_col: str) -> DataFrame:
    """Keep the row with the highest ``order_col`` per non-null ``doc_id``. Skips the shuffle if ids are unique."""
    rows = rows.filter("doc_id IS NOT NULL")
    (has_duplicates,) = rows.selectExpr("count(*) > count(DISTINCT doc_id)").first()
    return (
        first_per_group(rows, ["doc_id"], [F.desc(order_col)])
        if has_duplicates
        else rows
    )


def shard_by_input_partition(docs: DataFrame) -> DataFrame:
    """Deduplicate like :func:`measure` and add the input partition id as ``shard``, using at most ``MAX_RANGES``."""
    rows = deduplicate_by_doc_id(repartition_if_small(select_doc_texts(docs)), "text")
    return rows.coalesce(MAX_RANGES).withColumn("shard", F.spark_partition_id())


def measure(docs: DataFrame) -> Corpus:
    """Build a :class:`Corpus` from ``docs``, computing its statistics in one pass.

    Rows with a null id cannot be ordered and are dropped. Rows with the same id are deduplicated,
    keeping the lexicographically greatest text.
    """
    rows = select_doc_texts(docs).filter("doc_id IS NOT NULL")
    n_rows, n_ids, n_bytes, min_id = rows.selectExpr(
        "count(*)",
        "count(DISTINCT doc_id)",
        "nvl(sum(octet_length(text)), 0)",
        "nvl(min(doc_id), 0)",
    ).first()
    if n_ids < n_rows:
        rows = first_per_group(rows, ["doc_id"], [F.desc("text")])
    return Corpus(rows, n_ids, n_bytes, min_id)


class IdRangePartitioner:
    """Range-partitions a corpus into shards by ``doc_id``.

    Range boundaries are fixed before the shuffle, so a retried task receives exactly the same rows.
    """

    def __init__(self, corpus: Corpus):
        n_ranges = min(corpus.n_parts, MAX_RANGES)
        sample_modulus = math.ceil(
            max(corpus.n_documents, 1) / (n_ranges * _SAMPLED_IDS_PER_RANGE)
        )
        sampled_ids = (
            corpus.rows.select("doc_id")
            .filter(f"pmod(xxhash64(doc_id), {sample_modulus}) = 0")
            .toArrow()["doc_id"]
        )
        tail_splits = np.array_split(np.sort(sampled_ids.to_numpy()), n_ranges)[1:]
        self.first_ids = sorted(
            {corpus.lowest_id, *(int(split[0]) for split in tail_splits if len(split))}
        )
        self._first_ids_sql = (
            f"array({', '.join(f'{first_id}L' for first_id in self.first_ids)})"
        )

    def in_order(self, rows: DataFrame) -> DataFrame:
        """Add a ``shard`` column, repartition to one partition per shard and sort each by ``doc_id``."""
        return self._deal(self._with_shard(rows)).sortWithinPartitions("doc_id")

    def with_successor(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``next_<column>`` from the document with the next id, wrapping around from the last to the first.

        Each shard's first row is replicated to the previous shard, so only one shuffle is needed.
        """
        is_first = f"doc_id = {self._first_ids_sql}[shard]"
        replicated = self._with_shard(rows).selectExpr(
            "*", f"explode(sequence(0, int({is_first}))) AS lent"
        )
        partitioned = self._deal(
            replicated.withColumn(
                "shard", F.expr(f"pmod(shard - lent, {len(self.first_ids)})")
            )
        )
        window = Window.partitionBy("shard").orderBy("lent", "doc_id")
        with_next = partitioned.withColumns(
            {f"next_{name}": F.lead(name).over(window) for name in columns}
        )
        return with_next.filter("lent = 0").drop("shard", "lent")

    def _with_shard(self, rows: DataFrame) -> DataFrame:
        strides = ", ".join(
            str(1 << bit) for bit in reversed(range(len(self.first_ids).bit_length()))
        )
        binary_search_step = (
            f"if(get({self._first_ids_sql}, low + stride) <= doc_id, low + stride, low)"
        )
        return rows.withColumn(
            "shard",
            F.expr(
                f"aggregate(array({strides}), 0, (low, stride) -> {binary_search_step})"
            ),
        )

    def _deal(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(len(self.first_ids), "shard")
