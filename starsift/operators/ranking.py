"""Ranking and row numbering that stay parallel even with heavily skewed groups."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.ordering import DEFAULT_SEED, random_sort_key
from starsift.workspace import materialize, shuffle_width

SortOrder = Sequence[Column | str]

# Maximum group size to sort in a single task.
MAX_WINDOW_ROWS = 50_000
# Maximum number of global top-N candidates to merge in a single task.
MAX_MERGED_ROWS = 1_000_000

_ROW_IN_PARTITION = (
    "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33)"
)
_QUANTILE_ERROR = 1e-4


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, ranked from 1.

    Spark plans this as a window group limit, which trims each group before the shuffle as well as
    after it. A hot key therefore shuffles only ``limit`` rows per input partition.
    """
    ranked = rows.withColumn(
        rank, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked.filter(f"`{rank}` <= {limit:d}")


def first_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(rows, group_cols, order_by, 1, "_rank").drop("_rank")


def top_n_global(
    rows: DataFrame, order_by: SortOrder, limit: int, rank: str = "rank"
) -> DataFrame:
    """Return the first ``limit`` rows overall, ranked from 1.

    Spark sends each partition's top rows to a single task. A large limit with many partitions
    would overload that task, so the candidates are first reduced with a tree merge.
    """
    n_partitions = shuffle_width(rows.sparkSession)
    fan_in = max(MAX_MERGED_ROWS // max(limit, 1), 2)
    while n_partitions > fan_in:
        n_partitions = math.ceil(n_partitions / fan_in)
        rows = (
            rows.sortWithinPartitions(*order_by)
            .filter(f"{_ROW_IN_PARTITION} < {limit:d}")
            .repartition(n_partitions)
        )
    return (
        rows.orderBy(*order_by)
        .limit(limit)
        .withColumn(rank, F.row_number().over(Window.orderBy(*order_by)))
    )


def lowest_n_by_key(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest values of a unique integer ``key``, numbered by ``position``.

    Unlike :func:`top_n_global`, the result stays distributed, so ``limit`` may be of any size. A
    quantile sketch of the key gives a safe cut-off, and filtering on it skips most of the input.
    """
    fraction = (limit + 1) / max(rows.count(), 1) + 2 * _QUANTILE_ERROR
    if fraction < 1:
        (quantile,) = rows.approxQuantile(key, [fraction], _QUANTILE_ERROR)
        # The sketch works in double precision, which may have rounded a very large key down.
        cutoff = min(math.floor(math.nextafter(quantile, math.inf)), 2**63 - 1)
        rows = rows.filter(F.col(key) <= cutoff)
    return with_position(rows, [key]).filter(f"position <= {limit:d}")


def seeded_sample(
    rows: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a uniform sample without replacement, numbered by ``position``; ``key`` must be unique."""
    return top_n_global(rows, [random_sort_key(seed, key), key], size, "position")


def with_position(
    rows: DataFrame,
    order_by: SortOrder,
    within: Sequence[str] = (),
    name: str = "position",
    group_rows: float = math.inf,
) -> DataFrame:
    """Add a 1-based row number in the total order ``order_by``, restarting for each non-null value of ``within``.

    A plain window would sort each group in one task. Here the rows are range-partitioned, so a large
    group spans many partitions, each offset by the group's row count in the preceding partitions.
    A plain window is used when ``group_rows``, an upper bound on the group size, is small enough.
    """
    if within and group_rows <= MAX_WINDOW_ROWS:
        return rows.withColumn(
            name,
            F.row_number()
            .over(Window.partitionBy(*within).orderBy(*order_by))
            .cast("bigint"),
        )
    sorted_rows = materialize(
        rows.orderBy(*within, *order_by).selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _slot",
        )
    )
    partition_stats = sorted_rows.groupBy("_part", *within).agg(
        F.min("_slot").alias("_first"), F.count("*").alias("_size")
    )
    if within:
        running_count = F.sum("_size").over(
            Window.partitionBy(*within).orderBy("_part")
        )
        offsets = partition_stats.select(
            "_part", *within, (running_count - F.expr("_size + _first")).alias("_shift")
        )
        sorted_rows = sorted_rows.join(offsets, ["_part", *within])
    else:
        partitions = sorted(partition_stats.collect())  # one row per partition
        ends = accumulate(size for _, _, size in partitions)
        offsets = ", ".join(
            f"{part}, {end - size - first}L"
            for (part, first, size), end in zip(partitions, ends)
        )
        sorted_rows = sorted_rows.withColumn(
            "_shift", F.expr(f"map({offsets or '0, 0L'})[_part]")
        )
    return sorted_rows.select(*rows.columns, F.expr("_slot + _shift + 1").alias(name))
