"""Execution strategies for matrix operations on Spark: tiling, cross joins of packed tables, and tree aggregation."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.workspace import materialize, shuffle_width, task_slots

TileKernel = Callable[[pa.Table, pa.Table], pa.Table]
# A small group of Arrow tables serialized into a single row.
Pack = Sequence[pa.Table]
SweepKernel = Callable[[Pack, Iterator[Pack]], pa.Table]

# Approximate maximum number of probes and members per tile.
TILE_PROBES = 16_384
TILE_MEMBERS = 65_536
# Below this many pairs, the overhead of an extra task outweighs the benefit.
_MIN_TILE_PAIRS = 250_000
# Above this member-to-probe ratio, replicating the probes is much cheaper than replicating the members.
_LOPSIDED = 16

# Each merge combines up to _MERGE_BYTES of partial sums, subject to a minimum fan-in of _MIN_FAN_IN.
_MERGE_BYTES = 64 << 20
_MIN_FAN_IN = 8


def map_batches(
    rows: DataFrame, compute_columns: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Map each non-empty Arrow batch of ``rows`` to the output columns returned by ``compute_columns``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(compute_columns(batch))
            for batch in batches
            if batch.num_rows
        )

    return rows.mapInArrow(process_partition, schema)


def with_batch_columns(
    rows: DataFrame, compute_columns: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Like :func:`map_batches`, but append the computed columns to the existing ones."""

    def append_columns(batch: pa.RecordBatch) -> dict:
        return dict(zip(batch.column_names, batch.columns)) | compute_columns(batch)

    return map_batches(rows, append_columns, f"{schema_ddl(rows)}, {schema}")


def schema_ddl(rows: DataFrame, *columns: str) -> str:
    """Return the DDL string for ``columns`` (all by default), for use in a kernel's output schema."""
    return ", ".join(
        f"`{name}` {rows.schema[name].dataType.simpleString()}"
        for name in columns or rows.columns
    )


def by_number(
    rows: DataFrame, column: str, n_groups: int, alone: bool = False, at_least: int = 1
) -> GroupedData:
    """Group by a zero-based ID column, assigning groups to partitions round-robin, or one per partition if ``alone``.

    Hash partitioning a few large groups would load tasks unevenly. Each task sorts all of its groups
    together, so for large inputs set ``at_least``, the minimum partition count, to keep each sort small.
    """
    n_partitions = max(
        (
            n_groups
            if alone
            else min(n_groups, max(4 * shuffle_width(rows.sparkSession), at_least))
        ),
        1,
    )
    return rows.repartitionById(n_partitions, column).groupBy(column)


def cell_lookup_sql(values: Iterable[float]) -> str:
    """Build a SQL expression that indexes ``values``, one integer per cell, by the row's ``cell``."""
    return f"array({', '.join(str(int(value)) for value in values)})[cell]"


def rows_per_cell(rows: DataFrame, n_cells: int) -> list[int]:
    """Count the rows in each cell from 0 to ``n_cells - 1``."""
    counts = dict(rows.groupBy("cell").count().collect())
    return [counts.get(cell, 0) for cell in range(n_cells)]


def map_tiles(
    probes: DataFrame,
    members: DataFrame,
    cell_sizes: Sequence[tuple[int, int]],
    kernel: TileKernel,
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to compare the probes of each ``cell`` with the members of the same cell.

    Both sides need an ``id`` column; a missing ``cell`` column defaults to 0. ``cell_sizes[c]``
    holds the probe and member counts of cell ``c``. Large cells are hash partitioned by ``id`` into
    probe blocks and member shards, so no task holds a whole one. Pairs are formed only inside the
    kernel, which receives one block and one shard and reduces them to a few rows per probe.
    """
    blocks, shards = _plan_cell_splits(cell_sizes, task_slots(probes.sparkSession))
    tiles = blocks * shards
    n_rows = (np.array(cell_sizes) * np.column_stack([shards, blocks])).sum()
    n_tasks = math.ceil(n_rows / (TILE_PROBES + TILE_MEMBERS))
    tile_offset = cell_lookup_sql(tiles.cumsum() - tiles)
    n_blocks = cell_lookup_sql(blocks)
    n_shards = cell_lookup_sql(shards)

    def group_by_tile(rows: DataFrame, block_expr: str, shard_expr: str) -> GroupedData:
        cell_df = rows if "cell" in rows.columns else rows.withColumn("cell", F.lit(0))
        replicated_df = cell_df.selectExpr(
            "*", f"{block_expr} AS _block", f"{shard_expr} AS _shard"
        )
        tile_expr = f"int({tile_offset} + _block * {n_shards} + _shard) AS tile"
        # Re-alias the columns to avoid ambiguous references when both sides come from the same DataFrame.
        columns = (f"`{name}` AS `{name}`" for name in cell_df.columns)
        return by_number(
            replicated_df.selectExpr(tile_expr, *columns),
            "tile",
            int(tiles.sum()),
            at_least=n_tasks,
        )

    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def process_tile(tile_probes: pa.Table, tile_members: pa.Table) -> pa.Table:
        if not tile_probes.num_rows or not tile_members.num_rows:
            return arrow_schema.empty_table()
        return kernel(tile_probes, tile_members).cast(arrow_schema)

    probe_tiles = group_by_tile(
        probes,
        f"pmod(xxhash64(id), {n_blocks})",
        f"explode(sequence(0, {n_shards} - 1))",
    )
    member_tiles = group_by_tile(
        members,
        f"explode(sequence(0, {n_blocks} - 1))",
        f"pmod(xxhash64(id), {n_shards})",
    )
    return probe_tiles.cogroup(member_tiles).applyInArrow(process_tile, result_type)


def _plan_cell_splits(
    cell_sizes: Sequence[tuple[int, int]], n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-cell block and shard counts that bound the tile size, increased if cores would otherwise idle."""
    n_probes, n_members = np.array(cell_sizes, dtype=float).T
    n_pairs = n_probes * n_members
    blocks = np.ceil(n_probes / TILE_PROBES).clip(1)
    shards = np.ceil(n_members / TILE_MEMBERS).clip(1)
    target_tiles = n_pairs / max(n_pairs.sum() / n_slots, _MIN_TILE_PAIRS)
    shards = np.where(
        n_members > _LOPSIDED * n_probes,
        np.maximum(shards, np.rint(target_tiles / blocks)),
        shards,
    )
    return np.maximum(blocks, np.rint(target_tiles / shards)), shards


def pack_cells(
    rows: DataFrame,
    cell_sizes: Sequence[int],
    n_rows: int,
    pack: Callable[[pa.Table], Pack] = lambda group: [group],
) -> DataFrame:
    """Serialize consecutive cells into packs of about ``n_rows`` rows, splitting larger cells by a hash of ``id``."""
    sizes = np.array(cell_sizes)
    offset_expr = (
        f"pmod(xxhash64(id), {cell_lookup_sql(np.where(sizes > n_rows, sizes, 1))})"
    )
    with_pack_ids = rows.selectExpr(
        "*",
        f"int(({cell_lookup_sql(sizes.cumsum() - sizes)} + {offset_expr}) DIV {n_rows}) AS pack",
    )

    def serialize_group(group: pa.Table) -> pa.Table:
        return pa.table(
            {
                "pack": group["pack"][:1],
                "tables": [[_serialize_table(table) for table in pack(group)]],
            }
        )

    groups = by_number(
        with_pack_ids, "pack", math.ceil(sizes.sum() / n_rows), alone=True
    )
    return materialize(
        groups.applyInArrow(serialize_group, "pack int, tables array<binary>")
    )


def pack_batches(rows: DataFrame) -> DataFrame:
    """Serialize each Arrow batch as one shard. Like :func:`pack_cells`, for rows that can be grouped arbitrarily."""

    def serialize_batch(batch: pa.RecordBatch) -> dict:
        return {"tables": [[_serialize_table(pa.table(batch))]]}

    return materialize(map_batches(rows, serialize_batch, "tables array<binary>"))


def map_packs(
    packs: DataFrame, kernel: Callable[[Pack], pa.Table], schema: str
) -> DataFrame:
    """Deserialize each pack and apply ``kernel`` to produce the output rows."""
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tables in (tables for batch in batches for tables in batch["tables"]):
            yield from kernel(_deserialize_tables(tables)).cast(
                arrow_schema
            ).to_batches()

    return packs.mapInArrow(process_partition, result_type)


def map_block_shard_pairs(
    blocks: DataFrame,
    shards: DataFrame,
    n_shard_partitions: int,
    kernel: SweepKernel,
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to compare each block with all shards, both from :func:`pack_cells`, without a shuffle.

    The shards are coalesced into ``n_shard_partitions``. Each task holds one block and streams one shard
    partition from storage, so shards are never rewritten, regardless of the number of blocks.
    """
    coalesced_shards = shards.selectExpr("tables AS shard").coalesce(n_shard_partitions)
    return _apply_kernel_per_block(
        coalesced_shards.crossJoin(blocks.hint("shuffle_replicate_nl")), kernel, schema
    )


def map_broadcast_blocks(
    blocks: DataFrame, shards: DataFrame, kernel: SweepKernel, schema: str
) -> DataFrame:
    """Like :func:`map_block_shard_pairs`, but stream any number of blocks against ``shards`` that fit in one task."""
    with_pack_ids = blocks.selectExpr("monotonically_increasing_id() AS pack", "tables")
    coalesced_shards = shards.selectExpr("tables AS shard").coalesce(1)
    return _apply_kernel_per_block(
        with_pack_ids.crossJoin(coalesced_shards.hint("shuffle_replicate_nl")),
        kernel,
        schema,
    )


def _apply_kernel_per_block(
    pairs_df: DataFrame, kernel: SweepKernel, schema: str
) -> DataFrame:
    """Apply ``kernel`` to consecutive rows with the same ``pack``, each pairing its ``tables`` with one ``shard``."""
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows))
        for _, block_pairs in groupby(pairs, lambda pair: pair["pack"][0].as_py()):
            first = next(block_pairs)
            shards = (
                _deserialize_tables(pair["shard"][0])
                for pair in chain([first], block_pairs)
            )
            yield from kernel(_deserialize_tables(first["tables"][0]), shards).cast(
                arrow_schema
            ).to_batches(TILE_MEMBERS)

    return pairs_df.mapInArrow(process_partition, result_type)


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def _deserialize_tables(tables: pa.ListScalar) -> Pack:
    return [pa.ipc.open_stream(table.as_buffer()).read_all() for table in tables.values]


def sum_over_batches(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    max_tasks: float = math.inf,
) -> np.ndarray:
    """Sum the arrays of a fixed ``shape`` that ``kernel`` computes from each batch of rows.

    Each task sums its own batches, and the partial sums are combined by tree aggregation, so the amount
    collected to the driver depends on ``shape`` and not on the size of the data or the cluster.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                total += kernel(batch)
        yield pa.record_batch({"total": [total.tobytes()]})

    def sum_partials(partials: pa.Table) -> np.ndarray:
        return sum(
            (
                np.frombuffer(total.as_buffer()).reshape(shape)
                for total in partials["total"]
            ),
            np.zeros(shape),
        )

    n_partials = min(task_slots(rows.sparkSession), max_tasks)
    partials = rows.coalesce(n_partials).mapInArrow(sum_partition, "total binary")
    fan_in = max(_MERGE_BYTES // max(8 * math.prod(shape), 1), _MIN_FAN_IN)
    while n_partials > fan_in:
        n_partials = math.ceil(n_partials / fan_in)
        groups = by_number(
            partials.withColumn("branch", F.spark_partition_id() % n_partials),
            "branch",
            n_partials,
        )
        partials = groups.applyInArrow(
            lambda group: pa.table({"total": [sum_partials(group).tobytes()]}),
            "total binary",
        )
    return sum_partials(partials.toArrow())


@contextmanager
def shared_model(spark: SparkSession, model: object) -> Iterator[Broadcast]:
    """Broadcast fixed-size model parameters for jobs run inside the context, and destroy the broadcast on exit."""
    broadcast_model = spark.sparkContext.broadcast(model)
    try:
        yield broadcast_model
    finally:
        broadcast_model.destroy()
