"""The materialized candidate index and tiled comparison shared by searches over packed vectors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.functions.hashing import fingerprint
from starsift.operators.linalg.blocks import map_batches, map_tiles
from starsift.operators.neighbours.copies import DuplicateGroups, IdFilter
from starsift.operators.neighbours.selection import MultiMetricSearch, TileSearch
from starsift.workspace import mark_materialized, is_materialized, materialize_measured

# With at most this many queries and at least this many candidates, send the queries to every task to avoid a shuffle.
MAX_SCANNING_PROBES = 1024
MIN_SCANNED_MEMBERS = 32_768


@dataclass(frozen=True)
class VectorIndex:
    """The materialized ``(id, vector, copy_key, asks)`` candidates of a search, with duplicates collapsed."""

    copies: DuplicateGroups
    members: DataFrame
    n_probes: int
    n_members: int

    @classmethod
    def build(
        cls, vectors: DataFrame, k: int, query_ids: IdFilter = None
    ) -> VectorIndex:
        """Index ``(id, vector)`` rows to find ``k`` neighbours of every id, or of ``query_ids`` if given."""
        keyed = vectors.select("id", "vector", fingerprint("vector").alias("copy_key"))
        groups = DuplicateGroups.collapse(
            mark_materialized(keyed) if is_materialized(vectors) else keyed,
            k,
            query_ids,
            bulky=True,
        )
        if groups.in_place:
            return cls(
                groups,
                groups.candidates,
                *groups.candidates.selectExpr("count_if(asks)", "count(*)").first(),
            )
        candidates, counts = materialize_measured(
            groups.candidates, n_probes=F.count_if("asks"), n_members=F.count("*")
        )
        return cls(groups, candidates, **counts)

    @property
    def probes(self) -> DataFrame:
        """The query rows: one representative of each duplicate group whose neighbours were requested."""
        return self.members.where("asks")

    @property
    def size(self) -> tuple[int, int]:
        return self.n_probes, self.n_members


def search_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    cell_sizes: Sequence[tuple[int, int]],
    search: TileSearch | MultiMetricSearch,
) -> DataFrame:
    """Return each query's top ``(copy_key, neighbour, score)`` hits per tile of its cell, plus any extra columns."""
    candidates, schema = candidates.drop("copy_key", "asks"), build_hit_schema(
        queries, candidates, search
    )
    (n_queries, n_candidates), *other_cells = cell_sizes
    if (
        other_cells
        or not 0 < n_queries <= MAX_SCANNING_PROBES
        or n_candidates < MIN_SCANNED_MEMBERS
    ):
        return map_tiles(queries, candidates, cell_sizes, search, schema)
    query_table = queries.toArrow()
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def search_batch(batch: pa.RecordBatch) -> dict:
        hits = search(query_table, pa.table(batch)).cast(arrow_schema)
        return {name: hits[name].combine_chunks() for name in hits.column_names}

    return map_batches(candidates, search_batch, schema)


def build_hit_schema(
    queries: DataFrame, candidates: DataFrame, search: TileSearch | MultiMetricSearch
) -> str:
    """Return the DDL schema of the hits that ``search`` produces for these queries and candidates."""
    key_type = queries.schema["copy_key"].dataType.simpleString()
    id_type = candidates.schema["id"].dataType.simpleString()
    return ", ".join(
        [
            f"copy_key {key_type}",
            f"neighbour {id_type}",
            "score double",
            *search.further_columns,
        ]
    )
