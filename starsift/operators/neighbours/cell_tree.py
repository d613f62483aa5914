"""Branch-and-bound nearest-neighbour search over a tree of cells.

Indexed vectors (members) are clustered into cells of a few thousand. Consecutive cells are grouped
into parent nodes up to a root, and within a task each cell is split into small leaves. Every node,
cell and leaf has an *envelope*: the elementwise maximum of its per-vector envelopes, from which a
:class:`VectorGeometry` computes a bound on the best score of any vector inside it.

Each query vector (probe) first searches its own cell, and its k-th best score there becomes its pruning
threshold (the ``bar`` column). It then searches only the cells and leaves whose bound meets that threshold.
Nearly all of them may qualify, so exact search does not shuffle probes to cells. Instead, each task scans
the stored cells and keeps a running top-k for its probes. Poor pruning therefore costs comparisons, but
no extra memory or disk. If most members are also probes, the stored cells are reused as probe blocks, so
each vector is packed only once.

Approximate search routes each probe down from the root, one Spark stage per level, to a fixed number
of cells with the best bounds. No level is broadcast or collected, and hot nodes are split into tiles
to handle skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.ordering import score_order
from starsift.operators.linalg.blocks import (
    Pack,
    by_number,
    map_batches,
    map_packs,
    map_tiles,
    pack_cells,
    rows_per_cell,
    schema_ddl,
    map_block_shard_pairs,
)
from starsift.operators.linalg.matrices import Rows, as_rows
from starsift.operators.neighbours.index import (
    VectorIndex,
    build_hit_schema,
    search_tiles,
)
from starsift.operators.neighbours.selection import Pairs, TileSearch
from starsift.operators.neighbours.trials import Trial
from starsift.operators.ranking import top_n_per_group
from starsift.reporting import log_metrics
from starsift.workspace import run_concurrently, materialize, task_slots

# With fewer probes or members than this, brute-force search is cheaper than building the tree.
MIN_PRUNED_ROWS = 32_768
LEAF_ROWS = 64
CELL_ROWS = 2048
FAN_OUT = 256
# Number of cells packed into one row. A task also holds at most roughly this many cells' worth of probes.
_CELLS_PER_PACK = 4
# Score the whole cell at once if, for a sample of probes, more than this fraction of its leaves survive pruning.
_MAX_LEAF_SHARE = 0.1
_SCOUTS = 64
# Prefiltering with coarse bounds only pays off if at most this fraction of a cell's probes pass the filter.
_MAX_ADMITTED_SHARE = 0.4
_PROBE = ("id", "copy_key", "vector")


class VectorGeometry(Protocol):
    """Partitioning and bounding operations that a task needs for one vector type."""

    def placing_cost(self, n_clusters: int) -> int:
        """Return the number of comparisons needed to assign a vector to one of ``n_clusters`` cells or leaves."""

    def leaves(self, members: pa.Table, rows: Rows, n_leaves: int) -> np.ndarray:
        """Assign each member of a cell to a leaf."""

    def outline(self, rows: Rows) -> Rows:
        """Return the envelope of each individual vector."""

    def bounds(self, probes: Rows, envelopes: Rows) -> np.ndarray:
        """Return, for each probe and envelope, a bound on the best score of any vector in the envelope."""

    def rough_bounds(
        self, rows: Rows, leaves: np.ndarray
    ) -> Callable[[Rows], np.ndarray] | None:
        """Return a function that bounds each probe's best score more cheaply than scoring, or None if unavailable."""


class TreeLayout(NamedTuple):
    """Configuration for building a tree over one vector type."""

    # Takes rows ``(id, vector, ...)``, the row count and the cell count; adds ``cell`` and leaf-assignment columns.
    arrange: Callable[[DataFrame, int, int], DataFrame]
    # Limits the cell count, since cell sizes are collected to the driver. Beyond it, cells grow larger instead.
    max_cells: int
    geometry: VectorGeometry


def search_exact(
    index: VectorIndex,
    layout: TreeLayout,
    search: TileSearch,
    external_probes: tuple[DataFrame, int] | None = None,
    comparisons: Accumulator | None = None,
) -> DataFrame:
    """Return candidate hits ``(copy_key, neighbour, score)`` that include the exact top-k for each probe.

    ``external_probes`` is a ``(probes, count)`` pair to use instead of the index's probes. If they have a ``bar``
    column, they need no cell assignment. ``comparisons`` counts comparisons against vectors, centroids and envelopes.
    """
    probes, n_probes = external_probes or (index.probes, index.n_probes)
    kernels = _TreeKernels(layout.geometry, search, LEAF_ROWS, comparisons)
    if min(n_probes, index.n_members) < MIN_PRUNED_ROWS:
        kernels.count(n_probes * index.n_members)
        return search_tiles(
            probes, index.members, [(n_probes, index.n_members)], search
        )
    if external_probes and "bar" not in probes.columns:
        tree = _CellTree.build(index, layout, kernels)
        members, sizes = tree.members, tree.sizes
        probes = tree.with_bars(tree.descend(probes, n_probes, kernels.best_child))
    else:
        members, n_cells = _assign_cells(index, layout, kernels)
        sizes = rows_per_cell(members, n_cells)

    n_slots = task_slots(members.sparkSession)
    shard_rows = _CELLS_PER_PACK * CELL_ROWS
    n_blocks = n_slots * math.ceil(n_probes / shard_rows / n_slots)
    n_stripes = math.ceil(index.n_members / (FAN_OUT * CELL_ROWS))
    schema = build_hit_schema(probes, members, search)
    if not external_probes and 2 * n_probes > index.n_members:
        shards = pack_cells(
            members,
            sizes,
            max(math.ceil(index.n_members / n_blocks), shard_rows // 2),
            kernels.shard,
        )
        return map_block_shard_pairs(
            shards, shards, n_stripes, kernels.sweep_members, schema
        )

    shards = pack_cells(members, sizes, shard_rows, kernels.shard)
    if not external_probes:
        probes = map_packs(
            shards, kernels.askers, f"{schema_ddl(members, *_PROBE)}, bar double"
        )
    blocks = pack_cells(
        probes.selectExpr(*_PROBE, "bar", "0 AS cell"),
        [n_probes],
        math.ceil(n_probes / n_blocks),
    )
    return map_block_shard_pairs(blocks, shards, n_stripes, kernels.sweep, schema)


def search_approximate(
    index: VectorIndex,
    layout: TreeLayout,
    search: TileSearch,
    recalls: Mapping[str, float],
    comparisons: Accumulator | None = None,
) -> DataFrame:
    """Approximate :func:`search_exact` by limiting the cells searched per probe, calibrated with a :class:`Trial`.

    ``recalls`` maps SQL predicates on ``score`` to the target recall for the matching ground-truth hits.
    """
    kernels = _TreeKernels(layout.geometry, search, LEAF_ROWS, comparisons)
    tree, trial = run_concurrently(
        index.members.sparkSession,
        lambda: _CellTree.build(index, layout, kernels),
        lambda: Trial.draw(index.members, index.n_members, search),
    )
    kernels.count(trial.n_probes * index.n_members)

    def select_top_cells(visits: DataFrame, n_visits: int) -> DataFrame:
        return top_n_per_group(
            visits,
            ["copy_key"],
            score_order("cell", search.metric.lowest_wins),
            n_visits,
            "turn",
        )

    cells = tree.members.select("id", "cell")
    _, visits = tree.begin(
        materialize(cells.join(F.broadcast(trial.probes), "id")), trial.n_probes
    )
    cell_ranks = select_top_cells(visits.drop("vector"), len(tree.sizes)).select(
        "copy_key", "cell", "turn"
    )
    true_hits = cells.join(
        F.broadcast(trial.hits.filter("rank > 1").withColumnRenamed("neighbour", "id")),
        "id",
    )
    required_visits = true_hits.join(
        cell_ranks, ["copy_key", "cell"], "left"
    ).selectExpr(
        *(
            f"percentile(nvl(turn, 0), {trial.needed_for(r)!r}D) FILTER (WHERE {cond})"
            for cond, r in recalls.items()
        )
    )
    n_visits = math.ceil(max(count or 1 for count in required_visits.first()))
    log_metrics("Cell tree", cells=len(tree.sizes), visits=n_visits)
    initial_hits, visits = tree.begin(tree.members.filter("asks"), index.n_probes)
    return tree.finish(initial_hits, select_top_cells(visits, n_visits))


def _assign_cells(
    index: VectorIndex, layout: TreeLayout, kernels: _TreeKernels
) -> tuple[DataFrame, int]:
    """Return the members with a ``cell`` column added, and the number of cells."""
    n_cells = min(
        math.ceil(index.n_members / max(CELL_ROWS, 4 * kernels.search.k)),
        layout.max_cells,
    )
    kernels.count(index.n_members * kernels.geometry.placing_cost(n_cells))
    return layout.arrange(index.members, index.n_members, n_cells), n_cells


class _TreeLevel(NamedTuple):
    """One level's envelopes ``(id, vector, cell)``, where ``id`` is in ``[0, n_nodes)`` and ``cell`` is the parent."""

    envelopes: DataFrame
    n_nodes: int

    @classmethod
    def around(
        cls,
        rows: DataFrame,
        n_nodes: int,
        envelope_fn: Callable[[pa.Array], Rows] = as_rows,
    ) -> _TreeLevel:
        """Build one envelope per ``cell``. Batches are pre-aggregated, so a large cell is never loaded in full."""

        def aggregate_batch(batch: pa.RecordBatch) -> dict:
            cells, group_indices = np.unique(
                batch["cell"].to_numpy(), return_inverse=True
            )
            return {
                "id": cells,
                "vector": envelope_fn(batch["vector"]).maxima(group_indices).to_arrow(),
            }

        def merge_envelopes(partials: pa.Table) -> pa.Table:
            merged = as_rows(partials["vector"]).maxima(np.zeros(len(partials), int))
            return pa.table(
                {"id": partials["id"][:1], "vector": merged.to_arrow()}
            ).cast(partials.schema)

        schema = f"id int, {schema_ddl(rows, 'vector')}"
        partial_envelopes = map_batches(
            rows.select("cell", "vector"), aggregate_batch, schema
        )
        envelopes = by_number(partial_envelopes, "id", n_nodes).applyInArrow(
            merge_envelopes, schema
        )
        return cls(
            materialize(envelopes.selectExpr("*", f"int(id DIV {FAN_OUT}) AS cell")),
            n_nodes,
        )


@dataclass(frozen=True)
class _CellTree:
    """A search tree: members with their ``cell``, cell sizes, and levels from the root's children down to the cells."""

    members: DataFrame
    sizes: list[int]
    levels: list[_TreeLevel]
    kernels: _TreeKernels

    @classmethod
    def build(
        cls, index: VectorIndex, layout: TreeLayout, kernels: _TreeKernels
    ) -> _CellTree:
        geometry = kernels.geometry
        metric = kernels.search.metric
        assigned_members, n_cells = _assign_cells(index, layout, kernels)
        members = materialize(assigned_members)
        levels = [
            _TreeLevel.around(
                members, n_cells, lambda vectors: geometry.outline(metric.rows(vectors))
            )
        ]
        while levels[0].n_nodes > FAN_OUT:
            levels.insert(
                0,
                _TreeLevel.around(
                    levels[0].envelopes, math.ceil(levels[0].n_nodes / FAN_OUT)
                ),
            )
        return cls(members, rows_per_cell(members, n_cells), levels, kernels)

    def with_bars(self, probes: DataFrame) -> DataFrame:
        """Add each probe's pruning threshold (``bar``), computed from its assigned ``cell``."""
        members = self.members.drop("copy_key", "asks")
        tiles = self._tile_sizes(probes)
        self.kernels.count(sum(n_probes * size for n_probes, size in tiles))
        schema = f"{schema_ddl(probes, 'copy_key')}, score double"
        return self._barred(
            probes, map_tiles(probes, members, tiles, self.kernels.last_hits, schema)
        )

    def begin(self, probes: DataFrame, n_probes: int) -> tuple[DataFrame, DataFrame]:
        """Return each probe's hits in its assigned ``cell``, and the other cells that may contain better hits."""
        search = self.kernels.search
        lower_is_better = search.metric.lowest_wins
        tiles = self._tile_sizes(probes)
        self.kernels.count(sum(n_cell_probes * size for n_cell_probes, size in tiles))
        hits = search_tiles(probes, self.members, tiles, search)
        group_cols = hits.drop("neighbour", "score").columns
        top_hits = materialize(
            top_n_per_group(
                hits, group_cols, score_order("neighbour", lower_is_better), search.k
            )
        )
        with_thresholds = self._barred(probes, top_hits.filter(f"rank = {search.k}"))
        visits = self.descend(
            with_thresholds, n_probes, self.kernels.children_within_reach
        ).filter("cell != home")
        return top_hits.drop("rank"), visits

    def finish(self, first: DataFrame, visits: DataFrame) -> DataFrame:
        """Search the probe-cell pairs in ``visits`` and union the results with the initial hits in ``first``."""
        members = self.members.drop("copy_key", "asks")
        tiles = self._tile_sizes(visits)
        return first.union(
            map_tiles(
                visits, members, tiles, self.kernels.search_leaves, schema_ddl(first)
            )
        )

    def descend(
        self,
        probes: DataFrame,
        n_probes: int,
        route: Callable[[pa.Table, pa.Table], pa.Table],
    ) -> DataFrame:
        """Traverse the tree, returning a row per probe and ``cell`` selected by ``route``, with its ``score`` bound."""
        schema = (
            f"{schema_ddl(probes)}, children array<struct<cell: int, score: double>>"
        )
        visits = probes
        n_parents = 1
        for level in self.levels:
            probe_counts = (
                rows_per_cell(visits, n_parents) if n_parents > 1 else [n_probes]
            )
            tiles = [(count, min(level.n_nodes, FAN_OUT)) for count in probe_counts]
            routed = materialize(
                map_tiles(visits, level.envelopes, tiles, route, schema)
            )
            visits = routed.selectExpr("* EXCEPT (children)", "inline(children)")
            n_parents = level.n_nodes
        return visits

    def _barred(self, probes: DataFrame, kth_hits: DataFrame) -> DataFrame:
        """Add each probe's ``home`` cell and threshold (``bar``): its worst k-th score, or unbounded if it has none."""
        lower_is_better = self.kernels.search.metric.lowest_wins
        thresholds = kth_hits.groupBy("copy_key").agg(
            (F.max if lower_is_better else F.min)("score").alias("reached")
        )
        unbounded = F.lit(math.inf if lower_is_better else -math.inf)
        return probes.join(thresholds, "copy_key", "left").select(
            "id",
            "copy_key",
            "vector",
            F.col("cell").alias("home"),
            F.coalesce("reached", unbounded).alias("bar"),
        )

    def _tile_sizes(self, visits: DataFrame) -> list[tuple[int, int]]:
        return list(zip(rows_per_cell(visits, len(self.sizes)), self.sizes))


@dataclass(frozen=True)
class _TreeKernels:
    """Executor-side kernels that process the probes routed to a node or cell."""

    geometry: VectorGeometry
    search: TileSearch
    leaf_rows: int
    comparisons: Accumulator | None

    def count(self, n_comparisons: int) -> None:
        if self.comparisons is not None:
            self.comparisons.add(int(n_comparisons))

    def best_child(self, probes: pa.Table, children: pa.Table) -> pa.Table:
        bounds = self._bounds(
            self.search.metric.rows(probes["vector"]), as_rows(children["vector"])
        )
        best = (
            bounds.argmin(axis=1)
            if self.search.metric.lowest_wins
            else bounds.argmax(axis=1)
        )
        return _append_children_column(
            probes, children, bounds, best[:, None] == np.arange(len(children))
        )

    def children_within_reach(self, probes: pa.Table, children: pa.Table) -> pa.Table:
        bounds = self._bounds(
            self.search.metric.rows(probes["vector"]), as_rows(children["vector"])
        )
        return _append_children_column(
            probes,
            children,
            bounds,
            self.search.reaches(bounds, probes["bar"].to_numpy()[:, None]),
        )

    def last_hits(self, probes: pa.Table, members: pa.Table) -> pa.Table:
        """Return the k-th best score for each probe that has at least k hits among ``members``."""
        left, right = (
            self.search.metric.rows(side["vector"]) for side in (probes, members)
        )
        probe, score = self._ends(self.search.rankings(left, right, None))
        return pa.table({"copy_key": probes["copy_key"].take(probe), "score": score})

    def search_leaves(self, probes: pa.Table, members: pa.Table) -> pa.Table:
        """Return the top hits for the probes routed to one cell."""
        search, members = self.search, members.sort_by("id")
        left, right = (search.metric.rows(side["vector"]) for side in (probes, members))
        results = self._in_leaves(
            left, right, *self._leaves(members, right), probes["bar"].to_numpy().copy()
        )
        return search.hits(
            probes, members, [search.merged(parts) for parts in zip(*results)]
        )

    def shard(self, members: pa.Table) -> Pack:
        """Build a shard: the cell envelopes, followed by each cell's members (with ``leaf``) and leaf envelopes."""
        cells = members["cell"].to_numpy()
        cell_envelopes = []
        tables = []
        for cell in np.unique(cells):
            cell_members = members.filter(cells == cell).sort_by("id")
            leaves, leaf_envelopes = self._leaves(
                cell_members, self.search.metric.rows(cell_members["vector"])
            )
            cell_envelopes.append(
                leaf_envelopes.maxima(np.zeros(len(leaf_envelopes), int)).to_arrow()
            )
            tables.append(
                cell_members.select([*_PROBE, "asks"]).append_column("leaf", [leaves])
            )
            tables.append(pa.table({"vector": leaf_envelopes.to_arrow()}))
        return [pa.table({"vector": pa.concat_arrays(cell_envelopes)}), *tables]

    def askers(self, shard: Pack) -> pa.Table:
        """Return the shard members that are probes, each with a threshold (``bar``) computed from its own cell."""
        metric, parts = self.search.metric, []
        for members in shard[1::2]:
            probes = members.filter(members["asks"]).select(_PROBE)
            thresholds = np.full(len(probes), np.inf if metric.lowest_wins else -np.inf)
            if len(probes):
                self.count(len(probes) * len(members))
                left, right = (
                    metric.rows(side["vector"]) for side in (probes, members)
                )
                np.put(thresholds, *self._ends(self.search.rankings(left, right, None)))
            parts.append(probes.append_column("bar", [thresholds]))
        return pa.concat_tables(parts)

    def sweep_members(self, shard: Pack, shards: Iterator[Pack]) -> pa.Table:
        """Run :meth:`sweep` on the probes that :meth:`askers` extracts from ``shard``."""
        return self.sweep([self.askers(shard).combine_chunks()], shards)

    def sweep(self, block: Pack, shards: Iterator[Pack]) -> pa.Table:
        """Scan ``shards`` for a probe block's top hits, tightening thresholds whenever hits are trimmed to top-k."""
        search, (probes,) = self.search, block
        if not len(probes):
            return search.hits(probes, probes, [])
        left = search.metric.rows(probes["vector"])
        thresholds = probes["bar"].to_numpy().copy()
        results, ids, n_ids, n_unmerged = [], [], 0, 0
        for cell_envelopes, *tables in shards:
            cell_bounds = self._bounds(left, as_rows(cell_envelopes["vector"])).T
            for bounds, members, envelopes in zip(
                cell_bounds, tables[::2], tables[1::2]
            ):
                active_idx = np.flatnonzero(search.reaches(bounds, thresholds))
                for rankings in self._in_cell(
                    left, active_idx, members, as_rows(envelopes["vector"]), thresholds
                ):
                    hit_ids, rankings = _reindex_members(
                        members["id"].combine_chunks(), rankings
                    )
                    results.append(
                        [
                            (active_idx[probe], n_ids + member, score)
                            for probe, member, score in rankings
                        ]
                    )
                    ids.append(hit_ids)
                    n_ids, n_unmerged = n_ids + len(hit_ids), n_unmerged + len(
                        rankings[0][0]
                    )
                if 2 * n_unmerged > search.k * len(left):
                    hit_ids, top_k = self._best(ids, results)
                    results, ids, n_ids, n_unmerged = (
                        [top_k],
                        [hit_ids],
                        len(hit_ids),
                        0,
                    )
                    np.put(thresholds, *self._ends(top_k))
        hit_ids, top_k = self._best(ids, results) if results else (pa.nulls(0), [])
        return search.hits(probes, pa.table({"id": hit_ids}), top_k)

    def _in_cell(
        self,
        left: Rows,
        active_idx: np.ndarray,
        members: pa.Table,
        envelopes: Rows,
        thresholds: np.ndarray,
    ) -> list[list[Pairs]]:
        if not len(active_idx):
            return []
        search = self.search
        sample = active_idx[:: math.ceil(len(active_idx) / _SCOUTS)]
        unpruned_fraction = search.reaches(
            self._bounds(left.take(sample), envelopes), thresholds[sample, None]
        ).mean()
        left = left if len(active_idx) == len(left) else left.take(active_idx)
        right = search.metric.rows(members["vector"])
        if unpruned_fraction > _MAX_LEAF_SHARE:
            self.count(len(left) * len(right))
            return self._in_whole(
                left, right, members["leaf"].to_numpy(), thresholds[active_idx]
            )
        return self._in_leaves(
            left, right, members["leaf"].to_numpy(), envelopes, thresholds[active_idx]
        )

    def _in_whole(
        self, left: Rows, right: Rows, leaves: np.ndarray, thresholds: np.ndarray
    ) -> list[list[Pairs]]:
        """Score a whole cell, prefiltering large probe batches with coarse bounds if that prunes most probes."""
        search = self.search
        sample = np.arange(0, len(left), math.ceil(len(left) / _SCOUTS))
        bound_fn = (
            self.geometry.rough_bounds(right, leaves)
            if len(left) > 8 * _SCOUTS
            else None
        )
        if (
            bound_fn is None
            or search.reaches(bound_fn(left.take(sample)), thresholds[sample]).mean()
            > _MAX_ADMITTED_SHARE
        ):
            return [search.rankings(left, right, thresholds)]
        active_idx = np.flatnonzero(search.reaches(bound_fn(left), thresholds))
        if not len(active_idx):
            return []
        rankings = search.rankings(left.take(active_idx), right, thresholds[active_idx])
        return [
            [(active_idx[probe], member, score) for probe, member, score in rankings]
        ]

    def _leaves(self, members: pa.Table, rows: Rows) -> tuple[np.ndarray, Rows]:
        """Return the leaf assignment for each member of a cell, and the leaf envelopes."""
        n_leaves = math.ceil(len(rows) / self.leaf_rows)
        _, leaves = np.unique(
            self.geometry.leaves(members, rows, n_leaves), return_inverse=True
        )
        self.count(len(rows) * self.geometry.placing_cost(n_leaves))
        return leaves, self.geometry.outline(rows).maxima(leaves)

    def _in_leaves(
        self,
        left: Rows,
        right: Rows,
        leaves: np.ndarray,
        envelopes: Rows,
        thresholds: np.ndarray,
    ) -> list[list[Pairs]]:
        """Score each probe's unpruned leaves. A leaf that yields k hits tightens the probe's threshold in place."""
        search, results = self.search, []
        for leaf, bounds in enumerate(self._bounds(left, envelopes).T):
            active_idx, member_idx = np.flatnonzero(
                search.reaches(bounds, thresholds)
            ), np.flatnonzero(leaves == leaf)
            if not len(active_idx):
                continue
            self.count(len(active_idx) * len(member_idx))
            rankings = search.rankings(
                left.take(active_idx), right.take(member_idx), thresholds[active_idx]
            )
            results.append(
                [
                    (active_idx[probe], member_idx[member], score)
                    for probe, member, score in rankings
                ]
            )
            np.put(thresholds, *self._ends(results[-1]))
        return results

    def _best(
        self, ids: list[pa.Array], results: list[list[Pairs]]
    ) -> tuple[pa.Array, list[Pairs]]:
        """Merge partial rankings that index into the concatenated ``ids``; return the remaining ids and the top-k."""
        combined = [tuple(map(np.concatenate, zip(*parts))) for parts in zip(*results)]
        sorted_ids, rankings = _reindex_members(pa.concat_arrays(ids), combined)
        return _reindex_members(
            sorted_ids, [self.search.merged([pairs]) for pairs in rankings]
        )

    def _ends(self, rankings: list[Pairs]) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the probes that have k hits, and the k-th score of each."""
        probe, _, score = rankings[-1]
        kth_idx = np.flatnonzero(
            np.arange(len(probe)) - np.searchsorted(probe, probe) == self.search.k - 1
        )
        return probe[kth_idx], score[kth_idx]

    def _bounds(self, probes: Rows, envelopes: Rows) -> np.ndarray:
        self.count(len(probes) * len(envelopes))
        return self.geometry.bounds(probes, envelopes)


def _reindex_members(
    ids: pa.Array, rankings: list[Pairs]
) -> tuple[pa.Array, list[Pairs]]:
    """Keep only the ids referenced by ``rankings`` and reindex those members in id order, so ties break by id."""
    hit_idx = np.flatnonzero(
        np.bincount(np.concatenate([member for _, member, _ in rankings]))
    )
    sorted_idx = hit_idx[pc.sort_indices(ids.take(hit_idx)).to_numpy()]
    index_map = np.zeros(len(ids), int)
    index_map[sorted_idx] = np.arange(len(hit_idx))
    return ids.take(sorted_idx), [
        (probe, index_map[member], score) for probe, member, score in rankings
    ]


def _append_children_column(
    probes: pa.Table, children: pa.Table, bounds: np.ndarray, mask: np.ndarray
) -> pa.Table:
    counts = mask.sum(axis=1)
    cells = children["id"].to_numpy()[np.nonzero(mask)[1]]
    entries = pa.StructArray.from_arrays([cells, bounds[mask]], ["cell", "score"])
    table = probes.select(
        [name for name in probes.column_names if name not in ("tile", "cell", "score")]
    )
    return table.append_column(
        "children", pa.ListArray.from_arrays([0, *counts.cumsum()], entries)
    ).filter(counts > 0)
