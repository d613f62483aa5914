"""Exact grid-based DBSCAN (after Gan and Tao, 2015), for several radii at once.

In real data most points are close to most others, so neighbour pairs must never be enumerated. Space is
partitioned into boxes with diagonal ``eps``. A box with at least ``min_points`` points is *dense*: its points
are all core points of one cluster, with no distance computation needed. Three small steps remain:

1. count the neighbours of the few points outside dense boxes;
2. link the core points among them, and one representative per dense box, into connected components;
3. compare the points outside the largest component with nearby points of other components, to find
   the links that the representatives missed and the clusters adjacent to border points.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.hashing import fingerprint
from starsift.operators.clustering.components import (
    connected_components,
    union_components,
)
from starsift.operators.clustering.points import NOISE, Points
from starsift.operators.joins import broadcast_if_small, skew_join
from starsift.operators.linalg.blocks import TileKernel, map_tiles, rows_per_cell
from starsift.operators.linalg.matrices import as_rows
from starsift.operators.neighbours.selection import ROUNDING_TOLERANCE
from starsift.operators.ranking import first_per_group, with_position
from starsift.workspace import run_concurrently, materialize

# The spatial index buckets points into regions of width eps along this many leading axes.
_INDEXED_AXES = 3
# Regions are hash-partitioned into cells of about this many points; a single cell is compared in one pass.
CELL_POINTS = 16_384
MAX_CELLS = 1024
# Stop splitting a group once it has at most this many members, or this many pairs with nearby probes.
_LEAF_MEMBERS, _LEAF_PAIRS = 512, 1 << 16

# A link from node a, which may be a border point, to core node b.
_LINKS_SCHEMA = "a bigint, b bigint, is_core boolean"


def dbscan(points: Points, radii: Sequence[float], min_points: int) -> DataFrame:
    """Return ``(eps, point, vector, weight, cluster, is_core)`` for each radius and distinct point.

    Clusters are numbered from 0 in order of their lowest core point id. Border points are assigned to
    the lowest-numbered reachable cluster, and noise is labelled -1.
    """
    if not radii or min(radii) <= 0:
        raise ValueError(f"Expected one or more positive radii, not {radii}.")
    grid = _Grid([float(eps) for eps in radii], points.n_distinct, points.width)
    indexed = grid.place(points.distinct, min_points)

    neighbour_weights = grid.compare(
        _explode_neighbour_cells(indexed.filter("NOT dense")),
        indexed,
        _sum_neighbour_weights,
        "node bigint, weight bigint",
    )
    core_flags = neighbour_weights.groupBy("node").agg(
        F.expr(f"sum(weight) >= {min_points:d} AS crowded")
    )
    flagged = grid.attach(indexed, core_flags, "node").selectExpr(
        "* EXCEPT (crowded)", "dense OR crowded AS is_core"
    )
    flagged = materialize(flagged)

    # With a single cell per radius, comparing all points at once is cheaper than steps 2 and 3.
    probes = _explode_neighbour_cells(flagged)
    if grid.cells_per_radius > 1:
        representatives = flagged.filter("is_core AND leads")
        flagged = materialize(
            grid.merge_nodes(
                flagged,
                grid.compare(
                    _explode_neighbour_cells(representatives),
                    representatives,
                    _find_tile_links,
                    _LINKS_SCHEMA,
                ),
            )
        )
        probes = _cross_component_probes(flagged)
    links = materialize(
        grid.compare(probes, flagged.filter("is_core"), _find_tile_links, _LINKS_SCHEMA)
    )
    return grid.number_clusters(flagged, links)


@dataclass(frozen=True)
class _Grid:
    """Spatial partitioning of the points. A ``node`` is a set of points known to share a cluster."""

    radii: list[float]
    n_points: int
    n_axes: int

    @property
    def cells_per_radius(self) -> int:
        return min(max(math.ceil(self.n_points / CELL_POINTS), 1), MAX_CELLS)

    @property
    def n_rows(self) -> int:
        return self.n_points * len(self.radii)

    def place(self, distinct_points: DataFrame, min_points: int) -> DataFrame:
        """Return one row per point and radius, with its ``node``, ``cell`` and neighbouring cells (``around``)."""
        axes = range(min(self.n_axes, _INDEXED_AXES))

        # Regions are slightly wider and boxes slightly narrower than needed, to guard against rounding error.
        def build_cell_sql(offsets: Sequence[int]) -> str:
            region_sql = "".join(
                f", floor(vector[{axis}] / eps / 1.000001D) + {offset}"
                for axis, offset in zip(axes, offsets)
            )
            return f"radius * {self.cells_per_radius} + pmod(hash(radius{region_sql}), {self.cells_per_radius})"

        box_coords_sql = f"transform(vector, x -> floor(x / eps * {math.sqrt(self.n_axes) * 1.000001!r}D))"
        radii = F.posexplode(F.lit(self.radii)).alias("radius", "eps")
        per_radius = distinct_points.selectExpr(
            "point", "first_id AS id", "vector", "weight"
        ).select("*", radii)
        with_box = per_radius.withColumn(
            "box", fingerprint(F.expr(f"(radius, {box_coords_sql})"))
        )
        box_stats = with_box.groupBy("box").agg(
            F.expr("sum(weight) AS total"), F.expr("min(id) AS leader")
        )
        return materialize(
            self.attach(
                with_box, box_stats.filter(f"total >= {min_points:d}"), "box"
            ).selectExpr(
                "* EXCEPT (box, radius, total, leader)",
                "leader IS NOT NULL AS dense",
                "nvl(leader, id) = id AS leads",
                "xxhash64(radius, nvl(leader, id)) AS node",
                f"{build_cell_sql([0] * len(axes))} AS cell",
                f"array_distinct(array({', '.join(map(build_cell_sql, product((-1, 0, 1), repeat=len(axes))))})) AS around",
            )
        )

    def attach(self, df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
        """Left-join a lookup table that has at most one row per point and radius."""
        return skew_join(df, lookup, join_key, "id", "left", lookup_rows=self.n_rows)

    def compare(
        self, probes: DataFrame, members: DataFrame, kernel: TileKernel, schema: str
    ) -> DataFrame:
        """Run ``kernel`` on the probes and members of each cell."""
        sides = [side.drop("point", "around") for side in (probes, members)]
        n_cells = self.cells_per_radius * len(self.radii)
        cell_sizes = [[self.n_points] * n_cells] * 2
        if self.cells_per_radius > 1:
            cell_sizes = run_concurrently(
                members.sparkSession,
                *(partial(rows_per_cell, side, n_cells) for side in sides),
            )
        return map_tiles(*sides, list(zip(*cell_sizes)), kernel, schema)

    def merge_nodes(self, points: DataFrame, links: DataFrame) -> DataFrame:
        """Replace each ``node`` with its connected component in the graph of links between core points."""
        components = connected_components(links.filter("is_core").select("a", "b"))
        merged = self.attach(points, components, "node")
        return merged.selectExpr(
            "* EXCEPT (node, component)", "nvl(component, node) AS node"
        )

    def number_clusters(self, points: DataFrame, links: DataFrame) -> DataFrame:
        """Assign the final cluster labels, given links that complete the components and connect border points to them."""
        core_nodes = (
            points.filter("is_core").groupBy("eps", "node").agg(F.expr("min(id) AS id"))
        )
        merged = self.merge_nodes(core_nodes.selectExpr("*", "node AS b"), links)
        min_ids = merged.groupBy("eps", "node").agg(F.expr("min(id) AS id"))
        ranked = with_position(
            min_ids, ["id"], within=["eps"], group_rows=self.n_points
        )
        labelled = self.attach(
            merged, ranked.selectExpr("node", "int(position - 1) AS cluster"), "node"
        )
        core_clusters = materialize(labelled.select("b", "cluster"))
        border_links = links.filter("NOT is_core").join(
            broadcast_if_small(core_clusters, self.n_rows), "b"
        )
        clusters = core_clusters.union(border_links.groupBy("a").min("cluster")).toDF(
            "node", "cluster"
        )
        return self.attach(points, clusters, "node").selectExpr(
            "eps",
            "point",
            "vector",
            "weight",
            f"nvl(cluster, {NOISE}) AS cluster",
            "is_core",
        )


def _explode_neighbour_cells(points: DataFrame) -> DataFrame:
    return points.withColumn("cell", F.explode("around"))


def _cross_component_probes(points: DataFrame) -> DataFrame:
    """Return the (point, cell) probes that can still produce a new link.

    If two neighbours are in different components, at least one is outside the largest component.
    That point only needs to probe cells containing core points of a component other than its own.
    """
    core_points = points.filter("is_core")
    largest_components = first_per_group(
        core_points.groupBy("eps", "node").count(), ["eps"], [F.desc("count"), "node"]
    )
    uniform_cells = core_points.groupBy("cell").agg(
        F.expr("if(min(node) = max(node), min(node), NULL) AS node")
    )
    # Both tables are small enough to broadcast: one row per radius and one per cell, respectively.
    outside_largest = points.join(F.broadcast(largest_components), "node", "left_anti")
    return materialize(
        _explode_neighbour_cells(outside_largest).join(
            F.broadcast(uniform_cells), ["cell", "node"], "left_anti"
        )
    )


def _iter_neighbour_masks(
    probes: pa.Table, members: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield probe indices, member indices and a mask of pairs within ``eps``; borderline pairs use exact distances."""
    probe_vectors = as_rows(probes["vector"])
    member_vectors = as_rows(members["vector"])
    eps = probes["eps"][0].as_py()
    for probe_group, member_group in _iter_candidate_groups(
        probe_vectors.values, member_vectors.values, eps * 1.000001
    ):
        left = probe_vectors.take(probe_group)
        right = member_vectors.take(member_group)
        for rows, columns, neg_sq_dist in left.negated_squared_distances(right):
            tolerance = ROUNDING_TOLERANCE * (left.squared_lengths[rows].max() + eps**2)
            within_eps = neg_sq_dist >= -(eps**2) - tolerance
            is_borderline = within_eps & (neg_sq_dist < tolerance - eps**2)
            if is_borderline.any():
                probe_idx, member_idx = np.nonzero(is_borderline)
                within_eps[probe_idx, member_idx] = (
                    left.distances(
                        probe_idx + rows.start, right, member_idx + columns.start
                    )
                    <= eps
                )
            yield probe_group[rows], member_group[columns], within_eps


def _iter_candidate_groups(
    probes: np.ndarray, members: np.ndarray, radius: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(probe indices, member indices)`` for compact member groups and the probes within ``radius`` of their bounding box.

    A cell mixes unrelated regions, and a region is narrow only along the indexed axes. Recursively splitting
    the members along their highest-variance axis, as in a k-d tree, prunes probes that are distant for either reason.
    """
    stack = [(np.arange(len(probes)), np.arange(len(members)))]
    while stack:
        probe_group, member_group = stack.pop()
        probe_vectors = probes[probe_group]
        member_vectors = members[member_group]
        probe_group = probe_group[
            np.square(
                probe_vectors
                - probe_vectors.clip(
                    member_vectors.min(axis=0), member_vectors.max(axis=0)
                )
            ).sum(axis=1)
            <= radius**2
        ]
        if (
            len(member_group) > _LEAF_MEMBERS
            and len(probe_group) * len(member_group) > _LEAF_PAIRS
        ):
            order = np.argsort(member_vectors[:, member_vectors.std(axis=0).argmax()])
            stack += [
                (probe_group, half) for half in np.array_split(member_group[order], 2)
            ]
        elif len(probe_group):
            yield probe_group, member_group


def _sum_neighbour_weights(probes: pa.Table, members: pa.Table) -> pa.Table:
    weights = members["weight"].to_numpy().astype(float)
    totals = np.zeros(probes.num_rows)
    for rows, columns, within_eps in _iter_neighbour_masks(probes, members):
        totals[rows] += within_eps @ weights[columns]
    return pa.table({"node": probes["node"], "weight": totals.astype(np.int64)})


def _find_tile_links(probes: pa.Table, members: pa.Table) -> pa.Table:
    """Return a spanning forest of the tile's neighbouring core nodes, plus links from each non-core probe to its few core neighbours."""
    nodes, node_indices = np.unique(
        np.concatenate([probes["node"], members["node"]]), return_inverse=True
    )
    probe_nodes, member_nodes = np.split(node_indices, [probes.num_rows])
    is_core = probes["is_core"].to_numpy()
    roots = np.arange(len(nodes), dtype=np.int32)
    border_links = []
    for rows, columns, edge_mask in _iter_neighbour_masks(probes, members):
        a = probe_nodes[rows]
        b = member_nodes[columns]
        is_border = ~is_core[rows]
        probe_idx, member_idx = np.nonzero(edge_mask[is_border])
        border_links.append(np.column_stack([a[is_border][probe_idx], b[member_idx]]))
        edge_mask[is_border] = False
        # Each iteration unions one edge per probe and per member, until no edge connects two components.
        while (edge_mask := edge_mask & (roots[a, None] != roots[b])).any():
            probe_idx = np.flatnonzero(edge_mask.any(axis=1))
            member_idx = np.flatnonzero(edge_mask.any(axis=0))
            roots = union_components(
                roots, a[probe_idx], b[edge_mask[probe_idx].argmax(axis=1)]
            )
            roots = union_components(
                roots, a[edge_mask[:, member_idx].argmax(axis=0)], b[member_idx]
            )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    links = nodes[
        np.vstack([np.column_stack([non_roots, roots[non_roots]]), *border_links])
    ]
    return pa.table(
        {
            "a": links[:, 0],
            "b": links[:, 1],
            "is_core": np.arange(len(links)) < len(non_roots),
        }
    )
