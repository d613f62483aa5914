"""Exact Ward hierarchical clustering of low-dimensional points, computed in distributed rounds.

Reciprocal nearest neighbours can be merged in any order without changing the hierarchy
(Murtagh, 1983). Each round partitions the space into boxes. A task receives one box plus a halo of
nearby clusters, and merges the reciprocal pairs in the box whose cost is provably lower than any merge
outside the halo. The boxes move and decrease in number from round to round until one cluster remains.
Partitioning only distributes the work: the hierarchy is exact for any choice of boxes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.ordering import random_sort_key
from starsift.operators.clustering.components import (
    connected_components,
    union_components,
)
from starsift.operators.clustering.points import Points
from starsift.operators.linalg.blocks import map_batches
from starsift.operators.linalg.matrices import to_list_array, as_rows, iter_slices
from starsift.workspace import materialize, materialize_measured

CLUSTERS_PER_BOX = 1024
# Limits the size of the box metadata sent to every task and of the sample used to compute box boundaries.
MAX_BOXES = 16_384
_SAMPLE_PER_BOX = 16
# Caps a box, including its halo, at this multiple of the average clusters per box, unless rounds stall.
_GHOST_FACTOR = 6
# Widen the halo after a round that merges less than this fraction of the clusters.
_STALL_THRESHOLD = 0.1
_PAIRS_AT_ONCE = 1 << 16

# A cluster's node is the ID of one of its points, and its height is the cost of the merge that created it.
_CLUSTER_SCHEMA = "node bigint, vector array<double>, weight bigint, height double"


def ward_cuts(
    points: Points, cluster_counts: Sequence[int]
) -> tuple[list[int], DataFrame]:
    """Return the feasible cluster counts in ascending order and the points with their ``labels`` for each count."""
    counts = sorted(k for k in set(cluster_counts) if k <= points.n_distinct)
    if not counts:
        return [], points.distinct.withColumn("labels", F.array().cast("array<int>"))
    leaves = materialize(
        points.distinct.orderBy("point").withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    merges = _compute_merges(
        leaves.selectExpr("node", "vector", "weight", "0D AS height"), points.n_distinct
    )

    # The merges form a spanning tree over the points. Removing the highest-cost edges gives the finest cut.
    top_merges = merges.orderBy(F.desc("height"), F.desc("weight"), "node").take(
        max(counts) - 1
    )
    remaining_merges = merges.filter(
        ~F.col("node").isin([merge.node for merge in top_merges])
    )
    components = connected_components(
        remaining_merges.selectExpr("node AS a", "absorber AS b")
    )
    assignments = leaves.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    if not top_merges:
        return counts, materialize(assignments.withColumn("labels", F.array(F.lit(0))))

    endpoints = [node for merge in top_merges for node in (merge.absorber, merge.node)]
    component_by_node = dict(components.filter(F.col("node").isin(endpoints)).collect())
    component_ids = list(
        dict.fromkeys(component_by_node.get(node, node) for node in endpoints)
    )
    edges = np.array(
        [component_ids.index(component_by_node.get(node, node)) for node in endpoints]
    ).reshape(-1, 2)
    cuts = [
        np.unique(
            union_components(np.arange(len(component_ids)), *edges[k - 1 :].T),
            return_inverse=True,
        )[1]
        for k in counts
    ]
    labels = pa.table(
        {
            "component": component_ids,
            "labels": to_list_array(np.column_stack(cuts).astype(np.int32)),
        }
    )
    return counts, materialize(
        assignments.join(
            F.broadcast(leaves.sparkSession.createDataFrame(labels)), "component"
        )
    )


def _compute_merges(clusters: DataFrame, n_clusters: int) -> DataFrame:
    """Return one row per merge: the absorbed ``node``, its ``absorber``, and the merged ``weight`` and ``height``."""
    merges_by_round = [clusters.withColumn("absorber", F.col("node")).limit(0)]
    reach = 1
    while n_clusters > 1:
        partitioner = _BoxPartitioner.cut(
            clusters, n_clusters, reach, seed=len(merges_by_round)
        )
        routed = map_batches(
            clusters, partitioner.route, f"{_CLUSTER_SCHEMA}, box int, gap double"
        )
        rank = F.expr("row_number() OVER (PARTITION BY box ORDER BY gap, node)")
        ranked = routed.repartitionById(len(partitioner.low), "box").withColumn(
            "rank", rank
        )
        nearest = ranked.filter(f"gap < 0 OR rank <= {partitioner.capacity}")
        merged = nearest.groupBy("box").applyInArrow(
            lambda table: partitioner.merge(table),
            f"{_CLUSTER_SCHEMA}, absorber bigint",
        )
        merged, metrics = materialize_measured(merged, n_merges=F.count("absorber"))
        merges_by_round.append(merged.filter("absorber IS NOT NULL"))
        reach = (
            2 * reach
            if metrics["n_merges"] < _STALL_THRESHOLD * n_clusters
            else max(reach // 2, 1)
        )
        clusters = merged.filter("absorber IS NULL").drop("absorber")
        n_clusters = n_clusters - metrics["n_merges"]
    return reduce(DataFrame.union, merges_by_round).drop("vector")


@dataclass(frozen=True)
class _BoxPartitioner:
    """A k-d tree partitioning of space into boxes, each with a median cluster ``weight`` and a squared ``margin``.

    A cluster's *gap* is its squared distance to a box, scaled down if its weight is below the box's median,
    because a lower weight reduces the merge cost. The gap is -1 for the box that contains the cluster.
    """

    low: np.ndarray
    high: np.ndarray
    weight: np.ndarray
    margin: np.ndarray
    capacity: int

    @classmethod
    def cut(
        cls, clusters: DataFrame, n_clusters: int, reach: int, seed: int
    ) -> _BoxPartitioner:
        n_boxes = min(math.ceil(n_clusters / CLUSTERS_PER_BOX), MAX_BOXES)
        rng = np.random.default_rng(seed)
        sample = (
            clusters.orderBy(random_sort_key(seed, "vector"), "node")
            .limit(n_boxes * _SAMPLE_PER_BOX)
            .toArrow()
        )
        centroids = as_rows(sample["vector"]).values
        weights = sample["weight"].to_numpy()

        def split_box(
            indices: np.ndarray, low: np.ndarray, high: np.ndarray, n_parts: int
        ) -> Iterator[tuple]:
            if n_parts == 1:
                nearest_sq_distances = (
                    2
                    * _find_min_cost_neighbours(
                        centroids[indices], np.ones(len(indices)), len(indices)
                    )[1]
                )
                yield low, high, np.median(weights[indices]), reach**2 * np.median(
                    nearest_sq_distances
                )
                return
            axis = np.argmax(
                centroids[indices].std(axis=0) * rng.uniform(0.3, 1, len(low))
            )
            indices = indices[np.argsort(centroids[indices, axis], kind="stable")]
            n_lower = n_parts // 2
            lower, upper = np.split(indices, [len(indices) * n_lower // n_parts])
            axis_mask = np.arange(len(low)) == axis
            split_value = centroids[[lower[-1], upper[0]], axis].mean()
            yield from split_box(
                lower, low, np.where(axis_mask, split_value, high), n_lower
            )
            yield from split_box(
                upper, np.where(axis_mask, split_value, low), high, n_parts - n_lower
            )

        infinite_bounds = np.full(centroids.shape[1], np.inf)
        boxes = zip(
            *split_box(
                np.arange(len(centroids)), -infinite_bounds, infinite_bounds, n_boxes
            )
        )
        return cls(
            *map(np.array, boxes),
            min(reach * _GHOST_FACTOR * n_clusters // n_boxes, n_clusters + 1),
        )

    def route(self, batch: pa.RecordBatch) -> dict:
        """Assign each cluster to its own box and replicate it to every box whose margin it falls within.

        Traverses the k-d tree from the root. Each subtree uses the maximum weight and margin of its
        boxes, so it can safely be pruned for any cluster outside that margin.
        """
        centroids = as_rows(batch["vector"]).values
        weights = batch["weight"].to_numpy()
        rows, subtrees, offsets = (
            np.arange(len(centroids)),
            np.zeros(len(centroids), int),
            np.array([0, len(self.low)]),
        )
        gaps = np.zeros(len(centroids))
        while len(offsets) <= len(self.low):
            parent_offsets, offsets = offsets, np.union1d(
                offsets, offsets[:-1] + np.diff(offsets) // 2
            )
            first_child = np.searchsorted(offsets, parent_offsets)
            is_split = np.diff(first_child)[subtrees] == 2
            rows, subtrees = np.append(rows, rows[is_split]), np.append(
                first_child[subtrees], first_child[subtrees[is_split]] + 1
            )
            low = np.minimum.reduceat(self.low, offsets[:-1])[subtrees]
            high, weight, margin = (
                np.maximum.reduceat(values, offsets[:-1])[subtrees]
                for values in (self.high, self.weight, self.margin)
            )
            gaps = np.square(centroids[rows] - centroids[rows].clip(low, high)).sum(
                axis=1
            ) * np.minimum(weights[rows] / weight, 1)
            rows, subtrees, gaps = (
                values[gaps <= margin] for values in (rows, subtrees, gaps)
            )
        gaps[
            (
                (self.low[subtrees] <= centroids[rows])
                & (centroids[rows] < self.high[subtrees])
            ).all(axis=1)
        ] = -1
        return dict(zip(batch.column_names, batch.take(rows).columns)) | {
            "box": subtrees.astype(np.int32),
            "gap": gaps,
        }

    def merge(self, table: pa.Table) -> pa.Table:
        """Apply all safe merges in one box and return its local clusters, with ``absorber`` set on absorbed ones."""
        table, box = table.sort_by("rank"), table["box"][0].as_py()
        nodes = table["node"].to_numpy()
        gaps = table["gap"].to_numpy()
        centroids = as_rows(table["vector"]).values.copy()
        weights = table["weight"].to_numpy().astype(float)
        heights = table["height"].to_numpy().copy()
        margin = max(gaps[-1], 0) if len(gaps) >= self.capacity else self.margin[box]
        margin = margin if len(self.low) > 1 else np.inf
        n_local = np.count_nonzero(gaps < 0)
        absorbers = np.full(len(nodes), -1)

        while True:
            active = np.flatnonzero(absorbers < 0)
            local = active[active < n_local]
            neighbours, costs = _find_min_cost_neighbours(
                centroids[active], weights[active], len(local)
            )
            # Compare against a lower bound on the cost of merging with any cluster outside the halo.
            is_safe = costs <= margin / (1 / weights[local] + 1 / self.weight[box])
            candidates = np.flatnonzero(
                is_safe
                & (np.arange(len(local)) < neighbours)
                & (neighbours < len(local))
            )
            candidates = candidates[
                is_safe[neighbours[candidates]]
                & (neighbours[neighbours[candidates]] == candidates)
            ]
            if not len(candidates):
                break
            targets = local[candidates]
            sources = local[neighbours[candidates]]
            merged_weights = weights[targets] + weights[sources]
            centroids[targets] += (centroids[sources] - centroids[targets]) * (
                weights[sources] / merged_weights
            )[:, None]
            heights[targets] = heights[sources] = np.maximum.reduce(
                [costs[candidates], heights[targets], heights[sources]]
            )
            weights[targets], weights[sources], absorbers[sources] = (
                merged_weights,
                merged_weights,
                nodes[targets],
            )

        columns = {
            "node": nodes,
            "vector": to_list_array(centroids),
            "weight": weights.astype(np.int64),
            "height": heights,
        }
        return pa.table(
            columns | {"absorber": pa.array(absorbers, mask=absorbers < 0)}
        )[:n_local]


def _find_min_cost_neighbours(
    centroids: np.ndarray, weights: np.ndarray, n_queries: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest neighbour by Ward cost, and that cost, for each of the first ``n_queries`` clusters.

    The Ward cost of a merge is the increase in the within-cluster sum of squares.
    """
    neighbours = np.zeros(n_queries, int)
    min_costs = np.zeros(n_queries)
    axes = np.ascontiguousarray(centroids.T)
    for rows in iter_slices(n_queries, _PAIRS_AT_ONCE // len(centroids)):
        costs = sum(np.square(axis[rows, None] - axis) for axis in axes) / (
            1 / weights[rows, None] + 1 / weights
        )
        np.fill_diagonal(costs[:, rows], np.inf)
        neighbours[rows], min_costs[rows] = costs.argmin(axis=1), costs.min(axis=1)
    return neighbours, min_costs
