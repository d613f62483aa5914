"""Approximate k-NN graph construction with iterative joins: NN-descent (Dong, Charikar and Li, 2011).

A neighbour's neighbour is likely to be a neighbour. In each iteration, a node's forward and reverse neighbours
form a *candidate group* (the ``circle`` column). Its members are compared pairwise, and each keeps its
best edges. Group sizes are bounded, even around hub nodes, so the cost per vector of an iteration does
not depend on the dataset size, and no cluster structure is assumed.

For uniformly distributed high-dimensional vectors, however, a neighbour's neighbours are barely closer than
random points. There, random spherical :mod:`~starsift.operators.neighbours.caps` give better candidate groups.
The graph is initialized from caps, and each later iteration uses the strategy with the higher recent gain.

Iteration continues until a :class:`Trial` shows the target recall. If progress stalls, the degree is increased.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.ordering import score_order
from starsift.operators.joins import skew_join
from starsift.operators.linalg.blocks import by_number, map_batches, schema_ddl
from starsift.operators.linalg.matrices import (
    DenseRows,
    to_list_array,
    squared_distances,
)
from starsift.operators.neighbours.caps import (
    CAPS_PER_COVERING,
    MAX_DIRECTIONS,
    CapCovering,
)
from starsift.operators.neighbours.index import VectorIndex
from starsift.operators.neighbours.selection import TIE_TOLERANCE, Metric, TileSearch
from starsift.operators.neighbours.trials import Trial
from starsift.operators.ranking import top_n_per_group
from starsift.reporting import log_metrics
from starsift.workspace import (
    materialize,
    materialize_and_count,
    materialize_measured,
    spread,
    task_slots,
)

# The initial degree exceeds the required number of neighbours by this much.
EXTRA_LINKS = 14
# A graph that needs a higher degree than this is no cheaper than an exact search.
MAX_LINKS = 512

# Approximate number of pairs that one task compares per iteration.
_PAIRS_PER_BUCKET = 4_000_000
# The graph has stalled once a full iteration replaces less than this fraction of its edges.
_STALL_THRESHOLD = 0.05
# Target number of vectors per cap, as a multiple of the degree.
_CAP_ROWS_PER_LINK = 3
# The remaining neighbours are harder to find, so cap iterations are oversized by this factor.
_HEADROOM_FACTOR = 1.15
_MIN_MISS_RATE = 1e-4
# Candidate groups whose ids differ only in this many low-order bits share a bucket.
_SIBLING_BITS = MAX_DIRECTIONS.bit_length()


def search_knn_graph(
    index: VectorIndex,
    search: TileSearch,
    target_recall: float,
    comparisons: Accumulator | None = None,
) -> DataFrame | None:
    """Return full hit lists for all indexed vectors at ``target_recall``, or None if the graph cannot reach it.

    The graph has one node per distinct vector, and self-loops are treated like any other edge.
    """
    nodes = index.probes.select("id", "vector")
    n_nodes = index.n_probes
    trial = Trial.draw(nodes, n_nodes, search)
    centroid = search.metric.rows(
        trial.probes.toArrow().sort_by("copy_key")["vector"]
    ).values.mean(axis=0)
    fits_float32 = nodes.filter(
        "vector != cast(cast(vector AS array<float>) AS array<double>)"
    ).isEmpty()
    graph = _KnnGraph(
        nodes,
        n_nodes,
        centroid,
        search,
        _ground_truth_thresholds(trial, search.metric),
        comparisons,
        fits_float32,
    )
    n_true = trial.n_probes * (min(search.k, n_nodes) - 1)
    tracker = ConvergenceTracker(trial.needed_for(target_recall))

    degree = search.k + EXTRA_LINKS
    edges = None
    stalled = True
    for iteration in count():
        n_coverings = 1 if stalled else tracker.next_coverings(degree)
        groups = (
            graph.cap_circles(degree, n_coverings, iteration)
            if n_coverings
            else graph.circles(edges, degree)
        )
        if stalled:
            groups = groups.union(graph.random_circles(degree, iteration))
        if stalled and edges is not None:
            groups = groups.union(
                graph.circles(edges.withColumn("is_new", F.lit(True)), degree)
            )
        edges, n_new, n_found = graph.improve(edges, groups, degree)
        recall = (n_found - trial.n_probes) / n_true if n_true else 1.0
        log_metrics(
            "Neighbour graph",
            round=iteration + 1,
            links=degree,
            coverings=n_coverings,
            recall=round(recall, 3),
        )
        if recall >= tracker.wanted:
            return _expand_duplicates(edges, index)
        tracker.record(recall, n_coverings, degree)
        if stalled := n_new < _STALL_THRESHOLD * n_nodes * min(
            _replication_factor(n_coverings, degree) / 2, degree
        ):
            degree += degree // 2
            if degree > max(MAX_LINKS, 4 * search.k):
                return None


@dataclass
class ConvergenceTracker:
    """Tracks each grouping strategy's latest gain: the drop in log miss rate divided by the replication factor."""

    wanted: float
    missed: float = 1.0
    by_caps: float = 0.0
    by_links: float = math.inf

    def record(self, recall: float, n_coverings: int, degree: int) -> None:
        """Record the recall after an iteration with ``n_coverings`` coverings (0 for an edge-based iteration)."""
        miss_rate = min(max(1 - recall, _MIN_MISS_RATE), 1.0)
        gain, self.missed = (
            math.log(self.missed / miss_rate)
            / _replication_factor(n_coverings, degree),
            miss_rate,
        )
        if n_coverings:
            self.by_caps = gain
        else:
            self.by_links = gain

    def next_coverings(self, degree: int) -> int:
        """Return the number of coverings for the next iteration, or 0 for an edge-based iteration.

        Use as many as are expected to reach the target recall if that needs no more replication than an
        edge-based iteration. Otherwise, choose the strategy with the higher gain.
        """
        gap = _HEADROOM_FACTOR * math.log(
            self.missed / max(1 - self.wanted, _MIN_MISS_RATE / 2)
        )
        if gap <= self.by_caps * _replication_factor(0, degree):
            return math.ceil(gap / self.by_caps / CAPS_PER_COVERING)
        return (
            0
            if self.by_links >= self.by_caps
            else math.ceil(_replication_factor(0, degree) / CAPS_PER_COVERING)
        )


def _replication_factor(n_coverings: int, degree: int) -> int:
    """Return the number of candidate groups per vector in an iteration, which is how often it may be shuffled."""
    return n_coverings * CAPS_PER_COVERING or 2 * degree


def _ground_truth_thresholds(trial: Trial, metric: Metric) -> DataFrame:
    """Return the score of the lowest-ranked true neighbour of each trial ``id``."""
    thresholds = trial.hits.groupBy("copy_key").agg(
        (F.max if metric.lowest_wins else F.min)("score").alias("true_bar")
    )
    return materialize(
        thresholds.join(trial.probes, "copy_key").select("id", "true_bar")
    )


def _expand_duplicates(edges: DataFrame, index: VectorIndex) -> DataFrame:
    """Expand each edge between distinct vectors into one hit per indexed duplicate of the neighbour."""
    groups = index.probes.select("id", "copy_key")
    dups = groups.toDF("neighbour", "copy_key").join(
        index.members.selectExpr("id AS copy", "copy_key"), "copy_key"
    )
    hits = skew_join(
        edges.join(groups, "id"),
        dups.drop("copy_key"),
        "neighbour",
        "id",
        lookup_rows=index.n_members,
    )
    return hits.selectExpr("copy_key", "copy AS neighbour", "score")


@dataclass(frozen=True)
class _KnnGraph:
    """The steps of an NN-descent iteration.

    Edges are ``(id, neighbour, score, rank, is_new)`` rows and candidate groups are ``(circle, id, is_new)`` rows.
    """

    nodes: DataFrame
    n_nodes: int
    centre: np.ndarray
    search: TileSearch
    true_bars: DataFrame
    comparisons: Accumulator | None
    # Whether every value is exactly representable as float32, so vectors can be shuffled in single precision.
    are_floats: bool = False

    def random_circles(self, degree: int, seed: int) -> DataFrame:
        """Partition all nodes into random groups twice, so that the overlapping groups connect the graph."""
        n_groups = max(self.n_nodes // (2 * degree), 1)
        group_exprs = (
            f"xxhash64({salt}, pmod(xxhash64({seed}, {salt}, id), {n_groups}))"
            for salt in range(2)
        )
        return self.nodes.selectExpr(
            f"explode(array({', '.join(group_exprs)})) AS circle",
            "id",
            "true AS is_new",
        )

    def cap_circles(self, degree: int, n_coverings: int, seed: int) -> DataFrame:
        """Group nodes by cap, using new coverings around the centroid. Oversized caps are split at random.

        Caps that differ only in their last direction share many nodes, so their groups go to the same bucket.
        """
        metric = self.search.metric
        centroid = self.centre
        cap_size = _CAP_ROWS_PER_LINK * degree
        n_caps = math.ceil(self.n_nodes * CAPS_PER_COVERING / cap_size)
        coverings = [
            CapCovering.draw(len(centroid), n_caps, [seed, i])
            for i in range(n_coverings)
        ]
        if self.comparisons is not None:
            self.comparisons.add(
                self.n_nodes * sum(covering.placing_cost for covering in coverings)
            )

        def assign_caps(batch: pa.RecordBatch) -> dict:
            points = metric.rows(batch["vector"]).values - centroid
            caps = [
                covering.best_caps(points) * n_coverings + i
                for i, covering in enumerate(coverings)
            ]
            return {"id": batch["id"], "caps": to_list_array(np.hstack(caps))}

        assigned = materialize(
            map_batches(
                self.nodes,
                assign_caps,
                f"{schema_ddl(self.nodes, 'id')}, caps array<bigint>",
            )
        )
        memberships = assigned.selectExpr("explode(caps) AS cap", "id")
        split_counts = memberships.groupBy("cap").agg(
            F.expr(f"count(*) DIV {cap_size} AS n_circles")
        )
        oversized, n_oversized = materialize_and_count(
            split_counts.filter("n_circles > 1")
        )
        last_direction = f"cap DIV {n_coverings} % {coverings[0].n_directions}"
        prefix = f"xxhash64(cap - {last_direction} * {n_coverings}, pmod(xxhash64({seed}, cap, id), nvl(n_circles, 1)))"
        group_expr = (
            f"shiftleft({prefix}, {_SIBLING_BITS}) + {last_direction} AS circle"
        )
        with_splits = skew_join(
            memberships, oversized, "cap", "id", "left", lookup_rows=n_oversized
        )
        return with_splits.selectExpr(group_expr, "id", "true AS is_new")

    def circles(self, edges: DataFrame, degree: int) -> DataFrame:
        """Group each node's neighbours with up to ``degree`` reverse neighbours, preferring new, then closer ones."""
        order = [F.desc("is_new"), *score_order("id", self.search.metric.lowest_wins)]
        incoming = top_n_per_group(edges, ["neighbour"], order, degree)
        outgoing = edges.selectExpr(
            "xxhash64(id) AS circle", "neighbour AS id", "is_new"
        )
        return outgoing.union(
            incoming.selectExpr("xxhash64(neighbour)", "id", "is_new")
        )

    def improve(
        self, edges: DataFrame | None, groups: DataFrame, degree: int
    ) -> tuple[DataFrame, int, int]:
        """Run the local join and return the top edges, the new edge count and the trial nodes' true positive count."""
        ascending = self.search.metric.lowest_wins
        candidates = self._offers(edges, groups, degree).withColumn(
            "is_new", F.lit(True)
        )
        if edges is not None:
            candidates = candidates.union(
                edges.selectExpr("id", "neighbour", "score", "false")
            )
        grouped = spread(candidates, "id").groupBy("id", "neighbour")
        deduplicated = grouped.agg(
            F.expr("max(score) AS score"), F.expr("every(is_new) AS is_new")
        )
        top_edges = top_n_per_group(
            deduplicated, ["id"], score_order("neighbour", ascending), degree
        )
        score_gap = "score - true_bar" if ascending else "true_bar - score"
        updated, counts = materialize_measured(
            top_edges.join(F.broadcast(self.true_bars), "id", "left"),
            n_new=F.expr("count_if(is_new)"),
            n_found=F.expr(
                f"count_if(rank <= {self.search.k} AND {score_gap} <= {TIE_TOLERANCE})"
            ),
            n_full=F.expr(f"count_if(rank = {min(self.search.k, self.n_nodes)})"),
        )
        return (
            updated.drop("true_bar"),
            counts["n_new"],
            counts["n_found"] if counts["n_full"] == self.n_nodes else 0,
        )

    def _offers(
        self, edges: DataFrame | None, groups: DataFrame, degree: int
    ) -> DataFrame:
        """Bucket the groups and generate candidate edges, shuffling each vector once per bucket, not once per group."""
        metric = self.search.metric
        nodes = (
            self.nodes.withColumn("vector", F.col("vector").cast("array<float>"))
            if self.are_floats
            else self.nodes
        )
        node_lookup = nodes.withColumn(
            "bar", F.lit(math.inf if metric.lowest_wins else -math.inf)
        )
        if edges is not None:
            thresholds = edges.filter(f"rank = {degree}").select("id", "score")
            node_lookup = node_lookup.join(thresholds, "id", "left").selectExpr(
                "id", "vector", "nvl(score, bar) AS bar"
            )
        n_buckets = max(
            self.n_nodes * (2 * degree) ** 2 // _PAIRS_PER_BUCKET,
            task_slots(groups.sparkSession),
        )
        bucket = F.expr(
            f"int(pmod(shiftright(circle, {_SIBLING_BITS}), {n_buckets})) AS bucket"
        )
        memberships = groups.groupBy(bucket, "id").agg(
            F.expr("collect_list((circle, is_new)) AS seats")
        )
        bucketed = skew_join(
            memberships, node_lookup, "id", "bucket", key_rows=n_buckets
        )
        local_join = _LocalJoin(TileSearch(metric, degree), self.comparisons)
        schema = f"{schema_ddl(self.nodes.selectExpr('id', 'id AS neighbour'))}, score double"
        return by_number(bucketed, "bucket", n_buckets).applyInArrow(
            lambda table: local_join.offers(table), schema
        )


@dataclass(frozen=True)
class _LocalJoin:
    """Compares vectors within each candidate group of a bucket, skipping already compared pairs of old neighbours."""

    search: TileSearch
    comparisons: Accumulator | None

    def offers(self, nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("id").combine_chunks()
        points = self.search.metric.rows(nodes["vector"].cast(pa.list_(pa.float64())))
        thresholds = nodes["bar"].to_numpy().copy()
        is_distance = self.search.metric.lowest_wins
        pairs = [np.empty((2, 0), np.int64)]
        n_compared = 0
        for group, n_new in _collect_candidate_groups(nodes["seats"].chunk(0)):
            new_rows = points.take(group[:n_new])
            group_rows = points.values[group]
            scores = (
                np.sqrt(squared_distances(new_rows, group_rows))
                if is_distance
                else new_rows.times(group_rows.T)
            )
            self._set_first_bars(thresholds, group[:n_new], scores)
            new_src, new_dst = np.nonzero(
                self.search.reaches(scores, thresholds[group[:n_new], None])
            )
            reverse_src, reverse_dst = np.nonzero(
                self.search.reaches(
                    scores[:, n_new:].T, thresholds[group[n_new:], None]
                )
            )
            pairs.append(
                group[
                    [
                        np.append(new_src, reverse_src + n_new),
                        np.append(new_dst, reverse_dst),
                    ]
                ]
            )
            n_compared += scores.size
        if self.comparisons is not None:
            self.comparisons.add(n_compared)

        src, dst = np.hstack(pairs)
        src, dst = np.divmod(_deduplicate_sorted(src * len(nodes) + dst), len(nodes))
        src, dst, score = self.search.merged(
            [(src, dst, self._scores(points, src, dst))]
        )
        return pa.table(
            {
                "id": nodes["id"].take(src),
                "neighbour": nodes["id"].take(dst),
                "score": score,
            }
        )

    def _set_first_bars(
        self, thresholds: np.ndarray, node_indices: np.ndarray, scores: np.ndarray
    ) -> None:
        """Initialize each unset threshold in place from the first group with more than ``k`` members."""
        k = self.search.k
        is_unset = np.isinf(thresholds[node_indices])
        if scores.shape[1] > k and is_unset.any():
            kth = k - 1 if self.search.metric.lowest_wins else -k
            thresholds[node_indices[is_unset]] = np.partition(scores[is_unset], kth)[
                :, kth
            ]

    def _scores(
        self, points: DenseRows, src: np.ndarray, dst: np.ndarray
    ) -> np.ndarray:
        """Score each pair individually, so an edge gets exactly the same score whichever group produced it."""
        score_fn = (
            points.distances if self.search.metric.lowest_wins else points.products
        )
        return score_fn(src, points, dst)


def _collect_candidate_groups(
    memberships: pa.ListArray,
) -> list[tuple[np.ndarray, int]]:
    """Return the distinct node indices (new nodes first) and the new node count of each group that has new nodes."""
    nodes = memberships.value_parent_indices().to_numpy()
    group_ids, is_new = (
        field.to_numpy(zero_copy_only=False)
        for field in memberships.flatten().flatten()
    )
    _, group_ids = np.unique(group_ids, return_inverse=True)
    unique_keys, inverse = np.unique(
        group_ids * len(memberships) + nodes, return_inverse=True
    )
    (group_ids, nodes), is_new = (
        np.divmod(unique_keys, len(memberships)),
        np.bincount(inverse, is_new) > 0,
    )
    nodes, n_new = nodes[np.lexsort((~is_new, group_ids))], np.bincount(
        group_ids, is_new
    ).astype(int)
    spans = pairwise(np.append(0, np.bincount(group_ids).cumsum()))
    return [(nodes[start:stop], n) for (start, stop), n in zip(spans, n_new) if n]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) > 0]
