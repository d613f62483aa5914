"""Connected components by random contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.joins import skew_join
from starsift.workspace import materialize, materialize_and_count

# Graphs with at most this many edges are solved in a single task.
MAX_TASK_EDGES = 1_000_000


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Return ``(node, component)`` for the edges ``(a, b)``, ignoring self-loops. A component's id is one of its nodes.

    Each node is contracted into its leader, the node with the lowest hash among itself and its neighbours.
    This removes a constant fraction of the nodes, and the contracted graph is solved recursively.
    """
    undirected = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    edges, n_edges = materialize_and_count(undirected.distinct())
    if n_edges <= MAX_TASK_EDGES:
        return materialize(
            edges.coalesce(1).mapInArrow(
                _label_components_locally, "node bigint, component bigint"
            )
        )

    adjacency = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, other)")
    leaders = materialize(
        adjacency.groupBy("node").agg(
            F.expr(f"min_by(other, xxhash64({depth}, other)) AS leader")
        )
    )
    with_leader_a = skew_join(edges, leaders.toDF("a", "leader_a"), "a", "b")
    contracted = skew_join(
        with_leader_a, leaders.toDF("b", "leader_b"), "b", "a"
    ).selectExpr("leader_a AS a", "leader_b AS b")
    leader_components = connected_components(contracted, depth + 1).toDF(
        "leader", "component"
    )
    resolved = skew_join(leaders, leader_components, "leader", "node", "left")
    return materialize(
        resolved.selectExpr("node", "nvl(component, leader) AS component")
    )


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if not edges:
        return
    nodes, endpoints = np.unique(np.concatenate(edges).ravel(), return_inverse=True)
    roots = union_components(np.arange(len(nodes)), endpoints[0::2], endpoints[1::2])
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the edges ``(a, b)`` into ``roots``, which maps each node to the lowest node in its component."""
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
