"""Pairwise distances within a tile, aggregated by cluster."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from starsift.operators.clustering.points import NOISE
from starsift.operators.linalg.matrices import Block, as_rows

# A squared distance below this fraction of the squared norm is treated as rounding error between identical points.
_CANCELLATION_TOLERANCE = 1e-14


def distances(probes: pa.Table, members: pa.Table) -> Iterator[Block]:
    """Yield blocks of Euclidean distances, computed in place from inner products."""
    left = as_rows(probes["vector"])
    right = as_rows(members["vector"])
    for rows, columns, values in left.inner_products(right):
        squared_norms = left.squared_lengths[rows, None]
        values *= -2
        values += right.squared_lengths[columns]
        values += squared_norms
        values[values <= _CANCELLATION_TOLERANCE * squared_norms] = 0
        yield Block(rows, columns, np.sqrt(values, out=values))


def totals_by_cluster(
    probes: pa.Table, members: pa.Table, pairwise: Iterable[Block]
) -> pa.Table:
    """For each probe and cluster, return the total weight of the tile's members and the weighted sum of their ``pairwise`` values."""
    probe_labels = as_rows(probes["labels"]).values
    member_labels = as_rows(members["labels"]).values
    member_idx, clustering_idx = np.nonzero(member_labels != NOISE)
    cluster_keys = np.column_stack(
        [clustering_idx, member_labels[member_idx, clustering_idx]]
    )
    clusters, cluster_idx = np.unique(cluster_keys, axis=0, return_inverse=True)
    weights = members["weight"].to_numpy()[member_idx].astype(float)

    @cache
    def build_membership_matrix(start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the clusters present among members ``start:stop`` and their member-by-cluster weight matrix."""
        entries = slice(*np.searchsorted(member_idx, [start, stop]))
        block_clusters, inverse = np.unique(cluster_idx[entries], return_inverse=True)
        matrix = np.zeros((stop - start, len(block_clusters)))
        matrix[member_idx[entries] - start, inverse] = weights[entries]
        return block_clusters, matrix

    totals = np.zeros((len(probes), len(clusters)))
    for rows, columns, values in pairwise:
        block_clusters, membership = build_membership_matrix(
            columns.start, columns.stop
        )
        totals[rows, block_clusters] += values @ membership

    probe_idx, column_idx = np.nonzero(probe_labels[:, clusters[:, 0]] != NOISE)
    return pa.table(
        {
            "id": probes["id"].take(probe_idx),
            "weight": probes["weight"].take(probe_idx),
            "clustering": clusters[column_idx, 0],
            "label": probe_labels[probe_idx, clusters[column_idx, 0]],
            "cluster": clusters[column_idx, 1],
            "size": np.bincount(cluster_idx, weights, len(clusters))[column_idx],
            "distance": totals[probe_idx, column_idx],
        }
    )
