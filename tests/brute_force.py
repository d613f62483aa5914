"""Brute-force reference implementations used as test oracles."""

import numpy as np
import pyarrow as pa


def distances(left, right=None):
    right = left if right is None else right
    return np.array([np.linalg.norm(left - row, axis=1) for row in right]).T


def cosines(vectors, zero_below=0.0):
    norms = np.linalg.norm(vectors, axis=1)
    unit_vectors = vectors / np.where(norms > zero_below, norms, np.inf)[:, None]
    return unit_vectors @ unit_vectors.T


def jaccards(sets):
    intersections = sets.astype(float) @ sets.T
    return intersections / np.maximum(
        sets.sum(axis=1)[:, None] + sets.sum(axis=1) - intersections, 1
    )


def top_k_per_row(
    scores, k, mask, ascending=False, names=("id", "rank", "neighbour", "score")
):
    """Return each row's top ``k`` columns where ``mask`` is true, breaking ties by lowest column index."""
    sort_keys = np.rint(scores * 1e9) * (1 if ascending else -1)
    records = [
        (row, rank, column, scores[row, column])
        for row in range(len(scores))
        for rank, column in enumerate(
            sorted(np.flatnonzero(mask[row]), key=lambda c: sort_keys[row, c])[:k], 1
        )
    ]
    return pa.table(list(map(list, zip(*records))), list(names))


def neighbours(scores, k, ascending=False, positive_only=False):
    mask = ~np.eye(len(scores), dtype=bool) & ((scores > 1e-14) | (not positive_only))
    return top_k_per_row(scores, k, mask, ascending)


def exact_svd_projection(matrix, n_components):
    """Project the rows onto the top ``n_components`` singular vectors using an exact decomposition."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix @ matrix.T)
    return (
        eigenvectors * np.sqrt(eigenvalues * (eigenvalues > 1e-12 * eigenvalues[-1]))
    )[:, ::-1][:, :n_components]


def silhouette(distance_matrix, labels):
    """Compute the mean silhouette coefficient from a pairwise distance matrix."""
    _, labels, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    membership = np.eye(len(sizes), dtype=bool)[labels]
    distance_sums = distance_matrix @ membership
    intra_dist = distance_sums[membership] / np.maximum(sizes[labels] - 1, 1)
    inter_dist = np.where(membership, np.inf, distance_sums / sizes).min(axis=1)
    return np.where(
        sizes[labels] > 1,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    ).mean()


def chunked_silhouette(points, labels):
    """Compute the mean silhouette coefficient in chunks, without building the full distance matrix."""
    sizes = np.bincount(labels)
    membership = np.eye(labels.max() + 1, dtype=bool)[labels]
    sq_norms = (points**2).sum(axis=1)
    distance_sums = np.vstack(
        [
            np.sqrt(
                np.maximum(
                    sq_norms[chunk, None] + sq_norms - 2 * points[chunk] @ points.T, 0
                )
            )
            @ membership
            for chunk in np.array_split(np.arange(len(points)), 50)
        ]
    )
    intra_dist = distance_sums[membership] / np.maximum(sizes[labels] - 1, 1)
    inter_dist = np.where(membership, np.inf, distance_sums / sizes).min(axis=1)
    return np.where(
        sizes[labels] > 1,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    ).mean()


def cluster_means(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )


def within_cluster_sum_of_squares(points, labels):
    return ((points - cluster_means(points, labels)[labels]) ** 2).sum()


def nearest_centre_labels(points, centres):
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def kmeans(points, k, seed=0, n_init=10):
    """Run k-means to convergence from ``n_init`` k-means++ seedings and return the lowest-inertia labels."""
    rng = np.random.default_rng(seed)

    def fit_once():
        centres = points[[rng.integers(len(points))]]
        while len(centres) < k:
            sq_distances = (
                (points - centres[nearest_centre_labels(points, centres)]) ** 2
            ).sum(axis=1)
            centres = np.vstack(
                [
                    centres,
                    points[
                        rng.choice(len(points), p=sq_distances / sq_distances.sum())
                    ],
                ]
            )
        labels = nearest_centre_labels(points, centres)
        while True:
            new_labels = np.unique(
                nearest_centre_labels(points, cluster_means(points, labels)),
                return_inverse=True,
            )[1]
            if (new_labels == labels).all():
                return labels
            labels = new_labels

    return min(
        (fit_once() for _ in range(n_init)),
        key=lambda labels: within_cluster_sum_of_squares(points, labels),
    )


def ward(points, cluster_counts):
    """Return Ward linkage labels for each cluster count, merging the lowest-cost pair at every step."""
    means, labels, sizes = np.unique(
        points, axis=0, return_inverse=True, return_counts=True
    )
    costs = distances(means) ** 2 * np.outer(sizes, sizes) / np.add.outer(sizes, sizes)
    np.fill_diagonal(costs, np.inf)
    labels_by_count = {}
    for n_clusters in range(len(means) - 1, min(cluster_counts) - 1, -1):
        a, b = np.unravel_index(costs.argmin(), costs.shape)
        labels[labels == b] = a
        means[a], means[b], sizes[a] = (
            points[labels == a].mean(axis=0),
            np.inf,
            sizes[a] + sizes[b],
        )
        costs[a] = costs[:, a] = (
            ((means - means[a]) ** 2).sum(axis=1)
            * sizes
            * sizes[a]
            / (sizes + sizes[a])
        )
        costs[b] = costs[:, b] = costs[a, a] = np.inf
        if n_clusters in cluster_counts:
            labels_by_count[n_clusters] = np.unique(labels, return_inverse=True)[1]
    return labels_by_count


def ward_merge_costs(points):
    """Return each Ward merge's increase in sum of squares, ascending, using the nearest-neighbour chain algorithm."""
    means, sizes = np.unique(points, axis=0, return_counts=True)
    means, costs, chain = means.T.copy(), [], []
    while len(costs) < len(sizes) - 1:
        chain = chain or [0]
        tail = chain[-1]
        candidate_costs = ((means - means[:, [tail]]) ** 2).sum(axis=0) * (
            sizes * sizes[tail] / (sizes + sizes[tail])
        )
        candidate_costs[tail] = np.inf
        if len(chain) == 1 or candidate_costs.min() < candidate_costs[chain[-2]]:
            chain.append(candidate_costs.argmin())
            continue
        target, source = pair = sorted([chain.pop(), chain.pop()])
        costs.append(candidate_costs.min())
        means[:, target], means[:, source] = (
            np.average(means[:, pair], axis=1, weights=sizes[pair]),
            np.inf,
        )
        sizes[target] += sizes[source]
    return np.sort(costs)


def dbscan(points, eps, min_points):
    """Return DBSCAN labels and the core point mask, expanding one cluster at a time in row order."""
    adjacency = distances(points) <= eps
    is_core = adjacency.sum(axis=1) >= min_points
    labels = np.full(len(points), -1)
    for start in np.flatnonzero(is_core):
        if labels[start] < 0:
            reachable = adjacency[start]
            while (
                (expanded := adjacency[reachable & is_core].any(axis=0)) != reachable
            ).any():
                reachable = expanded
            labels[reachable & (labels < 0)] = labels.max() + 1
    return labels, is_core
