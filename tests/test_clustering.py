"""Test clustering operators against brute force on both the small-data and large-data code paths."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starsift.operators.clustering import centroids, components, dbscan, ward
from starsift.operators.linalg import blocks
from tests.support import (
    assert_same_rows,
    create_df,
    to_sorted_tuples,
    create_vector_df,
)


def make_blobs(n_points, n_dims=3):
    """Generate four Gaussian blobs and an outlier. A third of the points are identical."""
    rng = np.random.default_rng(n_points)
    points = (
        rng.normal(size=(n_points, n_dims)) * 0.5
        + rng.normal(size=(4, n_dims))[np.arange(n_points) % 4] * 3
    )
    points[::3], points[1] = points[0], 25
    return points


def make_user_features(n_points):
    """Generate standardized review counts, mean ratings, ratios and long-tailed votes; a third of rows are identical."""
    rng = np.random.default_rng(n_points)
    counts = rng.zipf(2.2, n_points)
    ratings = 5 - rng.beta(1, 3, n_points) * 4
    points = np.column_stack(
        [counts, ratings, rng.binomial(counts, 0.8) / counts, rng.pareto(2, n_points)]
    )
    points[::3] = [1, 5, 1, 0]
    return (points - points.mean(axis=0)) / points.std(axis=0)


def collect_labels_per_row(points, labels_df):
    return np.array(
        [
            labels
            for _, labels in sorted(points.per_member(labels_df, "labels").collect())
        ]
    ).T


@pytest.mark.parametrize("n_boxes", [1, 2, 37])
def test_box_tree_routing_matches_exhaustive_search(spark, n_boxes):
    means = make_user_features(900)
    weights = np.random.default_rng(0).zipf(1.5, 900)
    clusters = pa.table(
        {"node": range(900), "vector": means.tolist(), "weight": weights}
    )
    boxes = ward._BoxPartitioner.cut(
        spark.createDataFrame(clusters),
        n_boxes * ward.CLUSTERS_PER_BOX,
        reach=1,
        seed=0,
    )
    expected = {}
    for box, (low, high) in enumerate(zip(boxes.low, boxes.high)):
        distances = np.square(means - means.clip(low, high)).sum(axis=1) * np.minimum(
            weights / boxes.weight[box], 1
        )
        distances[((low <= means) & (means < high)).all(axis=1)] = -1
        expected |= {
            (node, box): distances[node]
            for node in np.flatnonzero(distances <= boxes.margin[box])
        }
    routed = boxes.route(clusters.to_batches()[0])
    assert sorted(
        zip(zip(routed["node"].to_pylist(), routed["box"]), routed["gap"])
    ) == sorted(expected.items())


def test_candidate_groups_prune_distant_pairs_and_compare_close_pairs_once():
    rng = np.random.default_rng(0)
    points = rng.permutation(
        rng.uniform(0, 99, (400, 3)).repeat(10, axis=0) + rng.normal(size=(4000, 3))
    )
    comparison_counts = np.zeros((4000, 4000), np.int8)
    for candidates, group in dbscan._iter_candidate_groups(points, points, 1.5):
        comparison_counts[np.ix_(candidates, group)] += 1
    within_radius = (
        sum(np.square(coords[:, None] - coords) for coords in points.T) <= 1.5**2
    )
    assert (
        comparison_counts[within_radius].all()
        and comparison_counts.max() == 1
        and comparison_counts.mean() < 0.2
    )


def test_connected_components_when_graph_exceeds_single_task_limit(spark, monkeypatch):
    monkeypatch.setattr(components, "MAX_TASK_EDGES", 30)
    path = [(n, n + 1) for n in range(80)]
    star = [(100, 100 + n) for n in range(1, 60)]
    pair = [(200, 201), (201, 200)]
    result = components.connected_components(
        create_df(spark, path + star + pair, "a bigint, b bigint")
    )
    members = sorted(
        sorted(nodes)
        for _, nodes in result.groupBy("component")
        .agg(F.collect_list("node"))
        .collect()
    )
    assert members == [list(range(81)), list(range(100, 160)), [200, 201]]


def test_nearest_centroid_tiled_matches_broadcast_and_handles_null_labels(
    spark, monkeypatch
):
    vectors = create_vector_df(spark, make_blobs(200)).withColumn(
        "label", F.expr("int(id % 60)")
    )
    broadcast_result = centroids.nearest_centroid(vectors, 3)
    monkeypatch.setattr(centroids, "MAX_BROADCAST_CENTRES", 10)
    monkeypatch.setattr(blocks, "TILE_MEMBERS", 10)
    assert_same_rows(centroids.nearest_centroid(vectors, 3), broadcast_result)
    unlabelled = vectors.filter("id = 0").withColumn("label", F.expr("int(NULL)"))
    assert to_sorted_tuples(centroids.nearest_centroid(unlabelled, 3)) == [
        (0, None, None)
    ]
