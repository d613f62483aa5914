"""Tests for truncated SVD strategies, aggregation across partitions, scaling and PCA."""

import numpy as np
import pytest

from starsift.operators.linalg import blocks
from starsift.operators.linalg.scaling import compute_principal_components, standardize
from tests.support import create_df, to_sorted_tuples

MULTIPLY_STRATEGIES = ["broadcast basis", "whole rows per tile", "grid of tiles"]


def make_topic_matrix(n_rows, n_columns):
    rng = np.random.default_rng(0)
    same_topic = np.equal.outer(np.arange(n_rows) % 8, np.arange(n_columns) % 8)
    matrix = rng.poisson(np.where(same_topic, 0.8, 0.02)).astype(float)
    matrix[1] = matrix[0]
    return matrix


def test_tree_aggregation_merges_partial_sums(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_MERGE_BYTES", 1)
    monkeypatch.setattr(blocks, "_MIN_FAN_IN", 2)
    df = spark.range(0, 1000, numPartitions=20)
    total = blocks.sum_over_batches(
        df, lambda batch: np.array([batch.num_rows, batch["id"].sum().as_py()]), (2,)
    )
    assert total.tolist() == [1000, 499_500]


def test_standardize_uses_population_stddev_and_zeroes_constant_columns(spark):
    df = create_df(
        spark,
        [(1, None, 0.1), (2, 1, 0.1), (3, 5, 0.1), (4, 6, 0.1)],
        "id int, varied int, constant double",
    )
    _, varied, constant = zip(
        *to_sorted_tuples(standardize(df, ["varied", "constant"]))
    )
    assert varied == pytest.approx(
        np.array([-3, -2, 2, 3]) / 6.5**0.5
    ) and constant == (0, 0, 0, 0)


def test_pca_returns_zero_for_zero_variance_component(spark):
    df = create_df(
        spark, [(n, -3.0 * n, 4.0 * n) for n in range(3)], "id int, x double, y double"
    )
    _, pc1, pc2 = zip(
        *to_sorted_tuples(compute_principal_components(df, "id", ["x", "y"]))
    )
    assert pc1 == pytest.approx([-5, 0, 5]) and pc2 == (0, 0, 0)
