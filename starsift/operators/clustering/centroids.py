"""Assign vectors to the nearest centroid of an existing clustering."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.ordering import SCORE_SCALE
from starsift.operators.linalg.blocks import map_batches, map_tiles, schema_ddl
from starsift.operators.linalg.matrices import as_rows, iter_slices, squared_distances
from starsift.operators.neighbours.selection import ROUNDING_TOLERANCE, TIE_TOLERANCE
from starsift.operators.ranking import first_per_group
from starsift.workspace import materialize_and_count

# Broadcast up to this many centres to every task; larger sets are compared in tiles.
MAX_BROADCAST_CENTRES = 4096
_BATCH_ROWS = 256


def nearest_centroid(vectors: DataFrame, width: int) -> DataFrame:
    """Assign each ``(id, vector, label)`` to the label with the nearest centroid, returning ``(id, cluster, distance)``.

    Ties go to the lowest label. If no row has a label, cluster and distance are null.
    """
    mean_sql = ", ".join(f"avg(vector[{axis}])" for axis in range(width))
    labelled = vectors.filter("label IS NOT NULL").selectExpr("label AS id", "vector")
    centres, n_centres = materialize_and_count(
        labelled.groupBy("id").agg(F.expr(f"array({mean_sql}) AS vector"))
    )
    points = vectors.select("id", "vector")
    schema = f"{schema_ddl(points, 'id')}, cluster int, squared double"

    if not n_centres:
        nearest = points.selectExpr(
            "id", "int(NULL) AS cluster", "double(NULL) AS squared"
        )
    elif n_centres <= MAX_BROADCAST_CENTRES:
        nearest = map_batches(
            points, partial(_nearest, centres=centres.toArrow()), schema
        )
    else:
        row_counts = (points.count(), n_centres)
        nearest_per_tile = map_tiles(
            points,
            centres,
            [row_counts],
            lambda *tile: pa.table(_nearest(*tile)),
            schema,
        )
        nearest = first_per_group(
            nearest_per_tile,
            ["id"],
            [F.rint(F.col("squared") * SCORE_SCALE), "cluster"],
        )
    return nearest.selectExpr("id", "cluster", "sqrt(squared) AS distance")


def _nearest(points: pa.Table | pa.RecordBatch, centres: pa.Table) -> dict:
    """Find candidate centres with one matrix product, then pick the nearest by exact distance."""
    centres = centres.sort_by("id")
    vectors = as_rows(points["vector"])
    means = as_rows(centres["vector"]).values
    nearest_idx = np.empty(len(vectors), int)
    nearest_sq_dist = np.empty(len(vectors))
    for rows in iter_slices(len(vectors), _BATCH_ROWS):
        batch = vectors.take(rows)
        approx_sq_dist = squared_distances(batch, means)
        min_sq_dist = approx_sq_dist.min(axis=1)
        point_idx, centre_idx = np.nonzero(
            approx_sq_dist
            <= (
                min_sq_dist
                + TIE_TOLERANCE
                + ROUNDING_TOLERANCE * (min_sq_dist + batch.squared_lengths)
            )[:, None]
        )
        exact_sq_dist = ((batch.values[point_idx] - means[centre_idx]) ** 2).sum(axis=1)
        best = np.lexsort((np.rint(exact_sq_dist * SCORE_SCALE), point_idx))[
            np.searchsorted(point_idx, np.arange(len(batch)))
        ]
        nearest_idx[rows], nearest_sq_dist[rows] = centre_idx[best], exact_sq_dist[best]
    return {
        "id": points["id"],
        "cluster": centres["id"].to_numpy()[nearest_idx].astype(np.int32),
        "squared": nearest_sq_dist,
    }
