"""Recommendations from latent factors."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.ordering import DEFAULT_SEED
from starsift.operators.joins import skew_join
from starsift.operators.linalg.blocks import rows_per_cell
from starsift.operators.linalg.svd import svd_of_entries
from starsift.operators.neighbours.index import search_tiles
from starsift.operators.neighbours.selection import (
    ROUNDING_TOLERANCE,
    TIE_TOLERANCE,
    Metric,
    TileSearch,
)
from starsift.operators.ranking import with_position
from starsift.operators.recommend.lists import LIST_LENGTH, RatingMatrix, top_k_per_user
from starsift.workspace import materialize, materialize_and_count, materialize_measured

N_FACTORS = 16
BAND_PRODUCTS = 2048
# Caps the per-band statistics collected to the driver; a larger catalogue gets larger bands.
MAX_BANDS = 1024

_LENGTH = "sqrt(aggregate(vector, 0D, (total, x) -> total + x * x))"


def fit_latent_factors(
    ratings: RatingMatrix, width: int = N_FACTORS, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Compute user and product factors ``(id, vector)`` from the truncated SVD of the mean ratings.

    A user's vector is the rating-weighted sum of their products' vectors, so an inner product is a
    low-rank estimate of how strongly the product is co-rated with that user's history. Scores are
    divided by the leading singular value, which keeps nine decimal places meaningful at any data size.
    """
    entries = ratings.table.selectExpr(
        "parent_asin AS id", "user_id AS feature", "rating_mean AS value"
    )
    products, metrics = materialize_measured(
        svd_of_entries(entries, width, seed=seed),
        length=F.expr("float(sqrt(sum(vector[0] * vector[0])))"),
    )
    scale = metrics["length"] or 1.0
    weighted_sums_sql = ", ".join(
        f"round(sum(value * vector[{dim}]) / {scale!r}D, 11)" for dim in range(width)
    )
    ratings_with_factors = skew_join(
        entries, products, "id", "feature", key_rows=ratings.n_users
    )
    users = (
        ratings_with_factors.groupBy("feature")
        .agg(F.expr(f"array({weighted_sums_sql})"))
        .toDF("id", "vector")
    )
    return users, products


def recommend_by_factors(
    users: DataFrame, products: DataFrame, seen: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top ``k`` unreviewed products using exact maximum inner product search.

    Products are grouped into bands by descending L2 norm. A user's k-th best score in the first band
    is their pruning threshold: a later band is searched only if the score upper bound given by its
    maximum norm reaches that threshold.
    """
    bands = _NormBands.of(products, seen)
    users, n_users = materialize_and_count(
        users.selectExpr("id", "id AS copy_key", "vector", f"{_LENGTH} AS length")
    )
    first_band_top_k = top_k_per_user(
        bands.search(users.withColumn("cell", F.lit(0)), [n_users], k), k
    )
    if len(bands.sizes) == 1:
        return first_band_top_k

    first_band_top_k = materialize(first_band_top_k)
    thresholds = first_band_top_k.filter(f"rank = {k:d}").selectExpr(
        "user_id AS id", "score AS bar"
    )
    user_band_pairs = materialize(
        bands.later_visits(
            users.join(thresholds, "id", "left").fillna(-math.inf, ["bar"])
        )
    )
    remaining_candidates = bands.search(
        user_band_pairs, rows_per_cell(user_band_pairs, len(bands.sizes)), k
    )
    return top_k_per_user(first_band_top_k.drop("rank").union(remaining_candidates), k)


@dataclass(frozen=True)
class _NormBands:
    """Index of product vectors grouped into bands by descending L2 norm.

    Attributes:
        products: Product vectors with their band index in ``cell``.
        sizes: Number of products in each band.
        longest: Maximum vector norm in each band.
        excluded: IDs of already reviewed products, per user and band.
    """

    products: DataFrame
    sizes: Sequence[int]
    longest: Sequence[float]
    excluded: DataFrame

    @classmethod
    def of(cls, products: DataFrame, seen: DataFrame) -> _NormBands:
        ranked_products = with_position(
            products.selectExpr("*", f"{_LENGTH} AS length"), [F.desc("length"), "id"]
        )
        n_products = ranked_products.count()
        band_size = max(BAND_PRODUCTS, math.ceil(n_products / MAX_BANDS))
        banded_products = ranked_products.selectExpr(
            "id", "vector", "length", f"int((position - 1) div {band_size}) AS cell"
        )
        band_stats = sorted(
            banded_products.groupBy("cell").agg(F.count("*"), F.max("length")).collect()
        )
        _, sizes, max_norms = zip(*band_stats or [(0, 0, 0.0)])

        band_lookup = banded_products.selectExpr("id AS parent_asin", "cell")
        reviewed = skew_join(
            seen, band_lookup, "parent_asin", "user_id", lookup_rows=n_products
        )
        excluded = (
            reviewed.groupBy("user_id", "cell")
            .agg(F.collect_list("parent_asin"))
            .toDF("id", "cell", "excluded")
        )
        return cls(banded_products, sizes, max_norms, materialize(excluded))

    def search(
        self, visits: DataFrame, users_per_band: Sequence[int], k: int
    ) -> DataFrame:
        """Return the top-scoring unreviewed products for each user-band pair in ``visits``.

        Only the first ``len(users_per_band)`` bands are searched.
        """
        queries = visits.join(self.excluded, ["id", "cell"], "left")
        candidates = self.products.filter(f"cell < {len(users_per_band)}")
        hits = search_tiles(
            queries,
            candidates,
            list(zip(users_per_band, self.sizes)),
            TileSearch(Metric.INNER_PRODUCT, k),
        )
        return hits.toDF("user_id", "parent_asin", "score")

    def later_visits(self, users: DataFrame) -> DataFrame:
        """Return the user-band pairs left to search after the first band.

        A band is included if its score upper bound reaches the user's threshold in the ``bar`` column.
        """

        def can_reach_threshold(max_norm: Column) -> Column:
            return (
                max_norm * F.col("length") * (1 + ROUNDING_TOLERANCE)
                >= F.col("bar") - TIE_TOLERANCE
            )

        users_with_band_count = users.withColumn(
            "n_bands", F.size(F.filter(F.lit(list(self.longest)), can_reach_threshold))
        )
        return users_with_band_count.filter("n_bands > 1").selectExpr(
            "*", "explode(sequence(1, n_bands - 1)) AS cell"
        )
