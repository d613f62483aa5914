"""Baseline recommenders that need neither a trained model nor a user-product cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.ordering import DEFAULT_SEED, score_order
from starsift.operators.features import count_reviews
from starsift.operators.joins import skew_join
from starsift.operators.ranking import top_n_global, with_position
from starsift.operators.recommend.lists import LIST_LENGTH, RatingMatrix
from starsift.operators.recommend.split import MIN_WARM_REVIEWS
from starsift.workspace import materialize, materialize_and_count, materialize_measured

# Number of top products to broadcast, enough to cover nearly every user's popularity recommendations.
POPULAR_HEAD_SIZE = 500


def popularity(train: DataFrame) -> DataFrame:
    """Compute each product's ``score``: its mean rating weighted by ``log1p`` of its review count."""
    return popularity_from_interactions(
        train.selectExpr("parent_asin", "1 AS n_reviews", "rating AS rating_sum")
    )


def popularity_from_interactions(interactions: DataFrame) -> DataFrame:
    """Compute :func:`popularity` from pre-aggregated rows with ``n_reviews`` and ``rating_sum``."""
    stats = interactions.groupBy("parent_asin").agg(
        F.expr("sum(n_reviews) AS n_reviews"),
        F.expr("sum(rating_sum) / sum(n_reviews) AS avg_rating"),
    )
    return stats.withColumn("score", F.expr("avg_rating * log1p(n_reviews)"))


def recommend_popular(
    scores: DataFrame,
    ratings: RatingMatrix,
    k: int = LIST_LENGTH,
    head_size: int = POPULAR_HEAD_SIZE,
) -> DataFrame:
    """Recommend to each user the ``k`` highest-scoring products they have not reviewed."""
    scores = scores.select("parent_asin", "score")
    top_products = F.broadcast(
        materialize(
            top_n_global(scores, score_order("parent_asin"), head_size, "position")
        )
    )
    reviewed = ratings.seen.join(top_products, "parent_asin", "left")
    seen_positions, stats = materialize_measured(
        reviewed.groupBy("user_id").agg(F.collect_list("position").alias("taken")),
        most_taken=F.expr("nvl(max(size(taken)), 0)"),
    )
    fits_head = f"size(taken) + {k:d} <= {head_size:d}"
    unseen_expr = (
        f"slice(array_except(sequence(1, size(taken) + {k:d}), taken), 1, {k:d})"
    )
    selected = seen_positions.filter(fits_head).selectExpr(
        "user_id", f"posexplode({unseen_expr}) AS (place, position)"
    )
    recs = selected.join(top_products, "position").selectExpr(
        "user_id", "place + 1 AS rank", "parent_asin", "score"
    )
    if stats["most_taken"] + k <= head_size:
        return recs
    # Fall back to the full ranking for users who have reviewed nearly all of the broadcast products.
    fallback_users = seen_positions.filter(f"NOT ({fits_head})").selectExpr(
        "user_id", f"sequence(1L, {k:d}L) AS places"
    )
    return recs.unionByName(
        _select_unseen_at_positions(
            fallback_users,
            ratings,
            with_position(scores, score_order("parent_asin")),
            k,
        )
    )


def recommend_random(
    products: DataFrame,
    ratings: RatingMatrix,
    k: int = LIST_LENGTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Uniformly sample ``k`` unreviewed products for each user. ``products`` must be distinct."""
    numbered, n_products = materialize_and_count(
        with_position(products.select("parent_asin"), ["parent_asin"])
    )
    # Sample without replacement: draw among the remaining positions, then skip earlier draws at or before the result.
    draw_expr = f"1 + pmod(xxhash64({seed:d}, user_id, i), n_free - i)"
    position_expr = f"aggregate(sort_array(drawn), {draw_expr}, (place, earlier) -> place + int(earlier <= place))"
    indices_expr = f"sequence(0, least({k:d}, n_free) - 1)"
    sample_expr = f"aggregate({indices_expr}, cast(array() AS array<bigint>), (drawn, i) -> array_append(drawn, {position_expr}))"
    users = (
        ratings.seen.groupBy("user_id")
        .agg(F.expr(f"{n_products} - count(*) AS n_free"))
        .filter("n_free > 0")
    )
    return _select_unseen_at_positions(
        users.selectExpr("user_id", f"{sample_expr} AS places"), ratings, numbered, k
    )


def get_cold_products(
    train: DataFrame, k: int = LIST_LENGTH, min_reviews: int = MIN_WARM_REVIEWS
) -> DataFrame:
    """Return the first ``k`` products by id that appear in ``train`` with fewer than ``min_reviews`` reviews."""
    cold_products = count_reviews(train, "parent_asin").filter(
        f"n_reviews < {min_reviews:d}"
    )
    return top_n_global(cold_products, ["parent_asin"], k).select(
        "rank", "parent_asin", "n_reviews"
    )


def _select_unseen_at_positions(
    requests: DataFrame, ratings: RatingMatrix, ranked_products: DataFrame, k: int
) -> DataFrame:
    """For each ``(user_id, places)``, return the products at those positions among the user's unreviewed products.

    The overall position of the n-th unreviewed product is n plus the number of reviewed products that
    are preceded by fewer than n unreviewed ones.
    """
    product_positions = ranked_products.select("parent_asin", "position")
    reviewed = skew_join(
        ratings.seen,
        product_positions,
        "parent_asin",
        "user_id",
        key_rows=ratings.n_users,
    )
    ranked_history = with_position(
        reviewed,
        ["position"],
        ["user_id"],
        "ordinal",
        group_rows=ratings.longest_history,
    )
    joined = skew_join(
        ranked_history,
        requests,
        "user_id",
        "position",
        key_rows=ratings.longest_history,
    )
    position_exprs = ", ".join(
        f"max(get(places, {i})) + count_if(position - ordinal < get(places, {i}))"
        for i in range(k)
    )
    selected = joined.groupBy("user_id").agg(
        F.expr(f"array({position_exprs}) AS positions")
    )
    recs = selected.selectExpr(
        "user_id", "posexplode(positions) AS (place, position)"
    ).join(ranked_products, "position")
    return recs.selectExpr(
        "user_id", "place + 1 AS rank", *ranked_products.drop("position").columns
    )
