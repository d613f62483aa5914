"""Recommendations and rating predictions from neighbour tables ``(id, rank, neighbour, score)``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.ordering import (
    score_order,
    quantize_score,
    reverse_history_order,
)
from starsift.operators.joins import HARMLESS_KEY_ROWS, broadcast_if_small, skew_join
from starsift.operators.ranking import top_n_per_group, with_position
from starsift.operators.recommend.lists import (
    LIST_LENGTH,
    MAX_SHORT_HISTORY,
    RatingMatrix,
    offer_neighbours,
    collect_candidates,
    aggregate_unseen_candidates,
    top_k_per_user,
)
from starsift.operators.recommend.split import RECENT_HISTORY_LENGTH
from starsift.workspace import materialize, materialize_and_count, store

# Midpoint of the rating scale, predicted when no neighbour contributes a rating.
DEFAULT_RATING = 3.0
_DEPTH_GROWTH = 8
# Number of 64-bit words in each product's Bloom filter. Each rater sets one bit.
_RATER_WORDS = 16
_WEIGHTED_RATING = "similarity * rating_sum"


def recommend_by_items(
    ratings: RatingMatrix, item_neighbours: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Rank products by the sum of their similarities to the products the user reviewed."""
    candidates = offer_neighbours(
        ratings.seen.toDF("user_id", "id"), item_neighbours, ratings.n_users, "score"
    )
    return top_k_per_user(
        aggregate_unseen_candidates(
            candidates, ratings, [F.expr("sum(score) AS score")]
        ),
        k,
    )


def get_recent_products(train: DataFrame) -> DataFrame:
    """Return ``(user_id, id)`` for each user's most recent reviews."""
    recent_reviews = top_n_per_group(
        train, ["user_id"], reverse_history_order(), RECENT_HISTORY_LENGTH
    )
    return materialize(recent_reviews.selectExpr("user_id", "parent_asin AS id"))


def recommend_by_content(
    recent_products: DataFrame,
    ratings: RatingMatrix,
    text_neighbours: DataFrame,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Rank products by how often they are text neighbours of the user's products from :func:`get_recent_products`."""
    candidates = offer_neighbours(
        recent_products,
        text_neighbours,
        RECENT_HISTORY_LENGTH * ratings.n_users,
        "rank AS place",
    )
    votes = aggregate_unseen_candidates(
        candidates,
        ratings,
        [F.expr("int(count(place)) AS votes"), F.expr("min(place) AS best_rank")],
    )
    return top_k_per_user(votes, k, [F.desc("votes"), "best_rank", "parent_asin"])


def recommend_by_users(
    ratings: RatingMatrix, user_neighbours: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Rank products by the sum of similarity-weighted ratings from the user's neighbours."""
    links = user_neighbours.selectExpr(
        "id AS user_id", "neighbour", "score AS similarity"
    )
    neighbour_ratings = ratings.table.selectExpr(
        "user_id AS neighbour", "parent_asin", "rating_sum"
    )
    candidates, remaining_links = _candidates_from_short_histories(
        links, neighbour_ratings, ratings
    )
    recs = top_k_per_user(
        aggregate_unseen_candidates(
            candidates, ratings, [F.expr(f"sum({_WEIGHTED_RATING}) AS score")]
        ),
        k,
    )
    return (
        recs
        if remaining_links is None
        else recs.union(
            _recommend_with_long_histories(
                remaining_links, neighbour_ratings, ratings, k
            )
        )
    )


def item_lists_by_size(
    ratings: RatingMatrix, item_neighbours: DataFrame, sizes: Sequence[int], k: int
) -> DataFrame:
    """Like :func:`recommend_by_items` for each neighbourhood ``size``, reusing the candidates of the largest size."""
    user_items = ratings.seen.toDF("user_id", "id")
    candidates = offer_neighbours(
        user_items,
        item_neighbours,
        ratings.n_users,
        "score",
        _min_neighbourhood_size_sql(sizes),
    )
    return _lists_by_size(candidates, ratings, "score", sizes, k)


def user_lists_by_size(
    ratings: RatingMatrix, user_neighbours: DataFrame, sizes: Sequence[int], k: int
) -> DataFrame:
    """Like :func:`item_lists_by_size`, for :func:`recommend_by_users`."""
    links = user_neighbours.selectExpr(
        "id AS user_id",
        "neighbour",
        "score AS similarity",
        _min_neighbourhood_size_sql(sizes),
    )
    neighbour_ratings = ratings.table.selectExpr(
        "user_id AS neighbour", "parent_asin", "rating_sum"
    )
    candidates, remaining_links = _candidates_from_short_histories(
        links, neighbour_ratings, ratings
    )
    recs = _lists_by_size(candidates, ratings, _WEIGHTED_RATING, sizes, k)
    for size in sizes if remaining_links is not None else ():
        links_for_size = remaining_links.filter(f"least_size <= {size:d}").drop(
            "least_size"
        )
        recs = recs.union(
            _recommend_with_long_histories(
                links_for_size, neighbour_ratings, ratings, k
            ).withColumn("size", F.lit(size))
        )
    return recs


def _min_neighbourhood_size_sql(sizes: Sequence[int]) -> str:
    """Return a SQL expression for the smallest neighbourhood size that includes a neighbour."""
    return f"CASE {' '.join(f'WHEN rank <= {size:d} THEN {size:d}' for size in sorted(sizes))} END AS least_size"


def _lists_by_size(
    candidates: DataFrame,
    ratings: RatingMatrix,
    score_sql: str,
    sizes: Sequence[int],
    k: int,
) -> DataFrame:
    sums_sql = ", ".join(
        f"{size:d}, sum({score_sql}) FILTER (WHERE least_size <= {size:d})"
        for size in sizes
    )
    aggregated = aggregate_unseen_candidates(
        candidates, ratings, [F.expr(f"map({sums_sql}) AS scores")]
    )
    scored = aggregated.selectExpr(
        "user_id", "parent_asin", "explode(scores) AS (size, score)"
    ).filter("score IS NOT NULL")
    top_k = top_n_per_group(scored, ["user_id", "size"], score_order("parent_asin"), k)
    return top_k.select("user_id", "rank", "parent_asin", "score", "size")


def _candidates_from_short_histories(
    links: DataFrame, neighbour_ratings: DataFrame, ratings: RatingMatrix
) -> tuple[DataFrame, DataFrame | None]:
    """Return candidates for users whose neighbours all have short histories, and the other users' links, if any."""
    neighbour_ratings = neighbour_ratings.withColumn("page", F.lit(0))
    if ratings.all_short:
        return _join_neighbour_ratings(links, neighbour_ratings, ratings), None
    # Partial history scans materialize every candidate, so limit them to users with a long-history neighbour.
    long_histories = ratings.long_histories.toDF("neighbour")
    affected_users, n_affected = materialize_and_count(
        links.join(long_histories, "neighbour", "left_semi")
        .select("user_id")
        .distinct()
    )
    short_links, remaining_links = (
        links.join(broadcast_if_small(affected_users, n_affected), "user_id", how)
        for how in ("anti", "semi")
    )
    return _join_neighbour_ratings(
        short_links,
        neighbour_ratings.join(long_histories, "neighbour", "left_anti"),
        ratings,
    ), (remaining_links if n_affected else None)


def _join_neighbour_ratings(
    links: DataFrame, neighbour_ratings: DataFrame, ratings: RatingMatrix
) -> DataFrame:
    """Join each user to their neighbours' ratings, collected into one ``offers`` array per bounded-size page."""
    rating_pages = collect_candidates(
        neighbour_ratings, ["neighbour", "page"], "parent_asin", "rating_sum"
    ).drop("page")
    return skew_join(
        links, rating_pages, "neighbour", "user_id", key_rows=ratings.n_users
    ).drop("neighbour")


def _score_candidates(
    links: DataFrame, neighbour_ratings: DataFrame, ratings: RatingMatrix
) -> DataFrame:
    """Score each user's unseen candidates from :func:`_join_neighbour_ratings`."""
    return aggregate_unseen_candidates(
        _join_neighbour_ratings(links, neighbour_ratings, ratings),
        ratings,
        [F.expr(f"sum({_WEIGHTED_RATING}) AS score")],
    )


def _recommend_with_long_histories(
    links: DataFrame, neighbour_ratings: DataFrame, ratings: RatingMatrix, k: int
) -> DataFrame:
    """Compute exact user-based recommendations without replicating a long history to every linked user.

    This is the threshold algorithm (Fagin, Lotem and Naor, 2003). A long history contributes only
    its top-rated products as candidates, and its remaining ratings are looked up for candidates from
    any neighbour. A list is final once its last entry beats the upper bound on any other product's
    score; for the few unconverged users, the scan is repeated at a greater depth.
    """
    length_flags = neighbour_ratings.groupBy("neighbour").agg(
        F.expr(f"count(*) > {MAX_SHORT_HISTORY} AS is_long")
    )
    flagged = skew_join(neighbour_ratings, length_flags, "neighbour", "parent_asin")
    ranked = with_position(
        flagged, [F.desc("rating_sum"), "parent_asin"], within=["neighbour"]
    )
    ranked = materialize(
        ranked.withColumn("page", F.expr(f"position div {MAX_SHORT_HISTORY}"))
    )

    converged_recs = []
    depth = 2 * k
    n_unconverged = 1
    while n_unconverged:
        unread_filter = f"is_long AND position > {depth}"
        next_unread = ranked.filter(f"is_long AND position = {depth + 1}").selectExpr(
            "neighbour", "rating_sum AS next_rating", "parent_asin AS next_product"
        )
        long_links = materialize(skew_join(links, next_unread, "neighbour", "user_id"))
        candidates = materialize(
            _score_candidates(links, ranked.filter(f"NOT ({unread_filter})"), ratings)
        )
        tail_ratings = _with_ratings(
            candidates.join(long_links, "user_id"),
            ranked.filter(unread_filter),
            ratings,
        )
        partial_scores = candidates.union(
            tail_ratings.selectExpr("user_id", "parent_asin", "similarity * rating_sum")
        )
        recs = materialize(
            top_k_per_user(
                partial_scores.groupBy("user_id", "parent_asin").agg(
                    F.expr("sum(score) AS score")
                ),
                k,
            )
        )
        unconverged_users, n_unconverged = materialize_and_count(
            _find_unconverged_users(recs.filter(f"rank = {k:d}"), long_links)
        )
        converged_recs.append(recs.join(unconverged_users, "user_id", "left_anti"))
        links = links.join(unconverged_users, "user_id", "left_semi")
        depth = depth * _DEPTH_GROWTH
    return reduce(DataFrame.union, converged_recs)


def _with_ratings(
    lookups: DataFrame, neighbour_ratings: DataFrame, ratings: RatingMatrix
) -> DataFrame:
    """Join each ``neighbour``'s rating of a product. A common neighbour and a best seller can form a hot key."""
    return skew_join(
        lookups,
        neighbour_ratings,
        ["neighbour", "parent_asin"],
        "user_id",
        key_rows=ratings.n_users,
    )


def _find_unconverged_users(
    last_entries: DataFrame, long_links: DataFrame
) -> DataFrame:
    """Find users for whom an unread product could still enter the top k, by score or by the id tie-break."""
    upper_bounds = long_links.groupBy("user_id").agg(
        F.expr("sum(similarity * greatest(next_rating, 0D)) AS ceiling"),
        F.expr("max(next_product) FILTER (WHERE next_rating > 0) AS first_unread"),
    )
    margin = quantize_score("score") - quantize_score("ceiling")
    is_converged = (margin > 0) | (margin == 0) & F.expr("parent_asin < first_unread")
    return (
        upper_bounds.join(last_entries, "user_id", "left")
        .filter(~F.coalesce(is_converged, F.lit(False)))
        .select("user_id")
    )


def predict_by_items(
    cases: DataFrame, ratings: RatingMatrix, item_neighbours: DataFrame
) -> DataFrame:
    """Predict each user's single ``(parent_asin, rating)`` from their ratings of products that have it as a neighbour."""
    history = ratings.table.selectExpr("user_id", "parent_asin AS id", "rating_sum")
    targets = cases.selectExpr("user_id", "parent_asin AS neighbour")
    pairs = skew_join(
        history, targets, "user_id", "id", key_rows=ratings.longest_history
    )
    weighted = pairs.join(item_neighbours, ["id", "neighbour"], "left")
    return _predict_weighted_mean(
        cases, weighted.withColumn("score", F.expr("if(id = neighbour, 1D, score)"))
    )


def predict_by_users(
    cases: DataFrame, ratings: RatingMatrix, user_neighbours: DataFrame
) -> DataFrame:
    """Predict each user's single ``(parent_asin, rating)`` from their neighbours' ratings of that product."""
    links = user_neighbours.withColumnRenamed("id", "user_id")
    targets = cases.select("user_id", "parent_asin")
    neighbour_ratings = ratings.table.selectExpr(
        "user_id AS neighbour", "parent_asin", "rating_sum"
    )
    has_few_users = ratings.n_users <= HARMLESS_KEY_ROWS
    lookups = (
        links.join(targets, "user_id")
        if has_few_users
        else store(_prefilter_possible_raters(links, targets, neighbour_ratings))
    )
    return _predict_weighted_mean(
        cases, _with_ratings(lookups, neighbour_ratings, ratings)
    )


def _prefilter_possible_raters(
    links: DataFrame, targets: DataFrame, neighbour_ratings: DataFrame
) -> DataFrame:
    """Join links to each user's target product, keeping only neighbours who may have rated it.

    Few neighbours have rated the target. A small Bloom filter per product drops most others before the next shuffle.
    """
    word_sql = f"pmod(hash(neighbour), {_RATER_WORDS})"
    bit_sql = "shiftleft(1L, int(pmod(xxhash64(neighbour), 64)))"
    bitset_sql = ", ".join(
        f"bit_or(if(word = {i}, bit, 0L))" for i in range(_RATER_WORDS)
    )
    hashed = neighbour_ratings.selectExpr(
        "parent_asin", f"{word_sql} AS word", f"{bit_sql} AS bit"
    )
    bloom_filters = hashed.groupBy("parent_asin").agg(
        F.expr(f"array({bitset_sql}) AS raters")
    )
    lookups = links.join(
        skew_join(targets, bloom_filters, "parent_asin", "user_id"), "user_id"
    )
    return lookups.filter(f"raters[{word_sql}] & {bit_sql} != 0").select(
        "user_id", "neighbour", "parent_asin", "score"
    )


def predict_pairs(
    pairs: DataFrame,
    user_ratings: RatingMatrix,
    item_neighbours: DataFrame,
    neighbour_ratings: RatingMatrix,
    user_neighbours: DataFrame,
) -> DataFrame:
    """Predict ``item_rating`` and ``user_rating`` for distinct user-product pairs, allowing any number per user.

    ``user_ratings`` holds the ratings of the users in ``pairs``, and ``neighbour_ratings`` those of their neighbours.
    """
    keys = ["user_id", "parent_asin"]
    history = user_ratings.table.selectExpr(
        "user_id", "parent_asin AS id", "rating_sum"
    )
    similar_items = skew_join(
        history, item_neighbours, "id", "user_id", key_rows=user_ratings.n_users
    )
    item_support = similar_items.selectExpr(
        "user_id", "neighbour AS parent_asin", "score", "rating_sum"
    )
    item_support = item_support.union(
        history.selectExpr("user_id", "id", "1D", "rating_sum")
    )
    lookups = skew_join(
        pairs,
        user_neighbours.withColumnRenamed("id", "user_id"),
        "user_id",
        "parent_asin",
    )
    user_support = _with_ratings(
        lookups,
        neighbour_ratings.table.selectExpr(
            "user_id AS neighbour", "parent_asin", "rating_sum"
        ),
        neighbour_ratings,
    )
    for output_col, support in {
        "item_rating": item_support,
        "user_rating": user_support,
    }.items():
        means = support.groupBy(keys).agg(
            F.expr(f"sum(score * rating_sum) / sum(score) AS {output_col}")
        )
        pairs = pairs.join(means, keys, "left").fillna(DEFAULT_RATING, output_col)
    return pairs


def _predict_weighted_mean(cases: DataFrame, support: DataFrame) -> DataFrame:
    means = support.groupBy("user_id").agg(
        F.expr("sum(score * rating_sum) / sum(score) AS predicted"),
        F.expr("count(score) AS n_support"),
    )
    return cases.join(means, "user_id", "left").selectExpr(
        "user_id",
        "parent_asin",
        "rating AS actual",
        f"nvl(predicted, {DEFAULT_RATING}D) AS predicted",
        "nvl(n_support, 0) AS n_support",
    )
