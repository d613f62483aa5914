"""A recommender that is fitted once and then serves recommendations as user histories grow."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.ordering import score_order
from starsift.operators.features import build_interaction_matrix, count_reviews
from starsift.operators.joins import skew_join
from starsift.operators.neighbours.cooccurrence import (
    COSINE,
    find_cooccurrence_neighbours,
)
from starsift.operators.ranking import with_position
from starsift.operators.recommend.baselines import popularity, recommend_popular
from starsift.operators.recommend.lists import LIST_LENGTH, RatingMatrix
from starsift.operators.recommend.neighbourhood import recommend_by_items
from starsift.operators.recommend.routing import backfill_with_popular
from starsift.operators.recommend.split import MIN_WARM_REVIEWS
from starsift.operators.recommend.study import NEIGHBOURHOOD
from starsift.workspace import materialize, materialize_measured


class LiveModel(NamedTuple):
    """Rating-based neighbours for each product, and a popularity ranking of all products."""

    item_neighbours: DataFrame
    popularity_ranking: DataFrame

    @classmethod
    def fit(cls, reviews: DataFrame, n_neighbours: int = NEIGHBOURHOOD) -> LiveModel:
        """Fit on all ``(user_id, parent_asin, rating)`` rows, with no holdout set."""
        entries = build_interaction_matrix(reviews).selectExpr(
            "parent_asin AS id", "user_id AS feature", "rating_sum AS value"
        )
        item_neighbours = find_cooccurrence_neighbours(
            materialize(entries), n_neighbours, COSINE
        ).drop("dot")
        return cls(
            item_neighbours,
            with_position(popularity(reviews), score_order("parent_asin"), name="rank"),
        )

    def lists(self, histories: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
        """Recommend products for the users in ``histories``, which has one ``(user_id, parent_asin)`` row per review.

        Users with enough reviews get item-based recommendations first. Popular products backfill the remaining slots.
        """
        histories = materialize(histories)
        users, bounds = materialize_measured(
            count_reviews(histories, "user_id"),
            longest_history=F.expr("nvl(max(n_reviews), 0)"),
            n_users=F.count("*"),
        )
        seen = materialize(histories.distinct())
        warm_users = users.filter(f"n_reviews >= {MIN_WARM_REVIEWS}")
        warm_histories = skew_join(
            seen,
            warm_users,
            "user_id",
            "parent_asin",
            "left_semi",
            lookup_rows=bounds["n_users"],
        )
        item_recs = recommend_by_items(
            RatingMatrix(warm_histories, **bounds), self.item_neighbours, k
        )
        popular_recs = recommend_popular(
            self.popularity_ranking, RatingMatrix(seen, **bounds), k
        )
        return backfill_with_popular(
            users.select("user_id"), item_recs, popular_recs, k
        )
