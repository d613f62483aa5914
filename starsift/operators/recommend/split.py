"""Leave-one-out train/test splits and the tables derived from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.ordering import DEFAULT_SEED, random_sort_key
from starsift.operators.features import count_reviews
from starsift.operators.joins import skew_join
from starsift.operators.ranking import with_position

# Users and products with fewer training reviews than this are considered cold.
MIN_WARM_REVIEWS = 3
# Number of recent reviews used to represent a user's current interests.
RECENT_HISTORY_LENGTH = 5

# Orders a user's history by timestamp with nulls last, then by line number.
_HISTORY_SORT_KEY = "ts IS NULL AS undated, ts, line_no"


@dataclass(frozen=True)
class TrainTestSplit:
    """``test`` holds one review per user in ``train``, with that user's training row count in ``user_reviews``."""

    train: DataFrame
    test: DataFrame

    def labelled(self) -> DataFrame:
        """Union the train and test sets, labelled by a ``split`` column."""
        columns = ("line_no", "user_id", "parent_asin", "rating")
        return self.train.selectExpr(*columns, "'train' AS split").union(
            self.test.selectExpr(*columns, "'test'")
        )


def split_by_time(rated: DataFrame) -> TrainTestSplit:
    """Hold out each user's latest review. Users with a single review are excluded from both sets."""
    return _leave_one_out_split(rated, F.expr(f"({_HISTORY_SORT_KEY})"))


def split_at_random(rated: DataFrame, seed: int = DEFAULT_SEED) -> TrainTestSplit:
    """Hold out one review per user uniformly at random, for data without usable timestamps."""
    return _leave_one_out_split(rated, random_sort_key(seed, "line_no"))


def _leave_one_out_split(rated: DataFrame, sort_key: Column) -> TrainTestSplit:
    """Hold out each user's last row by ``sort_key``. Aggregating and anti-joining on the unique ``line_no`` avoids skew."""
    last_review = F.max(
        F.struct(sort_key.alias("priority"), "line_no", "parent_asin", "rating")
    )
    holdout = (
        rated.groupBy("user_id")
        .agg(last_review.alias("held"), F.expr("count(*) - 1 AS user_reviews"))
        .select(
            "held.line_no", "user_id", "held.parent_asin", "held.rating", "user_reviews"
        )
    )
    return TrainTestSplit(
        rated.join(holdout.select("line_no"), "line_no", "left_anti"),
        holdout.filter("user_reviews > 0"),
    )


def add_cold_start_flags(
    split: TrainTestSplit, min_reviews: int = MIN_WARM_REVIEWS
) -> DataFrame:
    """Add the product's training count ``item_reviews`` and the ``cold_user`` and ``cold_item`` flags to the test rows."""
    return add_cold_start_flags_from_counts(
        split.test, count_reviews(split.train, "parent_asin"), min_reviews
    )


def add_cold_start_flags_from_counts(
    test: DataFrame, product_counts: DataFrame, min_reviews: int
) -> DataFrame:
    """Like :func:`add_cold_start_flags`, using precomputed ``n_reviews`` per product instead of the training rows."""
    test_with_counts = skew_join(test, product_counts, "parent_asin", "user_id", "left")
    return test_with_counts.selectExpr(
        *test.columns,
        "nvl(n_reviews, 0) AS item_reviews",
        f"user_reviews < {min_reviews:d} AS cold_user",
        f"nvl(n_reviews, 0) < {min_reviews:d} AS cold_item",
    )


def build_id_index(train: DataFrame) -> DataFrame:
    """Assign dense zero-based user and product indices by first appearance in ``train``, in user and history order."""
    occurrences = train.selectExpr(
        "stack(2, 'user', user_id, 'product', parent_asin) AS (entity, id)",
        f"(user_id, {_HISTORY_SORT_KEY}) AS place",
    )
    first_occurrences = occurrences.groupBy("entity", "id").agg(
        F.expr("min(place) AS place"), F.expr("count(*) AS n_reviews")
    )
    indexed = with_position(first_occurrences, ["place"], within=["entity"])
    return indexed.selectExpr("entity", "id", "position - 1 AS idx", "n_reviews")


def build_user_histories(split: TrainTestSplit) -> DataFrame:
    """Return one row per user with their full ordered history as arrays.

    This is an export format whose row size grows with the user's history; the recommenders use
    the individual rows of ``train`` instead.
    """
    entry_sql = f"({_HISTORY_SORT_KEY}, parent_asin)"
    histories = split.train.groupBy("user_id").agg(
        F.expr(f"sort_array(collect_list({entry_sql})).parent_asin AS history")
    )
    return histories.join(split.test, "user_id").selectExpr(
        "user_id",
        "history",
        f"slice(history, -least(size(history), {RECENT_HISTORY_LENGTH}), {RECENT_HISTORY_LENGTH}) AS last_five",
        "sort_array(array_distinct(history)) AS seen",
        "sort_array(array_union(history, array(parent_asin))) AS seen_with_target",
    )
