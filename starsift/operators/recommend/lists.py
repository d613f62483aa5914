"""Build each user's top-k list of unreviewed products from scored candidates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.ordering import score_order
from starsift.operators.joins import broadcast_if_small, skew_join
from starsift.operators.ranking import SortOrder, top_n_per_group
from starsift.workspace import materialize_and_count, spread

LIST_LENGTH = 10
# Maximum history length that any step processes as a single unit.
MAX_SHORT_HISTORY = 1024
# Target users per aggregation task. Each user has hundreds of candidates, so much larger tasks spill to disk.
USERS_PER_TALLY = 2500


@dataclass(frozen=True)
class RatingMatrix:
    """The training matrix ``(user_id, parent_asin, rating_sum, ...)``.

    ``longest_history`` is an upper bound on the rows per user, and ``n_users`` on the rows per product.
    """

    table: DataFrame
    longest_history: int
    n_users: int

    @property
    def all_short(self) -> bool:
        """Whether every user's history is short enough to process in a single task."""
        return self.longest_history <= MAX_SHORT_HISTORY

    @cached_property
    def long_histories(self) -> DataFrame:
        """The ``user_id`` of each user whose history is too long for a single task."""
        history_lengths = self.table.groupBy("user_id").count()
        return broadcast_if_small(
            *materialize_and_count(
                history_lengths.filter(f"count > {MAX_SHORT_HISTORY}").drop("count")
            )
        )

    @property
    def seen(self) -> DataFrame:
        """The already reviewed user-product pairs, which must not be recommended."""
        return self.table.select("user_id", "parent_asin")


def collect_candidates(rows: DataFrame, keys: Sequence[str], *fields: str) -> DataFrame:
    """Collect a bounded number of rows per key into an ``offers`` array, so they join and shuffle as one row."""
    return rows.groupBy(*keys).agg(_offers(fields))


def offer_neighbours(
    user_items: DataFrame, neighbours: DataFrame, max_rows_per_item: int, *fields: str
) -> DataFrame:
    """Return ``(user_id, offers)`` for each ``(user_id, id)``: the product's neighbours, with any extra ``fields``."""
    candidates_agg = _offers(["neighbour AS parent_asin", *fields])
    return skew_join(
        user_items,
        neighbours,
        "id",
        "user_id",
        key_rows=max_rows_per_item,
        packed=candidates_agg,
    ).drop("id")


def _offers(fields: Sequence[str]) -> Column:
    return F.expr(f"collect_list(struct({', '.join(fields)})) AS offers")


def aggregate_unseen_candidates(
    candidates: DataFrame, ratings: RatingMatrix, agg_exprs: Sequence[Column]
) -> DataFrame:
    """Aggregate ``(user_id, offers, ...)`` by user and product with ``agg_exprs``, excluding reviewed products.

    Each element of ``offers`` is a struct with a ``parent_asin``. For users with short histories, the
    arrays are partitioned by user before being exploded and need no further shuffle. Only the candidates
    of very active users are shuffled by user and product, which distributes them across all tasks.
    """

    def explode_and_aggregate(df: DataFrame) -> DataFrame:
        exploded = df.selectExpr("* EXCEPT (offers)", "inline_outer(offers)")
        aggregated = exploded.groupBy(
            "user_id", F.expr("nvl(parent_asin, reviewed) AS parent_asin")
        ).agg(*agg_exprs, F.expr("count(reviewed) AS n_reviewed"))
        return aggregated.filter("n_reviewed = 0").drop("n_reviewed")

    rows = candidates.unionByName(
        ratings.seen.toDF("user_id", "reviewed"), allowMissingColumns=True
    )
    min_partitions = ratings.n_users // USERS_PER_TALLY
    if ratings.all_short:
        return explode_and_aggregate(spread(rows, "user_id", at_least=min_partitions))
    short_history_rows, long_history_rows = (
        rows.join(ratings.long_histories, "user_id", how)
        for how in ("left_anti", "left_semi")
    )
    return explode_and_aggregate(
        spread(short_history_rows, "user_id", at_least=min_partitions)
    ).union(explode_and_aggregate(long_history_rows))


def top_k_per_user(
    candidates: DataFrame, k: int, order: SortOrder | None = None
) -> DataFrame:
    """Return each user's top ``k`` candidates as ``(user_id, rank, parent_asin, ...)``, ranked by ``score`` by default."""
    top_k = top_n_per_group(
        candidates, ["user_id"], order or score_order("parent_asin"), k
    )
    return top_k.selectExpr(
        "user_id", "rank", "parent_asin", "* EXCEPT (user_id, rank, parent_asin)"
    )
