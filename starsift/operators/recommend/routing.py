"""Build final recommendations by routing users to models and backfilling short lists."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.recommend.lists import LIST_LENGTH

POPULARITY = "popularity"
RANDOM = "random"
ITEM_KNN = "item_knn"
USER_KNN = "user_knn"
CONTENT = "content_tfidf"


def pivot_recommendations(
    users: DataFrame, recs_by_method: Mapping[str, DataFrame]
) -> DataFrame:
    """Add each method's ``(user_id, rank, parent_asin)`` table to ``users`` as an array of products in rank order."""
    all_recs = reduce(
        DataFrame.union,
        (
            df.select("user_id", "rank", "parent_asin", F.lit(method).alias("list"))
            for method, df in recs_by_method.items()
        ),
    )
    agg_template = "sort_array(collect_list((rank, parent_asin)) FILTER (WHERE list = '{0}')) AS `{0}`"
    pivoted = all_recs.groupBy("user_id").agg(
        *(F.expr(agg_template.format(method)) for method in recs_by_method)
    )
    product_exprs = (
        f"nvl(`{method}`.parent_asin, array()) AS `{method}`"
        for method in recs_by_method
    )
    return users.join(pivoted, "user_id", "left").selectExpr(
        *users.columns, *product_exprs
    )


def route(
    cases: DataFrame,
    recs_by_method: Mapping[str, DataFrame],
    cold_items: Sequence[str] = (),
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return one row per case and ``method``, with the final ``products`` and their ``sources``.

    ``cases`` holds the cold-start flags. ``recs_by_method`` must include the popularity recommendations,
    which replace every model's output for cold users and backfill it for the others. For a warm user with
    a cold target, the content method returns ``cold_items``. The random baseline is left unchanged.
    """

    def build_result(
        method: str, recs: Column, source: str, backfill: bool = False
    ) -> Column:
        products = F.slice(F.array_union(recs, POPULARITY), 1, k) if backfill else recs
        sources = F.transform(
            products,
            lambda _, i: F.when(i < F.size(recs), source).otherwise(POPULARITY),
        )
        return F.struct(
            F.lit(method).alias("method"),
            products.alias("products"),
            sources.alias("sources"),
        )

    def route_method(method: str) -> Column:
        if method in (POPULARITY, RANDOM):
            return build_result(method, F.col(method), method)
        fallback = F.when(
            F.col("cold_user"), build_result(method, F.col(POPULARITY), POPULARITY)
        )
        if method == CONTENT:
            cold_item_recs = F.lit(list(cold_items)).cast("array<string>")
            fallback = fallback.when(
                F.col("cold_item"), build_result(method, cold_item_recs, "cold_items")
            )
        return fallback.otherwise(
            build_result(method, F.col(method), "model", backfill=True)
        )

    return pivot_recommendations(cases, recs_by_method).select(
        *cases.columns, F.inline(F.array(*map(route_method, recs_by_method)))
    )


def backfill_with_popular(
    users: DataFrame,
    model_recs: DataFrame,
    popular_recs: DataFrame,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Backfill each user's ``model_recs``, if any, with ``popular_recs`` as ``(user_id, rank, parent_asin, source)``."""
    warm_users = users.withColumn("cold_user", F.lit(False))
    routed = route(
        warm_users, {ITEM_KNN: model_recs, POPULARITY: popular_recs}, k=k
    ).filter(F.col("method") == ITEM_KNN)
    return explode_recommendations(routed).drop("method")


def explode_recommendations(routed: DataFrame) -> DataFrame:
    """Explode routed recommendations into ``(user_id, method, rank, parent_asin, source)`` rows."""
    exploded = routed.selectExpr(
        "user_id", "method", "sources", "posexplode(products) AS (place, product)"
    )
    return exploded.selectExpr(
        "user_id",
        "method",
        "place + 1 AS rank",
        "product AS parent_asin",
        "sources[place] AS source",
    )
