"""Deduplicate vectors so that the search runs once per distinct vector.

Many users and products have identical vectors, and a single duplicate group can account for a large
fraction of all rows. Its members have the same neighbours, so only one of them needs to be queried.
Since ties are broken by lowest id, only its first ``k + 1`` members can appear in any neighbour list.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.ordering import score_order
from starsift.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small, skew_join
from starsift.operators.ranking import top_n_per_group
from starsift.workspace import materialize, materialize_and_count

# The ids to find neighbours for: a short sequence, a DataFrame with an ``id`` column, or None for all ids.
IdFilter = Sequence | DataFrame | None

# Below this row count, separating out the duplicates is slower than shuffling all rows.
MIN_PREFILTER_ROWS = 32_768


@dataclass(frozen=True)
class DuplicateGroups:
    """Materialized ``rows`` of ``(id, copy_key, ...)``, grouped by the vector fingerprint ``copy_key``.

    ``candidates`` are the rows that can be neighbours; ``asks`` marks one query row per requested group. If
    ``in_place`` is set, they can be read without a shuffle and need not be materialized again.
    """

    rows: DataFrame
    wanted: DataFrame
    candidates: DataFrame
    k: int
    n_rows: int
    in_place: bool = False

    @classmethod
    def collapse(
        cls, df: DataFrame, k: int, query_ids: IdFilter = None, bulky: bool = False
    ) -> DuplicateGroups:
        """Group duplicates for a search for ``k`` neighbours of every id, or of ``query_ids`` if given.

        Set ``bulky`` for wide rows to shuffle only those with duplicates, provided their keys can be broadcast.
        """
        df, n_rows = materialize_and_count(df)
        requested = df.select("id", "copy_key")
        candidates = _limit_duplicates(df, k + 1)
        in_place = False
        if bulky and n_rows >= MIN_PREFILTER_ROWS:
            dup_keys, n_dup_keys = materialize_and_count(
                df.groupBy("copy_key").count().filter("count > 1").drop("count")
            )
            if in_place := n_dup_keys <= MAX_BROADCAST_ROWS:
                unique, duplicates = (
                    df.join(F.broadcast(dup_keys), "copy_key", how)
                    for how in ("anti", "semi")
                )
                candidates = unique.withColumn("asks", F.lit(True)).union(
                    materialize(_limit_duplicates(duplicates, k + 1))
                )
        if query_ids is not None:
            requested, n_requested = materialize_and_count(
                _filter_by_ids(requested, query_ids)
            )
            groups = broadcast_if_small(
                requested.selectExpr("copy_key", "true AS wanted").distinct(),
                n_requested,
            )
            flagged = candidates.join(groups, "copy_key", "left")
            candidates = flagged.withColumn(
                "asks", F.expr("asks AND wanted IS NOT NULL")
            ).drop("wanted")
            in_place &= n_requested <= MAX_BROADCAST_ROWS
        return cls(df, requested, candidates, k, n_rows, in_place)

    def hand_out(self, hits: DataFrame, ascending: bool = False) -> DataFrame:
        """Expand per-group ``(copy_key, neighbour, score, ...)`` hits into a ranked list for each requested id.

        A group's hits must include its top ``k + 1`` candidates, counting its own members,
        so that ``k`` remain after the self-match is removed.
        """
        fields = ", ".join(name for name in hits.columns if name != "copy_key")
        top = top_n_per_group(
            hits, ["copy_key"], score_order("neighbour", ascending), self.k + 1
        )
        hit_lists = top.groupBy("copy_key").agg(
            F.expr(f"sort_array(collect_list((rank, ({fields}) AS hit))).hit AS hits")
        )
        without_self = f"slice(filter(hits, hit -> hit.neighbour != id), 1, {self.k})"
        joined = skew_join(
            self.wanted, hit_lists, "copy_key", "id", key_rows=self.n_rows
        )
        exploded = joined.selectExpr(
            "id", f"posexplode({without_self}) AS (place, hit)"
        )
        return exploded.selectExpr("id", "place + 1 AS rank", "hit.*")


def _limit_duplicates(df: DataFrame, limit: int) -> DataFrame:
    return top_n_per_group(df, ["copy_key"], ["id"], limit).selectExpr(
        "* EXCEPT (rank)", "rank = 1 AS asks"
    )


def _filter_by_ids(df: DataFrame, ids: Sequence | DataFrame) -> DataFrame:
    if isinstance(ids, DataFrame):
        return df.join(ids.distinct(), "id", "left_semi")
    return df.filter(F.col("id").isin(list(ids)))
