"""Exact nearest neighbours of very sparse vectors, such as user-product or product-user vectors.

Two vectors score above 0 only if they share a feature, so the search is a self-join on features. A
rare feature occurs in few vectors, which are all candidates for each other. A *frequent* feature,
such as a best seller, is never self-joined. Two passes cover the vectors that contain it instead:

1. Among candidates that share no other feature with a query, the best are those in which the feature
   has the highest relative weight. One short champion list per feature therefore serves every query.
2. The first pass gives each query a score threshold. Any other candidate that could reach it must
   share a second, more frequent feature and have one of the smallest norms among vectors with the
   same frequent entries. An upper bound on the score prunes whole blocks of these candidates at once
   (a top-k form of prefix filtering; Bayardo, Ma and Srikant, 2007).

Vectors stay in long format throughout, so one with millions of entries needs no special handling.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.hashing import set_fingerprint
from starsift.functions.ordering import score_order, quantize_score
from starsift.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small, skew_join
from starsift.operators.neighbours.copies import DuplicateGroups, IdFilter
from starsift.operators.neighbours.pairing import Scorer, best_partners
from starsift.operators.neighbours.selection import TIE_TOLERANCE
from starsift.operators.ranking import top_n_per_group
from starsift.workspace import (
    run_concurrently,
    materialize,
    materialize_and_count,
    materialize_measured,
    spread,
    store,
)

# A feature that occurs in more vectors than this is considered frequent.
MAX_RARE_HOLDERS = 512
# The postings of a vector with more entries than this are repartitioned across all tasks.
_MAX_WHOLE_PROBE = 10_000
# The same applies with at most this many queries, which are too few to split evenly into blocks that fit in memory.
_MAX_SPREAD_PROBES = 32
# A vector with at most this many frequent entries has them inlined in each posting, as the map column ``carried``.
_MAX_CARRIED = 32
_CARRIED_DOT = """if(carried IS NULL OR m_carried IS NULL, 0D, aggregate(
    map_keys(carried), 0D, (total, shared) -> total + carried[shared] * nvl(try_element_at(m_carried, shared), 0D)))"""

# The columns needed to identify and score a pair of vectors.
PAIR = ("slot", "m_slot", "energy", "m_energy", "size", "m_size")

# Filters candidate pairs down to those that may be neighbours.
CandidateFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SimilarityMeasure:
    """A similarity measure, as SQL expressions over a query and a candidate (columns prefixed with ``m_``).

    ``score`` uses ``dot`` and each side's squared norm, ``energy``. ``bound`` is an upper bound on the
    score of two vectors whose least frequent shared feature is known. It uses ``own``, that feature's
    fraction of the squared norm, and ``rest``, the sum of squares of the more frequent features divided
    by that feature's squared value. It must be non-decreasing in ``m_own`` and ``m_rest``. ``single`` is
    the score of two vectors with exactly one shared feature, as a template for the two ``own`` values.
    ``scorer`` is the NumPy equivalent of ``score``.
    """

    score: str
    bound: str
    single: str
    scorer: Scorer


COSINE = SimilarityMeasure(
    score="dot / sqrt(energy * m_energy)",
    bound="sqrt(own * m_own) * (1 + sqrt(rest * m_rest))",
    single="sqrt({} * {})",
    scorer=lambda dot, sq_norm, m_sq_norm: dot / np.sqrt(sq_norm * m_sq_norm),
)
# For binary vectors, where the dot product is the intersection size and the squared norm is the set size.
JACCARD = SimilarityMeasure(
    score="dot / (energy + m_energy - dot)",
    bound="(1 + least(rest, m_rest)) / (1 / own + 1 / m_own - 1 - least(rest, m_rest))",
    single="1 / (1 / {} + 1 / {} - 1)",
    scorer=lambda dot, sq_norm, m_sq_norm: dot / (sq_norm + m_sq_norm - dot),
)


def find_cooccurrence_neighbours(
    entries: DataFrame,
    k: int,
    measure: SimilarityMeasure,
    only: IdFilter = None,
    numbered: bool = False,
) -> DataFrame:
    """Return each id's top ``k`` other ids with a positive score, along with their ``dot`` products.

    ``entries`` has one ``(id, feature, value)`` row per id and feature. It is read several times,
    so it should be materialized. Set ``numbered`` if the ids are long integers that the search can use
    directly, which avoids joining the hits back to their neighbour ids.
    """
    index = PostingIndex.build(entries, k, measure, only, numbered)
    return index.hand_out(index.search())


def prefix_member_columns(rows: DataFrame, *kept: str) -> DataFrame:
    """Prefix all columns except ``kept`` with ``m_`` to disambiguate them in a self-join."""
    return rows.toDF(*(name if name in kept else f"m_{name}" for name in rows.columns))


@dataclass(frozen=True)
class PostingIndex:
    """A materialized inverted index of all candidate vectors.

    ``slots`` assigns each vector a numeric surrogate key that sorts like its id and is cheaper to shuffle.
    A posting has its vector's ``slot``, ``energy`` (squared norm), ``size``, ``signed`` (has a negative
    value) and ``asks`` (is a query), its own ``feature`` and ``value``, and ``crowd`` (the feature's
    frequency, null if it is rare). ``crowds`` lists the frequent features with that count; these are the
    hot keys of every join on features. If ``numbered`` is set, the ids are used directly as slots.
    """

    copies: DuplicateGroups
    slots: DataFrame
    postings: DataFrame
    crowds: DataFrame
    measure: SimilarityMeasure
    n_postings: int
    n_crowded: int
    longest: int
    n_crowds: int
    has_signed: bool
    least_own: float
    numbered: bool

    @classmethod
    def build(
        cls,
        entries: DataFrame,
        k: int,
        measure: SimilarityMeasure,
        only: IdFilter = None,
        numbered: bool = False,
    ) -> PostingIndex:
        """Index ``(id, feature, value)`` rows to find ``k`` neighbours of every id, or of the ids in ``only``."""
        entries = entries.selectExpr("id", "feature", "double(value) AS value").filter(
            "value * value > 0"
        )
        vectors = entries.groupBy("id").agg(
            set_fingerprint(F.struct("feature", "value")).alias("copy_key"),
            F.expr("sum(value * value) AS energy"),
            F.expr("count(*) AS size"),
            F.expr("min(value) < 0 AS signed"),
        )
        feature_counts = entries.groupBy("feature").agg(F.expr("count(*) AS crowd"))
        duplicates, (hot_keys, n_hot_keys) = run_concurrently(
            entries.sparkSession,
            lambda: DuplicateGroups.collapse(vectors, k, only),
            lambda: materialize_and_count(
                feature_counts.filter(f"crowd > {MAX_RARE_HOLDERS}")
            ),
        )
        indexed = duplicates.candidates.orderBy("id").selectExpr(
            "*", "monotonically_increasing_id() AS slot"
        )
        slots = materialize(
            duplicates.candidates.selectExpr("*", "id AS slot") if numbered else indexed
        )
        with_counts = skew_join(
            entries,
            hot_keys,
            "feature",
            "id",
            "left",
            lookup_rows=n_hot_keys,
            key_sizes=hot_keys,
        )
        slot_lookup = slots.drop("copy_key")
        sizes = duplicates.rows.select("id", "size")
        with_slots = skew_join(
            with_counts,
            slot_lookup,
            "id",
            "feature",
            lookup_rows=duplicates.n_rows,
            key_sizes=sizes,
        )
        postings, stats = materialize_measured(
            with_slots.drop("id"),
            n_postings=F.expr("count(*)"),
            n_crowded=F.expr("count(crowd)"),
            longest=F.expr("nvl(max(size), 0)"),
            has_signed=F.expr("count_if(signed AND crowd IS NOT NULL) > 0"),
            least_own=F.expr("nvl(min(nvl2(crowd, value * value / energy, NULL)), 1D)"),
        )
        return cls(
            duplicates,
            slots,
            postings,
            hot_keys,
            measure,
            n_crowds=n_hot_keys,
            numbered=numbered,
            **stats,
        )

    def search(self) -> DataFrame:
        """Return ``(slot, m_slot, score, dot)`` hits that include the top matches of each query vector."""
        first_hits = self.first_pass(self._champions if self.n_crowded else None)
        return (
            self.second_pass(first_hits, self._contenders())
            if self.needs_second_pass
            else first_hits.drop("rank")
        )

    def first_pass(
        self, champions: DataFrame | None, pair_filter: CandidateFilter | None = None
    ) -> DataFrame:
        """Rank each query's top hits among its rare-feature matches and its frequent features' ``champions``."""
        columns = ["feature", "slot", "energy", "size", "value"]
        candidates = self.postings.filter("crowd IS NULL").select(columns)
        if champions is not None:
            # Champions only generate candidate pairs here; all frequent-feature products are added later.
            candidates = candidates.union(
                champions.withColumn("value", F.lit(0.0)).select(columns)
            )
        queries = self.postings.filter("asks").select(columns)
        if (self.n_crowded if pair_filter else self.n_postings) <= MAX_BROADCAST_ROWS:
            return self._best_pairs(queries, candidates, pair_filter)

        # Without a broadcast, joins would shuffle every pair, several times over to look up the frequent entries.
        # Inline those entries instead, and fall back to joins only for pairs where a vector has too many to inline.
        (maps, max_map_size), hints = self._carried, {
            "key_rows": self.longest,
            "lookup_rows": self.n_crowded,
        }
        queries, candidates = (
            skew_join(df, maps, "slot", "feature", "left", **hints)
            for df in (queries, candidates)
        )
        inlined = F.expr(f"carried IS NULL OR size(carried) <= {_MAX_CARRIED}")
        hits = self._best_pairs(
            queries.filter(inlined),
            candidates.filter(inlined),
            pair_filter,
            carrying=True,
        )
        if max_map_size <= _MAX_CARRIED:
            return hits
        for left, right in (
            (queries.filter(~inlined), candidates),
            (queries.filter(inlined), candidates.filter(~inlined)),
        ):
            hits = hits.union(self._best_pairs(left, right, pair_filter))
        return self.ranked(hits.drop("rank"))

    def second_pass(
        self,
        first: DataFrame,
        candidates: DataFrame,
        pair_filter: CandidateFilter = lambda pairs: pairs,
    ) -> DataFrame:
        """Extend the ranked hits in ``first`` with better ones from the frequent-feature postings ``candidates``."""
        first = self._stored(first)
        last_hits = first.filter(f"rank = {self.depth}")
        thresholds = last_hits.select(
            "slot", quantize_score("score").alias("bar"), F.expr("m_slot AS bar_slot")
        )
        queries = skew_join(
            self.crowded.filter("asks"),
            thresholds,
            "slot",
            "feature",
            "left",
            lookup_rows=self.copies.n_rows,
        )
        pairs = pair_filter(self._within_reach(queries, candidates))
        # A pair that shares a rare feature was fully scored in the first pass. Omitting that contribution
        # here underestimates the score, which is harmless unless the contribution can be negative.
        scored = (
            self.score(pairs)
            if self.has_signed
            else self._complete(pairs.selectExpr("*", "0D AS dot"))
        )
        better_hits = scored.filter(_beats_threshold(F.col("score"))).drop(
            "bar", "bar_slot"
        )
        return first.drop("rank").unionByName(
            better_hits.join(first, ["slot", "m_slot"], "left_anti")
        )

    def ranked(self, hits: DataFrame) -> DataFrame:
        """Return each query's top hits with their ``rank``. The input hits must be distinct."""
        return top_n_per_group(hits, ["slot"], score_order("m_slot"), self.depth)

    def score(self, pairs: DataFrame) -> DataFrame:
        """Score distinct pairs that have the ``PAIR`` columns, keeping those with a positive dot product."""
        return self._hits(
            _add_partial_dot_products(
                pairs.selectExpr("*", "0D AS dot"), self.postings, self.n_postings
            )
        )

    def hand_out(self, hits: DataFrame) -> DataFrame:
        """Return the final neighbour lists, with slots mapped back to ids."""
        duplicates = self.copies
        with_ids = (
            hits.withColumnRenamed("m_slot", "neighbour")
            if self.numbered
            else self._named(hits)
        )
        # Key each duplicate group by its query slot from here on: rekeying the ids is cheaper than rekeying their hits.
        query_slots = self.slots.filter("asks").select("copy_key", "slot")
        requested = skew_join(
            duplicates.wanted,
            query_slots,
            "copy_key",
            "id",
            lookup_rows=duplicates.n_rows,
        )
        groups_by_slot = replace(
            duplicates, wanted=requested.selectExpr("id", "slot AS copy_key")
        )
        return groups_by_slot.hand_out(
            with_ids.selectExpr("slot AS copy_key", "neighbour", "score", "dot")
        )

    @property
    def depth(self) -> int:
        """The number of hits to find per query: ``k + 1``, because each query matches itself."""
        return self.copies.k + 1

    @cached_property
    def crowded(self) -> DataFrame:
        """The frequent-feature postings, with ``own`` and ``rest`` as defined in :class:`SimilarityMeasure`.

        ``pattern`` is a fingerprint of all frequent entries of the posting's vector.
        """
        window = "PARTITION BY slot ORDER BY crowd DESC, feature ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        frequent = self.postings.filter("crowd IS NOT NULL").selectExpr(
            "*",
            "value * value / energy AS own",
            f"nvl(sum(value * value) OVER ({window}), 0) / (value * value) AS rest",
        )
        pattern = set_fingerprint(
            F.struct("feature", "value"), Window.partitionBy("slot")
        )
        frequent = frequent.withColumn("pattern", pattern)
        # Without a second pass the window columns are unused, so Spark prunes them.
        return materialize(frequent) if self.needs_second_pass else frequent

    @property
    def needs_second_pass(self) -> bool:
        """Whether the champion lists alone may miss a hit."""
        return self.n_crowds > 1 or self.has_signed

    @cached_property
    def _carried(self) -> tuple[DataFrame, int]:
        """A map of frequent entries per ``slot``, and the largest map size. Maps over the limit may be truncated."""
        capped = top_n_per_group(
            self.crowded.select("slot", "feature", "value"),
            ["slot"],
            ["feature"],
            _MAX_CARRIED + 1,
        )
        entry_map = F.expr(
            "map_from_entries(sort_array(collect_list((feature, value)))) AS carried"
        )
        maps, stats = materialize_measured(
            capped.groupBy("slot").agg(entry_map), most=F.expr("max(size(carried))")
        )
        return maps, stats["most"] or 0

    @cached_property
    def _n_probes(self) -> int:
        return self.slots.filter("asks").count()

    def _best_pairs(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        pair_filter: CandidateFilter | None,
        carrying: bool = False,
    ) -> DataFrame:
        """Join on feature and rank each query's top hits. ``carrying`` means both sides inline frequent entries."""
        prefixed = prefix_member_columns(candidates, "feature")
        pair_columns = PAIR[:4] if carrying else PAIR

        def join_candidates(df: DataFrame) -> DataFrame:
            joined = skew_join(
                df,
                prefixed,
                "feature",
                "slot",
                lookup_rows=self.n_postings,
                key_sizes=self.crowds,
            )
            return (
                joined.withColumn("crowded", F.expr(_CARRIED_DOT))
                if carrying
                else joined
            )

        def score_and_rank(joined: DataFrame) -> DataFrame:
            dot_expr = (
                "sum(value * m_value) + max(crowded)"
                if carrying
                else "sum(value * m_value)"
            )
            pairs = joined.groupBy(*pair_columns).agg(F.expr(f"{dot_expr} AS dot"))
            pairs = pair_filter(pairs) if pair_filter else pairs
            return self.ranked(self._hits(pairs) if carrying else self._complete(pairs))

        is_short = F.col("size") <= _MAX_WHOLE_PROBE
        short_queries = queries.filter(is_short)
        if carrying and not pair_filter:
            if self._n_probes <= _MAX_SPREAD_PROBES:
                return score_and_rank(
                    join_candidates(spread(queries, "slot", "feature"))
                )
            short_hits = best_partners(
                short_queries,
                candidates,
                self.copies.n_rows,
                self.depth,
                self.measure.scorer,
            )
        else:
            # With all of a query's pairs in one partition, aggregating and ranking them need no further
            # shuffle. If the candidates are broadcast, Spark also drops the second repartition.
            short_hits = score_and_rank(
                spread(join_candidates(spread(short_queries, "slot")), "slot")
            )
        if self.longest <= _MAX_WHOLE_PROBE:
            return short_hits
        return short_hits.union(
            score_and_rank(
                join_candidates(spread(queries.filter(~is_short), "slot", "feature"))
            )
        )

    def _named(self, hits: DataFrame) -> DataFrame:
        """Add each hit's candidate id as the ``neighbour`` column."""
        n_rows = self.copies.n_rows
        id_lookup = self.slots.selectExpr("slot AS m_slot", "id AS neighbour")
        # A best seller's champions appear in all its buyers' lists, and detecting these hot keys reads the hits twice.
        hits = hits if n_rows <= MAX_BROADCAST_ROWS else self._stored(hits)
        return skew_join(hits, id_lookup, "m_slot", "slot", lookup_rows=n_rows)

    def _stored(self, hits: DataFrame) -> DataFrame:
        """Materialize the hits, as a compressed table if there are many vectors."""
        return (
            materialize(hits)
            if self.copies.n_rows <= MAX_BROADCAST_ROWS
            else store(hits)
        )

    def _hits(self, pairs: DataFrame) -> DataFrame:
        extra_columns = (name for name in pairs.columns if name not in PAIR)
        return pairs.filter("dot > 0").selectExpr(
            "slot", "m_slot", f"{self.measure.score} AS score", *extra_columns
        )

    def _complete(self, pairs: DataFrame) -> DataFrame:
        """Add the missing frequent-feature products to each pair's ``dot`` and return the scored hits."""
        return self._hits(
            _add_partial_dot_products(pairs, self.crowded, self.n_crowded)
            if self.n_crowded
            else pairs
        )

    @cached_property
    def _champions(self) -> DataFrame:
        """Each frequent feature's top postings by weight, both alone and combined with more frequent features.

        The first set makes the search exact. The second only raises the thresholds, which reduces the
        work in the second pass.
        """
        postings = self.crowded.filter("NOT signed")
        top_single = self._leaders(postings, ["feature"], self.n_crowds)
        if self.n_crowds < 2:
            return materialize(top_single)
        order = [F.expr("-own * (1 + rest)"), "slot"]
        top_combined = top_n_per_group(
            postings.filter("rest > 0"), ["feature"], order, self.depth
        ).drop("rank")
        return materialize(top_single.unionByName(top_combined))

    def _leaders(
        self, postings: DataFrame, group_keys: Sequence[str], n_groups: int
    ) -> DataFrame:
        """Return the postings that can be top hits when the score within a group increases with ``own`` alone.

        Scores are rounded before ranking. Besides the top postings, the result therefore includes those
        that could round to the same score for some query and then win the tie-break with a lower id.
        """
        top = top_n_per_group(
            postings, group_keys, [F.desc("own"), "slot"], self.depth
        ).drop("rank")
        cutoffs = top.groupBy(*group_keys).agg(
            F.expr("min(own) AS last_own"), F.expr("max(slot) AS last_slot")
        )
        with_cutoffs = skew_join(
            postings, cutoffs, group_keys, "slot", lookup_rows=n_groups
        )
        # The score gap is smallest for the query in which the shared feature has the lowest weight.
        cutoff, score = (
            F.expr(self.measure.single.format(f"{self.least_own!r}D", name))
            for name in ("last_own", "own")
        )
        tied = with_cutoffs.filter(
            F.expr("own < last_own AND slot < last_slot")
            & (cutoff - score <= TIE_TOLERANCE)
        )
        return top.union(
            top_n_per_group(tied, [*group_keys, "own"], ["slot"], self.depth).select(
                top.columns
            )
        )

    def _contenders(self) -> DataFrame:
        """Return the frequent-feature postings that can still produce a hit in the second pass.

        Among vectors with the same frequent entries, only those with the smallest norms can be top hits
        on those entries alone.
        """
        postings = self.crowded
        if not self.has_signed:
            postings = self._leaders(
                postings.filter("rest > 0"), ["feature", "pattern"], self.n_crowded
            )
        champions = broadcast_if_small(
            self._champions.select("feature", "slot"), self._champions.count()
        )
        return postings.join(champions, ["feature", "slot"], "left_anti")

    def _within_reach(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the pairs whose upper bound beats the query's threshold on a frequent-feature posting in ``queries``.

        Candidates with the same feature and similar weights form a block, which is pruned with a single check.
        """
        block_expr = "xxhash64(feature, floor(4 * log2(own)), floor(2 * log2(rest)), signed) AS block"
        postings, n_postings = materialize_and_count(
            candidates.selectExpr(
                "feature", block_expr, "slot", "energy", "size", "signed", "own", "rest"
            )
        )
        blocks = postings.groupBy("feature", "block", "signed").agg(
            F.expr("max(own) AS own"),
            F.expr("max(rest) AS rest"),
            F.expr("min(slot) AS slot"),
        )
        # Champion lists already cover pairs with one shared feature, unless negative values invalidate their order.
        unresolved = F.expr("rest > 0 AND m_rest > 0 OR signed OR m_signed")
        may_qualify = unresolved & _beats_threshold(
            F.expr(f"least({self.measure.bound}, 1) + 1e-15")
        )

        def join_and_prune(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
            return skew_join(
                left,
                prefix_member_columns(right, key),
                key,
                "slot",
                lookup_rows=n_postings,
            ).filter(may_qualify)

        queries = spread(
            queries if self.has_signed else queries.filter("rest > 0"),
            "slot",
            "feature",
        )
        query_blocks = join_and_prune(queries, blocks, "feature").select(
            *queries.columns, F.expr("m_block AS block")
        )
        return (
            join_and_prune(query_blocks, postings, "block")
            .select(*PAIR, "bar", "bar_slot")
            .distinct()
        )


def _beats_threshold(score: Column) -> Column:
    """Return whether a candidate with this score outranks the query's last hit; true if the list is not full."""
    margin = quantize_score(score) - F.col("bar")
    return F.coalesce(
        (margin > 0) | (margin == 0) & F.expr("m_slot < bar_slot"), F.lit(True)
    )


def _add_partial_dot_products(
    pairs: DataFrame, postings: DataFrame, n_postings: int
) -> DataFrame:
    """Add each pair's dot product over ``postings`` to ``dot``, expanding only the vector with fewer entries.

    A best seller's champions are paired with all its buyers, so both joins have hot keys.
    """
    entries = postings.select("slot", "feature", "value")
    hints = {"lookup_rows": n_postings, "costly": True}
    oriented = pairs.selectExpr(
        "*",
        "if(size <= m_size, slot, m_slot) AS shorter",
        "if(size <= m_size, m_slot, slot) AS longer",
    )
    expanded = skew_join(
        oriented,
        entries.toDF("shorter", "feature", "value"),
        "shorter",
        "longer",
        "left",
        **hints,
    )
    joined = skew_join(
        expanded,
        entries.toDF("longer", "feature", "other"),
        ["longer", "feature"],
        "shorter",
        "left",
        **hints,
    )
    return joined.groupBy(pairs.drop("dot").columns).agg(
        F.expr("max(dot) + nvl(sum(value * other), 0) AS dot")
    )
