"""Exact and approximate cosine nearest-neighbour search over unit-length sparse text vectors ``(id, vector)``.

Nearly every pair of texts shares a term, so joining on terms would shuffle almost all pairs. Instead
the vectors are sharded like a search index: each task holds the postings of one shard, scores one
block of queries against them and emits only each query's top hits. Exact search traverses a cell tree
when there are many queries. Approximate search uses the tree at any size and visits only a few cells.
"""

from __future__ import annotations

from pyspark import Accumulator
from pyspark.sql import DataFrame

from starsift.functions.ordering import score_order
from starsift.operators.neighbours.cell_tree import search_approximate, search_exact
from starsift.operators.neighbours.copies import IdFilter
from starsift.operators.neighbours.index import VectorIndex
from starsift.operators.neighbours.selection import Metric, TileSearch
from starsift.operators.neighbours.text_cells import TEXT_LAYOUT
from starsift.operators.ranking import top_n_per_group
from starsift.workspace import run_concurrently, materialize_and_count

# Neighbours with at least this score matter most, so their allowed miss rate is a third of the overall rate.
HIGH_SIMILARITY_THRESHOLD = 0.5


def text_neighbours(
    vectors: DataFrame,
    k: int,
    only: IdFilter = None,
    comparisons: Accumulator | None = None,
) -> DataFrame:
    """Return each text's ``k`` nearest neighbours with a positive score, excluding the text itself.

    ``only`` restricts which ids are queried, and ``comparisons`` accumulates the comparison count.
    """
    index = VectorIndex.build(vectors, k, only)
    search = TileSearch(Metric.INNER_PRODUCT, k + 1, positive_only=True)
    return index.copies.hand_out(
        search_exact(index, TEXT_LAYOUT, search, comparisons=comparisons)
    )


def find_approximate_text_neighbours(
    vectors: DataFrame,
    k: int,
    recall: float,
    only: IdFilter = None,
    comparisons: Accumulator | None = None,
) -> DataFrame:
    """Approximate :func:`text_neighbours` at the target ``recall``. The returned scores are still exact."""
    index = VectorIndex.build(vectors, k, only)
    search = TileSearch(Metric.INNER_PRODUCT, k + 1, positive_only=True)
    if recall >= 1 or not index.n_probes:
        return index.copies.hand_out(
            search_exact(index, TEXT_LAYOUT, search, comparisons=comparisons)
        )
    recall_targets = {
        "score > 0": recall,
        f"score >= {HIGH_SIMILARITY_THRESHOLD}": 1 - (1 - recall) / 3,
    }
    return index.copies.hand_out(
        search_approximate(index, TEXT_LAYOUT, search, recall_targets, comparisons)
    )


def find_text_matches(queries: DataFrame, corpus: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most similar ``corpus`` texts with a positive score for each query.

    If ``queries`` has a ``bar`` column, the search prunes matches that score clearly below that threshold.
    """
    index, probes = run_concurrently(
        corpus.sparkSession,
        lambda: VectorIndex.build(corpus, k),
        lambda: materialize_and_count(queries.selectExpr("*", "id AS copy_key")),
    )
    hits = search_exact(
        index,
        TEXT_LAYOUT,
        TileSearch(Metric.INNER_PRODUCT, k, positive_only=True),
        probes,
    )
    top_hits = top_n_per_group(hits, ["copy_key"], score_order("neighbour"), k)
    return top_hits.selectExpr("copy_key AS id", "rank", "neighbour", "score")
