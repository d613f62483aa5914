"""Cell tree layout and score upper bounds for sparse text vectors.

An envelope holds each term's maximum weight over a group of texts. Its score is an upper bound for every text
in the group (block-max pruning; Ding and Suel, 2011), and no term is dropped, however frequent.

Bounds are tight when the texts are similar. To cluster them without pairwise comparisons, each text is assigned
to its most salient term, and each term's parent is the broader term that its texts most often rank next.
Sorting the texts in depth-first order of the resulting term forest co-locates texts on the same topic.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.linalg.blocks import (
    map_batches,
    schema_ddl,
    sum_over_batches,
    with_batch_columns,
)
from starsift.operators.linalg.matrices import SparseRows, as_rows, highest_products
from starsift.operators.neighbours.cell_tree import TreeLayout
from starsift.operators.ranking import first_per_group, with_position
from starsift.workspace import materialize

# Number of texts in a leaf that share an envelope when computing a cell's coarse bound.
_TEXTS_PER_CEILING = 4
_ORDER = [("shelf", "ascending"), ("id", "ascending")]


class SparseGeometry:
    """Geometry for non-negative sparse vectors compared by inner product."""

    def placing_cost(self, n_parts: int) -> int:
        return 0

    def leaves(self, members: pa.Table, rows: SparseRows, n_leaves: int) -> np.ndarray:
        return (
            pc.sort_indices(members, _ORDER).to_numpy().argsort()
            * n_leaves
            // len(rows)
        )

    def outline(self, rows: SparseRows) -> SparseRows:
        return rows

    def bounds(self, probes: SparseRows, envelopes: SparseRows) -> np.ndarray:
        products = np.empty((len(probes), len(envelopes)))
        for rows, columns, values in probes.inner_products(envelopes):
            products[rows, columns] = values
        return products

    def rough_bounds(
        self, rows: SparseRows, leaves: np.ndarray
    ) -> Callable[[SparseRows], np.ndarray]:
        return partial(
            highest_products,
            right=rows.maxima(leaves.argsort().argsort() // _TEXTS_PER_CEILING),
        )


def arrange_texts(members: DataFrame, n_members: int, n_cells: int) -> DataFrame:
    """Assign texts to equal-sized cells by sort key range, regardless of term skew.

    Only per-term and per-cell data is collected to the driver, and only the keys are sorted. The vectors
    are not shuffled; each is assigned a cell by comparing its key with the first key of every cell.
    """
    vectors = members.select("vector")
    (width,) = vectors.select("vector.size").first()
    sum_squares, doc_freq = sum_over_batches(vectors, _compute_term_stats, (2, width))
    # A term is a good clustering signal if it occurs in many texts and has a high weight in them.
    salience = sum_squares / np.sqrt(doc_freq.clip(1))

    def select_top_terms(batch: pa.RecordBatch) -> dict:
        rows = as_rows(batch["vector"])
        scores = rows.values * salience[rows.indices]
        term = _select_best_term(rows, scores, np.zeros(len(rows), np.int32))
        is_broader = (
            sum_squares[rows.indices] > 1.001 * sum_squares[term][rows.entry_rows]
        )
        return {
            "term": term,
            "broader": _select_best_term(rows, scores * is_broader, term),
        }

    edge_counts = (
        map_batches(vectors, select_top_terms, "term int, broader int")
        .groupBy("term", "broader")
        .count()
    )
    edges = first_per_group(
        edge_counts.filter("term != broader"), ["term"], [F.desc("count"), "broader"]
    ).toArrow()
    term_positions = _depth_first_order(
        width, dict(zip(edges["term"].to_pylist(), edges["broader"].to_pylist()))
    )

    def compute_cluster_keys(batch: pa.RecordBatch) -> dict:
        term, broader = select_top_terms(batch).values()
        return {"shelf": term_positions[term] * width + term_positions[broader]}

    def compute_sort_keys(batch: pa.RecordBatch) -> dict:
        return compute_cluster_keys(batch) | {"id": batch["id"]}

    keys = map_batches(
        members.select("id", "vector"),
        compute_sort_keys,
        f"shelf bigint, {schema_ddl(members, 'id')}",
    )
    sorted_keys = with_position(materialize(keys), ["shelf", "id"])
    cell_starts = sorted_keys.filter(
        f"(position - 1) * {n_cells} % {n_members} < {n_cells}"
    )
    boundaries = cell_starts.selectExpr(
        "shelf", "id", f"int((position - 1) * {n_cells} DIV {n_members}) AS cell"
    ).toArrow()

    def assign_cells(batch: pa.RecordBatch) -> dict:
        batch_keys = compute_sort_keys(batch) | {"cell": np.zeros(len(batch), np.int32)}
        combined = pa.concat_tables(
            [boundaries, pa.table(batch_keys).cast(boundaries.schema)]
        )
        order = pc.sort_indices(combined, _ORDER).to_numpy()
        cell = np.empty(len(combined), np.int32)
        cell[order] = np.maximum.accumulate(combined["cell"].to_numpy()[order])
        return {"shelf": batch_keys["shelf"], "cell": cell[len(boundaries) :]}

    return with_batch_columns(members, assign_cells, "shelf bigint, cell int")


TEXT_LAYOUT = TreeLayout(arrange_texts, max_cells=65_536, geometry=SparseGeometry())


def _compute_term_stats(batch: pa.RecordBatch) -> np.ndarray:
    rows = as_rows(batch["vector"])
    return np.array(
        [
            np.bincount(rows.indices, weights, rows.width)
            for weights in (rows.values**2, None)
        ]
    )


def _select_best_term(
    rows: SparseRows, scores: np.ndarray, default_terms: np.ndarray
) -> np.ndarray:
    """Return each row's highest-scoring term (the last on ties), or its default if no score is positive."""
    max_scores = np.zeros(len(rows))
    np.maximum.at(max_scores, rows.entry_rows, scores)
    top_entries = np.flatnonzero(
        (scores >= (1 - 1e-9) * max_scores[rows.entry_rows]) & (scores > 0)
    )
    terms = default_terms.copy()
    terms[rows.entry_rows[top_entries]] = rows.indices[top_entries]
    return terms


def _depth_first_order(n_terms: int, broader: dict[int, int]) -> np.ndarray:
    """Return each term's position in a depth-first traversal, where ``broader`` maps a term to its parent."""
    children = defaultdict(list)
    for term in range(n_terms):
        children[broader.get(term)].append(term)
    traversal, stack = [], children.pop(None)
    while stack:
        traversal.append(stack.pop())
        stack.extend(children.pop(traversal[-1], ()))
    return np.argsort(traversal)
