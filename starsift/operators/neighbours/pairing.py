"""Similarity join for very sparse vectors that avoids shuffling one row per candidate pair.

Probes (query vectors) are hash-partitioned into blocks. Each feature's bounded posting list of members
(indexed vectors) is sent once to every block that has a probe with that feature. Pairs are generated only
inside the block's task, which keeps the top hits. The task streams the posting lists batch by batch and
stores each member's payload once, however many lists contain it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.ordering import SCORE_SCALE
from starsift.operators.joins import skew_join
from starsift.operators.linalg.matrices import SparseRows, iter_slices
from starsift.workspace import materialize_measured, task_slots

# Computes similarities from arrays of dot products, probe squared norms and member squared norms.
Scorer = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

# Approximate cap on both the input member postings and the output hits of one block.
BLOCK_ENTRIES = 2_000_000
_PAIRS_AT_ONCE = 200_000
_MEMBERS_AT_ONCE = 4096
_HITS = "slot bigint, m_slot bigint, score double, dot double, rank int"


def best_partners(
    probes: DataFrame, members: DataFrame, n_probes: int, k: int, scorer: Scorer
) -> DataFrame:
    """Return the ranked top ``k`` members with a positive dot product for each of at most ``n_probes`` probes.

    Both inputs are postings ``(feature, slot, energy, value, carried)``, where ``carried`` is a payload that maps
    the vector's other features to their values. These add to a pair's dot product but do not generate candidates.
    """
    fields = ("slot", "energy", "value", "map_entries(carried) AS carried")
    posting_lists = members.groupBy("feature").agg(
        F.expr(f"collect_list(struct({', '.join(fields)})) AS holders")
    )
    posting_lists, stats = materialize_measured(
        posting_lists.join(
            probes.groupBy("feature").agg(F.expr("count(*) AS n_askers")), "feature"
        ),
        n_pairs=F.expr("nvl(sum(least(n_askers, size(holders)) * size(holders)), 0)"),
        n_askers=F.expr("nvl(sum(n_askers), 0)"),
    )
    n_entries = max(stats["n_pairs"], min(n_probes, stats["n_askers"]) * k)
    n_blocks = max(
        math.ceil(n_entries / BLOCK_ENTRIES), task_slots(probes.sparkSession)
    )
    block_expr = f"int(pmod(xxhash64(slot), {n_blocks})) AS block"
    block_features = (
        probes.selectExpr(block_expr, "feature AS listed")
        .repartition("listed")
        .distinct()
    )
    block_lists = skew_join(
        block_features,
        posting_lists.selectExpr("feature AS listed", "holders"),
        "listed",
        "block",
        key_rows=n_blocks,
    )
    postings = probes.selectExpr(block_expr, "feature", *fields)
    n_pairs = _PAIRS_AT_ONCE
    rows = postings.unionByName(
        block_lists.withColumnRenamed("listed", "feature"), allowMissingColumns=True
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for is_member_side, side in groupby(
            _split_by_side(batches), lambda batch: "holders" in batch.column_names
        ):
            if not is_member_side:
                probe_postings = pa.Table.from_batches(side)
            else:
                yield from _top_hits_in_block(probe_postings, side, k, scorer, n_pairs)

    # Each task receives one block, sorted so that probe postings precede the member posting lists.
    blocks = rows.repartitionById(n_blocks, "block").sortWithinPartitions(
        F.isnotnull("holders")
    )
    return blocks.drop("block").mapInArrow(search_partition, _HITS)


def _split_by_side(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into probe postings and member posting lists.

    Probe postings are copied, since a slice would keep its whole batch in memory.
    """
    for batch in batches:
        if n_postings := batch["holders"].null_count:
            yield batch.drop_columns("holders").take(np.arange(n_postings))
        if n_postings < len(batch):
            yield batch[n_postings:]


class _MemberIndex(NamedTuple):
    """Inverted index from each ``listed`` feature to its ``holders``, as indices into the sorted distinct slots."""

    listed: pa.Array
    holders: SparseRows
    slot: np.ndarray
    energy: np.ndarray
    carried: SparseRows
    carried_row: np.ndarray

    @classmethod
    def read(
        cls, batches: Iterable[pa.RecordBatch], vocabulary: pa.Array
    ) -> _MemberIndex:
        """Build the index without retaining the batches, keeping only payload features in ``vocabulary``."""
        features = []
        posting_chunks = []
        squared_norms = []
        payloads = []
        seen_slots = np.empty(0, np.int64)
        for batch in batches:
            posting_lists = batch["holders"]
            postings = pa.RecordBatch.from_struct_array(posting_lists.flatten())
            slots, values = (
                postings[name].to_numpy().copy() for name in ("slot", "value")
            )
            unique_slots, first_indices = np.unique(slots, return_index=True)
            new_indices = first_indices[
                np.isin(unique_slots, seen_slots, assume_unique=True, invert=True)
            ]
            seen_slots = np.append(seen_slots, slots[new_indices])
            features.append(batch["feature"].take(np.arange(len(batch))))
            posting_chunks.append(
                SparseRows(
                    np.append(0, posting_lists.value_lengths().to_numpy().cumsum()),
                    slots,
                    values,
                    0,
                )
            )
            squared_norms.append(postings["energy"].to_numpy()[new_indices])
            for chunk in iter_slices(len(new_indices), _MEMBERS_AT_ONCE):
                payloads.append(
                    _build_payload_matrix(
                        postings["carried"].take(new_indices[chunk]), vocabulary
                    )
                )
        order = np.argsort(seen_slots)
        slot = seen_slots[order]
        squared_norm = np.concatenate(squared_norms)[order]
        posting_matrix = _drain_to_matrix(posting_chunks, len(slot), slot.searchsorted)
        return cls(
            pa.concat_arrays(features),
            posting_matrix,
            slot,
            squared_norm,
            _drain_to_matrix(payloads, max(len(vocabulary), 1)),
            order,
        )


def _top_hits_in_block(
    postings: pa.Table,
    member_batches: Iterable[pa.RecordBatch],
    k: int,
    scorer: Scorer,
    n_pairs: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` hits per probe for chunks of whole probes, computing about ``n_pairs`` products at a time."""
    vocabulary = postings["carried"].combine_chunks().flatten().field("key").unique()
    members = _MemberIndex.read(member_batches, vocabulary)
    list_index = pc.index_in(postings["feature"], members.listed)
    postings = (
        postings.append_column("list", list_index)
        .filter(list_index.is_valid())
        .sort_by("slot")
    )
    slot, starts = np.unique(postings["slot"].to_numpy(), return_index=True)
    probes = postings.take(starts)
    offsets = np.append(starts, len(postings))
    probe_matrix = SparseRows(
        offsets,
        postings["list"].to_numpy(),
        postings["value"].to_numpy(),
        len(members.listed),
    )
    probe_payloads = _build_payload_matrix(
        probes["carried"].combine_chunks(), vocabulary
    )
    squared_norms = probes["energy"].to_numpy()

    for span in _chunk_by_size(
        np.add.reduceat(members.holders.counts[probe_matrix.indices], starts), n_pairs
    ):
        probe_rows = np.arange(span.start, span.stop)
        pairs, payloads = _indexed_dot_products(
            probe_matrix.take(probe_rows), members.holders, n_pairs
        ), probe_payloads.take(probe_rows)
        dot, payload_rows = pairs.values, members.carried_row[pairs.indices]
        for chunk in _chunk_by_size(members.carried.counts[payload_rows], n_pairs):
            dot[chunk] += _rowwise_dot_products(
                payloads,
                pairs.entry_rows[chunk],
                members.carried.take(payload_rows[chunk]),
            )
        probe, member, dot = (
            values[dot > 0]
            for values in (probe_rows[pairs.entry_rows], pairs.indices, dot)
        )
        score = scorer(dot, squared_norms[probe], members.energy[member])
        # Pairs are already in slot order and the sort is stable, so ties are broken by slot.
        order = np.lexsort((-np.rint(score * SCORE_SCALE), probe))
        rank = (np.arange(len(probe)) - np.searchsorted(probe, probe) + 1).astype(
            np.int32
        )
        top = order[rank <= k]
        hits = {
            "slot": slot[probe[top]],
            "m_slot": members.slot[member[top]],
            "score": score[top],
            "dot": dot[top],
        }
        yield pa.record_batch(hits | {"rank": rank[rank <= k]})


def _chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Slice consecutive items into chunks of total size about ``limit``. An oversized item gets its own chunk."""
    boundaries = (
        np.flatnonzero(
            (np.diff((sizes.cumsum() - sizes) // limit) > 0) | (sizes[1:] > limit)
        )
        + 1
    )
    return (slice(*bounds) for bounds in pairwise([0, *boundaries, len(sizes)]))


def _indexed_dot_products(
    probes: SparseRows, postings: SparseRows, n_pairs: int
) -> SparseRows:
    """Compute dot products over the indexed features for all probe-member pairs that share one, keeping zeros."""
    if len(probes) > 1:
        matches = postings.take(probes.indices)
        rows = probes.entry_rows[matches.entry_rows]
        products = probes.values[matches.entry_rows] * matches.values
        return SparseRows.from_entries(
            rows, matches.indices, products, (len(probes), postings.width)
        )
    # A single probe may have millions of products, so accumulate them in chunks.
    sums = np.zeros(postings.width)
    is_match = np.zeros(postings.width, bool)
    for chunk in _chunk_by_size(postings.counts[probes.indices], n_pairs):
        matches = postings.take(probes.indices[chunk])
        np.add.at(
            sums,
            matches.indices,
            probes.values[chunk][matches.entry_rows] * matches.values,
        )
        is_match[matches.indices] = True
    return SparseRows(
        np.array([0, is_match.sum()]),
        np.flatnonzero(is_match),
        sums[is_match],
        postings.width,
    )


def _drain_to_matrix(
    chunks: list[SparseRows], width: int, to_column_index: Callable = np.asarray
) -> SparseRows:
    """Stack ``chunks`` into one matrix, emptying the list along the way to avoid holding two copies in memory."""
    offsets = np.append(0, np.concatenate([chunk.counts for chunk in chunks]).cumsum())
    indices = np.empty(offsets[-1], np.int32)
    values = np.empty(offsets[-1])
    stop = offsets[-1]
    while chunks:
        chunk = chunks.pop()
        entries = slice(stop - len(chunk.values), stop)
        indices[entries], values[entries], stop = (
            to_column_index(chunk.indices),
            chunk.values,
            entries.start,
        )
    return SparseRows(offsets, indices, values, width)


def _build_payload_matrix(payloads: pa.ListArray, vocabulary: pa.Array) -> SparseRows:
    """Build a sparse matrix with one row per payload, dropping features that are not in ``vocabulary``."""
    features, values = payloads.flatten().flatten()
    rows = payloads.value_parent_indices().to_numpy()
    columns = pc.index_in(features, vocabulary).fill_null(-1).to_numpy()
    entries = (array[columns >= 0] for array in (rows, columns, values.to_numpy()))
    return SparseRows.from_entries(*entries, (len(payloads), max(len(vocabulary), 1)))


def _rowwise_dot_products(
    left: SparseRows, rows: np.ndarray, right: SparseRows
) -> np.ndarray:
    """Compute the dot product of each row ``i`` of ``right`` with row ``rows[i]`` of ``left``."""
    left_keys = left.entry_rows * left.width + left.indices
    right_keys = rows[right.entry_rows] * left.width + right.indices
    positions = np.searchsorted(left_keys, right_keys)
    found = np.append(left_keys, -1)[positions] == right_keys
    return np.bincount(
        right.entry_rows[found],
        left.values[positions[found]] * right.values[found],
        len(right),
    )
