"""Near-duplicate detection with SimHash (Charikar, 2002) and a similarity join on segment popcounts.

Each fingerprint is embedded as the popcounts of its 32 two-bit segments. Flipping a bit changes one
popcount by one, so the Manhattan distance between two points is a lower bound on the Hamming distance
between their fingerprints. The axes are split into more groups than the maximum distance. By the
pigeonhole principle, two close points then match exactly on some groups and share a unit cell in the
grid over those axes. Candidate pairs within a cell are filtered by the Manhattan bound first, then by
the exact Hamming distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.buffers import (
    LOWER_CASE,
    counts_to_row_indices,
    concat_ranges,
    find_run_boundaries,
    split_words,
    iter_text_chunks,
    rebatch_by_key,
    iter_word_segments,
)
from starsift.llm.corpus import deduplicate_by_doc_id, select_doc_texts
from starsift.operators.clustering.components import (
    connected_components,
    union_components,
)
from starsift.operators.joins import broadcast_if_small, skew_join
from starsift.workspace import materialize, materialize_and_count, spread

# Larger cells are split into blocks of about this many points. Each pair of blocks is compared as one tile.
POINTS_PER_BLOCK = 2048

_HASH_SEED = 42
_N_SEGMENTS = 32
_LOW_BITS = 0x5555555555555555
# Probability that two random two-bit segments have the same popcount.
_AXIS_AGREEMENT = 3 / 8
# Axes are added to the grids until a point is expected to collide with at most this many others by chance.
_CHANCE_CELL_POINTS = 256
_MAX_GRIDS = 512
_POINTS_AT_ONCE = 1 << 16
_BITS_OF_BYTES = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash fingerprint of the full text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles, after
    ASCII lowercasing; ties give 0. A text shorter than ``shingle_words`` words is a single shingle, and a
    null or blank text has fingerprint 0. Very long texts are processed in segments, with the same result.
    """

    @F.arrow_udf("bigint")
    def simhash_udf(column: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _compute_simhashes(texts, shingle_words)
                    for _, texts in iter_text_chunks(column)
                ]
            )
        )

    return simhash_udf(text.cast("string"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Cluster near-duplicate documents and return ``(doc_id, fingerprint, component_id)``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. The search has no false negatives.
    Identical fingerprints are searched once, and texts without words are matched like any others.

    Rows with a null id are dropped, and the rest are deduplicated by id. Empty input gives an empty
    result. Texts are never truncated, and other columns are ignored.
    """
    if shingle_words < 1 or not 0 <= max_distance <= _N_SEGMENTS - 2:
        raise ValueError(
            f"shingle_words must be positive, and max_distance from 0 to {_N_SEGMENTS - 2}"
        )
    texts = deduplicate_by_doc_id(select_doc_texts(docs), "text")
    fingerprints = materialize(
        texts.select("doc_id", simhash(F.col("text"), shingle_words).alias("node"))
    )
    points, n_points = materialize_and_count(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        find_near_duplicate_edges(points.select("node"), n_points, max_distance)
    )

    members = points.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labeled_nodes = skew_join(members, component_ids, "component", "node").select(
        "node", "component_id"
    )
    return skew_join(fingerprints, labeled_nodes, "node", "doc_id").selectExpr(
        "doc_id", "node AS fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row per :func:`near_duplicate_groups` cluster: the one with the smallest id, with all its columns.

    No text is shuffled if the ids are unique and the set of ids to drop is small enough to broadcast.
    """
    duplicates = near_duplicate_groups(docs, shingle_words, max_distance).filter(
        "doc_id != component_id"
    )
    rows = docs.selectExpr("bigint(doc_id) AS doc_id", "struct(*) AS row")
    duplicate_ids = broadcast_if_small(
        *materialize_and_count(duplicates.select("doc_id"))
    )
    return (
        deduplicate_by_doc_id(rows, "row.text")
        .join(duplicate_ids, "doc_id", "anti")
        .select("row.*")
    )


def find_near_duplicate_edges(
    points: DataFrame, n_points: int, max_distance: int
) -> DataFrame:
    """Return edges ``(a, b)`` between the distinct fingerprints in the ``node`` column.

    The edges give the same connected components as all pairs within ``max_distance`` would. Each task
    emits a spanning forest of the pairs it finds, so the edge count of a dense cluster is linear in its size.
    """
    # Encode each popcount in unary within its two-bit segment, so the Manhattan distance is the popcount of an XOR.
    low = f"(node & {_LOW_BITS})"
    high = f"(shiftrightunsigned(node, 1) & {_LOW_BITS})"
    embedded = points.selectExpr(
        "node", f"{low} | {high} | shiftleft({low} & {high}, 1) AS counts"
    )
    cell_ids = ", ".join(
        f"xxhash64({mask}L, counts & {mask}L)"
        for mask in _grid_masks(n_points, max_distance)
    )
    cell_points = spread(embedded, "node").selectExpr(
        "*", f"explode(array({cell_ids})) AS cell"
    )

    block_counts = cell_points.groupBy("cell").agg(
        F.expr(f"int(ceil(count(*) / {POINTS_PER_BLOCK})) AS n_blocks")
    )
    skewed_cells, n_skewed = materialize_and_count(block_counts.filter("n_blocks > 1"))
    blocks = skew_join(
        cell_points, skewed_cells, "cell", "node", "left", lookup_rows=n_skewed
    ).selectExpr(
        "* EXCEPT (n_blocks)",
        "pmod(xxhash64(node), nvl(n_blocks, 1)) AS block",
        "explode(sequence(0, nvl(n_blocks, 1) - 1)) AS partner",
    )
    tile_expr = (
        "xxhash64(cell, least(block, partner), greatest(block, partner)) AS tile"
    )
    tiles = blocks.selectExpr(tile_expr, "node", "counts")
    find_edges = partial(_find_tile_edges, max_distance=max_distance)
    return (
        spread(tiles, "tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(find_edges, "a bigint, b bigint")
    )


def _compute_simhashes(texts: list[bytes], shingle_words: int) -> np.ndarray:
    bit_votes = np.zeros((len(texts), 64))
    for row, segments in iter_word_segments(texts, shingle_words - 1):
        bit_votes[row:] += _compute_bit_votes(segments, shingle_words)
    return np.packbits(bit_votes > 0, bitorder="little").view("<i8")


def _compute_bit_votes(texts: list[bytes], shingle_words: int) -> np.ndarray:
    """For each text and bit, return the number of shingle hashes with the bit set minus the number with it clear."""
    words = split_words(texts, LOWER_CASE)
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    row_indices = counts_to_row_indices(n_shingles)
    shingles = words.phrases(
        concat_ranges(words.bounds[:-1], n_shingles),
        np.minimum(words.counts, shingle_words)[row_indices],
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)),
        "<u8",
        len(row_indices),
    )
    set_bit_counts = [
        np.bincount(row_indices * 256 + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTES
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return 2 * np.hstack(set_bit_counts) - n_shingles[:, None]


def _grid_masks(n_points: int, max_distance: int) -> list[int]:
    """Return the bitmask of each grid's axes, with one grid for every way to omit ``max_distance`` groups."""
    n_groups = max_distance + 2
    while (
        n_points * _AXIS_AGREEMENT ** (_N_SEGMENTS * (1 - max_distance / n_groups))
        > _CHANCE_CELL_POINTS
        and n_groups < _N_SEGMENTS
        and math.comb(n_groups + 1, max_distance) <= _MAX_GRIDS
    ):
        n_groups += 1
    group_masks = [
        sum(0b11 << 2 * axis for axis in range(group, _N_SEGMENTS, n_groups))
        for group in range(n_groups)
    ]
    masks = [
        sum(subset) for subset in combinations(group_masks, n_groups - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_tile_edges(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_key(batches, "tile", _POINTS_AT_ONCE):
        counts, fingerprints = (
            tiles[name].to_numpy().view(np.uint64) for name in ("counts", "node")
        )
        nodes, node_indices = np.unique(
            fingerprints.view(np.int64), return_inverse=True
        )
        tile_bounds = find_run_boundaries(tiles["tile"].to_numpy())
        tile_stops = np.repeat(tile_bounds[1:], np.diff(tile_bounds))
        roots = np.arange(len(nodes))
        left = np.arange(len(tiles))
        offset = 1
        while len(left := left[left + offset < tile_stops[left]]):
            candidates = left[
                np.bitwise_count(counts[left] ^ counts[left + offset]) <= max_distance
            ]
            matches = candidates[
                np.bitwise_count(
                    fingerprints[candidates] ^ fingerprints[candidates + offset]
                )
                <= max_distance
            ]
            roots = union_components(
                roots, node_indices[matches], node_indices[matches + offset]
            )
            offset += 1
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch({"a": nodes[non_roots], "b": nodes[roots[non_roots]]})
