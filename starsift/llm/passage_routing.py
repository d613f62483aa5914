"""Route corpus passages to the benchmark items they may contain, in a single scan of the corpus.

An item that allows ``k`` edits is split into ``k + 1`` pieces, so by the pigeonhole principle every
approximate match contains one piece exactly. A size-bounded Bloom filter of all pieces is broadcast and
used to extract the passages around each hit. Joins on the piece keys then determine which items need
indexing and which item blocks each passage must be compared with. This stage only generates candidates:
it has no false negatives, and matches are verified downstream.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.buffers import (
    TokenizedTexts,
    combine_hashes,
    list_column,
    counts_to_row_indices,
    concat_ranges,
    iter_row_chunks,
    find_run_boundaries,
)
from starsift.operators.joins import skew_join
from starsift.operators.linalg.blocks import (
    TileKernel,
    map_batches,
    map_tiles,
    rows_per_cell,
)
from starsift.reporting import log_metrics
from starsift.workspace import materialize, materialize_measured, spread, store

# Caps the Bloom filter at 32 MB. Beyond a few hundred megabytes of items, the false positive rate rises.
MAX_FILTER_BITS = 1 << 28

_BITS_PER_PIECE = 64
# Longer pieces are truncated to this many words before hashing.
_MAX_PIECE_WORDS = 8
_PROBES = np.random.default_rng(0).integers(0, 2**64, 6, np.uint64) | np.uint64(1)
# Passage bytes that count as one tile row. Sizing tiles by bytes bounds their memory use.
_BYTES_PER_ROW = 1024

WordSplitter = Callable[[Sequence[bytes]], TokenizedTexts]


@dataclass(frozen=True)
class PassageRoutes:
    """Candidate ``passages`` and ``items`` assigned to each ``cell``, with the per-cell sizes of both.

    Each passage has its source row's ``doc_id`` and ``row_key``, the index of its ``first`` word in that
    row, and its words as ``text``. The items in a cell total roughly one block of bytes.
    """

    passages: DataFrame
    items: DataFrame
    sizes: list[tuple[int, int]]

    def search(self, kernel: TileKernel, schema: str) -> DataFrame:
        """Apply ``kernel`` to each cell's items and passages, processing passages in tiles of bounded size."""
        return map_tiles(self.passages, self.items, self.sizes, kernel, schema)


def route_passages(
    rows: DataFrame,
    items: DataFrame,
    tokenize: WordSplitter,
    max_edits: Callable[[np.ndarray], np.ndarray],
    block_bytes: int,
) -> PassageRoutes:
    """Scan ``rows`` ``(doc_id, row_key, text)`` once for passages that may match the stored ``items`` ``(id, text, ...)``.

    ``tokenize`` splits both inputs into words, and ``max_edits`` maps item word counts to allowed edit counts.
    """
    pieces = materialize(_split_items_into_pieces(items, tokenize, max_edits))
    broadcast_filter = rows.sparkSession.sparkContext.broadcast(
        _PieceBloomFilter.build(pieces)
    )
    schema = (
        "doc_id bigint, row_key bigint, first bigint, text binary, keys array<bigint>"
    )
    raw_passages = rows.mapInArrow(
        lambda batches: broadcast_filter.value.passages(batches, tokenize), schema
    )
    passages = store(
        raw_passages.distinct().selectExpr(
            "*", "xxhash64(doc_id, row_key, first, text) AS id"
        )
    )

    passage_keys = passages.selectExpr("id", "explode(keys) AS key")
    matched_pieces = materialize(
        skew_join(
            pieces.select("id", "key"),
            passage_keys.select("key").distinct(),
            "key",
            "id",
        )
    )
    candidate_items, item_stats = materialize_measured(
        items.join(matched_pieces.select("id").distinct(), "id"),
        n_bytes=F.expr("nvl(sum(length(text)), 0)"),
    )
    n_cells = max(math.ceil(item_stats["n_bytes"] / block_bytes), 1)
    cell_expr = f"int(pmod(id, {n_cells})) AS cell"
    passage_cells = (
        skew_join(
            passage_keys,
            matched_pieces.selectExpr("key", cell_expr).distinct(),
            "key",
            "id",
        )
        .select("id", "cell")
        .distinct()
    )
    routed_passages, candidate_items = store(
        passages.drop("keys").join(passage_cells, "id")
    ), candidate_items.selectExpr("*", cell_expr)

    tile_rows_by_cell = dict(
        routed_passages.groupBy("cell")
        .agg(F.expr(f"sum(ceil(length(text) / {_BYTES_PER_ROW}))"))
        .collect()
    )
    sizes = [
        (tile_rows_by_cell.get(cell, 0), n_items)
        for cell, n_items in enumerate(rows_per_cell(candidate_items, n_cells))
    ]
    log_metrics("Benchmark", indexed_bytes=item_stats["n_bytes"], blocks=n_cells)
    return PassageRoutes(routed_passages, candidate_items, sizes)


def _split_items_into_pieces(
    items: DataFrame,
    tokenize: WordSplitter,
    max_edits: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Return one row per piece, with its hash as ``phrase`` and its ``length`` in words.

    Any match of the item lies within ``reach`` (a power of two) words of the piece. The join key ``key`` is a
    hash of ``phrase`` and ``reach``.
    """

    def split_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_row_chunks(batches):
            words = tokenize(texts)
            n_edits = max_edits(words.counts)
            n_pieces = np.minimum(n_edits + 1, words.counts)
            row_indices, piece_indices = counts_to_row_indices(n_pieces), concat_ranges(
                0, n_pieces
            )
            starts, stops = (
                words.counts[row_indices]
                * (piece_indices + offset)
                // n_pieces[row_indices]
                for offset in range(2)
            )
            lengths = np.minimum(stops - starts, _MAX_PIECE_WORDS)
            phrase_hashes = np.zeros(len(row_indices), np.uint64)
            for length, hashes in _phrase_hashes(words, set(lengths.tolist())):
                phrase_hashes[lengths == length] = hashes[
                    (words.bounds[row_indices] + starts)[lengths == length]
                ]
            reaches = 1 << np.ceil(
                np.log2((words.counts + n_edits)[row_indices])
            ).astype(np.int64)
            keys = combine_hashes(phrase_hashes, reaches.view(np.uint64))
            columns = [
                chunk["id"].take(row_indices),
                phrase_hashes.view(np.int64),
                keys.view(np.int64),
                lengths,
                reaches,
            ]
            yield pa.record_batch(
                columns, names=["id", "phrase", "key", "length", "reach"]
            )

    schema = "id bigint, phrase bigint, key bigint, length bigint, reach bigint"
    return spread(items.select("id", "text"), "id").mapInArrow(split_partition, schema)


def _phrase_hashes(
    words: TokenizedTexts, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n in ``lengths`` with the hashes of the word n-grams starting at every position."""
    hashes = word_hashes = words.hashes()
    for length in range(1, max(lengths, default=0) + 1):
        if length > 1:
            hashes = combine_hashes(hashes[:-1], word_hashes[length - 1 :])
        if length in lengths:
            yield length, hashes


def _bloom_bit_positions(
    hashes: np.ndarray, probe: np.ndarray, n_bits: int
) -> np.ndarray:
    return (hashes * probe >> np.uint64(65 - n_bits.bit_length())).view(np.int64)


@dataclass(frozen=True)
class _PieceBloomFilter:
    """Bloom filter over the phrase hashes and keys of all pieces, plus their distinct lengths and reaches."""

    bits: np.ndarray
    lengths: set[int]
    reaches: list[int]

    @classmethod
    def build(cls, pieces: DataFrame) -> _PieceBloomFilter:
        n_pieces, lengths, reaches = pieces.selectExpr(
            "count(*)", "collect_set(length)", "collect_set(reach)"
        ).first()
        n_bits = min(_BITS_PER_PIECE << n_pieces.bit_length(), MAX_FILTER_BITS)

        def compute_bit_positions(batch: pa.RecordBatch) -> dict:
            hashes = np.append(
                batch["phrase"].to_numpy(), batch["key"].to_numpy()
            ).view(np.uint64)
            return {
                "place": _bloom_bit_positions(hashes, _PROBES[:, None], n_bits).ravel()
            }

        by_word = map_batches(
            pieces.select("phrase", "key"), compute_bit_positions, "place bigint"
        ).groupBy(F.expr("int(place DIV 64) AS word"))
        bitmasks = by_word.agg(
            F.expr("bit_or(shiftleft(1L, int(place % 64))) AS bits")
        ).toArrow()
        bits = np.zeros(n_bits // 64, "<i8")
        bits[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()
        return cls(bits.view(np.uint8), set(lengths), sorted(reaches))

    def passages(
        self, batches: Iterable[pa.RecordBatch], tokenize: WordSplitter
    ) -> Iterator[pa.RecordBatch]:
        """Yield the passages around Bloom filter hits, with the ``keys`` of those hits.

        Hits in the same window of ``reach`` words share a passage, so each word is emitted at most three
        times per reach, even if every position in the text is a hit.
        """
        for chunk, texts in iter_row_chunks(batches):
            words = tokenize(texts)
            for reach, positions, keys in self._sightings(words):
                row_indices = np.searchsorted(words.bounds, positions, side="right") - 1
                run_bounds = find_run_boundaries(
                    row_indices, (positions - words.bounds[row_indices]) // reach
                )
                row_indices = row_indices[run_bounds[:-1]]
                starts = np.maximum(
                    positions[run_bounds[:-1]] - reach, words.bounds[row_indices]
                )
                stops = np.minimum(
                    positions[run_bounds[1:] - 1] + reach, words.bounds[row_indices + 1]
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"].take(row_indices),
                        "row_key": chunk["row_key"].take(row_indices),
                        "first": starts - words.bounds[row_indices],
                        "text": pa.array(
                            words.phrases(starts, stops - starts), pa.binary()
                        ),
                        "keys": list_column(np.diff(run_bounds), keys.view(np.int64)),
                    }
                )

    def _sightings(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(reach, positions, keys)`` for each reach with Bloom filter hits, sorted by position."""
        positions = np.empty(0, np.int64)
        phrase_hashes = np.empty(0, np.uint64)
        for length, hashes in _phrase_hashes(words, self.lengths):
            hits = self._held(hashes)
            hits = hits[
                hits + length
                <= words.bounds[np.searchsorted(words.bounds, hits, side="right")]
            ]
            positions = np.append(positions, hits)
            phrase_hashes = np.append(phrase_hashes, hashes[hits])
        order = np.argsort(positions, kind="stable")
        for reach in self.reaches:
            keys = combine_hashes(phrase_hashes[order], np.uint64(reach))
            if len(hits := self._held(keys)):
                yield reach, positions[order[hits]], keys[hits]

    def _held(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of ``hashes`` the filter might contain. Each probe tests only the remaining candidates."""
        candidates = np.arange(len(hashes))
        for probe in _PROBES:
            bit_positions = _bloom_bit_positions(
                hashes[candidates], probe, 8 * len(self.bits)
            )
            candidates = candidates[
                self.bits[bit_positions >> 3] >> (bit_positions & 7) & 1 == 1
            ]
        return candidates
