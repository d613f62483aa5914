"""Benchmark decontamination: detect exact and near-duplicate copies of benchmark items in documents.

Sliding windows over each document are hashed with CGK embeddings and looked up in an index of the
benchmark items. Each candidate is then verified with the exact edit distance. A bigram prefilter
skips a window only if it shares too few bigrams with the items to be within the edit budget of any.

A small benchmark is indexed once and the index is shipped to every task. A large one is split into
blocks that are indexed on the executors, and candidate passages are shuffled to the relevant blocks.
Both strategies scan the corpus once.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.buffers import (
    WITHOUT_PUNCTUATION,
    TokenizedTexts,
    combine_hashes,
    doubling_shifts,
    merge_spans,
    sizes_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    iter_row_chunks,
    split_words,
    iter_text_chunks,
)
from starsift.llm.corpus import select_doc_texts
from starsift.llm.edit_embedding import calibrate_hasher, find_best_substring_match
from starsift.llm.passage_routing import route_passages
from starsift.operators.joins import broadcast_if_small
from starsift.workspace import materialize, materialize_and_count, materialize_measured

# Maximum amount of benchmark text per index. The index is tens of times larger than the text.
MAX_BLOCK_BYTES = 1 << 20
# Each item is indexed with the largest window size that fits, using as many windows as needed to cover it.
WINDOW_SIZES = (1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 18, 22, 27, 33, 41, 51, 64)

_PAIR_TABLE_BITS = 20
_TYPOGRAPHIC_MARKS = "\u00a0¡«»¿–—‘’‚“”„…\u3000、。，．？！：；（）「」『』《》"
# Scripts written without spaces: Thai, Lao, Burmese, Khmer, kana and Han.
_UNSPACED = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U000323af]+"
)
# UTF-8 lead bytes of those scripts. Checking for them is much cheaper than running the regex.
_UNSPACED_LEADS = b"\xe0\xe1\xe3\xe4\xe5\xe6\xe7\xe8\xe9\xf0"
_MATCHES = pa.schema(
    (name, pa.int64())
    for name in ("doc_id", "row_key", "item_id", "distance", "item_words", "stop")
)
_MATCHES_SQL = ", ".join(f"{name} bigint" for name in _MATCHES.names)
# Content hash that distinguishes rows with null or duplicate ids.
_ROW_KEY = "xxhash64(nvl(string(text), ''))"


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_share: float = 0.2,
    recall: float = 0.99,
    min_item_words: int = 1,
    seed: int = 42,
) -> DataFrame:
    """Find the ``benchmark`` items ``(item_id, text)`` contained in each document.

    A document contains an item if inserting, deleting or substituting at most ``max_edit_share`` of the
    item's words yields a passage of the document. Case and punctuation are ignored, and in scripts
    without spaces each character counts as a word. Exact copies are always found and there are no false
    positives. The hasher is calibrated to reach ``recall`` on synthetic copies at the maximum distance.

    Returns ``doc_id``, ``row_key`` (a hash of the text), ``item_id``, the minimum ``distance``,
    ``item_words`` and ``stop`` (the end word offset of the first best match). By default every item with
    at least one word is searched for; raise ``min_item_words`` if some are as short as "yes". Null and
    empty texts never match. Duplicate rows in either input match once, and an empty input yields no
    matches. Texts are never truncated, and other columns are ignored.

    The documents are scanned once, regardless of the size of the benchmark.
    """
    config, (items, is_small) = _MatchConfig(
        max_edit_share, recall, min_item_words, seed
    ), _deduplicate_items(benchmark)
    if not is_small:
        return _find_routed_matches(docs, items, config)
    matches = _texts_with_row_key(docs).mapInArrow(
        _ItemIndex(items.toArrow(), config).search, _MATCHES_SQL
    )
    return materialize(matches).distinct()


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_share: float = 0.2,
    recall: float = 0.99,
    min_item_words: int = 1,
    seed: int = 42,
) -> DataFrame:
    """Return the rows of ``docs``, with all columns, for which :func:`find_benchmark_items` finds no match.

    Each row is evaluated on its own full text, so null texts, empty texts and clean duplicates are kept.
    A benchmark that fits in one block is applied as a filter during the scan, so no text is shuffled
    no matter how many rows match. For a larger benchmark, the matches are anti-joined to the rows.
    """
    config, (items, is_small) = _MatchConfig(
        max_edit_share, recall, min_item_words, seed
    ), _deduplicate_items(benchmark)
    if not is_small:
        return drop_contaminated(docs, _find_routed_matches(docs, items, config))
    return docs.filter(~_ItemIndex(items.toArrow(), config).is_held_by(F.col("text")))


def flag_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the minimum ``edit_distance`` (or null) for each row."""
    summary = matches.groupBy("doc_id", "row_key").agg(
        F.count("*").alias("n"), F.min("distance").alias("distance")
    )
    return _join_matches(select_doc_texts(docs), summary, "left").selectExpr(
        "row.doc_id",
        "n IS NOT NULL AS contaminated",
        "nvl(n, 0) AS n_items",
        "distance AS edit_distance",
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the unmatched rows of ``docs``, with all columns. Each row is evaluated on its own text."""
    return _join_matches(
        docs, matches.select("doc_id", "row_key").distinct(), "anti"
    ).select("row.*")


def _join_matches(docs: DataFrame, matches: DataFrame, how: str) -> DataFrame:
    matches, n_matches = materialize_and_count(
        matches.selectExpr("*", "(doc_id, row_key) AS identity")
    )
    keyed_docs = docs.selectExpr(
        "struct(*) AS row",
        f"(bigint(doc_id) AS doc_id, {_ROW_KEY} AS row_key) AS identity",
    )
    return keyed_docs.join(broadcast_if_small(matches, n_matches), "identity", how)


@dataclass(frozen=True)
class _MatchConfig:
    """Match thresholds and target recall for the benchmark search."""

    max_edit_share: float
    recall: float
    min_item_words: int
    seed: int

    def __post_init__(self) -> None:
        if (
            not 0 <= self.max_edit_share < 0.5
            or not 0 < self.recall <= 1
            or self.min_item_words < 1
        ):
            raise ValueError(
                "max_edit_share must be in [0, 0.5), recall in (0, 1], and min_item_words positive"
            )

    def allowed_edits(self, n_words: np.ndarray) -> np.ndarray:
        return np.floor(np.round(n_words * self.max_edit_share, 9)).astype(np.int64)


def _texts_with_row_key(docs: DataFrame) -> DataFrame:
    return select_doc_texts(docs).selectExpr("*", f"{_ROW_KEY} AS row_key")


def _deduplicate_items(benchmark: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized distinct items with a non-null ``id``, and whether they fit in one block."""
    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "binary(string(text)) AS text"
    ).filter("length(text) > 0")
    items, metrics = materialize_measured(
        items.distinct().selectExpr("*", "xxhash64(item_id, text) AS id"),
        n_bytes=F.expr("nvl(sum(length(text)), 0)"),
    )
    return items, metrics["n_bytes"] <= MAX_BLOCK_BYTES


def _find_routed_matches(
    docs: DataFrame, items: DataFrame, config: _MatchConfig
) -> DataFrame:
    routes = route_passages(
        _texts_with_row_key(docs),
        items,
        _split_normalized_words,
        config.allowed_edits,
        MAX_BLOCK_BYTES,
    )
    matches = routes.search(
        lambda passages, block: _ItemIndex(block, config).search_passages(passages),
        f"{_MATCHES_SQL}, id bigint",
    )
    grouped = matches.groupBy("doc_id", "row_key", "id", "item_id", "item_words")
    best_matches = grouped.agg(F.expr("min((distance, stop)) AS closest")).select(
        "*", "closest.*"
    )
    return materialize(best_matches.select(_MATCHES.names)).distinct()


def _split_normalized_words(texts: Sequence[bytes]) -> TokenizedTexts:
    def normalize_unicode(text: bytes) -> bytes:
        normalized = text.decode(errors="replace").casefold()
        for mark in _TYPOGRAPHIC_MARKS:
            normalized = normalized.replace(mark, " ")
        if any(lead_byte in text for lead_byte in _UNSPACED_LEADS):
            normalized = _UNSPACED.sub(
                lambda match: f" {' '.join(match[0])} ", normalized
            )
        return normalized.encode()

    return split_words(
        [text if text.isascii() else normalize_unicode(text) for text in texts],
        WITHOUT_PUNCTUATION,
    )


def _bigram_slots(symbols: np.ndarray) -> np.ndarray:
    return (
        combine_hashes(symbols[:-1], symbols[1:]) >> np.uint64(64 - _PAIR_TABLE_BITS)
    ).view(np.int64)


class _WindowIndex:
    """Locality-sensitive hash (LSH) index over all items that use the same window size."""

    def __init__(
        self,
        size: int,
        items: dict[int, np.ndarray],
        max_edits: np.ndarray,
        recall: float,
        seed: int,
    ):
        # By the pigeonhole principle, one of an item's disjoint windows has at most the average number of edits.
        n_edits = min(
            max(
                max_edits[item] // (len(words) // size) for item, words in items.items()
            ),
            size - 1,
        )
        self.size = size
        self._least_pairs = size - 1 - 2 * n_edits
        self._hasher = calibrate_hasher(size, n_edits, recall, seed)
        self._known_pairs = np.zeros(1 << _PAIR_TABLE_BITS, bool)
        self._known_pairs[
            np.concatenate([_bigram_slots(words) for words in items.values()])
        ] = True

        item_offsets = [
            (item, min(offset, len(words) - size))
            for item, words in items.items()
            for offset in range(0, len(words), size)
        ]
        self._items, self._offsets = np.array(item_offsets).T
        windows = np.array(
            [items[item][offset : offset + size] for item, offset in item_offsets]
        )
        window_indices, keys = map(
            np.concatenate,
            zip(*self._keys(windows, np.arange(len(windows), dtype=np.int32))),
        )
        order = np.argsort(keys)
        self._sorted_keys = keys[order]
        self._key_windows = window_indices[order]

    def candidates(
        self, symbols: np.ndarray, bigram_slots: np.ndarray, n_words: int
    ) -> Iterator[np.ndarray]:
        """Yield stacked text positions, item indices and item offsets for windows that share an LSH key."""
        cumulative_hits = sizes_to_offsets(self._known_pairs[bigram_slots])
        passes_filter = (
            cumulative_hits[self.size - 1 :][:n_words] - cumulative_hits[:n_words]
            >= self._least_pairs
        )
        starts = np.flatnonzero(passes_filter)
        if not len(starts):
            return
        windows = sliding_window_view(symbols, self.size)
        window_hashes = symbols
        for shift in doubling_shifts(1, self.size):
            window_hashes = combine_hashes(
                window_hashes[:-shift], window_hashes[shift:]
            )
        # Deduplicate windows so that repetitive text is hashed only once.
        starts = starts[np.argsort(window_hashes[starts])]
        _, first_indices, n_copies = np.unique(
            window_hashes[starts], return_index=True, return_counts=True
        )
        for window_indices, keys in self._keys(windows, starts[first_indices]):
            low = self._sorted_keys.searchsorted(keys)
            is_hit = self._sorted_keys.take(low, mode="clip") == keys
            n_hits = (
                self._sorted_keys.searchsorted(keys[is_hit], side="right") - low[is_hit]
            )
            pair_bases = np.repeat(window_indices[is_hit], n_hits) * np.int64(
                len(self._items)
            )
            text_windows, item_windows = np.divmod(
                np.unique(
                    pair_bases + self._key_windows[concat_ranges(low[is_hit], n_hits)]
                ),
                len(self._items),
            )
            item_windows = np.repeat(item_windows, n_copies[text_windows])
            yield np.stack(
                [
                    starts[
                        concat_ranges(
                            first_indices[text_windows], n_copies[text_windows]
                        )
                    ],
                    self._items[item_windows],
                    self._offsets[item_windows],
                ]
            )

    def _keys(
        self, windows: np.ndarray, selected: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of ``(indices into selected, LSH keys)`` for the ``selected`` windows."""
        for start in range(0, len(selected), self._hasher.windows_at_once):
            keys = self._hasher.keys(
                windows[selected[start : start + self._hasher.windows_at_once]]
            ).T
            yield (
                start + counts_to_row_indices(np.count_nonzero(keys, axis=1))
            ).astype(np.int32), keys[keys != 0]


class _ItemIndex:
    """Search index over one block of benchmark items, usable from any task."""

    def __init__(self, block: pa.Table, config: _MatchConfig):
        words = _split_normalized_words(block["text"].to_pylist())
        self._ids = block["item_id"].to_pylist()
        self._keys = block["id"].to_pylist()
        self._items = np.split(words.hashes(), words.bounds[1:-1])
        self._lengths = words.counts
        self._allowed = config.allowed_edits(self._lengths)
        items_by_size = defaultdict(dict)
        for item in np.flatnonzero(self._lengths >= config.min_item_words):
            items_by_size[
                max(size for size in WINDOW_SIZES if size <= self._lengths[item])
            ][item] = self._items[item]
        self._indexes = [
            _WindowIndex(size, items, self._allowed, config.recall, config.seed)
            for size, items in items_by_size.items()
        ]

    def search(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_row_chunks(batches):
            matches = [
                (
                    rows["doc_id"][text_idx],
                    rows["row_key"][text_idx],
                    self._ids[item],
                    distance,
                    self._lengths[item],
                    stop,
                )
                for (text_idx, item), (distance, stop) in self._closest_passages(
                    _split_normalized_words(texts)
                ).items()
            ]
            if matches:
                yield pa.record_batch(
                    [list(column) for column in zip(*matches)], schema=_MATCHES
                )

    def search_passages(self, passages: pa.Table) -> pa.Table:
        """Like :meth:`search`, but for normalized passages starting at word offset ``first``. Adds the item ``id``."""
        matches = []
        for rows, texts in iter_row_chunks(passages.to_batches()):
            doc_ids, row_keys, word_offsets = (
                rows[name].to_pylist() for name in ("doc_id", "row_key", "first")
            )
            for (text_idx, item), (distance, stop) in self._closest_passages(
                split_words(texts)
            ).items():
                match = (
                    self._ids[item],
                    distance,
                    self._lengths[item],
                    word_offsets[text_idx] + stop,
                    self._keys[item],
                )
                matches.append(
                    dict(
                        zip(
                            [*_MATCHES.names, "id"],
                            (doc_ids[text_idx], row_keys[text_idx], *match),
                        )
                    )
                )
        return pa.Table.from_pylist(
            matches, _MATCHES.append(pa.field("id", pa.int64()))
        )

    def is_held_by(self, text: Column) -> Column:
        """Return a boolean column that is true where ``text`` contains any indexed item."""

        @F.arrow_udf("boolean")
        def contains_item(column: pa.Array) -> pa.Array:
            has_match = np.zeros(len(column), bool)
            for rows, texts in iter_text_chunks(column):
                has_match[rows][
                    [
                        text_idx
                        for text_idx, _ in self._closest_passages(
                            _split_normalized_words(texts)
                        )
                    ]
                ] = True
            return pa.array(has_match)

        return contains_item(text.cast("string"))

    def _closest_passages(
        self, words: TokenizedTexts
    ) -> dict[tuple[int, int], tuple[int, int]]:
        """Map ``(text index, item index)`` to the best ``(distance, stop)`` for candidates within the edit budget."""
        symbols = np.append(words.hashes(), np.ones(WINDOW_SIZES[-1], np.uint64))
        best_matches = {}
        for text_idx, item, start, stop in self._suspect_regions(words, symbols):
            pattern = self._items[item].tolist()
            region = symbols[
                words.bounds[text_idx] + start : words.bounds[text_idx] + stop
            ].tolist()
            if len(set(pattern).difference(region)) <= self._allowed[item]:
                distance, match_stop = find_best_substring_match(pattern, region)
                if (
                    distance
                    < best_matches.get((text_idx, item), [self._allowed[item] + 1])[0]
                ):
                    best_matches[text_idx, item] = distance, start + match_stop
        return best_matches

    def _suspect_regions(
        self, words: TokenizedTexts, symbols: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return ``(text index, item index, start, stop)`` for the candidate word spans around LSH hits."""
        bigram_slots = _bigram_slots(symbols)
        hits = [
            hit
            for index in self._indexes
            for hit in index.candidates(symbols, bigram_slots, words.bounds[-1])
        ]
        positions, items, offsets = np.hstack([np.empty((3, 0), np.int64), *hits])
        text_indices = np.searchsorted(words.bounds, positions, side="right") - 1
        starts = positions - words.bounds[text_indices] - offsets
        margin = self._allowed[items] + np.minimum(
            self._lengths[items], WINDOW_SIZES[-1]
        )
        stops = np.minimum(
            starts + self._lengths[items] + margin, words.counts[text_indices]
        )
        pair_keys, pair_indices = np.unique(
            text_indices * len(self._items) + items, return_inverse=True
        )
        pair_indices, starts, stops = merge_spans(
            pair_indices, np.maximum(starts - margin, 0), stops
        )
        return zip(
            *(
                column.tolist()
                for column in (
                    *np.divmod(pair_keys[pair_indices], len(self._items)),
                    starts,
                    stops,
                )
            )
        )
