"""Data selection by importance resampling against a target distribution (DSIR; Xie et al., 2023).

The corpus and the target are each modelled as a bag of hashed word n-grams, and a document's importance
weight is the mean target-to-corpus log-likelihood ratio of its n-grams. Adding Gumbel noise to the
weights and taking the top k gives a weighted sample without replacement.

Texts are tokenised in batches. Each batch is joined with sentinels and split into words in a single
regex pass, and the text offsets are used to drop n-grams that would cross a document boundary.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm import buffers
from starsift.llm.buffers import get_lengths, sizes_to_offsets, iter_row_chunks
from starsift.llm.corpus import select_doc_texts
from starsift.operators.joins import broadcast_if_small
from starsift.operators.ranking import with_position
from starsift.workspace import materialize_and_count, store

# Log ratios are stored as fixed-point integers (thousandths of a nat), so sums are order-independent.
UNITS_PER_NAT = 1000

# Matches runs of digits, lowercase ASCII letters and non-ASCII bytes.
_WORD_PATTERN = re.compile(rb"([0-9a-z\x80-\xff]+)")
_SENTINEL = b"\x00"


@dataclass(frozen=True)
class NgramHasher:
    """Hashes space-joined n-grams of 1 to ``max_words`` words into buckets using CRC-32."""

    max_words: int = 2
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or self.n_buckets < 1:
            raise ValueError("max_words and n_buckets must be positive")

    def features(
        self, texts: Sequence[bytes]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text index and hash bucket of every n-gram in a batch, in chunks of bounded size."""
        joined = _SENTINEL.join(texts).lower()
        text_starts = sizes_to_offsets(get_lengths(texts) + len(_SENTINEL))
        words, text_indices = [], np.empty(0, np.int64)
        for start, stop in _iter_segment_bounds(joined):
            gaps_and_words = _WORD_PATTERN.split(joined[start:stop])
            word_starts = start + sizes_to_offsets(get_lengths(gaps_and_words))[1:-1:2]
            # Carry over the previous segment's last words, which start n-grams that end in this segment.
            n_carried = min(len(words), self.max_words - 1)
            words = words[len(words) - n_carried :] + gaps_and_words[1::2]
            text_indices = np.append(
                text_indices[len(text_indices) - n_carried :],
                text_starts.searchsorted(word_starts, "right") - 1,
            )

            prefixed_words = (
                [b" " + word for word in words] if self.max_words > 1 else []
            )
            hashes = list(map(zlib.crc32, words))
            for offset in range(min(self.max_words, len(words))):
                if offset:
                    hashes = list(map(zlib.crc32, prefixed_words[offset:], hashes))
                is_valid = text_indices[: len(hashes)] == text_indices[offset:]
                is_valid[: max(n_carried - offset, 0)] = False
                yield text_indices[offset:][is_valid], np.array(hashes, np.int64)[
                    is_valid
                ] % self.n_buckets

    def count(self, df: DataFrame) -> np.ndarray:
        """Return the n-gram count per bucket across all texts in ``df``."""

        def count_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(self.n_buckets, np.int64)
            for _, texts in iter_row_chunks(batches):
                for _, buckets in self.features(texts):
                    totals += np.bincount(buckets, minlength=self.n_buckets)
            yield pa.record_batch(
                {"bucket": np.flatnonzero(totals), "n": totals[totals > 0]}
            )

        partial_counts = df.selectExpr("string(text) AS text").mapInArrow(
            count_partition, "bucket long, n long"
        )
        nonzero_counts = (
            partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        )
        counts = np.zeros(self.n_buckets, np.int64)
        counts[nonzero_counts["bucket"].to_numpy()] = nonzero_counts["n"].to_numpy()
        return counts


@dataclass(frozen=True)
class ImportanceModel:
    """Hashed n-gram model whose ``gains`` hold each bucket's target-to-corpus log-likelihood ratio."""

    hasher: NgramHasher
    gains: np.ndarray

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_features`` and ``weight`` (the floored mean log ratio) per row.

        Texts are never truncated. A text that is null or has no words gets a weight of 0.
        """

        def weigh_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk, texts in iter_row_chunks(batches):
                n_features, log_ratio_sums = np.zeros((2, len(texts)), np.int64)
                for text_indices, buckets in self.hasher.features(texts):
                    n_features += np.bincount(text_indices, minlength=len(texts))
                    log_ratio_sums += np.bincount(
                        text_indices, self.gains[buckets], len(texts)
                    ).astype(np.int64)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "n_words": _ngram_to_word_counts(
                            n_features, self.hasher.max_words
                        ),
                        "n_features": n_features,
                        "weight": log_ratio_sums // np.maximum(n_features, 1),
                    }
                )

        return select_doc_texts(docs).mapInArrow(
            weigh_partition, "doc_id long, n_words long, n_features long, weight long"
        )


def fit_importance(
    docs: DataFrame, target: DataFrame, hasher: NgramHasher = NgramHasher()
) -> ImportanceModel:
    """Fit an importance model on the ``text`` n-grams of ``docs`` and ``target``, with add-one smoothing.

    Only ASCII letters are lowercased. Duplicate rows are all counted, and null texts have no n-grams.
    Either DataFrame may be empty, in which case it is treated as a uniform distribution.
    """
    corpus_counts, target_counts = (hasher.count(df) + 1.0 for df in (docs, target))
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    return ImportanceModel(
        hasher, np.floor(UNITS_PER_NAT * np.log(ratios)).astype(np.int64)
    )


def draw(
    weights_df: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Add a ``score`` to the output of :meth:`ImportanceModel.weigh`, and a 1-based ``rank`` to sampled rows.

    The score is the weight plus Gumbel noise derived from a SHA-256 hash of the seed and the id. Among
    rows with at least ``min_words`` words, the top ``percent`` percent by score (rounded down) are sampled,
    with ties broken by the smaller id. All other rows get a null rank. Rows with a null id have no score
    and are neither counted nor sampled. Rows with the same id get the same noise but are ranked separately.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100")
    uniform_expr = f"(bigint(conv(left(sha2('{seed:d}:' || doc_id, 256), 8), 16, 10)) + 0.5D) / {2**32}"
    scored = store(
        weights_df.selectExpr(
            "*", f"weight + floor(-{UNITS_PER_NAT} * ln(-ln({uniform_expr}))) AS score"
        )
    )
    is_eligible = f"score IS NOT NULL AND n_words >= {min_words:d}"

    # Scores are integers within a few tens of thousands of 0, so the histogram stays small for any corpus size.
    histogram = (
        scored.filter(is_eligible)
        .groupBy("score")
        .count()
        .toArrow()
        .sort_by([("score", "descending")])
    )
    cumulative_counts = sizes_to_offsets(histogram["count"].to_numpy())
    sample_size = int(cumulative_counts[-1]) * percent // 100
    if not sample_size:
        return scored.selectExpr("*", "bigint(NULL) AS rank")
    is_candidate = f"{is_eligible} AND score >= {histogram['score'][cumulative_counts.searchsorted(sample_size) - 1].as_py():d}"
    ranked = with_position(
        scored.filter(is_candidate),
        [F.desc("score"), "doc_id", "n_features"],
        name="rank",
    )
    candidates = ranked.withColumn(
        "rank", F.expr(f"if(rank <= {sample_size}, rank, NULL)")
    )
    return candidates.unionByName(
        scored.filter(f"NOT ({is_candidate})"), allowMissingColumns=True
    )


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Filter ``docs`` to the ids sampled by :func:`draw`, keeping all columns. Empty input gives empty output."""
    sampled_ids = (
        draw(model.weigh(docs), percent, min_words, seed)
        .filter("rank IS NOT NULL")
        .select("doc_id")
    )
    return docs.join(
        broadcast_if_small(*materialize_and_count(sampled_ids)), "doc_id", "semi"
    )


def _iter_segment_bounds(joined: bytes) -> Iterator[tuple[int, int]]:
    """Yield segment byte ranges, split at word boundaries. A batch is one segment unless it has a very long text."""
    start = 0
    while start < len(joined):
        stop = start + 2 * buffers.CHUNK_BYTES
        if rest_of_word := _WORD_PATTERN.match(joined, stop):
            stop = rest_of_word.end()
        yield start, stop
        start = stop


def _ngram_to_word_counts(n_features: np.ndarray, max_words: int) -> np.ndarray:
    """Convert n-gram counts to word counts, given that the i-th word ends ``min(i, max_words)`` n-grams."""
    prefix_ngram_counts = sizes_to_offsets(np.arange(1, max_words + 1))
    remaining_ngrams = np.maximum(n_features - prefix_ngram_counts[-1], 0)
    return (
        prefix_ngram_counts.searchsorted(n_features - remaining_ngrams)
        + remaining_ngrams // max_words
    )
