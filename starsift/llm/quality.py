"""Document quality classifier based on a factorisation machine (Rendle, 2010).

The features are hashed words, structural text statistics, and metadata. Each feature has a linear weight
and a latent factor vector, and pairwise interactions are inner products of those vectors. All pairs are
summed in linear time as half the difference between the square of the sum and the sum of the squares.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.buffers import (
    LOWER_CASE,
    combine_hashes,
    get_lengths,
    counts_to_row_indices,
    split_words,
    iter_text_chunks,
    iter_window_segments,
    iter_word_segments,
)
from starsift.llm.training import (
    SparseFeatures,
    merge_segment_counts,
    collect_features,
    count_features,
    extract_feature_lists,
    sample_labelled_rows,
    sigmoid,
)
from starsift.reporting import logger

WORD_BUCKETS = 1 << 17
METADATA_BUCKETS = 1 << 12

_N_STATISTICS = 15
# Each statistic lies in [0, 1] and is linearly interpolated between the two nearest of this many knots.
_N_KNOTS = 9
_KNOT_FEATURE_OFFSET = WORD_BUCKETS + METADATA_BUCKETS
# The last feature is 1 in every row, so its weight is the bias.
N_FEATURES = _KNOT_FEATURE_OFFSET + _N_STATISTICS * _N_KNOTS + 1

_BYTE_CLASSES = np.column_stack(
    [
        np.isin(np.arange(256), list(chars.encode()))
        for chars in (
            string.ascii_uppercase,
            string.digits,
            string.whitespace,
            ".,;:",
            "!?",
            "#$%&*+<=>@\\^_`{|}~",
        )
    ]
).astype(float)
_BATCH_SIZE = 64
_MIN_STEPS = 200
_LEARNING_RATE = 0.1
_FACTOR_LEARNING_RATE = 0.02
_REGULARIZATION = 0.02


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the names of its metadata input columns."""

    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...]

    def score(self) -> Column:
        """Return the probability that a row is of good quality, based on its full ``text`` and metadata.

        Every row is scored, and identical rows get identical scores. Null text is treated as empty, and
        null metadata as a separate category. No other column is read.
        """

        @F.arrow_udf("double")
        def predict_quality(column: pa.Array, metadata: pa.Array) -> pa.Array:
            margins = [
                self.margins(_extract_features(texts, metadata[rows]))[0]
                for rows, texts in iter_text_chunks(column)
            ]
            return pa.array(sigmoid(np.concatenate(margins).astype(float)))

        return predict_quality(
            F.col("text").cast("string"), _metadata_features(self.metadata)
        )

    def margins(
        self, features: SparseFeatures
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the log-odds and factor sums per row, and the value-scaled factors per sparse entry."""
        scaled_factors = (
            self.factors.take(features.index, axis=0) * features.value[:, None]
        )
        factor_sums = np.add.reduceat(scaled_factors, features.bounds[:-1])
        entry_terms = (
            self.weights[features.index] * features.value
            - np.einsum("ij,ij->i", scaled_factors, scaled_factors) / 2
        )
        return (
            np.add.reduceat(entry_terms, features.bounds[:-1])
            + np.square(factor_sums).sum(axis=1) / 2,
            factor_sums,
            scaled_factors,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    metadata: Sequence[str] = (),
    max_training_rows: int = 10_000,
    rank: int = 8,
    epochs: int = 3,
    seed: int = 42,
) -> QualityModel:
    """Train on the documents whose ``label_col`` in ``labels`` is 0 (poor) or positive (good).

    Spark extracts features for at most ``max_training_rows`` labelled documents, and the model is fitted
    on the driver with Adagrad. ``metadata`` names columns of ``docs``: numbers are bucketed by power of two
    and other values are hashed as strings. Null labels are ignored and duplicate ids count once. If there
    are no labelled documents, as with an empty table, the model scores everything 0.5.
    """
    input_df = docs.select(
        F.col("doc_id").cast("bigint"),
        F.col("text").cast("string"),
        _metadata_features(metadata).alias("metadata"),
    )
    sample_df = sample_labelled_rows(input_df, labels, label_col, max_training_rows)
    features, targets = collect_features(
        extract_feature_lists(
            sample_df, lambda batch, texts: _extract_features(texts, batch["metadata"])
        )
    )
    model = QualityModel(
        np.zeros(N_FEATURES, "f4"), np.zeros((N_FEATURES, rank), "f4"), tuple(metadata)
    )
    if len(targets):
        _run_gradient_descent(
            model, features, targets > 0, epochs, np.random.default_rng(seed)
        )
    else:
        logger.warning(
            "No document has a label in %r, so the quality model scores everything 0.5.",
            label_col,
        )
    return model


def _run_gradient_descent(
    model: QualityModel,
    features: SparseFeatures,
    is_good: np.ndarray,
    epochs: int,
    rng: np.random.Generator,
) -> None:
    """Minimise the log loss in place. Features absent from the sample stay zero and never affect a score."""
    seen_features = np.flatnonzero(np.bincount(features.index))
    model.factors[seen_features] = rng.normal(
        0, 0.02, (len(seen_features), model.factors.shape[1])
    )
    learning_rates = np.array(
        [_LEARNING_RATE, *[_FACTOR_LEARNING_RATE] * model.factors.shape[1]]
    )
    squared_gradient_sums = np.ones((N_FEATURES, len(learning_rates)), "f4")
    n_batches = -(-len(is_good) // _BATCH_SIZE)
    batches = (
        rows
        for _ in count()
        for rows in np.array_split(rng.permutation(len(is_good)), n_batches)
    )
    for rows in islice(batches, max(epochs * n_batches, _MIN_STEPS)):
        batch = features.take(rows)
        margins, factor_sums, scaled_factors = model.margins(batch)
        weight_gradients = (sigmoid(margins) - is_good[rows])[
            batch.owners
        ] * batch.value
        active_features, inverse = np.unique(batch.index, return_inverse=True)
        entry_gradients = [
            weight_gradients,
            *((factor_sums[batch.owners] - scaled_factors).T * weight_gradients),
        ]
        gradient = np.column_stack(
            [np.bincount(inverse, column) for column in entry_gradients]
        )
        gradient += _REGULARIZATION * np.column_stack(
            [model.weights[active_features], model.factors[active_features]]
        )
        squared_gradient_sums[active_features] += np.square(gradient)
        step = (
            learning_rates * gradient / np.sqrt(squared_gradient_sums[active_features])
        )
        model.weights[active_features] -= step[:, 0]
        model.factors[active_features] -= step[:, 1:]


def _metadata_features(column_names: Sequence[str]) -> Column:
    """Return the hashed feature index of each metadata column, followed by the bias index."""

    def hash_feature(name: str) -> Column:
        string_value = F.col(name).cast("string")
        numeric_value = string_value.try_cast("double")
        magnitude = F.signum(numeric_value) * F.floor(F.log2(F.abs(numeric_value) + 1))
        hashed = F.xxhash64(
            F.lit(name), F.coalesce(magnitude.cast("string"), string_value)
        )
        return (WORD_BUCKETS + F.pmod(hashed, F.lit(METADATA_BUCKETS))).cast("int")

    return F.array(*map(hash_feature, column_names), F.lit(N_FEATURES - 1))


def _extract_features(texts: list[bytes], metadata: pa.Array) -> SparseFeatures:
    """Build one sparse row per text: an L2-normalised bag of words, knot-encoded statistics, then metadata."""
    unigrams, bigrams, n_words, n_adjacent_repeats = _count_words(texts)
    word_values = np.sqrt(unigrams.value / n_words[unigrams.owners]).astype("f4")

    positions = np.clip(
        _compute_text_statistics(texts, unigrams, bigrams, n_words, n_adjacent_repeats),
        0,
        1,
    ) * (_N_KNOTS - 1)
    lower_knots = np.minimum(positions.astype(np.int32), _N_KNOTS - 2)
    knot_indices = (
        _KNOT_FEATURE_OFFSET + _N_KNOTS * np.arange(_N_STATISTICS) + lower_knots
    )
    metadata_indices = metadata.flatten().to_numpy().reshape(len(texts), -1)
    indices = np.hstack([knot_indices, knot_indices + 1, metadata_indices])
    values = np.hstack(
        [
            lower_knots + 1 - positions,
            positions - lower_knots,
            np.ones(metadata_indices.shape),
        ]
    )

    row_ends = np.repeat(unigrams.bounds[1:], indices.shape[1])
    bounds = unigrams.bounds + indices.shape[1] * np.arange(len(texts) + 1)
    return SparseFeatures(
        bounds,
        np.insert(unigrams.index, row_ends, indices.ravel()),
        np.insert(word_values, row_ends, values.ravel()),
    )


def _count_words(
    texts: list[bytes],
) -> tuple[SparseFeatures, SparseFeatures, np.ndarray, np.ndarray]:
    """Count each text's hashed unigrams, hashed bigrams, total words, and words equal to the previous word."""
    unigrams = []
    bigrams = []
    last_word_hash = np.empty(0, np.uint64)
    n_words, n_adjacent_repeats = np.zeros((2, len(texts)), np.int64)
    for row, segments in iter_word_segments(texts):
        words = split_words(segments, LOWER_CASE)
        row_indices, hashes = words.owners, words.hashes()
        unigrams.append(
            count_features(len(segments), row_indices, hashes % np.uint64(WORD_BUCKETS))
        )
        n_words[row:] += words.counts

        row_indices = np.pad(row_indices, (len(last_word_hash), 0))
        hashes = np.append(last_word_hash, hashes)
        same_row = row_indices[1:] == row_indices[:-1]
        last_word_hash = hashes[-1:]
        bigram_hashes = combine_hashes(hashes[:-1], hashes[1:])[same_row] >> np.uint64(
            33
        )
        bigrams.append(
            count_features(len(segments), row_indices[1:][same_row], bigram_hashes)
        )
        n_adjacent_repeats[row:] += np.bincount(
            row_indices[1:][same_row & (hashes[1:] == hashes[:-1])],
            minlength=len(segments),
        )
    return (
        merge_segment_counts(*unigrams),
        merge_segment_counts(*bigrams),
        n_words,
        n_adjacent_repeats,
    )


def _count_byte_classes(texts: list[bytes]) -> np.ndarray:
    counts = np.zeros((len(texts), 256), np.int64)
    for row, segments, _ in iter_window_segments(texts, 1):
        keys = counts_to_row_indices(get_lengths(segments)) * 256 + np.frombuffer(
            b"".join(segments), np.uint8
        )
        counts[row:] += np.bincount(keys, minlength=256 * len(segments)).reshape(
            -1, 256
        )
    return counts


def _compute_text_statistics(
    texts: list[bytes],
    unigrams: SparseFeatures,
    bigrams: SparseFeatures,
    n_words: np.ndarray,
    n_adjacent_repeats: np.ndarray,
) -> np.ndarray:
    """Compute length, repetition, line and character class statistics. Square roots spread out small ratios."""
    n_texts = len(texts)
    inv_n_words = 1 / np.maximum(n_words, 1)
    n_bytes = get_lengths(texts)
    byte_counts = _count_byte_classes(texts)
    n_lines, n_distinct_lines, n_sentence_lines = np.array(
        [_count_lines(text) for text in texts]
    ).T
    inv_n_lines = 1 / np.maximum(n_lines, 1)
    return np.column_stack(
        [
            np.log2(1 + n_words) / 16,
            n_bytes * inv_n_words / 16,
            unigrams.counts * inv_n_words,
            np.sqrt(np.bincount(unigrams.owners, np.square(unigrams.value), n_texts))
            * inv_n_words,
            np.sqrt((np.maximum(n_words - 1, 0) - bigrams.counts) * inv_n_words),
            np.sqrt(n_adjacent_repeats * inv_n_words),
            np.log2(1 + n_words * inv_n_lines) / 8,
            (n_lines - n_distinct_lines) * inv_n_lines,
            n_sentence_lines * inv_n_lines,
            np.sqrt(byte_counts @ _BYTE_CLASSES / np.maximum(n_bytes, 1)[:, None]),
        ]
    )


def _count_lines(text: bytes) -> tuple[int, int, int]:
    lines = list(filter(None, map(bytes.strip, text.splitlines())))
    return len(lines), len(set(lines)), sum(line[-1] in b'.!?"' for line in lines)
