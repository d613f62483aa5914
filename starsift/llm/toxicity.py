"""Toxicity severity grading with cumulative-link ordinal regression (McCullagh, 1980).

A single weight vector maps a text's sparse word features to a margin. Ordered thresholds divide
that scale into grades: the probability of a grade above ``k`` is ``sigmoid(margin - thresholds[k])``.
These exceedance probabilities sum to the expected grade.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.buffers import (
    WITHOUT_PUNCTUATION,
    hash64,
    list_column,
    split_words,
    iter_text_chunks,
    iter_word_segments,
)
from starsift.llm.corpus import select_doc_texts
from starsift.llm.training import (
    SparseFeatures,
    merge_segment_counts,
    collect_features,
    count_features,
    extract_feature_lists,
    sample_labelled_rows,
    sigmoid,
)

# Each word's prefix of this many bytes is also counted as a stem, so inflected forms share a weight.
STEM_BYTES = 6
# Words and stems are hashed into about a million features, which bounds the model size for any vocabulary.
FEATURE_BITS = 20

# Select a feature if its documents exceed some grade more often than the base rate, by this many standard errors.
_MIN_Z_SCORE = 3
# When deriving grades from binary flags, only features that predict the flag with at least this precision are used.
_CUE_PRECISION = 0.8
_L1_PENALTY = 0.5
_L1_SMOOTHING = 0.05
_L2_PENALTY = 0.01
_TOLERANCE = 1e-7
_MAX_STEPS = 5000


@dataclass(frozen=True)
class SeverityModel:
    """Fitted model: sorted feature hashes, their weights, and ascending thresholds between adjacent grades."""

    vocabulary: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def grade(self, docs: DataFrame) -> DataFrame:
        """Score the full text of every row, including duplicates and rows with a null id.

        Returns ``doc_id``, ``expected_severity``, the median ``grade`` (ties go to the higher grade) and
        ``chances_above``, whose entry ``k`` is the probability of a grade above ``k``. Null or empty
        text is scored like text with no in-vocabulary words. Other columns are ignored, and empty input
        gives an empty result.
        """

        @F.arrow_udf("array<double>")
        def predict_exceedance_probs(column: pa.Array) -> pa.Array:
            feature_chunks = (
                _vocabulary_features(texts, self.vocabulary)
                for _, texts in iter_text_chunks(column)
            )
            margins = np.concatenate(
                [_margins(features, self.weights) for features in feature_chunks]
            )
            probs = sigmoid(margins[:, None] - self.thresholds)
            return list_column(
                np.full(len(margins), len(self.thresholds)), probs.ravel()
            )

        return (
            select_doc_texts(docs)
            .select("doc_id", predict_exceedance_probs("text").alias("chances_above"))
            .selectExpr(
                "doc_id",
                "aggregate(chances_above, 0D, (total, chance) -> total + chance) AS expected_severity",
                "size(filter(chances_above, chance -> chance >= 0.5)) AS grade",
                "chances_above",
            )
        )


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "severity",
    n_grades: int = 4,
    from_flags: bool = False,
    max_training_rows: int = 20_000,
    balance: float = 0.0,
) -> SeverityModel:
    """Fit a model on documents whose ``label_col`` in ``labels`` is a grade from 0 (non-toxic) to ``n_grades - 1``.

    With ``from_flags`` the labels are binary: non-toxic (0) or toxic. Toxic documents are then assigned
    to the higher grades by equal-frequency binning on their use of high-precision toxic features.

    Toxic documents are rare, which lowers recall. Each is therefore weighted by the ratio of non-toxic to
    toxic documents raised to ``balance``: 0 keeps the probabilities calibrated, 1 balances the classes.

    Feature selection runs in Spark on at most ``max_training_rows`` labelled documents, and the weights
    are fitted on the driver. Null labels are ignored, out-of-range labels are clipped to the nearest grade,
    and duplicate ids count once. With no labels, the model predicts grade 0 for every document.
    """
    if n_grades < 2 or not 0 <= balance <= 1:
        raise ValueError("n_grades must be at least 2, and balance in [0, 1]")
    sample = sample_labelled_rows(
        select_doc_texts(docs), labels, label_col, max_training_rows
    )
    vocabulary = _select_informative_features(sample, n_grades)
    features, grades = collect_features(
        extract_feature_lists(
            sample, lambda _, texts: _vocabulary_features(texts, vocabulary)
        )
    )
    if from_flags:
        grades = _grades_from_flags(features, grades > 0, n_grades, len(vocabulary))
    imbalance_ratio = max(np.count_nonzero(grades <= 0), 1) / max(
        np.count_nonzero(grades > 0), 1
    )
    sample_weights = np.where(grades > 0, imbalance_ratio**balance, 1.0)
    loss_fn = _ordinal_loss(
        features,
        np.clip(grades, 0, n_grades - 1),
        sample_weights,
        n_grades,
        len(vocabulary),
    )
    weights, gaps = np.split(
        _minimise_lbfgs(loss_fn, np.zeros(len(vocabulary) + n_grades - 1)),
        [len(vocabulary)],
    )
    return SeverityModel(vocabulary, weights, _thresholds(gaps))


def _word_features(
    texts: list[bytes], renumber: Callable[[np.ndarray], np.ndarray] = np.asarray
) -> SparseFeatures:
    """Return log-scaled counts of hashed words and stems, dropping those that ``renumber`` maps to a negative index."""
    term_counts = merge_segment_counts(
        *(_count_words(segments, renumber) for _, segments in iter_word_segments(texts))
    )
    return term_counts._replace(value=1 + np.log(term_counts.value))


def _count_words(
    texts: list[bytes], renumber: Callable[[np.ndarray], np.ndarray]
) -> SparseFeatures:
    words = split_words(texts, WITHOUT_PUNCTUATION)
    distinct_words, word_indices = words.distinct()
    word_hashes = hash64(distinct_words)
    stem_hashes = hash64(word[:STEM_BYTES] for word in distinct_words)
    feature_ids = renumber(
        (np.stack([word_hashes, stem_hashes]) >> np.uint64(64 - FEATURE_BITS)).astype(
            np.int32
        )
    )
    feature_ids[1, stem_hashes == word_hashes] = -1
    index = feature_ids[:, word_indices]
    return count_features(
        len(texts),
        np.broadcast_to(words.owners, index.shape)[index >= 0],
        index[index >= 0],
    )


def _vocabulary_features(texts: list[bytes], vocabulary: np.ndarray) -> SparseFeatures:
    def to_vocabulary_indices(hashes: np.ndarray) -> np.ndarray:
        return np.where(
            np.isin(hashes, vocabulary), vocabulary.searchsorted(hashes), -1
        )

    return _word_features(texts, to_vocabulary_indices)


def _select_informative_features(sample: DataFrame, n_grades: int) -> np.ndarray:
    exceedance_rates = [
        F.expr(f"avg(int(label > {grade}))") for grade in range(n_grades - 1)
    ]
    z_scores = [
        (rate - base_rate) * F.sqrt(F.count("*") / (base_rate * (1 - base_rate)))
        for rate, base_rate in zip(
            exceedance_rates, sample.select(exceedance_rates).first()
        )
        if base_rate not in (None, 0, 1)
    ]
    if not z_scores:
        return np.empty(0, np.int32)
    occurrences = extract_feature_lists(
        sample, lambda _, texts: _word_features(texts)
    ).selectExpr("label", "explode(index) AS hash")
    max_z_score = F.round(F.array_max(F.array(z_scores)), 9)
    scored = occurrences.groupBy("hash").agg(
        max_z_score.alias("excess"), F.count("*").alias("n")
    )
    selected = scored.filter(f"excess >= {_MIN_Z_SCORE} AND n > 1").select("hash")
    return np.sort(selected.toArrow()["hash"].to_numpy())


def _grades_from_flags(
    features: SparseFeatures, is_toxic: np.ndarray, n_grades: int, n_features: int
) -> np.ndarray:
    doc_frequencies = np.bincount(features.index, minlength=n_features)
    is_cue = (
        np.bincount(features.index, is_toxic[features.owners], n_features)
        >= _CUE_PRECISION * doc_frequencies
    )
    cue_scores = _margins(features, is_cue)
    ranks = np.searchsorted(np.sort(cue_scores[is_toxic]), cue_scores)
    return np.where(is_toxic, 1 + ranks * (n_grades - 1) // max(is_toxic.sum(), 1), 0)


def _margins(features: SparseFeatures, weights: np.ndarray) -> np.ndarray:
    return np.bincount(
        features.owners, weights[features.index] * features.value, len(features.counts)
    )


def _thresholds(gaps: np.ndarray) -> np.ndarray:
    """Map unconstrained parameters to ascending thresholds. When all are 0, grade 0 is the most likely."""
    return np.cumsum([1 + gaps[0], *np.logaddexp(0, gaps[1:])])


LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]


def _ordinal_loss(
    features: SparseFeatures,
    grades: np.ndarray,
    sample_weights: np.ndarray,
    n_grades: int,
    n_features: int,
) -> LossFunction:
    """Build a function returning the weighted, penalised negative log-likelihood and its gradient in weights and gaps."""
    row_indices = features.owners

    def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, gaps = np.split(params, [n_features])
        cutpoints = np.array([-np.inf, *_thresholds(gaps), np.inf])
        margins = _margins(features, weights)
        cdf_upper = sigmoid(cutpoints[grades + 1] - margins)
        cdf_lower = sigmoid(cutpoints[grades] - margins)
        likelihood = np.maximum(cdf_upper - cdf_lower, 1e-300)
        grad_upper = -sample_weights * cdf_upper * (1 - cdf_upper) / likelihood
        grad_lower = sample_weights * cdf_lower * (1 - cdf_lower) / likelihood

        smooth_abs = np.hypot(weights, _L1_SMOOTHING)
        grad_weights = np.bincount(
            features.index,
            -(grad_upper + grad_lower)[row_indices] * features.value,
            n_features,
        )
        grad_cutpoints = (
            np.bincount(grades, grad_upper, n_grades)[:-1]
            + np.bincount(grades, grad_lower, n_grades)[1:]
        )
        grad_gaps = np.cumsum(grad_cutpoints[::-1])[::-1] * np.append(
            1, sigmoid(gaps[1:])
        )
        loss = (
            -(sample_weights * np.log(likelihood)).sum()
            + _L1_PENALTY * smooth_abs.sum()
            + _L2_PENALTY * (params @ params) / 2
        )
        return (
            loss,
            np.append(grad_weights + _L1_PENALTY * weights / smooth_abs, grad_gaps)
            + _L2_PENALTY * params,
        )

    return compute_loss


def _minimise_lbfgs(loss_fn: LossFunction, params: np.ndarray) -> np.ndarray:
    """Run L-BFGS with a backtracking line search until the loss improvement is within tolerance."""
    loss, gradient = loss_fn(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    scale = 1 / max(np.linalg.norm(gradient), 1)
    for _ in range(_MAX_STEPS):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        step = step * scale
        for param_delta, grad_delta in history:
            step = (
                step
                + (alphas.pop() - grad_delta @ step / (param_delta @ grad_delta))
                * param_delta
            )
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2

        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= _TOLERANCE * max(loss, 1):
            return params
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
            scale = step @ grad_delta / (grad_delta @ grad_delta)
    raise RuntimeError(f"The severity model did not converge in {_MAX_STEPS} steps.")
