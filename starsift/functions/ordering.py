"""Deterministic sort orders for reproducible rankings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

# Compare scores to nine decimal places so that floating-point summation order doesn't affect ranks.
SCORE_SCALE = 1e9


def quantize_score(score: Column | str) -> Column:
    """Scale and round a score to the precision used for ranking."""
    return F.rint((F.col(score) if isinstance(score, str) else score) * SCORE_SCALE)


def score_order(tie_break_col: str, ascending: bool = False) -> list[Column]:
    """Order by the quantized ``score`` column, breaking ties by ``tie_break_col``."""
    score = quantize_score("score")
    return [score.asc() if ascending else score.desc(), F.asc(tie_break_col)]


def newest_first_order() -> list[Column]:
    """Order reviews for display: newest first, with null timestamps last."""
    return [F.desc_nulls_last("ts"), F.desc("line_no")]


def reverse_history_order() -> list[Column]:
    """Order a user's history newest first, treating null timestamps as the most recent."""
    return [F.desc_nulls_first("ts"), F.desc("line_no")]


def random_sort_key(seed: int, *keys: Column | str) -> Column:
    """Return a pseudo-random sort key derived from the seed and keys, independent of partitioning and row order."""
    return F.xxhash64(F.lit(seed), *keys)


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a deterministic pseudo-random number in (0, 1]."""
    return (F.shiftrightunsigned(random_sort_key(seed, *keys), 11) + 1) / float(2**53)
