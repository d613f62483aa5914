"""Calibration of filter cutoffs with a guaranteed false rejection bound, using native Spark expressions.

A rule rejects rows whose signal exceeds its cutoff. A cutoff at the ``j``-th highest signal among ``n``
good holdout rows consumes ``j`` of their statistically equivalent blocks (Tukey, 1947). If all rules together
consume ``m`` blocks, the probability that they reject more than the fraction ``risk`` of all good rows is at
most the binomial tail ``P(Binomial(n, risk) < m)``, regardless of the signals' joint distribution. This single
test covers every rule and every looser cutoff at once, and a Bonferroni correction covers the strata. As in
Learn then Test (Angelopoulos et al., 2021), any of the certified cutoffs may then be chosen.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.joins import skew_join
from starsift.operators.ranking import first_per_group
from starsift.workspace import store

# Signals are quantised (rounding up) to this many levels, which bounds the rows per stratum in a task.
N_CUTOFF_LEVELS = 1000

# Maps each rule name to a SQL expression for a signal in [0, 1], where higher is worse.
Rules = Mapping[str, str]


@dataclass(frozen=True)
class Cutoffs:
    """Calibrated cutoffs of the active rules, with one row in ``table`` per ``stratum`` and ``rule``.

    Each row holds the ``cutoff`` in thousandths, the stratum's number of good holdout rows (``n_good``), the
    counts of good and bad rows above the cutoff, and the ``p_value`` for the null hypothesis that the
    stratum's rules exceed the allowed false rejection rate.
    """

    rules: Rules
    table: DataFrame
    n_strata: int

    def judge(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Add ``failed_rules``, the names of the rules whose cutoff a row exceeds (empty for unknown strata)."""
        cutoffs_df = self.table.groupBy("stratum").agg(
            F.expr("map_from_entries(collect_list((rule, cutoff))) AS cutoffs")
        )
        joined_df = skew_join(
            df,
            cutoffs_df,
            "stratum",
            spread_by,
            "left",
            lookup_rows=self.n_strata * len(self.rules),
        )
        failure_exprs = (
            f"if({_signal_level_sql(signal)} > cutoffs['{name}'], '{name}', NULL)"
            for name, signal in self.rules.items()
        )
        return joined_df.selectExpr(
            "* EXCEPT (cutoffs)",
            f"array_compact(array({', '.join(failure_exprs)})) AS failed_rules",
        )


def calibrate_cutoffs(
    holdout_df: DataFrame, rules: Rules, risk: float, error_chance: float
) -> Cutoffs:
    """Calibrate cutoffs on all of ``holdout_df``, which needs ``stratum``, ``is_good`` and the rules' input columns.

    With probability at least ``1 - error_chance``, the rules together reject at most the fraction ``risk``
    of the good rows in every stratum, provided the holdout is a random sample of them. Each rule uses the
    certified cutoff that maximises bad minus good rows rejected, with ties going to the loosest. A rule is
    inactive where that gain is not positive. Blocks are allocated to rules round-robin, so a stratum with
    few good rows gets only the first rules, or none.
    """
    if not rules or not 0 < risk < 1 or not 0 < error_chance < 1:
        raise ValueError(
            "there must be a rule, and risk and error_chance must lie between 0 and 1"
        )
    signals = ", ".join(
        f"('{name}' AS rule, {_signal_level_sql(signal)} AS cutoff)"
        for name, signal in rules.items()
    )
    histogram_df = store(
        holdout_df.selectExpr(
            "stratum", "is_good", f"posexplode(array({signals})) AS (turn, signal)"
        )
        .groupBy("stratum", "turn", "signal.rule", "signal.cutoff")
        .agg(
            F.expr("count_if(is_good) AS good"), F.expr("count_if(NOT is_good) AS bad")
        )
    )
    strata_df = (
        histogram_df.filter("turn = 0 AND good > 0")
        .groupBy("stratum")
        .agg(F.expr("sum(good) AS n_good"))
    )
    n_strata = strata_df.count()
    block_budgets_df = (
        binomial_tails(strata_df, risk)
        .filter(F.col("p_value") <= error_chance / max(n_strata, 1))
        .groupBy("stratum", "n_good")
        .agg(F.expr("max(k) + 1 AS n_blocks"), F.expr("max(p_value) AS p_value"))
    )
    descending_window = "OVER (PARTITION BY stratum, rule ORDER BY cutoff DESC)"
    candidates_df = histogram_df.selectExpr(
        "*",
        f"sum(good) {descending_window} - good AS good_above",
        f"sum(bad) {descending_window} - bad AS bad_above",
    )
    certified_df = candidates_df.join(block_budgets_df, "stratum").filter(
        f"good_above * {len(rules)} + turn < n_blocks"
    )
    gain = F.expr("bad_above - good_above")
    best_df = first_per_group(
        certified_df.filter(gain > 0),
        ["stratum", "rule"],
        [gain.desc(), F.desc("cutoff")],
    )
    cutoffs_df = best_df.select(
        "stratum", "rule", "cutoff", "n_good", "good_above", "bad_above", "p_value"
    )
    return Cutoffs(rules, store(cutoffs_df), n_strata)


def binomial_tails(strata_df: DataFrame, probability: float) -> DataFrame:
    """Compute the binomial CDF ``P(X <= k)`` over ``n_good`` trials as ``p_value``, per ``(stratum, n_good, k)``.

    Terms are computed by recurrence in log space. Counts so far from the mean that their terms are negligible
    in double precision are omitted, so a stratum's row count grows only with the square root of its size.
    """
    mean = f"n_good * {probability!r}D"
    half_width = f"(12 * sqrt(n_good * {probability * (1 - probability)!r}D) + 40)"
    k_values = f"sequence(greatest(floor({mean} - {half_width}), 0), least(ceil({mean} + {half_width}), n_good))"
    log_ratio = f"if(k = 0, 0D, ln((n_good - k + 1) / k * {probability / (1 - probability)!r}D))"
    cumulative_window = "OVER (PARTITION BY stratum ORDER BY k)"
    stratum_window = "OVER (PARTITION BY stratum)"
    return (
        strata_df.selectExpr("stratum", "n_good", f"explode({k_values}) AS k")
        .selectExpr("*", f"sum({log_ratio}) {cumulative_window} AS log_term")
        .selectExpr("*", f"exp(log_term - max(log_term) {stratum_window}) AS term")
        .selectExpr(
            "stratum",
            "n_good",
            "k",
            f"sum(term) {cumulative_window} / sum(term) {stratum_window} AS p_value",
        )
    )


def _signal_level_sql(signal: str) -> str:
    """Build SQL that clamps ``signal`` to [0, 1] and quantises it. A null signal is treated as 0."""
    return f"int(ceil(least(greatest(double({signal}), 0D), 1D) * {N_CUTOFF_LEVELS}))"
