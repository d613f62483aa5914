"""Rule-based document filtering on symbols, repetition and word length, using native Spark expressions.

Two base rules are fixed. All other cutoffs are calibrated per stratum (e.g. language) from labelled
documents, with a guaranteed bound on the false rejection rate (:mod:`starsift.llm.risk_control`).
All statistics are computed row by row, so the text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.risk_control import Cutoffs, Rules, calibrate_cutoffs
from starsift.workspace import store

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# The broadest rules come first, because a stratum with few labels can only certify the first few.
RULES: Rules = {
    "non_letters": "try_divide(n_non_letters, word_chars)",
    "symbols": "try_divide(n_symbols, word_chars)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "duplicate_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "long_words": "try_divide(word_chars - n_words, word_chars)",
    "short_words": "try_divide(n_words, word_chars)",
}

_BASE_FAILED_SQL = (
    f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
)


@dataclass(frozen=True)
class RuleFilter:
    """A calibrated rule filter. ``measured`` holds the statistics of the documents it was fitted on."""

    strata: Sequence[str]
    cutoffs: Cutoffs
    measured: DataFrame

    def verdicts(self, docs: DataFrame | None = None) -> DataFrame:
        """Evaluate the rules on ``docs``, or by default on the fitted documents without rereading their text.

        Returns ``doc_id``, ``stratum``, the :func:`text_statistics`, ``failed_rules`` (calibrated rules
        only), and ``kept``, which is true if the row passes both the calibrated and the base rules.
        """
        return self._judged(
            self.measured
            if docs is None
            else _compute_doc_statistics(docs, self.strata)
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that pass every rule, preserving all columns."""
        return (
            self._judged(_compute_doc_statistics(docs, self.strata, "struct(*) AS row"))
            .filter("kept")
            .select("row.*")
        )

    def _judged(self, stats_df: DataFrame) -> DataFrame:
        evaluated_df = self.cutoffs.judge(stats_df, spread_by="doc_id, word_chars")
        return evaluated_df.selectExpr(
            "*", "NOT base_failed AND size(failed_rules) = 0 AS kept"
        )


def fit_rule_filter(
    docs: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = (),
    max_false_rejection: float = 0.05,
    error_chance: float = 0.05,
    rules: Rules = RULES,
    label_col: str = "quality",
) -> RuleFilter:
    """Calibrate the cutoffs on all documents whose ``label_col`` in ``labels`` marks them good (above 0) or bad.

    A stratum is a combination of values of the ``strata`` columns, including nulls. With probability at
    least ``1 - error_chance``, no stratum loses more than the fraction ``max_false_rejection`` of its good
    documents that pass the base rules. A stratum with too few labels to certify this uses only the base rules.

    Every row is evaluated on its own full text, regardless of length, including duplicate rows and rows
    without an id. Null text is treated as empty and fails the base rules. A signal equal to its cutoff
    passes. Null labels are ignored, and duplicate ids count as one observation with their highest label.
    Empty tables give an empty result, and other columns are ignored.
    """
    stats_df = store(_compute_doc_statistics(docs, strata))
    targets_df = labels.select(
        F.col("doc_id").cast("bigint"),
        (F.col(label_col).cast("double") > 0).alias("is_good"),
    ).dropna()
    eligible_df = stats_df.filter("NOT base_failed").selectExpr(
        "doc_id", "struct(*) AS row"
    )
    holdout_df = (
        eligible_df.unionByName(targets_df, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.max("row").alias("row"), F.max("is_good").alias("is_good"))
        .filter("row IS NOT NULL AND is_good IS NOT NULL")
        .select("row.*", "is_good")
    )
    return RuleFilter(
        strata,
        calibrate_cutoffs(holdout_df, rules, max_false_rejection, error_chance),
        stats_df,
    )


def text_statistics(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column, which must not be null, with count columns and a ``base_failed`` flag.

    Words are separated by ASCII whitespace. ``word_chars`` counts their code points, of which
    ``n_symbols`` are one of ``#*$%&|<>``, ``n_capitals`` are uppercase and ``n_non_letters`` are not
    letters. ``n_lines`` counts non-blank lines, of which ``n_dup_lines`` duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by a 5-gram that occurs more than once in the text.
    """
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_words_sql("words"),
        "n_lines": "size(lines)",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
        "n_non_letters": r"regexp_count(text, r'[^a-z\s\p{L}\p{M}]')",
    }
    fields = ", ".join(
        f"bigint({expr}) AS {name}" for name, expr in count_exprs.items()
    )
    with_lines = _let(
        "lines",
        r"filter(split(text, '\n'), line -> line RLIKE r'\S')",
        f"struct({fields})",
    )
    stats_expr = _let("words", r"regexp_extract_all(text, r'\S+', 0)", with_lines)
    # Unlike a projection, a generator is not re-evaluated for each filter on its columns.
    stats_df = df.selectExpr("* EXCEPT (text)", f"inline(array({stats_expr}))")
    return stats_df.selectExpr("*", f"{_BASE_FAILED_SQL} AS base_failed")


def _compute_doc_statistics(
    docs: DataFrame, strata: Sequence[str], *extra_exprs: str
) -> DataFrame:
    stratum_expr = f"cast(array({', '.join(f'string(`{name}`)' for name in strata)}) AS array<string>) AS stratum"
    return text_statistics(
        docs.selectExpr(
            "bigint(doc_id) AS doc_id",
            stratum_expr,
            "nvl(string(text), '') AS text",
            *extra_exprs,
        )
    )


def _repeated_words_sql(words: str) -> str:
    """Build SQL that counts the words covered by repeated windows.

    Sorting makes duplicate windows adjacent. The sort is skipped if all window hashes are distinct.
    """
    window = ", ".join(f"{words}[at + {offset}]" for offset in range(REPEAT_WINDOW))
    starts = f"sequence(0, size({words}) - {REPEAT_WINDOW})"
    n_distinct = f"size(array_distinct(transform({starts}, at -> xxhash64({window}))))"
    sorted_windows = f"sort_array(transform({starts}, at -> (concat_ws(' ', {window}) AS content, at AS start)))"
    is_duplicate = "one.content = get(windows, at - 1).content OR one.content = get(windows, at + 1).content"
    duplicate_starts = _let(
        "windows",
        sorted_windows,
        f"sort_array(filter(windows, (one, at) -> {is_duplicate}).start)",
    )
    newly_covered = f"transform(repeats, (start, at) -> least(start - get(repeats, at - 1), {REPEAT_WINDOW}))"
    n_covered = _let(
        "repeats",
        duplicate_starts,
        f"aggregate({newly_covered}, 0, (total, n) -> total + n)",
    )
    return f"if(size({words}) <= {REPEAT_WINDOW} OR {n_distinct} > size({words}) - {REPEAT_WINDOW}, 0, {n_covered})"


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body`` so that it is evaluated once.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return f"transform(array({value}), {name} -> {body})[0]"
