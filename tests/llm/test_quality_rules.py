"""Test text statistics against a Python reference, and calibration against exact fractions and repeated trials."""

import math
import random
import re
import unicodedata
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm.quality_rules import fit_rule_filter, text_statistics
from starsift.llm.risk_control import binomial_tails, calibrate_cutoffs
from starsift.llm.training import is_held_out
from starsift.sources.tables import read_table
from tests.llm.made_up import EDGE_CASE_ROWS, documents, generate_text
from tests.support import create_df, to_sorted_tuples


def statistics_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    category_counts = Counter(map(unicodedata.category, "".join(words)))
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": category_counts.total(),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_capitals": category_counts["Lu"],
        "n_non_letters": sum(
            n for category, n in category_counts.items() if category[0] not in "LM"
        ),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_statistics_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "B ",
        "b\n",
        "\n",
        "\r\n",
        "#|",
        "é́",
        "😀",
        " ",
        "\u0085",
        "\x0b",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]
    texts += [
        *(text or "" for _, text in EDGE_CASE_ROWS),
        "x " * 5,
        "x " * 6,
        "same line\n" * 50_000,
    ]
    stats_df = (
        text_statistics(create_df(spark, enumerate(texts), "id int, text string"))
        .orderBy("id")
        .drop("id")
    )
    assert stats_df.toArrow().to_pylist() == list(map(statistics_of, texts))


def test_binomial_tails_are_exact(spark):
    strata = create_df(
        spark, [(n, n) for n in (1, 59, 1500, 10**9)], "stratum long, n_good long"
    )
    tails = binomial_tails(strata, 0.05).toPandas().set_index(["n_good", "k"]).p_value
    for n, k in [(1, 0), (59, 0), (59, 4), (1500, 30), (1500, 60), (1500, 90)]:
        exact = Fraction(
            sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n
        )
        assert tails[n, k] == pytest.approx(float(exact), rel=1e-10)
    assert len(tails[10**9]) < 200_000 and tails[
        10**9, 5 * 10**7
    ] == pytest.approx(0.5, abs=1e-3)


@pytest.mark.parametrize(("n_strata", "n_needed"), [(1, 59), (4, 86)])
def test_required_sample_size_grows_with_stratum_count(spark, n_strata, n_needed):
    """A cutoff above ``n`` good rows is certified once 0.95 ** n is at most 0.05 / n_strata."""

    def get_active_rules(n_good):
        rows = (
            [(0, True, 0.1)] * n_good
            + [(0, False, 0.9)]
            + [(stratum, True, 0.1) for stratum in range(1, n_strata)]
        )
        holdout = create_df(spark, rows, "stratum int, is_good boolean, x double")
        return to_sorted_tuples(
            calibrate_cutoffs(
                holdout, {"first": "x", "second": "x"}, 0.05, 0.05
            ).table.select("rule", "cutoff")
        )

    assert get_active_rules(n_needed - 1) == [] and get_active_rules(n_needed) == [
        ("first", 100)
    ]


def test_risk_bound_holds_per_stratum_when_bad_rows_lower_all_cutoffs(spark):
    """Good rows have three independent uniform signals, so the true risk follows from the cutoffs."""
    signals = np.random.default_rng(0).random((3, 200_000))
    indices = np.arange(200_000)
    holdout = pa.table(
        {
            "stratum": indices // 2000,
            "is_good": indices % 5 == 0,
            **dict(zip("xyz", signals)),
        }
    )
    cutoffs = calibrate_cutoffs(
        spark.createDataFrame(holdout), {name: name for name in "xyz"}, 0.1, 0.05
    ).table.toPandas()
    risks = 1 - (cutoffs.cutoff / 1000).groupby(cutoffs.stratum).prod()
    assert len(risks) == 100 and risks.max() <= 0.1 and risks.mean() > 0.045


def test_classifies_held_out_documents_without_python_workers(spark, data_root):
    docs, labels = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    docs = docs.join(labels, "doc_id", "semi").repartition(8)
    rules = fit_rule_filter(docs, labels.where(~is_held_out(labels.doc_id)), ["lang"])
    verdicts = (
        rules.verdicts()
        .join(labels.where(is_held_out(labels.doc_id)), "doc_id")
        .toPandas()
    )
    eligible = verdicts[(verdicts.quality == 1) & ~verdicts.base_failed]
    assert eligible.kept.groupby(eligible.stratum.str[0]).mean().min() >= 0.95
    assert verdicts[verdicts.quality == 0].kept.mean() < 0.1
    assert not re.search(
        "Python|Arrow|Pandas",
        rules.verdicts(docs)._jdf.queryExecution().executedPlan().toString(),
    )


def test_cutoffs_are_per_stratum_and_edge_case_rows_get_verdicts(spark):
    """Uppercase text indicates low quality in the null stratum but is normal in the other."""
    rows = [
        (
            100 + n,
            (
                generate_text(n, 30).upper()
                if n % 2 or n % 10 == 0
                else generate_text(n, 30)
            ),
        )
        for n in range(600)
    ]
    docs = documents(spark, rows + EDGE_CASE_ROWS).selectExpr(
        "*", "if(doc_id % 2 = 1, 'loud', NULL) AS lang"
    )
    labels = [(doc_id, int(doc_id % 10 > 0)) for doc_id, _ in rows] + [
        (None, 1),
        (101, None),
        (101, 0),
        (7777, 1),
    ]
    rules = fit_rule_filter(
        docs, create_df(spark, labels, "doc_id long, quality int"), ["lang"]
    )
    verdicts = rules.verdicts().collect()
    assert len(verdicts) == len(rows) + len(EDGE_CASE_ROWS)
    assert {row.doc_id for row in verdicts if "capitals" in row.failed_rules} == set(
        range(100, 700, 10)
    )
    assert {row.doc_id for row in verdicts if row.base_failed} == {
        None,
        1,
        2,
        3,
        4,
        5,
        7,
    }
    filtered_df = rules.keep(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        row.doc_id for row in verdicts if row.kept
    )


def test_only_base_rules_apply_without_labels(spark):
    docs = documents(spark, ["too short", "$$$ " + generate_text(0, 20).upper()])
    rules = fit_rule_filter(docs, create_df(spark, [], "doc_id long, quality int"))
    assert to_sorted_tuples(rules.verdicts().select("doc_id", "kept")) == [
        (0, False),
        (1, True),
    ]
