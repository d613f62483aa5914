"""Tests for the quality and severity models: scoring, training and edge cases."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starsift.llm.quality import (
    N_FEATURES,
    WORD_BUCKETS,
    QualityModel,
    fit_quality_model,
)
from starsift.llm.toxicity import FEATURE_BITS, SeverityModel, fit_severity_model
from starsift.llm.training import SparseFeatures, sample_labelled_rows
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    by_id,
    documents,
    generate_text,
    words,
)
from tests.support import create_df, to_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, mark int"
# Synthetic insults, indexed by severity grade.
INSULTS = [
    [],
    ["grumbler", "dawdler"],
    ["blaggard", "snivelwort"],
    ["gnashfiend", "vilethrax"],
]


def test_linear_time_margin_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = QualityModel(rng.normal(size=30), rng.normal(size=(30, 4)), ())
    indices = rng.permutation(30)[:12]
    values = rng.normal(size=12)
    expected = [
        model.weights[indices[row]] @ values[row]
        + sum(
            model.factors[indices[i]]
            @ model.factors[indices[j]]
            * values[i]
            * values[j]
            for i, j in combinations(row, 2)
        )
        for row in (range(1), range(1, 12))
    ]
    assert model.margins(SparseFeatures(np.array([0, 1, 12]), indices, values))[
        0
    ] == pytest.approx(expected)


def test_quality_score_on_word_features_matches_python_reference(spark):
    rng = np.random.default_rng(0)
    is_word = np.arange(N_FEATURES) < WORD_BUCKETS
    model = QualityModel(
        rng.normal(size=N_FEATURES) * is_word,
        (rng.normal(size=(3, N_FEATURES)) * is_word).T,
        (),
    )
    docs = documents(spark, ["", "One one\tONE, É é", generate_text(0, 80)])
    for text, score in docs.select("text", model.score()).collect():
        counts = Counter(
            xxhash.xxh3_64_intdigest(word + b" ") % WORD_BUCKETS
            for word in text.encode().lower().split()
        )
        x = {bucket: math.sqrt(n / counts.total()) for bucket, n in counts.items()}
        margin = sum(model.weights[i] * x[i] for i in x)
        margin += sum(
            model.factors[i] @ model.factors[j] * x[i] * x[j]
            for i, j in combinations(x, 2)
        )
        assert score == pytest.approx(1 / (1 + math.exp(-margin)), abs=1e-6)


def test_expected_severity_matches_python_reference(spark):
    vocabulary = np.arange(0, 1 << FEATURE_BITS, 2)
    thresholds = [-1, 0.5, 2]
    weights = np.random.default_rng(0).normal(size=len(vocabulary)) / 3
    texts = ["", "You GRUMBLER, you grumblers! É", generate_text(0, 80)]
    result = by_id(
        SeverityModel(vocabulary, weights, np.array(thresholds)).grade(
            documents(spark, texts)
        )
    )
    for doc_id, text in enumerate(texts):
        tokens = [
            word + b" "
            for word in re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
        ]
        counts = Counter(
            xxhash.xxh3_64_intdigest(term) >> 64 - FEATURE_BITS
            for w in tokens
            for term in {w, w[:6]}
        )
        margin = sum(
            weights[feature // 2] * (1 + math.log(n))
            for feature, n in counts.items()
            if feature % 2 == 0
        )
        expected = sum(
            1 / (1 + math.exp(threshold - margin)) for threshold in thresholds
        )
        assert result[doc_id]["expected_severity"] == pytest.approx(expected, abs=1e-6)


def test_quality_model_learns_nonlinear_word_metadata_interaction(spark):
    docs = documents(
        spark,
        [f"{('verse', 'table')[n % 2]} {generate_text(n, 2)}" for n in range(1200)],
    )
    docs = docs.withColumn("site", F.expr("if(doc_id % 4 < 2, 'poems', null)"))
    is_positive = {n: n % 4 in (0, 3) for n in range(1200)}
    labels = create_df(
        spark, [(n, int(is_positive[n])) for n in range(900)], LABELS_SCHEMA
    )
    scores = docs.select(
        "doc_id", fit_quality_model(docs, labels, "mark", ["site"], epochs=40).score()
    )
    assert (
        np.mean(
            [
                (score >= 0.5) == is_positive[n]
                for n, score in scores.filter("doc_id >= 900").collect()
            ]
        )
        > 0.97
    )


def test_quality_model_scores_all_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    labels = create_df(
        spark,
        [(1, 0), (2, 0), (3, None), (6, 1), (6, 1), (8, 1), (None, 1), (99, 0)],
        LABELS_SCHEMA,
    )
    scored = docs.select(
        F.expr("nvl(text, '')"), fit_quality_model(docs, labels, "mark").score()
    ).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) and len(set(scored)) == len(dict(scored))
    assert 0 <= dict(scored)[""] < 0.5 < dict(scored)[LONG_TEXT] <= 1


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    labels = create_df(spark, [(n, n % 2) for n in range(0, 400, 3)], LABELS_SCHEMA)
    rows = [(n, f"text {n}") for n in range(100)] + [(3, "text 3")] * 50
    samples = [
        sample_labelled_rows(
            documents(spark, rows, n).select("doc_id", "text"), labels, "mark", 20
        )
        for n in (1, 5)
    ]
    assert len(by_id(samples[0])) == 20 and to_sorted_tuples(
        samples[0]
    ) == to_sorted_tuples(samples[1])


def test_severity_model_learns_ordinal_grades(spark):
    rng = random.Random(0)
    grades = [n % 4 for n in range(800)]
    texts = [
        " ".join(words(n, 30) + rng.sample(INSULTS[grade], min(grade, 1)))
        for n, grade in enumerate(grades)
    ]
    docs = documents(spark, [*texts, f"{LONG_TEXT} VILETHRAX!"])
    model = fit_severity_model(
        docs, create_df(spark, list(enumerate(grades[:600])), LABELS_SCHEMA), "mark"
    )
    result = by_id(model.grade(docs))
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    assert np.mean([result[n]["grade"] == grades[n] for n in range(600, 800)]) > 0.97
    assert (
        np.mean(
            [abs(result[n]["expected_severity"] - grades[n]) for n in range(600, 800)]
        )
        < 0.2
    )
    assert result[800]["grade"] == 3
    for row in result.values():
        grade_probs = -np.diff([1, *row["chances_above"], 0])
        assert (grade_probs >= 0).all() and row["expected_severity"] == pytest.approx(
            grade_probs @ range(4)
        )


def test_severity_model_infers_grades_from_binary_flags(spark):
    docs = documents(
        spark,
        [" ".join(words(n, 30) + sum(INSULTS[: n % 4 + 1], [])) for n in range(400)],
    )
    flags = create_df(spark, [(n, int(n % 4 > 0)) for n in range(300)], LABELS_SCHEMA)
    result = by_id(fit_severity_model(docs, flags, "mark", from_flags=True).grade(docs))
    assert [result[n]["grade"] for n in range(300, 400)] == [
        n % 4 for n in range(300, 400)
    ]


def test_severity_model_learns_weakest_predictor_in_large_vocabulary(spark):
    """The numeric tokens act as synthetic insults, each more predictive than "vilethrax"."""
    texts = (
        [" ".join(map(str, range(6000)))] * 20 + ["vilethrax"] * 10 + ["harmless"] * 200
    )
    labels = create_df(
        spark, [(n, int(n < 30)) for n in range(len(texts))], LABELS_SCHEMA
    )
    model = fit_severity_model(documents(spark, texts), labels, "mark", n_grades=2)
    assert len(model.vocabulary) > 5900
    assert to_sorted_tuples(
        model.grade(documents(spark, texts[29:31])).select("doc_id", "grade")
    ) == [(0, 1), (1, 0)]


@pytest.mark.parametrize(
    "marks", [[], [(1, 0), (2, -1), (3, None), (4, 0), (6, 9), (6, 0), (None, 1)]]
)
def test_severity_model_grades_all_edge_case_rows(spark, marks):
    docs = documents(spark, EDGE_CASE_ROWS)
    graded = (
        fit_severity_model(docs, create_df(spark, marks, LABELS_SCHEMA), "mark")
        .grade(docs)
        .collect()
    )
    assert [row.grade for row in graded] == [0] * len(EDGE_CASE_ROWS)


def test_quality_score_defaults_to_half_without_labels(spark, caplog):
    docs = documents(spark, ["some text", None])
    assert to_sorted_tuples(
        docs.select(
            fit_quality_model(docs, create_df(spark, [], LABELS_SCHEMA), "mark").score()
        )
    ) == [(0.5,), (0.5,)]
    assert "No document has a label" in caplog.text
