"""Test importance resampling against a reference that processes one text and one n-gram at a time."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starsift.llm import buffers
from starsift.llm.importance import NgramHasher, draw, fit_importance, resample
from tests.llm.made_up import EDGE_CASE_ROWS, documents, generate_text
from tests.support import create_df, to_sorted_tuples


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def hash_ngrams(text, hasher):
    words = tokenize(text)
    ngrams = (
        words[i : i + n]
        for n in range(1, hasher.max_words + 1)
        for i in range(len(words) - n + 1)
    )
    return [zlib.crc32(" ".join(ngram).encode()) % hasher.n_buckets for ngram in ngrams]


def gumbel_noise(doc_id):
    id_hash = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))


def brute_force_selection(rows, target_texts, hasher, percent):
    source_counts, target_counts = (
        Counter(b for text in texts for b in hash_ngrams(text, hasher))
        for texts in (rows.values(), target_texts)
    )
    source_total, target_total = (
        counts.total() + hasher.n_buckets for counts in (source_counts, target_counts)
    )
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    scored = {}
    for doc_id, text in rows.items():
        features = hash_ngrams(text, hasher)
        weight = sum(map(log_ratios.get, features)) // max(len(features), 1)
        scored[doc_id] = (
            len(tokenize(text)),
            len(features),
            weight,
            weight + gumbel_noise(doc_id),
        )
    ranking = sorted(
        (key for key in scored if scored[key][0] >= 20),
        key=lambda key: (-scored[key][3], key),
    )
    ranks = {
        key: rank
        for rank, key in enumerate(ranking[: len(ranking) * percent // 100], 1)
    }
    return {(key, *values, ranks.get(key)) for key, values in scored.items()}


@given(
    st.lists(st.text("aB9 ,\x00\nÉ世", max_size=30), min_size=1, max_size=6),
    st.integers(1, 4),
    st.integers(1, 40),
)
def test_chunking_preserves_ngrams_and_text_boundaries(texts, max_words, chunk_bytes):
    hasher = NgramHasher(max_words, 1009)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(buffers, "CHUNK_BYTES", chunk_bytes)
        actual = Counter(
            pair
            for chunk in hasher.features([text.encode() for text in texts])
            for pair in zip(*chunk)
        )
    assert actual == Counter(
        (i, bucket)
        for i, text in enumerate(texts)
        for bucket in hash_ngrams(text, hasher)
    )


@pytest.mark.parametrize("hasher", [NgramHasher(1), NgramHasher(3, 257)])
def test_weights_scores_and_ranks_match_brute_force(spark, hasher):
    rows = {doc_id: text for doc_id, text in EDGE_CASE_ROWS if doc_id is not None}
    rows |= {
        100
        + n: generate_text(
            n if n % 3 else "a third are copies", n % 50 if n % 3 else 30
        ).title()
        for n in range(300)
    }
    target_texts = [generate_text("target", 200), None, ""]
    docs = documents(spark, list(rows.items()))
    model = fit_importance(docs, documents(spark, target_texts), hasher)
    assert set(
        to_sorted_tuples(draw(model.weigh(docs), percent=37))
    ) == brute_force_selection(rows, target_texts, hasher, 37)


def test_ties_at_cutoff_prefer_smaller_id(spark):
    equal_scores = [(n, 20, 20, 7 - gumbel_noise(n)) for n in range(39)]
    weighted_df = create_df(
        spark, equal_scores, "doc_id long, n_words long, n_features long, weight long"
    )
    assert dict(
        to_sorted_tuples(draw(weighted_df).filter("rank > 0").select("doc_id", "rank"))
    ) == {0: 1, 1: 2, 2: 3}


def test_all_rows_are_weighted_but_null_ids_are_not_sampled(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    result = draw(
        fit_importance(docs, docs.limit(0)).weigh(docs), percent=100
    ).collect()
    assert len(result) == len(EDGE_CASE_ROWS)
    assert sorted(row.rank for row in result if row.rank) == list(range(1, 7))
    assert {(row.score, row.rank) for row in result if row.doc_id is None} == {
        (None, None)
    }


def test_resample_prefers_target_distribution_and_preserves_columns(spark):
    texts = [
        generate_text(n, 40) if n % 5 else "alpha beta gamma delta " * 10
        for n in range(200)
    ]
    docs = documents(spark, texts)
    sample = resample(
        docs,
        fit_importance(docs, documents(spark, ["Alpha, beta, gamma, delta. " * 9000])),
    )
    assert sample.columns == docs.columns
    assert [row.doc_id % 5 for row in sample.collect()] == [0] * 20
