"""Test that chunked processing of long texts limits memory use and matches unchunked results."""

import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import buffers, fingerprints, quality, simhash, toxicity

RANKS = np.append(np.random.default_rng(0).permutation(1001), 1001).astype(np.uint16)
KERNELS = {
    "entropy levels": lambda texts: next(
        fingerprints._count_entropy_levels([pa.record_batch({"text": texts})])
    ).columns,
    "improbable features": lambda texts: fingerprints._extract_feature_hashes(
        texts, RANKS
    ),
    "quality features": lambda texts: quality._extract_features(
        texts, pa.array([[0]] * len(texts))
    ),
    "simhash": lambda texts: [
        simhash._compute_simhashes(texts, n_words) for n_words in (1, 4)
    ],
    "toxicity features": toxicity._word_features,
}
TEXT_FRAGMENTS = [
    b"a",
    b"The",
    b"long" * 18,
    "né世".encode(),
    b" ",
    b" ",
    b"\n",
    b"\t \r",
    b" " * 70,
    b".",
    b"1,2",
    b"x x",
]
CHUNKS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map(b"".join),
    min_size=1,
    max_size=3,
)


def word_ngrams(text, length):
    words = text.split()
    return [words[i : i + length] for i in range(len(words) - length + 1)]


@given(CHUNKS, st.integers(1, 90), st.integers(0, 4))
@settings(deadline=None)
def test_each_ngram_appears_in_exactly_one_segment(texts, chunk_bytes, overlap_words):
    actual = [[] for _ in texts]
    with patch.object(buffers, "CHUNK_BYTES", chunk_bytes):
        for first_row, segments in buffers.iter_word_segments(texts, overlap_words):
            for row, segment in enumerate(segments, first_row):
                actual[row] += word_ngrams(segment, overlap_words + 1)
    assert actual == [word_ngrams(text, overlap_words + 1) for text in texts]


@pytest.mark.parametrize("name", KERNELS)
@given(texts=CHUNKS, chunk_bytes=st.integers(8, 120))
@settings(deadline=None, max_examples=60)
def test_chunking_does_not_change_results(name, texts, chunk_bytes):
    unchunked = KERNELS[name](texts)
    with patch.object(buffers, "CHUNK_BYTES", chunk_bytes):
        chunked = KERNELS[name](texts)
    for actual, expected in zip(chunked, unchunked, strict=True):
        np.testing.assert_array_equal(actual, expected, strict=True)


@pytest.mark.parametrize("name", KERNELS)
@pytest.mark.parametrize(
    "unit", [b"a", b"some plain words "], ids=["one byte", "words"]
)
def test_peak_memory_is_small_multiple_of_text_size(monkeypatch, name, unit):
    monkeypatch.setattr(buffers, "CHUNK_BYTES", 10_000)
    text = unit * (500_000 // len(unit))
    KERNELS[name]([unit])
    tracemalloc.start()
    try:
        KERNELS[name]([b"a short one", text])
        assert tracemalloc.get_traced_memory()[1] < 6 * len(text)
    finally:
        tracemalloc.stop()


def test_batch_similarity_matches_pair_similarity():
    text = bytes(np.random.default_rng(1).integers(97, 123, 30_000, np.uint8))
    texts = [b"", b"a", text[:900], text[300:1500], text[5000:6000], text]
    digests = [
        None,
        *fingerprints._build_bloom_filters(
            *fingerprints._extract_feature_hashes(texts, RANKS)
        ).to_pylist(),
    ]
    for left in digests:
        actual = fingerprints._batch_similarity(
            pa.array([left] * len(digests), pa.binary()), pa.array(digests)
        )
        assert actual.tolist() == pytest.approx(
            [fingerprints._pair_similarity(left, right) for right in digests]
        )
