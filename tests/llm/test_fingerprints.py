"""Test similarity digests against a naive reference implementation and on texts with known overlap."""

from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starsift.llm import fingerprints
from starsift.llm.fingerprints import (
    fingerprint,
    fit_entropy_ranks,
    fingerprint_similarity,
)
from tests.llm.made_up import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text
from tests.support import create_df


def reference_entropy_levels(data):
    def entropy_level(window):
        weights = [
            round(count * np.log2(count) / 384 * 1_024_000)
            for count in Counter(window).values()
        ]
        return (1_024_000 - sum(weights)) // 1024

    return [
        entropy_level(data[i : i + 64].ljust(64, b"\0"))
        for i in range(max(len(data) - 63, bool(data)))
    ]


def reference_fingerprint(data, entropy_ranks):
    ranks = [
        (entropy_ranks[level], i)
        for i, level in enumerate(reference_entropy_levels(data))
    ]
    votes = Counter(
        min(ranks[max(stop - 64, 0) : stop])[1]
        for stop in range(1, len(ranks) + 64)
        if ranks
    )
    features = dict.fromkeys(data[i : i + 64] for i in sorted(votes) if votes[i] >= 16)
    bits = np.zeros((-(-len(features) // 160), 2048), bool)
    for index, feature in enumerate(features):
        bits[
            index // 160,
            [
                xxhash.xxh3_64_intdigest(feature) >> 11 * part & 2047
                for part in range(5)
            ],
        ] = True
    return np.packbits(bits).tobytes()


def reference_similarity(*digests):
    def unpack_bloom_filters(digest):
        return [
            set(np.flatnonzero(bits))
            for bits in np.unpackbits(np.frombuffer(digest, np.uint8)).reshape(-1, 2048)
        ]

    def score_overlap(a, b):
        expected = len(a) * len(b) / 2048
        max_overlap = min(len(a), len(b))
        noise_floor = min(
            expected
            + 3 * (expected * (1 - len(a) / 2048) * (1 - len(b) / 2048)) ** 0.5,
            max_overlap - 1,
        )
        return max(len(a & b) - noise_floor, 0) / (max_overlap - noise_floor)

    small, large = sorted(
        map(unpack_bloom_filters, sorted(digests)),
        key=lambda filters: sum(map(len, filters)),
    )
    return sum(
        len(left) * max(score_overlap(left, right) for right in large) for left in small
    ) / sum(map(len, small))


@pytest.fixture(scope="module")
def rarity(spark):
    return fit_entropy_ranks(
        documents(spark, [generate_text(seed, 500) for seed in range(20)])
    )


def scores(spark, entropy_ranks, pairs):
    left, right = (fingerprint(F.col(name), entropy_ranks) for name in "ab")
    return [
        row[0]
        for row in create_df(spark, pairs, "a string, b string")
        .select(fingerprint_similarity(left, right))
        .collect()
    ]


def test_ranks_and_digests_match_reference(spark):
    texts = [
        generate_text(1, 2500),
        generate_text(2, 40),
        "x" * 300,
        "short",
        "é" * 32,
        "",
        None,
    ]
    docs = documents(spark, texts, n_partitions=1)
    ranks = fit_entropy_ranks(docs)
    counts = Counter(
        level
        for text in texts
        for level in reference_entropy_levels((text or "").encode())
    )
    assert np.argsort(ranks).tolist() == sorted(
        range(1001), key=lambda level: (counts[level], -level)
    )
    for text, digest in docs.select(
        "text", fingerprint(F.col("text"), ranks)
    ).collect():
        assert digest == reference_fingerprint((text or "").encode(), ranks)


def test_similarity_is_proportional_to_overlap(spark, rarity):
    text = generate_text("text", 900)
    other = generate_text("other", 900)
    splices = [
        text[: len(text) * quarters // 4] + other[len(other) * quarters // 4 :]
        for quarters in range(5)
    ]
    actual = scores(
        spark, rarity, [(text, splice) for splice in splices] + [(splices[2], text)]
    )
    assert actual[:5] == pytest.approx([0, 0.25, 0.5, 0.75, 1], abs=0.15)
    digests = [reference_fingerprint(splice.encode(), rarity) for splice in splices]
    assert actual[:5] == pytest.approx(
        [reference_similarity(digests[-1], digest) for digest in digests]
    )
    assert actual[0] < 0.05 and actual[4] == 1 and actual[5] == actual[2]


def test_fingerprint_covers_end_of_long_text(spark, rarity):
    contained, unrelated = scores(
        spark,
        rarity,
        [(LONG_TEXT[-600:], LONG_TEXT), (generate_text("apart", 100), LONG_TEXT)],
    )
    assert contained > 0.4 > unrelated


def test_empty_and_short_texts(spark, rarity):
    pairs = [
        (None, ""),
        ("", "word"),
        ("word", None),
        ("word", "word"),
        ("word", "other"),
    ]
    assert scores(spark, rarity, pairs) == [1, 0, 0, 1, 0]


def test_edge_case_rows_produce_complete_bloom_filters(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    rows = docs.select(
        "text", fingerprint(F.col("text"), fit_entropy_ranks(docs))
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert len({(text, bytes(digest)) for text, digest in rows}) == len(
        {text for text, _ in rows}
    )
    assert all(
        len(digest) * 8 % fingerprints.FILTER_BITS == 0 and bool(digest) == bool(text)
        for text, digest in rows
    )


def test_empty_input(spark):
    docs = documents(spark, [])
    assert (
        docs.select(fingerprint(F.col("text"), fit_entropy_ranks(docs))).collect() == []
    )
