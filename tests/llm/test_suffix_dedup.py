"""Test suffix arrays against a naive sort, and deduplication against brute-force substring counts."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from starsift.llm import buffers, corpus, suffix_dedup
from starsift.llm.suffix_array import build_suffix_array
from starsift.llm.suffix_dedup import remove_repeated_strings
from tests.llm.made_up import EDGE_CASE_ROWS, as_corpus, by_id, documents, generate_text

REPETITIVE_TEXTS = st.lists(
    st.sampled_from([b"\0", b"a", b"aaaaaaaaa", b"ab", b"cba", b"\xff"]), max_size=60
).map(b"".join)


@settings(deadline=None, max_examples=300, database=None)
@given(st.binary(max_size=60) | REPETITIVE_TEXTS)
@example(b"")
@example(b"mississippi" * 9)
def test_suffix_and_lcp_arrays_match_naive_sort(data):
    suffix_array, lcp = build_suffix_array(data)
    suffixes = sorted(data[start:] for start in range(len(data)))
    assert [data[start:] for start in suffix_array] == suffixes
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]


def assert_matches_brute_force(spark, rows, length):
    result = by_id(remove_repeated_strings(documents(spark, rows), length))
    texts = {doc_id: text.encode() for doc_id, text in as_corpus(rows).items()}
    hashes_by_doc = {
        doc_id: [hash(text[i : i + length]) for i in range(len(text) - length + 1)]
        for doc_id, text in texts.items()
    }
    counts = Counter(
        window_hash for hashes in hashes_by_doc.values() for window_hash in hashes
    )
    assert result.keys() == texts.keys()
    for doc_id, text in texts.items():
        removed = np.zeros(len(text), bool)
        for start in np.flatnonzero(
            [counts[window_hash] > 1 for window_hash in hashes_by_doc[doc_id]]
        ):
            removed[start : start + length] = True
        row = result[doc_id]
        assert (row["n_bytes"], row["n_removed"]) == (len(text), removed.sum())
        assert row["kept"] == np.frombuffer(text, np.uint8)[~removed].tobytes()
        boundaries = np.flatnonzero(
            np.diff(removed, prepend=False, append=False)
        ).tolist()
        assert [
            boundary for span in row["removed"] for boundary in span.values()
        ] == boundaries


def test_length_threshold_is_exact_and_matches_do_not_span_documents(spark):
    digits = "".join(random.Random(1).choices("0123456789", k=2000))
    short = digits[:399]
    exact = digits[500:900]
    split = digits[1000:1500]
    texts = [
        f"a{short}b",
        f"c{short}d",
        f"e{exact}f",
        exact,
        split,
        split[:250],
        split[250:],
        "z" * 400,
        "y" * 401,
    ]
    assert_matches_brute_force(
        spark,
        list(enumerate([*texts, f"é{digits[1600:]}é", f"©{digits[1600:]}è"])),
        400,
    )


@pytest.mark.parametrize("length", [1, 30])
def test_overlapping_repeats_match_brute_force(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("aé", (4, 1), k=rng.randint(0, 200))) for _ in range(100)
    ]
    assert_matches_brute_force(spark, list(enumerate([*texts, "z"])), length)


def test_high_frequency_passage_is_split_across_shards(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "MAX_GROUP_BYTES", 8_000)
    monkeypatch.setattr(corpus, "PART_BYTES", 80_000)
    passages = [
        generate_text("long passage", 90),
        generate_text("nearly long enough", 90)[:345],
    ]
    texts = [
        f"{generate_text(n % 70, 30)} {passages[n % 2]} {generate_text(-n, 30)}"
        for n in range(200)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts + texts[:1] * 50)), 400)


def test_flags_repeats_below_removal_threshold(spark):
    digits = "".join(random.Random(2).choices("0123456789", k=1000))
    passages = [digits[:199], digits[200:400], digits[500:950]]
    texts = [
        f"{delimiter}{passage}{delimiter}" for passage in passages for delimiter in "ab"
    ]
    result = (
        remove_repeated_strings(documents(spark, texts), 400, flag_length=200)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.n_removed, row.n_flagged) for row in result[::2]] == [
        (0, 0),
        (0, 200),
        (450, 450),
    ]


def test_exact_duplicates_are_detected_only_by_suffix_search(spark, monkeypatch):
    monkeypatch.setattr(
        suffix_dedup, "_search_shards", lambda batches, length: iter(())
    )
    result = remove_repeated_strings(
        documents(spark, [generate_text("copy", 200)] * 5, n_partitions=2)
    )
    assert [row.n_removed for row in result.collect()] == [0] * 5


def test_long_texts_are_segmented_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(buffers, "CHUNK_BYTES", 700)
    monkeypatch.setattr(suffix_dedup, "CHUNK_BYTES", 700)
    texts = [
        "x" * 5000,
        *(
            f"{generate_text(n, 40 * n)}|{generate_text('passage', 90)}|{generate_text(-n, 300)}"
            for n in range(6)
        ),
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 400)


def test_edge_case_rows(spark):
    assert_matches_brute_force(spark, EDGE_CASE_ROWS, 400)


def test_empty_input(spark):
    assert_matches_brute_force(spark, [], 400)
