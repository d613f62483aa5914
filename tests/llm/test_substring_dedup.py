"""Test repeated word-window removal against a brute-force reference that tracks every window."""

import random

import pytest

from starsift.llm import corpus
from starsift.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_windows
from tests.llm.made_up import EDGE_CASE_ROWS, as_corpus, by_id, documents, generate_text


def assert_matches_brute_force(spark, rows, window):
    result = by_id(remove_repeated_windows(documents(spark, rows), window))
    seen = set()
    assert result.keys() == as_corpus(rows).keys()
    for doc_id, text in as_corpus(rows).items():
        words, removed = text.encode().split(), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            removed.update(range(start, start + window) if ngram in seen else ())
            seen.add(ngram)
        row = result[doc_id]
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert row["text"].encode().split() == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert [
            i for span in row["removed"] for i in range(span["start"], span["stop"])
        ] == sorted(removed)


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_covers_generate_every_residue(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_detects_full_windows_at_every_offset_and_ignores_shorter_repeats(
    spark, monkeypatch
):
    monkeypatch.setattr(corpus, "PART_BYTES", 30_000)
    texts = [
        f"{generate_text(f'{size} {left} {right} {side}', offset)} {generate_text(f'{size} {left} {right}', size)}"
        for size in (19, 20)
        for left in range(13)
        for right in range(13)
        for side, offset in enumerate((left, right))
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 20)


@pytest.mark.parametrize("window", [1, 11, 20])
def test_overlapping_repeats_match_brute_force(spark, window):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("ab", (7, 1), k=rng.randint(0, 120))) for _ in range(150)
    ]
    assert_matches_brute_force(
        spark, list(zip(rng.sample(range(-500, 500), 150), texts)), window
    )


def test_edge_case_rows(spark):
    assert_matches_brute_force(spark, EDGE_CASE_ROWS, 20)


def test_preserves_whitespace_in_remaining_text(spark):
    result = by_id(
        remove_repeated_windows(
            documents(spark, ["a b c", "Title\n\na  b\tc\nThe end.\n"]), 3
        )
    )
    assert result[1]["text"] == "Title\n\nThe end.\n"


def test_empty_input(spark):
    assert_matches_brute_force(spark, [], 20)
