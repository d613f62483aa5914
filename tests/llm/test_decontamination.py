"""Tests for benchmark decontamination, checked against a dynamic-programming edit distance."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import decontamination, passage_routing
from starsift.llm.decontamination import (
    decontaminate,
    drop_contaminated,
    find_benchmark_items,
    flag_contaminated,
)
from starsift.llm.edit_embedding import RandomWalkHasher, find_best_substring_match
from starsift.operators.linalg import blocks
from tests.llm.made_up import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text, words
from tests.support import create_df, to_sorted_tuples

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.fixture(params=["small benchmark", "large benchmark"])
def either_way(request, monkeypatch):
    if request.param == "large benchmark":
        monkeypatch.setattr(decontamination, "MAX_BLOCK_BYTES", 40)


def edit_distances_by_end_position(pattern, text):
    row = [0] * (len(text) + 1)
    for pattern_token in pattern:
        prev_row, row = row, [row[0] + 1]
        for pos, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[pos] + (pattern_token != text_token),
                    prev_row[pos + 1] + 1,
                    row[pos] + 1,
                )
            )
    return row


def apply_random_edits(item, n_edits, rng):
    edited = list(item)
    for pos in sorted(rng.sample(range(len(item)), n_edits), reverse=True):
        edited[pos : pos + 1] = rng.choice([[], ["other"], [edited[pos], "more"]])
    return edited


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=80),
)
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    row = edit_distances_by_end_position(pattern, text)
    assert find_best_substring_match(pattern, text) == (min(row), row.index(min(row)))


def test_embedding_is_robust_to_token_shift():
    tokens = np.random.default_rng(0).integers(1, 2**64, 130, np.uint64)
    original, shifted, unrelated = (
        RandomWalkHasher(64, 50, 1)
        .embed(np.array([tokens[:64], tokens[1:65], tokens[66:]]))
        .T
    )
    assert (original == shifted).mean() > 0.6 > 0.1 > (original == unrelated).mean()


def test_finds_edited_items_with_exact_edit_distance(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_BLOCK_BYTES", 3000)
    rng = random.Random(1)
    items = [
        words(f"item {n}", n)
        for n in (8, 9, 14, 17, 21, 26, 32, 40, 50, 59, 63, 100, 150)
    ]
    texts, expected = [], set()
    for item_id, item in [*enumerate(items)] * 12:
        for n_edits in (0, len(item) // 5, len(item) // 3):
            tokens = (
                words(len(texts), rng.choice([0, 40]))
                + apply_random_edits(item, n_edits, rng)
                + words(-len(texts), 15)
            )
            if (distance := min(edit_distances_by_end_position(item, tokens))) <= len(
                item
            ) // 5:
                expected.add((len(texts), item_id, distance))
            texts.append(" ".join(tokens))
    benchmark = create_df(
        spark,
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)],
        ITEMS_SCHEMA,
    )
    matches = find_benchmark_items(documents(spark, texts), benchmark)
    actual = set(to_sorted_tuples(matches.select("doc_id", "item_id", "distance")))
    assert {match for match in expected if match[2] == 0} <= actual <= expected
    assert len(expected - actual) <= 0.03 * sum(
        distance > 0 for _, _, distance in expected
    )
    clean_ids = {
        doc_id
        for (doc_id,) in to_sorted_tuples(
            decontaminate(documents(spark, texts), benchmark).select("doc_id")
        )
    }
    assert clean_ids == set(range(len(texts))) - {doc_id for doc_id, _, _ in actual}


def test_edge_case_rows_are_checked_independently(spark, either_way):
    item = words("item", 30)
    reformatted = "«" + ",\n".join(item).upper() + "»"
    contaminated = [
        (None, reformatted),
        (7, " ".join(item)),
        (20, f"{LONG_TEXT} {reformatted}"),
        (21, reformatted),
        (21, reformatted),
    ]
    fragments = [(30, " ".join(item[:15])), (31, " ".join(item[15:]))]
    docs = (
        documents(spark, EDGE_CASE_ROWS + contaminated + fragments)
        .orderBy("doc_id")
        .coalesce(1)
    )
    benchmark = create_df(
        spark,
        [(None, " ".join(item))] * 2 + [(1, None), (2, ""), (3, "?!")],
        ITEMS_SCHEMA,
    )
    matches = find_benchmark_items(docs, benchmark)

    flags = flag_contaminated(docs, matches)
    assert flags.count() == len(EDGE_CASE_ROWS + contaminated + fragments)
    assert Counter(to_sorted_tuples(flags.filter("contaminated"))) == Counter(
        (doc_id, True, 1, 0) for doc_id, _ in contaminated
    )
    for clean_docs in (
        drop_contaminated(docs, matches),
        decontaminate(docs, benchmark),
    ):
        assert clean_docs.columns == docs.columns
        assert Counter(
            to_sorted_tuples(clean_docs.select("doc_id", "text"))
        ) == Counter(EDGE_CASE_ROWS + fragments)


def test_finds_short_items_and_items_without_whitespace(spark, either_way):
    items = [
        "Who wrote the novel Pride and Prejudice?",
        "长江是中国最长的河流吗？",
        "one",
        "forty two",
    ]
    texts = [
        f"Quiz: {items[0]} Austen.",
        "问：长江是中国最大的河流吗，请回答",
        "One!",
        "it is forty-two",
        "Who wrote it? 长江",
        "two",
    ]
    docs = documents(spark, texts)
    benchmark = create_df(spark, enumerate(items), ITEMS_SCHEMA)
    matches = find_benchmark_items(docs, benchmark).select(
        "doc_id", "item_id", "distance"
    )
    assert to_sorted_tuples(matches) == [(0, 0, 0), (1, 1, 1), (2, 2, 0), (3, 3, 0)]
    assert to_sorted_tuples(
        decontaminate(docs, benchmark, min_item_words=2).select("doc_id")
    ) == [(2,), (4,), (5,)]


@pytest.mark.parametrize("filter_bits", [64, passage_routing.MAX_FILTER_BITS])
def test_multi_block_search_scans_once_and_matches_single_block(
    spark, monkeypatch, filter_bits
):
    rng = random.Random(2)
    prefix = "which of the following is true".split()
    items = [prefix + words(f"item {n}", rng.choice([9, 16, 90])) for n in range(200)]
    edited_items = [apply_random_edits(items[n % 40], n % 3, rng) for n in range(120)]
    texts = [
        " ".join(words(n, n) + edited + words(-n, 300) + edited * (n % 2))
        for n, edited in enumerate(edited_items)
    ]
    docs = documents(spark, [*texts, " ".join(prefix * 500)]).select("doc_id", "text")
    benchmark = create_df(
        spark,
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)],
        ITEMS_SCHEMA,
    )
    expected = to_sorted_tuples(find_benchmark_items(docs, benchmark))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(decontamination, "MAX_BLOCK_BYTES", 8000)
    monkeypatch.setattr(passage_routing, "MAX_FILTER_BITS", filter_bits)
    monkeypatch.setattr(blocks, "TILE_PROBES", 2000)
    assert (
        to_sorted_tuples(
            find_benchmark_items(docs.mapInArrow(count_rows, docs.schema), benchmark)
        )
        == expected
    )
    assert len(expected) == len(texts) == rows_read.value - 1


def test_large_benchmark_has_no_matches_without_tokens_or_documents(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_BLOCK_BYTES", 40)
    assert (
        find_benchmark_items(
            documents(spark, []),
            create_df(spark, [(1, generate_text(1, 20))], ITEMS_SCHEMA),
        ).collect()
        == []
    )
    assert (
        decontaminate(
            documents(spark, ["?", None, "text"]),
            create_df(spark, [(1, "?" * 50)], ITEMS_SCHEMA),
        ).count()
        == 3
    )


def test_single_block_benchmark_filters_without_shuffle_or_join(spark):
    docs = create_df(
        spark,
        [(1, generate_text(1, 20)), (2, generate_text(2, 20))],
        "doc_id bigint, text string",
    )
    clean_docs = decontaminate(
        docs, create_df(spark, [(1, generate_text(1, 20))], ITEMS_SCHEMA)
    )
    assert not re.search(
        "Exchange|Join", clean_docs._jdf.queryExecution().executedPlan().toString()
    )
    assert to_sorted_tuples(clean_docs) == [(2, generate_text(2, 20))]


def test_empty_inputs_produce_no_matches(spark):
    assert (
        find_benchmark_items(
            documents(spark, []),
            create_df(spark, [(1, generate_text(1, 20))], ITEMS_SCHEMA),
        ).collect()
        == []
    )
    docs = documents(spark, [generate_text(1, 20)])
    assert (
        drop_contaminated(
            docs, find_benchmark_items(docs, create_df(spark, [], ITEMS_SCHEMA))
        ).count()
        == 1
    )
    assert decontaminate(docs, create_df(spark, [], ITEMS_SCHEMA)).count() == 1
