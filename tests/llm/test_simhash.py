"""Test SimHash fingerprints against a per-bit reference, and groups against brute-force pairwise comparison."""

import numpy as np
import pytest
import xxhash

from starsift.llm import simhash
from starsift.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    as_corpus,
    by_id,
    documents,
    generate_text,
    words,
)
from tests.support import create_df, to_sorted_tuples


def reference_fingerprint(text):
    tokens = text.encode().lower().split()
    shingles = [
        b" ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & 1).sum() > len(hashes)
    )


def connected_component_labels(adjacency):
    labels = np.arange(len(adjacency))
    while (
        (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        labels = np.minimum(min_labels, labels)
    return labels.tolist()


def within(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


def test_groups_match_brute_force_on_edge_cases_and_near_duplicates(spark):
    base = words("base", 400)
    edited = [
        (100 + n, " ".join(base[: 5 * n] + ["EDIT"] + base[5 * n + 1 :]))
        for n in range(60)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *edited,
        (50, "One"),
        (51, "Two WORDS É"),
        (52, "two\twords\nÉ"),
        (53, "two words é"),
    ]
    result = by_id(near_duplicate_groups(documents(spark, rows)))
    texts = as_corpus(rows)
    ids = list(texts)
    fingerprints = [reference_fingerprint(text) for text in texts.values()]
    assert result.keys() == texts.keys()
    assert [result[doc_id]["fingerprint"] % 2**64 for doc_id in ids] == fingerprints
    assert [result[doc_id]["component_id"] for doc_id in ids] == [
        ids[i] for i in connected_component_labels(within(fingerprints, 4))
    ]


@pytest.mark.parametrize(
    ("distance", "block", "n_points"),
    [(4, 2048, 1), (4, 8, 10**8), (0, 8, 1), (7, 2048, 1)],
)
def test_edges_preserve_connected_components_for_any_grid_or_block_size(
    spark, monkeypatch, distance, block, n_points
):
    monkeypatch.setattr(simhash, "POINTS_PER_BLOCK", block)
    rng = np.random.default_rng(distance)
    fingerprints = rng.integers(0, 2**64, 20, np.uint64).tolist()
    for _ in range(700):
        flipped_bits = rng.permutation(64)[
            : rng.integers(distance - 1, distance + 3)
        ].tolist()
        fingerprints.append(
            fingerprints[rng.integers(min(len(fingerprints), 40))]
            ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = np.unique(np.array(fingerprints, np.uint64))
    node_index = {
        node: i for i, node in enumerate(fingerprints.view(np.int64).tolist())
    }
    adjacency = np.zeros((len(fingerprints), len(fingerprints)), bool)
    for a, b in to_sorted_tuples(
        find_near_duplicate_edges(
            create_df(spark, zip(node_index), "node bigint"), n_points, distance
        )
    ):
        adjacency[node_index[a], node_index[b]] = adjacency[
            node_index[b], node_index[a]
        ] = True
    assert connected_component_labels(adjacency) == connected_component_labels(
        within(fingerprints, distance)
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    rows = [
        (3, generate_text(1, 50)),
        (3, generate_text(1, 50)),
        (5, generate_text(2, 50)),
        (6, None),
        (7, ""),
        (None, "no id"),
    ]
    docs = documents(spark, rows + [(n, generate_text(1, 50)) for n in range(10, 400)])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert {key: row["text"] for key, row in by_id(deduplicated_df).items()} == {
        3: generate_text(1, 50),
        5: generate_text(2, 50),
        6: None,
    }


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
