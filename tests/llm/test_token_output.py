"""Test that encoding, packing and token files round-trip to the reference tokenizer's exact IDs."""

from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, normalizers

from starsift.llm import corpus, tokens
from starsift.llm.packing import pack_documents
from starsift.llm.token_files import (
    from_planes,
    read_chunk_index,
    read_token_files,
    to_planes,
    write_token_files,
)
from starsift.llm.tokens import ID_TYPE, Encoder, resolve_tokenizer_path
from tests.llm.made_up import EDGE_CASE_ROWS, as_corpus, by_id, documents, generate_text

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
ROWS = [*EDGE_CASE_ROWS, *((100 + 7 * n, generate_text(n, 40 * n)) for n in range(40))]
EDGE_CASE_FRAGMENTS = [
    *"aZé1'.,!(<|> \n\t\r\x1c\x85\xa0Σ世😀\u0301 \u3000",
    "'s",
    "'ll",
    "  ",
    "the",
    "<|endoftext|>",
]


def reference_token_ids(name, rows, eos_id):
    encode = Tokenizer.from_file(resolve_tokenizer_path(name)).encode
    return {
        doc_id: [*encode(text, add_special_tokens=False).ids, eos_id]
        for doc_id, text in as_corpus(rows).items()
    }


def assert_same_ids(encoder, tokenizer, texts):
    counts, ids = encoder.encode([text.encode() for text in texts])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_splitting_at_word_boundaries_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_PIECES", 200)
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text("utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.cuts_at_words

    @settings(deadline=None, max_examples=400, database=None)
    @given(
        st.lists(
            st.text()
            | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), min_size=9).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def check_token_ids(texts):
        assert_same_ids(encoder, tokenizer, texts)

    check_token_ids()


def test_encodes_whole_texts_when_word_splitting_is_unsafe():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE))
    tokenizer.normalizer = normalizers.Prepend("_")
    encoder = Encoder(tokenizer.to_str())
    assert not encoder.cuts_at_words
    assert_same_ids(encoder, tokenizer, ["two words.", "", "and three more"])


def test_packing_assigns_each_token_to_one_power_of_two_sequence(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(corpus, "PART_BYTES", 400_000)
    packed = (
        pack_documents(
            documents(spark, ROWS), resolve_tokenizer_path(BYTE_BPE), 1, 512, tmp_path
        )
        .toArrow()
        .to_pylist()
    )
    expected = reference_token_ids(BYTE_BPE, ROWS, 1)
    assert {seq["doc_id"] for seq in packed} == expected.keys()
    for doc_id, ids in expected.items():
        sequences = sorted(
            (seq for seq in packed if seq["doc_id"] == doc_id),
            key=lambda seq: seq["start"],
        )
        lengths = [512] * (len(ids) // 512) + [
            1 << bit for bit in reversed(range(9)) if len(ids) >> bit & 1
        ]
        assert [seq["length"] for seq in sequences] == lengths
        assert [seq["start"] for seq in sequences] == (
            np.cumsum(lengths) - lengths
        ).tolist()
        for seq in sequences:
            assert seq["doc_tokens"] == len(ids)
            assert (
                np.frombuffer(seq["ids"], ID_TYPE).tolist()
                == ids[seq["start"] :][: seq["length"]]
            )

    packed.sort(key=lambda seq: (-seq["length"], seq["doc_id"], seq["start"]))
    assert [seq["sequence_id"] for seq in packed] == list(range(len(packed)))
    assert {path.name for path in tmp_path.glob("buckets/length=*")} == {
        f"length={1 << bit}" for bit in range(10)
    }


@pytest.mark.parametrize(
    "rows", [ROWS, list(as_corpus(ROWS).items())], ids=["repeated ids", "unique ids"]
)
def test_packing_in_input_order_and_id_order_yields_same_sequences(
    spark, monkeypatch, rows
):
    monkeypatch.setattr(corpus, "MAX_RANGES", 2)
    docs = documents(spark, rows, 5)
    tokenizer_path = resolve_tokenizer_path(BYTE_BPE)
    ordered, unordered = (
        pack_documents(docs, tokenizer_path, 1, 512, in_id_order=order).collect()
        for order in (True, False)
    )
    assert sorted(seq[1:] for seq in unordered) == sorted(seq[1:] for seq in ordered)
    assert sorted(seq[:2] for seq in unordered) == sorted(seq[:2] for seq in ordered)


def test_texts_with_unique_ids_are_sharded_without_a_shuffle(spark):
    shards = corpus.shard_by_input_partition(
        spark.range(0, 9, 1, 3).selectExpr("id AS doc_id", "string(id) AS text")
    )
    assert "Exchange" not in shards._jdf.queryExecution().executedPlan().toString()
    assert [row.shard for row in shards.collect()] == [n // 3 for n in range(9)]


def test_packing_requires_power_of_two_length(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(
            documents(spark, ["text"]), resolve_tokenizer_path(BYTE_BPE), 1, 1000
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**32 - 1), min_size=1), st.sampled_from([1, 8]))
def test_plane_encoding_round_trip(ids, plane_bits):
    assert (
        from_planes(
            to_planes(np.array(ids, ID_TYPE), plane_bits), plane_bits, len(ids)
        ).tolist()
        == ids
    )


@pytest.mark.parametrize(("plane_bits", "block_ids"), [(8, 65_536), (1, 1001)])
def test_token_files_round_trip(spark, monkeypatch, tmp_path, plane_bits, block_ids):
    monkeypatch.setattr(corpus, "PART_BYTES", 400_000)
    output_dir = write_token_files(
        documents(spark, ROWS),
        resolve_tokenizer_path(WORD_BPE),
        2,
        tmp_path,
        block_ids,
        plane_bits,
    )
    stored = by_id(read_token_files(spark, output_dir))
    expected = reference_token_ids(WORD_BPE, ROWS, 2)
    offset = 0
    assert stored.keys() == expected.keys()
    for doc_id, ids in expected.items():
        assert list(stored[doc_id].values()) == [
            doc_id,
            offset,
            len(ids),
            np.array(ids, ID_TYPE).tobytes(),
        ]
        offset += len(ids)

    index = read_chunk_index(spark, output_dir).orderBy("first_doc_id").collect()
    assert [chunk.start for chunk in index] + [offset] == [
        0,
        *np.cumsum([chunk.n_ids for chunk in index]),
    ]
    assert (
        sum(
            (tmp_path / "chunks" / name).stat().st_size
            for name in {chunk.file for chunk in index}
        )
        < 3 * offset
    )
    assert by_id(read_token_files(spark, output_dir, 107, 121)) == {
        doc_id: stored[doc_id] for doc_id in (107, 114, 121)
    }


def test_writes_empty_input_and_refuses_to_overwrite(spark, tmp_path):
    docs = documents(spark, [])
    tokenizer_path = resolve_tokenizer_path(BYTE_BPE)
    assert pack_documents(docs, tokenizer_path, 1).collect() == []
    assert (
        read_token_files(
            spark, write_token_files(docs, tokenizer_path, 2, tmp_path)
        ).collect()
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, tokenizer_path, 2, tmp_path)
