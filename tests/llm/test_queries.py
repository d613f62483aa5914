"""Integration tests for the corpus jobs and pipeline, run against data directories."""

import re
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starsift.__main__ import find_jobs
from starsift.llm import corpus, queries, queries_sql, stages
from starsift.llm.tokens import resolve_tokenizer_path
from tests.llm.made_up import (
    CLASHING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    as_corpus,
    by_id,
    documents,
)
from tests.support import assert_same_rows

TABLES = ("documents", "labels", "benchmark", "embeddings")


def read(folder, name):
    return pq.read_table(f"{folder}/{name}").to_pylist()


def copy_tables_with_changes(source, folder, **transforms):
    """Copy tables from ``source`` to ``folder``, transforming each table's row list and adding clashing columns."""
    for name in TABLES:
        table = pq.read_table(source / f"{name}.parquet")
        table = pa.Table.from_pylist(
            transforms.get(name, list)(table.to_pylist()), table.schema
        )
        for column in sorted(set(CLASHING_COLUMN_NAMES) - set(table.column_names)):
            table = table.append_column(column, pa.nulls(len(table), pa.string()))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def small(data_root, tmp_path_factory):
    edge_cases = [
        {"doc_id": 1000 + n, "text": text}
        for n, (_, text) in enumerate(EDGE_CASE_ROWS)
        if len(text or "") < 9999
    ]
    return copy_tables_with_changes(
        data_root / "sf0.001",
        tmp_path_factory.mktemp("small"),
        documents=lambda rows: rows[:120] + edge_cases,
    )


@pytest.mark.parametrize(
    "job", [queries.repeated_window_report, queries.repeated_string_report]
)
def test_reports_match_reference_sql(spark, small, job):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT doc_id, text FROM '{small}/documents.parquet'"
        )
        expected = pa.table(connection.sql(getattr(queries_sql, job.__name__.upper())))
    assert max(expected["n_removed"].to_pylist()) > 0
    assert_same_rows(job(spark, small), expected)


@pytest.mark.parametrize(
    "job",
    [queries.hard_negative_triples, queries.importance_sample, queries.rule_verdicts],
)
def test_selections_match_reference_sql(spark, data_root, tmp_path, job):
    edge_cases = [
        {"doc_id": 5000 + n, "text": text}
        for n, (_, text) in enumerate(EDGE_CASE_ROWS)
        if len(text or "") < 9999
    ]
    invalid_embeddings = [
        {"vec_id": 9000, "label": 1},
        {"vec_id": 9100, "label": 1, "embedding": [np.nan] * 64},
    ]
    transforms = {
        "documents": lambda rows: rows + edge_cases,
        "embeddings": lambda rows: rows + invalid_embeddings,
    }
    folder = copy_tables_with_changes(data_root / "sf0.01", tmp_path, **transforms)
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * EXCLUDE score FROM '{folder}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(getattr(queries_sql, job.__name__.upper())))
    assert sum(map(bool, expected.columns[-1].to_pylist())) > 30
    assert_same_rows(job(spark, folder), expected)


def test_every_document_fingerprint_is_determined_by_its_text(spark, small):
    result = by_id(queries.document_fingerprints(spark, small))
    texts = as_corpus(
        (row["doc_id"], row["text"]) for row in read(small, "documents.parquet")
    )
    assert result.keys() == texts.keys()
    pairs = {(text, result[doc_id]["fingerprint"]) for doc_id, text in texts.items()}
    assert len(texts) > len(pairs) == len(set(texts.values()))
    assert all(bool(bytes.fromhex(digest)) == bool(text) for text, digest in pairs)


def test_reports_cover_all_documents(spark, small):
    texts = as_corpus(
        (row["doc_id"], row["text"]) for row in read(small, "documents.parquet")
    )
    groups, contamination, pseudonymised = (
        by_id(job(spark, small))
        for job in (
            queries.simhash_groups,
            queries.contamination_report,
            queries.pseudonymised_documents,
        )
    )
    benchmark_texts = [item["text"] for item in read(small, "benchmark.parquet")]
    first_id_by_text = {}
    assert groups.keys() == contamination.keys() == pseudonymised.keys() == texts.keys()
    for doc_id, text in texts.items():
        assert re.fullmatch("[0-9a-f]{16}", groups[doc_id]["fingerprint"])
        assert groups[doc_id]["component_id"] <= first_id_by_text.setdefault(
            text, doc_id
        )
        assert contamination[doc_id]["contaminated"] == any(
            item in text for item in benchmark_texts
        )
        assert (pseudonymised[doc_id]["n_replaced"] > 0) == (
            (pseudonymised[doc_id]["text"] or "") != text
        )
        assert not any(
            secret in pseudonymised[doc_id]["text"]
            for secret in re.findall("[0-9a-f]{40}", text)
        )


def test_with_successor_pairs_documents_across_shards(spark, small, monkeypatch):
    monkeypatch.setattr(corpus, "PART_BYTES", 50_000)
    measured = corpus.measure(spark.read.parquet(f"{small}/documents.parquet"))
    partitioner = corpus.IdRangePartitioner(measured)
    rows = (
        partitioner.with_successor(measured.rows, ["text"]).orderBy("doc_id").collect()
    )
    texts = list(
        as_corpus(
            (row["doc_id"], row["text"]) for row in read(small, "documents.parquet")
        ).values()
    )
    assert len(partitioner.first_ids) > 2
    assert [(row.text, row.next_text) for row in rows] == list(
        zip(texts, texts[1:] + texts[:1])
    )


def test_only_small_single_file_tables_are_repartitioned(spark, data_root):
    path, other_path = (
        str(data_root / scale / "documents.parquet") for scale in ("sf0.01", "sf0.001")
    )
    single_file_df = spark.read.parquet(path)
    multi_file_df = spark.read.parquet(path, other_path)
    assert corpus.repartition_if_small(multi_file_df) is multi_file_df
    assert (
        corpus.repartition_if_small(single_file_df) is not single_file_df
        or spark.sparkContext.defaultParallelism == 1
    )
    assert_same_rows(corpus.repartition_if_small(single_file_df), single_file_df)


def test_token_report_checksums_match_tokenizer_output(spark, small):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    start = 0
    result = by_id(queries.token_file_report(spark, small))
    for doc_id, text in as_corpus(
        (row["doc_id"], row["text"]) for row in read(small, "documents.parquet")
    ).items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        assert result.pop(doc_id) == dict(
            doc_id=doc_id, start=start, n_tokens=len(ids), ids_crc32=zlib.crc32(ids)
        )
        start += len(ids)
    assert not result


@pytest.mark.parametrize(
    ("job", "label", "answer"),
    [
        (queries.quality_scores, "quality", "predicted"),
        (queries.toxicity_grades, "toxic", "toxic"),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, data_root, tmp_path, job, label, answer
):
    def is_held_out(row):
        return zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1

    def flip_held_out_labels(rows):
        return [
            row | {label: 1 - row[label]} if is_held_out(row) else row for row in rows
        ]

    source = data_root / "sf0.01"
    result = by_id(job(spark, str(source)))
    correct = [
        result[row["doc_id"]][answer] == row[label]
        for row in read(source, "labels.parquet")
        if is_held_out(row)
    ]
    assert np.mean(correct) > 0.93
    assert (
        by_id(
            job(
                spark,
                copy_tables_with_changes(source, tmp_path, labels=flip_held_out_labels),
            )
        )
        == result
    )


def test_toxicity_has_high_recall_and_low_false_positive_rate_on_holdout(
    spark, data_root
):
    source = data_root / "sf0.1"
    result = by_id(queries.toxicity_grades(spark, str(source)))
    held_out = [
        row
        for row in read(source, "labels.parquet")
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    ]
    non_toxic, toxic = (
        [result[row["doc_id"]]["toxic"] for row in held_out if row["toxic"] == label]
        for label in (0, 1)
    )
    assert np.mean(toxic) > 0.9 and np.mean(non_toxic) < 0.01


def test_quality_stage_filters_edge_case_rows_individually(spark, tmp_path):
    labels = pa.table({"doc_id": range(1, 9), "quality": [0, 0, 0, 0, 0, 1, 1, 1]})
    pq.write_table(labels, tmp_path / "labels.parquet")
    docs = documents(spark, EDGE_CASE_ROWS)
    filtered_df = stages.keep_good_quality(spark, docs, str(tmp_path))
    ids = [doc_id for (doc_id,) in filtered_df.select("doc_id").collect()]
    assert filtered_df.columns == docs.columns
    assert [ids.count(doc_id) for doc_id in (1, 2, 6, 8, 2**63 - 1, None)] == [
        0,
        0,
        2,
        1,
        1,
        1,
    ]


def test_pipeline_applies_every_stage(spark, data_root, tmp_path):
    edge_cases = [
        {"doc_id": doc_id and doc_id % 97 + 5000, "text": text}
        for doc_id, text in EDGE_CASE_ROWS
    ]
    folder = copy_tables_with_changes(
        data_root / "sf0.01", tmp_path, documents=lambda rows: rows + edge_cases
    )
    segments = (
        corpus_pipeline.run(spark, folder, tmp_path / "out").toArrow().to_pylist()
    )
    output_paths = [f"out/{name}" for name, _ in corpus_pipeline.STAGES[:4]]
    tables = [read(folder, name) for name in ("documents.parquet", *output_paths)]
    raw, filtered, deduplicated, decontaminated, pseudonymised = tables
    assert all(list(table[0]) == list(raw[0]) for table in tables)
    assert (
        len(raw)
        > len(filtered)
        > len(deduplicated)
        > len(decontaminated)
        == len(pseudonymised)
        > 0.65 * len(raw)
    )
    assert len({row["text"] for row in deduplicated}) == len(deduplicated)

    benchmark_texts = [item["text"] for item in read(folder, "benchmark.parquet")]
    contaminated_ids = {
        row["doc_id"]
        for row in deduplicated
        if any(item in (row["text"] or "") for item in benchmark_texts)
    }
    assert {row["doc_id"] for row in deduplicated} - {
        row["doc_id"] for row in decontaminated
    } == contaminated_ids
    before, after = (
        as_corpus((row["doc_id"], row["text"]) for row in table)
        for table in (decontaminated, pseudonymised)
    )
    assert all(after[key] != text for key, text in before.items() if "@" in text)

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    encodings = tokenizer.encode_batch_fast(
        list(after.values()), add_special_tokens=False
    )
    ids = {
        key: np.array([*encoding.ids, 1], "<u4")
        for key, encoding in zip(after, encodings)
    }
    assert sum(segment["length"] for segment in segments) == sum(map(len, ids.values()))
    for segment in segments:
        assert segment["ids_crc32"] == zlib.crc32(
            ids[segment["doc_id"]][segment["start"] :][: segment["length"]]
        )


def test_interrupted_pipeline_resumes_unless_input_or_config_changed(
    spark, data_root, tmp_path, monkeypatch
):
    started = []

    def make_stage(name):
        def passthrough(spark, docs, data_dir):
            started.append(name)
            if started == ["a", "b"]:
                raise InterruptedError
            return docs

        return name, passthrough

    def run_pipeline():
        n_before = len(started)
        return (
            corpus_pipeline.run(spark, folder, tmp_path / "out").count(),
            started[n_before:],
        )

    monkeypatch.setattr(corpus_pipeline, "STAGES", [make_stage("a"), make_stage("b")])
    folder = copy_tables_with_changes(
        data_root / "sf0.001", tmp_path, documents=lambda rows: rows[:9]
    )
    with pytest.raises(InterruptedError):
        run_pipeline()
    assert [run_pipeline(), run_pipeline()] == [(9, ["b"]), (9, [])]
    copy_tables_with_changes(
        data_root / "sf0.001", tmp_path, documents=lambda rows: rows[:5]
    )
    assert run_pipeline() == (5, ["a", "b"])
    spark.conf.set(stages.PSEUDONYM_KEY_CONF, "a key made up for this test")
    try:
        assert run_pipeline() == (5, ["a", "b"])
        (tmp_path / stages.PACKING_TOKENIZER).write_text("another tokenizer")
        monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
        assert run_pipeline() == (5, ["a", "b"])
    finally:
        spark.conf.unset(stages.PSEUDONYM_KEY_CONF)


@pytest.mark.parametrize(
    ("name", "n_rows", "n_ids"),
    [
        ("near_duplicates", 7, 7),
        ("decontamination", 14, 11),
        ("pseudonyms", 14, 11),
        ("packing", 10, 10),
    ],
)
def test_downstream_stages_handle_unfiltered_edge_case_rows(
    spark, small, name, n_rows, n_ids
):
    docs = documents(spark, EDGE_CASE_ROWS)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, small)
    assert result.columns == docs.columns or name == "packing"
    ids = (
        (result.filter("start = 0") if name == "packing" else result)
        .select("doc_id")
        .collect()
    )
    assert (len(ids), len(set(ids))) == (n_rows, n_ids)


@pytest.mark.parametrize("job", [*find_jobs([queries]).values(), corpus_pipeline.run])
def test_empty_tables_give_empty_results(spark, data_root, tmp_path, job):
    drop_all_rows = dict.fromkeys(TABLES, lambda rows: [])
    assert (
        job(
            spark,
            copy_tables_with_changes(data_root / "sf0.001", tmp_path, **drop_all_rows),
        ).collect()
        == []
    )
