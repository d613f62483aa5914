"""Corpus jobs over a data directory with the tables ``documents``, ``labels``, ``benchmark`` and ``embeddings``.

Each job applies one operator to all documents and returns a report. Where the operator outputs text or ids,
the report contains their digests so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.corpus import repartition_if_small
from starsift.llm.decontamination import find_benchmark_items, flag_contaminated
from starsift.llm.fingerprints import fingerprint, fit_entropy_ranks
from starsift.llm.hard_negatives import mine_hard_negatives
from starsift.llm.importance import NgramHasher, draw, fit_importance
from starsift.llm.pseudonyms import pseudonymise
from starsift.llm.quality_rules import fit_rule_filter
from starsift.llm.simhash import near_duplicate_groups
from starsift.llm.stages import (
    pack_sequences,
    get_pseudonym_key,
    train_quality_model,
    training_labels,
)
from starsift.llm.substring_dedup import remove_repeated_windows
from starsift.llm.suffix_dedup import remove_repeated_strings
from starsift.llm.token_files import read_token_files, write_token_files
from starsift.llm.tokens import resolve_tokenizer_path
from starsift.llm.toxicity import fit_severity_model
from starsift.llm.training import is_held_out
from starsift.reporting import log_table
from starsift.sources.tables import read_table


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a hexadecimal fingerprint for each row, with window rarity estimated from all documents."""
    docs = read_table(spark, data_dir, "documents")
    fingerprints_df = docs.select(
        "doc_id",
        fingerprint(F.col("text"), fit_entropy_ranks(docs)).alias("fingerprint"),
    )
    return fingerprints_df.withColumn("fingerprint", _lower_hex("fingerprint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the ``held_out`` third."""
    docs = read_table(spark, data_dir, "documents")
    score = train_quality_model(spark, docs, data_dir).score()
    scored_df = docs.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", F.expr("int(score >= 0.5)"))


def simhash_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words, max_distance
    )
    return groups_df.withColumn(
        "fingerprint", F.lpad(_lower_hex("fingerprint"), 16, "0")
    )


def repeated_window_report(
    spark: SparkSession, data_dir: str, window: int = 20
) -> DataFrame:
    """Remove previously seen word windows, and report word counts and a digest of the remaining text per document."""
    deduplicated_df = remove_repeated_windows(
        read_table(spark, data_dir, "documents"), window
    )
    normalised_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def toxicity_grades(spark: SparkSession, data_dir: str, n_grades: int = 4) -> DataFrame:
    """Grade each document's toxicity, training on the ``labels.toxic`` flags outside the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_severity_model(
        docs,
        training_labels(spark, data_dir),
        "toxic",
        n_grades,
        from_flags=True,
        balance=0.5,
    )
    return model.grade(docs).selectExpr(
        "doc_id",
        "grade > 0 AS toxic",
        "chances_above[0] AS score",
        "expected_severity",
        "grade",
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens, and return the placement of each piece."""
    return pack_sequences(
        spark,
        read_table(spark, data_dir, "documents"),
        data_dir,
        tokenizer_dir,
        out_dir,
    ).drop("ids")


def contamination_report(
    spark: SparkSession,
    data_dir: str,
    max_edit_share: float = 0.2,
    min_item_words: int = 1,
) -> DataFrame:
    """Report whether each document contains ``benchmark`` items, how many, and how closely they match."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(
        docs,
        find_benchmark_items(
            docs, items, max_edit_share, min_item_words=min_item_words
        ),
    )


def token_file_report(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write all documents to compressed token files, read them back, and summarise the contents per document."""
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    token_dir = write_token_files(
        read_table(spark, data_dir, "documents"),
        tokenizer_path,
        end_id=2,
        out_dir=out_dir,
    )
    return read_token_files(spark, token_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def repeated_string_report(
    spark: SparkSession, data_dir: str, length: int = 400, flag_length: int = 200
) -> DataFrame:
    """Remove all duplicated ``length``-byte substrings, and report what was removed and retained per document.

    Fifty words of prose are often under 400 bytes but rarely under 200, so ``n_flagged`` counts the bytes in
    duplicates of at least ``flag_length`` bytes, whether removed or not. In the output ``text``, a multi-byte
    character split by a removal becomes U+FFFD.
    """
    return remove_repeated_strings(
        _read_repartitioned_documents(spark, data_dir), length, flag_length
    ).selectExpr(
        *(
            "doc_id",
            "n_bytes",
            "n_removed",
            "bigint(size(removed)) AS n_spans",
            "sha2(kept, 256) AS kept_sha256",
        ),
        *("n_flagged", "make_valid_utf8(string(kept)) AS text"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace personal data and secrets in each document with pseudonyms, and count the replacements."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymise(
        repartition_if_small(docs), get_pseudonym_key(docs), count_as="n_replaced"
    )


def hard_negative_triples(
    spark: SparkSession, data_dir: str, anchor_every: int = 100
) -> DataFrame:
    """Mine five positives, each with five hard negatives, for anchors whose id is a multiple of ``anchor_every``."""
    return mine_hard_negatives(
        read_table(spark, data_dir, "embeddings"), F.col("vec_id") % anchor_every == 0
    )


def importance_sample(
    spark: SparkSession, data_dir: str, percent: int = 10, max_words: int = 1
) -> DataFrame:
    """Weight each document by its similarity to ``benchmark``, then draw and rank a weighted sample."""
    docs = _read_repartitioned_documents(spark, data_dir)
    model = fit_importance(
        docs, read_table(spark, data_dir, "benchmark"), NgramHasher(max_words)
    )
    return draw(model.weigh(docs), percent).drop("n_words")


def rule_verdicts(
    spark: SparkSession, data_dir: str, max_false_rejection: float = 0.05
) -> DataFrame:
    """Evaluate each document against quality rules with cutoffs calibrated per language from ``labels``."""
    docs = _read_repartitioned_documents(spark, data_dir)
    strata = [name for name in docs.columns if name == "lang"]
    rule_filter = fit_rule_filter(
        docs, read_table(spark, data_dir, "labels"), strata, max_false_rejection
    )
    log_table("Rules in force", rule_filter.cutoffs.table.orderBy("stratum", "rule"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rule_filter.verdicts().select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules"
    )


def _read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def _lower_hex(name: str) -> Column:
    return F.lower(F.hex(name))
