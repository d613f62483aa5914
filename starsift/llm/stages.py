"""Pipeline stages that turn raw documents into training sequences.

Each stage takes ``(spark, docs, data_dir)``, where ``data_dir`` contains the ``labels`` and ``benchmark`` tables.
All stages except the last preserve the input columns, regardless of their names. Every stage accepts
empty input and processes texts of any length without truncation.
"""

from __future__ import annotations

import hashlib
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift import __version__
from starsift.llm.decontamination import decontaminate
from starsift.llm.packing import pack_documents
from starsift.llm.pseudonyms import pseudonymise
from starsift.llm.quality import QualityModel, fit_quality_model
from starsift.llm.simhash import drop_near_duplicates
from starsift.llm.tokens import resolve_tokenizer_path
from starsift.llm.training import is_held_out
from starsift.reporting import logger
from starsift.sources.tables import read_table

# Spark redacts config values whose key contains "secret" when it lists a session's environment.
PSEUDONYM_KEY_CONF = "spark.starsift.pseudonyms.secret"
PACKING_TOKENIZER = "byte_bpe_50k.json"


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the held-out set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out(F.col("doc_id")))


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Fit the quality model on the labeled ``docs``.

    ``n_chars`` is the only metadata feature, because language and source would bias the model.
    """
    metadata_cols = [name for name in docs.columns if name == "n_chars"]
    return fit_quality_model(
        docs, training_labels(spark, data_dir), metadata=metadata_cols
    )


def get_pseudonym_key(docs: DataFrame) -> str:
    """Return the pseudonymization key from the session config.

    If it is not set, fall back to a digest of all texts, which cannot be derived without the complete
    original corpus. Reruns are then deterministic, but any change to the corpus changes every pseudonym.
    """
    if key := docs.sparkSession.conf.get(PSEUDONYM_KEY_CONF, None):
        return key
    logger.warning(
        "%s is not set, so these pseudonyms are linked within this corpus only.",
        PSEUDONYM_KEY_CONF,
    )
    digest_exprs = (
        f"sum(cast(xxhash64({salt}, string(text)) AS decimal(28)))" for salt in range(2)
    )
    return ":".join(map(str, docs.selectExpr(*digest_exprs).first()))


def get_stage_settings(spark: SparkSession) -> list[object]:
    """Return the settings that affect stage output: the pseudonym key, tokenizer hash and library version."""
    tokenizer_bytes = Path(resolve_tokenizer_path(PACKING_TOKENIZER)).read_bytes()
    return [
        spark.conf.get(PSEUDONYM_KEY_CONF, None),
        hashlib.sha256(tokenizer_bytes).hexdigest(),
        __version__,
    ]


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows with a quality score below 0.5.

    Rows are scored independently, and null text is treated as empty. If no row has a label, the model
    cannot be trained, so all rows are kept and a warning is logged.
    """
    return docs.filter(train_quality_model(spark, docs, data_dir).score() >= 0.5)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster.

    Uses SimHash over 4-word shingles with a maximum Hamming distance of 4. Null and blank texts fall
    into one cluster, and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item. Rows are checked independently; null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII and secrets with pseudonyms. All rows are kept, and null and empty texts are unchanged.

    Replacing a spelled-out date can change the text length, so ``n_chars`` is recomputed for non-null texts.
    """
    pseudonymized = pseudonymise(docs, get_pseudonym_key(docs))
    if "n_chars" not in docs.columns:
        return pseudonymized
    return pseudonymized.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def pack_sequences(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    tokenizer_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Tokenize the documents and split them into sequences of up to 2,048 token ids.

    Each sequence is a single document piece at ``offset`` 0, with a CRC32 checksum. A null or empty text
    produces only the EOS token. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(
        docs,
        tokenizer_path,
        end_id=1,
        max_length=2048,
        out_dir=out_dir,
        in_id_order=False,
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
        "ids",
    )
