"""Text vectorisation: TF-IDF over a fitted vocabulary, and vocabulary-free feature hashing.

Spark tokenises the text and aggregates the counts. Per-product term counts are computed per Arrow batch,
which builds each product's sparse ``(id, vector)`` without exploding, sorting and regrouping its terms.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.hashing import hash_bucket
from starsift.functions.text import concat_text_fields, tokens
from starsift.operators.linalg.blocks import map_batches
from starsift.operators.linalg.matrices import SPARSE_VECTOR_TYPE, SparseRows
from starsift.operators.ranking import top_n_global
from starsift.workspace import spread, store, task_slots

_DOCUMENTS_PER_TASK = 20_000
# Limit memory use: counting takes on the order of 100 bytes per token, and Spark sizes batches by row count.
_TOKENS_AT_ONCE = 100_000


@dataclass(frozen=True)
class TfidfConfig:
    """TF-IDF settings: input fields, maximum vocabulary size, and whether to include bigrams."""

    fields: tuple[str, ...]
    max_terms: int
    with_pairs: bool


@dataclass(frozen=True)
class HashingConfig:
    """Feature hashing settings: input fields, bucket count, and whether to use signs so collisions can cancel."""

    name: str
    fields: tuple[str, ...]
    n_buckets: int
    signed: bool

    def bucket(self, token: Column) -> Column:
        return hash_bucket(token, self.n_buckets)

    def sign(self, token: Column) -> Column:
        return F.when(F.hash(token) < 0, -1).otherwise(1) if self.signed else F.lit(1)


FULL_TEXT = TfidfConfig(
    ("title", "description", "features"), max_terms=50_000, with_pairs=True
)
CONTENT_TEXT = TfidfConfig(("title", "description"), max_terms=50_000, with_pairs=True)
COMPACT_TEXT = TfidfConfig(("title", "description"), max_terms=5_000, with_pairs=False)
WIDE_HASH = HashingConfig(
    "wide", ("title", "description", "features"), n_buckets=262_144, signed=False
)
SIGNED_HASH = HashingConfig(
    "signed", ("title", "description"), n_buckets=4_096, signed=True
)


@dataclass(frozen=True)
class TfidfModel:
    """A vocabulary of at most ``scheme.max_terms`` terms and, unless loaded from storage, its training documents."""

    scheme: TfidfConfig
    stop_words: Sequence[str]
    vocabulary: DataFrame
    documents: DataFrame | None = None

    def vectors(
        self, products: DataFrame | None = None, keep_empty: bool = False
    ) -> DataFrame:
        """Return unit-length ``(id, vector)`` for the training or given products, dropping empty vectors by default."""
        documents = (
            self.documents
            if products is None
            else _tokenise_products(products, self.scheme.fields, self.stop_words)[0]
        )
        compute_tfidf = self._weigher

        def build_vectors(batch: pa.RecordBatch) -> dict:
            return {"id": batch["id"], "vector": compute_tfidf(batch)[1].to_arrow()}

        vectors = _map_documents(
            documents, build_vectors, f"id string, vector {SPARSE_VECTOR_TYPE}"
        )
        return vectors if keep_empty else vectors.filter("size(vector.indices) > 0")

    def entries(self) -> DataFrame:
        """Return the training products' vectors in long format: ``(id, term, n, weight)``."""
        compute_tfidf = self._weigher
        terms = self._collected["term"].combine_chunks()

        def build_entries(batch: pa.RecordBatch) -> dict:
            counts, weights = compute_tfidf(batch)
            ids = batch["id"].take(counts.entry_rows)
            term_counts = counts.values.astype(np.int64)
            return {
                "id": ids,
                "term": terms.take(counts.indices),
                "n": term_counts,
                "weight": weights.values,
            }

        return _map_documents(
            self.documents,
            build_entries,
            "id string, term string, n bigint, weight double",
        )

    @property
    def features_by_term(self) -> np.ndarray:
        """The vocabulary's feature indices, sorted by term in code point order."""
        return pc.sort_indices(self._collected["term"]).to_numpy()

    @cached_property
    def _collected(self) -> pa.Table:
        return self.vocabulary.toArrow().sort_by("rank")

    @property
    def _weigher(self) -> Callable[[pa.RecordBatch], tuple[SparseRows, SparseRows]]:
        """A function that computes term counts and TF-IDF weights for a batch of tokenised products."""
        vocab = self._collected["term"].combine_chunks()
        idf = self._collected["idf"].to_numpy()
        config = self.scheme

        def compute_tfidf(batch: pa.RecordBatch) -> tuple[SparseRows, SparseRows]:
            row_idx, terms = _extract_term_occurrences(
                batch["tokens"], config.with_pairs
            )
            term_idx = pc.index_in(terms, vocab).fill_null(-1).to_numpy()
            in_vocab = term_idx >= 0
            counts = SparseRows.from_entries(
                row_idx[in_vocab],
                term_idx[in_vocab],
                None,
                (batch.num_rows, config.max_terms),
            )
            return (
                counts,
                replace(
                    counts, values=counts.values * idf[counts.indices]
                ).normalized(),
            )

        return compute_tfidf


def fit_tfidf(
    products: DataFrame, stop_words: Sequence[str], config: TfidfConfig
) -> TfidfModel:
    """Fit a vocabulary of the most frequent terms, breaking ties by term, and compute each term's smoothed IDF."""
    documents, n_documents = _tokenise_products(products, config.fields, stop_words)

    def count_terms(batch: pa.RecordBatch) -> dict:
        row_idx, occurrences = _extract_term_occurrences(
            batch["tokens"], config.with_pairs
        )
        encoded = occurrences.dictionary_encode()
        terms = encoded.dictionary
        term_idx = encoded.indices.to_numpy()
        doc_term_idx = SparseRows.from_entries(
            row_idx, term_idx, None, (batch.num_rows, len(terms))
        ).indices
        return {
            "term": terms,
            "total_count": np.bincount(term_idx),
            "n_products": np.bincount(doc_term_idx),
        }

    partial_counts = _map_documents(
        documents, count_terms, "term string, total_count bigint, n_products bigint"
    )
    totals = partial_counts.groupBy("term").agg(
        F.expr("sum(total_count) AS total_count"),
        F.expr("sum(n_products) AS n_products"),
    )
    vocabulary = top_n_global(
        totals, [F.desc("total_count"), "term"], config.max_terms
    ).selectExpr(
        "term",
        "rank",
        "total_count",
        "n_products",
        f"ln({1 + n_documents} / (1 + n_products)) + 1 AS idf",
    )
    return TfidfModel(config, stop_words, vocabulary, documents)


def hash_terms(products: DataFrame, config: HashingConfig) -> DataFrame:
    """Return ``(id, token, n, bucket, sign, weight)``, where ``weight`` is the bucket's L2-normalised value."""
    occurrences = _concat_text_fields(products, config.fields).select(
        "id", F.explode(tokens("text")).alias("token")
    )
    counts = occurrences.groupBy("id", "token").agg(F.expr("count(*) AS n"))
    hashed = counts.withColumns(
        {"bucket": config.bucket(F.col("token")), "sign": config.sign(F.col("token"))}
    )
    with_totals = hashed.selectExpr(
        "*", "sum(sign * n) OVER (PARTITION BY id, bucket) AS total"
    )
    # Each token contributes its share of the squared bucket total, so collisions are not double-counted.
    l2_norm = "sqrt(sum(sign * n * total) OVER (PARTITION BY id))"
    return with_totals.selectExpr(
        *hashed.columns, f"nvl(try_divide(total, {l2_norm}), 0D) AS weight"
    )


def build_hashed_vectors(products: DataFrame, config: HashingConfig) -> DataFrame:
    """Return the :func:`hash_terms` weights as ``(id, vector)`` for products with at least one token."""
    documents, _ = _tokenise_products(products, config.fields)
    hashed = documents.select(
        "id",
        F.transform("tokens", config.bucket).alias("buckets"),
        F.transform("tokens", config.sign).alias("signs"),
    )

    def build_vectors(batch: pa.RecordBatch) -> dict:
        entries = (
            batch["buckets"].value_parent_indices(),
            batch["buckets"].flatten(),
            batch["signs"].flatten(),
        )
        sums = SparseRows.from_entries(
            *(array.to_numpy() for array in entries), (batch.num_rows, config.n_buckets)
        )
        return {"id": batch["id"], "vector": sums.normalized().to_arrow()}

    return map_batches(
        hashed, build_vectors, f"id string, vector {SPARSE_VECTOR_TYPE}"
    ).filter("size(vector.indices) > 0")


def _concat_text_fields(products: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``(id, text)``, partitioned by product so that per-product steps need no further shuffle."""
    return spread(
        products.select(
            F.col("parent_asin").alias("id"), concat_text_fields(fields).alias("text")
        ),
        "id",
    )


def _tokenise_products(
    products: DataFrame, fields: Sequence[str], stop_words: Sequence[str] = ()
) -> tuple[DataFrame, int]:
    """Return materialized ``(id, tokens)`` rows, coalesced to limit Python task startup overhead, and their count."""
    # Tokens repeat often, so a compressed table is much smaller than uncompressed rows.
    documents = store(
        _concat_text_fields(products, fields).select(
            "id", tokens("text", stop_words).alias("tokens")
        )
    )
    n_documents = documents.count()
    n_partitions = max(
        task_slots(products.sparkSession), n_documents // _DOCUMENTS_PER_TASK
    )
    return documents.coalesce(n_partitions), n_documents


def _map_documents(
    documents: DataFrame, batch_fn: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Like :func:`map_batches`, but split batches at document boundaries to limit the tokens per call."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, starts = np.unique(
                batch["tokens"].offsets.to_numpy()[:-1] // _TOKENS_AT_ONCE,
                return_index=True,
            )
            for start, stop in pairwise([*starts, batch.num_rows]):
                yield pa.record_batch(batch_fn(batch.slice(start, stop - start)))

    return documents.mapInArrow(process_batches, schema)


def _extract_term_occurrences(
    token_lists: pa.ListArray, with_pairs: bool
) -> tuple[np.ndarray, pa.Array]:
    """Return the product row index and the term for every term occurrence in a batch."""
    row_idx = token_lists.value_parent_indices().to_numpy()
    unigrams = token_lists.flatten()
    if not with_pairs:
        return row_idx, unigrams
    bigram_starts = np.flatnonzero(row_idx[:-1] == row_idx[1:])
    bigrams = pc.binary_join_element_wise(
        unigrams.take(bigram_starts), unigrams.take(bigram_starts + 1), " "
    )
    return np.concatenate([row_idx, row_idx[bigram_starts]]), pa.concat_arrays(
        [unigrams, bigrams]
    )
