"""Access to the input tables in a data directory and the cleaned tables derived from them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import cleaning, features
from starsift.operators.linalg.vectors import filter_valid_vectors
from starsift.operators.text_features import TfidfModel, TfidfConfig, fit_tfidf
from starsift.reporting import create_summary_df
from starsift.sources import dumps
from starsift.sources.tables import read_table
from starsift.workspace import spread

# Stop words are embedded in the query plan, so their number is limited.
MAX_STOP_WORDS = 20_000
EMBEDDING_DIM = 64


@dataclass(frozen=True)
class Shop:
    """Lazy access to the ``<name>.parquet`` tables under ``data_dir``; a job reads only what it uses."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def reviews(self) -> DataFrame:
        """Cleaned reviews."""
        return cleaning.clean_reviews(self.table("reviews"))

    @cached_property
    def rated_reviews(self) -> DataFrame:
        """Cleaned reviews with a non-null user and rating, without the text columns."""
        return features.rated_reviews(self.reviews).select(
            "line_no", "user_id", "parent_asin", "rating", "ts"
        )

    @cached_property
    def product_sets(self) -> DataFrame:
        """Distinct user (``id``) and product (``feature``) pairs from all reviews, including unrated ones."""
        return (
            self.reviews.selectExpr("user_id AS id", "parent_asin AS feature")
            .dropna()
            .distinct()
        )

    @cached_property
    def listings(self) -> DataFrame:
        """Cleaned listings, deduplicated to the first per product, including products without reviews."""
        return cleaning.deduplicate_products(self.table("products"))

    @cached_property
    def products(self) -> DataFrame:
        """Cleaned products with at least one review."""
        return cleaning.clean_products(self.table("products"), self.reviews)

    @cached_property
    def product_features(self) -> DataFrame:
        """Per-product features, with each listing's ``line_no``."""
        return features.product_features(
            features.aggregate_product_totals(self.reviews), self.listings, "line_no"
        )

    @cached_property
    def user_features(self) -> DataFrame:
        """Per-user features."""
        return features.user_features(self.reviews)

    @cached_property
    def newer_products(self) -> DataFrame:
        """Cleaned products parsed from the newer dumps."""
        listings = dumps.parse_products(self.dump_lines("product_lines"))
        return cleaning.clean_products(
            listings, dumps.parse_reviews(self.dump_lines("review_lines"))
        )

    @cached_property
    def embeddings(self) -> DataFrame:
        """Valid embeddings as ``(id, vector, label)``."""
        return filter_valid_vectors(
            self.table("embeddings"), "embedding", EMBEDDING_DIM
        ).withColumnRenamed("vec_id", "id")

    @cached_property
    def stop_words(self) -> list[str]:
        """Sorted stop words to exclude from text features."""
        rows = self.table("stop_words").take(MAX_STOP_WORDS + 1)
        if len(rows) > MAX_STOP_WORDS:
            raise ValueError(
                f"Expected at most {MAX_STOP_WORDS} stop words in {self.data_dir}."
            )
        return sorted(row.word for row in rows)

    def dump_lines(self, name: str) -> DataFrame:
        """Read a stored dump's lines and repartition them, since parsing is far more expensive than reading."""
        return spread(self.table(name), "line_no")

    def tfidf(self, config: TfidfConfig) -> TfidfModel:
        """Fit a TF-IDF model on the cleaned products."""
        return fit_tfidf(self.products, self.stop_words, config)


def build_requests_table(
    spark: SparkSession, request_pairs: Sequence[tuple[str | None, str | None]]
) -> DataFrame:
    """Build a requests table from ``(user_id, parent_asin)`` pairs, with ``lookup_id`` starting at 1."""
    rows = [(lookup_id, *request) for lookup_id, request in enumerate(request_pairs, 1)]
    return create_summary_df(
        spark, rows, "lookup_id bigint, user_id string, parent_asin string"
    )
