"""Ingestion jobs for the raw JSON Lines dumps."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.operators import cleaning, features
from starsift.operators.ranking import with_position
from starsift.plans.shop import Shop
from starsift.reporting import log_metrics, log_table, create_summary_df
from starsift.sources import dumps, files, schemas
from starsift.sources.resumable import ResumableTables
from starsift.sources.tables import write_parquet
from starsift.workspace import materialize, materialize_measured, resolve_output_dir

PREVIEW_RECORDS = 5


def ingest_review_dump(
    spark: SparkSession, review_dump: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and clean a review dump into ``reviews_clean``; malformed lines go to ``reviews_rejected``."""
    out_dir = resolve_output_dir(spark, out_dir)
    lines, counts = _quarantine_malformed_lines(
        spark, review_dump, f"{out_dir}/reviews_rejected"
    )
    reviews = write_parquet(
        cleaning.clean_reviews(dumps.parse_reviews(lines)).drop("line_no"),
        out_dir,
        "reviews_clean",
    )
    log_metrics("Review lines", **counts, kept=reviews.count())
    return reviews


def ingest_product_dump(
    spark: SparkSession, product_dump: str, review_dump: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the products referenced by a review dump into ``products_clean`` and quarantine malformed lines."""
    out_dir = resolve_output_dir(spark, out_dir)
    review_lines, _ = _quarantine_malformed_lines(
        spark, review_dump, f"{out_dir}/reviews_rejected"
    )
    return _ingest_products(
        spark, product_dump, dumps.parse_reviews(review_lines), out_dir
    )


def import_dumps(
    spark: SparkSession, review_dump: str, product_dump: str, out_dir: str | None = None
) -> DataFrame:
    """Convert both dumps into a data directory for downstream jobs and return the row count per table.

    Each well-formed line becomes a row in ``reviews`` or ``products``, keyed by line number. If the
    directory has no ``stop_words`` table, one is created from Spark's default English list.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    tables = {}
    for name, dump, parse in (
        ("reviews", review_dump, dumps.parse_reviews),
        ("products", product_dump, dumps.parse_products),
    ):
        lines, _ = _quarantine_malformed_lines(
            spark, dump, f"{out_dir}/{name}_rejected"
        )
        numbered_lines = with_position(lines, ["line_no"]).selectExpr(
            "position AS line_no", "raw_line", "malformed"
        )
        records = parse(numbered_lines).to(
            StructType.fromDDL(schemas.SCHEMAS_BY_TABLE[name])
        )
        tables[name] = write_parquet(records, out_dir, f"{name}.parquet")
    if not files.exists(spark, f"{out_dir}/stop_words.parquet"):
        stop_word_rows = [
            [word]
            for word in sorted(set(StopWordsRemover.loadDefaultStopWords("english")))
        ]
        write_parquet(
            create_summary_df(
                spark, stop_word_rows, schemas.SCHEMAS_BY_TABLE["stop_words"]
            ),
            out_dir,
            "stop_words.parquet",
        )
    row_counts = (
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS n_rows")
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, row_counts)


def rebuild_all_tables(
    spark: SparkSession, review_dump: str, product_dump: str, out_dir: str | None = None
) -> DataFrame:
    """Build the cleaned tables and feature tables from both dumps and return a summary per table.

    Each table gets a completion marker with a digest of the dump files. Tables with a matching
    marker are reused, so an interrupted run resumes, while new dumps trigger a full rebuild.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    get_or_build = ResumableTables(spark, out_dir, [review_dump, product_dump]).table
    reviews = get_or_build(
        "reviews_clean", lambda: ingest_review_dump(spark, review_dump, out_dir)
    )
    products = get_or_build(
        "products_clean",
        lambda: _ingest_products(spark, product_dump, reviews, out_dir),
    )
    product_features = features.product_features(
        features.aggregate_product_totals(reviews), products
    )
    summaries = [
        _summarize_table("reviews_clean", reviews, "count(rating)", "avg(rating)"),
        _summarize_table("products_clean", products),
    ]
    for name, df in {
        "product_features": product_features,
        "user_features": features.user_features(reviews),
    }.items():
        feature_table = get_or_build(name, partial(write_parquet, df, out_dir, name))
        summaries.append(
            _summarize_table(
                name, feature_table, "nvl(sum(n_reviews), 0)", "avg(avg_rating)"
            )
        )
    return reduce(DataFrame.union, summaries)


def dump_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON types and frequencies of the fields in both raw dumps, and log their first records."""
    shop, profiles = Shop(spark, data_dir), []
    for dump, name in (("reviews", "review_lines"), ("products", "product_lines")):
        log_table(
            f"First records of the {dump} dump",
            shop.table(name).orderBy("line_no").limit(PREVIEW_RECORDS),
        )
        profiles.append(
            dumps.profile_fields(shop.dump_lines(name)).select(
                F.lit(dump).alias("dump"), "*"
            )
        )
    return reduce(DataFrame.union, profiles)


def _quarantine_malformed_lines(
    spark: SparkSession, dump: str, rejected_path: str
) -> tuple[DataFrame, dict[str, int]]:
    """Decompress and validate a dump once, writing malformed lines unchanged to ``rejected_path``.

    Return all lines with a ``malformed`` flag, plus the total and malformed line counts.
    """
    lines, counts = materialize_measured(
        dumps.flag_malformed(dumps.read_lines(spark, dump)),
        read=F.count("*"),
        malformed=F.count_if("malformed"),
    )
    with files.replacing(spark, rejected_path) as output_path:
        lines.filter("malformed").select("raw_line").write.text(output_path)
    return lines, counts


def _ingest_products(
    spark: SparkSession, product_dump: str, reviews: DataFrame, out_dir: str
) -> DataFrame:
    lines, counts = _quarantine_malformed_lines(
        spark, product_dump, f"{out_dir}/products_rejected"
    )
    listings = materialize(dumps.parse_products(lines))
    products = write_parquet(
        cleaning.clean_products(listings, reviews).drop("line_no"),
        out_dir,
        "products_clean",
    )
    listing_counts = (
        listings.groupBy("parent_asin")
        .count()
        .join(products.select("parent_asin"), "parent_asin")
    )
    metrics = listing_counts.selectExpr(
        "nvl(sum(count), 0) AS reviewed", "count(*) AS kept"
    ).first()
    log_metrics("Catalogue lines", **counts, **metrics.asDict())
    return products


def _summarize_table(
    name: str, table: DataFrame, count_expr: str = "NULL", mean_expr: str = "NULL"
) -> DataFrame:
    return table.selectExpr(
        f"'{name}' AS table_name",
        "count(*) AS n_rows",
        f"bigint({count_expr}) AS n_ratings",
        f"double({mean_expr}) AS mean_rating",
    )
