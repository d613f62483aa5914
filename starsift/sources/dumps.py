"""Readers and parsers for raw dumps: JSON Lines files, usually gzipped, that may contain malformed records."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions import json_values as jv
from starsift.workspace import spread

# Each dump schema maps a JSON field name to the parser for its value.
REVIEW_DUMP_SCHEMA = {
    "user_id": jv.json_string,
    "parent_asin": jv.json_string,
    "rating": jv.json_number,
    "title": jv.json_string,
    "text": jv.json_string,
    "timestamp": jv.json_time,
    "helpful_vote": jv.json_integer,
    "verified_purchase": jv.json_boolean,
}
PRODUCT_DUMP_SCHEMA = {
    "parent_asin": jv.json_string,
    "title": jv.json_string,
    "description": jv.json_string_list,
    "main_category": jv.json_string,
    "features": jv.json_string_list,
    "store": jv.json_string,
    "price": jv.json_price,
    "bought_together": jv.json_string,
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump as ``(line_no, raw_line)`` rows; ``path`` is a file, directory or glob.

    ``line_no`` is a struct that sorts in dump order: by file path, then by position in the file.
    Gzip files are not splittable, so the lines are repartitioned before parsing.
    """
    line_no = "(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id() AS row) AS line_no"
    lines = (
        spark.read.schema("raw_line string")
        .text(path, lineSep="\n")
        .selectExpr(line_no, "raw_line")
    )
    return spread(lines, "line_no")


def flag_malformed(lines: DataFrame) -> DataFrame:
    """Add a ``malformed`` column, if absent, that is true unless the line is exactly one valid JSON object."""
    if "malformed" in lines.columns:
        return lines
    return lines.withColumn("malformed", ~jv.is_json_object(F.col("raw_line")))


def _parse_lines(
    lines: DataFrame, schema: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    # The inline generator blocks predicate pushdown, so downstream filters do not parse the line again.
    record = F.inline(F.array(jv.json_fields(F.col("raw_line"), list(schema))))
    fields = flag_malformed(lines).filter("NOT malformed").select("line_no", record)
    return fields.select(
        "line_no", *(parser(F.col(key)).alias(key) for key, parser in schema.items())
    )


def parse_reviews(lines: DataFrame) -> DataFrame:
    """Parse the well-formed lines of a review dump into typed columns, without cleaning them."""
    return _parse_lines(lines, REVIEW_DUMP_SCHEMA).withColumnRenamed("timestamp", "ts")


def parse_products(lines: DataFrame) -> DataFrame:
    """Parse the well-formed lines of a catalogue dump into typed columns, without cleaning them."""
    return _parse_lines(lines, PRODUCT_DUMP_SCHEMA)


def profile_fields(lines: DataFrame) -> DataFrame:
    """Count lines per top-level key and JSON type; malformed lines count as ``('', 'invalid')``."""
    invalid = F.expr("array(named_struct('field', '', 'json_type', 'invalid'))")
    fields = F.when(F.col("malformed"), invalid).otherwise(
        jv.json_field_types(F.col("raw_line"))
    )
    exploded_df = flag_malformed(lines).select(F.inline(fields))
    return exploded_df.groupBy("field", "json_type").agg(F.count("*").alias("n_lines"))
