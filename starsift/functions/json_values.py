"""Strict parsing of JSON Lines records.

Fields are first parsed as variants, which preserve their JSON type. A type mismatch then nulls
only the affected field instead of invalidating the whole record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.values import (
    finite_or_null,
    parse_decimal,
    parse_integer,
    parse_price,
    parse_time,
    millis_to_timestamp,
)

# Spark's parser enables these two non-standard JSON extensions by default.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'


def is_json_object(line: Column) -> Column:
    """Check whether the line is exactly one valid JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the line is
    wrapped in an envelope whose last field, a checksum, is parsed only if nothing follows the object.
    """
    checksum = F.xxhash64(line)
    envelope = F.concat(
        F.lit('{"body":'),
        line,
        F.lit(',"checksum":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    schema = "checksum bigint, error string"
    parsed = F.from_json(
        envelope, schema, {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"}
    )
    expected = F.struct(
        checksum.alias("checksum"), F.lit(None).cast("string").alias("error")
    )
    return (
        line.rlike(r"\A\s*\{")
        & parsed.eqNullSafe(expected)
        & F.size(F.json_object_keys(envelope)).eqNullSafe(2)
    )


def json_fields(line: Column, keys: Sequence[str]) -> Column:
    """Parse the top-level ``keys`` into a struct of variants, keeping the last value of a duplicate key."""
    return F.from_json(
        line, ", ".join(f"`{key}` variant" for key in keys), _STRICT_JSON_OPTIONS
    )


def _infer_json_type(text: Column) -> Column:
    return (
        F.when(text.isNull(), "null")
        .when(text == "", "string")
        .when(text.isin("true", "false"), "boolean")
        .when(text.startswith("{"), "object")
        .when(text.startswith("["), "array")
        .otherwise("number")
    )


def json_field_types(line: Column) -> Column:
    """Return a ``(field, json_type)`` struct for each distinct top-level key of a JSON object."""
    # Blank out string values, leaving keys intact, so that "4" and 4 still differ when parsed as strings.
    masked_json = F.regexp_replace(
        line, rf'("{_STRING_BODY_PATTERN}"\s*:)|("){_STRING_BODY_PATTERN}(")', "$1$2$3"
    )
    entries = F.map_entries(
        F.from_json(masked_json, "map<string,string>", _STRICT_JSON_OPTIONS)
    )

    def upsert_field(acc: Column, entry: Column) -> Column:
        typed_field = F.struct(
            entry["key"].alias("field"),
            _infer_json_type(entry["value"]).alias("json_type"),
        )
        return F.array_append(
            F.filter(acc, lambda existing: existing["field"] != entry["key"]),
            typed_field,
        )

    return F.aggregate(
        entries,
        F.array().cast("array<struct<field:string,json_type:string>>"),
        upsert_field,
    )


def _cast_if_type(value: Column, type_pattern: str, target_type: str) -> Column:
    return F.when(
        F.schema_of_variant(value).rlike(rf"\A(?:{type_pattern})"),
        value.try_cast(target_type),
    )


def _variant_to_double(value: Column) -> Column:
    return finite_or_null(_cast_if_type(value, "BIGINT|DECIMAL|DOUBLE", "double"))


def json_string(value: Column) -> Column:
    """Extract a decoded string from a JSON string."""
    return _cast_if_type(value, "STRING", "string")


def json_boolean(value: Column) -> Column:
    """Extract a boolean from JSON ``true`` or ``false``."""
    return _cast_if_type(value, "BOOLEAN", "boolean")


def json_number(value: Column) -> Column:
    """Extract a finite double from a JSON number or numeric string."""
    return F.coalesce(_variant_to_double(value), parse_decimal(json_string(value)))


def json_integer(value: Column) -> Column:
    """Extract a 64-bit integer from a JSON integer or integer string."""
    return F.coalesce(
        _cast_if_type(value, "BIGINT", "bigint"), parse_integer(json_string(value))
    )


def json_price(value: Column) -> Column:
    """Extract a price from a JSON number or formatted price string."""
    return F.coalesce(_variant_to_double(value), parse_price(json_string(value)))


def json_time(value: Column) -> Column:
    """Extract a timestamp from a JSON integer (epoch milliseconds) or date string."""
    return F.coalesce(
        millis_to_timestamp(_cast_if_type(value, "BIGINT", "bigint")),
        parse_time(json_string(value)),
    )


def json_string_list(value: Column) -> Column:
    """Extract a string array. Non-string elements become null, and a scalar string is wrapped in an array."""
    scalar = json_string(value)
    elements = F.transform(_cast_if_type(value, "ARRAY", "array<variant>"), json_string)
    return F.when(scalar.isNotNull(), F.array(scalar)).otherwise(elements)
