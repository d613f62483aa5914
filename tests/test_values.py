"""Tests for tokenization and for parsing prices, timestamps and JSON lines. The malformed inputs are synthetic."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from starsift.functions import text, values
from starsift.operators.cleaning import ensure_columns
from starsift.sources import dumps, schemas
from tests.support import create_df, to_sorted_tuples


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def evaluate(spark, column_fn, inputs):
    df = create_df(spark, [(value,) for value in inputs], "value string")
    return dict(to_sorted_tuples(df.select("value", column_fn(F.col("value")))))


def create_lines_df(spark, lines):
    return create_df(spark, enumerate(lines), schemas.DUMP_LINES)


def parse_field_values(spark, parse_fn, key, column, json_values):
    parsed_df = parse_fn(
        create_lines_df(
            spark,
            [f'{{"{key}": {value}, "parent_asin": "kept"}}' for value in json_values],
        )
    )
    values_by_line = dict(
        to_sorted_tuples(
            parsed_df.filter("parent_asin = 'kept'").select("line_no", column)
        )
    )
    return {value: values_by_line[line_no] for line_no, value in enumerate(json_values)}


def test_parse_price(spark):
    valid = {
        "$1,299.00": 1299.0,
        " 12.5\t": 12.5,
        "-3": -3.0,
        "1.30e+01": 13.0,
        ".5": 0.5,
        "$ 7. ": 7.0,
    }
    invalid = [
        "",
        "—",
        "-",
        "None",
        "nan",
        "Infinity",
        "12d",
        "from 12.99",
        "1e999",
        "١٢",
        "1 2",
        "0x10",
        None,
    ]
    assert evaluate(
        spark, values.parse_price, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parse_time_uses_utc_and_returns_null_for_invalid_input(spark):
    valid = {
        "2024-02-29": utc_datetime(2024, 2, 29),
        "2023-09-24 02:30:00": utc_datetime(2023, 9, 24, 2, 30),
        "2261-12-31T23:59:59Z": utc_datetime(2261, 12, 31, 23, 59, 59),
        "1678-01-01": utc_datetime(1678, 1, 1),
    }
    invalid = [
        "2023-02-29",
        "2023-01-01 24:00:00",
        "2023-01-01T23:59:60",
        "2023-1-1",
        "1677-12-31",
        "2262-01-01",
        "",
        None,
    ]
    assert evaluate(
        spark, values.parse_time, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_tokens_and_bigrams(spark):
    def extract_bigrams(column):
        return text.token_bigrams(text.tokens(column, ["the"]))

    expected = {
        "The USB_C 4K, a the Größe": ["usb_c 4k", "4k größe"],
        "cafés 耳机": ["cafe 耳机"],
        "one": [],
        "": [],
    }
    assert evaluate(spark, extract_bigrams, expected) == expected


def test_flag_malformed_accepts_only_a_single_strict_json_object(spark):
    valid = [
        "{}",
        ' {"a": [1, {"b": null}]} \r',
        '{"a": 1, "a": 2}',
        '{"error": "x", "checksum": 1}',
    ]
    malformed = [
        "",
        "null",
        "17",
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        '{}, "b": 2',
        "{}}",
        "{'a': 1}",
    ]
    malformed += [
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "x\ty"}',
        '{"a": "\\q"}',
    ]
    flags = dict(
        to_sorted_tuples(
            dumps.flag_malformed(create_lines_df(spark, valid + malformed)).select(
                "raw_line", "malformed"
            )
        )
    )
    assert flags == dict.fromkeys(valid, False) | dict.fromkeys(malformed, True)


def test_invalid_review_value_becomes_null_without_affecting_other_fields(spark):
    cases = {
        ("rating", "rating"): {
            "4": 4.0,
            '"4.5"': 4.5,
            "4e0": 4.0,
            '"NaN"': None,
            "1e400": None,
            "true": None,
            "[4]": None,
        },
        ("helpful_vote", "helpful_vote"): {
            "-1": -1,
            '"12"': 12,
            "1.5": None,
            str(2**63): None,
            str(2**63 - 1): 2**63 - 1,
        },
        ("verified_purchase", "verified_purchase"): {
            "false": False,
            '"true"': None,
            "1": None,
        },
        ("user_id", "user_id"): {
            '""': "",
            '"\\u00e9 "': "é ",
            "17": None,
            "null": None,
            '{"a": 1}': None,
        },
        ("timestamp", "ts"): {
            "-1000": utc_datetime(1969, 12, 31, 23, 59, 59),
            '"1000"': None,
            "1e3": None,
            "9" * 18: None,
        },
    }
    for (key, column), expected in cases.items():
        assert (
            parse_field_values(spark, dumps.parse_reviews, key, column, expected)
            == expected
        )


def test_parses_product_features_and_prices_from_json(spark):
    features = {
        '"plain"': ["plain"],
        '["a", null, ""]': ["a", None, ""],
        "[]": [],
        '"[]"': ["[]"],
        "3": None,
        "null": None,
    }
    prices = {"12.5": 12.5, '"$1,000"': 1000.0, '"—"': None, "true": None}
    assert (
        parse_field_values(
            spark, dumps.parse_products, "features", "features", features
        )
        == features
    )
    assert (
        parse_field_values(spark, dumps.parse_products, "price", "price", prices)
        == prices
    )


def test_profile_fields_decodes_keys_and_uses_last_value_for_duplicate_keys(spark):
    lines = [
        '{"a": 1, "\\u0061": "4", "b": {"c": "\\": ", "c": 2}}',
        '{"a": "' + '\\"x' * 20_000 + '", "": [true]}',
        "{}",
        "x",
    ]
    assert to_sorted_tuples(dumps.profile_fields(create_lines_df(spark, lines))) == [
        ("", "array", 1),
        ("", "invalid", 1),
        ("a", "string", 2),
        ("b", "object", 1),
    ]


def test_ensure_columns_adds_only_missing_columns(spark):
    df = ensure_columns(
        create_df(spark, [(1,)], "a int"), {"a": F.lit(0), "b": F.lit("x")}
    )
    assert to_sorted_tuples(df) == [(1, "x")]
