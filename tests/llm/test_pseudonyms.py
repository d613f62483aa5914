"""Test format-preserving pseudonymisation. All PII and keys in this file are synthetic."""

import datetime
import hashlib
import ipaddress
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from starsift.llm.pseudonyms import feistel_permute, pseudonymise
from starsift.llm.stages import get_pseudonym_key, replace_personal_data
from tests.llm.made_up import LONG_TEXT, EDGE_CASE_ROWS, documents
from tests.support import create_df, to_sorted_tuples

KEY = "a key for the tests"
CARDS = [
    "4111111111111111",
    "4111 1111 1111 1111",
    "4111-1111-1111-1111",
    "3782 822463 10005",
]
IBANS = [
    "DE89370400440532013000",
    "DE89 3704 0044 0532 0130 00",
    "GB82 WEST 1234 5698 7654 32",
]
PHONES = [
    "+1 (212) 555-0142",
    "212-555-0142",
    "+12125550142",
    "+44 20 7946 0958",
    "+49 (30) 1234567",
]
DATES = {
    "2024-02-29": "%Y-%m-%d",
    "2024/02/29": "%Y/%m/%d",
    "29.02.2024": "%d.%m.%Y",
    "02/29/2024": "%m/%d/%Y",
}
IP_ADDRESSES = ["192.0.2.17", "203.0.113.255"]
OTHER_PII_VALUES = [
    "078-05-1120",
    "+1 (017) 155-0142",
    "Jo.Doe_77@mail.example.com",
    "jo.doe_77@example.org",
]
PII_VALUES = [*CARDS, *IBANS, *PHONES, *DATES, *IP_ADDRESSES, *OTHER_PII_VALUES]
NON_PII_TEXT = (
    "4111111111111112, DE88370400440532013000, 666-12-3456, 2023-02-29, 31.04.2020, 1.2.3.4.5, 256.1.1.1, "
    "ab4111111111111111, version 2.0, 1700000000000, 3.4111111111111111, 112-555-0142, me@home, +20 30"
)


def pseudonymise_texts(spark, texts, key=KEY, **options):
    return [
        row.text
        for row in pseudonymise(documents(spark, texts), key, **options)
        .orderBy("doc_id")
        .collect()
    ]


def digits(value):
    return re.sub(r"\D", "", value)


@pytest.fixture(scope="module")
def pseudonyms(spark):
    return dict(zip(PII_VALUES, pseudonymise_texts(spark, PII_VALUES)))


def test_feistel_network_permutes_entire_domain(spark):
    domain = [list(symbols) for symbols in product(range(3), range(10), range(7))]
    radices, secret = F.lit([3, 10, 7]), F.lit(KEY)
    encrypted_df = create_df(spark, zip(domain), "plain array<int>").withColumn(
        "cipher", feistel_permute(F.col("plain"), radices, secret)
    )
    rows = encrypted_df.withColumn(
        "back", feistel_permute(F.col("cipher"), radices, secret, restore=True)
    ).collect()
    assert sorted(row.cipher for row in rows) == domain
    assert (
        all(row.back == row.plain for row in rows)
        and sum(row.cipher == row.plain for row in rows) < 8
    )


def test_feistel_network_matches_reference(spark):
    def sha256(*parts):
        return hashlib.sha256(":".join(map(str, parts)).encode()).hexdigest()

    plaintext = [2, 0, 25, 7, 4000]
    radices = [3, 10, 26, 10, 4297]
    state = list(plaintext)
    for round_index in range(10):
        seed = sha256(KEY, *radices, round_index, *state[1 - round_index % 2 :: 2])
        for i in range(round_index % 2, len(state), 2):
            state[i] = (state[i] + int(sha256(seed, i)[:14], 16)) % radices[i]
    assert (
        spark.range(1)
        .select(feistel_permute(F.lit(plaintext), F.lit(radices), F.lit(KEY)))
        .first()[0]
        == state
    )


def test_non_latin_scripts_format_variants_and_secrets_are_replaced_counted_and_restored(
    spark,
):
    patterns = {
        "иван.петров@example.com": r"[а-я]{4}\.[а-я]{6}@example\.com",
        "张伟@example.com": r"[一-龥]{2}@example\.com",
        "4111111111111111-12/27": r"4\d{15}-12/27",
        "3/5/1990": r"\d+/\d+/\d{4}",
        "12/5/1990": r"\d+/\d+/\d{4}",
        "2/29/2000": r"2/29/\d{4}",
        "05 May 1990": r"0\d [A-Z][a-z]+ \d{4}",
        "Jan 5, 1990": r"[A-Z][a-z]{2} \d+, \d{4}",
        "078 05 1120": r"\d{3} \d\d \d{4}",
        "212 555 0142": r"\d{3} \d{3} \d{4}",
        "2001:db8::8a2e:370:7334": r"\d{4}:[0-9a-f]{3}::[0-9a-f]{4}:\d{3}:\d{4}",
        'token = "0123456789abcdef0123"': r'token = "[0-9a-f]{20}"',
        "DB_PASSWORD: madeUpForTheTest": r"DB_PASSWORD: [A-Za-z]{16}",
    }
    unchanged = [
        "ႠႡႢ@example.com",
        "add::face at 12:30:45, the token: none, 31/4/1990, Feb 30, 1990",
    ]
    texts = [*patterns, *unchanged]
    rows = (
        pseudonymise(documents(spark, texts), KEY, count_as="n")
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text != text, row.n) for row, text in zip(rows, texts)] == [
        (True, 1)
    ] * 13 + [(False, 0)] * 2
    assert all(
        re.fullmatch(pattern, row.text) for pattern, row in zip(patterns.values(), rows)
    )
    assert pseudonymise_texts(spark, [row.text for row in rows], restore=True) == texts


def test_default_key_is_derived_from_corpus(spark):
    keys = [
        get_pseudonym_key(documents(spark, texts, n))
        for texts, n in [(PII_VALUES, 1), (PII_VALUES, 4), (PII_VALUES[1:], 4)]
    ]
    assert keys[0] == keys[1] != keys[2]


def test_pseudonyms_change_value_and_preserve_format(pseudonyms):
    def to_format_mask(value):
        return re.sub("[0-9]", "9", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", value)))

    for value, pseudonym in pseudonyms.items():
        assert pseudonym != value and to_format_mask(pseudonym) == to_format_mask(value)


def test_pseudonyms_are_valid(pseudonyms):
    for card in CARDS:
        reversed_digits = list(map(int, reversed(digits(pseudonyms[card]))))
        assert (
            sum(reversed_digits[::2])
            + sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
        ) % 10 == 0
    for iban in (pseudonyms[value].replace(" ", "") for value in IBANS):
        assert (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
            == 1
        )
    assert all(ipaddress.IPv4Address(pseudonyms[address]) for address in IP_ADDRESSES)


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    for variants in (CARDS[:3], IBANS[:2], PHONES[:3]):
        assert len({digits(pseudonyms[value])[-10:] for value in variants}) == 1
    assert (
        len(
            {
                datetime.datetime.strptime(pseudonyms[value], fmt)
                for value, fmt in DATES.items()
            }
        )
        == 1
    )
    assert (
        len(
            {
                pseudonyms[address].partition("@")[0].lower()
                for address in OTHER_PII_VALUES[2:]
            }
        )
        == 1
    )


def test_values_in_free_text_get_same_pseudonyms_and_round_trip(spark, pseudonyms):
    def build_text(values):
        return (
            "É "
            + ". Then ".join(values)
            + "\n"
            + " ".join(values[:3])
            + f" ({values[12]}T08:30) {NON_PII_TEXT}"
        )

    (pseudonymised,) = pseudonymise_texts(spark, [build_text(PII_VALUES)])
    assert pseudonymised == build_text([pseudonyms[value] for value in PII_VALUES])
    assert pseudonymise_texts(spark, [pseudonymised], restore=True) == [
        build_text(PII_VALUES)
    ]


def test_textual_and_numeric_dates_map_consistently_and_round_trip(spark):
    def format_variants(day):
        return f"{day}, {day:%d-%m-%Y} or {day:%d-%b-%Y}: on {day.day} {day:%B %Y} ({day:%B} {day.day}, {day.year})."

    days = [
        datetime.date(1900, 1, 1) + datetime.timedelta(n)
        for n in (*range(0, 73_049, 487), 36_583, 73_048)
    ]
    texts = [
        *map(format_variants, days),
        "31 April 2020, February 29, 2023, 30-Feb-2020, May 2020, 12 Mayors 2020",
    ]
    pseudonymised = pseudonymise_texts(spark, texts)
    mapped_days = [
        datetime.date.fromisoformat(text[:10]) for text in pseudonymised[:-1]
    ]
    assert pseudonymised == [*map(format_variants, mapped_days), texts[-1]]
    assert len(set(mapped_days)) == len(days) and all(
        day != mapped for day, mapped in zip(days, mapped_days)
    )
    assert pseudonymise_texts(spark, pseudonymised, restore=True) == texts


def test_unambiguous_day_first_dates_are_permuted_among_themselves(spark):
    days = {
        datetime.date(1900, 1, 1) + datetime.timedelta(n)
        for n in (*range(12, 73_049, 97), 73_048)
    }
    days |= {datetime.date(year, 2, 29) for year in range(1904, 2100, 4)}
    day_first_dates = [f"{day:%d/%m/%Y}" for day in sorted(days) if day.day > 12]
    texts = [
        *day_first_dates,
        "31/04/2020, 29/02/1900, 29/02/2023, 30/02/2024, 13/13/2020, 25/00/2020, 25/12/1899",
    ]
    pseudonymised = pseudonymise_texts(spark, texts)
    mapped_days = {
        datetime.datetime.strptime(text, "%d/%m/%Y") for text in pseudonymised[:-1]
    }
    assert len(mapped_days) == len(day_first_dates) and pseudonymised[-1] == texts[-1]
    assert all(day.day > 12 and 1900 <= day.year <= 2099 for day in mapped_days)
    assert (
        sum(
            text == pseudonym for text, pseudonym in zip(day_first_dates, pseudonymised)
        )
        < 10
    )
    assert pseudonymise_texts(spark, pseudonymised, restore=True) == texts


def test_replace_personal_data_updates_n_chars(spark):
    texts = [f"born on {day} May 1990" for day in range(1, 9)]
    docs = create_df(
        spark,
        [(None, 0), *((text, len(text)) for text in texts)],
        "text string, n_chars bigint",
    )
    result = replace_personal_data(spark, docs, "")
    rows = result.collect()
    assert result.dtypes == docs.dtypes and len(rows) == len(texts) + 1
    assert all(row.n_chars == len(row.text or "") for row in rows) and max(
        row.n_chars for row in rows
    ) > len(texts[0])


def test_different_key_produces_different_pseudonyms(spark, pseudonyms):
    assert not set(pseudonymise_texts(spark, PII_VALUES, "another key")) & set(
        pseudonyms.values()
    )


def test_preserves_edge_case_rows_without_python_udfs(spark, pseudonyms):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (9, f"{LONG_TEXT} {CARDS[0]} {CARDS[0]}")]
    )
    result = pseudonymise(docs, KEY, count_as="n")
    assert result.columns == docs.columns
    assert not re.search(
        "Python|Arrow|Pandas|Exchange hash",
        result._jdf.queryExecution().executedPlan().toString(),
    )
    expected = [(*row, 0) for row in EDGE_CASE_ROWS] + [
        (9, f"{LONG_TEXT} {pseudonyms[CARDS[0]]} {pseudonyms[CARDS[0]]}", 2)
    ]
    assert sorted(
        to_sorted_tuples(result.select("doc_id", "text", "n")), key=str
    ) == sorted(expected, key=str)


def test_empty_input(spark):
    assert pseudonymise_texts(spark, []) == []
