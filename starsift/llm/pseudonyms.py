"""Format-preserving pseudonymisation of PII, implemented with native Spark expressions.

A value that passes its format's validation is decoded into a mixed-radix array of symbols. A keyed
Feistel network permutes that array (Bellare et al., 2009), and the result is encoded in the original
layout with recomputed check digits. The mapping is deterministic and one-to-one: equal values get the
same pseudonym in every document, distinct values never collide, and no lookup table is stored.
"""

from __future__ import annotations

import hashlib
import re
from calendar import monthrange
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEISTEL_ROUNDS = 10

# There are 73,049 = 17 * 4,297 days from 1900-01-01 to 2099-12-31.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)
# Matches a number only if it is not part of a word or of a longer dotted or dashed number. A trailing
# time of day or expiry month is allowed.
_STANDALONE_TEMPLATE = r"(?<![\p{L}\p{N}_])(?<![0-9][./-])(?:%s)(?![\p{N}_]|(?!T[0-9]{2}:)\p{L}|(?!-[01][0-9]/[0-9]{2})[.-][0-9])"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
# English month names, full and abbreviated.
_MONTHS = "January February March April May June July August September October November December".split()
_MONTH_NAMES = {"MMMM": _MONTHS, "MMM": [name[:3] for name in _MONTHS]}
_DATE_FIELDS = {
    "yyyy": "(?:19|20)[0-9]{2}",
    **{field: "|".join(names) for field, names in _MONTH_NAMES.items()},
    "MM": "[01][0-9]",
    "dd": "[0-3][0-9]",
    "d": "[1-9]|[1-3][0-9]",
}
# Each layout formats a date in exactly one way and no string matches two layouts, so pseudonyms are reversible.
DATE_LAYOUTS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "dd.MM.yyyy",
    "dd-MM-yyyy",
    "MM/dd/yyyy",
    "dd-MMM-yyyy",
    "d MMMM yyyy",
    "MMMM d, yyyy",
)
# All (day, month) pairs in a non-leap year.
_DAYS = [
    (day, month)
    for month in range(1, 13)
    for day in range(1, monthrange(1900, month)[1] + 1)
]
_SHORT_MONTH_DAYS = [
    (day, _MONTHS[month - 1][:3]) for day, month in _DAYS if _MONTHS[month - 1] != "May"
]
# Other day-month prefixes of a year, grouped by format. Each format omits some days or overlaps a layout above.
_DAY_MONTH_VARIANTS = (
    [f"{day}/{month:02d}/" for day, month in _DAYS if day > 12],
    sorted(
        {
            f"{a}/{b}/"
            for day, month in _DAYS
            for a, b in ((day, month), (month, day))
            if min(a, b) < 10
        }
    ),
    [f"{day}.{month}." for day, month in _DAYS if min(day, month) < 10],
    [f"0{day} {_MONTHS[month - 1]} " for day, month in _DAYS if day < 10],
    [f"{day} {month} " for day, month in _SHORT_MONTH_DAYS],
    [f"{month} {day}, " for day, month in _SHORT_MONTH_DAYS],
)
_LEAP_DAY_VARIANTS = ("29/02/", "29/2/", "2/29/", "29.2.", "29 Feb ", "Feb 29, ")
# Character ranges as first/last pairs. Each character of a name or secret is replaced within its own range.
_ALPHABETS = {
    "digits": "09",
    "hexadecimal and other ASCII letters": "AF GZ af gz",
    "accented Latin": "ÀÖ ØÞ àö øþ Āſ",
    "Greek": "ΑΡ ΣΩ άώ",
    "Cyrillic": "ЀЏ АЯ ая ѐџ",
    "Hebrew": "\u05d0\u05ea",
    "Arabic": "\u0621\u064a",
    "Devanagari and Thai": "अह กฮ",
    "kana, Han and Hangul": "ぁゖ ァヺ 一龥 가힣",
}


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one kind of PII. Formats with the same ``kind`` use the same permutation."""

    kind: str
    pattern: str
    # Decodes a value into two arrays: its symbols and their radices.
    read: Callable[[Column], tuple[Column, Column]]
    # Encodes new symbols in the layout of the original value.
    write: Callable[[Column, Column], Column]
    # Validation that the regex cannot express, such as checksums.
    is_valid: Callable[[Column], Column] = Column.isNotNull


def pseudonymise(
    docs: DataFrame, key: str, count_as: str | None = None, restore: bool = False
) -> DataFrame:
    """Replace PII anywhere in the ``text`` column with format-preserving pseudonyms.

    Covers card numbers (Luhn), IBANs (mod 97), social security numbers, phone numbers, IP addresses,
    dates from 1900 to 2099, the local part of email addresses in common scripts, and values of eight
    or more characters assigned to a token, secret, password or key. Matches that fail validation are
    left unchanged. A value maps to the same pseudonym across layouts, and only dates can change length.
    Dates map consistently across ``DATE_LAYOUTS``; dates in other formats, such as 25/12/1990, 3/5/1990
    or Jan 5, 1990, map consistently only within their own format. With ``restore=True``, the same
    ``key`` recovers the original values.

    Rows are processed independently, so duplicates are preserved and ids are ignored. Null and empty
    texts are unchanged and get a count of 0. All other columns are kept, except that ``count_as`` is
    added or overwritten with the number of replaced values. A secret derived from the key is embedded
    in the query plan, so protect query plans and event logs as you would the key.
    """
    if not key:
        raise ValueError("key must not be empty")
    secret = hashlib.sha256(key.encode()).hexdigest()
    text = F.col("text").cast("string")
    # Prefilter: most texts contain none of these characters, and this check is far cheaper than the full regex.
    candidates = F.when(
        text.rlike("[0-9@=:]"), F.regexp_extract_all(text, F.lit(_CANDIDATE_PATTERN), 0)
    ).otherwise(F.array())

    def rebuild_text(values: Column, pseudonyms: Column) -> Column:
        n_replaced = F.size(F.array_compact(pseudonyms))
        replacements = F.zip_with(
            pseudonyms, values, lambda pseudonym, value: F.coalesce(pseudonym, value)
        )
        segments = F.zip_with(
            F.split(text, _CANDIDATE_PATTERN),
            replacements,
            lambda prefix, value: F.concat_ws("", prefix, value),
        )
        return F.struct(
            F.when(n_replaced > 0, F.array_join(segments, ""))
            .otherwise(text)
            .alias("text"),
            n_replaced.alias("n"),
        )

    def replace_candidates(values: Column) -> Column:
        pseudonyms = F.transform(
            values,
            lambda value: _null_if_unchanged(
                _pseudonymise_value(value, secret, restore), value
            ),
        )
        return _let(pseudonyms, lambda pseudonyms: rebuild_text(values, pseudonyms))

    count_columns = {count_as: F.col("text.n")} if count_as else {}
    return docs.withColumn("text", _let(candidates, replace_candidates)).withColumns(
        {**count_columns, "text": F.col("text.text")}
    )


def feistel_permute(
    symbols: Column, radices: Column, secret: Column, restore: bool = False
) -> Column:
    """Apply a keyed permutation (or its inverse) to ``symbols``, where each entry is less than its radix.

    Even and odd positions form the two Feistel halves. Each round adds a SHA-256 keystream derived from
    one half to the other, modulo ``radices``.
    """

    def apply_round(state: Column, round_index: Column) -> Column:
        other_half = F.filter(state, lambda _, i: (i + round_index) % 2 == 1).cast(
            "array<string>"
        )

        def shift_symbol(seed: Column, symbol: Column, i: Column) -> Column:
            keystream = F.conv(
                F.sha2(F.concat_ws(":", seed, i), 256).substr(1, 14), 16, 10
            ).cast("bigint")
            shifted = F.pmod(
                symbol - keystream if restore else symbol + keystream, F.get(radices, i)
            ).cast("int")
            return F.when((i + round_index) % 2 == 0, shifted).otherwise(symbol)

        seed = F.sha2(
            F.concat_ws(
                ":", secret, radices.cast("array<string>"), round_index, other_half
            ),
            256,
        )
        return _let(
            seed,
            lambda seed: F.transform(
                state, lambda symbol, i: shift_symbol(seed, symbol, i)
            ),
        )

    round_indices = F.sequence(F.lit(0), F.lit(FEISTEL_ROUNDS - 1))
    return F.aggregate(
        F.reverse(round_indices) if restore else round_indices, symbols, apply_round
    )


def _pseudonymise_value(value: Column, secret: str, restore: bool) -> Column:
    """Return the pseudonym for a candidate value, or null if it is not valid in any format."""

    def try_decode(format_index: int, fmt: PiiFormat) -> Column:
        symbols, radices = (array.cast("array<int>") for array in fmt.read(value))
        fields = {
            "format": F.lit(format_index),
            "kind": F.lit(fmt.kind),
            "symbols": symbols,
            "radices": radices,
        }
        parsed = F.struct(*(field.alias(name) for name, field in fields.items()))
        return F.when(
            value.rlike(f"^(?:{fmt.pattern})$"), F.when(fmt.is_valid(value), parsed)
        )

    def encode(parsed: Column, symbols: Column) -> Column:
        branches = (
            F.when(parsed.format == format_index, fmt.write(value, symbols))
            for format_index, fmt in enumerate(PII_FORMATS)
        )
        return F.coalesce(*branches)

    def permute_and_encode(parsed: Column) -> Column:
        symbols = feistel_permute(
            parsed.symbols,
            parsed.radices,
            F.concat(F.lit(secret), parsed.kind),
            restore,
        )
        return F.when(
            parsed.isNotNull(), _let(symbols, lambda symbols: encode(parsed, symbols))
        )

    return _let(
        F.coalesce(
            *(
                try_decode(format_index, fmt)
                for format_index, fmt in enumerate(PII_FORMATS)
            )
        ),
        permute_and_encode,
    )


def _null_if_unchanged(pseudonym: Column, value: Column) -> Column:
    return _let(pseudonym, lambda pseudonym: F.when(pseudonym != value, pseudonym))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``; Spark does not eliminate common subexpressions in lambdas."""
    return F.transform(F.array(value), body)[0]


def _extract_all(pattern: str, value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0)


def _extract_digits(value: Column) -> Column:
    return _extract_all("[0-9]", value).cast("array<int>")


def _decimal_symbols(
    digits: Column, skip_first: int, skip_last: int = 0
) -> tuple[Column, Column]:
    n_digits = F.size(digits) - skip_first - skip_last
    return F.slice(digits, skip_first + 1, n_digits), F.array_repeat(
        F.lit(10), n_digits
    )


def _replace_slots(
    value: Column, replacements: Column, slot_pattern: str = "[0-9]"
) -> Column:
    """Replace successive matches of ``slot_pattern`` in ``value`` with the elements of ``replacements``."""
    segments = F.zip_with(
        F.split(value, slot_pattern),
        replacements,
        lambda prefix, char: F.concat_ws("", prefix, char),
    )
    return F.array_join(segments, "")


def _replace_trailing_digits(value: Column, digits: Column) -> Column:
    """Replace the trailing digits of ``value`` with ``digits``."""
    return _replace_slots(
        value,
        F.concat(
            F.slice(
                _extract_digits(value),
                1,
                F.size(_extract_digits(value)) - F.size(digits),
            ),
            digits,
        ),
    )


def _luhn_sum(digits: Column) -> Column:
    weighted = F.transform(
        F.reverse(digits),
        lambda d, i: F.when((i % 2 == 1) & (d < 9), 2 * d % 9).otherwise(d),
    )
    return F.aggregate(weighted, F.lit(0), lambda acc, digit: acc + digit)


def _encode_card(value: Column, symbols: Column) -> Column:
    payload = F.concat(F.slice(_extract_digits(value), 1, 1), symbols)
    return _replace_slots(
        value,
        F.array_append(
            payload, F.pmod(-_luhn_sum(F.array_append(payload, 0)), F.lit(10))
        ),
    )


def _iban_account(iban: Column) -> Column:
    return F.substr(iban, F.lit(5))


def _iban_check_digits(country: Column, account: Column) -> Column:
    numbers = F.transform(
        _extract_all("[0-9A-Z]", F.concat(account, country, F.lit("00"))),
        lambda c: F.conv(c, 36, 10),
    )
    remainder = F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, number: F.concat_ws("", acc, number).cast("int") % 97,
    )
    return F.format_string("%02d", 98 - remainder)


def _encode_iban(value: Column, symbols: Column) -> Column:
    country = value.substr(1, 2)
    account = _replace_slots(_iban_account(value), symbols)
    return F.concat(country, _iban_check_digits(country, account), account)


def _decode_ssn(value: Column) -> tuple[Column, Column]:
    area, group, serial = (
        value.substr(*span).cast("int") for span in ((1, 3), (5, 2), (8, 4))
    )
    return F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1), F.lit(
        [898, 99, 9999]
    )


def _encode_ssn(value: Column, symbols: Column) -> Column:
    area = symbols[0] + 1 + (symbols[0] >= 665).cast("int")
    return _replace_slots(
        value,
        _extract_digits(
            F.format_string("%03d%02d%04d", area, symbols[1] + 1, symbols[2] + 1)
        ),
    )


def _north_american_phone_format() -> PiiFormat:
    """Build the NANP phone format. Area and exchange codes start with 2-9, but any ten digits match after +1."""
    valid_code, any_code = "[2-9][0-9]{2}", "[0-9]{3}"
    national = rf"(?:1[.-])?(?:\({valid_code}\) ?|{valid_code}[ .-]){valid_code}[ .-][0-9]{{4}}"
    international = (
        rf"\+1[ .-]?(?:\({any_code}\)|{any_code})[ .-]?{any_code}[ .-]?[0-9]{{4}}"
    )

    def extract_national_digits(value: Column) -> Column:
        return F.slice(_extract_digits(value), -10, 10)

    def map_digit_classes(value: Column, default: int, low: int, high: int) -> Column:
        """Map each digit to a constant by class, so a code's first digit stays in its range (0-1 or 2-9)."""
        return F.transform(
            extract_national_digits(value),
            lambda digit, i: F.when(~i.isin(0, 3), default)
            .when(digit < 2, low)
            .otherwise(high),
        )

    def decode(value: Column) -> tuple[Column, Column]:
        symbols = F.zip_with(
            extract_national_digits(value),
            map_digit_classes(value, 0, 0, 2),
            lambda digit, offset: digit - offset,
        )
        return symbols, map_digit_classes(value, 10, 2, 8)

    def encode(value: Column, symbols: Column) -> Column:
        return _replace_trailing_digits(
            value,
            F.zip_with(
                symbols,
                map_digit_classes(value, 0, 0, 2),
                lambda symbol, offset: symbol + offset,
            ),
        )

    return PiiFormat("phone", f"{national}|{international}", decode, encode)


def _lookup_by_octet_width(value: Column, choices: Sequence[int]) -> Column:
    return F.transform(
        F.split(value, r"\."),
        lambda octet: F.get(F.lit(list(choices)), F.length(octet) - 1),
    )


def _decode_ipv4(value: Column) -> tuple[Column, Column]:
    """Decode an IPv4 address into symbols and radices that preserve each octet's digit count."""
    octets = F.split(value, r"\.").cast("array<int>")
    offsets = _lookup_by_octet_width(value, (0, 10, 100))
    return F.zip_with(
        octets, offsets, lambda octet, offset: octet - offset
    ), _lookup_by_octet_width(value, (10, 90, 156))


def _encode_ipv4(value: Column, symbols: Column) -> Column:
    octets = F.zip_with(
        symbols,
        _lookup_by_octet_width(value, (0, 10, 100)),
        lambda symbol, offset: symbol + offset,
    )
    return F.array_join(octets.cast("array<string>"), ".")


def _date_format(layout: str) -> PiiFormat:
    """Build the format for dates in ``layout``, which consists of three ``_DATE_FIELDS`` and separators."""
    fields = re.findall("[yMd]+", layout)
    pattern = re.sub(
        "[yMd]+", lambda field: f"(?:{_DATE_FIELDS[field[0]]})", re.escape(layout)
    )

    def parse_field(value: Column, field: str) -> Column:
        token = F.get(F.split(value, "[ ,./-]+"), fields.index(field))
        return (
            F.find_in_set(token, F.lit(",".join(_MONTH_NAMES[field])))
            if field in _MONTH_NAMES
            else token
        )

    def format_field(date: Column, field: str) -> Column:
        part = {"y": F.year, "M": F.month, "d": F.day}[field[0]](date)
        if field in _MONTH_NAMES:
            return F.split_part(F.lit(",".join(_MONTH_NAMES[field])), F.lit(","), part)
        return F.format_string(f"%0{len(field)}d", part)

    def to_day_offset(value: Column) -> Column:
        parts = (
            parse_field(value, field)
            for unit in "yMd"
            for field in fields
            if field[0] == unit
        )
        return F.datediff(F.concat_ws("-", *parts).try_cast("date"), F.lit(_FIRST_DAY))

    def decode(value: Column) -> tuple[Column, Column]:
        days = to_day_offset(value)
        return F.array(F.floor(days / _DAY_RADICES[1]), days % _DAY_RADICES[1]), F.lit(
            list(_DAY_RADICES)
        )

    def encode(_: Column, symbols: Column) -> Column:
        date = F.date_add(F.lit(_FIRST_DAY), symbols[0] * _DAY_RADICES[1] + symbols[1])
        return F.format_string(
            re.sub("[yMd]+", "%s", layout),
            *(format_field(date, field) for field in fields),
        )

    return PiiFormat(
        "date", pattern, decode, encode, lambda value: to_day_offset(value).isNotNull()
    )


def _find_range(number: Column, ranges: Sequence[tuple[int, int]]) -> Column:
    """Return the ``(first, size)`` struct of the range containing ``number``, or null if there is none."""
    range_array = F.expr(
        f"array({', '.join(f'({first} AS first, {size} AS size)' for first, size in ranges)})"
    )
    return F.get(
        F.filter(
            range_array,
            lambda r: (number >= r["first"]) & (number < r["first"] + r["size"]),
        ),
        0,
    )


def _date_variant_format() -> PiiFormat:
    """Build the format for dates permuted within their ``_DAY_MONTH_VARIANTS`` group.

    Staying within the group ensures that no pseudonym matches another layout. For February 29, only the
    year is permuted, among the 49 leap years from 1904 to 2096.
    """
    variants = ";".join(chain(*_DAY_MONTH_VARIANTS))
    group_sizes = list(map(len, _DAY_MONTH_VARIANTS))

    def get_day_month(value: Column) -> Column:
        return F.left(value, F.length(value) - 4)

    def get_year_offset(value: Column) -> Column:
        return value.substr(-4, 4).cast("int") - 1900

    def find_variant_index(value: Column) -> Column:
        return (
            F.array_position(F.split(F.lit(variants), ";"), get_day_month(value)).cast(
                "int"
            )
            - 1
        )

    def find_group(value: Column) -> Column:
        return _let(
            find_variant_index(value),
            lambda index: _find_range(
                index, list(zip(accumulate(group_sizes, initial=0), group_sizes))
            ),
        )

    def is_leap_day(value: Column) -> Column:
        return (
            get_day_month(value).isin(*_LEAP_DAY_VARIANTS)
            & (get_year_offset(value) % 4 == 0)
            & (get_year_offset(value) > 0)
        )

    def decode(value: Column) -> tuple[Column, Column]:
        is_leap = is_leap_day(value)
        leap_index = F.floor(get_year_offset(value) / 4) - 1
        group = find_group(value)
        symbols = F.when(is_leap, F.array(F.floor(leap_index / 7), leap_index % 7))
        radices = F.when(is_leap, F.lit([7, 7])).otherwise(
            F.array(F.lit(200), group["size"])
        )
        return (
            symbols.otherwise(
                F.array(
                    get_year_offset(value), find_variant_index(value) - group["first"]
                )
            ),
            radices,
        )

    def encode(value: Column, symbols: Column) -> Column:
        leap_date = F.concat(
            get_day_month(value), 1904 + 4 * (7 * symbols[0] + symbols[1])
        )
        regular_date = F.concat(
            F.get(
                F.split(F.lit(variants), ";"), find_group(value)["first"] + symbols[1]
            ),
            1900 + symbols[0],
        )
        return F.when(is_leap_day(value), leap_date).otherwise(regular_date)

    number = "[0-3]?[0-9]"
    month = f"(?:{_DATE_FIELDS['MMMM']}|{_DATE_FIELDS['MMM']})"
    pattern = f"(?:{number}[./]{number}[./]|{number} {month} |{month} {number}, ){_DATE_FIELDS['yyyy']}"
    return PiiFormat(
        "spelled date",
        pattern,
        decode,
        encode,
        lambda value: (find_variant_index(value) >= 0) | is_leap_day(value),
    )


def _character_format(pattern: str) -> PiiFormat:
    """Build a format that replaces each character before any ``@`` within its own ``_ALPHABETS`` range.

    Upper- and lowercase forms of a Latin or Cyrillic letter decode to the same symbol, so values that
    differ only in case get matching pseudonyms.
    """
    ranges = [
        (ord(first), ord(last) - ord(first) + 1)
        for first, last in " ".join(_ALPHABETS.values()).split()
    ]
    slot_pattern = f"[{''.join(f'{chr(first)}-{chr(first + size - 1)}' for first, size in ranges)}]"

    def extract_code_points(value: Column) -> Column:
        return F.transform(
            _extract_all(slot_pattern, F.substring_index(value, "@", 1)),
            lambda char: F.ascii(char),
        )

    def find_alphabets(value: Column) -> Column:
        return F.transform(
            extract_code_points(value),
            lambda code_point: _find_range(code_point, ranges),
        )

    def decode(value: Column) -> tuple[Column, Column]:
        alphabets = find_alphabets(value)
        return (
            F.zip_with(
                extract_code_points(value),
                alphabets["first"],
                lambda code_point, first: code_point - first,
            ),
            alphabets["size"],
        )

    def symbol_to_char(first: Column, symbol: Column) -> Column:
        return F.decode(F.unhex(F.lpad(F.hex(first + symbol), 4, "0")), "UTF-16BE")

    def encode(value: Column, symbols: Column) -> Column:
        local_part = F.substring_index(value, "@", 1)
        replaced = _replace_slots(
            local_part,
            F.zip_with(find_alphabets(value)["first"], symbols, symbol_to_char),
            slot_pattern,
        )
        return F.concat(replaced, F.substr(value, F.length(local_part) + 1))

    return PiiFormat("characters", pattern, decode, encode)


_EMAIL_PATTERN = (
    r"[\p{L}\p{N}_][\p{L}\p{N}._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"
)
_SECRET_PATTERN = (
    r"""[=:] ?["']?[A-Za-z0-9_+/-]{8,}+(?:\.[A-Za-z0-9_-]{8,}+){0,4}+(?![\w.]{0,64}@)"""
)
_SECRET_NAME_PATTERN = r"""(?i:token|secret|password|passwd|(?:api|access|secret|private)[_-]?key)["']? ?"""
_HEXTETS_PATTERN = "[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4})"
_IPV6_PATTERN = rf"(?=[A-Fa-f:]{{0,38}}[0-9])(?:{_HEXTETS_PATTERN}{{7}}|{_HEXTETS_PATTERN}{{0,5}}::{_HEXTETS_PATTERN}{{0,5}})"
_NUMERIC_FORMATS = (
    PiiFormat(
        "card",
        r"[2-6][0-9]{3}(?:[0-9]{9,15}|(?: [0-9]{4}){3}|(?:-[0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})",
        lambda value: _decimal_symbols(_extract_digits(value), 1, 1),
        _encode_card,
        lambda value: _luhn_sum(_extract_digits(value)) % 10 == 0,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?:[0-9A-Z]{11,30}| [0-9A-Z]{4}(?: (?![A-Z]{4})[0-9A-Z]{4}){1,6}(?: [0-9]{1,3})?)",
        lambda value: _decimal_symbols(_extract_digits(value), 2),
        _encode_iban,
        lambda value: _iban_check_digits(value.substr(1, 2), _iban_account(value))
        == value.substr(3, 2),
    ),
    PiiFormat(
        "social security",
        r"(?!000|666)[0-8][0-9]{2}(?:-(?!00)[0-9]{2}-| (?!00)[0-9]{2} )(?!0000)[0-9]{4}",
        _decode_ssn,
        _encode_ssn,
    ),
    _north_american_phone_format(),
    PiiFormat(
        "phone",
        r"\+[2-9][0-9]{0,2}(?:[ .-]?(?:\([0-9]{1,4}\) ?)?[0-9]){6,12}",
        lambda value: _decimal_symbols(_extract_digits(value), 3),
        _replace_trailing_digits,
        lambda value: F.size(_extract_digits(value)).between(9, 15),
    ),
    PiiFormat(
        "address",
        rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}",
        _decode_ipv4,
        _encode_ipv4,
    ),
    *map(_date_format, DATE_LAYOUTS),
    _date_variant_format(),
)
PII_FORMATS = (
    _character_format(f"{_EMAIL_PATTERN}|{_SECRET_PATTERN}|{_IPV6_PATTERN}"),
    *_NUMERIC_FORMATS,
)
_CANDIDATE_PATTERN = "|".join(
    [
        rf"(?<![\p{{L}}\p{{N}}_])(?:{_EMAIL_PATTERN}|(?<!:){_IPV6_PATTERN}(?!:?[\p{{L}}\p{{N}}_]))",
        rf"(?=[=:])(?<={_SECRET_NAME_PATTERN}){_SECRET_PATTERN}",
        "(?=[0-9A-Z(+])"
        + _STANDALONE_TEMPLATE % "|".join(fmt.pattern for fmt in _NUMERIC_FORMATS),
    ]
)
