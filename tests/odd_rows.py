"""Synthetic edge-case rows for tests, including deliberately malformed dump lines."""

from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import TABLES

NAN, INF = float("nan"), float("inf")
NEW_YEARS_EVE = datetime(2019, 12, 31, 23, 30, 0, 123987, timezone.utc)
# The emoji sorts after the full-width letter by code point, but before it by UTF-16 code unit.
PRODUCTS = ["", "odd ", "odd", "ODD", "Ａ", "\U0001f3a7"]

REVIEWS = [
    *(
        {
            "user_id": user,
            "parent_asin": product,
            "rating": rating,
            "ts": NEW_YEARS_EVE,
            "helpful_vote": -1,
        }
        for user, rating in [
            ("", 5.0),
            ("twin a", 4.0),
            ("twin b", 4.0),
            ("zero", 0.0),
            ("negative", -2.0),
        ]
        for product in PRODUCTS
    ),
    *(
        {"user_id": "undated", "parent_asin": product, "rating": 2.5}
        for product in PRODUCTS[:4]
    ),
    *(
        {"user_id": "unrated", "parent_asin": "unrated", "rating": rating}
        for rating in (None, NAN, INF, -INF)
    ),
    *[
        {
            "user_id": "repeater",
            "parent_asin": "odd",
            "rating": 5.0,
            "text": 'a "b"\r\n\\',
            "ts": NEW_YEARS_EVE,
        }
    ]
    * 7,
    {"user_id": "no product", "rating": 1.0},
    {
        "parent_asin": "no user",
        "rating": 7.0,
        "ts": datetime(1969, 12, 31, 23, 59, 59, 999999, timezone.utc),
    },
    {},
]

EDGE_CASE_ROWS = {
    "reviews": REVIEWS,
    "review_feed": [
        {**review, "received_at": NEW_YEARS_EVE}
        for review in [*REVIEWS, {"parent_asin": "feed only"}]
    ],
    "products": [
        {"parent_asin": "odd"},
        {
            "parent_asin": "odd",
            "title": "A later, fuller HEADPHONE listing",
            "price": "3",
        },
        {
            "parent_asin": "odd ",
            "title": "the of and",
            "description": [None, ""],
            "price": "$1,299.00 ",
        },
        {
            "parent_asin": "ODD",
            "description": ["head", None, "phone 100% café"],
            "features": [None],
            "price": "12d",
        },
        {
            "parent_asin": "",
            "title": "Кабель 耳机 usb_c",
            "description": ["Headphones"],
            "price": "1e999",
        },
        *(
            {"parent_asin": product, "title": "Twin headphone stand", "price": "-3"}
            for product in PRODUCTS[4:]
        ),
        {"parent_asin": "unrated", "price": "Infinity"},
        {"parent_asin": "feed only", "title": "Fresh"},
        {"title": "No id"},
    ],
    "lookups": [
        {},
        {"parent_asin": "unknown", "user_id": "unknown"},
        *[{"parent_asin": "odd", "user_id": "undated"}] * 2,
    ],
    "review_lines": [
        {"raw_line": line}
        for line in (
            '{"parent_asin": "odd", "rating": "five", "timestamp": "2023-02-30", "helpful_vote": "7"}',
            '{"parent_asin": "new", "user_id": 17, "timestamp": "2023-12-31T23:59:59Z", "verified_purchase": "true"}',
            '{"parent_asin": "odd"} trailing',
            "[]",
            "",
        )
    ],
    "product_lines": [
        {"raw_line": line}
        for line in (
            '{"parent_asin": "new", "title": "cut o',
            '{"parent_asin": "new", "title": "Twin stand", "description": "plain", "price": " $5 "}',
            '{"parent_asin": "new", "title": "Later"}',
            '{"parent_asin": "odd", "details": {"title": "nested", "a": 1, "a": 2}, "features": ["x", null]}',
        )
    ],
    "timing_runs": [
        {"method_name": name, "dataset_size": 5, "time_sec": seconds}
        for name in (
            ' padded, "quoted" ',
            "two\r\nlines\n",
            "back\\slash\\",
            "#hash",
            "",
            None,
        )
        for seconds in (0.1, NAN, INF)
    ],
    "embeddings": [
        {"embedding": vector, "label": label}
        for vector, label in [
            (None, 1),
            ([0.5] * 63, 1),
            ([None] + [0.5] * 63, 1),
            ([NAN] * 64, 1),
            ([0.0] * 64, None),
            ([0.25] * 64, -1),
            ([0.25] * 64, 2),
            ([0.25] * 64, 2),
            ([3.0] * 64, 77),
        ]
    ],
}


def write_shop_with_edge_cases(source_dir, target_dir):
    """Copy tables from ``source_dir`` to ``target_dir``, appending edge-case rows with keys exceeding 32 bits."""
    for name in TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = [
            {table.column_names[0]: 2**33 + n, **row}
            for n, row in enumerate(EDGE_CASE_ROWS.get(name, []))
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)
