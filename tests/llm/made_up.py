"""Synthetic documents for tests."""

import random

from tests.support import create_df

SYLLABLES = [
    "an",
    "be",
    "ción",
    "do",
    "eß",
    "fi",
    "gu",
    "ho",
    "ké",
    "lu",
    "mo",
    "ñe",
    "or",
    "pa",
    "sch",
    "tz",
]

# Column names that the operators use internally, included to test for name collisions.
CLASHING_COLUMN_NAMES = [
    *(
        "row",
        "shard",
        "node",
        "start",
        "starts",
        "label",
        "score",
        "metadata",
        "identity",
        "length",
        "ids",
        "n",
    ),
    *("stratum", "words", "kept", "rank", "cell", "id"),
]


def words(seed, n_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def generate_text(seed, n_words):
    return " ".join(words(seed, n_words))


def documents(spark, rows, n_partitions=3):
    """Build a DataFrame from (id, text) pairs or auto-numbered texts, adding the ``CLASHING_COLUMN_NAMES`` columns."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    df = create_df(spark, pairs, "doc_id bigint, text string").repartition(n_partitions)
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CLASHING_COLUMN_NAMES))


LONG_TEXT = generate_text("long", 200_000)

EDGE_CASE_ROWS = [
    (-(2**63), generate_text("lowest", 90)),
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "one"),
    (5, "\x00 世界 😀 é " * 50),
    (6, generate_text("twice", 100)),
    (6, generate_text("twice", 100)),
    (7, "a lesser text"),
    (7, "the greater text"),
    (None, generate_text("no id", 100)),
    (None, None),
    (8, LONG_TEXT),
    (2**63 - 1, generate_text("twice", 100)),
]


def as_corpus(rows):
    """Return an id-to-text mapping in ascending id order, for operators that deduplicate by id."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def by_id(df):
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}
