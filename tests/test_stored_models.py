"""Tests for persisted models: storage, updates and serving from the model store alone."""

import logging
import re

import numpy as np
import pyarrow.compute as pc
import pytest

from starsift.operators import joins
from tests.support import create_df, to_sorted_tuples


@pytest.mark.parametrize("most_pushed", [1000, 0], ids=["filter", "join"])
def test_requested_keys_match_exactly(spark, monkeypatch, most_pushed):
    monkeypatch.setattr(joins, "MAX_PUSHED_KEYS", most_pushed)
    stored_df = create_df(
        spark,
        enumerate(["", "it's \\ 世界", "a", "A", "a ", None]),
        "n int, key string",
    )
    requested_df = create_df(
        spark, zip(["", "it's \\ 世界", "a", "a", None, "unknown"]), "asked string"
    )
    assert to_sorted_tuples(
        joins.KeyFilter(requested_df).apply(stored_df, "key", "n").select("n")
    ) == [(0,), (1,), (2,)]
    assert (
        to_sorted_tuples(
            joins.KeyFilter(requested_df.limit(0)).apply(stored_df, "key", "n")
        )
        == []
    )
