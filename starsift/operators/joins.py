"""Joins that handle skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.workspace import materialize, materialize_and_count, shuffle_width

# Target number of rows per salt bucket of a hot key.
ROWS_PER_SALT = 5_000
# If no key can exceed this row count, hot key detection costs more than it saves.
HARMLESS_KEY_ROWS = 50_000
# Broadcast threshold for narrow rows, equivalent to a few tens of megabytes.
MAX_BROADCAST_ROWS = 400_000
# Limits the size of the hot key broadcast. A key outside the top 4,096 has under 1/4,096 of the rows.
MAX_HOT_KEYS = 4096
# Maximum number of keys pushed down as a scan predicate, which skips files that contain none of them.
MAX_PUSHED_KEYS = 1000


def broadcast_if_small(rows: DataFrame, n_rows: float) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``n_rows``, a guaranteed upper bound, is within the threshold."""
    return F.broadcast(rows) if n_rows <= MAX_BROADCAST_ROWS else rows


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    spread_by: str,
    how: str = "inner",
    *,
    key_rows: float = math.inf,
    lookup_rows: float = math.inf,
    costly: bool = False,
    key_sizes: DataFrame | None = None,
    packed: Column | None = None,
) -> DataFrame:
    """Join skewed ``facts`` to a ``lookup`` that has few rows per ``key``; ``how`` is inner or any left join.

    Fact rows with a hot key are salted by a hash of their ``spread_by`` column, and only the
    lookup rows for those keys are replicated per salt. Detecting hot keys requires a scan of
    the facts, which is skipped given a small enough upper bound on the lookup size
    (``lookup_rows``) or on the rows per key (``key_rows``). If the keys are already counted,
    pass ``key_sizes`` instead: distinct keys, including all hot ones, each followed by an upper
    bound on its fact row count. Otherwise, set ``costly`` to materialize facts that are expensive
    to compute before the scan.

    ``packed`` is an aggregate that collapses each key's lookup rows into one. It is applied per
    salt so that the aggregation and the join share one shuffle.
    """

    def aggregate_lookup(rows: DataFrame, *group_keys: str) -> DataFrame:
        return rows if packed is None else rows.groupBy(*group_keys).agg(packed)

    keys = [key] if isinstance(key, str) else list(key)
    if lookup_rows <= MAX_BROADCAST_ROWS or key_rows <= HARMLESS_KEY_ROWS:
        return facts.join(
            broadcast_if_small(aggregate_lookup(lookup, *keys), lookup_rows), keys, how
        )

    if key_sizes is None:
        facts = materialize(facts) if costly else facts
        key_sizes = facts.groupBy(keys).count()
    max_salts = 4 * shuffle_width(facts.sparkSession)
    hot_keys, n_hot_keys = materialize_and_count(
        key_sizes.toDF(*keys, "_rows")
        .filter(f"_rows > {ROWS_PER_SALT}")
        .orderBy(F.desc("_rows"), *keys)
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            *keys, f"int(least(ceil(_rows / {ROWS_PER_SALT}), {max_salts})) AS _salts"
        )
    )
    if not n_hot_keys:
        return facts.join(aggregate_lookup(lookup, *keys), keys, how)
    # Rows with a null join key never match, so they can be spread across all salts.
    has_null_key = " OR ".join(f"{name} IS NULL" for name in keys)
    salt_expr = f"pmod(hash({spread_by}), if({has_null_key}, {max_salts}, nvl(_salts, 1))) AS _salt"
    explode_salts_expr = "explode(sequence(0, nvl(_salts, 1) - 1)) AS _salt"
    salted_facts = facts.join(F.broadcast(hot_keys), keys, "left").selectExpr(
        "* EXCEPT (_salts)", salt_expr
    )
    salted_lookup = lookup.join(F.broadcast(hot_keys), keys, "left").selectExpr(
        "* EXCEPT (_salts)", explode_salts_expr
    )
    return salted_facts.join(
        aggregate_lookup(salted_lookup, *keys, "_salt"), [*keys, "_salt"], how
    ).drop("_salt")


class KeyFilter:
    """Filters stored tables by ``keys``, a single string or integer column that may contain duplicates and nulls."""

    def __init__(self, keys: DataFrame) -> None:
        self._keys, self.n_keys = materialize_and_count(keys.dropna().distinct())
        pushdown_keys = (
            self._keys.toArrow()[0].to_pylist()
            if self.n_keys <= MAX_PUSHED_KEYS
            else []
        )
        # Hex encoding avoids escaping, and a single SQL string avoids one JVM call per key.
        literals = (
            f"string(X'{key.encode().hex()}')" if isinstance(key, str) else f"{key:d}L"
            for key in pushdown_keys
        )
        self._literals = ", ".join(literals) or "NULL"

    def apply(self, df: DataFrame, key: str, spread_by: str) -> DataFrame:
        """Return the rows whose ``key`` is in the key set. See :func:`skew_join` for ``spread_by``."""
        if self.n_keys <= MAX_PUSHED_KEYS:
            return df.filter(f"`{key}` IN ({self._literals})")
        return skew_join(
            df,
            self._keys.toDF(key),
            key,
            spread_by,
            "left_semi",
            lookup_rows=self.n_keys,
        )
