"""Deterministic hash expressions."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def hash_bucket(key: Column | str, n_buckets: int) -> Column:
    """Return the zero-based hash bucket of a key."""
    return F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")


def fingerprint(value: Column | str) -> Column:
    """Return a 128-bit hash of the value, wide enough that collisions are negligible at any row count."""
    return _to_binary_key(F.xxhash64(value), F.xxhash64(F.lit(1), value))


def set_fingerprint(element: Column, window: WindowSpec | None = None) -> Column:
    """Return an order-independent 128-bit hash of the elements of a group or window, which must be distinct."""
    hashes = (F.bit_xor(F.xxhash64(F.lit(salt), element)) for salt in range(2))
    return _to_binary_key(
        *(hash_col if window is None else hash_col.over(window) for hash_col in hashes)
    )


def _to_binary_key(*hashes: Column) -> Column:
    """Pack 64-bit hashes into a binary key, which Spark sorts and joins on much faster than a struct."""
    return F.unhex(F.concat(*(F.lpad(F.hex(hash_col), 16, "0") for hash_col in hashes)))
