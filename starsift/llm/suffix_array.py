"""Two-stage suffix array construction for one shard (Itoh and Tanaka, 1999; Ko and Aluru, 2003).

Only S-type suffixes, those smaller than the next suffix, are sorted by comparison. The remaining
(L-type) suffixes are then placed by induced sorting, in a single scan over the first-byte buckets.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from starsift.llm.buffers import sizes_to_offsets, find_run_boundaries

# Symbols are byte values plus one, which reserves 0 for the end-of-text sentinel.
_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 4
_KEY_BITS = _SYMBOL_BITS * _SYMBOLS_PER_KEY
# A rank and a key must fit together in a signed 64-bit integer.
MAX_SHARD_BYTES = 1 << (63 - _KEY_BITS)


def build_suffix_array(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP array (each suffix's longest common prefix length with the previous one)."""
    if len(data) >= MAX_SHARD_BYTES:
        raise ValueError(f"a shard must be shorter than {MAX_SHARD_BYTES} bytes")
    padded = np.append(
        np.frombuffer(data, np.uint8).astype(np.int16) + 1,
        np.zeros(_SYMBOLS_PER_KEY, np.int16),
    )
    symbols = padded[: len(data)]
    keys = np.zeros(len(data) + 1, np.int64)
    for shift in range(_SYMBOLS_PER_KEY):
        keys = keys << _SYMBOL_BITS | padded[shift : shift + len(keys)]

    run_bounds = find_run_boundaries(symbols)
    run_ends = np.repeat(run_bounds[1:], np.diff(run_bounds))
    is_s_type = symbols < padded[run_ends]
    suffix_array = _induced_sort(
        symbols,
        is_s_type,
        _sort_s_type_suffixes(np.flatnonzero(is_s_type), keys, run_ends),
    )
    return suffix_array, _compute_lcp_array(suffix_array, padded, keys)


def _sort_s_type_suffixes(
    starts: np.ndarray, keys: np.ndarray, run_ends: np.ndarray
) -> np.ndarray:
    """Sort the S-type suffixes by direct comparison, then resolve the remaining ties by prefix doubling.

    Symbols are compared until tied suffixes are known to reach their next S-type suffix at the same offset.
    """
    end = len(keys) - 1
    required_depths = np.append(run_ends[starts[1:]], end)[: len(starts)] - starts + 1
    ranks = np.append(np.zeros(len(starts), np.int64), -1)
    tied, depth = np.arange(len(starts)), 0
    while len(tied):
        tied = _refine_ranks(ranks, tied, keys[np.minimum(starts[tied] + depth, end)])
        depth += _SYMBOLS_PER_KEY
        tied = tied[required_depths[tied] > depth]

    tied = np.flatnonzero(np.bincount(ranks[:-1])[ranks[:-1]] > 1)
    step = 1
    while len(tied):
        tied = _refine_ranks(
            ranks, tied, ranks[np.minimum(tied + step, len(starts))] + 1
        )
        step *= 2
    sorted_starts = np.empty_like(starts)
    sorted_starts[ranks[:-1]] = starts
    return sorted_starts


def _refine_ranks(ranks: np.ndarray, tied: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Break ties by ``keys``, updating ``ranks`` in place, and return the indices that are still tied.

    ``tied`` must contain complete groups of equal rank. A rank is the number of suffixes known to be smaller.
    """
    sort_keys = ranks[tied] << _KEY_BITS | keys
    order = np.argsort(sort_keys)
    tied, sort_keys = tied[order], sort_keys[order]
    old_bounds = find_run_boundaries(sort_keys >> _KEY_BITS)
    new_bounds = find_run_boundaries(sort_keys)
    group_sizes = np.diff(new_bounds)
    ranks[tied] += np.repeat(new_bounds[:-1], group_sizes) - np.repeat(
        old_bounds[:-1], np.diff(old_bounds)
    )
    return tied[np.repeat(group_sizes > 1, group_sizes)]


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, sorted_s_type: np.ndarray
) -> np.ndarray:
    """Induce the full suffix array from the sorted S-type suffixes.

    S-type suffixes fill the ends of their buckets. A left-to-right scan then inserts each suffix's
    L-type predecessor at the next free slot of the predecessor's bucket.
    """
    bucket_sizes = np.bincount(symbols, minlength=1 << _SYMBOL_BITS)
    l_type_counts = np.bincount(symbols[~is_s_type], minlength=1 << _SYMBOL_BITS)
    bucket_offsets = sizes_to_offsets(bucket_sizes)
    heads = bucket_offsets.tolist()
    suffix_array = np.empty(len(symbols), np.int64)
    suffix_array[
        np.arange(len(sorted_s_type)) + np.cumsum(l_type_counts)[symbols[sorted_s_type]]
    ] = sorted_s_type

    def induce_predecessors(suffixes: np.ndarray) -> None:
        predecessors = suffixes[suffixes > 0] - 1
        predecessors = predecessors[~is_s_type[predecessors]]
        predecessors = predecessors[np.argsort(symbols[predecessors], kind="stable")]
        for start, stop in pairwise(
            find_run_boundaries(symbols[predecessors]).tolist()
        ):
            bucket = symbols[predecessors[start]]
            suffix_array[heads[bucket] : heads[bucket] + stop - start] = predecessors[
                start:stop
            ]
            heads[bucket] += stop - start

    induce_predecessors(np.array([len(symbols)]))
    for symbol in np.flatnonzero(bucket_sizes):
        cursor = bucket_offsets[symbol]
        while (
            cursor < heads[symbol]
        ):  # A run of identical bytes appends to the bucket being scanned
            pending = suffix_array[cursor : heads[symbol]]
            cursor = heads[symbol]
            induce_predecessors(pending)
        induce_predecessors(suffix_array[cursor : bucket_offsets[symbol + 1]])
    return suffix_array


def _compute_lcp_array(
    suffix_array: np.ndarray, padded: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Compute the LCP array from its irreducible values (Kärkkäinen, Manzini and Puglisi, 2009).

    Adjacent suffixes are compared only if their preceding bytes differ. Every other LCP value is one
    less than that of the suffix starting one position earlier in the text.
    """
    n = len(suffix_array)
    positions = np.arange(n)
    prev_suffixes = np.empty(n, np.int64)
    prev_suffixes[suffix_array] = np.append(n, suffix_array)[:n]
    irreducible = np.flatnonzero(
        (padded[positions - 1] != padded[prev_suffixes - 1]) | (prev_suffixes == n)
    )
    neighbors = prev_suffixes[irreducible]
    lcp = np.zeros(len(irreducible), np.int64)
    for values, stride in ((keys, _SYMBOLS_PER_KEY), (padded, 1)):
        active = np.arange(len(irreducible))
        while len(
            active := active[
                values[irreducible[active] + lcp[active]]
                == values[neighbors[active] + lcp[active]]
            ]
        ):
            lcp[active] += stride
    return (np.repeat(lcp + irreducible, np.diff(irreducible, append=n)) - positions)[
        suffix_array
    ]
