"""Locality-sensitive hashing (LSH) and exact computation of edit distance over sequences of hashed words.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each step
emits the current symbol and advances if a random bit derived from the step and symbol is set. Two walks
misaligned by an edit quickly resynchronize, so a small edit distance maps to a small Hamming distance,
and sampled positions of the embeddings often agree (Zhang and Zhang, 2017).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

from starsift.llm.buffers import combine_hashes

TABLES_PER_WALK = 16
SAMPLED_POSITIONS_PER_TABLE = 3

_WALK_COUNTS = (2, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192, 256)
_CALIBRATION_TRIALS = 1000
_SYMBOLS_PER_BATCH = 1 << 20
_PADDING = np.uint64(0)


class RandomWalkHasher:
    """Computes LSH keys for fixed-length windows from ``n_walks`` independent embeddings with several tables each."""

    def __init__(self, length: int, n_walks: int, seed: int):
        rng = np.random.default_rng([seed, length])
        self.n_keys = n_walks * TABLES_PER_WALK
        # A walk takes two steps per symbol on average, so further steps would mostly read padding.
        self._coins = _random_symbols(rng, 2 * length, n_walks, 1) | np.uint64(1)
        self._samples = rng.integers(
            0, 2 * length, (SAMPLED_POSITIONS_PER_TABLE, self.n_keys)
        )
        # The first table samples only steps that cannot reach the padding, so identical windows always share a key.
        self._samples[:, 0] //= 2
        self._salts = _random_symbols(rng, self.n_keys, 1)
        self.windows_at_once = max(_SYMBOLS_PER_BATCH // self._coins.size, 1)

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the CGK embeddings as an array of symbols indexed by step, walk and window."""
        padded = np.pad(windows, ((0, 0), (0, 1)), constant_values=_PADDING)
        positions = np.tile(
            np.arange(len(padded), dtype=np.uint64) * np.uint64(padded.shape[1]),
            self._coins.shape[1:],
        )
        walks = np.empty((len(self._coins), *positions.shape), np.uint64)
        for symbols, multipliers in zip(walks, self._coins):
            padded.take(positions.view(np.int64), out=symbols, mode="clip")
            positions += symbols * multipliers >> np.uint64(
                63
            )  # Padding is 0, so a finished walk never advances.
        return walks

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return one key per table and window, or 0 (no key) where the table sampled padding."""
        sampled = self.embed(windows)[
            self._samples, np.arange(self.n_keys) // TABLES_PER_WALK
        ]
        keys = np.broadcast_to(self._salts, sampled.shape[1:])
        for symbols in sampled:
            keys = combine_hashes(keys, symbols)
        return keys * (sampled != _PADDING).all(axis=0)


def calibrate_hasher(
    length: int, n_edits: int, recall: float, seed: int
) -> RandomWalkHasher:
    """Return the hasher with the fewest walks that reaches ``recall`` on synthetic copies with ``n_edits`` edits."""
    rng = np.random.default_rng([seed, length, n_edits])
    sequences = _random_symbols(rng, _CALIBRATION_TRIALS, length + n_edits)
    originals = sequences[:, :length]
    copies = np.array(
        [_apply_random_edits(row, length, n_edits, rng) for row in sequences]
    )
    for n_walks in _WALK_COUNTS:
        hasher, n_matched = RandomWalkHasher(length, n_walks, seed), 0
        for start in range(0, _CALIBRATION_TRIALS, hasher.windows_at_once):
            original_keys, copy_keys = (
                hasher.keys(windows[start : start + hasher.windows_at_once])
                for windows in (originals, copies)
            )
            n_matched += (
                ((original_keys == copy_keys) & (original_keys != 0)).any(axis=0).sum()
            )
        if n_matched >= recall * _CALIBRATION_TRIALS:
            return hasher
    raise ValueError(
        f"A recall of {recall} is out of reach for {n_edits} edits in {length} words."
    )


def find_best_substring_match(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to a substring of ``text``, and the first such match's end.

    Uses the bit-parallel algorithm of Myers (1999), which encodes a column of the distance matrix as bit vectors.
    """
    match_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for stop, symbol in enumerate(text, 1):
        match_or_neg = match_masks[symbol] | vert_neg
        diag_zero = ((match_or_neg & vert_pos) + vert_pos ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, stop
    return best


def _random_symbols(rng: np.random.Generator, *shape: int) -> np.ndarray:
    return rng.integers(1, 2**64, shape, np.uint64)


def _apply_random_edits(
    sequence: np.ndarray, length: int, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the first ``length`` symbols of ``sequence`` after random substitutions, insertions and deletions."""
    symbols = sequence.tolist()
    positions = np.sort(rng.permutation(length)[:n_edits])[::-1].tolist()
    edit_types = rng.integers(0, 3, n_edits).tolist()
    new_symbols = _random_symbols(rng, n_edits).tolist()
    for position, edit_type, new_symbol in zip(positions, edit_types, new_symbols):
        symbols[position : position + 1] = (
            [new_symbol],
            [symbols[position], new_symbol],
            [],
        )[edit_type]
    return np.array(symbols[:length], np.uint64)
