"""Local NumPy matrices for the vectors processed by a single task.

A ``vector`` column is either dense, ``array<double>``, or sparse, ``struct<size, indices, values>``.
Both matrix classes share a multiplication interface, so kernels work with either representation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPARSE_VECTOR_TYPE = "struct<size:int,indices:array<int>,values:array<double>>"

# Blocks of pairwise values and of gathered rows are sized to fit in the CPU cache.
_BLOCK_ROWS, _BLOCK_COLUMNS = 128, 2048
_GATHER_BLOCK_SIZE = 60_000
# Dense multiplication is cheaper for a column shared by more than this fraction of row pairs.
_DENSE_COLUMN_FRACTION = 0.004


def iter_slices(length: int, step: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``step`` (and at least one) items that cover ``length``."""
    step = max(step, 1)
    return (slice(start, min(start + step, length)) for start in range(0, length, step))


class Block(NamedTuple):
    """A block of pairwise values: ``rows`` slices the left matrix's rows and ``columns`` the right matrix's rows."""

    rows: slice
    columns: slice
    values: np.ndarray


@dataclass(frozen=True)
class DenseRows:
    """A dense matrix with one vector per row."""

    values: np.ndarray

    def __len__(self) -> int:
        return len(self.values)

    @cached_property
    def squared_lengths(self) -> np.ndarray:
        """The squared L2 norm of each row."""
        return np.einsum("ij,ij->i", self.values, self.values)

    def take(self, rows: np.ndarray) -> DenseRows:
        """Select rows by index."""
        return DenseRows(self.values[rows])

    def to_dense(self) -> np.ndarray:
        """Return the matrix as a dense NumPy array."""
        return self.values

    def to_arrow(self) -> pa.ListArray:
        """Convert the matrix to a dense Arrow ``vector`` column."""
        return to_list_array(self.values)

    def maxima(self, group_ids: np.ndarray) -> DenseRows:
        """Return the elementwise maximum of each group of rows. Group IDs must be contiguous and start at 0."""
        sizes = np.bincount(group_ids)
        return DenseRows(
            np.maximum.reduceat(
                self.values[np.argsort(group_ids)], sizes.cumsum() - sizes
            )
        )

    def normalized(self) -> DenseRows:
        """Return the L2-normalized rows, leaving zero rows unchanged."""
        norms = np.sqrt(self.squared_lengths)
        return DenseRows(self.values / np.where(norms > 0, norms, 1)[:, None])

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix."""
        return self.values @ matrix

    @property
    def transposed(self) -> DenseRows:
        """The transpose of the matrix."""
        return DenseRows(self.values.T)

    def inner_products(self, other: DenseRows) -> Iterator[Block]:
        """Yield inner products with every row of ``other`` in blocks, reusing one slice of ``other`` at a time."""
        for columns in iter_slices(len(other), _BLOCK_COLUMNS):
            for rows in iter_slices(len(self), _BLOCK_ROWS):
                yield Block(rows, columns, self.values[rows] @ other.values[columns].T)

    def negated_squared_distances(self, other: DenseRows) -> Iterator[Block]:
        """Yield negated squared distances via :meth:`inner_products`. Fast, but imprecise for nearly equal rows."""
        left = np.column_stack(
            [2 * self.values, -self.squared_lengths, -np.ones(len(self))]
        )
        right = np.column_stack(
            [other.values, np.ones(len(other)), other.squared_lengths]
        )
        return DenseRows(left).inner_products(DenseRows(right))

    def products(
        self, rows: np.ndarray, other: DenseRows, other_rows: np.ndarray
    ) -> np.ndarray:
        """Compute inner products for the given row pairs."""
        result = np.empty(len(rows))
        for pairs in iter_slices(len(rows), _GATHER_BLOCK_SIZE // self.values.shape[1]):
            result[pairs] = np.einsum(
                "ij,ij->i", self.values[rows[pairs]], other.values[other_rows[pairs]]
            )
        return result

    def distances(
        self, rows: np.ndarray, other: DenseRows, other_rows: np.ndarray
    ) -> np.ndarray:
        """Compute numerically stable Euclidean distances for the given row pairs."""
        result = np.empty(len(rows))
        for pairs in iter_slices(len(rows), _GATHER_BLOCK_SIZE // self.values.shape[1]):
            result[pairs] = np.linalg.norm(
                self.values[rows[pairs]] - other.values[other_rows[pairs]], axis=1
            )
        return result


@dataclass(frozen=True)
class SparseRows:
    """A compressed sparse row (CSR) matrix: row ``r`` holds the entries ``offsets[r]:offsets[r + 1]``."""

    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def from_entries(
        cls,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray | None,
        shape: tuple[int, int],
    ) -> SparseRows:
        """Build a matrix from unordered COO entries. Duplicates are summed, or counted if ``values`` is None."""
        flat_indices, inverse = np.unique(
            rows.astype(np.int64) * shape[1] + columns, return_inverse=True
        )
        offsets = np.searchsorted(flat_indices, np.arange(shape[0] + 1) * shape[1])
        sums = np.bincount(inverse, values, len(flat_indices)).astype(float, copy=False)
        return cls(
            offsets, (flat_indices % max(shape[1], 1)).astype(np.int32), sums, shape[1]
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of entries in each row."""
        return np.diff(self.offsets)

    @cached_property
    def entry_rows(self) -> np.ndarray:
        """The row index of each entry."""
        return np.repeat(np.arange(len(self)), self.counts)

    @cached_property
    def squared_lengths(self) -> np.ndarray:
        """The squared L2 norm of each row."""
        return np.bincount(
            self.entry_rows, self.values**2, minlength=len(self)
        ).astype(float)

    def take(self, rows: np.ndarray) -> SparseRows:
        """Select rows by index. Indices may repeat."""
        counts = self.counts[rows]
        offsets = np.append(0, np.cumsum(counts))
        entries = np.repeat(self.offsets[rows] - offsets[:-1], counts)
        entries += np.arange(len(entries))
        return SparseRows(
            offsets, self.indices.take(entries), self.values.take(entries), self.width
        )

    def maxima(self, group_ids: np.ndarray) -> SparseRows:
        """Like :meth:`DenseRows.maxima`, but requires non-negative values."""
        flat_indices, inverse = np.unique(
            group_ids[self.entry_rows] * np.int64(self.width) + self.indices,
            return_inverse=True,
        )
        max_values = np.zeros(len(flat_indices))
        np.maximum.at(max_values, inverse, self.values)
        return SparseRows.from_entries(
            *np.divmod(flat_indices, self.width),
            max_values,
            (group_ids.max() + 1, self.width),
        )

    def normalized(self) -> SparseRows:
        """Return the L2-normalized rows, leaving zero rows unchanged."""
        norms = np.sqrt(self.squared_lengths)
        return replace(
            self, values=self.values / np.where(norms > 0, norms, 1)[self.entry_rows]
        )

    def to_arrow(self) -> pa.StructArray:
        """Convert the matrix to a sparse Arrow ``vector`` column."""
        list_arrays = (
            pa.ListArray.from_arrays(self.offsets, array)
            for array in (self.indices.astype(np.int32), self.values)
        )
        sizes = np.full(len(self), self.width, np.int32)
        return pa.StructArray.from_arrays(
            [sizes, *list_arrays], ["size", "indices", "values"]
        )

    def to_dense(self) -> np.ndarray:
        """Return the matrix as a dense NumPy array."""
        return self._dense_slice(slice(0, len(self)))

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows that have the same number of entries."""
        matrix = np.ascontiguousarray(matrix)
        values = self.values.astype(matrix.dtype, copy=False)
        product = np.zeros((len(self), matrix.shape[1]), matrix.dtype)
        order = np.argsort(self.counts)
        counts, starts = np.unique(self.counts[order], return_index=True)
        for count, rows in zip(counts, np.split(order, starts[1:])):
            for batch in iter_slices(
                len(rows), _GATHER_BLOCK_SIZE // max(int(count) * matrix.shape[1], 1)
            ):
                entries = self.offsets[rows[batch], None] + np.arange(count)
                gathered = matrix.take(self.indices[entries], axis=0)
                product[rows[batch]] = np.einsum(
                    "re,rec->rc", values[entries], gathered
                )
        return product

    @cached_property
    def transposed(self) -> SparseRows:
        """The transpose of the matrix. For text vectors, each resulting row is a term's posting list."""
        order = np.argsort(
            self.indices.astype(np.min_scalar_type(self.width)), kind="stable"
        )
        offsets = np.append(
            0, np.cumsum(np.bincount(self.indices, minlength=self.width))
        )
        return SparseRows(
            offsets, self.entry_rows[order], self.values[order], len(self)
        )

    def inner_products(self, other: SparseRows) -> Iterator[Block]:
        """Like :meth:`DenseRows.inner_products`. Frequent columns are multiplied densely, others via posting lists."""
        pair_counts = np.bincount(self.indices, minlength=self.width) * np.bincount(
            other.indices, minlength=self.width
        )
        is_frequent = pair_counts > _DENSE_COLUMN_FRACTION * len(self) * len(other)
        sparse_left, sparse_right = (
            matrix._columns(~is_frequent & (pair_counts > 0))
            for matrix in (self, other)
        )
        for block in self._columns(is_frequent)._dense_products(
            other._columns(is_frequent)
        ):
            if block.rows.start == 0:
                postings = sparse_right.take(
                    np.arange(block.columns.start, block.columns.stop)
                ).transposed
            entries = slice(
                sparse_left.offsets[block.rows.start],
                sparse_left.offsets[block.rows.stop],
            )
            matches = postings.take(sparse_left.indices[entries])
            flat_indices = np.repeat(
                (sparse_left.entry_rows[entries] - block.rows.start)
                * block.values.shape[1],
                matches.counts,
            )
            flat_indices += matches.indices
            products = np.repeat(sparse_left.values[entries], matches.counts)
            products *= matches.values
            np.add.at(block.values.ravel(), flat_indices, products)
            yield block

    def _dense_products(self, other: SparseRows) -> Iterator[Block]:
        """Yield inner products, densifying one block at a time since there may be thousands of frequent columns."""
        for columns in iter_slices(len(other), _BLOCK_COLUMNS):
            right = other._dense_slice(columns).T
            for rows in iter_slices(len(self), _BLOCK_ROWS):
                yield Block(rows, columns, self._dense_slice(rows) @ right)

    def _dense_slice(self, rows: slice) -> np.ndarray:
        dense = np.zeros((rows.stop - rows.start, self.width), self.values.dtype)
        entries = slice(*self.offsets[[rows.start, rows.stop]])
        dense[self.entry_rows[entries] - rows.start, self.indices[entries]] = (
            self.values[entries]
        )
        return dense

    def _columns(self, column_mask: np.ndarray) -> SparseRows:
        entries = np.flatnonzero(column_mask.take(self.indices))
        columns = np.flatnonzero(column_mask)
        index_map = np.empty(self.width, np.intp)
        index_map[columns] = np.arange(len(columns))
        offsets = np.searchsorted(entries, self.offsets)
        return SparseRows(
            offsets,
            index_map.take(self.indices.take(entries)),
            self.values.take(entries),
            len(columns),
        )


Rows = DenseRows | SparseRows


def as_rows(vectors: pa.Array | pa.ChunkedArray) -> Rows:
    """Convert a non-empty Arrow ``vector`` column to a dense or sparse matrix."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    if not pa.types.is_struct(vectors.type):
        return DenseRows(vectors.flatten().to_numpy().reshape(len(vectors), -1))
    size, indices, values = vectors.flatten()
    offsets = indices.offsets.to_numpy().astype(np.int64)
    return SparseRows(
        offsets - offsets[0],
        indices.flatten().to_numpy(),
        values.flatten().to_numpy(),
        size[0].as_py(),
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def highest_products(left: Rows, right: Rows) -> np.ndarray:
    """Return a tight upper bound on each ``left`` row's inner products with ``right``, computed in float32."""
    max_products = np.full(len(left), -np.inf)
    left_f32, right_f32 = (
        replace(matrix, values=matrix.values.astype(np.float32))
        for matrix in (left, right)
    )
    for rows, _, values in left_f32.inner_products(right_f32):
        max_products[rows] = np.maximum(max_products[rows], values.max(axis=1))
    n_terms = left.counts if isinstance(left, SparseRows) else left.values.shape[1]
    norm_products = np.sqrt(left.squared_lengths * right.squared_lengths.max())
    return (
        max_products + (n_terms + 2) * float(np.finfo(np.float32).eps) * norm_products
    )


def squared_distances(rows: Rows, centres: np.ndarray) -> np.ndarray:
    """Compute the squared Euclidean distance from every row to every centre."""
    distances = rows.times(-2 * centres.T)
    distances += rows.squared_lengths[:, None]
    distances += DenseRows(centres).squared_lengths
    return np.maximum(distances, 0, out=distances)
