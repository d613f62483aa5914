"""Standardisation and principal component analysis (PCA) for a small number of numeric columns.

Both collect one row of summary statistics and apply the transformation as native column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from starsift.workspace import materialize

# Relative differences below this are treated as floating-point rounding error.
_NOISE_TOLERANCE = 1e-12


def _materialize_and_fill_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return materialize(df).fillna(0, list(columns))


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale columns to zero mean and unit population variance. Nulls count as 0, and constant columns become 0."""
    df = _materialize_and_fill_nulls(df, columns)
    moments = df.selectExpr(
        *(f"(avg(`{name}`), stddev_pop(`{name}`))" for name in columns)
    ).first()
    scaled_exprs = {
        name: (
            f"(`{name}` - {mean!r}D) / {stddev!r}D"
            if stddev and stddev > _NOISE_TOLERANCE * abs(mean)
            else "0D"
        )
        for name, (mean, stddev) in zip(columns, moments)
    }
    return df.selectExpr(
        *(
            f"{scaled_exprs[name]} AS `{name}`" if name in scaled_exprs else f"`{name}`"
            for name in df.columns
        )
    )


def compute_principal_components(
    df: DataFrame, key: str, columns: Sequence[str], n_components: int = 2
) -> DataFrame:
    """Return ``key`` and the centred projections ``pc1``, ``pc2``, ... onto the top principal components.

    Each component's sign makes its largest-magnitude loading positive. Zero-variance components give 0.
    """
    df = _materialize_and_fill_nulls(df.select(key, *columns), columns)
    upper_indices = np.triu_indices(len(columns))
    means, covariances = df.selectExpr(
        "array({})".format(", ".join(f"nvl(avg(`{name}`), 0D)" for name in columns)),
        "array({})".format(
            ", ".join(
                f"nvl(covar_pop(`{columns[i]}`, `{columns[j]}`), 0D)"
                for i, j in zip(*upper_indices)
            )
        ),
    ).first()
    covariance = np.zeros((len(columns), len(columns)))
    covariance[upper_indices] = covariances
    eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="U")

    projection_exprs = []
    for rank in range(1, n_components + 1):
        component = eigenvectors[:, -rank] * (
            eigenvalues[-rank] > np.finfo(float).eps * len(columns) * eigenvalues[-1]
        )
        max_abs_index = np.argmax(
            np.abs(component) >= np.abs(component).max() - _NOISE_TOLERANCE
        )
        loadings = (component * np.sign(component[max_abs_index])).tolist()
        terms = (
            f"(`{name}` - {mean!r}D) * {loading!r}D"
            for name, mean, loading in zip(columns, means, loadings)
        )
        projection_exprs.append(f"0D + {' + '.join(terms)} AS pc{rank}")
    return df.selectExpr(key, *projection_exprs)
