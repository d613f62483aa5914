"""Test helpers for building small DataFrames, running SQL in DuckDB and comparing rows."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starsift.operators.linalg.matrices import SparseRows, to_list_array
from starsift.reporting import create_summary_df
from starsift.sources.schemas import SCHEMAS_BY_TABLE

TABLES = (*SCHEMAS_BY_TABLE, "embeddings")


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples."""
    return create_summary_df(spark, rows, schema)


def create_vector_df(spark, matrix, sparse=False):
    """Create an ``(id, vector)`` DataFrame from a matrix, using row indices as IDs."""
    matrix = np.asarray(matrix, float)
    nonzero = np.nonzero(matrix)
    vectors = (
        SparseRows.from_entries(*nonzero, matrix[nonzero], matrix.shape).to_arrow()
        if sparse
        else to_list_array(matrix)
    )
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(matrix)), "vector": vectors})
    )


def create_entry_df(spark, matrix):
    """Create an ``(id, feature, value)`` DataFrame from the non-zero entries of a matrix."""
    rows, columns = np.nonzero(matrix)
    return spark.createDataFrame(
        pa.table({"id": rows, "feature": columns, "value": matrix[rows, columns] * 1.0})
    )


def write_shop(data_root, output_dir, rows_by_table):
    """Write every table as Parquet with only the given rows, and return the directory path."""
    for name in TABLES:
        schema = pq.read_schema(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def run_sql(data_dir, query):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def to_sorted_tuples(data):
    """Return DataFrame or Arrow table rows as tuples, in a sort order that tolerates floating-point error."""
    table = data if isinstance(data, pa.Table) else data.toArrow()

    def sort_key(row):
        non_float_key = repr([value for value in row if not isinstance(value, float)])
        return non_float_key, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
