"""Readers and writers for Parquet, CSV and catalog tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession

from starsift.sources import files, schemas

# These options preserve commas, quotes, line breaks and leading or trailing whitespace on a round trip.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, with its declared schema if it has one."""
    reader = (
        spark.read.schema(schemas.SCHEMAS_BY_TABLE[name])
        if name in schemas.SCHEMAS_BY_TABLE
        else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def get_stored_columns(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return a table's physical column names; :func:`read_table` fills missing declared columns with nulls."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").columns


def write_parquet(rows: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write the table ``name`` as Parquet under ``out_dir``, replacing any previous version, and read it back."""
    path = f"{out_dir}/{name}"
    with files.replacing(rows.sparkSession, path) as write_path:
        rows.write.parquet(write_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv(rows: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write ``rows`` as CSV with a header, replacing any previous version, and read it back with the same schema."""
    path = f"{out_dir}/{name}"
    with files.replacing(rows.sparkSession, path) as write_path:
        rows.write.options(**_CSV_OPTIONS).csv(write_path)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .options(multiLine=True, **_CSV_OPTIONS)
        .csv(path)
    )


def range_partition_by(rows: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Range-partition and sort rows so that filters on the leading columns skip most files and row groups.

    Unlike hash partitioning, range partitioning can split a hot key across multiple files, provided
    that ``sort_cols`` ends with a high-cardinality column.
    """
    return rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def save_named_table(rows: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Create or replace an external table in the current database, stored under ``out_dir``, and read it back.

    An existing managed table is renamed to ``<name>_replaced_<suffix>``, because dropping it would delete its files.
    """
    spark = rows.sparkSession
    stored_df = write_parquet(rows, out_dir, name)
    database = spark.catalog.currentDatabase()
    qualified_name = f"`{database}`.`{name}`"
    if spark.catalog.tableExists(qualified_name):
        if spark.catalog.getTable(qualified_name).tableType == "EXTERNAL":
            spark.sql(f"DROP TABLE {qualified_name}")
        else:
            spark.sql(
                f"ALTER TABLE {qualified_name} RENAME TO `{database}`.`{name}_replaced_{uuid.uuid4().hex[:8]}`"
            )
    return spark.catalog.createTable(
        qualified_name,
        files.qualify_path(spark, f"{out_dir}/{name}"),
        "parquet",
        stored_df.schema,
    )
