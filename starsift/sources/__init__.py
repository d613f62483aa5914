"""Schemas, readers and writers for raw dumps, Parquet, CSV, JSON documents and updatable tables."""
