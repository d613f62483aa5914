"""Distributed linear algebra, using Spark for partitioning and shuffling and NumPy for per-task multiplication."""
