"""End-to-end jobs: each reads its input from a directory, applies operators and returns a DataFrame.

Jobs that write tables take ``out_dir`` and write to its subdirectories; the default is a new
directory under ``spark.checkpoint.dir``. Each ``*_sql`` module holds DuckDB reference queries that
define the expected output of the corresponding jobs; the tests compare the two.
"""
