"""Named queries. Each takes a SparkSession and a dataset directory and returns a DataFrame.

Queries that wrap a job run it and return its output, writing tables and checkpoints to a new directory in the shared
workspace. Each module has a companion ``*_sql`` module with equivalent DuckDB SQL that the tests use as a reference.
"""
