"""Predefined queries over a screen. Each takes a SparkSession and the directory containing the screen's tables.

A query that can be expressed in SQL is followed by a `<QUERY_NAME>_SQL` constant with the reference
DuckDB SQL, which the tests validate it against. Queries that write tables put them under
`spark.checkpoint.dir`; call the underlying job directly to choose the output path.
"""
