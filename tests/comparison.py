"""Helpers for comparing tables, ignoring row order and floating-point rounding error."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from dosegrid.sources.layouts import TABLES


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect a table's rows as plain tuples."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan, as printed by `explain("formatted")`."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = (
        collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    )
    expected_rows = list(expected)
    if Counter(map(repr, actual_rows)) == Counter(map(repr, expected_rows)):
        return
    actual_rows.sort(key=_sort_key)
    expected_rows.sort(key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the result of the SQL query."""
    expected = run_sql(sql, data_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, collect_rows(expected))


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-8, abs_tol=1e-10) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs and isinstance(ours, float) == isinstance(theirs, float)


def _sort_key(row: Sequence) -> tuple:
    """Exact values first, so that noise in a double cannot change the order of otherwise distinct rows."""
    exact_values = ["" if isinstance(value, float) else str(value) for value in row]
    float_values = [
        math.inf if math.isnan(value) else round(value, 7)
        for value in row
        if isinstance(value, float)
    ]
    return exact_values, float_values
