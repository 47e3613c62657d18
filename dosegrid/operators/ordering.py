"""Sorting, previews and global ranking. Missing values sort last in both directions."""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, expr

from dosegrid.functions.missing import null_if_nan
from dosegrid.plans.windows import number_rows

SortKeys = Mapping[str, Literal["asc", "desc"]]

_DIRECTIONS = {"asc": asc_nulls_last, "desc": desc_nulls_last}


def sort_rows(df: DataFrame, by: SortKeys) -> DataFrame:
    """Sort by one or more columns, each with its own direction."""
    return df.orderBy(*_sort_columns(df, by))


def head_rows(df: DataFrame, by: SortKeys, n: int = 5) -> DataFrame:
    """Return the first `n` rows in the given sort order. Each task keeps only its local top `n`."""
    return sort_rows(df, by).limit(n)


def rank_rows(df: DataFrame, by: SortKeys) -> DataFrame:
    """Return all rows in the given sort order, with a 1-based row number in `rank_no`."""
    return number_rows(df, [], _sort_columns(df, by)).selectExpr(
        "rank_no", "* EXCEPT (rank_no)"
    )


def _sort_columns(df: DataFrame, by: SortKeys) -> list[Column]:
    return [
        _DIRECTIONS[direction](expr(null_if_nan(df.schema[column])))
        for column, direction in by.items()
    ]
