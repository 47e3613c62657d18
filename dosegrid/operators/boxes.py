"""Box plot statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dosegrid.functions.missing import to_double_or_null
from dosegrid.functions.sql import aggregate, project
from dosegrid.plans.joins import lookup_join
from dosegrid.plans.quantiles import RESOLUTION_DOZENS_OF_GROUPS, describe_groups
from dosegrid.plans.sized import Sized, materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
BOX_COLUMNS = ("n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")

# Tukey's fences, with a small tolerance so that rounding cannot turn a value on a fence into an outlier.
_FENCE_DISTANCE = "(1.5d * (q3 - q1) + 1e-9)"


def box_stats(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    resolution: int = RESOLUTION_DOZENS_OF_GROUPS,
) -> DataFrame:
    """Compute exact quartiles, whiskers and the outlier count for each group."""
    quartiles = materialize(
        describe_groups(df, keys, value_col, QUARTILES, resolution=resolution).frame
    )
    return project(add_whiskers(df, quartiles, keys, value_col), *keys, *BOX_COLUMNS)


def whisker_aggregates(value_expr: str) -> dict[str, str]:
    """Return aggregate expressions for both whiskers and the outlier count.

    Input rows must include their group's `q1` and `q3`. A whisker ends at the most extreme value within
    its fence, but never inside the box.
    """
    return {
        "whisker_low": f"least(min(q1), min(IF({value_expr} >= q1 - {_FENCE_DISTANCE}, {value_expr}, NULL)))",
        "whisker_high": f"greatest(max(q3), max(IF({value_expr} <= q3 + {_FENCE_DISTANCE}, {value_expr}, NULL)))",
        "n_outliers": f"count_if({_is_outlier(value_expr)})",
    }


def add_whiskers(
    df: DataFrame, quartiles: Sized, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add whiskers and outlier counts to materialized `quartiles` (with `q1` and `q3`) in one more scan of `df`."""
    joined_df = _with_quartiles(project(df, *keys, value_col), quartiles, keys)
    return lookup_join(
        aggregate(joined_df, keys, **whisker_aggregates(to_double_or_null(value_col))),
        quartiles,
        keys,
        "inner",
    )


def find_outliers(
    df: DataFrame, quartiles: Sized, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the rows whose value lies beyond their group's whiskers."""
    return (
        _with_quartiles(df, quartiles, keys)
        .filter(_is_outlier(to_double_or_null(value_col)))
        .drop("q1", "q3")
    )


def _with_quartiles(df: DataFrame, quartiles: Sized, keys: Sequence[str]) -> DataFrame:
    return lookup_join(
        df,
        quartiles.subset(lambda quartiles_df: project(quartiles_df, *keys, "q1", "q3")),
        keys,
        "inner",
    )


def _is_outlier(value_expr: str) -> str:
    return f"{value_expr} NOT BETWEEN q1 - {_FENCE_DISTANCE} AND q3 + {_FENCE_DISTANCE}"
