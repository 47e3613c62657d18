"""Row-level transformations: flagging and filling missing values, and casting types."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.types import StringType

from dosegrid.functions.missing import is_missing, null_if_nan
from dosegrid.functions.numbers import parse_whole_number
from dosegrid.functions.sql import Scalar, with_columns, literal, project


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every column."""
    return project(df, **{field.name: null_if_nan(field) for field in df.schema})


def null_indicators(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return `keys` unchanged and replace every other column with a boolean missing-value indicator."""
    indicators = {
        field.name: is_missing(field) for field in df.schema if field.name not in keys
    }
    return project(df, *keys, **indicators)


def fill_missing(
    df: DataFrame, fill_values: Mapping[str, Scalar | Column]
) -> DataFrame:
    """Replace nulls and NaN in each listed column with a constant or another column."""
    fill_exprs = {
        name: coalesce(expr(null_if_nan(df.schema[name])), lit(fill_value))
        for name, fill_value in fill_values.items()
    }
    return df.withColumns(fill_exprs)


def category_label_expr(
    df: DataFrame, column: str, missing_label: str | None = None
) -> str:
    """Build a SQL expression that casts a column to string labels, using `missing_label` for missing values."""
    return (
        f"coalesce(string({null_if_nan(df.schema[column])}), {literal(missing_label)})"
    )


def cast_to_labels(
    df: DataFrame, columns: Sequence[str], missing_label: str | None = None
) -> DataFrame:
    """Cast columns of any type to category labels, using Spark's string representation."""
    return with_columns(
        df,
        **{
            column: category_label_expr(df, column, missing_label) for column in columns
        },
    )


def cast_to_bigint(
    df: DataFrame, columns: Sequence[str], strict: bool = True
) -> DataFrame:
    """Cast identifiers that were loaded as doubles or strings to bigint, preserving nulls.

    Fractional values are never truncated: they fail the job, or become null if `strict` is false.
    """
    cast_exprs = {}
    for column in columns:
        value = null_if_nan(df.schema[column])
        if isinstance(df.schema[column].dataType, StringType):
            bigint_expr = parse_whole_number(value)
        else:
            bigint_expr = f"IF(try_cast({value} AS bigint) = {value}, try_cast({value} AS bigint), NULL)"
        error_expr = f"raise_error(concat({literal(f'{column} is no whole number: ')}, string({value})))"
        cast_exprs[column] = (
            f"IF({value} IS NULL, NULL, coalesce({bigint_expr}, {error_expr}))"
            if strict
            else bigint_expr
        )
    return with_columns(df, **cast_exprs)
