"""Missing-value expressions. Null counts as missing in any column, as does NaN in floating-point columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, StructField

from dosegrid.functions.sql import all_of, quote


def _is_floating_point(field: StructField) -> bool:
    return isinstance(field.dataType, DoubleType | FloatType)


def is_missing(field: StructField) -> str:
    """Return a predicate that is true where the column is null or NaN. It never evaluates to null."""
    name = quote(field.name)
    return (
        f"({name} IS NULL OR isnan({name}))"
        if _is_floating_point(field)
        else f"({name} IS NULL)"
    )


def null_if_nan(field: StructField) -> str:
    """Return an expression that replaces NaN with null so that aggregates skip it."""
    name = quote(field.name)
    return f"nanvl({name}, NULL)" if _is_floating_point(field) else name


def to_double_or_null(column: str) -> str:
    """Return an expression that casts a numeric column to double and replaces NaN with null."""
    return f"nanvl(double({quote(column)}), NULL)"


def all_present(df: DataFrame, columns: Sequence[str]) -> str:
    """Return a predicate that is true for rows of `df` with no missing values in `columns`."""
    return all_of(f"NOT {is_missing(df.schema[column])}" for column in columns)
