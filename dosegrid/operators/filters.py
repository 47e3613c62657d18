"""Row filters. Placeholder comparisons are null-safe, so no rows are dropped by three-valued logic."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from dosegrid.functions.missing import all_present
from dosegrid.functions.sql import (
    Scalar,
    aggregate,
    all_of,
    literal,
    join_literals,
    quote,
)


def all_equal(columns: Sequence[str], value: Scalar) -> str:
    """Build a null-safe predicate that all `columns` equal `value`. It is false if `columns` is empty."""
    return (
        all_of(f"{quote(column)} <=> {literal(value)}" for column in columns)
        if columns
        else "false"
    )


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of `columns` (all columns by default)."""
    return df.filter(all_present(df, df.columns if columns is None else columns))


def drop_placeholder_rows(
    df: DataFrame, columns: Sequence[str], placeholder: Scalar
) -> DataFrame:
    """Drop rows where all `columns` equal `placeholder`. Rows with a null in any of them are kept."""
    return df.filter(f"NOT {all_equal(columns, placeholder)}")


def filter_allowed_values(
    df: DataFrame, allowed_values: Mapping[str, Collection[Scalar]]
) -> DataFrame:
    """Keep rows where every listed column has one of its allowed values."""
    predicates = (
        f"{quote(column)} IN ({join_literals(values)})" if values else "false"
        for column, values in allowed_values.items()
    )
    return df.filter(all_of(predicates))


def filter_groups(
    df: DataFrame, keys: Sequence[str], condition: str, /, **aggregates: str
) -> DataFrame:
    """Aggregate by `keys` and keep the groups that satisfy `condition`. Rows with a missing key are excluded."""
    return aggregate(drop_missing(df, keys), keys, **aggregates).filter(condition)
