"""Cleaning rules with an audit trail, and data quality checks that keep bad data from reaching downstream steps."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dosegrid.functions.missing import to_double_or_null
from dosegrid.functions.numbers import percent
from dosegrid.functions.sql import aggregate, all_of, with_columns, literal, quote_all
from dosegrid.operators.columns import union_labelled


class DataQualityError(ValueError):
    """Raised when the data violates a constraint that downstream steps rely on."""


@dataclass(frozen=True)
class Rule:
    """A named cleaning step that drops the rows for which the SQL condition `drops` is true."""

    name: str
    drops: str


def passes_rules_expr(rules: Sequence[Rule]) -> str:
    """Build a SQL predicate that is true for rows that pass every rule."""
    return all_of(f"({rule.drops}) IS NOT TRUE" for rule in rules)


def apply_rules(frame: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule."""
    return frame.filter(passes_rules_expr(rules))


def audit_rules(
    frame: DataFrame, rules: Sequence[Rule], /, **aggregates: str
) -> DataFrame:
    """Count the input, dropped and remaining rows for each rule in order. Extra `aggregates` share the single scan."""
    remaining_counts = {
        f"_after_{step}": f"count_if({passes_rules_expr(rules[:step])})"
        for step in range(len(rules) + 1)
    }
    stack_args = ", ".join(
        f"{step}, {literal(rule.name)}, _after_{step - 1}, _after_{step - 1} - _after_{step}, _after_{step}"
        for step, rule in enumerate(rules, start=1)
    )
    stack_expr = f"stack({len(rules)}, {stack_args}) AS (step_no, step, rows_in, rows_dropped, rows_left)"
    audit_df = aggregate(frame, [], **remaining_counts, **aggregates).selectExpr(
        stack_expr, *quote_all(aggregates)
    )
    return with_columns(audit_df, dropped_pct=percent("rows_dropped", "rows_in"))


def range_aggregates(column: str, among: str | None = None) -> dict[str, str]:
    """Build row count, missing count, range, mean and sample stddev aggregates, optionally filtered by `among`."""
    value = to_double_or_null(column)
    filter_clause = f" FILTER (WHERE {among})" if among else ""
    agg_functions = {
        "min_value": "min",
        "max_value": "max",
        "mean": "avg",
        "std": "stddev_samp",
    }
    count_exprs = {
        "n_rows": f"count(*){filter_clause}",
        "n_missing": f"count_if({value} IS NULL){filter_clause}",
    }
    return count_exprs | {
        name: f"{func}({value}){filter_clause}" for name, func in agg_functions.items()
    }


def range_and_moments(
    frame: DataFrame, column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the `range_aggregates` of a column, overall or per group. Supports streaming DataFrames."""
    return aggregate(frame, keys, **range_aggregates(column))


def check_complete(tables: Mapping[str, DataFrame], column: str) -> DataFrame:
    """Report for each table whether `column` is free of missing values, along with its range and moments."""
    checks_df = union_labelled(
        {name: range_and_moments(table, column) for name, table in tables.items()},
        "table_name",
    )
    return checks_df.selectExpr(
        "table_name",
        "n_rows",
        "n_missing",
        "n_missing = 0 AS passed",
        "min_value",
        "max_value",
        "mean",
        "std",
    )


def require_complete(
    frame: DataFrame, column: str, table_name: str
) -> dict[str, float | None]:
    """Raise `DataQualityError` if `column` contains a null or NaN; otherwise return its range and moments."""
    return require_no_missing(
        range_and_moments(frame, column).first().asDict(), f"{table_name}.{column}"
    )


def require_no_missing(
    stats: dict[str, float | None], column_name: str
) -> dict[str, float | None]:
    """Raise `DataQualityError` if a column's `range_aggregates` results show missing values; otherwise return them."""
    if stats["n_missing"]:
        raise DataQualityError(
            f"{column_name} is missing in {stats['n_missing']} of {stats['n_rows']} rows"
        )
    return stats
