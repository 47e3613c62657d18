"""Regression metrics and baseline predictors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dosegrid.functions.sql import (
    aggregate,
    with_columns,
    literal,
    to_aliased_columns,
    project,
    quote,
)
from dosegrid.plans.joins import lookup_join
from dosegrid.plans.sized import Sized, materialize


def error_metrics(
    target_col: str, prediction_col: str = "prediction"
) -> dict[str, str]:
    """Return aggregate expressions for `rmse`, `mae`, `bias` and `r2`. `r2` is null if the target is constant."""
    actual = quote(target_col)
    error = f"({quote(prediction_col)} - {actual})"
    return {
        "rmse": f"sqrt(avg({error} * {error}))",
        "mae": f"avg(abs({error}))",
        "bias": f"avg({error})",
        "r2": f"IF(min({actual}) < max({actual}), 1 - try_divide(avg({error} * {error}), var_pop({actual})), NULL)",
    }


def evaluate_by_stratum(
    scored_df: DataFrame, stratum_col: str, target_col: str
) -> DataFrame:
    """Compute error metrics for `prediction` overall and per stratum, distinguished by the `scope` column."""
    scope_expr = f"IF(grouping({quote(stratum_col)}) = 1, 'overall', 'stratum')"
    return scored_df.rollup(quote(stratum_col)).agg(
        *to_aliased_columns(scope=scope_expr, n="count(*)", **error_metrics(target_col))
    )


def predict_group_means(
    train_df: DataFrame, df: DataFrame, keys: Sequence[str], target_col: str
) -> DataFrame:
    """Add a `prediction` column with the training mean of each row's group.

    Groups without training rows fall back to coarser groups by dropping leading keys one at a time,
    and finally to the overall mean.
    """
    group_totals = _aggregate_group_totals(train_df, keys, target_col)
    scored_df, mean_cols = df, []
    for start in range(len(keys)):
        mean_cols.append(f"_mean_{start}")
        group_means = materialize(
            aggregate(
                group_totals.frame,
                keys[start:],
                **{mean_cols[-1]: "sum(total) / sum(n)"},
            )
        )
        scored_df = lookup_join(scored_df, group_means, keys[start:])
    overall_mean_expr = f"double({literal(group_totals.observed['mean'])})"
    return project(
        scored_df,
        *df.columns,
        prediction=f"coalesce({', '.join(mean_cols)}, {overall_mean_expr})",
    )


def predict_mean_offsets(
    train_df: DataFrame,
    df: DataFrame,
    row_key: str,
    column_key: str,
    target_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`: the training mean per `column_key` plus the mean residual from those means per `row_key`."""
    column_totals = _aggregate_group_totals(train_df, [column_key], target_col)
    column_means = column_totals.subset(
        lambda totals_df: project(totals_df, column_key, _column_mean="total / n")
    )
    offsets_df = aggregate(
        lookup_join(train_df, column_means, [column_key]),
        [row_key],
        _row_offset=f"avg({quote(target_col)} - _column_mean)",
    )
    joined_df = lookup_join(
        lookup_join(df, column_means, [column_key]), materialize(offsets_df), [row_key]
    )
    prediction_expr = f"coalesce(_column_mean, {literal(column_totals.observed['mean'])}) + coalesce(_row_offset, 0)"
    return with_columns(joined_df, **{output_col: prediction_expr}).drop(
        "_column_mean", "_row_offset"
    )


def _aggregate_group_totals(
    train_df: DataFrame, keys: Sequence[str], target_col: str
) -> Sized:
    return materialize(
        aggregate(train_df, keys, n="count(*)", total=f"sum({quote(target_col)})"),
        mean="sum(total) / sum(n)",
    )
