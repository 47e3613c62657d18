"""Imputation and standard scaling using statistics fitted on the training set."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dosegrid.functions.missing import is_missing, to_double_or_null
from dosegrid.functions.sql import Scalar, with_columns, literal
from dosegrid.operators.categories import most_frequent
from dosegrid.operators.profile import unpivot_numeric_columns
from dosegrid.operators.values import fill_missing
from dosegrid.plans.parallel import run_concurrently
from dosegrid.plans.quantiles import (
    RESOLUTION_FEW_GROUPS,
    MEDIAN,
    Quantiles,
    describe_groups,
)


@dataclass(frozen=True)
class ScalingParams:
    """Fitted parameters for one column: the median used for imputation, and the post-imputation mean and scale."""

    fill_value: float
    center: float
    scale: float

    def applied_to(self, value_expr: str) -> str:
        """Build a SQL expression that imputes and standardises `value_expr`."""
        return f"(coalesce({value_expr}, {literal(self.fill_value)}) - {literal(self.center)}) / {literal(self.scale)}"


ScalingParamsByColumn = Mapping[str, ScalingParams]


def describe_for_scaling(
    unpivoted_df: DataFrame, quantiles: Quantiles = MEDIAN
) -> DataFrame:
    """Compute summary statistics and the post-imputation `center` and `scale` of each non-empty `feature`.

    The scale is the population standard deviation, or 1 for a constant feature. Post-imputation
    moments are derived from the original moments, so the imputed rows are never scanned.
    """
    stats = describe_groups(
        unpivoted_df,
        ["feature"],
        "value",
        quantiles,
        moments=True,
        resolution=RESOLUTION_FEW_GROUPS,
    )
    missing_fraction = "((n_rows - n) / n_rows)"
    variance = (
        f"(sum_squares + n * {missing_fraction} * pow(median - mean, 2)) / n_rows"
    )
    return with_columns(
        stats.frame.filter("n > 0"),
        center=f"IF(min_value = max_value, median, mean + {missing_fraction} * (median - mean))",
        scale=f"IF(min_value = max_value OR {variance} = 0, 1, sqrt({variance}))",
    )


def collect_scaling_params(
    stats_df: DataFrame, columns: Sequence[str]
) -> ScalingParamsByColumn:
    """Collect the small set of parameters from `describe_for_scaling` to the driver, in the order of `columns`."""
    rows = stats_df.select("feature", "median", "center", "scale").collect()
    params_by_feature = {feature: ScalingParams(*values) for feature, *values in rows}
    return {
        column: params_by_feature[column]
        for column in columns
        if column in params_by_feature
    }


def fit_scaling_params(df: DataFrame, columns: Sequence[str]) -> ScalingParamsByColumn:
    """Fit median imputation followed by standard scaling. Columns that are entirely missing are omitted."""
    return (
        collect_scaling_params(
            describe_for_scaling(unpivot_numeric_columns(df, columns, "feature")),
            columns,
        )
        if columns
        else {}
    )


def scale_columns(
    df: DataFrame, columns: Sequence[str], scaling_params: ScalingParamsByColumn
) -> DataFrame:
    """Add `<column>_scaled` for each of `columns`; it is null for columns without fitted parameters."""
    scaled_exprs = {
        name: scaling_params[name].applied_to(to_double_or_null(name))
        for name in columns
        if name in scaling_params
    }
    return with_columns(
        df,
        **{
            f"{name}_scaled": scaled_exprs.get(name, "double(NULL)") for name in columns
        },
    )


def fit_fill_values(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> dict[str, Scalar]:
    """Compute exact medians of numeric columns and modes of categorical columns, omitting entirely missing ones."""
    scaling_params, modes = run_concurrently(
        df.sparkSession,
        lambda: fit_scaling_params(df, numeric),
        lambda: most_frequent(df, dict.fromkeys(categorical, 1)) if categorical else {},
    )
    medians = {column: params.fill_value for column, params in scaling_params.items()}
    return medians | {
        column: top_values[0] for column, top_values in modes.items() if top_values
    }


def impute(df: DataFrame, fill_values: Mapping[str, Scalar]) -> DataFrame:
    """Impute missing values and add `n_filled`, the number of values imputed in each row."""
    missing_indicators = [
        f"int({is_missing(df.schema[column])})" for column in fill_values
    ]
    return fill_missing(
        with_columns(df, n_filled=" + ".join(missing_indicators) or "0"), fill_values
    )
