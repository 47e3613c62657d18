"""Histograms and box plot statistics for numeric features before and after imputation and scaling."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dosegrid.functions.sql import aggregate, project
from dosegrid.operators.boxes import QUARTILES, BOX_COLUMNS, whisker_aggregates
from dosegrid.operators.distributions import histogram
from dosegrid.operators.profile import unpivot_numeric_columns
from dosegrid.operators.scaling import (
    ScalingParamsByColumn,
    describe_for_scaling,
    collect_scaling_params,
)
from dosegrid.plans.joins import lookup_join
from dosegrid.plans.quantiles import interpolate
from dosegrid.plans.sized import Sized, materialize

_FEATURE_KEYS = ["feature"]
_PANEL_KEYS = ["feature", "stage"]
_ROUNDING_FUNCTIONS = ("floor", "ceil")


@dataclass(frozen=True)
class ScalingReport:
    """Compares each feature at two stages: `original` (missing values excluded) and `scaled` (missing values imputed).

    Imputation only adds copies of the median and scaling preserves order. One set of statistics on the
    original values therefore covers the fit and both stages, and each plot needs only one more scan.
    """

    columns: Sequence[str]
    numbers: DataFrame
    described: Sized

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "ScalingReport":
        """Build a report for the numeric `columns` of the data that scaling is fitted on."""
        unpivoted_df = unpivot_numeric_columns(df, columns, "feature")
        interpolation_bounds = {
            f"_{name}_{rounding}": _position_before_imputation(
                f"{rounding}({_imputed_position(fraction)})"
            )
            for name, fraction in QUARTILES.items()
            for rounding in _ROUNDING_FUNCTIONS
        }
        return cls(
            columns,
            unpivoted_df,
            materialize(
                describe_for_scaling(unpivoted_df, QUARTILES | interpolation_bounds)
            ),
        )

    def scalings(self) -> ScalingParamsByColumn:
        """Return the report's scaling parameters, which match the result of `fit_scaling_params`."""
        return collect_scaling_params(self.described.frame, self.columns)

    def histograms(self, bins: int = 30) -> DataFrame:
        """Compute both stages' histograms. The `scaled` one has scaled edges and imputed values in the median's bin."""
        original_df = histogram(
            self.numbers, _FEATURE_KEYS, "value", bins, ranges=self.described
        )
        params = self.described.subset(
            lambda df: project(
                df, "feature", "median", "center", "scale", gaps="n_rows - n"
            )
        )
        contains_median = (
            f"bin_low <= median AND (median < bin_high OR bin_no = {bins - 1})"
        )
        stack_expr = f"""stack(2,
            'original', bin_no, bin_low, bin_high, n,
            'scaled', bin_no, {_scaled_expr("bin_low")}, {_scaled_expr("bin_high")}, n + IF({contains_median}, gaps, 0)
        ) AS (stage, bin_no, bin_low, bin_high, n)"""
        return lookup_join(original_df, params, _FEATURE_KEYS, "inner").selectExpr(
            "feature", stack_expr
        )

    def box_stats(self) -> DataFrame:
        """Compute quartiles, whiskers and outliers for both stages."""
        scaled_quartiles = ", ".join(
            _scaled_expr(
                interpolate(
                    *(f"_{name}_{rounding}" for rounding in _ROUNDING_FUNCTIONS),
                    f"({_imputed_position(fraction)} % 1)",
                )
            )
            for name, fraction in QUARTILES.items()
        )
        stack_expr = f"""stack(2,
            'original', NULL, 0d, 1d, q1, median, q3,
            'scaled', median, center, scale, {scaled_quartiles}
        ) AS (stage, fill_value, center, scale, q1, median, q3)"""
        joined_df = lookup_join(
            self.numbers,
            materialize(self.described.frame.selectExpr("feature", stack_expr)),
            _FEATURE_KEYS,
            "inner",
        )
        value = _scaled_expr("coalesce(value, fill_value)")
        quartile_exprs = {name: f"max({name})" for name in QUARTILES}
        box_stats_df = aggregate(
            joined_df,
            _PANEL_KEYS,
            n=f"count({value})",
            **quartile_exprs,
            **whisker_aggregates(value),
        )
        return project(box_stats_df, *_PANEL_KEYS, *BOX_COLUMNS)

    def panels(self, bins: int = 30) -> DataFrame:
        """Return one row per feature and stage, with its box plot statistics and histogram `bin_counts`."""
        counts_df = aggregate(
            self.histograms(bins),
            _PANEL_KEYS,
            bin_counts="sort_array(collect_list(struct(bin_no, n))).n",
        )
        return self.box_stats().join(counts_df, _PANEL_KEYS)


def _scaled_expr(value: str) -> str:
    return f"(({value} - center) / scale)"


def _imputed_position(fraction: float) -> str:
    return f"({fraction}d * (n_rows - 1))"


def _position_before_imputation(rank: str) -> str:
    """Map a rank in the imputed column to the corresponding position among the original values."""
    median_position = "((n - 1) / 2)"
    return f"least({rank}, {median_position}) + greatest(0, {rank} - {median_position} - (n_rows - n))"
