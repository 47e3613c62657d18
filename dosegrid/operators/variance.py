"""One-way analysis of variance (ANOVA) across any number of strata.

Rows are first aggregated into *cells*, one per stratum and category, with `n`, `mean`, `sum_squares`,
`min_value` and `max_value`. All statistics derive from the cells, so a stratum's rows are never collected.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from dosegrid.functions.missing import to_double_or_null
from dosegrid.functions.sql import aggregate, with_columns, project, quote
from dosegrid.functions.statistics import f_upper_tail
from dosegrid.operators.categories import unpivot_categories
from dosegrid.operators.columns import pad_with_null_rows
from dosegrid.operators.filters import drop_missing
from dosegrid.plans import limits
from dosegrid.plans.joins import lookup_join
from dosegrid.plans.quantiles import MEDIAN, describe_groups
from dosegrid.plans.scratch import checkpoint
from dosegrid.plans.sized import Sized, materialize
from dosegrid.plans.windows import (
    order_by_statistic,
    rank_within_groups,
    with_running_aggregates,
    top_per_group,
    with_group_aggregates,
)


@dataclass(frozen=True)
class SupportThresholds:
    """Minimum sample sizes for a comparison. The thresholds are applied in field order."""

    min_total: int = 2000
    min_per_category: int = 50
    min_categories: int = 2


def moment_aggregates(value: str) -> dict[str, str]:
    """Return the aggregate expressions for a cell's statistics. Assumes `value` is never missing."""
    numeric_value = to_double_or_null(value)
    return {
        "n": "count(*)",
        "mean": f"avg({numeric_value})",
        "sum_squares": f"count(*) * var_pop({numeric_value})",
        "min_value": f"min({numeric_value})",
        "max_value": f"max({numeric_value})",
    }


def cell_moments(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Aggregate rows into cells, skipping rows with a missing key or `value`. Supports streaming input."""
    return aggregate(drop_missing(df, [*keys, value]), keys, **moment_aggregates(value))


def filter_supported_cells(
    cells: Sized, strata: Sequence[str], thresholds: SupportThresholds
) -> Sized:
    """Keep the cells that meet `thresholds` and add `n_used`, the retained row count of their stratum."""
    has_min_rows = f"n >= {int(thresholds.min_per_category)}"
    total_exprs = {
        "_total": "sum(n)",
        "_kept": f"count_if({has_min_rows})",
        "n_used": f"sum(IF({has_min_rows}, n, 0))",
    }
    cells_with_totals = with_group_aggregates(cells, strata, **total_exprs)
    is_supported = f"_total >= {int(thresholds.min_total)} AND {has_min_rows} AND _kept >= {int(thresholds.min_categories)}"
    return cells_with_totals.then(
        lambda df: df.filter(is_supported).drop("_total", "_kept")
    )


def analyse_variance(
    cells: Sized, strata: Sequence[str], /, **aggregates: str
) -> Sized:
    """Compute `n`, `k_categories`, `eta2`, `f_stat`, `p_value` and any extra cell `aggregates` per stratum.

    Constant data is detected by its range, because a sum of squares is rarely exactly zero. A constant
    stratum gets null for all three statistics; if values are only constant within categories, F is
    infinite and p is 0.
    """

    def compute_anova(cells_df: DataFrame) -> DataFrame:
        sums_df = aggregate(
            cells_df,
            strata,
            n="sum(n)",
            k_categories="count(*)",
            _between="IF(count(*) = 1, 0, sum(n * pow(mean - _sum / _count, 2)))",
            _within="IF(min(min_value) = max(max_value), NULL, sum(IF(min_value = max_value, 0, sum_squares)))",
            **aggregates,
        )
        f_ratio = (
            "try_divide(_between * (n - k_categories), _within * (k_categories - 1))"
        )
        f_stat_df = with_columns(
            sums_df,
            f_stat=f"IF(_within = 0 AND n > k_categories, double('inf'), {f_ratio})",
        )
        p_value = f_upper_tail("f_stat", "(k_categories - 1)", "(n - k_categories)")
        eta2 = "try_divide(_between, _between + _within)"
        return with_columns(f_stat_df, p_value=p_value, eta2=eta2).drop(
            "_between", "_within"
        )

    return with_group_aggregates(
        cells, strata, _sum="sum(n * mean)", _count="sum(n)"
    ).then(compute_anova)


def with_q_values(tests: Sized) -> DataFrame:
    """Add `q_value`, the FDR-adjusted `p_value` (Benjamini and Hochberg, 1995), to materialized test results.

    It is a running minimum in descending p-value order. Tests with a null p-value are excluded from
    the test count and get a null q-value.
    """
    valid_tests = materialize(tests.frame.filter("p_value IS NOT NULL"))
    ranked_df = rank_within_groups(valid_tests, [], [desc("p_value")], "_place").frame
    sliced_df = checkpoint(
        with_columns(
            ranked_df, _slice=f"_place DIV {limits.task_rows(ranked_df.sparkSession)}"
        )
    )
    adjusted_p = (
        f"p_value * {valid_tests.max_rows} / ({valid_tests.max_rows} + 1 - _place)"
    )
    q_values_df = with_running_aggregates(
        sliced_df, ["_slice"], "_place", "min", q_value=adjusted_p
    ).drop("_slice", "_place")
    return q_values_df.unionByName(
        tests.frame.filter("p_value IS NULL"), allowMissingColumns=True
    )


def anova_oneway(df: DataFrame, stratum: str, category: str, value: str) -> DataFrame:
    """Run a one-way ANOVA of `value` by `category` for each stratum with enough degrees of freedom."""
    anova_df = analyse_variance(
        materialize(cell_moments(df, [stratum, category], value)), [stratum]
    ).frame
    testable_df = anova_df.filter("k_categories >= 2 AND n > k_categories")
    return project(
        testable_df, stratum, "n", "k_categories", "f_stat", "p_value", "eta2"
    )


def eta_squared(df: DataFrame, features: Sequence[str], value: str) -> DataFrame:
    """Rank features by the proportion of variance in `value` that each explains on its own."""
    unpivoted_df = unpivot_categories(df, features, [value], name="feature")
    anova_df = analyse_variance(
        materialize(cell_moments(unpivoted_df, ["feature", "category"], value)),
        ["feature"],
    ).frame
    all_features_df = aggregate(
        pad_with_null_rows(anova_df, "feature", features),
        ["feature"],
        n="coalesce(max(n), 0)",
        k_categories="coalesce(max(k_categories), 0)",
        eta2="max(eta2)",
    )
    return top_per_group(
        all_features_df,
        [],
        [order_by_statistic("eta2", descending=True), "feature"],
        len(features),
    )


def median_extremes(category: str) -> dict[str, str]:
    """Return aggregates for the lowest and highest cell `median`, their range and their categories.

    Ties resolve to the smallest category.
    """
    category_col = quote(category)
    return {
        "lowest_median": "min(median)",
        "highest_median": "max(median)",
        "median_range": "max(median) - min(median)",
        "lowest_median_cat": f"min_by({category_col}, struct(median, {category_col}))",
        "highest_median_cat": f"min_by({category_col}, struct(-median, {category_col}))",
    }


def median_spread(
    df: DataFrame,
    stratum: str,
    category: str,
    value: str,
    thresholds: SupportThresholds,
) -> DataFrame:
    """Return each stratum's categories with the lowest and highest median, and the range between those medians."""
    cells = describe_groups(
        drop_missing(df, [value]), [stratum, category], value, MEDIAN
    )
    supported_df = filter_supported_cells(cells, [stratum], thresholds).frame
    return aggregate(
        supported_df, [stratum], k_categories="count(*)", **median_extremes(category)
    )


def keep_supported_groups(
    df: DataFrame, stratum: str, category: str, thresholds: SupportThresholds
) -> DataFrame:
    """Keep rows whose group meets `thresholds`, adding the retained row counts of their category and stratum."""
    keys = [stratum, category]
    cells = filter_supported_cells(
        materialize(aggregate(drop_missing(df, keys), keys, n="count(*)")),
        [stratum],
        thresholds,
    )
    return lookup_join(
        df,
        cells.then(lambda cells_df: cells_df.withColumnRenamed("n", "n_category")),
        keys,
        "inner",
    )
