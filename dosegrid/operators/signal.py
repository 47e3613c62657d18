"""Feature screening by within-stratum ANOVA: effect sizes, significance, and box plots of the strongest effects."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc

from dosegrid.functions.sql import with_columns, project, quote, quote_all
from dosegrid.operators.boxes import QUARTILES, BOX_COLUMNS, add_whiskers
from dosegrid.operators.categories import unpivot_categories
from dosegrid.operators.filters import drop_missing
from dosegrid.operators.values import category_label_expr
from dosegrid.operators.variance import (
    SupportThresholds,
    analyse_variance,
    median_extremes,
    moment_aggregates,
    filter_supported_cells,
    with_q_values,
)
from dosegrid.plans.joins import lookup_join
from dosegrid.plans.quantiles import (
    MEDIAN,
    Quantiles,
    describe_groups,
    describe_small_groups,
)
from dosegrid.plans.sized import Sized, materialize
from dosegrid.plans.windows import order_by_statistic, rank_within_groups, top_per_group

log = logging.getLogger(__name__)

SIGNIFICANCE = 0.001

_TEST_COLUMNS = ("n_used", "k_categories", "eta2", "p_value")
_MEDIAN_COLUMNS = ("median_range", "lowest_median_cat", "highest_median_cat")
# Effect sizes below this threshold are floating-point noise.
_MIN_EFFECT_SIZE = "1e-12"


@dataclass(frozen=True)
class DrilldownConfig:
    """Limits for drill-down plots: the number of top feature-stratum `pairs` and, for each pair, the number of
    largest `categories` with at least `min_box_rows` rows.
    """

    pairs: int = 6
    categories: int = 8
    min_box_rows: int = 1


def unpivot_features(
    df: DataFrame, strata: Sequence[str], features: Sequence[str], value_column: str
) -> DataFrame:
    """Unpivot to one row per input row and `feature`. A missing feature value drops the row for that feature only."""
    unpivoted_df = unpivot_categories(
        drop_missing(df, [*strata, value_column]),
        features,
        [*strata, value_column],
        name="feature",
    )
    return unpivoted_df.filter("category IS NOT NULL")


def feature_cells(
    unpivoted_df: DataFrame,
    stratum: str,
    value_column: str,
    support: SupportThresholds,
    quantiles: Quantiles = MEDIAN,
) -> Sized:
    """Compute moments and quantiles for each (feature, stratum, category) cell that meets the support thresholds."""
    cells = describe_groups(
        unpivoted_df,
        ["feature", stratum, "category"],
        value_column,
        quantiles,
        moments=True,
    )
    return filter_supported_cells(cells, ["feature", stratum], support)


def signal_table(cells: Sized, stratum: str) -> DataFrame:
    """Compute the effect size, p-value and range of medians per feature and stratum, ranked strongest first."""
    anova = analyse_variance(cells, ["feature", stratum], **median_extremes("category"))
    sort_order = [
        *_signal_strength_order(),
        order_by_statistic("p_value"),
        "feature",
        quote(stratum),
    ]
    ranked_df = rank_within_groups(anova, [], sort_order).frame.withColumnRenamed(
        "n", "n_used"
    )
    signal = materialize(
        project(
            ranked_df, "feature", stratum, *_TEST_COLUMNS, *_MEDIAN_COLUMNS, "rank_no"
        )
    )
    if signal.max_rows == 0:
        log.warning(
            "no %s has enough rows to compare categories; lower min_total or min_per_category",
            stratum,
        )
    return signal.frame


def within_group_signal(
    df: DataFrame,
    stratum: str,
    features: Sequence[str],
    value_column: str,
    support: SupportThresholds = SupportThresholds(),
) -> DataFrame:
    """Rank `features` by their within-stratum effect on `value_column`."""
    unpivoted_df = unpivot_features(df, [stratum], features, value_column)
    return signal_table(
        feature_cells(unpivoted_df, stratum, value_column, support), stratum
    )


def screening_cells(
    unpivoted_df: DataFrame,
    strata: Sequence[str],
    value_column: str,
    support: SupportThresholds,
) -> Sized:
    """Materialize the cells that meet the support thresholds, with `QUARTILES`. Intended for mostly small strata."""
    moment_exprs = {
        name: expr
        for name, expr in moment_aggregates(value_column).items()
        if name != "n"
    }
    cells = describe_small_groups(
        unpivoted_df,
        ["feature", *strata, "category"],
        value_column,
        QUARTILES,
        **moment_exprs,
    )
    return materialize(
        filter_supported_cells(cells, ["feature", *strata], support).frame
    )


def screening_tests(cells: Sized, strata: Sequence[str]) -> DataFrame:
    """Run one ANOVA per stratum and feature of `screening_cells`, with a `q_value` corrected for multiple testing."""
    rounded_cells = cells.subset(lambda df: with_columns(df, median="round(median, 9)"))
    anova = analyse_variance(
        rounded_cells, ["feature", *strata], **median_extremes("category")
    ).frame
    anova = materialize(
        with_columns(anova, n_used="n", eta2=f"IF(eta2 < {_MIN_EFFECT_SIZE}, 0, eta2)")
    )
    if anova.max_rows == 0:
        log.warning(
            "no stratum has enough rows to compare categories; lower min_total or min_per_category"
        )
    return project(
        with_q_values(anova),
        *strata,
        "feature",
        *_TEST_COLUMNS,
        "q_value",
        *_MEDIAN_COLUMNS,
    )


def summarize_signal(signal_df: DataFrame, /, **aggregates: str) -> DataFrame:
    """Summarize effect size and significance per feature, plus any extra `aggregates`. Strata are weighted equally."""
    agg_exprs = {
        "strata_tested": "count(*)",
        "avg_eta2": "avg(eta2)",
        "max_eta2": "max(eta2)",
        "avg_median_range": "avg(median_range)",
        "max_median_range": "max(median_range)",
        "frac_sig_p001": f"count_if(p_value < {SIGNIFICANCE}) / count(*)",
        **aggregates,
    }
    summary = describe_small_groups(
        signal_df, ["feature"], "eta2", {"median_eta2": 0.5}, **agg_exprs
    )
    sort_order = [
        order_by_statistic("max_eta2", descending=True),
        order_by_statistic("max_median_range", descending=True),
        "feature",
    ]
    count_column, avg_column, *other_columns = agg_exprs
    return rank_within_groups(summary, [], sort_order).frame.select(
        "feature", count_column, avg_column, "median_eta2", *other_columns, "rank_no"
    )


def strongest_signal_boxes(
    unpivoted_df: DataFrame,
    cells: Sized,
    strata: Sequence[str],
    value_column: str,
    drilldown: DrilldownConfig = DrilldownConfig(),
) -> DataFrame:
    """Compute box plot statistics for the largest categories of the strongest feature-stratum pairs.

    `cells` must be the materialized, support-filtered cells of `unpivoted_df`, including `QUARTILES`.
    """
    pair_keys = ["feature", *strata]
    anova_df = analyse_variance(cells, pair_keys, **median_extremes("category")).frame
    top_pairs_df = top_per_group(
        anova_df,
        [],
        [*_signal_strength_order(), *quote_all(pair_keys)],
        drilldown.pairs,
        "pair_rank",
    )
    eligible_cells_df = cells.frame.filter(f"n >= {int(drilldown.min_box_rows)}")
    selected_cells_df = lookup_join(
        eligible_cells_df,
        materialize(project(top_pairs_df, *pair_keys, "pair_rank")),
        pair_keys,
        "inner",
    )
    box_stats_df = add_whiskers(
        unpivoted_df,
        _top_k_cells(selected_cells_df, pair_keys, drilldown.categories),
        [*pair_keys, "category"],
        value_column,
    )
    return project(box_stats_df, "pair_rank", *pair_keys, "category", *BOX_COLUMNS)


def category_boxes(
    df: DataFrame,
    stratum: str,
    feature: str,
    value_column: str,
    min_per_category: int = 50,
    max_categories: int = 8,
) -> DataFrame:
    """Compute box plot statistics for the largest categories of `feature` in each stratum, ranked by median.

    Strata with fewer than two categories that meet `min_per_category` have nothing to compare and are omitted.
    """
    keys = [stratum, "category"]
    values_df = project(
        drop_missing(df, [value_column]),
        stratum,
        value_column,
        category=category_label_expr(df, feature),
    )
    cells = filter_supported_cells(
        describe_groups(values_df, keys, value_column, QUARTILES),
        [stratum],
        SupportThresholds(0, min_per_category),
    )
    box_stats_df = add_whiskers(
        values_df,
        _top_k_cells(cells.frame, [stratum], max_categories),
        keys,
        value_column,
    )
    ranked_df = top_per_group(
        box_stats_df,
        [stratum],
        [order_by_statistic("median"), "category"],
        max_categories,
    )
    return project(ranked_df, *keys, *BOX_COLUMNS, "rank_no")


def _signal_strength_order() -> list[Column]:
    return [
        order_by_statistic("eta2", descending=True),
        order_by_statistic("median_range", descending=True),
    ]


def _top_k_cells(cells_df: DataFrame, strata: Sequence[str], k: int) -> Sized:
    return materialize(
        top_per_group(cells_df, strata, [desc("n"), "category"], k, "_size_rank")
    )
