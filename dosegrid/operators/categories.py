"""Profiles of categorical columns.

`count_categories` and `category_medians` scan all columns in a single pass and return a
*profile*: one row per `column_name` and `category`. The reports below read only that profile.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc

from dosegrid.functions.numbers import percent, round_half_even
from dosegrid.functions.sql import aggregate, with_columns, literal, project
from dosegrid.operators.columns import (
    unpivot_columns,
    union_labelled,
    pad_with_null_rows,
)
from dosegrid.operators.filters import filter_allowed_values
from dosegrid.operators.values import category_label_expr
from dosegrid.plans.quantiles import MEDIAN, describe_groups
from dosegrid.plans.sized import Sized, materialize
from dosegrid.plans.windows import (
    order_by_statistic,
    rank_within_groups,
    top_per_group,
    with_group_aggregates,
)

COLUMN_KEYS = ["column_name"]
CATEGORY_KEYS = ["column_name", "category"]


@dataclass(frozen=True)
class RarityThreshold:
    """A category is rare if it has fewer than `min_rows` rows or less than `min_pct` percent of all rows."""

    min_rows: int = 50
    min_pct: float = 0.5

    @property
    def condition(self) -> str:
        """SQL predicate that matches the rare categories in a profile."""
        return f"(n < {literal(self.min_rows)} OR pct < {literal(self.min_pct)})"


def unpivot_categories(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    missing_label: str | None = None,
    name: str = "column_name",
) -> DataFrame:
    """Unpivot columns of any type to long format, with their values in a string `category` column."""
    label_exprs = {
        column: category_label_expr(df, column, missing_label) for column in columns
    }
    return unpivot_columns(df, label_exprs, name, "category", id_columns)


def count_categories(
    df: DataFrame, columns: Sequence[str], missing_label: str | None = None
) -> Sized:
    """Build a profile with each category's row count `n` and percentage of all rows `pct`.

    Missing values are counted under `missing_label`. If it is None, they only count toward the total.
    """
    counts = aggregate(
        unpivot_categories(df, columns, missing_label=missing_label),
        CATEGORY_KEYS,
        n="count(*)",
    )
    materialized = materialize(counts, cells="coalesce(sum(n), 0)")
    pct_expr = percent("n", literal(materialized.observed["cells"] // len(columns)))
    return materialized.then(
        lambda counts_df: with_columns(
            counts_df.filter("category IS NOT NULL"), pct=pct_expr
        )
    )


def category_medians(
    df: DataFrame, columns: Sequence[str], value_column: str, missing_label: str
) -> Sized:
    """Build a profile that also includes each category's exact `median` of `value_column`."""
    stats = describe_groups(
        unpivot_categories(df, columns, [value_column], missing_label),
        CATEGORY_KEYS,
        value_column,
        MEDIAN,
    )
    with_totals = with_group_aggregates(stats, COLUMN_KEYS, _total="sum(n_rows)")
    return with_totals.then(
        lambda stats_df: project(
            stats_df,
            *CATEGORY_KEYS,
            "median",
            n="n_rows",
            pct=percent("n_rows", "_total"),
        )
    )


def value_counts(profile: Sized) -> DataFrame:
    """Return every category, ranked by frequency within its column."""
    return rank_within_groups(
        profile, COLUMN_KEYS, _frequency_sort_order()
    ).frame.select(*CATEGORY_KEYS, "n", "pct", "rank_no")


def top_categories(profile: Sized, k: int = 15) -> DataFrame:
    """Return each column's `k` most frequent categories, along with its cardinality."""
    top_df = top_per_group(
        with_group_aggregates(profile, COLUMN_KEYS, n_categories="count(*)").frame,
        COLUMN_KEYS,
        _frequency_sort_order(),
        k,
    )
    return top_df.select("column_name", "rank_no", "category", "n", "n_categories")


def rarest_categories(profile: Sized, k: int = 10) -> DataFrame:
    """Return each column's `k` least frequent categories, ranked among all of its categories."""
    with_cardinality = with_group_aggregates(
        profile, COLUMN_KEYS, _categories="count(*)"
    ).frame
    rarest_df = top_per_group(
        with_cardinality, COLUMN_KEYS, ["n", desc("category")], k, "_from_end"
    )
    return project(
        rarest_df,
        *CATEGORY_KEYS,
        "n",
        pct=round_half_even("pct", 3),
        rank_no="_categories - _from_end + 1",
    )


def rare_categories(
    profile: Sized, threshold: RarityThreshold = RarityThreshold()
) -> DataFrame:
    """Return the categories below `threshold`, whose samples are too small to be reliable."""
    return profile.frame.filter(threshold.condition).select(*CATEGORY_KEYS, "n", "pct")


def categorical_overview(
    profile: Sized,
    columns: Sequence[str],
    threshold: RarityThreshold = RarityThreshold(),
) -> DataFrame:
    """Summarize each column's cardinality and the share of its rows in rare categories."""
    rare_rows_expr = f"sum(IF({threshold.condition}, n, 0))"
    agg_exprs = {
        "n_categories": "count(category)",
        "rare_categories": f"count_if({threshold.condition})",
        "rare_rows": rare_rows_expr,
        "rare_rows_pct": percent(rare_rows_expr, "sum(n)"),
    }
    overview = aggregate(
        pad_with_null_rows(profile.frame, "column_name", columns),
        COLUMN_KEYS,
        **agg_exprs,
    )
    return top_per_group(
        overview, [], [desc("n_categories"), "column_name"], len(columns)
    )


def rank_categories_by_median(
    medians: Sized, threshold: RarityThreshold = RarityThreshold()
) -> DataFrame:
    """Rank the categories of each column by median, including their row counts and an `is_rare` flag."""
    ranked_df = with_columns(
        rank_within_groups(
            medians, COLUMN_KEYS, [order_by_statistic("median"), "category"]
        ).frame,
        is_rare=threshold.condition,
    )
    return ranked_df.select(*CATEGORY_KEYS, "n", "pct", "is_rare", "median", "rank_no")


def extreme_categories(
    medians: Sized, k: int, sides: tuple[str, str] = ("lowest", "highest")
) -> DataFrame:
    """Return each column's bottom `k` and top `k` categories by median. The two sets may overlap."""
    non_null_df = materialize(medians.frame.filter("median IS NOT NULL")).frame
    sort_orders = [order_by_statistic("median"), "category"], [
        order_by_statistic("median", descending=True),
        desc("category"),
    ]
    extremes = {
        side: top_per_group(non_null_df, COLUMN_KEYS, order, k)
        for side, order in zip(sides, sort_orders, strict=True)
    }
    return union_labelled(extremes, "side").select(
        "column_name", "side", "rank_no", "category", "median", "n", "pct"
    )


def most_frequent(
    df: DataFrame, k_by_column: Mapping[str, int]
) -> dict[str, list[str]]:
    """Collect each column's top-k labels by frequency, breaking ties by ascending label."""
    labels = unpivot_categories(df, list(k_by_column)).filter("category IS NOT NULL")
    counts = aggregate(labels, CATEGORY_KEYS, n="count(*)")
    top_rows = top_per_group(
        counts, COLUMN_KEYS, _frequency_sort_order(), max(k_by_column.values())
    ).collect()
    sorted_rows = sorted(top_rows, key=lambda row: row.rank_no)
    return {
        name: [row.category for row in sorted_rows if row.column_name == name][:k]
        for name, k in k_by_column.items()
    }


def keep_top_categories(df: DataFrame, k_by_column: Mapping[str, int]) -> DataFrame:
    """Keep rows with a top-k value in every listed column. Frequencies are computed before filtering."""
    return filter_allowed_values(df, most_frequent(df, k_by_column))


def _frequency_sort_order() -> list[Column | str]:
    return [desc("n"), "category"]
