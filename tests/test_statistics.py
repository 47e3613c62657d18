"""Tests for summary statistics, ANOVA and chart data against hand-computed values and NumPy."""

import logging
import math

import numpy as np
import pytest

from dosegrid.operators import (
    boxes,
    categories,
    distributions,
    groups,
    profile,
    signal,
    variance,
)
from dosegrid.queries.signal import stratum_drilldown
from tests.comparison import assert_same_rows, collect_rows

THREE_GROUPS = (
    [("a", y) for y in (1, 2, 3)]
    + [("b", y) for y in (2, 3, 4)]
    + [("c", y) for y in (5, 6, 7)]
)


@pytest.fixture
def numbers(table):
    return lambda values: table("g int, y double", [(1, value) for value in values])


def test_summary_skips_nulls_and_nan(numbers):
    summary = profile.describe_distribution(
        numbers([1, 2, 3, 4, 10, None, math.nan]), "y"
    ).first()
    assert list(summary) == pytest.approx(
        [5, 2, 4, 3.535534, 1, 1.04, 1.2, 2, 3, 4, 8.8, 9.76, 10, 1.697056, 3.152]
    )


@pytest.mark.parametrize(
    ("values", "shape"),
    [
        ([0.1] * 5, (0.0, 0.0)),
        ([0.1] * 3, (0.0, None)),
        ([1, 2], (None, None)),
        ([], (None, None)),
    ],
)
def test_skewness_and_kurtosis_of_constant_and_small_samples(numbers, values, shape):
    assert profile.distribution_shape(numbers(values), ["y"]).first()[-2:] == shape


def test_rare_category_thresholds_are_exclusive(spark):
    df = spark.range(10_000).selectExpr(
        "CASE WHEN id < 49 THEN 'rare' WHEN id < 99 THEN 'just enough' END AS c"
    )
    counts_df = categories.count_categories(df, ["c"], "MISSING")
    assert_same_rows(categories.rare_categories(counts_df), [("c", "rare", 49, 0.49)])


@pytest.mark.parametrize("offset", [0, 1e9])
def test_anova_matches_hand_computed_values(table, either_plan, offset):
    df = table(
        "s int, c string, y double",
        [(1, category, y + offset) for category, y in THREE_GROUPS],
    )
    result = variance.anova_oneway(df, "s", "c", "y").first()
    assert list(result) == pytest.approx([1, 9, 3, 13, 0.006591796875, 0.8125])


def test_anova_handles_degenerate_strata(table):
    strata = {
        "all equal": [("a", 0.1)] * 3 + [("b", 0.1)] * 7,
        "each constant": [("a", 0.1)] * 3 + [("b", 0.7)] * 3,
        "one category": [("a", 1.0), ("a", 2.0)],
        "no repeats": [("a", 1.0), ("b", 2.0)],
    }
    df = table(
        "s string, c string, y double",
        [(name, *row) for name, rows in strata.items() for row in rows],
    )
    expected = [
        ("all equal", 10, 2, None, None, None),
        ("each constant", 6, 2, math.inf, 0.0, 1.0),
    ]
    assert_same_rows(variance.anova_oneway(df, "s", "c", "y"), expected)


def test_stratum_threshold_is_applied_before_category_threshold(table, caplog):
    df = table(
        "s int, f string, y double",
        [(1, *row) for row in [*THREE_GROUPS, ("d", 100), (None, 0)]],
    )
    result_df = signal.within_group_signal(
        df, "s", ["f"], "y", variance.SupportThresholds(10, 3)
    )
    assert_same_rows(
        result_df, [("f", 1, 9, 3, 0.8125, 0.006591796875, 4.0, "a", "c", 1)]
    )
    with caplog.at_level(logging.WARNING):
        empty_df = signal.within_group_signal(
            df, "s", ["f"], "y", variance.SupportThresholds(11, 3)
        )
    assert (empty_df.columns, empty_df.count()) == (result_df.columns, 0)
    assert "lower min_total" in caplog.text


def test_signal_is_ranked_across_features(table):
    df = table(
        "s int, weak int, strong string, y double",
        [(1, n % 2, *row) for n, row in enumerate(THREE_GROUPS)],
    )
    ranking_df = signal.within_group_signal(
        df, "s", ["weak", "strong"], "y", variance.SupportThresholds(1, 1)
    )
    assert_same_rows(
        ranking_df.select("feature", "rank_no"), [("strong", 1), ("weak", 2)]
    )


def test_drilldown_accepts_cancer_type_and_feature(spark, awkward_dir):
    assert stratum_drilldown(spark, awkward_dir, "AAA", "pathway").count() == 8
    assert stratum_drilldown(spark, awkward_dir, "AAA", "cna").count() == 0


@pytest.mark.parametrize(
    ("values", "box"),
    [
        ([1, 2, 3, 4, 10], (5, 2, 3, 4, 1, 4, 1)),
        ([0, 0, 0, 100], (4, 0, 0, 25, 0, 25, 1)),
        ([None], (0, None, None, None, None, None, 0)),
    ],
)
def test_whiskers_end_at_data_points_clamped_to_quartiles(numbers, values, box):
    assert boxes.box_stats(numbers(values), ["g"], "y").first()[1:] == box


@pytest.mark.parametrize(
    ("values", "bins"),
    [([n / 100 for n in range(101)], 10), ([3.0, 3.0], 2), ([-0.7, 0.1, 0.2], 9)],
)
def test_histogram_matches_numpy_at_bin_edges(numbers, values, bins):
    counts, edges = np.histogram(values, bins)
    expected = [(1, n, edges[n], edges[n + 1], counts[n]) for n in range(bins)]
    assert (
        sorted(collect_rows(distributions.histogram(numbers(values), ["g"], "y", bins)))
        == expected
    )


@pytest.mark.parametrize("outlier", [[], [4000.0]])
def test_density_matches_exact_gaussian_kde(numbers, outlier):
    values = np.append(np.random.default_rng(2).gamma(2, size=3000), outlier)
    points = np.linspace(values.min(), values.max(), 200)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-0.5 * ((points[:, None] - values) / bandwidth) ** 2)
    expected = kernels.mean(axis=1) / bandwidth / math.sqrt(2 * math.pi)
    curve = (
        distributions.density_curves(numbers(values.tolist()), ["g"], "y")
        .orderBy("point_no")
        .toArrow()
    )
    np.testing.assert_allclose(curve["x"], points, rtol=1e-14)
    np.testing.assert_allclose(curve["density"], expected, rtol=1e-9, atol=1e-30)


def test_density_is_empty_for_constant_values(numbers):
    assert distributions.density_curves(numbers([0.1] * 7), ["g"], "y").count() == 0


def test_wide_matrix_preserves_labels_differing_only_in_case(table):
    rows = [("x", "b", 1), ("x", "b", 2), ("x", "B", 5), ("y", "r", 7), ("y", "", 8)]
    df = table("r string, c string, y double", rows)
    wide_df = groups.median_matrix(df, "r", "c", "y", 5, 8).wide()
    assert wide_df.columns == ["r", " (2)", "B", "b (2)", "r (2)"]
    assert collect_rows(wide_df) == [
        ("x", None, 5.0, 1.5, None),
        ("y", 8.0, None, None, 7.0),
    ]
