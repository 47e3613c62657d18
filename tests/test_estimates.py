"""Check that approximate results stay within their stated error bounds."""

import math

import numpy as np
import pandas as pd

from dosegrid.operators.sketches import estimate_distinct, estimate_quantiles
from dosegrid.queries import estimates
from dosegrid.screen import MODEL_FEATURES
from tests.comparison import collect_rows


def assert_rank_within(
    values: pd.Series, estimate: float, quantile: float, rank_error: float
) -> None:
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def test_percentiles(spark, data_dir):
    fits = pd.read_parquet(f"{data_dir}/curve_fits.parquet")
    rows = collect_rows(estimates.approx_percentiles(spark, data_dir))
    assert len(rows) == 28
    for column, pct, n, estimate in rows:
        assert n == fits[column].count()
        if n:
            assert_rank_within(fits[column].dropna(), estimate, pct / 100, 0.001)
        else:
            assert estimate is None


def test_category_quartiles(spark, data_dir):
    responses = pd.read_parquet(f"{data_dir}/responses.parquet").dropna(
        subset="ln_ic50"
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_category_quartiles(spark, data_dir))
    }
    for feature in MODEL_FEATURES:
        for category, values in responses.ln_ic50.groupby(
            responses[feature].fillna("MISSING")
        ):
            n, *quartiles = actual.pop((feature, category))
            assert n == len(values) and quartiles == sorted(quartiles)
            for estimate, quantile in zip(quartiles, (0.25, 0.5, 0.75), strict=True):
                assert_rank_within(values, estimate, quantile, 0.005)
    assert not actual


def test_quantile_error_is_bounded_when_input_far_exceeds_sketch_size(spark):
    df = spark.range(2_000_000).selectExpr("1 AS g", "id AS y")
    estimate = estimate_quantiles(
        df, ["g"], "y", {"p30": 0.3}, rank_error=0.005
    ).first()
    assert abs(estimate.p30 - 600_000) <= 10_000


def test_distinct_counts(spark, data_dir):
    responses = pd.read_parquet(f"{data_dir}/responses.parquet")
    actual = {
        row[0]: row[1:]
        for row in collect_rows(estimates.approx_cardinality(spark, data_dir))
    }
    for cancer_type, rows in responses[["cosmic_id", "drug_id"]].groupby(
        responses.tcga_desc.fillna("MISSING")
    ):
        n_rows, *approx_counts = actual.pop(cancer_type)
        assert n_rows == len(rows)
        np.testing.assert_allclose(
            approx_counts,
            [*rows.nunique(), len(rows.dropna().drop_duplicates())],
            rtol=0.05,
        )
    assert not actual


def test_distinct_count_is_invariant_to_duplicates_and_row_order(spark):
    ids_df = spark.range(200_000)
    baseline_estimate = (
        estimate_distinct(ids_df.coalesce(1), [], {"n": ["id"]}).first().n
    )
    duplicated_estimate = (
        estimate_distinct(ids_df.union(ids_df).repartition(7), [], {"n": ["id"]})
        .first()
        .n
    )
    assert baseline_estimate == duplicated_estimate
    assert abs(baseline_estimate - 200_000) < 10_000


def test_density_curves(spark, data_dir):
    responses = pd.read_parquet(f"{data_dir}/responses.parquet").dropna(
        subset="ln_ic50"
    )
    actual = (
        estimates.approx_density_curves(spark, data_dir)
        .orderBy("point_no")
        .toArrow()
        .to_pandas()
    )
    curves = dict(list(actual.groupby("tcga_desc")))
    for cancer_type, values in responses.groupby("tcga_desc").ln_ic50:
        if values.nunique() > 1:
            curve = curves.pop(cancer_type)
            bandwidth = values.std() * len(values) ** -0.2
            points = np.linspace(values.min(), values.max(), 200)
            kernels = np.exp(
                -0.5 * ((points[:, None] - values.to_numpy()) / bandwidth) ** 2
            )
            exact = kernels.mean(axis=1) / bandwidth / math.sqrt(2 * math.pi)
            assert (curve.n == len(values)).all() and (curve.density >= 0).all()
            np.testing.assert_allclose(curve.x, points, atol=1e-12)
            np.testing.assert_allclose(curve.density, exact, atol=0.001 * exact.max())
    assert not curves
