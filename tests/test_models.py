"""Tests that validate models against exact NumPy least-squares solutions and check their holdout accuracy."""

import hashlib
import math
from concurrent.futures import ThreadPoolExecutor
from itertools import product
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from dosegrid.jobs import modelling as jobs
from dosegrid.models.additive import fit_additive
from dosegrid.models.clusters import cluster_profiles
from dosegrid.models.effects import EffectsModel
from dosegrid.models.factorization import FactorModel, fit_factors
from dosegrid.models.importance import permutation_importance
from dosegrid.models.interactions import add_interactions
from dosegrid.models.linear import fit_linear, build_training_cells
from dosegrid.plans import limits
from dosegrid.plans.settings import default_settings
from dosegrid.queries import modelling
from dosegrid.queries.shared_sql import IS_CLEAN, SPLIT
from dosegrid.screen import CELL_LINE_FEATURES, MODEL_FEATURES
from dosegrid.sources.outputs import get_latest_run
from dosegrid.sources.tables import table_location
from tests.comparison import assert_same_rows, collect_rows, run_sql


def read_split_rows(data_dir: str, condition: str) -> pd.DataFrame:
    return run_sql(
        f"FROM {SPLIT} WHERE ln_ic50 NOTNULL AND {condition}", data_dir
    ).to_pandas()


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def rmse(errors) -> float:
    return math.sqrt(np.mean(np.square(errors)))


def least_squares_rmse(pdf: pd.DataFrame, features) -> float:
    design = pd.get_dummies(pdf[list(features)].fillna("UNKNOWN").astype(str)).to_numpy(
        float
    )
    weights = np.linalg.pinv(design.T @ design, 1e-10, hermitian=True) @ (
        design.T @ pdf.ln_ic50
    )
    return rmse(design @ weights - pdf.ln_ic50)


def test_linear_model_matches_least_squares_rmse(spark, data_dir, tmp_path):
    predictions = to_pandas(
        jobs.train_response_model(
            spark, table_location(data_dir, "responses"), str(tmp_path)
        )
    )
    pdf = read_split_rows(data_dir, IS_CLEAN).merge(
        predictions[["row_no", "split", "prediction"]], how="outer"
    )
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    assert len(pdf) == len(predictions) and np.isfinite(pdf.prediction).all()
    assert rmse(train.prediction - train.ln_ic50) == pytest.approx(
        least_squares_rmse(train, MODEL_FEATURES), rel=1e-3
    )

    run = get_latest_run(spark, str(tmp_path))
    assert run.figures["test_errors"]["rmse"] == pytest.approx(
        rmse(test.prediction - test.ln_ic50)
    )
    assert run.read("test_errors").count() == test.tcga_desc.nunique() + 1


def test_interaction_model_outperforms_linear_model_and_pathway_means(
    spark, sample_dir
):
    pdf = read_split_rows(sample_dir, IS_CLEAN).set_index("row_no")
    for name in ("linear", "nonlinear"):
        predictions = getattr(modelling, f"{name}_response_model")(spark, sample_dir)
        pdf[name] = to_pandas(predictions).set_index("row_no").prediction
    pdf[list(MODEL_FEATURES)] = pdf[list(MODEL_FEATURES)].fillna("UNKNOWN")
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    pathway_means = test.pathway.map(train.groupby("pathway").ln_ic50.mean())
    assert rmse(test.nonlinear - test.ln_ic50) < rmse(test.linear - test.ln_ic50)
    assert rmse(test.linear - test.ln_ic50) < 0.9 * rmse(pathway_means - test.ln_ic50)
    assert pdf.groupby(list(MODEL_FEATURES)).nonlinear.nunique().max() == 1


def test_detects_pure_interaction_and_ignores_unseen_categories(spark, table):
    df = spark.range(4000).selectExpr(
        "id % 2 AS a", "id DIV 2 % 2 AS b", "id % 5 AS c", "double(a = b) + 3 AS y"
    )
    cells = build_training_cells(df, ["a", "b", "c"], "y", "UNKNOWN")
    model = add_interactions(fit_linear(cells, ["a", "b", "c"], "UNKNOWN"), cells)
    assert model.terms[3:] == [("a", "b")]
    predictions = model.predict(
        table("a bigint, b bigint, c bigint", [(0, 0, 1), (0, 1, 1), (8, None, 9)])
    )
    assert [row.prediction for row in predictions.collect()] == pytest.approx(
        [4, 3, 3.5], abs=0.01
    )


def test_linear_model_fits_above_direct_solver_limit(spark):
    df = spark.range(20_000).selectExpr(
        "id % 5000 AS a", "id % 3 AS b", "double(a % 7 + 2 * b) AS y"
    )
    model = fit_linear(
        build_training_cells(df, ["a", "b"], "y", "UNKNOWN"), ["a", "b"], "UNKNOWN"
    )
    assert model.predict(df).selectExpr("max(abs(prediction - y))").first()[0] < 0.1


def test_weights_are_independent_of_size_limits(spark):
    features = spark.range(3000).selectExpr(
        "id", "int(sqrt(id) / 9) AS a", "a DIV 2 AS nested_in", "id % 3 AS b"
    )
    df = features.selectExpr("*", "a + 2 * b + sin(id) AS y")

    def fit_weights() -> dict:
        model = fit_linear(
            build_training_cells(df, ["a", "nested_in", "b"], "y", ""),
            ["a", "nested_in", "b"],
            "",
        )
        return {
            (term, category): weight
            for term, category, _, weight in collect_rows(model.weights.frame)
        }

    expected = fit_weights()
    with default_settings(
        spark,
        {limits.DENSE_WEIGHTS: "4", limits.TASK_ROWS: "8", limits.BROADCAST_BYTES: "0"},
    ):
        assert fit_weights() == pytest.approx(expected, abs=1e-7)


def test_model_query_results_are_independent_of_size_limits(spark, awkward_dir):
    names = (
        "linear_response_model",
        "nonlinear_response_model",
        "feature_ablation",
        "feature_importance",
    )

    def run_queries() -> list[pd.DataFrame]:
        with ThreadPoolExecutor(len(names)) as pool:
            results = pool.map(
                lambda name: to_pandas(getattr(modelling, name)(spark, awkward_dir)),
                names,
            )
        return [
            pdf.sort_values(list(pdf.select_dtypes(exclude=float)), ignore_index=True)
            for pdf in results
        ]

    expected_results = run_queries()
    with default_settings(
        spark,
        {
            limits.DENSE_WEIGHTS: "40",
            limits.TASK_ROWS: "500",
            limits.BROADCAST_BYTES: "8000",
        },
    ):
        for actual, expected in zip(run_queries(), expected_results, strict=True):
            pd.testing.assert_frame_equal(actual, expected, rtol=0, atol=1e-6)


def test_cross_validation_by_cell_line_matches_exact_ridge_regression(
    spark, awkward_dir, tmp_path
):
    cv_results = jobs.select_model(
        spark,
        table_location(awkward_dir, "responses"),
        str(tmp_path),
        (0.1, 1000),
        folds=3,
    )
    pdf = read_split_rows(awkward_dir, f"cosmic_id NOTNULL AND {IS_CLEAN}")
    folds = pdf.cosmic_id.map(
        lambda cosmic_id: int(hashlib.md5(b"42:%d" % cosmic_id).hexdigest()[:8], 16) % 3
    )
    design = (
        pd.get_dummies(pdf[list(MODEL_FEATURES)].fillna("UNKNOWN"))
        .assign(intercept=True)
        .to_numpy(float)
    )

    def compute_ridge_errors(penalty: float, is_train: pd.Series) -> pd.Series:
        gram = design[is_train].T @ design[is_train] + np.diag(
            [penalty] * (design.shape[1] - 1) + [0]
        )
        return (
            design @ np.linalg.solve(gram, design[is_train].T @ pdf.ln_ic50[is_train])
            - pdf.ln_ic50
        )

    expected = []
    for penalty, fold in product((0.1, 1000.0), range(3)):
        is_test = folds == fold
        errors = compute_ridge_errors(penalty, folds != fold)
        expected.append(
            (
                penalty,
                fold,
                int(sum(~is_test)),
                int(sum(is_test)),
                rmse(errors[~is_test]),
                rmse(errors[is_test]),
            )
        )
    best_penalty = min(
        (0.1, 1000.0),
        key=lambda penalty: sum(row[-1] for row in expected if row[0] == penalty),
    )
    assert_same_rows(cv_results, [(*row, row[0] == best_penalty) for row in expected])

    run = get_latest_run(spark, str(tmp_path))
    assert run.read("held_out_errors").groupBy().sum("n").first()[0] == len(pdf)
    refitted = to_pandas(
        EffectsModel.load(run).predict(spark.createDataFrame(pa.table(pdf)))
    )
    assert rmse(refitted.prediction - refitted.ln_ic50) == pytest.approx(
        rmse(compute_ridge_errors(best_penalty, folds >= 0))
    )


def test_shortlists_contain_lowest_predictions_and_outperform_baseline(
    spark, sample_dir, tmp_path
):
    # The RMSE is only meaningful on a dataset large enough for the curve fits to cover hundreds of shortlisted pairs.
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    sources = (table_location(data_dir, name) for name in ("responses", "curve_fits"))
    shortlists = to_pandas(jobs.rank_untested_drugs(spark, *sources, str(tmp_path)))
    pdf = read_split_rows(data_dir, "cosmic_id NOTNULL AND drug_id NOTNULL")
    keys = ["cosmic_id", "drug_id"]
    all_pairs = pd.MultiIndex.from_product(
        [pdf[key].unique() for key in keys], names=keys
    )
    untested = all_pairs.difference(pd.MultiIndex.from_frame(pdf[keys])).to_frame(
        index=False
    )

    run = get_latest_run(spark, str(tmp_path))
    scored = to_pandas(
        FactorModel.load(run).predict(spark.createDataFrame(pa.table(untested)))
    )
    scored["n_candidates"] = scored.groupby("cosmic_id").drug_id.transform("size")
    expected = (
        scored.sort_values(["cosmic_id", "prediction", "drug_id"])
        .groupby("cosmic_id")
        .head(15)
    )
    actual = shortlists.sort_values(["cosmic_id", "rank_no"], ignore_index=True)
    pd.testing.assert_frame_equal(
        actual[expected.columns], expected.reset_index(drop=True)
    )

    metrics = run.figures["shortlists"]
    assert (
        metrics["n_measured"] > 200
        and metrics["prediction_rmse"] < metrics["yardstick_rmse"]
    )
    measured = (
        pd.read_parquet(table_location(data_dir, "curve_fits"))
        .groupby(keys)
        .ln_ic50.mean()
    )
    np.testing.assert_allclose(
        shortlists.measured,
        measured.reindex(pd.MultiIndex.from_frame(shortlists[keys])),
    )
    baseline_scores = untested.assign(
        mean=untested.drug_id.map(pdf.groupby("drug_id").ln_ic50.mean())
    )
    baseline_shortlists = (
        baseline_scores.sort_values("mean").groupby("cosmic_id").head(15)
    )
    assert (
        shortlists.measured.mean()
        < measured.reindex(pd.MultiIndex.from_frame(baseline_shortlists[keys])).mean()
        + 0.5
    )


def test_ablation_variants_match_least_squares_rmse(spark, data_dir):
    pdf = read_split_rows(data_dir, "tcga_desc NOTNULL AND drug_id NOTNULL")
    train = pdf[pdf.split == "train"]
    actual = to_pandas(modelling.feature_ablation(spark, data_dir)).set_index("variant")
    assert sorted(actual.index) == sorted(["base", "all", *CELL_LINE_FEATURES])
    assert set(zip(actual.n_train, actual.n_test, strict=True)) == {
        (len(train), len(pdf) - len(train))
    }
    np.testing.assert_allclose(actual.gain, actual.test_rmse["base"] - actual.test_rmse)
    for variant, extra_features in {
        "base": (),
        "growth": ("growth",),
        "all": CELL_LINE_FEATURES,
    }.items():
        assert actual.train_rmse[variant] == pytest.approx(
            least_squares_rmse(train, ["tcga_desc", "drug_id", *extra_features]),
            rel=1e-3,
        )


def test_importance_equals_mean_over_all_permutations(spark):
    features = spark.range(60).selectExpr(
        "id", "id % 2 AS s", "id % 3 AS a", "id % 5 AS b"
    )
    df = features.selectExpr("s", "a", "b", "double(3 * a + b + s + id % 7) AS y")
    model: EffectsModel = fit_linear(
        build_training_cells(df, ["s", "a", "b"], "y", ""), ["s", "a", "b"], ""
    )
    scored = to_pandas(model.predict(df))
    weights = {
        (term, int(category)): weight
        for term, category, _, weight in collect_rows(model.weights.frame)
    }
    for row in permutation_importance(model, df, "s", "y").collect():
        subset = scored if row.scope == "overall" else scored[scored.s == row.s]
        contributions = np.array(
            [weights[row.feature, value] for value in subset[row.feature]]
        )
        errors = (subset.prediction - subset.y).to_numpy()
        permuted_errors = (errors - contributions)[:, None] + contributions
        assert row.mse_increase == pytest.approx(
            np.mean(permuted_errors**2) - np.mean(errors**2), abs=1e-9
        )
        assert row.rank_no == {"a": 1, "b": 2, "s": 3}[row.feature]


def test_drug_target_is_most_important_feature(spark, sample_dir):
    importance = modelling.feature_importance(spark, sample_dir)
    overall = to_pandas(importance.where("scope = 'overall'")).sort_values("rank_no")
    assert sorted(overall.feature) == sorted(MODEL_FEATURES)
    assert overall.feature.iloc[0] == "drug_target"


def test_additive_effects_have_zero_mean_residuals(spark, data_dir):
    pdf = read_split_rows(data_dir, "cosmic_id NOTNULL AND drug_id NOTNULL")
    actual = to_pandas(modelling.additive_effects(spark, data_dir))
    cell_lines, drugs = (
        actual[actual.kind == kind].set_index("entity_id") for kind in ("line", "drug")
    )
    residuals = (
        pdf.ln_ic50
        - actual.grand_mean[0]
        - pdf.cosmic_id.map(cell_lines.effect)
        - pdf.drug_id.map(drugs.effect)
    )
    assert actual.grand_mean[0] == pytest.approx(pdf.ln_ic50.mean())
    assert np.average(cell_lines.effect, weights=cell_lines.n) == pytest.approx(
        0, abs=1e-9
    )
    for key, effects in (("cosmic_id", cell_lines), ("drug_id", drugs)):
        assert effects.n.to_dict() == pdf[key].value_counts().to_dict()
        assert residuals.groupby(pdf[key]).mean().abs().max() < 1e-3


def test_additive_effects_converge_on_chain_with_disconnected_component(table):
    chain = [
        (line, drug, 2.0 * drug - line)
        for line in range(8)
        for drug in (line, line + 1)
    ]
    fit = fit_additive(
        table("line int, drug int, y double", [*chain, (50, 50, 9.0)]),
        "line",
        "drug",
        "y",
    )
    line_effects, drug_effects = (
        {key: effect for key, _, effect in collect_rows(df)}
        for df in (fit.rows, fit.columns)
    )
    assert fit.iterations <= 9
    for line, drug, y in [*chain, (50, 50, 9.0)]:
        assert fit.grand_mean + line_effects[line] + drug_effects[
            drug
        ] == pytest.approx(y, abs=0.01)


def test_matrix_completion_outperforms_baseline_and_scores_unseen_pairs(
    spark, table, sample_dir, tmp_path
):
    actual = to_pandas(
        jobs.complete_matrix(
            spark, table_location(sample_dir, "responses"), str(tmp_path)
        )
    )
    pdf = read_split_rows(sample_dir, "cosmic_id NOTNULL AND drug_id NOTNULL")
    train = pdf[pdf.split == "train"]
    drug_means = train.groupby("drug_id").ln_ic50.mean()
    line_offsets = (
        (train.ln_ic50 - train.drug_id.map(drug_means)).groupby(train.cosmic_id).mean()
    )
    baseline = actual.drug_id.map(drug_means).fillna(
        train.ln_ic50.mean()
    ) + actual.cosmic_id.map(line_offsets).fillna(0)
    assert sorted(actual.row_no) == sorted(pdf.row_no[pdf.split == "test"])
    assert rmse(actual.prediction - actual.ln_ic50) < 0.9 * rmse(
        baseline - actual.ln_ic50
    )

    run = get_latest_run(spark, str(tmp_path))
    assert run.figures["predictions"]["yardstick_rmse"] == pytest.approx(
        rmse(baseline - actual.ln_ic50)
    )
    model = FactorModel.load(run)
    assert (
        model.predict(table("cosmic_id bigint, drug_id bigint", [(-1, None)]))
        .first()
        .prediction
        == model.mean
    )


def test_factor_model_predicts_pair_mean_for_hot_pair(spark):
    grid_df = spark.range(400).selectExpr(
        "id % 20 AS line", "id DIV 20 AS drug", "double(id % 20 - id DIV 20) / 10 AS y"
    )
    hot_pair_df = spark.range(200).selectExpr(
        "3L AS line", "4L AS drug", "5d + id % 2 AS y"
    )
    model = fit_factors(
        grid_df.union(hot_pair_df), "line", "drug", "y", rank=1, iterations=1
    )
    assert model.predict(hot_pair_df).first().prediction == pytest.approx(5.5, abs=0.1)


def test_clustering_converges_and_reports_distance_to_centroid(
    spark, data_dir, tmp_path
):
    actual = to_pandas(
        jobs.cluster_cell_lines(
            spark, table_location(data_dir, "responses"), str(tmp_path)
        )
    )
    actual = actual.set_index("cosmic_id").sort_index()
    z_scores = pd.read_parquet(table_location(data_dir, "responses")).pivot_table(
        "z_score", "cosmic_id", "pathway"
    )
    profiles = z_scores.fillna(0).to_numpy()
    centroids = np.array(
        [
            profiles[actual.cluster_no == cluster_no].mean(axis=0)
            for cluster_no in range(5)
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert actual.n_pathways.tolist() == z_scores.count(axis=1).tolist()
    np.testing.assert_allclose(
        actual.distance, distances[np.arange(len(actual)), actual.cluster_no], atol=1e-9
    )
    assert (distances.argmin(axis=1) != actual.cluster_no).sum() <= math.ceil(
        len(actual) / 100
    )

    groups = to_pandas(get_latest_run(spark, str(tmp_path)).read("groups"))
    np.testing.assert_allclose(
        groups.pivot(index="cluster_no", columns="pathway", values="mean"),
        centroids,
        atol=1e-9,
    )


@pytest.mark.parametrize(("distinct", "used"), [(1, 1), (3, 3), (5, 5)])
def test_cluster_count_matches_distinct_profile_count(table, distinct, used):
    rows = [(line, "p", 1e-4 * line if line < distinct else 0.0) for line in range(300)]
    members = cluster_profiles(
        table("line int, axis string, z double", rows), "line", "axis", "z"
    ).members
    assert members.select("cluster_no").distinct().count() == used
