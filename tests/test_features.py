"""Tests for train/test splitting, imputation, scaling and encoding."""

import hashlib
import math

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.linalg import SparseVector
from pyspark.ml.regression import LinearRegression

from dosegrid.operators import scaling, splitting
from dosegrid.operators.encoding import Codebook
from dosegrid.operators.ml_stages import FeaturePreparer
from dosegrid.operators.preparation import Preparation
from dosegrid.sources.outputs import get_latest_run, new_run
from tests.comparison import assert_same_rows, collect_rows


def sort_by_hash(keys, seed: int = 42) -> list[int]:
    return sorted(keys, key=lambda key: hashlib.md5(f"{seed}:{key}".encode()).digest())


def get_holdout_ids(df, **split_kwargs) -> set[int]:
    return {
        key
        for (key,) in collect_rows(
            splitting.get_test_rows(splitting.split_rows(df, "id", **split_kwargs))
        )
    }


@pytest.mark.parametrize(
    ("n_rows", "n_test"), [(0, 0), (1, 1), (11, 3), (15, 3), (20_001, 4001)]
)
def test_split_holds_out_exactly_the_smallest_hashes(spark, n_rows, n_test):
    assert get_holdout_ids(spark.range(n_rows).repartition(3)) == set(
        sort_by_hash(range(n_rows))[:n_test]
    )


@pytest.mark.parametrize("lopsided", [slice(0, 1000), slice(-1000, None)])
def test_split_is_exact_with_skewed_hashes(table, lopsided):
    keys = sort_by_hash(range(50_000))[lopsided]
    assert get_holdout_ids(table("id bigint", [(key,) for key in keys])) == set(
        keys[:200]
    )


def test_split_is_exact_when_cutoff_search_needs_multiple_scans(spark, monkeypatch):
    monkeypatch.setattr(splitting, "_MAX_PREFIXES", 32)
    assert get_holdout_ids(spark.range(30_000), test_share=0.1, seed=7) == set(
        sort_by_hash(range(30_000), 7)[:3000]
    )


def test_split_rejects_duplicate_keys(table):
    with pytest.raises(ValueError, match="unique"):
        get_holdout_ids(table("id bigint", [(1,)] * 10))


def test_labels_are_encoded_in_code_point_order_with_nulls_as_a_category(
    table, either_plan
):
    df = table(
        "c string",
        [("b",), ("a",), (None,), ("UNKNOWN",), ("\U0001f9ec",), ("～",)] * 3,
    )
    codes = {"UNKNOWN": 0, None: 0, "a": 1, "b": 2, "～": 3, "\U0001f9ec": 4}
    assert_same_rows(
        Codebook.fit(df, ["c"], "UNKNOWN").encode(df), list(codes.items()) * 3
    )


def test_numbers_are_encoded_in_numeric_order_with_sentinel_for_unseen_values(
    spark, table, tmp_path
):
    with new_run(spark, str(tmp_path)) as run:
        Codebook.fit(
            table("i int, d double", [(10, 1e-7), (2, 0.1 + 0.2), (None, math.nan)]),
            ["i", "d"],
        ).save(run)
    new_df = table(
        "i int, d double", [(2, 1e-7), (10, 0.1 + 0.2), (7, 0.3), (None, math.nan)]
    )
    encoded_df = Codebook.load(get_latest_run(spark, str(tmp_path))).encode(new_df)
    assert collect_rows(encoded_df.select("i_enc", "d_enc")) == [
        (0, 0),
        (1, 1),
        (-1, -1),
        (-1, -1),
    ]


def test_scaling_is_fitted_after_imputation(table):
    observed_rows = [(x, 0.1, None) for x in (1, 2, 3, 4)]
    df = table(
        "x double, same double, none double", [*observed_rows, (math.nan, None, None)]
    )
    params = scaling.fit_scaling_params(df, df.columns)
    assert params == {
        "x": scaling.ScalingParams(2.5, 2.5, 1.0),
        "same": scaling.ScalingParams(0.1, 0.1, 1.0),
    }
    scaled_df = scaling.scale_columns(df, df.columns, params).drop(*df.columns)
    assert collect_rows(scaled_df) == [
        (x, 0.0, None) for x in (-1.5, -0.5, 0.5, 1.5, 0.0)
    ]


def test_mode_ignores_nulls_and_breaks_ties_by_smallest_value(table):
    df = table(
        "c string, none string",
        [(text, None) for text in ("b", "a", "b", "a", None, None, None)],
    )
    assert scaling.fit_fill_values(df, [], ["c", "none"]) == {"c": "a"}


def test_preparation_imputes_scales_and_one_hot_encodes_known_categories(
    spark, table, either_plan, tmp_path
):
    schema = "c string, x double, flag boolean, none string"
    train_df = table(
        schema,
        [
            ("B", 1, True, None),
            ("", 3, True, None),
            ("b", 1, False, None),
            ("b", 3, None, None),
        ],
    )
    with new_run(spark, str(tmp_path)) as run:
        Preparation.fit(train_df).save(run)
    fitted = Preparation.load(get_latest_run(spark, str(tmp_path)))
    assert_same_rows(
        fitted.feature_names().select("slot", "feature_name"),
        enumerate(["x", "c_", "c_B", "c_b"]),
    )

    new_df = table(
        schema, [("", 4, True, "new"), ("z", None, True, None), (None, 0, True, None)]
    )
    assert_same_rows(
        fitted.with_vectors(fitted.transform(new_df, ["c"])).collect(),
        [
            ("", 2.0, [1], 0, SparseVector(4, {0: 2, 1: 1})),
            ("z", 0.0, [], 1, SparseVector(4, {0: 0})),
            (None, -2.0, [3], 0, SparseVector(4, {0: -2, 3: 1})),
        ],
    )


@pytest.mark.parametrize(
    ("schema", "row", "n_slots"),
    [("x double", (1.0,), 1), ("c string", ("a",), 1), ("c string", (None,), 0)],
)
def test_preparation_handles_numeric_only_or_categorical_only_input(
    table, schema, row, n_slots
):
    df = table(schema, [row])
    fitted = Preparation.fit(df)
    assert fitted.n_slots == fitted.feature_names().count() == n_slots
    assert (
        fitted.with_vectors(fitted.transform(df, [])).first().features.size == n_slots
    )


def test_feature_preparer_works_as_mllib_pipeline_stage(table):
    df = table(
        "c string, x double, y double",
        [("a", 1, 2), ("a", 3, 6), ("b", 1, 12), (None, None, 2)],
    )
    stages = [
        FeaturePreparer(["c", "x"]),
        LinearRegression(labelCol="y", regParam=1e-9),
    ]
    predictions_df = Pipeline(stages=stages).fit(df).transform(df)
    assert predictions_df.columns == ["c", "x", "y", "features", "prediction"]
    assert all(
        row.prediction == pytest.approx(row.y) for row in predictions_df.collect()
    )


def test_holdout_rows_do_not_leak_into_fitted_state(spark):
    df = splitting.split_rows(
        spark.range(50).selectExpr("id", "double(id % 7) AS x", "string(id % 3) AS c"),
        "id",
    )
    altered_df = df.selectExpr(
        "id", "IF(split = 'test', 1e6, x) AS x", "IF(split = 'test', 'leak', c) AS c"
    )
    before_df, after_df = (
        Preparation.fit(splitting.training_rows(split_df).drop("id")).feature_names()
        for split_df in (df, splitting.split_rows(altered_df, "id"))
    )
    assert_same_rows(after_df, collect_rows(before_df))
