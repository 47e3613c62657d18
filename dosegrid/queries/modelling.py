"""Queries that train drug response models and evaluate them on held-out measurements."""

from pyspark.sql import DataFrame, SparkSession

from dosegrid.functions.sql import aggregate, with_columns
from dosegrid.jobs import modelling
from dosegrid.models.evaluation import error_metrics, predict_group_means
from dosegrid.models.importance import compare_feature_sets, permutation_importance
from dosegrid.models.linear import fit_linear, build_training_cells
from dosegrid.operators.filters import drop_missing
from dosegrid.operators.splitting import TEST, get_test_rows, training_rows
from dosegrid.queries.shared_sql import SPLIT
from dosegrid.screen import (
    CANCER_TYPE,
    DRUG,
    CELL_LINE_FEATURES,
    MODEL_FEATURES,
    TARGET,
    UNKNOWN,
    modelling_rows,
    split_responses,
)
from dosegrid.sources.tables import read_table, read_tables

_BASE_FEATURES = (CANCER_TYPE, DRUG)


def stratified_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test errors per cancer type for a baseline that predicts the training mean by cancer type and drug."""
    split_df = _split_with_cancer_and_drug(spark, data_dir)
    predictions = predict_group_means(
        training_rows(split_df), split_df, _BASE_FEATURES, TARGET
    )
    eval_df = with_columns(
        predictions, held_out=f"IF(split = '{TEST}', {TARGET}, NULL)"
    )
    count_exprs = {"n_train": "count(*) - count(held_out)", "n_test": "count(held_out)"}
    return aggregate(
        eval_df, [CANCER_TYPE], **count_exprs, **error_metrics("held_out")
    ).filter("n_test > 0")


STRATIFIED_EVALUATION_SQL = f"""
    WITH scored AS (
        SELECT tcga_desc, split, ln_ic50, count(known) OVER (PARTITION BY tcga_desc) AS n_train,
            coalesce(avg(known) OVER (PARTITION BY tcga_desc, drug_id), avg(known) OVER (PARTITION BY drug_id),
                avg(known) OVER ()) - ln_ic50 AS miss
        FROM (SELECT *, if(split = 'train', ln_ic50, NULL) AS known FROM {SPLIT})
        WHERE tcga_desc NOTNULL AND drug_id NOTNULL AND ln_ic50 NOTNULL)
    SELECT tcga_desc, n_train, count(*) AS n_test,
        sqrt(avg(miss ^ 2)) AS rmse, avg(abs(miss)) AS mae, avg(miss) AS bias,
        if(min(ln_ic50) = max(ln_ic50), NULL, 1 - avg(miss ^ 2) / var_pop(ln_ic50)) AS r2
    FROM scored WHERE split = 'test' GROUP BY 1, 2"""


def linear_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear model on the eight categorical features and score every cleaned measurement."""
    return modelling.train_response_model(
        spark, read_table(spark, data_dir, "responses")
    ).drop(CANCER_TYPE)


def nonlinear_response_model(
    spark: SparkSession, data_dir: str, interactions: int = 3
) -> DataFrame:
    """Train a model with pairwise feature `interactions` and score every cleaned measurement."""
    responses = read_table(spark, data_dir, "responses")
    return modelling.train_response_model(
        spark, responses, interactions=interactions
    ).drop(CANCER_TYPE)


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a linear baseline on cancer type and drug with models that add one or all five cell line features."""
    feature_sets = {"base": _BASE_FEATURES}
    feature_sets |= {
        feature: (*_BASE_FEATURES, feature) for feature in CELL_LINE_FEATURES
    }
    feature_sets["all"] = (*_BASE_FEATURES, *CELL_LINE_FEATURES)
    return compare_feature_sets(
        _split_with_cancer_and_drug(spark, data_dir), feature_sets, TARGET, UNKNOWN
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model features by permutation importance: the increase in the linear model's test error.

    Values are permuted across all rows when `scope` is `overall`, and within each cancer type when it is `stratum`.
    """
    df = modelling_rows(read_table(spark, data_dir, "responses"))
    model = fit_linear(
        build_training_cells(training_rows(df), MODEL_FEATURES, TARGET, UNKNOWN),
        MODEL_FEATURES,
        UNKNOWN,
    )
    return permutation_importance(model, get_test_rows(df), CANCER_TYPE, TARGET)


def additive_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate drug potency and overall cell line sensitivity, adjusting for which drugs each line was tested with."""
    return modelling.separate_effects(spark, read_table(spark, data_dir, "responses"))


def complete_response_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the test measurements by matrix completion, using only the cell line and drug IDs."""
    return modelling.complete_matrix(
        spark, read_table(spark, data_dir, "responses")
    ).drop("yardstick")


def cell_line_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cell line to one of five clusters based on its sensitivity profile across pathways."""
    return modelling.cluster_cell_lines(spark, read_table(spark, data_dir, "responses"))


def job_select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tuning job and return the linear model's errors per penalty and fold, with folds grouped by cell line."""
    return modelling.select_model(spark, read_table(spark, data_dir, "responses"))


def job_rank_untested_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job and return the top 15 untested drugs for each cell line."""
    tables = read_tables(spark, data_dir, "responses", "curve_fits")
    return modelling.rank_untested_drugs(spark, **tables).drop("yardstick")


def _split_with_cancer_and_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_missing(
        split_responses(read_table(spark, data_dir, "responses")),
        [*_BASE_FEATURES, TARGET],
    )
