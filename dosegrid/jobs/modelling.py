"""Jobs that train, save and score drug response models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dosegrid.functions.sql import aggregate, literal, project
from dosegrid.models.additive import fit_additive
from dosegrid.models.clusters import cluster_profiles
from dosegrid.models.effects import EffectsModel, aggregate_category_cells, term_name
from dosegrid.models.evaluation import (
    error_metrics,
    evaluate_by_stratum,
    predict_mean_offsets,
)
from dosegrid.models.factorization import FactorModel, fit_factors
from dosegrid.models.interactions import add_interactions
from dosegrid.models.linear import fit_linear, build_training_cells
from dosegrid.models.selection import cross_validate, summarize_sweep
from dosegrid.operators.columns import union_labelled
from dosegrid.operators.filters import drop_missing
from dosegrid.operators.splitting import assign_folds, get_test_rows, training_rows
from dosegrid.plans.parallel import run_concurrently
from dosegrid.plans.scratch import checkpoint
from dosegrid.plans.sized import materialize
from dosegrid.screen import (
    CANCER_TYPE,
    DRUG,
    CELL_LINE,
    MODEL_FEATURES,
    PAIR_KEYS,
    ROW_KEY,
    TARGET,
    UNKNOWN,
    clean_responses,
    modelling_rows,
    split_responses,
)
from dosegrid.sources.files import Source
from dosegrid.sources.outputs import new_run
from dosegrid.sources.tables import load_table


def train_response_model(
    spark: SparkSession,
    responses: Source,
    output: str | None = None,
    interactions: int = 0,
) -> DataFrame:
    """Fit and save a response model on the eight model features, then score every clean row with the saved model.

    The model is linear, with up to `interactions` pairwise interaction terms. Test errors are written
    overall and per cancer type.
    """
    split_df = modelling_rows(load_table(spark, responses, "responses"))
    cells = build_training_cells(
        training_rows(split_df), MODEL_FEATURES, TARGET, UNKNOWN
    )
    model = fit_linear(cells, MODEL_FEATURES, UNKNOWN)
    if interactions:
        model = add_interactions(model, cells, interactions)
    with new_run(spark, output) as run:
        model.save(run)
        scored_df = EffectsModel.load(run).predict(split_df)
        predictions_df = run.write(
            "predictions",
            project(scored_df, ROW_KEY, "split", CANCER_TYPE, TARGET, "prediction"),
        )
        errors_df = evaluate_by_stratum(
            get_test_rows(predictions_df), CANCER_TYPE, TARGET
        )
        overall_metric_exprs = {
            metric: f"max(IF(scope = 'overall', {metric}, NULL))"
            for metric in ("n", "rmse", "mae", "r2")
        }
        run.write_and_report("test_errors", errors_df, **overall_metric_exprs)
        run.report(terms=[term_name(term) for term in model.terms])
        return predictions_df


def select_model(
    spark: SparkSession,
    responses: Source,
    output: str | None = None,
    penalties: Sequence[float] = (0.1, 1.0, 10.0, 100.0, 1000.0),
    folds: int = 5,
) -> DataFrame:
    """Cross-validate the linear model's `penalties` with folds grouped by cell line, and return the sweep results.

    The best penalty's held-out error is written per cancer type, and a model with that penalty is fitted
    on all clean rows and saved. If fewer than two folds contain cell lines, no model is selected or saved.
    """
    clean_df = drop_missing(
        clean_responses(load_table(spark, responses, "responses")), [CELL_LINE, TARGET]
    )
    cells = materialize(
        aggregate_category_cells(
            assign_folds(clean_df, CELL_LINE, folds),
            MODEL_FEATURES,
            TARGET,
            UNKNOWN,
            ["fold"],
        )
    )
    errors_df = cross_validate(
        cells, MODEL_FEATURES, UNKNOWN, sorted(set(penalties)), CANCER_TYPE
    )
    sweep_df, best_penalty = summarize_sweep(errors_df)
    best_errors_df = errors_df.filter(
        f"held_out AND penalty = {literal(best_penalty)}"
    ).withColumnRenamed("stratum", CANCER_TYPE)
    rmse_by_cancer_df = aggregate(
        best_errors_df,
        [CANCER_TYPE],
        n="sum(n)",
        rmse="sqrt(sum(squared_error) / sum(n))",
    )
    with new_run(spark, output) as run:
        run.report(best_penalty=best_penalty)
        if best_penalty is not None:
            fit_linear(cells, MODEL_FEATURES, UNKNOWN, best_penalty).save(run)
        return run.write_each(
            sweep=lambda: sweep_df, held_out_errors=lambda: rmse_by_cancer_df
        )["sweep"]


def rank_untested_drugs(
    spark: SparkSession,
    responses: Source,
    curve_fits: Source,
    output: str | None = None,
    list_length: int = 15,
) -> DataFrame:
    """Shortlist the untested drugs that each cell line is predicted to be most sensitive to.

    The curve fits are used only for evaluation. For shortlisted pairs with a `measured` value, the error is reported
    alongside that of a baseline (`yardstick`): the drug's mean plus the cell line's mean deviation.
    """
    responses_df = drop_missing(
        project(load_table(spark, responses, "responses"), *PAIR_KEYS, TARGET)
    )
    curve_fits_df = drop_missing(
        project(load_table(spark, curve_fits, "curve_fits"), *PAIR_KEYS, TARGET)
    )
    with new_run(spark, output) as run:
        fit_factors(responses_df, CELL_LINE, DRUG, TARGET).save(run)
        ranked_df = checkpoint(
            FactorModel.load(run).lowest_unmeasured(responses_df, list_length)
        )
        with_baseline_df = predict_mean_offsets(
            responses_df, ranked_df, CELL_LINE, DRUG, TARGET, "yardstick"
        )
        with_measured_df = with_baseline_df.join(
            aggregate(curve_fits_df, PAIR_KEYS, measured=f"avg({TARGET})"),
            list(PAIR_KEYS),
            "left",
        )
        shortlists_df = project(
            with_measured_df,
            CELL_LINE,
            "rank_no",
            DRUG,
            "prediction",
            "measured",
            "n_candidates",
            "yardstick",
        )
        rmse_exprs = {
            f"{name}_rmse": error_metrics("measured", name)["rmse"]
            for name in ("prediction", "yardstick")
        }
        return run.write_and_report(
            "shortlists", shortlists_df, n_measured="count(measured)", **rmse_exprs
        )


def complete_matrix(
    spark: SparkSession,
    responses: Source,
    output: str | None = None,
    rank: int = 4,
    iterations: int = 4,
) -> DataFrame:
    """Fit and save a matrix factorisation model that scores any (cell line, drug) pair, and predict the test rows.

    Its error is reported alongside that of a baseline (`yardstick`): the drug's mean plus the cell line's mean deviation.
    """
    split_df = split_responses(load_table(spark, responses, "responses"))
    complete_df = drop_missing(project(split_df, ROW_KEY, *PAIR_KEYS, TARGET, "split"))
    train_df = training_rows(complete_df)
    with new_run(spark, output) as run:
        _, test_df = run_concurrently(
            spark,
            lambda: fit_factors(
                train_df, CELL_LINE, DRUG, TARGET, rank, iterations=iterations
            ).save(run),
            lambda: predict_mean_offsets(
                train_df,
                get_test_rows(complete_df),
                CELL_LINE,
                DRUG,
                TARGET,
                "yardstick",
            ),
        )
        rmse_exprs = {
            f"{name}_rmse": error_metrics(TARGET, name)["rmse"]
            for name in ("prediction", "yardstick")
        }
        return run.write_and_report(
            "predictions",
            FactorModel.load(run).predict(test_df),
            n="count(*)",
            **rmse_exprs,
        )


def separate_effects(
    spark: SparkSession, responses: Source, output: str | None = None
) -> DataFrame:
    """Write each drug's potency and each cell line's general sensitivity, each adjusted for the other."""
    fit = fit_additive(
        load_table(spark, responses, "responses"), CELL_LINE, DRUG, TARGET
    )
    combined_df = union_labelled({"line": fit.rows, "drug": fit.columns}, "kind")
    grand_mean_expr = f"double({literal(fit.grand_mean)})"
    effects_df = project(
        combined_df,
        "kind",
        entity_id="key",
        n="n",
        grand_mean=grand_mean_expr,
        effect="effect",
    )
    with new_run(spark, output) as run:
        run.report(
            iterations=fit.iterations, largest_mean_residual=fit.largest_mean_residual
        )
        return run.write("effects", effects_df)


def cluster_cell_lines(
    spark: SparkSession, responses: Source, output: str | None = None, clusters: int = 5
) -> DataFrame:
    """Cluster cell lines by their mean z-score per pathway, and write each cluster's size and mean profile."""
    clustering = cluster_profiles(
        load_table(spark, responses, "responses"),
        CELL_LINE,
        "pathway",
        "z_score",
        clusters,
    )
    with new_run(spark, output) as run:
        members_df = clustering.members.withColumnRenamed("n_axes", "n_pathways")
        return run.write_each(
            members=lambda: members_df, groups=lambda: clustering.groups
        )["members"]
