"""Ridge penalty selection by cross-validation."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from dosegrid.functions.sql import aggregate, with_columns, literal
from dosegrid.models.effects import predict_with_models
from dosegrid.models.linear import NormalEquations
from dosegrid.operators.columns import union_tables
from dosegrid.plans.parallel import run_concurrently
from dosegrid.plans.scratch import checkpoint
from dosegrid.plans.sized import Sized


def cross_validate(
    cells: Sized,
    features: Sequence[str],
    missing_label: str,
    penalties: Sequence[float],
    stratum_col: str,
) -> DataFrame:
    """Hold out each `fold` of `cells` in turn, fit one model per penalty, and score it on all cells.

    Returns the row count `n` and total `squared_error` by `penalty`, `fold`, `held_out` and `stratum`.
    `stratum_col` must be one of the features. Each fold's normal equations are reused across penalties.
    """
    folds = sorted(row.fold for row in cells.frame.select("fold").distinct().collect())

    def evaluate_fold(fold: int) -> DataFrame:
        equations = NormalEquations.of(
            cells.subset(lambda df: df.filter(f"fold != {fold}")),
            features,
            missing_label,
        )
        models = [equations.solve(penalty=penalty) for penalty in penalties]
        scored_df, prediction_cols = predict_with_models(models, cells.frame)
        stack_args = ", ".join(
            f"{literal(float(penalty))}, {name}"
            for penalty, name in zip(penalties, prediction_cols)
        )
        stacked_df = scored_df.selectExpr(
            "*", f"stack({len(penalties)}, {stack_args}) AS (penalty, prediction)"
        )
        flagged_df = with_columns(
            stacked_df.withColumnRenamed(stratum_col, "stratum"),
            held_out=f"fold = {fold}",
            fold=str(fold),
        )
        agg_exprs = {
            "n": "sum(n)",
            "squared_error": "sum(sum_squares + n * pow(mean - prediction, 2))",
        }
        return checkpoint(
            aggregate(
                flagged_df, ["penalty", "fold", "held_out", "stratum"], **agg_exprs
            )
        )

    spark = cells.frame.sparkSession
    fold_dfs = (
        run_concurrently(spark, *(partial(evaluate_fold, fold) for fold in folds))
        if len(folds) > 1
        else []
    )
    schema = "penalty double, fold int, held_out boolean, stratum string, n bigint, squared_error double"
    return union_tables(spark, fold_dfs, schema)


def summarize_sweep(errors_df: DataFrame) -> tuple[DataFrame, float | None]:
    """Summarize `cross_validate` output as row counts and RMSE per penalty and fold, and select the best penalty.

    The best penalty has the lowest mean test RMSE across folds, rounded to six decimals, with ties going
    to the largest penalty. It is None if no penalty was evaluated.
    """
    count_exprs, rmse_exprs = {}, {}
    for split, condition in (("train", "NOT held_out"), ("test", "held_out")):
        count_exprs[f"n_{split}"] = f"sum(n) FILTER (WHERE {condition})"
        rmse_exprs[f"{split}_rmse"] = (
            f"sqrt(sum(squared_error) FILTER (WHERE {condition}) / {count_exprs[f'n_{split}']})"
        )
    sweep_df = aggregate(errors_df, ["penalty", "fold"], **count_exprs, **rmse_exprs)
    scores = aggregate(
        sweep_df, ["penalty"], score="round(avg(test_rmse), 6)"
    ).collect()
    best_penalty = (
        min(scores, key=lambda row: (row.score, -row.penalty)).penalty
        if scores
        else None
    )
    return (
        with_columns(sweep_df, is_best=f"penalty <=> {literal(best_penalty)}"),
        best_penalty,
    )
