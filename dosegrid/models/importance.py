"""Feature importance for linear models, by ablation and by permutation."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from dosegrid.functions.sql import (
    aggregate,
    with_columns,
    literal,
    to_aliased_columns,
    project,
    quote,
)
from dosegrid.models.effects import (
    EffectsModel,
    aggregate_category_cells,
    predict_with_models,
)
from dosegrid.models.linear import NormalEquations
from dosegrid.operators.columns import unpivot_columns
from dosegrid.operators.splitting import TEST, TRAIN, training_rows
from dosegrid.plans.parallel import run_concurrently
from dosegrid.plans.sized import materialize
from dosegrid.plans.windows import order_by_statistic, top_per_group


def compare_feature_sets(
    df: DataFrame,
    variants: Mapping[str, Sequence[str]],
    target_col: str,
    missing_label: str,
) -> DataFrame:
    """Fit one linear model per feature set and compare their train and test RMSE.

    `df` must have a `split` column. `gain` is a variant's reduction in test RMSE relative to the first
    variant. The input is scanned once; all variants are fitted and scored together on the same cells.
    """
    features = list(
        dict.fromkeys(
            feature for feature_set in variants.values() for feature in feature_set
        )
    )
    cells = materialize(
        aggregate_category_cells(df, features, target_col, missing_label, ["split"])
    )
    equations = NormalEquations.of(cells.subset(training_rows), features, missing_label)
    models = run_concurrently(
        df.sparkSession,
        *(partial(equations.solve, feature_set) for feature_set in variants.values()),
    )
    scored_df, prediction_cols = predict_with_models(models, cells.frame)

    agg_exprs = {
        f"n_{split}": f"coalesce(sum(n) FILTER (WHERE split = '{split}'), 0)"
        for split in (TRAIN, TEST)
    }
    for index, prediction_col in enumerate(prediction_cols):
        for split in (TRAIN, TEST):
            sse_expr = f"sum(sum_squares + n * pow(mean - {prediction_col}, 2)) FILTER (WHERE split = '{split}')"
            agg_exprs[f"_{split}_{index}"] = (
                f"sqrt(try_divide({sse_expr}, {agg_exprs[f'n_{split}']}))"
            )
    stack_args = ", ".join(
        f"{literal(name)}, n_train, n_test, _train_{index}, _test_{index}, _test_0 - _test_{index}"
        for index, name in enumerate(variants)
    )
    output_cols = "variant, n_train, n_test, train_rmse, test_rmse, gain"
    return aggregate(scored_df, [], **agg_exprs).selectExpr(
        f"stack({len(variants)}, {stack_args}) AS ({output_cols})"
    )


def permutation_importance(
    model: EffectsModel, df: DataFrame, stratum_col: str, target_col: str
) -> DataFrame:
    """Compute the increase in MSE on `df` when each feature is permuted, overall and per stratum.

    For an additive model with a weight `w` per feature, the expected increase over all permutations is
    exactly `2 * (var(w) + cov(w, residual))`. No rows are actually permuted, so there is no sampling noise.
    """
    if any(len(term) > 1 for term in model.terms):
        raise ValueError("importance is exact only for a model without interactions")
    joined_df, weight_cols = model.with_weights(df)
    weight_exprs = {
        feature: f"coalesce({weight_col}, 0)"
        for feature, weight_col in weight_cols.items()
    }
    residual_expr = " - ".join(
        [quote(target_col), literal(model.intercept), *weight_exprs.values()]
    )
    unpivoted_df = unpivot_columns(
        with_columns(joined_df, _residual=residual_expr),
        weight_exprs,
        "feature",
        "_weight",
        [stratum_col, "_residual"],
    )
    metrics = to_aliased_columns(
        scope=f"IF(grouping({quote(stratum_col)}) = 1, 'overall', 'stratum')",
        n="count(*)",
        mse="avg(_residual * _residual)",
        mse_increase="2 * covar_pop(_weight, _weight + _residual)",
    )
    importance_df = unpivoted_df.groupingSets(
        [["feature"], ["feature", quote(stratum_col)]], "feature", quote(stratum_col)
    ).agg(*metrics)
    order_by = [order_by_statistic("mse_increase", descending=True), "feature"]
    ranked_df = top_per_group(
        importance_df, ["scope", stratum_col], order_by, len(model.terms)
    )
    return project(
        ranked_df,
        "scope",
        stratum_col,
        "feature",
        "n",
        "mse",
        "mse_increase",
        "rank_no",
    )
