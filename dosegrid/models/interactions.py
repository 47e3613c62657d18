"""Forward selection of pairwise interactions from a linear model's residuals.

The result is an additive model with selected pairwise interactions (Lou, Caruana, Gehrke and Hooker,
2013). For categorical features, an interaction term is a table of shrunken mean residuals, so fitting
is a grouped sum and the model stays interpretable.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import combinations

from pyspark.sql import DataFrame

from dosegrid.functions.sql import aggregate, with_columns, literal, project
from dosegrid.models.effects import (
    CATEGORY_COLUMNS,
    EffectsModel,
    Term,
    aggregate_pair_totals,
    term_name,
)
from dosegrid.plans.scratch import checkpoint
from dosegrid.plans.sized import Sized, materialize


def add_interactions(
    model: EffectsModel, cells: Sized, max_pairs: int = 3, shrinkage: float = 10.0
) -> EffectsModel:
    """Greedily add up to `max_pairs` interaction terms to a linear `model` that was fitted to `cells`.

    Each weight is shrunk towards 0 as if it had `shrinkage` additional rows with zero residual.
    """
    features = [feature for (feature,) in model.terms]
    candidates = list(combinations(features, 2))
    terms = list(model.terms)
    weights_df = model.weights.frame
    residuals, stage_model = cells, model
    while candidates and len(terms) < len(features) + max_pairs:
        residuals = _compute_residuals(stage_model, residuals)
        totals_df = checkpoint(
            aggregate_pair_totals(residuals.frame, features, candidates)
        )
        candidates = _rank_candidate_pairs(
            totals_df, features, residuals.observed["variance"], shrinkage
        )
        if candidates:
            pair = candidates.pop(0)
            pair_weights = materialize(
                _compute_pair_weights(totals_df, features, pair, shrinkage)
            )
            stage_model = replace(
                model, intercept=0.0, terms=[pair], weights=pair_weights
            )
            terms.append(pair)
            weights_df = weights_df.unionByName(pair_weights.frame)
    return replace(model, terms=terms, weights=materialize(weights_df))


def _compute_residuals(model: EffectsModel, cells: Sized) -> Sized:
    """Subtract the model's prediction from each cell mean and record the row-level residual `variance`."""
    residuals_df = with_columns(
        model.predict(cells.frame), mean="mean - prediction"
    ).drop("prediction")
    return materialize(
        residuals_df, variance="sum(sum_squares + n * mean * mean) / sum(n)"
    )


def _rank_candidate_pairs(
    totals_df: DataFrame,
    features: Sequence[str],
    variance: float | None,
    shrinkage: float,
) -> list[Term]:
    """Return the feature pairs expected to reduce out-of-sample error, best first.

    A pair's score is its reduction in training error minus a penalty for fitting noise (Mallows' Cp).
    """
    shrinkage_factor = f"(n / (n + {literal(shrinkage)}))"
    score_expr = f"sum({shrinkage_factor} * ((2 - {shrinkage_factor}) * total * total / n - 2 * {literal(variance)}))"
    improving_pairs = (
        aggregate(totals_df, ["first", "second"], worth=score_expr)
        .filter("worth > 0")
        .collect()
    )
    ranked_pairs = sorted(improving_pairs, key=lambda row: (-round(row.worth, 6), row))
    return [(features[row["first"]], features[row["second"]]) for row in ranked_pairs]


def _compute_pair_weights(
    totals_df: DataFrame, features: Sequence[str], pair: Term, shrinkage: float
) -> DataFrame:
    pair_totals_df = totals_df.filter(
        f"first = {features.index(pair[0])} AND second = {features.index(pair[1])}"
    )
    return project(
        pair_totals_df,
        *CATEGORY_COLUMNS,
        term=literal(term_name(pair)),
        weight=f"total / (n + {literal(shrinkage)})",
    )
