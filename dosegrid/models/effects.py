"""Additive model with one weight per category and, optionally, one per pair of categories."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from dosegrid.functions.sql import (
    aggregate,
    with_columns,
    literal,
    join_identifiers,
    project,
    quote,
    break_codegen_fusion,
)
from dosegrid.operators.columns import union_labelled
from dosegrid.operators.values import cast_to_labels, category_label_expr
from dosegrid.plans.joins import lookup_join_all
from dosegrid.plans.sized import Sized, materialize
from dosegrid.sources.outputs import Run

Term = tuple[str, ...]

CATEGORY_COLUMNS = ("category", "second_category")


def term_name(term: Term) -> str:
    """Return the name that identifies a one- or two-feature term in the weights table."""
    return " x ".join(term)


def aggregate_category_cells(
    df: DataFrame,
    features: Sequence[str],
    target_col: str,
    missing_label: str,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Compute the row count `n`, target `mean` and centred `sum_squares` per cell (distinct feature combination).

    These are sufficient statistics for least squares, and their size is bounded by the number of combinations.
    """
    quoted_target = quote(target_col)
    labelled_df = cast_to_labels(df, features, missing_label)
    return aggregate(
        labelled_df,
        [*extra_keys, *features],
        n="count(*)",
        mean=f"avg({quoted_target})",
        sum_squares=f"count(*) * var_pop({quoted_target})",
    )


def aggregate_pair_totals(
    cells_df: DataFrame, features: Sequence[str], pairs: Sequence[Term]
) -> DataFrame:
    """Compute the row count `n` and target `total` for each co-occurring category pair in the given feature `pairs`.

    `first` and `second` are the indices in `features` of the features that the two categories belong to.
    """
    stack_args = ", ".join(
        f"{features.index(a)}, {features.index(b)}, {join_identifiers([a, b])}"
        for a, b in pairs
    )
    keys = ["first", "second", *CATEGORY_COLUMNS]
    stacked_df = cells_df.selectExpr(
        "n", "mean", f"stack({len(pairs)}, {stack_args}) AS ({join_identifiers(keys)})"
    )
    return aggregate(stacked_df, keys, n="sum(n)", total="sum(n * mean)")


@dataclass(frozen=True)
class EffectsModel:
    """An intercept and a table of `term`, `category`, `second_category` and `weight`. Unseen categories contribute 0."""

    intercept: float
    terms: Sequence[Term]
    weights: Sized
    missing_label: str

    def with_weights(self, df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
        """Return `df` with one weight column per term (null for unseen categories) and the column names by term."""
        features = dict.fromkeys(feature for term in self.terms for feature in term)
        label_cols = {
            feature: f"_label_{index}" for index, feature in enumerate(features)
        }
        keyed_df = with_columns(
            df,
            **{
                label_col: category_label_expr(df, name, self.missing_label)
                for name, label_col in label_cols.items()
            },
        )
        weight_cols = {
            term_name(term): f"_weight_{index}" for index, term in enumerate(self.terms)
        }
        lookups = []
        for term in self.terms:
            join_keys = [label_cols[feature] for feature in term]
            lookups.append(
                (
                    self._weights_of(term, join_keys, weight_cols[term_name(term)]),
                    join_keys,
                )
            )
        return lookup_join_all(keyed_df, lookups), weight_cols

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column."""
        joined_df, weight_cols = self.with_weights(df)
        weight_exprs = (
            f"coalesce({weight_col}, 0)" for weight_col in weight_cols.values()
        )
        return project(
            joined_df,
            *df.columns,
            prediction=" + ".join([literal(self.intercept), *weight_exprs]),
        )

    def save(self, run: Run) -> None:
        """Save the model to a run's output. The weights table includes its category labels."""
        run.write_sized("weights", self.weights)
        metadata = {
            "intercept": self.intercept,
            "terms": self.terms,
            "missing_label": self.missing_label,
        }
        run.write_json("model.json", metadata)

    @classmethod
    def load(cls, run: Run) -> "EffectsModel":
        """Load the model from a run's output."""
        metadata = run.read_json("model.json")
        terms = [tuple(term) for term in metadata["terms"]]
        return cls(
            metadata["intercept"],
            terms,
            run.read_sized("weights"),
            metadata["missing_label"],
        )

    def _weights_of(
        self, term: Term, join_keys: Sequence[str], weight_col: str
    ) -> Sized:
        columns = dict(zip(join_keys, CATEGORY_COLUMNS)) | {weight_col: "weight"}
        return self.weights.subset(
            lambda df: project(
                df.filter(f"term = {literal(term_name(term))}"), **columns
            )
        )


def predict_with_models(
    models: Sequence[EffectsModel], df: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return `df` with one prediction column per model, and the names of those columns.

    The models' weights are combined into arrays, so each term needs only one lookup join.
    """
    models_by_col = {
        f"_prediction_{index}": model for index, model in enumerate(models)
    }
    all_weights_df = union_labelled(
        {name: model.weights.frame for name, model in models_by_col.items()}, "model"
    )
    pivot_exprs = ", ".join(
        f"sum(weight) FILTER (WHERE model = {literal(name)})" for name in models_by_col
    )
    weight_arrays = materialize(
        aggregate(
            all_weights_df, ["term", *CATEGORY_COLUMNS], weight=f"array({pivot_exprs})"
        )
    )
    terms = list(dict.fromkeys(term for model in models for term in model.terms))
    joined_df, weight_cols = replace(
        models[0], terms=terms, weights=weight_arrays
    ).with_weights(df)
    prediction_exprs = {}
    for index, (name, model) in enumerate(models_by_col.items()):
        weight_exprs = (
            f"coalesce({weight_col}[{index}], 0)" for weight_col in weight_cols.values()
        )
        prediction_exprs[name] = " + ".join([literal(model.intercept), *weight_exprs])
    return with_columns(break_codegen_fusion(joined_df), **prediction_exprs), list(
        prediction_exprs
    )
