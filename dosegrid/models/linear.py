"""Ridge regression on categorical features: an intercept plus one weight per category.

The Gram matrix of one-hot features consists of category co-occurrence counts. A single aggregation
gives the normal equations for any feature subset and any penalty, and their size depends on the number
of categories rather than rows. They are solved by the conjugate gradient method, with the same
tolerance regardless of size.

The equations of the most frequent categories form a dense block, whose inverse is the preconditioner.
If the block covers all categories, the solver converges in one iteration. Otherwise the remaining
entries stay distributed, and each iteration runs one matrix-vector product on the cluster.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dosegrid.functions.sql import aggregate, with_columns, join_literals, project
from dosegrid.models.additive import ConvergenceError
from dosegrid.models.effects import (
    EffectsModel,
    aggregate_category_cells,
    aggregate_pair_totals,
)
from dosegrid.plans import limits
from dosegrid.plans.joins import lookup_join, lookup_join_all
from dosegrid.plans.parallel import MATRIX_LOCK
from dosegrid.plans.sized import Sized, materialize
from dosegrid.plans.windows import rank_within_groups

# One-hot columns are collinear. A small ridge penalty, equivalent to 1/20 of a row, selects the minimum-norm
# solution among equally good fits, which also makes 0 a sensible weight for an unseen category.
DEFAULT_PENALTY = 0.05

# With billions of rows, the penalty must scale with a category's count or it is lost to floating-point rounding.
_MIN_PENALTY_PER_ROW = 1e-10
_TOLERANCE = 1e-11
_MAX_ITERATIONS = 10_000
_VECTOR_ROW_BYTES = 40

LinearOperator = Callable[[np.ndarray], np.ndarray]


def build_training_cells(
    train_df: DataFrame, features: Sequence[str], target_col: str, missing_label: str
) -> Sized:
    """Aggregate the training rows with `aggregate_category_cells` and materialize the result."""
    return materialize(
        aggregate_category_cells(train_df, features, target_col, missing_label)
    )


def fit_linear(
    cells: Sized,
    features: Sequence[str],
    missing_label: str,
    penalty: float = DEFAULT_PENALTY,
) -> EffectsModel:
    """Fit a ridge regression model to the output of `build_training_cells`."""
    return NormalEquations.of(cells, features, missing_label).solve(penalty=penalty)


@dataclass(frozen=True)
class NormalEquations:
    """Normal equations for a set of training cells.

    Each category in `values` has an index, `slot`, assigned by descending frequency. `dense` holds the
    co-occurrence counts of the leading slots, and `sparse` holds the remaining counts in coordinate format.
    """

    features: Sequence[str]
    missing_label: str
    values: Sized
    feature_of: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    dense: np.ndarray
    sparse: DataFrame

    @classmethod
    def of(
        cls, cells: Sized, features: Sequence[str], missing_label: str
    ) -> "NormalEquations":
        """Build the equations from the output of `build_training_cells`.

        Pairing a category with itself gives its marginal count and target total.
        """
        pair_totals = materialize(
            aggregate_pair_totals(
                cells.frame, features, list(combinations_with_replacement(features, 2))
            )
        )
        marginals = pair_totals.subset(
            lambda df: project(
                df.filter("first = second"), "first", "category", "total", rarity="-n"
            )
        )
        ranked_df = rank_within_groups(
            marginals, [], ["rarity", "first", "category"]
        ).frame
        categories = materialize(
            project(
                ranked_df, "first", "category", "total", n="-rarity", slot="rank_no - 1"
            )
        )
        slot_stats = categories.frame.drop("category").toArrow().sort_by("slot")

        row_slots = categories.subset(
            lambda df: project(df, "first", "category", row="slot")
        )
        column_slots = categories.subset(
            lambda df: project(
                df, second="first", second_category="category", slot="slot"
            )
        )
        lookups = [
            (row_slots, ["first", "category"]),
            (column_slots, ["second", "second_category"]),
        ]
        entries_df = project(
            lookup_join_all(pair_totals.frame.filter("first < second"), lookups),
            "row",
            "slot",
            "n",
        )
        entries_df = materialize(
            entries_df.selectExpr("n", "stack(2, row, slot, slot, row) AS (row, slot)")
        ).frame

        dense_size = min(
            categories.max_rows, limits.dense_weights(cells.frame.sparkSession)
        )
        dense_entries = entries_df.filter(
            f"greatest(row, slot) < {dense_size}"
        ).toArrow()
        dense = np.zeros((dense_size, dense_size))
        dense[dense_entries["row"].to_numpy(), dense_entries["slot"].to_numpy()] = (
            dense_entries["n"].to_numpy()
        )
        vectors = (
            slot_stats[name].to_numpy().astype(float)
            for name in ("first", "n", "total")
        )
        return cls(
            features,
            missing_label,
            categories,
            *vectors,
            dense,
            entries_df.filter(f"greatest(row, slot) >= {dense_size}"),
        )

    def solve(
        self,
        selected_features: Sequence[str] | None = None,
        penalty: float = DEFAULT_PENALTY,
    ) -> EffectsModel:
        """Fit a model on `selected_features` (all by default), minimizing squared error with an L2 `penalty`."""
        if penalty <= 0:
            raise ValueError(
                "one-hot features are collinear, so the penalty must be positive"
            )
        selected_features = selected_features or self.features
        active_mask = np.isin(
            self.feature_of,
            [self.features.index(feature) for feature in selected_features],
        )
        n_rows = max(self.counts.sum() / len(self.features), 1)
        mean = self.totals.sum() / len(self.features) / n_rows
        diagonal = self.counts + np.maximum(penalty, _MIN_PENALTY_PER_ROW * self.counts)

        # Centring eliminates the intercept from the equations, so it is not penalized.
        def matvec(vector: np.ndarray) -> np.ndarray:
            centring = self.counts * _dot(self.counts, vector) / n_rows
            return active_mask * (self._together(vector) + diagonal * vector - centring)

        dense_slots = np.flatnonzero(active_mask[: len(self.dense)])
        block = self.dense[np.ix_(dense_slots, dense_slots)] - np.outer(
            self.counts[dense_slots], self.counts[dense_slots] / n_rows
        )
        with MATRIX_LOCK:
            block_inverse = np.linalg.inv(block + np.diag(diagonal[dense_slots]))

        def precondition(vector: np.ndarray) -> np.ndarray:
            preconditioned = vector / diagonal
            preconditioned[dense_slots] = _dot(block_inverse, vector[dense_slots])
            return preconditioned

        weights = _solve_conjugate_gradient(
            matvec, precondition, active_mask * (self.totals - self.counts * mean)
        )
        weights_df = project(
            lookup_join(
                self.values.frame,
                self._as_table(weights, np.flatnonzero(active_mask)),
                ["slot"],
                "inner",
            ),
            term=f"elt(first + 1, {join_literals(self.features)})",
            category="category",
            second_category="string(NULL)",
            weight="weight",
        )
        intercept = float(mean - _dot(self.counts, weights) / n_rows)
        return EffectsModel(
            intercept,
            [(feature,) for feature in selected_features],
            materialize(weights_df),
            self.missing_label,
        )

    def _together(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the off-diagonal part of the co-occurrence matrix by `vector`."""
        product = np.zeros_like(vector)
        dense_size = len(self.dense)
        product[:dense_size] = _dot(self.dense, vector[:dense_size])
        if dense_size < len(vector):
            joined_df = lookup_join(
                self.sparse,
                self._as_table(vector, np.arange(len(vector))),
                ["slot"],
                "inner",
            )
            row_sums = aggregate(
                with_columns(joined_df, term="n * weight"), ["row"], total="sum(term)"
            ).toArrow()
            product[row_sums["row"].to_numpy()] += row_sums["total"].to_numpy()
        return product

    def _as_table(self, vector: np.ndarray, slots: np.ndarray) -> Sized:
        vector_df = self.values.frame.sparkSession.createDataFrame(
            pa.table({"slot": slots, "weight": vector[slots]})
        )
        return Sized(vector_df, len(slots), _VECTOR_ROW_BYTES * len(slots))


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    with MATRIX_LOCK:
        return left @ right


def _solve_conjugate_gradient(
    matvec: LinearOperator, precondition: LinearOperator, rhs: np.ndarray
) -> np.ndarray:
    solution, residual = np.zeros_like(rhs), rhs
    direction = precondition(residual)
    sq_norm = initial_sq_norm = _dot(residual, direction)
    for _ in range(_MAX_ITERATIONS):
        if sq_norm <= _TOLERANCE**2 * initial_sq_norm:
            return solution
        direction_product = matvec(direction)
        step_size = sq_norm / _dot(direction, direction_product)
        solution = solution + step_size * direction
        residual = residual - step_size * direction_product
        preconditioned = precondition(residual)
        sq_norm, previous_sq_norm = _dot(residual, preconditioned), sq_norm
        direction = preconditioned + sq_norm / previous_sq_norm * direction
    raise ConvergenceError(
        f"the weights have not settled after {_MAX_ITERATIONS} steps"
    )
