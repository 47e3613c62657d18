"""Sparse matrix completion with biases and low-rank factors, fitted by alternating least squares (ALS).

MLlib's ALS has no bias terms, supports only 32-bit IDs, and shuffles the factors of nearly all rows to
each popular column. Here each key's normal equations are plain sums, so hot keys are partially
aggregated before the shuffle.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from dosegrid.functions.sql import (
    aggregate,
    with_columns,
    with_columns_once,
    literal,
    project,
    quote,
)
from dosegrid.models.additive import aggregate_matrix_cells
from dosegrid.plans.joins import lookup_join, lookup_join_all
from dosegrid.plans.parallel import cached, run_concurrently, repartition_across_cores
from dosegrid.plans.sized import Sized, materialize
from dosegrid.sources.outputs import Run

# Replicates of a pair share a pair-specific deviation, so their combined weight in the row and column
# fits is capped at two measurements. Their remaining mean residual is shrunk and stored as the pair's offset.
_CELL_WEIGHT = "2 * n / (n + 1)"
_OFFSET_SHRINKAGE = "n / (n + 2)"
_BIAS_PENALTY = 0.5
_COLUMNS_PER_BLOCK = 256
_TABLES = ("row_factors", "column_factors", "pair_offsets")


@dataclass(frozen=True)
class FactorModel:
    """Matrix factorization model over the key columns named by `row` and `column`.

    Each key has a `factors` array: its bias, followed by its latent factors. Pairs with replicate
    measurements also have a pair-specific `offset`.
    """

    row: str
    column: str
    rank: int
    mean: float
    row_factors: Sized
    column_factors: Sized
    pair_offsets: Sized

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` for each (row, column) pair. Unseen keys get zero bias and zero factors."""
        keyed_df = with_columns(
            df, row_key=quote(self.row), column_key=quote(self.column)
        )
        fitted_df = _add_fitted_values(
            keyed_df, self.row_factors, self.column_factors, self.rank
        )
        joined_df = lookup_join(fitted_df, self.pair_offsets, ["row_key", "column_key"])
        return project(
            joined_df,
            *df.columns,
            prediction=f"{literal(self.mean)} + fit + coalesce(offset, 0)",
        )

    def lowest_unmeasured(self, measured_df: DataFrame, k: int) -> DataFrame:
        """Return the `k` unmeasured columns with the lowest `prediction` for each row key.

        `measured_df` holds the pairs that the model was fitted on, and `n_candidates` counts a row key's
        unmeasured columns. Columns are scored in blocks and only each block's top `k` are kept, so the
        full matrix is never materialized or shuffled.
        """
        n_blocks = max(1, math.ceil(self.column_factors.max_rows / _COLUMNS_PER_BLOCK))
        block_expr = f"int(pmod(xxhash64(column_key), {n_blocks}))"
        collect_expr = "collect_list(struct(column_key, factors))"
        column_blocks = materialize(
            aggregate(
                with_columns(self.column_factors.frame, block=block_expr),
                ["block"],
                columns=collect_expr,
            )
        )

        pairs_df = project(
            measured_df, row_key=quote(self.row), column_key=quote(self.column)
        ).distinct()
        row_blocks_df = with_columns(
            self.row_factors.frame, block=f"explode(sequence(0, {n_blocks - 1}))"
        )
        combined_df = repartition_across_cores(
            with_columns(pairs_df, block=block_expr).unionByName(
                row_blocks_df, allowMissingColumns=True
            ),
            "row_key",
        )
        grouped_df = aggregate(
            combined_df,
            ["row_key", "block"],
            tested="collect_list(column_key)",
            own="any_value(factors, true)",
        )

        dot_product_terms = "".join(
            f" + own[{index}] * c.factors[{index}]" for index in range(1, self.rank + 1)
        )
        score_expr = f"struct({literal(self.mean)} + (own[0] + c.factors[0]{dot_product_terms}) AS prediction, c.column_key AS key)"
        candidates_expr = f"transform(filter(columns, c -> NOT array_contains(tested, c.column_key)), c -> {score_expr})"
        candidates_df = with_columns_once(
            lookup_join(grouped_df, column_blocks, ["block"], "inner"),
            scored=candidates_expr,
        )
        top_k_expr = f"slice(sort_array(flatten(collect_list(slice(sort_array(scored), 1, {k})))), 1, {k})"
        top_k_df = aggregate(
            candidates_df,
            ["row_key"],
            n_candidates="sum(array_size(scored))",
            best=top_k_expr,
        )
        return project(
            top_k_df.selectExpr(
                "row_key", "n_candidates", "posexplode(best) AS (place, pick)"
            ),
            **{self.row: "row_key", "rank_no": "place + 1L", self.column: "pick.key"},
            prediction="pick.prediction",
            n_candidates="n_candidates",
        )

    def save(self, run: Run) -> None:
        """Save the model to a run's output."""
        run_concurrently(
            run.spark,
            *(partial(run.write_sized, name, getattr(self, name)) for name in _TABLES),
        )
        run.write_json(
            "model.json",
            {
                "row": self.row,
                "column": self.column,
                "rank": self.rank,
                "mean": self.mean,
            },
        )

    @classmethod
    def load(cls, run: Run) -> "FactorModel":
        """Load the model from a run's output."""
        return cls(
            **run.read_json("model.json"),
            **{name: run.read_sized(name) for name in _TABLES},
        )


def fit_factors(
    df: DataFrame,
    row_key: str,
    column_key: str,
    value_col: str,
    rank: int = 4,
    penalty: float = 4.0,
    iterations: int = 4,
) -> FactorModel:
    """Fit `value = mean + row bias + column bias + dot(row factors, column factors)` with a ridge `penalty`."""
    with cached(
        aggregate_matrix_cells(df, row_key, column_key, value_col)
    ) as cell_stats_df:
        random_init_exprs = "".join(
            f", xxhash64(column_key, {k}) / pow(2, 64)" for k in range(rank)
        )
        column_means = materialize(
            aggregate(cell_stats_df, ["column_key"], mean="avg(mean)"),
            overall="coalesce(avg(mean), 0)",
        )
        overall_mean = column_means.observed["overall"]
        column_factors = materialize(
            project(
                column_means.frame,
                "column_key",
                factors=f"array(mean - {literal(overall_mean)}{random_init_exprs})",
            )
        )
        cells_df = project(
            cell_stats_df,
            "row_key",
            "column_key",
            "n",
            weight=_CELL_WEIGHT,
            value=f"mean - {literal(overall_mean)}",
        )

        def solve_row_factors(fixed_factors: Sized) -> DataFrame:
            return _solve_factors(
                lookup_join(cells_df, fixed_factors, ["column_key"], "inner"),
                "row_key",
                rank,
                penalty,
            )

        # The cells are sorted by row key and each row key has at most one cell per column, so this join needs no salting.
        for _ in range(iterations):
            column_factors = materialize(
                _solve_factors(
                    cells_df.join(
                        solve_row_factors(column_factors).hint("merge"), "row_key"
                    ),
                    "column_key",
                    rank,
                    penalty,
                )
            )
        row_factors = materialize(solve_row_factors(column_factors))
        replicated_df = _add_fitted_values(
            cells_df.filter("n > 1"), row_factors, column_factors, rank
        )
        pair_offsets = materialize(
            project(
                replicated_df,
                "row_key",
                "column_key",
                offset=f"{_OFFSET_SHRINKAGE} * (value - fit)",
            )
        )
    return FactorModel(
        row_key,
        column_key,
        rank,
        overall_mean,
        row_factors,
        column_factors,
        pair_offsets,
    )


def _add_fitted_values(
    pairs_df: DataFrame, row_factors: Sized, column_factors: Sized, rank: int
) -> DataFrame:
    """Add a `fit` column: the row and column biases plus the dot product of the latent factors."""
    lookups = [
        (
            row_factors.subset(lambda df: df.withColumnRenamed("factors", "_u")),
            ["row_key"],
        ),
        (
            column_factors.subset(lambda df: df.withColumnRenamed("factors", "_v")),
            ["column_key"],
        ),
    ]
    terms = ["_u[0]", "_v[0]", *(f"_u[{k}] * _v[{k}]" for k in range(1, rank + 1))]
    return with_columns(
        lookup_join_all(pairs_df, lookups),
        fit=" + ".join(f"coalesce({term}, 0)" for term in terms),
    )


def _solve_factors(
    cells_df: DataFrame, key: str, rank: int, penalty: float
) -> DataFrame:
    """Solve a ridge regression for each `key`'s `factors`, given cells joined to the other side's fixed `factors`."""
    n_params = rank + 1
    upper_indices = np.triu_indices(n_params)
    ridge = np.diag([_BIAS_PENALTY] + [penalty] * rank)

    @arrow_udf("array<double>")
    def solve_normal_equations(sums: pa.Array) -> pa.Array:
        sums_matrix = (
            sums.flatten()
            .to_numpy()
            .reshape(len(sums), len(upper_indices[0]) + n_params)
        )
        gram = np.empty((len(sums), n_params, n_params))
        gram[:, upper_indices[0], upper_indices[1]] = gram[
            :, upper_indices[1], upper_indices[0]
        ] = sums_matrix[:, :-n_params]
        solutions = np.linalg.solve(gram + ridge, sums_matrix[:, -n_params:, None])
        return pa.ListArray.from_arrays(
            np.arange(len(sums) + 1, dtype=np.int32) * n_params, solutions.ravel()
        )

    regressors = {"x0": "1d"} | {f"x{k}": f"factors[{k}]" for k in range(1, n_params)}
    regression_df = project(
        cells_df, key, "weight", **regressors, y="value - factors[0]"
    )
    products = [f"x{i} * x{j}" for i, j in zip(*upper_indices, strict=True)] + [
        f"{name} * y" for name in regressors
    ]
    equations_df = aggregate(
        regression_df,
        [key],
        sums=f"array({', '.join(f'sum(weight * {term})' for term in products)})",
    )
    return equations_df.select(key, solve_normal_equations("sums").alias("factors"))
