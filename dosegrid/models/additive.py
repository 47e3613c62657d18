"""Fits least-squares row and column effects of a sparsely observed matrix.

Given the column effects, each row effect is that row's mean residual. Substituting this leaves a linear
system in the column effects alone, which is solved by the preconditioned conjugate gradient method. Unlike
alternating means, it converges quickly even when rows share few columns. Each iteration is one pass
over the cached cells, and the effect vectors always stay on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from dosegrid.functions.sql import aggregate, with_columns, literal, project, quote
from dosegrid.operators.filters import drop_missing
from dosegrid.plans import limits
from dosegrid.plans.joins import lookup_join
from dosegrid.plans.parallel import cached
from dosegrid.plans.sized import Sized, materialize


class ConvergenceError(RuntimeError):
    """An iterative fit did not reach its tolerance."""


@dataclass(frozen=True)
class AdditiveEffects:
    """Fitted effects. `rows` and `columns` hold `key`, measurement count `n` and `effect`. Row effects average to 0."""

    grand_mean: float | None
    rows: DataFrame
    columns: DataFrame
    iterations: int
    largest_mean_residual: float


def aggregate_matrix_cells(
    df: DataFrame, row: str, column: str, value: str
) -> DataFrame:
    """Compute the count `n` and `mean` of each observed (`row_key`, `column_key`) cell, partitioned by `row_key`.

    Repeated measurements are aggregated first to limit skew: even a row with a third of them has one cell per column.
    """
    measurements = project(
        drop_missing(df, [row, column, value]),
        value,
        row_key=quote(row),
        column_key=quote(column),
    )
    cells = aggregate(
        measurements,
        ["row_key", "column_key"],
        n="count(*)",
        mean=f"avg({quote(value)})",
    )
    return cells.repartition(
        limits.shuffle_partitions(df.sparkSession), "row_key"
    ).sortWithinPartitions("row_key")


def fit_additive(
    df: DataFrame,
    row: str,
    column: str,
    value: str,
    tolerance: float = 5e-4,
    max_iterations: int = 2000,
) -> AdditiveEffects:
    """Fit `value = grand mean + row effect + column effect` until no mean residual exceeds `tolerance`."""
    with cached(aggregate_matrix_cells(df, row, column, value)) as cells:
        sum_exprs = {
            "n": "sum(n)",
            "residual": "sum(centred)",
            "total": "sum(n * mean)",
        }
        initial_df = aggregate(
            _center_by_row(cells, "mean"), ["column_key"], **sum_exprs
        )
        state = materialize(
            with_columns(initial_df, effect="0d", direction="residual / n"),
            grand_mean="sum(total) / sum(n)",
            **_convergence_metrics(),
        )
        grand_mean, metrics, iterations = (
            state.observed["grand_mean"],
            state.observed,
            0,
        )
        while metrics["largest"] > tolerance:
            if iterations == max_iterations:
                raise ConvergenceError(
                    f"a mean residual is still {metrics['largest']} after {iterations} iterations"
                )
            state, metrics = _conjugate_gradient_step(cells, state, metrics["norm"])
            iterations += 1

        fitted_df = lookup_join(
            cells,
            state.subset(lambda state_df: state_df.select("column_key", "effect")),
            ["column_key"],
            "inner",
        )
        levels_df = aggregate(
            fitted_df,
            ["row_key"],
            n="sum(n)",
            level="sum(n * (mean - effect)) / sum(n)",
        )
        row_levels = materialize(levels_df, centre="sum(n * level) / sum(n)")
    mean_level = literal(row_levels.observed["centre"])
    return AdditiveEffects(
        grand_mean,
        project(row_levels.frame, key="row_key", n="n", effect=f"level - {mean_level}"),
        project(
            state.frame,
            key="column_key",
            n="n",
            effect=f"effect + {mean_level} - {literal(grand_mean)}",
        ),
        iterations,
        metrics["largest"],
    )


def _convergence_metrics() -> dict[str, str]:
    return {
        "norm": "sum(residual * residual / n)",
        "largest": "coalesce(max(abs(residual / n)), 0)",
    }


def _center_by_row(cells: DataFrame, value: str) -> DataFrame:
    """Add `centred`: the cell's `value` minus its row's weighted mean, multiplied by the cell count `n`."""
    row_mean = f"sum(n * {value}) OVER (PARTITION BY row_key) / sum(n) OVER (PARTITION BY row_key)"
    return with_columns(cells, centred=f"n * ({value} - {row_mean})")


def _conjugate_gradient_step(
    cells: DataFrame, state: Sized, norm: float
) -> tuple[Sized, dict[str, float]]:
    """Apply one conjugate gradient update to each column's `effect`, `residual` and search `direction`."""
    joined_df = lookup_join(
        cells,
        state.subset(lambda state_df: state_df.select("column_key", "direction")),
        ["column_key"],
        "inner",
    )
    centered_df = _center_by_row(joined_df, "direction").select("column_key", "centred")
    sum_exprs = {
        name: f"sum({name})"
        for name in ("n", "effect", "residual", "direction", "centred")
    }
    merged_df = aggregate(
        centered_df.unionByName(state.frame, allowMissingColumns=True),
        ["column_key"],
        **sum_exprs,
    )
    materialized = materialize(merged_df, curvature="sum(direction * centred)")

    step_size = literal(norm / materialized.observed["curvature"])
    updated_df = with_columns(
        materialized.frame,
        effect=f"effect + {step_size} * direction",
        residual=f"residual - {step_size} * centred",
    )
    metrics = aggregate(updated_df, [], **_convergence_metrics()).first().asDict()
    next_state_df = with_columns(
        updated_df,
        direction=f"residual / n + {literal(metrics['norm'] / norm)} * direction",
    )
    return (
        Sized(
            next_state_df.drop("centred"), materialized.max_rows, materialized.max_bytes
        ),
        metrics,
    )
