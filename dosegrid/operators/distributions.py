"""Per-group histograms and kernel density estimates."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from dosegrid.functions.missing import to_double_or_null
from dosegrid.functions.sql import aggregate, with_columns, project
from dosegrid.operators.filters import drop_missing
from dosegrid.plans.joins import lookup_join
from dosegrid.plans.sized import Sized, materialize

# Number of series terms for `density_curves`: accurate to about 12 digits and to 0.1%, respectively.
EXACT_SERIES_TERMS = 14
APPROX_SERIES_TERMS = 5

_CELLS_PER_BANDWIDTH = 8
# Beyond this many bandwidths, a Gaussian kernel is below 1e-36 of its peak.
_KERNEL_RADIUS = 13


def value_ranges(df: DataFrame, keys: Sequence[str], value_column: str) -> Sized:
    """Compute each group's `n`, `min_value`, `max_value` and `std`, for reuse by histograms and density curves."""
    agg_exprs = {
        "n": "count(*)",
        "min_value": "min(_value)",
        "max_value": "max(_value)",
        "std": "stddev_samp(_value)",
    }
    return materialize(
        aggregate(_select_numeric_values(df, keys, value_column), keys, **agg_exprs)
    )


def histogram(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    bins: int,
    ranges: Sized | None = None,
) -> DataFrame:
    """Count each group's values in `bins` equal-width bins from its minimum to its maximum, including empty bins.

    As in NumPy, the last bin includes its upper edge and a constant group's range is widened by 1.
    Pass precomputed `ranges` (each group's `min_value` and `max_value`) to avoid an extra scan.
    """
    values = _select_numeric_values(df, keys, value_column)
    ranges = ranges or value_ranges(df, keys, value_column)
    margin = "IF(min_value = max_value, 0.5d, 0d)"
    bounds = ranges.subset(
        lambda ranges_df: project(
            ranges_df,
            *keys,
            _low=f"min_value - {margin}",
            _high=f"max_value + {margin}",
        )
    )
    bin_width = f"((_high - _low) / {bins})"
    last_bin = bins - 1

    def bin_edge_expr(bin_index: str) -> str:
        return f"_low + ({bin_index}) * {bin_width}"

    # Floating-point division can be off by one bin for a value on an edge, so check the estimate against the edges.
    estimated_bin = (
        f"int(least(floor(try_divide(_value - _low, {bin_width})), {last_bin}))"
    )
    corrected_bin = f"""CASE
        WHEN _value < {bin_edge_expr("_guess")} THEN _guess - 1
        WHEN _guess < {last_bin} AND _value >= {bin_edge_expr("_guess + 1")} THEN _guess + 1
        ELSE _guess
    END"""
    binned = project(
        with_columns(lookup_join(values, bounds, keys, "inner"), _guess=estimated_bin),
        *keys,
        bin_no=corrected_bin,
        n="1L",
    )
    edges = project(
        with_columns(bounds.frame, bin_no=f"explode(sequence(0, {last_bin}))"),
        *keys,
        "bin_no",
        bin_low=bin_edge_expr("bin_no"),
        bin_high=f"IF(bin_no = {last_bin}, _high, {bin_edge_expr('bin_no + 1')})",
        n="0L",
    )
    all_bins = edges.unionByName(binned, allowMissingColumns=True)
    return aggregate(
        all_bins,
        [*keys, "bin_no"],
        bin_low="max(bin_low)",
        bin_high="max(bin_high)",
        n="sum(n)",
    )


def density_curves(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    n_points: int = 200,
    terms: int = EXACT_SERIES_TERMS,
    ranges: Sized | None = None,
) -> DataFrame:
    """Evaluate each group's Gaussian KDE, with Scott's bandwidth, at `n_points` evenly spaced points in its range.

    Follows the fast Gauss transform (Greengard and Strain, 1991) to avoid a cross join of values and
    points. With offsets measured in bandwidths from the centre of a narrow cell, a value at `d`
    contributes `exp(-t^2/2) * sum_k(t^k / k! * d^k * exp(-d^2/2))` to a point at `t`. The factors in `d`
    are summed per cell in one aggregation, so only cells are paired with points. Since `|d| <= 1/16`, a
    few `terms` of the series are enough. Groups with fewer than two distinct values produce no rows.
    Pass the result of `value_ranges` as `ranges` to avoid an extra scan.
    """
    values = _select_numeric_values(df, keys, value_column)
    param_exprs = {
        "_bandwidth": "std * pow(n, -0.2)",
        "_step": f"(max_value - min_value) / {n_points - 1}",
    }
    kde_params = (ranges or value_ranges(df, keys, value_column)).subset(
        lambda ranges_df: with_columns(
            ranges_df.filter("min_value < max_value AND std > 0"), **param_exprs
        ).drop("std")
    )

    scaled = with_columns(
        lookup_join(values, kde_params, keys, "inner"),
        _scaled="(_value - min_value) / _bandwidth",
    )
    cell_index = f"rint(_scaled * {_CELLS_PER_BANDWIDTH})"
    offsets = project(
        scaled,
        *keys,
        _cell=f"bigint({cell_index})",
        _d=f"_scaled - {cell_index} / {_CELLS_PER_BANDWIDTH}",
    )
    moment_exprs = {f"_moment_{k}": f"sum(_kernel{' * _d' * k})" for k in range(terms)}
    cell_moments = aggregate(
        with_columns(offsets, _kernel="exp(-_d * _d / 2)"),
        [*keys, "_cell"],
        **moment_exprs,
    )

    cell_centre = f"_cell / {_CELLS_PER_BANDWIDTH}"
    first_point = f"int(greatest(0, floor(({cell_centre} - {_KERNEL_RADIUS}) * _bandwidth / _step)))"
    last_point = f"int(least({n_points - 1}, ceil(({cell_centre} + {_KERNEL_RADIUS}) * _bandwidth / _step)))"
    cell_points = with_columns(
        lookup_join(cell_moments, kde_params, keys, "inner"),
        point_no=f"explode(sequence({first_point}, {last_point}))",
    )
    series_expr = f"_moment_{terms - 1}"
    for k in range(terms - 1, 0, -1):
        series_expr = f"(_moment_{k - 1} + _t / {k} * {series_expr})"
    distances = with_columns(
        cell_points, _t=f"point_no * _step / _bandwidth - {cell_centre}"
    )
    contributions = project(
        distances,
        *keys,
        "point_no",
        _mass=f"exp(-_t * _t / 2) * greatest({series_expr}, 0)",
    )
    all_points = project(
        kde_params.frame,
        *keys,
        point_no=f"explode(sequence(0, {n_points - 1}))",
        _mass="0d",
    )
    totals = aggregate(
        contributions.unionByName(all_points), [*keys, "point_no"], _mass="sum(_mass)"
    )
    return project(
        lookup_join(totals, kde_params, keys, "inner"),
        *keys,
        "point_no",
        "n",
        "min_value",
        "max_value",
        x=f"IF(point_no = {n_points - 1}, max_value, min_value + point_no * _step)",
        density=f"_mass / (n * _bandwidth * {math.sqrt(2 * math.pi)!r}d)",
    )


def density_overlay(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    bins: int,
    ranges: Sized | None = None,
) -> DataFrame:
    """Compute exact density curves with a `height` scaled to overlay a histogram of `bins` bins.

    Densities below 1e-15 are set to 0.
    """
    curves = with_columns(
        density_curves(df, keys, value_column, ranges=ranges),
        density="IF(density < 1e-15, 0, density)",
    )
    height_expr = f"density * n * (max_value - min_value) / {bins}"
    return project(curves, *keys, "point_no", "x", "density", height=height_expr)


def _select_numeric_values(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    if not keys:
        raise ValueError(
            "a distribution needs a key; stack the column to describe a whole table"
        )
    return project(
        drop_missing(df, [*keys, value_column]),
        *keys,
        _value=to_double_or_null(value_column),
    )
