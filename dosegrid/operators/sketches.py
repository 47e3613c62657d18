"""Single-pass approximate aggregations using small mergeable sketches, for when exact results are too expensive."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from dosegrid.functions.missing import all_present, to_double_or_null
from dosegrid.functions.sql import aggregate, literal, join_identifiers, project
from dosegrid.plans.quantiles import Quantiles
from dosegrid.plans.scratch import checkpoint
from dosegrid.plans.settings import default_settings

# By default, Spark falls back to sort-based aggregation of a task's whole input after 128 groups with sketches.
_SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048"
}

# A KLL sketch of size k has a rank error of about 3/k at 99% confidence, so 10/k is a safe upper bound.
_KLL_SIZE_TIMES_ERROR = 10
_MAX_KLL_SIZE = 65_535


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Quantiles,
    rank_error: float,
) -> DataFrame:
    """Compute the exact value count `n` and approximate quantiles per group, within `rank_error` of their true rank."""
    sketch_size = math.ceil(_KLL_SIZE_TIMES_ERROR / rank_error)
    if not 8 <= sketch_size <= _MAX_KLL_SIZE:
        raise ValueError(
            f"a sketch cannot promise a rank error of {rank_error}; use exact quantiles"
        )
    value_expr = to_double_or_null(value_column)
    sketches_df = aggregate(
        df,
        keys,
        n=f"count({value_expr})",
        _sketch=f"kll_sketch_agg_double({value_expr}, {sketch_size})",
    )
    estimate_exprs = {
        name: f"IF(n = 0, NULL, kll_sketch_get_quantile_double(_sketch, {literal(float(fraction))}))"
        for name, fraction in quantiles.items()
    }
    with default_settings(df.sparkSession, _SKETCH_AGGREGATION_CONF):
        return checkpoint(project(sketches_df, *keys, "n", **estimate_exprs))


def estimate_distinct(
    df: DataFrame,
    keys: Sequence[str],
    column_sets: Mapping[str, Sequence[str]],
    precision_bits: int = 14,
) -> DataFrame:
    """Compute the exact `n_rows` and an approximate distinct count of each column set per group.

    Rows with a missing value in a column set are excluded from its distinct count. A theta sketch keeps
    the smallest hashes, so duplicates and row order do not affect the result. It is exact up to
    `2 ** precision_bits` values; beyond that, the error is about 0.8 percent at 14 bits.
    """
    estimate_exprs = {}
    for name, columns in column_sets.items():
        hash_expr = f"IF({all_present(df, columns)}, xxhash64({join_identifiers(columns)}), NULL)"
        estimate_exprs[name] = (
            f"theta_sketch_estimate(theta_sketch_agg({hash_expr}, {precision_bits}))"
        )
    return aggregate(df, keys, n_rows="count(*)", **estimate_exprs)
