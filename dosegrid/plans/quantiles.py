"""Exact, linearly interpolated quantiles for groups of any size.

Spark's `percentile` collects all distinct values of a group in one task. This module uses a
distributed selection algorithm instead:

1. Count each group's values in ordered buckets, and keep the *brackets*: the ranges that contain a
   target rank. Only counts are shuffled.
2. While a group's brackets contain more rows than one task should sort, subdivide them.
3. Sort the rows inside the brackets, typically a few percent of the input, and select the target ranks.

A bracket stores its group's ID and counts, its `_low` and `_high` bounds, its value `_count` and
the number of values `_before` it. A bracket with a single distinct value is *resolved*: its rows
are never fetched, so a value repeated a billion times costs nothing extra.

The input is scanned more than once, so materialize it first if it is non-deterministic.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from dosegrid.functions.missing import all_present, to_double_or_null
from dosegrid.functions.sql import (
    aggregate,
    any_of,
    with_columns,
    literal,
    join_identifiers,
    project,
)
from dosegrid.plans import limits
from dosegrid.plans.joins import lookup_join
from dosegrid.plans.sized import Sized, materialize

# Maps each output column to its quantile: a fraction, or a SQL expression over `n` and `n_rows` that
# gives a zero-based position in the sorted values.
Quantiles = Mapping[str, float | str]

MEDIAN = {"median": 0.5}
QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}

# Number of buckets on each side of zero. More buckets leave fewer rows to sort, but each task keeps a counter
# per group and bucket, so the optimum decreases as the group count grows. This never affects results.
RESOLUTION_FEW_GROUPS = 4096
RESOLUTION_DOZENS_OF_GROUPS = 1024
RESOLUTION_HUNDREDS_OF_GROUPS = 256

_MAX_SPLIT_POINTS = 1024
_GROUP_POSITION_COLUMNS = ("_group", "n_rows", "n", "_before")
_BRACKET_COLUMNS = (*_GROUP_POSITION_COLUMNS, "_bucket", "_low", "_high", "_count")
_UNRESOLVED_ROWS_EXPR = "IF(_low < _high, _count, 0)"


def describe_groups(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Quantiles,
    moments: bool = False,
    resolution: int = RESOLUTION_HUNDREDS_OF_GROUPS,
) -> Sized:
    """Compute summary statistics of `value` per group, usually in two scans. Best when most groups are large.

    Returns `n_rows`, the count `n` of values that are neither null nor NaN, `min_value`,
    `max_value` and one column per quantile. With `moments`, also returns `mean` and `sum_squares`, the
    sum of squared deviations from the mean. Rows with a missing key are dropped.
    """
    values_df = _bucketize(rows, keys, value, _magnitude_bucket(resolution))
    bucket_aggregates = {
        "_rows": "count(*)",
        "_low": "min(_value)",
        "_high": "max(_value)",
    }
    if moments:
        bucket_aggregates |= {"_sum": "sum(_value)", "_variance": "var_pop(_value)"}
    buckets_df = aggregate(
        values_df,
        [*keys, "_bucket"],
        **bucket_aggregates,
        _count="IF(_bucket IS NULL, 0, count(*))",
    )

    window_prefix = f"PARTITION BY {join_identifiers(keys)} ORDER BY _bucket ROWS BETWEEN UNBOUNDED PRECEDING"
    group_window = f"OVER ({window_prefix} AND UNBOUNDED FOLLOWING)"
    group_counts = {
        "n_rows": f"sum(_rows) {group_window}",
        "n": f"sum(_count) {group_window}",
    }
    statistics = {
        "min_value": f"min(_low) {group_window}",
        "max_value": f"max(_high) {group_window}",
    }
    if moments:
        statistics["mean"] = (
            f"try_divide(sum(_sum) {group_window}, sum(_count) {group_window})"
        )
    preceding_count = f"sum(_count) OVER ({window_prefix} AND CURRENT ROW) - _count"
    buckets_df = with_columns(
        buckets_df, **group_counts, **statistics, _before=preceding_count
    )
    if moments:
        sum_squares = (
            f"sum(_count * (_variance + pow(_sum / _rows - mean, 2))) {group_window}"
        )
        statistics["sum_squares"] = f"IF(min_value = max_value, 0, {sum_squares})"
        buckets_df = with_columns(buckets_df, sum_squares=statistics["sum_squares"])

    target_buckets_df = with_columns(
        buckets_df.filter(_contains_target_rank(quantiles)),
        _id="monotonically_increasing_id()",
    )
    brackets_df = with_columns(
        target_buckets_df,
        _group=f"min(_id) {group_window}",
        _open_rows=f"sum({_UNRESOLVED_ROWS_EXPR}) {group_window}",
    )
    return _select_quantiles(values_df, brackets_df, keys, list(statistics), quantiles)


def describe_small_groups(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Quantiles,
    /,
    **aggregates: str,
) -> Sized:
    """Compute summary statistics of `value` per group. Best when most groups are small, though a few may be huge.

    Returns `n_rows`, the count `n` of non-missing values, any extra `aggregates` and one column per
    quantile. Each group starts as a single bracket, since bucketing would give about one bucket per row.
    """
    values_df = _bucketize(rows, keys, value, "0")
    group_aggregates = {
        "n_rows": "count(*)",
        "n": "count(_value)",
        "_low": "min(_value)",
        "_high": "max(_value)",
    }
    groups_df = with_columns(
        aggregate(values_df, keys, **group_aggregates, **aggregates),
        _count="n",
        _id="monotonically_increasing_id()",
    )
    brackets_df = with_columns(
        groups_df,
        _group="_id",
        _bucket="0",
        _before="0L",
        _open_rows=_UNRESOLVED_ROWS_EXPR,
    )
    return _select_quantiles(values_df, brackets_df, keys, list(aggregates), quantiles)


def interpolate(lower: str, upper: str, weight: str) -> str:
    """Build a SQL expression that linearly interpolates from `lower` to `upper` by `weight`; exact if they are equal."""
    return (
        f"IF({lower} = {upper}, {lower}, (1 - {weight}) * {lower} + {weight} * {upper})"
    )


def _magnitude_bucket(resolution: int) -> str:
    """Build a SQL expression that maps doubles to ordered, roughly log-spaced buckets without knowing their range.

    Each operation is correctly rounded, so the mapping is monotonic.
    """
    return f"int(signum(_value) * ({resolution} - {resolution} / (1 + sqrt(sqrt(abs(_value))))))"


def _bucketize(
    rows: DataFrame, keys: Sequence[str], value: str, bucket_expr: str
) -> DataFrame:
    if not keys:
        raise ValueError(
            "quantiles need a key; stack the column to describe a whole table"
        )
    return with_columns(
        with_columns(
            rows.filter(all_present(rows, keys)), _value=to_double_or_null(value)
        ),
        _bucket=bucket_expr,
    )


def _quantile_position(quantile: float | str) -> str:
    if isinstance(quantile, str):
        return f"({quantile})"
    if not 0 <= quantile <= 1:
        raise ValueError(f"a quantile lies between 0 and 1, not at {quantile}")
    return f"({literal(float(quantile))} * (n - 1))"


def _contains_target_rank(quantiles: Quantiles) -> str:
    """Build a predicate matching ranges that contain a target rank, and the single range of a group with no values."""
    if not quantiles:
        raise ValueError(
            "ask for at least one quantile; a plain aggregate does the rest in one scan"
        )
    positions = map(_quantile_position, quantiles.values())
    contains_rank = any_of(
        f"_before <= ceil({position}) AND floor({position}) < _before + _count"
        for position in positions
    )
    return f"n = 0 OR (_count > 0 AND {contains_rank})"


def _select_quantiles(
    values_df: DataFrame,
    initial_brackets_df: DataFrame,
    keys: Sequence[str],
    statistic_columns: Sequence[str],
    quantiles: Quantiles,
) -> Sized:
    """Narrow the brackets until each group's `_open_rows` fit in one task, then compute the quantiles from them.

    Rows are shuffled and sorted by numeric group ID, which is far cheaper than using the grouping keys.
    """
    task_rows = limits.task_rows(values_df.sparkSession)
    initial_brackets = brackets = _materialize_brackets(
        project(
            initial_brackets_df,
            *keys,
            *_BRACKET_COLUMNS,
            "_open_rows",
            "_id",
            *statistic_columns,
        )
    )
    while brackets.observed["most_open_rows"] > task_rows:
        brackets = _materialize_brackets(
            _narrow_brackets(values_df, brackets, keys, quantiles, task_rows)
        )

    unresolved_df = project(
        _rows_in_brackets(values_df, brackets, keys, "_low < _high"),
        *_GROUP_POSITION_COLUMNS,
        "_value",
        _count="1L",
    )
    resolved_df = project(
        brackets.frame.filter("_low = _high"),
        *_GROUP_POSITION_COLUMNS,
        "_count",
        _value="_low",
    )
    bracket_window = (
        "PARTITION BY _group, _before ORDER BY _value ROWS UNBOUNDED PRECEDING"
    )
    candidates_df = unresolved_df.unionByName(resolved_df).repartition("_group")
    ranked_df = with_columns(
        candidates_df, _end=f"_before + sum(_count) OVER ({bracket_window})"
    )
    quantiles_df = aggregate(
        ranked_df,
        ["_group"],
        **{
            name: _value_at(_quantile_position(quantile))
            for name, quantile in quantiles.items()
        },
    )
    summary_df = initial_brackets.frame.filter("_id = _group").join(
        quantiles_df.hint("merge"), "_group", "left"
    )
    return Sized(
        project(summary_df, *keys, "n_rows", "n", *statistic_columns, *quantiles),
        initial_brackets.max_rows,
    )


def _value_at(position: str) -> str:
    """Build an aggregate for the interpolated value at `position`, where `_end` is each value's cumulative count."""
    lower, upper = (
        f"min(IF(_end > {round_func}({position}), _value, NULL))"
        for round_func in ("floor", "ceil")
    )
    return interpolate(lower, upper, f"max({position} - floor({position}))")


def _materialize_brackets(brackets_df: DataFrame) -> Sized:
    return materialize(brackets_df, most_open_rows="coalesce(max(_open_rows), 0)")


def _rows_in_brackets(
    values_df: DataFrame, brackets: Sized, keys: Sequence[str], condition: str
) -> DataFrame:
    """Return the values that fall in a bracket matching `condition`, joined with that bracket's columns."""
    selected_brackets = brackets.subset(
        lambda df: project(df.filter(condition), *keys, *_BRACKET_COLUMNS)
    )
    matched_df = lookup_join(
        project(values_df, *keys, "_bucket", "_value"),
        selected_brackets,
        [*keys, "_bucket"],
        "inner",
    )
    return matched_df.filter("_value BETWEEN _low AND _high")


def _narrow_brackets(
    values_df: DataFrame,
    brackets: Sized,
    keys: Sequence[str],
    quantiles: Quantiles,
    task_rows: int,
) -> DataFrame:
    """Split the brackets of oversized groups and keep the subranges that contain a target rank.

    Each bracket endpoint gets its own subrange, so every call makes progress, even when the
    endpoints are adjacent doubles or infinite.
    """
    is_oversized = f"_open_rows > {task_rows} AND coalesce(_low < _high, false)"
    num_splits = f"least({_MAX_SPLIT_POINTS}, 64 * ceil(_count / {task_rows}))"
    relative_position = (
        "nanvl(try_divide(_value / 2 - _low / 2, _high / 2 - _low / 2), 0d)"
    )
    subrange_id = f"CASE _value WHEN _low THEN -1 WHEN _high THEN -2 ELSE floor({relative_position} * {num_splits}) END"
    subranges_df = aggregate(
        with_columns(
            _rows_in_brackets(values_df, brackets, keys, is_oversized),
            _part=subrange_id,
        ),
        [*keys, *_GROUP_POSITION_COLUMNS, "_bucket", "_part"],
        _low="min(_value)",
        _high="max(_value)",
        _count="count(*)",
    )
    parent_window = (
        "PARTITION BY _group, _before ORDER BY _low ROWS UNBOUNDED PRECEDING"
    )
    ranked_df = with_columns(
        subranges_df, _before=f"_before + sum(_count) OVER ({parent_window}) - _count"
    )
    narrowed_df = project(
        ranked_df.filter(_contains_target_rank(quantiles)), *keys, *_BRACKET_COLUMNS
    )
    unchanged_df = project(
        brackets.frame.filter(f"NOT ({is_oversized})"), *keys, *_BRACKET_COLUMNS
    )
    return with_columns(
        narrowed_df.unionByName(unchanged_df),
        _open_rows=f"sum({_UNRESOLVED_ROWS_EXPR}) OVER (PARTITION BY _group)",
    )
