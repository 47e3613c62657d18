"""Skew-safe ranking and window aggregates that never send an unbounded group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from dosegrid.functions.sql import (
    aggregate,
    with_columns,
    join_identifiers,
    project,
    quote,
    quote_all,
)
from dosegrid.plans import limits
from dosegrid.plans.joins import lookup_join
from dosegrid.plans.scratch import checkpoint
from dosegrid.plans.sized import Sized, materialize

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row's position within its partition in this many low bits.
_POSITION_BITS = 33


def order_by_statistic(column: str, descending: bool = False) -> Column:
    """Build a nulls-last sort order for a computed double, rounded to nine decimals to ignore floating-point error."""
    rounded = expr(f"round({quote(column)}, 9)")
    return rounded.desc_nulls_last() if descending else rounded.asc_nulls_last()


def top_per_group(
    frame: DataFrame, keys: Sequence[str], order: Order, k: int, name: str = "rank_no"
) -> DataFrame:
    """Return the top `k` rows of each group with their rank. Spark applies the limit before the shuffle."""
    if not keys:
        return _window_rank(frame.orderBy(*order).limit(k), keys, order, name)
    row_number = F.row_number().over(
        Window.partitionBy(*quote_all(keys)).orderBy(*order)
    )
    top_df = frame.withColumn(name, row_number).filter(f"{quote(name)} <= {k}")
    return with_columns(top_df, **{name: f"bigint({quote(name)})"})


def rank_within_groups(
    table: Sized, keys: Sequence[str], order: Order, name: str = "rank_no"
) -> Sized:
    """Number each group's rows from 1, using a window for small tables and a range-partitioned sort otherwise."""
    rank_func = _window_rank if table.fits_one_task else number_rows
    return table.then(lambda df: rank_func(df, keys, order, name))


def number_rows(
    frame: DataFrame, keys: Sequence[str], order: Order, name: str = "rank_no"
) -> DataFrame:
    """Number each group's rows from 1, for groups of any size. Keys must not be null.

    Rows are range-partitioned and sorted, and each partition's numbering is offset by the row counts of
    the preceding ones. The checkpoint fixes the partition boundaries, which Spark would otherwise
    resample on each evaluation. Without keys, the result is in rank order at any size.
    """
    # Break ties by source partition ID, so that even duplicate rows are spread across partitions.
    sort_keys = [*quote_all(keys), *order, "_origin"]
    tagged_df = with_columns(frame, _origin="spark_partition_id()")
    partitioned_df = tagged_df.repartitionByRange(
        limits.shuffle_partitions(frame.sparkSession), *sort_keys
    )
    checkpointed_df = checkpoint(
        with_columns(
            partitioned_df.sortWithinPartitions(*sort_keys),
            _id="monotonically_increasing_id()",
        )
    )
    sliced_df = with_columns(
        checkpointed_df, _slice=f"shiftright(_id, {_POSITION_BITS})"
    )

    counts_df = aggregate(
        sliced_df, [*keys, "_slice"], _count="count(*)", _last_id="max(_id)"
    )
    last_rank = F.sum("_count").over(
        Window.partitionBy(*quote_all(keys)).orderBy("_slice")
    )
    offsets_df = project(
        counts_df.withColumn("_last_rank", last_rank),
        *keys,
        "_slice",
        _offset="_last_rank - _last_id",
    )
    if keys:
        joined_df = lookup_join(
            sliced_df, materialize(offsets_df), [*keys, "_slice"], "inner"
        )
    else:
        # With one offset per partition, the offsets can always be broadcast, which avoids a shuffle and preserves row order.
        joined_df = sliced_df.join(checkpoint(offsets_df).hint("broadcast"), "_slice")
    return project(joined_df, *frame.columns, **{name: "_id + _offset"})


def with_group_aggregates(
    table: Sized, keys: Sequence[str], /, **aggregates: str
) -> Sized:
    """Add aggregates over each row's group, such as `total="sum(n)"`. Keys must not be null."""
    if table.fits_one_task:
        window_exprs = {
            name: f"{agg_expr} OVER (PARTITION BY {join_identifiers(keys)})"
            for name, agg_expr in aggregates.items()
        }
        return table.then(lambda df: with_columns(df, **window_exprs))
    materialized = table.remeasured()
    return materialized.then(
        lambda df: lookup_join(
            df, materialize(aggregate(df, keys, **aggregates)), keys, "inner"
        )
    )


def with_running_aggregates(
    frame: DataFrame,
    slice_keys: Sequence[str],
    order: str,
    agg_func: str,
    /,
    **values: str,
) -> DataFrame:
    """Add the running `sum`, `min` or `max` of `values`, over rows ordered by `slice_keys` and then by `order`.

    Each slice must fit in one task. Its running aggregate is combined with the totals of the preceding
    slices, which take one row each. `frame` is scanned twice.
    """
    preceding_window = f"OVER (ORDER BY {join_identifiers(slice_keys)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    totals_df = aggregate(
        frame,
        slice_keys,
        **{name: f"{agg_func}({value})" for name, value in values.items()},
    )
    preceding_totals_df = project(
        totals_df,
        *slice_keys,
        **{
            f"_before{name}": f"{agg_func}({quote(name)}) {preceding_window}"
            for name in values
        },
    )

    running_window = f"OVER (PARTITION BY {join_identifiers(slice_keys)} ORDER BY {order} ROWS UNBOUNDED PRECEDING)"
    combine_template = {
        "sum": "coalesce({0} + {1}, {0}, {1})",
        "min": "least({0}, {1})",
        "max": "greatest({0}, {1})",
    }[agg_func]
    running_exprs = {
        name: combine_template.format(
            quote(f"_before{name}"), f"{agg_func}({value}) {running_window}"
        )
        for name, value in values.items()
    }
    return project(
        lookup_join(frame, materialize(preceding_totals_df), slice_keys, "inner"),
        *frame.columns,
        **running_exprs,
    )


def _window_rank(
    frame: DataFrame, keys: Sequence[str], order: Order, name: str
) -> DataFrame:
    window = Window.partitionBy(*quote_all(keys)).orderBy(*order)
    return frame.withColumn(name, F.row_number().over(window).cast("bigint"))
