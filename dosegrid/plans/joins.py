"""Skew-tolerant equi-joins: broadcast when one side is small enough, salted otherwise."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr
from pyspark.sql.types import LongType

from dosegrid.functions.sql import (
    aggregate,
    all_of,
    with_columns,
    join_identifiers,
    project,
    quote,
    break_codegen_fusion,
)
from dosegrid.plans import limits
from dosegrid.plans.sized import Sized, materialize

# Only this many of the hottest keys are salted. Any other key accounts for less than 1/10,000 of
# the join's work and is joined unsalted, as a cold key.
_MAX_SALTED_KEYS = 10_000
_MAX_CELL_TASKS = 100_000
_LOOKUPS_PER_METHOD = 12
_GRID_COLUMNS = ("_grid_rows", "_grid_columns", "_first_cell")


def lookup_join(
    df: DataFrame, lookup: Sized, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `lookup` onto `df`, keeping the columns of `df` first. Null keys never match.

    A small enough lookup table is broadcast, so `df` is not shuffled. A larger one is joined with
    the hot keys salted. A stream cannot be counted in advance, so it falls back to a plain shuffle join.
    """
    return _lookup_join(df, lookup, keys, how, counted=df)


def lookup_join_all(
    df: DataFrame, lookups: Sequence[tuple[Sized, Sequence[str]]]
) -> DataFrame:
    """Left-join several lookup tables, each on its own unique keys. The largest goes first, while rows are narrowest."""
    joined_df = df
    for index, (lookup, keys) in enumerate(
        sorted(lookups, key=lambda entry: entry[0].max_rows, reverse=True)
    ):
        if index and index % _LOOKUPS_PER_METHOD == 0:
            joined_df = break_codegen_fusion(joined_df)
        joined_df = _lookup_join(joined_df, lookup, keys, "left", counted=df)
    return joined_df


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join two large DataFrames, splitting each hot key across a grid of tasks.

    A hot key's left rows are distributed over the grid's rows and its right rows over the columns,
    so each pair is joined in exactly one cell. Unlike Spark's built-in skew handling, this also splits
    keys whose inputs are small but whose output explodes. All other keys use a plain join, which
    adaptive query execution (AQE) is free to resize or convert to a broadcast join.
    """
    if not nulls_match:
        right = right.filter(all_of(f"{quote(key)} IS NOT NULL" for key in keys))
    grids = _build_salt_grids(left, right, keys, how)
    if grids.max_rows == 0:
        return _equi_join(left, right, keys, how, nulls_match)
    sides = [_with_salt_grid(side, grids, keys) for side in (left, right)]
    cold_df = _equi_join(
        *(side.filter("_first_cell IS NULL").drop(*_GRID_COLUMNS) for side in sides),
        keys,
        how,
        nulls_match,
    )

    # Partition directly by cell ID: a cell's size in bytes understates its cost, and hash partitioning would cause collisions.
    num_partitions = min(grids.observed["cells"], _MAX_CELL_TASKS)
    hot_left, hot_right = (
        _replicate_to_grid_cells(
            _with_round_robin_salt(side.filter("_first_cell IS NOT NULL")), is_left
        ).repartitionById(num_partitions, "_grid_cell")
        for side, is_left in zip(sides, (True, False), strict=True)
    )
    hot_df = _equi_join(
        hot_left,
        hot_right.drop(*keys).hint("merge"),
        ["_grid_cell"],
        how,
        nulls_match=False,
    )
    return cold_df.unionByName(hot_df.drop("_grid_cell"))


def _lookup_join(
    df: DataFrame, lookup: Sized, keys: Sequence[str], how: str, counted: DataFrame
) -> DataFrame:
    """Join `lookup` onto `df`, detecting hot keys in `counted`, which has the same keys but may be cheaper to compute.

    Lookups are chained, so `df` must be scanned only once: hot and cold keys share a single join.
    """
    if not lookup.fits_broadcast:
        lookup = lookup.remeasured()
    if lookup.fits_broadcast or df.isStreaming:
        return _equi_join(
            df, lookup.join_side(), keys, how, nulls_match=False, by_hash=True
        )
    grids = _build_salt_grids(counted, lookup.frame, keys, how)
    if grids.max_rows == 0:
        return _equi_join(df, lookup.join_side(), keys, how, nulls_match=False)
    # Duplicate rows within a partition get the same salt. That is safe, since a single task has already processed them all.
    salted_df = with_columns(
        _with_salt_grid(df, grids, keys),
        _grid_turn=f"xxhash64(spark_partition_id(), {_row_hash(df)})",
    )
    replicated_lookup_df = _replicate_to_grid_cells(
        _with_round_robin_salt(_with_salt_grid(lookup.frame, grids, keys)),
        is_left=False,
    )
    joined_df = _equi_join(
        _replicate_to_grid_cells(salted_df, is_left=True),
        replicated_lookup_df.hint("merge"),
        [*keys, "_grid_cell"],
        how,
        nulls_match=False,
    )
    return joined_df.drop("_grid_cell")


def _equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool,
    by_hash: bool = False,
) -> DataFrame:
    """Equi-join two DataFrames, keeping the left side's key columns.

    Spark probes a broadcast table about three times faster with a single bigint key than with string
    or composite keys. `by_hash` therefore joins on a hash of the keys and verifies the keys on each match.
    """
    aliases = {key: f"_key_{position}" for position, key in enumerate(keys)}
    equality_op = "<=>" if nulls_match else "="
    condition = all_of(
        f"{quote(key)} {equality_op} {alias}" for key, alias in aliases.items()
    )
    left_types, right_types = (
        [side.schema[key].dataType for key in keys] for side in (left, right)
    )
    if by_hash and left_types == right_types != [LongType()]:
        # Wrapping the comparison in greatest() keeps it a filter, so Spark does not add it back to the join key.
        condition = f"{_key_hash(keys)} = {_key_hash(aliases.values())} AND greatest({condition}, false)"
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def _key_hash(keys: Iterable[str]) -> str:
    return f"xxhash64({join_identifiers(keys)})"


def _row_hash(df: DataFrame) -> str:
    """Build a SQL expression that hashes a row. Maps are unordered and unhashable, so they are cast to strings."""
    values = (
        f"string({quote(name)})" if "map<" in dtype else quote(name)
        for name, dtype in df.dtypes
    )
    return f"xxhash64({', '.join(f'{value}, {value} IS NULL' for value in values)})"


def _build_salt_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> Sized:
    """Build a salt grid per hot key, sized for its workload and shaped to limit replication. Cell IDs are globally unique.

    In a non-inner join, each left row must see all of its matches, so the grid has a single column.
    """
    if how not in ("inner", "left", "left_semi"):
        raise ValueError(f"a salted join is inner, left or left_semi, not {how!r}")
    spark = left.sparkSession
    task_rows = limits.task_rows(spark)
    keys_df = project(left, *keys, _is_left="true").unionByName(
        project(right, *keys, _is_left="false")
    )
    counts_df = aggregate(
        keys_df, keys, _left="count_if(_is_left)", _right="count_if(NOT _is_left)"
    )
    cost_df = with_columns(
        counts_df, _work="double(greatest(_left, 1)) * greatest(_right, 1)"
    )
    hot_keys_df = (
        cost_df.filter(f"_work > {task_rows}")
        .orderBy(desc("_work"))
        .limit(_MAX_SALTED_KEYS)
    )

    num_cells = (
        f"least(ceil(_work / {task_rows}), {4 * limits.shuffle_partitions(spark)})"
    )
    balanced_height = f"greatest(1, least({num_cells}, ceil(sqrt({num_cells} * (_left / greatest(_right, 1))))))"
    height = balanced_height if how == "inner" else num_cells
    grids_df = project(
        hot_keys_df,
        *keys,
        _grid_rows=height,
        _grid_columns=f"ceil({num_cells} / {height})",
    )
    grid_size = "_grid_rows * _grid_columns"
    numbered_df = with_columns(
        grids_df,
        _first_cell=f"sum({grid_size}) OVER (ORDER BY {grid_size} ROWS UNBOUNDED PRECEDING) - {grid_size}",
    )
    return materialize(numbered_df, cells=f"sum({grid_size})")


def _with_salt_grid(df: DataFrame, grids: Sized, keys: Sequence[str]) -> DataFrame:
    """Add the grid columns for each row's key, null for cold keys. The grid count is capped, so they are always broadcast."""
    return _equi_join(
        df, grids.frame.hint("broadcast"), keys, "left", nulls_match=True, by_hash=True
    )


def _with_round_robin_salt(df: DataFrame) -> DataFrame:
    """Assign salts round-robin within each partition, so that even duplicate rows are spread evenly.

    Rows are first sorted by a hash of their values, so a retried task assigns the same salts regardless of input order.
    """
    sorted_df = df.sortWithinPartitions("_first_cell", expr(_row_hash(df)))
    return with_columns(
        sorted_df,
        _grid_turn="monotonically_increasing_id() + hash(spark_partition_id())",
    )


def _replicate_to_grid_cells(df: DataFrame, is_left: bool) -> DataFrame:
    """Replicate each left row across the grid row its salt selects, and each right row across the grid column."""
    row, column = "_grid_row", "_grid_column"
    salt_axis, replication_axis = (row, column) if is_left else (column, row)
    salted_df = with_columns(df, **{salt_axis: f"pmod(_grid_turn, {salt_axis}s)"})
    replicated_df = with_columns(
        salted_df,
        **{
            replication_axis: f"explode(sequence(0, coalesce({replication_axis}s, 1) - 1))"
        },
    )
    assigned_df = with_columns(
        replicated_df,
        _grid_cell=f"int(coalesce(_first_cell + {row} * _grid_columns + {column}, 0))",
    )
    return assigned_df.drop(*_GRID_COLUMNS, "_grid_turn", row, column)
