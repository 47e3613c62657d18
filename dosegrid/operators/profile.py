"""Data profiling: shapes, types, summary statistics and distinct counts. Scan counts do not grow with column count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dosegrid.functions.missing import to_double_or_null, null_if_nan
from dosegrid.functions.sql import (
    aggregate,
    with_columns,
    literal,
    join_literals,
    project,
)
from dosegrid.functions.statistics import sample_excess_kurtosis, sample_skewness
from dosegrid.operators.columns import (
    categorical_columns,
    numeric_columns,
    unpivot_columns,
    union_tables,
    pad_with_null_rows,
)
from dosegrid.operators.missingness import null_counts
from dosegrid.plans.quantiles import (
    RESOLUTION_FEW_GROUPS,
    RESOLUTION_DOZENS_OF_GROUPS,
    QUARTILES,
    Quantiles,
    describe_groups,
)
from dosegrid.plans.sized import Sized

PERCENTILES: Quantiles = {
    f"p{pct:02d}": pct / 100 for pct in (1, 5, 25, 50, 75, 95, 99)
}
_SHAPE_COLUMNS = ("skewness", "excess_kurtosis")
DISTRIBUTION_COLUMNS = (
    "n",
    "n_missing",
    "mean",
    "std",
    "min_value",
    *PERCENTILES,
    "max_value",
    *_SHAPE_COLUMNS,
)


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row and column counts."""
    return aggregate(df, [], n_rows="count(*)", n_columns=str(len(df.columns)))


def table_info(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type, kind and coverage."""
    kinds = dict.fromkeys(numeric_columns(df), "numeric") | dict.fromkeys(
        categorical_columns(df), "categorical"
    )

    def lookup_by_position(values: Sequence[str]) -> str:
        return f"elt(column_no, {join_literals(values)})"

    info_df = with_columns(
        null_counts(df),
        data_type=lookup_by_position([data_type for _, data_type in df.dtypes]),
        kind=lookup_by_position([kinds.get(column, "other") for column in df.columns]),
        n_columns=str(len(df.columns)),
    )
    return info_df.select(
        "column_name",
        "column_no",
        "data_type",
        "kind",
        "n_rows",
        "n_columns",
        "n_present",
        "n_missing",
        "coverage_pct",
    )


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], name_column: str = "column_name"
) -> DataFrame:
    """Unpivot numeric columns to long format, with a double `value` column that is null where missing."""
    return unpivot_columns(
        df,
        {column: to_double_or_null(column) for column in columns},
        name_column,
        "value",
    )


def summarize_groups(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Quantiles,
    resolution: int = RESOLUTION_DOZENS_OF_GROUPS,
) -> Sized:
    """Compute per-group `n_rows` and the count `n`, mean, sample stddev, range and exact quantiles of `value_column`."""
    stats = describe_groups(
        df, keys, value_column, quantiles, moments=True, resolution=resolution
    )
    return stats.then(
        lambda stats_df: with_columns(
            stats_df, std="sqrt(try_divide(sum_squares, n - 1))"
        ).drop("sum_squares")
    )


def describe_columns(
    df: DataFrame, columns: Sequence[str], quantiles: Quantiles = QUARTILES
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, range and exact quantiles of each numeric column."""
    values_df = pad_with_null_rows(
        unpivot_numeric_columns(df, columns), "column_name", columns
    )
    stats_df = summarize_groups(
        values_df, ["column_name"], "value", quantiles, RESOLUTION_FEW_GROUPS
    ).frame
    return project(
        stats_df,
        "column_name",
        "n",
        "mean",
        "std",
        "min_value",
        *quantiles,
        "max_value",
    )


def shape_aggregates(column: str) -> dict[str, str]:
    """Build aggregates for bias-corrected `skewness` and `excess_kurtosis`; both are 0 for a constant column."""
    value = to_double_or_null(column)
    n = f"count({value})"
    has_variance = f"min({value}) < max({value})"
    return {
        "skewness": sample_skewness(f"IF({has_variance}, skewness({value}), 0)", n),
        "excess_kurtosis": f"IF({has_variance} OR {n} < 4, {sample_excess_kurtosis(f'kurtosis({value})', n)}, 0)",
    }


def distribution_shape(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, missing count and `shape_aggregates` of each numeric column."""
    struct_exprs = []
    for column in columns:
        n = f"count({to_double_or_null(column)})"
        struct_exprs.append(
            f"struct({literal(column)}, {n}, count(*) - {n}, {', '.join(shape_aggregates(column).values())})"
        )
    shapes_df = aggregate(df, [], shapes=f"array({', '.join(struct_exprs)})")
    return shapes_df.selectExpr(
        "inline(shapes) AS (column_name, n, n_missing, skewness, excess_kurtosis)"
    )


def describe_distribution(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with a column's missing count, moments, seven exact percentiles and shape statistics."""
    shape_df = distribution_shape(df, [column]).drop("n")
    return (
        describe_columns(df, [column], PERCENTILES)
        .join(shape_df, "column_name")
        .select(*DISTRIBUTION_COLUMNS)
    )


def cardinality(df: DataFrame) -> DataFrame:
    """Compute the non-missing count and exact distinct count of each column.

    Columns of the same type are unpivoted together, so each is read once and none is cast to string.
    """
    exprs_by_type: dict[str, dict[str, str]] = {}
    for field in df.schema:
        exprs_by_type.setdefault(field.dataType.simpleString(), {})[field.name] = (
            null_if_nan(field)
        )
    count_dfs = []
    for value_exprs in exprs_by_type.values():
        non_null_df = unpivot_columns(df, value_exprs, "column_name", "value").filter(
            "value IS NOT NULL"
        )
        count_dfs.append(
            aggregate(non_null_df, ["column_name", "value"], n="count(*)").drop("value")
        )
    value_counts_df = pad_with_null_rows(
        union_tables(df.sparkSession, count_dfs), "column_name", df.columns
    )
    return aggregate(
        value_counts_df,
        ["column_name"],
        n_present="coalesce(sum(n), 0)",
        n_distinct="count(n)",
    )
