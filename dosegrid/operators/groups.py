"""Comparisons of the largest groups: ranked bar chart data and a matrix of medians."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from dosegrid.functions.sql import (
    aggregate,
    with_columns,
    make_unique_names,
    literal,
    project,
    quote,
    map_lookup,
)
from dosegrid.operators.categories import most_frequent
from dosegrid.operators.columns import literal_table, unpivot_columns
from dosegrid.operators.filters import filter_allowed_values
from dosegrid.operators.values import category_label_expr
from dosegrid.plans.quantiles import MEDIAN, describe_groups
from dosegrid.plans.windows import order_by_statistic, top_per_group


def top_k_groups(
    summary: DataFrame, label_column: str, k: int, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Return the `k` largest groups in `summary` by `n_rows`, breaking ties by ascending label."""
    return top_per_group(
        summary, partition_by, [desc("n_rows"), quote(label_column)], k, "_size_rank"
    ).drop("_size_rank")


def ranked_bars(summary: DataFrame, label_column: str, k: int) -> DataFrame:
    """Build bar chart data for the `k` largest groups, ranked by count (descending), mean and median (ascending)."""
    metric_exprs = {"count": "double(n_rows)", "mean": "mean", "median": "median"}
    bars = unpivot_columns(
        top_k_groups(summary, label_column, k),
        metric_exprs,
        "metric",
        "figure",
        [label_column],
    )
    with_sort_key = with_columns(bars, _signed="IF(metric = 'count', -figure, figure)")
    ranked_df = top_per_group(
        with_sort_key,
        ["metric"],
        [order_by_statistic("_signed"), quote(label_column)],
        k,
    )
    return project(ranked_df, "metric", label_column, "figure", "rank_no")


def rank_by_median(summary: DataFrame, label_column: str, k: int) -> DataFrame:
    """Return the `k` largest groups in `summary`, with `rank_no` assigned by ascending median."""
    return top_per_group(
        top_k_groups(summary, label_column, k),
        [],
        [order_by_statistic("median"), quote(label_column)],
        k,
    )


@dataclass(frozen=True)
class Grid:
    """Cartesian product of the most frequent labels of two columns, indexed in row-major order."""

    row: str
    column: str
    row_labels: Sequence[str]
    column_labels: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, row_key: str, column_key: str, n_rows: int, n_columns: int
    ) -> "Grid":
        """Build a grid from the most frequent labels of both columns in one scan."""
        top_labels = most_frequent(df, {row_key: n_rows, column_key: n_columns})
        return cls(row_key, column_key, top_labels[row_key], top_labels[column_key])

    def cell(self, df: DataFrame) -> str:
        """Return a SQL expression for each row's cell index, which is null for rows outside the grid."""
        width = len(self.column_labels)
        row_offset = map_lookup(
            category_label_expr(df, self.row),
            {label: width * i for i, label in enumerate(self.row_labels)},
        )
        column_offset = map_lookup(
            category_label_expr(df, self.column),
            {label: i for i, label in enumerate(self.column_labels)},
        )
        return f"int({row_offset} + {column_offset})"

    def medians(self, cell_stats: DataFrame) -> "MedianMatrix":
        """Build the matrix, including empty cells, from a DataFrame of `cell`, `n` and `median`."""
        cells = [
            (index, *labels)
            for index, labels in enumerate(product(self.row_labels, self.column_labels))
        ]
        grid_df = literal_table(
            cell_stats.sparkSession, "cell int, _row string, _column string", cells
        )
        combined_df = grid_df.unionByName(
            project(cell_stats, "n", "median", cell="int(cell)"),
            allowMissingColumns=True,
        )
        label_exprs = {self.row: "max(_row)", self.column: "max(_column)"}
        matrix = aggregate(
            combined_df,
            ["cell"],
            **label_exprs,
            n="coalesce(max(n), 0)",
            median="max(median)",
        )
        return MedianMatrix(matrix.drop("cell"), self.column_labels)


@dataclass(frozen=True)
class MedianMatrix:
    """Medians for every row and column label pair. `cells` holds both labels, `n` and `median` in long format."""

    cells: DataFrame
    column_labels: Sequence[str]

    def wide(self) -> DataFrame:
        """Pivot to one row per row label and one column per column label, both sorted."""
        row_key, column_key = self.cells.columns[:2]
        pivot_exprs = {
            name: f"max(IF({quote(column_key)} = {literal(label)}, median, NULL))"
            for label, name in make_unique_names(
                sorted(self.column_labels), reserved=[row_key]
            ).items()
        }
        matrix = (
            aggregate(self.cells, [row_key], **pivot_exprs)
            if pivot_exprs
            else project(self.cells, row_key)
        )
        return matrix.orderBy(quote(row_key))


def median_matrix(
    df: DataFrame,
    row_key: str,
    column_key: str,
    value_column: str,
    n_rows: int,
    n_columns: int,
) -> MedianMatrix:
    """Compute the median of `value_column` for each pair of the two keys' most frequent labels, including empty pairs."""
    grid = Grid.of(df, row_key, column_key, n_rows, n_columns)
    filtered_df = filter_allowed_values(
        df, {row_key: grid.row_labels, column_key: grid.column_labels}
    )
    cell_stats = describe_groups(
        project(filtered_df, cell=grid.cell(df), value=quote(value_column)),
        ["cell"],
        "value",
        MEDIAN,
    )
    return grid.medians(cell_stats.frame)
