"""Pairwise correlations between the columns of a sparse matrix stored in long format."""

from pyspark.sql import DataFrame

from dosegrid.functions.sql import aggregate, project, quote
from dosegrid.operators.filters import drop_missing
from dosegrid.plans.parallel import repartition_across_cores


def correlate_columns(
    df: DataFrame, row_key: str, column_key: str, value_column: str, min_shared: int = 3
) -> DataFrame:
    """Compute the Pearson `correlation` of each column pair `a` < `b` over the `n_shared` rows that have both.

    Duplicate measurements of a cell are averaged first, so each row has at most one value per column.
    Pairs are partially aggregated as they are generated, so only their moments are shuffled. The
    correlation is null if either column is constant, to nine decimal places, over the shared rows.
    """
    valid_df = project(
        drop_missing(df, [row_key, column_key, value_column]),
        row=quote(row_key),
        key=quote(column_key),
        y=quote(value_column),
    )
    cell_means = repartition_across_cores(
        aggregate(valid_df, ["row", "key"], y="avg(y)"), "row"
    )
    row_arrays = aggregate(
        cell_means, ["row"], cells="sort_array(collect_list(struct(key, y)))"
    )
    exploded = row_arrays.selectExpr("cells", "posexplode(cells) AS (before, later)")
    pairs = exploded.selectExpr(
        "later.key AS b", "later.y AS y", "inline(slice(cells, 1, before)) AS (a, x)"
    )
    has_variance = " AND ".join(
        f"round(min({column}), 9) < round(max({column}), 9)" for column in "xy"
    )
    pearson_expr = "greatest(-1d, least(1d, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))))"
    correlations = aggregate(
        pairs,
        ["a", "b"],
        n_shared="count(*)",
        correlation=f"IF({has_variance}, {pearson_expr}, NULL)",
    )
    return correlations.filter(f"n_shared >= {int(min_shared)}")
