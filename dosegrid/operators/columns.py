"""Helpers to select, validate, rename, unpivot and union columns. None of them triggers a Spark job."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import NumericType, StringType, StructType

from dosegrid.functions.sql import Scalar, join_literals, project, quote, quote_all

log = logging.getLogger(__name__)

OnMissing = Literal["error", "warn", "ignore"]


class MissingColumnError(KeyError):
    """Raised when a table is missing a required column."""

    def __str__(self) -> str:
        return self.args[0]


def existing_columns(
    df: DataFrame,
    columns: Sequence[str],
    on_missing: OnMissing = "error",
    table: str = "the table",
) -> list[str]:
    """Return the `columns` that exist in `df`, in the requested order."""
    if on_missing not in ("error", "warn", "ignore"):
        raise ValueError(f"on_missing is error, warn or ignore, not {on_missing!r}")
    available = df.columns
    missing = ", ".join(column for column in columns if column not in available)
    if missing and on_missing == "error":
        raise MissingColumnError(
            f"{table} lacks {missing}; its columns are {', '.join(available)}"
        )
    if missing and on_missing == "warn":
        log.warning("%s lacks %s; going on with the other columns", table, missing)
    return [column for column in columns if column in available]


def require_columns(
    df: DataFrame, columns: Sequence[str], table: str = "the table"
) -> None:
    """Raise `MissingColumnError`, listing the missing and available columns, unless `df` has all `columns`."""
    existing_columns(df, columns, "error", table)


def resolve_column(df: DataFrame, preferred: str, fallback: str) -> str:
    """Return `preferred` if that column exists, otherwise `fallback`. Raise if neither exists."""
    return preferred if preferred in df.columns else existing_columns(df, [fallback])[0]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the integer, floating-point and decimal column names, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def categorical_columns(df: DataFrame) -> list[str]:
    """Return the string column names, in schema order. Booleans and dates are neither numeric nor categorical."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def select_features_target(
    df: DataFrame,
    target: str,
    features: Sequence[str] | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Select `keys`, `features` (all other columns by default) and `target`, in that order."""
    if features is None:
        features = [
            column for column in df.columns if column != target and column not in keys
        ]
    return project(df, *existing_columns(df, [*keys, *features, target]))


def rename_columns(
    df: DataFrame, names: Mapping[str, str] | Sequence[str]
) -> DataFrame:
    """Rename columns by mapping or by position. Renames apply simultaneously, so names can be swapped."""
    if isinstance(names, Mapping):
        names = [names.get(column, column) for column in df.columns]
    return df.toDF(*names)


def unpivot_columns(
    df: DataFrame,
    exprs: Mapping[str, str],
    name_column: str,
    value_column: str,
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to long format, with one row per input row and named expression in `exprs`.

    Grouping the result by `name_column` aggregates any number of columns in one scan.
    """
    id_aliases = {
        f"_kept_{index}": quote(column) for index, column in enumerate(id_columns)
    }
    return (
        project(df, **id_aliases, **exprs)
        .unpivot(list(id_aliases), quote_all(exprs), name_column, value_column)
        .toDF(*id_columns, name_column, value_column)
    )


def literal_table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Scalar]]
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike `createDataFrame` on a list, it needs no Python worker."""
    structs = ", ".join(f"struct({join_literals(row)})" for row in rows)
    return spark.range(0, 1, 1, 1).selectExpr(
        f"inline(CAST(array({structs}) AS array<struct<{schema}>>))"
    )


def pad_with_null_rows(
    df: DataFrame, column: str, group_names: Iterable[str]
) -> DataFrame:
    """Append an otherwise null row per group name, so that grouping by `column` includes groups with no data."""
    padding_df = literal_table(
        df.sparkSession, f"{quote(column)} string", [[name] for name in group_names]
    )
    return df.unionByName(padding_df, allowMissingColumns=True)


def union_tables(
    spark: SparkSession, dfs: Sequence[DataFrame], schema: str | None = None
) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. With no inputs, return an empty one with `schema`."""
    if dfs:
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )
    fields = StructType.fromDDL(schema) if schema else []
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in fields)
    )


def union_labelled(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union named DataFrames, prepending a `label_column` that identifies each row's source."""
    labelled_dfs = [
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    ]
    return union_tables(labelled_dfs[0].sparkSession, labelled_dfs)
