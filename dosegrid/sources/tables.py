"""Reads the drug screen's tables from Parquet or from CSV exports of any size."""

from pyspark.sql import DataFrame, SparkSession

from dosegrid.functions.sql import with_columns, project, quote
from dosegrid.sources.csv_exports import read_csv_export
from dosegrid.sources.files import Source
from dosegrid.sources.layouts import (
    TABLES,
    Columns,
    ColumnOverrides,
    to_ddl,
    file_layout,
)
from dosegrid.sources.storage import Folder


def table_location(data_dir: str, table: str) -> str:
    """Return the path of a table within a data directory."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table's declared columns. Columns missing from the files are omitted, not filled with nulls."""
    location = table_location(data_dir, table)
    declared_columns = TABLES[table]
    file_columns = Folder(spark, location).parquet_columns()
    if file_columns is None or set(declared_columns) <= set(file_columns):
        return spark.read.schema(to_ddl(declared_columns)).parquet(location)
    # The missing columns may be partition columns, which only appear in directory names.
    source_df = spark.read.parquet(location)
    return project(source_df, **_build_cast_exprs(source_df, declared_columns))


def read_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> dict[str, DataFrame]:
    """Read several tables from a data directory, keyed by table name."""
    return {table: read_table(spark, data_dir, table) for table in tables}


def load_table(
    spark: SparkSession,
    source: Source,
    table: str,
    overrides: ColumnOverrides = ColumnOverrides(),
) -> DataFrame:
    """Load a job's input from a DataFrame or from a path to Parquet or CSV files.

    `overrides` specifies how the input differs from the declared schema. Missing columns are not added,
    so that the job can report them.
    """
    if isinstance(source, str) and not Folder(spark, source).holds_parquet():
        headers = {**file_layout(table).headers, **overrides.headers}
        return read_csv_export(
            spark, source, {**TABLES[table], **overrides.types}, headers
        )
    source_df = spark.read.parquet(source) if isinstance(source, str) else source
    if overrides.headers:
        source_df = source_df.withColumnsRenamed(
            {header: column for column, header in overrides.headers.items()}
        )
    return (
        with_columns(source_df, **_build_cast_exprs(source_df, overrides.types))
        if overrides.schema
        else source_df
    )


def _build_cast_exprs(df: DataFrame, columns: Columns) -> dict[str, str]:
    return {
        name: f"CAST({quote(name)} AS {data_type})"
        for name, data_type in columns.items()
        if name in df.columns
    }
