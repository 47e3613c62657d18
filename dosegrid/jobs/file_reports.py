"""Job that profiles every input file, regardless of its schema."""

from pyspark.sql import DataFrame, SparkSession

from dosegrid.functions.numbers import parse_double
from dosegrid.functions.sql import (
    aggregate,
    with_columns,
    with_columns_once,
    join_literals,
    project,
)
from dosegrid.operators.columns import union_labelled
from dosegrid.plans.quantiles import QUARTILES, describe_small_groups
from dosegrid.plans.scratch import stage_as_parquet
from dosegrid.plans.sized import Transform
from dosegrid.sources.archives import open_archives
from dosegrid.sources.csv_files import open_csv_files, parse_raw_records
from dosegrid.sources.files import Source, open_files, read_with_adaptive_rebalance
from dosegrid.sources.layouts import ARCHIVE_LAYOUTS
from dosegrid.sources.outputs import new_run
from dosegrid.sources.records import (
    READABLE,
    UNREADABLE,
    DEDUPLICATED_HEADER_EXPR,
    text_or_null,
)
from dosegrid.sources.workbooks import parse_workbooks, explode_sheet_records

_FILE_KEYS = ("source", "file_id")
_COLUMN_KEYS = (*_FILE_KEYS, "header")
_COLUMN_KEYS_WITH_FILE_NAME = (*_COLUMN_KEYS, "file_name")
_IS_BAD_RECORD = "coalesce(array_size(fields) > array_size(header), false)"


def profile_deliveries(
    spark: SparkSession,
    csv_files: Source,
    archives: Source,
    workbooks: Source,
    output: str | None = None,
) -> DataFrame:
    """Write the kind, missing-value count and summary statistics of each column in each file.

    A column is `numeric` if all its values in that file are finite numbers, and gets moments and exact
    quartiles. Otherwise it is `categorical` and gets its mode. A record is bad only if it has more fields
    than its header. The `files` table counts bad records and gives the reason when a file has no report.
    """
    records_df = stage_as_parquet(
        _read_raw_records(spark, csv_files, archives, workbooks)
    )
    with new_run(spark, output) as run:
        count_exprs = {
            "files": "count(*)",
            "files_without_report": "count(reason)",
            "bad_records": "sum(n_bad)",
        }
        run.write_and_report("files", _summarize_files(records_df), **count_exprs)
        return run.write(
            "reports", _profile_columns(stage_as_parquet(_explode_cells(records_df)))
        )


def _read_raw_records(
    spark: SparkSession, csv_files: Source, archives: Source, workbooks: Source
) -> DataFrame:
    """Return each record's raw `fields` and file `header`, plus one row per file with null `fields`."""

    def deduplicate_header(documents_df: DataFrame) -> DataFrame:
        return with_columns(documents_df, header=DEDUPLICATED_HEADER_EXPR)

    def read_csv_records(files_df: DataFrame, open_documents: Transform) -> DataFrame:
        return read_with_adaptive_rebalance(
            files_df,
            lambda df, rebalance: parse_raw_records(
                deduplicate_header(open_documents(df)), rebalance
            ),
        )

    archives_df = open_files(spark, archives, "zip")
    layout_names_sql = join_literals(layout.name for layout in ARCHIVE_LAYOUTS)
    is_known_layout = (
        f"coalesce(layout IN ({layout_names_sql}), false)"
        if "layout" in archives_df.columns
        else "true"
    )
    rejection_exprs = {
        "status": f"'{UNREADABLE}'",
        "reason": "'the archive is of another layout'",
    }
    unknown_layout_df = project(
        archives_df.filter(f"NOT {is_known_layout}"),
        "file_id",
        "file_name",
        **rejection_exprs,
    )
    records_by_source = {
        "csv_files": read_csv_records(
            open_files(spark, csv_files, "csv"), open_csv_files
        ),
        "zip_files": read_csv_records(
            archives_df.filter(is_known_layout), open_archives
        ).unionByName(unknown_layout_df, allowMissingColumns=True),
        "xlsx_files": explode_sheet_records(
            deduplicate_header(
                parse_workbooks(open_files(spark, workbooks, "xlsx"), blank_header="")
            )
        ),
    }
    return project(
        union_labelled(records_by_source, "source"),
        *_FILE_KEYS,
        "file_name",
        "status",
        "reason",
        "header",
        "fields",
    )


def _summarize_files(records_df: DataFrame) -> DataFrame:
    empty_header_reason = "IF(fields IS NULL AND array_join(header, '') = '', 'no column has a header', NULL)"
    return aggregate(
        records_df,
        [*_FILE_KEYS, "file_name"],
        status=f"coalesce(max(status), '{READABLE}')",
        reason=f"max(coalesce(reason, {empty_header_reason}))",
        n_good=f"count(fields) - count_if({_IS_BAD_RECORD})",
        n_bad=f"count_if({_IS_BAD_RECORD})",
    )


def _explode_cells(records_df: DataFrame) -> DataFrame:
    """Return one row per valid record and column, plus a placeholder row per column so that all are reported."""
    valid_df = records_df.filter(f"NOT {_IS_BAD_RECORD}")
    cells_df = valid_df.selectExpr(
        *_FILE_KEYS, "file_name", "fields", "posexplode(header) AS (at, header)"
    ).filter("header != ''")
    text_df = with_columns_once(cells_df, text=text_or_null("get(fields, at)"))
    return project(
        text_df,
        *_COLUMN_KEYS_WITH_FILE_NAME,
        "text",
        is_record="fields IS NOT NULL",
        number=parse_double("text"),
    )


def _profile_columns(cells_df: DataFrame) -> DataFrame:
    """Compute numeric and text statistics separately, since a column's kind is known only after a full scan."""
    has_variance = "min(number) < max(number)"
    stat_exprs = {
        "mean": "avg(number)",
        "std": f"IF({has_variance} OR count(number) < 2, stddev_samp(number), 0)",
        "min_value": "min(number)",
        "max_value": "max(number)",
    }
    count_exprs = {"n_records": "count_if(is_record)", "n_present": "count(text)"}
    stats_df = describe_small_groups(
        cells_df, _COLUMN_KEYS, "number", QUARTILES, **stat_exprs, **count_exprs
    ).frame

    text_counts_df = aggregate(
        cells_df, [*_COLUMN_KEYS_WITH_FILE_NAME, "number", "text"], n="count(text)"
    )
    per_number_df = aggregate(
        text_counts_df,
        [*_COLUMN_KEYS_WITH_FILE_NAME, "number"],
        n_texts="count(text)",
        top="min(struct(-n, text))",
    )
    distinct_counts_df = aggregate(
        per_number_df,
        _COLUMN_KEYS_WITH_FILE_NAME,
        n_texts="sum(n_texts)",
        n_numbers="count(number)",
        top="min(top)",
    )

    is_numeric = "n = n_present"
    return project(
        stats_df.join(distinct_counts_df, list(_COLUMN_KEYS)),
        *_FILE_KEYS,
        "file_name",
        "header",
        kind=f"IF({is_numeric}, 'numeric', 'categorical')",
        n_records="n_records",
        n_missing="n_records - n_present",
        n_distinct=f"IF({is_numeric}, n_numbers, n_texts)",
        **{
            name: f"IF({is_numeric}, {name}, NULL)"
            for name in ("mean", "std", "min_value", *QUARTILES, "max_value")
        },
        top_value=f"IF({is_numeric}, NULL, top.text)",
    )
