"""Jobs that load each input file format into a typed table and validate headers before loading."""

import logging

from pyspark.sql import DataFrame, SparkSession

from dosegrid.functions.sql import all_of, literal
from dosegrid.operators.columns import MissingColumnError, union_labelled, union_tables
from dosegrid.plans.scratch import stage_as_parquet
from dosegrid.screen import (
    CANCER_TYPE,
    DRUG_FEATURES,
    CELL_LINE_FEATURES,
    PAIR_KEYS,
    TARGET,
    get_latest_codes,
)
from dosegrid.sources.archives import (
    filter_archives_by_layout,
    open_archives,
    read_archives,
    with_layouts,
)
from dosegrid.sources.csv_files import open_csv_files, read_csv_files
from dosegrid.sources.files import Source, open_files
from dosegrid.sources.layouts import (
    ARCHIVE_LAYOUTS,
    CELL_LINE_SHEETS,
    RESPONSE_FILES,
    Layout,
    file_layout,
)
from dosegrid.sources.outputs import Run, new_run
from dosegrid.sources.records import BAD, GOOD, READABLE, good_records
from dosegrid.sources.workbooks import read_sheets, read_sheets_by_position

log = logging.getLogger(__name__)

# A missing required column makes a file unusable; a missing expected column is only a warning.
REQUIRED_COLUMNS = (*PAIR_KEYS, CANCER_TYPE, TARGET)
EXPECTED_COLUMNS = (*CELL_LINE_FEATURES, *DRUG_FEATURES)


def write_records_by_status(
    run: Run, table: str, records_df: DataFrame, /, **count_exprs: str
) -> DataFrame:
    """Write records partitioned by `status` and report record and file counts, plus any extra `count_exprs`.

    Files are decoded once: `status=good` is the typed table, and the other partitions hold the bad
    records and list the rejected files, each with its reason.
    """
    written_df = run.write_and_report(
        table,
        records_df,
        ["status"],
        good_records=f"count_if(status = '{GOOD}')",
        bad_records=f"count_if(status = '{BAD}')",
        files_read=f"count_if(status = '{READABLE}')",
        files_set_aside=f"count_if(status NOT IN ('{GOOD}', '{BAD}', '{READABLE}'))",
        **count_exprs,
    )
    n_bad_records, n_rejected_files = (
        run.figures[table][name] for name in ("bad_records", "files_set_aside")
    )
    if n_bad_records or n_rejected_files:
        log.warning(
            "set aside %d records and %d files; they are named in %s",
            n_bad_records,
            n_rejected_files,
            run.path(table),
        )
    return written_df


def load_csv_files(
    spark: SparkSession, csv_files: Source, output: str | None = None
) -> DataFrame:
    """Load response CSV files into one typed table."""
    records_df = read_csv_files(open_files(spark, csv_files, "csv"), RESPONSE_FILES)
    with new_run(spark, output) as run:
        return good_records(write_records_by_status(run, "responses", records_df))


def load_archives(
    spark: SparkSession,
    archives: Source,
    output: str | None = None,
    layout: str = "curve_fits",
) -> DataFrame:
    """Load zipped CSV exports of the given `layout` (`responses` or `curve_fits`) into one typed table."""
    records_df = read_archives(open_files(spark, archives, "zip"), file_layout(layout))
    with new_run(spark, output) as run:
        return good_records(write_records_by_status(run, layout, records_df))


def load_workbooks(
    spark: SparkSession, workbooks: Source, output: str | None = None
) -> DataFrame:
    """Load the cell-line sheet of each workbook into one typed table."""
    records_df = read_sheets(open_files(spark, workbooks, "xlsx"), CELL_LINE_SHEETS)
    with new_run(spark, output) as run:
        return good_records(write_records_by_status(run, "cell_lines", records_df))


def load_code_sheets(
    spark: SparkSession,
    workbooks: Source,
    output: str | None = None,
    sheet: str = "Decode",
) -> DataFrame:
    """Load each workbook's lookup table from cancer code to name, and report workbooks that lack the sheet."""
    records_df = read_sheets_by_position(
        open_files(spark, workbooks, "xlsx"), ["code", "full_name"], sheet
    )
    with new_run(spark, output) as run:
        codes_df = good_records(write_records_by_status(run, "code_sheets", records_df))
        return get_latest_codes(
            codes_df.select("file_id", "code", "full_name", "sheet_row"),
            "sheet_row",
            ["file_id"],
        )


def check_headers(
    spark: SparkSession, csv_files: Source, archives: Source, strict: bool = False
) -> DataFrame:
    """Check each readable file for the required and expected columns, and flag whether the file is accepted.

    In `strict` mode, a missing required column raises a `MissingColumnError` that names the file.
    """
    archives_df = with_layouts(open_files(spark, archives, "zip"))
    archive_check_dfs = [
        _build_header_checks(
            open_archives(filter_archives_by_layout(archives_df, layout)), layout
        )
        for layout in ARCHIVE_LAYOUTS
    ]
    csv_checks_df = _build_header_checks(
        open_csv_files(open_files(spark, csv_files, "csv")), RESPONSE_FILES
    )
    checks_df = union_labelled(
        {
            "csv_files": csv_checks_df,
            "zip_files": union_tables(spark, archive_check_dfs),
        },
        "source",
    )
    if strict:
        checks_df = stage_as_parquet(checks_df)
        failure = (
            checks_df.filter("severity = 'error' AND NOT present")
            .orderBy("source", "file_id", "column_name")
            .first()
        )
        if failure:
            raise MissingColumnError(
                f"{failure.file_name} in {failure.source} lacks {failure.column_name}"
            )
    return checks_df


def _build_header_checks(documents_df: DataFrame, layout: Layout) -> DataFrame:
    severities = dict.fromkeys(REQUIRED_COLUMNS, "error")
    severities |= {
        column: "warning" for column in EXPECTED_COLUMNS if column in layout.columns
    }
    presence_exprs = {
        column: f"array_contains(header, {literal(layout.headers[column])})"
        for column in severities
    }
    stack_args = ", ".join(
        f"'{column}', '{severity}', {presence_exprs[column]}"
        for column, severity in severities.items()
    )
    return documents_df.filter("status IS NULL AND records_before = 0").selectExpr(
        "file_id",
        "file_name",
        f"stack({len(severities)}, {stack_args}) AS (column_name, severity, present)",
        f"{all_of(presence_exprs[column] for column in REQUIRED_COLUMNS)} AS accepted",
    )
