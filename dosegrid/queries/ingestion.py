"""Queries that ingest and validate the files delivered by labs."""

from pyspark.sql import DataFrame, SparkSession

from dosegrid.functions.sql import with_columns, literal, project
from dosegrid.jobs import deliveries, file_reports, ingest
from dosegrid.operators.values import cast_to_bigint
from dosegrid.screen import CELL_LINE
from dosegrid.sources.archives import list_members
from dosegrid.sources.csv_files import infer_column_types
from dosegrid.sources.layouts import CELL_LINE_SHEETS, CURVE_FIT_FILES
from dosegrid.sources.records import text_or_null
from dosegrid.sources.tables import read_table
from dosegrid.sources.workbooks import parse_workbooks, explode_sheet_records


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid, typed records from all response CSV files, mapping columns by header."""
    return ingest.load_csv_files(spark, read_table(spark, data_dir, "csv_files")).drop(
        "file_name"
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type across all records, with counts that show schema conflicts between files."""
    return infer_column_types(read_table(spark, data_dir, "csv_files"))


def scan_zip_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid records from all zipped curve fit exports, with each record's source archive member."""
    records = ingest.load_archives(spark, read_table(spark, data_dir, "zip_files"))
    return project(records, "file_id", "record_no", "member", *CURVE_FIT_FILES.columns)


def zip_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of each archive, flagging the one that would be loaded."""
    return list_members(read_table(spark, data_dir, "zip_files")).drop("file_name")


def scan_xlsx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid cell line records from the first sheet of each workbook."""
    return ingest.load_workbooks(spark, read_table(spark, data_dir, "xlsx_files")).drop(
        "file_name"
    )


def scan_xlsx_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cancer code-to-name mapping from each workbook's `Decode` sheet."""
    return ingest.load_code_sheets(spark, read_table(spark, data_dir, "xlsx_files"))


def cast_nullable_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook row's cell line ID as raw text and as a bigint, which is null if the ID is not an integer."""
    id_header = literal(CELL_LINE_SHEETS.headers[CELL_LINE])
    sheets = with_columns(
        parse_workbooks(read_table(spark, data_dir, "xlsx_files")),
        at=f"int(array_position(header, {id_header}))",
    )
    records = with_columns(
        explode_sheet_records(sheets).filter("fields IS NOT NULL"),
        written_id=text_or_null("get(fields, at - 1)"),
    )
    ids = project(records, "file_id", "sheet_row", "written_id", cosmic_id="written_id")
    return cast_to_bigint(ids, [CELL_LINE], strict=False)


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the header of each CSV file and archive for the required join keys, target and features."""
    files = read_table(spark, data_dir, "csv_files"), read_table(
        spark, data_dir, "zip_files"
    )
    return ingest.check_headers(spark, *files).drop("file_name")


def load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivered file once and return the ingestion ledger with every file's status."""
    files = (
        read_table(spark, data_dir, table)
        for table in ("csv_files", "zip_files", "xlsx_files")
    )
    return deliveries.load_deliveries(spark, *files).drop("file_name", "digest")


def job_profile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profiling job and return the type, missing counts and statistics of each delivered file's columns."""
    files = (
        read_table(spark, data_dir, table)
        for table in ("csv_files", "zip_files", "xlsx_files")
    )
    return file_reports.profile_deliveries(spark, *files).drop("file_name")
