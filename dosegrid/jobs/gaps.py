"""Job that correlates missing values in the response measurements with those in the cell-line metadata."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dosegrid.functions.missing import all_present
from dosegrid.functions.sql import project
from dosegrid.jobs.ingest import write_records_by_status
from dosegrid.operators.columns import union_labelled
from dosegrid.operators.missingness import missingness_correlation, null_counts
from dosegrid.plans.parallel import run_concurrently
from dosegrid.screen import MISSINGNESS_SUFFIXES, CELL_LINE
from dosegrid.sources.csv_files import read_csv_files
from dosegrid.sources.files import Source, open_files
from dosegrid.sources.layouts import CELL_LINE_SHEETS, RESPONSE_FILES, Layout
from dosegrid.sources.outputs import Run, new_run
from dosegrid.sources.records import GOOD, good_records
from dosegrid.sources.workbooks import read_sheets


def correlate_gaps(
    spark: SparkSession, csv_files: Source, workbooks: Source, output: str | None = None
) -> DataFrame:
    """Write the correlation of missing values across response files and cell-line workbooks.

    Also reports each input's null counts, complete rows, bad records and unreadable files.
    """
    raw_responses_df = read_csv_files(
        open_files(spark, csv_files, "csv"), RESPONSE_FILES
    )
    raw_cell_lines_df = read_sheets(
        open_files(spark, workbooks, "xlsx"), CELL_LINE_SHEETS
    )
    with new_run(spark, output) as run:
        responses_df, cell_lines_df = run_concurrently(
            spark,
            partial(_load_good_records, run, raw_responses_df, RESPONSE_FILES),
            partial(_load_good_records, run, raw_cell_lines_df, CELL_LINE_SHEETS),
        )
        null_counts_by_table = {
            "responses": null_counts(responses_df),
            "cell_lines": null_counts(cell_lines_df),
        }
        written_tables = run.write_each(
            null_counts=lambda: union_labelled(null_counts_by_table, "table_name").drop(
                "n_placeholder"
            ),
            correlation=lambda: missingness_correlation(
                responses_df, cell_lines_df, CELL_LINE, MISSINGNESS_SUFFIXES
            ),
        )
        return written_tables["correlation"]


def _load_good_records(run: Run, records: DataFrame, layout: Layout) -> DataFrame:
    complete_count_expr = (
        f"count_if(status = '{GOOD}' AND {all_present(records, layout.columns)})"
    )
    return project(
        good_records(
            write_records_by_status(
                run, layout.name, records, complete_records=complete_count_expr
            )
        ),
        *layout.columns,
    )
