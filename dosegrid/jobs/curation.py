"""Jobs that write curated copies of the screen's tables by filtering, ranking, joining, enriching or upserting."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dosegrid.functions.sql import aggregate, with_columns, project
from dosegrid.operators.filters import drop_missing
from dosegrid.operators.joins import enrich_with_dimension, join_with_suffixes, upsert
from dosegrid.operators.ordering import rank_rows
from dosegrid.operators.values import nan_to_null
from dosegrid.plans.parallel import run_concurrently
from dosegrid.screen import (
    CANCER_TYPE,
    CURVE,
    DRUG,
    DRUG_FEATURES,
    CELL_LINE,
    CELL_LINE_FEATURES,
    MERGE_SUFFIXES,
    PAIR_KEYS,
    REFIT_ORDER,
    TARGET,
    UNKNOWN,
    USABLE_REFIT,
)
from dosegrid.sources.files import Source
from dosegrid.sources.outputs import Run, iter_completed_runs, new_run
from dosegrid.sources.tables import load_table

CURVE_COLUMNS = (CURVE, CELL_LINE, DRUG, CANCER_TYPE, TARGET)

_PREVIEW_ROWS = 5


def keep_complete_rows(
    spark: SparkSession,
    responses: Source,
    cell_lines: Source,
    output: str | None = None,
) -> DataFrame:
    """Drop rows with missing values from both tables, write the results and return the filtered responses."""

    def write_complete_rows(run: Run, name: str, source: Source) -> DataFrame:
        df = load_table(spark, source, name)
        row_count_exprs = {"rows_before": f"{df.count()}L", "rows_after": "count(*)"}
        return run.write_and_report(name, drop_missing(df), **row_count_exprs)

    with new_run(spark, output) as run:
        tasks = partial(write_complete_rows, run, "responses", responses), partial(
            write_complete_rows, run, "cell_lines", cell_lines
        )
        return run_concurrently(spark, *tasks)[0]


def rank_by_sensitivity(
    spark: SparkSession, curve_fits: Source, output: str | None = None
) -> DataFrame:
    """Write all curve fits ranked from most to least sensitive.

    Sorted by file name, the output files contain consecutive ranks.
    """
    fits_df = nan_to_null(
        load_table(spark, curve_fits, "curve_fits").select(
            CURVE, CELL_LINE, DRUG, TARGET, "max_conc"
        )
    )
    with new_run(spark, output) as run:
        ranked_df = run.write(
            "ranking",
            rank_rows(fits_df, {TARGET: "asc", "max_conc": "desc", CURVE: "asc"}),
        )
        run.report(
            preview=[
                row.asDict()
                for row in sorted(
                    ranked_df.filter(f"rank_no <= {_PREVIEW_ROWS}").collect()
                )
            ]
        )
        return ranked_df


def merge_responses(
    spark: SparkSession,
    responses: Source,
    curve_fits: Source,
    output: str | None = None,
) -> DataFrame:
    """Join the two response tables on cell line and drug, and write the result with all columns from both."""
    tables = load_table(spark, responses, "responses"), load_table(
        spark, curve_fits, "curve_fits"
    )
    left_df, right_df = (nan_to_null(drop_missing(df, [CANCER_TYPE])) for df in tables)
    merged_df = join_with_suffixes(left_df, right_df, PAIR_KEYS, MERGE_SUFFIXES)
    with new_run(spark, output) as run:
        return run.write("merged", merged_df)


def build_wide_table(
    spark: SparkSession,
    curve_fits: Source,
    cell_lines: Source,
    compounds: Source,
    output: str | None = None,
) -> DataFrame:
    """Write the curves enriched with cell line and drug attributes, plus the IDs missing from either dimension table."""
    curves_df = _read_distinct_curves(spark, curve_fits)
    with_cell_lines_df = enrich_with_dimension(
        curves_df,
        load_table(spark, cell_lines, "cell_lines"),
        CELL_LINE,
        CELL_LINE_FEATURES,
        "line_found",
        UNKNOWN,
    )
    enriched_df = enrich_with_dimension(
        with_cell_lines_df,
        load_table(spark, compounds, "compounds"),
        DRUG,
        DRUG_FEATURES,
        "drug_found",
    )
    with new_run(spark, output) as run:
        columns = [
            *CURVE_COLUMNS,
            *CELL_LINE_FEATURES,
            *DRUG_FEATURES,
            "line_found",
            "drug_found",
        ]
        wide_df = run.write("wide_table", enriched_df.select(columns))
        unpivot_ids_expr = f"stack(2, 'cell_lines', {CELL_LINE}, line_found, 'compounds', {DRUG}, drug_found) AS (dimension, id, found)"
        unmatched_df = wide_df.selectExpr(unpivot_ids_expr).filter(
            "NOT found AND id IS NOT NULL"
        )
        run.write_and_report(
            "absent_ids",
            aggregate(unmatched_df, ["dimension", "id"], n_curves="count(*)"),
            cell_lines="count_if(dimension = 'cell_lines')",
            compounds="count_if(dimension = 'compounds')",
        )
        return wide_df


def upsert_refits(
    spark: SparkSession, curve_fits: Source, refits: Source, output: str | None = None
) -> DataFrame:
    """Upsert refits into the curves snapshot under `output` and return the curves that are not withdrawn.

    `curve_fits` seeds the snapshot on the first run. The snapshot tracks when each curve was last fitted
    and keeps withdrawn curves as tombstones, so out-of-order and duplicate refits are safe.
    """
    refits_df = load_table(spark, refits, "refits")
    previous_run = next(iter_completed_runs(spark, output), None) if output else None
    snapshot_df = (
        previous_run.read("curves")
        if previous_run
        else with_columns(_read_distinct_curves(spark, curve_fits), is_original="true")
    )
    changes_df = project(
        refits_df.filter(USABLE_REFIT),
        *CURVE_COLUMNS,
        *REFIT_ORDER,
        "withdrawn",
        is_original="false",
    )
    merged_df = upsert(
        snapshot_df,
        nan_to_null(changes_df),
        [CURVE],
        REFIT_ORDER,
        is_original="bool_or(is_original)",
    )
    with new_run(spark, output) as run:
        written_tables = run.write_each(
            curves=lambda: merged_df,
            ignored_refits=lambda: refits_df.filter(f"NOT ({USABLE_REFIT})"),
        )
    outcome_expr = "CASE WHEN refit_id IS NULL THEN 'kept' WHEN is_original THEN 'updated' ELSE 'inserted' END"
    return project(
        written_tables["curves"].filter("withdrawn IS NOT TRUE"),
        *CURVE_COLUMNS,
        "refit_id",
        outcome=outcome_expr,
    )


def _read_distinct_curves(spark: SparkSession, curve_fits: Source) -> DataFrame:
    return nan_to_null(
        load_table(spark, curve_fits, "curve_fits").select(*CURVE_COLUMNS)
    ).distinct()
