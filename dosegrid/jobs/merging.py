"""Job that joins two sets of zipped exports into one ordinal-encoded table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dosegrid.functions.missing import all_present
from dosegrid.functions.sql import aggregate, to_aliased_columns, project, quote
from dosegrid.jobs.ingest import write_records_by_status
from dosegrid.operators.columns import (
    existing_columns,
    require_columns,
    resolve_column,
    union_labelled,
)
from dosegrid.operators.encoding import Codebook
from dosegrid.operators.filters import drop_missing
from dosegrid.operators.joins import join_with_suffixes
from dosegrid.plans.parallel import run_concurrently
from dosegrid.plans.sized import materialize
from dosegrid.screen import CANCER_TYPE, DRUG, MERGE_SUFFIXES, PAIR_KEYS, TARGET
from dosegrid.sources.archives import (
    filter_archives_by_layout,
    list_members,
    read_archives,
)
from dosegrid.sources.files import Source, open_files
from dosegrid.sources.layouts import CURVE_FIT_FILES, RESPONSE_FILES, Layout
from dosegrid.sources.outputs import Run, new_run
from dosegrid.sources.records import GOOD, good_records

_CODE_COLUMNS = {CANCER_TYPE: "tcga_code", DRUG: "drug_code"}


def merge_and_encode(
    spark: SparkSession,
    response_archives: Source,
    curve_fit_archives: Source,
    output: str | None = None,
) -> DataFrame:
    """Join zipped responses to zipped curve fits, and write the raw and encoded cancer type and drug with the target.

    The `responses` and `curve_fits` output tables list, by `status`, each side's archives that are
    unreadable or lack a join key. The codebook is saved for encoding new rows.
    """
    left_files_df = filter_archives_by_layout(
        open_files(spark, response_archives, "zip"), RESPONSE_FILES
    )
    right_files_df = filter_archives_by_layout(
        open_files(spark, curve_fit_archives, "zip"), CURVE_FIT_FILES
    )
    members_by_side = {
        "responses": list_members(left_files_df),
        "curve_fits": list_members(right_files_df),
    }
    with new_run(spark, output) as run:
        left, right, _ = run_concurrently(
            spark,
            partial(_load_join_input, run, left_files_df, RESPONSE_FILES),
            partial(_load_join_input, run, right_files_df, CURVE_FIT_FILES),
            lambda: run.write("members", union_labelled(members_by_side, "side")),
        )
        joined_df, codebook = run_concurrently(
            spark,
            partial(pair_responses, left, right),
            partial(_fit_codebook, run, left, right),
        )
        complete_df = drop_missing(joined_df, [*_CODE_COLUMNS, TARGET])
        encoded_df = project(
            codebook.encode(complete_df, _CODE_COLUMNS),
            *PAIR_KEYS,
            CANCER_TYPE,
            *_CODE_COLUMNS.values(),
            TARGET,
        )
        return run_concurrently(
            spark,
            lambda: run.write("model_table", encoded_df),
            lambda: codebook.save(run),
        )[0]


def pair_responses(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join the records that have a cancer type on `PAIR_KEYS`, and return the keys, cancer type and target.

    Cancer type and target come from the left table, or from the only table that has them.
    """
    join_inputs = []
    for name, df in (("the left table", left), ("the right table", right)):
        require_columns(df, PAIR_KEYS, name)
        projected_df = project(
            df, *PAIR_KEYS, *existing_columns(df, [CANCER_TYPE, TARGET], "ignore")
        )
        join_inputs.append(
            drop_missing(projected_df, existing_columns(df, [CANCER_TYPE], "ignore"))
        )
    joined_df = join_with_suffixes(*join_inputs, PAIR_KEYS, MERGE_SUFFIXES)
    resolved_cols = {
        name: quote(resolve_column(joined_df, name + MERGE_SUFFIXES[0], name))
        for name in (CANCER_TYPE, TARGET)
    }
    return project(joined_df, *PAIR_KEYS, **resolved_cols)


def _fit_codebook(run: Run, left: DataFrame, right: DataFrame) -> Codebook:
    """Report pair counts and fit the codebook from per-key counts, so that the row-level join runs only once."""
    complete_count_expr = f"count_if({all_present(left, [*_CODE_COLUMNS, TARGET])})"
    left_counts_df = aggregate(
        drop_missing(left, [CANCER_TYPE]),
        [*PAIR_KEYS, CANCER_TYPE],
        records="count(*)",
        complete=complete_count_expr,
    )
    right_counts_df = aggregate(
        drop_missing(right, [CANCER_TYPE]), PAIR_KEYS, partners="count(*)"
    )
    matched_df = left_counts_df.join(
        right_counts_df,
        [left_counts_df[key].eqNullSafe(right_counts_df[key]) for key in PAIR_KEYS],
    )
    pair_counts = materialize(
        matched_df.select(
            left_counts_df[DRUG],
            CANCER_TYPE,
            *to_aliased_columns(
                joined="records * partners", usable="complete * partners"
            ),
        ),
        joined_pairs="coalesce(sum(joined), 0)",
        complete_pairs="coalesce(sum(usable), 0)",
    )
    run.report(**pair_counts.observed)
    return Codebook.fit(
        pair_counts.frame.filter("usable > 0"), list(_CODE_COLUMNS), weight="usable"
    )


def _load_join_input(run: Run, files: DataFrame, layout: Layout) -> DataFrame:
    records_df = read_archives(files, layout, required=PAIR_KEYS)
    projected_df = records_df.drop(
        *(
            column
            for column in layout.columns
            if column not in (*PAIR_KEYS, CANCER_TYPE, TARGET)
        )
    )
    cancer_type_count_expr = (
        f"count_if(status = '{GOOD}' AND {CANCER_TYPE} IS NOT NULL)"
    )
    return good_records(
        write_records_by_status(
            run, layout.name, projected_df, with_cancer_type=cancer_type_count_expr
        )
    )
