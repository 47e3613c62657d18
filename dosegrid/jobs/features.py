"""Jobs that split rows, fit feature transformations and apply saved ones."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dosegrid.functions.numbers import parse_double
from dosegrid.functions.sql import with_columns, join_identifiers, project, quote
from dosegrid.jobs.ingest import write_records_by_status
from dosegrid.operators.categories import RarityThreshold, top_categories
from dosegrid.operators.category_encoders import RarePooling, TargetEncoding
from dosegrid.operators.columns import (
    MissingColumnError,
    categorical_columns,
    numeric_columns,
    require_columns,
)
from dosegrid.operators.distributions import density_overlay, histogram, value_ranges
from dosegrid.operators.encoding import Codebook
from dosegrid.operators.missingness import missing_summary
from dosegrid.operators.preparation import Preparation
from dosegrid.operators.profile import unpivot_numeric_columns
from dosegrid.operators.scaling_report import ScalingReport
from dosegrid.operators.splitting import TEST, TRAIN, split_rows, training_rows
from dosegrid.plans.parallel import run_concurrently
from dosegrid.plans.scratch import stage_as_parquet
from dosegrid.screen import (
    CANCER_TYPE,
    DRUG,
    IDENTIFIERS,
    CELL_LINE,
    MISSING,
    MODEL_FEATURES,
    ROW_KEY,
    TARGET,
    UNKNOWN,
    split_responses,
    training_features,
)
from dosegrid.sources.csv_files import infer_layout, read_csv_files
from dosegrid.sources.files import Source, open_files
from dosegrid.sources.layouts import RESPONSE_FILES, ColumnOverrides
from dosegrid.sources.outputs import Run, get_latest_run, new_run
from dosegrid.sources.records import good_records
from dosegrid.sources.tables import load_table

_TARGET_BINS = 50
_RECORD_COLUMNS = ("file_id", "record_no", "split", "target")


def split_table(
    spark: SparkSession,
    responses: Source,
    output: str | None = None,
    test_share: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Split the wide table into training and test sets and write both with all columns."""
    split_df = split_rows(
        load_table(spark, responses, "responses"), ROW_KEY, test_share, seed
    )
    with new_run(spark, output) as run:
        return _write_splits(run, split_df)


def prepare_features(
    spark: SparkSession,
    responses: Source,
    output: str | None = None,
    target: str = TARGET,
    identifiers: Sequence[str] = IDENTIFIERS,
    own: ColumnOverrides = ColumnOverrides(),
) -> DataFrame:
    """Split the wide table, fit on the training rows, and write both splits as feature matrices.

    Every column except `target` and `identifiers` is a feature. The fitted state, feature names
    and diagnostics are written alongside the splits.
    """
    wide_df = load_table(spark, responses, "responses", own)
    require_columns(wide_df, [target, ROW_KEY], "responses")
    with new_run(spark, output) as run:
        matrix_df, _ = run_concurrently(
            spark,
            partial(
                _fit_and_transform,
                run,
                wide_df,
                wide_df.drop(*identifiers, ROW_KEY, target),
                target,
            ),
            lambda: run.write(
                "missing_values", missing_summary(wide_df.drop(*identifiers))
            ),
        )
        return matrix_df


def prepare_inferred(
    spark: SparkSession,
    csv_files: Source,
    output: str | None = None,
    target: str = "LN_IC50",
    identifiers: Sequence[str] = ("COSMIC_ID", "DRUG_ID"),
    own: ColumnOverrides = ColumnOverrides(),
) -> DataFrame:
    """Infer the schema of arbitrary CSV files, split them, fit on the training records and write both splits.

    Columns are matched across files by header. Numeric columns are imputed and standardised into the array
    `scaled`, the rest are imputed and one-hot encoded into `hot_slots`, and columns with no training values are
    dropped. Non-numeric `target` values become null. The run reports each column's type and role.
    """
    files_df = open_files(spark, csv_files, "csv")
    layout = infer_layout(
        files_df, own, reserved=[*_RECORD_COLUMNS, "record_key", "hot_slots"]
    )
    column_lookup = {header: column for column, header in layout.headers.items()} | {
        name: name for name in layout.columns
    }
    if layout.columns and target not in column_lookup:
        raise MissingColumnError(
            f"the files lack {target}; their columns are {', '.join(layout.columns)}"
        )
    target_col = column_lookup.get(target, target)
    read_layout = replace(
        layout,
        types={**layout.types, target_col: "string"},
        headers={target_col: target_col, **layout.headers},
    )
    roles = {
        column_lookup[name]: "identifier"
        for name in identifiers
        if name in column_lookup
    } | {target_col: "target"}
    feature_cols = [column for column in layout.columns if column not in roles]

    with new_run(spark, output) as run:
        valid_df = good_records(
            write_records_by_status(
                run, "records", read_csv_files(files_df, read_layout)
            )
        )
        keyed_df = with_columns(
            valid_df,
            record_key="concat(file_id, ':', record_no)",
            target=parse_double(quote(target_col)),
        )
        split_df = split_rows(keyed_df, "record_key")
        preparation = Preparation.fit(project(training_rows(split_df), *feature_cols))
        roles |= dict.fromkeys(preparation.scalings, "numeric") | dict.fromkeys(
            preparation.first_slots, "text"
        )
        column_metadata = {
            name: {"type": dtype, "role": roles.get(name, "unused")}
            for name, dtype in layout.types.items()
        }
        run.report(columns=column_metadata, n_slots=preparation.n_slots)

        scaled_expr = f"CAST(array({join_identifiers(f'{column}_scaled' for column in preparation.scalings)}) AS array<double>)"
        feature_exprs = {
            "scaled": scaled_expr,
            "hot_slots": "hot_slots",
            "n_slots": f"{preparation.n_slots}L",
        }
        matrix_df = project(
            preparation.transform(split_df, _RECORD_COLUMNS),
            *_RECORD_COLUMNS,
            **feature_exprs,
        )
        write_feature_names = partial(
            run.write_each, feature_names=preparation.feature_names
        )
        return run_concurrently(
            spark,
            partial(_write_splits, run, matrix_df),
            partial(preparation.save, run),
            write_feature_names,
        )[0]


def pool_rare_categories(
    spark: SparkSession,
    responses: Source,
    output: str | None = None,
    features: Sequence[str] = MODEL_FEATURES,
    rarity: RarityThreshold = RarityThreshold(),
) -> DataFrame:
    """Save the frequent training categories, and write both splits with all others replaced by `RARE_LABEL`."""
    split_df = split_responses(
        project(load_table(spark, responses, "responses"), ROW_KEY, *features)
    )
    with new_run(spark, output) as run:
        RarePooling.fit(training_rows(split_df), features, MISSING, rarity).save(run)
        return _write_splits(
            run,
            project(
                RarePooling.load(run).apply(split_df),
                ROW_KEY,
                "split",
                *features,
                "n_grouped",
            ),
        )


def encode_by_target(
    spark: SparkSession,
    responses: Source,
    output: str | None = None,
    features: Sequence[str] = MODEL_FEATURES,
    target: str = TARGET,
    folds: int = 5,
    min_rows: int = 50,
) -> DataFrame:
    """Save each category's mean training `target`, and write both splits with target-encoded features.

    Training rows are encoded with out-of-fold means to prevent target leakage.
    """
    split_df = split_responses(
        project(load_table(spark, responses, "responses"), ROW_KEY, *features, target)
    )
    folds_df = with_columns(
        split_df,
        fold=f"IF(split = '{TRAIN}', int(pmod({ROW_KEY}, {int(folds)})), NULL)",
    )
    with new_run(spark, output) as run:
        TargetEncoding.fit(
            training_rows(folds_df), features, target, UNKNOWN, folds, min_rows
        ).save(run)
        return _write_splits(
            run,
            TargetEncoding.load(run)
            .apply(folds_df, fold="fold")
            .drop(*features, target),
        )


def fit_preparation(spark: SparkSession, responses: Source, output: str) -> None:
    """Save only the fitted state that `prepare_features` would save."""
    train_df = training_features(load_table(spark, responses, "responses"))
    with new_run(spark, output) as run:
        Preparation.fit(train_df).save(run)


def transform_files(
    spark: SparkSession, csv_files: Source, fitted: str, output: str | None = None
) -> DataFrame:
    """Apply the preparation saved under `fitted` to new CSV files and write the feature matrix."""
    preparation = Preparation.load(get_latest_run(spark, fitted))
    records_df = read_csv_files(open_files(spark, csv_files, "csv"), RESPONSE_FILES)
    matrix_df = preparation.transform(
        records_df, ["file_id", "file_name", "record_no", "status", "reason", "fields"]
    )
    with new_run(spark, output) as run:
        return good_records(write_records_by_status(run, "features", matrix_df))


def encode_refits(
    spark: SparkSession, curve_fits: Source, refits: Source, output: str | None = None
) -> DataFrame:
    """Fit and save an ordinal encoding of the curve fits, and apply it to the refits. Unseen values map to -1."""
    output_cols = {CANCER_TYPE: "tcga_code", DRUG: "drug_code", CELL_LINE: "line_code"}
    with new_run(spark, output) as run:
        Codebook.fit(
            load_table(spark, curve_fits, "curve_fits"), list(output_cols)
        ).save(run)
    refits_df = (
        load_table(spark, refits, "refits").select("refit_id", *output_cols).distinct()
    )
    return Codebook.load(run).encode(refits_df, output_cols).drop(*output_cols)


def _write_splits(run: Run, rows: DataFrame) -> DataFrame:
    count_exprs = {
        f"n_{split}": f"count_if(split = '{split}')" for split in (TRAIN, TEST)
    }
    return run.write_and_report("sets", rows, ["split"], **count_exprs)


def _fit_and_transform(
    run: Run, wide: DataFrame, features: DataFrame, target: str
) -> DataFrame:
    """Fit the same state as `Preparation.fit`, reusing the scans needed for the scaling diagnostics.

    The diagnostics make several passes over the numeric columns, so these are staged once with the split column.
    """
    split_df = split_responses(wide)
    numeric_cols = numeric_columns(features)

    def profile_numeric_columns() -> tuple[DataFrame, ScalingReport | None]:
        staged_df = stage_as_parquet(project(split_df, "split", target, *numeric_cols))
        return staged_df, (
            ScalingReport.of(training_rows(staged_df), numeric_cols)
            if numeric_cols
            else None
        )

    fit_codebook = partial(
        Codebook.fit, training_rows(split_df), categorical_columns(features)
    )
    (numeric_df, report), codebook = run_concurrently(
        run.spark, profile_numeric_columns, fit_codebook
    )
    preparation = Preparation(
        numeric_cols, report.scalings() if report else {}, codebook
    )
    run.report(n_feature_columns=len(features.columns), n_slots=preparation.n_slots)

    table_builders = {
        "feature_names": preparation.feature_names,
        "top_categories": lambda: top_categories(codebook.profile()),
    }
    if report:
        table_builders |= {
            "scaling_histograms": report.histograms,
            "scaling_box_stats": report.box_stats,
        }

    def write_matrix() -> DataFrame:
        matrix_df = preparation.transform(split_df, [ROW_KEY, "split", target]).drop(
            "n_unseen"
        )
        return _write_splits(
            run, with_columns(matrix_df, n_slots=f"{preparation.n_slots}L")
        )

    report_writers = partial(run.write_each, **table_builders), partial(
        _write_target_reports, run, unpivot_numeric_columns(numeric_df, [target])
    )
    return run_concurrently(
        run.spark, write_matrix, partial(preparation.save, run), *report_writers
    )[0]


def _write_target_reports(run: Run, values: DataFrame) -> None:
    ranges = value_ranges(values, ["column_name"], "value")
    run.write_each(
        target_histogram=lambda: histogram(
            values, ["column_name"], "value", _TARGET_BINS, ranges
        ),
        target_density=lambda: density_overlay(
            values, ["column_name"], "value", _TARGET_BINS, ranges
        ),
    )
