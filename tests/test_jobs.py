"""Tests for job outputs and reports, error handling, idempotency and resuming after a failure."""

import logging
import shutil
from functools import partial
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from dosegrid import cli
from dosegrid.jobs import (
    charts,
    cleaning,
    curation,
    deliveries,
    exploration,
    features,
    file_reports,
    gaps,
    ingest,
    merging,
    screening,
)
from dosegrid.operators.encoding import Codebook
from dosegrid.operators.quality import DataQualityError
from dosegrid.operators.signal import DrilldownConfig
from dosegrid.operators.variance import SupportThresholds
from dosegrid.plans.parallel import run_concurrently
from dosegrid.queries import categories, signal
from dosegrid.queries import charts as chart_queries
from dosegrid.queries import cleaning as cleaning_queries
from dosegrid.queries.catalog import all_queries
from dosegrid.queries.features import FEATURE_NAMES_SQL
from dosegrid.queries.groups import PATHWAY_RANKING_SQL, PIVOT_MEDIAN_SQL
from dosegrid.queries.profiling import TARGET_DISTRIBUTION_SQL
from dosegrid.sources.layouts import ColumnOverrides
from dosegrid.sources.outputs import Run, get_latest_run, iter_completed_runs
from dosegrid.sources.tables import table_location
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.files import build_csv_bytes
from tests.screens import read_rows, write_table


@pytest.fixture
def at(awkward_dir):
    return lambda table: table_location(awkward_dir, table)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def get_file_statuses(run: Run, table: str) -> dict[str, str]:
    skipped_df = run.read(table).where("status NOT IN ('good', 'bad', 'readable')")
    return dict(collect_rows(skipped_df.select("file_name", "status")))


def test_exploration_writes_all_reports_and_lists_skipped_features(
    spark, awkward_dir, at, output
):
    feature_cols = [*cleaning.MODEL_FEATURES, "ploidy"]
    exploration.explore(
        spark,
        at("curve_fits"),
        at("cancer_codes"),
        at("responses"),
        output,
        features=feature_cols,
    )
    run = get_latest_run(spark, output)
    assert run.figures["skipped_features"] == ["ploidy"]
    assert (
        run.read("median_matrix").count() == 5
        and len(run.read("median_matrix").columns) == 9
    )
    for table, sql in {
        "target": TARGET_DISTRIBUTION_SQL,
        "box_stats": chart_queries.BOX_STATS_SQL,
        "median_cells": PIVOT_MEDIAN_SQL,
        "rare_categories": categories.RARE_CATEGORIES_SQL,
        "rarest_categories": categories.RAREST_CATEGORIES_SQL,
        "extreme_categories": categories.EXTREME_CATEGORIES_SQL,
        "signal": signal.WITHIN_GROUP_SIGNAL_SQL,
        "signal_drilldown": signal.TOP_SIGNAL_DRILLDOWN_SQL,
    }.items():
        assert_matches_sql(run.read(table), sql, awkward_dir)
    pathways = run.read("pathway_summary").selectExpr(
        "category AS pathway_name", "n_rows AS n", "median", "rank_no"
    )
    assert_matches_sql(pathways, PATHWAY_RANKING_SQL, awkward_dir)
    assert (
        run.read("target_histogram").groupBy().sum("n").first()[0]
        == run.read("target").first().n
    )


def test_cleaning_reads_csv_and_skips_missing_features(spark, tmp_path, output, caplog):
    rows = [
        ["TCGA_DESC", "TARGET", "LN_IC50"],
        ["b", "NA", 1],
        ["", "x", ""],
        ["UNCLASSIFIED", "x", 2],
        ["a", "x", 3],
    ]
    (tmp_path / "responses.csv").write_bytes(build_csv_bytes(rows))
    with caplog.at_level(logging.WARNING):
        encoded = cleaning.clean_and_encode(
            spark, str(tmp_path / "responses.csv"), output
        )
    assert "msi, tissue_1" in caplog.text
    assert encoded.columns == ["row_no", "tcga_desc_enc", "drug_target_enc", "ln_ic50"]
    assert_same_rows(encoded, [(1, 1, 0, 1.0), (4, 0, 1, 3.0)])

    run = get_latest_run(spark, output)
    assert collect_rows(run.read("audit").select("rows_dropped", "rows_left")) == [
        (1, 3),
        (1, 2),
        (0, 2),
    ]
    assert run.figures["coverage"] == {
        "drug_target": {"n_present": 3, "coverage_pct": 75.0}
    }
    assert run.figures["target"]["mean"] == 2.0
    assert Codebook.load(run).vocabularies["drug_target"].n_categories == 2


def test_job_results_match_for_csv_and_parquet(spark, awkward_dir, tmp_path):
    def normalize_value(value: object) -> object:
        """Convert line breaks to CRLF, and empty strings and NaN to null to match how they are read from CSV."""
        if isinstance(value, str):
            return value.replace("\n", "\r\n") or None
        return None if pd.isna(value) else value

    for name in ("responses", "curve_fits", "cancer_codes"):
        rows = [
            {column: normalize_value(row[column]) for column in row}
            for row in read_rows(awkward_dir, name)[:600]
        ]
        write_table(tmp_path / f"{name}.parquet", name, rows)
        (tmp_path / f"{name}.csv").write_bytes(
            build_csv_bytes([rows[0], *(row.values() for row in rows)], "\r\n")
        )

    def run_jobs(extension: str) -> list[list[tuple]]:
        fits, codes, responses = (
            f"{tmp_path}/{name}.{extension}"
            for name in ("curve_fits", "cancer_codes", "responses")
        )
        return run_concurrently(
            spark,
            lambda: collect_rows(exploration.explore(spark, fits, codes, responses)),
            lambda: collect_rows(cleaning.clean_and_encode(spark, responses)),
            lambda: collect_rows(features.prepare_features(spark, responses)),
        )

    for csv_rows, parquet_rows in zip(
        run_jobs("csv"), run_jobs("parquet"), strict=True
    ):
        assert_same_rows(csv_rows, parquet_rows)


def test_catalog_queries_detect_missing_columns(spark, awkward_dir, tmp_path, caplog):
    def copy_without_column(column: str) -> str:
        data_dir = shutil.copytree(awkward_dir, tmp_path / column)
        path = table_location(data_dir, "responses")
        pq.write_table(pq.read_table(path).drop_columns(column).slice(0, 200), path)
        return str(data_dir)

    queries = all_queries()
    with pytest.raises(KeyError, match="the left table lacks cosmic_id"):
        queries["join_with_suffixes"](spark, copy_without_column("cosmic_id"))
    with pytest.raises(
        KeyError, match="lacks ln_ic50; its columns are row_no, cosmic_id"
    ):
        queries["job_prepare_features"](spark, copy_without_column("ln_ic50"))
    data_dir = copy_without_column("msi")
    with caplog.at_level(logging.WARNING):
        assert "msi_enc" not in queries["job_clean_encode"](spark, data_dir).columns
        assert (
            queries["job_eda_report"](spark, data_dir)
            .where("section = 'categories'")
            .count()
            == 7
        )
    assert caplog.text.count("responses lacks msi") == 2


def test_cli_accepts_custom_target_stratum_headers_and_schema(spark, tmp_path, output):
    rows = [["Tumour", "Area", "ploidy"], ["b", 0.5, 4], ["NA", 0.1, 2], ["a", 0.7, 2]]
    (tmp_path / "own.csv").write_bytes(build_csv_bytes(rows))
    args = [
        "--responses",
        str(tmp_path / "own.csv"),
        "--output",
        output,
        "--target",
        "auc",
    ]
    args += [
        "--headers",
        "auc=Area",
        "site=Tumour",
        "--schema",
        "site string, ploidy int",
    ]
    cli.main(
        ["clean-and-encode", *args, "--stratum", "site", "--features", "site", "ploidy"]
    )
    assert_same_rows(
        get_latest_run(spark, output).read("model_table"),
        [(1, 1, 1, 0.5), (3, 0, 0, 0.7)],
    )
    cli.main(["prepare-features", *args])
    assert get_latest_run(spark, output).read("sets").columns[2:4] == [
        "auc",
        "ploidy_scaled",
    ]


def test_prepare_inferred_reports_column_roles_and_applies_schema_overrides(
    spark, tmp_path, output
):
    (tmp_path / "in").mkdir()
    records = "1,7,x,2,1,\n>3,7,x,2,2,\n" * 3 + "1,,,,,,\n"
    (tmp_path / "in" / "a.csv").write_text(f"Y,plate,split,Dose,id,blank\n{records}")
    overrides = ColumnOverrides("plate string", {"dose": "Dose"})
    splits = features.prepare_inferred(
        spark, str(tmp_path / "in"), output, "Y", ["id"], overrides
    )
    assert_same_rows(
        splits.select("target", "scaled", "hot_slots"),
        [(1.0, [0.0], [1, 2]), (None, [0.0], [1, 2])] * 3,
    )
    metrics = get_latest_run(spark, output).figures
    roles = {"dose": "numeric", "Y": "target", "blank": "unused", "id": "identifier"}
    roles |= {"plate": "text", "split (2)": "text"}
    assert {
        name: column["role"] for name, column in metrics["columns"].items()
    } == roles
    assert metrics["records"]["bad_records"] == 1
    with pytest.raises(
        KeyError, match="lack LN_IC50; their columns are Dose, Y, blank"
    ):
        features.prepare_inferred(spark, str(tmp_path / "in"), output)


def test_screening_matches_hand_computed_values(spark, table, output, caplog):
    auc_by_site = {
        "a": [1, 2, 3, 7, 8, 9],
        "b": [1, 2, 3, 2, 3, 4],
        "constant": [5] * 6,
    }
    rows = [
        (site, "xy"[n // 3], float(auc))
        for site, aucs in auc_by_site.items()
        for n, auc in enumerate(aucs)
    ]
    run_screen = partial(
        screening.screen_biomarkers,
        spark,
        table("site string, msi string, auc double", rows),
        output,
    )
    results = run_screen(
        strata=["site"],
        features=["msi", "ploidy"],
        support=SupportThresholds(6, 3),
        drilldown=DrilldownConfig(pairs=1),
    )
    actual = {row.site: row for row in results.collect()}
    assert (
        actual["a"].eta2,
        actual["a"].median_range,
        actual["a"].highest_median_cat,
    ) == (pytest.approx(54 / 58), 6, "y")
    assert [
        actual[site].q_value / actual[site].p_value for site in "ab"
    ] == pytest.approx([2, 1])
    assert actual["constant"].q_value is None

    run = get_latest_run(spark, output)
    assert (run.figures["skipped_features"], run.figures["tests"]["n_discoveries"]) == (
        ["ploidy"],
        1,
    )
    assert_same_rows(
        run.read("drilldown").select("site", "category", "median"),
        [("a", "x", 2.0), ("a", "y", 8.0)],
    )
    with caplog.at_level(logging.WARNING):
        assert run_screen(strata=["site"], features=["ploidy"]).collect() == []
    assert "no stratum has enough rows" in caplog.text
    with pytest.raises(KeyError, match="lacks drug_id, tcga_desc"):
        run_screen()


def test_profiling_records_reason_for_each_skipped_file(spark, at, output):
    reports = file_reports.profile_deliveries(
        spark, at("csv_files"), at("zip_files"), at("xlsx_files"), output
    )
    files = get_latest_run(spark, output).read("files")
    assert files.count() == 9 + 9 + 4
    reported = reports.select("source", "file_name", "file_id").distinct()
    assert_same_rows(
        files.where("reason IS NULL").select(reported.columns), collect_rows(reported)
    )
    assert collect_rows(files.where("n_bad > 0").select("file_name", "n_bad")) == [
        ("lab/2.csv", 1)
    ]


def test_cleaning_writes_nothing_if_retained_row_has_missing_target(
    spark, table, output
):
    df = table(
        "row_no bigint, tcga_desc string, ln_ic50 double", [(1, "a", float("nan"))]
    )
    with pytest.raises(DataQualityError):
        cleaning.clean_and_encode(spark, df, output)
    assert not Path(output).exists()


def test_strict_checks_raise_descriptive_errors(spark, awkward_dir, at):
    with pytest.raises(DataQualityError, match=r"curve_fits\.ln_ic50"):
        cleaning_queries.require_not_null(spark, awkward_dir, strict=True)
    with pytest.raises(KeyError, match="lab/2.csv in csv_files lacks drug_id"):
        ingest.check_headers(spark, at("csv_files"), at("zip_files"), strict=True)


def test_prepare_features_saves_diagnostics_and_reusable_state(
    spark, awkward_dir, at, output
):
    features.prepare_features(spark, at("responses"), output)
    run = get_latest_run(spark, output)
    assert run.figures["sets"] == {"n_train": 4802, "n_test": 1201}
    assert run.figures["n_slots"] == run.read("feature_names").count()
    assert {"target_histogram", "target_density", "missing_values"} < run.schemas.keys()
    for table, sql in {
        "feature_names": FEATURE_NAMES_SQL,
        "top_categories": categories.TOP_CATEGORIES_SQL,
        "scaling_histograms": chart_queries.SCALING_HISTOGRAMS_SQL,
        "scaling_box_stats": chart_queries.SCALING_BOX_STATS_SQL,
    }.items():
        assert_matches_sql(run.read(table), sql, awkward_dir)
    assert (
        features.transform_files(spark, at("csv_files"), output)
        .where("n_unseen > 0")
        .count()
        > 0
    )


def test_prepare_features_lists_available_columns_if_target_is_missing(spark, table):
    with pytest.raises(KeyError, match="lacks ln_ic50; its columns are row_no, auc"):
        features.prepare_features(spark, table("row_no bigint, auc double", []))


def test_merge_reports_rejected_archives_and_row_counts_per_step(spark, at, output):
    merged = merging.merge_and_encode(spark, at("zip_files"), at("zip_files"), output)
    run = get_latest_run(spark, output)
    assert get_file_statuses(run, "responses") == {
        "lab/5.zip": "no_csv",
        "lab/6.zip": "unreadable",
    }
    assert get_file_statuses(run, "curve_fits") == {
        "lab/2.zip": "refused",
        "lab/3.zip": "no_csv",
        "lab/4.zip": "unreadable",
    }
    assert (
        run.read("curve_fits").where("status = 'refused'").first().reason
        == "the header lacks DRUG_ID"
    )
    assert (
        run.figures["responses"]["good_records"]
        == 800
        > run.figures["responses"]["with_cancer_type"]
    )
    assert run.figures["joined_pairs"] > run.figures["complete_pairs"] == merged.count()


def test_merge_keeps_column_present_on_only_one_side(table):
    left = table("cosmic_id bigint, drug_id bigint, tcga_desc string", [(1, 2, "left")])
    right = table(
        "cosmic_id bigint, drug_id bigint, tcga_desc string, ln_ic50 double",
        [(1, 2, "right", 0.5)],
    )
    assert collect_rows(merging.pair_responses(left, right)) == [(1, 2, "left", 0.5)]


def test_missingness_job_reports_on_both_inputs(spark, at, output):
    gaps.correlate_gaps(spark, at("csv_files"), at("xlsx_files"), output)
    run = get_latest_run(spark, output)
    assert run.read("null_counts").count() == 19 + 13
    assert (
        run.figures["cell_lines"]["bad_records"],
        run.figures["cell_lines"]["complete_records"],
    ) == (4, 0)
    assert get_file_statuses(run, "responses") == {
        f"lab/{number}.csv": "unreadable" for number in (4, 5, 6, 7)
    }


def test_reports_workbooks_missing_code_sheet(spark, awkward_dir, tmp_path, output):
    for file in read_rows(awkward_dir, "xlsx_files"):
        (tmp_path / Path(file["file_name"]).name).write_bytes(file["file_bytes"])
    ingest.load_code_sheets(spark, str(tmp_path), output)
    assert get_file_statuses(get_latest_run(spark, output), "code_sheets") == {
        "1.xlsx": "no_sheet",
        "2.xlsx": "unreadable",
    }


def test_resumed_load_matches_uninterrupted_load(
    spark, at, tmp_path, output, monkeypatch
):
    sources = at("csv_files"), at("zip_files"), at("xlsx_files")
    baseline_dir = str(tmp_path / "untroubled")
    expected = collect_rows(deliveries.load_deliveries(spark, *sources, baseline_dir))

    original_write = Run.write
    allowed_ledger_writes = iter(range(2))

    def fail_on_third_ledger_write(run, table, *args):
        if table == "ledger" and next(allowed_ledger_writes, None) is None:
            raise InterruptedError
        return original_write(run, table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Run, "write", fail_on_third_ledger_write)
        deliveries.load_deliveries(spark, *sources, output, files_per_commit=5)
    assert 0 < deliveries.read_ledger(spark, output).count() < len(expected)

    assert_same_rows(deliveries.load_deliveries(spark, *sources, output), expected)
    n_commits = len(list(iter_completed_runs(spark, output)))
    raise_on_read = expr("CAST(raise_error('bytes were read') AS binary)")
    listings = (
        spark.read.parquet(source).withColumn("file_bytes", raise_on_read)
        for source in sources
    )
    assert_same_rows(deliveries.load_deliveries(spark, *listings, output), expected)
    assert len(list(iter_completed_runs(spark, output))) == n_commits
    for table in ("responses", "curve_fits", "cell_lines"):
        resumed_df, baseline_df = (
            deliveries.read_loaded(spark, path, table)
            for path in (output, baseline_dir)
        )
        assert resumed_df.where("status = 'good'").count() > 0
        assert_same_rows(resumed_df, collect_rows(baseline_df))


def test_keep_complete_rows_writes_rows_and_reports_counts(spark, sample_dir, output):
    sources = table_location(sample_dir, "responses"), table_location(
        sample_dir, "cell_lines"
    )
    curation.keep_complete_rows(spark, *sources, output)
    cell_lines = pd.read_parquet(table_location(sample_dir, "cell_lines"))
    run = get_latest_run(spark, output)
    assert run.figures["cell_lines"] == {
        "rows_before": len(cell_lines),
        "rows_after": len(cell_lines.dropna()),
    }
    assert run.read("cell_lines").count() == len(cell_lines.dropna())


def test_ranking_is_written_in_sorted_order(spark, at, output, either_plan):
    curation.rank_by_sensitivity(spark, at("curve_fits"), output)
    run = get_latest_run(spark, output)
    parts = sorted(Path(run.path("ranking")).glob("*.parquet"))
    assert [
        rank for part in parts for rank in pq.read_table(part)["rank_no"].to_pylist()
    ] == list(range(1, 1041))
    assert [row["rank_no"] for row in run.figures["preview"]] == [1, 2, 3, 4, 5]


def test_reports_ids_missing_from_dimension_tables(spark, at, output):
    curation.build_wide_table(
        spark, at("curve_fits"), at("cell_lines"), at("compounds"), output
    )
    assert get_latest_run(spark, output).figures["absent_ids"] == {
        "cell_lines": 5,
        "compounds": 2,
    }


def test_upsert_refits_is_order_independent_and_idempotent(spark, at, output):
    refits = spark.read.parquet(at("refits"))
    expected = collect_rows(curation.upsert_refits(spark, at("curve_fits"), refits))
    curation.upsert_refits(
        spark, at("curve_fits"), refits.where("day(fitted_at) = 3"), output
    )
    earlier_refits = refits.where("day(fitted_at) != 3")
    assert_same_rows(
        curation.upsert_refits(spark, at("curve_fits"), earlier_refits, output),
        expected,
    )
    assert_same_rows(
        curation.upsert_refits(spark, at("curve_fits"), refits, output), expected
    )
    ignored_refits = get_latest_run(spark, output).read("ignored_refits")
    assert (
        ignored_refits.count()
        == refits.where("fitted_at IS NULL OR nlme_curve_id IS NULL").count()
    )


def test_written_outliers_match_outlier_counts(spark, sample_dir, output):
    sources = table_location(sample_dir, "curve_fits"), table_location(
        sample_dir, "cancer_codes"
    )
    stats = charts.box_plots(spark, *sources, output)
    written_counts = (
        get_latest_run(spark, output)
        .read("outliers")
        .groupBy("dimension", "category")
        .count()
    )
    assert_same_rows(
        written_counts,
        collect_rows(
            stats.where("n_outliers > 0").select("dimension", "category", "n_outliers")
        ),
    )


def test_cli_runs_jobs_and_queries(spark, awkward_dir, at, output, capsys):
    cli.main(
        [
            "split",
            "--responses",
            at("responses"),
            "--output",
            output,
            "--test-share",
            "0.5",
        ]
    )
    assert get_latest_run(spark, output).figures["sets"] == {
        "n_train": 3001,
        "n_test": 3002,
    }
    assert len(get_latest_run(spark, output).read("sets").columns) == 21

    cli.main(
        [
            "query",
            "within_group_signal",
            "--data-dir",
            awkward_dir,
            "--features",
            "msi",
            "--save-to",
            output,
        ]
    )
    assert collect_rows(
        get_latest_run(spark, output).read("within_group_signal").select("feature")
    ) == [("msi",)]
    assert "median_range" in capsys.readouterr().out
