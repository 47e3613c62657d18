"""Exploratory data analysis job that profiles a screen before modelling."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dosegrid.functions.sql import with_columns, literal, project
from dosegrid.jobs.charts import GROUP_KEYS, explode_dimensions, write_median_matrix
from dosegrid.operators import categories, signal
from dosegrid.operators.boxes import QUARTILES, BOX_COLUMNS, add_whiskers
from dosegrid.operators.columns import (
    existing_columns,
    literal_table,
    require_columns,
    unpivot_columns,
    union_labelled,
)
from dosegrid.operators.distributions import histogram
from dosegrid.operators.groups import Grid, top_k_groups, rank_by_median, ranked_bars
from dosegrid.operators.missingness import null_counts, summarize_null_counts
from dosegrid.operators.profile import (
    DISTRIBUTION_COLUMNS,
    PERCENTILES,
    shape_aggregates,
    unpivot_numeric_columns,
    summarize_groups,
)
from dosegrid.operators.variance import SupportThresholds
from dosegrid.plans.parallel import run_concurrently
from dosegrid.plans.sized import Sized, materialize
from dosegrid.screen import (
    CANCER_TYPE,
    CELL_LINE_FEATURES,
    MISSING,
    MODEL_FEATURES,
    RESPONSE_SIDES,
    TARGET,
    with_cancer_names,
)
from dosegrid.sources.files import Source
from dosegrid.sources.layouts import ColumnOverrides
from dosegrid.sources.outputs import Run, new_run
from dosegrid.sources.tables import load_table

_SUMMARY_COLUMNS = ("n_rows", "n", "min_value", "max_value", "mean", "std")


def explore(
    spark: SparkSession,
    curve_fits: Source,
    cancer_codes: Source,
    responses: Source,
    output: str | None = None,
    features: Sequence[str] = MODEL_FEATURES,
    signal_features: Sequence[str] = CELL_LINE_FEATURES,
    support: SupportThresholds = SupportThresholds(),
    target: str = TARGET,
    stratum: str = CANCER_TYPE,
    drilldown: signal.DrilldownConfig = signal.DrilldownConfig(),
    own: ColumnOverrides = ColumnOverrides(),
) -> DataFrame:
    """Write reports on the `target`, missing values, groups, categories and feature signal, and return key metrics.

    Feature signal is measured within each `stratum` of the responses. Requested features missing from the
    responses are skipped and listed in the run report. The column overrides in `own` apply to both
    response tables.
    """
    fits = load_table(spark, curve_fits, "curve_fits", own)
    wide = load_table(spark, responses, "responses", own)
    require_columns(fits, [target, CANCER_TYPE, "pathway_name"], "curve_fits")
    require_columns(wide, [target], "responses")
    requested_columns = list(dict.fromkeys([*features, *signal_features, stratum]))
    available_columns = existing_columns(wide, requested_columns, "warn", "responses")
    features_to_profile = [
        feature for feature in features if feature in available_columns
    ]
    features_to_test = [
        feature
        for feature in signal_features
        if feature in available_columns and stratum in available_columns
    ]

    with new_run(spark, output) as run:
        run.report(
            skipped_features=[
                feature
                for feature in requested_columns
                if feature not in available_columns
            ]
        )
        report_tasks = [
            partial(
                _write_curve_fit_reports,
                run,
                fits,
                load_table(spark, cancer_codes, "cancer_codes"),
                target,
            )
        ]
        if features_to_profile:
            report_tasks.append(
                partial(_write_category_reports, run, wide, features_to_profile, target)
            )
        if features_to_test:
            report_tasks.append(
                partial(
                    _write_signal_reports,
                    run,
                    wide,
                    stratum,
                    features_to_test,
                    target,
                    support,
                    drilldown,
                )
            )
        run_concurrently(spark, *report_tasks)
        return run.write("key_figures", _build_key_metrics(run, target))


def _write_curve_fit_reports(
    run: Run, fits: DataFrame, cancer_codes: DataFrame, target: str
) -> None:
    """Write all curve-fit reports in six scans: null counts, top labels, quantiles (two), histogram and whiskers."""
    named = with_cancer_names(fits, cancer_codes)
    null_counts_df, (grid, all_stats) = run_concurrently(
        run.spark,
        lambda: materialize(null_counts(fits, **shape_aggregates(target))).frame,
        partial(_describe_all_groups, fits, named, target),
    )
    overall_stats = all_stats.subset(
        lambda df: df.filter("dimension = 'whole'").withColumnRenamed(
            "category", "column_name"
        )
    )
    group_stats = all_stats.subset(
        lambda df: project(
            df, *GROUP_KEYS, *_SUMMARY_COLUMNS, q1="p25", median="p50", q3="p75"
        )
    )
    cancer_stats_df, pathway_stats_df, cell_stats_df = (
        group_stats.frame.filter(f"dimension = '{name}'").drop("dimension")
        for name in ("cancer", "pathway", "cell")
    )
    box_stats = group_stats.subset(
        lambda df: top_k_groups(df, "category", 15, ["dimension"])
    )
    long_df = explode_dimensions(named, target)
    values_df = unpivot_numeric_columns(fits, [target])
    value_ranges = overall_stats.subset(lambda df: df.filter("n > 0"))
    table_builders = {
        "target": lambda: overall_stats.frame.join(
            null_counts_df, "column_name"
        ).select(*DISTRIBUTION_COLUMNS),
        "target_histogram": lambda: histogram(
            values_df, ["column_name"], "value", 60, value_ranges
        ),
        "missing_values": lambda: summarize_null_counts(null_counts_df),
        "cancer_summary": lambda: top_k_groups(cancer_stats_df, "category", 20),
        "cancer_bars": lambda: ranked_bars(cancer_stats_df, "category", 10),
        "pathway_summary": lambda: rank_by_median(pathway_stats_df, "category", 15),
        "box_stats": lambda: project(
            add_whiskers(long_df, box_stats, GROUP_KEYS, target),
            *GROUP_KEYS,
            *BOX_COLUMNS,
        ),
    }
    matrix = grid.medians(cell_stats_df.withColumnRenamed("category", "cell"))
    run_concurrently(
        run.spark,
        partial(run.write_each, **table_builders),
        partial(write_median_matrix, run, matrix),
    )


def _describe_all_groups(
    fits: DataFrame, named: DataFrame, target: str
) -> tuple[Grid, Sized]:
    """Compute percentiles for the whole table and each cancer type, pathway and matrix cell in one quantile search."""
    grid = Grid.of(fits, CANCER_TYPE, "pathway_name", 5, 8)
    long_df = explode_dimensions(
        named, target, whole=literal(target), cell=f"string({grid.cell(fits)})"
    )
    # The placeholder row ensures that the whole-table group exists even if the input is empty.
    placeholder_df = literal_table(
        fits.sparkSession, "dimension string, category string", [("whole", target)]
    )
    long_df = long_df.unionByName(placeholder_df, allowMissingColumns=True)
    return grid, materialize(
        summarize_groups(long_df, GROUP_KEYS, target, PERCENTILES).frame
    )


def _write_category_reports(
    run: Run, wide: DataFrame, features: Sequence[str], target: str
) -> None:
    category_stats = materialize(
        categories.category_medians(wide, features, target, MISSING).frame
    )
    run.write_each(
        category_overview=lambda: categories.categorical_overview(
            category_stats, features
        ),
        top_categories=lambda: categories.top_categories(category_stats, k=25),
        rare_categories=lambda: categories.rare_categories(category_stats),
        rarest_categories=lambda: categories.rarest_categories(category_stats, k=10),
        extreme_categories=lambda: categories.extreme_categories(
            category_stats, k=12, sides=RESPONSE_SIDES
        ),
    )


def _write_signal_reports(
    run: Run,
    wide: DataFrame,
    stratum: str,
    features: Sequence[str],
    target: str,
    support: SupportThresholds,
    drilldown: signal.DrilldownConfig,
) -> None:
    long_df = signal.unpivot_features(wide, [stratum], features, target)
    cell_stats = materialize(
        signal.feature_cells(long_df, stratum, target, support, QUARTILES).frame
    )

    def write_and_summarize() -> DataFrame:
        return signal.summarize_signal(
            run.write("signal", signal.signal_table(cell_stats, stratum))
        )

    run.write_each(
        signal_summary=write_and_summarize,
        signal_drilldown=lambda: signal.strongest_signal_boxes(
            long_df, cell_stats, [stratum], target, drilldown
        ),
    )


def _build_key_metrics(run: Run, target: str) -> DataFrame:
    """Return the key metrics from the written reports, with one row per section, item and metric."""

    def unpivot_metrics(
        table: str, item_expr: str, metrics: Mapping[str, str]
    ) -> DataFrame:
        double_exprs = {
            metric: f"double({expression})" for metric, expression in metrics.items()
        }
        return unpivot_columns(
            with_columns(run.read(table), item=item_expr),
            double_exprs,
            "metric",
            "figure",
            ["item"],
        )

    count_metrics = {"rows": "n + n_missing", "missing": "n_missing"}
    moment_metrics = {"mean": "mean", "std": "std"}
    quantile_metrics = {"min": "min_value", "median": "p50", "max": "max_value"}
    sections = {
        "target": unpivot_metrics(
            "target", literal(target), count_metrics | moment_metrics | quantile_metrics
        ),
        "missing": unpivot_metrics(
            "missing_values", "column_name", {"missing": "missing_count"}
        ),
        "cancer": unpivot_metrics(
            "cancer_summary",
            "category",
            {"rows": "n_rows", "median": "median"} | moment_metrics,
        ),
        "pathway": unpivot_metrics(
            "pathway_summary", "category", {"rows": "n_rows", "median": "median"}
        ),
    }
    if "category_overview" in run.schemas:
        sections["categories"] = unpivot_metrics(
            "category_overview", "column_name", {"unique": "n_categories"}
        )
    return union_labelled(sections, "section")
