"""Job that screens biomarkers with many per-stratum hypothesis tests, controlling the false discovery rate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dosegrid.functions.sql import with_columns
from dosegrid.operators import signal
from dosegrid.operators.columns import existing_columns, require_columns
from dosegrid.operators.variance import SupportThresholds
from dosegrid.plans.parallel import run_concurrently
from dosegrid.screen import CANCER_TYPE, DRUG, CELL_LINE_FEATURES
from dosegrid.sources.files import Source
from dosegrid.sources.layouts import ColumnOverrides
from dosegrid.sources.outputs import new_run
from dosegrid.sources.tables import load_table


def screen_biomarkers(
    spark: SparkSession,
    responses: Source,
    output: str | None = None,
    target: str = "auc",
    strata: Sequence[str] = (DRUG, CANCER_TYPE),
    features: Sequence[str] = CELL_LINE_FEATURES,
    support: SupportThresholds = SupportThresholds(min_total=30, min_per_category=5),
    drilldown: signal.DrilldownConfig = signal.DrilldownConfig(min_box_rows=5),
    false_discovery_rate: float = 0.05,
    own: ColumnOverrides = ColumnOverrides(),
) -> DataFrame:
    """Test each feature for association with `target` within each combination of `strata`, and return all results.

    Also writes a per-feature summary, which counts the discoveries at `false_discovery_rate`, and box plot
    statistics for the strongest associations. Missing feature columns are skipped and reported. If no stratum
    has enough rows, a warning is logged and the tables are empty.
    """
    wide_df = load_table(spark, responses, "responses", own)
    require_columns(wide_df, [target, *strata], "responses")
    available_features = existing_columns(wide_df, features, "warn", "responses")
    # If no features are available, use an all-null placeholder so the empty tables keep their schema.
    long_df = signal.unpivot_features(
        with_columns(wide_df, _none="string(NULL)"),
        strata,
        available_features or ["_none"],
        target,
    )
    cells = signal.screening_cells(long_df, strata, target, support)
    discovery_count_expr = f"count_if(q_value <= {false_discovery_rate}d)"

    with new_run(spark, output) as run:
        run.report(
            skipped_features=[
                feature for feature in features if feature not in available_features
            ]
        )

        def write_tests() -> DataFrame:
            tests_df = signal.screening_tests(cells, strata)
            written_df = run.write_and_report(
                "tests",
                tests_df,
                n_tests="count(*)",
                n_discoveries=discovery_count_expr,
            )
            run.write(
                "summary",
                signal.summarize_signal(written_df, n_discoveries=discovery_count_expr),
            )
            return written_df

        def write_drilldown() -> DataFrame:
            return run.write(
                "drilldown",
                signal.strongest_signal_boxes(
                    long_df, cells, strata, target, drilldown
                ),
            )

        return run_concurrently(spark, write_tests, write_drilldown)[0]
