"""Incrementally updated summaries of curve fits and measurements.

These queries use no watermark: late or duplicate rows must be counted exactly once, however late they arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dosegrid.functions.sql import project
from dosegrid.operators.missingness import null_counts
from dosegrid.operators.quality import range_and_moments
from dosegrid.operators.signal import unpivot_features
from dosegrid.operators.variance import (
    SupportThresholds,
    analyse_variance,
    cell_moments,
    filter_supported_cells,
)
from dosegrid.plans.sized import materialize
from dosegrid.screen import (
    CANCER_TYPE,
    CURVE,
    CELL_LINE_FEATURES,
    TARGET,
    with_cancer_names,
)
from dosegrid.sources.files import Source
from dosegrid.sources.tables import load_table
from dosegrid.streaming.runner import (
    LiveTable,
    StreamOptions,
    materialize_aggregates,
    create_upsert_table,
    read_stream,
    start,
    deduplicate_stream,
)


def missing_rates(
    spark: SparkSession,
    curve_fits: str,
    output: str,
    pacing: StreamOptions = StreamOptions(),
) -> LiveTable:
    """Maintain the missing-value rate per fitting run and column."""
    counts_df = null_counts(
        read_stream(spark, curve_fits, "curve_fits", pacing).drop(CURVE),
        ["nlme_result_id"],
    )
    keys = ["nlme_result_id", "column_name"]
    return materialize_aggregates(
        counts_df.select(*keys, "n_rows", "n_missing", "missing_pct"),
        keys,
        output,
        pacing,
    )


def group_moments(
    spark: SparkSession,
    curve_fits: str,
    cancer_codes: Source,
    output: str,
    pacing: StreamOptions = StreamOptions(),
) -> LiveTable:
    """Maintain the count, range, mean and dispersion per cancer type name, deduplicating by curve."""
    curves_df = read_stream(spark, curve_fits, "curve_fits", pacing).select(
        CURVE, CANCER_TYPE, TARGET
    )
    codes_df = load_table(spark, cancer_codes, "cancer_codes")
    labeled_df = with_cancer_names(
        deduplicate_stream(curves_df.filter(f"{CANCER_TYPE} IS NOT NULL"), CURVE),
        codes_df,
        "label",
    )
    moments_df = range_and_moments(labeled_df, TARGET, ["label"]).withColumnRenamed(
        "n_rows", "n"
    )
    return materialize_aggregates(
        moments_df, ["label"], output, pacing, large_state=True
    )


def effect_sizes(
    spark: SparkSession,
    responses: str,
    output: str,
    support: SupportThresholds = SupportThresholds(),
    pacing: StreamOptions = StreamOptions(),
) -> LiveTable:
    """Maintain the effect size of each cell-line feature within each cancer type.

    The state holds five numbers per category. Support thresholds are reapplied after every batch, so rows
    that arrived before their group met the thresholds are still counted.
    """
    strata = ["feature", CANCER_TYPE]
    unpivoted_df = unpivot_features(
        read_stream(spark, responses, "responses", pacing),
        [CANCER_TYPE],
        CELL_LINE_FEATURES,
        TARGET,
    )
    schema = StructType.fromDDL(
        "feature string, tcga_desc string, n_used bigint, k_categories bigint, eta2 double"
    )
    upsert_batch, read_latest = create_upsert_table(
        spark, schema, strata, output, pacing
    )

    def upsert_effect_sizes(cells_df: DataFrame, batch_id: int) -> None:
        anova_df = analyse_variance(
            filter_supported_cells(materialize(cells_df), strata, support), strata
        ).frame
        upsert_batch(
            project(anova_df.withColumnRenamed("n", "n_used"), *schema.names), batch_id
        )

    writer = (
        cell_moments(unpivoted_df, [*strata, "category"], TARGET)
        .writeStream.outputMode("complete")
        .foreachBatch(upsert_effect_sizes)
    )
    return LiveTable(start(spark, writer, output, pacing), read_latest)
