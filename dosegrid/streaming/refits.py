"""Streaming tables built from the change feed of new, corrected and withdrawn curves."""

from pyspark.sql import DataFrame, SparkSession

from dosegrid.functions.missing import to_double_or_null
from dosegrid.functions.sql import aggregate, project
from dosegrid.operators.joins import latest_per_key
from dosegrid.operators.values import category_label_expr
from dosegrid.screen import (
    CANCER_TYPE,
    CURVE,
    MISSING,
    REFIT_ORDER,
    TARGET,
    USABLE_REFIT,
)
from dosegrid.streaming.keyed_table import KeyedTable
from dosegrid.streaming.runner import (
    LiveTable,
    StreamOptions,
    materialize_aggregates,
    read_stream,
    start,
    deduplicate_stream,
)

_MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def daily_refits(
    spark: SparkSession,
    refits: str,
    output: str,
    pacing: StreamOptions = StreamOptions(),
) -> LiveTable:
    """Maintain refit metrics per UTC fit date and cancer type. Late messages update the day they were fitted on."""
    messages = read_stream(spark, refits, "refits", pacing).filter(
        "fitted_at IS NOT NULL"
    )
    fitted_micros = "unix_micros(fitted_at)"
    events_df = project(
        messages,
        "refit_id",
        "withdrawn",
        fit_day=f"date_from_unix_date(int(({fitted_micros} - pmod({fitted_micros}, {_MICROS_PER_DAY})) DIV {_MICROS_PER_DAY}))",
        tcga_desc=category_label_expr(messages, CANCER_TYPE, MISSING),
        is_late=f"unix_micros(sent_at) - {fitted_micros} > {_MICROS_PER_DAY}",
        response=f"IF(withdrawn, NULL, {to_double_or_null(TARGET)})",
    )
    keys = ["fit_day", CANCER_TYPE]
    metrics_df = aggregate(
        deduplicate_stream(events_df, "refit_id"),
        keys,
        n="count(*)",
        n_late="count_if(is_late)",
        n_withdrawn="count_if(withdrawn)",
        mean="avg(response)",
    )
    return materialize_aggregates(metrics_df, keys, output, pacing, large_state=True)


def latest_refits(
    spark: SparkSession,
    refits: str,
    output: str,
    pacing: StreamOptions = StreamOptions(),
) -> LiveTable:
    """Maintain the latest refit for each curve.

    The table resolves conflicts in favor of the later fit, so the stream is stateless, and late or
    replayed messages cannot overwrite a newer one.
    """
    messages = project(
        read_stream(spark, refits, "refits", pacing).filter(USABLE_REFIT),
        CURVE,
        "refit_id",
        "fitted_at",
        ln_ic50=to_double_or_null(TARGET),
        withdrawn="coalesce(withdrawn, false)",
    )
    table = KeyedTable(
        spark,
        f"{output}/table",
        messages.schema,
        [CURVE],
        REFIT_ORDER,
        pacing.batches_per_snapshot,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(latest_per_key(batch_df, [CURVE], REFIT_ORDER), batch_id)

    return LiveTable(
        start(spark, messages.writeStream.foreachBatch(upsert_batch), output, pacing),
        table.read,
    )
