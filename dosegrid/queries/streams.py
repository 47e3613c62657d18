"""Queries that run each streaming job over the available data and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from dosegrid.plans.scratch import new_scratch_path
from dosegrid.queries.merging import LATEST_REFITS
from dosegrid.queries.shared_sql import FITS, LABELLED_FITS, REFITS
from dosegrid.queries.signal import EFFECT_SIZES, SUPPORTED_ROWS
from dosegrid.sources.tables import read_table, table_location
from dosegrid.streaming import encoding, refits, summaries


def stream_clean_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the delivered CSV records and encode them with the encodings fitted on the responses table."""
    files_path = table_location(data_dir, "csv_files")
    responses = read_table(spark, data_dir, "responses")
    return encoding.clean_and_encode(
        spark, files_path, responses, new_scratch_path(spark, "stream")
    ).finish()


def stream_missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing-value rate per fitting run and column."""
    fits_path = table_location(data_dir, "curve_fits")
    return summaries.missing_rates(
        spark, fits_path, new_scratch_path(spark, "stream")
    ).finish()


STREAM_MISSING_RATES_SQL = f"""
    SELECT nlme_result_id, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_missing,
        100 * n_missing / n_rows AS missing_pct
    FROM (SELECT nlme_result_id, COLUMNS(* EXCLUDE (nlme_curve_id, nlme_result_id))::VARCHAR FROM {FITS})
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (nlme_result_id))))
    GROUP BY 1, 2"""


def stream_group_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the curve count and the response's min, max, mean and standard deviation per labelled cancer type."""
    fits_path = table_location(data_dir, "curve_fits")
    cancer_codes = read_table(spark, data_dir, "cancer_codes")
    return summaries.group_moments(
        spark, fits_path, cancer_codes, new_scratch_path(spark, "stream")
    ).finish()


STREAM_GROUP_MOMENTS_SQL = f"""
    SELECT label, count(*) AS n, count(*) - count(ln_ic50) AS n_missing, min(ln_ic50) AS min_value,
        max(ln_ic50) AS max_value, avg(ln_ic50) AS mean, stddev_samp(ln_ic50) AS std
    FROM (SELECT DISTINCT nlme_curve_id, label, ln_ic50 FROM {LABELLED_FITS}) WHERE label NOTNULL GROUP BY 1"""


def stream_within_group_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effect size of each cell-line feature within each cancer type that has enough rows."""
    responses_path = table_location(data_dir, "responses")
    return summaries.effect_sizes(
        spark, responses_path, new_scratch_path(spark, "stream")
    ).finish()


STREAM_WITHIN_GROUP_SIGNAL_SQL = f"""
    SELECT feature, tcga_desc, n AS n_used, k AS k_categories, eta2
    FROM {EFFECT_SIZES.format(rows=SUPPORTED_ROWS, keys="feature, tcga_desc")}"""


def stream_daily_refits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate refits by fit date and cancer type: total, late and withdrawn counts, and mean response."""
    return refits.daily_refits(
        spark, table_location(data_dir, "refits"), new_scratch_path(spark, "stream")
    ).finish()


STREAM_DAILY_REFITS_SQL = f"""
    SELECT make_timestamp(epoch_us(fitted_at))::DATE AS fit_day, coalesce(tcga_desc, 'MISSING') AS tcga_desc,
        count(*) AS n,
        count(*) FILTER (epoch_us(sent_at) - epoch_us(fitted_at) > 86400000000) AS n_late,
        count(*) FILTER (withdrawn) AS n_withdrawn, avg(ln_ic50) FILTER (withdrawn IS NOT TRUE) AS mean
    FROM (SELECT DISTINCT * FROM {REFITS}) WHERE fitted_at NOTNULL GROUP BY 1, 2"""


def stream_latest_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest refit for each curve, even if it was withdrawn."""
    return refits.latest_refits(
        spark, table_location(data_dir, "refits"), new_scratch_path(spark, "stream")
    ).finish()


STREAM_LATEST_REFIT_SQL = f"""
    SELECT nlme_curve_id, refit_id, fitted_at, ln_ic50, withdrawn IS TRUE AS withdrawn FROM {LATEST_REFITS}"""
