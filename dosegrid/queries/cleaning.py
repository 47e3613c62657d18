"""Queries that clean, validate and filter the response tables for analysis."""

from pyspark.sql import DataFrame, SparkSession

from dosegrid.jobs import curation
from dosegrid.jobs.cleaning import clean_and_encode
from dosegrid.operators import categories, quality, variance
from dosegrid.operators.filters import drop_missing
from dosegrid.operators.values import nan_to_null
from dosegrid.queries.shared_sql import (
    ALL_UNKNOWN,
    FITS,
    IS_CLEAN,
    RESPONSES,
    most_frequent,
)
from dosegrid.screen import (
    CANCER_TYPE,
    CURVE,
    MODEL_FEATURES,
    PAIR_KEYS,
    ROW_KEY,
    TARGET,
    clean_responses,
    cleaning_rules,
)
from dosegrid.sources.tables import read_table, read_tables


def job_clean_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return its model table of eight encoded features and the target."""
    return clean_and_encode(spark, read_table(spark, data_dir, "responses"))


LABEL_CODES = ", ".join(
    f"dense_rank() OVER (ORDER BY coalesce({name}, 'UNKNOWN')) - 1 AS {name}_enc"
    for name in MODEL_FEATURES
)
JOB_CLEAN_ENCODE_SQL = (
    f"SELECT row_no, {LABEL_CODES}, ln_ic50 FROM responses WHERE {IS_CLEAN}"
)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by each cleaning rule and the rows remaining after it."""
    return quality.audit_rules(
        read_table(spark, data_dir, "responses"), cleaning_rules()
    )


CLEANING_AUDIT_SQL = f"""
    WITH charged AS (
        SELECT CASE WHEN tcga_desc IS NULL THEN 1 WHEN tcga_desc = 'UNCLASSIFIED' THEN 2 WHEN {ALL_UNKNOWN} THEN 3
            ELSE 4 END AS dropped_at
        FROM responses)
    SELECT *, rows_in - rows_dropped AS rows_left, 100 * rows_dropped / nullif(rows_in, 0) AS dropped_pct
    FROM (
        SELECT step_no, step,
            (SELECT count(*) FROM charged WHERE dropped_at >= step_no) AS rows_in,
            (SELECT count(*) FROM charged WHERE dropped_at = step_no) AS rows_dropped
        FROM (VALUES (1, 'null_cancer_type'), (2, 'unclassified'), (3, 'all_unknown')) steps(step_no, step))"""


def require_not_null(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check both cleaned response tables for missing target values. In `strict` mode, raise if any are found."""
    tables = {
        "responses": clean_responses(read_table(spark, data_dir, "responses")),
        "curve_fits": quality.apply_rules(
            read_table(spark, data_dir, "curve_fits"), cleaning_rules(line_features=())
        ),
    }
    if strict:
        for name, table in tables.items():
            quality.require_complete(table, TARGET, name)
    return quality.check_complete(tables, TARGET)


_TARGET_CHECK = """count(*) AS n_rows, count(*) - count(ln_ic50) AS n_missing, n_missing = 0 AS passed,
    min(ln_ic50) AS min_value, max(ln_ic50) AS max_value, avg(ln_ic50) AS mean, stddev_samp(ln_ic50) AS std"""
REQUIRE_NOT_NULL_SQL = f"""
    SELECT 'responses' AS table_name, {_TARGET_CHECK} FROM {RESPONSES} WHERE {IS_CLEAN}
    UNION ALL
    SELECT 'curve_fits', {_TARGET_CHECK} FROM {FITS} WHERE tcga_desc <> 'UNCLASSIFIED'"""


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measurements with no missing values. Also writes the complete cell line records."""
    return curation.keep_complete_rows(
        spark, **read_tables(spark, data_dir, "responses", "cell_lines")
    )


COMPLETE_CASES_SQL = f"FROM {RESPONSES} WHERE COLUMNS(*) IS NOT NULL"


def keep_top_categories(
    spark: SparkSession, data_dir: str, cancers: int = 5, pathways: int = 8
) -> DataFrame:
    """Filter the curve fits to the most frequent cancer types and pathways."""
    fits = read_table(spark, data_dir, "curve_fits").select(
        CURVE, *PAIR_KEYS, CANCER_TYPE, "pathway_name", TARGET
    )
    return nan_to_null(
        categories.keep_top_categories(
            fits, {CANCER_TYPE: cancers, "pathway_name": pathways}
        )
    )


KEEP_TOP_CATEGORIES_SQL = f"""
    SELECT nlme_curve_id, cosmic_id, drug_id, tcga_desc, pathway_name, ln_ic50 FROM {FITS}
    WHERE tcga_desc IN {most_frequent("curve_fits", "tcga_desc", 5)}
        AND pathway_name IN {most_frequent("curve_fits", "pathway_name", 8)}"""


def keep_supported_groups(
    spark: SparkSession,
    data_dir: str,
    min_total: int = 2000,
    min_per_category: int = 50,
) -> DataFrame:
    """Filter the measurements to groups with enough rows to compare tissues within a cancer type."""
    responses = drop_missing(
        read_table(spark, data_dir, "responses").select(
            ROW_KEY, CANCER_TYPE, "tissue_2", TARGET
        )
    )
    return variance.keep_supported_groups(
        responses,
        CANCER_TYPE,
        "tissue_2",
        variance.SupportThresholds(min_total, min_per_category),
    )


KEEP_SUPPORTED_GROUPS_SQL = f"""
    WITH kept AS (
        SELECT row_no, tcga_desc, tissue_2, ln_ic50, count(*) OVER (PARTITION BY tcga_desc, tissue_2) AS n_category
        FROM {RESPONSES} WHERE tcga_desc NOTNULL AND tissue_2 NOTNULL AND ln_ic50 NOTNULL
        QUALIFY count(*) OVER (PARTITION BY tcga_desc) >= 2000 AND n_category >= 50)
    SELECT *, count(*) OVER (PARTITION BY tcga_desc) AS n_used FROM kept
    QUALIFY count(DISTINCT tissue_2) OVER (PARTITION BY tcga_desc) >= 2"""


def sensitivity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all curve fits from most to least sensitive, breaking ties by descending maximum concentration."""
    return curation.rank_by_sensitivity(
        spark, read_table(spark, data_dir, "curve_fits")
    )


SENSITIVITY_RANKING_SQL = f"""
    SELECT row_number() OVER (ORDER BY ln_ic50 NULLS LAST, max_conc DESC NULLS LAST, nlme_curve_id) AS rank_no,
        nlme_curve_id, cosmic_id, drug_id, ln_ic50, max_conc
    FROM {FITS}"""
