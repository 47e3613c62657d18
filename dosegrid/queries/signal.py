"""Queries that measure how well features explain drug response, overall and within each cancer type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dosegrid.jobs.screening import screen_biomarkers
from dosegrid.operators import signal, variance
from dosegrid.operators.boxes import QUARTILES
from dosegrid.operators.correlation import correlate_columns
from dosegrid.operators.filters import filter_allowed_values
from dosegrid.operators.variance import SupportThresholds
from dosegrid.plans.sized import materialize
from dosegrid.queries.shared_sql import (
    FEATURES,
    FITS,
    RESPONSES,
    box_stats_sql,
    most_frequent,
)
from dosegrid.screen import (
    CANCER_TYPE,
    DRUG,
    CELL_LINE,
    CELL_LINE_FEATURES,
    MODEL_FEATURES,
    TARGET,
    most_frequent_cancer_types,
)
from dosegrid.sources.tables import read_table

SUPPORTED_ROWS = f"""(
    FROM (
        SELECT feature, tcga_desc, category, ln_ic50 AS y
        FROM {RESPONSES} UNPIVOT (category FOR feature IN (msi, tissue_1, tissue_2, growth, medium))
        WHERE tcga_desc NOTNULL AND ln_ic50 NOTNULL
        QUALIFY count(*) OVER (PARTITION BY feature, tcga_desc) >= 2000
            AND count(*) OVER (PARTITION BY feature, tcga_desc, category) >= 50)
    QUALIFY count(DISTINCT category) OVER (PARTITION BY feature, tcga_desc) >= 2)"""

# SQL template for eta squared: the fraction of variance in `y` explained by `category`, per {keys} group in {rows}.
EFFECT_SIZES = """(
    SELECT {keys}, count(*) AS n, count(DISTINCT category) AS k,
        if(min(y) = max(y), NULL, sum((own_mean - mean) ^ 2) / sum((y - mean) ^ 2)) AS eta2,
        bool_and(y = own_min) AS categories_constant, max(own_median) - min(own_median) AS median_range,
        first(category ORDER BY own_median, category) AS lowest_median_cat,
        first(category ORDER BY own_median DESC, category) AS highest_median_cat
    FROM (
        SELECT *, avg(y) OVER (PARTITION BY {keys}) AS mean, avg(y) OVER own AS own_mean, min(y) OVER own AS own_min,
            median(y) OVER own AS own_median
        FROM {rows} WINDOW own AS (PARTITION BY {keys}, category))
    GROUP BY {keys})"""

# Power series in {x} for the regularised incomplete beta function. Converges for {x} below the distribution's mean.
_BETA_SERIES = """list_sum([
    exp(lgamma({a} + {b} + j) - lgamma({b}) - lgamma({a} + j + 1) + ({a} + j) * ln({x}) + {b} * ln(1 - {x}))
    FOR j IN range(({terms})::BIGINT)])"""
_P_VALUE = f"""CASE
    WHEN eta2 ISNULL THEN NULL WHEN categories_constant THEN 0 WHEN eta2 = 0 THEN 1
    WHEN eta2 < (k + 1) / (n + 3) THEN 1 - {_BETA_SERIES.format(a="(k - 1) / 2", b="(n - k) / 2", x="eta2", terms=2000)}
    ELSE {_BETA_SERIES.format(a="(n - k) / 2", b="(k - 1) / 2", x="(1 - eta2)", terms="2000 + 40 * n")}
END"""
_SIGNAL = f"""(
    SELECT *, {_P_VALUE} AS p_value FROM {EFFECT_SIZES.format(rows=SUPPORTED_ROWS, keys="feature, tcga_desc")})"""
_STRONGEST_FIRST = "round(eta2, 9) DESC, round(median_range, 9) DESC"


def within_group_signal(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = CELL_LINE_FEATURES,
    min_total: int = 2000,
    min_per_category: int = 50,
) -> DataFrame:
    """Rank cell line features by their effect size on drug response within each cancer type.

    A cancer type needs at least `min_total` rows and two categories with at least `min_per_category`
    rows each. If none qualifies, a warning is logged and the result is empty.
    """
    responses = read_table(spark, data_dir, "responses")
    return signal.within_group_signal(
        responses,
        CANCER_TYPE,
        features,
        TARGET,
        SupportThresholds(min_total, min_per_category),
    )


WITHIN_GROUP_SIGNAL_SQL = f"""
    SELECT feature, tcga_desc, n AS n_used, k AS k_categories, eta2, p_value, median_range,
        lowest_median_cat, highest_median_cat,
        row_number() OVER (ORDER BY {_STRONGEST_FIRST}, round(p_value, 9), feature, tcga_desc) AS rank_no
    FROM {_SIGNAL}"""


def feature_signal_summary(
    spark: SparkSession,
    data_dir: str,
    min_total: int = 2000,
    min_per_category: int = 50,
) -> DataFrame:
    """Summarise each cell line feature's effect sizes and the fraction of cancer types where it is significant."""
    signal_df = within_group_signal(
        spark, data_dir, CELL_LINE_FEATURES, min_total, min_per_category
    )
    return signal.summarize_signal(signal_df).withColumnRenamed(
        "strata_tested", "cancers_tested"
    )


FEATURE_SIGNAL_SUMMARY_SQL = f"""
    SELECT *, row_number() OVER (ORDER BY round(max_eta2, 9) DESC, round(max_median_range, 9) DESC, feature) AS rank_no
    FROM (
        SELECT feature, count(*) AS cancers_tested, avg(eta2) AS avg_eta2, median(eta2) AS median_eta2,
            max(eta2) AS max_eta2, avg(median_range) AS avg_median_range, max(median_range) AS max_median_range,
            count(*) FILTER (p_value < 0.001) / count(*) AS frac_sig_p001
        FROM {_SIGNAL} GROUP BY 1)"""


def top_signal_drilldown(
    spark: SparkSession,
    data_dir: str,
    pairs: int = 6,
    min_total: int = 2000,
    min_per_category: int = 50,
) -> DataFrame:
    """Compute box plot statistics per category for the top `pairs` of cancer type and feature by effect size."""
    long_df = signal.unpivot_features(
        read_table(spark, data_dir, "responses"),
        [CANCER_TYPE],
        CELL_LINE_FEATURES,
        TARGET,
    )
    category_stats = materialize(
        signal.feature_cells(
            long_df,
            CANCER_TYPE,
            TARGET,
            SupportThresholds(min_total, min_per_category),
            QUARTILES,
        ).frame
    )
    return signal.strongest_signal_boxes(
        long_df, category_stats, [CANCER_TYPE], TARGET, signal.DrilldownConfig(pairs)
    )


TOP_SIGNAL_DRILLDOWN_SQL = f"""
    WITH supported AS {SUPPORTED_ROWS}
    SELECT pair_rank, drawn.*
    FROM {box_stats_sql("supported", "feature, tcga_desc, category")} drawn JOIN (
        SELECT feature, tcga_desc, row_number() OVER (ORDER BY {_STRONGEST_FIRST}, feature, tcga_desc) AS pair_rank
        FROM {EFFECT_SIZES.format(rows="supported", keys="feature, tcga_desc")} QUALIFY pair_rank <= 6
    ) USING (feature, tcga_desc)
    QUALIFY row_number() OVER (PARTITION BY pair_rank ORDER BY n DESC, category) <= 8"""


def stratum_drilldown(
    spark: SparkSession,
    data_dir: str,
    cancer_type: str | None = None,
    feature: str = "tissue_2",
    target: str = TARGET,
    min_per_category: int = 50,
    categories: int = 8,
) -> DataFrame:
    """Compute box plot statistics for a feature's largest `categories` in one cancer type (default: most frequent)."""
    responses = read_table(spark, data_dir, "responses")
    cancer_types = (
        most_frequent_cancer_types(responses, 1)
        if cancer_type is None
        else [cancer_type]
    )
    stratum = filter_allowed_values(responses, {CANCER_TYPE: cancer_types})
    return signal.category_boxes(
        stratum, CANCER_TYPE, feature, target, min_per_category, categories
    )


STRATUM_DRILLDOWN_SQL = f"""
    WITH stratum AS (
        SELECT tcga_desc, tissue_2 AS category, ln_ic50 AS y FROM {RESPONSES}
        WHERE tcga_desc IN {most_frequent("responses", "tcga_desc", 1)})
    SELECT *, row_number() OVER (ORDER BY round(median, 9), category) AS rank_no
    FROM (FROM {box_stats_sql("stratum", "tcga_desc, category")} WHERE n >= 50 ORDER BY n DESC, category LIMIT 8)
    QUALIFY count(*) OVER () >= 2"""


def anova_oneway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA of response across cancer types for each drug."""
    return variance.anova_oneway(
        read_table(spark, data_dir, "curve_fits"), DRUG, CANCER_TYPE, TARGET
    )


_DRUG_ROWS = f"(FROM (SELECT drug_id, tcga_desc AS category, ln_ic50 AS y FROM {FITS}) WHERE COLUMNS(*) NOTNULL)"
ANOVA_ONEWAY_SQL = f"""
    SELECT drug_id, n, k AS k_categories,
        if(categories_constant AND eta2 NOTNULL, 'inf'::DOUBLE, eta2 / (k - 1) / ((1 - eta2) / (n - k))) AS f_stat,
        {_P_VALUE} AS p_value, eta2
    FROM {EFFECT_SIZES.format(rows=_DRUG_ROWS, keys="drug_id")} WHERE k >= 2 AND n > k"""


def eta_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drug, cell line and the model features by the fraction of response variance each explains on its own."""
    return variance.eta_squared(
        read_table(spark, data_dir, "responses"),
        [DRUG, CELL_LINE, *MODEL_FEATURES],
        TARGET,
    )


_FEATURE_ROWS = f"""(
    FROM (
        SELECT drug_id::VARCHAR AS drug_id, cosmic_id::VARCHAR AS cosmic_id, {FEATURES}, ln_ic50 AS y
        FROM {RESPONSES} WHERE y NOTNULL
    ) UNPIVOT (category FOR feature IN (drug_id, cosmic_id, {FEATURES})))"""
ETA_SQUARED_SQL = f"""
    SELECT feature, n, k AS k_categories, eta2, row_number() OVER (ORDER BY round(eta2, 9) DESC, feature) AS rank_no
    FROM {EFFECT_SIZES.format(rows=_FEATURE_ROWS, keys="feature")}"""


def median_spread(
    spark: SparkSession, data_dir: str, min_per_category: int = 50
) -> DataFrame:
    """Return each pathway's most sensitive and most resistant cancer types and the difference in their medians."""
    responses = read_table(spark, data_dir, "responses")
    return variance.median_spread(
        responses,
        "pathway",
        CANCER_TYPE,
        TARGET,
        SupportThresholds(0, min_per_category),
    )


MEDIAN_SPREAD_SQL = f"""
    SELECT pathway, count(*) AS k_categories, min(middle) AS lowest_median, max(middle) AS highest_median,
        max(middle) - min(middle) AS median_range, first(tcga_desc ORDER BY middle, tcga_desc) AS lowest_median_cat,
        first(tcga_desc ORDER BY middle DESC, tcga_desc) AS highest_median_cat
    FROM (
        SELECT pathway, tcga_desc, median(ln_ic50) AS middle FROM {RESPONSES}
        WHERE pathway NOTNULL AND tcga_desc NOTNULL GROUP BY 1, 2 HAVING count(ln_ic50) >= 50)
    GROUP BY 1 HAVING count(*) >= 2"""


def job_biomarker_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the screening job, which tests cell line features for association with AUC per drug and cancer type."""
    return screen_biomarkers(spark, read_table(spark, data_dir, "responses"))


_SCREENED_ROWS = f"""(
    FROM (
        SELECT drug_id, tcga_desc, feature, category, auc AS y
        FROM {RESPONSES} UNPIVOT (category FOR feature IN (msi, tissue_1, tissue_2, growth, medium))
        WHERE drug_id NOTNULL AND tcga_desc NOTNULL AND auc NOTNULL
        QUALIFY count(*) OVER (PARTITION BY drug_id, tcga_desc, feature) >= 30
            AND count(*) OVER (PARTITION BY drug_id, tcga_desc, feature, category) >= 5)
    QUALIFY count(DISTINCT category) OVER (PARTITION BY drug_id, tcga_desc, feature) >= 2)"""
_SCREENED = EFFECT_SIZES.replace("median(y) OVER own", "round(median(y) OVER own, 9)")
JOB_BIOMARKER_SCREEN_SQL = f"""
    SELECT drug_id, tcga_desc, feature, n AS n_used, k AS k_categories, eta2, p_value,
        if(p_value ISNULL, NULL, min(adjusted) OVER (ORDER BY p_value DESC)) AS q_value,
        median_range, lowest_median_cat, highest_median_cat
    FROM (
        SELECT *, p_value * count(p_value) OVER () / count(p_value) OVER (ORDER BY p_value) AS adjusted
        FROM (
            SELECT *, {_P_VALUE} AS p_value
            FROM {_SCREENED.format(rows=_SCREENED_ROWS, keys="drug_id, tcga_desc, feature")}))"""


def drug_response_correlation(
    spark: SparkSession, data_dir: str, min_lines: int = 3
) -> DataFrame:
    """Compute the response correlation for each pair of drugs with at least `min_lines` cell lines in common."""
    correlations = correlate_columns(
        read_table(spark, data_dir, "responses"), CELL_LINE, DRUG, TARGET, min_lines
    )
    return correlations.toDF("drug_a", "drug_b", "n_lines", "correlation")


DRUG_RESPONSE_CORRELATION_SQL = f"""
    WITH cells AS (SELECT cosmic_id, drug_id, avg(ln_ic50) AS y FROM {RESPONSES} WHERE ln_ic50 NOTNULL GROUP BY 1, 2)
    SELECT a.drug_id AS drug_a, b.drug_id AS drug_b, count(*) AS n_lines,
        if(count(DISTINCT round(a.y, 9)) > 1 AND count(DISTINCT round(b.y, 9)) > 1, corr(a.y, b.y), NULL) AS correlation
    FROM cells a JOIN cells b ON a.cosmic_id = b.cosmic_id AND a.drug_id < b.drug_id
    GROUP BY 1, 2 HAVING n_lines >= 3"""
