"""Queries that compare response across cancer types, pathways, cell lines and drugs."""

from pyspark.sql import DataFrame, SparkSession

from dosegrid.functions.missing import to_double_or_null
from dosegrid.functions.sql import aggregate, project
from dosegrid.jobs.charts import median_heat_map
from dosegrid.jobs.exploration import explore
from dosegrid.operators.filters import drop_missing, drop_placeholder_rows
from dosegrid.operators.groups import top_k_groups, rank_by_median, ranked_bars
from dosegrid.operators.profile import summarize_groups
from dosegrid.plans.joins import lookup_join
from dosegrid.plans.quantiles import (
    MEDIAN,
    QUARTILES,
    Quantiles,
    describe_groups,
    describe_small_groups,
)
from dosegrid.plans.sized import materialize
from dosegrid.plans.windows import order_by_statistic, top_per_group
from dosegrid.queries.shared_sql import (
    FEATURE_VALUES,
    FITS,
    LABELLED_FITS,
    RESPONSES,
    unpivot_cells_sql,
    most_frequent,
)
from dosegrid.screen import (
    CANCER_TYPE,
    DRUG,
    CELL_LINE,
    TARGET,
    UNCLASSIFIED,
    with_cancer_names,
)
from dosegrid.sources.tables import read_table, read_tables

_CANCERS_BY_SIZE = f"""
    SELECT label, count(*) AS n, median(ln_ic50) AS median, avg(ln_ic50) AS mean, stddev_samp(ln_ic50) AS std,
        quantile_cont(ln_ic50, 0.25) AS q25, quantile_cont(ln_ic50, 0.75) AS q75
    FROM {LABELLED_FITS} WHERE label NOTNULL GROUP BY 1 ORDER BY n DESC, label"""


def job_eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploratory analysis job and return its summary statistics by section, item and metric."""
    return explore(
        spark, **read_tables(spark, data_dir, "curve_fits", "cancer_codes", "responses")
    )


_AS_FIGURES = (
    "UNPIVOT INCLUDE NULLS (figure FOR metric IN (COLUMNS(* EXCLUDE (section, item))))"
)
JOB_EDA_REPORT_SQL = f"""
    FROM (
        SELECT 'target' AS section, 'ln_ic50' AS item, count(*)::DOUBLE AS "rows",
            (count(*) - count(ln_ic50))::DOUBLE AS missing, avg(ln_ic50) AS mean, stddev_samp(ln_ic50) AS std,
            min(ln_ic50) AS min, median(ln_ic50) AS median, max(ln_ic50) AS max
        FROM {FITS}) {_AS_FIGURES}
    UNION ALL
    SELECT 'missing', column_name, 'missing', count(*) FROM {unpivot_cells_sql(FITS)} WHERE cell ISNULL GROUP BY 2
    UNION ALL
    FROM (
        SELECT 'cancer' AS section, label AS item, n::DOUBLE AS "rows", mean, median, std
        FROM ({_CANCERS_BY_SIZE} LIMIT 20)) {_AS_FIGURES}
    UNION ALL
    FROM (
        SELECT 'pathway' AS section, pathway_name AS item, count(*)::DOUBLE AS "rows", median(ln_ic50) AS median
        FROM {FITS} WHERE pathway_name IN {most_frequent("curve_fits", "pathway_name", 15)} GROUP BY 2) {_AS_FIGURES}
    UNION ALL
    SELECT 'categories', column_name, 'unique', count(DISTINCT category) FROM {FEATURE_VALUES} GROUP BY 2"""


def group_quartiles(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Return response quartiles for the `k` most frequent cancer types by display name, ranked by median."""
    ranked = rank_by_median(
        _summarize_by_cancer_type(spark, data_dir, QUARTILES), "label", k
    )
    return ranked.selectExpr(
        "label", "n_rows AS n", "median", "mean", "q25", "q75", "rank_no"
    )


GROUP_QUARTILES_SQL = f"""
    SELECT label, n, median, mean, q25, q75, row_number() OVER (ORDER BY round(median, 9), label) AS rank_no
    FROM ({_CANCERS_BY_SIZE} LIMIT 15)"""


def pathway_ranking(
    spark: SparkSession,
    data_dir: str,
    group: str = "pathway_name",
    target: str = TARGET,
    k: int = 15,
) -> DataFrame:
    """Rank the `k` most frequent values of `group` (drug pathway by default) by ascending median response."""
    medians = describe_groups(
        read_table(spark, data_dir, "curve_fits"), [group], target, MEDIAN
    ).frame
    return project(
        rank_by_median(medians, group, k),
        group,
        n="n_rows",
        median="median",
        rank_no="rank_no",
    )


PATHWAY_RANKING_SQL = f"""
    SELECT pathway_name, count(*) AS n, median(ln_ic50) AS median,
        row_number() OVER (ORDER BY round(median, 9), pathway_name) AS rank_no
    FROM {FITS} WHERE pathway_name IN {most_frequent("curve_fits", "pathway_name", 15)} GROUP BY 1"""


def group_summary(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the row count and response mean, median and standard deviation of the `k` most frequent cancer types."""
    top_groups = top_k_groups(
        _summarize_by_cancer_type(spark, data_dir, MEDIAN), "label", k
    )
    return top_groups.selectExpr("label", "n_rows AS n", "mean", "median", "std")


GROUP_SUMMARY_SQL = (
    f"SELECT label, n, mean, median, std FROM ({_CANCERS_BY_SIZE} LIMIT 20)"
)


def ranked_group_bars(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Rank the `k` most frequent cancer types separately by row count, mean response and median response."""
    return ranked_bars(_summarize_by_cancer_type(spark, data_dir, MEDIAN), "label", k)


RANKED_GROUP_BARS_SQL = f"""
    SELECT metric, label, figure,
        row_number() OVER (PARTITION BY metric ORDER BY if(metric = 'count', -figure, round(figure, 9)), label)
            AS rank_no
    FROM (SELECT label, n::DOUBLE AS count, mean, median FROM ({_CANCERS_BY_SIZE} LIMIT 10))
        UNPIVOT INCLUDE NULLS (figure FOR metric IN (count, mean, median))"""


def pivot_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median response for each combination of the top five cancer types and top eight pathways by count."""
    return median_heat_map(spark, read_table(spark, data_dir, "curve_fits"))


PIVOT_MEDIAN_SQL = f"""
    SELECT tcga_desc, pathway_name, count(ln_ic50) AS n, median(ln_ic50) AS median
    FROM (
        SELECT tcga_desc, unnest(ARRAY {most_frequent("curve_fits", "pathway_name", 8)}) AS pathway_name
        FROM {most_frequent("curve_fits", "tcga_desc", 5)})
    LEFT JOIN {FITS} USING (tcga_desc, pathway_name) GROUP BY 1, 2"""


def cell_line_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return response statistics for each cell line across all drugs tested on it."""
    summary = describe_small_groups(
        read_table(spark, data_dir, "curve_fits"),
        [CELL_LINE],
        TARGET,
        MEDIAN,
        n_drugs=f"count(DISTINCT {DRUG})",
        mean=f"avg({to_double_or_null(TARGET)})",
        std=f"stddev_samp({to_double_or_null(TARGET)})",
    )
    return summary.frame.selectExpr(
        CELL_LINE, "n_rows AS n", "n_drugs", "mean", "median", "std"
    )


CELL_LINE_SUMMARY_SQL = f"""
    SELECT cosmic_id, count(*) AS n, count(DISTINCT drug_id) AS n_drugs, avg(ln_ic50) AS mean,
        median(ln_ic50) AS median, stddev_samp(ln_ic50) AS std
    FROM {FITS} WHERE cosmic_id NOTNULL GROUP BY 1"""


def most_potent_drugs(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Return the `k` drugs with the lowest median response for each cancer type."""
    classified = drop_placeholder_rows(
        read_table(spark, data_dir, "responses"), [CANCER_TYPE], UNCLASSIFIED
    )
    responses = drop_missing(classified, [TARGET])
    keys = [CANCER_TYPE, DRUG]
    medians = describe_small_groups(responses, keys, TARGET, MEDIAN).frame
    top_drugs = materialize(
        top_per_group(medians, [CANCER_TYPE], [order_by_statistic("median"), DRUG], k)
    )
    # Aggregating names and distinct counts is more expensive than medians, so do it only for the top-k drugs.
    enriched = aggregate(
        lookup_join(responses, top_drugs, keys, "inner"),
        [*keys, "rank_no", "n", "median"],
        drug_name="min(drug_name)",
        n_lines=f"count(DISTINCT {CELL_LINE})",
    )
    return enriched.select(
        CANCER_TYPE, "rank_no", DRUG, "drug_name", "n", "n_lines", "median"
    )


MOST_POTENT_DRUGS_SQL = f"""
    SELECT tcga_desc, row_number() OVER (PARTITION BY tcga_desc ORDER BY round(median(ln_ic50), 9), drug_id) AS rank_no,
        drug_id, min(drug_name) AS drug_name, count(*) AS n, count(DISTINCT cosmic_id) AS n_lines,
        median(ln_ic50) AS median
    FROM {RESPONSES} WHERE tcga_desc <> 'UNCLASSIFIED' AND drug_id NOTNULL AND ln_ic50 NOTNULL
    GROUP BY tcga_desc, drug_id QUALIFY rank_no <= 15"""


def _summarize_by_cancer_type(
    spark: SparkSession, data_dir: str, quantiles: Quantiles
) -> DataFrame:
    fits = read_table(spark, data_dir, "curve_fits")
    codes = read_table(spark, data_dir, "cancer_codes")
    return summarize_groups(
        with_cancer_names(fits, codes, "label"), ["label"], TARGET, quantiles
    ).frame
