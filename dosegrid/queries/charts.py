"""Queries that compute the data for histograms, density curves and box plots."""

from pyspark.sql import DataFrame, SparkSession

from dosegrid.jobs.charts import box_plots
from dosegrid.operators import distributions
from dosegrid.operators.columns import numeric_columns
from dosegrid.operators.profile import unpivot_numeric_columns
from dosegrid.operators.scaling_report import ScalingReport
from dosegrid.queries.shared_sql import (
    FITS,
    LABELLED_FITS,
    RESPONSES,
    TRAINING,
    box_stats_sql,
    most_frequent,
)
from dosegrid.screen import TARGET, training_features
from dosegrid.sources.tables import read_table, read_tables

# SQL templates for the edges of {bins} equal-width bins over column `y` of {rows}, per `feature`.
_BINS = """(
    SELECT feature, unnest(range({bins}))::INT AS bin_no, low, high, (high - low) / {bins} AS width
    FROM (
        SELECT feature, min(y) - if(min(y) = max(y), 0.5, 0) AS low, max(y) + if(min(y) = max(y), 0.5, 0) AS high
        FROM {rows} WHERE y NOTNULL GROUP BY 1))"""
_EDGES = f"""(
    SELECT feature, bin_no, bin_no = {{bins}} - 1 AS is_last, low + bin_no * width AS low_edge,
        if(is_last, high, low + (bin_no + 1) * width) AS high_edge
    FROM {_BINS})"""


def histogram(spark: SparkSession, data_dir: str, bins: int = 60) -> DataFrame:
    """Compute an equal-width histogram of the target column of `curve_fits`."""
    target_values = unpivot_numeric_columns(
        read_table(spark, data_dir, "curve_fits"), [TARGET]
    )
    return distributions.histogram(target_values, ["column_name"], "value", bins).drop(
        "column_name"
    )


HISTOGRAM_SQL = f"""
    WITH target AS (SELECT 'ln_ic50' AS feature, ln_ic50 AS y FROM {FITS})
    SELECT bin_no, low_edge AS bin_low, high_edge AS bin_high,
        count(*) FILTER (y >= low_edge AND (y < high_edge OR is_last)) AS n
    FROM {_EDGES.format(rows="target", bins=60)} JOIN target USING (feature) GROUP BY ALL"""


def density_curve(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Estimate the target's kernel density at 200 points, with heights scaled to a histogram of `bins` bins."""
    target_values = unpivot_numeric_columns(
        read_table(spark, data_dir, "responses"), [TARGET]
    )
    return distributions.density_overlay(
        target_values, ["column_name"], "value", bins
    ).drop("column_name")


DENSITY_CURVE_SQL = f"""
    WITH grid AS (
        SELECT unnest(range(200))::INT AS point_no, * FROM (
            SELECT count(ln_ic50) AS n, min(ln_ic50) AS low, max(ln_ic50) - low AS span,
                stddev_samp(ln_ic50) * n ^ -0.2 AS h
            FROM {RESPONSES}) WHERE span > 0),
    curve AS (
        SELECT *, (SELECT avg(exp(-(((x - ln_ic50) / h) ^ 2) / 2)) FROM {RESPONSES}) / h / sqrt(2 * pi()) AS exact
        FROM (SELECT *, low + point_no * span / 199 AS x FROM grid))
    SELECT point_no, x, if(exact < 1e-15, 0, exact) AS density, density * n * span / 50 AS height FROM curve"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return response box plot statistics for the 15 most frequent cancer types and pathways. Also writes outliers."""
    return box_plots(
        spark, **read_tables(spark, data_dir, "curve_fits", "cancer_codes")
    )


BOX_STATS_SQL = f"""
    WITH fits AS {LABELLED_FITS},
    grouped AS (
        SELECT 'cancer' AS dimension, label AS category, ln_ic50 AS y FROM fits
        WHERE label IN {most_frequent("fits", "label", 15)}
        UNION ALL
        SELECT 'pathway', pathway_name, ln_ic50 FROM fits
        WHERE pathway_name IN {most_frequent("fits", "pathway_name", 15)})
    FROM {box_stats_sql("grouped", "dimension, category")}"""


def scaling_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric feature's training histogram before and after imputation and scaling."""
    return _scaling_report(spark, data_dir).histograms()


_STAGES = f"""
    numbers AS (SELECT feature, y FROM {TRAINING} UNPIVOT INCLUDE NULLS (y FOR feature IN (auc, z_score))),
    filled AS (SELECT feature, coalesce(y, median(y) OVER (PARTITION BY feature)) AS unscaled FROM numbers),
    stages AS (
        SELECT *, (unscaled - center) / scale AS y FROM (
            SELECT feature, 'original' AS stage, y AS unscaled, 0 AS center, 1 AS scale FROM numbers
            UNION ALL
            SELECT feature, 'scaled', unscaled, avg(unscaled) OVER own,
                if(min(unscaled) OVER own = max(unscaled) OVER own, 1, stddev_pop(unscaled) OVER own)
            FROM filled WINDOW own AS (PARTITION BY feature))
        WHERE unscaled NOTNULL)"""
SCALING_HISTOGRAMS_SQL = f"""
    WITH {_STAGES}
    SELECT feature, stage, bin_no,
        min((low_edge - center) / scale) AS bin_low, min((high_edge - center) / scale) AS bin_high,
        count(*) FILTER (unscaled >= low_edge AND (unscaled < high_edge OR is_last)) AS n
    FROM {_EDGES.format(rows="numbers", bins=30)} JOIN stages USING (feature) GROUP BY 1, 2, 3"""


def scaling_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric feature's training box plot statistics before and after imputation and scaling."""
    return _scaling_report(spark, data_dir).box_stats()


SCALING_BOX_STATS_SQL = (
    f"WITH {_STAGES} FROM {box_stats_sql('stages', 'feature, stage')}"
)


def scaling_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics and 30 bin counts per feature and scaling stage, one row per chart panel."""
    return _scaling_report(spark, data_dir).panels()


SCALING_COMPARISON_SQL = f"""
    FROM ({SCALING_BOX_STATS_SQL})
    JOIN (SELECT feature, stage, list(n ORDER BY bin_no) AS bin_counts FROM ({SCALING_HISTOGRAMS_SQL}) GROUP BY 1, 2)
    USING (feature, stage)"""


def _scaling_report(spark: SparkSession, data_dir: str) -> ScalingReport:
    train = training_features(read_table(spark, data_dir, "responses"))
    return ScalingReport.of(train, numeric_columns(train))
