"""Queries for missing value counts, patterns and correlations in the drug screen tables."""

from pyspark.sql import DataFrame, SparkSession

from dosegrid.jobs.gaps import correlate_gaps
from dosegrid.operators import joins, missingness, values
from dosegrid.operators.columns import union_labelled
from dosegrid.queries.shared_sql import FITS, RESPONSES, unpivot_cells_sql
from dosegrid.screen import (
    CANCER_TYPE,
    MISSINGNESS_SUFFIXES,
    CELL_LINE,
    MISSING,
    MODEL_FEATURES,
    ROW_KEY,
    UNKNOWN,
)
from dosegrid.sources import layouts
from dosegrid.sources.tables import read_table, read_tables

_INPUTS = {"responses": RESPONSES, "curve_fits": FITS, "cell_lines": "cell_lines"}


def job_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the missingness job on the source files and return its correlation matrix in long format."""
    return correlate_gaps(
        spark,
        read_table(spark, data_dir, "csv_files"),
        read_table(spark, data_dir, "xlsx_files"),
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing count and percentage for every responses column, including fully populated ones."""
    counts = missingness.null_counts(read_table(spark, data_dir, "responses"))
    return counts.select("column_name", "n_missing", "missing_pct")


NULL_COUNTS_SQL = f"""
    SELECT column_name, count(*) - count(cell) AS n_missing, 100 * n_missing / count(*) AS missing_pct
    FROM {unpivot_cells_sql(RESPONSES)} GROUP BY 1"""


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each input table's columns with missing values, ranked by descending missing count."""
    summaries = {
        name: missingness.missing_summary(read_table(spark, data_dir, name))
        for name in _INPUTS
    }
    return union_labelled(summaries, "table_name")


MISSING_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, column_name, missing_count,
        round_even(missing_count / n_rows * 100 * 100, 0) / 100 AS missing_pct,
        row_number() OVER (ORDER BY missing_count DESC, column_name) AS rank_no,
        count(*) OVER () AS columns_with_missing
    FROM (
        SELECT column_name, count(*) AS n_rows, count(*) - count(cell) AS missing_count
        FROM {unpivot_cells_sql(source_sql)} GROUP BY 1)
    WHERE missing_count > 0""" for name, source_sql in _INPUTS.items()
)


def column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model feature's coverage per cancer type, counting placeholders separately from nulls."""
    responses = read_table(spark, data_dir, "responses")
    features = values.cast_to_labels(
        responses.select(*MODEL_FEATURES), [CANCER_TYPE], MISSING
    )
    counts = missingness.null_counts(features, [CANCER_TYPE], placeholder=UNKNOWN)
    metric_exprs = ["n_rows", "n_present", "n_placeholder AS n_unknown", "coverage_pct"]
    return counts.selectExpr(CANCER_TYPE, "column_name", *metric_exprs)


COLUMN_COVERAGE_SQL = """
    SELECT coalesce(tcga_desc, 'MISSING') AS tcga_desc, column_name, count(*) AS n_rows, count(cell) AS n_present,
        count(*) FILTER (cell = 'UNKNOWN') AS n_unknown, 100 * count(cell) / count(*) AS coverage_pct
    FROM responses
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (msi, tissue_1, tissue_2, growth, medium, drug_target, pathway))
    GROUP BY 1, 2"""


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count measurements per combination of missing columns, to show whether missing values co-occur."""
    return missingness.missing_patterns(read_table(spark, data_dir, "responses"))


MISSING_PATTERNS_SQL = f"""
    SELECT concat_ws(',', {", ".join(f"if({name} ISNULL, '{name}', NULL)" for name in layouts.RESPONSES)}) AS pattern,
        {" + ".join(f"({name} ISNULL)::INT" for name in layouts.RESPONSES)} AS n_columns,
        count(*) AS n_rows, 100 * count(*) / (SELECT count(*) FROM responses) AS pct
    FROM {RESPONSES} GROUP BY 1, 2"""


def null_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each non-key value in the responses table with a boolean null indicator."""
    return values.null_indicators(read_table(spark, data_dir, "responses"), [ROW_KEY])


NULL_INDICATORS_SQL = (
    f"SELECT row_no, COLUMNS(* EXCLUDE (row_no)) IS NULL FROM {RESPONSES}"
)


def join_null_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each measurement to every matching cell line record and return null indicators for both sides."""
    tables = read_tables(spark, data_dir, "responses", "cell_lines").values()
    return joins.join_null_indicators(
        *tables, CELL_LINE, MISSINGNESS_SUFFIXES, row_keys=[ROW_KEY]
    )


_INDICATORS = {
    name + (suffix if name in other_columns else ""): f"{alias}.{name} IS NULL"
    for alias, table_columns, other_columns, suffix in (
        ("r", layouts.RESPONSES, layouts.CELL_LINES, "_rd1"),
        ("c", layouts.CELL_LINES, layouts.RESPONSES, "_rd4"),
    )
    for name in table_columns
    if name not in ("row_no", "cosmic_id")
}
JOIN_NULL_INDICATORS_SQL = f"""
    SELECT row_no, cosmic_id, {", ".join(f"{expr} AS {name}" for name, expr in _INDICATORS.items())}
    FROM {RESPONSES} r JOIN cell_lines c USING (cosmic_id)"""


def missingness_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the null indicators of the joined responses and cell line tables."""
    responses, cell_lines = read_tables(
        spark, data_dir, "responses", "cell_lines"
    ).values()
    return missingness.missingness_correlation(
        responses.drop(ROW_KEY), cell_lines, CELL_LINE, MISSINGNESS_SUFFIXES
    )


MISSINGNESS_CORRELATION_SQL = f"""
    WITH patterns AS (
        SELECT *, row_number() OVER () AS pattern
        FROM (SELECT * EXCLUDE (cosmic_id), count(*) AS n FROM ({JOIN_NULL_INDICATORS_SQL}) GROUP BY ALL)),
    flags AS (
        SELECT pattern, n, name, flag,
            flag::INT - sum(n * flag::INT) OVER (PARTITION BY name) / sum(n) OVER (PARTITION BY name) AS centred
        FROM patterns UNPIVOT (flag FOR name IN ({", ".join(_INDICATORS)})))
    SELECT a.name AS column_a, b.name AS column_b, sum(a.n)::BIGINT AS n_rows,
        sum(if(a.flag AND b.flag, a.n, 0))::BIGINT AS n_both,
        sum(a.n * a.centred * b.centred) / nullif(sqrt(sum(a.n * a.centred ^ 2) * sum(a.n * b.centred ^ 2)), 0)
            AS correlation
    FROM flags a JOIN flags b USING (pattern) GROUP BY 1, 2"""
