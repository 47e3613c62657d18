"""Common projections, filters, casts and sorts on the response tables."""

from pyspark.sql import DataFrame, SparkSession

from dosegrid.functions.sql import with_columns, project, quote
from dosegrid.operators import columns, filters, ordering, values
from dosegrid.queries.shared_sql import (
    ALL_UNKNOWN,
    FEATURES,
    FITS,
    RESPONSES,
    most_frequent,
)
from dosegrid.screen import (
    CANCER_NAME,
    CANCER_TYPE,
    CURVE,
    DRUG,
    IDENTIFIERS,
    CELL_LINE,
    CELL_LINE_FEATURES,
    MISSING,
    MODEL_FEATURES,
    PAIR_KEYS,
    ROW_KEY,
    TARGET,
    UNCLASSIFIED,
    UNKNOWN,
    most_frequent_cancer_types,
)
from dosegrid.sources.tables import read_table, table_location

# Maps the drug annotation columns in the curve fits to their names in the wide responses table.
WIDE_TABLE_NAMES = {"putative_target": "drug_target", "pathway_name": "pathway"}


def select_features_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the eight model features and the target for each measurement."""
    responses = values.nan_to_null(read_table(spark, data_dir, "responses"))
    return columns.select_features_target(responses, TARGET, MODEL_FEATURES, [ROW_KEY])


SELECT_FEATURES_TARGET_SQL = f"SELECT row_no, {FEATURES}, ln_ic50 FROM {RESPONSES}"


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the identifier columns from the curve fits, ignoring any that do not exist."""
    return values.nan_to_null(
        read_table(spark, data_dir, "curve_fits").drop(*IDENTIFIERS)
    )


DROP_COLUMNS_SQL = f"""
    SELECT * EXCLUDE (nlme_result_id, nlme_curve_id, cosmic_id, model_id, company_id, webrelease, dataset, drug_id)
    FROM {FITS}"""


def select_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model features present in the cell line table, with a warning listing the missing ones."""
    cell_lines = read_table(spark, data_dir, "cell_lines")
    return project(
        cell_lines,
        *columns.existing_columns(
            cell_lines, [CELL_LINE, *MODEL_FEATURES], "warn", "cell_lines"
        ),
    )


SELECT_EXISTING_SQL = (
    "SELECT cosmic_id, msi, tissue_1, tissue_2, growth, medium FROM cell_lines"
)


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns of the responses table."""
    responses = read_table(spark, data_dir, "responses")
    return values.nan_to_null(project(responses, *columns.numeric_columns(responses)))


SELECT_BY_TYPE_SQL = (
    f"SELECT row_no, cosmic_id, drug_id, ln_ic50, auc, z_score FROM {RESPONSES}"
)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the drug annotation columns in the curve fits to match the responses table."""
    return columns.rename_columns(
        values.nan_to_null(read_table(spark, data_dir, "curve_fits")), WIDE_TABLE_NAMES
    )


RENAME_COLUMNS_SQL = f"SELECT * RENAME (putative_target AS drug_target, pathway_name AS pathway) FROM {FITS}"


def resolve_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each curve with the cancer name column if it exists, falling back to the cancer code column."""
    fits = spark.read.parquet(table_location(data_dir, "curve_fits"))
    return project(
        fits, CURVE, label=quote(columns.resolve_column(fits, CANCER_NAME, CANCER_TYPE))
    )


RESOLVE_COLUMN_SQL = "SELECT nlme_curve_id, tcga_desc AS label FROM curve_fits"


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each curve's IC50 and flag it as extrapolated if it exceeds the maximum tested concentration."""
    fits = values.nan_to_null(
        read_table(spark, data_dir, "curve_fits").select(CURVE, TARGET, "max_conc")
    )
    return with_columns(
        fits, ic50=f"exp({TARGET})", is_extrapolated=f"exp({TARGET}) > max_conc"
    )


DERIVE_COLUMN_SQL = f"""
    SELECT nlme_curve_id, ln_ic50, max_conc, exp(ln_ic50) AS ic50, exp(ln_ic50) > max_conc AS is_extrapolated
    FROM {FITS}"""


def drop_null_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop curve fits with a missing cancer type, drug or target."""
    fits = filters.drop_missing(
        read_table(spark, data_dir, "curve_fits"), [CANCER_TYPE, DRUG, TARGET]
    )
    return values.nan_to_null(fits)


DROP_NULL_SUBSET_SQL = f"FROM {FITS} WHERE tcga_desc IS NOT NULL AND drug_id IS NOT NULL AND ln_ic50 IS NOT NULL"


def exclude_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop measurements marked as unclassified. Rows with a null cancer type are kept."""
    responses = read_table(spark, data_dir, "responses")
    return values.nan_to_null(
        filters.drop_placeholder_rows(responses, [CANCER_TYPE], UNCLASSIFIED)
    )


EXCLUDE_VALUE_SQL = f"FROM {RESPONSES} WHERE tcga_desc IS DISTINCT FROM 'UNCLASSIFIED'"


def drop_all_sentinel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop measurements where all five cell line features are `UNKNOWN`."""
    responses = read_table(spark, data_dir, "responses")
    return values.nan_to_null(
        filters.drop_placeholder_rows(responses, CELL_LINE_FEATURES, UNKNOWN)
    )


DROP_ALL_SENTINEL_ROWS_SQL = f"FROM {RESPONSES} WHERE NOT {ALL_UNKNOWN}"


def filter_equals(
    spark: SparkSession, data_dir: str, cancer_type: str | None = None
) -> DataFrame:
    """Filter measurements to one cancer type, defaulting to the most frequent."""
    responses = read_table(spark, data_dir, "responses")
    cancer_types = (
        most_frequent_cancer_types(responses, 1)
        if cancer_type is None
        else [cancer_type]
    )
    return values.nan_to_null(
        filters.filter_allowed_values(responses, {CANCER_TYPE: cancer_types})
    )


FILTER_EQUALS_SQL = (
    f"FROM {RESPONSES} WHERE tcga_desc IN {most_frequent('responses', 'tcga_desc', 1)}"
)


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter measurements to the ten cancer types with the most curve fits."""
    cancer_types = most_frequent_cancer_types(
        read_table(spark, data_dir, "curve_fits"), 10
    )
    return values.nan_to_null(
        filters.filter_allowed_values(
            read_table(spark, data_dir, "responses"), {CANCER_TYPE: cancer_types}
        )
    )


FILTER_IN_SQL = f"FROM {RESPONSES} WHERE tcga_desc IN {most_frequent('curve_fits', 'tcga_desc', 10)}"


def filter_aggregate(
    spark: SparkSession, data_dir: str, min_rows: int = 50
) -> DataFrame:
    """Return the cell lines with at least `min_rows` measurements."""
    return filters.filter_groups(
        read_table(spark, data_dir, "responses"),
        [CELL_LINE],
        f"n >= {int(min_rows)}",
        n="count(*)",
    )


FILTER_AGGREGATE_SQL = """
    SELECT cosmic_id, count(*) AS n FROM responses WHERE cosmic_id NOTNULL GROUP BY 1 HAVING n >= 50"""


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null cancer codes from the cell line's label, then fill remaining null model features with `UNKNOWN`."""
    responses = read_table(spark, data_dir, "responses")
    filled_df = values.fill_missing(responses, {CANCER_TYPE: responses["cancer_type"]})
    return project(
        values.fill_missing(filled_df, dict.fromkeys(MODEL_FEATURES, UNKNOWN)),
        ROW_KEY,
        *MODEL_FEATURES,
    )


FILL_NULLS_SQL = f"""
    SELECT row_no, coalesce(COLUMNS(* EXCLUDE (row_no)), 'UNKNOWN')
    FROM (
        SELECT row_no, {FEATURES}
        FROM (SELECT * REPLACE (coalesce(tcga_desc, cancer_type) AS tcga_desc) FROM responses))"""


def cast_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each measurement's cell line and drug IDs to string category labels."""
    return values.cast_to_labels(
        read_table(spark, data_dir, "responses").select(ROW_KEY, *PAIR_KEYS),
        PAIR_KEYS,
        MISSING,
    )


CAST_STRING_SQL = """
    SELECT row_no, coalesce(cosmic_id::VARCHAR, 'MISSING') AS cosmic_id,
        coalesce(drug_id::VARCHAR, 'MISSING') AS drug_id
    FROM responses"""


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort measurements by cancer type, then by descending target (most resistant first)."""
    responses = values.nan_to_null(
        read_table(spark, data_dir, "responses").select(
            CANCER_TYPE, TARGET, ROW_KEY, *PAIR_KEYS
        )
    )
    return ordering.sort_rows(
        responses, {CANCER_TYPE: "asc", TARGET: "desc", ROW_KEY: "asc"}
    )


SORT_ROWS_SQL = f"SELECT tcga_desc, ln_ic50, row_no, cosmic_id, drug_id FROM {RESPONSES} ORDER BY 1, 2 DESC, 3"


def head_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first `n` rows of the responses table, ordered by row key."""
    return values.nan_to_null(
        ordering.head_rows(
            read_table(spark, data_dir, "responses"), {ROW_KEY: "asc"}, n
        )
    )


HEAD_ROWS_SQL = f"FROM {RESPONSES} ORDER BY row_no LIMIT 5"


def union_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the results of both response tables by column name, keeping duplicates."""
    common_columns = [*PAIR_KEYS, CANCER_TYPE, *WIDE_TABLE_NAMES.values(), TARGET]
    tables = {
        name: project(
            columns.rename_columns(read_table(spark, data_dir, name), WIDE_TABLE_NAMES),
            *common_columns,
        )
        for name in ("responses", "curve_fits")
    }
    return values.nan_to_null(columns.union_labelled(tables, "table_name"))


UNION_RESULTS_SQL = f"""
    SELECT 'responses' AS table_name, cosmic_id, drug_id, tcga_desc, drug_target, pathway, ln_ic50 FROM {RESPONSES}
    UNION ALL
    SELECT 'curve_fits', cosmic_id, drug_id, tcga_desc, putative_target, pathway_name, ln_ic50 FROM {FITS}"""
