"""Subqueries shared by the SQL definitions of several queries."""

FEATURES = "tcga_desc, msi, tissue_1, tissue_2, growth, medium, drug_target, pathway"
TEXT_COLUMNS = (
    "cell_line_name, tcga_desc, drug_name, tissue_1, tissue_2, cancer_type, msi, medium, growth, "
    "cna, gene_expression, methylation, drug_target, pathway"
)


def nan_to_null_sql(table: str, *columns: str) -> str:
    """Build a subquery that replaces NaN with null in `columns`.

    Uses a string comparison because DuckDB may optimise `isnan` away based on Parquet statistics.
    """
    replacements = ", ".join(
        f"if({column}::VARCHAR LIKE '%nan', NULL, {column}) AS {column}"
        for column in columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


RESPONSES = nan_to_null_sql("responses", "ln_ic50", "auc", "z_score")
FITS = nan_to_null_sql(
    "curve_fits", "min_conc", "max_conc", "ln_ic50", "auc", "rmse", "z_score"
)
REFITS = nan_to_null_sql("refits", "ln_ic50")

ALL_UNKNOWN = """coalesce(msi = 'UNKNOWN' AND tissue_1 = 'UNKNOWN' AND tissue_2 = 'UNKNOWN'
    AND growth = 'UNKNOWN' AND medium = 'UNKNOWN', false)"""
IS_CLEAN = f"tcga_desc <> 'UNCLASSIFIED' AND NOT {ALL_UNKNOWN}"

SPLIT = f"""(
    SELECT *,
        if(5 * (row_number() OVER (ORDER BY md5('42:' || row_no)) - 1) < count(*) OVER (), 'test', 'train') AS split
    FROM {RESPONSES})"""
TRAINING = f"(SELECT * FROM {SPLIT} WHERE split = 'train')"

LABELLED_FITS = f"""(
    SELECT fits.*, coalesce(names.full_name, fits.tcga_desc) AS label
    FROM {FITS} fits LEFT JOIN (
        SELECT * FROM cancer_codes WHERE code <> 'TCGA Label' QUALIFY row_no = max(row_no) OVER (PARTITION BY code)
    ) names ON names.code = fits.tcga_desc)"""

FEATURE_VALUES = f"""(
    SELECT column_name, coalesce(category, 'MISSING') AS category, ln_ic50
    FROM {RESPONSES} UNPIVOT INCLUDE NULLS (category FOR column_name IN ({FEATURES})))"""


def unpivot_cells_sql(table: str) -> str:
    """Build a subquery that unpivots every column into rows of `column_name` and a string `cell` value."""
    cast_sql = f"(SELECT COLUMNS(*)::VARCHAR FROM {table})"
    return f"(FROM {cast_sql} UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))))"


def most_frequent(table: str, column: str, k: int) -> str:
    """Build a subquery that selects the `k` most frequent non-null values of a column."""
    return f"(SELECT {column} FROM {table} WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT {k})"


def box_stats_sql(table: str, keys: str) -> str:
    """Build a subquery that computes box plot statistics of column `y`, grouped by `keys`."""
    return f"""(
        SELECT {keys}, count(y) AS n, q1, median, q3,
            least(q1, min(y) FILTER (y >= q1 - reach)) AS whisker_low,
            greatest(q3, max(y) FILTER (y <= q3 + reach)) AS whisker_high,
            count(*) FILTER (y < q1 - reach OR y > q3 + reach) AS n_outliers
        FROM {table} JOIN (
            SELECT {keys}, quantile_cont(y, 0.25) AS q1, median(y) AS median, quantile_cont(y, 0.75) AS q3,
                1.5 * (q3 - q1) + 1e-9 AS reach
            FROM {table} GROUP BY {keys}
        ) USING ({keys})
        GROUP BY {keys}, q1, median, q3)"""
