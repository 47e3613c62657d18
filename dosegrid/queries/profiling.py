"""Data profiling queries: table shapes, column types, cardinality and numeric distributions."""

from pyspark.sql import DataFrame, SparkSession

from dosegrid.operators import profile
from dosegrid.operators.columns import numeric_columns, union_labelled
from dosegrid.operators.quality import range_and_moments
from dosegrid.queries.shared_sql import FITS, RESPONSES, unpivot_cells_sql
from dosegrid.screen import IDENTIFIERS, ROW_KEY, TARGET
from dosegrid.sources.tables import read_table, read_tables

_INPUTS = {
    "responses": RESPONSES,
    "curve_fits": FITS,
    "cell_lines": "cell_lines",
    "compounds": "compounds",
}


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each input table."""
    tables = read_tables(spark, data_dir, *_INPUTS)
    return union_labelled(
        {name: profile.table_shape(df) for name, df in tables.items()}, "table_name"
    )


TABLE_SHAPE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE {name}))::INT AS n_columns
    FROM {name}"""
    for name in _INPUTS
)


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-null coverage of every column in each input table."""
    tables = read_tables(spark, data_dir, *_INPUTS)
    return union_labelled(
        {name: profile.table_info(df) for name, df in tables.items()}, "table_name"
    )


TABLE_INFO_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, column_name, column_no,
        replace(lower(column_type), 'varchar', 'string') AS data_type,
        if(column_type = 'VARCHAR', 'categorical', 'numeric') AS kind,
        (SELECT count(*) FROM {name}) AS n_rows, (count(*) OVER ())::INT AS n_columns, count(cell) AS n_present,
        (SELECT count(*) FROM {name}) - count(cell) AS n_missing,
        100 * count(cell) / (SELECT nullif(count(*), 0) FROM {name}) AS coverage_pct
    FROM (SELECT column_name, column_type, (row_number() OVER ())::INT AS column_no FROM (DESCRIBE {name}))
    LEFT JOIN {unpivot_cells_sql(source_sql)} USING (column_name) GROUP BY column_name, column_type, column_no"""
    for name, source_sql in _INPUTS.items()
)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, range and exact quartiles of each numeric responses column."""
    responses = read_table(spark, data_dir, "responses").drop(ROW_KEY)
    return profile.describe_columns(responses, numeric_columns(responses))


DESCRIBE_NUMERIC_SQL = f"""
    SELECT column_name, count(y) AS n, avg(y) AS mean, stddev_samp(y) AS std, min(y) AS min_value,
        quantile_cont(y, 0.25) AS q25, median(y) AS median, quantile_cont(y, 0.75) AS q75, max(y) AS max_value
    FROM (SELECT cosmic_id::DOUBLE AS cosmic_id, drug_id::DOUBLE AS drug_id, ln_ic50, auc, z_score FROM {RESPONSES})
        UNPIVOT INCLUDE NULLS (y FOR column_name IN (COLUMNS(*)))
    GROUP BY 1"""


def describe_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, range and seven exact percentiles of the responses target."""
    return profile.describe_columns(
        read_table(spark, data_dir, "responses"), [TARGET], profile.PERCENTILES
    )


_PERCENTILES = f"""avg(ln_ic50) AS mean, stddev_samp(ln_ic50) AS std, min(ln_ic50) AS min_value,
    {", ".join(f"quantile_cont(ln_ic50, {fraction}) AS {name}" for name, fraction in profile.PERCENTILES.items())},
    max(ln_ic50) AS max_value"""
DESCRIBE_PERCENTILES_SQL = f"SELECT 'ln_ic50' AS column_name, count(ln_ic50) AS n, {_PERCENTILES} FROM {RESPONSES}"


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the curve fit target in one row: missing count, moments, exact percentiles, skewness and kurtosis."""
    return profile.describe_distribution(
        read_table(spark, data_dir, "curve_fits"), TARGET
    )


_SHAPE = """if(count(y) >= 3 AND min(y) = max(y), 0, skewness(y)) AS skewness,
    if(count(y) >= 4 AND min(y) = max(y), 0, kurtosis(y)) AS excess_kurtosis"""
TARGET_DISTRIBUTION_SQL = f"""
    SELECT count(y) AS n, count(*) - count(y) AS n_missing, {_PERCENTILES}, {_SHAPE}
    FROM (SELECT ln_ic50, ln_ic50 AS y FROM {FITS})"""


def skew_kurtosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness and excess kurtosis of each measure column in the curve fits."""
    fits = read_table(spark, data_dir, "curve_fits").drop(*IDENTIFIERS)
    return profile.distribution_shape(fits, numeric_columns(fits))


_MEASURES = f"{FITS} UNPIVOT INCLUDE NULLS (y FOR column_name IN (min_conc, max_conc, ln_ic50, auc, rmse, z_score))"
SKEW_KURTOSIS_SQL = f"""
    SELECT column_name, count(y) AS n, count(*) - n AS n_missing, {_SHAPE} FROM {_MEASURES} GROUP BY 1"""


def range_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, mean and standard deviation of each measure column in the curve fits in a single scan."""
    fits = read_table(spark, data_dir, "curve_fits").drop(*IDENTIFIERS)
    return range_and_moments(
        profile.unpivot_numeric_columns(fits, numeric_columns(fits)),
        "value",
        ["column_name"],
    )


RANGE_MOMENTS_SQL = f"""
    SELECT column_name, count(*) AS n_rows, count(*) - count(y) AS n_missing, min(y) AS min_value, max(y) AS max_value,
        avg(y) AS mean, stddev_samp(y) AS std
    FROM {_MEASURES} GROUP BY 1"""


def cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of every column in both response tables."""
    counts = {
        name: profile.cardinality(read_table(spark, data_dir, name))
        for name in ("responses", "curve_fits")
    }
    return union_labelled(counts, "table_name")


CARDINALITY_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, column_name, counts[1] AS n_present, counts[2] AS n_distinct
    FROM (SELECT [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM {_INPUTS[name]})
        UNPIVOT (counts FOR column_name IN (COLUMNS(*)))"""
    for name in ("responses", "curve_fits")
)
