"""Queries for categorical value distributions and response statistics by category."""

from pyspark.sql import DataFrame, SparkSession

from dosegrid.functions.numbers import round_half_even
from dosegrid.functions.sql import with_columns
from dosegrid.operators import categories
from dosegrid.operators.columns import categorical_columns
from dosegrid.operators.splitting import training_rows
from dosegrid.plans.sized import Sized
from dosegrid.queries.shared_sql import FEATURE_VALUES, TEXT_COLUMNS, TRAINING
from dosegrid.screen import (
    MISSING,
    MODEL_FEATURES,
    PAIR_KEYS,
    RESPONSE_SIDES,
    TARGET,
    split_responses,
)
from dosegrid.sources.tables import read_table

_PROFILE = f"""(
    SELECT column_name, category, count(*) AS n, count(*) / (SELECT count(*) FROM responses) * 100 AS pct,
        median(ln_ic50) AS median
    FROM {FEATURE_VALUES} GROUP BY 1, 2)"""
_IS_RARE = "(n < 50 OR pct < 0.5)"
_FREQUENCY_RANK = (
    "row_number() OVER (PARTITION BY column_name ORDER BY n DESC, category)"
)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, percentage and frequency rank of each value in the categorical columns of `responses`."""
    responses = read_table(spark, data_dir, "responses")
    return categories.value_counts(
        categories.count_categories(responses, categorical_columns(responses))
    )


VALUE_COUNTS_SQL = f"""
    SELECT *, n / (SELECT count(*) FROM responses) * 100 AS pct, {_FREQUENCY_RANK} AS rank_no
    FROM (
        SELECT column_name, category, count(*) AS n
        FROM responses UNPIVOT (category FOR column_name IN ({TEXT_COLUMNS})) GROUP BY 1, 2)"""


def top_categories(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Return the `k` most frequent training values of each categorical column, with the column's cardinality."""
    train = training_rows(split_responses(read_table(spark, data_dir, "responses")))
    return categories.top_categories(
        categories.count_categories(train, categorical_columns(train)), k
    )


TOP_CATEGORIES_SQL = f"""
    SELECT column_name, {_FREQUENCY_RANK} AS rank_no, category, n,
        count(*) OVER (PARTITION BY column_name) AS n_categories
    FROM (
        SELECT column_name, category, count(*) AS n
        FROM {TRAINING} UNPIVOT (category FOR column_name IN ({TEXT_COLUMNS})) GROUP BY 1, 2)
    QUALIFY rank_no <= 15"""


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model feature category's percentage of all measurements, including missing values."""
    return _feature_counts(spark, data_dir).frame


SHARE_OF_TOTAL_SQL = f"SELECT column_name, category, n, pct FROM {_PROFILE}"


def percent_round(spark: SparkSession, data_dir: str, decimals: int = 3) -> DataFrame:
    """Return each cell line's and drug's percentage of all measurements, rounded half to even."""
    counts = categories.count_categories(
        read_table(spark, data_dir, "responses"), PAIR_KEYS
    ).frame
    return with_columns(counts, pct=round_half_even("pct", decimals))


PERCENT_ROUND_SQL = """
    SELECT column_name, category::VARCHAR AS category, count(*) AS n,
        round_even(count(*) / (SELECT count(*) FROM responses) * 100 * 1000, 0) / 1000 AS pct
    FROM responses UNPIVOT (category FOR column_name IN (cosmic_id, drug_id)) GROUP BY 1, 2"""


def rare_categories(
    spark: SparkSession, data_dir: str, min_rows: int = 50, min_pct: float = 0.5
) -> DataFrame:
    """Return the model feature categories with fewer than `min_rows` rows or less than `min_pct` percent of rows."""
    return categories.rare_categories(
        _feature_counts(spark, data_dir), categories.RarityThreshold(min_rows, min_pct)
    )


RARE_CATEGORIES_SQL = (
    f"SELECT column_name, category, n, pct FROM {_PROFILE} WHERE {_IS_RARE}"
)


def rarest_categories(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the `k` least frequent categories of each model feature."""
    return categories.rarest_categories(_feature_counts(spark, data_dir), k)


RAREST_CATEGORIES_SQL = f"""
    SELECT column_name, category, n, round_even(pct * 1000, 0) / 1000 AS pct, {_FREQUENCY_RANK} AS rank_no
    FROM {_PROFILE} QUALIFY rank_no > count(*) OVER (PARTITION BY column_name) - 10"""


def categorical_overview(
    spark: SparkSession, data_dir: str, min_rows: int = 50, min_pct: float = 0.5
) -> DataFrame:
    """Return each model feature's cardinality and the count and percentage of rows in rare categories."""
    rarity = categories.RarityThreshold(min_rows, min_pct)
    return categories.categorical_overview(
        _feature_counts(spark, data_dir), MODEL_FEATURES, rarity
    )


CATEGORICAL_OVERVIEW_SQL = f"""
    SELECT column_name, count(*) AS n_categories, count(*) FILTER {_IS_RARE} AS rare_categories,
        sum(if({_IS_RARE}, n, 0))::BIGINT AS rare_rows, 100 * rare_rows / sum(n) AS rare_rows_pct,
        row_number() OVER (ORDER BY count(*) DESC, column_name) AS rank_no
    FROM {_PROFILE} GROUP BY 1"""


def category_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each model feature's categories by median response, with their row counts and rarity flags."""
    return categories.rank_categories_by_median(_feature_medians(spark, data_dir))


CATEGORY_SIGNAL_SQL = f"""
    SELECT column_name, category, n, pct, {_IS_RARE} AS is_rare, median,
        row_number() OVER (PARTITION BY column_name ORDER BY round(median, 9), category) AS rank_no
    FROM {_PROFILE}"""


def extreme_categories(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """Return each model feature's `k` most sensitive and `k` most resistant categories by median response."""
    return categories.extreme_categories(
        _feature_medians(spark, data_dir), k, RESPONSE_SIDES
    )


EXTREME_CATEGORIES_SQL = " UNION ALL ".join(
    f"""SELECT column_name, '{side}' AS side,
        row_number() OVER (PARTITION BY column_name ORDER BY round(median, 9) {direction}, category {direction}) AS rank_no,
        category, median, n, pct
    FROM {_PROFILE} WHERE median NOTNULL QUALIFY rank_no <= 12"""
    for side, direction in (("sensitive", "ASC"), ("resistant", "DESC"))
)


def _feature_counts(spark: SparkSession, data_dir: str) -> Sized:
    return categories.count_categories(
        read_table(spark, data_dir, "responses"), MODEL_FEATURES, MISSING
    )


def _feature_medians(spark: SparkSession, data_dir: str) -> Sized:
    return categories.category_medians(
        read_table(spark, data_dir, "responses"), MODEL_FEATURES, TARGET, MISSING
    )
