"""Approximate percentile, distinct count and density queries that trade a documented error for lower cost."""

from pyspark.sql import DataFrame, SparkSession

from dosegrid.operators.categories import CATEGORY_KEYS, unpivot_categories
from dosegrid.operators.columns import unpivot_columns, pad_with_null_rows
from dosegrid.operators.distributions import APPROX_SERIES_TERMS, density_curves
from dosegrid.operators.filters import drop_missing
from dosegrid.operators.profile import PERCENTILES, unpivot_numeric_columns
from dosegrid.operators.sketches import estimate_distinct, estimate_quantiles
from dosegrid.operators.values import cast_to_labels
from dosegrid.plans.quantiles import QUARTILES
from dosegrid.screen import (
    CANCER_TYPE,
    DRUG,
    CELL_LINE,
    MISSING,
    MODEL_FEATURES,
    PAIR_KEYS,
    TARGET,
)
from dosegrid.sources.tables import read_table


def approx_percentiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate seven percentiles of each curve fit measure, each within `rank_error` of its true rank."""
    measure_columns = [TARGET, "auc", "rmse", "z_score"]
    values = unpivot_numeric_columns(
        read_table(spark, data_dir, "curve_fits"), measure_columns
    )
    padded_values = pad_with_null_rows(values, "column_name", measure_columns)
    estimates = estimate_quantiles(
        padded_values, ["column_name"], "value", PERCENTILES, rank_error
    )
    unpivoted = unpivot_columns(
        estimates,
        {name: name for name in PERCENTILES},
        "percentile",
        "estimate",
        ["column_name", "n"],
    )
    return unpivoted.selectExpr(
        "column_name", "int(substring(percentile, 2)) AS pct", "n", "estimate"
    )


def approx_category_quartiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.005
) -> DataFrame:
    """Estimate response quartiles per model feature category, each within `rank_error` of its true rank."""
    responses = drop_missing(read_table(spark, data_dir, "responses"), [TARGET])
    unpivoted = unpivot_categories(responses, MODEL_FEATURES, [TARGET], MISSING)
    return estimate_quantiles(unpivoted, CATEGORY_KEYS, TARGET, QUARTILES, rank_error)


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of cell lines, drugs and tested pairs per cancer type, with about 1% error."""
    responses = cast_to_labels(
        read_table(spark, data_dir, "responses"), [CANCER_TYPE], MISSING
    )
    return estimate_distinct(
        responses,
        [CANCER_TYPE],
        {"n_lines": [CELL_LINE], "n_drugs": [DRUG], "n_pairs": PAIR_KEYS},
    )


def approx_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the kernel density of the response per cancer type at 200 points, with about 0.1% error."""
    curves = density_curves(
        read_table(spark, data_dir, "responses"),
        [CANCER_TYPE],
        TARGET,
        terms=APPROX_SERIES_TERMS,
    )
    return curves.select(CANCER_TYPE, "point_no", "n", "x", "density")
