"""Jobs that write the source tables for the curve-fit box plots and heat map."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from dosegrid.functions.sql import project
from dosegrid.operators.boxes import QUARTILES, BOX_COLUMNS, add_whiskers, find_outliers
from dosegrid.operators.columns import unpivot_columns
from dosegrid.operators.groups import MedianMatrix, top_k_groups, median_matrix
from dosegrid.plans.quantiles import RESOLUTION_DOZENS_OF_GROUPS, describe_groups
from dosegrid.plans.sized import materialize
from dosegrid.screen import CANCER_NAME, CANCER_TYPE, CURVE, TARGET, with_cancer_names
from dosegrid.sources.files import Source
from dosegrid.sources.outputs import Run, new_run
from dosegrid.sources.tables import load_table

GROUP_KEYS = ("dimension", "category")


def explode_dimensions(
    df: DataFrame, target: str = TARGET, /, **dimensions: str
) -> DataFrame:
    """Unpivot each curve into one row per dimension: `cancer`, `pathway` and any extra `dimensions`.

    `df` must already include the cancer name column.
    """
    passthrough_columns = [column for column in (CURVE, target) if column in df.columns]
    return unpivot_columns(
        df,
        {"cancer": CANCER_NAME, "pathway": "pathway_name", **dimensions},
        *GROUP_KEYS,
        passthrough_columns,
    )


def write_median_matrix(run: Run, matrix: MedianMatrix) -> DataFrame:
    """Write a median matrix in long and wide format, and return the long format."""
    cells_df = run.write("median_cells", matrix.cells)
    run.write("median_matrix", replace(matrix, cells=cells_df).wide())
    return cells_df


def median_heat_map(
    spark: SparkSession,
    curve_fits: Source,
    output: str | None = None,
    cancers: int = 5,
    pathways: int = 8,
) -> DataFrame:
    """Cross-tabulate the median response for the most frequent cancer types and pathways."""
    fits_df = load_table(spark, curve_fits, "curve_fits")
    with new_run(spark, output) as run:
        return write_median_matrix(
            run,
            median_matrix(
                fits_df, CANCER_TYPE, "pathway_name", TARGET, cancers, pathways
            ),
        )


def box_plots(
    spark: SparkSession,
    curve_fits: Source,
    cancer_codes: Source,
    output: str | None = None,
    groups: int = 15,
) -> DataFrame:
    """Write box plot statistics and outlier curves for the most frequent cancer types and pathways."""
    fits_df = load_table(spark, curve_fits, "curve_fits")
    codes_df = load_table(spark, cancer_codes, "cancer_codes")
    long_df = explode_dimensions(with_cancer_names(fits_df, codes_df))
    quartiles_df = describe_groups(
        long_df, GROUP_KEYS, TARGET, QUARTILES, resolution=RESOLUTION_DOZENS_OF_GROUPS
    ).frame
    box_stats = materialize(
        top_k_groups(quartiles_df, "category", groups, ["dimension"])
    )
    with new_run(spark, output) as run:
        written_tables = run.write_each(
            box_stats=lambda: project(
                add_whiskers(long_df, box_stats, GROUP_KEYS, TARGET),
                *GROUP_KEYS,
                *BOX_COLUMNS,
            ),
            outliers=lambda: project(
                find_outliers(long_df, box_stats, GROUP_KEYS, TARGET),
                *GROUP_KEYS,
                CURVE,
                TARGET,
            ),
        )
        return written_tables["box_stats"]
