"""Queries that join, enrich, reconcile and upsert the drug screen tables."""

from pyspark.sql import DataFrame, SparkSession

from dosegrid.functions.missing import to_double_or_null
from dosegrid.functions.sql import aggregate, with_columns
from dosegrid.jobs import curation
from dosegrid.jobs.merging import merge_and_encode
from dosegrid.operators import joins
from dosegrid.operators.filters import drop_missing
from dosegrid.queries.shared_sql import FITS, LABELLED_FITS, REFITS, RESPONSES
from dosegrid.screen import (
    CANCER_TYPE,
    CURVE,
    DRUG,
    CELL_LINE,
    PAIR_KEYS,
    TARGET,
    with_cancer_names,
)
from dosegrid.sources.tables import read_table, read_tables


def job_merge_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the merge job on the zipped exports and return each pair's raw features, encoded features and target."""
    archives = read_table(spark, data_dir, "zip_files")
    return merge_and_encode(spark, archives, archives)


def decode_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the full cancer name from the lookup table to each curve fit."""
    fits = read_table(spark, data_dir, "curve_fits").select(CURVE, CANCER_TYPE)
    return with_cancer_names(fits, read_table(spark, data_dir, "cancer_codes"))


DECODE_LOOKUP_SQL = (
    f"SELECT nlme_curve_id, tcga_desc, label AS tcga_full_name FROM {LABELLED_FITS}"
)


def join_with_suffixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both response tables on cell line and drug, suffixing overlapping columns with `_df` and `_df2`."""
    return curation.merge_responses(
        spark, **read_tables(spark, data_dir, "responses", "curve_fits")
    )


_SHARED = ("cell_line_name", "tcga_desc", "drug_name", "ln_ic50", "auc", "z_score")
JOIN_WITH_SUFFIXES_SQL = f"""
    SELECT r.cosmic_id, r.drug_id,
        r.* EXCLUDE (cosmic_id, drug_id) RENAME ({", ".join(f"{name} AS {name}_df" for name in _SHARED)}),
        f.* EXCLUDE (cosmic_id, drug_id) RENAME ({", ".join(f"{name} AS {name}_df2" for name in _SHARED)})
    FROM {RESPONSES} r JOIN {FITS} f
        ON r.cosmic_id IS NOT DISTINCT FROM f.cosmic_id AND r.drug_id IS NOT DISTINCT FROM f.drug_id
    WHERE r.tcga_desc NOTNULL AND f.tcga_desc NOTNULL"""


def build_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each curve with cell line and drug attributes, flagging whether each lookup matched."""
    return curation.build_wide_table(
        spark, **read_tables(spark, data_dir, "curve_fits", "cell_lines", "compounds")
    )


BUILD_WIDE_TABLE_SQL = f"""
    WITH curves AS (SELECT DISTINCT nlme_curve_id, cosmic_id, drug_id, tcga_desc, ln_ic50 FROM {FITS}),
    lines AS (SELECT cosmic_id AS line, min(COLUMNS('^(msi|tissue_.|growth|medium)$')) FROM cell_lines GROUP BY 1),
    drugs AS (SELECT drug_id AS drug, min(COLUMNS('^(drug_target|pathway)$')) FROM compounds GROUP BY 1)
    SELECT curves.*,
        if(line ISNULL, 'UNKNOWN', msi) AS msi,
        if(line ISNULL, 'UNKNOWN', tissue_1) AS tissue_1,
        if(line ISNULL, 'UNKNOWN', tissue_2) AS tissue_2,
        if(line ISNULL, 'UNKNOWN', growth) AS growth,
        if(line ISNULL, 'UNKNOWN', medium) AS medium,
        drug_target, pathway, line NOTNULL AS line_found, drug NOTNULL AS drug_found
    FROM curves LEFT JOIN lines ON cosmic_id = line LEFT JOIN drugs ON drug_id = drug"""


def reconcile_response_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched keys, duplicate keys and target differences between the two response tables, per drug."""
    tables = read_table(spark, data_dir, "responses"), read_table(
        spark, data_dir, "curve_fits"
    )
    return aggregate(
        with_columns(
            joins.compare_keys(*tables, PAIR_KEYS, TARGET), gap="IF(gap < 1e-9, 0, gap)"
        ),
        [DRUG],
        pairs_both="count_if(left_rows > 0 AND right_rows > 0)",
        pairs_responses_only="count_if(right_rows = 0)",
        pairs_fits_only="count_if(left_rows = 0)",
        pairs_repeated="count_if(left_rows > 1 OR right_rows > 1)",
        joined_rows="sum(left_rows * right_rows)",
        pairs_differing="count_if(gap > 0)",
        mean_gap="avg(gap)",
        max_gap="max(gap)",
    )


RECONCILE_RESPONSE_TABLES_SQL = f"""
    WITH r AS (SELECT cosmic_id, drug_id, count(*) AS n, avg(ln_ic50) AS mean FROM {RESPONSES} GROUP BY 1, 2),
    f AS (SELECT cosmic_id, drug_id, count(*) AS n, avg(ln_ic50) AS mean FROM {FITS} GROUP BY 1, 2),
    pairs AS (
        SELECT coalesce(r.drug_id, f.drug_id) AS drug_id, coalesce(r.n, 0) AS a, coalesce(f.n, 0) AS b,
            if(abs(r.mean - f.mean) < 1e-9, 0, abs(r.mean - f.mean)) AS gap
        FROM r FULL JOIN f ON r.cosmic_id IS NOT DISTINCT FROM f.cosmic_id AND r.drug_id IS NOT DISTINCT FROM f.drug_id)
    SELECT drug_id, count(*) FILTER (a > 0 AND b > 0) AS pairs_both, count(*) FILTER (b = 0) AS pairs_responses_only,
        count(*) FILTER (a = 0) AS pairs_fits_only, count(*) FILTER (a > 1 OR b > 1) AS pairs_repeated,
        sum(a * b)::BIGINT AS joined_rows, count(*) FILTER (gap > 0) AS pairs_differing,
        avg(gap) AS mean_gap, max(gap) AS max_gap
    FROM pairs GROUP BY 1"""


def align_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join both tables' row counts and mean responses per cell line, with nulls for an unmatched side."""
    summaries = [
        aggregate(
            drop_missing(read_table(spark, data_dir, table_name), [CELL_LINE]),
            [CELL_LINE],
            **{
                f"n_{table_name}": "count(*)",
                f"mean_{table_name}": f"avg({to_double_or_null(TARGET)})",
            },
        )
        for table_name in ("responses", "curve_fits")
    ]
    return joins.align_aggregates(summaries, [CELL_LINE])


ALIGN_AGGREGATES_SQL = f"""
    FROM (SELECT cosmic_id, count(*) AS n_responses, avg(ln_ic50) AS mean_responses FROM {RESPONSES} GROUP BY 1)
    FULL JOIN (SELECT cosmic_id, count(*) AS n_curve_fits, avg(ln_ic50) AS mean_curve_fits FROM {FITS} GROUP BY 1)
    USING (cosmic_id) WHERE cosmic_id NOTNULL"""


def upsert_refits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the refits into the curve fits, marking each row as `kept`, `updated` or `inserted`."""
    return curation.upsert_refits(
        spark, **read_tables(spark, data_dir, "curve_fits", "refits")
    )


LATEST_REFITS = f"""(
    FROM {REFITS} WHERE nlme_curve_id NOTNULL AND fitted_at NOTNULL
    QUALIFY row_number() OVER (PARTITION BY nlme_curve_id ORDER BY fitted_at DESC, refit_id DESC) = 1)"""
UPSERT_REFITS_SQL = f"""
    WITH winners AS {LATEST_REFITS}
    SELECT nlme_curve_id, cosmic_id, drug_id, tcga_desc, ln_ic50, refit_id,
        if(nlme_curve_id IN (SELECT nlme_curve_id FROM curve_fits), 'updated', 'inserted') AS outcome
    FROM winners WHERE withdrawn IS NOT TRUE
    UNION ALL
    SELECT DISTINCT nlme_curve_id, cosmic_id, drug_id, tcga_desc, ln_ic50, NULL, 'kept'
    FROM {FITS} ANTI JOIN winners USING (nlme_curve_id)"""
