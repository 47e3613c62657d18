"""Domain definitions for the drug screen: key columns, placeholders, cleaning rules and labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dosegrid.functions.sql import all_of, literal, quote
from dosegrid.operators.categories import most_frequent
from dosegrid.operators.filters import all_equal, drop_missing
from dosegrid.operators.joins import decode_labels, latest_per_key
from dosegrid.operators.quality import Rule, apply_rules
from dosegrid.operators.splitting import split_rows, training_rows

ROW_KEY = "row_no"
TARGET = "ln_ic50"
CANCER_TYPE = "tcga_desc"
CANCER_NAME = "tcga_full_name"
CELL_LINE = "cosmic_id"
DRUG = "drug_id"
CURVE = "nlme_curve_id"
PAIR_KEYS = (CELL_LINE, DRUG)

CELL_LINE_FEATURES = ("msi", "tissue_1", "tissue_2", "growth", "medium")
DRUG_FEATURES = ("drug_target", "pathway")
MODEL_FEATURES = (CANCER_TYPE, *CELL_LINE_FEATURES, *DRUG_FEATURES)

# Columns that identify a record or its origin and must not become features.
IDENTIFIERS = (
    ROW_KEY,
    "nlme_result_id",
    CURVE,
    CELL_LINE,
    "model_id",
    "company_id",
    "webrelease",
    "dataset",
    DRUG,
)

# Placeholders for a failed annotation, a cell line without a cancer type, and a null in reports.
UNKNOWN = "UNKNOWN"
UNCLASSIFIED = "UNCLASSIFIED"
MISSING = "MISSING"

# The value of the code column in the lookup sheet's repeated header rows.
CODE_SHEET_HEADER = "TCGA Label"

# Suffixes for overlapping column names when joining responses with curve fits and with cell lines, respectively.
MERGE_SUFFIXES = ("_df", "_df2")
MISSINGNESS_SUFFIXES = ("_rd1", "_rd4")

# A lower target means that less drug is needed.
RESPONSE_SIDES = ("sensitive", "resistant")

# A usable refit has a curve ID and a fit timestamp. A curve's latest refit is the last one by REFIT_ORDER.
USABLE_REFIT = f"{CURVE} IS NOT NULL AND fitted_at IS NOT NULL"
REFIT_ORDER = ("fitted_at", "refit_id")


def cleaning_rules(
    line_features: Sequence[str] = CELL_LINE_FEATURES,
    null_is_unknown: bool = False,
    stratum: str = CANCER_TYPE,
) -> list[Rule]:
    """Build rules that drop rows without a cancer type in `stratum`, then rows with all cell-line features unknown.

    Null features count as unknown only if `null_is_unknown` is set.
    """
    all_unknown = all_equal(line_features, UNKNOWN)
    if null_is_unknown and line_features:
        all_unknown = all_of(
            f"coalesce({quote(column)} = {literal(UNKNOWN)}, true)"
            for column in line_features
        )
    return [
        Rule("null_cancer_type", f"{quote(stratum)} IS NULL"),
        Rule("unclassified", all_equal([stratum], UNCLASSIFIED)),
        Rule("all_unknown", all_unknown),
    ]


def clean_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that pass the default cleaning rules."""
    return apply_rules(responses, cleaning_rules())


def split_responses(responses: DataFrame) -> DataFrame:
    """Assign the 80/20 train/test split. All jobs share it, so no job trains on another's test rows."""
    return split_rows(responses, ROW_KEY, test_share=0.2, seed=42)


def modelling_rows(responses: DataFrame) -> DataFrame:
    """Return the clean responses that have a target, with their `split`. Cleaning never changes a row's split."""
    return drop_missing(clean_responses(split_responses(responses)), [TARGET])


def select_feature_columns(df: DataFrame) -> DataFrame:
    """Drop the target and any identifier columns."""
    return df.drop(*IDENTIFIERS, TARGET)


def training_features(responses: DataFrame) -> DataFrame:
    """Return the feature columns of the training rows. Fit transformations only on these to avoid leakage."""
    return select_feature_columns(training_rows(split_responses(responses)))


def most_frequent_cancer_types(df: DataFrame, k: int) -> list[str]:
    """Return the codes of the `k` cancer types with the most rows."""
    return most_frequent(df, {CANCER_TYPE: k})[CANCER_TYPE]


def get_latest_codes(
    sheet: DataFrame, order_column: str, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Drop a lookup sheet's header rows and deduplicate it, keeping the last entry per `group_keys` and `code`."""
    return latest_per_key(
        sheet.filter(f"code != {literal(CODE_SHEET_HEADER)}"),
        [*group_keys, "code"],
        [order_column],
    )


def with_cancer_names(
    df: DataFrame, cancer_codes: DataFrame, output_column: str = CANCER_NAME
) -> DataFrame:
    """Add each row's full cancer name, falling back to its code if the lookup sheet has no name."""
    return decode_labels(
        df,
        CANCER_TYPE,
        get_latest_codes(cancer_codes, ROW_KEY).select("code", "full_name"),
        output_column,
    )
