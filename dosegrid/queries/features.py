"""Queries that split, impute, scale and encode the tables for machine learning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dosegrid.functions.sql import project
from dosegrid.jobs import features
from dosegrid.operators.categories import RarityThreshold
from dosegrid.operators.columns import categorical_columns, numeric_columns
from dosegrid.operators.encoding import Codebook
from dosegrid.operators.preparation import Preparation
from dosegrid.operators.scaling import (
    fit_fill_values,
    fit_scaling_params,
    impute,
    scale_columns,
)
from dosegrid.operators.splitting import split_rows, training_rows
from dosegrid.operators.values import nan_to_null
from dosegrid.plans.scratch import new_scratch_path
from dosegrid.queries.cleaning import LABEL_CODES
from dosegrid.queries.shared_sql import FEATURES, FITS, IS_CLEAN, SPLIT, TEXT_COLUMNS
from dosegrid.screen import (
    CURVE,
    MODEL_FEATURES,
    ROW_KEY,
    TARGET,
    UNKNOWN,
    clean_responses,
    select_feature_columns,
    split_responses,
    training_features,
)
from dosegrid.sources.tables import read_table, read_tables

_MEASURES = ("auc", "z_score")
_FIT_MEASURES = ("min_conc", "max_conc", "auc", "rmse", "z_score")

# Preprocessing parameters fitted on the {numbers} and {texts} columns of `train`, one row per feature vector slot.
_SLOTS = """
    filled AS (
        SELECT column_name, median(y) OVER (PARTITION BY column_name) AS fill_value, coalesce(y, fill_value) AS y
        FROM train UNPIVOT INCLUDE NULLS (y FOR column_name IN ({numbers}))),
    fitted AS (
        SELECT column_name, category,
            row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) = 1 AS is_fill
        FROM train UNPIVOT (category FOR column_name IN ({texts})) GROUP BY 1, 2
        UNION ALL BY NAME
        SELECT column_name, fill_value, avg(y) AS center, if(min(y) = max(y), 1, stddev_pop(y)) AS scale
        FROM filled WHERE y NOTNULL GROUP BY 1, 2),
    slots AS (
        SELECT row_number() OVER (
                ORDER BY list_position(string_split('{numbers}, {texts}', ', '), column_name), category) - 1 AS slot,
            concat_ws('_', column_name, category) AS feature_name, *
        FROM fitted)"""
_SCALED = "(SELECT (coalesce({0}, fill_value) - center) / scale FROM slots WHERE column_name = '{0}') AS {0}_scaled"
_HOT_SLOTS = """(
    SELECT row_no, list(slot ORDER BY slot) AS hot_slots
    FROM (FROM numbered UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({texts}))) cells
    JOIN (SELECT column_name, category AS fill FROM slots WHERE is_fill) USING (column_name)
    JOIN slots ON slots.column_name = cells.column_name AND slots.category = coalesce(cell, fill)
    GROUP BY 1)"""
_RESPONSE_SLOTS = f"""
    numbered AS {SPLIT}, train AS (FROM numbered WHERE split = 'train'),
    {_SLOTS.format(numbers="auc, z_score", texts=TEXT_COLUMNS)}"""


def job_prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature preparation job and return train and test rows with scaled values and one-hot indices."""
    return features.prepare_features(spark, read_table(spark, data_dir, "responses"))


JOB_PREPARE_FEATURES_SQL = f"""
    WITH {_RESPONSE_SLOTS}
    SELECT row_no, split, (SELECT ln_ic50 FROM responses WHERE row_no = numbered.row_no) AS ln_ic50,
        {", ".join(map(_SCALED.format, _MEASURES))},
        coalesce(hot_slots, []) AS hot_slots, (SELECT count(*) FROM slots) AS n_slots
    FROM numbered LEFT JOIN {_HOT_SLOTS.format(texts=TEXT_COLUMNS)} USING (row_no)"""


def feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and fitted parameters of each slot in the feature vector."""
    return Preparation.fit(
        training_features(read_table(spark, data_dir, "responses"))
    ).feature_names()


FEATURE_NAMES_SQL = f"WITH {_RESPONSE_SLOTS} FROM slots"


def transform_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the preprocessing model on `responses`, then apply the saved model to the delivered CSV files."""
    model_path = new_scratch_path(spark, "preparation")
    features.fit_preparation(
        spark, read_table(spark, data_dir, "responses"), model_path
    )
    return features.transform_files(
        spark, read_table(spark, data_dir, "csv_files"), model_path
    ).drop("file_name")


def job_prepare_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature preparation job on the delivered CSV files using their inferred schema."""
    return features.prepare_inferred(spark, read_table(spark, data_dir, "csv_files"))


def fit_transform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scaled, one-hot encoded feature matrix from the curve fits, fitting on 80% of the curves.

    Duplicates of a curve are assigned to the same split to prevent leakage between the train and test sets.
    """
    fits = split_rows(
        read_table(spark, data_dir, "curve_fits"), CURVE, key_repeats=True
    )
    return (
        Preparation.fit(select_feature_columns(training_rows(fits)))
        .transform(fits, [CURVE, "split"])
        .drop("n_unseen")
    )


_FIT_TEXTS = "cell_line_name, tcga_desc, drug_name, putative_target, pathway_name"
_FIT_SLOTS = _SLOTS.format(numbers=", ".join(_FIT_MEASURES), texts=_FIT_TEXTS)
FIT_TRANSFORM_COLUMNS_SQL = f"""
    WITH numbered AS MATERIALIZED (
        SELECT *, row_number() OVER () AS row_no, if(
            5 * (dense_rank() OVER (ORDER BY md5('42:' || nlme_curve_id)) - 1) < count(DISTINCT nlme_curve_id) OVER (),
            'test', 'train') AS split
        FROM {FITS}),
    train AS (FROM numbered WHERE split = 'train'), {_FIT_SLOTS}
    SELECT nlme_curve_id, split, {", ".join(map(_SCALED.format, _FIT_MEASURES))}, coalesce(hot_slots, []) AS hot_slots
    FROM numbered LEFT JOIN {_HOT_SLOTS.format(texts=_FIT_TEXTS)} USING (row_no)"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the numeric curve fit features with the median and standardize them to zero mean and unit variance."""
    fits = read_table(spark, data_dir, "curve_fits")
    numeric = numeric_columns(select_feature_columns(fits))
    return scale_columns(
        project(fits, CURVE, *numeric), numeric, fit_scaling_params(fits, numeric)
    ).drop(*numeric)


STANDARD_SCALE_SQL = f"""
    WITH train AS {FITS}, {_FIT_SLOTS}
    SELECT nlme_curve_id, {", ".join(map(_SCALED.format, _FIT_MEASURES))} FROM train"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measurement's one-hot indices and its number of categorical values unseen in training."""
    responses = split_responses(read_table(spark, data_dir, "responses"))
    train = training_rows(responses)
    return Preparation.fit(project(train, *categorical_columns(train))).transform(
        responses, [ROW_KEY, "split"]
    )


ONE_HOT_ENCODE_SQL = f"""
    WITH {_RESPONSE_SLOTS}
    SELECT row_no, split, [slot - n_numbers FOR slot IN listed] AS hot_slots, (n_texts - len(listed))::INT AS n_unseen
    FROM (
        SELECT row_no, split, coalesce(hot_slots, []) AS listed, (SELECT count(center) FROM slots) AS n_numbers,
            (SELECT count(*) FROM slots WHERE is_fill) AS n_texts
        FROM numbered LEFT JOIN {_HOT_SLOTS.format(texts=TEXT_COLUMNS)} USING (row_no))"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 80/20 train/test split of `responses` and return each row's assignment."""
    return features.split_table(spark, read_table(spark, data_dir, "responses")).select(
        ROW_KEY, TARGET, "split"
    )


TRAIN_TEST_SPLIT_SQL = f"SELECT row_no, responses.ln_ic50, split FROM {SPLIT} JOIN responses USING (row_no)"


def impute_missing(
    spark: SparkSession,
    data_dir: str,
    numeric: Sequence[str] = _MEASURES,
    categorical: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Impute missing values in the train and test sets with the training median (numeric) or mode (categorical)."""
    responses = project(
        split_responses(read_table(spark, data_dir, "responses")),
        ROW_KEY,
        "split",
        *numeric,
        *categorical,
    )
    return impute(
        nan_to_null(responses),
        fit_fill_values(training_rows(responses), numeric, categorical),
    )


def _imputation_sql(columns: Sequence[str]) -> str:
    fill_exprs = {
        name: (
            f"(SELECT median({name}) FROM train)"
            if name in _MEASURES
            else f"(SELECT {name} FROM train WHERE {name} NOTNULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
        )
        for name in columns
    }
    return f"""
        WITH numbered AS {SPLIT}, train AS (FROM numbered WHERE split = 'train')
        SELECT row_no, split, {", ".join(f"coalesce({name}, {fill}) AS {name}" for name, fill in fill_exprs.items())},
            {" + ".join(f"({name} ISNULL AND {fill} NOTNULL)::INT" for name, fill in fill_exprs.items())} AS n_filled
        FROM numbered"""


IMPUTE_MISSING_SQL = _imputation_sql([*_MEASURES, *MODEL_FEATURES])


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric features in the train and test sets with the training median."""
    return impute_missing(spark, data_dir, categorical=())


IMPUTE_MEDIAN_SQL = _imputation_sql(_MEASURES)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing model features in the train and test sets with the training mode."""
    return impute_missing(spark, data_dir, numeric=())


IMPUTE_MODE_SQL = _imputation_sql(MODEL_FEATURES)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the model features of all measurements without cleaning, keeping the original columns."""
    labels = read_table(spark, data_dir, "responses").select(ROW_KEY, *MODEL_FEATURES)
    return Codebook.fit(labels, MODEL_FEATURES, UNKNOWN).encode(labels)


LABEL_ENCODE_SQL = f"SELECT row_no, {FEATURES}, {LABEL_CODES} FROM responses"


def encoding_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label-to-code mappings used by the cleaning job, with each label's row count."""
    return _fit_clean_codebook(spark, data_dir).mappings()


ENCODING_MAPPINGS_SQL = f"""
    SELECT feature, category, row_number() OVER (PARTITION BY feature ORDER BY category) - 1 AS code, n, n_filled,
        count(*) OVER (PARTITION BY feature) AS n_categories, feature || '_enc' AS encoded_column,
        code < 5 AS in_preview
    FROM (
        SELECT feature, coalesce(cell, 'UNKNOWN') AS category, count(*) AS n, count(*) - count(cell) AS n_filled
        FROM (FROM responses WHERE {IS_CLEAN}) UNPIVOT INCLUDE NULLS (cell FOR feature IN ({FEATURES}))
        GROUP BY 1, 2)"""


def encoding_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model feature's encoded column name, cardinality and number of nulls filled before encoding."""
    return _fit_clean_codebook(spark, data_dir).summary()


ENCODING_SUMMARY_SQL = f"""
    SELECT feature, encoded_column, n_categories, sum(n_filled)::BIGINT AS n_filled
    FROM ({ENCODING_MAPPINGS_SQL}) GROUP BY ALL"""


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each refit's cancer type, drug and cell line with codes fitted on `curve_fits`; -1 if unseen."""
    return features.encode_refits(
        spark, **read_tables(spark, data_dir, "curve_fits", "refits")
    )


_ORDINALS = """LEFT JOIN (
    SELECT {0}, row_number() OVER (ORDER BY {0}) - 1 AS code FROM curve_fits WHERE {0} NOTNULL GROUP BY 1
) {1} USING ({0})"""
ORDINAL_ENCODE_SQL = f"""
    SELECT DISTINCT refit_id, coalesce(cancers.code, -1) AS tcga_code, coalesce(drugs.code, -1) AS drug_code,
        coalesce(lines.code, -1) AS line_code
    FROM refits {_ORDINALS.format("tcga_desc", "cancers")} {_ORDINALS.format("drug_id", "drugs")}
        {_ORDINALS.format("cosmic_id", "lines")}"""


def _fit_clean_codebook(spark: SparkSession, data_dir: str) -> Codebook:
    return Codebook.fit(
        clean_responses(read_table(spark, data_dir, "responses")),
        MODEL_FEATURES,
        UNKNOWN,
    )


def group_rare_categories(
    spark: SparkSession, data_dir: str, rarity: RarityThreshold = RarityThreshold()
) -> DataFrame:
    """Replace model feature categories that are rare in training with `RARE_LABEL` in the train and test sets."""
    return features.pool_rare_categories(
        spark, read_table(spark, data_dir, "responses"), rarity=rarity
    )


_IS_RARE = """count(*) FILTER (split = 'train') OVER (PARTITION BY coalesce({0}, 'MISSING'))
    < greatest(50, count(*) FILTER (split = 'train') OVER () / 200)"""
_POOLED = f"if({_IS_RARE}, 'RARE', coalesce({{0}}, 'MISSING')) AS {{0}}"
GROUP_RARE_CATEGORIES_SQL = f"""
    SELECT row_no, split, {", ".join(map(_POOLED.format, MODEL_FEATURES))},
        {" + ".join(map(f"({_IS_RARE})::INT".format, MODEL_FEATURES))} AS n_grouped
    FROM {SPLIT}"""


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the model features of the train and test sets using out-of-fold mean responses."""
    return features.encode_by_target(spark, read_table(spark, data_dir, "responses"))


_DONORS = "FROM folded donor WHERE donor.split = 'train' AND donor.fold IS DISTINCT FROM own.fold"
_DONORS_MEAN = f"""coalesce(
    (SELECT if(count(ln_ic50) >= 50, avg(ln_ic50), NULL) {_DONORS}
        AND coalesce(donor.{{0}}, 'UNKNOWN') = coalesce(own.{{0}}, 'UNKNOWN')),
    (SELECT avg(ln_ic50) {_DONORS})) AS {{0}}_te"""
TARGET_ENCODE_SQL = f"""
    WITH folded AS MATERIALIZED (SELECT *, if(split = 'train', (row_no % 5 + 5) % 5, NULL)::INT AS fold FROM {SPLIT})
    SELECT row_no, split, fold, {", ".join(map(_DONORS_MEAN.format, MODEL_FEATURES))} FROM folded own"""
