"""Cleaning job that converts the wide table into a label-encoded table ready for modelling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dosegrid.functions.missing import all_present
from dosegrid.functions.sql import project
from dosegrid.operators.columns import existing_columns, require_columns
from dosegrid.operators.encoding import ENCODED_SUFFIX, Codebook
from dosegrid.operators.quality import (
    apply_rules,
    audit_rules,
    passes_rules_expr,
    range_aggregates,
    require_no_missing,
)
from dosegrid.plans.parallel import run_concurrently
from dosegrid.plans.scratch import checkpoint
from dosegrid.screen import (
    CANCER_TYPE,
    DRUG_FEATURES,
    CELL_LINE_FEATURES,
    MODEL_FEATURES,
    ROW_KEY,
    TARGET,
    UNKNOWN,
    cleaning_rules,
)
from dosegrid.sources.files import Source
from dosegrid.sources.layouts import ColumnOverrides
from dosegrid.sources.outputs import new_run
from dosegrid.sources.tables import load_table


def clean_and_encode(
    spark: SparkSession,
    responses: Source,
    output: str | None = None,
    features: Sequence[str] = MODEL_FEATURES,
    target: str = TARGET,
    stratum: str = CANCER_TYPE,
    own: ColumnOverrides = ColumnOverrides(),
) -> DataFrame:
    """Drop invalid rows with an audit trail, validate the target, encode the features and write the model table.

    `stratum` is the cancer type column. Features missing from the input are skipped with a warning. If a
    retained row has no `target`, the job fails before writing any output. The input is scanned three
    times: for the audit and validation, to fit the codebook, and to write the model table.
    """
    wide_df = load_table(spark, responses, "responses", own)
    require_columns(wide_df, [ROW_KEY, stratum, target], "responses")
    available_features = existing_columns(wide_df, features, "warn", "responses")
    rules = cleaning_rules(
        existing_columns(wide_df, CELL_LINE_FEATURES, "ignore"), stratum=stratum
    )
    clean_df = apply_rules(wide_df, rules)
    coverage_columns = {
        f"_present_{name}": name
        for name in existing_columns(wide_df, DRUG_FEATURES, "ignore")
    }
    coverage_aggs = {
        alias: f"count_if({all_present(wide_df, [name])})"
        for alias, name in coverage_columns.items()
    }
    target_aggs = range_aggregates(target, among=passes_rules_expr(rules))
    audit_df, codebook = run_concurrently(
        spark,
        lambda: checkpoint(audit_rules(wide_df, rules, **coverage_aggs, **target_aggs)),
        lambda: Codebook.fit(clean_df, available_features, UNKNOWN),
    )
    metrics = audit_df.filter("step_no = 1").first()
    target_stats = require_no_missing(
        {name: metrics[name] for name in target_aggs}, f"responses.{target}"
    )
    encoded_columns = [feature + ENCODED_SUFFIX for feature in available_features]

    with new_run(spark, output) as run:
        coverage = {
            name: _compute_coverage(metrics[alias], metrics.rows_in)
            for alias, name in coverage_columns.items()
        }
        skipped_features = [
            feature for feature in features if feature not in available_features
        ]
        run.report(
            coverage=coverage, target=target_stats, skipped_features=skipped_features
        )
        model_df, *_ = run_concurrently(
            spark,
            lambda: run.write(
                "model_table",
                project(codebook.encode(clean_df), ROW_KEY, *encoded_columns, target),
            ),
            lambda: run.write("audit", audit_df.drop(*coverage_aggs, *target_aggs)),
            lambda: run.write("encoding_summary", codebook.summary()),
            lambda: codebook.save(run),
        )
        return model_df


def _compute_coverage(n_present: int, n_rows: int) -> dict[str, float | None]:
    return {
        "n_present": n_present,
        "coverage_pct": 100 * n_present / n_rows if n_rows else None,
    }
