"""Missing-value analysis: per column, per group, per pattern, and across two tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dosegrid.functions.missing import is_missing
from dosegrid.functions.numbers import percent, round_half_even
from dosegrid.functions.sql import (
    aggregate,
    with_columns,
    literal,
    join_literals,
    project,
    quote,
    quote_all,
)
from dosegrid.functions.statistics import indicator_correlation
from dosegrid.operators.filters import drop_missing
from dosegrid.operators.joins import Suffixes, suffix_overlapping_columns
from dosegrid.plans.joins import lookup_join
from dosegrid.plans.sized import materialize

_BITS_PER_MASK = 63


def null_counts(
    frame: DataFrame,
    keys: Sequence[str] = (),
    placeholder: str | None = None,
    **aggregates: str,
) -> DataFrame:
    """Count missing values per group and non-key column in a single scan. Supports streaming DataFrames.

    Returns `n_rows`, `n_present`, `n_missing`, their percentages, and `n_placeholder`, the number of
    non-missing values equal to `placeholder`. Null keys form their own group. Additional per-group
    `aggregates` are computed in the same scan.
    """
    fields = [field for field in frame.schema if field.name not in keys]
    count_exprs, stack_args = {}, []
    for index, field in enumerate(fields):
        is_placeholder = f"string({quote(field.name)}) = {literal(placeholder)}"
        count_exprs[f"_missing_{index}"] = f"count_if({is_missing(field)})"
        count_exprs[f"_placeholder_{index}"] = (
            "0L" if placeholder is None else f"count_if({is_placeholder})"
        )
        stack_args.append(
            f"{literal(field.name)}, {index + 1}, _missing_{index}, _placeholder_{index}"
        )
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, column_no, n_missing, n_placeholder)"
    counts_df = aggregate(frame, keys, n_rows="count(*)", **count_exprs, **aggregates)
    return with_columns(
        counts_df.selectExpr(*quote_all([*keys, *aggregates]), "n_rows", stack_expr),
        n_present="n_rows - n_missing",
        missing_pct=percent("n_missing", "n_rows"),
        coverage_pct=percent("n_rows - n_missing", "n_rows"),
    )


def missing_summary(frame: DataFrame) -> DataFrame:
    """Rank columns with missing values by descending missing count, with percentages rounded to two decimals."""
    return summarize_null_counts(null_counts(frame))


def summarize_null_counts(counts_df: DataFrame) -> DataFrame:
    """Build the `missing_summary` from a table's precomputed `null_counts`."""
    return project(
        counts_df.filter("n_missing > 0"),
        "column_name",
        missing_count="n_missing",
        missing_pct=round_half_even("missing_pct", 2),
        rank_no="bigint(row_number() OVER (PARTITION BY n_rows ORDER BY n_missing DESC, column_name))",
        columns_with_missing="count(*) OVER (PARTITION BY n_rows)",
    )


def missing_patterns(frame: DataFrame) -> DataFrame:
    """Count the rows for each combination of missing columns."""
    patterns = materialize(_count_patterns(frame, []), total="sum(n_rows)")
    return project(
        patterns.frame,
        pattern="array_join(gaps, ',')",
        n_columns="array_size(gaps)",
        n_rows="n_rows",
        pct=percent("n_rows", literal(patterns.observed["total"] or 0)),
    )


def missingness_correlation(
    left: DataFrame, right: DataFrame, key: str, suffixes: Suffixes
) -> DataFrame:
    """Compute pairwise Pearson correlations of missing-value indicators over an inner join on `key`.

    The row-level join is never built. Each side is pre-aggregated to a count per join key and missingness
    pattern, and each pair of patterns is weighted by the product of their counts, so duplicate keys
    add no join fan-out.
    """
    left, right = (
        drop_missing(side, [key])
        for side in suffix_overlapping_columns(left, right, [key], suffixes)
    )
    right_patterns_df = project(
        _count_patterns(right, [key]), key, _their_gaps="gaps", _their_rows="n_rows"
    )
    joined_df = lookup_join(
        _count_patterns(left, [key]), materialize(right_patterns_df), [key], "inner"
    )
    patterns_df = aggregate(
        with_columns(joined_df, gaps="concat(gaps, _their_gaps)"),
        ["gaps"],
        n_rows="sum(n_rows * _their_rows)",
    )
    return _correlate_patterns(
        patterns_df,
        [column for column in left.columns + right.columns if column != key],
    )


def _count_patterns(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows per key and list of missing columns (`gaps`), grouping on bitmasks and decoding them afterwards."""
    masks: dict[str, list[str]] = {}
    name_exprs = []
    for index, field in enumerate(
        field for field in frame.schema if field.name not in keys
    ):
        mask, bit = (
            f"_mask_{index // _BITS_PER_MASK}",
            f"{1 << index % _BITS_PER_MASK}L",
        )
        masks.setdefault(mask, []).append(f"IF({is_missing(field)}, {bit}, 0L)")
        name_exprs.append(f"IF(({mask} & {bit}) = 0, NULL, {literal(field.name)})")
    masks_df = project(
        frame, *keys, **{mask: " | ".join(bits) for mask, bits in masks.items()}
    )
    counts_df = aggregate(masks_df, [*keys, *masks], n_rows="count(*)")
    return project(
        counts_df,
        *keys,
        "n_rows",
        gaps=f"array_compact(array({', '.join(name_exprs)}))",
    )


def _correlate_patterns(patterns_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the full correlation matrix from missingness pattern counts.

    A null sentinel is appended to every pattern: paired with a column it gives that column's missing
    count, and paired with itself the total row count. A zero-weight pattern containing all columns
    ensures that every pair appears in the result.
    """
    all_columns_expr = f"array({join_literals(columns)})"
    zero_weight_df = project(
        patterns_df.sparkSession.range(0, 1, 1, 1), gaps=all_columns_expr, n_rows="0L"
    )
    with_sentinel_df = with_columns(
        patterns_df.unionByName(zero_weight_df),
        gaps="concat(gaps, array(string(NULL)))",
    )
    pairs_df = with_columns(
        with_columns(with_sentinel_df, column_a="explode(gaps)"),
        column_b="explode(gaps)",
    )
    counts_df = aggregate(pairs_df, ["column_a", "column_b"], n_both="sum(n_rows)")
    row_marginals_df = with_columns(
        counts_df,
        _n_a="max(IF(column_b IS NULL, n_both, NULL)) OVER (PARTITION BY column_a)",
    )
    marginals_df = with_columns(
        row_marginals_df,
        _n_b="max(IF(column_a IS NULL, n_both, NULL)) OVER (PARTITION BY column_b)",
        n_rows="max(IF(column_a IS NULL, _n_a, NULL)) OVER (PARTITION BY column_b)",
    )
    matrix_df = marginals_df.filter("column_a IS NOT NULL AND column_b IS NOT NULL")
    correlation = indicator_correlation("n_rows", "_n_a", "_n_b", "n_both")
    return project(
        matrix_df, "column_a", "column_b", "n_rows", "n_both", correlation=correlation
    )
