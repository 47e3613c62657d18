"""Merging, annotating and comparing tables whose keys may be null, repeated or hot."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from dosegrid.functions.missing import to_double_or_null
from dosegrid.functions.sql import (
    aggregate,
    with_columns,
    literal,
    join_identifiers,
    project,
    quote,
)
from dosegrid.operators.columns import rename_columns, require_columns
from dosegrid.operators.values import null_indicators
from dosegrid.plans.joins import lookup_join, salted_join
from dosegrid.plans.sized import materialize

Suffixes = tuple[str, str]


def suffix_overlapping_columns(
    left: DataFrame, right: DataFrame, keys: Sequence[str], suffixes: Suffixes
) -> tuple[DataFrame, DataFrame]:
    """Check that both tables have `keys`, and give every other name they share its side's suffix."""
    require_columns(left, keys, "the left table")
    require_columns(right, keys, "the right table")
    shared = (set(left.columns) & set(right.columns)) - set(keys)
    return (
        rename_columns(left, {column: column + suffixes[0] for column in shared}),
        rename_columns(right, {column: column + suffixes[1] for column in shared}),
    )


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    suffixes: Suffixes,
    nulls_match: bool = True,
) -> DataFrame:
    """Inner join keeping every column of both sides. The keys come first and repeated keys multiply.

    By default a null key matches a null key, as it does in pandas.
    """
    joined = salted_join(
        *suffix_overlapping_columns(left, right, keys, suffixes),
        keys,
        nulls_match=nulls_match,
    )
    return project(
        joined, *keys, *(column for column in joined.columns if column not in keys)
    )


def join_null_indicators(
    left: DataFrame,
    right: DataFrame,
    key: str,
    suffixes: Suffixes,
    right_key: str | None = None,
    row_keys: Sequence[str] = (),
) -> DataFrame:
    """For each pair of rows with the same `key`, which cells of either are missing.

    The left table's `row_keys` are kept as they are, so that a flag can be traced to its row.
    """
    left, right = suffix_overlapping_columns(
        left, rename_columns(right, {right_key or key: key}), [key], suffixes
    )
    return salted_join(
        null_indicators(left, [*row_keys, key]), null_indicators(right, [key]), [key]
    )


def align_aggregates(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Line up tables that have one row per key. A key that a table lacks gets nulls there."""
    return reduce(lambda left, right: left.join(right, list(keys), "full"), tables)


def latest_per_key(
    frame: DataFrame, keys: Sequence[str], version: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """For each key the row with the greatest `version`. Columns named in `aggregates` sum up all its rows instead.

    Being an aggregate and not a window, this shrinks a hot key before the shuffle.
    """
    carried = [
        column
        for column in frame.columns
        if column not in keys and column not in aggregates
    ]
    latest = f"max_by(struct({join_identifiers(carried)}), struct({join_identifiers(version)}))"
    chosen = (
        f"_latest.{quote(column)}" if column in carried else quote(column)
        for column in frame.columns
    )
    return aggregate(frame, keys, _latest=latest, **aggregates).selectExpr(*chosen)


def upsert(
    stored: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
    /,
    **aggregates: str,
) -> DataFrame:
    """`latest_per_key` of a table that has one row per key together with changes to it.

    As long as the changed keys can be broadcast, only the stored rows that they touch are shuffled.
    """
    winners = materialize(latest_per_key(changes, keys, version, **aggregates))
    marked = lookup_join(
        stored, winners.subset(lambda df: project(df, *keys, _touched="true")), keys
    )
    contenders = (
        marked.where("_touched")
        .drop("_touched")
        .unionByName(winners.frame, allowMissingColumns=True)
    )
    untouched = marked.where("_touched IS NULL").drop("_touched")
    return latest_per_key(contenders, keys, version, **aggregates).unionByName(
        untouched, allowMissingColumns=True
    )


def decode_labels(
    frame: DataFrame, column: str, labels: DataFrame, output: str
) -> DataFrame:
    """Add the label of each row's code, or the code itself where there is none.

    `labels` has two columns, a unique code and its label.
    """
    labelled = lookup_join(frame, materialize(labels.toDF(column, "_label")), [column])
    return with_columns(
        labelled, **{output: f"coalesce(_label, {quote(column)})"}
    ).drop("_label")


def enrich_with_dimension(
    frame: DataFrame,
    dimension: DataFrame,
    key: str,
    columns: Sequence[str],
    found: str,
    default: str | None = None,
) -> DataFrame:
    """Add a dimension's `columns` and a `found` flag without adding or dropping rows.

    A key that is listed several times gives each column's smallest value, an absent one `default`.
    """
    smallest = {column: f"min({quote(column)})" for column in columns}
    entries = aggregate(
        dimension.where(f"{quote(key)} IS NOT NULL"), [key], **smallest, _found="true"
    )
    joined = lookup_join(frame, materialize(entries), [key])
    values = {
        column: f"IF(_found, {quote(column)}, {literal(default)})" for column in columns
    }
    return project(joined, *frame.columns, **values, **{found: "_found IS NOT NULL"})


def compare_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """For each key of either table, nulls included: its rows on each side and the gap between its mean values.

    This predicts what a join would lose or multiply without running one.
    """
    sides = [
        project(
            table, *keys, _is_left=literal(is_left), _value=to_double_or_null(value)
        )
        for table, is_left in ((left, True), (right, False))
    ]
    return aggregate(
        sides[0].unionByName(sides[1]),
        keys,
        left_rows="count_if(_is_left)",
        right_rows="count_if(NOT _is_left)",
        gap="abs(avg(IF(_is_left, _value, NULL)) - avg(IF(_is_left, NULL, _value)))",
    )
