"""Tests for column selection, casting, filtering, joins and data quality checks against hand-computed results."""

import logging
import math

import pytest
from pyspark.errors import PySparkException

from dosegrid import screen
from dosegrid.operators import (
    categories,
    columns,
    filters,
    joins,
    missingness,
    ordering,
    profile,
    quality,
    values,
)
from tests.comparison import assert_same_rows, collect_rows

EDGE_CASE_COLUMN_NAMES = ["Status (MSI)", "a.b", "back`tick", "select"]


@pytest.fixture
def oddly_named(table):
    return table(
        "a string, b double, c string, d int",
        [("b", 1.0, None, 1), ("B", math.nan, "x", 1)],
    ).toDF(*EDGE_CASE_COLUMN_NAMES)


def test_operators_handle_special_column_names(oddly_named):
    assert_same_rows(
        profile.cardinality(oddly_named),
        zip(EDGE_CASE_COLUMN_NAMES, (2, 1, 1, 2), (2, 1, 1, 1), strict=True),
    )
    assert_same_rows(
        missingness.missing_patterns(oddly_named),
        [("a.b", 1, 1, 50.0), ("back`tick", 1, 1, 50.0)],
    )
    top_values = categories.most_frequent(oddly_named, {"Status (MSI)": 2, "a.b": 5})
    assert top_values == {"Status (MSI)": ["B", "b"], "a.b": ["1.0"]}
    assert profile.describe_columns(oddly_named, ["a.b"]).first().median == 1.0
    assert (
        joins.join_with_suffixes(
            oddly_named, oddly_named, ["back`tick"], ("", " 2")
        ).count()
        == 2
    )


def test_missing_columns_raise_warn_or_are_ignored(oddly_named, caplog):
    with pytest.raises(KeyError, match="lines lacks nope; its columns are Status"):
        columns.existing_columns(oddly_named, ["nope"], table="lines")
    with caplog.at_level(logging.WARNING):
        assert columns.existing_columns(
            oddly_named, ["select", "gone", "a.b"], "ignore"
        ) == ["select", "a.b"]
        assert not caplog.records
        assert columns.existing_columns(oddly_named, ["gone"], "warn") == []
    assert "gone" in caplog.text


def test_selects_columns_by_type_and_name(table):
    df = table("n int, d decimal(4, 1), s string, b boolean, day date", [])
    assert (columns.numeric_columns(df), columns.categorical_columns(df)) == (
        ["n", "d"],
        ["s"],
    )
    assert columns.select_features_target(df, "d", keys=["s"]).columns == [
        "s",
        "n",
        "b",
        "day",
        "d",
    ]
    assert (
        columns.resolve_column(df, "s", "n"),
        columns.resolve_column(df, "x", "n"),
    ) == ("s", "n")


def test_rename_columns_supports_swaps_and_positional_names(table):
    df = table("a int, b int", [])
    assert columns.rename_columns(df, {"a": "b", "b": "a"}).columns == ["b", "a"]
    assert columns.rename_columns(df, ["x", "y"]).columns == ["x", "y"]


def test_empty_union_preserves_schema(spark):
    empty_df = columns.union_tables(spark, [], "a int, b string")
    assert (empty_df.dtypes, empty_df.count()) == ([("a", "int"), ("b", "string")], 0)


@pytest.mark.parametrize(
    ("kind", "whole", "fraction"), [("double", 7.0, 1.5), ("string", "7.0", "1.5")]
)
def test_cast_to_bigint_does_not_truncate_ids(table, kind, whole, fraction):
    assert collect_rows(
        values.cast_to_bigint(table(f"id {kind}", [(whole,), (None,)]), ["id"])
    ) == [(7,), (None,)]
    invalid_df = table(f"id {kind}", [(fraction,)])
    assert collect_rows(values.cast_to_bigint(invalid_df, ["id"], strict=False)) == [
        (None,)
    ]
    with pytest.raises(PySparkException, match="id is no whole number: 1.5"):
        values.cast_to_bigint(invalid_df, ["id"]).collect()


def test_null_is_not_a_placeholder_by_default(table):
    rows = [("x", "UNKNOWN", "UNKNOWN"), ("x", "UNKNOWN", None), ("x", None, None)]
    df = table("tcga_desc string, a string, b string", rows)
    assert filters.drop_placeholder_rows(df, ["a", "b"], "UNKNOWN").count() == 2
    assert quality.apply_rules(df, screen.cleaning_rules(["a", "b"])).count() == 2
    assert (
        quality.apply_rules(
            df, screen.cleaning_rules(["a", "b"], null_is_unknown=True)
        ).count()
        == 0
    )


def test_audit_attributes_dropped_row_to_first_matching_rule(table):
    conditions = {
        "small": "x < 3",
        "odd or null": "x % 2 = 1 OR x IS NULL",
        "rest": "true",
    }
    rules = [
        quality.Rule(name, drop_condition)
        for name, drop_condition in conditions.items()
    ]
    audit_df = quality.audit_rules(table("x int", [(1,), (3,), (5,), (None,)]), rules)
    expected = [
        (1, "small", 4, 1, 3, 25.0),
        (2, "odd or null", 3, 3, 0, 100.0),
        (3, "rest", 0, 0, 0, None),
    ]
    assert collect_rows(audit_df) == expected


def test_missing_required_value_raises_with_table_and_column_name(table):
    with pytest.raises(
        quality.DataQualityError, match=r"fits\.y is missing in 1 of 2 rows"
    ):
        quality.require_complete(table("y double", [(1.0,), (math.nan,)]), "y", "fits")


@pytest.mark.parametrize(
    ("direction", "first"), [("asc", [1.0, 2.0]), ("desc", [2.0, 1.0])]
)
def test_missing_values_sort_last_in_both_directions(table, direction, first):
    df = table("y double", [(None,), (2.0,), (math.nan,), (1.0,)])
    assert [y for (y,) in collect_rows(ordering.sort_rows(df, {"y": direction}))][
        :2
    ] == first
    assert [
        y for (y,) in collect_rows(ordering.head_rows(df, {"y": direction}, 2))
    ] == first


def test_join_is_null_safe_by_default(table):
    df = table("k bigint, v int", [(1, 1), (1, 2), (None, 3)])
    joined_df = joins.join_with_suffixes(df, df, ["k"], ("_l", "_r"))
    assert (joined_df.columns, joined_df.count()) == (["k", "v_l", "v_r"], 5)
    assert (
        joins.join_with_suffixes(df, df, ["k"], ("_l", "_r"), nulls_match=False).count()
        == 4
    )


def test_missing_join_key_error_identifies_join_side(table):
    with pytest.raises(KeyError, match="the right table lacks k"):
        joins.join_with_suffixes(
            table("k int", []), table("v int", []), ["k"], ("_l", "_r")
        )


def test_null_indicators_are_joined_on_original_key_values(table):
    left_df = table("id bigint, a int", [(1, None), (2, 5)])
    right_df = table("`line id` bigint, a int", [(1, 4), (3, None)])
    joined_df = joins.join_null_indicators(
        left_df, right_df, "id", ("_l", "_r"), right_key="line id"
    )
    assert collect_rows(joined_df) == [(1, True, False)]


def test_cancer_name_lookup_uses_last_label_and_falls_back_to_code(table, either_plan):
    lookup_rows = [(2, "a", "A2"), (1, "a", "A1"), (3, "b", "B"), (4, "b", None)]
    lookup_df = table("row_no bigint, code string, full_name string", lookup_rows)
    decoded_df = screen.with_cancer_names(
        table("tcga_desc string", [("a",), ("b",), ("c",), (None,)]), lookup_df
    )
    assert_same_rows(decoded_df, [("a", "A2"), ("b", "b"), ("c", "c"), (None, None)])


def test_missingness_correlation_is_one_for_matching_and_null_for_constant_indicators(
    table,
):
    left_df = table(
        "k int, a int, c int",
        [(1, None, 0), (2, None, 0), (3, 1, 0), (4, 1, 0), (None, None, None)],
    )
    right_df = table(
        "k int, b int", [(1, None), (2, None), (3, 1), (4, 1), (None, None)]
    )
    matrix = {
        row[:2]: row[2:]
        for row in collect_rows(
            missingness.missingness_correlation(left_df, right_df, "k", ("", "2"))
        )
    }
    assert len(matrix) == 9
    assert matrix["a", "b"] == matrix["b", "a"] == (4, 2, 1.0)
    assert matrix["a", "c"] == (4, 0, None)


def test_missing_patterns_span_multiple_bitmasks(spark):
    wide_df = spark.range(2).selectExpr(
        *(f"IF(id = 0 AND {n} IN (0, 62, 63, 69), NULL, 1) AS c{n}" for n in range(70))
    )
    assert_same_rows(
        missingness.missing_patterns(wide_df),
        [("", 0, 1, 50.0), ("c0,c62,c63,c69", 4, 1, 50.0)],
    )
