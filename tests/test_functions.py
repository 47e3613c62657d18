"""Check scalar SQL expressions against hand-computed values."""

import math

import pytest

from dosegrid.functions.numbers import (
    parse_double,
    parse_integer,
    parse_whole_number,
    round_half_even,
)
from dosegrid.functions.sql import with_columns_once, literal, project
from dosegrid.functions.statistics import f_upper_tail, indicator_correlation
from tests.comparison import get_physical_plan, collect_rows


def test_literals_round_trip_through_sql(spark):
    values = ["it's", "back\\slash", "${spark.app.name}", "line\nbreak", "\U0001f9ec"]
    values += [0.1 + 0.2, -1e-320, -7, True, None]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_round_half_even_rounds_the_scaled_double(table):
    rounded_df = project(
        table("x double", [(0.125,), (2.675,), (1.015,), (-0.125,)]),
        x=round_half_even("x", 2),
    )
    assert collect_rows(rounded_df) == [(0.12,), (2.68,), (1.01,), (-0.12,)]


def test_number_parsers_accept_only_decimal_notation(table):
    cases = [
        ("12", 12, 12, 12.0),
        ("+007", 7, 7, 7.0),
        ("-7.00", None, -7, -7.0),
        ("7.", None, 7, 7.0),
        (".5e1", None, 5, 5.0),
        ("6.0000003E7", None, 60000003, 60000003.0),
        ("1200e-2", None, 12, 12.0),
        ("1200e-3", None, None, 1.2),
        ("0e999", None, 0, 0.0),
        ("1e-999", None, None, 0.0),
        ("9007199254740993.0", None, 9007199254740993, 9007199254740992.0),
        ("1." + "0" * 50 + "1", None, None, 1.0),
        ("-9223372036854775808", -(2**63), -(2**63), -(2.0**63)),
        ("9223372036854775808", None, None, 2.0**63),
        ("1e30", None, None, 1e30),
    ]
    invalid_inputs = [
        "1e999",
        "9" * 400,
        "Infinity",
        "1d",
        "0x10",
        " 1",
        "1\n",
        "1,5",
        "٣",
        ".",
        "-",
        "e5",
        "",
        None,
    ]
    cases += [(text, None, None, None) for text in invalid_inputs]
    input_df = table("text string", [case[:1] for case in cases])
    parsed_df = project(
        input_df,
        "text",
        a=parse_integer("text"),
        b=parse_whole_number("text"),
        c=parse_double("text"),
    )
    assert collect_rows(parsed_df) == cases


@pytest.mark.parametrize(
    ("f_stat", "df_within"),
    [(13.0, 6), (0.3, 40), (400.0, 5000), (3.0, 10**9), (0.0, 9)],
)
def test_f_upper_tail_matches_closed_form_for_three_groups(spark, f_stat, df_within):
    expected = math.exp(-df_within / 2 * math.log1p(2 * f_stat / df_within))
    actual = (
        spark.range(1)
        .selectExpr(f_upper_tail(literal(f_stat), "2", str(df_within)))
        .first()[0]
    )
    assert actual == pytest.approx(expected, rel=1e-6, abs=0)


def test_f_upper_tail_handles_extreme_and_null_inputs(table):
    p_values_df = project(
        table("f double", [(math.inf,), (1e6,), (None,)]),
        p=f_upper_tail("f", "2", "500"),
    )
    assert collect_rows(p_values_df) == [(0.0,), (0.0,), (None,)]


def test_indicator_correlation_does_not_overflow_on_large_counts(spark):
    half, total = "2000000000000L", "4000000000000L"
    identical_corr = indicator_correlation(total, half, half, half)
    constant_corr = indicator_correlation(total, "0", half, "0")
    result_df = spark.range(1).selectExpr(identical_corr, constant_corr)
    assert collect_rows(result_df.toDF("same", "constant")) == [(1.0, None)]


def test_filter_does_not_duplicate_expensive_expression(spark):
    hashed_df = with_columns_once(spark.range(5), digest="md5(string(id))").filter(
        "digest > 'a' AND digest < 'd'"
    )
    assert get_physical_plan(hashed_df).count("md5(") == 1
