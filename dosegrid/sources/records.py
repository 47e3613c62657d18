"""Casts records of text fields to typed rows, independent of the source file format.

A reader first produces *documents*: one row per file with its `header`, plus a `status` and `reason`
that are null unless the file is unusable. It then explodes them into records: one file-level marker
row with null `fields`, and one row per record after the header. This way every file appears in the
output, even if it is empty or corrupt.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dosegrid.functions.numbers import parse_double, parse_whole_number
from dosegrid.functions.sql import (
    with_columns,
    with_columns_once,
    literal,
    join_literals,
    project,
)
from dosegrid.sources.layouts import NULL_TOKENS, Layout

# Record-level statuses.
GOOD = "good"
BAD = "bad"

# File-level statuses.
READABLE = "readable"
UNREADABLE = "unreadable"
NO_CSV = "no_csv"
NO_SHEET = "no_sheet"
REJECTED = "refused"

# Replaces duplicate header names with null, since only the first occurrence is used.
DEDUPLICATED_HEADER_EXPR = "transform(header, (name, at) -> IF(array_position(header, name) = at + 1, name, NULL))"

_PARSERS = {"bigint": parse_whole_number, "double": parse_double}
_TYPE_DESCRIPTIONS = {"bigint": "whole number", "double": "finite number"}
_WORKING_COLUMNS = ("status", "reason", "fields", "_positions", "_width")


def text_or_null(field_expr: str) -> str:
    """Return a SQL expression that maps empty fields and null tokens to null. Whitespace is not trimmed."""
    return f"IF({field_expr} IN ({join_literals(NULL_TOKENS)}), NULL, {field_expr})"


def reject_files(documents: DataFrame, status: str, reason_expr: str) -> DataFrame:
    """Set `status` on files where `reason_expr` is not null, preserving any earlier status and reason."""
    return with_columns(
        documents,
        status=f"coalesce(status, IF({reason_expr} IS NULL, NULL, {literal(status)}))",
        reason=f"coalesce(reason, {reason_expr})",
    )


def reject_files_missing_columns(
    documents: DataFrame, layout: Layout, columns: Sequence[str]
) -> DataFrame:
    """Reject files whose header is missing any of `columns`, listing the missing headers in the reason."""
    required_headers = join_literals(layout.headers[column] for column in columns)
    missing_headers = (
        f"nullif(array_join(array_except(array({required_headers}), header), ', '), '')"
    )
    return reject_files(
        documents, REJECTED, f"concat('the header lacks ', {missing_headers})"
    )


def locate_columns(documents: DataFrame, layout: Layout) -> DataFrame:
    """Replace each header with the positions of the layout's columns, so they are resolved once per file."""
    headers = (literal(layout.headers[column]) for column in layout.columns)
    positions = ", ".join(
        f"int(array_position(header, {header})) - 1" for header in headers
    )
    return with_columns(
        documents, _positions=f"array({positions})", _width="array_size(header)"
    ).drop("header")


def cast_records(
    records: DataFrame, layout: Layout, refuse_long_records: bool
) -> DataFrame:
    """Cast records to the layout's column types and set their `status`. Requires `locate_columns` upstream.

    An invalid record also gets a `reason` and retains its raw `fields`, so that it can be repaired.
    """
    extracted_df = with_columns_once(
        records,
        _texts=f"transform(_positions, at -> {text_or_null('get(fields, at)')})",
    )
    text_exprs = {
        column: f"_texts[{index}]" for index, column in enumerate(layout.columns)
    }

    # One transform per type keeps the generated code small enough for the JVM to compile, for any layout.
    parse_exprs, value_exprs = {}, dict(text_exprs)
    error_checks = (
        {"array_size(fields) > _width": "more fields than the header"}
        if refuse_long_records
        else {}
    )
    for data_type, parse in _PARSERS.items():
        columns = [
            column for column in layout.columns if layout.types[column] == data_type
        ]
        if columns:
            parse_exprs[f"_{data_type}s"] = (
                f"transform(array({', '.join(map(text_exprs.get, columns))}), text -> {parse('text')})"
            )
        for index, column in enumerate(columns):
            value_exprs[column] = f"_{data_type}s[{index}]"
            error_checks[
                f"{value_exprs[column]} IS NULL AND {text_exprs[column]} IS NOT NULL"
            ] = f"{column} is no {_TYPE_DESCRIPTIONS[data_type]}"
    error_cases = "".join(
        f"IF({condition}, {literal(message)}, NULL), "
        for condition, message in error_checks.items()
    )
    return project(
        with_columns(
            with_columns_once(extracted_df, **parse_exprs),
            _fault=f"coalesce({error_cases}string(NULL))",
        ),
        *(column for column in records.columns if column not in _WORKING_COLUMNS),
        **value_exprs,
        status=f"IF(fields IS NULL, coalesce(status, '{READABLE}'), IF(_fault IS NULL, '{GOOD}', '{BAD}'))",
        reason="coalesce(reason, _fault)",
        fields="IF(_fault IS NULL, NULL, fields)",
    )


def good_records(records: DataFrame) -> DataFrame:
    """Return the valid typed records, without the error-reporting columns."""
    return records.filter(f"status = '{GOOD}'").drop("status", "reason", "fields")
