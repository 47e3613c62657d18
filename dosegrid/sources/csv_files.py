"""Parses delivered CSV files with per-file headers, using only built-in Spark functions.

Spark's CSV source assumes one header for all files, cannot number a file's records and cannot
read text stored in a table or an archive. Delivered files need all three capabilities.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dosegrid.functions.numbers import parse_double, parse_integer
from dosegrid.functions.sql import (
    aggregate,
    with_columns,
    with_columns_once,
    make_unique_names,
    literal,
    project,
    quote_all,
)
from dosegrid.plans.parallel import repartition_across_cores
from dosegrid.sources.files import NOT_OPENED_REASON, read_with_adaptive_rebalance
from dosegrid.sources.layouts import Layout, ColumnOverrides
from dosegrid.sources.records import (
    UNREADABLE,
    DEDUPLICATED_HEADER_EXPR,
    locate_columns,
    reject_files,
    text_or_null,
    cast_records,
)

# A quote opens quoted text only at the start of a field. All quantifiers are possessive, so matching
# takes linear time and constant stack space, regardless of field length.
_QUOTED_TEXT = '(?:[^"]++|"")*+'
RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n])"{_QUOTED_TEXT}"?+|"|\r(?=[^\n]))++'
CLOSED_RECORD_PATTERN = rf'(?:[^"]++|(?<![^,])"{_QUOTED_TEXT}"|(?<=[^,])")*+'
_FIELD_AND_COMMA = literal(f'((?:"{_QUOTED_TEXT}")?+[^,]*+),')
_QUOTED_FIELD = literal(rf'\A"({_QUOTED_TEXT})"')

_RECORDS_PER_BLOCK = 500
_MAX_INFERRED_COLUMNS = 5000
_STRIP_BOM_EXPR = (
    "IF(startswith(file_bytes, X'EFBBBF'), substring(file_bytes, 4), file_bytes)"
)


def read_csv_files(files: DataFrame, layout: Layout) -> DataFrame:
    """Read CSV files into typed records, with `record_no` starting at 1 after each header."""
    return read_with_adaptive_rebalance(
        files,
        lambda subset, rebalance: read_documents(
            open_csv_files(subset), layout, rebalance
        ),
    )


def open_csv_files(files: DataFrame) -> DataFrame:
    """Parse each CSV file into one document row."""
    default_columns = {
        "status": "string(NULL)",
        "reason": "string(NULL)",
        "records_before": "0L",
    }
    contents = project(files, "file_id", "file_name", "file_bytes", **default_columns)
    return parse_csv_documents(
        reject_files(
            contents,
            UNREADABLE,
            f"IF(file_bytes IS NULL, {literal(NOT_OPENED_REASON)}, NULL)",
        )
    )


def parse_csv_documents(contents: DataFrame) -> DataFrame:
    """Replace `file_bytes` with the parsed `header` and a `lines` array that has one element per record.

    A file may be split into several parts. Each repeats the header and gives its record offset in `records_before`.
    """
    text_expr = f"try_validate_utf8(string({_STRIP_BOM_EXPR}))"
    documents = with_columns_once(
        contents, lines=f"regexp_extract_all({text_expr}, {literal(RECORD_PATTERN)}, 0)"
    ).drop("file_bytes")
    reason_expr = f"""CASE
        WHEN lines IS NULL THEN 'the text is not UTF-8'
        WHEN array_size(lines) = 0 THEN 'there is no header'
        WHEN {ends_inside_quotes("element_at(lines, -1)")} THEN 'the text ends inside quotes'
    END"""
    validated_df = reject_files(documents, UNREADABLE, reason_expr)
    return with_columns_once(
        validated_df, header=f"IF(status IS NULL, {split_fields('lines[0]')}, NULL)"
    )


def ends_inside_quotes(line: str) -> str:
    """Build a SQL predicate for whether `line`, which must start a record, ends inside a quoted field."""
    closed_pattern = literal(rf"\A{CLOSED_RECORD_PATTERN}\z")
    return f"""(contains({line}, '"') AND {line} NOT RLIKE {closed_pattern})"""


def read_documents(documents: DataFrame, layout: Layout, rebalance: bool) -> DataFrame:
    """Parse CSV documents into typed records. With `rebalance`, even a single file is processed by many tasks."""
    return cast_records(
        parse_raw_records(locate_columns(documents, layout), rebalance),
        layout,
        refuse_long_records=True,
    )


def parse_raw_records(documents: DataFrame, rebalance: bool) -> DataFrame:
    """Explode CSV documents into records with raw `fields`, plus one row per file with `record_no` 0 and no fields."""
    passthrough_columns = quote_all(
        column for column in documents.columns if column != "lines"
    )
    lines = documents.selectExpr(
        *passthrough_columns,
        "posexplode(IF(status IS NULL, lines, array(''))) AS (record_no, _line)",
    )
    if rebalance:
        lines = repartition_across_cores(
            lines, "file_id", f"(records_before + record_no) DIV {_RECORDS_PER_BLOCK}"
        )
    single_header_df = lines.filter("record_no > 0 OR records_before = 0")
    records = with_columns_once(
        single_header_df, fields=f"IF(record_no = 0, NULL, {split_fields('_line')})"
    )
    return with_columns(records, record_no="records_before + record_no").drop(
        "_line", "records_before"
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Count the null, integer, decimal and text fields per header across all files, and infer each column's type."""

    def read(subset: DataFrame, rebalance: bool) -> DataFrame:
        return parse_raw_records(
            with_columns(open_csv_files(subset), header=DEDUPLICATED_HEADER_EXPR),
            rebalance,
        )

    records = read_with_adaptive_rebalance(files, read).filter(
        "coalesce(array_size(fields), 0) <= array_size(header)"
    )
    cells = records.selectExpr(
        "record_no", "fields", "posexplode(header) AS (at, name)"
    ).filter("name IS NOT NULL")
    cells = cells.withColumnRenamed("name", "header")
    kind_expr = f"""CASE
        WHEN record_no = 0 THEN 'files'
        WHEN text IS NULL THEN 'null'
        WHEN {parse_double("text")} IS NULL THEN 'text'
        WHEN {parse_integer("text")} IS NULL THEN 'decimal'
        ELSE 'integer'
    END"""
    classified_cells = with_columns_once(
        with_columns(cells, text=text_or_null("get(fields, at)")), kind=kind_expr
    )
    count_exprs = {
        f"n_{name}": f"count_if(kind = '{name}')"
        for name in ("files", "null", "integer", "decimal", "text")
    }
    type_expr = "CASE WHEN n_text > 0 THEN 'string' WHEN n_integer > 0 AND n_decimal = 0 THEN 'bigint' ELSE 'double' END"
    return with_columns(
        aggregate(classified_cells, ["header"], **count_exprs), inferred_type=type_expr
    )


def infer_layout(
    files: DataFrame,
    overrides: ColumnOverrides = ColumnOverrides(),
    reserved: Sequence[str] = (),
) -> Layout:
    """Infer a layout for files without a declared one: one typed column per header, sorted by header.

    Each column is named after its header, with a numeric suffix if that name is `reserved` or already in use.
    Names and types in `overrides` take precedence over the inferred ones.
    """
    type_rows = (
        infer_column_types(files)
        .select("header", "inferred_type")
        .take(_MAX_INFERRED_COLUMNS + 1)
    )
    if len(type_rows) > _MAX_INFERRED_COLUMNS:
        raise ValueError(
            f"the files have over {_MAX_INFERRED_COLUMNS} headers; do they all start with a header row?"
        )
    inferred_types = dict(sorted(type_rows))
    name_overrides = {header: column for column, header in overrides.headers.items()}
    used_names = [
        "file_id",
        "file_name",
        "record_no",
        "status",
        "reason",
        "fields",
        *reserved,
        *overrides.headers,
    ]
    column_names = (
        make_unique_names(
            (header for header in inferred_types if header not in name_overrides),
            used_names,
        )
        | name_overrides
    )
    headers = {column_names[header]: header for header in inferred_types}
    type_overrides = overrides.types
    return Layout(
        "inferred",
        {
            name: type_overrides.get(name, inferred_types[header])
            for name, header in headers.items()
        },
        headers,
    )


def split_fields(line: str) -> str:
    """Build a SQL expression that splits a record into unquoted fields. Most have no quotes and use a plain split."""
    raw_fields_expr = f"regexp_extract_all(concat({line}, ','), {_FIELD_AND_COMMA}, 1)"
    unquote_expr = (
        f"""replace(regexp_replace(field, {_QUOTED_FIELD}, '$1'), '""', '"')"""
    )
    quoted_split_expr = f"""transform({raw_fields_expr}, field -> IF(startswith(field, '"'), {unquote_expr}, field))"""
    return f"""IF(contains({line}, '"'), {quoted_split_expr}, split({line}, ','))"""
