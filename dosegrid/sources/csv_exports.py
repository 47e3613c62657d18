"""Reads a table exported as CSV files of any size, using the same parsing rules as delivered files.

Files are split across tasks at line feeds. Multiline records are then reassembled, also in parallel,
but only for files that have line breaks inside quoted fields.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from dosegrid.functions.sql import (
    aggregate,
    with_columns,
    with_columns_once,
    join_literals,
    join_identifiers,
    project,
    quote,
    map_lookup,
)
from dosegrid.plans.joins import lookup_join
from dosegrid.plans.scratch import checkpoint, stage_as_parquet
from dosegrid.plans.sized import Sized, materialize
from dosegrid.plans.windows import with_running_aggregates
from dosegrid.sources.csv_files import ends_inside_quotes, split_fields
from dosegrid.sources.layouts import Columns, Layout
from dosegrid.sources.records import locate_columns, cast_records

_SPLIT_KEYS = ("_file", "_offset")
_IS_EMPTY = r"line IN ('', '\r')"


class UnreadableExportError(ValueError):
    """Raised when a file in an export cannot be parsed."""


def read_csv_export(
    spark: SparkSession, location: str, columns: Columns, headers: Mapping[str, str]
) -> DataFrame:
    """Read the declared `columns` present in any file, matched by name or by their entry in `headers`.

    Each file is parsed using its own header. Nothing is quarantined: a malformed record, invalid UTF-8, an
    unclosed quote or a header without any known column fails the read with an error naming the file. Empty
    files, which Spark writes for empty partitions, contribute no records.

    If `row_no` is declared but absent, rows are numbered in file order. The text is parsed once and
    staged as Parquet, since jobs make several passes over a few columns each.
    """
    text_df = spark.read.text(location, lineSep="\n")
    lines = project(
        text_df,
        _file="_metadata.file_path",
        _offset="_metadata.file_block_start",
        line="value",
    )
    records = _with_sequential_ids(lines.filter(f"NOT {_IS_EMPTY}"))
    file_metadata = _describe_files(records)
    if file_metadata.observed["any_spans_lines"]:
        multiline_files = file_metadata.subset(
            lambda df: project(df.filter("spans_lines"), "_file", "spans_lines")
        )
        single_line_records = (
            lookup_join(records, multiline_files, ["_file"])
            .filter("spans_lines IS NULL")
            .drop("spans_lines")
        )
        records = single_line_records.unionByName(
            _merge_multiline_records(
                lookup_join(
                    _with_sequential_ids(lines), multiline_files, ["_file"], "left_semi"
                )
            )
        )
        file_metadata = _describe_files(records)

    layout, column_positions = _resolve_layout(
        file_metadata, columns, headers, location
    )
    data_records = lookup_join(records, column_positions, ["_file"], "inner").filter(
        "struct(_offset, _id) != header_at"
    )
    parsed_df = with_columns_once(
        data_records, fields=split_fields(_strip_carriage_return("line"))
    )
    unvalidated_df = project(
        parsed_df,
        *_SPLIT_KEYS,
        "_id",
        "fields",
        "_positions",
        "_width",
        status="NULL",
        reason="string(NULL)",
    )
    typed_df = cast_records(unvalidated_df, layout, refuse_long_records=True)
    error_expr = "raise_error(concat(reason, ' in ', _file, ': ', string(fields)))"
    cast_exprs = {
        column: f"CAST({quote(column)} AS {dtype})"
        for column, dtype in layout.types.items()
    }
    staged_df = stage_as_parquet(
        project(
            typed_df,
            *_SPLIT_KEYS,
            _id=f"IF(reason IS NULL, _id, {error_expr})",
            **cast_exprs,
        )
    )
    if "row_no" in columns and "row_no" not in layout.types:
        return project(_with_row_numbers(staged_df), "row_no", *layout.columns)
    return project(staged_df, *layout.columns)


def _with_sequential_ids(lines: DataFrame) -> DataFrame:
    """Add an `_id` that is consecutive within each file split."""
    return with_columns(lines, _id="monotonically_increasing_id()")


def _strip_carriage_return(line: str) -> str:
    return rf"IF(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def _describe_files(records: DataFrame) -> Sized:
    """Return each file's header, the header's position, and whether any record ends inside quotes."""
    metadata_df = aggregate(
        records,
        ["_file"],
        header_at="min(struct(_offset, _id))",
        header="min_by(line, struct(_offset, _id))",
        spans_lines=f"any({ends_inside_quotes('line')})",
        is_utf8="every(is_valid_utf8(line))",
    )
    file_metadata = materialize(
        metadata_df,
        any_spans_lines="any(spans_lines)",
        not_utf8="min(IF(is_utf8, NULL, _file))",
    )
    if file_metadata.observed["not_utf8"]:
        raise UnreadableExportError(
            f"the text is not UTF-8 in {file_metadata.observed['not_utf8']}"
        )
    return file_metadata


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble records that span multiple lines.

    Each line is evaluated twice: as starting outside quotes and as starting inside them. If both give the
    same end state, the line resets the quote state; otherwise it preserves or toggles the incoming state.
    The state after a line is therefore that of the last reset, plus the toggles since then, modulo 2.
    """
    from_inside_expr = ends_inside_quotes("""concat('"', line)""")
    transitions = with_columns_once(
        lines, _from_outside=ends_inside_quotes("line"), _from_inside=from_inside_expr
    )
    toggle_counts = with_running_aggregates(
        transitions,
        _SPLIT_KEYS,
        "_id",
        "sum",
        _line_no="1L",
        _flips="bigint(_from_outside AND NOT _from_inside)",
    )
    reset_expr = "IF(_from_outside = _from_inside, 2 * _line_no + (int(_from_outside) + _flips) % 2, 0)"
    states = project(
        with_running_aggregates(
            toggle_counts, _SPLIT_KEYS, "_id", "max", _settled=reset_expr
        ),
        *_SPLIT_KEYS,
        "_line_no",
        "line",
        _ends_record="(_settled + _flips) % 2 = 0",
    )
    states = checkpoint(states)
    unclosed_files = aggregate(
        states, ["_file"], closed="max_by(_ends_record, _line_no)"
    ).filter("NOT closed")
    if first_unclosed := unclosed_files.orderBy("_file").first():
        raise UnreadableExportError(
            f"the text ends inside quotes in {first_unclosed['_file']}"
        )

    record_counts = with_running_aggregates(
        states, _SPLIT_KEYS, "_line_no", "sum", _ends="int(_ends_record)"
    )
    numbered_lines = with_columns(record_counts, _no="_ends - int(_ends_record)")
    record_expr = (
        r"array_join(sort_array(collect_list(struct(_line_no, line))).line, '\n')"
    )
    records = aggregate(
        numbered_lines, ["_file", "_no"], _offset="min(_offset)", line=record_expr
    ).filter(f"NOT {_IS_EMPTY}")
    return checkpoint(
        _with_sequential_ids(
            records.repartition(*_SPLIT_KEYS).sortWithinPartitions(*_SPLIT_KEYS, "_no")
        ).drop("_no")
    )


def _resolve_layout(
    file_metadata: Sized, columns: Columns, headers: Mapping[str, str], location: str
) -> tuple[Layout, Sized]:
    """Return the layout of the declared columns present in any file, and their positions in each file."""
    rename_expr = map_lookup(
        "name", {header: column for column, header in headers.items()}
    )
    names_expr = f"transform({split_fields(_strip_carriage_return('header'))}, name -> coalesce({rename_expr}, name))"
    known_columns_expr = f"array_intersect(header, array({join_literals(columns)}))"
    file_headers = materialize(
        project(file_metadata.frame, "_file", "header_at", header=names_expr),
        found=f"flatten(collect_set(array_sort({known_columns_expr})))",
        stranger=f"min(IF(array_size({known_columns_expr}) = 0, concat(_file, '; its header is ', array_join(header, ', ')), NULL))",
    )
    if unrecognized_source := (
        file_headers.observed["stranger"] if file_headers.max_rows else location
    ):
        raise UnreadableExportError(
            f"there is none of the declared columns in {unrecognized_source}"
        )
    types = {
        column: dtype
        for column, dtype in columns.items()
        if column in file_headers.observed["found"]
    }
    layout = Layout("export", types, {column: column for column in types})
    return layout, materialize(locate_columns(file_headers.frame, layout))


def _with_row_numbers(df: DataFrame) -> DataFrame:
    """Add `row_no`. IDs are consecutive within each file split, so only the list of splits needs sorting."""
    splits = aggregate(df, _SPLIT_KEYS, _rows="count(*)", _last_id="max(_id)")
    id_offsets = project(
        splits,
        *_SPLIT_KEYS,
        _shift=f"sum(_rows) OVER (ORDER BY {join_identifiers(_SPLIT_KEYS)}) - _last_id",
    )
    return with_columns(
        lookup_join(df, materialize(id_offsets), _SPLIT_KEYS, "inner"),
        row_no="_id + _shift",
    )
