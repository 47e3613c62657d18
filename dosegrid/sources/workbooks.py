"""Reads one sheet from each of many XLSX workbooks. Python only extracts cell text; Spark does the casting."""

import io
import posixpath
import zipfile
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, chain
from typing import Any
from xml.etree import ElementTree

from pyspark.sql import DataFrame

from dosegrid.functions.sql import project, quote_all
from dosegrid.plans.parallel import underutilizes_cores, repartition_across_cores
from dosegrid.sources.archives import ARCHIVE_ERRORS
from dosegrid.sources.files import NOT_OPENED_REASON, map_files
from dosegrid.sources.layouts import Layout
from dosegrid.sources.records import (
    GOOD,
    NO_SHEET,
    READABLE,
    UNREADABLE,
    locate_columns,
    text_or_null,
    cast_records,
)

SheetRow = tuple[int, list[str | None]]

_DOCUMENT_SCHEMA = "status string, reason string, header array<string>, rows array<struct<sheet_row: bigint, fields: array<string>>>"
_MAX_COLUMNS = 16_384

# A decompressed sheet can be arbitrarily large, so it is passed to Spark in chunks of this many rows.
PART_ROWS = 2000


def parse_workbooks(
    files: DataFrame, sheet: str | None = None, blank_header: str = "Unnamed: {}"
) -> DataFrame:
    """Parse each workbook into documents, using the sheet named exactly `sheet` or, by default, the first tab.

    A large sheet is split into chunks that each include the header. Blank headers are named by formatting
    `blank_header` with the zero-based column index.
    """
    contents_df = files.select("file_id", "file_name", "file_bytes")
    if underutilizes_cores(contents_df):
        contents_df = repartition_across_cores(contents_df, "file_id")
    return map_files(
        contents_df, partial(_parse_workbook, sheet, blank_header), _DOCUMENT_SCHEMA
    )


def read_sheets(
    files: DataFrame, layout: Layout, sheet: str | None = None
) -> DataFrame:
    """Read a sheet into typed records with their `sheet_row`, matching columns by header name."""
    records = explode_sheet_records(
        locate_columns(parse_workbooks(files, sheet), layout)
    )
    return cast_records(records, layout, refuse_long_records=False)


def read_sheets_by_position(
    files: DataFrame, columns: Sequence[str], sheet: str | None = None
) -> DataFrame:
    """Read a sheet's leading columns by position and name them `columns`, ignoring the header names."""
    cell_exprs = {
        column: text_or_null(f"get(fields, {index})")
        for index, column in enumerate(columns)
    }
    status_expr = f"IF(fields IS NULL, coalesce(status, '{READABLE}'), '{GOOD}')"
    records = explode_sheet_records(parse_workbooks(files, sheet))
    return project(
        records,
        "file_id",
        "file_name",
        "sheet_row",
        "reason",
        **cell_exprs,
        status=status_expr,
    )


def explode_sheet_records(documents: DataFrame) -> DataFrame:
    """Explode documents into the raw `fields` of each data row, plus one marker row with null fields per workbook."""
    passthrough_columns = quote_all(
        column for column in documents.columns if column != "rows"
    )
    return documents.selectExpr(*passthrough_columns, "inline(rows)")


def _parse_workbook(
    sheet: str | None, blank_header: str, content: bytes | None
) -> Iterator[dict[str, Any]]:
    """Yield a sheet in chunks. A corrupt workbook must yield no records, so large sheets are validated, then re-read."""
    marker_row = [{"sheet_row": 1, "fields": None}]
    if content is None:
        yield {"status": UNREADABLE, "reason": NOT_OPENED_REASON, "rows": marker_row}
        return
    try:
        package = zipfile.ZipFile(io.BytesIO(content))
        sheet_part, strings_part = _resolve_part_paths(package, sheet)
        if sheet_part is None:
            yield {
                "status": NO_SHEET,
                "reason": f"no sheet is named {sheet}",
                "rows": marker_row,
            }
            return
        shared_strings = (
            [
                _extract_rich_text(item)
                for item in _iter_elements(package, strings_part, "si")
            ]
            if strings_part
            else []
        )
        raw_header, buffered_rows = _scan_sheet(
            _rows(package, sheet_part, shared_strings)
        )
    except (*ARCHIVE_ERRORS, LookupError, ElementTree.ParseError) as error:
        yield {
            "status": UNREADABLE,
            "reason": f"broken workbook: {error}",
            "rows": marker_row,
        }
        return
    header = [
        name or blank_header.format(index) for index, name in enumerate(raw_header)
    ]
    rows = (
        _rows(package, sheet_part, shared_strings)
        if buffered_rows is None
        else buffered_rows
    )
    records = (
        {"sheet_row": row_number, "fields": fields}
        for row_number, fields in rows
        if row_number != 1
    )
    for chunk in batched(chain(marker_row, records), PART_ROWS):
        yield {"header": header, "rows": chunk}


def _scan_sheet(
    rows: Iterator[SheetRow],
) -> tuple[list[str | None], list[SheetRow] | None]:
    """Return the header padded to the widest row, and all rows if they fit in one chunk (otherwise None)."""
    header, width, buffered_rows = [], 0, []
    for row_number, fields in rows:
        header = fields if row_number == 1 else header
        width = max(width, len(fields))
        if len(buffered_rows) <= PART_ROWS:
            buffered_rows.append((row_number, fields))
    return header + [None] * (width - len(header)), (
        buffered_rows if len(buffered_rows) <= PART_ROWS else None
    )


def _resolve_part_paths(
    package: zipfile.ZipFile, sheet: str | None
) -> tuple[str | None, str | None]:
    """Return the archive paths of the sheet and the shared strings. Part names do not reflect tab order."""
    workbook_part = _read_relationships(package, "")["officeDocument"]
    relationships = _read_relationships(package, workbook_part)
    for sheet_element in _iter_elements(package, workbook_part, "sheet"):
        if sheet is None or sheet_element.get("name") == sheet:
            attributes = {
                name.rpartition("}")[2]: value for name, value in sheet_element.items()
            }
            return relationships[attributes["id"]], relationships.get("sharedStrings")
    if sheet is None:
        raise LookupError("there is no sheet")
    return None, None


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the archive paths that `part` references, keyed by both relationship ID and relationship type."""
    directory, name = posixpath.split(part)
    relationships = {}
    for rel in _iter_elements(
        package, posixpath.join(directory, "_rels", f"{name}.rels"), "Relationship"
    ):
        target = posixpath.normpath(
            posixpath.join("/", directory, rel.attrib["Target"])
        ).lstrip("/")
        relationships[rel.attrib["Id"]] = relationships[
            posixpath.basename(rel.attrib["Type"])
        ] = target
    return relationships


def _iter_elements(
    package: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the XML elements matching `tag` in any namespace, clearing each after use to free memory."""
    suffix = "}" + tag
    with package.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _extract_rich_text(element: ElementTree.Element) -> str:
    """Concatenate the text of all runs in a rich-text string, excluding phonetic hints."""
    nodes = (
        node
        for child in element
        for node in (child if child.tag.endswith("}r") else (child,))
    )
    return "".join(node.text or "" for node in nodes if node.tag.endswith("}t"))


def _rows(
    package: zipfile.ZipFile, part: str, shared_strings: list[str]
) -> Iterator[SheetRow]:
    """Yield the row number and cell text of each non-empty row. Rows and cells may omit their address."""
    row_number = 0
    for row in _iter_elements(package, part, "row"):
        row_number, column_index, cell_texts = int(row.get("r", row_number + 1)), -1, {}
        for cell in row:
            column_index = (
                _parse_column_index(cell.attrib["r"])
                if "r" in cell.attrib
                else column_index + 1
            )
            for value in cell:
                if value.tag.endswith("}is"):
                    cell_texts[column_index] = _extract_rich_text(value)
                elif value.tag.endswith("}v") and value.text is not None:
                    cell_texts[column_index] = (
                        shared_strings[int(value.text)]
                        if cell.get("t") == "s"
                        else value.text
                    )
        if cell_texts:
            yield row_number, [
                cell_texts.get(index) for index in range(max(cell_texts) + 1)
            ]


def _parse_column_index(address: str) -> int:
    column_number = 0
    for letter in address.rstrip("0123456789"):
        column_number = 26 * column_number + ord(letter) - ord("A") + 1
    if not 1 <= column_number <= _MAX_COLUMNS:
        raise ValueError(f"{address!r} is no cell address")
    return column_number - 1
