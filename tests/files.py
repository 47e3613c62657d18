"""Builders for input files, and slow but simple reference readers used to verify the production readers."""

import csv
import io
import math
import re
import zipfile
from collections.abc import Mapping, Sequence
from decimal import Decimal
from xml.dom import minidom
from xml.sax.saxutils import escape, quoteattr

from dosegrid.sources.layouts import NULL_TOKENS, Layout

Record = list[str | None]

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_OFFICE_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def build_csv_bytes(
    rows: Sequence[Sequence],
    line_terminator: str = "\n",
    quoting: int = csv.QUOTE_MINIMAL,
) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(rows)
    return buffer.getvalue().encode()


def build_zip_bytes(
    members: Mapping[str, bytes | str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, member in members.items():
            archive.writestr(name, member)
    return buffer.getvalue()


def build_workbook_bytes(
    sheets: Mapping[str, Sequence[Sequence] | str], shared_strings: bool = True
) -> bytes:
    """Build an XLSX workbook from rows or raw row XML. Worksheet files are numbered in reverse tab order."""
    string_table: list[str] = []

    def build_cell_xml(address: str, value: object) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        runs = "".join(
            f'<r><t xml:space="preserve">{escape(part)}</t></r>'
            for part in (value[:2], value[2:])
        )
        if not shared_strings:
            return f'<c r="{address}" t="inlineStr"><is>{runs}</is></c>'
        string_table.append(f"<si>{runs}<rPh><t>hint</t></rPh></si>")
        return f'<c r="{address}" t="s"><v>{len(string_table) - 1}</v></c>'

    def build_row_xml(row_number: int, values: Sequence) -> str:
        cells = (
            build_cell_xml(f"{chr(ord('A') + index)}{row_number}", value)
            for index, value in enumerate(values)
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    def build_rels_xml(targets: Mapping[str, tuple[str, str]]) -> str:
        relationships = (
            f'<Relationship Id="{rel_id}" Type="{_OFFICE_RELS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in targets.items()
        )
        return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(relationships)}</Relationships>'

    members = {}
    sheets_xml = ""
    targets = {"strings": ("sharedStrings", "sharedStrings.xml")}
    for index, (name, rows) in enumerate(sheets.items()):
        part = f"xl/worksheets/sheet{len(sheets) - index}.xml"
        rows_xml = (
            rows
            if isinstance(rows, str)
            else "".join(
                build_row_xml(row_number, values)
                for row_number, values in enumerate(rows, 1)
            )
        )
        members[part] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{index + 1}" r:id="tab{index}"/>'
        )
        targets[f"tab{index}"] = ("worksheet", f"/{part}")
    members["_rels/.rels"] = build_rels_xml(
        {"book": ("officeDocument", "xl/workbook.xml")}
    )
    members["xl/workbook.xml"] = (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_OFFICE_RELS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    members["xl/_rels/workbook.xml.rels"] = build_rels_xml(targets)
    members["xl/sharedStrings.xml"] = (
        f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(string_table)}</sst>'
    )
    return build_zip_bytes(members)


def parse_csv_records(content: bytes | None) -> list[Record] | None:
    """Return the header and records of a CSV file, or None if it is empty or unreadable."""
    if content is None:
        return None
    try:
        reader = csv.reader(
            io.StringIO(content.decode("utf-8-sig"), newline=""), strict=True
        )
        return [record for record in reader if record] or None
    except (UnicodeDecodeError, csv.Error):
        return None


def read_first_csv_member(content: bytes) -> tuple[str | None, bytes | None]:
    """Return the name and bytes of the first CSV file in a ZIP archive.

    The name is empty if the archive has no CSV file, and None if the archive is corrupt.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            csv_names = [
                name for name in archive.namelist() if name[-4:].upper() == ".CSV"
            ]
            return (
                (csv_names[0], archive.read(csv_names[0])) if csv_names else ("", None)
            )
    except zipfile.BadZipFile:
        return None, None


def read_sheet_rows(
    content: bytes, sheet_name: str | None = None
) -> dict[int, Record] | None:
    """Return a sheet's non-empty rows by row number, or None if the workbook is corrupt. Supports up to 26 columns."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    package = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(package.read(part)).getElementsByTagName(tag)
            if part in package.namelist()
            else []
        )

    def get_text(node, tag: str) -> str:
        elements = (
            element
            for element in node.getElementsByTagName(tag)
            if element.parentNode.tagName != "rPh"
        )
        return "".join(
            child.data for element in elements for child in element.childNodes
        )

    sheets = [
        sheet
        for sheet in find_elements("xl/workbook.xml", "sheet")
        if sheet_name in (None, sheet.getAttribute("name"))
    ]
    if not sheets:
        return {}
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    target = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }[sheets[0].getAttribute("r:id")]
    string_table = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    rows: dict[int, Record] = {}
    for cell in find_elements("xl/" + target.removeprefix("/xl/"), "c"):
        cell_type = cell.getAttribute("t")
        address = cell.getAttribute("r")
        value = (
            string_table[int(get_text(cell, "v"))]
            if cell_type == "s"
            else get_text(cell, "t" if cell_type == "inlineStr" else "v")
        )
        rows.setdefault(int(address[1:]), [None] * 26)[
            ord(address[0]) - ord("A")
        ] = value
    return rows


def is_number(field: str) -> bool:
    return bool(_NUMBER_PATTERN.fullmatch(field)) and math.isfinite(float(field))


def cast_record(header: Record, record: Record, layout: Layout) -> dict | None:
    """Cast a record to the layout's types and return its values by column, or None if it is malformed."""
    if len(record) > len(header):
        return None
    fields = dict(reversed(list(zip(header, record + [None] * len(header)))))
    values = {}
    for column, data_type in layout.types.items():
        field = fields.get(layout.headers[column])
        if field is None or field in NULL_TOKENS:
            values[column] = None
        elif data_type == "string":
            values[column] = field
        elif not is_number(field):
            return None
        elif data_type == "double":
            values[column] = float(field)
        elif (
            Decimal(field) == int(Decimal(field)) and -(2**63) <= Decimal(field) < 2**63
        ):
            values[column] = int(Decimal(field))
        else:
            return None
    return values


def parse_typed_csv(content: bytes | None, layout: Layout) -> dict[int, dict | None]:
    """Return a CSV file's typed records by record number, with None for malformed records."""
    header, *records = parse_csv_records(content) or [[]]
    return {
        record_number: cast_record(header, record, layout)
        for record_number, record in enumerate(records, start=1)
    }


def parse_typed_sheet(content: bytes, layout: Layout) -> dict[int, dict | None]:
    """Return the first sheet's typed records by row number, with None for malformed records."""
    rows = read_sheet_rows(content) or {}
    header = rows.pop(1, [None] * 26)
    return {
        row_number: cast_record(header, record, layout)
        for row_number, record in rows.items()
    }
