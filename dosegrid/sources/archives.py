"""Lists and extracts delivered ZIP archives. Python only decompresses; Spark parses the extracted CSV."""

import codecs
import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from typing import Any

from pyspark.sql import DataFrame

from dosegrid.functions.sql import with_columns, literal
from dosegrid.sources.csv_files import (
    CLOSED_RECORD_PATTERN,
    RECORD_PATTERN,
    parse_csv_documents,
    read_documents,
)
from dosegrid.sources.files import (
    NOT_OPENED_REASON,
    map_files,
    read_with_adaptive_rebalance,
)
from dosegrid.sources.layouts import Layout
from dosegrid.sources.records import NO_CSV, UNREADABLE, reject_files_missing_columns

# Exceptions the standard library raises for corrupt or encrypted archives and unsupported compression methods.
ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# A member can decompress to any size, so members larger than this are passed to Spark in parts.
PART_BYTES = 32 * 1024 * 1024


def with_layouts(files: DataFrame) -> DataFrame:
    """Add a `layout` column if there is none, using the top-level folder in each archive's path."""
    return (
        files
        if "layout" in files.columns
        else with_columns(files, layout="substring_index(file_name, '/', 1)")
    )


def filter_archives_by_layout(files: DataFrame, layout: Layout) -> DataFrame:
    """Return the archives declared as `layout`, or all archives if there is no `layout` column."""
    return (
        files.filter(f"layout = {literal(layout.name)}")
        if "layout" in files.columns
        else files
    )


def list_members(files: DataFrame) -> DataFrame:
    """Return one row per archive entry, flagging the entry that would be loaded as `selected`.

    A corrupt or empty archive produces a single row with `member_no` 0.
    """
    schema_ddl = (
        "member_no int, member string, n_bytes bigint, selected boolean, status string"
    )
    return map_files(
        files.select("file_id", "file_name", "file_bytes"),
        _iter_member_metadata,
        schema_ddl,
    )


def read_archives(
    files: DataFrame, layout: Layout, required: Sequence[str] = ()
) -> DataFrame:
    """Read archives of one layout into typed records, rejecting any whose header lacks a `required` column."""

    def read(subset: DataFrame, rebalance: bool) -> DataFrame:
        documents = (
            reject_files_missing_columns(open_archives(subset), layout, required)
            if required
            else open_archives(subset)
        )
        return read_documents(documents, layout, rebalance)

    return read_with_adaptive_rebalance(filter_archives_by_layout(files, layout), read)


def open_archives(files: DataFrame) -> DataFrame:
    """Extract each archive's first `member` whose name ends in `.csv` and parse it into CSV documents."""
    contents = files.select("file_id", "file_name", "file_bytes")
    schema_ddl = "member string, member_bytes binary, records_before bigint, status string, reason string"
    parts = map_files(contents, _extract_first_csv, schema_ddl).withColumnRenamed(
        "member_bytes", "file_bytes"
    )
    return parse_csv_documents(
        with_columns(parts, records_before="coalesce(records_before, 0)")
    )


def _find_csv_entry(entries: list[zipfile.ZipInfo]) -> zipfile.ZipInfo | None:
    return next(
        (entry for entry in entries if entry.orig_filename.lower().endswith(".csv")),
        None,
    )


def _iter_member_metadata(content: bytes | None) -> Iterator[dict[str, Any]]:
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            entries = archive.infolist()
    except ARCHIVE_ERRORS:
        yield {"member_no": 0, "selected": False, "status": "broken"}
        return
    csv_entry = _find_csv_entry(entries)
    status = "ok" if csv_entry else NO_CSV
    if not entries:
        yield {"member_no": 0, "selected": False, "status": status}
    for member_no, entry in enumerate(entries, start=1):
        metadata = {
            "member_no": member_no,
            "member": entry.orig_filename,
            "n_bytes": entry.file_size,
        }
        yield metadata | {"selected": entry is csv_entry, "status": status}


def _extract_first_csv(content: bytes | None) -> Iterable[dict[str, Any]]:
    if content is None:
        return [{"status": UNREADABLE, "reason": NOT_OPENED_REASON}]
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        entry = _find_csv_entry(archive.infolist())
        if entry is None:
            return [{"status": NO_CSV, "reason": "no member's name ends in .csv"}]
        payload = (
            archive.read(entry)
            if entry.file_size <= PART_BYTES
            else _find_unreadable_fragment(archive, entry)
        )
    except ARCHIVE_ERRORS as error:
        return [{"status": UNREADABLE, "reason": f"broken archive: {error}"}]
    return (
        _split_csv_member(archive, entry)
        if payload is None
        else [{"member": entry.orig_filename, "member_bytes": payload}]
    )


def _iter_record_batches(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo
) -> Iterator[list[bytes]]:
    """Stream a member in batches of complete records. A chunk's last match may be partial, so it is carried over."""
    record_regex = re.compile(RECORD_PATTERN.encode())
    with archive.open(entry) as stream:
        buffer = stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
        while chunk := stream.read(PART_BYTES):
            buffer += chunk
            if matches := list(record_regex.finditer(buffer)):
                yield [match.group() for match in matches[:-1]]
                buffer = buffer[matches[-1].start() :]
        yield record_regex.findall(buffer)


def _find_unreadable_fragment(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo
) -> bytes | None:
    """Return a fragment that makes a large member unreadable, if any. It is parsed in place of the whole member."""
    last_record = b""
    for records in filter(None, _iter_record_batches(archive, entry)):
        try:
            b"\n".join(records).decode()
        except UnicodeDecodeError as error:
            return error.object
        last_record = records[-1]
    return (
        None
        if last_record and re.fullmatch(CLOSED_RECORD_PATTERN.encode(), last_record)
        else last_record
    )


def _split_csv_member(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo
) -> Iterator[dict[str, Any]]:
    """Split a large, readable member into smaller CSV parts that each repeat the header."""
    header, records_before = None, 0
    for records in filter(None, _iter_record_batches(archive, entry)):
        header = header or records.pop(0)
        if records:
            part_bytes = b"\r\n".join([header, *records, b""])
            yield {
                "member": entry.orig_filename,
                "member_bytes": part_bytes,
                "records_before": records_before,
            }
            records_before += len(records)
    if not records_before:
        yield {"member": entry.orig_filename, "member_bytes": header}
