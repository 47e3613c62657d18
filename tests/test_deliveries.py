"""Check the queries over delivered files against per-file reference implementations in plain Python."""

import hashlib
import io
import re
import statistics
import zipfile
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import product
from operator import itemgetter

import numpy as np
import pytest

from dosegrid.queries import features, ingestion, merging, missingness, streams
from dosegrid.screen import CELL_LINE_FEATURES, MODEL_FEATURES
from dosegrid.sources.layouts import (
    CELL_LINE_SHEETS,
    CURVE_FIT_FILES,
    NULL_TOKENS,
    RESPONSE_FILES,
    Layout,
)
from tests import files
from tests.comparison import assert_same_rows, collect_rows, run_sql
from tests.screens import read_rows

LAYOUTS = {"responses": RESPONSE_FILES, "curve_fits": CURVE_FIT_FILES}
QUERIES = (
    ingestion.scan_csv,
    ingestion.scan_zip_csv,
    ingestion.scan_xlsx,
    ingestion.cast_nullable_int,
    ingestion.scan_xlsx_sheet,
    ingestion.zip_manifest,
    ingestion.infer_csv_schema,
    ingestion.require_columns,
    ingestion.load_deliveries,
    ingestion.job_profile_deliveries,
    features.job_prepare_inferred,
    merging.job_merge_encode,
    missingness.job_missingness,
    features.transform_new_files,
    streams.stream_clean_encode,
)


@pytest.fixture(scope="module")
def answer(spark, data_dir):
    """Return a function that gets a query's rows. Queries run concurrently, since each mostly waits on data this small."""
    with ThreadPoolExecutor(6) as pool:
        futures = {
            query: pool.submit(
                lambda query_fn: collect_rows(query_fn(spark, data_dir)), query
            )
            for query in QUERIES
        }
    return lambda query: futures[query].result()


def collect_valid_records(
    records_by_file: dict[int, dict],
) -> dict[tuple[int, int], dict]:
    return {
        (file_id, row_no): row
        for file_id, rows in records_by_file.items()
        for row_no, row in rows.items()
        if row
    }


def expected_csv_rows(data_dir: str) -> dict[tuple[int, int], dict]:
    csv_files = read_rows(data_dir, "csv_files")
    return collect_valid_records(
        {
            file["file_id"]: files.parse_typed_csv(file["file_bytes"], RESPONSE_FILES)
            for file in csv_files
        }
    )


def expected_cell_line_rows(data_dir: str) -> dict[tuple[int, int], dict]:
    xlsx_files = read_rows(data_dir, "xlsx_files")
    return collect_valid_records(
        {
            file["file_id"]: files.parse_typed_sheet(
                file["file_bytes"], CELL_LINE_SHEETS
            )
            for file in xlsx_files
        }
    )


def members(data_dir: str, layout: str) -> dict[int, tuple]:
    zip_files = read_rows(data_dir, "zip_files")
    matching_files = (file for file in zip_files if file["layout"] == layout)
    return {
        file["file_id"]: files.read_first_csv_member(file["file_bytes"])
        for file in matching_files
    }


def extract_raw_columns(
    header: files.Record, records: dict[int, files.Record]
) -> dict[str, dict[int, str | None]]:
    """Map each column name to its raw values by row number, skipping records with too many fields."""
    names = {name: name for name in header if name is not None}
    layout = Layout("own", dict.fromkeys(names, "string"), names)
    rows = {
        row_no: row
        for row_no, record in records.items()
        if (row := files.cast_record(header, record, layout))
    }
    return {name: {row_no: row[name] for row_no, row in rows.items()} for name in names}


def extract_raw_csv_columns(content: bytes | None) -> dict[str, dict[int, str | None]]:
    header, *records = files.parse_csv_records(content) or [[]]
    return extract_raw_columns(header, dict(enumerate(records, start=1)))


def most_frequent(values: list[str]) -> str:
    return max(sorted(set(values)), key=Counter(values).get)


def test_scan_csv_returns_typed_rows(answer, data_dir):
    expected = [
        (*row_key, *row.values())
        for row_key, row in expected_csv_rows(data_dir).items()
    ]
    assert_same_rows(answer(ingestion.scan_csv), expected)


def test_scan_zip_csv_returns_typed_rows(answer, data_dir):
    csv_members = members(data_dir, "curve_fits")
    rows = collect_valid_records(
        {
            file_id: files.parse_typed_csv(content, CURVE_FIT_FILES)
            for file_id, (_, content) in csv_members.items()
        }
    )
    expected = [
        (file_id, row_no, csv_members[file_id][0], *row.values())
        for (file_id, row_no), row in rows.items()
    ]
    assert_same_rows(answer(ingestion.scan_zip_csv), expected)


def test_scan_xlsx_returns_typed_rows_from_first_sheet(answer, data_dir):
    expected = [
        (*row_key, *row.values())
        for row_key, row in expected_cell_line_rows(data_dir).items()
    ]
    assert_same_rows(answer(ingestion.scan_xlsx), expected)


def test_raw_ids_are_cast_to_integer_or_null(answer, data_dir):
    expected_ids = {
        row_key: row["cosmic_id"]
        for row_key, row in expected_cell_line_rows(data_dir).items()
    }
    actual = {row[:2]: row[2:] for row in answer(ingestion.cast_nullable_int)}
    assert expected_ids.keys() < actual.keys()
    for row_key, (raw_id, parsed_id) in actual.items():
        assert parsed_id == expected_ids.get(row_key)
        assert row_key in expected_ids or raw_id is not None


def test_scan_xlsx_sheet_keeps_last_row_per_code(answer, data_dir):
    expected = {}
    for file in read_rows(data_dir, "xlsx_files"):
        for row_no, cells in sorted(
            (files.read_sheet_rows(file["file_bytes"], "Decode") or {}).items()
        ):
            code, name = (None if cell in NULL_TOKENS else cell for cell in cells[:2])
            if row_no > 1 and code not in (None, "TCGA Label"):
                expected[file["file_id"], code] = (file["file_id"], code, name, row_no)
    assert_same_rows(answer(ingestion.scan_xlsx_sheet), expected.values())


def test_zip_manifest_lists_every_entry_and_archive(answer, data_dir):
    expected = []
    for file in read_rows(data_dir, "zip_files"):
        csv_name, _ = files.read_first_csv_member(file["file_bytes"])
        entries = (
            []
            if csv_name is None
            else zipfile.ZipFile(io.BytesIO(file["file_bytes"])).infolist()
        )
        entry_rows = [
            (n, entry.filename, entry.file_size, entry.filename == csv_name)
            for n, entry in enumerate(entries, 1)
        ]
        status = {None: "broken", "": "no_csv"}.get(csv_name, "ok")
        expected += [
            (file["file_id"], *entry, status)
            for entry in entry_rows or [(0, None, None, False)]
        ]
    assert_same_rows(answer(ingestion.zip_manifest), expected)


def test_schema_inference_uses_every_field(answer, data_dir):
    def classify_field(field: str) -> str:
        if field in NULL_TOKENS:
            return "null"
        if re.fullmatch("[+-]?[0-9]+", field) and -(2**63) <= int(field) < 2**63:
            return "integer"
        return "decimal" if files.is_number(field) else "text"

    counts_by_column = defaultdict(Counter)
    for file in read_rows(data_dir, "csv_files"):
        header, *records = files.parse_csv_records(file["file_bytes"]) or [[]]
        padded = [
            record + [""] * len(header)
            for record in records
            if len(record) <= len(header)
        ]
        for name in set(header):
            counts_by_column[name].update(
                [
                    "file",
                    *(classify_field(record[header.index(name)]) for record in padded),
                ]
            )
    expected = []
    for name, counts in counts_by_column.items():
        inferred_type = (
            "string"
            if counts["text"]
            else "bigint" if counts["integer"] and not counts["decimal"] else "double"
        )
        expected.append(
            (
                name,
                *(
                    counts[kind]
                    for kind in ("file", "null", "integer", "decimal", "text")
                ),
                inferred_type,
            )
        )
    assert_same_rows(answer(ingestion.infer_csv_schema), expected)


def test_required_columns_are_validated_per_file(answer, data_dir):
    contents = [
        ("csv_files", "responses", f["file_id"], f["file_bytes"])
        for f in read_rows(data_dir, "csv_files")
    ]
    for layout in LAYOUTS:
        contents += [
            ("zip_files", layout, file_id, content)
            for file_id, (_, content) in members(data_dir, layout).items()
        ]
    required_cols = ["cosmic_id", "drug_id", "tcga_desc", "ln_ic50"]
    expected = []
    for source, layout, file_id, content in contents:
        if records := files.parse_csv_records(content):
            checked_cols = required_cols + list(
                MODEL_FEATURES[1:] if layout == "responses" else ()
            )
            is_present = {
                column: LAYOUTS[layout].headers[column] in records[0]
                for column in checked_cols
            }
            accepted = all(is_present[column] for column in required_cols)
            expected += [
                (
                    source,
                    file_id,
                    c,
                    "error" if c in required_cols else "warning",
                    is_present[c],
                    accepted,
                )
                for c in checked_cols
            ]
    assert_same_rows(answer(ingestion.require_columns), expected)


def test_load_deliveries_reports_status_of_every_file(answer, data_dir):
    def load_file(source: str, file: dict) -> tuple[str, dict]:
        content = file["file_bytes"]
        layout = LAYOUTS.get(file.get("layout", "responses"))
        if source == "xlsx_files":
            is_corrupt = files.read_sheet_rows(content) is None
            return "unreadable" if is_corrupt else "loaded", files.parse_typed_sheet(
                content, CELL_LINE_SHEETS
            )
        name, content = (
            files.read_first_csv_member(content)
            if source == "zip_files"
            else (file["file_name"], content)
        )
        if layout and name == "":
            return "no_csv", {}
        if layout and files.parse_csv_records(content):
            return "loaded", files.parse_typed_csv(content, layout)
        return "unreadable", {}

    expected = []
    for source in ("csv_files", "zip_files", "xlsx_files"):
        seen = set()
        for file in sorted(
            read_rows(data_dir, source), key=lambda file: file["file_id"]
        ):
            dedup_key = file["file_name"], file["file_bytes"]
            status, records = (
                ("resent", {}) if dedup_key in seen else load_file(source, file)
            )
            seen.add(dedup_key)
            n_bad = list(records.values()).count(None)
            expected.append(
                (source, file["file_id"], status, len(records) - n_bad, n_bad)
            )
    assert_same_rows(answer(ingestion.load_deliveries), expected)


def test_zipped_exports_are_joined_and_encoded(answer, data_dir):
    def load_join_input(layout: str) -> list[dict]:
        contents = [content for _, content in members(data_dir, layout).values()]
        headers = {
            content: (files.parse_csv_records(content) or [[]])[0]
            for content in contents
        }
        with_join_keys = [
            content
            for content in contents
            if {"COSMIC_ID", "DRUG_ID"} <= set(headers[content])
        ]
        rows = (
            row
            for content in with_join_keys
            for row in files.parse_typed_csv(content, LAYOUTS[layout]).values()
        )
        return [row for row in rows if row and row["tcga_desc"] is not None]

    match_counts = Counter(
        (row["cosmic_id"], row["drug_id"]) for row in load_join_input("curve_fits")
    )
    valid_rows = [
        row
        for row in load_join_input("responses")
        if None not in (row["drug_id"], row["ln_ic50"])
    ]
    joined_rows = [
        row
        for row in valid_rows
        for _ in range(match_counts[row["cosmic_id"], row["drug_id"]])
    ]
    cancer_types, drug_ids = (
        sorted({row[column] for row in joined_rows})
        for column in ("tcga_desc", "drug_id")
    )
    expected = [
        (
            cosmic_id,
            drug_id,
            cancer_type,
            cancer_types.index(cancer_type),
            drug_ids.index(drug_id),
            target,
        )
        for cosmic_id, drug_id, cancer_type, target in map(
            itemgetter("cosmic_id", "drug_id", "tcga_desc", "ln_ic50"), joined_rows
        )
    ]
    assert expected
    assert_same_rows(answer(merging.job_merge_encode), expected)


def test_missingness_correlation_across_csv_files_and_workbooks(answer, data_dir):
    cell_lines_by_id = defaultdict(list)
    for cell_line in expected_cell_line_rows(data_dir).values():
        cell_lines_by_id[cell_line["cosmic_id"]].append(cell_line)
    null_flags = defaultdict(list)
    for row in expected_csv_rows(data_dir).values():
        for cell_line in (
            cell_lines_by_id[row["cosmic_id"]] if row["cosmic_id"] is not None else []
        ):
            for side, other_side, suffix in (
                (row, cell_line, "_rd1"),
                (cell_line, row, "_rd4"),
            ):
                for column in side.keys() - {"cosmic_id"}:
                    null_flags[column + suffix * (column in other_side)].append(
                        int(side[column] is None)
                    )
    expected = [
        (
            a,
            b,
            len(x),
            int(np.dot(x, y)),
            float(np.corrcoef(x, y)[0, 1]) if np.ptp(x) and np.ptp(y) else None,
        )
        for (a, x), (b, y) in product(null_flags.items(), repeat=2)
    ]
    assert_same_rows(answer(missingness.job_missingness), expected)


def test_new_files_are_transformed_with_fitted_preparation(answer, data_dir):
    slots = run_sql(features.FEATURE_NAMES_SQL, data_dir).to_pylist()
    numeric_params = {
        slot["column_name"]: slot for slot in slots if slot["category"] is None
    }
    fill_values = {
        slot["column_name"]: slot["category"] for slot in slots if slot["is_fill"]
    }
    slot_by_category = {
        (slot["column_name"], slot["category"]): slot["slot"] for slot in slots
    }

    def impute_and_scale(value: float | None, params: dict) -> float:
        return (
            (params["fill_value"] if value is None else value) - params["center"]
        ) / params["scale"]

    expected = []
    for row_key, row in expected_csv_rows(data_dir).items():
        indices = [
            slot_by_category.get((column, fill if row[column] is None else row[column]))
            for column, fill in fill_values.items()
        ]
        values = [
            impute_and_scale(row[column], numeric_params[column])
            for column in ("auc", "z_score")
        ]
        expected.append(
            (
                *row_key,
                *values,
                sorted(index for index in indices if index is not None),
                indices.count(None),
            )
        )
    assert_same_rows(answer(features.transform_new_files), expected)


def test_streamed_files_are_encoded_with_wide_table_mappings(answer, data_dir):
    mappings = run_sql(features.ENCODING_MAPPINGS_SQL, data_dir).to_pylist()
    codes = {(entry["feature"], entry["category"]): entry["code"] for entry in mappings}
    expected = [
        (
            *row_key,
            *(codes.get((name, row[name] or "UNKNOWN"), -1) for name in MODEL_FEATURES),
            row["ln_ic50"],
        )
        for row_key, row in expected_csv_rows(data_dir).items()
        if row["tcga_desc"] not in (None, "UNCLASSIFIED")
        and any(row[feature] != "UNKNOWN" for feature in CELL_LINE_FEATURES)
        and row["ln_ic50"] is not None
    ]
    assert_same_rows(answer(streams.stream_clean_encode), expected)


def test_every_column_of_every_file_is_profiled(answer, data_dir):
    tables = {
        ("csv_files", f["file_id"]): extract_raw_csv_columns(f["file_bytes"])
        for f in read_rows(data_dir, "csv_files")
    }
    for layout in LAYOUTS:
        tables |= {
            ("zip_files", file_id): extract_raw_csv_columns(content)
            for file_id, (_, content) in members(data_dir, layout).items()
        }
    for file in read_rows(data_dir, "xlsx_files"):
        rows = files.read_sheet_rows(file["file_bytes"]) or {}
        tables["xlsx_files", file["file_id"]] = extract_raw_columns(
            rows.pop(1, []), rows
        )

    def profile_column(fields: list[str | None]) -> tuple:
        non_null = [field for field in fields if field is not None]
        counts = len(fields), len(fields) - len(non_null)
        if not all(map(files.is_number, non_null)):
            return (
                "categorical",
                *counts,
                len(set(non_null)),
                *[None] * 7,
                most_frequent(non_null),
            )
        numbers = list(map(float, non_null))
        mean = statistics.mean(numbers) if numbers else None
        std = statistics.stdev(numbers) if numbers[1:] else None
        quartiles = (
            np.quantile(numbers, [0, 0.25, 0.5, 0.75, 1]).tolist()
            if numbers
            else [None] * 5
        )
        return "numeric", *counts, len(set(numbers)), mean, std, *quartiles, None

    expected = [
        (*file_key, header, *profile_column(list(fields.values())))
        for file_key, columns in tables.items()
        for header, fields in columns.items()
        if header
    ]
    assert_same_rows(answer(ingestion.job_profile_deliveries), expected)


def test_features_are_prepared_from_inferred_schema(answer, data_dir):
    rows = defaultdict(dict)
    for file in read_rows(data_dir, "csv_files"):
        for header, fields in extract_raw_csv_columns(file["file_bytes"]).items():
            for row_no, field in fields.items():
                rows[file["file_id"], row_no] |= (
                    {} if field is None else {header: field}
                )
    keys_by_hash = sorted(rows, key=lambda key: hashlib.md5(b"42:%d:%d" % key).digest())
    test_keys = set(keys_by_hash[: -(-len(rows) // 5)])
    train_rows = [row for key, row in rows.items() if key not in test_keys]
    feature_cols = sorted(
        {header for row in train_rows for header in row}
        - {"LN_IC50", "COSMIC_ID", "DRUG_ID"}
    )
    numeric_cols = [
        name
        for name in feature_cols
        if all(files.is_number(row.get(name, "0")) for row in rows.values())
    ]

    scaled, one_hot_indices, n_slots = (
        defaultdict(list),
        defaultdict(list),
        len(numeric_cols),
    )
    for name in feature_cols:
        train_values = [row[name] for row in train_rows if name in row]
        if name in numeric_cols:
            median = statistics.median(map(float, train_values))
            imputed = [float(row.get(name, median)) for row in train_rows]
            center = statistics.mean(imputed)
            scale = statistics.pstdev(imputed) or 1
            for key, row in rows.items():
                scaled[key].append((float(row.get(name, median)) - center) / scale)
        else:
            slots = {
                value: [n_slots + n]
                for n, value in enumerate(sorted(set(train_values)))
            }
            mode = most_frequent(train_values)
            n_slots += len(slots)
            for key, row in rows.items():
                one_hot_indices[key] += slots.get(row.get(name, mode), [])
    targets = {
        key: float(row["LN_IC50"])
        for key, row in rows.items()
        if files.is_number(row.get("LN_IC50", ""))
    }
    splits = {key: "test" if key in test_keys else "train" for key in rows}
    assert_same_rows(
        [
            (*row[:4], *row[4], *row[5:])
            for row in answer(features.job_prepare_inferred)
        ],
        [
            (
                *key,
                splits[key],
                targets.get(key),
                *scaled[key],
                one_hot_indices[key],
                n_slots,
            )
            for key in rows
        ],
    )
