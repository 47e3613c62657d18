"""A small, fully synthetic drug screen dataset covering the edge cases that the schemas allow."""

import csv
import hashlib
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from dosegrid.screen import CELL_LINE_FEATURES
from dosegrid.sources.layouts import (
    CELL_LINE_SHEETS,
    CURVE_FIT_FILES,
    RESPONSE_FILES,
    TABLES,
    Layout,
)
from tests.files import build_csv_bytes, build_workbook_bytes, build_zip_bytes

Rows = Sequence[Mapping[str, object]]

NAN = float("nan")
START_TIME = datetime(2025, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
# Strings that differ only in case, whitespace or Unicode normalization form, or that need quoting in SQL or CSV.
_EDGE_CASE_LABELS = (
    "lung",
    "Lung",
    "lung ",
    "café",
    "café",
    "",
    "it's ${x}\\",
    'a,"b"\nc',
    "～",
    "\U0001f9ec",
)
_CANCER_TYPES = ("AAA", "AAA", "AAA", "b/b", "aaa", "UNCLASSIFIED", "MISSING", None)


def write_table(path: Path, name: str, rows: Rows) -> str:
    """Write rows to a single Parquet file with the schema of table `name`. Missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLES[name].items()}
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path, row_group_size=1500)
    return str(path)


def write_screen(data_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write every table to the data directory. Tables missing from `tables` are written empty."""
    for name in TABLES:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def generate_edge_case_screen() -> dict[str, Rows]:
    """Generate tables with hot keys, ties, NaN, -0.0, constant and all-null columns, duplicates and corrupt files."""
    rng = random.Random(7)
    cell_lines = [_make_cell_line(rng, index) for index in range(60)]
    drugs = [_make_drug(rng, index) for index in range(25)]
    responses = [
        _make_measurement(rng, cell_lines, drugs) | {"row_no": 3 * index - 50}
        for index in range(6003)
    ]
    for row in responses:
        # Only rows guaranteed to be in the test split get a value, so this column is all null in training.
        row["methylation"] = (
            "Y" if hashlib.md5(b"42:%d" % row["row_no"]).hexdigest() < "2" else None
        )
    fits = [
        _make_curve_fit(
            rng, index, _make_measurement(rng, cell_lines, drugs, hot_share=0.01)
        )
        for index in range(700)
    ]
    cell_line_rows = cell_lines[:-5] + [
        cell_line | {"medium": None, "msi": "A"} for cell_line in cell_lines[:-5:3]
    ]
    codes = [("TCGA Label", "Name"), ("AAA", "old"), ("AAA", "Same"), ("aaa", "Same")]
    codes += [("b/b", "x"), ("b/b", None), (None, "y")]
    return {
        "responses": responses,
        "curve_fits": fits + fits[:40] + [fits[41]] * 300,
        "cell_lines": [*cell_line_rows, {"sample_name": "TOTAL:"}],
        "compounds": [
            *drugs[:-2],
            drugs[0] | {"drug_target": "", "pathway": None},
            drugs[1],
        ],
        "cancer_codes": [
            {"row_no": row_no, "code": code, "full_name": name}
            for row_no, (code, name) in enumerate(codes)
        ],
        "refits": _make_refits(rng),
        "csv_files": _make_file_rows(_make_csv_files(responses), "csv"),
        "zip_files": _make_archives(responses, fits),
        "xlsx_files": _make_file_rows(_make_workbooks(cell_lines, codes), "xlsx"),
    }


def _make_cell_line(rng: random.Random, index: int) -> dict:
    features = {
        feature: rng.choice((*_EDGE_CASE_LABELS[:4], "UNKNOWN", None))
        for feature in CELL_LINE_FEATURES
    }
    if index % 10 == 9:
        features = dict.fromkeys(CELL_LINE_FEATURES, "UNKNOWN") | (
            {"growth": None} if index % 20 == 9 else {}
        )
    assays = {"cna": "Y", "gene_expression": rng.choice("YN"), "methylation": None}
    tcga_desc = "AAA" if index == 0 else rng.choice(_CANCER_TYPES)
    names = {
        "cell_line_name": f"{_EDGE_CASE_LABELS[index % 10]}{index // 20}",
        "cancer_type": rng.choice(_CANCER_TYPES),
    }
    return {
        "cosmic_id": 2**40 * (index % 2) + index,
        "tcga_desc": tcga_desc,
        **names,
        **features,
        **assays,
    }


def _make_drug(rng: random.Random, index: int) -> dict:
    target = rng.choice((*_EDGE_CASE_LABELS, "MISSING", None))
    pathway = (*_EDGE_CASE_LABELS, None)[index % 11]
    return {
        "drug_id": 7 * index - 5,
        "drug_name": f"d{index // 2}",
        "drug_target": target,
        "pathway": pathway,
    }


def _make_measurement(
    rng: random.Random, cell_lines: Rows, drugs: Rows, hot_share: float = 1 / 3
) -> dict:
    row = (
        {**cell_lines[0], **drugs[0]}
        if rng.random() < hot_share
        else {**rng.choice(cell_lines), **rng.choice(drugs)}
    )
    row["ln_ic50"] = (
        round(rng.gauss(row["drug_id"] % 5 + row["cosmic_id"] % 3 - 3, 1) * 8) / 8
    )
    if row["tcga_desc"] in (None, "UNCLASSIFIED") and rng.random() < 0.1:
        row["ln_ic50"] = rng.choice((NAN, NAN, NAN, 60.0))
    if rng.random() < 0.004:
        row["tissue_2"] = "rare"
    row["auc"] = rng.choice((0.0, -0.0, 0.25, 0.5, 0.5, 0.5, 1.0, NAN, None))
    row["z_score"] = rng.choice((rng.gauss(0, 1), rng.gauss(0, 4), None))
    return row | {key: None for key in ("cosmic_id", "drug_id") if rng.random() < 0.03}


def _make_curve_fit(rng: random.Random, curve_id: int, measurement: dict) -> dict:
    return measurement | {
        "nlme_curve_id": curve_id,
        "nlme_result_id": rng.choice((1, 2, None)),
        "putative_target": measurement["drug_target"],
        "pathway_name": measurement["pathway"],
        "ln_ic50": (
            None
            if measurement["pathway"] == "Lung"
            else rng.choice((*[measurement["ln_ic50"]] * 9, NAN))
        ),
        "min_conc": 0.1,
        "max_conc": rng.choice((1.0, 10.0, NAN, None)),
    }


def _make_refits(rng: random.Random) -> list[dict]:
    refits = []
    for refit_id in range(400):
        fitted_at = START_TIME + timedelta(
            hours=6 * rng.randrange(12), microseconds=-rng.randrange(2)
        )
        day = timedelta(hours=24)
        delay = rng.choice(
            (timedelta(0), day, day + timedelta(microseconds=1), timedelta(weeks=9))
        )
        refits.append(
            {
                "refit_id": refit_id,
                "nlme_curve_id": rng.choice(
                    (41, rng.randrange(650, 750), rng.randrange(650, 750), None)
                ),
                "cosmic_id": rng.choice((0, 2, 999, None)),
                "drug_id": rng.choice((-5, 2, 16, 999, None)),
                "tcga_desc": rng.choice((*_CANCER_TYPES, "new")),
                "ln_ic50": rng.choice((rng.random(), rng.random(), NAN, None)),
                "withdrawn": rng.choice((True, False, False, None)),
                "fitted_at": None if refit_id % 17 == 0 else fitted_at,
                "sent_at": fitted_at + delay,
            }
        )
    return refits + refits[::9]


def _make_sheet_rows(
    layout: Layout, rows: Rows, columns: Sequence[str] | None = None
) -> list[list]:
    columns = columns or layout.columns
    return [
        [layout.headers[column] for column in columns],
        *([row.get(column) for column in columns] for row in rows),
    ]


def _make_csv_files(responses: Rows) -> list[bytes]:
    valid_csv = build_csv_bytes(_make_sheet_rows(RESPONSE_FILES, responses[:60]))
    unseen_rows = [
        row | {"msi": "never seen", "ln_ic50": row["z_score"]}
        for row in responses[60:90]
    ]
    reordered_csv = build_csv_bytes(
        _make_sheet_rows(RESPONSE_FILES, unseen_rows, RESPONSE_FILES.columns[:0:-1]),
        "\r\n",
        csv.QUOTE_ALL,
    )
    raw_ids = [
        "7.0",
        "6.3E1",
        "+8",
        "1.5",
        "1e-1",
        "9223372036854775807",
        "9223372036854775808",
        " 7",
        "NA",
        "x",
        "7\n",
    ]
    raw_ids.append("1e2147483647")
    malformed_rows = [["COSMIC_ID", "Plate [a.b]", "LN_IC50", "TCGA_DESC", "LN_IC50"]]
    malformed_rows += [[raw_id, 1, ".5", "AAA", "x"] for raw_id in raw_ids]
    malformed_rows += [
        [2],
        [],
        [2, 1, "1e999"],
        [2, 1, "1d"],
        [2, 1, 3, "N/A", 5, 6],
        [""],
    ]
    # Deliberately unreadable: no header, invalid UTF-8, and truncated inside a quoted field.
    corrupt_csvs = [
        b"",
        b"\n\r\n",
        b"COSMIC_ID\n\xff\n",
        b'COSMIC_ID,TARGET\n1,a\n2,"cut ""off""',
    ]
    return [
        valid_csv,
        b"\xef\xbb\xbf" + reordered_csv,
        build_csv_bytes(malformed_rows),
        valid_csv.splitlines()[0],
        *corrupt_csvs,
        valid_csv,
    ]


def _make_archives(responses: Rows, fits: Rows) -> list[dict]:
    responses_csv = build_csv_bytes(_make_sheet_rows(RESPONSE_FILES, responses[:400]))
    fits_csv = build_csv_bytes(_make_sheet_rows(CURVE_FIT_FILES, fits))
    missing_key_csv = build_csv_bytes(
        _make_sheet_rows(
            CURVE_FIT_FILES, fits[:30], ["cosmic_id", "tcga_desc", "ln_ic50"]
        )
    )
    contents = [
        (
            "responses",
            build_zip_bytes(
                {
                    "out/": b"",
                    "notes.txt": "hello",
                    "out/däta.CSV": responses_csv,
                    "other.csv": fits_csv,
                }
            ),
        ),
        ("curve_fits", build_zip_bytes({"fits.csv": fits_csv})),
        ("curve_fits", build_zip_bytes({"keyless.csv": missing_key_csv})),
        ("curve_fits", build_zip_bytes({"notes.txt": "no data"})),
        ("curve_fits", build_zip_bytes({"empty.csv": b""})),
        ("responses", build_zip_bytes({})),
        ("responses", build_zip_bytes({"cut.csv": responses_csv})[:200]),
        ("plates", build_zip_bytes({"notes.txt": "another layout"})),
    ]
    contents.append(contents[0])
    files = _make_file_rows([content for _, content in contents], "zip")
    return [
        file | {"layout": layout}
        for file, (layout, _) in zip(files, contents, strict=True)
    ]


def _make_workbooks(cell_lines: Rows, codes: Sequence[tuple]) -> list[bytes]:
    edge_case_rows = [
        {"cosmic_id": value, "wes": 12, "msi": "n/a"}
        for value in ("2.0", "4.0E0", 4.0, 2.5, "TOTAL:", None)
    ]
    decode_sheet = [["Codes:"], [], *codes, ["NA", "a null word"]]
    workbook = build_workbook_bytes(
        {
            "Lines": _make_sheet_rows(
                CELL_LINE_SHEETS, [*cell_lines[:30], {}, *edge_case_rows]
            ),
            "Decode": decode_sheet,
        }
    )
    partial_sheet = _make_sheet_rows(
        CELL_LINE_SHEETS, cell_lines[20:], ["growth", "cosmic_id", "tissue_1"]
    )
    return [
        workbook,
        build_workbook_bytes(
            {"x": partial_sheet, "decode": decode_sheet}, shared_strings=False
        ),
        workbook[:100],
        workbook,
    ]


def _make_file_rows(contents: Sequence[bytes], extension: str) -> list[dict]:
    """Build file rows with descending IDs. The last file has the same name as the first."""
    names = [
        f"lab/{index % (len(contents) - 1)}.{extension}"
        for index in range(len(contents))
    ]
    return [
        {
            "file_id": 5 - index,
            "file_name": name,
            "arrived_at": START_TIME,
            "file_bytes": content,
        }
        for index, (name, content) in enumerate(zip(names, contents, strict=True))
    ]
