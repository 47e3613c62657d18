"""Tests for reading files from tables and directories, and for atomic output writes."""

import csv
import random
import re
import zipfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, spark_partition_id, unix_seconds

from dosegrid.plans.settings import default_settings
from dosegrid.sources import archives
from dosegrid.sources.archives import list_members, read_archives
from dosegrid.sources.csv_exports import UnreadableExportError, read_csv_export
from dosegrid.sources.csv_files import infer_layout, read_csv_files
from dosegrid.sources.files import NOT_OPENED_REASON, open_files
from dosegrid.sources.layouts import CELL_LINE_SHEETS, RESPONSE_FILES, Layout
from dosegrid.sources.outputs import get_latest_run, new_run
from dosegrid.sources.records import good_records
from dosegrid.sources.tables import load_table, read_table
from dosegrid.sources.workbooks import parse_workbooks, read_sheets
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.files import build_csv_bytes, build_workbook_bytes, build_zip_bytes
from tests.screens import read_rows

TEXT_LAYOUT = Layout("texts", {"a": "string", "b": "string"}, {"a": "A", "b": "B"})


@pytest.fixture(scope="module")
def delivered(table):
    schema = "file_id bigint, file_name string, file_bytes binary"
    return lambda *contents: table(
        schema, [(n, f"file {n}", content) for n, content in enumerate(contents)]
    )


def get_valid_text_records(records_df):
    return good_records(records_df).drop("file_name")


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(*[st.text('x,"\n\\ é \U0001f9ec', max_size=6)] * 2),
        min_size=40,
        max_size=80,
    )
)
def test_text_round_trips_across_csv_dialects(delivered, records):
    dialects = [
        (newline, quoting)
        for newline in ("\n", "\r\n")
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    ]
    files_df = delivered(
        *(build_csv_bytes([("A", "B"), *records], *dialect) for dialect in dialects)
    )
    expected = [
        (file_id, n, a or None, b or None)
        for file_id in range(4)
        for n, (a, b) in enumerate(records, start=1)
    ]
    assert_same_rows(
        get_valid_text_records(read_csv_files(files_df, TEXT_LAYOUT)), expected
    )


def test_parses_unescaped_quotes_blank_lines_and_large_fields(delivered):
    large_field = 'x"\r\n,' * 200_000
    files_df = delivered(
        b'\n\nB,A\n5" dish,"a"b\r\n\r\n \n"x\r\n\r\ny"',
        build_csv_bytes([["A"], [large_field]]),
    )
    records_df = read_csv_files(files_df, TEXT_LAYOUT)
    expected = [
        (0, 1, "ab", '5" dish'),
        (0, 2, None, " "),
        (0, 3, None, "x\r\n\r\ny"),
        (1, 1, large_field, None),
    ]
    assert_same_rows(get_valid_text_records(records_df), expected)
    assert "Python" not in get_physical_plan(
        records_df
    ) and "Arrow" not in get_physical_plan(records_df)


def test_large_file_is_processed_in_multiple_partitions(delivered):
    records_df = good_records(
        read_csv_files(delivered(b"A,B\n" + b"x,y\n" * 20_000), TEXT_LAYOUT)
    )
    partition_counts_df = records_df.groupBy(spark_partition_id()).count()
    assert records_df.select("record_no").distinct().count() == 20_000
    assert partition_counts_df.count() > 1


def test_shuffles_only_records_from_large_files(spark, tmp_path, monkeypatch):
    for i in range(40):
        (tmp_path / f"{i}.csv").write_bytes(
            b"A,B\n" + b"x,y\n" * (5000 if i == 0 else 2)
        )
    assert "Exchange" not in get_physical_plan(
        read_csv_files(open_files(spark, str(tmp_path), "csv"), TEXT_LAYOUT)
    )
    monkeypatch.setattr("dosegrid.sources.files.LARGE_FILE_BYTES", 1000)
    records_df = good_records(
        read_csv_files(open_files(spark, str(tmp_path), "csv"), TEXT_LAYOUT)
    )
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange", get_physical_plan(records_df), re.MULTILINE
            )
        )
        == 1
    )
    assert "GreaterThan(length,1000)" in get_physical_plan(records_df)
    assert records_df.count() == 5078


def test_id_overflow_marks_record_bad_without_failing_read(delivered):
    id_layout = Layout("ids", {"id": "bigint"}, {"id": "ID"})
    # The first three IDs are synthetic values that overflow bigint.
    rows = [["ID"], ["1e2147483647"], ["-1e99999999999"], ["1e19"], ["0.0001e22"]]
    for records_df in (
        read_csv_files(delivered(build_csv_bytes(rows)), id_layout),
        read_archives(
            delivered(build_zip_bytes({"ids.csv": build_csv_bytes(rows)})), id_layout
        ),
        read_sheets(delivered(build_workbook_bytes({"ids": rows})), id_layout),
    ):
        assert_same_rows(
            records_df.select("status", "id"),
            [("readable", None), *[("bad", None)] * 3, ("good", 10**18)],
        )


def test_bad_record_includes_raw_fields_and_reason(delivered):
    numeric_layout = Layout(
        "numbers", {"id": "bigint", "y": "double"}, {"id": "ID", "y": "Y"}
    )
    # The first three records are deliberately malformed.
    records_df = read_csv_files(
        delivered(b"ID,Y\n1.5,1\n1,>3\n1,2,\n1,2\n"), numeric_layout
    )
    assert_same_rows(
        records_df.filter("status = 'bad'").select("record_no", "reason", "fields"),
        [
            (1, "id is no whole number", ["1.5", "1"]),
            (2, "y is no finite number", ["1", ">3"]),
            (3, "more fields than the header", ["1", "2", ""]),
        ],
    )


def test_reads_files_with_inferred_layout(delivered):
    files_df = delivered(
        b"id,Dose (uM),status\n1,2,ok\n", b"Dose (uM),a.b,id\n0.5,7x,NA\n"
    )
    records_df = get_valid_text_records(
        read_csv_files(files_df, infer_layout(files_df))
    ).drop("file_id", "record_no")
    assert records_df.dtypes == [
        ("Dose (uM)", "double"),
        ("a.b", "string"),
        ("id", "bigint"),
        ("status (2)", "string"),
    ]
    assert_same_rows(records_df, [(2.0, None, 1, "ok"), (0.5, "7x", None, None)])


@pytest.mark.parametrize("part_bytes", [1, 7, 64])
def test_chunked_archive_read_matches_unchunked_read(
    delivered, monkeypatch, part_bytes
):
    content = (
        b'\xef\xbb\xbf"A",B\r\n'
        + 'é,"two\r\n\r\n""lines"""\r\n\n5" dish,x\r\r\n1,2,3\n'.encode() * 9
    )
    # Synthetic archive members; the last three are deliberately unreadable.
    members = [
        content,
        content + b"last",
        b"A,B\n\n\n" + b"\n" * 70,
        b"\r\n" * 40,
        content + b'1,"cut',
        b"\xff" + content,
    ]
    files_df = delivered(*(build_zip_bytes({"data.csv": member}) for member in members))
    expected = collect_rows(read_archives(files_df, TEXT_LAYOUT))
    monkeypatch.setattr(archives, "PART_BYTES", part_bytes)
    assert archives.open_archives(files_df).count() > len(members)
    assert_same_rows(read_archives(files_df, TEXT_LAYOUT), expected)


def test_corrupt_archive_member_is_listed_but_not_loaded(delivered):
    # Alter the stored bytes to force a checksum mismatch.
    files_df = delivered(
        build_zip_bytes({"data.csv": "A,B\nright,1\n"}, zipfile.ZIP_STORED).replace(
            b"right", b"wrong"
        )
    )
    assert list_members(files_df).first().status == "ok"
    assert collect_rows(read_archives(files_df, TEXT_LAYOUT).select("status")) == [
        ("unreadable",)
    ]


def test_parses_formulas_blank_headers_and_cells_without_addresses(delivered):
    rows_xml = (
        '<row><c t="inlineStr"><is><t>A</t></is></c><c/><c t="str"><f>"B"</f><v>B</v></c></row>'
        '<row><c><v>1.50</v></c><c/><c t="e"><v>#N/A</v></c></row>'
        '<row r="7"><c r="A7" s="1"/></row>'
        '<row><c r="C8" t="b"><v>1</v></c><c r="AB8"><v>9</v></c></row>'
    )
    files_df = delivered(
        build_workbook_bytes({"first": rows_xml}), build_zip_bytes({"no": "workbook"})
    )
    sheets_df = parse_workbooks(files_df)
    assert sheets_df.filter("file_id = 0").first().header[:4] == [
        "A",
        "Unnamed: 1",
        "B",
        "Unnamed: 3",
    ]
    assert sheets_df.filter("file_id = 1").first().status == "unreadable"
    assert_same_rows(
        get_valid_text_records(read_sheets(files_df, TEXT_LAYOUT)),
        [(0, 2, "1.50", None), (0, 8, None, "1")],
    )


def test_large_sheet_is_emitted_in_chunks_unless_malformed(delivered, monkeypatch):
    rows_xml = "".join(
        f"<row><c><v>{value}</v></c></row>" for value in ["A", *range(9)]
    )
    # The second sheet ends with a deliberately invalid cell address.
    files_df = delivered(
        build_workbook_bytes({"long": rows_xml}),
        build_workbook_bytes({"long": f'{rows_xml}<row><c r="1"/></row>'}),
    )
    expected = collect_rows(read_sheets(files_df, TEXT_LAYOUT))
    monkeypatch.setattr("dosegrid.sources.workbooks.PART_ROWS", 3)
    assert_same_rows(
        parse_workbooks(files_df).groupBy("file_id", "status").count(),
        [(0, None, 4), (1, "unreadable", 1)],
    )
    assert_same_rows(read_sheets(files_df, TEXT_LAYOUT), expected)


def test_every_file_in_directory_is_loaded_or_reported(spark, tmp_path):
    hidden = ["_b.csv", "_lab2/c.csv", ".d.CSV", "lab/_e.csv", "_metadata.csv"]
    visible = ["a.csv", "_day=1/f.csv", "_metadata/g.csv"]
    for name in visible + hidden:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("A\n1\n")
    (tmp_path / "empty.csv").touch()
    (tmp_path / "_SUCCESS").touch()
    file_status_df = read_csv_files(
        open_files(spark, str(tmp_path), "csv"), TEXT_LAYOUT
    ).filter("record_no = 0")
    expected = [
        ("empty.csv", "there is no header"),
        *((name, None) for name in visible),
    ]
    assert_same_rows(
        file_status_df.select("file_name", "reason"),
        expected + [(name, NOT_OPENED_REASON) for name in hidden],
    )


@pytest.mark.parametrize(
    ("kind", "read", "layout"),
    [
        ("csv", read_csv_files, RESPONSE_FILES),
        ("zip", read_archives, RESPONSE_FILES),
        ("xlsx", read_sheets, CELL_LINE_SHEETS),
    ],
)
def test_directory_and_table_sources_return_same_records(
    spark, data_dir, tmp_path, kind, read, layout
):
    for file in read_rows(data_dir, f"{kind}_files"):
        (tmp_path / f"{file['file_id']}.{kind}").write_bytes(file["file_bytes"])
    files_df = read_table(spark, data_dir, f"{kind}_files").drop("layout")
    expected_df = read(
        files_df.withColumn("file_name", expr(f"concat(file_id, '.{kind}')")), layout
    ).drop("file_id")
    assert_same_rows(
        read(open_files(spark, str(tmp_path), kind), layout).drop("file_id"),
        collect_rows(expected_df),
    )


def test_open_files_returns_relative_paths_and_stable_ids(spark, tmp_path):
    input_dir = tmp_path / "in box"
    (input_dir / "lab 1").mkdir(parents=True)
    (input_dir / "lab 1" / "b%20.CSV").write_text("A\n1\n")
    (input_dir / "notes.txt").write_text("not a delivery")
    before = collect_rows(open_files(spark, str(input_dir), "csv"))
    (input_dir / "a.csv").write_text("A\n2\n")
    after = collect_rows(open_files(spark, str(input_dir), "csv"))
    assert sorted(name for _, name, *_ in after) == ["a.csv", "lab 1/b%20.CSV"]
    assert set(before) < set(after)
    assert (
        open_files(spark, str(input_dir / "a.csv"), "csv").first().file_name == "a.csv"
    )


def test_csv_export_applies_schema_and_numbers_rows_in_file_order(spark, tmp_path):
    header = ["Screen Medium", "extra", "cosmic_id", "LN_IC50"]
    (tmp_path / "2.csv").write_bytes(build_csv_bytes([header, ["N/A", "x", "", "3"]]))
    (tmp_path / "1.csv").write_bytes(
        build_csv_bytes(
            [header, ['a,"b"\nc\\', "x", "7.0", "1"], [" ", "x", "8", "NaN"]]
        )
    )
    responses_df = load_table(spark, str(tmp_path), "responses")
    assert responses_df.columns == ["row_no", "cosmic_id", "ln_ic50", "medium"]
    assert_same_rows(
        responses_df,
        [(1, 7, 1.0, 'a,"b"\nc\\'), (2, 8, None, " "), (3, None, 3.0, None)],
    )


def test_csv_export_without_multiline_fields_is_split_across_tasks(spark, tmp_path):
    (tmp_path / "wide.csv").write_bytes(
        build_csv_bytes([["DRUG_ID", "TARGET"], *([n, "a,b"] for n in range(1, 3001))])
    )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        responses_df = load_table(spark, str(tmp_path), "responses")
    assert len(responses_df.inputFiles()) > 1
    assert_same_rows(responses_df, [(n, n, "a,b") for n in range(1, 3001)])


def test_csv_export_preserves_row_numbers_booleans_and_timestamps(spark, tmp_path):
    (tmp_path / "codes.csv").write_text("row_no,code\n7,a\n")
    (tmp_path / "refits.csv").write_text(
        "refit_id,withdrawn,sent_at\n1,true,1970-01-01 00:00:05Z\n"
    )
    assert collect_rows(
        load_table(spark, str(tmp_path / "codes.csv"), "cancer_codes")
    ) == [(7, "a")]
    refits_df = load_table(spark, str(tmp_path / "refits.csv"), "refits")
    assert collect_rows(refits_df.select("withdrawn", unix_seconds("sent_at"))) == [
        (True, 5)
    ]


@pytest.mark.parametrize(
    ("faulty", "complaint"),
    [
        (b"COSMIC_ID\n1.5\n", r"cosmic_id is no whole number in .*faulty.csv: \[1.5\]"),
        (
            b"DRUG_NAME,PATHWAY_NAME\nMEK1, MEK2,ERK\n",
            "more fields than the header in .*faulty.csv",
        ),
        (b'DRUG_NAME\na\n"b\nc\n', "ends inside quotes in .*faulty.csv"),
        (b"DRUG_NAME\n\xff\n", "not UTF-8 in .*faulty.csv"),
        (
            b"1,a\n2,b\n",
            "none of the declared columns in .*faulty.csv; its header is 1, a",
        ),
    ],
)
def test_malformed_csv_export_raises_with_file_name(spark, tmp_path, faulty, complaint):
    # Each test case is deliberately malformed in one way.
    (tmp_path / "faulty.csv").write_bytes(faulty)
    (tmp_path / "sound.csv").write_text("DRUG_NAME\na\n")
    with pytest.raises((PySparkException, UnreadableExportError), match=complaint):
        load_table(spark, str(tmp_path), "curve_fits")


def test_csv_export_split_at_any_line_matches_read_csv_files(
    spark, delivered, tmp_path
):
    rng = random.Random(5)
    fields = [
        "x",
        "é",
        "",
        '5" dish',
        '"a"b',
        '""',
        '"x\r\ny"',
        '"\n\n"',
        '",\n"",""\n,"',
        '"\n""\n"',
        '"a,b"',
    ]
    body = "".join(
        ",".join(rng.choices(fields, k=2)) + rng.choice(["\n", "\r\n", "\n\n"])
        for _ in range(300)
    )
    contents = [
        f"\ufeff\nA,B\r\n{body}".encode(),
        f'B,"A"\n{body}last'.encode(),
        b"B,A,A\n" + b"1,2,3\r\n" * 300,
    ]
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.csv").write_bytes(content)
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        export_df = read_csv_export(
            spark,
            str(tmp_path),
            {"row_no": "bigint", **TEXT_LAYOUT.types},
            TEXT_LAYOUT.headers,
        )
    records = sorted(
        collect_rows(
            get_valid_text_records(read_csv_files(delivered(*contents), TEXT_LAYOUT))
        )
    )
    assert len(records) == 901 and len(export_df.inputFiles()) > 3
    assert_same_rows(
        export_df,
        [(row_no, a, b) for row_no, (_, _, a, b) in enumerate(records, start=1)],
    )


def test_get_latest_run_returns_latest_committed_run(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    with pytest.raises(FileNotFoundError):
        get_latest_run(spark, output_dir)
    for row_count in (1, 2):
        with new_run(spark, output_dir) as run:
            run.write_and_report("numbers", spark.range(row_count), rows="count(*)")
    with pytest.raises(KeyboardInterrupt), new_run(spark, output_dir) as run:
        run.write("numbers", spark.range(3))
        raise KeyboardInterrupt
    latest_run = get_latest_run(spark, output_dir)
    assert (latest_run.read("numbers").count(), latest_run.figures) == (
        2,
        {"numbers": {"rows": 2}},
    )
