"""Tests that streaming results match batch results regardless of input order, batching, restarts and replays."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from dosegrid.plans.settings import default_settings
from dosegrid.queries import streams
from dosegrid.sources.outputs import get_latest_run
from dosegrid.sources.tables import read_table, table_location
from dosegrid.streaming import encoding, refits, summaries
from dosegrid.streaming.keyed_table import KeyedTable
from dosegrid.streaming.runner import StreamOptions
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)
from tests.screens import read_rows, write_table

ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1, batches_per_snapshot=2)

STREAMS = {
    "missing_rates": (
        "curve_fits",
        summaries.missing_rates,
        streams.STREAM_MISSING_RATES_SQL,
    ),
    "group_moments": (
        "curve_fits",
        summaries.group_moments,
        streams.STREAM_GROUP_MOMENTS_SQL,
    ),
    "effect_sizes": (
        "responses",
        summaries.effect_sizes,
        streams.STREAM_WITHIN_GROUP_SIGNAL_SQL,
    ),
    "daily_refits": ("refits", refits.daily_refits, streams.STREAM_DAILY_REFITS_SQL),
    "latest_refits": ("refits", refits.latest_refits, streams.STREAM_LATEST_REFIT_SQL),
}


def write_input_files(
    data_dir: str, table_name: str, input_dir: Path, *split_ids: int
) -> str:
    """Shuffle a table into three splits and write each selected split as one file in the input directory."""
    rows = read_rows(data_dir, table_name)
    random.Random(3).shuffle(rows)
    for split_id in split_ids:
        write_table(input_dir / f"{split_id}.parquet", table_name, rows[split_id::3])
    return str(input_dir)


@pytest.mark.parametrize("name", STREAMS)
def test_resumed_stream_matches_batch_result(spark, awkward_dir, tmp_path, name):
    table_name, job, sql = STREAMS[name]
    static_inputs = (
        [table_location(awkward_dir, "cancer_codes")] if name == "group_moments" else []
    )
    for split_ids in ([0], [1, 2]):
        input_dir = write_input_files(
            awkward_dir, table_name, tmp_path / "inbox", *split_ids
        )
        result_df = job(
            spark,
            input_dir,
            *static_inputs,
            str(tmp_path / "output"),
            pacing=ONE_FILE_PER_BATCH,
        ).finish()
    assert_matches_sql(result_df, sql, awkward_dir)


@pytest.mark.parametrize("name", ["daily_refits", "latest_refits"])
def test_replaying_uncommitted_batch_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    table_name, job, sql = STREAMS[name]
    input_dir = write_input_files(awkward_dir, table_name, tmp_path / "inbox", 0, 1, 2)
    output_dir = str(tmp_path / "output")
    original_upsert = KeyedTable.upsert

    def fail_after_second_upsert(keyed_table, changes, batch_id):
        original_upsert(keyed_table, changes, batch_id)
        if batch_id == 1:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", fail_after_second_upsert)
        job(spark, input_dir, output_dir, ONE_FILE_PER_BATCH).finish()
    assert_matches_sql(
        job(spark, input_dir, output_dir, ONE_FILE_PER_BATCH).finish(), sql, awkward_dir
    )


@pytest.mark.parametrize("name", ["effect_sizes", "latest_refits"])
def test_stream_without_input_files_returns_empty_table(spark, tmp_path, name):
    (tmp_path / "inbox").mkdir()
    assert (
        STREAMS[name][1](spark, str(tmp_path / "inbox"), str(tmp_path / "output"))
        .finish()
        .count()
        == 0
    )


def test_keyed_table_shuffles_and_rewrites_only_changed_data(spark, table, tmp_path):
    schema = "key bigint, version int"
    keyed_table = KeyedTable(
        spark,
        str(tmp_path),
        table(schema, []).schema,
        ["key"],
        ["version"],
        batches_per_snapshot=2,
    )
    expected = dict.fromkeys([None, *range(99)], 1)
    with default_settings(spark, {"spark.sql.files.maxRecordsPerFile": "10"}):
        keyed_table.upsert(table(schema, expected.items()), 1)
        assert "Exchange" not in get_physical_plan(keyed_table.read())

        keyed_table.upsert(table(schema, [(None, 2), (3, 2), (4, 0), (500, 1)]), 2)
        expected |= {None: 2, 3: 2, 500: 1}
        assert "BroadcastHashJoin" in get_physical_plan(
            keyed_table.read()
        ) and "SortMergeJoin" not in get_physical_plan(keyed_table.read())
        assert_same_rows(keyed_table.read(), expected.items())
        for batch_id, key in ((3, 50), (5, 70)):
            keyed_table.upsert(table(schema, [(key, 2)]), batch_id)
    metrics = get_latest_run(spark, f"{tmp_path}/snapshots").figures
    assert metrics["files_rewritten"] == 1 and metrics["files_kept"] >= 10
    assert_same_rows(keyed_table.read(), (expected | {50: 2, 70: 2}).items())


def test_resumed_encoding_reuses_initial_codes_and_quarantines_invalid_records(
    spark, awkward_dir, tmp_path
):
    responses_df = read_table(spark, awkward_dir, "responses")
    output_dir = str(tmp_path / "output")
    for split_ids, wide_df in (
        ([0], responses_df),
        ([1, 2], responses_df.filter("tcga_desc = 'aaa'")),
    ):
        input_dir = write_input_files(
            awkward_dir, "csv_files", tmp_path / "inbox", *split_ids
        )
        encoded_df = encoding.clean_and_encode(
            spark, input_dir, wide_df, output_dir, ONE_FILE_PER_BATCH
        ).finish()
    assert_same_rows(
        encoded_df, collect_rows(streams.stream_clean_encode(spark, awkward_dir))
    )
    statuses_df = (
        spark.read.parquet(f"{output_dir}/records").select("status").distinct()
    )
    assert_same_rows(
        statuses_df, [("good",), ("bad",), ("no_target",), ("unreadable",)]
    )


def test_daily_refits_use_utc_regardless_of_session_time_zone(spark, awkward_dir):
    non_utc_session = spark.newSession()
    non_utc_session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    daily_df = streams.stream_daily_refits(non_utc_session, awkward_dir)
    assert_matches_sql(daily_df, streams.STREAM_DAILY_REFITS_SQL, awkward_dir)
