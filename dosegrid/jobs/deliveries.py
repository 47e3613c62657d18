"""Incremental ingestion that loads each delivered file exactly once, even across interruptions and reruns.

Files are committed in batches. A batch's records and ledger entries are written in a single run, so they
become visible atomically. The loaded tables and the ledger are the union of all runs.
Only one instance of the job may write to an output location at a time.
"""

import math
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dosegrid.functions.sql import (
    aggregate,
    with_columns,
    literal,
    join_literals,
    project,
)
from dosegrid.jobs.ingest import write_records_by_status
from dosegrid.operators.columns import union_tables
from dosegrid.plans.joins import lookup_join
from dosegrid.plans.parallel import run_concurrently
from dosegrid.plans.scratch import checkpoint, new_scratch_path
from dosegrid.plans.sized import Sized, materialize
from dosegrid.sources.archives import read_archives, with_layouts
from dosegrid.sources.csv_files import read_csv_files
from dosegrid.sources.files import Source, open_files
from dosegrid.sources.layouts import (
    ARCHIVE_LAYOUTS,
    CELL_LINE_SHEETS,
    RESPONSE_FILES,
    Layout,
    to_ddl,
    file_layout,
)
from dosegrid.sources.outputs import iter_completed_runs, new_run
from dosegrid.sources.records import BAD, GOOD, READABLE, UNREADABLE
from dosegrid.sources.workbooks import read_sheets

LOADED = "loaded"
RESENT = "resent"

# Maps each source type to its reader and supported layouts.
_READERS = {
    "csv_files": (read_csv_files, [RESPONSE_FILES]),
    "zip_files": (read_archives, ARCHIVE_LAYOUTS),
    "xlsx_files": (read_sheets, [CELL_LINE_SHEETS]),
}
_LEDGER_SCHEMA = "source string, file_id bigint, file_name string, digest string, status string, n_good bigint, n_bad bigint"


def load_deliveries(
    spark: SparkSession,
    csv_files: Source,
    archives: Source,
    workbooks: Source,
    output: str | None = None,
    files_per_commit: int = 1_000_000,
) -> DataFrame:
    """Load the files not yet recorded in the ledger under `output` and return the full ledger."""
    output = output or new_scratch_path(spark, "deliveries")
    files_by_source = {
        "csv_files": open_files(spark, csv_files, "csv"),
        "zip_files": with_layouts(open_files(spark, archives, "zip")),
        "xlsx_files": open_files(spark, workbooks, "xlsx"),
    }
    ledger_df = read_ledger(spark, output)

    def load_source(source: str) -> None:
        pending_files = _find_pending_files(
            files_by_source[source], ledger_df.filter(f"source = {literal(source)}")
        )
        for batch_filter in _build_id_range_filters(pending_files, files_per_commit):
            batch = pending_files.subset(
                lambda df, condition=batch_filter: df.filter(condition)
            )
            _commit_batch(
                source, files_by_source[source].filter(batch_filter), batch, output
            )

    run_concurrently(
        spark, *(partial(load_source, source) for source in files_by_source)
    )
    return read_ledger(spark, output)


def read_ledger(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per processed file, with its status and its good and bad record counts."""
    paths = [run.path("ledger") for run in iter_completed_runs(spark, output)]
    return (
        spark.read.schema(_LEDGER_SCHEMA).parquet(*paths)
        if paths
        else union_tables(spark, [], _LEDGER_SCHEMA)
    )


def read_loaded(spark: SparkSession, output: str, table: str) -> DataFrame:
    """Return all records loaded into `table` so far. Filter on `status` to select valid or quarantined records."""
    is_sheet_table = table == CELL_LINE_SHEETS.name
    position_types = (
        {"sheet_row": "bigint"}
        if is_sheet_table
        else {"member": "string", "record_no": "bigint"}
    )
    lineage_types = {
        "source": "string",
        "file_id": "bigint",
        "file_name": "string",
    } | position_types
    schema = to_ddl(
        {
            **lineage_types,
            **file_layout(table).types,
            "reason": "string",
            "fields": "array<string>",
        }
    )
    paths = [
        run.path(table)
        for run in iter_completed_runs(spark, output)
        if table in run.schemas
    ]
    if not paths:
        return union_tables(spark, [], f"{schema}, status string")
    records_df = spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
    return with_columns(
        records_df,
        status="regexp_extract(_metadata.file_path, '/status=([^/]+)/[^/]+$', 1)",
    )


def _find_pending_files(files_df: DataFrame, ledger_df: DataFrame) -> Sized:
    """Return the files not in the ledger, flagged `is_first` unless an earlier file has the same name and content.

    Pending files are identified by ID alone. File contents are read only within the pending ID range,
    and not at all if nothing is pending.
    """
    id_range_aggs = {"first": "min(file_id)", "last": "max(file_id)"}
    pending_ids = materialize(
        files_df.select("file_id").join(ledger_df, "file_id", "left_anti"),
        **id_range_aggs,
    )
    if not pending_ids.max_rows:
        return pending_ids
    in_range_df = files_df.filter(
        f"file_id BETWEEN {pending_ids.observed['first']}L AND {pending_ids.observed['last']}L"
    )
    hashed_df = project(
        in_range_df,
        "file_id",
        "file_name",
        digest="coalesce(sha2(file_bytes, 256), '')",
    )
    pending_df = checkpoint(
        lookup_join(hashed_df, pending_ids, ["file_id"], "left_semi")
    )
    dedup_keys = ["file_name", "digest"]
    originals_df = ledger_df.filter(f"status != '{RESENT}'")
    first_seen_df = aggregate(pending_df, dedup_keys, file_id="min(file_id)").join(
        originals_df, dedup_keys, "left_anti"
    )
    return materialize(
        pending_df.join(
            project(first_seen_df, "file_id", is_first="true"), "file_id", "left"
        ),
        **id_range_aggs,
    )


def _build_id_range_filters(
    pending_files: Sized, files_per_commit: int
) -> Iterator[str]:
    """Yield predicates that split the pending files into batches of about `files_per_commit`.

    Each predicate is an ID range, so it can be used to prune the scan.
    """
    n_batches = math.ceil(pending_files.max_rows / files_per_commit)
    upper_bounds = [pending_files.observed["last"]] if n_batches else []
    if n_batches > 1:
        percentiles = (
            f"array({join_literals(i / n_batches for i in range(1, n_batches))})"
        )
        upper_bounds += (
            aggregate(
                pending_files.frame,
                [],
                ends=f"percentile_approx(file_id, {percentiles})",
            )
            .first()
            .ends
        )
    lower_bound = pending_files.observed["first"]
    for upper_bound in sorted(set(upper_bounds)):
        yield f"file_id BETWEEN {lower_bound}L AND {upper_bound}L"
        lower_bound = upper_bound + 1


def _commit_batch(
    source: str, files_df: DataFrame, pending_files: Sized, output: str
) -> None:
    """Load one batch of files and write its ledger entries. Files that no reader accepts are marked unreadable."""
    spark = files_df.sparkSession
    first_seen_ids = pending_files.subset(
        lambda df: df.filter("is_first").select("file_id")
    )
    new_files_df = lookup_join(files_df, first_seen_ids, ["file_id"], "left_semi")
    reader, layouts = _READERS[source]
    with new_run(spark, output) as run:

        def write_records(layout: Layout) -> DataFrame:
            records_df = with_columns(
                reader(new_files_df, layout), source=literal(source)
            )
            return write_records_by_status(run, layout.name, records_df).select(
                "file_id", "status"
            )

        status_dfs = run_concurrently(
            spark, *(partial(write_records, layout) for layout in layouts)
        )
        status_counts_df = aggregate(
            union_tables(spark, status_dfs), ["file_id", "status"], n="count(*)"
        )
        file_status_expr = f"max(IF(status IN ('{GOOD}', '{BAD}'), NULL, IF(status = '{READABLE}', '{LOADED}', status)))"
        ledger_df = aggregate(
            status_counts_df.unionByName(pending_files.frame, allowMissingColumns=True),
            ["file_id"],
            source=literal(source),
            file_name="max(file_name)",
            digest="max(digest)",
            status=f"IF(bool_or(is_first), coalesce({file_status_expr}, '{UNREADABLE}'), '{RESENT}')",
            n_good=f"sum(IF(status = '{GOOD}', n, 0))",
            n_bad=f"sum(IF(status = '{BAD}', n, 0))",
        )
        run.write("ledger", ledger_df)
