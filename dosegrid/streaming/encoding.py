"""Cleans and encodes incoming response files as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from dosegrid.functions.sql import (
    with_columns,
    with_columns_once,
    project,
    break_codegen_fusion,
)
from dosegrid.operators.encoding import ENCODED_SUFFIX, Codebook
from dosegrid.operators.quality import passes_rules_expr
from dosegrid.screen import (
    MODEL_FEATURES,
    TARGET,
    UNKNOWN,
    clean_responses,
    cleaning_rules,
)
from dosegrid.sources.csv_files import read_csv_files
from dosegrid.sources.files import Source
from dosegrid.sources.layouts import RESPONSE_FILES
from dosegrid.sources.outputs import iter_completed_runs, new_run
from dosegrid.sources.records import GOOD, READABLE
from dosegrid.sources.tables import load_table
from dosegrid.streaming.runner import LiveTable, StreamOptions, read_stream, start

NO_TARGET = "no_target"


def clean_and_encode(
    spark: SparkSession,
    csv_files: str,
    responses: Source,
    output: str,
    pacing: StreamOptions = StreamOptions(),
) -> LiveTable:
    """Clean incoming records, encode them with a codebook fitted on `responses`, and append them to the output.

    All rows are written to `records` under `output`, partitioned by `status`. Encoded records go to `good`,
    while invalid records, records without a target and unreadable files go to separate partitions. A single
    file sink commits them together, exactly once.
    """
    codebook = _load_or_fit_codebook(spark, responses, f"{output}/codes")
    records = read_csv_files(
        read_stream(spark, csv_files, "csv_files", pacing), RESPONSE_FILES
    )
    status_expr = f"IF(status = '{GOOD}' AND {TARGET} IS NULL, '{NO_TARGET}', status)"
    classified_df = with_columns(
        with_columns_once(records, outcome=status_expr), status="outcome"
    )
    filtered_df = classified_df.filter(
        f"IF(status = '{GOOD}', {passes_rules_expr(cleaning_rules())}, status != '{READABLE}')"
    )
    columns = [
        "file_id",
        "record_no",
        *(feature + ENCODED_SUFFIX for feature in MODEL_FEATURES),
        TARGET,
    ]
    encoded_df = project(
        codebook.encode(break_codegen_fusion(filtered_df)),
        *columns,
        "file_name",
        "reason",
        "fields",
        "status",
    )

    def read_valid_records() -> DataFrame:
        stored_df = spark.read.schema(encoded_df.schema).parquet(f"{output}/records")
        return project(stored_df.filter(f"status = '{GOOD}'"), *columns)

    writer = (
        encoded_df.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", f"{output}/records")
    )
    return LiveTable(start(spark, writer, output, pacing), read_valid_records)


def _load_or_fit_codebook(
    spark: SparkSession, responses: Source, location: str
) -> Codebook:
    """Load the saved codebook, fitting it only on the first run so that encodings are stable across restarts."""
    run = next(iter_completed_runs(spark, location), None)
    if run is None:
        with new_run(spark, location) as run:
            Codebook.fit(
                clean_responses(load_table(spark, responses, "responses")),
                MODEL_FEATURES,
                UNKNOWN,
            ).save(run)
    return Codebook.load(run)
