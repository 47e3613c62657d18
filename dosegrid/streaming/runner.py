"""Helpers for reading a directory as a stream and writing a stream to a table with checkpointing."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from dosegrid.functions.sql import with_columns
from dosegrid.plans.limits import SHUFFLE_PARTITIONS, shuffle_partitions
from dosegrid.plans.settings import default_settings
from dosegrid.sources.layouts import TABLES, to_ddl
from dosegrid.sources.storage import Folder
from dosegrid.streaming.keyed_table import KeyedTable

# Use RocksDB to keep unbounded state, such as all IDs seen so far, on disk instead of the JVM heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and batch options. Without an `interval` (e.g. "1 minute"), the query processes available data and stops."""

    interval: str | None = None
    files_per_batch: int = 10_000
    batches_per_snapshot: int = 50


@dataclass(frozen=True)
class LiveTable:
    """A started streaming query and a `read` function for its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, then read its output table."""
        self.query.awaitTermination()
        return self.read()


def read_stream(
    spark: SparkSession, location: str, table: str, options: StreamOptions
) -> DataFrame:
    """Read the Parquet files at `location` as a stream with the declared schema of `table`."""
    if Folder(spark, location).is_file():
        # The file source requires a directory or a glob, so convert a single file's path to a glob.
        location = f"{location[:-1]}[{location[-1]}]"
    reader = spark.readStream.schema(to_ddl(TABLES[table])).option(
        "maxFilesPerTrigger", options.files_per_batch
    )
    # Process files regardless of modification time; by default Spark skips those over a week older than the newest.
    return reader.option("maxFileAge", "36500d").parquet(location)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on `key`, however far apart duplicates arrive. The key must be a non-null integer.

    A streaming `dropDuplicates` shuffles all rows with the same key to one task. Deduplicating each
    Arrow batch before the shuffle keeps a hot key from overloading that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    options: StreamOptions,
    large_state: bool = False,
) -> StreamingQuery:
    """Start a streaming query, or resume it from the checkpoint under `output`."""
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    defaults = {SHUFFLE_PARTITIONS: str(shuffle_partitions(spark))}
    with default_settings(
        spark, defaults | (_ROCKSDB_STATE_STORE_CONF if large_state else {})
    ):
        return (
            writer.option("checkpointLocation", f"{output}/checkpoint")
            .trigger(**trigger)
            .start()
        )


def materialize_aggregates(
    aggregates: DataFrame,
    keys: Sequence[str],
    output: str,
    options: StreamOptions,
    large_state: bool = False,
) -> LiveTable:
    """Materialize a streaming aggregation as a table, upserting only the groups that changed in each batch."""
    spark = aggregates.sparkSession
    upsert_batch, read_latest = create_upsert_table(
        spark, aggregates.schema, keys, output, options
    )
    writer = aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return LiveTable(start(spark, writer, output, options, large_state), read_latest)


def create_upsert_table(
    spark: SparkSession,
    schema: StructType,
    keys: Sequence[str],
    output: str,
    options: StreamOptions,
) -> tuple[Callable[[DataFrame, int], None], Callable[[], DataFrame]]:
    """Return a function that upserts a micro-batch and one that reads the latest row per key, by batch ID."""
    versioned_schema = StructType([*schema, StructField("batch_id", LongType())])
    table = KeyedTable(
        spark,
        f"{output}/table",
        versioned_schema,
        keys,
        ["batch_id"],
        options.batches_per_snapshot,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(with_columns(batch_df, batch_id=f"{batch_id}L"), batch_id)

    return upsert_batch, lambda: table.read().drop("batch_id")
