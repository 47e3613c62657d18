"""Loads delivered files as rows of `file_id`, `file_name` and `file_bytes`, and decodes them on executors."""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dosegrid.functions.sql import project
from dosegrid.plans.parallel import underutilizes_cores
from dosegrid.plans.scratch import stage_as_parquet
from dosegrid.sources.storage import Folder

Source = DataFrame | str

# The rejection reason for a file whose `file_bytes` is null.
NOT_OPENED_REASON = "the file was not opened: Spark hides paths with a name that starts with _ or a dot, or ends in ._COPYING_"

LARGE_FILE_BYTES = 16 * 1024 * 1024
_BYTES_PER_BATCH = 2 * 1024 * 1024
_ROWS_PER_BATCH = 100
_NAMES_PER_BATCH = 100_000
# Paths that Spark's file sources skip. Partition directories and those named like Parquet summary files are still read.
_HIDDEN_PATH = re.compile(
    r"(^|/)(\.|_(?!(common_)?metadata[^/]*/)[^/=]*(/|$))|\._COPYING_(/|$)"
)


def open_files(spark: SparkSession, source: Source, extension: str) -> DataFrame:
    """Load files from a DataFrame, a Parquet table or a recursively scanned folder.

    For a folder, a file's name is its relative path and its ID is a hash of that path, so IDs stay stable
    as more files arrive. Every file with the extension gets a row, with its size in `n_bytes`. A file
    that Spark hides, such as an upload in progress, has null bytes, and readers report it as unreadable.
    """
    if isinstance(source, DataFrame):
        return source
    folder = Folder(spark, source)
    if folder.holds_parquet():
        return spark.read.parquet(source)
    extension_glob = "".join(
        f"[{letter.lower()}{letter.upper()}]" for letter in extension
    )
    binary_df = spark.read.load(
        source,
        "binaryFile",
        pathGlobFilter=f"*.{extension_glob}",
        recursiveFileLookup=True,
    )
    root = (
        folder.qualified().rpartition("/")[0]
        if folder.is_file()
        else folder.qualified().rstrip("/")
    )
    files = project(
        binary_df,
        file_name=f"substring(path, {len(root) + 2})",
        file_bytes="content",
        n_bytes="length",
    )
    for skipped_batch in batched(
        _list_skipped_files(folder, extension), _NAMES_PER_BATCH
    ):
        skipped_df = stage_as_parquet(
            spark.createDataFrame(
                pa.table(list(zip(*skipped_batch)), names=["file_name", "n_bytes"])
            )
        )
        files = files.unionByName(
            project(
                skipped_df,
                "file_name",
                "n_bytes",
                file_bytes="IF(n_bytes = 0, X'', NULL)",
            )
        )
    return files.selectExpr("xxhash64(file_name) AS file_id", "*")


def read_with_adaptive_rebalance(
    files: DataFrame, read: Callable[[DataFrame, bool], DataFrame]
) -> DataFrame:
    """Apply `read` to the files, with a flag telling it when to repartition their records across all cores.

    Repartitioning helps when the scan has so few partitions that most cores would idle, and for large files.
    These are identified by `n_bytes`, which folder sources always have, so deciding reads no file contents.
    Streams cannot be measured in advance and are not rebalanced.
    """
    if files.isStreaming:
        return read(files, False)
    if underutilizes_cores(files):
        return read(files, True)
    is_large = f"n_bytes > {LARGE_FILE_BYTES}"
    if "n_bytes" not in files.columns or files.where(is_large).isEmpty():
        return read(files, False)
    return read(files.where(f"NOT {is_large} OR n_bytes IS NULL"), False).unionByName(
        read(files.where(is_large), True)
    )


def map_files(
    files: DataFrame,
    decode: Callable[[bytes | None], Iterable[dict[str, Any]]],
    schema_ddl: str,
) -> DataFrame:
    """Flat-map each file through `decode`, replacing `file_bytes` with the columns declared in `schema_ddl`."""
    schema = StructType(
        [*files.drop("file_bytes").schema, *StructType.fromDDL(schema_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            content = file.pop("file_bytes")
            batch_bytes += len(content or b"")
            for row in decode(content):
                rows.append(file | row)
                batch_bytes += sum(
                    len(value) for value in row.values() if isinstance(value, bytes)
                )
                if batch_bytes >= _BYTES_PER_BATCH or len(rows) >= _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files.mapInArrow(decode_batches, schema)


def _list_skipped_files(folder: Folder, extension: str) -> Iterator[tuple[str, int]]:
    """Yield the name and size of each file with the extension that Spark's scan skips as empty or hidden."""
    for name, size in folder.walk():
        if name.lower().endswith(f".{extension}") and (
            size == 0 or _HIDDEN_PATH.search(name)
        ):
            yield name, size
