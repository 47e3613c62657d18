"""Atomic output for jobs that write several tables.

Each run of a job writes to a new numbered folder under the output location and commits by writing
the `_run.json` manifest, which lists its tables and metrics. Readers use the latest folder that has
a manifest. A rerun therefore replaces the whole output atomically, an interrupted run leaves the
previous output in place, and existing data is never overwritten or deleted.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from dosegrid.functions.sql import to_aliased_columns, project
from dosegrid.plans.parallel import run_concurrently
from dosegrid.plans.scratch import new_scratch_path
from dosegrid.plans.settings import default_settings
from dosegrid.plans.sized import Sized
from dosegrid.sources.storage import Folder

log = logging.getLogger(__name__)

_MANIFEST = "_run.json"
_RUN_DIR_GLOB = "run-" + "[0-9]" * 8 + "-*"

# Concurrent writers let a task with few output partitions keep a file open for each and skip the sort before writing.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


@dataclass
class Run:
    """The output tables and reported metrics of one job run."""

    spark: SparkSession
    location: str
    schemas: dict[str, dict] = field(default_factory=dict)
    figures: dict[str, Any] = field(default_factory=dict)

    def path(self, table: str) -> str:
        """Return the path of a table's Parquet directory."""
        return f"{self.location}/{table}"

    def write(
        self, table: str, frame: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and return the written copy."""
        with default_settings(
            self.spark, _CONCURRENT_WRITERS_CONF if partition_by else {}
        ):
            frame.write.partitionBy(*partition_by).parquet(self.path(table))
        self.schemas[table] = frame.schema.jsonValue()
        return self.read(table)

    def write_and_report(
        self,
        table: str,
        frame: DataFrame,
        partition_by: Sequence[str] = (),
        /,
        **aggregates: str,
    ) -> DataFrame:
        """Write a table and report aggregate metrics observed during the write."""
        observation = Observation()
        written_df = self.write(
            table,
            frame.observe(observation, *to_aliased_columns(**aggregates)),
            partition_by,
        )
        self.report(**{table: observation.get})
        return written_df

    def write_each(self, **builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently."""

        def build_and_write(table: str) -> DataFrame:
            return self.write(table, builders[table]())

        written_dfs = run_concurrently(
            self.spark, *(partial(build_and_write, table) for table in builders)
        )
        return dict(zip(builders, written_dfs, strict=True))

    def read(self, table: str) -> DataFrame:
        """Read a table written by this run."""
        if table not in self.schemas:
            raise KeyError(
                f"{self.location} has no table {table!r}, only {sorted(self.schemas)}"
            )
        schema = StructType.fromJson(self.schemas[table])
        df = self.spark.read.schema(schema).parquet(self.path(table))
        return df if df.columns == schema.names else project(df, *schema.names)

    def write_sized(self, table: str, sized: Sized) -> None:
        """Write a table with its size statistics, so that readers do not have to recompute them."""
        self.write(table, sized.frame)
        self.write_json(
            f"{table}.size.json",
            {"max_rows": sized.max_rows, "max_bytes": sized.max_bytes},
        )

    def read_sized(self, table: str) -> Sized:
        """Read a table and its size statistics, as saved by `write_sized`."""
        return Sized(self.read(table), **self.read_json(f"{table}.size.json"))

    def write_json(self, name: str, content: Any) -> None:
        """Write a small JSON file, such as fitted parameters or settings, alongside the tables."""
        Folder(self.spark, self.location).write_text(
            name, json.dumps(content, indent=2)
        )

    def read_json(self, name: str) -> Any:
        """Read a JSON file saved by `write_json`."""
        return json.loads(Folder(self.spark, self.location).read_text(name))

    def report(self, **figures: Any) -> None:
        """Log metrics and record them for the run's manifest."""
        for name, value in figures.items():
            log.info("%s: %s", name, value)
        self.figures.update(figures)


@contextmanager
def new_run(spark: SparkSession, output: str | None) -> Iterator[Run]:
    """Start a run and commit it as the current output if the block exits without an error.

    If no `output` location is given, the run is written to a new folder under `spark.checkpoint.dir`.
    """
    output = output or new_scratch_path(spark, "output")
    previous_runs = Folder(spark, output).subfolders(_RUN_DIR_GLOB)
    run_number = int(previous_runs[-1].split("-")[1]) + 1 if previous_runs else 1
    run = Run(spark, f"{output}/run-{run_number:08d}-{uuid.uuid4().hex[:8]}")
    yield run
    run.write_json(_MANIFEST, {"figures": run.figures, "schemas": run.schemas})
    log.info("wrote %s to %s", ", ".join(sorted(run.schemas)), run.location)


def iter_completed_runs(spark: SparkSession, output: str) -> Iterator[Run]:
    """Yield the completed runs under `output`, newest first."""
    for name in reversed(
        Folder(spark, output).subfolders(_RUN_DIR_GLOB, holding=_MANIFEST)
    ):
        location = f"{output}/{name}"
        yield Run(spark, location, **Run(spark, location).read_json(_MANIFEST))


def get_latest_run(spark: SparkSession, output: str) -> Run:
    """Return the latest completed run under `output`."""
    for run in iter_completed_runs(spark, output):
        return run
    raise FileNotFoundError(f"no job has finished writing to {output}")
