"""A Parquet table with one current row per key, used as a streaming upsert sink."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dosegrid.functions.sql import with_columns, join_identifiers, project, quote_all
from dosegrid.operators.columns import union_tables
from dosegrid.operators.joins import latest_per_key, upsert
from dosegrid.plans.joins import lookup_join
from dosegrid.plans.sized import materialize
from dosegrid.sources.outputs import iter_completed_runs, new_run
from dosegrid.sources.storage import Folder

_INHERITED_FILES_MANIFEST = "inherited_files.json"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: changes are appended, and reads return the row with the highest `version` per key.

    Write cost therefore depends only on batch size, and replaying a batch after a restart is idempotent.
    Changes are periodically compacted into a snapshot, which is a list of files sorted by key. Only files
    that contain a changed key are rewritten, so later snapshots depend on the files of earlier ones.
    """

    spark: SparkSession
    location: str
    schema: StructType
    keys: Sequence[str]
    version: Sequence[str]
    batches_per_snapshot: int = 50

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Append one micro-batch of changed rows, compacting every `batches_per_snapshot` batches."""
        generation, snapshot_files = self._snapshot()
        changes.write.mode("append").parquet(f"{self.location}/changes/{generation}")
        if (batch_id + 1) % self.batches_per_snapshot == 0:
            self._fold(generation, snapshot_files)

    def read(self) -> DataFrame:
        """Return the current row for each key. Only rows that have changed since the last snapshot are shuffled."""
        generation, snapshot_files = self._snapshot()
        return self._merged(snapshot_files, self._changes(generation))

    def _fold(self, generation: int, snapshot_files: list[str]) -> None:
        change_paths = self._changes(generation)
        files_to_rewrite = (
            self._holding_changed_keys(snapshot_files, change_paths)
            if snapshot_files
            else set()
        )
        compacted_df = self._merged(sorted(files_to_rewrite), change_paths).orderBy(
            *quote_all(self.keys)
        )
        with new_run(self.spark, f"{self.location}/snapshots") as run:
            run.write("rows", compacted_df)
            inherited_files = [
                file.removeprefix(self.location)
                for file in snapshot_files
                if file not in files_to_rewrite
            ]
            run.write_json(_INHERITED_FILES_MANIFEST, inherited_files)
            run.report(
                generation=generation,
                files_kept=len(inherited_files),
                files_rewritten=len(files_to_rewrite),
            )

    def _merged(
        self, snapshot_files: Sequence[str], change_paths: Sequence[str]
    ) -> DataFrame:
        if not change_paths:
            return self._rows(snapshot_files)
        if not snapshot_files:
            return latest_per_key(self._rows(change_paths), self.keys, self.version)
        keyed_dfs = (
            with_columns(self._rows(paths), _key=self._key)
            for paths in (snapshot_files, change_paths)
        )
        return upsert(*keyed_dfs, ["_key"], self.version).drop("_key")

    def _holding_changed_keys(
        self, snapshot_files: Sequence[str], change_paths: Sequence[str]
    ) -> set[str]:
        """Return the files that contain a changed key. Path formats vary, so match on Spark's unique file names."""
        snapshot_keys_df = project(
            self._rows(snapshot_files), _key=self._key, name="_metadata.file_name"
        )
        changed_keys_df = materialize(
            project(self._rows(change_paths), _key=self._key).distinct()
        )
        file_names = {
            row.name
            for row in lookup_join(
                snapshot_keys_df, changed_keys_df, ["_key"], "left_semi"
            )
            .select("name")
            .distinct()
            .collect()
        }
        return {
            file for file in snapshot_files if file.rpartition("/")[2] in file_names
        }

    @property
    def _key(self) -> str:
        """A SQL expression that combines the key columns into one struct, giving a null-safe join key."""
        return f"struct({join_identifiers(self.keys)})"

    def _rows(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return union_tables(self.spark, [], self.schema.toDDL())
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _changes(self, generation: int) -> list[str]:
        changes_dir = f"{self.location}/changes"
        return [
            f"{changes_dir}/{name}"
            for name in Folder(self.spark, changes_dir).subfolders(str(generation))
        ]

    def _snapshot(self) -> tuple[int, list[str]]:
        """Return the change generation that follows the latest snapshot, and that snapshot's files."""
        run = next(iter_completed_runs(self.spark, f"{self.location}/snapshots"), None)
        if run is None:
            return 0, []
        inherited_files = (
            run.read_json(_INHERITED_FILES_MANIFEST)
            if run.figures.get("files_kept")
            else []
        )
        new_files = (
            name
            for name, _ in Folder(self.spark, run.path("rows")).walk()
            if name.endswith(".parquet")
        )
        snapshot_files = [
            *(self.location + file for file in inherited_files),
            *(f"{run.path('rows')}/{name}" for name in new_files),
        ]
        return run.figures["generation"] + 1, snapshot_files
