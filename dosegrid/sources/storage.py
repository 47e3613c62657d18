"""File operations that the DataFrame API does not provide, for any file system that Spark supports."""

import re
from collections.abc import Iterator
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A location on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(location)
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path.getFileSystem(self._settings)

    def _child(self, name: str) -> JavaObject:
        return self._path.suffix(f"/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, in the format Spark's file sources use."""
        return self._files.makeQualified(self._path).toString()

    def is_file(self) -> bool:
        """Return whether the location is a single file."""
        return self._files.isFile(self._path)

    def holds_parquet(self) -> bool:
        """Return whether the first data file at or below the location is Parquet, based on its magic bytes."""
        if (path := self._first_data_file()) is None:
            return False
        with closing(self._files.open(path)) as stream:
            return bytes(stream.readNBytes(4)) == b"PAR1"

    def parquet_columns(self) -> list[str] | None:
        """Return the first data file's column names, if one exists. Unlike schema inference, this runs no Spark job."""
        if (
            not self._files.exists(self._path)
            or (path := self._first_data_file()) is None
        ):
            return None
        parquet = self._jvm.org.apache.parquet
        schema_only = parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS
        footer = parquet.hadoop.ParquetFileReader.readFooter(
            self._settings, path, schema_only
        )
        schema = footer.getFileMetaData().getSchema()
        return [schema.getFieldName(index) for index in range(schema.getFieldCount())]

    def _first_data_file(self) -> JavaObject | None:
        if self.is_file():
            return self._path
        listing = self._files.listFiles(self._path, True)
        root = self.qualified()
        while listing.hasNext():
            path = listing.next().getPath()
            if not re.search("/[_.]", path.toString().removeprefix(root)):
                return path
        return None

    def walk(self) -> Iterator[tuple[str, int]]:
        """Yield the relative path and size of every file at or below the location, listing one directory at a time."""
        pending = [("", self._path)]
        while pending:
            prefix, directory = pending.pop()
            for status in self._files.listStatus(directory):
                name = prefix + (path := status.getPath()).getName()
                if status.isDirectory():
                    pending.append((f"{name}/", path))
                else:
                    yield name, status.getLen()

    def subfolders(self, pattern: str, holding: str | None = None) -> list[str]:
        """Return the sorted names of subdirectories that match `pattern` and contain the file `holding`, if given."""
        matches = (
            self._files.globStatus(
                self._child(f"{pattern}/{holding}" if holding else pattern)
            )
            or []
        )
        paths = (match.getPath() for match in matches)
        return sorted(
            (path.getParent() if holding else path).getName() for path in paths
        )

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = self._child(f".{name}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not self._files.rename(temp_path, self._child(name)):
            raise OSError(f"could not create {name} in {self.qualified()}")

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()
