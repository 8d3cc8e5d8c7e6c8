"""I/O for Parquet directories and small JSON records on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def write_parquet(
    rows: DataFrame, folder: str, *partition_by: str, **options: str
) -> None:
    """Write to a new directory. Readers get the path from the caller, so _SUCCESS is omitted."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.options(**options).partitionBy(*partition_by).parquet(folder)


class HadoopFileSystem:
    """Wrapper for the Hadoop FileSystem of ``root``, which PySpark has no Python API for."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._streams = getattr(spark._jvm, "org.apache.commons.io.IOUtils")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self.root = self._system.makeQualified(self._path(root)).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the paths that match a glob pattern, sorted by path."""
        matches = self._system.globStatus(self._path(pattern)) or []
        return [status.getPath().getName() for status in matches]

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._system.exists(self._path(path))

    def read_json(self, path: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._system.open(self._path(path))
        try:
            return json.loads(self._streams.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def publish_json(self, path: str, record: Any) -> None:
        """Create a JSON file atomically. Raise ``FileExistsError`` if it already exists."""
        folder, name = path.rsplit("/", 1)
        temp_path = self._path(f"{folder}/_{name}.{uuid.uuid4().hex}")
        final_path = self._path(path)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        if self._system.exists(final_path) or not self._system.rename(
            temp_path, final_path
        ):
            raise FileExistsError(f"Another writer has already published {path}")

    def rename(self, path: str, new_path: str) -> None:
        """Move a file that the caller has just written to its final path."""
        if not self._system.rename(self._path(path), self._path(new_path)):
            raise OSError(f"{path} could not be renamed to {new_path}")

    def remove(self, path: str) -> None:
        """Delete a directory recursively. Only use on paths the caller wrote in this process."""
        self._system.delete(self._path(path), True)
