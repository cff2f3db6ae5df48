"""Path utilities for any Hadoop-compatible file system: HDFS, an object store or a local disk."""

from __future__ import annotations

from contextlib import closing
from os import PathLike

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, with file system operations that DataFrame readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def resolve(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self.resolve()
        return file_system.exists(path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        file_system, path = self.resolve()
        if not file_system.exists(path):
            return []
        # Concatenate the paths in the JVM to avoid a Py4J round trip per entry.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            file_system.listStatus(path)
        )
        listing = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return sorted(
            entry.rpartition("/")[2] for entry in listing.split("\0") if entry
        )

    def read_text(self) -> str:
        file_system, path = self.resolve()
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file. Fails if the file already exists."""
        file_system, path = self.resolve()
        with closing(file_system.create(path, False)) as stream:
            stream.write(text.encode())

    def touch(self) -> None:
        """Create an empty marker file. It has no content, so readers never see a partial write."""
        self.write_text("")
