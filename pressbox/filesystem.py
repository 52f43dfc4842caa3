"""Basic file and directory operations for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on local disk, HDFS or an object store, resolved as Spark's readers resolve it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the absolute, percent-encoded URI, including its scheme."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def qualified(self) -> str:
        """Return the fully qualified path as Spark file sources report it: with scheme, unencoded."""
        return self._fs.makeQualified(self._path).toString()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the path is missing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def contains(self, relative_path: str) -> bool:
        return self._fs.exists(self._path_class(self._path, relative_path))

    def make_folder(self) -> None:
        if not self._fs.mkdirs(self._path):
            raise OSError(f"cannot create {self.uri()}")

    def touch(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._fs.create(self._path, False).close()

    def move_to(self, target: str) -> None:
        if not self._fs.rename(self._path, self._path_class(target)):
            raise OSError(f"cannot move {self.uri()} to {target}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)
