"""Directory listings and small metadata files on any file system that Spark supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._to_path(self.path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._root).toString()

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._to_path(self._root, name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's direct children, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )

    def create_temporary(self) -> None:
        """Create the directory and mark it for deletion on application exit. Do nothing if it already exists."""
        if not self.exists() and self._files.mkdirs(self._root):
            self._files.deleteOnExit(self._root)

    def create(self) -> None:
        """Create the directory, which must not already exist."""
        if self.exists() or not self._files.mkdirs(self._root):
            raise FileExistsError(f"{self.path} exists already")

    @contextmanager
    def created_briefly(self) -> Iterator[str]:
        """Create the directory, which must not already exist, and delete it when the context exits."""
        self.create()
        try:
            yield self.path
        finally:
            self._files.delete(self._root, True)

    def publish(self, name: str, content: bytes) -> None:
        """Write a file atomically. An existing file is never overwritten."""
        temp_path = self._to_path(self._root, f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(
            temp_path, self._to_path(self._root, name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")
