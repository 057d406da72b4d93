"""File system operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """Hadoop FileSystem wrapper for a folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        statuses = self._files.globStatus(self._child(pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, without fetching the others from the JVM."""
        statuses = self._files.globStatus(self._child(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small text file atomically, never overwriting an existing one."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def new_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the Spark application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        temp_path = self._child(name)
        self._files.mkdirs(temp_path)
        self._files.deleteOnExit(temp_path)
        return f"{self.path}/{name}"

    def delete(self) -> None:
        """Delete the folder recursively. Only use this on folders created by the current run."""
        if not self._files.delete(self._root, True) and self._files.exists(self._root):
            raise OSError(f"{self.path} could not be deleted")

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)
