"""Hadoop FileSystem operations that PySpark does not expose, for any supported storage backend."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self.path = path.rstrip("/")
        self._to_path = sc._jvm.org.apache.hadoop.fs.Path
        self._system = self._to_path(path).getFileSystem(sc._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def names(self, subfolder: str = "") -> list[str]:
        """List the contents of this folder or the given subfolder, sorted by name."""
        path = self._child(subfolder)
        statuses = self._system.listStatus(path) if self._system.exists(path) else []
        return sorted(status.getPath().getName() for status in statuses)

    def empty_files(self) -> dict[str, int]:
        """Map each zero-byte file's name to its modification time in epoch milliseconds."""
        empty_statuses = (
            status
            for status in self._system.listStatus(self._child(""))
            if not status.getLen()
        )
        return {
            status.getPath().getName(): status.getModificationTime()
            for status in empty_statuses
            if status.isFile()
        }

    def set_time(self, name: str, mtime_ms: int) -> None:
        """Set a file's modification time in epoch milliseconds."""
        self._system.setTimes(self._child(name), mtime_ms, -1)

    def make(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._system.mkdirs(self._child(name))

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._system.create(self._child(name), False).close()

    def claim(self, name: str) -> bool:
        """Create an empty file if it does not exist, and return whether this call created it."""
        try:
            self.touch(name)
        except Py4JJavaError:
            if not self._system.exists(self._child(name)):
                raise
            return False
        return True

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder."""
        if not self._system.rename(self._child(name), self._child(new_name)):
            raise OSError(f"Could not move {name} to {new_name} in {self.path}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._to_path(self.path), True)
