"""Directory and marker file operations on any Hadoop-compatible file system configured in Spark."""

import uuid
from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._file_system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._root)

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._file_system.isFile(self._root)

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._child(name))

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._matches(pattern))

    def names(self, pattern: str) -> Iterator[str]:
        """Return the names that match a glob pattern in descending order, fetched lazily from the JVM."""
        statuses = self._matches(pattern)
        return (statuses[i].getPath().getName() for i in reversed(range(len(statuses))))

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}"
        self._write(temp_name, text, overwrite=False)
        self.publish(temp_name, name)

    def write_hint(self, name: str, value: int) -> None:
        """Overwrite a hint file with an integer. A crash may lose the value, so readers must not depend on it."""
        self._write(name, f"{value}\n", overwrite=True)

    def read_hint(self, name: str) -> int | None:
        """Return the integer in a hint file, or None if the file is missing, unreadable or partially written."""
        try:
            text = self.read_text(name) if self.has(name) else ""
        except Py4JJavaError:
            return None
        return int(text) if text.endswith("\n") else None

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written file or directory to its final name, which must not already exist."""
        if self.has(name) or not self._file_system.rename(
            self._child(temp_name), self._child(name)
        ):
            raise OSError(f"cannot publish {self.path}/{name}")

    def _write(self, name: str, text: str, overwrite: bool) -> None:
        stream = self._file_system.create(self._child(name), overwrite)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)

    def _matches(self, pattern: str):
        return self._file_system.globStatus(self._child(pattern)) or ()
