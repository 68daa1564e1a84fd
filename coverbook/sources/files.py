"""Small-file I/O and directory listings through the Hadoop FileSystem API."""

from __future__ import annotations

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system: JavaObject = self._path(str(location)).getFileSystem(hadoop_conf)

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` exists and is a file."""
        return self._system.isFile(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the entry names in a directory, or an empty list if it does not exist."""
        path = self._path(directory)
        if not self._system.exists(path):
            return []
        return [entry.getPath().getName() for entry in self._system.listStatus(path)]

    def holds_data(self, directory: str) -> bool:
        """Return whether the directory has an entry Spark would read. Stops at the first match."""
        path = self._path(directory)
        if not self._system.exists(path):
            return False
        entries = self._system.listStatusIterator(path)
        while entries.hasNext():
            if not entries.next().getPath().getName().startswith(("_", ".")):
                return True
        return False

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files in a directory and its subdirectories."""
        return self._system.getContentSummary(self._path(directory)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file atomically."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{path}.draft")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(content)
        if not self._system.rename(temp_path, self._path(path)):
            raise OSError(f"could not create {path}")

    def remove(self, directory: str) -> None:
        """Delete a directory recursively."""
        self._system.delete(self._path(directory), True)
