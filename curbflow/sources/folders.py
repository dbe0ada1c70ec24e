"""Lightweight metadata operations on any Hadoop-compatible file system available to the session."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, which resolves the same way on every node."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def contains(self, name: str) -> bool:
        """Return whether a file or folder exists at the given relative path."""
        return self._files.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in ``subfolder``, or an empty list if it does not exist."""
        if not self.contains(subfolder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(subfolder))
        )

    def file_sizes(self, subfolder: str) -> list[int]:
        """Return the size in bytes of each data file directly inside ``subfolder``."""
        entries = self._files.listStatus(self._at(subfolder))
        return [
            e.getLen()
            for e in entries
            if not e.getPath().getName().startswith(("_", "."))
        ]

    def remove(self, name: str) -> None:
        """Recursively delete a file or subfolder. Callers must only delete paths they created."""
        self._files.delete(self._at(name), True)

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, raising ``FileExistsError`` if it already exists."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.contains(name) or not self._files.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")
