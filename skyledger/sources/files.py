"""File operations needed to publish tables, on any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for a directory. ``folder`` is the directory's fully qualified URI."""

    def __init__(self, spark: SparkSession, folder: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(folder).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.folder: str = self._system.makeQualified(self._path(folder)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def move(self, path: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(path), self._path(target)
        ):
            raise OSError(f"Cannot move {path} to {target}; is another writer at work?")

    def names(self, folder: str) -> list[str]:
        """List the names of a directory's entries in lexicographic order."""
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        )

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last path that matches a glob, or None if there is no match."""
        matches = self._system.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically by writing a temp file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.tmp"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)
