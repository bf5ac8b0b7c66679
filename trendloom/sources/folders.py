"""Hadoop file system operations that Spark's readers and writers do not cover."""

import re
from urllib.parse import unquote

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder on any file system accessible to the session. Names are resolved relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._make_path(str(path))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(root).toString()

    @classmethod
    def from_uri(cls, spark: SparkSession, uri: str) -> "Folder":
        """Build a `Folder` from a percent-encoded URI, the format Spark uses to report input files."""
        return cls(spark, unquote(uri))

    def _at(self, name: str):
        return self._make_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or the total size of a folder's contents."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def pattern(self, glob_pattern: str) -> str:
        """Append `glob_pattern` to the escaped folder path, for use with Spark's readers."""
        return f"{escape_glob(self.path)}/{glob_pattern}"

    def holds(self, glob_pattern: str) -> bool:
        """Return whether any entry in the folder matches `glob_pattern`."""
        return (
            len(
                self._files.globStatus(self._make_path(self.pattern(glob_pattern)))
                or []
            )
            > 0
        )

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subfolders."""
        entries = self._files.listStatus(self._at(""))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def subfolders_holding(self, file_name: str) -> list[str]:
        """Return the sorted names of the immediate subfolders that contain `file_name`."""
        matches = (
            self._files.globStatus(self._make_path(self.pattern(f"*/{file_name}")))
            or []
        )
        return sorted(match.getPath().getParent().getName() for match in matches)

    def make(self, name: str = "") -> None:
        self._files.mkdirs(self._at(name))

    def make_temporary(self, name: str) -> str:
        """Create a subfolder that is deleted on application exit. It must not already exist."""
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name}")
        self.make(name)
        self._files.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"

    def move(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._at(name), self._at(new_name)):
            raise OSError(f"cannot move {name} to {new_name} in {self.path}")

    def remove(self, name: str) -> None:
        """Recursively delete a subfolder. Use only on subfolders that the caller created."""
        self._files.delete(self._at(name), True)

    def write_note(self, name: str, line: str = "") -> None:
        """Write a marker file containing one line of ASCII text."""
        stream = self._files.create(self._at(name), True)
        try:
            stream.writeBytes(line)
        finally:
            stream.close()

    def read_note(self, name: str) -> str | None:
        """Return the first line of a marker file, or None if the file is missing or empty."""
        if not self.exists(name):
            return None
        stream = self._files.open(self._at(name))
        try:
            return stream.readLine()
        finally:
            stream.close()
