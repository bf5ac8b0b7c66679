"""Marker-file commit protocol for numbered Parquet parts."""

from pyspark.sql import SparkSession

from trendloom.sources.folders import Folder

COMMIT_MARKER = "_COMMITTED"


class CommittedParts:
    """Tracks the committed parts of a table, stored in `<kind>-<number>` subfolders.

    The commit marker is written after the data, and readers see only committed parts. Partial output from an
    interrupted run is therefore ignored and is overwritten on retry. No atomic rename is required, so this also
    works on object stores. Assumes one writer per table at a time.
    """

    def __init__(self, spark: SparkSession, table: str, kind: str):
        self._folder = Folder(spark, table)
        self._prefix = f"{kind}-"

    def numbers(self) -> list[int]:
        """Return the committed part numbers in ascending order."""
        names = self._folder.subfolders_holding(COMMIT_MARKER)
        return sorted(
            int(name.removeprefix(self._prefix))
            for name in names
            if name.startswith(self._prefix)
        )

    def path(self, part_number: int) -> str:
        return f"{self._folder.path}/{self._name(part_number)}"

    def size(self, part_number: int) -> int:
        return self._folder.size(self._name(part_number))

    def commit(self, part_number: int) -> None:
        self._folder.write_note(f"{self._name(part_number)}/{COMMIT_MARKER}")

    def _name(self, part_number: int) -> str:
        return f"{self._prefix}{part_number:08d}"
