"""Stage incoming CSV files as Parquet so that the slow multiline parsing runs only once."""

from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from trendloom.analytics.snapshots import parse_snapshots, with_category
from trendloom.session import preferred_settings
from trendloom.sources.categories import build_category_lookup, read_category_files
from trendloom.sources.commits import CommittedParts
from trendloom.sources.folders import Folder, escape_glob
from trendloom.sources.tables import empty_table, overwrite_by_country, read_parquet
from trendloom.sources.video_files import (
    RECORD_SCHEMA,
    list_video_files,
    read_named_files,
    read_video_files,
    relative_path,
)

# A scan needs its file paths on the driver, so a large backlog is split into multiple loads.
FILES_PER_LOAD = 20_000
# The default open cost counts each file as at least 4 MB, which creates a task for every few small files.
_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "64k"}


def read_landing_folder(
    spark: SparkSession, folder: str, country: str | None = None
) -> DataFrame:
    """Read a folder's category files and, recursively, its video files into typed snapshots with categories."""
    category_lookup = build_category_lookup(read_category_files(spark, folder))
    return with_category(
        parse_snapshots(read_video_files(spark, folder, country)), category_lookup
    )


def stage_video_files(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Overwrite `<target>/records` with all video file records, partitioned by country, and return the table."""
    table_path = f"{target}/records"
    # Rebalancing compacts small files and splits large countries into evenly sized files.
    overwrite_by_country(
        read_video_files(spark, folder).hint("rebalance", "country"), table_path
    )
    return read_parquet(spark, table_path, RECORD_SCHEMA)


class IncrementalIngest:
    """Incrementally appends new video files to a staging table with exactly-once semantics.

    Each load writes a file manifest alongside its records and commits both with a single marker, so the table
    and manifest stay consistent if a run is interrupted. Source files must be immutable once delivered.
    """

    def __init__(self, spark: SparkSession, folder: str, target: str):
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._loads = CommittedParts(spark, target, "load")

    def run(self) -> bool:
        """Load all new files and return whether any were found. The folder is listed only once, at the start."""
        backlog = self._new_files().toLocalIterator()
        found_any = False
        while files := list(islice(backlog, FILES_PER_LOAD)):
            self._loads.commit(self._write_load(files))
            found_any = True
        return found_any

    def prepare(self) -> int | None:
        """Write the next load without committing it. Return its ID, or None if there are no new files."""
        files = self._new_files().take(FILES_PER_LOAD)
        return self._write_load(files) if files else None

    def loaded_files(self) -> DataFrame:
        """Return the manifest with the file_path and length of every file in a committed load."""
        return self._read("files", self._loads.numbers())

    def records(self) -> DataFrame:
        """Return the staged records from all committed loads."""
        return self._read("records", self._loads.numbers())

    def _new_files(self) -> DataFrame:
        listing_df = list_video_files(self._spark, self._folder.path)
        files_df = listing_df.select(
            relative_path(F.col("path"), self._folder).alias("file_path"), "length"
        )
        return files_df.join(
            self.loaded_files().hint("merge"), "file_path", "left_anti"
        ).orderBy("file_path")

    def _write_load(self, files: list[Row]) -> int:
        load_id = max(self._loads.numbers(), default=0) + 1
        target, (names, lengths) = self._loads.path(load_id), zip(*files)
        manifest_df = self._spark.createDataFrame(
            pa.table({"file_path": names, "length": lengths})
        )
        manifest_df.write.mode("overwrite").parquet(f"{target}/files")
        paths = [f"{self._folder.path}/{name}" for name in names]
        with preferred_settings(self._spark, _SMALL_FILES_CONF):
            records = read_named_files(
                self._spark, self._folder.path, paths, max(lengths)
            ).hint("rebalance", "country")
            records.sortWithinPartitions("country").write.mode("overwrite").parquet(
                f"{target}/records"
            )
        return load_id

    def _read(self, part: str, load_ids: list[int]) -> DataFrame:
        schema = (
            RECORD_SCHEMA if part == "records" else "file_path string, length bigint"
        )
        paths = [
            escape_glob(f"{self._loads.path(load_id)}/{part}") for load_id in load_ids
        ]
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(self._spark, schema)
        )


def compute_control_totals(records: DataFrame) -> DataFrame:
    """Compute per-file control totals of staged records for reconciliation with the sender's totals."""
    return (
        parse_snapshots(records)
        .groupBy("file_path", "country")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("video_id").alias("videos"),
            F.sum("views").alias("total_views"),
            F.max("trending_day").alias("last_day"),
        )
    )
