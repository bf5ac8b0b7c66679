"""Incremental tag counts from CSV files arriving in a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.analytics.snapshots import with_dates
from trendloom.analytics.tags import tag_count
from trendloom.operators.joins import join_null_safe, checkpoint_with_size
from trendloom.session import preferred_settings
from trendloom.sources.folders import escape_glob
from trendloom.sources.video_files import (
    LISTING_SCHEMA,
    listing_options,
    listing_settings,
    read_named_files,
)
from trendloom.streaming.job import FILES_PER_BATCH, KeyedStreamJob


class LiveTagCounts(KeyedStreamJob):
    """Counts occurrences by country, upload year and normalized tag across all video files arriving under `folder`.

    The job streams file paths because a CSV stream cannot parse each file using its own header.
    Files must appear atomically, for example by being moved into the directory.
    """

    schema = "country string, upload_year int, tag string, num_tags bigint"
    keys = ("country", "upload_year", "tag")

    def __init__(self, spark: SparkSession, target_dir: str, folder: str):
        super().__init__(spark, target_dir)
        self.folder = folder

    def source(self) -> DataFrame:
        """Return a stream of the video files in the landing directory, regardless of modification time."""
        reader = self.spark.readStream.format("binaryFile").schema(LISTING_SCHEMA)
        reader = reader.options(
            maxFilesPerTrigger=FILES_PER_BATCH, maxFileAge="36500d", **listing_options()
        )
        with preferred_settings(self.spark, self.settings()):
            return reader.load(escape_glob(self.folder))

    def settings(self) -> dict[str, str]:
        return listing_settings(self.spark)

    def transform(self, source_df: DataFrame) -> DataFrame:
        return source_df.select("path")

    def changes(self, batch_df: DataFrame) -> DataFrame:
        # Safe to collect: the source limits each micro-batch to FILES_PER_BATCH paths.
        paths = batch_df.toArrow()["path"].to_pylist()
        new_counts = checkpoint_with_size(
            tag_count(with_dates(read_named_files(self.spark, self.folder, paths)))
        )
        stored_df = join_null_safe(
            self.table.read(near=new_counts.rows),
            new_counts.hinted(*self.keys),
            self.keys,
            "left_semi",
        )
        return (
            new_counts.rows.unionByName(stored_df)
            .groupBy(*self.keys)
            .agg(F.sum("num_tags").alias("num_tags"))
        )
