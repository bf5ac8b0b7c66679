"""Input readers for the named queries. The data directory contains one Parquet table per input."""

from pyspark.sql import DataFrame, SparkSession

from trendloom.analytics.snapshots import parse_snapshots, with_category
from trendloom.sources.categories import build_category_lookup
from trendloom.sources.packed import unpack_files
from trendloom.sources.tables import read_input
from trendloom.workspace import create_scratch_folder

DEFAULT_COUNTRY = "US"


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw archive of trending videos."""
    return read_input(spark, data_dir, "trending_videos")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed of updates that correct and extend the archive."""
    return read_input(spark, data_dir, "video_updates")


def read_packed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source CSV files, one file per row."""
    return read_input(spark, data_dir, "video_files")


def read_category_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the category JSON documents, one document per row."""
    return read_input(spark, data_dir, "category_files")


def lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category name lookup table, keyed by country and category ID."""
    return build_category_lookup(read_category_documents(spark, data_dir))


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive and parse its date and numeric columns."""
    return parse_snapshots(read_archive(spark, data_dir))


def read_categorized_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshots and join them to their category names."""
    return with_category(read_snapshots(spark, data_dir), lookup(spark, data_dir))


def unpack_source_files(spark: SparkSession, data_dir: str) -> str:
    """Unpack the video files and category documents into a new scratch folder in their original layout."""
    files_df = read_packed_files(spark, data_dir).union(
        read_category_documents(spark, data_dir)
    )
    return unpack_files(files_df, create_scratch_folder(spark, "delivery"))
