"""Overwrite a single country partition of the tag count table."""

from pyspark.sql import DataFrame

from trendloom.analytics.snapshots import with_dates
from trendloom.analytics.tags import tag_count
from trendloom.functions.tags import TagStyle
from trendloom.sources.tables import ParquetStore
from trendloom.sources.video_files import read_video_files
from trendloom.workspace import checkpoint


def reload_country_tags(
    store: ParquetStore, folder: str, country: str, style: TagStyle = TagStyle.CLEAN
) -> DataFrame:
    """Rebuild a country's stored tag counts from its video files in `folder` and return the full table.

    Other countries' files are not read and their partitions are not rewritten. If the input has no tags,
    the country is left with no rows.
    """
    records_df = read_video_files(store.spark, folder, country)
    # Checkpoint before overwriting so that existing rows are preserved if the input is unreadable.
    counts_df = checkpoint(tag_count(with_dates(records_df), style))
    store.overwrite_country("tag_count", country, counts_df)
    return store.read("tag_count")
