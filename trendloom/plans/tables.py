"""Queries that clean the archive and derive the engagement, category and tag tables."""

from pyspark.sql import DataFrame, SparkSession

from trendloom.analytics import engagement, tags, titles
from trendloom.analytics.snapshots import union_tables, with_category, with_dates
from trendloom.functions.tags import TagStyle
from trendloom.plans import inputs
from trendloom.schemas import RECORD_COLUMNS


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both raw date columns with the date, time and years parsed from them."""
    raw_columns = ["country", "video_id", "trending_date", "publish_time"]
    return with_dates(inputs.read_archive(spark, data_dir).select(*raw_columns))


def category_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each archive row to its country-specific category name."""
    categorized_df = with_category(
        inputs.read_archive(spark, data_dir), inputs.lookup(spark, data_dir)
    )
    return categorized_df.select(
        "country", "video_id", "trending_date", "category_id", "category"
    )


def union_archive_and_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the archive and the feed, filling missing columns with nulls."""
    combined_df = union_tables(
        {
            "archive": inputs.read_archive(spark, data_dir),
            "feed": inputs.read_feed(spark, data_dir),
        },
        "origin",
    )
    return combined_df.select(
        "origin", "update_id", "fetched_at", "received_at", "country", *RECORD_COLUMNS
    )


def distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct countries in the archive, for a country picker."""
    return inputs.read_archive(spark, data_dir).select("country").distinct()


def normalize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a normalized search key for each title."""
    return titles.build_search_keys(inputs.read_archive(spark, data_dir))


def engagement_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main table: trending appearances, average counts and engagement rate per title group."""
    return engagement.compute_engagement_metrics(
        inputs.read_categorized_snapshots(spark, data_dir)
    )


def engagement_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unrounded average counts per title group."""
    return engagement.compute_engagement_averages(
        inputs.read_categorized_snapshots(spark, data_dir)
    )


def category_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count title groups per country and category."""
    return engagement.count_by_category(engagement_metrics(spark, data_dir))


def tag_count_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count case-folded, trimmed tags per country and upload year."""
    return tags.tag_count(inputs.read_snapshots(spark, data_dir), TagStyle.FOLDED)


def tag_count_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tags per country and upload year without normalizing them."""
    return tags.tag_count(inputs.read_snapshots(spark, data_dir), TagStyle.RAW)
