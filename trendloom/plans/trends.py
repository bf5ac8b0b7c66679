"""Time-series queries on videos, channels, categories and tags."""

from pyspark.sql import DataFrame, SparkSession

from trendloom.analytics import channels, countries, tags, timelines, titles
from trendloom.plans import inputs


def daily_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily video counts per country and category, with share and seven-day moving average."""
    return timelines.compute_category_trend(
        inputs.read_categorized_snapshots(spark, data_dir)
    )


def trending_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every consecutive trending streak per country and video."""
    return timelines.find_trending_streaks(inputs.read_snapshots(spark, data_dir))


def daily_view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative view counts to daily deltas."""
    return timelines.compute_view_growth(inputs.read_snapshots(spark, data_dir))


def daily_chart_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's daily ranking with rank changes, new entries and re-entries."""
    return timelines.compute_rank_changes(inputs.read_snapshots(spark, data_dir))


def time_to_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from upload to trending, per country and category."""
    return timelines.compute_time_to_trend(
        inputs.read_categorized_snapshots(spark, data_dir)
    )


def rising_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tags whose usage at least doubles week over week."""
    return tags.rising_tags(inputs.read_snapshots(spark, data_dir))


def country_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute which countries videos trend in first, and the lead in days."""
    return countries.compute_lead_lag(inputs.read_snapshots(spark, data_dir))


def title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each video's title history, with effective dates for each version."""
    return titles.build_title_history(inputs.read_snapshots(spark, data_dir))


def channel_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each video's views with its channel's views over the preceding four weeks."""
    return channels.compute_momentum(inputs.read_snapshots(spark, data_dir))
