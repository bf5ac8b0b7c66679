"""Streaming jobs backfilled from a data directory. Each restarts between replay waves and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from trendloom.analytics.feed import arrival_period
from trendloom.plans import inputs
from trendloom.streaming.engagement import LiveEngagement
from trendloom.streaming.feed import (
    DailyTopTags,
    LatestVideoState,
    ReadingLog,
    TrendingSessions,
)
from trendloom.streaming.files import LiveTagCounts
from trendloom.streaming.job import StreamJob
from trendloom.streaming.replay import (
    DEFAULT_WAVES,
    replay_files,
    replay_rows,
    assign_wave_by_hash,
)
from trendloom.workspace import create_scratch_folder


def stream_file_tag_counts(
    spark: SparkSession, data_dir: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Update tag counts incrementally as source files arrive in a watched folder."""
    work_dir = create_scratch_folder(spark, "stream")
    return replay_files(
        LiveTagCounts(spark, work_dir, f"{work_dir}/inbox"),
        inputs.read_packed_files(spark, data_dir),
        waves,
    )


def stream_engagement_metrics(
    spark: SparkSession, data_dir: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Update engagement metrics per title group incrementally as the archive is replayed."""
    work_dir = create_scratch_folder(spark, "stream")
    job = LiveEngagement(spark, work_dir, inputs.lookup(spark, data_dir))
    archive_df = inputs.read_archive(spark, data_dir).drop(
        "channel_title", "tags", "dislikes", "description"
    )
    return replay_rows(
        job,
        archive_df,
        assign_wave_by_hash(waves, "country", "video_id", "trending_date"),
        work_dir,
    )


def stream_dedup_updates(
    spark: SparkSession, data_dir: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Deduplicate the feed into a typed log of updates."""
    return _replay_feed(ReadingLog, spark, data_dir, waves)


def stream_daily_top_tags(
    spark: SparkSession, data_dir: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Maintain the top five tags per country and day, accounting for late-arriving updates."""
    return _replay_feed(DailyTopTags, spark, data_dir, waves)


def stream_latest_video_state(
    spark: SparkSession, data_dir: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Maintain the latest title, views and engagement per country and video."""
    return _replay_feed(LatestVideoState, spark, data_dir, waves)


def stream_trending_sessions(
    spark: SparkSession, data_dir: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Track the start and end of each trending session per country and video."""
    return _replay_feed(TrendingSessions, spark, data_dir, waves)


def _replay_feed(
    job_class: type[StreamJob], spark: SparkSession, data_dir: str, waves: int
) -> DataFrame:
    work_dir = create_scratch_folder(spark, "stream")
    feed_df = inputs.read_feed(spark, data_dir)
    return replay_rows(
        job_class(spark, work_dir), feed_df, arrival_period(feed_df, waves), work_dir
    )
