"""Channel reach and momentum. View counts are cumulative, so each video contributes its maximum value."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendloom.analytics.snapshots import drop_null_rows
from trendloom.operators.joins import lookup_join
from trendloom.operators.ranking import descending_order, row_numbers
from trendloom.workspace import checkpoint


def rank_channels(snapshots: DataFrame) -> DataFrame:
    """Rank all channels globally by the total views of their trending videos."""
    # Grouping sets produce (channel, video) and (channel, country) rows in one scan. Only the latter hold the sums.
    dimensions = ["video_id", "country"]
    is_country_level = F.grouping("country") == 0
    partial_aggregates = (
        drop_null_rows(snapshots, "channel_title")
        .groupingSets(
            [["channel_title", dimension] for dimension in dimensions],
            "channel_title",
            *dimensions,
        )
        .agg(
            F.max("views").alias("peak_views"),
            F.when(is_country_level, F.count("*")).alias("row_count"),
            F.when(is_country_level, F.sum("rate")).alias("rate_sum"),
            F.when(is_country_level, F.count("rate")).alias("rated_rows"),
        )
    )
    video_views = F.when(F.col("video_id").isNotNull(), F.col("peak_views"))
    channels = partial_aggregates.groupBy("channel_title").agg(
        F.sum("row_count").alias("row_count"),
        F.count("video_id").alias("videos"),
        F.count("country").alias("countries"),
        F.coalesce(F.sum(video_views), F.lit(0.0)).alias("total_views"),
        F.try_divide(F.sum("rate_sum"), F.sum("rated_rows")).alias("engagement_rate"),
    )
    ranked_channels = row_numbers(
        channels, [], descending_order("total_views", "channel_title")
    )
    return ranked_channels.select("channel_title", "rank", *channels.columns[1:])


def compute_momentum(snapshots: DataFrame, lookback_days: int = 28) -> DataFrame:
    """Compute the ratio of each video's peak views to its channel's trailing mean.

    The mean covers the channel's videos that first trended in the preceding `lookback_days` days.
    """
    videos = checkpoint(
        drop_null_rows(snapshots, "channel_title", "video_id", "trending_day", "views")
        .groupBy("channel_title", "video_id")
        .agg(
            F.min("trending_day").alias("first_day"), F.max("views").alias("peak_views")
        )
    )
    # Pre-aggregate by day so even the largest channel's window partition has at most one row per calendar day.
    channel_day_key = ["channel_title", "first_day"]
    daily_totals = videos.groupBy(*channel_day_key).agg(
        F.count("*").alias("videos"), F.sum("peak_views").alias("views")
    )
    lookback_window = (
        Window.partitionBy("channel_title")
        .orderBy(F.unix_date("first_day"))
        .rangeBetween(-lookback_days, -1)
    )
    prior_stats = daily_totals.select(
        *channel_day_key,
        F.coalesce(F.sum("videos").over(lookback_window), F.lit(0)).alias(
            "prior_videos"
        ),
        (
            F.sum("views").over(lookback_window) / F.sum("videos").over(lookback_window)
        ).alias("prior_mean_views"),
    )
    return lookup_join(
        videos, prior_stats, channel_day_key, "video_id", "inner"
    ).select(
        *videos.columns,
        "prior_videos",
        "prior_mean_views",
        F.try_divide("peak_views", "prior_mean_views").alias("momentum"),
    )
