"""Daily time series analytics for the trending lists.

Rows are aggregated to daily grain before any window function, so a window holds at most one row per calendar day
regardless of how many duplicates a video has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendloom.analytics.snapshots import filter_valid_listings, drop_null_rows
from trendloom.functions.parsing import utc_date
from trendloom.operators.ranking import descending_order, row_numbers


def compute_daily_views(snapshots_df: DataFrame) -> DataFrame:
    """Return the maximum view count per country, video and day."""
    return (
        filter_valid_listings(snapshots_df)
        .groupBy("country", "video_id", "trending_day")
        .agg(F.max("views").alias("views"))
    )


def _video_day_window():
    return Window.partitionBy("country", "video_id").orderBy("trending_day")


def compute_category_volume(snapshots_df: DataFrame) -> DataFrame:
    """Count distinct `videos` per country, category and day."""
    daily_groups = filter_valid_listings(snapshots_df).groupBy(
        "country", "category", "trending_day"
    )
    return daily_groups.agg(F.count_distinct("video_id").alias("videos"))


def compute_category_trend(snapshots_df: DataFrame) -> DataFrame:
    """Compute each category's daily volume, share of the country's daily total and seven-day moving average."""
    day_window = Window.partitionBy("country", "trending_day")
    rolling_window = (
        Window.partitionBy("country", "category")
        .orderBy(F.unix_date("trending_day"))
        .rangeBetween(-6, 0)
    )
    return compute_category_volume(snapshots_df).withColumns(
        {
            "share": F.col("videos") / F.sum("videos").over(day_window),
            "avg_7d": F.sum("videos").over(rolling_window) / 7,
        }
    )


def find_trending_streaks(snapshots_df: DataFrame) -> DataFrame:
    """Find streaks of consecutive trending days per country and video, numbered chronologically."""
    video_window = _video_day_window()
    is_consecutive = F.datediff(
        "trending_day", F.lag("trending_day").over(video_window)
    ).eqNullSafe(1)
    return (
        compute_daily_views(snapshots_df)
        .withColumn("starts", ~is_consecutive)
        .withColumn("run_number", F.count_if("starts").over(video_window).cast("int"))
        .groupBy("country", "video_id", "run_number")
        .agg(
            F.min("trending_day").alias("first_day"),
            F.max("trending_day").alias("last_day"),
            F.count("*").cast("int").alias("days_listed"),
            F.max("views").alias("peak_views"),
        )
    )


def compute_view_growth(snapshots_df: DataFrame) -> DataFrame:
    """Compute total and per-day views gained since the previous day with a view count, per country and video."""
    video_window = _video_day_window()
    growth_df = drop_null_rows(compute_daily_views(snapshots_df), "views").withColumns(
        {
            "previous_day": F.lag("trending_day").over(video_window),
            "views_gained": F.col("views") - F.lag("views").over(video_window),
        }
    )
    return growth_df.withColumn(
        "gain_per_day",
        F.col("views_gained") / F.datediff("trending_day", "previous_day"),
    )


def compute_rank_changes(snapshots_df: DataFrame) -> DataFrame:
    """Rank videos by views per country and day, and classify each rank change as new, back, up, down or same."""
    ranked_df = row_numbers(
        compute_daily_views(snapshots_df),
        ["country", "trending_day"],
        descending_order("views", "video_id"),
    )
    video_window = _video_day_window()
    gap_days = F.datediff("trending_day", F.lag("trending_day").over(video_window))
    rank = F.col("rank")
    previous_rank = F.col("previous_rank")
    rank_change = (
        F.when(F.col("gap").isNull(), "new")
        .when(previous_rank.isNull(), "back")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    )
    return ranked_df.withColumns(
        {
            "gap": gap_days,
            "previous_rank": F.when(gap_days == 1, F.lag("rank").over(video_window)),
        }
    ).select(
        "country",
        "trending_day",
        "video_id",
        "rank",
        "previous_rank",
        rank_change.alias("move"),
    )


def compute_time_to_trend(snapshots_df: DataFrame) -> DataFrame:
    """Compute the median and 90th percentile of days from upload to first trending day per country and category.

    Videos that trend before their upload date are counted separately as `early_videos`.
    """
    videos_df = (
        drop_null_rows(filter_valid_listings(snapshots_df), "upload_time")
        .groupBy("country", "video_id")
        .agg(
            F.min("category").alias("category"),
            F.datediff(F.min("trending_day"), utc_date(F.min("upload_time"))).alias(
                "lag"
            ),
        )
    )
    # Compute percentiles from a histogram of whole-day lags, which stays small because the date range bounds it.
    histogram_df = videos_df.groupBy("country", "category", "lag").agg(
        F.count("*").alias("cases")
    )
    is_early = F.col("lag") < 0
    frequency = F.col("cases")
    days_to_trend = F.when(~is_early, F.col("lag"))
    return histogram_df.groupBy("country", "category").agg(
        F.sum(F.when(is_early, 0).otherwise(frequency)).alias("videos"),
        F.sum(F.when(is_early, frequency).otherwise(0)).alias("early_videos"),
        F.percentile(days_to_trend, 0.5, frequency).alias("median_days"),
        F.percentile(days_to_trend, 0.9, frequency).alias("p90_days"),
    )
