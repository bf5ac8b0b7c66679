"""Title analytics: search keys, title collisions, title history and video identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendloom.analytics.snapshots import filter_valid_listings, drop_null_rows
from trendloom.functions.text import ascii_key
from trendloom.operators.components import connected_components
from trendloom.operators.joins import lookup_join
from trendloom.workspace import checkpoint


def build_search_keys(df: DataFrame) -> DataFrame:
    """Return each distinct title with its search key and row count."""
    titles_df = df.groupBy("title").agg(F.count("*").alias("row_count"))
    return titles_df.select(
        "title", ascii_key(F.col("title")).alias("search_key"), "row_count"
    )


def find_title_collisions(snapshots_df: DataFrame) -> DataFrame:
    """Find titles shared by multiple videos in a country, with the minimum and maximum per-video engagement rate."""
    dimensions = ["video_id", "channel_title"]
    aggregated_df = (
        drop_null_rows(snapshots_df, "video_id", "title")
        .groupingSets(
            [["country", "title", dimension] for dimension in dimensions],
            "country",
            "title",
            *dimensions
        )
        .agg(F.count("*").alias("row_count"), F.avg("rate").alias("rate"))
    )

    def get_video_metric(name: str):
        return F.when(F.col("video_id").isNotNull(), F.col(name))

    titles_df = aggregated_df.groupBy("country", "title").agg(
        F.count("video_id").alias("videos"),
        F.count("channel_title").alias("channels"),
        F.sum(get_video_metric("row_count")).alias("row_count"),
        F.min(get_video_metric("rate")).alias("min_rate"),
        F.max(get_video_metric("rate")).alias("max_rate"),
    )
    return titles_df.filter(F.col("videos") > 1)


def build_title_history(snapshots_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each video's title, with version numbers and validity dates.

    If a day has several titles, the lexicographically smallest is used. Window partitions hold one row per calendar day.
    """
    video_window = Window.partitionBy("video_id").orderBy("trending_day")
    versions_df = (
        drop_null_rows(filter_valid_listings(snapshots_df), "title")
        .groupBy("video_id", "trending_day")
        .agg(F.min("title").alias("title"))
        .withColumn(
            "renamed", ~F.col("title").eqNullSafe(F.lag("title").over(video_window))
        )
        .withColumn("version", F.count_if("renamed").over(video_window).cast("int"))
        .groupBy("video_id", "version", "title")
        .agg(F.min("trending_day").alias("valid_from"), F.count("*").alias("days_seen"))
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("video_id").orderBy("version")
    )
    return versions_df.select(
        "video_id",
        "version",
        "title",
        "valid_from",
        valid_to.alias("valid_to"),
        "days_seen",
    )


def resolve_video_identities(df: DataFrame) -> DataFrame:
    """Assign each video to a group of videos linked transitively by matching channel and title."""
    match_keys = ["channel_title", "title"]
    video_titles_df = checkpoint(
        drop_null_rows(df, "video_id").select("video_id", *match_keys).distinct()
    )
    valid_df = drop_null_rows(video_titles_df, "channel_title").filter(
        F.trim("title") != ""
    )
    # Link each video to the minimum video_id with the same match keys, so one edge per video connects them all.
    groups_df = valid_df.groupBy(*match_keys).agg(
        F.min("video_id").alias("a"), F.count("*").alias("videos")
    )
    edges_df = lookup_join(
        valid_df, groups_df.filter("videos > 1"), match_keys, "video_id", "inner"
    ).selectExpr("a", "video_id AS b")
    components_df = connected_components(edges_df).withColumnRenamed("node", "video_id")
    return (
        video_titles_df.select("video_id")
        .distinct()
        .join(components_df.hint("merge"), "video_id", "left")
        .select(
            "video_id",
            F.coalesce("component", "video_id").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )
