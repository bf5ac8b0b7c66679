"""Tag frequency and engagement by country and over time.

A video repeats its tag list on every day it trends. Each analysis therefore groups rows with identical
tag lists before exploding them, which halves the run time.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendloom.analytics.snapshots import filter_valid_listings, drop_null_rows
from trendloom.functions.tags import TagStyle
from trendloom.functions.text import script_of
from trendloom.operators.ranking import descending_order, row_numbers, top_n


def explode_tags(df: DataFrame, style: TagStyle = TagStyle.CLEAN) -> DataFrame:
    """Replace the `tags` column with `tag`, producing one row per occurrence."""
    exploded_df = df.withColumn("tag", F.explode(style.pieces(F.col("tags")))).drop(
        "tags"
    )
    return exploded_df.withColumn("tag", style.spell(F.col("tag"))).filter(
        style.keeps(F.col("tag"))
    )


def count_mentions(
    snapshots_df: DataFrame, *group_columns: str, style: TagStyle = TagStyle.CLEAN
) -> DataFrame:
    """Count `mentions` per group and tag, including duplicate rows and tags repeated within a list."""
    tag_lists_df = snapshots_df.groupBy(*group_columns, "tags").agg(
        F.count("*").alias("copies")
    )
    return (
        explode_tags(tag_lists_df, style)
        .groupBy(*group_columns, "tag")
        .agg(F.sum("copies").alias("mentions"))
    )


def get_distinct_video_tags(snapshots_df: DataFrame, *group_columns: str) -> DataFrame:
    """Return the distinct combinations of group, video_id and clean tag."""
    return explode_tags(
        drop_null_rows(snapshots_df, "video_id")
        .select(*group_columns, "video_id", "tags")
        .distinct()
    ).distinct()


def count_videos(snapshots_df: DataFrame, *group_columns: str) -> DataFrame:
    """Count distinct `videos` per group and clean tag."""
    return (
        get_distinct_video_tags(snapshots_df, *group_columns)
        .groupBy(*group_columns, "tag")
        .agg(F.count("*").alias("videos"))
    )


def tag_count(snapshots_df: DataFrame, style: TagStyle = TagStyle.CLEAN) -> DataFrame:
    """Build the tag count table: occurrences per country, upload year and tag."""
    return count_mentions(
        snapshots_df, "country", "upload_year", style=style
    ).withColumnRenamed("mentions", "num_tags")


def sum_across_years(tag_counts_df: DataFrame) -> DataFrame:
    """Sum tag counts across years, returning one row per country and tag with a null upload_year."""
    totals_df = tag_counts_df.groupBy("country", "tag").agg(
        F.sum("num_tags").alias("num_tags")
    )
    return totals_df.select(
        "country", F.lit(None).cast("int").alias("upload_year"), "tag", "num_tags"
    )


def rank_tags_globally(tag_counts_df: DataFrame) -> DataFrame:
    """Rank every row of the tag count table across all countries by descending frequency."""
    ranked_df = row_numbers(
        tag_counts_df, [], descending_order("num_tags", "tag", "country", "upload_year")
    )
    return ranked_df.select("rank", *tag_counts_df.columns)


def compute_tag_engagement(snapshots_df: DataFrame) -> DataFrame:
    """Compute mention, row and video counts and the mean row-level engagement rate per country and clean tag."""
    style = TagStyle.CLEAN
    tag_lists_df = snapshots_df.groupBy("country", "video_id", "tags").agg(
        F.count("*").alias("copies"),
        F.sum("rate").alias("rate_sum"),
        F.count("rate").alias("rated_rows"),
    )
    mentions_df = (
        tag_lists_df.withColumn(
            "tags", F.sort_array(F.transform(style.pieces(F.col("tags")), style.spell))
        )
        .select("*", F.posexplode("tags").alias("position", "tag"))
        .filter(style.keeps(F.col("tag")))
        .withColumn(
            "is_first", ~F.get("tags", F.col("position") - 1).eqNullSafe(F.col("tag"))
        )
    )

    def sum_first_occurrences(name: str):
        return F.sum(F.when(F.col("is_first"), F.col(name)))

    return mentions_df.groupBy("country", "tag").agg(
        F.sum("copies").alias("mentions"),
        sum_first_occurrences("copies").alias("row_count"),
        F.count_distinct("video_id").alias("videos"),
        F.try_divide(
            sum_first_occurrences("rate_sum"), sum_first_occurrences("rated_rows")
        ).alias("engagement_rate"),
    )


def distinctive_tags(
    snapshots_df: DataFrame, n: int = 15, min_videos: int = 5
) -> DataFrame:
    """Return each country's top `n` tags by its share of the tag's videos, with their lift over the global baseline."""
    counts_df = count_videos(snapshots_df, "country")
    # In both windows, a partition holds at most one row per country.
    shares_df = counts_df.withColumn(
        "all_videos", F.sum("videos").over(Window.partitionBy("tag"))
    )
    totals_df = counts_df.groupBy("country").agg(F.sum("videos").alias("country_total"))
    totals_df = totals_df.withColumn(
        "world_total", F.sum("country_total").over(Window.partitionBy())
    )
    sort_order = [
        F.desc(F.col("videos") / F.col("all_videos")),
        *descending_order("videos", "tag"),
    ]
    top_tags_df = top_n(
        shares_df.filter(F.col("videos") >= min_videos), ["country"], sort_order, n
    )
    lift = (F.col("videos") / F.col("country_total")) / (
        F.col("all_videos") / F.col("world_total")
    )
    return top_tags_df.join(totals_df, "country").select(
        "country", "rank", "tag", "videos", "all_videos", lift.alias("lift")
    )


def compute_script_share(snapshots_df: DataFrame) -> DataFrame:
    """Compute mentions, distinct tags and share of the country's mentions per country and writing system."""
    scripts_df = (
        count_mentions(snapshots_df, "country")
        .groupBy("country", script_of(F.col("tag")).alias("script"))
        .agg(F.sum("mentions").alias("mentions"), F.count("*").alias("distinct_tags"))
    )
    return scripts_df.withColumn(
        "share",
        F.col("mentions") / F.sum("mentions").over(Window.partitionBy("country")),
    )


def rising_tags(
    snapshots_df: DataFrame, min_videos: int = 3, growth_factor: float = 2
) -> DataFrame:
    """Find tags with at least `growth_factor` times the previous week's videos, per country and week (starting Monday)."""
    weekly_df = count_videos(
        filter_valid_listings(snapshots_df).withColumn(
            "week_start", F.trunc("trending_day", "week")
        ),
        "country",
        "week_start",
    )
    tag_window = Window.partitionBy("country", "tag").orderBy("week_start")
    is_consecutive = F.datediff("week_start", F.lag("week_start").over(tag_window)) == 7
    return (
        weekly_df.withColumn(
            "previous_videos",
            F.when(is_consecutive, F.lag("videos").over(tag_window)).otherwise(0),
        )
        .filter(
            (F.col("videos") >= min_videos)
            & (F.col("videos") >= growth_factor * F.col("previous_videos"))
        )
        .withColumn("gain", F.col("videos") - F.col("previous_videos"))
    )
