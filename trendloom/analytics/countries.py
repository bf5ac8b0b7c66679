"""Per-country statistics and pairwise country comparisons.

Collected arrays are bounded: they hold at most one entry per country, and countries are two-character codes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.analytics.snapshots import filter_valid_listings, drop_null_rows
from trendloom.analytics.tags import count_videos
from trendloom.workspace import checkpoint

_COUNTRY_PAIR_KEY = ["country_a", "country_b"]


def compare_countries(snapshots: DataFrame) -> DataFrame:
    """Compute each country's row count, distinct videos, channels and days, mean rate and top category."""
    # Grouping sets compute all four distinct counts in one scan. Only the category-level rows hold the sums.
    dimensions = ["video_id", "channel_title", "trending_day", "category"]
    partial_aggregates = snapshots.groupingSets(
        [["country", dimension] for dimension in dimensions], "country", *dimensions
    ).agg(
        F.when(F.grouping("category") == 0, F.count("*")).alias("row_count"),
        F.when(F.grouping("category") == 0, F.sum("rate")).alias("rate_sum"),
        F.when(F.grouping("category") == 0, F.count("rate")).alias("rated_rows"),
    )
    top_category = F.min(
        F.when(
            F.col("category").isNotNull(),
            F.struct((-F.col("row_count")).alias("lead"), "category"),
        )
    )
    return partial_aggregates.groupBy("country").agg(
        F.sum("row_count").alias("row_count"),
        F.count("video_id").alias("videos"),
        F.count("channel_title").alias("channels"),
        F.count("trending_day").alias("active_days"),
        F.min("trending_day").alias("first_day"),
        F.max("trending_day").alias("last_day"),
        F.try_divide(F.sum("rate_sum"), F.sum("rated_rows")).alias("engagement_rate"),
        top_category["category"].alias("top_category"),
        (-top_category["lead"] / F.sum("row_count")).alias("top_category_share"),
    )


def compute_overlap(snapshots: DataFrame) -> DataFrame:
    """Compute the shared video count, video Jaccard index and tag cosine similarity for each country pair."""
    # Pre-aggregate videos that appear in the same set of countries before generating pairs.
    country_sets = checkpoint(
        drop_null_rows(snapshots, "video_id")
        .select("video_id", "country")
        .distinct()
        .groupBy("video_id")
        .agg(_collect_country_entries())
        .groupBy("entries")
        .agg(F.count("*").alias("videos"))
    )
    tag_profiles = checkpoint(
        count_videos(snapshots, "country")
        .groupBy("tag")
        .agg(_collect_country_entries(F.col("videos").cast("double").alias("weight")))
        .groupBy("entries")
        .agg(F.count("*").alias("tags"))
    )
    shared_counts = (
        _pairs(country_sets)
        .groupBy(*_COUNTRY_PAIR_KEY)
        .agg(F.sum("videos").alias("shared"))
    )
    dot_products = _pairs(tag_profiles).groupBy(*_COUNTRY_PAIR_KEY)
    dot_products = dot_products.agg(
        F.sum(F.col("tags") * F.col("a.weight") * F.col("b.weight")).alias("product")
    )

    video_counts = (
        country_sets.select("videos", F.inline("entries"))
        .groupBy("country")
        .agg(F.sum("videos").alias("videos"))
    )
    norms = tag_profiles.select("tags", F.inline("entries")).groupBy("country")
    norms = norms.agg(F.sqrt(F.sum(F.col("tags") * F.col("weight") ** 2)).alias("norm"))
    country_pairs = _pairs(
        video_counts.join(norms, "country", "left").agg(
            _collect_country_entries("videos", "norm")
        )
    )

    intersection_size = F.coalesce("shared", F.lit(0))
    return (
        country_pairs.join(shared_counts, _COUNTRY_PAIR_KEY, "left")
        .join(dot_products, _COUNTRY_PAIR_KEY, "left")
        .select(
            *_COUNTRY_PAIR_KEY,
            intersection_size.alias("shared_videos"),
            (
                intersection_size
                / (F.col("a.videos") + F.col("b.videos") - intersection_size)
            ).alias("jaccard"),
            (
                F.coalesce("product", F.lit(0.0)) / (F.col("a.norm") * F.col("b.norm"))
            ).alias("tag_cosine"),
        )
    )


def compute_lead_lag(snapshots: DataFrame) -> DataFrame:
    """Count where shared videos trended first for each country pair, with the median lag in days from a to b."""
    first_trending_days = (
        filter_valid_listings(snapshots)
        .groupBy("video_id", "country")
        .agg(F.min("trending_day").alias("arrival"))
    )
    countries_by_video = first_trending_days.groupBy("video_id").agg(
        _collect_country_entries("arrival")
    )
    lag_histogram = (
        _pairs(countries_by_video)
        .groupBy(*_COUNTRY_PAIR_KEY, F.datediff("b.arrival", "a.arrival").alias("lag"))
        .agg(F.count("*").alias("videos"))
    )

    def count_videos_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("videos")).otherwise(0))

    # Compute the median from a histogram of whole-day lags, whose size is bounded by the date range.
    return lag_histogram.groupBy(*_COUNTRY_PAIR_KEY).agg(
        F.sum("videos").alias("shared_videos"),
        count_videos_where(F.col("lag") > 0).alias("a_first"),
        count_videos_where(F.col("lag") < 0).alias("b_first"),
        count_videos_where(F.col("lag") == 0).alias("same_day"),
        F.percentile("lag", 0.5, F.col("videos")).alias("median_lag_days"),
    )


def _collect_country_entries(*value_cols: str | Column) -> Column:
    """Aggregate rows into an `entries` array sorted by country. Expects one row per country in each group."""
    return F.sort_array(F.collect_list(F.struct("country", *value_cols))).alias(
        "entries"
    )


def _pairs(df: DataFrame) -> DataFrame:
    """Explode each row's `entries` into all country pairs (a, b) where a sorts before b."""
    subsequent_entries = F.slice("entries", F.col("position") + 2, F.size("entries"))
    return (
        df.select("*", F.posexplode("entries").alias("position", "a"))
        .withColumn("b", F.explode(subsequent_entries))
        .withColumns({"country_a": F.col("a.country"), "country_b": F.col("b.country")})
        .drop("entries", "position")
    )
