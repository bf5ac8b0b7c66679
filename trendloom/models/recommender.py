"""Recommend channels that are likely to trend in a country where they have not trended yet."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendloom.analytics.snapshots import drop_null_rows
from trendloom.models.features import DEFAULT_CUTOFF
from trendloom.operators.joins import prepare_join_side
from trendloom.operators.ranking import descending_order, top_n
from trendloom.workspace import checkpoint

_SCORE_DECIMALS = 8
_MAX_REACTIONS = 1e12


def recommend_channels(
    snapshots: DataFrame, cutoff: date = DEFAULT_CUTOFF, n: int = 15
) -> DataFrame:
    """Return the top `n` channels per country among those that trended only in other countries before `cutoff`.

    The probability that a video trending in one country also trends in another is estimated from history. A channel's
    score sums that probability over its videos and source countries, weighted by log-scaled likes plus comments.
    """
    history = drop_null_rows(snapshots, "channel_title").filter(
        F.col("trending_day") < F.lit(cutoff)
    )
    reactions = F.least(
        F.greatest(F.max(F.col("likes") + F.col("comment_count")), F.lit(0.0)),
        F.lit(_MAX_REACTIONS),
    )
    appearances = checkpoint(
        history.groupBy(
            "channel_title", "video_id", F.col("country").alias("source")
        ).agg((1 + F.log1p(reactions)).alias("strength"))
    )
    channel_strengths = appearances.groupBy("channel_title", "source").agg(
        F.sum("strength").alias("strength")
    )
    candidates = (
        channel_strengths.join(
            prepare_join_side(_compute_country_overlap(appearances)), "source"
        )
        .groupBy("country", "channel_title")
        .agg(
            F.round(F.sum(F.col("strength") * F.col("chance")), _SCORE_DECIMALS).alias(
                "score"
            ),
            F.bool_or(F.col("source") == F.col("country")).alias("is_known"),
        )
        .filter(~F.col("is_known"))
    )
    recommendations = top_n(
        candidates, ["country"], descending_order("score", "channel_title"), n
    )
    return recommendations.select("country", "rank", "channel_title", "score")


def _compute_country_overlap(appearances: DataFrame) -> DataFrame:
    """For each (source, country) pair, return the fraction of the source's videos that trended in the country, or 0.

    The collected lists and windows are bounded at one entry per country or country pair.
    """
    video_countries = appearances.groupBy("channel_title", "video_id").agg(
        F.sort_array(F.collect_list("source")).alias("spread")
    )
    overlap_counts = (
        video_countries.groupBy("spread")
        .count()
        .withColumn("source", F.explode("spread"))
        .withColumn("country", F.explode("spread"))
        .groupBy("source", "country")
        .agg(F.sum("count").alias("videos"))
        .groupBy("source")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("country", "videos"))).alias(
                "videos"
            )
        )
    )
    pairs = overlap_counts.withColumn(
        "countries", F.collect_list("source").over(Window.partitionBy())
    )
    pairs = pairs.select("source", "videos", F.explode("countries").alias("country"))
    shared_count = F.coalesce(F.try_element_at("videos", "country"), F.lit(0))
    return pairs.select(
        "source",
        "country",
        (shared_count / F.try_element_at("videos", "source")).alias("chance"),
    )
