"""Approximate aggregations using fixed-size, mergeable sketches, which need a single pass and minimal shuffle."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.analytics.snapshots import with_zero_count_row
from trendloom.analytics.tags import explode_tags
from trendloom.functions.tags import TagStyle

# 2**14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Enough counters to keep the error of an estimated count below 0.05% of all mentions.
MAX_TRACKED_TAGS = 6_000


def estimate_distinct_counts(snapshots_df: DataFrame) -> DataFrame:
    """Count rows exactly and estimate distinct videos, channels and tags per country-month, per country and overall."""
    style = TagStyle.CLEAN
    exploded_df = snapshots_df.select(
        "country",
        F.trunc("trending_day", "month").alias("month_start"),
        "video_id",
        "channel_title",
        "tags",
    ).select(
        "*", F.posexplode_outer(style.pieces(F.col("tags"))).alias("position", "piece")
    )
    is_first_position = F.coalesce("position", F.lit(0)) == 0
    tag = style.spell(F.col("piece"))
    sketch_inputs = {
        "videos": F.when(is_first_position, F.col("video_id")),
        "channels": F.when(is_first_position, F.col("channel_title")),
        "distinct_tags": F.when(style.keeps(tag), tag),
    }
    monthly_df = exploded_df.groupBy("country", "month_start").agg(
        F.count_if(is_first_position).alias("row_count"),
        *(_hll_sketch(value).alias(name) for name, value in sketch_inputs.items()),
    )
    level = (
        F.when(F.grouping("country") == 1, "all")
        .when(F.grouping("month_start") == 1, "country")
        .otherwise("month")
    )
    totals_df = (
        with_zero_count_row(monthly_df)
        .rollup("country", "month_start")
        .agg(
            level.alias("level"),
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )
    totals_df = totals_df.filter("row_count > 0 OR level = 'all'")
    return totals_df.select(
        "level", "country", "month_start", "row_count", *sketch_inputs
    )


def _hll_sketch(text: Column) -> Column:
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return F.hll_sketch_agg(F.when(text.isNotNull(), F.xxhash64(text)), HLL_PRECISION)


def estimate_engagement_quantiles(snapshots_df: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of row-level engagement rates per country and category."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx("rate", list(quantiles.values()), QUANTILE_ACCURACY)
    return (
        snapshots_df.groupBy("country", "category")
        .agg(
            F.count("rate").alias("rated_rows"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
        .filter(F.col("rated_rows") > 0)
    )


def estimate_frequent_tags(
    snapshots_df: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Return the tags estimated to account for at least `min_share` of their country's mentions.

    Given the sketch's error bound, the default includes every tag at 0.5% or above and none below 0.4%.
    """
    max_frequent_tags = math.ceil(1 / min_share) + 1
    top_tags = F.call_function(
        "approx_top_k",
        F.col("tag"),
        F.lit(2 * max_frequent_tags),
        F.lit(MAX_TRACKED_TAGS),
    )
    return (
        explode_tags(snapshots_df.select("country", "tags"))
        .groupBy("country")
        .agg(top_tags.alias("leaders"), F.count("*").alias("total_mentions"))
        .select(
            "country",
            F.inline("leaders").alias("tag", "est_mentions"),
            "total_mentions",
        )
        .filter(F.col("est_mentions") >= min_share * F.col("total_mentions"))
    )
