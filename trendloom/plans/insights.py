"""Analytical queries on countries, categories, channels, titles and tags."""

from pyspark.sql import DataFrame, SparkSession

from trendloom.analytics import channels, countries, engagement, sketches, tags, titles
from trendloom.plans import inputs


def country_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare countries by volume, coverage, engagement and top category."""
    return countries.compare_countries(
        inputs.read_categorized_snapshots(spark, data_dir)
    )


def country_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise similarity of countries' trending lists by shared videos and tag usage."""
    return countries.compute_overlap(inputs.read_archive(spark, data_dir))


def category_engagement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and engagement by country and category, with subtotals."""
    return engagement.build_category_cube(
        inputs.read_categorized_snapshots(spark, data_dir)
    )


def engagement_views_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between engagement and views per country."""
    return engagement.compute_views_correlation(inputs.read_snapshots(spark, data_dir))


def engagement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find videos with unusually high engagement for their country and category."""
    return engagement.find_outliers(inputs.read_categorized_snapshots(spark, data_dir))


def channel_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all channels by the views of their trending videos."""
    return channels.rank_channels(inputs.read_snapshots(spark, data_dir))


def title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles for which distinct videos fall into the same title group."""
    return titles.find_title_collisions(inputs.read_snapshots(spark, data_dir))


def distinctive_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most distinctive tags for each country."""
    return tags.distinctive_tags(inputs.read_archive(spark, data_dir))


def tag_script_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each writing system's share of tags per country."""
    return tags.compute_script_share(inputs.read_archive(spark, data_dir))


def tag_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reach and engagement per country and tag."""
    return tags.compute_tag_engagement(inputs.read_snapshots(spark, data_dir))


def approx_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct video, channel and tag counts per country and month, with totals."""
    return sketches.estimate_distinct_counts(inputs.read_snapshots(spark, data_dir))


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate engagement rate quantiles per country and category."""
    return sketches.estimate_engagement_quantiles(
        inputs.read_categorized_snapshots(spark, data_dir)
    )


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the frequent tags per country without counting rare tags."""
    return sketches.estimate_frequent_tags(inputs.read_archive(spark, data_dir))
