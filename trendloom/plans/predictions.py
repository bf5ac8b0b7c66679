"""Queries that train models on the archive and apply them to its later records."""

from pyspark.sql import DataFrame, SparkSession

from trendloom.models import (
    classifiers,
    engagement,
    forecast,
    long_stay,
    recommender,
    segments,
    topics,
)
from trendloom.plans import inputs
from trendloom.sources.tables import read_input


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of new videos from their titles and tags."""
    return classifiers.predict_category(
        inputs.read_categorized_snapshots(spark, data_dir)
    )


def predict_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the engagement rate of new videos from their category and channel."""
    return engagement.predict_engagement(
        inputs.read_categorized_snapshots(spark, data_dir)
    )


def predict_long_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a video trends for at least five days, as of its first day in a country."""
    return long_stay.predict_long_stay(
        inputs.read_categorized_snapshots(spark, data_dir)
    )


def recommend_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each country, recommend channels that have not trended there yet."""
    return recommender.recommend_channels(inputs.read_snapshots(spark, data_dir))


def channel_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster channels into six segments by output, reach, audience and engagement."""
    return segments.segment_channels(inputs.read_snapshots(spark, data_dir))


def forecast_category_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two weeks of daily video counts per country and category."""
    return forecast.forecast_volume(inputs.read_categorized_snapshots(spark, data_dir))


def tag_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on tags and titles and return each country's topic distribution."""
    return topics.compute_country_topics(inputs.read_archive(spark, data_dir))


def title_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on manual labels and predict each video's sentiment from its titles and descriptions."""
    labels_df = read_input(spark, data_dir, "sentiment_labels")
    return classifiers.predict_sentiment(
        inputs.read_snapshots(spark, data_dir), labels_df
    )
