"""Streaming aggregation of trending snapshots into engagement metrics per title group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.analytics.snapshots import parse_snapshots, with_category
from trendloom.schemas import TITLE_GROUP
from trendloom.streaming.job import KeyedStreamJob


class LiveEngagement(KeyedStreamJob):
    """Tracks row count, mean engagement rate and last trending day per title group, including duplicate and late rows."""

    schema = """
        country string, trending_year int, upload_year int, category string, title string,
        video_count bigint, engagement_rate double, last_day date
    """
    keys = TITLE_GROUP

    def __init__(
        self, spark: SparkSession, target_dir: str, category_lookup_df: DataFrame
    ):
        super().__init__(spark, target_dir)
        self._lookup = category_lookup_df

    def transform(self, source_df: DataFrame) -> DataFrame:
        grouped = with_category(parse_snapshots(source_df), self._lookup).groupBy(
            *self.keys
        )
        return grouped.agg(
            F.count("*").alias("video_count"),
            F.avg("rate").alias("engagement_rate"),
            F.max("trending_day").alias("last_day"),
        )
