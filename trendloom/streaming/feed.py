"""Streaming jobs for the live feed, whose readings may be late, out of order or duplicated."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trendloom.analytics.boards import DEFAULT_TOP_N
from trendloom.analytics.feed import recency_key
from trendloom.analytics.snapshots import drop_null_rows, parse_snapshots
from trendloom.analytics.tags import explode_tags
from trendloom.functions.parsing import utc_date
from trendloom.operators.joins import checkpoint_with_size
from trendloom.operators.ranking import descending_order, top_n
from trendloom.operators.sessions import merge_sessions
from trendloom.sources.folders import Folder
from trendloom.sources.keyed_table import DELETED_COLUMN
from trendloom.sources.tables import empty_table
from trendloom.streaming.job import KeyedStreamJob, StreamJob
from trendloom.workspace import checkpoint

LATENESS_THRESHOLD = timedelta(hours=1)
SESSION_GAP = timedelta(hours=36)

_VIDEO_KEYS = ["country", "video_id"]
_SALT_BUCKETS = 256


class ReadingLog(StreamJob):
    """A typed, append-only log of readings, deduplicated by `update_id` no matter how late a duplicate arrives."""

    schema = """
        update_id bigint, fetched_at timestamp, country string, video_id string, trending_day date,
        views double, likes double, comment_count double, is_late boolean
    """

    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        delay_micros = F.unix_micros("received_at") - F.unix_micros("fetched_at")
        is_late = (
            delay_micros > LATENESS_THRESHOLD // timedelta(microseconds=1)
        ).alias("is_late")
        readings_df = parse_snapshots(source_df).select(
            "update_id",
            "fetched_at",
            *_VIDEO_KEYS,
            "trending_day",
            "views",
            "likes",
            "comment_count",
            is_late,
        )
        return (
            readings_df.dropDuplicates(["update_id"])
            .writeStream.format("parquet")
            .option("path", self.table_path)
        )

    def read(self) -> DataFrame:
        if not Folder(self.spark, self.table_path).exists():
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.table_path)


class LatestVideoState(KeyedStreamJob):
    """Tracks the latest reading, first fetch time and peak views for each country and video."""

    schema = """
        country string, video_id string, update_id bigint, fetched_at timestamp, title string, views double,
        engagement_rate double, first_fetched_at timestamp, peak_views double
    """
    keys = tuple(_VIDEO_KEYS)

    def transform(self, source_df: DataFrame) -> DataFrame:
        reading = F.struct(
            "update_id",
            "fetched_at",
            "title",
            "views",
            F.col("rate").alias("engagement_rate"),
        )
        return (
            drop_null_rows(parse_snapshots(source_df), "video_id")
            .groupBy(*self.keys)
            .agg(
                F.max_by(reading, recency_key()).alias("newest"),
                F.min("fetched_at").alias("first_fetched_at"),
                F.max("views").alias("peak_views"),
            )
            .select(*self.keys, "newest.*", "first_fetched_at", "peak_views")
        )


class DailyTopTags(KeyedStreamJob):
    """Tracks the top `n` tags by distinct video count for each country and UTC fetch date."""

    schema = "country string, window_day date, rank int, tag string, videos bigint"
    keys = ("country", "window_day", "rank")
    bucket_by = ("country", "window_day")

    def __init__(self, spark: SparkSession, target_dir: str, n: int = DEFAULT_TOP_N):
        super().__init__(spark, target_dir)
        self._n = n

    def transform(self, source_df: DataFrame) -> DataFrame:
        day = utc_date(F.col("fetched_at"))
        salt = F.pmod(F.xxhash64("update_id"), F.lit(_SALT_BUCKETS))
        salted_df = drop_null_rows(source_df, "video_id").select(
            *_VIDEO_KEYS, day.alias("window_day"), "tags", salt.alias("salt")
        )
        # Frequently fetched videos repeat their tag lists. Deduplicate with a salt first to spread hot keys over tasks.
        video_tags_df = explode_tags(
            salted_df.dropDuplicates().drop("salt")
        ).dropDuplicates()
        return video_tags_df.groupBy("country", "window_day", "tag").agg(
            F.count("*").alias("videos")
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        # Counts only increase, so a day's new top N must come from its previous top N or the tags in this batch.
        day_keys = ["country", "window_day"]
        order_by = descending_order("videos", "tag")
        batch_top_df = checkpoint(top_n(batch_df, day_keys, order_by, self._n))
        stored_top_df = self.table.read(near=batch_top_df).join(
            batch_top_df.select(*day_keys), day_keys, "left_semi"
        )
        counts_df = (
            batch_top_df.unionByName(stored_top_df)
            .groupBy(*day_keys, "tag")
            .agg(F.max("videos").alias("videos"))
        )
        return top_n(counts_df, day_keys, order_by, self._n)


class TrendingSessions(KeyedStreamJob):
    """Sessionizes readings by country and video. Consecutive readings at most `gap` apart share a session.

    Spark's session windows require a watermark and would drop late readings, which may merge two existing sessions.
    """

    schema = """
        country string, video_id string, session_start timestamp, session_end timestamp,
        readings bigint, peak_views double
    """
    keys = (*_VIDEO_KEYS, "session_start")
    bucket_by = tuple(_VIDEO_KEYS)

    def __init__(
        self, spark: SparkSession, target_dir: str, gap: timedelta = SESSION_GAP
    ):
        super().__init__(spark, target_dir)
        self._gap = gap

    def transform(self, source_df: DataFrame) -> DataFrame:
        intervals_df = drop_null_rows(parse_snapshots(source_df), "video_id").select(
            "update_id",
            *_VIDEO_KEYS,
            F.col("fetched_at").alias("session_start"),
            F.col("fetched_at").alias("session_end"),
            F.lit(1).alias("readings"),
            F.col("views").alias("peak_views"),
        )
        return intervals_df.dropDuplicates(["update_id"]).drop("update_id")

    def changes(self, batch_df: DataFrame) -> DataFrame:
        intervals = checkpoint_with_size(batch_df)
        video_keys_df = (
            intervals.rows.select(*_VIDEO_KEYS).distinct().hint(intervals.strategy)
        )
        stored_df = checkpoint(
            self.table.read(near=intervals.rows).join(
                video_keys_df, _VIDEO_KEYS, "left_semi"
            )
        )
        agg_exprs = [
            F.sum("readings").alias("readings"),
            F.max("peak_views").alias("peak_views"),
        ]
        sessions_df = merge_sessions(
            intervals.rows.unionByName(stored_df), _VIDEO_KEYS, self._gap, agg_exprs
        )
        # A stored session with no matching start time was merged into another session, so mark it as deleted.
        changes_df = sessions_df.join(
            stored_df.select(*self.keys), list(self.keys), "full"
        )
        return changes_df.withColumn(DELETED_COLUMN, F.col("readings").isNull())
