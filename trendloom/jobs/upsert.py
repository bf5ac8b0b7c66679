"""Upsert feed updates into a snapshot table with one row per country, video and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.analytics.feed import LISTING_KEY, get_latest_updates, recency_key
from trendloom.analytics.snapshots import (
    filter_valid_listings,
    parse_snapshots,
    with_dates,
)
from trendloom.operators.joins import checkpoint_with_size
from trendloom.sources.folders import escape_glob
from trendloom.sources.keyed_table import KeyedTable

_SCHEMA = """
    country string, video_id string, trending_day date, title string, views double, likes double,
    comment_count double, update_id bigint, action string, fetched_at timestamp
"""
# Archive deduplication keeps the row with the highest values in these columns, compared in order.
_VALUE_COLUMNS = ("views", "likes", "comment_count", "title")


class SnapshotTable:
    """Stores the archive as batch 0, followed by feed batches. Feed updates always override archive rows.

    `action` records a key's source: `kept` for archive only, `inserted` for feed only, `updated` for both.
    """

    def __init__(self, spark: SparkSession, target: str):
        self._spark = spark
        self._rows = KeyedTable(spark, f"{target}/snapshots", _SCHEMA, LISTING_KEY)
        self._rejects = f"{target}/rejects"

    def next_batch(self) -> int:
        """Return the next batch ID, or 0 if the archive has not been loaded."""
        return self._rows.last_batch() + 1

    def load_archive(self, raw_df: DataFrame) -> None:
        """Deduplicate the raw archive by key and store it. No-op if it is already loaded."""
        if self.next_batch() > 0:
            return
        deduped_df = (
            filter_valid_listings(parse_snapshots(raw_df))
            .groupBy(*LISTING_KEY)
            .agg(F.max(F.struct(*_VALUE_COLUMNS)).alias("best"))
        )
        metadata_cols = {
            "action": F.lit("kept"),
            "update_id": F.lit(None),
            "fetched_at": F.lit(None),
        }
        self._reject_keyless(0, raw_df)
        self._rows.commit(
            0, deduped_df.select(*LISTING_KEY, "best.*").withColumns(metadata_cols)
        )

    def apply(self, batch_id: int, updates_df: DataFrame) -> None:
        """Upsert a batch of raw updates, writing only the changed rows. Batch IDs increase from 1."""
        if batch_id < self.next_batch():
            return
        latest = checkpoint_with_size(
            get_latest_updates(parse_snapshots(updates_df), *_VALUE_COLUMNS)
        )
        # Broadcast small batches so that the matching buckets are scanned without a shuffle.
        existing_df = self._rows.read(near=latest.rows).join(
            latest.hinted(*LISTING_KEY), list(LISTING_KEY), "left_semi"
        )
        versions_df = existing_df.select(
            *LISTING_KEY,
            recency_key().alias("stored_recency"),
            F.col("action").alias("stored_action"),
        )
        in_archive = F.col("stored_action").isin("kept", "updated")
        upserts_df = (
            latest.rows.join(
                versions_df.hint(latest.strategy), list(LISTING_KEY), "left"
            )
            .filter(
                F.col("stored_recency.update_id").isNull()
                | (recency_key() > F.col("stored_recency"))
            )
            .withColumn("action", F.when(in_archive, "updated").otherwise("inserted"))
        )
        self._reject_keyless(batch_id, updates_df)
        self._rows.commit(batch_id, upserts_df)

    def read(self) -> DataFrame:
        return self._rows.read().drop("fetched_at")

    def clean_up(self) -> None:
        """Delete files written by this instance that later batches have superseded."""
        self._rows.clean_up()

    def rejects(self) -> DataFrame:
        """Return raw rows rejected for a missing video ID or trending day, with their source `batch`."""
        return self._spark.read.option("mergeSchema", True).parquet(
            escape_glob(self._rejects)
        )

    def _reject_keyless(self, batch_id: int, raw_df: DataFrame) -> None:
        rejected_df = with_dates(raw_df).filter(
            F.col("video_id").isNull() | F.col("trending_day").isNull()
        )
        rejected_df.select(*raw_df.columns).write.mode("overwrite").parquet(
            f"{self._rejects}/batch={batch_id}"
        )
