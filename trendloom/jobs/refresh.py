"""Incrementally refresh the engagement table as corrections arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.analytics.feed import LISTING_KEY, get_latest_updates, recency_key
from trendloom.analytics.snapshots import parse_snapshots, with_category
from trendloom.operators.joins import join_null_safe, checkpoint_with_size
from trendloom.schemas import TITLE_GROUP
from trendloom.sources.keyed_table import DELETED_COLUMN, KeyedTable
from trendloom.workspace import checkpoint

_GROUP_KEY_SCHEMA = (
    "country string, trending_year int, upload_year int, category string, title string"
)
_GROUPS_SCHEMA = f"{_GROUP_KEY_SCHEMA}, video_count bigint, engagement_rate double"
_PARTIAL_AGG_SCHEMA = f"""
    {_GROUP_KEY_SCHEMA}, video_id string, trending_day date,
    row_count bigint, rate_sum double, rated_rows bigint, fetched_at timestamp, update_id bigint
"""
_PARTIAL_AGG_KEY = (*TITLE_GROUP, "video_id", "trending_day")


class EngagementTable:
    """Maintains the row count and mean rate per title group, matching a full rebuild from the corrected archive.

    Partial aggregates are stored for each video and day in a group. An update replaces the partials for its
    listing key, and affected groups are recomputed from their partials, because subtracting old values would
    accumulate rounding errors. Partials are stored twice, bucketed by listing key and by title group, so that
    both steps read only the buckets affected by a batch.
    """

    def __init__(self, spark: SparkSession, target: str, category_lookup: DataFrame):
        self._lookup = category_lookup
        self._by_listing = KeyedTable(
            spark,
            f"{target}/parts_by_listing",
            _PARTIAL_AGG_SCHEMA,
            _PARTIAL_AGG_KEY,
            LISTING_KEY,
        )
        self._by_group = KeyedTable(
            spark,
            f"{target}/parts_by_group",
            _PARTIAL_AGG_SCHEMA,
            _PARTIAL_AGG_KEY,
            TITLE_GROUP,
        )
        self._groups = KeyedTable(
            spark, f"{target}/engagement", _GROUPS_SCHEMA, TITLE_GROUP
        )

    def next_batch(self) -> int:
        """Return the next batch ID, or 0 if the archive has not been loaded."""
        return self._groups.last_batch() + 1

    def load_archive(self, raw_df: DataFrame) -> None:
        """Initialize the table from the raw archive. No-op if it is already loaded."""
        if self.next_batch() > 0:
            return
        partials = with_category(parse_snapshots(raw_df), self._lookup).groupBy(
            *_PARTIAL_AGG_KEY
        )
        partials = partials.agg(
            F.count("*").alias("row_count"),
            F.sum("rate").alias("rate_sum"),
            F.count("rate").alias("rated_rows"),
        )
        self._by_listing.commit(
            0,
            partials.withColumns({"fetched_at": F.lit(None), "update_id": F.lit(None)}),
        )
        self._by_group.commit(0, self._by_listing.read(before=1))
        self._groups.commit(0, _merge_partial_aggregates(self._by_group.read(before=1)))

    def apply(self, batch_id: int, updates_df: DataFrame) -> None:
        """Apply a batch of raw updates, writing only the affected groups. Batch IDs increase from 1."""
        if batch_id < self.next_batch():
            return
        changes = checkpoint_with_size(self._changed_parts(batch_id, updates_df))
        self._by_listing.commit(batch_id, changes.rows)
        self._by_group.commit(batch_id, changes.rows)

        affected_keys_df = changes.rows.select(*TITLE_GROUP)
        candidates_df = self._by_group.read(near=affected_keys_df)
        partials_df = join_null_safe(
            candidates_df, changes.hinted(*TITLE_GROUP), TITLE_GROUP, "left_semi"
        )
        groups_df = _merge_partial_aggregates(
            partials_df.unionByName(affected_keys_df, allowMissingColumns=True)
        )
        self._groups.commit(
            batch_id,
            groups_df.withColumn(DELETED_COLUMN, F.col("video_count").isNull()),
        )

    def read(self) -> DataFrame:
        return self._groups.read()

    def clean_up(self) -> None:
        """Delete files written by this instance that later batches have superseded."""
        for table in (self._by_listing, self._by_group, self._groups):
            table.clean_up()

    def _changed_parts(self, batch_id: int, updates_df: DataFrame) -> DataFrame:
        """Return partial aggregates to upsert, plus tombstones for those whose listing moved to another group."""
        join_keys = list(LISTING_KEY)
        group_cols = [name for name in TITLE_GROUP if name not in join_keys]
        latest = checkpoint_with_size(
            get_latest_updates(
                with_category(parse_snapshots(updates_df), self._lookup),
                *group_cols,
                "rate",
            )
        )
        latest_df, strategy = latest.rows, latest.strategy
        # Compare with the state before this batch, so a retry after a failure between commits finds the same changes.
        partials_df = self._by_listing.read(before=batch_id, near=latest_df)
        existing_df = checkpoint(
            partials_df.join(
                latest_df.select(*join_keys).hint(strategy), join_keys, "left_semi"
            )
        )

        versions_df = existing_df.filter(F.col("update_id").isNotNull()).select(
            *join_keys, recency_key().alias("stored_recency")
        )
        newer_df = latest_df.join(versions_df.hint(strategy), join_keys, "left").filter(
            F.col("stored_recency").isNull() | (recency_key() > F.col("stored_recency"))
        )
        upserts_df = newer_df.select(
            *_PARTIAL_AGG_KEY,
            F.lit(1).alias("row_count"),
            F.col("rate").alias("rate_sum"),
            F.col("rate").isNotNull().cast("int").alias("rated_rows"),
            "fetched_at",
            "update_id",
            F.lit(False).alias(DELETED_COLUMN),
        )
        new_groups_df = newer_df.select(
            *join_keys, F.struct(*group_cols).alias("new_group")
        )
        moved_df = existing_df.join(new_groups_df.hint(strategy), join_keys).filter(
            F.struct(*group_cols) != F.col("new_group")
        )
        return upserts_df.unionByName(
            moved_df.select(*_PARTIAL_AGG_KEY, F.lit(True).alias(DELETED_COLUMN)),
            allowMissingColumns=True,
        )


def _merge_partial_aggregates(partials_df: DataFrame) -> DataFrame:
    return partials_df.groupBy(*TITLE_GROUP).agg(
        F.sum("row_count").alias("video_count"),
        F.try_divide(F.sum("rate_sum"), F.sum("rated_rows")).alias("engagement_rate"),
    )
