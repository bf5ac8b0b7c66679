"""Helpers for the update feed that corrects and extends the archive. Updates may be late, out of order or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.analytics.snapshots import filter_valid_listings

# An update supersedes the archive rows with the same country, video and day.
LISTING_KEY = ("country", "video_id", "trending_day")


def recency_key() -> Column:
    """Return a sort key that orders updates from oldest to newest by fetch time (not arrival time), then by ID."""
    return F.struct("fetched_at", "update_id")


def get_latest_updates(updates: DataFrame, *value_cols: str) -> DataFrame:
    """Return the latest parsed update for each listing key, with `fetched_at`, `update_id` and `value_cols`."""
    latest_update = F.max_by(
        F.struct("fetched_at", "update_id", *value_cols), recency_key()
    )
    return (
        filter_valid_listings(updates)
        .groupBy(*LISTING_KEY)
        .agg(latest_update.alias("newest"))
        .select(*LISTING_KEY, "newest.*")
    )


def arrival_period(updates: DataFrame, num_periods: int) -> Column:
    """Split the feed's `received_at` range into equal periods and return each update's zero-based period index."""
    if num_periods < 1:
        raise ValueError(f"the feed needs at least one period, not {num_periods}")
    received_seconds = F.unix_seconds("received_at")
    min_seconds, max_seconds = updates.agg(
        F.min(received_seconds), F.max(received_seconds)
    ).first()
    if min_seconds is None:
        return F.lit(0)
    return F.floor(
        (received_seconds - min_seconds) * num_periods / (max_seconds - min_seconds + 1)
    )


def split_into_arrival_batches(updates: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the feed into consecutive batches by `received_at`."""
    period = arrival_period(updates, num_batches)
    return [updates.filter(period == batch_index) for batch_index in range(num_batches)]
