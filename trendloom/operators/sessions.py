"""Sessionization of events or existing sessions, supporting out-of-order and arbitrarily late data."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_sessions(
    intervals: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Merge each key's intervals (session_start, session_end) that are at most `gap` apart. Events have zero length.

    `aggregates` must support re-aggregation of their own results, like sum or max, and keep their input column's
    name. Intervals that start in the same `gap`-sized time bucket always share a session and are merged before the
    shuffle, so even a hot key has only one row per bucket in the window.
    """
    gap_micros = gap // timedelta(microseconds=1)
    start = F.unix_micros("session_start")
    end = F.unix_micros("session_end")
    session_aggs = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *aggregates,
    ]
    buckets = intervals.groupBy(*keys, F.floor(start / gap_micros).alias("_slot")).agg(
        *session_aggs
    )

    window = Window.partitionBy(*keys).orderBy("_slot")
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn("_breaks", start - max_previous_end > gap_micros)
        .withColumn("_session", F.count_if("_breaks").over(window))
        .groupBy(*keys, "_session")
        .agg(*session_aggs)
        .drop("_session")
    )
