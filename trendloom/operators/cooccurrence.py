"""Exact co-occurrence counts for item pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.operators.joins import (
    TILE_ROWS,
    join_edge_endpoints,
    checkpoint_with_size,
    tiled_join,
)
from trendloom.workspace import checkpoint

_MASK_BITS = 63


def count_co_occurrences(
    members: DataFrame, min_support: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return the item pairs (a, b, support), with a < b, that co-occur in at least `min_support` sets.

    `members` holds distinct (set_id, item) rows and is scanned several times, so checkpoint it. Filter out items in
    fewer than `min_support` sets beforehand: they cannot appear in the result, and most items are that rare.

    No set is collected into a single task. A frequent pair still occurs when any `min_support - 1` sets are excluded,
    so up to that many oversized sets skip the self-join and are only looked up for pairs found in other sets.
    Any remaining oversized sets are handled by the tiled join.
    """
    oversized_sets = (
        members.groupBy("set_id").count().filter(F.col("count") > tile_rows)
    )
    largest_set_ids = [
        row.set_id
        for row in oversized_sets.orderBy(F.desc("count"), "set_id").take(
            min(min_support - 1, _MASK_BITS)
        )
    ]
    in_largest_sets = F.col("set_id").isin(largest_set_ids)
    remaining = members.filter(~in_largest_sets)
    pairs = (
        tiled_join(
            remaining.withColumnRenamed("item", "a"),
            remaining.withColumnRenamed("item", "b"),
            "set_id",
            tile_rows,
        )
        .filter(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("support"))
        .filter(F.col("support") >= min_support - len(largest_set_ids))
    )
    if not largest_set_ids:
        return pairs
    item_masks = checkpoint_with_size(
        members.filter(in_largest_sets)
        .groupBy("item")
        .agg(_bit_mask(largest_set_ids).alias("giants"))
    )
    pairs = join_edge_endpoints(checkpoint(pairs), item_masks, "left")
    extra_support = F.coalesce(
        F.bit_count(F.col("giants_a").bitwiseAND(F.col("giants_b"))), F.lit(0)
    )
    return pairs.select(
        "a", "b", (F.col("support") + extra_support).alias("support")
    ).filter(F.col("support") >= min_support)


def _bit_mask(set_ids: list) -> Column:
    """Build an aggregate bigint bitmask with one bit for each set in `set_ids` that contains the item."""
    position = (F.array_position(F.lit(set_ids), F.col("set_id")) - 1).cast("int")
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), position))
