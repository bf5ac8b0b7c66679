"""Exact Jaccard set similarity join, using prefix and positional filtering to avoid comparing all pairs.

Identical sets are deduplicated first. With items sorted by ascending frequency, two similar sets must share a prefix
item, early enough for the remaining items to reach the required overlap (Xiao, Wang, Lin and Yu, "Efficient
similarity joins for near duplicate detection", 2008). Only those candidates are compared, with no false negatives.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.operators.joins import prepare_join_side, lookup_join, tiled_join
from trendloom.workspace import checkpoint

MAX_PACKED_ITEMS = 4_096


def find_similar_sets(
    members: DataFrame,
    threshold: float,
    min_size: int = 1,
    max_packed: int = MAX_PACKED_ITEMS,
) -> DataFrame:
    """Return pairs (a, b, shared, jaccard), a < b, of sets with at least `min_size` items and jaccard >= `threshold`.

    `members` holds distinct (set_id, item) rows. Sets of up to `max_packed` items are compared as arrays; larger ones
    keep one row per item and are compared with a join.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold lies above 0 and at most at 1, not at {threshold}"
        )
    # Use an integer ratio so that rounding cannot drop a pair exactly at the threshold.
    ratio = Fraction(threshold).limit_denominator(10_000)
    members = checkpoint(members)
    set_sizes = members.groupBy("set_id").agg(F.count("*").alias("size"))
    large_sets = prepare_join_side(
        set_sizes.filter(F.col("size") > max(int(max_packed * ratio), min_size - 1))
    )
    if large_sets.isEmpty():
        pairs = _find_packed_pairs(members, ratio, min_size)
    else:
        packable = members.join(
            large_sets.filter(F.col("size") > max_packed), "set_id", "left_anti"
        )
        unpacked_pairs = _find_unpacked_pairs(
            members.join(large_sets, "set_id"), ratio, max_packed
        )
        pairs = _find_packed_pairs(packable, ratio, min_size).unionByName(
            unpacked_pairs
        )
    return pairs.select(
        F.least("a", "b").alias("a"),
        F.greatest("a", "b").alias("b"),
        F.col("shared").cast("int"),
        (F.col("shared") / F.col("either")).alias("jaccard"),
    )


def _ceil_fraction(count: Column, ratio: Fraction) -> Column:
    """Return the ceiling of `count * ratio`."""
    return F.ceil(count.cast("bigint") * ratio.numerator / ratio.denominator)


def _find_packed_pairs(members: DataFrame, ratio: Fraction, min_size: int) -> DataFrame:
    # An item unique to one set cannot be shared. It counts towards the size but is omitted from the array.
    frequencies = (
        members.groupBy("item")
        .agg(F.count("*").alias("sets"))
        .filter(F.col("sets") > 1)
    )
    shared_item = F.when(F.col("sets").isNotNull(), F.struct("sets", "item"))
    packed = checkpoint(
        lookup_join(members, frequencies, "item", "set_id")
        .groupBy("set_id")
        .agg(
            F.count("*").alias("size"),
            F.sort_array(F.collect_list(shared_item))["item"].alias("items"),
        )
        .filter(
            (F.col("size") >= min_size)
            & (F.size("items") >= _ceil_fraction(F.col("size"), ratio))
        )
        .withColumn("kind", _fingerprint())
    )
    distinct_sets = checkpoint(
        packed.groupBy("kind", "size", "items").agg(F.count("*").alias("copies"))
    )
    exact_matches = distinct_sets.filter(F.col("copies") > 1).select(
        "kind", "kind", "size", "size"
    )
    matches = _verify_candidates(
        _candidates(distinct_sets, ratio), distinct_sets, ratio
    ).union(exact_matches)

    set_fingerprints = packed.select("kind", "set_id")
    matches_with_a = checkpoint(
        matches.join(set_fingerprints.toDF("kind_a", "a").hint("merge"), "kind_a")
    )
    return (
        tiled_join(matches_with_a, set_fingerprints.toDF("kind_b", "b"), "kind_b")
        .filter((F.col("kind_a") != F.col("kind_b")) | (F.col("a") < F.col("b")))
        .select("a", "b", "shared", "either")
    )


def _fingerprint() -> Column:
    """Build a digest that only identical sets share. A set with items found in no other set gets a unique digest."""
    unique_set_id = F.when(F.size("items") < F.col("size"), F.col("set_id"))
    return F.unhex(
        F.sha2(F.to_json(F.struct("items", unique_set_id.alias("own"))), 256)
    ).substr(1, 16)


def _candidates(distinct_sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return pairs of distinct sets that pass the prefix and positional filters; a is the smaller set."""
    overlap_ratio = ratio / (1 + ratio)

    def explode_prefixes(side: str, min_overlap: Column) -> DataFrame:
        prefix_length = F.greatest(F.size("items") - min_overlap + 1, F.lit(0)).cast(
            "int"
        )
        prefixes = distinct_sets.select(
            "*",
            F.posexplode(F.slice("items", 1, prefix_length)).alias("position", "item"),
        )
        remaining = F.size("items") - F.col("position")
        return prefixes.select("item", "kind", "size", remaining).toDF(
            "item", f"kind_{side}", f"size_{side}", f"rest_{side}"
        )

    smaller = explode_prefixes("a", _ceil_fraction(2 * F.col("size"), overlap_ratio))
    larger = explode_prefixes("b", _ceil_fraction(F.col("size"), ratio))
    size_a, size_b = F.col("size_a"), F.col("size_b")
    is_ordered = (size_a < size_b) | (
        (size_a == size_b) & (F.col("kind_a") < F.col("kind_b"))
    )
    positional_filter = F.least("rest_a", "rest_b") >= _ceil_fraction(
        size_a + size_b, overlap_ratio
    )
    return (
        tiled_join(smaller, larger, "item")
        .filter(positional_filter & is_ordered)
        .select("kind_a", "kind_b")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, distinct_sets: DataFrame, ratio: Fraction
) -> DataFrame:
    for side in ("a", "b"):
        set_items = distinct_sets.select("kind", "size", "items").toDF(
            f"kind_{side}", f"size_{side}", f"items_{side}"
        )
        candidates = candidates.join(set_items.hint("merge"), f"kind_{side}")
    overlaps = candidates.withColumn(
        "shared", F.size(F.array_intersect("items_a", "items_b"))
    )
    return _filter_by_similarity(overlaps, ratio).select(
        "kind_a", "kind_b", "shared", "either"
    )


def _find_unpacked_pairs(
    members: DataFrame, ratio: Fraction, max_packed: int
) -> DataFrame:
    """Find similar pairs whose larger set exceeds `max_packed`, given the members of all sets large enough to match."""
    members = checkpoint(members.select("item", "set_id", "size"))
    smaller = members.toDF("item", "a", "size_a")
    larger = members.filter(F.col("size") > max_packed).toDF("item", "b", "size_b")
    size_a, size_b = F.col("size_a"), F.col("size_b")
    is_ordered = (size_a < size_b) | ((size_a == size_b) & (F.col("a") < F.col("b")))
    overlaps = (
        tiled_join(smaller, larger, "item")
        .filter(is_ordered & (size_a >= _ceil_fraction(size_b, ratio)))
        .groupBy("a", "b", "size_a", "size_b")
        .agg(F.count("*").alias("shared"))
    )
    return _filter_by_similarity(overlaps, ratio).select("a", "b", "shared", "either")


def _filter_by_similarity(overlaps: DataFrame, ratio: Fraction) -> DataFrame:
    with_union_size = overlaps.withColumn(
        "either", F.col("size_a") + F.col("size_b") - F.col("shared")
    )
    return with_union_size.filter(
        F.col("shared")
        >= _ceil_fraction(F.col("size_a") + F.col("size_b"), ratio / (1 + ratio))
    )
