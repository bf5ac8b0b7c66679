"""Joins that choose their strategy from measured sizes rather than estimates."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.session import get_shuffle_partitions
from trendloom.sources.folders import Folder
from trendloom.workspace import checkpoint_with_totals

MAX_BROADCAST_BYTES = 32 << 20
# Files are compressed, so the on-disk threshold is much lower.
MAX_BROADCAST_FILE_BYTES = 2 << 20
MAX_BROADCAST_FILES = 1_000
TILE_ROWS = 1_024

_INTEGER_ARRAY_TYPES = ("array<int>", "array<bigint>")
# These join types never return unmatched right-side rows, so the right side is safe to replicate.
_ONE_SIDED_JOINS = ("inner", "left", "left_semi", "left_anti")


@dataclass(frozen=True)
class SizedDataFrame:
    """A checkpointed DataFrame with its row count and size in bytes."""

    rows: DataFrame
    count: int
    size: int

    @property
    def strategy(self) -> str:
        """The join hint for this DataFrame, or any that is no larger: `broadcast` if small, otherwise `merge`.

        Planner estimates are unreliable after an explode or a checkpoint, so the hint is always explicit.
        If the join key may be skewed, pass the strategy to `SkewedKey.join`.
        """
        return "broadcast" if self.size <= MAX_BROADCAST_BYTES else "merge"

    def hinted(self, *columns: str) -> DataFrame:
        """Return the DataFrame with its join hint, optionally selecting only `columns`."""
        return (self.rows.select(*columns) if columns else self.rows).hint(
            self.strategy
        )


def checkpoint_with_size(rows: DataFrame) -> SizedDataFrame:
    """Checkpoint a DataFrame of scalar and integer array columns, and measure its size in the same pass."""
    rows, (count, size) = checkpoint_with_totals(
        rows, F.expr("count(*)"), _total_bytes(rows)
    )
    return SizedDataFrame(rows, count, size or 0)


def _total_bytes(rows: DataFrame) -> Column:
    """Build an aggregate expression for the in-memory size of `rows` in bytes."""
    if nested_cols := [
        name
        for name, dtype in rows.dtypes
        if "<" in dtype and dtype not in _INTEGER_ARRAY_TYPES
    ]:
        raise TypeError(f"cannot measure the nested columns {nested_cols}")
    lengths = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    lengths += [
        f"8L * coalesce(array_size(`{name}`) + 2, 0)"
        for name, dtype in rows.dtypes
        if dtype in _INTEGER_ARRAY_TYPES
    ]
    row_bytes = " + ".join([f"{8 * (len(rows.columns) + 1)}L", *lengths])
    return F.expr(f"sum({row_bytes})")


def prepare_join_side(rows: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join and add a join hint based on its size."""
    return checkpoint_with_size(rows).hinted()


class SkewedKey:
    """A join `key` that may be skewed in `rows`. Rows with a hot key are salted by hashing the `spread_by` column.

    Hot keys are counted once, and only if a side is too large to broadcast, so an instance can be reused in a loop.
    """

    def __init__(self, rows: DataFrame, key: str | Sequence[str], spread_by: str):
        self._rows = rows
        self._keys = [key] if isinstance(key, str) else list(key)
        self._spread_by = spread_by

    def join(
        self, rows: DataFrame, side: DataFrame, strategy: str, how: str = "inner"
    ) -> DataFrame:
        """Join a `side` with few rows per key to the original `rows`, which may now have additional columns.

        With the `merge` strategy, hot keys are salted and only their rows in `side` are replicated.
        """
        if how not in _ONE_SIDED_JOINS:
            raise ValueError(f"a salted join is one of {_ONE_SIDED_JOINS}, not {how}")
        if strategy == "broadcast":
            return rows.join(F.broadcast(side), self._keys, how)
        num_salts = F.coalesce("_salts", F.lit(1))
        rows, side = (
            join_null_safe(df, self._hot_values, self._keys, "left")
            for df in (rows, side)
        )
        salted = rows.withColumn(
            "_salt", F.pmod(F.xxhash64(self._spread_by), num_salts)
        ).drop("_salts")
        replicated = side.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        ).drop("_salts")
        return salted.join(replicated.hint("merge"), [*self._keys, "_salt"], how).drop(
            "_salt"
        )

    @cached_property
    def _hot_values(self) -> DataFrame:
        """The N most frequent keys, for N shuffle partitions, each with `_salts` proportional to its row count.

        No other key, and no salt bucket of these keys, exceeds one partition's share of the rows.
        """
        num_partitions = get_shuffle_partitions(self._rows.sparkSession)
        counts = self._rows.groupBy(*self._keys).agg(F.count("*").alias("_rows"))
        hot_keys, (hot_row_count,) = checkpoint_with_totals(
            counts.orderBy(F.desc("_rows")).limit(num_partitions), F.sum("_rows")
        )
        return F.broadcast(
            hot_keys.select(
                *self._keys,
                F.ceil(F.col("_rows") / (hot_row_count or 1) * num_partitions).alias(
                    "_salts"
                ),
            )
        )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | SizedDataFrame,
    key: str | Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join `rows`, whose join key may be skewed, to a `lookup` with few rows per key.

    A small lookup is broadcast. Otherwise the key is salted with `SkewedKey`, which scans `rows` twice.
    """
    side = (
        lookup if isinstance(lookup, SizedDataFrame) else checkpoint_with_size(lookup)
    )
    return SkewedKey(rows, key, spread_by).join(rows, side.rows, side.strategy, how)


def long_tail_join(
    rows: DataFrame,
    lookup: SizedDataFrame,
    key: str,
    spread_by: str,
    frequency_col: str,
) -> DataFrame:
    """Inner join with a `lookup` in which a few frequent keys account for most matches, as with words in text.

    Its `frequency_col` holds each key's occurrence count. The most frequent keys are broadcast, up to the size limit,
    so only rows with long-tail keys are shuffled. `rows` is scanned several times.
    """
    if lookup.strategy == "broadcast":
        return rows.join(lookup.hinted(), key)
    # Safe to collect: counts that sum to n have fewer than sqrt(2n) distinct values.
    bytes_by_frequency = (
        lookup.rows.groupBy(frequency_col).agg(_total_bytes(lookup.rows)).collect()
    )
    remaining_bytes = MAX_BROADCAST_BYTES
    is_frequent = F.lit(False)
    for frequency, size in sorted(bytes_by_frequency, reverse=True):
        if (remaining_bytes := remaining_bytes - size) < 0:
            is_frequent = F.col(frequency_col) > frequency
            break
    frequent_lookup = lookup.rows.filter(is_frequent)
    tail_rows = rows.join(
        F.broadcast(frequent_lookup.select(key).distinct()), key, "left_anti"
    )
    tail_matches = SkewedKey(tail_rows, key, spread_by).join(
        tail_rows, lookup.rows.filter(~is_frequent), "merge"
    )
    return rows.join(F.broadcast(frequent_lookup), key).unionByName(tail_matches)


def join_edge_endpoints(
    edges: DataFrame, nodes: SizedDataFrame, how: str = "inner"
) -> DataFrame:
    """Join both endpoints of `edges` (a, b) to `nodes` (node, x), adding x_a and x_b. Either endpoint may be skewed."""
    _, value_col = nodes.rows.columns
    joined = edges
    for endpoint, other in ("ab", "ba"):
        joined = SkewedKey(edges, endpoint, other).join(
            joined,
            nodes.rows.toDF(endpoint, f"{value_col}_{endpoint}"),
            nodes.strategy,
            how,
        )
    return joined


def broadcast_if_files_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the input files of `rows` are small; otherwise leave the strategy to the planner.

    Intended for lookup tables, which are no larger than their source. Does not trigger a Spark job.
    """
    files = rows.inputFiles()
    if not 0 < len(files) <= MAX_BROADCAST_FILES:
        return rows
    size = sum(Folder.from_uri(rows.sparkSession, file).size() for file in files)
    return F.broadcast(rows) if size <= MAX_BROADCAST_FILE_BYTES else rows


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, as in grouping. Keep the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join on a key that may be skewed on both sides.

    Such a key produces far more output rows than input rows, which adaptive execution cannot detect from input
    sizes. Each side of a hot key is split into buckets of about `tile_rows` rows, and each pair of buckets
    (a tile) gets its own join key. Both sides are scanned twice.
    """
    tagged_keys = left.select(key, F.lit(True).alias("_is_left")).union(
        right.select(key, F.lit(False))
    )
    hot_keys = checkpoint_with_size(
        tagged_keys.groupBy(key)
        .agg(
            F.ceil(F.count_if("_is_left") / tile_rows).alias("_rows"),
            F.ceil(F.count_if(~F.col("_is_left")) / tile_rows).alias("_columns"),
        )
        .filter(F.col("_rows") * F.col("_columns") > 1)
    )
    if not hot_keys.count:
        return fixed_partition_join(left, right, [key])
    left = _replicate_to_tiles(left, hot_keys.hinted(), key, "_row", "_column")
    right = _replicate_to_tiles(right, hot_keys.hinted(), key, "_column", "_row")
    return fixed_partition_join(left, right, [key, "_row", "_column"]).drop(
        "_row", "_column"
    )


def fixed_partition_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join with a fixed partition count, so AQE cannot coalesce partitions when only the output is large."""
    num_partitions = get_shuffle_partitions(left.sparkSession)
    return left.repartition(num_partitions, *keys).join(
        right.repartition(num_partitions, *keys).hint("merge"), list(keys)
    )


def _replicate_to_tiles(
    rows: DataFrame, hot_keys: DataFrame, key: str, own_axis: str, other_axis: str
) -> DataFrame:
    """Hash each row into one bucket of its own side and replicate it to every bucket of the other side."""
    own_buckets, other_buckets = (
        F.coalesce(f"{axis}s", F.lit(1)) for axis in (own_axis, other_axis)
    )
    return rows.join(hot_keys, key, "left").select(
        *rows.columns,
        F.pmod(F.xxhash64(*rows.columns), own_buckets).alias(own_axis),
        F.explode(F.sequence(F.lit(0).cast("bigint"), other_buckets - 1)).alias(
            other_axis
        ),
    )
