"""Ranks and running totals that avoid shuffling a whole group to a single task.

A plain window sorts each group in a single task, and there are only a handful of countries. These operators
range-partition across the cluster instead, and offset each partition of a group by the total of the preceding ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.operators.joins import join_null_safe, prepare_join_side
from trendloom.workspace import checkpoint

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def descending_order(metric: str | Column, *tie_breakers: str) -> list[Column]:
    """Return the sort order for all rankings: metric descending, then tie-breakers ascending, nulls always last."""
    return [
        F.desc_nulls_last(metric),
        *(F.asc_nulls_last(name) for name in tie_breakers),
    ]


def top_n(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based int `rank`."""
    if n < 1:
        raise ValueError(f"a top list has at least one entry, not {n}")
    if n > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        ranked = row_numbers(df, group_cols, order_by)
    else:
        # Up to this threshold, Spark limits each group to `n` rows per partition before the shuffle.
        ranked = df.withColumn(
            "rank",
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
    return ranked.filter(F.col("rank") <= n).withColumn(
        "rank", F.col("rank").cast("int")
    )


def row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based bigint `rank` within each group, or a global rank if `group_cols` is empty.

    If `size` is given, also add a column of that name with the group's row count.
    """
    ranked = _positions_to_ranks(
        checkpoint(_add_partition_positions(df, group_cols, order_by)),
        group_cols,
        F.count("*"),
    )
    return ranked.select(
        *df.columns, "rank", *([F.col("_total").alias(size)] if size else [])
    )


def row_numbers_where(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], wanted: Column
) -> DataFrame:
    """Return the rows matching `wanted`, each with the `rank` that `row_numbers` assigns in its unfiltered group.

    Non-matching rows are only counted, by the task that sorts them, so they are never checkpointed or joined.
    """
    matched_row = F.when(wanted, F.struct(*df.columns, "_slot")).alias("_hit")
    counts = _add_partition_positions(df, group_cols, order_by).groupBy(
        *group_cols, "_slice", matched_row
    )
    counts = checkpoint(
        counts.agg(F.count("*").alias("_rows"), F.min("_slot").alias("_slot"))
    )
    matches = _positions_to_ranks(counts, group_cols, F.sum("_rows")).filter(
        F.col("_hit").isNotNull()
    )
    return matches.select("_hit.*", "rank").drop("_slot")


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    weight_col: str,
) -> DataFrame:
    """Add `running_total`: the cumulative sum of `weight_col` within each group, including the current row."""
    partitioned = checkpoint(_partition_by_range(df, group_cols, order_by))
    partition_totals = partitioned.groupBy(*group_cols, "_slice").agg(
        F.sum(weight_col).alias("_weight")
    )
    running_window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.col("_before") + F.sum(weight_col).over(running_window)
    return _add_partition_offsets(partitioned, partition_totals, group_cols).select(
        *df.columns, total.alias("running_total")
    )


def _partition_by_range(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Range-partition `df` and add the partition ID as `_slice`. Bounds are sampled, so checkpoint before reuse."""
    return df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )


def _add_partition_positions(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Sort the output of `_partition_by_range` and add a `_slot` position that is consecutive within each partition."""
    sorted_df = _partition_by_range(df, group_cols, order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    return sorted_df.withColumn("_slot", F.monotonically_increasing_id())


def _positions_to_ranks(
    partitioned: DataFrame, group_cols: Sequence[str], count_expr: Column
) -> DataFrame:
    """Convert `_slot` positions to a `rank`. The aggregate `count_expr` counts a group's rows in a partition."""
    partition_totals = partitioned.groupBy(*group_cols, "_slice").agg(
        count_expr.alias("_weight"), F.min("_slot").alias("_first")
    )
    rank = F.col("_before") + F.col("_slot") - F.col("_first") + 1
    return _add_partition_offsets(partitioned, partition_totals, group_cols).withColumn(
        "rank", rank
    )


def _add_partition_offsets(
    partitioned: DataFrame, partition_totals: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add to each row its group's weight in preceding partitions (`_before`) and in all partitions (`_total`)."""
    # A group has at most one row per partition here, so this window is small.
    group_window = Window.partitionBy(*group_cols)
    offsets = partition_totals.withColumns(
        {
            "_before": F.sum("_weight").over(group_window.orderBy("_slice"))
            - F.col("_weight"),
            "_total": F.sum("_weight").over(group_window),
        }
    )
    return join_null_safe(
        partitioned, prepare_join_side(offsets), [*group_cols, "_slice"]
    )
