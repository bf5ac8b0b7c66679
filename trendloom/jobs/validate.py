"""Validate raw rows, casting the valid ones and quarantining the rest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.analytics.quality import STATUS_OK, with_status
from trendloom.analytics.snapshots import with_numbers
from trendloom.sources.tables import read_parquet


def validate(
    raw_df: DataFrame, category_lookup: DataFrame, target: str
) -> dict[str, DataFrame]:
    """Write the `accepted` and `quarantine` tables as partitions of `<target>/checked` and return them by name.

    Accepted rows have parsed dates and numbers and a category. Quarantined rows keep their raw values plus a status.
    Both are written in a single pass without a shuffle.
    """
    is_valid = F.col("status") == STATUS_OK
    checked_df = with_status(raw_df, category_lookup).withColumn(
        "as_given", F.struct(*raw_df.columns, "status")
    )
    checked_df = with_numbers(checked_df).drop("trending_date", "publish_time")
    output_df = checked_df.select(
        F.when(
            is_valid,
            F.struct(*(name for name in checked_df.columns if name != "as_given")),
        ).alias("accepted"),
        F.when(~is_valid, F.col("as_given")).alias("quarantine"),
        F.when(is_valid, "accepted").otherwise("quarantine").alias("part"),
    )
    path = f"{target}/checked"
    output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("part").parquet(path)
    stored_df = read_parquet(raw_df.sparkSession, path, output_df.schema)
    return {
        name: stored_df.filter(F.col("part") == name).select(f"{name}.*")
        for name in ("accepted", "quarantine")
    }


def count_by_status(tables: dict[str, DataFrame]) -> DataFrame:
    """Count accepted and quarantined rows by country and status."""
    statuses_df = DataFrame.union(
        *(df.select("country", "status") for df in tables.values())
    )
    return statuses_df.groupBy("country", "status").agg(F.count("*").alias("row_count"))
