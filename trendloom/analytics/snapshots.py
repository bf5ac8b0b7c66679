"""Parse raw, string-typed trending rows into the typed snapshots used by the analytics modules."""

from collections.abc import Callable, Mapping
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions.measures import engagement_rate
from trendloom.functions.parsing import (
    parse_day,
    parse_number,
    parse_upload_time,
    utc_date,
)
from trendloom.operators.joins import broadcast_if_files_small
from trendloom.schemas import NUMBER_COLUMNS


@cache
def _cached_parse_expr(
    parser: Callable[[Column], Column], name: str, is_present: bool = True
) -> Column:
    """Return a column's parse expression, cached because it is session-independent and takes many JVM calls to build."""
    return parser(F.col(name) if is_present else F.lit(None).cast("string"))


def with_dates(raw_df: DataFrame) -> DataFrame:
    """Add trending_day, upload_time and their UTC years. A missing date column is treated as null."""
    trending_day = _cached_parse_expr(
        parse_day, "trending_date", "trending_date" in raw_df.columns
    )
    upload_time = _cached_parse_expr(
        parse_upload_time, "publish_time", "publish_time" in raw_df.columns
    )
    return raw_df.withColumns(
        {"trending_day": trending_day, "upload_time": upload_time}
    ).withColumns(
        {
            "trending_year": F.year("trending_day"),
            "upload_year": F.year(utc_date(F.col("upload_time"))),
        }
    )


def with_numbers(raw_df: DataFrame) -> DataFrame:
    """Parse the numeric columns as doubles and add each row's engagement `rate`."""
    parsed_df = raw_df.withColumns(
        {
            name: _cached_parse_expr(parse_number, name)
            for name in NUMBER_COLUMNS
            if name in raw_df.columns
        }
    )
    return parsed_df.withColumn(
        "rate", engagement_rate(F.col("likes"), F.col("comment_count"), F.col("views"))
    )


def parse_snapshots(raw_df: DataFrame) -> DataFrame:
    """Parse the dates and numbers of raw rows. Column pruning skips any fields that a query does not use."""
    return with_numbers(with_dates(raw_df))


def with_category(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Look up `category` by country and category_id; unmatched rows get null."""
    return df.join(
        broadcast_if_files_small(lookup_df), ["country", "category_id"], "left"
    )


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def filter_valid_listings(snapshots_df: DataFrame) -> DataFrame:
    """Keep snapshots with a non-null video_id and trending_day."""
    return drop_null_rows(snapshots_df, "video_id", "trending_day")


def with_zero_count_row(counts_df: DataFrame) -> DataFrame:
    """Append a row with `row_count` 0 and nulls elsewhere, so that empty input still produces a grand total."""
    return counts_df.unionByName(
        counts_df.sparkSession.sql("SELECT 0L AS row_count"), allowMissingColumns=True
    )


def union_tables(tables: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union tables by column name, storing each table's name in `source_column`. Missing columns become typed nulls."""
    labeled_dfs = (
        df.select(F.lit(name).alias(source_column), "*") for name, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )
