"""Data quality checks for invalid rows, header schema drift and unmapped category ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.analytics.snapshots import drop_null_rows, with_category, with_dates
from trendloom.functions.csv import fields_of, records_of, value_of
from trendloom.functions.parsing import parse_number
from trendloom.schemas import RECORD_COLUMNS
from trendloom.sources.video_files import country_of, is_video_file

STATUS_OK = "ok"


def with_status(raw_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Add parsed dates, the category and a `status` column holding the first failed check, or `ok`.

    Null dates are valid because source files may omit either date column.
    """
    count_columns = ("views", "likes", "comment_count")
    parsed_df = with_dates(raw_df).withColumns(
        {f"_{name}": parse_number(F.col(name)) for name in count_columns}
    )
    views, likes, comments = (F.col(f"_{name}") for name in count_columns)
    has_valid_counts = ((views >= 0) & (likes >= 0) & (comments >= 0)).eqNullSafe(True)
    status = (
        F.when(
            F.col("trending_date").isNotNull() & F.col("trending_day").isNull(),
            "bad_day",
        )
        .when(
            F.col("publish_time").isNotNull() & F.col("upload_time").isNull(),
            "bad_upload_time",
        )
        .when(~has_valid_counts, "bad_number")
        .when(views == 0, "zero_views")
        .when(F.col("category").isNull(), "no_category")
        .otherwise(STATUS_OK)
    )
    return (
        with_category(parsed_df, lookup_df)
        .withColumn("status", status)
        .drop(*(f"_{name}" for name in count_columns))
    )


def audit_headers(files_df: DataFrame) -> DataFrame:
    """Report missing and extra columns, and total and ragged record counts, per video file in (file_path, file_text).

    The loader silently pads or truncates ragged records; this audit counts them using the same CSV grammar.
    """
    records_df = files_df.filter(is_video_file(F.col("file_path"))).withColumn(
        "records", records_of(F.col("file_text"))
    )
    layouts_df = records_df.select(
        "file_path",
        F.coalesce(
            F.transform(fields_of(F.get("records", 0)), value_of), F.array()
        ).alias("names"),
        F.transform("records", lambda record: F.size(fields_of(record))).alias(
            "widths"
        ),
    )
    expected_columns = F.lit(list(RECORD_COLUMNS))
    return layouts_df.select(
        "file_path",
        country_of(F.col("file_path")).alias("country"),
        F.sort_array(F.array_except(expected_columns, "names")).alias(
            "missing_columns"
        ),
        F.sort_array(F.array_except("names", expected_columns)).alias("extra_columns"),
        F.greatest(F.size("widths") - 1, F.lit(0)).cast("bigint").alias("record_count"),
        F.size(F.array_remove("widths", F.size("names")))
        .cast("bigint")
        .alias("ragged_records"),
    )


def audit_categories(raw_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Reconcile raw rows with the category documents, returning both counts and a status per country and category id."""
    join_keys = ["country", "category_id"]
    usage_df = (
        drop_null_rows(raw_df, "category_id")
        .groupBy(*join_keys)
        .agg(F.count("*").alias("row_count"))
    )
    status = (
        F.when(F.col("entries") == 0, "unlisted")
        .when(F.col("entries") > 1, "repeated")
        .when(F.col("category").isNull(), "untitled")
        .when(F.col("row_count") == 0, "unused")
        .otherwise(STATUS_OK)
    )
    joined_df = usage_df.join(entries_df, join_keys, "full").fillna(
        0, ["entries", "row_count"]
    )
    return joined_df.select(*join_keys, "entries", "row_count", status.alias("status"))
