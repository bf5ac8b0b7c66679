"""Declared schemas of the input tables and of the tables that the jobs publish."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _string_fields(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, TEXT)


# The columns of a complete video file, in their usual order.
RECORD_COLUMNS = (
    "video_id",
    "trending_date",
    "title",
    "channel_title",
    "category_id",
    "publish_time",
    "tags",
    "views",
    "likes",
    "dislikes",
    "comment_count",
    "description",
)
FEED_COLUMNS = tuple(
    name for name in RECORD_COLUMNS if name not in ("dislikes", "description")
)
NUMBER_COLUMNS = ("views", "likes", "dislikes", "comment_count")

INPUT_TABLES = {
    "trending_videos": _schema(**_string_fields("country", *RECORD_COLUMNS)),
    "video_updates": _schema(
        update_id=LONG,
        fetched_at=TIME,
        received_at=TIME,
        **_string_fields("country", *FEED_COLUMNS),
    ),
    "video_files": _schema(file_path=TEXT, file_text=TEXT),
    "category_files": _schema(file_name=TEXT, file_text=TEXT),
    "countries": _schema(country=TEXT, display_name=TEXT, lat=DOUBLE, lon=DOUBLE),
    "search_requests": _schema(
        request_id=LONG, search_text=TEXT, search_table=TEXT, country=TEXT
    ),
    "sentiment_labels": _schema(video_id=TEXT, sentiment=TEXT),
    "people": _schema(person_id=LONG, full_name=TEXT, city=TEXT, zipcode=TEXT),
}

_TITLE_GROUP = {
    "country": TEXT,
    "trending_year": INT,
    "upload_year": INT,
    "category": TEXT,
    "title": TEXT,
}
TITLE_GROUP = tuple(_TITLE_GROUP)

PUBLISHED_TABLES = {
    "engagement_metrics": _schema(
        **_TITLE_GROUP,
        video_count=LONG,
        avg_views=INT,
        avg_likes=INT,
        avg_comments=INT,
        engagement_rate=DOUBLE,
    ),
    "engagement_rate": _schema(
        **_TITLE_GROUP,
        video_count=LONG,
        avg_views=DOUBLE,
        avg_likes=DOUBLE,
        avg_comments=DOUBLE,
        avg_likes_plus_comments=DOUBLE,
    ),
    "category_count": _schema(country=TEXT, category=TEXT, num_categories=LONG),
    "tag_count": _schema(country=TEXT, upload_year=INT, tag=TEXT, num_tags=LONG),
}


class SchemaMismatchError(ValueError):
    """Raised when a table to be published does not match its declared schema."""


def check_schema(table_name: str, df: DataFrame) -> None:
    """Raise `SchemaMismatchError` unless `df` has exactly the columns and types declared for `table_name`."""
    expected = sorted(
        (field.name, field.dataType.simpleString())
        for field in PUBLISHED_TABLES[table_name]
    )
    actual = sorted(df.dtypes)
    if actual != expected:
        raise SchemaMismatchError(
            f"table {table_name} is declared as {expected} but has {actual}"
        )
