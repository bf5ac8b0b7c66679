"""Video feature extraction and the time-based train/test split."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.analytics.snapshots import drop_null_rows
from trendloom.functions.tags import TagStyle
from trendloom.functions.text import words
from trendloom.session import get_shuffle_partitions

# Models train on videos that first trended before this date and are evaluated on the rest, mirroring production use.
DEFAULT_CUTOFF = date(2024, 3, 1)


def is_before_cutoff(cutoff: date) -> Column:
    """Return an aggregate that checks if the earliest trending day is before `cutoff`; null if there is no day."""
    return F.min("trending_day") < F.lit(cutoff)


def extract_video_terms(
    snapshots: DataFrame, *fields: str, videos: DataFrame | None = None
) -> DataFrame:
    """Extract distinct (video_id, term) pairs from `fields` across all rows of each video.

    The `tags` field yields whole cleaned tags; other fields are fully tokenized into words. If `videos` is given
    (one row per video_id), the result is restricted to those videos and includes their columns.
    """
    style = TagStyle.CLEAN
    tags = F.filter(F.transform(style.pieces(F.col("tags")), style.spell), style.keeps)
    term_arrays = (
        F.coalesce(tags if field == "tags" else words(F.col(field)), F.array())
        for field in fields
    )
    texts = drop_null_rows(snapshots, "video_id").select("video_id", *fields).distinct()
    # Repartition by video before exploding: texts are far smaller than their terms, which then need no shuffle.
    texts = texts.repartition(
        get_shuffle_partitions(snapshots.sparkSession), "video_id"
    )
    columns = ["video_id"]
    if videos is not None:
        texts = texts.join(videos.hint("merge"), "video_id")
        columns = videos.columns
    return texts.select(
        *columns, F.explode(F.concat(*term_arrays)).alias("term")
    ).distinct()
