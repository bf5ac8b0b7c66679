"""Text classifiers for video category and sentiment."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.analytics.snapshots import drop_null_rows
from trendloom.models.features import (
    DEFAULT_CUTOFF,
    is_before_cutoff,
    extract_video_terms,
)
from trendloom.models.naive_bayes import NaiveBayes
from trendloom.workspace import checkpoint, materialize


def predict_category(snapshots: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Return the actual and predicted category of each video that first trended on or after `cutoff`.

    The model is trained on the titles and tags of earlier videos only. A video's actual category is the minimum
    across its rows.
    """
    videos = checkpoint(
        drop_null_rows(snapshots, "video_id")
        .groupBy("video_id")
        .agg(
            F.min("category").alias("category"),
            is_before_cutoff(cutoff).alias("is_early"),
        )
    )
    terms = materialize(extract_video_terms(snapshots, "title", "tags", videos=videos))

    def select_training_rows(df: DataFrame) -> DataFrame:
        return drop_null_rows(df.filter("is_early"), "category").withColumnRenamed(
            "category", "label"
        )

    model = NaiveBayes.train(select_training_rows(terms), select_training_rows(videos))
    test_videos = videos.filter("NOT is_early").drop("is_early")
    return model.predict(
        test_videos, terms.filter("NOT is_early"), "predicted_category"
    )


def predict_sentiment(
    snapshots: DataFrame, manual_labels: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each video's manual label, training flag and sentiment predicted from its title and description.

    Conflicting labels resolve to null. The model is trained on labelled videos that first trended before `cutoff`.
    """
    unanimous_label = F.when(
        F.min("sentiment") == F.max("sentiment"), F.min("sentiment")
    )
    videos = checkpoint(
        drop_null_rows(snapshots, "video_id")
        .groupBy("video_id")
        .agg(is_before_cutoff(cutoff).alias("is_early"))
        .join(
            manual_labels.groupBy("video_id").agg(unanimous_label.alias("label")),
            "video_id",
            "left",
        )
        .select(
            "video_id",
            "label",
            (F.col("is_early").eqNullSafe(True) & F.col("label").isNotNull()).alias(
                "is_training"
            ),
        )
    )
    terms = materialize(
        extract_video_terms(snapshots, "title", "description", videos=videos)
    )
    model = NaiveBayes.train(terms.filter("is_training"), videos.filter("is_training"))
    return model.predict(videos, terms, "predicted_sentiment")
