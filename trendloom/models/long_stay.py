"""Predict from first-day features whether a video will keep trending in a country."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.analytics.snapshots import filter_valid_listings
from trendloom.models.features import DEFAULT_CUTOFF
from trendloom.workspace import checkpoint

LONG_STAY_DAYS = 5

_FEATURES = ["country", "category", "log_views", "has_views", "log_rate", "has_rate"]
_HASHED_FEATURES = 4_096
_LOG_LIMIT = 30.0


def predict_long_stay(
    snapshots: DataFrame, cutoff: date = DEFAULT_CUTOFF, days: int = LONG_STAY_DAYS
) -> DataFrame:
    """Return the actual outcome and predicted probability of a video trending in a country for at least `days` days.

    Scores each (country, video) pair first listed on or after `cutoff`. A logistic regression is trained on the
    earlier pairs, using the country and the first day's category, views and engagement rate as features.
    """
    examples = checkpoint(_build_examples(snapshots, days))
    is_training = F.col("first_day") < F.lit(cutoff)
    # Log features are rounded, so the examples aggregate into a small weighted table for the optimizer to scan.
    train_df = checkpoint(
        examples.filter(is_training)
        .groupBy(*_FEATURES, F.col("long_stay").cast("double").alias("label"))
        .count()
    )
    test_df = examples.filter(~is_training)
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        probability = F.lit(min_label).cast("double")
    else:
        hasher = FeatureHasher(
            inputCols=_FEATURES, outputCol="features", numFeatures=_HASHED_FEATURES
        )
        model = LogisticRegression(weightCol="count", regParam=0.01, tol=1e-4).fit(
            hasher.transform(train_df)
        )
        test_df = model.transform(hasher.transform(test_df))
        probability = vector_to_array("probability")[1]
    return test_df.select(
        "country",
        "video_id",
        "first_day",
        "long_stay",
        probability.alias("probability"),
    )


def _build_examples(snapshots: DataFrame, days: int) -> DataFrame:
    daily = filter_valid_listings(snapshots).groupBy(
        "country", "video_id", "trending_day"
    )
    daily = daily.agg(
        F.min("category").alias("category"),
        F.max("views").alias("views"),
        F.max("rate").alias("rate"),
    )
    examples = daily.groupBy("country", "video_id").agg(
        F.min(F.struct("trending_day", "category", "views", "rate")).alias("first"),
        (F.count("*") >= days).alias("long_stay"),
    )
    return examples.select(
        "country",
        "video_id",
        F.col("first.trending_day").alias("first_day"),
        "long_stay",
        F.coalesce("first.category", F.lit("")).alias("category"),
        *_log_feature(F.col("first.views"), "views", typical=1e5),
        *_log_feature(F.col("first.rate"), "rate", typical=0.03),
    )


def _log_feature(value: Column, name: str, typical: float) -> list[Column]:
    """Return the clipped, rounded log(value / typical), or 0 if undefined, and a flag for whether it is defined."""
    log_ratio = F.log(value / typical)
    clipped = F.least(
        F.greatest(F.coalesce(log_ratio, F.lit(0.0)), F.lit(-_LOG_LIMIT)),
        F.lit(_LOG_LIMIT),
    )
    return [
        (F.rint(clipped * 4) / 4).alias(f"log_{name}"),
        log_ratio.isNotNull().alias(f"has_{name}"),
    ]
