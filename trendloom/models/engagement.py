"""Engagement rate prediction for new videos that have no view or reaction counts yet."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.analytics.snapshots import drop_null_rows
from trendloom.models.features import DEFAULT_CUTOFF, is_before_cutoff
from trendloom.operators.joins import lookup_join
from trendloom.workspace import checkpoint

# Features in fitting order, each with a pseudo-count of videos that shrinks its effect towards zero.
# Between-channel variance far exceeds within-channel variance, so channels need little shrinkage.
SHRINKAGE = {"category": 5.0, "channel": 1.5}
# Rates are clipped to these bounds and log-transformed so that a video with bad counts cannot skew its channel.
LEAST_RATE, GREATEST_RATE = 0.001, 10.0


def predict_engagement(
    snapshots: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the actual and predicted engagement rate of each video that first trended on or after `cutoff`.

    The log rate is modelled as the global mean plus a category effect and a channel effect, each the shrunken mean
    of the residuals of earlier videos. An unseen category or channel has zero effect.
    """
    videos = checkpoint(
        drop_null_rows(snapshots, "video_id")
        .groupBy("video_id")
        .agg(
            is_before_cutoff(cutoff).alias("is_early"),
            F.avg("rate").alias("engagement_rate"),
            F.min("category").alias("category"),
            F.min(F.lower(F.trim("channel_title"))).alias("channel"),
        )
    )
    is_training = F.col("is_early") & F.col("engagement_rate").isNotNull()
    log_rate = F.log(
        F.least(F.greatest("engagement_rate", F.lit(LEAST_RATE)), F.lit(GREATEST_RATE))
    )
    global_mean = videos.filter(is_training).agg(F.avg(log_rate)).first()[0]

    fitted = videos.withColumn("fit", F.lit(global_mean).cast("double"))
    for feature, shrinkage in SHRINKAGE.items():
        effect = F.sum(log_rate - F.col("fit")) / (F.count("*") + shrinkage)
        # Encode as JSON so that null is treated as its own level.
        fitted = fitted.withColumn("level", F.to_json(F.struct(feature)))
        effects = (
            fitted.filter(is_training).groupBy("level").agg(effect.alias("effect"))
        )
        fitted = lookup_join(fitted, effects, "level", "video_id")
        fitted = fitted.withColumn(
            "fit", F.col("fit") + F.coalesce("effect", F.lit(0.0))
        ).drop("effect")
    return fitted.filter(~F.col("is_early")).select(
        "video_id", "engagement_rate", F.exp("fit").alias("predicted_rate")
    )
