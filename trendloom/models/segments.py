"""K-means segmentation of channels, from small fan communities to mass broadcasters."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.analytics.snapshots import drop_null_rows
from trendloom.workspace import checkpoint

_SEED = 7


def build_channel_profiles(snapshots: DataFrame) -> DataFrame:
    """Aggregate valid snapshots into per-channel video count, country count, mean log views and engagement rate."""
    valid_snapshots = drop_null_rows(
        snapshots, "channel_title", "video_id", "rate"
    ).filter(F.col("views") > 0)
    appearances = valid_snapshots.groupBy("channel_title", "video_id", "country").agg(
        F.count("*").alias("row_count"),
        F.sum(F.log("views")).alias("log_views"),
        F.sum("rate").alias("rates"),
    )
    return appearances.groupBy("channel_title").agg(
        F.count_distinct("video_id").alias("videos"),
        F.count_distinct("country").alias("countries"),
        (F.sum("log_views") / F.sum("row_count")).alias("mean_log_views"),
        (F.sum("rates") / F.sum("row_count")).alias("engagement_rate"),
    )


def segment_channels(snapshots: DataFrame, num_segments: int = 6) -> DataFrame:
    """Return channel profiles with a k-means `segment`, numbered in ascending order of mean log views."""
    profiles = checkpoint(build_channel_profiles(snapshots))
    features = [
        F.col("mean_log_views"),
        F.log("videos"),
        F.col("countries"),
        F.col("engagement_rate"),
    ]
    stats = profiles.agg(
        *(F.array(F.avg(col), _stddev_or_zero(col)) for col in features)
    ).first()
    if not any(stddev for _, stddev in stats):
        return profiles.withColumn("segment", F.lit(0))

    standardised = (
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(features, stats)
    )
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    model = KMeans(k=num_segments, seed=_SEED, maxIter=100, tol=0.005).fit(features_df)
    centroid_log_views = [centroid[0] for centroid in model.clusterCenters()]
    cluster_order = sorted(
        range(len(centroid_log_views)), key=lambda cluster: centroid_log_views[cluster]
    )
    segment = F.array_position(F.lit(cluster_order), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *profiles.columns, segment.cast("int").alias("segment")
    )


def _stddev_or_zero(col: Column) -> Column:
    """Return an aggregate for the population standard deviation, or 0 if it is within floating-point error."""
    stddev = F.stddev_pop(col)
    return F.when(stddev > 1e-12 * F.abs(F.avg(col)), stddev).otherwise(0.0)
