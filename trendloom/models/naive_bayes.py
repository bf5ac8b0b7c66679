"""Naive Bayes over sets of terms, with the model stored as a DataFrame.

Unlike a coefficient vector, a DataFrame needs no vocabulary limit or feature hashing, and it can be queried to
explain a prediction.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendloom.operators.joins import (
    SizedDataFrame,
    prepare_join_side,
    long_tail_join,
    checkpoint_with_size,
)

# Scores are rounded to this precision so that floating-point summation order cannot affect tie-breaking.
_SCORE_DECIMALS = 8


@dataclass(frozen=True)
class NaiveBayes:
    priors: DataFrame
    """(label, prior): the fraction of training videos with each label."""
    weights: SizedDataFrame
    """(term, videos, label, weight): a term's document frequency and contribution, if any, to a label's log score."""

    @classmethod
    def train(
        cls,
        terms: DataFrame,
        labels: DataFrame,
        smoothing: float = 10.0,
        min_g_statistic: float = 10.0,
    ) -> "NaiveBayes":
        """Train on distinct (video_id, label, term) rows and one (video_id, label) row per training video.

        Each term gets a pseudo-count of `smoothing` videos, distributed according to the priors. Terms whose
        G statistic against the priors is below `min_g_statistic` are dropped as noise.
        """
        # Each window partition holds at most one row per label.
        global_window = Window.partitionBy()
        term_window = Window.partitionBy("term")
        video_count = F.col("count")
        prior = F.col("prior")
        label_distribution = (
            labels.groupBy("label")
            .count()
            .select(
                "label",
                (video_count / F.sum(video_count).over(global_window)).alias("prior"),
            )
        )
        priors = prepare_join_side(label_distribution)
        term_counts = terms.groupBy("term", "label").count().join(priors, "label")
        weights = (
            term_counts.withColumn("videos", F.sum(video_count).over(term_window))
            .withColumn("expected", prior * F.col("videos"))
            .withColumn(
                "evidence",
                2
                * F.sum(video_count * F.log(video_count / F.col("expected"))).over(
                    term_window
                ),
            )
            .filter(F.col("evidence") >= min_g_statistic)
            .select(
                "term",
                "videos",
                "label",
                F.log1p(video_count / (smoothing * prior)).alias("weight"),
            )
        )
        return cls(priors, checkpoint_with_size(weights))

    def predict(
        self, videos: DataFrame, terms: DataFrame, output_col: str
    ) -> DataFrame:
        """Add the most likely label as `output_col`; videos with no informative terms get the majority class."""
        majority_class = self.priors.orderBy(F.desc("prior"), "label").first()
        # Weights are non-negative, so only the majority class can score highest without a matching term.
        fallback_label = F.lit(majority_class.label if majority_class else None).cast(
            "string"
        )
        matched_terms = long_tail_join(
            terms.select("video_id", "term"), self.weights, "term", "video_id", "videos"
        )
        scores = (
            matched_terms.select("video_id", "label", "weight")
            .union(videos.select("video_id", fallback_label, F.lit(0.0)))
            .groupBy("video_id", "label")
            .agg(F.sum("weight").alias("weight"))
            .join(self.priors, "label")
            .withColumn(
                "loss", -F.round(F.log("prior") + F.col("weight"), _SCORE_DECIMALS)
            )
        )
        predictions = scores.groupBy("video_id").agg(
            F.min_by("label", F.struct("loss", "label")).alias(output_col)
        )
        return videos.join(predictions.hint("merge"), "video_id", "left")
