"""Engagement metrics by title, category and country.

A title group is keyed by country, trending year, upload year, category and exact title; null is a valid key
value. Rates are means of the per-row ratio, not ratios of totals, unless their name indicates otherwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.analytics.snapshots import drop_null_rows, with_zero_count_row
from trendloom.functions.measures import rounded_mean
from trendloom.operators.joins import join_null_safe, prepare_join_side, lookup_join
from trendloom.operators.quantiles import exact_quantiles
from trendloom.operators.ranking import running_totals
from trendloom.schemas import TITLE_GROUP
from trendloom.workspace import checkpoint

_AVERAGE_COLUMNS = {
    "avg_views": "views",
    "avg_likes": "likes",
    "avg_comments": "comment_count",
}

# An outlier must exceed Q3 + IQR_MULTIPLIER * IQR by more than FENCE_TOLERANCE, which allows for rounding error.
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9


def compute_engagement_metrics(
    snapshots: DataFrame, precision: str = "float"
) -> DataFrame:
    """Compute each title group's snapshot count, average counts rounded to integers and engagement rate.

    Counts are averaged in single precision, which is exact up to 2**24, unless `precision` is `double`.
    """
    return snapshots.groupBy(*TITLE_GROUP).agg(
        F.count("*").alias("video_count"),
        *(
            rounded_mean(F.col(source_col), precision).alias(output_col)
            for output_col, source_col in _AVERAGE_COLUMNS.items()
        ),
        F.avg("rate").alias("engagement_rate"),
    )


def compute_engagement_averages(snapshots: DataFrame) -> DataFrame:
    """Compute each title group's snapshot count and unrounded averages, including average likes plus comments."""
    return snapshots.groupBy(*TITLE_GROUP).agg(
        F.count("*").alias("video_count"),
        *(
            F.avg(source_col).alias(output_col)
            for output_col, source_col in _AVERAGE_COLUMNS.items()
        ),
        F.avg(F.col("likes") + F.col("comment_count")).alias("avg_likes_plus_comments"),
    )


def count_by_category(title_groups: DataFrame) -> DataFrame:
    """Count title groups by country and category. Accepts either engagement table."""
    return title_groups.groupBy("country", "category").agg(
        F.count("*").alias("num_categories")
    )


def build_category_cube(snapshots: DataFrame) -> DataFrame:
    """Aggregate counts, mean rate and pooled rate by country and category, with subtotals and a grand total."""
    has_rate = F.col("rate").isNotNull()
    # Pre-aggregate by video so the cube's 4x row expansion applies to these rows instead of every snapshot.
    video_totals = snapshots.groupBy("country", "category", "video_id").agg(
        F.count("*").alias("row_count"),
        F.sum("rate").alias("rate_sum"),
        F.count("rate").alias("rated_rows"),
        F.sum(F.when(has_rate, F.col("likes") + F.col("comment_count"))).alias(
            "reactions"
        ),
        F.sum(F.when(has_rate, F.col("views"))).alias("views"),
    )
    levels = F.lit(["country_category", "country", "category", "all"])
    cube = (
        with_zero_count_row(video_totals)
        .cube("country", "category")
        .agg(
            levels[F.grouping_id().cast("int")].alias("level"),
            F.sum("row_count").alias("row_count"),
            F.count_distinct("video_id").alias("videos"),
            F.try_divide(F.sum("rate_sum"), F.sum("rated_rows")).alias("mean_rate"),
            F.try_divide(F.sum("reactions"), F.sum("views")).alias("pooled_rate"),
        )
    )
    cube = cube.filter("row_count > 0 OR level = 'all'")
    return cube.select(
        "level",
        "country",
        "category",
        "row_count",
        "videos",
        "mean_rate",
        "pooled_rate",
    )


def compute_views_correlation(snapshots: DataFrame) -> DataFrame:
    """Compute the Pearson and exact Spearman correlations between views and rate for each country."""
    # Collapse duplicate points into one weighted row so each distinct point is joined to its ranks only once.
    grouped_points = drop_null_rows(snapshots, "rate").groupBy(
        "country", "views", "rate"
    )
    ranked_points = points = checkpoint(
        grouped_points.agg(F.count("*").alias("weight"))
    )
    for value_col, salt_col in (("views", "rate"), ("rate", "views")):
        ranked_points = lookup_join(
            ranked_points,
            _compute_average_ranks(points, value_col),
            ["country", value_col],
            spread_by=salt_col,
        )
    ranked_points = checkpoint(ranked_points)
    value_cols = ("views", "rate", "views_rank", "rate_rank")
    means = ranked_points.groupBy("country").agg(
        *(F.expr(f"sum(weight * {x}) / sum(weight) AS mean_{x}") for x in value_cols)
    )
    has_variance = (F.min("views") < F.max("views")) & (F.min("rate") < F.max("rate"))
    return (
        ranked_points.join(prepare_join_side(means), "country")
        .groupBy("country")
        .agg(
            F.sum("weight").alias("rated_rows"),
            F.when(has_variance, _weighted_correlation("views", "rate")).alias(
                "pearson"
            ),
            F.when(
                has_variance, _weighted_correlation("views_rank", "rate_rank")
            ).alias("spearman"),
        )
    )


def _compute_average_ranks(points: DataFrame, value_col: str) -> DataFrame:
    """Rank each distinct value within its country, assigning ties their average rank."""
    tie_counts = points.groupBy("country", value_col).agg(F.sum("weight").alias("ties"))
    average_rank = F.col("running_total") - (F.col("ties") - 1) / 2
    cumulative_counts = running_totals(
        tie_counts, ["country"], [F.asc(value_col)], "ties"
    )
    return cumulative_counts.select(
        "country", value_col, average_rank.alias(f"{value_col}_rank")
    )


def _weighted_correlation(x: str, y: str) -> Column:
    """Return an aggregate expression for the weighted correlation of `x` and `y`, clamped to [-1, 1].

    Requires precomputed `mean_<x>` and `mean_<y>` columns.
    """

    def sum_cross_products(a: str, b: str) -> Column:
        return F.expr(f"sum(weight * ({a} - mean_{a}) * ({b} - mean_{b}))")

    correlation = F.try_divide(
        sum_cross_products(x, y),
        F.sqrt(sum_cross_products(x, x)) * F.sqrt(sum_cross_products(y, y)),
    )
    return (
        F.when(correlation > 1, 1.0).when(correlation < -1, -1.0).otherwise(correlation)
    )


def find_outliers(snapshots: DataFrame) -> DataFrame:
    """Return videos whose engagement rate exceeds Tukey's upper fence for their country and category."""
    group_cols = ["country", "category"]
    videos = checkpoint(
        drop_null_rows(snapshots, "video_id")
        .groupBy(*group_cols, "video_id")
        .agg(
            F.avg("rate").alias("engagement_rate"),
            F.max(F.when(F.col("rate").isNotNull(), F.col("views"))).alias(
                "peak_views"
            ),
        )
        .filter(F.col("engagement_rate").isNotNull())
    )
    quartiles = exact_quantiles(
        videos, group_cols, "engagement_rate", {"q1": 0.25, "q3": 0.75}
    )
    fences = quartiles.select(
        *group_cols,
        (F.col("q3") + IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))).alias("fence"),
    )
    return (
        join_null_safe(videos, prepare_join_side(fences), group_cols)
        .filter(F.col("engagement_rate") - F.col("fence") > FENCE_TOLERANCE)
        .select(*group_cols, "video_id", "engagement_rate", "fence", "peak_views")
    )
