"""Print a console report for one country directly from raw files."""

from pyspark.sql import DataFrame, SparkSession

from trendloom.analytics.boards import (
    REPORT_TOP_N,
    build_engagement_report,
    build_tag_report,
)
from trendloom.analytics.engagement import compute_engagement_metrics
from trendloom.analytics.tags import tag_count
from trendloom.functions.tags import TagStyle
from trendloom.jobs.ingest import read_landing_folder
from trendloom.schemas import TITLE_GROUP
from trendloom.workspace import checkpoint, materialize

HEADINGS = {"engagement": "Most engaging titles", "tags": "Most common tags"}


def print_country_report(
    spark: SparkSession, folder: str, country: str, top_n: int = REPORT_TOP_N
) -> dict[str, DataFrame]:
    """Print the country's `top_n` most engaging titles and most common tags, and return both reports by name.

    Only that country's files are read, and each is parsed once. A country with no files yields empty reports.
    """
    required_cols = [*TITLE_GROUP, "views", "likes", "comment_count", "rate", "tags"]
    snapshots_df = materialize(
        read_landing_folder(spark, folder, country).select(*required_cols)
    )
    reports = {
        "engagement": checkpoint(
            build_engagement_report(
                compute_engagement_metrics(snapshots_df), country, top_n
            )
        ),
        "tags": checkpoint(
            build_tag_report(tag_count(snapshots_df, TagStyle.FOLDED), country, top_n)
        ),
    }
    for name, report_df in reports.items():
        print(f"{HEADINGS[name]} in {country}")
        report_df.orderBy("rank").show(top_n, truncate=False)
    return reports
