"""Per-country leaderboards for titles, categories and tags, and summaries of their top entries."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.analytics.snapshots import union_tables
from trendloom.functions.measures import round_for_display, round_for_ranking
from trendloom.operators.ranking import descending_order, top_n

DEFAULT_TOP_N = 5
REPORT_TOP_N = 20


@dataclass(frozen=True)
class Leaderboard:
    """Ranking and display configuration for a serving table."""

    name: str
    table: str
    label: str
    metric: str
    tie_breakers: tuple[str, ...] = ()
    details: tuple[str, ...] = ()
    is_rate: bool = False

    def ranked_metric(self) -> Column:
        return (
            round_for_ranking(F.col(self.metric))
            if self.is_rate
            else F.col(self.metric)
        )

    def shown_metric(self) -> Column:
        return (
            round_for_display(F.col(self.metric))
            if self.is_rate
            else F.col(self.metric)
        ).alias(self.metric)

    def scored(self, df: DataFrame) -> DataFrame:
        """Add the `score` column used by `order`, so rounding happens once per row instead of once per comparison."""
        return df.withColumn("score", self.ranked_metric())

    def order(self) -> list[Column]:
        """Return a total ordering of a country's scored rows, so ranks never depend on partitioning."""
        return descending_order("score", self.label, *self.tie_breakers)

    def show(self, ranked_df: DataFrame) -> DataFrame:
        return ranked_df.select(
            "country", "rank", self.label, *self.details, self.shown_metric()
        )


ENGAGEMENT_LEADERBOARD = Leaderboard(
    name="engagement",
    table="engagement_metrics",
    label="title",
    metric="engagement_rate",
    tie_breakers=("category", "trending_year", "upload_year"),
    is_rate=True,
)
CATEGORY_LEADERBOARD = Leaderboard(
    name="categories", table="category_count", label="category", metric="num_categories"
)
TAG_LEADERBOARD = Leaderboard(
    name="tags",
    table="tag_count",
    label="tag",
    metric="num_tags",
    tie_breakers=("upload_year",),
    details=("upload_year",),
)
LEADERBOARDS = {
    board.name: board
    for board in (ENGAGEMENT_LEADERBOARD, CATEGORY_LEADERBOARD, TAG_LEADERBOARD)
}


def get_top_rows(board: Leaderboard, df: DataFrame, n: int) -> DataFrame:
    """Return the top `n` rows per country from a serving table, with all columns plus `rank`."""
    return top_n(board.scored(df), ["country"], board.order(), n).drop("score")


def get_top_by_country(
    board: Leaderboard, df: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top `n` entries per country, formatted for display with rank, label and metric."""
    return board.show(get_top_rows(board, df, n))


def build_engagement_report(
    engagement: DataFrame, country: str, n: int = REPORT_TOP_N
) -> DataFrame:
    """Return a country's top `n` titles by engagement rate, with their average likes, comments and views."""
    return get_top_rows(
        ENGAGEMENT_LEADERBOARD, engagement.filter(F.col("country") == country), n
    ).select(
        "rank",
        "title",
        "category",
        "upload_year",
        *(
            F.col(f"avg_{metric}").alias(metric)
            for metric in ("likes", "comments", "views")
        ),
        "engagement_rate",
    )


def build_tag_report(
    tag_counts: DataFrame, country: str, n: int = REPORT_TOP_N
) -> DataFrame:
    """Return a country's top `n` rows by tag count."""
    return get_top_rows(
        TAG_LEADERBOARD, tag_counts.filter(F.col("country") == country), n
    ).select("rank", "tag", "upload_year", "num_tags")


def build_country_summary(
    tables: Mapping[str, DataFrame], countries: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Build the map summary: the three top-`n` lists for each of the `countries` that has both titles and tags."""

    def build_top_list(board: Leaderboard, output_col: str) -> DataFrame:
        entry = F.struct("rank", F.struct(board.label, board.metric).alias("shown"))
        top_entries = get_top_by_country(board, tables[board.table], n)
        return top_entries.groupBy("country").agg(
            F.sort_array(F.collect_list(entry))["shown"].alias(output_col)
        )

    return (
        countries.join(build_top_list(ENGAGEMENT_LEADERBOARD, "top_titles"), "country")
        .join(build_top_list(CATEGORY_LEADERBOARD, "top_categories"), "country", "left")
        .join(build_top_list(TAG_LEADERBOARD, "top_tags"), "country")
        .withColumn("top_categories", F.coalesce("top_categories", F.array()))
    )


def build_flat_country_summary(
    tables: Mapping[str, DataFrame], countries: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the contents of `build_country_summary` with one row per leaderboard entry.

    `stored_rows` is the country's row count in the entry's serving table.
    """

    def get_entries(board: Leaderboard) -> DataFrame:
        label = F.col(board.label).alias("label")
        metric = F.col(board.metric).cast("double").alias("metric")
        return get_top_by_country(board, tables[board.table], n).select(
            "country", "rank", label, metric
        )

    table_names = [board.table for board in LEADERBOARDS.values()]
    country_tables = F.collect_set("table_name").over(Window.partitionBy("country"))
    row_counts = (
        union_tables(
            {name: tables[name].select("country") for name in table_names}, "table_name"
        )
        .groupBy("country", "table_name")
        .agg(F.count("*").alias("stored_rows"))
        .withColumn(
            "on_map",
            F.array_contains(country_tables, ENGAGEMENT_LEADERBOARD.table)
            & F.array_contains(country_tables, TAG_LEADERBOARD.table),
        )
    )
    top_entries = union_tables(
        {board.table: get_entries(board) for board in LEADERBOARDS.values()},
        "table_name",
    )
    return countries.join(
        top_entries.join(
            row_counts.filter("on_map").drop("on_map"), ["country", "table_name"]
        ),
        "country",
    )
