"""Top-N rankings, searches and ad-hoc SQL on the engagement, category and tag tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from trendloom.analytics import adhoc, boards, search, tags
from trendloom.analytics.boards import (
    CATEGORY_LEADERBOARD,
    DEFAULT_TOP_N,
    ENGAGEMENT_LEADERBOARD,
    TAG_LEADERBOARD,
    Leaderboard,
)
from trendloom.analytics.search import MatchMode
from trendloom.functions.tags import TagStyle
from trendloom.jobs.publish import (
    build_serving_tables,
    open_serving_tables,
    serving_tables,
)
from trendloom.plans import inputs, tables
from trendloom.plans.inputs import DEFAULT_COUNTRY
from trendloom.sources.tables import read_input
from trendloom.workspace import create_scratch_folder

DEFAULT_PANEL = {
    ENGAGEMENT_LEADERBOARD.table: "Live Session",
    CATEGORY_LEADERBOARD.table: "show|song",
    TAG_LEADERBOARD.table: "^funny|comedy",
}


def top_engagement_by_country(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top `n` titles by engagement for each country."""
    return boards.get_top_by_country(
        ENGAGEMENT_LEADERBOARD, tables.engagement_metrics(spark, data_dir), n
    )


def top_categories_by_country(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top `n` categories by frequency for each country."""
    return boards.get_top_by_country(
        CATEGORY_LEADERBOARD, tables.category_count(spark, data_dir), n
    )


def top_tags_by_country(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top `n` (tag, upload year) rows by frequency for each country."""
    return boards.get_top_by_country(
        TAG_LEADERBOARD, tables.tag_count_raw(spark, data_dir), n
    )


def top_tags_all_years(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top `n` cleaned tags for each country, with counts summed across upload years."""
    totals_df = tags.sum_across_years(
        tags.tag_count(inputs.read_snapshots(spark, data_dir))
    )
    return boards.get_top_by_country(TAG_LEADERBOARD, totals_df, n).drop("upload_year")


def top_engagement_report(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Return a country's top 20 titles in the archive by engagement, with their average counts."""
    return boards.build_engagement_report(
        tables.engagement_metrics(spark, data_dir), country
    )


def top_tags_report(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Return a country's 20 most frequent tags in the archive, case-folded and trimmed."""
    return boards.build_tag_report(
        tables.tag_count_normalized(spark, data_dir), country
    )


def tag_ranking_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every row of the normalized tag table across all countries."""
    return tags.rank_tags_globally(tables.tag_count_normalized(spark, data_dir))


def country_summary(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Build the map data: each country's name, coordinates and top titles, categories and tags."""
    serving_dfs = serving_tables(
        inputs.read_categorized_snapshots(spark, data_dir), TagStyle.RAW
    )
    return boards.build_country_summary(
        serving_dfs, read_input(spark, data_dir, "countries"), n
    )


def search_engagement(
    spark: SparkSession,
    data_dir: str,
    country: str | None = DEFAULT_COUNTRY,
    query: str = "Live Session",
    match: MatchMode = MatchMode.ASCII_KEY,
) -> DataFrame:
    """Search titles by substring, ignoring case and punctuation by default. `country=None` searches all countries."""
    return _search_table(
        ENGAGEMENT_LEADERBOARD,
        tables.engagement_metrics(spark, data_dir),
        query,
        country,
        match,
    )


def search_categories(
    spark: SparkSession,
    data_dir: str,
    country: str | None = DEFAULT_COUNTRY,
    query: str = " Show ",
    match: MatchMode = MatchMode.TEXT,
) -> DataFrame:
    """Search category names, by substring by default. `country=None` searches all countries."""
    return _search_table(
        CATEGORY_LEADERBOARD,
        tables.category_count(spark, data_dir),
        query,
        country,
        match,
    )


def search_tags(
    spark: SparkSession,
    data_dir: str,
    country: str | None = DEFAULT_COUNTRY,
    query: str = "funny|comedy",
    match: MatchMode = MatchMode.PATTERN,
) -> DataFrame:
    """Search tags, by regular expression by default. `country=None` searches all countries."""
    return _search_table(
        TAG_LEADERBOARD, tables.tag_count_raw(spark, data_dir), query, country, match
    )


def search_stored_tables(
    spark: SparkSession,
    data_dir: str,
    stored: str | None = None,
    queries: Mapping[str, str] = DEFAULT_PANEL,
    country: str | None = None,
) -> DataFrame:
    """Search the serving tables at path `stored`, with one query per table. Build them first if `stored` is None."""
    if stored is None:
        stored = create_scratch_folder(spark, "serving")
        build_serving_tables(inputs.read_categorized_snapshots(spark, data_dir), stored)
    return search.search_tables(open_serving_tables(spark, stored), queries, country)


def search_titles_all_countries(
    spark: SparkSession, data_dir: str, query: str = "КОНЦЕРТ"
) -> DataFrame:
    """Search titles in all countries by Unicode-aware substring match, ranking results within each country."""
    return search.search(
        ENGAGEMENT_LEADERBOARD,
        tables.engagement_metrics(spark, data_dir),
        query,
        match=MatchMode.UNICODE_KEY,
    )


def answer_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all saved searches and return their matches."""
    serving_dfs = serving_tables(
        inputs.read_categorized_snapshots(spark, data_dir), TagStyle.RAW
    )
    return search.run_saved_searches(
        serving_dfs, read_input(spark, data_dir, "search_requests")
    )


def sql_engagement_us(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Query the `engagement_metrics` view for a country's top 10 title groups by engagement."""
    views = {"engagement_metrics": tables.engagement_metrics(spark, data_dir)}
    return adhoc.run_sql(spark, views, adhoc.TOP_ENGAGEMENT_SQL, country=country)


def sql_categories_us(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Query the `category_count` view for all of a country's categories, most frequent first."""
    views = {"category_count": tables.category_count(spark, data_dir)}
    return adhoc.run_sql(spark, views, adhoc.TOP_CATEGORIES_SQL, country=country)


def sql_tags_us(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Query the `tag_count` view for a country's top 20 rows by frequency."""
    views = {"tag_count": tables.tag_count_raw(spark, data_dir)}
    return adhoc.run_sql(spark, views, adhoc.TOP_TAGS_SQL, country=country)


def _search_table(
    leaderboard: Leaderboard,
    table: DataFrame,
    query: str,
    country: str | None,
    match: MatchMode,
) -> DataFrame:
    matches_df = search.search(leaderboard, table, query, country, match)
    return matches_df if country is None else matches_df.drop("country")
