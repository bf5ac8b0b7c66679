"""Leaderboard search. Matching rows keep their rank from the unfiltered country ranking."""

from collections.abc import Mapping
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.analytics.boards import (
    LEADERBOARDS,
    CATEGORY_LEADERBOARD,
    ENGAGEMENT_LEADERBOARD,
    Leaderboard,
)
from trendloom.analytics.snapshots import union_tables
from trendloom.functions.text import ascii_key, normalize_query, unicode_key
from trendloom.operators.joins import checkpoint_with_size, tiled_join
from trendloom.operators.ranking import descending_order, row_numbers, row_numbers_where


class MatchMode(Enum):
    """How a label is compared with the query. All modes are case-insensitive."""

    TEXT = "text"
    """The label contains the query as a literal substring."""
    PATTERN = "pattern"
    """The query is a regular expression that matches anywhere in the label."""
    ASCII_KEY = "ascii-key"
    """Only a-z and 0-9 are compared, so a query written entirely in another script matches every row."""
    UNICODE_KEY = "unicode-key"
    """Only Unicode letters, marks and numbers are compared; a query without any matches nothing."""

    def test(self, label: Column, query: str) -> Column:
        """Build a predicate that checks whether the label matches the query. A blank query matches nothing."""
        normalized_query = normalize_query(F.lit(query))
        if self is MatchMode.TEXT:
            is_match = F.lower(label).contains(normalized_query)
        elif self is MatchMode.PATTERN:
            # Use a case-insensitive flag because lowercasing the pattern would turn `\D` into `\d`.
            is_match = F.lower(label).rlike(f"(?iu){query.strip()}")
        elif self is MatchMode.ASCII_KEY:
            is_match = ascii_key(label).contains(ascii_key(normalized_query))
        else:
            is_match = (unicode_key(normalized_query) != "") & unicode_key(
                label
            ).contains(unicode_key(normalized_query))
        return (normalized_query != "") & is_match


def search(
    board: Leaderboard,
    df: DataFrame,
    query: str,
    country: str | None = None,
    match: MatchMode | None = None,
) -> DataFrame:
    """Return the rows of a serving table that match `query`, optionally filtered to one country.

    By default, titles match on their ASCII key and other labels on a literal substring; `match` overrides this.
    """
    match = match or (
        MatchMode.ASCII_KEY if board is ENGAGEMENT_LEADERBOARD else MatchMode.TEXT
    )
    if country is not None:
        df = df.filter(F.col("country") == country)
    scored_df = board.scored(
        df.select("country", board.label, *board.tie_breakers, board.metric)
    )
    is_match = match.test(F.col(board.label), query)
    if board is CATEGORY_LEADERBOARD:
        # A plain window is safe here: each partition is bounded by the size of the country's category document.
        ranked_df = scored_df.withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("country").orderBy(*board.order())),
        )
        return board.show(
            ranked_df.withColumn("rank", F.col("rank").cast("bigint")).filter(is_match)
        )
    return board.show(
        row_numbers_where(scored_df, ["country"], board.order(), is_match)
    )


def search_tables(
    tables: Mapping[str, DataFrame],
    queries: Mapping[str, str],
    country: str | None = None,
) -> DataFrame:
    """Run one query per table and return the matches as (table_name, country, rank, label, metric).

    Titles match on their ASCII key and other labels on a regular expression.
    """
    boards_by_table = {board.table: board for board in LEADERBOARDS.values()}

    def search_board(board: Leaderboard, query: str) -> DataFrame:
        matches_df = search(
            board,
            tables[board.table],
            query,
            country,
            None if board is ENGAGEMENT_LEADERBOARD else MatchMode.PATTERN,
        )
        return matches_df.selectExpr(
            "country",
            "rank",
            f"{board.label} AS label",
            f"double({board.metric}) AS metric",
        )

    return union_tables(
        {
            name: search_board(boards_by_table[name], query)
            for name, query in queries.items()
        },
        "table_name",
    )


def run_saved_searches(
    tables: Mapping[str, DataFrame], requests_df: DataFrame
) -> DataFrame:
    """Run a batch of saved searches and return the matches as (request_id, rank, label, metric).

    All requested rankings are computed in a single sort, regardless of the number of requests.
    """
    ranking_keys = ["search_table", "country"]
    uses_ascii_key = F.col("search_table") == ENGAGEMENT_LEADERBOARD.name
    query = normalize_query(F.col("search_text"))
    join_key = F.to_json(F.struct(*ranking_keys)).alias("ranking")
    search_term = (
        F.when(uses_ascii_key, ascii_key(query)).otherwise(query).alias("wanted")
    )
    sized_requests = checkpoint_with_size(
        requests_df.filter(query != "").select(
            "request_id", *ranking_keys, join_key, search_term
        )
    )
    entries_df = union_tables(
        {
            name: _entries(board, tables[board.table])
            for name, board in LEADERBOARDS.items()
        },
        "search_table",
    )
    can_broadcast = sized_requests.strategy == "broadcast"
    if can_broadcast:
        entries_df = entries_df.join(
            sized_requests.hinted(*ranking_keys), ranking_keys, "left_semi"
        )
    # The other leaderboards use a subset of these tie-breakers, in the same order, and leave the rest null.
    ranked_df = row_numbers(
        entries_df,
        ranking_keys,
        descending_order("score", "label", *ENGAGEMENT_LEADERBOARD.tie_breakers),
    )
    ranked_df = ranked_df.withColumn(
        "searched",
        F.when(uses_ascii_key, ascii_key(F.col("label"))).otherwise(F.lower("label")),
    )
    if can_broadcast:
        candidates_df = ranked_df.join(sized_requests.hinted(), ranking_keys)
    else:
        # The join key has low cardinality, so every key is hot on both sides.
        candidates_df = tiled_join(
            ranked_df.select("*", join_key).drop(*ranking_keys),
            sized_requests.rows.drop(*ranking_keys),
            "ranking",
        )
    return candidates_df.filter(F.col("searched").contains(F.col("wanted"))).select(
        "request_id", "rank", "label", "metric"
    )


def _entries(board: Leaderboard, df: DataFrame) -> DataFrame:
    return df.select(
        "country",
        F.col(board.label).alias("label"),
        board.ranked_metric().cast("double").alias("score"),
        board.shown_metric().cast("double").alias("metric"),
        *board.tie_breakers,
    )
