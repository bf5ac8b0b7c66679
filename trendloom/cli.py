"""The command line: load deliveries, publish tables, and query what is stored."""

import argparse
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trendloom.analytics.adhoc import run_sql
from trendloom.analytics.boards import (
    LEADERBOARDS,
    DEFAULT_TOP_N,
    build_flat_country_summary,
    get_top_by_country,
)
from trendloom.analytics.search import MatchMode, search
from trendloom.functions.tags import TagStyle
from trendloom.jobs import ingest, publish, report
from trendloom.plans.catalog import QUERIES
from trendloom.schemas import INPUT_TABLES
from trendloom.session import create_session
from trendloom.sources.database import DatabaseStore
from trendloom.sources.tables import ParquetStore, read_parquet
from trendloom.streaming.files import LiveTagCounts

PASSWORD_ENV_VAR = "TRENDLOOM_DB_PASSWORD"


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print one country's most engaging titles and most common tags from a folder of raw files."""
    report.print_country_report(spark, args.folder, args.country)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the video files that have not been loaded yet to a staged table."""
    loaded = ingest.IncrementalIngest(spark, args.folder, args.target).run()
    print("Loaded the new files." if loaded else "There are no new files.")


def _averages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish engagement averages, category counts and raw tag counts to a folder or a JDBC address."""
    store = _get_database_store(spark, args) or ParquetStore(spark, args.target)
    publish.publish_delivery(spark, args.folder, store, publish.AVERAGE_TABLES)


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the serving tables, which `top`, `search`, `summary` and `sql` read, to a folder or a JDBC address."""
    if db_store := _get_database_store(spark, args):
        publish.publish_delivery(
            spark, args.folder, db_store, publish.ALL_TABLES, TagStyle(args.tags)
        )
    else:
        publish.build_serving_tables(
            ingest.read_landing_folder(spark, args.folder),
            args.target,
            TagStyle(args.tags),
        )


def _summary(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the top lists of every country in a Parquet table of countries, as a map would."""
    countries_df = read_parquet(spark, args.countries, INPUT_TABLES["countries"])
    return build_flat_country_summary(
        _load_serving_tables(spark, args), countries_df, args.n
    ).orderBy("country", "table_name", "rank")


def _top(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show each country's top titles, categories or tags."""
    board = LEADERBOARDS[args.board]
    return get_top_by_country(
        board, _load_serving_tables(spark, args)[board.table], args.n
    ).orderBy("country", "rank")


def _search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Search titles, categories or tags; each hit has its rank in the whole country."""
    board = LEADERBOARDS[args.board]
    match_mode = MatchMode(args.match) if args.match else None
    matches_df = search(
        board,
        _load_serving_tables(spark, args)[board.table],
        args.text,
        args.country,
        match_mode,
    )
    return matches_df.orderBy("country", "rank")


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer SQL over engagement_metrics, category_count and tag_count."""
    return run_sql(spark, _load_serving_tables(spark, args), args.statement)


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep a tag table current while video files land in a folder."""
    job = LiveTagCounts(spark, args.target, args.folder)
    job.run(job.source(), args.every)
    return job.read()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a folder of Parquet tables."""
    return QUERIES[args.name](spark, args.data_dir)


def _get_database_store(
    spark: SparkSession, args: argparse.Namespace
) -> DatabaseStore | None:
    if not args.target.startswith("jdbc:"):
        return None
    return DatabaseStore(
        spark, args.target, args.user, os.environ.get(PASSWORD_ENV_VAR)
    )


def _load_serving_tables(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, DataFrame]:
    if db_store := _get_database_store(spark, args):
        return publish.stored_serving_tables(db_store)
    return publish.open_serving_tables(spark, args.target)


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="trendloom", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; by default spark-submit decides"
    )
    parser.add_argument(
        "--user",
        help=f"the database user; the password is taken from {PASSWORD_ENV_VAR}",
    )
    parser.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    parser.add_argument(
        "--show", type=int, default=100, help="the number of rows to show"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler, *positionals: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(action=handler)
        for positional in positionals:
            subparser.add_argument(
                positional,
                choices=list(LEADERBOARDS) if positional == "board" else None,
            )
        return subparser

    add_command("report", _report, "folder", "country")
    add_command("ingest", _ingest, "folder", "target")
    add_command("averages", _averages, "folder", "target")
    build_parser = add_command("build", _build, "folder", "target")
    build_parser.add_argument(
        "--tags",
        choices=[style.value for style in TagStyle],
        default=TagStyle.CLEAN.value,
    )
    add_command("top", _top, "target", "board").add_argument(
        "-n", type=int, default=DEFAULT_TOP_N
    )
    add_command("summary", _summary, "target", "countries").add_argument(
        "-n", type=int, default=DEFAULT_TOP_N
    )
    search_parser = add_command("search", _search, "target", "board", "text")
    search_parser.add_argument(
        "--country", help="by default all countries are searched"
    )
    search_parser.add_argument("--match", choices=[mode.value for mode in MatchMode])
    add_command("sql", _sql, "target", "statement")
    watch_parser = add_command("watch", _watch, "folder", "target")
    watch_parser.add_argument(
        "--every",
        help="an interval like '1 minute'; without it the job catches up and stops",
    )
    query_parser = add_command("query", _query, "data_dir")
    query_parser.add_argument("name", choices=list(QUERIES), metavar="name")
    query_parser.epilog = "\n".join(
        f"{name}: {query_fn.__doc__}" for name, query_fn in QUERIES.items()
    )
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command and show or write its result, if any."""
    result_df = args.action(spark, args)
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)


def main() -> None:
    args = parse_arguments()
    with create_session(args.master) as spark:
        run(spark, args)
