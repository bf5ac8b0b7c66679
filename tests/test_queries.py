"""Tests comparing every query that has an exact result with its reference SQL."""

from importlib.resources import files

import pytest

from tests.support import assert_same_table, run_duckdb
from trendloom.plans import sql
from trendloom.plans.catalog import QUERIES

EXACT_QUERIES = [
    name for name in QUERIES if files(sql).joinpath(f"{name}.sql").is_file()
]


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(spark, data_root, name):
    data_dir = str(data_root / "sf0.001")
    assert_same_table(
        QUERIES[name](spark, data_dir), run_duckdb(data_dir, sql.statement(name))
    )


@pytest.mark.parametrize(
    "name",
    [
        "tag_pairs",
        "tag_pagerank",
        "tag_families",
        "similar_videos",
        "video_identity_groups",
        "channel_momentum",
    ],
)
def test_query_with_salted_joins_matches_reference_sql(
    spark, data_root, nothing_is_small, name
):
    data_dir = str(data_root / "sf0.001")
    assert_same_table(
        QUERIES[name](spark, data_dir), run_duckdb(data_dir, sql.statement(name))
    )


def test_top_titles_plan_uses_column_pruning_broadcast_join_and_window_group_limit(
    spark, data_root, capsys
):
    QUERIES["top_engagement_by_country"](spark, str(data_root / "sf0.001")).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "WindowGroupLimit" in plan
    assert "description" not in plan and "EvalPython" not in plan


def test_sql_country_filter_is_pushed_down(spark, data_root, capsys):
    QUERIES["sql_tags_us"](spark, str(data_root / "sf0.001")).explain("formatted")
    assert "EqualTo(country,US)" in capsys.readouterr().out
