"""Tests for catalog queries on small synthetic inputs, verified against hand-computed results."""

from datetime import date
from itertools import combinations

import pytest

from tests.support import (
    assert_rows,
    make_category_document,
    make_archive_row,
    make_feed_update,
    collect_sorted_rows,
    write_data_folder,
)
from trendloom.analytics.search import MatchMode
from trendloom.plans.catalog import QUERIES

LIVE = "Live Session"
LOOSE = "live-session!"
CYRILLIC = "Концерт"
D10, D11, D12, D13 = (date(2024, 1, day) for day in range(10, 14))
CATEGORY_DOCUMENTS = [
    make_category_document("US", {"1": "Music", "2": "Shows", "3": "Idle"}),
    make_category_document("GB", {"1": "Songs"}),
]

ARCHIVE_COLUMNS = "country video_id trending_date title channel_title category_id tags views likes comment_count publish_time"
# Edge cases: tied rates, zero views, int overflow in views, an unknown category, a duplicate row, and a null video ID with an invalid date.
ARCHIVE_ROWS = [
    ("US", "v1", "24.10.01", LIVE, "A", "1", 'Funny|"live"', "100", "8", "2"),
    ("US", "v1", "24.11.01", LIVE, "A", "1", 'Funny|"live"', "200", "50", "10"),
    ("US", "v1", "24.13.1", LOOSE, "A", "1", "funny", "400", "70", "10"),
    ("US", "v2", "24.10.01", LIVE, "A", "2", "[none]", " 300 ", "90", "30"),
    ("US", "v2", "24.11.01", CYRILLIC, "A", "2", "концерт", "0", "1", "1"),
    (
        "US",
        "v3",
        "24.11.01",
        None,
        "B",
        "9",
        None,
        "3e9",
        "abc",
        "1",
        "2024-01-01T03:00:00+09:00",
    ),
    ("GB", "v1", "24.12.01", LIVE, "A", "1", "live", "250", "100", "25"),
    ("GB", "v1", "24.12.01", LIVE, "A", "1", "live", "250", "100", "25"),
    ("BR", None, "unknown", "x", None, None, "a", "10", "1", "0", None),
]
SEARCH_REQUESTS = [
    (1, " LIVE ", "tags", "US"),
    (2, "ЯЯ", "engagement", "GB"),
    (3, "(", "categories", "US"),
    (4, "m", "tags", "us"),
]

US_TITLES = [
    (1, LIVE, 0.4),
    (2, LIVE, 0.2),
    (3, LOOSE, 0.2),
    (4, CYRILLIC, None),
    (5, None, None),
]
US_CATEGORIES = [(1, "Music", 2), (2, "Shows", 2), (3, None, 1)]
US_TAGS = [(1, "Funny", 2), (2, "live", 2), (3, "funny", 1), (4, "концерт", 1)]
US_NORMALIZED_TAGS = [
    (1, "funny", 3),
    (2, "live", 2),
    (3, "none", 1),
    (4, "концерт", 1),
]


def prefix_rows(prefix: tuple | str, rows: list[tuple]) -> list[tuple]:
    return [
        (*prefix, *row) if isinstance(prefix, tuple) else (prefix, *row) for row in rows
    ]


def drop_rank(rows: list[tuple]) -> list[tuple]:
    return [row[1:] for row in rows]


EXPECTED_SCENARIO_RESULTS = {
    "tag_pairs": (
        "tag_a tag_b videos lift",
        [(a, b, 5, 1.0 if a == "a" else 1.2) for a, b in combinations("abcde", 2)],
    ),
    "tag_pagerank": ("tag degree score", [(tag, 4, 0.2) for tag in "abcde"]),
    "tag_families": ("tag family family_size", [(tag, "a", 5) for tag in "abcde"]),
    "similar_videos": (
        "video_a video_b shared_tags",
        [(a, b, 5) for a, b in combinations("01234", 2)],
    ),
    "distinctive_tags": (
        "rank tag lift",
        [*((rank, tag, 1.08) for rank, tag in enumerate("bcde", 1)), (5, "a", 0.9)],
    ),
    "rising_tags": (
        "country week_start tag gain",
        [("US", date(2024, 1, 8), tag, 5) for tag in "abcde"],
    ),
    "engagement_outliers": ("video_id engagement_rate fence", [("4", 0.9, 0.1)]),
    "channel_momentum": (
        "prior_videos prior_mean_views momentum",
        [*[(0, None, None)] * 5, (4, 100, 2)],
    ),
}


@pytest.fixture(scope="module")
def mixed(tmp_path_factory) -> str:
    csv_text = "title,category_id,tags,views,likes,comment_count,note\r\n"
    csv_text += 'Tea 🎉,1,Tea| tea,10,1,0,\nTea 🎉,1,Tea,20,6,2\n"a\r\nb"'
    return write_data_folder(
        tmp_path_factory.mktemp("mixed"),
        trending_videos=[
            make_archive_row(**dict(zip(ARCHIVE_COLUMNS.split(), row)))
            for row in ARCHIVE_ROWS
        ],
        video_updates=[make_feed_update(7, "2024-01-10T00:00")],
        video_files=[{"file_path": "_d/GBvideos.csv", "file_text": csv_text}],
        category_files=CATEGORY_DOCUMENTS,
        countries=[
            {"country": code, "display_name": code, "lat": 0.0, "lon": 0.0}
            for code in ("US", "GB", "AU")
        ],
        search_requests=[
            dict(zip(("request_id", "search_text", "search_table", "country"), row))
            for row in SEARCH_REQUESTS
        ],
        people=[
            {"person_id": 1, "zipcode": zipcode}
            for zipcode in ("78727", "78727", "78727-0042", "n/a", None)
        ],
    )


@pytest.fixture(scope="module")
def scene(tmp_path_factory) -> str:
    """Write one GB video and five US videos sharing five tags. The fifth trends later and is an engagement outlier."""
    rows = [
        make_archive_row(video_id=video_id, tags="a|b|c|d|e") for video_id in "0123"
    ]
    rows.append(
        make_archive_row(
            video_id="4",
            tags="E|d|c|b|a",
            trending_date="24.12.01",
            views="200",
            likes="178",
        )
    )
    rows.append(
        make_archive_row(country="GB", video_id="g", channel_title="Other", tags="a|z")
    )
    return write_data_folder(
        tmp_path_factory.mktemp("scene"),
        trending_videos=rows,
        category_files=CATEGORY_DOCUMENTS,
    )


@pytest.mark.parametrize("name", EXPECTED_SCENARIO_RESULTS)
def test_query_matches_expected_scenario_results(spark, scene, name):
    columns, expected = EXPECTED_SCENARIO_RESULTS[name]
    assert_rows(QUERIES[name](spark, scene).select(*columns.split()), expected)


def test_pattern_search_across_all_countries_includes_country_column(spark, mixed):
    hits = QUERIES["search_categories"](
        spark, mixed, country=None, query="^s.*s$", match=MatchMode.PATTERN
    )
    assert collect_sorted_rows(hits) == [("GB", 1, "Songs", 1), ("US", 2, "Shows", 2)]


@pytest.mark.parametrize("n", [10, 15])
def test_top_tags_supports_larger_n(spark, tmp_path, n):
    tags = [f"t{i:02d}" for i in range(20)]
    data_dir = write_data_folder(
        tmp_path,
        trending_videos=[
            make_archive_row(tags="|".join(tags[:count])) for count in range(21)
        ],
    )
    expected = [(rank, tags[rank - 1], 21 - rank) for rank in range(1, n + 1)]
    assert (
        collect_sorted_rows(
            QUERIES["top_tags_by_country"](spark, data_dir, n),
            "rank",
            "tag",
            "num_tags",
        )
        == expected
    )


@pytest.mark.parametrize("name", ["category_engagement_cube", "approx_distinct_reach"])
def test_empty_archive_returns_grand_total_row(spark, tmp_path, name):
    assert collect_sorted_rows(
        QUERIES[name](spark, write_data_folder(tmp_path)),
        "level",
        "row_count",
        "videos",
    ) == [("all", 0, 0)]
