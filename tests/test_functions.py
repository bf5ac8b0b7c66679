"""Tests for the field parsers. All values, including the malformed ones, are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_input_df,
    make_archive_row,
    collect_sorted_rows,
    table,
    parse_utc,
)
from trendloom.analytics.engagement import compute_engagement_metrics
from trendloom.analytics.snapshots import parse_snapshots
from trendloom.analytics.tags import explode_tags
from trendloom.functions.parsing import parse_day, parse_number, parse_upload_time
from trendloom.functions.tags import TagStyle
from trendloom.functions.text import ascii_key, script_of

CASES = {
    parse_number: {" 12 ": 12.0, "-1": -1.0, "1.23E+05": 123000.0}
    | dict.fromkeys(["1,204", "12K", "12d", "NaN", "\t12", "", None]),
    parse_day: {
        "23.14.11": date(2023, 11, 14),
        " 24.5.1 00:00": date(2024, 1, 5),
        "99.01.02": date(1999, 2, 1),
    }
    | dict.fromkeys(["24.32.01", "23.29.02", "24.01.011", "2024-01-05", "", None]),
    parse_upload_time: {
        "2024-01-01T03:00:00+09:00": parse_utc("2023-12-31T18:00"),
        " 2024-01-02 ": parse_utc("2024-01-02"),
    }
    | dict.fromkeys(["2023-02-30T00:00:00Z", "13/11/2023 17:13", "2024", None]),
    ascii_key: {
        "Live  Session!": "livesession",
        "Café 2": "caf2",
        "концерт": "",
        None: "",
    },
    script_of: {
        "1 мир": "cyrillic",
        "東京": "japanese",
        "λ": "other",
        "2024": "no_letter",
    },
}


@pytest.mark.parametrize("reader", CASES, ids=lambda reader: reader.__name__)
def test_field_parser_returns_expected_values(spark, reader):
    input_df = table(spark, "text string", [(text,) for text in CASES[reader]])
    assert (
        dict(collect_sorted_rows(input_df.withColumn("read", reader(F.col("text")))))
        == CASES[reader]
    )


@pytest.mark.parametrize(
    ("style", "expected"),
    [
        (TagStyle.RAW, [" fun ", "Fun", "a b"]),
        (TagStyle.FOLDED, ["a b", "fun", "fun", "none"]),
        (TagStyle.CLEAN, ["a b", "fun", "fun"]),
    ],
)
def test_tag_styles(spark, style, expected):
    tags_df = table(
        spark, "tags string", [('Fun|" fun "||"a\r\nb"',), ("[none]",), ("",), (None,)]
    )
    assert [
        tag for (tag,) in collect_sorted_rows(explode_tags(tags_df, style))
    ] == expected


def test_avg_views_uses_requested_precision(spark):
    snapshots = parse_snapshots(
        make_input_df(spark, "trending_videos", [make_archive_row(views="149376127")])
    ).withColumn("category", F.lit("c"))
    assert collect_sorted_rows(compute_engagement_metrics(snapshots), "avg_views") == [
        (149376128,)
    ]
    assert collect_sorted_rows(
        compute_engagement_metrics(snapshots, "double"), "avg_views"
    ) == [(149376127,)]
