"""Tests for the topic model's shuffle cost per pass and its independence from block size."""

from tests.support import assert_rows, collect_sorted_rows, measure_shuffle_bytes
from trendloom.models import topics


def make_tagged_videos(spark, count: int):
    country_tags_expr = "transform(sequence(1, 12), n -> concat('t', id % 2, 'x', pmod(hash(id, n), 40)))"
    tags_expr = (
        f"concat_ws('|', {country_tags_expr}, concat('pair', id DIV 2 % 50)) AS tags"
    )
    columns = (
        "IF(id % 2 = 0, 'US', 'FR') AS country",
        "string(id) AS video_id",
        "'clip' AS title",
        tags_expr,
    )
    return spark.range(count).selectExpr(*columns)


def test_topics_are_independent_of_block_count(spark, monkeypatch):
    videos = make_tagged_videos(spark, 9)
    expected = collect_sorted_rows(
        topics.compute_country_topics(videos, topics=2, passes=2)
    )
    monkeypatch.setattr(topics, "BLOCK_USES", 16)
    assert_rows(topics.compute_country_topics(videos, topics=2, passes=2), expected)


def test_additional_pass_does_not_shuffle_videos(spark):
    def get_shuffle_bytes(passes: int) -> int:
        return measure_shuffle_bytes(
            spark,
            lambda: topics.compute_country_topics(
                make_tagged_videos(spark, 10_000), 2, passes
            ),
        )

    assert 0 < get_shuffle_bytes(2) - get_shuffle_bytes(1) < 100_000
