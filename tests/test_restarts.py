"""Tests for incremental and streaming jobs with late data, cross-batch duplicates and failures between commits."""

import re
import uuid
from collections import defaultdict
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from tests.support import (
    assert_rows,
    make_input_df,
    make_archive_row,
    make_feed_update,
    collect_sorted_rows,
    table,
    parse_utc,
    write_files,
)
from trendloom.jobs.refresh import EngagementTable
from trendloom.jobs.upsert import SnapshotTable
from trendloom.sources.keyed_table import KeyedTable
from trendloom.streaming.engagement import LiveEngagement
from trendloom.streaming.feed import (
    DailyTopTags,
    LatestVideoState,
    ReadingLog,
    TrendingSessions,
)
from trendloom.streaming.files import LiveTagCounts
from trendloom.streaming.job import read_parquet_stream

MONDAY, TUESDAY, WEDNESDAY = (f"2024-01-{day:02d}T00:00" for day in (8, 9, 10))


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def lookup(spark):
    return table(
        spark,
        "country string, category_id string, category string",
        [("US", "1", "Music")],
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes updates to the input directory and runs a job from its checkpoint."""

    def write_and_process(job, updates):
        updates_df = make_input_df(spark, "video_updates", updates)
        updates_df.write.parquet(str(tmp_path / "inbox" / uuid.uuid4().hex))
        job.catch_up(
            read_parquet_stream(spark, str(tmp_path / "inbox"), updates_df.schema)
        )

    return write_and_process


@contextmanager
def stop_after_commits(count: int, error=InterruptedError):
    """Inject a failure right after `count` keyed table commits and assert that the block raises `error`."""
    original_commit = KeyedTable.commit
    remaining_commits = iter(range(count - 1, -1, -1))

    def commit_and_maybe_fail(*args):
        original_commit(*args)
        if not next(remaining_commits):
            raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(error):
        patch.setattr(KeyedTable, "commit", commit_and_maybe_fail)
        yield


@contextmanager
def opened_buckets():
    """Record which buckets of each keyed table are read inside the block."""
    buckets_read = defaultdict(set)
    original_parquet = DataFrameReader.parquet

    def record_and_read(reader, *paths):
        for table_name, bucket in re.findall(
            r"/(\w+)/rows-[^/]+/?(\S*)", " ".join(paths)
        ):
            buckets_read[table_name].add(int(bucket.removeprefix("bucket=")))
        return original_parquet(reader, *paths)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameReader, "parquet", record_and_read)
        yield buckets_read


def test_reading_log_deduplicates_across_batches(spark, tmp_path, deliver):
    job = ReadingLog(spark, str(tmp_path))
    deliver(job, [make_feed_update(1, MONDAY)])
    deliver(job, [make_feed_update(1, MONDAY), make_feed_update(2, MONDAY, TUESDAY)])
    assert collect_sorted_rows(job.read(), "update_id", "is_late") == [
        (1, False),
        (2, True),
    ]


def test_late_update_merges_sessions_and_reads_only_their_bucket(
    spark, tmp_path, deliver
):
    job = TrendingSessions(spark, str(tmp_path))
    unrelated_updates = [
        make_feed_update(100 + n, MONDAY, video_id=f"other{n}") for n in range(40)
    ]
    with stop_after_commits(1, StreamingQueryException):
        deliver(
            job,
            [
                make_feed_update(1, MONDAY),
                make_feed_update(3, WEDNESDAY, views="300"),
                *unrelated_updates,
            ],
        )
    assert job.read().filter("video_id = 'v1'").count() == 2
    with opened_buckets() as buckets_read:
        deliver(job, [make_feed_update(2, TUESDAY), make_feed_update(1, MONDAY)])
    assert list(map(len, buckets_read.values())) == [1]
    assert collect_sorted_rows(job.read().filter("video_id = 'v1'")) == [
        ("US", "v1", parse_utc(MONDAY), parse_utc(WEDNESDAY), 3, 300)
    ]
    assert job.read().count() == 41


@pytest.mark.parametrize(
    "job_class, columns, expected",
    [
        (
            LatestVideoState,
            "update_id title first_fetched_at peak_views",
            [(2, "New", parse_utc(MONDAY), 500)],
        ),
        (DailyTopTags, "rank tag videos", [(1, "a", 1), (2, "b", 1), (3, "c", 1)]),
        (LiveEngagement, "title video_count", [("New", 2), ("Old", 1)]),
    ],
)
def test_job_recovers_from_failure_between_table_and_stream_commits(
    spark, tmp_path, deliver, lookup, job_class, columns, expected
):
    job = job_class(
        spark, str(tmp_path), *([lookup] if job_class is LiveEngagement else [])
    )
    newer_update = make_feed_update(2, "2024-01-08T12:00", title="New", tags="b|c")
    older_update = make_feed_update(1, MONDAY, title="Old", tags="a|b", views="500")
    with stop_after_commits(1, StreamingQueryException):
        deliver(job, [newer_update])
    deliver(job, [older_update, newer_update])
    assert collect_sorted_rows(job.read(), *columns.split()) == expected


def test_replayed_batch_does_not_double_count_files(spark, tmp_path):
    input_dir = write_files(tmp_path / "inbox", {"1/USvideos.csv": "tags\na|b\n"})
    job = LiveTagCounts(spark, str(tmp_path), input_dir)
    with stop_after_commits(1, StreamingQueryException):
        job.catch_up(job.source())
    write_files(tmp_path / "inbox", {"2/USvideos.csv": "views,tags\r\n1,A\n"})
    job.catch_up(job.source())
    assert collect_sorted_rows(job.read(), "tag", "num_tags") == [("a", 2), ("b", 1)]


def test_upsert_keeps_latest_update_rejects_invalid_keys_and_reads_one_bucket(
    spark, tmp_path
):
    snapshot_table = SnapshotTable(spark, str(tmp_path))
    archive_rows = [
        *(make_archive_row(video_id=f"v{n}") for n in range(40)),
        make_archive_row(views="150"),
        make_archive_row(video_id=None),
    ]
    snapshot_table.load_archive(make_input_df(spark, "trending_videos", archive_rows))
    with opened_buckets() as buckets_read:
        snapshot_table.apply(
            1,
            make_input_df(
                spark,
                "video_updates",
                [make_feed_update(2, TUESDAY, video_id="v2", views="7")],
            ),
        )
    assert list(map(len, buckets_read.values())) == [1]
    late_updates = [
        make_feed_update(9, MONDAY, video_id="v2"),
        make_feed_update(3, MONDAY, video_id="new"),
        make_feed_update(4, MONDAY, trending_date="?"),
    ]
    snapshot_table.apply(2, make_input_df(spark, "video_updates", late_updates))
    assert collect_sorted_rows(
        snapshot_table.read().filter("video_id IN ('v1', 'v2', 'new')"),
        "video_id",
        "views",
        "update_id",
        "action",
    ) == [
        ("new", 100, 3, "inserted"),
        ("v1", 150, None, "kept"),
        ("v2", 7, 2, "updated"),
    ]
    assert collect_sorted_rows(
        snapshot_table.rejects(), "batch", "video_id", "trending_date"
    ) == [(0, None, "24.10.01"), (2, "v1", "?")]


@pytest.mark.parametrize("commits", [1, 2])
def test_refresh_recovers_from_failure_between_commits_and_reads_only_affected_buckets(
    spark, tmp_path, lookup, commits
):
    engagement_table = EngagementTable(spark, str(tmp_path), lookup)
    engagement_table.load_archive(
        make_input_df(
            spark,
            "trending_videos",
            [make_archive_row(video_id=f"v{n}", title=f"T{n}") for n in range(40)],
        )
    )
    title_update_df = make_input_df(
        spark,
        "video_updates",
        [make_feed_update(1, MONDAY, video_id="v1", title="T2", likes="28")],
    )
    with opened_buckets() as buckets_read:
        with stop_after_commits(commits):
            engagement_table.apply(1, title_update_df)
        for _ in range(2):
            EngagementTable(spark, str(tmp_path), lookup).apply(1, title_update_df)
    assert (
        len(buckets_read["parts_by_listing"]) == 1
        and len(buckets_read["parts_by_group"]) <= 2
        and not buckets_read["engagement"]
    )
    expected = [
        ("T2", 2, 0.2),
        *((f"T{n}", 1, 0.1) for n in range(40) if n not in (1, 2)),
    ]
    assert_rows(
        engagement_table.read().select("title", "video_count", "engagement_rate"),
        expected,
    )
