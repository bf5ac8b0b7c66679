"""Tests for the batch jobs, their restart behavior and the CLI."""

import pytest

from tests.support import (
    make_category_document,
    make_input_df,
    make_archive_row,
    collect_sorted_rows,
    table,
    write_files,
)
from trendloom import cli
from trendloom.jobs import ingest
from trendloom.jobs.ingest import IncrementalIngest, read_landing_folder
from trendloom.jobs.reload import reload_country_tags
from trendloom.jobs.validate import validate
from trendloom.sources.tables import ParquetStore


@pytest.fixture
def delivery(tmp_path) -> str:
    document = make_category_document("US", {"1": "Music"})
    videos_csv = "video_id,title,category_id,tags,views,likes,comment_count\nv1,Live!,1,a|b,100,8,2\nv2,Other,1,a,10,4,1\n"
    return write_files(
        tmp_path / "delivery",
        {"USvideos.csv": videos_csv, document["file_name"]: document["file_text"]},
    )


def test_interrupted_ingest_loads_each_file_exactly_once(
    spark, delivery, tmp_path, monkeypatch
):
    monkeypatch.setattr(ingest, "FILES_PER_LOAD", 1)
    job = IncrementalIngest(spark, delivery, str(tmp_path / "staged"))
    job.prepare()
    assert job.records().isEmpty()
    write_files(tmp_path / "delivery", {"late/GBvideos.csv": "video_id\nv3\n"})
    assert job.run()
    assert not job.run()
    assert collect_sorted_rows(job.records(), "video_id") == [("v1",), ("v2",), ("v3",)]


def test_report_prints_titles_and_tags_in_rank_order(spark, delivery, capsys):
    cli.run(spark, cli.parse_arguments(["report", delivery, "US"]))
    output = capsys.readouterr().out
    positions = [
        output.index(text)
        for text in (
            "Most engaging titles in US",
            "Other",
            "Live!",
            "Most common tags",
            "|a ",
            "|b ",
        )
    ]
    assert positions == sorted(positions)


def test_reload_overwrites_only_target_country_partition(spark, delivery, tmp_path):
    store = ParquetStore(spark, str(tmp_path / "tables"))
    existing_rows = [("US", 2020, "old", 1), ("GB", 2020, "tea", 1)]
    store.overwrite(
        "tag_count",
        table(
            spark,
            "country string, upload_year int, tag string, num_tags bigint",
            existing_rows,
        ),
    )

    def get_gb_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in (tmp_path / "tables/tag_count/country=GB").iterdir()
        }

    original_mtimes = get_gb_file_mtimes()
    assert collect_sorted_rows(reload_country_tags(store, delivery, "US")) == [
        existing_rows[1],
        ("US", None, "a", 2),
        ("US", None, "b", 1),
    ]
    assert get_gb_file_mtimes() == original_mtimes


def test_validate_casts_valid_rows_and_quarantines_invalid_rows_unchanged(
    spark, tmp_path
):
    raw_df = make_input_df(
        spark,
        "trending_videos",
        [make_archive_row(views=" 100 "), make_archive_row(views="12K")],
    )
    lookup_df = table(
        spark,
        "country string, category_id string, category string",
        [("US", "1", "Music")],
    )
    outputs = validate(raw_df, lookup_df, str(tmp_path))
    assert collect_sorted_rows(
        outputs["accepted"], "views", "trending_year", "category", "rate"
    ) == [(100.0, 2024, "Music", 0.1)]
    assert collect_sorted_rows(outputs["quarantine"]) == [
        (*row, "bad_number")
        for row in collect_sorted_rows(raw_df.filter("views = '12K'"))
    ]
