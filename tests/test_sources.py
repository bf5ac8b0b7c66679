"""Tests for readers and stores. All file contents, including the malformed ones, are synthetic."""

import csv
import io
import random
from pathlib import Path

import pytest

from tests.support import collect_sorted_rows, table, write_files
from trendloom.sources import keyed_table
from trendloom.sources.categories import parse_category_entries, read_category_files
from trendloom.sources.keyed_table import KeyedTable

FILES_SCHEMA = "file_path string, file_text string"
CHANGES_SCHEMA = "k string, v int, _deleted boolean"


def test_category_name_comes_from_first_entry_of_valid_document(spark, tmp_path):
    items = '[{"id": "1", "snippet": {"title": "A"}}, {"id": "1", "snippet": {"title": "B"}}, 7, [], {"id": "2"}, {}]'
    assert read_category_files(spark, str(tmp_path)).isEmpty()
    file_contents = {
        "US_category_id.json": f'{{"items": {items}}}',
        "GB_category_id.json": f'{{"items": {items}',
    }
    entries = parse_category_entries(
        read_category_files(spark, write_files(tmp_path, file_contents))
    )
    assert collect_sorted_rows(entries) == [("US", "1", "A", 2), ("US", "2", None, 1)]


def test_keyed_table_ignores_replays_and_preserves_rows_after_compaction_and_cleanup(
    spark, tmp_path
):
    def open_table():
        return KeyedTable(
            spark, str(tmp_path), "k string, v int", ["k"], compact_after=1
        )

    open_table().commit(
        0,
        table(
            spark, CHANGES_SCHEMA, [("a", 1, False), (None, 1, False), ("b", 1, False)]
        ),
    )
    store = open_table()
    store.commit(1, table(spark, CHANGES_SCHEMA, [("a", None, True), (None, 2, False)]))
    store.commit(1, table(spark, CHANGES_SCHEMA, [("b", 9, False)]))
    store.commit(2, table(spark, CHANGES_SCHEMA, [(None, 3, False)]))
    superseded_paths = store.superseded_paths()
    store.clean_up()
    previous_run_paths = [path for path in superseded_paths if "rows-00000000" in path]
    assert [] != store.superseded_paths() == previous_run_paths != superseded_paths
    assert collect_sorted_rows(store.read(before=2)) == [(None, 2), ("b", 1)]
    assert collect_sorted_rows(store.read()) == [(None, 3), ("b", 1)]


def test_keyed_table_bucket_count_scales_with_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 8_000)
    store = KeyedTable(spark, str(tmp_path), "k string, v int", ["k"])
    store.commit(0, spark.range(3_000).selectExpr("md5(string(id)) AS k", "id AS v"))
    fetched_rows = collect_sorted_rows(
        store.read(near=spark.sql("SELECT md5('7') AS k")), "v"
    )
    assert (7,) in fetched_rows and len(
        fetched_rows
    ) < 3_000 / keyed_table.INITIAL_BUCKETS / 2
    assert store.read().count() == 3_000


def test_key_lookup_across_all_buckets_returns_current_rows_with_few_false_positives(
    spark, tmp_path
):
    store = KeyedTable(
        spark, str(tmp_path), "k bigint, part int, v string", ["k", "part"], ["k"]
    )
    initial_df = spark.range(60_000).selectExpr(
        "nullif(id DIV 2, 0) AS k", "id % 2 AS part", "sha2(string(id), 256) AS v"
    )
    store.commit(0, initial_df)
    changes = [
        (None, 0, "new", False),
        (1, 1, None, True),
        (2, 2, "added", False),
        (500, 0, "far", False),
    ]
    store.commit(
        1, table(spark, "k bigint, part int, v string, _deleted boolean", changes)
    )
    fetched_rows = collect_sorted_rows(
        store.read(near=spark.range(100).selectExpr("int(nullif(id, 0)) AS k"))
    )
    expected = collect_sorted_rows(store.read().filter("k IS NULL OR k < 100"))
    assert len(fetched_rows) < 220 and fetched_rows[:200] == expected
