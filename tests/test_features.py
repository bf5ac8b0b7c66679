"""Tests for extracting video terms as model features."""

import re

from tests.support import collect_sorted_rows, table
from trendloom.models.features import extract_video_terms


def test_terms_are_deduplicated_and_labelled_without_being_shuffled(spark, capsys):
    rows = [
        ("v1", "A b", "b|c"),
        ("v1", "a", None),
        ("v2", None, "d"),
        ("v3", "e", None),
        (None, "f", "g"),
    ]
    snapshots = table(spark, "video_id string, title string, tags string", rows)
    videos = table(spark, "video_id string, label string", [("v1", "x"), ("v2", None)])
    labelled_terms = extract_video_terms(snapshots, "title", "tags", videos=videos)
    for terms in (extract_video_terms(snapshots, "title", "tags"), labelled_terms):
        terms.explain()
        assert not re.search("Exchange.*term#", capsys.readouterr().out)
    assert collect_sorted_rows(labelled_terms) == [
        ("v1", "x", "a"),
        ("v1", "x", "b"),
        ("v1", "x", "c"),
        ("v2", None, "d"),
    ]
