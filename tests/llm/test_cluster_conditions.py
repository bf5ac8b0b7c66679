"""Tests for corpus operators under cluster conditions: join inputs too large to broadcast, and mid-task failures.

The texts, URLs and chat turns are synthetic.
"""

import json
from datetime import UTC, datetime

import pytest
from pyspark import TaskContext

from tests.llm.support import make_documents_df, generate_text
from tests.support import collect_sorted_rows, table
from trendloom.llm import queries, token_store, warc
from trendloom.llm.chat import format_records
from trendloom.llm.tables import get_tokenizer_path
from trendloom.llm.url_filter import classify_urls, mine_url_rules


@pytest.fixture
def same_without_broadcasts(request):
    """Provide a helper that asserts results match with and without broadcast joins, then returns the rows."""

    def assert_same_rows(build_df):
        expected = collect_sorted_rows(build_df())
        request.getfixturevalue("nothing_is_small")
        assert collect_sorted_rows(build_df()) == expected
        return expected

    return assert_same_rows


def fail_first_attempt(write_fn):
    """Wrap a writer so each task's first attempt fails after writing one file and yielding its result."""

    def failing_write(batches, **kwargs):
        for result in write_fn(batches, **kwargs):
            yield result
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("this attempt is lost")

    return failing_write


@pytest.mark.parametrize(
    "query", [queries.simhash_groups, queries.secret_report, queries.warc_round_trip]
)
def test_query_results_match_without_broadcast(
    spark, data_root, same_without_broadcasts, query
):
    assert same_without_broadcasts(lambda: query(spark, str(data_root / "sf0.001")))


def test_url_rules_handle_skewed_hosts_without_broadcast(
    spark, same_without_broadcasts
):
    urls = [
        f"https://{['hot', 'calm'][n % 2]}.example/{['win', 'read', 'see'][n % 3]}/{n}"
        for n in range(300)
    ]
    pages_df = table(spark, "page_id bigint, url string", enumerate(urls)).selectExpr(
        "*", "page_id % 6 = 0 AS blocked"
    )
    verdicts = same_without_broadcasts(
        lambda: classify_urls(pages_df, mine_url_rules(pages_df), {}).select(
            "page_id", "verdict"
        )
    )
    assert [page_id for page_id, verdict in verdicts if verdict == "block"] == list(
        range(0, 300, 6)
    )


def test_splits_long_conversations_without_broadcast(spark, same_without_broadcasts):
    rows = [
        (
            [None, -1, n][n % 3],
            n,
            json.dumps({"role": "user", "text": generate_text(n, 3)}),
        )
        for n in range(60)
    ]
    records_df = table(spark, "conv_id bigint, position bigint, record string", rows)
    parts = same_without_broadcasts(lambda: format_records(records_df, part_turns=8))
    assert [part[:3] for part in parts[:7]] == [
        *((conv_id, n, 3) for conv_id in (None, -1) for n in range(3)),
        (2, 0, 1),
    ]


def test_token_store_contains_each_document_once_after_task_retries(
    spark, tmp_path, monkeypatch
):
    docs = make_documents_df(
        spark, [(doc_id, generate_text(doc_id, 50)) for doc_id in range(120)]
    )
    tokenizer = token_store.TokenizerSpec(
        get_tokenizer_path(queries.WORD_TOKENIZER_FILE), queries.END_OF_DOCUMENT_ID
    )

    def write_and_read(store_dir):
        num_shards = token_store.write_token_store(
            docs, str(store_dir), tokenizer, shard_tokens=500
        ).count()
        return (
            collect_sorted_rows(token_store.read_token_store(spark, str(store_dir))),
            len(list(store_dir.glob("*.zst"))) - num_shards,
        )

    expected, _ = write_and_read(tmp_path / "calm")
    monkeypatch.setattr(
        token_store, "_write_shards", fail_first_attempt(token_store._write_shards)
    )
    actual, num_orphan_files = write_and_read(tmp_path / "rough")
    assert actual == expected and len(actual) == 120 and num_orphan_files > 0


def test_archives_contain_each_page_once_after_task_retries(
    spark, tmp_path, monkeypatch
):
    rows = [
        (page_id, f"https://site.example/{page_id}", generate_text(page_id, 200))
        for page_id in range(60)
    ]
    pages_df = table(spark, "page_id bigint, url string, html string", rows)
    monkeypatch.setattr(warc, "_write_files", fail_first_attempt(warc._write_files))
    archives_df = warc.write_archives(
        warc.pages_to_chunks(pages_df, datetime.now(UTC)),
        str(tmp_path),
        archive_bytes=2_000,
    )
    actual = collect_sorted_rows(
        warc.read_archives(archives_df), "page_id", "url", "chunk"
    )
    assert actual == [(page_id, url, html.encode()) for page_id, url, html in rows]
    assert len(list(tmp_path.glob("*.warc.gz"))) > archives_df.count()
