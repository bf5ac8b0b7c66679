"""Tests for the token store, verified against the tokenizers and zstandard libraries."""

import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.support import (
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows
from trendloom.llm import queries
from trendloom.llm.seekable import FrameReader, FrameWriter
from trendloom.llm.tables import get_tokenizer_path
from trendloom.llm.token_store import TokenizerSpec, read_token_store, write_token_store


def encode_with_library(tokenizer_name, rows, end_id):
    """Tokenize each full text and yield (doc_id, start, n_tokens, ids) in input order."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    start = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        yield doc_id, start, len(ids), ids
        start += len(ids)


def make_seekable_file(frames):
    sink = pa.BufferOutputStream()
    writer = FrameWriter(sink)
    for frame in frames:
        writer.add(frame)
    writer.finish(b"note")
    return sink.getvalue().to_pybytes()


def test_seekable_file_is_valid_zstandard_and_supports_random_access():
    frames = [b"first" * 50, b"", b"third", b"fourth"]
    data = make_seekable_file(frames)
    assert zstandard.ZstdDecompressor().stream_reader(
        data, read_across_frames=True
    ).read() == b"".join(frames)
    reader = FrameReader(pa.BufferReader(data))
    assert reader.note == b"note" and list(reader.read(np.array([0, 1, 3]))) == [
        frames[0],
        b"",
        b"fourth",
    ]


@pytest.mark.parametrize(
    "good, bad",
    [(b"third", b"thirt"), (b"note", b"nota"), (b"\x92\x8f", b""), (b"third", b"")],
)
def test_detects_corrupt_file(good, bad):
    # The file is corrupted on purpose.
    with pytest.raises(ValueError):
        list(
            FrameReader(
                pa.BufferReader(make_seekable_file([b"third"]).replace(good, bad))
            ).read(np.array([0]))
        )


def test_round_trips_sample_and_edge_case_documents(spark, data_root, tmp_path):
    edge_cases = [
        None,
        "",
        " \n",
        "It'S\x0b ΟΔΟΣ ́é\xa0x\x1cİ 12",
        "a<|endoftext|>b",
        "x" * 3_000,
        generate_text(0, 100_000),
    ]
    rows = [
        *enumerate(edge_cases, start=-20),
        *sorted(read_sample_rows(data_root / "sf0.001", "documents", "doc_id", "text")),
    ]
    actual = queries.token_store_round_trip(
        spark, write_corpus(tmp_path, documents=rows[::-1])
    )
    assert collect_sorted_rows(actual) == [
        (*index_entry, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for *index_entry, ids in encode_with_library(
            queries.WORD_TOKENIZER_FILE, rows, 1
        )
    ]


def test_lookup_reads_only_requested_frames(spark, tmp_path):
    rows = [
        (0, "a"),
        (0, "a"),
        (0, "b"),
        *((doc_id, generate_text(doc_id, 30)) for doc_id in range(1, 30)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, "no id"), *rows[::-1]]),
        "start",
        "file",
        "n_tokens",
    )
    tokenizer = TokenizerSpec(get_tokenizer_path("byte_bpe_50k.json"), end_id=70_000)
    shards = collect_sorted_rows(
        write_token_store(docs, str(tmp_path), tokenizer, shard_tokens=500),
        "start",
        "file",
    )
    expected = list(encode_with_library("byte_bpe_50k.json", rows, 70_000))
    assert len(shards) > 2
    (tmp_path / "tokens-of-a-lost-task.zst").write_bytes(b"made-up debris")
    assert collect_sorted_rows(read_token_store(spark, str(tmp_path))) == expected

    # The first frame of the first shard and the whole last shard are corrupted on purpose.
    first_shard = tmp_path / shards[0][1]
    first_shard.write_bytes(bytes(12) + first_shard.read_bytes()[12:])
    (tmp_path / shards[-1][1]).write_bytes(b"")
    assert collect_sorted_rows(read_token_store(spark, str(tmp_path), [3, 1, 99])) == [
        expected[3],
        expected[5],
    ]
    with pytest.raises(PythonException, match="frame 0 is damaged"):
        read_token_store(spark, str(tmp_path), [0]).collect()
    with pytest.raises(FileExistsError):
        write_token_store(docs, str(tmp_path), tokenizer)


def test_empty_corpus_produces_empty_store(spark, tmp_path):
    assert (
        collect_sorted_rows(
            queries.token_store_round_trip(spark, write_corpus(tmp_path))
        )
        == []
    )
