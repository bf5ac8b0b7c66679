"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import base64
import hashlib
import random
import struct
from itertools import pairwise, product
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows, table
from trendloom.llm import bpe, queries
from trendloom.llm.tables import get_tokenizer_path

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_byte_vocabulary()


@pytest.fixture(scope="module")
def library():
    lines = (
        Path(get_tokenizer_path(queries.BYTE_VOCABULARY_FILE)).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_texts(vocabulary, texts):
    ids, offsets = vocabulary.encode(texts)
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def test_merges_leftmost_pair_on_ties_and_looks_up_whole_tokens():
    custom_vocab = bpe.Vocabulary(
        BYTE_RANKS | {b"aa": 256, b"ab": 257, b"aaab": 258, b"xyz": 259}
    )
    assert encode_texts(custom_vocab, ["aaa", "aaab", "aab", "xyz", "xyzz"]) == [
        [256, 97],
        [258],
        [256, 98],
        [259],
        [*b"xyzz"],
    ]
    with pytest.raises(ValueError, match="every byte"):
        bpe.Vocabulary({b"a": 0})


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.text() | st.text("the sn'll \n\t\x1c\x85\xa0　1é中😀."), min_size=1))
def test_encoding_matches_tiktoken_for_arbitrary_text(vocabulary, library, texts):
    assert encode_texts(vocabulary, texts) == [
        library.encode_ordinary(text) for text in texts
    ]


def test_pretokenization_matches_tiktoken_for_each_character():
    # "x" and "1" merge with any following byte in the same piece, so the IDs reveal each character's class.
    ranks = BYTE_RANKS | {
        bytes(pair): 256 + rank for rank, pair in enumerate(product(b"x1", range(256)))
    }
    reference = tiktoken.Encoding(
        "classes", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    text = "".join(
        f"x{char}1{char}"
        for char in map(chr, [*range(0xD800), *range(0xE000, 0x40000)])
    )
    assert encode_texts(bpe.Vocabulary(ranks), [text]) == [
        reference.encode_ordinary(text)
    ]


def test_encodes_pieces_below_and_above_max_matrix_width(vocabulary, library):
    rng = random.Random(1)
    sizes = (
        bpe.MAX_MATRIX_WIDTH - 1,
        bpe.MAX_MATRIX_WIDTH,
        bpe.MAX_MATRIX_WIDTH + 1,
        20_000,
    )
    texts = [
        "".join(rng.choices(alphabet, k=size))
        for size in sizes
        for alphabet in ("a", " ", "etaoin", "中文é")
    ]
    assert encode_texts(vocabulary, texts) == [
        library.encode_ordinary(text) for text in texts
    ]


def test_round_trips_sample_and_edge_case_documents(
    spark, data_root, tmp_path, library
):
    rows = read_sample_rows(data_root / "sf0.001", "documents", "doc_id", "text")
    rows += [
        (-1, None),
        (-2, ""),
        (-3, "<|endoftext|>"),
        (-3, "<|endoftext|>"),
        (-4, generate_text(0, 300_000)),
    ]

    def build_expected_row(doc_id, text):
        ids = library.encode_ordinary(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        return doc_id, len(ids), *digests

    result_df = queries.bpe_round_trip(spark, write_corpus(tmp_path, documents=rows))
    assert collect_sorted_rows(result_df) == sorted(
        build_expected_row(doc_id, text or "") for doc_id, text in rows
    )


def test_encode_and_decode_preserve_other_columns(spark, vocabulary, library):
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, "Grüße, 世界"), (2, None)]), "ids"
    )
    encoded_df = docs.withColumn("tokens", bpe.encode("text", vocabulary))
    decoded_df = encoded_df.withColumn(
        "text", bpe.decode("tokens", vocabulary).cast("string")
    )
    assert collect_sorted_rows(decoded_df) == [
        (None, "Grüße, 世界", "extra", library.encode_ordinary("Grüße, 世界")),
        (2, "", "extra", []),
    ]
    packed_ids = bpe.encode("text", vocabulary, packed=True)
    assert collect_sorted_rows(docs.select(bpe.decode(packed_ids, vocabulary))) == [
        (b"",),
        ("Grüße, 世界".encode(),),
    ]
    assert (
        collect_sorted_rows(
            make_documents_df(spark, []).select(bpe.encode("text", vocabulary))
        )
        == []
    )


def test_unknown_ids_decode_to_null(spark):
    ids_df = table(
        spark,
        "n int, ids array<int>",
        [(0, [97]), (1, None), (2, [97, None]), (3, [256]), (4, [-5])],
    )
    decoded_df = ids_df.select(
        "n", bpe.decode(F.col("ids"), bpe.Vocabulary(BYTE_RANKS))
    )
    assert collect_sorted_rows(decoded_df) == [
        (0, b"a"),
        (1, b""),
        (2, None),
        (3, None),
        (4, None),
    ]
