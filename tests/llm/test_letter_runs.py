"""Tests for letter-run encoding against full-text encoding by the tokenizers library. All texts are synthetic."""

import random
import string
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import WORDS, generate_text
from trendloom.llm import token_store
from trendloom.llm.queries import END_OF_DOCUMENT_ID, WORD_TOKENIZER_FILE
from trendloom.llm.tables import get_tokenizer_path


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER_FILE))


def make_encoder(letter_runs=True):
    tokenizer_json = Path(get_tokenizer_path(WORD_TOKENIZER_FILE)).read_text(
        encoding="utf-8"
    )
    return token_store._Encoder(
        tokenizer_json, END_OF_DOCUMENT_ID, by_word=True, letter_runs=letter_runs
    )


def assert_ids_match_library(library, encoder, texts):
    for text, frame in zip(texts, encoder.frames(pa.array(texts)), strict=True):
        expected = [
            *library.encode(text, add_special_tokens=False).ids,
            END_OF_DOCUMENT_ID,
        ]
        assert np.frombuffer(frame, encoder.id_type).tolist() == expected, ascii(text)


def test_tokenizes_each_word_once_regardless_of_adjacent_punctuation(
    library, monkeypatch
):
    tokenizer_spy = Mock(wraps=library, model=Mock(wraps=library.model))
    monkeypatch.setattr(
        token_store, "Tokenizer", Mock(from_str=lambda _: tokenizer_spy)
    )
    encoder = make_encoder()
    for template in (" {}", " {}.", "\n{},", " {}!"):
        assert_ids_match_library(
            library, encoder, ["".join(map(template.format, WORDS))]
        )
    assert tokenizer_spy.model.tokenize.call_count == len(WORDS)
    assert [
        text
        for call in tokenizer_spy.encode_batch_fast.call_args_list
        for text in call.args[0]
    ] == [".", ",", "!"]


def test_ids_match_library_for_common_unicode_scripts(library):
    texts = [
        "{0} {0}{0} A{0}b {0}. ({0}) {0}'s '{0} {0}\u0301, ={0}".format(chr(code_point))
        for code_point in range(0x2100)
    ]
    assert_ids_match_library(library, make_encoder(), texts)


def test_does_not_split_contractions_or_special_tokens(library):
    words = [
        "it's",
        "WE'LL",
        "'re",
        "l'été",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "a<|startoftext|>b",
    ]
    texts = [
        f"{punct}{word}{punct}x{punct}{word}"
        for word, punct in product(words, string.punctuation)
    ]
    assert_ids_match_library(library, make_encoder(), texts)


@pytest.mark.parametrize("letter_runs", [True, False])
def test_mixed_text_ids_match_library_after_cache_eviction(
    library, monkeypatch, letter_runs
):
    monkeypatch.setattr(token_store, "REMEMBERED_BYTES", 50_000)
    fragments = [
        *"aEsté.,'=<|_-7ßİΣςЖ\u0628\u0663中😀 \t\n\x00\x1c\x85\xa0\u0301\u0338\u0654\u1100\u1161"
    ]
    fragments += ["ll", "<|endoftext|>"]
    encoder = make_encoder(letter_runs)
    rng = random.Random(0)
    for _ in range(10):
        assert_ids_match_library(
            library,
            encoder,
            ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(500)],
        )
    for texts in ([""], ["", " ", ""], ["é"], ["x" * 3_000, generate_text(0, 5_000)]):
        assert_ids_match_library(library, encoder, texts)
