"""Word splitting and encoding for tokenizers that drop whitespace and treat each run of letters as one pre-token.

For short words, the tokenizers library spends most of its time on normalization, pre-tokenization and building the
result rather than in the model. Each letter's normalized form is therefore precomputed, and words made up of these
letters are passed directly to the model. All other words fall back to the full tokenizer pipeline.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from trendloom.llm.batches import (
    to_utf8_bytes,
    list_array,
    lengths_to_offsets,
    packed_array,
)

# Covers one- and two-byte UTF-8 characters: Latin, Greek, Cyrillic, Arabic and more. Unlike Hangul, these letters
# never compose with one another during Unicode normalization.
_CODE_POINTS = 0x800
# Byte classes used to detect word boundaries. A lead byte is the first byte of a two-byte character.
_LETTER, _SIGN, _BLANK, _LEAD = 1, 2, 4, 8
_WHITESPACE_TO_SPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)


class LetterRunSplitter:
    """Splits texts into words whose concatenated token ids equal those of the full text."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spellings = _spellings(tokenizer)
        self._letters = frozenset(map(chr, self._spellings))
        self._is_letter = np.isin(np.arange(_CODE_POINTS), list(self._spellings))
        no_split_chars = "'" + "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._byte_kinds = np.zeros(256, np.uint8)
        self._byte_kinds[np.flatnonzero(self._is_letter[:0x80])] = _LETTER
        self._byte_kinds[
            [ord(char) for char in string.punctuation if char not in no_split_chars]
        ] = _SIGN
        self._byte_kinds[ord(" ")] = _BLANK
        self._byte_kinds[0xC0:0xE0] = _LEAD

    def words(self, texts: pa.Array) -> pa.ListArray:
        """Split before whitespace and between letters and ASCII punctuation, so "end." and "end," both yield "end".

        Apostrophes and punctuation used in special tokens stay attached to adjacent letters. Texts must be non-null,
        valid UTF-8.
        """
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        buffer = bytearray().join(to_utf8_bytes(texts)).translate(_WHITESPACE_TO_SPACE)
        data = np.frombuffer(buffer, np.uint8)
        byte_classes = np.frombuffer(buffer.translate(self._byte_kinds), np.uint8)
        lead_offsets = np.flatnonzero(byte_classes == _LEAD)
        letter_offsets = lead_offsets[
            self._is_letter[
                (data[lead_offsets].astype(np.int32) & 0x1F) << 6
                | data[lead_offsets + 1] & 0x3F
            ]
        ]
        byte_classes[letter_offsets] = byte_classes[letter_offsets + 1] = _LETTER
        is_boundary = np.append(byte_classes == _BLANK, True)
        is_boundary[1:-1] |= (byte_classes[:-1] | byte_classes[1:]) == (_LETTER | _SIGN)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return list_array(
            packed_array(data, word_offsets).view(pa.string()),
            np.searchsorted(word_offsets, text_offsets),
        )

    def ids(self, word: str) -> list[int]:
        """Return the token ids for a word produced by `words`."""
        word = word.lstrip(" ")
        if word and self._letters.issuperset(word):
            return [
                token.id
                for token in self._model.tokenize(word.translate(self._spellings))
            ]
        return self._tokenizer.encode_batch_fast([word], add_special_tokens=False)[
            0
        ].ids


def _spellings(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter's code point to the form the model receives, excluding letters that would split a run."""
    letters = filter(str.isalpha, map(chr, range(_CODE_POINTS)))
    no_split_letters = (
        letter for letter in letters if len(_pieces(tokenizer, f"a{letter}a")) == 1
    )
    return {
        ord(letter): "".join(_pieces(tokenizer, letter)) for letter in no_split_letters
    }


def _pieces(tokenizer: Tokenizer, text: str) -> list[str]:
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
