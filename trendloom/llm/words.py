"""Text normalization and tokenization for comparisons that ignore case, punctuation and whitespace."""

import unicodedata

import numpy as np

from trendloom.llm.batches import lengths_to_offsets

SPACE = ord(" ")
# Truncating words to five characters gives a language-agnostic stemmer.
STEM_LETTERS = 5

# Word characters are letters, marks and digits. Higher code points are clipped to the last entry, an ideograph.
_IS_WORD_CHAR = np.array(
    [unicodedata.category(chr(code_point))[0] in "LMN" for code_point in range(0x20001)]
)
# Unicode blocks of scripts written without spaces between words: Thai and Lao, Myanmar, Khmer, kana and ideographs.
_UNSPACED_BLOCKS = np.r_[
    0xE00:0xF00, 0x1000:0x10A0, 0x1780:0x1800, 0x3040:0x3100, 0x3400:0xA000, 0x20000
]
_IS_UNSPACED_CHAR = np.isin(np.arange(len(_IS_WORD_CHAR)), _UNSPACED_BLOCKS)
# The 64-bit golden ratio constant, an odd multiplier with good bit dispersion.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class CaseFoldedTexts:
    """A batch of case-folded texts stored as a flat array of code points, with one space after each word.

    Text i is codes[offsets[i]:offsets[i + 1]].
    """

    def __init__(self, texts: list[str]):
        self._texts = texts
        folded_texts = [f"{text.casefold()} " for text in texts]
        codes = np.frombuffer("".join(folded_texts).encode("utf-32-le"), "<u4")
        is_word_char = _IS_WORD_CHAR.take(codes, mode="clip")
        keep_mask = is_word_char.copy()
        keep_mask[1:] |= is_word_char[:-1]
        self._places = np.flatnonzero(keep_mask)
        self._bases = lengths_to_offsets([len(text) for text in folded_texts])
        self.codes = np.where(is_word_char, codes, SPACE).astype("<u4", copy=False)[
            keep_mask
        ]
        self.offsets = np.searchsorted(self._places, self._bases)

    def joined(self) -> str:
        """Decode the code points into a single string."""
        return self.codes.tobytes().decode("utf-32-le")

    def source_span(self, row: int, start: int, end: int) -> tuple[int, int]:
        """Map the non-empty slice codes[start:end] back to its code point span in the original text at `row`."""
        text = self._texts[row]
        span = self._places[[start, end - 1]] - self._bases[row]
        if self._bases[row + 1] - self._bases[row] > len(text) + 1:
            span = np.searchsorted(
                np.cumsum([len(char.casefold()) for char in text]), span, side="right"
            )
        return int(span[0]), min(int(span[1]) + 1, len(text))

    def word_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return one row of 64-bit (stem, word) hashes per word, and the row offsets of the texts.

        In scripts without spaces, each character is a stem and its word is the bigram formed with the next character.
        """
        unspaced_indices = np.flatnonzero(
            _IS_UNSPACED_CHAR.take(self.codes, mode="clip")
        )
        splits = np.union1d(unspaced_indices, unspaced_indices + 1)
        splits = splits[
            (self.codes[splits - 1] != SPACE) & (self.codes[splits] != SPACE)
        ]
        codes = np.insert(self.codes, splits, SPACE)
        offsets = self.offsets + np.searchsorted(splits, self.offsets)

        word_offsets = np.concatenate([[0], np.flatnonzero(codes == SPACE) + 1])
        starts = word_offsets[:-1]
        lengths = np.diff(word_offsets)
        powers = np.cumprod(np.full(lengths.max(initial=0), _HASH_MULTIPLIER))
        char_positions = np.arange(len(codes)) - np.repeat(starts, lengths)
        weighted_codes = codes * powers[char_positions]
        # Invert the bits so that a short word and its stem hash differently.
        stem_hashes = ~np.add.reduceat(
            weighted_codes * (char_positions < STEM_LETTERS), starts
        )
        word_hashes = np.add.reduceat(weighted_codes, starts)
        word_hashes[_IS_UNSPACED_CHAR.take(codes[starts], mode="clip")] += self.codes[
            unspaced_indices + 1
        ]
        return mix_uint64(
            np.stack([stem_hashes, word_hashes], axis=1)
        ), np.searchsorted(word_offsets, offsets)


def mix_uint64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values so that similar inputs give dissimilar outputs."""
    values = (values ^ (values >> 32)) * _HASH_MULTIPLIER
    return values ^ (values >> 29)
