"""Pre-tokenize text with a tokenizer's split pattern.

The `regex` module uses a newer Unicode version than the tokenizer libraries, which treat recently added letters and
digits as unassigned. These characters are masked before matching so that token ids agree across implementations.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import regex
import tokenizers

# Standard byte-level BPE split pattern: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CODE_POINTS = sys.maxunicode + 1
_NONCHARACTER = 0xFFFF


class Splitter:
    """Applies a split pattern using the same Unicode character classes as the tokenizer libraries."""

    def __init__(self, pattern: str = SPLIT_PATTERN):
        self._pattern = regex.compile(pattern)
        self._too_new = _too_new()

    def pieces(self, texts: Iterable[str]) -> Iterator[list[str]]:
        """Yield the list of pattern matches for each text."""
        is_unsupported = np.zeros(_CODE_POINTS, bool)
        is_unsupported[self._too_new] = True
        for text in texts:
            code_points = _to_code_points("" if text.isascii() else text)
            if (mask := is_unsupported.take(code_points)).any():
                masked_text = (
                    np.where(mask, _NONCHARACTER, code_points)
                    .astype("<u4")
                    .tobytes()
                    .decode("utf-32-le")
                )
                yield [
                    text[match.start() : match.end()]
                    for match in self._pattern.finditer(masked_text)
                ]
            else:
                yield self._pattern.findall(text, concurrent=False)


@cache
def _too_new() -> np.ndarray:
    """Return the code points that are assigned in the `regex` module but unassigned in `tokenizers`."""
    characters = (
        np.arange(_CODE_POINTS, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", errors="ignore")
    )
    drop_assigned = tokenizers.normalizers.Replace(tokenizers.Regex(r"\P{Cn}+"), "")
    return _to_code_points(
        drop_assigned.normalize_str(regex.sub(r"[\p{Cn}\p{Co}]+", "", characters))
    )


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
