"""Bit-parallel computation of the minimum edit distance between a pattern and any substring of a text.

See Myers, "A fast bit-vector algorithm for approximate string matching based on dynamic programming", 1999.
Bit i of `vp` or `vn` marks a vertical delta of +1 or -1 between row i of the current column and the row above.
`hp` and `hn` likewise mark horizontal deltas from the previous column.
"""

from collections import defaultdict

import numpy as np

WORD_BITS = 64
# The vectorized search hashes characters into this many classes. Collisions can lower a distance but never raise it.
LETTER_CLASSES = 64


def find_best_match(pattern: str, text: str) -> tuple[int, int, int]:
    """Return (distance, start, end) of the closest substring. Ties go to the earliest end, then the shortest match."""
    if (start := text.find(pattern)) >= 0:
        return 0, start, start + len(pattern)
    distance, end = _find_best_end(pattern, text)
    _, length = _find_best_end(
        pattern[::-1], text[max(0, end - len(pattern) - distance) : end][::-1]
    )
    return distance, end - length, end


def build_pattern_masks(pattern: str) -> list[int]:
    """Return one bitmask per character class, marking its positions in the pattern."""
    masks = [0] * LETTER_CLASSES
    for position, char in enumerate(pattern):
        masks[ord(char) % LETTER_CLASSES] |= 1 << position
    return masks


def compute_lower_bounds(
    masks: np.ndarray,
    pattern_indices: np.ndarray,
    lengths: np.ndarray,
    codes: np.ndarray,
    starts: np.ndarray,
    num_steps: int,
) -> np.ndarray:
    """Compute edit distance lower bounds for a batch of patterns, each within codes[start:start + num_steps].

    `pattern_indices` selects rows of `masks`, which come from `build_pattern_masks`. `lengths` holds the pattern
    lengths, which must not exceed 64 characters.
    """
    all_ones = ~np.uint64(0)
    last_row_bit = np.uint64(1) << (lengths - 1).astype(np.uint64)
    vp = np.full(len(starts), all_ones)
    vn = np.zeros(len(starts), np.uint64)
    distances = lengths.copy()
    min_distances = lengths.copy()
    for step in range(num_steps):
        match_mask = masks[
            pattern_indices, codes.take(starts + step, mode="clip") % LETTER_CLASSES
        ]
        vp, vn, hp, hn = _advance_column(match_mask, vp, vn, all_ones)
        distances += (hp & last_row_bit) != 0
        distances -= (hn & last_row_bit) != 0
        np.minimum(min_distances, distances, out=min_distances)
    return min_distances


def _find_best_end(pattern: str, text: str) -> tuple[int, int]:
    masks = defaultdict(int)
    for position, char in enumerate(pattern):
        masks[char] |= 1 << position
    all_ones = (1 << len(pattern)) - 1
    last_row_bit = 1 << (len(pattern) - 1)
    vp, vn, distance = all_ones, 0, len(pattern)
    best = distance, 0
    for end, char in enumerate(text, start=1):
        vp, vn, hp, hn = _advance_column(masks[char], vp, vn, all_ones)
        distance += bool(hp & last_row_bit) - bool(hn & last_row_bit)
        if distance < best[0]:
            best = distance, end
    return best


def _advance_column(match_mask, vp, vn, all_ones):
    """Advance by one character and return (vp, vn, hp, hn). Accepts arbitrary-width ints or arrays."""
    diag_zero = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
    hp = vn | (all_ones ^ (diag_zero | vp))
    hn = vp & diag_zero
    return (
        (hn << 1 | all_ones ^ (diag_zero | hp << 1)) & all_ones,
        hp << 1 & diag_zero & all_ones,
        hp,
        hn,
    )
