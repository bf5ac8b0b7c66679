"""Detect benchmark contamination in documents using approximate string matching with a pigeonhole filter.

An item that allows k edits is split into k + 1 pieces, so any match must contain at least one piece unchanged.
An Aho-Corasick automaton finds exact hits for all pieces in a single pass over the text. The same principle applies
to groups of pieces: in any match, some group of g pieces has fewer than g edits. Hits are therefore prefiltered with
a vectorized check of their group, and only the few that pass are verified against the full item with Myers' algorithm.

Items and documents are normalized to case-folded words separated by single spaces. Documents are never shuffled.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, islice, pairwise
from math import ceil

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.llm.batches import (
    lengths_to_offsets,
    cache_per_worker,
    sliced_udf,
    expand_ranges,
    to_strings,
)
from trendloom.llm.edit_distance import (
    WORD_BITS,
    find_best_match,
    compute_lower_bounds,
    build_pattern_masks,
)
from trendloom.llm.words import CaseFoldedTexts
from trendloom.workspace import materialize

ERROR_RATE = 0.1
# Approximate characters per benchmark block sent to executors. Each block requires one pass over the documents.
BLOCK_CHARS = 4_000_000

_LEAK_FIELDS = ("item_id", "distance", "item_chars", "start", "end")
_LEAKS_TYPE = f"array<struct<{', '.join(f'{name}: bigint' for name in _LEAK_FIELDS)}>>"
_PIECES_PER_GROUP = 4
_HIT_BATCH_SIZE = 1 << 14


class ItemMatcher:
    """Fuzzy matcher for (item_id, text) items that allows up to `error_rate` edits per item character."""

    def __init__(
        self,
        items: Sequence[tuple[int | None, str | None]],
        error_rate: float = ERROR_RATE,
    ):
        normalized = CaseFoldedTexts([text or "" for _, text in items])
        joined_text = normalized.joined()
        self._ids = defaultdict(list)
        for (item_id, _), (start, end) in zip(items, pairwise(normalized.offsets)):
            if start < end:
                self._ids[joined_text[start : end - 1]].append(item_id)
        self._items = [(text, int(len(text) * error_rate)) for text in self._ids]
        self._lengths = np.array([len(text) for text in self._ids], np.int64)

        masks, postings = [], defaultdict(list)
        for item_idx, (text, max_edits) in enumerate(self._items):
            for boundaries in _split_into_piece_groups(len(text), max_edits):
                group_text = text[boundaries[0] : boundaries[-1]][:WORD_BITS]
                for start, end in pairwise(boundaries):
                    postings[text[start:end]].append(
                        (
                            item_idx,
                            end,
                            len(masks),
                            boundaries[0],
                            len(group_text),
                            len(boundaries) - 2,
                        )
                    )
                masks.append(np.array(build_pattern_masks(group_text), np.uint64))
        self._masks = np.array(masks)
        self._uses = np.array(list(chain(*postings.values())), np.int64)
        self._use_offsets = lengths_to_offsets(
            [len(entries) for entries in postings.values()]
        )
        self._pieces = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_idx, piece in enumerate(postings):
            self._pieces.add_word(piece, piece_idx)
        self._pieces.make_automaton()

    def leaks(self, texts: list[str]) -> list[list[tuple]]:
        """Return the best match per item for each text, as (item_id, distance, item_chars, start, end)."""
        normalized = CaseFoldedTexts(texts)
        joined_text = normalized.joined()
        best_matches = [{} for _ in texts]
        exact_match_keys = set()
        for pair_key, window_idx in self._candidates(
            normalized, joined_text, exact_match_keys
        ):
            row_idx, item_idx = divmod(pair_key, len(self._items))
            text, max_edits = self._items[item_idx]
            search_start = max(
                window_idx * len(text) - max_edits, normalized.offsets[row_idx]
            )
            search_end = min(
                (window_idx + 2) * len(text) + max_edits,
                normalized.offsets[row_idx + 1] - 1,
            )
            distance, start, end = find_best_match(
                text, joined_text[search_start:search_end]
            )
            if distance == 0:
                exact_match_keys.add(pair_key)
            if distance <= max_edits:
                leak = (
                    distance,
                    len(text),
                    *normalized.source_span(
                        row_idx, search_start + start, search_start + end
                    ),
                )
                for item_id in self._ids[text]:
                    best_matches[row_idx][item_id] = min(
                        leak, best_matches[row_idx].get(item_id, leak)
                    )
        return [
            [(item_id, *leak) for item_id, leak in row_matches.items()]
            for row_matches in best_matches
        ]

    def _candidates(
        self, normalized: CaseFoldedTexts, joined_text: str, exact_match_keys: set[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield (pair_key, window_idx) candidates that pass the prefilter.

        `pair_key` encodes a (row, item) pair, and `window_idx` is the item-length window of `joined_text` where the
        match would start. Pairs that the caller adds to `exact_match_keys` during iteration are skipped: hits arrive
        in text order, so a later hit cannot improve on an exact match.
        """
        hits = self._pieces.iter(joined_text) if self._items else iter(())
        while len(
            hit_batch := np.fromiter(
                chain.from_iterable(islice(hits, _HIT_BATCH_SIZE)), np.int64
            )
        ):
            hit_ends = hit_batch[::2]
            piece_indices = hit_batch[1::2]
            counts = (
                self._use_offsets[piece_indices + 1] - self._use_offsets[piece_indices]
            )
            postings = self._uses[
                expand_ranges(self._use_offsets[piece_indices], counts)
            ]
            hit_ends = np.repeat(hit_ends, counts)
            row_indices = (
                np.searchsorted(normalized.offsets, hit_ends, side="right") - 1
            )
            pair_keys = row_indices * len(self._items) + postings[:, 0]
            is_pending = ~np.isin(pair_keys, list(exact_match_keys))
            (
                item_indices,
                piece_ends,
                group_indices,
                group_starts,
                group_lengths,
                max_edits,
            ) = postings[is_pending].T
            item_starts = hit_ends[is_pending] + 1 - piece_ends

            starts = item_starts + group_starts - max_edits
            num_steps = (group_lengths + 2 * max_edits).max(initial=0)
            is_candidate = (
                compute_lower_bounds(
                    self._masks,
                    group_indices,
                    group_lengths,
                    normalized.codes,
                    starts,
                    num_steps,
                )
                <= max_edits
            )
            window_indices = item_starts // self._lengths[item_indices]
            yield from set(
                zip(
                    pair_keys[is_pending][is_candidate].tolist(),
                    window_indices[is_candidate].tolist(),
                )
            )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one (doc_id, item_id, distance, item_chars, start, end) row per benchmark item found in a document.

    An item (item_id, text) with `item_chars` normalized characters matches within floor(error_rate * item_chars)
    edits, so very short items must match exactly. `start` and `end` are the code point offsets of the best match in
    the original text; ties go to the earliest. Documents and items that are null or have no words never match.
    Duplicate items count once, duplicate documents produce duplicate rows, null ids pass through, and other
    columns are ignored.
    """
    leaks_df = None
    for search_udf in _iter_search_udfs(benchmark, error_rate, block_chars):
        block_leaks_df = docs.select(
            "doc_id", search_udf("text").alias("leaks")
        ).select("doc_id", F.inline("leaks"))
        leaks_df = (
            block_leaks_df
            if leaks_df is None
            else materialize(leaks_df).union(block_leaks_df)
        )
    return leaks_df


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop documents that `find_leaks` would match, preserving all columns."""
    for block_idx, search_udf in enumerate(
        _iter_search_udfs(benchmark, error_rate, block_chars)
    ):
        docs = (materialize(docs) if block_idx else docs).filter(
            F.size(search_udf("text")) == 0
        )
    return docs


def _iter_search_udfs(
    benchmark: DataFrame, error_rate: float, block_chars: int
) -> Iterator[Callable[[str], Column]]:
    """Yield one UDF per benchmark block, each returning the leaks found in a text column."""
    if not 0 <= error_rate < 1:
        raise ValueError(f"the error rate is at least 0 and below 1, not {error_rate}")
    items = benchmark.select("item_id", "text").filter(F.col("text") != "").distinct()
    num_blocks = ceil(
        (items.agg(F.sum(F.length("text"))).first()[0] or 1) / block_chars
    )
    for block_idx in range(num_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_idx
        ).collect()
        yield _make_search_udf(
            cache_per_worker(
                benchmark.sparkSession,
                ItemMatcher,
                list(map(tuple, block_items)),
                error_rate,
            )
        )


def _make_search_udf(get_matcher: Callable[[], ItemMatcher]) -> Callable[[str], Column]:
    arrow_type = pa.list_(pa.struct([(name, pa.int64()) for name in _LEAK_FIELDS]))
    return sliced_udf(
        lambda texts: pa.array(get_matcher().leaks(to_strings(texts)), arrow_type),
        _LEAKS_TYPE,
    )


def _split_into_piece_groups(length: int, max_edits: int) -> list[list[int]]:
    """Split an item evenly into `max_edits` + 1 pieces and return the piece boundaries by group.

    Each group either fits in a machine word or consists of a single piece.
    """
    num_pieces = max_edits + 1
    boundaries = [
        length * piece_idx // num_pieces for piece_idx in range(num_pieces + 1)
    ]
    num_groups = ceil(
        num_pieces
        / max(1, min(_PIECES_PER_GROUP, WORD_BITS // ceil(length / num_pieces)))
    )
    return [
        boundaries[
            num_pieces * i // num_groups : num_pieces * (i + 1) // num_groups + 1
        ]
        for i in range(num_groups)
    ]
