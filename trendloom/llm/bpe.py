"""Byte-level BPE encoding and decoding as map-only transformations.

Each task pre-tokenizes its texts and packs the distinct pieces into padded matrices, one per length bucket. In each
iteration, every row merges its leftmost lowest-rank pair, the matrix shrinks by one column, and finished rows are
removed. Pair ranks come from a vectorized lookup in an open-addressing hash table.
"""

import base64
import heapq
from collections import defaultdict
from collections.abc import Mapping
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from trendloom.llm.batches import (
    list_array,
    lengths_to_offsets,
    packed_array,
    sliced_udf,
    expand_ranges,
    to_strings,
)
from trendloom.llm.splitting import SPLIT_PATTERN, Splitter

# Matrix merging is quadratic in row length. The rare longer pieces use an equivalent heap-based algorithm.
MAX_MATRIX_WIDTH = 1_024

_PADDING = -1
_NO_RANK = np.iinfo(np.int32).max
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Each distinct piece is encoded once per slice, so larger slices reduce duplicate work.
_ENCODE_SLICE_BYTES = 4 << 20


class PairRankTable:
    """A linear-probing hash table that maps a pair of token IDs to the rank of the merged token."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray):
        self._bits = (4 * len(ranks) + 1).bit_length()
        self._keys = np.zeros(1 << self._bits, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_RANK, np.int32)
        keys, slots = self._address(left, right)
        while len(keys):
            is_free = self._ranks[slots] == _NO_RANK
            self._keys[slots[is_free]] = keys[is_free]
            inserted = is_free & (self._keys[slots] == keys)
            self._ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = self._next(slots[~inserted])

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or `_NO_RANK` if it cannot be merged."""
        keys, slots = self._address(left.ravel(), right.ravel())
        ranks = self._ranks[slots]
        probing = np.flatnonzero((ranks != _NO_RANK) & (self._keys[slots] != keys))
        while len(probing):
            slots[probing] = next_slots = self._next(slots[probing])
            ranks[probing] = self._ranks[next_slots]
            probing = probing[
                (ranks[probing] != _NO_RANK) & (self._keys[next_slots] != keys[probing])
            ]
        return ranks.reshape(left.shape)

    def _address(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 32) | right
        return keys, (
            (keys.view(np.uint64) * _HASH_MULTIPLIER) >> (64 - self._bits)
        ).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)


class Vocabulary:
    """A BPE vocabulary and its pre-tokenization pattern. Each token's ID is its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"a byte-level vocabulary has a token for every byte, but {missing} have none"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        merges = [
            (ranks[token[:split_idx]], ranks[token[split_idx:]], rank)
            for token, rank in ranks.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in ranks and token[split_idx:] in ranks
        ]
        self._splitter = Splitter(pattern)
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = PairRankTable(*np.array(merges, np.int32).reshape(-1, 3).T)

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a file with one base64-encoded token and its rank per line. Only the driver needs the file."""
        with open(path, "rb") as rank_file:
            entries = filter(None, map(bytes.split, rank_file))
            return cls(
                {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
            )

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs for all texts and the offsets that delimit each text."""
        piece_to_index = defaultdict(count().__next__)
        indices_by_text = [
            np.fromiter(map(piece_to_index.__getitem__, pieces), np.int32)
            for pieces in self._splitter.pieces(texts)
        ]
        ids, starts, lengths = self._encode_pieces(
            [piece.encode() for piece in piece_to_index]
        )
        piece_indices = np.concatenate(indices_by_text)
        offsets = lengths_to_offsets(lengths[piece_indices])[
            lengths_to_offsets([len(indices) for indices in indices_by_text])
        ]
        return (
            ids[expand_ranges(starts[piece_indices], lengths[piece_indices])],
            offsets,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        """Decode each list of token IDs to bytes, or null if it contains an out-of-vocabulary ID."""
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        return pc.binary_join(list_array(tokens, offsets), b"")

    def _encode_pieces(
        self, pieces: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a token ID buffer and each piece's start and length. Merged IDs overwrite a piece's first byte IDs."""
        lengths = np.fromiter(map(len, pieces), np.int64)
        starts = lengths_to_offsets(lengths)[:-1]
        ids = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]

        exact_match_ids = (
            pc.index_in(pa.array(pieces, pa.binary()), self._tokens)
            .fill_null(_PADDING)
            .to_numpy()
        )
        is_token = exact_match_ids != _PADDING
        ids[starts[is_token]], lengths[is_token] = exact_match_ids[is_token], 1

        widths = 1 << np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)
        for width in np.unique(widths[widths > 1]):
            rows = np.flatnonzero(widths == width)
            matrix = np.full((len(rows), width), _PADDING, np.int32)
            matrix[np.arange(width) < lengths[rows, None]] = ids[
                expand_ranges(starts[rows], lengths[rows])
            ]
            merged = (
                self._merge_rows(matrix)
                if width <= MAX_MATRIX_WIDTH
                else self._merge_long_rows(matrix)
            )
            lengths[rows] = (merged != _PADDING).sum(axis=1)
            ids[expand_ranges(starts[rows], lengths[rows])] = merged[merged != _PADDING]
        return ids, starts, lengths

    def _merge_rows(self, matrix: np.ndarray) -> np.ndarray:
        """Apply vectorized BPE merges to all rows. Padding both sides gives every merged token two neighbors."""
        ids = np.pad(matrix, ((0, 0), (1, 1)), constant_values=_PADDING)
        ranks = self._pairs.lookup(ids[:, :-1], ids[:, 1:])
        result = np.full_like(ids, _PADDING)
        active_rows = np.arange(len(ids))
        while len(active_rows):
            width = ids.shape[1]
            merge_pos = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = merged_ids != _NO_RANK
            result[active_rows[~can_merge], :width] = ids[~can_merge]

            keep_mask = (np.arange(width) != merge_pos[:, None]) & can_merge[:, None]
            active_rows = active_rows[can_merge]
            merge_pos = merge_pos[can_merge]
            merged_ids = merged_ids[can_merge]
            rows = np.arange(len(active_rows))
            ids = ids[keep_mask].reshape(len(rows), width - 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(rows), width - 2)
            ids[rows, merge_pos] = merged_ids
            ranks[rows, merge_pos - 1] = self._pairs.lookup(
                ids[rows, merge_pos - 1], merged_ids
            )
            ranks[rows, merge_pos] = self._pairs.lookup(
                merged_ids, ids[rows, merge_pos + 1]
            )
        return result

    def _merge_long_rows(self, matrix: np.ndarray) -> np.ndarray:
        """Merge each row in O(n log n) using a heap. The right token of each merged pair is replaced by padding."""
        tokens = self._tokens.to_pylist()
        ranks = {token: rank for rank, token in enumerate(tokens)}
        for row in matrix:
            ids = row[row != _PADDING].tolist()
            size = len(ids)
            prev_pos = list(range(-1, size))
            next_pos = list(range(1, size + 1))
            initial_ranks = self._pairs.lookup(row[: size - 1], row[1:size]).tolist()
            merge_heap = [
                (rank, pos, pos + 2)
                for pos, rank in enumerate(initial_ranks)
                if rank != _NO_RANK
            ]
            heapq.heapify(merge_heap)
            while merge_heap:
                rank, pos, end = heapq.heappop(merge_heap)
                if (
                    ids[pos] == _PADDING
                    or next_pos[pos] == size
                    or next_pos[next_pos[pos]] != end
                ):
                    continue
                ids[pos], ids[next_pos[pos]] = rank, _PADDING
                next_pos[pos], prev_pos[end] = end, pos
                for left, right in ((prev_pos[pos], pos), (pos, end)):
                    if (
                        left >= 0
                        and right < size
                        and (candidate := tokens[ids[left]] + tokens[ids[right]])
                        in ranks
                    ):
                        heapq.heappush(
                            merge_heap, (ranks[candidate], left, next_pos[right])
                        )
            row[:size] = ids
        return matrix


def encode(text: Column | str, vocabulary: Vocabulary, packed: bool = False) -> Column:
    """Encode text as an array of token IDs or, if `packed`, as binary little-endian 32-bit integers.

    Null or empty text yields no IDs. Special token strings are encoded as ordinary text. This is a scalar
    function, so other columns, duplicate rows and empty DataFrames need no special handling.
    """

    def encode_slice(texts: pa.Array) -> pa.Array:
        ids, offsets = vocabulary.encode(to_strings(texts))
        return (
            packed_array(ids.astype("<u4"), offsets)
            if packed
            else list_array(ids, offsets)
        )

    return sliced_udf(
        encode_slice, "binary" if packed else "array<int>", _ENCODE_SLICE_BYTES
    )(text)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token IDs in either `encode` output format to bytes. Cast the result to string to get the text.

    A null list is treated as empty. A list containing a null or an out-of-vocabulary ID decodes to null.
    """

    def decode_slice(id_lists: pa.Array) -> pa.Array:
        if pa.types.is_list(id_lists.type):
            flat_ids = id_lists.flatten().fill_null(_PADDING).to_numpy()
            lengths = pc.list_value_length(id_lists).fill_null(0)
            return vocabulary.decode(flat_ids, lengths_to_offsets(lengths.to_numpy()))
        rows = [np.frombuffer(row or b"", "<i4") for row in id_lists.to_pylist()]
        return vocabulary.decode(
            np.concatenate(rows), lengths_to_offsets([len(row) for row in rows])
        )

    return sliced_udf(decode_slice, "binary")(ids)


def encode_and_decode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a struct of packed `ids` and their `decoded` bytes, computed in a single UDF for round-trip audits."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids, offsets = vocabulary.encode(to_strings(texts))
        fields = [
            packed_array(ids.astype("<u4"), offsets),
            vocabulary.decode(ids, offsets),
        ]
        return pa.StructArray.from_arrays(fields, ["ids", "decoded"])

    return sliced_udf(
        round_trip, "struct<ids: binary, decoded: binary>", _ENCODE_SLICE_BYTES
    )(text)
