"""Read and write the Zstandard Seekable Format: independent frames followed by a seek table.

The seek table stores each frame's compressed size, uncompressed size and checksum. A skippable frame before it holds
user-defined metadata (`note`). Any zstandard tool can read such a file as the concatenation of its frames.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

from trendloom.llm.batches import lengths_to_offsets, split_by_size

COMPRESSION_LEVEL = 3

# The format's magic numbers, and the flag indicating that seek table entries include checksums.
_NOTE_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
# Struct formats for a skippable frame header, a seek table entry and the seek table footer.
_HEAD, _ENTRY, _FOOTER = "<II", "<III", "<IBI"
_HEAD_BYTES, _ENTRY_BYTES, _FOOTER_BYTES = map(
    struct.calcsize, (_HEAD, _ENTRY, _FOOTER)
)
_READ_BYTES = 4 << 20


class FrameWriter:
    """Appends frames to an output stream. Call `finish` to write the metadata and seek table."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level=COMPRESSION_LEVEL)
        self._entries = bytearray()

    def add(self, data: bytes) -> None:
        self._append(self._compressor.compress(data), data)

    def finish(self, metadata: bytes) -> None:
        self._append(
            _build_skippable_frame(
                _NOTE_MAGIC, metadata + struct.pack("<I", _checksum(metadata))
            ),
            b"",
        )
        footer = struct.pack(
            _FOOTER, len(self._entries) // _ENTRY_BYTES, _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        self._file.write(_build_skippable_frame(_TABLE_MAGIC, self._entries + footer))

    def _append(self, frame: bytes, data: bytes) -> None:
        self._file.write(frame)
        self._entries += struct.pack(_ENTRY, len(frame), len(data), _checksum(data))


class FrameReader:
    """Reads frames by index. `sizes` holds each frame's uncompressed size. Raises ValueError on corrupt data."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = file.size() - _FOOTER_BYTES
        footer = (
            file.read_at(_FOOTER_BYTES, table_end)
            if table_end > 0
            else bytes(_FOOTER_BYTES)
        )
        num_entries, flags, magic = struct.unpack(_FOOTER, footer)
        table_bytes = num_entries * _ENTRY_BYTES
        if (flags, magic) != (
            _HAS_CHECKSUMS,
            _FOOTER_MAGIC,
        ) or not 0 < table_bytes < table_end:
            raise ValueError("the file does not end in a seek table")
        table = np.frombuffer(
            file.read_at(table_bytes, table_end - table_bytes), "<u4"
        ).reshape(-1, 3)
        self._offsets = lengths_to_offsets(table[:, 0])
        if self._offsets[-1] + _HEAD_BYTES + table_bytes != table_end:
            raise ValueError("the seek table does not fit the file")
        self.sizes = table[:-1, 1].astype(np.int64)
        self._checksums = table[:-1, 2]
        frame = self._bytes(num_entries - 1, num_entries)
        self.note = frame[_HEAD_BYTES:-4]
        if struct.pack("<I", _checksum(self.note)) != frame[-4:]:
            raise ValueError("the file's note is damaged")

    def read(self, indices: np.ndarray) -> Iterator[bytes]:
        """Yield the decompressed frames at the given ascending indices, coalescing reads of adjacent frames."""
        for contiguous in np.split(indices, np.flatnonzero(np.diff(indices) != 1) + 1):
            for chunk in split_by_size(self.sizes[contiguous], _READ_BYTES):
                first = contiguous[chunk][0]
                stop = contiguous[chunk][-1] + 1
                compressed = self._bytes(first, stop)
                offsets = (
                    self._offsets[first : stop + 1] - self._offsets[first]
                ).tolist()
                for index, start, end in zip(range(first, stop), offsets, offsets[1:]):
                    yield self._content(index, compressed[start:end])

    def _bytes(self, first: int, stop: int) -> bytes:
        return self._file.read_at(
            self._offsets[stop] - self._offsets[first], self._offsets[first]
        )

    def _content(self, index: int, frame: bytes) -> bytes:
        try:
            size_matches = zstandard.frame_content_size(frame) == self.sizes[index]
            if (
                size_matches
                and _checksum(data := self._decompressor.decompress(frame))
                == self._checksums[index]
            ):
                return data
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {index} is damaged") from error
        raise ValueError(f"frame {index} is damaged")


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_HEAD, magic, len(content)) + content


def _checksum(data: bytes) -> int:
    return xxh64_intdigest(data) & 0xFFFFFFFF
