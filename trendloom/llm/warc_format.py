"""Read and write individual WARC/1.1 records on byte streams, one chunk at a time."""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# Maps column names to WARC header fields. The page id is an extension field.
_FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "page_id": "WARC-Page-ID",
    "content_type": "Content-Type",
}
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_RECORD_END = b"\r\n\r\n"
_VISIBLE_ASCII = "".join(map(chr, range(0x21, 0x7F)))
_GZIP_LEVEL, _GZIP_CONTAINER = 3, 31
_MAX_HEADER_BYTES = 64 << 20


def write_record(file: BinaryIO, record: dict, chunks: Iterable[bytes]) -> None:
    """Write a record as one gzip member. Raise ValueError if the chunks do not match its declared size or digest."""
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_CONTAINER)
    file.write(compressor.compress(_serialize_header(record) + record["http_head"]))
    digest = hashlib.sha1(usedforsecurity=False)
    size = 0
    for chunk in chunks:
        file.write(compressor.compress(chunk))
        digest.update(chunk)
        size += len(chunk)
    if size != record["stored_bytes"]:
        raise ValueError(
            f"the chunks of record {record['record_id']} are incomplete or out of order"
        )
    _verify_payload_digest(record, digest.hexdigest())
    file.write(compressor.compress(_RECORD_END) + compressor.flush())


def read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield chunk rows for all records in an uncompressed stream. Raise ValueError on a corrupt or truncated record."""
    while version := stream.readline(_MAX_HEADER_BYTES):
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a WARC record cannot begin with {version[:40]!r}")
        record = _read_header(stream)
        digest = hashlib.sha1(usedforsecurity=False)
        offsets = range(0, record["stored_bytes"] or 1, chunk_bytes)
        for chunk_no, offset in enumerate(offsets):
            expected_bytes = min(chunk_bytes, record["stored_bytes"] - offset)
            is_last = offset == offsets[-1]
            chunk = stream.read(expected_bytes)
            if (
                len(chunk) < expected_bytes
                or is_last
                and stream.read(len(_RECORD_END)) != _RECORD_END
            ):
                raise ValueError(
                    f"record {record['record_id']} does not have the length that it declares"
                )
            digest.update(chunk)
            if is_last:
                _verify_payload_digest(record, digest.hexdigest())
            yield dict(
                record,
                chunk_no=chunk_no,
                chunk=chunk,
                is_last=is_last,
                running_digest=digest.hexdigest(),
            )


def _serialize_header(record: dict) -> bytes:
    values = record | {"url": record["url"] and quote(record["url"], _VISIBLE_ASCII)}
    fields = {
        name: values[column]
        for column, name in _FIELDS.items()
        if values[column] is not None
    }
    if record["payload_digest"]:
        fields["WARC-Payload-Digest"] = (
            f"sha1:{base64.b32encode(bytes.fromhex(record['payload_digest'])).decode()}"
        )
    if record["record_type"] == REVISIT:
        fields["WARC-Profile"] = _SAME_PAYLOAD_PROFILE
    fields["Content-Length"] = len(record["http_head"]) + record["stored_bytes"]
    return "".join(
        [
            "WARC/1.1\r\n",
            *(f"{name}: {value}\r\n" for name, value in fields.items()),
            "\r\n",
        ]
    ).encode()


def _read_header(stream: BinaryIO) -> dict:
    unfolded = (
        _read_through_blank_line(stream, _MAX_HEADER_BYTES)
        .replace(b"\r\n ", b" ")
        .replace(b"\r\n\t", b" ")
    )
    lines = (
        line.decode(errors="replace").partition(":") for line in unfolded.splitlines()
    )
    fields = {name.lower(): value.strip() for name, _, value in lines}
    record = {column: fields.get(name.lower()) for column, name in _FIELDS.items()}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError(f"record {record['record_id']} declares no length")
    content_length = int(fields["content-length"])
    is_http = (record["content_type"] or "").startswith("application/http")
    http_head = (
        _read_through_blank_line(stream, min(content_length, _MAX_HEADER_BYTES))
        if is_http
        else b""
    )
    return record | {
        "page_id": record["page_id"] and int(record["page_id"]),
        "http_head": http_head,
        "payload_digest": _sha1_to_hex(fields.get("warc-payload-digest", "")),
        "stored_bytes": content_length - len(http_head),
    }


def _read_through_blank_line(stream: BinaryIO, max_bytes: int) -> bytes:
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if not line.strip(b"\r\n"):
            break
    return bytes(header)


def _sha1_to_hex(labelled_digest: str) -> str | None:
    algorithm, _, value = labelled_digest.partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        value.lower()
        if len(value) == 40
        else base64.b32decode(value, casefold=True).hex()
    )


def _verify_payload_digest(record: dict, digest: str) -> None:
    if record["record_type"] != REVISIT and record["payload_digest"] not in (
        None,
        digest,
    ):
        raise ValueError(
            f"the payload of record {record['record_id']} does not match its digest"
        )
