"""Serialize and parse WARC 1.1 records, framed according to "Zstandard Compression for WARC Files 1.0".

A file may begin with a skippable frame containing a dictionary. Each record is a separate frame, so it can be read
independently given its offset.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from string import punctuation
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import zstandard

# Constants defined by the two specifications.
VERSION_LINE = b"WARC/1.1\r\n"
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
SKIPPABLE_HEADER = "<II"

UNKNOWN_URL = "about:blank"
READ_BYTES = 2**16


class Capture(NamedTuple):
    """An archived page. Revisit records carry the payload size and digest but no `payload`."""

    page_id: int | None
    url: str
    record_type: str
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    payload: bytes | None


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Build a response record containing the payload, or a revisit record if `refers_to` is set."""
    digest = base32_sha1(payload)
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(date, page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or UNKNOWN_URL, safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if refers_to is None:
        return _serialize_record(fields, http_header + payload)
    reference_fields = {
        "WARC-Refers-To": _record_id(date, refers_to, digest),
        "Refers-To-Page-ID": refers_to,
    }
    return _serialize_record(
        fields | {"WARC-Profile": REVISIT_PROFILE} | reference_fields, http_header
    )


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: athlytics\r\nformat: WARC File Format 1.1\r\n"
    )


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable dictionary frame that starts a file. Return empty bytes for an empty dictionary."""
    compressed = zstandard.compress(dictionary)
    return (
        struct.pack(SKIPPABLE_HEADER, DICTIONARY_FRAME_MAGIC, len(compressed))
        + compressed
        if dictionary
        else b""
    )


def read_captures(archive: BinaryIO) -> Iterator[Capture]:
    """Yield the response and revisit records in an archive, raising an error on a corrupt record."""
    for record in _read_frames(
        archive, zstandard.ZstdDecompressor(_read_dictionary(archive))
    ):
        header, _, block = record.removesuffix(BLANK_LINE).partition(BLANK_LINE)
        version, *lines = header.decode().split("\r\n")
        fields = {
            name.lower(): value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        if not version.startswith("WARC/") or fields.get("content-length") != str(
            len(block)
        ):
            raise ValueError("a frame of the archive is not one whole WARC record")
        if fields["warc-type"] in ("response", "revisit"):
            yield _parse_capture(fields, block)


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    fields = fields | {"Content-Length": len(block)}
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([VERSION_LINE, header.encode(), BLANK_LINE, block, BLANK_LINE])


def _read_dictionary(archive: BinaryIO) -> zstandard.ZstdCompressionDict | None:
    magic, size = struct.unpack(
        SKIPPABLE_HEADER, archive.read(struct.calcsize(SKIPPABLE_HEADER))
    )
    if magic != DICTIONARY_FRAME_MAGIC:
        archive.seek(0)
        return None
    content = archive.read(size)
    is_compressed = content.startswith(zstandard.FRAME_HEADER)
    return zstandard.ZstdCompressionDict(
        zstandard.decompress(content) if is_compressed else content
    )


def _read_frames(
    archive: BinaryIO, decompressor: zstandard.ZstdDecompressor
) -> Iterator[bytes]:
    """Yield decompressed frames. Unlike the library's stream reader, raise if the file is truncated mid-frame."""
    buffer = b""
    while buffer := buffer or archive.read(READ_BYTES):
        decoder = decompressor.decompressobj()
        chunks = [decoder.decompress(buffer)]
        while not decoder.eof:
            if not (buffer := archive.read(READ_BYTES)):
                raise ValueError("the archive is cut off")
            chunks.append(decoder.decompress(buffer))
        buffer = decoder.unused_data
        yield b"".join(chunks)


def _parse_capture(fields: dict[str, str], block: bytes) -> Capture:
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    url = fields["warc-target-uri"]
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    http_header, _, payload = block.partition(BLANK_LINE)
    if fields["warc-type"] == "revisit":
        size = int(http_header.lower().partition(b"content-length:")[2].split()[0])
        return Capture(page_id, url, "revisit", size, digest, refers_to, None)
    if base32_sha1(payload) != digest:
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not have its digest"
        )
    return Capture(page_id, url, "response", len(payload), digest, None, payload)
