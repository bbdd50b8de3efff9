"""Serialize and parse WARC 1.1 (ISO 28500) records, each compressed as its own gzip member."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_VERSION = b"WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


def format_digest(sha1_hex: str) -> str:
    """Convert a hex SHA-1 digest to the `sha1:<base32>` format used in WARC headers."""
    return f"sha1:{base64.b32encode(bytes.fromhex(sha1_hex)).decode()}"


def encode_header_uri(url: str) -> str:
    """Percent-encode whitespace and control characters so that `url` stays on one header line."""
    return re.sub(r"[\s\x00-\x1F\x7F]", lambda match: quote(match[0]), url)


def build_http_header(payload_bytes: int) -> bytes:
    lines = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8"]
    return (
        "\r\n".join([*lines, f"Content-Length: {payload_bytes}"]).encode() + _BLANK_LINE
    )


def extract_http_payload(block: bytes) -> bytes:
    return block.partition(_BLANK_LINE)[2]


def pack(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and gzip a record, adding length and digest headers and omitting None values."""
    digest = format_digest(hashlib.sha1(block).hexdigest())
    fields = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    ]
    record = b"".join(
        [b"\r\n".join([_VERSION, *lines]), _BLANK_LINE, block, _BLANK_LINE]
    )
    return gzip.compress(record, compresslevel=4, mtime=0)


def unpack(member: bytes) -> Record:
    """Parse the record in a gzip member. Raises if it is truncated or fails the digest check."""
    header_bytes, _, body = gzip.decompress(member).partition(_BLANK_LINE)
    version, *lines = header_bytes.split(b"\r\n")
    if version != _VERSION:
        raise ValueError(f"not a WARC record: {version[:20]!r}")
    headers = dict(line.decode().split(": ", 1) for line in lines)
    block = body[: int(headers["Content-Length"])]
    digest_matches = (
        format_digest(hashlib.sha1(block).hexdigest()) == headers["WARC-Block-Digest"]
    )
    if not digest_matches or body[len(block) :] != _BLANK_LINE:
        raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
    return Record(headers, block)
