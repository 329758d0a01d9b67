"""Serialize and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# The standard profile URI for a revisit whose payload is identical to the original's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Fallback for missing URLs, since every record requires a target URI.
PLACEHOLDER_URL = "about:blank"

_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f\s]")
_GZIP_MAGIC = re.compile(b"\x1f\x8b\x08")
_GZIP_LEVEL = 4
_CHUNK_BYTES = 1 << 16


def encode_target_uri(url: str | None) -> str:
    """Percent-encode whitespace and control characters so the URL is safe to use in a header."""
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url or PLACEHOLDER_URL)


def format_record(page: dict, date: str) -> bytes:
    """Serialize a page as a gzip member: a revisit (HTTP headers only) if it has an ``original``, else a response."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}"
    block = http_header.encode() + _BLANK_LINE + (page["payload"] or b"")
    original = page["original"]
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": encode_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(page["payload_digest"])),
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return gzip.compress(
        b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        _GZIP_LEVEL,
        mtime=0,
    )


def parse_record(record: bytes) -> dict:
    """Parse an uncompressed record. The digest is computed for responses and read from the header for revisits."""
    header, _, rest = record.partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or length < 0 or rest[length:] != _BLANK_LINE:
        raise ValueError("the gzip member does not hold exactly one WARC record")
    payload = (
        rest[:length].partition(_BLANK_LINE)[2]
        if fields.get("warc-type") == RESPONSE
        else None
    )
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "record_type": fields.get("warc-type"),
        "page_id": (
            int(fields["warc-page-id"])
            if re.fullmatch(r"-?\d+", fields.get("warc-page-id", ""))
            else None
        ),
        "url": fields.get("warc-target-uri"),
        "payload_digest": (
            _parse_declared_digest(fields)
            if payload is None
            else hashlib.sha1(payload).hexdigest()
        ),
        "original_id": fields.get("warc-refers-to", "").strip("<>") or None,
        "payload": payload,
    }


def extract_record_block(record: bytes) -> bytes:
    """Return the content block of an uncompressed record. For a response, this is the HTTP message."""
    return record.partition(_BLANK_LINE)[2].removesuffix(_BLANK_LINE)


def guess_record(file: BinaryIO, offset: int) -> int | None:
    """Find the first gzipped WARC header at or after ``offset``. The match may be inside a nested archive."""
    while True:
        file.seek(offset)
        if not (window := file.read(2 * _CHUNK_BYTES)):
            return None
        for match in _GZIP_MAGIC.finditer(window, 0, _CHUNK_BYTES + 2):
            with suppress(zlib.error):
                if (
                    zlib.decompressobj(16 + zlib.MAX_WBITS).decompress(
                        window[match.start() :], 5
                    )
                    == b"WARC/"
                ):
                    return offset + match.start()
        offset += min(_CHUNK_BYTES, len(window))


def iter_gzip_members(
    file: BinaryIO, offset: int = 0
) -> Iterator[tuple[int, int, bytes]]:
    """Stream each gzip member's offset, compressed length and contents from a file positioned at ``offset``."""
    buffer = b""
    while buffer := buffer or file.read(_CHUNK_BYTES):
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        output_chunks = []
        length = 0
        while not decompressor.eof:
            if not (chunk := buffer or file.read(_CHUNK_BYTES)):
                raise EOFError(f"the file ends inside the record at byte {offset}")
            output_chunks.append(decompressor.decompress(chunk))
            buffer = decompressor.unused_data
            length += len(chunk) - len(buffer)
        yield offset, length, b"".join(output_chunks)
        offset += length


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _parse_declared_digest(fields: dict[str, str]) -> str | None:
    match = re.fullmatch("sha1:([A-Z2-7]{32})", fields.get("warc-payload-digest", ""))
    return match and base64.b32decode(match[1]).hex()
