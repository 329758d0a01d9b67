"""Decode raw HTTP responses stored by a crawler into text, handling chunking, compression and charsets."""

import codecs
import gzip
import io
import re
import zlib
from contextlib import suppress

import zstandard

# Guards against decompression bombs. An oversized body is reported as a problem, and no partial content is returned.
MAX_BODY_BYTES = 256 << 20

_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})\b")
_END_OF_HEADER = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_CHARSET = rb"""charset\s*=\s*["']?\s*([\w:.-]+)"""
_HEADER_CHARSET = re.compile(_CHARSET)
_META_CHARSET = re.compile(rb"<meta\s[^>]*?" + _CHARSET, re.IGNORECASE)

# From the HTML standard: the <meta> prescan limit, the byte order marks, and charset labels that map to a superset.
_META_BYTES = 1024
_BOM_ENCODINGS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16-le",
    codecs.BOM_UTF16_BE: "utf-16-be",
}
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "shift_jis": "cp932",
    "euc_kr": "cp949",
}


class _DecodeError(Exception):
    """Raised when a body cannot be decoded. The message is the ``problem`` code to report."""


def decode_response(message: bytes, max_bytes: int = MAX_BODY_BYTES) -> dict:
    """Parse a response into ``http_status``, ``content_type``, ``charset`` and ``html``, or report a ``problem``."""
    if not (status_match := _STATUS_LINE.match(message)):
        return {"problem": "not_http"}
    header_end = _END_OF_HEADER.search(message)
    header_lines = (
        line.partition(b":")
        for line in message[: header_end.start()].lower().splitlines()[1:]
    )
    headers = {name.strip(): value.strip() for name, _, value in header_lines}
    content_type_header = headers.get(b"content-type", b"")
    body = message[header_end.end() :]
    content_type = (
        content_type_header.partition(b";")[0].strip().decode(errors="replace") or None
    )
    metadata = {"http_status": int(status_match[1]), "content_type": content_type}
    encodings = b",".join(
        headers.get(name, b"") for name in (b"content-encoding", b"transfer-encoding")
    )
    try:
        for encoding in reversed(re.findall(rb"[\w-]+", encodings)):
            body = body and _decode_body(encoding.decode(), body, max_bytes)
    except _DecodeError as error:
        return {**metadata, "problem": str(error)}
    return {**metadata, **_decode_text(body, content_type_header)}


def _decode_body(encoding: str, body: bytes, max_bytes: int) -> bytes:
    if encoding == "identity":
        return body
    if encoding == "chunked":
        return _dechunk(body)
    try:
        if encoding in ("gzip", "x-gzip"):
            decompressed = gzip.GzipFile(fileobj=io.BytesIO(body)).read(max_bytes + 1)
        elif encoding == "deflate":
            # Servers send both raw and zlib-wrapped deflate. The two-byte zlib header is a multiple of 31.
            is_wrapped = body[0] & 15 == 8 and int.from_bytes(body[:2], "big") % 31 == 0
            decompressed = _decompress(
                zlib.decompressobj(zlib.MAX_WBITS if is_wrapped else -zlib.MAX_WBITS),
                body,
                max_bytes,
            )
        elif encoding == "zstd":
            decompressed = _decompress(
                zstandard.ZstdDecompressor().decompressobj(), body, max_bytes
            )
        else:
            raise _DecodeError("unknown_encoding")
    except (OSError, EOFError, zlib.error, zstandard.ZstdError) as error:
        raise _DecodeError("damaged_body") from error
    if len(decompressed) > max_bytes:
        raise _DecodeError("too_large")
    return decompressed


def _decompress(
    decompressor, body: bytes, max_bytes: int, chunk_size: int = 1024
) -> bytes:
    """Decompress a single stream in small chunks, stopping soon after the output exceeds ``max_bytes``."""
    decompressed = bytearray()
    for start in range(0, len(body), chunk_size):
        decompressed += decompressor.decompress(body[start : start + chunk_size])
        if len(decompressed) > max_bytes:
            return decompressed
    if not decompressor.eof or decompressor.unused_data:
        raise EOFError("the body is not one whole stream")
    return bytes(decompressed)


def _dechunk(body: bytes) -> bytes:
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        offset = min(size_match.end() + size, len(body))
        chunks.append(body[size_match.end() : offset])
    if chunks:
        raise _DecodeError("damaged_body")
    # Some crawlers dechunk the body but keep the Transfer-Encoding header.
    return body


def _decode_text(body: bytes, content_type: bytes) -> dict:
    """Decode using the byte order mark, falling back to the header charset, the <meta> charset and then UTF-8."""
    for bom, charset in _BOM_ENCODINGS.items():
        if body.startswith(bom):
            return {
                "charset": charset,
                "html": body[len(bom) :].decode(charset, "replace"),
            }
    for charset_match in filter(
        None,
        (
            _HEADER_CHARSET.search(content_type),
            _META_CHARSET.search(body, 0, _META_BYTES),
        ),
    ):
        with suppress(LookupError, ValueError):
            codec_name = codecs.lookup(charset_match[1].decode()).name
            charset = _CHARSET_SUPERSETS.get(codec_name, codec_name)
            # A few codecs produce lone surrogates, which cannot be encoded as UTF-8.
            return {
                "charset": charset,
                "html": body.decode(charset, "replace")
                .encode(errors="replace")
                .decode(),
            }
    return {"charset": "utf-8", "html": body.decode(errors="replace")}
