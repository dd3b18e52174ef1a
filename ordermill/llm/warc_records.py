"""Serialise and parse WARC 1.1 (ISO 28500) records, each stored as a separate gzip member."""

import gzip
from collections.abc import Mapping

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"


def pack_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialise and gzip a record, omitting header fields whose value is None."""
    fields = {**fields, "Content-Length": len(block)}
    lines = [
        _VERSION,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    record = b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])
    return gzip.compress(record, compression_level, mtime=0)


def unpack_record(gzip_member: bytes) -> tuple[dict[str, str], bytes]:
    """Decompress a record and return its header fields and content block."""
    header, _, rest = gzip.decompress(gzip_member).partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if version != _VERSION or rest[int(fields["Content-Length"]) :] != _BLANK_LINE:
        raise ValueError("not one whole WARC record")
    return fields, rest[: -len(_BLANK_LINE)]


def build_http_header(content_length: int) -> bytes:
    """Build the HTTP status line and response headers for an archived page."""
    header_prefix = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
    return f"{header_prefix}\r\nContent-Length: {content_length}".encode() + _BLANK_LINE


def extract_http_payload(block: bytes) -> bytes:
    return block.partition(_BLANK_LINE)[2]
