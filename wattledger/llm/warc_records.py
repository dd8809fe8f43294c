"""Encode and decode WARC 1.1 records, each compressed as a separate gzip member."""

import hashlib
import string
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
# The standard WARC profile for revisit records with an identical payload digest.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
_HEADER_TERMINATOR = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """The WARC record for a page. A revisit omits the payload but keeps the original's size and digest."""

    page_id: int | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def encode_record(
    record: WarcRecord, url: str | None, original_url: str | None, date: str
) -> bytes:
    """Serialize a record as a gzip member. The output is deterministic."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record.payload_bytes,
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (record.payload or b"")
    target_uri = _encode_target_uri(url)
    warc_headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(record.page_id, target_uri, record.payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha256:{record.payload_digest}",
        "Page-ID": record.page_id,
    }
    if record.record_type == REVISIT:
        original_uri = _encode_target_uri(original_url)
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE_URI,
            "WARC-Refers-To": _record_id(
                record.refers_to, original_uri, record.payload_digest
            ),
            "WARC-Refers-To-Target-URI": original_uri,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": record.refers_to,
        }
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return zlib.compress(
        _encode_headers("WARC/1.1", warc_headers) + block + _HEADER_TERMINATOR,
        _COMPRESSION_LEVEL,
        _GZIP_WBITS,
    )


def decode_record(member: bytes) -> WarcRecord:
    """Parse a record from a gzip member, validating its content length and, for responses, its payload digest."""
    version, warc_headers, body = _parse_headers(zlib.decompress(member, _GZIP_WBITS))
    if (
        not version.startswith("WARC/")
        or body[int(warc_headers["content-length"]) :] != _HEADER_TERMINATOR
    ):
        raise ValueError("these bytes are not one whole WARC record")
    _, http_headers, payload = _parse_headers(body[: -len(_HEADER_TERMINATOR)])
    record_type = warc_headers["warc-type"]
    digest = warc_headers["warc-payload-digest"].removeprefix("sha256:")
    if record_type == RESPONSE and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of {warc_headers['warc-record-id']} does not have its digest"
        )
    page_id, refers_to = (
        int(warc_headers[name]) if name in warc_headers else None
        for name in ("page-id", "refers-to-page-id")
    )
    payload_bytes = int(http_headers["content-length"])
    return WarcRecord(
        page_id,
        record_type,
        refers_to,
        payload_bytes,
        digest,
        payload if record_type == RESPONSE else None,
    )


def _encode_headers(first_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _HEADER_TERMINATOR


def _parse_headers(message: bytes) -> tuple[str, dict[str, str], bytes]:
    head, _, body = message.partition(_HEADER_TERMINATOR)
    first_line, *lines = head.decode().split("\r\n")
    fields = (line.partition(":") for line in lines)
    return first_line, {name.lower(): value.strip() for name, _, value in fields}, body


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode a URL to visible ASCII, so an embedded line break cannot terminate the header."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _record_id(page_id: int | None, target_uri: str, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_uri} {page_id} {digest}').urn}>"
