"""Serialize and parse Web ARChive (WARC 1.1) records, each compressed as a separate gzip member."""

import base64
import gzip
import hashlib
import string
import uuid
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """The WARC record for one page. Revisits have no ``payload`` but keep the original payload's size and digest."""

    page_id: int | None
    url: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, "
    "payload binary"
)


def target_uri(page_id: int | None, url: str | None) -> str:
    """Percent-encode the URL as header-safe ASCII, or build a URN from the page ID if the URL is missing."""
    return (
        quote(url, safe=string.punctuation)
        if url
        else f"urn:page:{'unknown' if page_id is None else page_id}"
    )


def _record_id(page_id: int | None, uri: str, digest: str, date: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{uri} {page_id} {digest} {date}')}>"


def _serialize_header(start_line: str, fields: dict[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def serialize(
    record: Record,
    date: str,
    original_uri: str | None = None,
    compression_level: int = 1,
) -> bytes:
    """Serialize a record to a gzip member deterministically. Revisits require ``original_uri``, the response's URI."""
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record.payload_bytes,
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_fields) + (record.payload or b"")
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(
            record.page_id, record.url, record.payload_digest, date
        ),
        "WARC-Date": date,
        "WARC-Target-URI": record.url,
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(record.payload_digest)).decode(),
        "Page-ID": record.page_id,
    }
    if record.record_type == REVISIT:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                record.refers_to, original_uri, record.payload_digest, date
            ),
            "WARC-Refers-To-Target-URI": original_uri,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": record.refers_to,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(
        _serialize_header(_VERSION, fields) + block + _BLANK_LINE,
        compression_level,
        mtime=0,
    )


def _parse_header(data: bytes) -> tuple[str, dict[str, str], bytes]:
    header, _, body = data.partition(_BLANK_LINE)
    start_line, *lines = header.decode().split("\r\n")
    return start_line, dict(line.split(": ", 1) for line in lines), body


def parse(gzip_member: bytes) -> Record:
    """Parse a record written by `serialize`. Raise an error if its framing or payload digest is invalid."""
    version, fields, body = _parse_header(gzip.decompress(gzip_member))
    content_length = int(fields["Content-Length"])
    if version != _VERSION or body[content_length:] != _BLANK_LINE:
        raise ValueError("not one whole WARC record")
    _, http_fields, payload = _parse_header(body[:content_length])
    payload_size = int(http_fields["Content-Length"])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if fields["WARC-Type"] == REVISIT:
        payload = None
    elif (payload_size, digest) != (len(payload), hashlib.sha1(payload).hexdigest()):
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its length or digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return Record(
        page_id,
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        refers_to,
        payload_size,
        digest,
        payload,
    )
