"""WARC derivatives: metadata and plain-text conversion records linked to the responses they come from.

A response record is a row of (record_id, target_uri, date, payload), its payload the HTTP message
as captured. Each gives two records: ``metadata``, holding the HTTP status, headers and digests of
the source, and ``conversion``, holding the page's text. Both name the response in
``WARC-Refers-To``. Record ids derive from the source's id, so a repeated run names them alike.

A null payload is an empty message and gives an empty conversion. A message without a header
end is all body. Null ids, addresses and dates are left out of the headers.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

_HIDDEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|$)", re.S | re.I)
_BREAK = re.compile(r"</?(?:p|div|br|h[1-6]|li|ul|ol|tr|table|title|article|section|nav|header|footer|aside|pre|blockquote)\b[^>]*>", re.I)
_TAG = re.compile(r"<[a-zA-Z/!?][^>]*(?:>|$)")
_CHARSET = re.compile(r"charset=[\"']?([\w-]+)", re.I)
SCHEMA = ("record_id string, refers_to string, warc_type string, target_uri string, "
          "headers array<struct<name: string, value: string>>, block binary")


def digest(data: bytes) -> str:
    """SHA-1 in base 32, labelled as WARC files write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_message(payload: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers in order and body of an HTTP message."""
    head, end, body = payload.partition(b"\r\n\r\n")
    if not end or not head.startswith(b"HTTP/"):
        return "", [], payload
    first, *lines = re.sub(rb"\r\n[ \t]+", b" ", head).decode("utf-8", "replace").split("\r\n")
    return first, [(n.strip(), v.strip()) for n, colon, v in (line.partition(":") for line in lines) if colon], body


def page_text(body: str) -> str:
    """Text of a page: one line per block element, without scripts, styles, comments and tags."""
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", body))))
    return "\n".join(line for line in (" ".join(x.split()) for x in text.split("\n")) if line)


def _record(kind: str, source: str | None, uri: str | None, date: str | None, content_type: str, block: bytes,
            more: tuple[tuple[str, str | None], ...] = ()) -> dict:
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source} {uri} {date}')}>"
    headers = [("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Refers-To", source), ("WARC-Target-URI", uri),
               ("WARC-Date", date), *more, ("WARC-Block-Digest", digest(block)), ("Content-Type", content_type),
               ("Content-Length", str(len(block)))]
    return {"record_id": record_id, "refers_to": source, "warc_type": kind, "target_uri": uri,
            "headers": [{"name": n, "value": v} for n, v in headers if v is not None], "block": block}


def derive(record_id: str | None, uri: str | None, date: str | None, payload: bytes | None) -> list[dict]:
    """The metadata and the conversion record of one response."""
    payload = payload or b""
    status, headers, body = split_message(payload)
    charset = _CHARSET.search(" ".join(v for n, v in headers if n.lower() == "content-type")) or _CHARSET.search(
        body[:1024].decode("ascii", "replace"))
    try:
        page = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:  # a charset that doesn't exist
        page = body.decode("utf-8", "replace")
    fields = [("http-status", status), *((f"http-header-{n.lower()}", v) for n, v in headers),
              ("source-block-digest", digest(payload)), ("source-payload-digest", digest(body)), ("source-length", str(len(payload)))]
    metadata = "".join(f"{n}: {v}\r\n" for n, v in fields).encode()
    return [_record("metadata", record_id, uri, date, "application/warc-fields", metadata),
            _record("conversion", record_id, uri, date, "text/plain; charset=utf-8", page_text(page).encode("utf-8", "replace"),
                    (("WARC-Source-Payload-Digest", digest(body)),))]


def serialize(record: dict) -> bytes:
    """A record as it stands in a WARC file."""
    lines = ["WARC/1.1", *(f"{h['name']}: {h['value']}" for h in record["headers"])]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + bytes(record["block"]) + b"\r\n\r\n"


def build_derivatives(responses: DataFrame) -> DataFrame:
    """Two records for every response; other columns than the four named above are ignored."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):  # bounds the memory that a batch of records takes
                part = batch.slice(low, 500)
                rows = [r for values in zip(*(c.to_pylist() for c in part.columns)) for r in derive(*values)]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    *((n, pa.string()) for n in ("record_id", "refers_to", "warc_type", "target_uri")),
                    ("headers", pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))), ("block", pa.binary())]))

    return responses.selectExpr("string(record_id)", "string(target_uri)", "string(date)", "payload").mapInArrow(build, SCHEMA)
