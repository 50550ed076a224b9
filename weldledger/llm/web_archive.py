"""Derive linked metadata and plain-text records from the response records of a web archive."""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weldledger.session import ship_package

#: Elements whose content is not text of the page, and how each ends.
_HIDDEN = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template", "title")}
#: Elements that stand on lines of their own.
_BLOCKS = frozenset(
    "address article aside blockquote br dd div dl dt footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre "
    "section table td th tr ul".split()
)
_TAG = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][a-zA-Z0-9-]*))")
_HREF = re.compile(r"""(?<![\w-])href\s*=\s*(?:"([^"]*)|'([^']*)|([^\s"']+))""", re.I)

SCHEMA = (
    "warc_type string, record_id string, refers_to string, target_uri string, date string, content_type string, "
    "content_length long, block_digest string, source_digest string, content string"
)


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as web archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def read_page(page: str) -> tuple[str, str | None, list[str]]:
    """The visible text of an HTML page, one line for each block; its title; and where its links lead.

    One pass from left to right, so that time grows with the page whatever it
    holds.  A tag ends at the next ``>``; without one the rest is text.  A
    comment or hidden element that is not closed hides the rest.
    """
    pieces, links, title, at = [], [], None, 0
    while tag := _TAG.search(page, at):
        pieces.append(page[at : tag.start()])
        comment, closing, name = tag.groups()
        end = page.find("-->" if comment else ">", tag.end())
        if end < 0:
            at = len(page) if comment else tag.start()
            break
        at, name = end + (3 if comment else 1), (name or "").lower()
        if name == "a" and not closing and (found := _HREF.search(page[tag.end() : end])):
            links.append(html.unescape(next(x for x in found.groups() if x is not None)))
        if name in _HIDDEN and not closing:
            close = _HIDDEN[name].search(page, at)
            if name == "title" and close and title is None:
                title = html.unescape(page[at : close.start()]).strip()
            at = close.end() if close else len(page)
        pieces.append("\n" if name in _BLOCKS else " " if comment or name in _HIDDEN else "")
    text = html.unescape("".join([*pieces, page[at:]]))
    return "\n".join(line for line in (" ".join(x.split()) for x in text.split("\n")) if line), title, links


def split_message(message: str) -> tuple[str, list[tuple[str, str]], str]:
    """Status line, headers in their order and body of an HTTP response; without a blank line everything is body."""
    head, gap, body = message.partition("\r\n\r\n")
    if not gap:
        return "", [], message
    status, *lines = head.split("\r\n")
    return status, [(k.strip(), v.strip()) for k, _, v in (x.partition(":") for x in lines)], body


def derive_records(responses: DataFrame, key: str) -> DataFrame:
    """Two records per row of ``responses``: its metadata, and its text as a conversion.

    ``responses`` has ``key``, record_id, target_uri, date and ``message`` (the
    HTTP response, status line and headers included); with a column
    ``payload_digest``, that is the digest its record states.  Both records
    name the response in ``refers_to`` and keep its URI and date;
    ``source_digest`` is the stated digest, or else that of the body.  The
    metadata is JSON with status, headers (name and value, repeated ones
    included), title and links.  Record ids follow from the response's id, so
    that a repeated run writes the same records.  A null message is empty;
    rows that repeat give repeated records.
    """
    ship_package(responses.sparkSession)
    kind = responses.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows, keys = [], []
                for k, source, uri, date, message, stated in zip(*(c.to_pylist() for c in part.columns)):
                    status, headers, body = split_message(message or "")
                    text, title, links = read_page(body)
                    about = {"status": status, "headers": headers, "title": title, "links": links}
                    payload = stated or digest(body.encode())
                    made = (
                        ("metadata", "application/json", json.dumps(about, ensure_ascii=False)),
                        ("conversion", "text/plain", text),
                    )
                    for name, mime, content in made:
                        raw = content.encode()
                        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {name}')}>"
                        rows.append((name, own, source, uri, date, mime, len(raw), digest(raw), payload, content))
                        keys.append(k)
                kinds = [pa.int64() if i == 6 else pa.string() for i in range(10)]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
                names = [key, *(x.split()[0] for x in SCHEMA.split(", "))]
                yield pa.RecordBatch.from_arrays([pa.array(keys, part.column(0).type), *columns], names)

    stated = F.col("payload_digest") if "payload_digest" in responses.columns else F.lit(None)
    given = responses.select(key, "record_id", "target_uri", "date", "message", stated.cast("string").alias("payload_digest"))
    return given.mapInArrow(run, f"`{key}` {kind}, {SCHEMA}")


def record_bytes(record: dict) -> bytes:
    """One derived record in archive format."""
    fields = {
        "WARC-Type": record["warc_type"],
        "WARC-Record-ID": record["record_id"],
        "WARC-Refers-To": record["refers_to"],
        "WARC-Target-URI": record["target_uri"],
        "WARC-Date": record["date"],
        "WARC-Source-Payload-Digest": record["source_digest"],
        "WARC-Block-Digest": record["block_digest"],
        "Content-Type": record["content_type"],
        "Content-Length": str(record["content_length"]),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n{record['content']}\r\n\r\n".encode()
