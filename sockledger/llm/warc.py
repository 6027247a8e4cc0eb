"""Derive metadata and plain-text records from WARC responses.

Every response gives two records that refer to it: ``metadata`` with the source's
HTTP headers, digest, title and links, and ``conversion`` with the page's text.
Their ids follow from the response's id, so a repeated run writes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|head|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
BREAKS = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|"
                    r"ol|p|pre|section|table|td|th|tr|ul)\b[^<>]*>", re.I)
# A tag ends at the next "<" too, so that one left open does not send the search to the page's end.
TAGS = re.compile(r"</?[a-z!?][^<>]*>", re.I)
TITLE, TITLE_END = re.compile(r"<title\b[^<>]*>", re.I), re.compile("</title", re.I)
ANCHORS = re.compile(r"<a\b[^<>]*", re.I)
LINK = re.compile(r"\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+))", re.I)
COLUMNS = ("record_id string, warc_type string, refers_to string, target_uri string, date string, "
           "content_type string, block_digest string, block string, record string")


def plain_text(page: str) -> str:
    """The text a reader sees, a line per block of the page."""
    text = html.unescape(TAGS.sub("", BREAKS.sub("\n", UNSEEN.sub(" ", page))))
    return "\n".join(filter(None, (" ".join(line.split()) for line in text.split("\n"))))


def page_title(page: str) -> str | None:
    """The page's title, if it has one that ends."""
    start = TITLE.search(page)
    end = start and TITLE_END.search(page, start.end())
    return html.unescape(page[start.end():end.start()]) if end else None


def links(page: str) -> list[str]:
    """Where the page's anchors lead, in order."""
    found = (LINK.search(anchor[0]) for anchor in ANCHORS.finditer(page))
    return [html.unescape("".join(link.groups(""))) for link in found if link]


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _line(value: object) -> str:
    """A header value on one line."""
    return " ".join(str(value).split())


def _record(fields: list[tuple[str, str | None]], block: str) -> str:
    headers = [*fields, ("Content-Length", str(len(block.encode())))]
    return "\r\n".join(["WARC/1.1", *(f"{name}: {_line(value)}" for name, value in headers if value), "", block])


def derive(record_id: str | None, target_uri: str | None, date: str | None, payload_digest: str | None,
           http: str | None) -> list[tuple]:
    """The metadata and the conversion record of one response, as rows of ``COLUMNS``."""
    head, _, body = (http or "").partition("\r\n\r\n")
    status, *headers = head.split("\r\n")
    source = record_id or f"{target_uri} {date}"
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>" for kind in ("metadata", "conversion")}
    facts = [("source-status", status), *((f"source-header-{name.strip().lower()}", value) for name, _, value in (h.partition(":") for h in headers)),
             ("source-payload-digest", payload_digest or digest(body.encode())), ("title", page_title(body)),
             *(("outlink", link) for link in links(body))]
    blocks = {"metadata": "".join(f"{name}: {_line(value)}\r\n" for name, value in facts if value), "conversion": plain_text(body)}
    kinds = {"metadata": "application/warc-fields", "conversion": "text/plain; charset=utf-8"}
    other = {"metadata": "conversion", "conversion": "metadata"}
    rows = []
    for kind, block in blocks.items():
        block_digest = digest(block.encode())
        rows.append((ids[kind], kind, record_id, target_uri, date, kinds[kind], block_digest, block, _record([
            ("WARC-Type", kind), ("WARC-Record-ID", ids[kind]), ("WARC-Refers-To", record_id), ("WARC-Concurrent-To", ids[other[kind]]),
            ("WARC-Target-URI", target_uri), ("WARC-Date", date), ("WARC-Block-Digest", block_digest), ("Content-Type", kinds[kind])], block)))
    return rows


def warc_derivatives(responses: DataFrame) -> DataFrame:
    """Two records for every response: ``metadata`` and ``conversion``.

    ``responses`` has string columns ``record_id, target_uri, date,
    payload_digest`` and ``http`` (status line, headers, blank line, body); others
    are not read.  ``record`` is the whole record as it stands in a file.  Nulls:
    a missing header is left out, a missing digest is computed, a missing or empty
    message gives a record with an empty text.  Equal responses give equal records.
    """
    names = [column.split()[0] for column in COLUMNS.split(", ")]

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch[start:start + 500].astype(object).where(batch[start:start + 500].notna(), None)
                yield pd.DataFrame([row for response in part.itertuples(index=False) for row in derive(*response)], columns=names)

    return responses.select("record_id", "target_uri", "date", "payload_digest", "http").mapInPandas(of_batches, COLUMNS)


def write_records(records: DataFrame, folder: str) -> None:
    """Write records as gzipped WARC files, one per partition."""
    (records.select(F.col("record")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder))
