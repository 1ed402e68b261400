"""Derive metadata and plain-text records from captured web pages.

Each response becomes two WARC records that refer to it: a `metadata` record with
its source headers, title, meta tags and links as JSON, and a `conversion` record
with its text. Both keep the digest of the source body, and have one of their own.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: The date of a capture whose time is not known.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# Comments, empty drawings, elements whose content is no text, and tags; whatever stays open reaches to the end.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])(?:=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|[^>])*+(?<=/)>"
    r"|<(script|style|noscript|template|svg)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?[a-z][a-z0-9-]*)((?:=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
_BLOCKS = frozenset(
    "address article aside blockquote br dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre "
    "section table tbody td tfoot th thead title tr ul".split()
)
_LINKS = {"a": "href", "area": "href", "link": "href", "img": "src", "iframe": "src", "form": "action"}


def read_html(html: str) -> tuple[str, dict]:
    """The text of a page, one line per block, and what its markup says: title, meta tags and links."""
    pieces: list[str] = []
    title: list[str] | None = None
    metas, links = [], []
    at = 0
    for mark in _MARKUP.finditer(html):
        text = html[at : mark.start()]
        at = mark.end()
        pieces.append(text)
        if mark[2] is None:
            continue
        tag = mark[2].lower()
        if tag == "title":
            title = [] if title is None else title
        elif tag == "/title" and title == []:
            title.append(text)
        if tag.lstrip("/") in _BLOCKS:
            pieces.append("\n")
        if tag in _LINKS or tag == "meta":
            found = {name.lower(): unescape(a or b or c) for name, a, b, c in _ATTRIBUTE.findall(mark[3])}
            if tag == "meta":
                metas.append(found)
            elif _LINKS[tag] in found:
                links.append({"path": f"{tag.upper()}@/{_LINKS[tag]}", "url": found[_LINKS[tag]]})
    pieces.append(html[at:])
    lines = (" ".join(line.split()) for line in unescape("".join(pieces)).split("\n"))
    name = " ".join(unescape("".join(title or [])).split())
    return "\n".join(line for line in lines if line), {"Title": name, "Metas": metas, "Links": links}


def digest(content: str) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content.encode("utf-8", "replace")).digest()).decode()


def record_id(*parts: object) -> str:
    """A record id that follows from what it names, so that a repeated run gives the same one."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, chr(0).join(map(str, parts)))}>"


def header_value(value: str) -> str:
    """A value that stays on its header line: control characters are percent-encoded, as in a URL."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda found: f"%{ord(found[0]):02X}", value)


def derived_records(source_id: str, url: str, date: str, headers: dict[str, str], body: str, payload: str | None = None) -> list[tuple[str, str, dict[str, str], str]]:
    """(type, record id, WARC headers, content) of the two records derived from a response.

    `payload` is the digest that the response was stored with; without one, it is taken from the body as UTF-8.
    """
    text, markup = read_html(body)
    source = {"WARC-Type": "response", "WARC-Record-ID": source_id, "WARC-Target-URI": url, "WARC-Date": date, "WARC-Payload-Digest": payload or digest(body)}
    described = {
        "Envelope": {
            "WARC-Header-Metadata": source,
            "Payload-Metadata": {"HTTP-Response-Metadata": {"Headers": headers, "HTML-Metadata": markup}},
        }
    }
    records = []
    for kind, mime, content in (("metadata", "application/json", json.dumps(described, ensure_ascii=False)), ("conversion", "text/plain", text)):
        own = record_id(source_id, kind)
        fields = {
            "WARC-Type": kind,
            "WARC-Record-ID": own,
            "WARC-Refers-To": source_id,
            "WARC-Target-URI": url,
            "WARC-Date": date,
            "WARC-Source-Payload-Digest": source["WARC-Payload-Digest"],
            "WARC-Block-Digest": digest(content),
            "Content-Type": mime,
            "Content-Length": str(len(content.encode("utf-8", "replace"))),
        }
        records.append((kind, own, {name: header_value(value) for name, value in fields.items()}, content))
    return records


def _derived(id_type: pa.DataType):
    names = ["id", "record_type", "record_id", "refers_to", "headers", "content"]
    types = [id_type, *[pa.string()] * 3, pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())])), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = []
                for page in batch.slice(start, 256).to_pylist():
                    url, body = page["url"] or "", page["body"] or ""
                    source_id = page["source_id"] or record_id(page["id"], url)
                    for kind, own, fields, content in derived_records(source_id, url, page["date"] or UNKNOWN_DATE, dict(page["http"] or ()), body, page["payload"]):
                        rows.append((page["id"], kind, own, source_id, [{"name": n, "value": v} for n, v in fields.items()], content))
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return run


def derive_records(
    responses: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    body_column: str = "html",
    record_id_column: str | None = None,
    date_column: str | None = None,
    headers_column: str | None = None,
    digest_column: str | None = None,
) -> DataFrame:
    """Two records per response: `metadata` (JSON) and `conversion` (plain text).

    Returns `id_column`, `record_type`, `record_id`, `refers_to` (the response's
    record id), `headers` (the record's WARC headers in order) and `content`. The
    optional columns name the response's record id, its date as WARC writes it, its
    HTTP headers as a map, and its payload digest, which is passed on as it is. Without
    a record id, one follows from id and URL; without a digest, one is taken from the
    body as UTF-8. Control characters in header values are percent-encoded.

    NULL URLs and bodies count as empty; a body without markup is text. Repeated
    rows each get their records, with the same ids. Other columns are ignored.
    """
    optional = {"source_id": (record_id_column, "string"), "date": (date_column, "string"), "http": (headers_column, "map<string,string>"), "payload": (digest_column, "string")}
    rows = responses.select(
        F.col(id_column).alias("id"),
        F.col(url_column).cast("string").alias("url"),
        F.col(body_column).cast("string").alias("body"),
        *((F.col(column) if column else F.lit(None)).cast(kind).alias(name) for name, (column, kind) in optional.items()),
    )
    kind = rows.schema["id"].dataType
    schema = f"id {kind.simpleString()}, record_type string, record_id string, refers_to string, headers array<struct<name:string,value:string>>, content string"
    return rows.mapInArrow(_derived(to_arrow_type(kind)), schema).withColumnRenamed("id", id_column)


def write_records(records: DataFrame, path: str) -> None:
    """Write records as WARC 1.1 files into the new folder `path`, one file per partition."""
    fields = F.array_join(F.transform("headers", lambda h: F.concat(h["name"], F.lit(": "), h["value"])), "\r\n")
    whole = F.concat(F.lit("WARC/1.1\r\n"), fields, F.lit("\r\n\r\n"), F.col("content"))
    records.select(whole.alias("value")).write.option("lineSep", "\r\n\r\n").text(path)


def page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata and conversion records of all pages."""
    return derive_records(spark.read.parquet(f"{tables_dir}/pages.parquet"))
