"""Derivatives of crawled responses: linked metadata and plain-text conversion records.

Each response gives two WARC/1.1 records that refer to it: a ``conversion``
with the page's text and a ``metadata`` record with its title, language, links
and the response's own headers and digests.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORDS = ("record_type string, record_id string, refers_to string, target_uri string, warc_date string, "
           "content_type string, payload_digest string, block_digest string, header string, block string")

# A tag that the page's end cuts off ends there, so no search runs to the end more than once.
_UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title)\b[^>]*(?:>|\Z).*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAK = re.compile(r"</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|"
                    r"pre|section|table|td|th|tr|ul)\b[^>]*(?:>|\Z)", re.I)
_TAG = re.compile(r"<[a-z/!?][^>]*(?:>|\Z)", re.I)
_BLANKS = re.compile(r"[^\S\n]+")
_LINES = re.compile(r"\s*\n\s*")
_TITLE, _TITLE_END = re.compile(r"<title\b", re.I), re.compile(r"</title", re.I)
_HTML, _LANG = re.compile(r"<html\b", re.I), re.compile(r"\blang\s*=\s*[\"']?([\w-]+)", re.I)
_ANCHOR, _HREF = re.compile(r"<a\b", re.I), re.compile(r"\bhref\s*=\s*", re.I)
_BARE_VALUE = re.compile(r"[^\s>]*")


def _one_line(text: str) -> str:
    return " ".join(html.unescape(text).split())


def page_text(source: str) -> str:
    """The visible text of a page, one line per block element."""
    flowing = " ".join(_UNSEEN.sub(" ", source).split())
    text = _TAG.sub("", _BREAK.sub("\n", flowing))
    return _LINES.sub("\n", _BLANKS.sub(" ", html.unescape(text))).strip()


def page_title(source: str) -> str | None:
    """What the first title element holds."""
    start = _TITLE.search(source)
    inside = source.find(">", start.end()) + 1 if start else 0
    end = _TITLE_END.search(source, inside) if inside else None
    return source[inside:end.start()] if end else None


def page_language(source: str) -> str | None:
    """The language that the html tag names."""
    start = _HTML.search(source)
    end = source.find(">", start.end()) if start else -1
    named = _LANG.findall(source, start.end(), end) if end >= 0 else []
    return named[-1] if named else None


def page_links(source: str) -> list[str]:
    """The targets of all anchors in page order, each part of the page being read once."""
    links, at, unpaired = [], 0, set()
    while start := _ANCHOR.search(source, at):
        at = source.find(">", start.end())
        if at < 0:
            break
        href = _HREF.search(source, start.end(), at)
        if href:
            value, quote = href.end(), source[href.end()]
            close = source.find(quote, value + 1) if quote in "\"'" and quote not in unpaired else -1
            if close >= 0:
                links.append(source[value + 1:close])
                at = max(at, close)
            else:
                unpaired |= {quote} & {'"', "'"}
                links += filter(None, [_BARE_VALUE.match(source, value).group()])
    return links


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_urn(*parts: str) -> str:
    """A record id that depends on its parts only, so a rerun writes the same records."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, chr(0).join(parts))}>"


def _record(kind: str, response: dict, block: str, content_type: str) -> tuple:
    data = block.encode("utf-8", "surrogatepass")
    record_id = record_urn(response["id"], kind)
    block_digest = digest(data)
    fields = [("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Refers-To", response["id"]),
              ("WARC-Target-URI", response["uri"]), ("WARC-Date", response["date"]), ("WARC-Block-Digest", block_digest),
              ("Content-Type", content_type), ("Content-Length", str(len(data)))]
    header = "WARC/1.1\r\n" + "".join(f"{k}: {_one_line(v)}\r\n" for k, v in fields if v)
    return (kind, record_id, response["id"], response["uri"], response["date"], content_type, response["digest"], block_digest,
            header, block)


def derive(source: str | None, uri: str | None, record_id: str | None, date: str | None, headers: str | None) -> list[tuple]:
    """The two records of one response."""
    source = source or ""
    payload = digest(source.encode("utf-8", "surrogatepass"))
    response = {"id": record_id or record_urn(uri or "", payload), "uri": uri, "date": date, "digest": payload}
    found = [("title", page_title(source)), ("language", page_language(source))]
    lines = [(name, _one_line(value)) for name, value in found if value is not None]
    lines += [("outlink", _one_line(link)) for link in page_links(source)]
    lines += [("source-payload-digest", payload)]
    lines += [("source-header", _one_line(line)) for line in (headers or "").splitlines() if line.strip()]
    return [_record("conversion", response, page_text(source), "text/plain; charset=utf-8"),
            _record("metadata", response, "".join(f"{k}: {v}\r\n" for k, v in lines), "application/warc-fields")]


def derivatives(responses: DataFrame, key_col: str, payload_col: str, uri_col: str, record_id_col: str | None = None,
                date_col: str | None = None, headers_col: str | None = None, run_date: str | None = None) -> DataFrame:
    """A ``conversion`` and a ``metadata`` record for every response.

    ``refers_to`` is the response's own record id, or one made from its address
    and payload where the column is absent or null. ``payload_digest`` is the
    response's, ``block_digest`` the new block's. ``header``, a blank line and
    ``block`` make up the record as written to a file. The date, which every
    record must have, is the response's or else ``run_date`` (by default today's
    in UTC). Other missing values leave their header out; a null payload gives an empty text. Repeated responses
    give repeated records.
    """
    run_date = run_date or dt.datetime.now(dt.timezone.utc).date().isoformat()
    key = responses.schema[key_col].dataType.simpleString()
    given = {"uri": uri_col, "record_id": record_id_col, "date": date_col, "headers": headers_col}

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["key"] + [part.split()[0] for part in RECORDS.split(", ")]
        for batch in batches:
            for i in range(0, len(batch), 500):
                some = batch.iloc[i:i + 500].astype(object)
                some = some.where(some.notna(), None)
                yield pd.DataFrame(
                    [(k, *record) for k, *rest in some.itertuples(index=False, name=None) for record in derive(*rest)],
                    columns=names)

    rows = responses.select(F.col(key_col).alias("key"), F.col(payload_col).cast("string").alias("payload"), *[
        (F.col(c) if c else F.lit(None)).cast("string").alias(name) for name, c in given.items()])
    rows = rows.withColumn("date", F.coalesce("date", F.lit(run_date)))
    return rows.mapInPandas(build, f"key {key}, {RECORDS}").withColumnRenamed("key", key_col)
