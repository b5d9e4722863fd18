"""Records of small made-up pages."""

import hashlib
import time
from base64 import b32encode

from fieldwork.llm import warc

PAGE = ('<!DOCTYPE html><html lang="en"><head><title>A &amp; B</title><style>p{x:y}</style><script>var t="</p>";</script></head>'
        '<body><nav><a href="/one?a=1&amp;b=2">One</a></nav><!-- <p>gone</p> --><p>First  &lt;line&gt;\n here</p><p>Second</p></body>')


def test_records(spark):
    rows = [(1, "http://x.example/", PAGE, "<urn:uuid:1>", "2024-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nServer: a"),
            (2, None, None, None, None, None), (2, None, None, None, None, None), (None, "http://y.example/", "<" * 50_000, None, None, "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, rid string, at string, header string")
    out = warc.derivatives(pages, "page_id", "html", "url", "rid", "at", "header").collect()
    assert len(out) == 8
    first = {r.record_type: r for r in out if r.page_id == 1}
    text, meta = first["conversion"], first["metadata"]
    assert text.block == "One\nFirst <line> here\nSecond"
    digest = lambda s: "sha1:" + b32encode(hashlib.sha1(s.encode()).digest()).decode()
    assert text.refers_to == meta.refers_to == "<urn:uuid:1>" and text.record_id != meta.record_id
    assert text.payload_digest == digest(PAGE) and text.block_digest == digest(text.block)
    assert meta.block.split("\r\n")[:-1] == ["title: A & B", "language: en", "outlink: /one?a=1&b=2",
                                             f"source-payload-digest: {digest(PAGE)}", "source-header: HTTP/1.1 200 OK",
                                             "source-header: Server: a"]
    assert text.header.startswith("WARC/1.1\r\nWARC-Type: conversion\r\n") and f"Content-Length: {len(text.block)}\r\n" in text.header
    blank = [r for r in out if r.page_id == 2 and r.record_type == "conversion"]
    assert [r.block for r in blank] == ["", ""] and "WARC-Target-URI" not in blank[0].header and blank[0].refers_to
    assert warc.derivatives(pages.where("false"), "page_id", "html", "url").count() == 0


def test_dates_and_odd_tags(spark):
    pages = spark.createDataFrame([(1, None), (2, "2024-05-06T07:08:09Z")], "page_id long, at string").selectExpr("*", "'x' AS html", "'u' AS url")
    made = warc.derivatives(pages, "page_id", "html", "url", date_col="at", run_date="2025-01-02").collect()
    assert {(r.page_id, r.warc_date) for r in made} == {(1, "2025-01-02"), (2, "2024-05-06T07:08:09Z")}
    assert all(f"WARC-Date: {r.warc_date}\r\n" in r.header for r in made)
    source = """<a name=x>no</a><A class=c HREF = 'a>b'>1</a><a href=bare>2</a><a href="">3</a><abbr href=no><a href=>4</a><a href="open>5</a>"""
    assert warc.page_links(source) == ["a>b", "bare", "", '"open']
    assert warc.page_title("<titles>x</titles><title lang=en>A\nB</title><title>C</title>") == "A\nB"
    assert warc.page_text("kept <b>bold</b> <a href=cut") == "kept bold"


def test_very_long_pages_take_linear_time():
    start = time.monotonic()
    for part in ["<a ", "<title>", "<html ", "<p ", "<script ", "<!--", '<a href="', "<a href='x>", "<title", "</title"]:
        warc.derive(part * 200_000, "u", None, None, None)
    assert time.monotonic() - start < 60
