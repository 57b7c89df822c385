"""Cutting listings and links out of fetched HTML pages, on the executors.

Archive pages list their reports inside ``div.archive-container``: a
class-less ``h3`` title and class-less ``a`` link per item, mixed with
thumbnail and paging anchors (which carry a class).  Scripts and comments may
contain look-alike markup, so the pages are tokenised with the standard
library's :class:`html.parser.HTMLParser` rather than matched with regular
expressions.  The per-page parsing is a small helper; Spark distributes it
with ``mapInArrow``, one Arrow batch of pages at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

CONTAINER_CLASS = "archive-container"


class _ListingParser(HTMLParser):
    """Titles (class-less h3 text) and links (class-less a href) of the first listing container."""

    def __init__(self, container_class: str = CONTAINER_CLASS):
        super().__init__(convert_charrefs=True)
        self.container_class = container_class
        self.state = 0  # 0 before the container, 1 inside it, 2 after it
        self.depth = 0
        self.h3_depth = 0
        self.buf: list[str] = []
        self.text = ""  # of the current fragment, which the parser may hand over in pieces
        self.titles: list[str] = []
        self.links: list[str] = []

    def end_fragment(self, *_):
        """A tag or comment ends a text fragment."""
        self.buf.append(self.text.strip())
        self.text = ""

    handle_comment = handle_decl = handle_pi = unknown_decl = end_fragment

    def handle_starttag(self, tag, attrs):
        self.end_fragment()
        names = {k for k, _ in attrs}
        if self.state == 0:
            if tag == "div":
                cls = next((v for k, v in attrs if k == "class"), None) or ""
                if self.container_class in cls.split():
                    self.state, self.depth = 1, 1
            return
        if self.state != 1:
            return
        if tag == "div":
            self.depth += 1
        elif tag == "h3":
            if self.h3_depth:
                self.h3_depth += 1
            elif "class" not in names:
                self.h3_depth, self.buf = 1, []
        elif tag == "a" and "class" not in names and "href" in names:
            href = next(v for k, v in attrs if k == "href")
            self.links.append(href if href is not None else "")

    def handle_endtag(self, tag):
        self.end_fragment()
        if self.state != 1:
            return
        if tag == "div":
            self.depth -= 1
            if self.depth == 0:
                self.state = 2
        elif tag == "h3" and self.h3_depth:
            self.h3_depth -= 1
            if self.h3_depth == 0:
                self.titles.append("".join(self.buf))

    def handle_data(self, data):
        if self.state == 1 and self.h3_depth:
            self.text += data


class _AnchorParser(HTMLParser):
    """Every a element with an href attribute, in document order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            for k, v in attrs:
                if k == "href":
                    self.hrefs.append(v if v is not None else "")
                    break


def listing_entries(html: str | None, page_url: str | None) -> list[tuple[str, int, str, str | None]]:
    """(kind, pos, value, resolved value) of one archive page; [] without a container."""
    if not html:
        return []
    p = _ListingParser()
    p.feed(html)
    p.close()
    if p.state == 0:
        return []
    out = [("title", i, t, None) for i, t in enumerate(p.titles)]
    out += [("link", i, h, urljoin(page_url, h) if page_url else h) for i, h in enumerate(p.links)]
    return out


def page_anchors(html: str | None, url: str | None) -> list[tuple[int, str, str]]:
    """(pos, href, absolute href) of every anchor of one page."""
    if not html:
        return []
    p = _AnchorParser()
    p.feed(html)
    p.close()
    return [(i, h, urljoin(url, h) if url else h) for i, h in enumerate(p.hrefs)]


LISTING_SCHEMA = T.StructType([
    T.StructField("office_id", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("value", T.StringType()),
    T.StructField("abs_value", T.StringType()),
])

LINKS_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("href", T.StringType()),
    T.StructField("abs_href", T.StringType()),
])


def _listing_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("office_id", pa.string()), ("page_no", pa.int32()), ("kind", pa.string()),
                        ("pos", pa.int32()), ("value", pa.string()), ("abs_value", pa.string())])
    for b in batches:
        cols = {k: [] for k in schema.names}
        for office, page_no, url, html in zip(*(b.column(n).to_pylist() for n in
                                                ("office_id", "page_no", "url", "html"))):
            for kind, pos, value, abs_value in listing_entries(html, url):
                cols["office_id"].append(office)
                cols["page_no"].append(page_no)
                cols["kind"].append(kind)
                cols["pos"].append(pos)
                cols["value"].append(value)
                cols["abs_value"].append(abs_value)
        yield pa.RecordBatch.from_pydict(cols, schema=schema)


def _link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("url", pa.string()), ("pos", pa.int32()), ("href", pa.string()),
                        ("abs_href", pa.string())])
    for b in batches:
        cols = {k: [] for k in schema.names}
        for url, html in zip(b.column("url").to_pylist(), b.column("html").to_pylist()):
            for pos, href, abs_href in page_anchors(html, url):
                cols["url"].append(url)
                cols["pos"].append(pos)
                cols["href"].append(href)
                cols["abs_href"].append(abs_href)
        yield pa.RecordBatch.from_pydict(cols, schema=schema)


def extract_listing(pages: DataFrame) -> DataFrame:
    """Listing entries of archive pages (office_id, page_no, url, html), in document order per kind."""
    return pages.select("office_id", "page_no", "url", "html").mapInArrow(_listing_batches, LISTING_SCHEMA)


def extract_links(pages: DataFrame) -> DataFrame:
    """Every anchor with an href of each page (url, html), in document order."""
    return pages.select("url", "html").mapInArrow(_link_batches, LINKS_SCHEMA)
