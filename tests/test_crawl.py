"""Crawl operators: hand-written pages and a plain-Python replay of the whole manifest job."""

from __future__ import annotations

import os
import unicodedata

import duckdb
import pytest

from conftest import assert_same
from quillgrid.functions import periods as P
from quillgrid.functions.text import fold_py
from quillgrid.jobs import crawl as J
from quillgrid.sources.html import listing_entries, page_anchors

# A made-up archive page: look-alike markup in a script and a comment, a thumbnail
# anchor with a class, an anchor outside the container, and paging anchors.
ARCHIVE = """<html><head><script>var s = "<div class='archive-container'><h3>x</h3><a href='/s'>s</a></div>";</script>
</head><body><a href="/out">outside</a><!-- <div class="archive-container"><h3>c</h3></div> -->
<div class="wrap archive-container"><div class="item"><a class="thumb" href="/t1">t</a>
<h3>
  <a href="https://h.example/r1/">  Báo cáo &amp; tháng 3
</a>  </h3></div>
<div class="item"><h3 class="x">classed title</h3><a href="/r2/">r2</a><h3><a href="/r3/">A <b>B</b> C</a></h3></div>
<div class="nav"><a class="page-numbers" href="?paged=2">2</a></div></div>
<div><h3>after</h3><a href="/after">after</a></div></body></html>"""


def test_listing_entries():
    got = listing_entries(ARCHIVE, "https://h.example/list/?paged=1")
    titles = [(p, v) for k, p, v, _ in got if k == "title"]
    links = [(p, v, a) for k, p, v, a in got if k == "link"]
    assert titles == [(0, "Báo cáo & tháng 3"), (1, "ABC")]
    assert links == [(0, "https://h.example/r1/", "https://h.example/r1/"), (1, "/r2/", "https://h.example/r2/"),
                     (2, "/r3/", "https://h.example/r3/")]


def test_no_container():
    assert listing_entries("<html><body><h3>a</h3><a href='/x'>x</a></body></html>", "https://h.example/") == []


def test_page_anchors_and_last_attachment(spark):
    # A made-up article page with its attachments in document order.
    html = ('<p><a href="a.xls">a</a><a class="c" href="/f/b.xlsx">b</a><a href="c.XLSX">c</a>'
            '<a href="d.xlsx?v=2">d</a><a name="x">no href</a></p><!-- <a href="e.xlsx">e</a> -->')
    anchors = page_anchors(html, "https://h.example/2025/01/r/")
    assert [h for _, h, _ in anchors] == ["a.xls", "/f/b.xlsx", "c.XLSX", "d.xlsx?v=2"]
    assert anchors[1][2] == "https://h.example/f/b.xlsx"
    from quillgrid.operators.crawl import last_attachment
    articles = spark.createDataFrame([("https://h.example/2025/01/r/",)], "url string")
    links = spark.createDataFrame([("https://h.example/2025/01/r/", p, h, a) for p, h, a in anchors],
                                  "url string, pos int, href string, abs_href string")
    row = last_attachment(articles, links).first()
    assert (row["file_url"], row["file_name"], row["has_attachment"]) == ("https://h.example/f/b.xlsx", "b.xlsx", True)


def test_infer_month_sequence(spark):
    from quillgrid.operators.crawl import infer_month_sequence
    df = spark.createDataFrame([("o", i, i, m) for i, m in enumerate([None, 2, 1, 12, 10])],
                               "office_id string, seq int, rank int, title_month int")
    got = [r["month"] for r in infer_month_sequence(df).orderBy("rank").collect()]
    assert got == [None, 2, 1, 12, 11]


# ---- A plain-Python replay of the crawl, used as the oracle on the test tables -------------

MONTHS = {1: ("1", "một"), 2: ("2", "hai"), 3: ("3", "ba", "quý i"), 4: ("4", "bốn", "tư"), 5: ("5", "năm"),
          6: ("6", "sáu", "quý ii"), 7: ("7", "bảy"), 8: ("8", "tám"), 9: ("9", "chín", "quý iii"),
          10: ("10", "mười"), 11: ("11", "mười một"), 12: ("12", "mười hai", "quý iv")}


def _latest_ok(rows, key):
    best = {}
    for r in rows:
        if r["http_status"] != 200:
            continue
        k = key(r)
        if k not in best or (r["fetched_at"], r["fetch_id"]) > (best[k]["fetched_at"], best[k]["fetch_id"]):
            best[k] = r
    return best


def replay_manifest(root: str, token: str = "2024") -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")

    def table(name):
        cur = con.execute(f"SELECT * FROM read_parquet('{os.path.join(root, name + '.parquet')}')")
        cols = [d[0] for d in cur.description]
        return [dict(zip(cols, r)) for r in cur.fetchall()]

    pages = _latest_ok(table("archive_pages"), lambda r: (r["office_id"], r["page_no"]))
    articles = _latest_ok(table("article_pages"), lambda r: r["url"])
    downloads = _latest_ok(table("downloads"), lambda r: r["url"])
    out = []
    for office in sorted({o for o, _ in pages}):
        nos = sorted(p for o, p in pages if o == office)
        titles, links, stop_page = [], [], None
        for no in nos:
            page = pages[(office, no)]
            entries = listing_entries(page["html"], page["url"])
            if stop_page is None:
                for k, _, v, _ in entries:
                    if k == "title":
                        if token in v:
                            stop_page = no
                            break
                        titles.append(v)
            if stop_page is not None and no > stop_page:
                continue
            for k, _, v, a in entries:
                if k == "link":
                    if token in v:
                        break
                    links.append((v, a))
        reports = []
        for seq, t in enumerate(titles):
            link = links[seq] if seq < len(links) else (None, None)
            if "baocaotinhhinhkinhtexahoi" in fold_py(t.lower()):
                reports.append((seq, t, link))
        seed = None
        for rank, (seq, t, (link, abs_link)) in enumerate(reports):
            low = t.lower()
            tail = low[-4:]
            year = int(tail) if len(tail) == 4 and tail.isdigit() and tail.isascii() else None
            head = low[:-8] if len(low) > 8 else ""
            tm = max((m for m, toks in MONTHS.items() if any(x in head for x in toks)), default=None)
            if seed is None and tm is not None:
                seed = (rank, tm)
            month = None if seed is None else ((seed[1] - 1 - (rank - seed[0])) % 12) + 1
            file_url = file_name = None
            if link is None:
                status = "no_link"
            elif abs_link not in articles:
                status = "no_article"
            else:
                art = articles[abs_link]
                hits = [a for _, h, a in page_anchors(art["html"], art["url"]) if h.endswith((".xls", ".xlsx"))]
                file_url = hits[-1] if hits else None
                file_name = file_url.rsplit("/", 1)[-1] if file_url else None
                if file_url is None:
                    status = "no_attachment"
                elif file_url not in downloads:
                    status = "no_download"
                else:
                    status = "ok"
            if status == "ok" and (year is None or month is None):
                status = "no_period"
            key = (f"{office}/economic_report_excel_files/{year}/{month}/{file_name}"
                   if None not in (year, month, file_name) else None)
            out.append((office, seq, t, abs_link, file_url, file_name, year, month, tm,
                        tm is not None and tm != month, key, status))
    return out


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_report_manifest_matches_replay(spark, request, which):
    import pandas as pd
    root = request.getfixturevalue(which)
    cols = ["office_id", "seq", "title", "article_url", "file_url", "file_name", "year", "month", "title_month",
            "month_mismatch", "object_key", "status"]
    expected = pd.DataFrame(replay_manifest(root), columns=cols)
    assert_same(J.report_manifest(spark, root), expected, cols)


def test_nfd_titles_are_reports(spark):
    title = unicodedata.normalize("NFD", "BÁO CÁO TÌNH HÌNH KINH TẾ - XÃ HỘI tháng 5 năm 2025")
    assert "baocaotinhhinhkinhtexahoi" in fold_py(title.lower())


def test_text_with_a_bare_angle_bracket():
    page = "<div class='archive-container'><h3> a < b &amp; c <!-- x --> d <b> e</b>f </h3></div>"
    assert [e[2] for e in listing_entries(page, None)] == ["a < b & cdef"]


def test_page_number_of_urls(spark):
    urls = {"https://h.example/x y?paged=3": 3, "https://h.example/?a=1&paged=4#paged=5": 4, "https://h.example/?unpaged=3": 1,
            "https://h.example/": 1, "https://h.example/?paged=x": None, "https://h.example/?paged=": None, "https://h.example/#?paged=2": 1}
    got = spark.createDataFrame([(u,) for u in urls], "u string").select("u", P.page_no_from_url("u")).collect()
    assert dict(map(tuple, got)) == urls


def test_the_manifest_is_written_without_reading_attachments(spark, sf, tmp_path):
    got = J.report_manifest(spark, sf, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "manifest")).count() == got.count() > 0
    plan = J.crawl(spark, sf).manifest()._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan.replace("content_type", "")
