"""Crawl operators: from fetched archive pages, articles and downloads to a report manifest.

A crawl fetches every archive listing page, then each report article, then
its spreadsheet attachment.  The tables hold every fetch (failed ones and
repeats included), so each step first keeps the latest successful fetch per
page or url.  The listing logic is positional (the i-th title goes with the
i-th link of the archive), so order is carried as ``(page_no, pos)`` and
``seq`` columns.  Archive-wide positions are computed in two steps, counts
per page (or block of entries) with a running sum over those few rows, then
numbering inside each page, so no step gathers a whole archive in one task
however large an archive grows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillgrid.functions import periods as P
from quillgrid.functions.text import fold_key
from quillgrid.sources import html as H
from quillgrid.session import materialize

OK = 200
STOP_TOKEN = "2024"
REPORT_PHRASE = "baocaotinhhinhkinhtexahoi"  # "Báo cáo tình hình kinh tế - xã hội", folded
ATTACHMENT_SUFFIXES = (".xls", ".xlsx")


def latest_success(fetches: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """Per key, the latest fetch with status 200 (ties: larger fetch_id), carrying the payload columns.

    A max over a struct ordered by (fetched_at, fetch_id) is a plain aggregation,
    so every task keeps only its own best fetch per key before the shuffle.
    """
    best = F.max(F.when(F.col("http_status") == OK,
                        F.struct("fetched_at", "fetch_id", *payload)))
    return (fetches.groupBy(*keys).agg(best.alias("_b")).where(F.col("_b").isNotNull())
            .select(*keys, *[F.col(f"_b.{c}").alias(c) for c in ["fetched_at", "fetch_id", *payload]]))


def fetch_summary(fetches: DataFrame, source: str) -> DataFrame:
    """Per url with a successful fetch: the chosen fetch and the counts of all and failed fetches."""
    best = F.max(F.when(F.col("http_status") == OK, F.struct("fetched_at", "fetch_id")))
    g = fetches.groupBy("url").agg(
        best.alias("_b"), F.count("*").alias("n_fetches"),
        F.count(F.when(F.col("http_status") != OK, 1)).alias("n_failed"),
    ).where(F.col("_b").isNotNull())
    return g.select(F.lit(source).alias("source"), "url", F.col("_b.fetch_id").alias("fetch_id"),
                    F.col("_b.fetched_at").alias("fetched_at"), "n_fetches", "n_failed")


def latest_archive_pages(archive_pages: DataFrame) -> DataFrame:
    return latest_success(archive_pages, ["office_id", "page_no"], ["url", "html"])


def latest_articles(article_pages: DataFrame) -> DataFrame:
    return latest_success(article_pages, ["url"], ["html"])


def latest_downloads(downloads: DataFrame, with_content: bool = False, with_length: bool = True) -> DataFrame:
    """Latest successful download per url; its bytes are only read for their length or the bytes themselves."""
    if not with_length and not with_content:
        return latest_success(downloads, ["url"], [])
    d = downloads.withColumn("content_length", F.length("content").cast("long"))
    return latest_success(d, ["url"], ["content_length", *(["content"] if with_content else [])])


def cut_and_number(listing: DataFrame, token: str = STOP_TOKEN) -> DataFrame:
    """Cut each archive at the stop token and number the kept titles and links across pages.

    Titles from the first title holding the token on are dropped; pages after
    that title's page contribute no links, and on every page links stop
    before the first link holding the token.  Positions are dense from 0 per
    page and kind, and what a page keeps is a prefix of its entries, so one
    aggregation per page (sizes and first token hits), a running sum over
    those page rows per archive and one join give every kept entry its
    archive-wide ``seq``; no step gathers an archive's entries in one task.
    """
    kind, pos, v = F.col("kind"), F.col("pos"), F.col("value")
    pages = listing.groupBy("office_id", "page_no").agg(
        F.count(F.when(kind == "title", 1)).alias("_n_t"),
        F.count(F.when(kind == "link", 1)).alias("_n_l"),
        F.min(F.when((kind == "title") & v.contains(token), pos)).alias("_t_hit"),
        F.min(F.when((kind == "link") & v.contains(token), pos)).alias("_l_hit"),
    )
    office = Window.partitionBy("office_id")
    stop_page = F.min(F.when(F.col("_t_hit").isNotNull(), F.col("page_no"))).over(office)
    pages = pages.withColumn("_stop_page", stop_page)
    before, at = F.col("_stop_page").isNull() | (F.col("page_no") < F.col("_stop_page")), F.col(
        "page_no") == F.col("_stop_page")
    keep_t = F.when(before, F.col("_n_t")).when(at, F.col("_t_hit")).otherwise(0)
    keep_l = F.when(before | at, F.coalesce(F.col("_l_hit"), F.col("_n_l"))).otherwise(0)
    pages = pages.select("office_id", "page_no", keep_t.alias("_keep_t"), keep_l.alias("_keep_l"))
    running = office.orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    pages = pages.select("office_id", "page_no", "_keep_t", "_keep_l",
                         F.coalesce(F.sum("_keep_t").over(running), F.lit(0)).alias("_off_t"),
                         F.coalesce(F.sum("_keep_l").over(running), F.lit(0)).alias("_off_l"))
    j = listing.join(pages, ["office_id", "page_no"])
    title = kind == "title"
    kept = j.where(pos < F.when(title, F.col("_keep_t")).otherwise(F.col("_keep_l")))
    seq = (F.when(title, F.col("_off_t")).otherwise(F.col("_off_l")) + pos).cast("int")
    return kept.withColumn("seq", seq).drop("_keep_t", "_keep_l", "_off_t", "_off_l")


def take_until(listing: DataFrame, token: str = STOP_TOKEN) -> DataFrame:
    """The listing entries a crawl keeps before it stops at the token (see :func:`cut_and_number`)."""
    return cut_and_number(listing, token).drop("seq")


def number_in_blocks(df: DataFrame, group: list[str], block: str, order: str | list[str], out: str) -> DataFrame:
    """0-based rank of each row within its group by (block, order), computed without a per-group window.

    Rows are counted per (group, block); a running sum over the block counts
    (one row per block) gives each block's offset, and rows are numbered
    inside their block, which is bounded.
    """
    counts = df.groupBy(*group, block).agg(F.count("*").alias("_n"))
    w = Window.partitionBy(*group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    inner = Window.partitionBy(*group, block).orderBy(*([order] if isinstance(order, str) else order))
    numbered = df.withColumn("_in", F.row_number().over(inner) - 1)
    return (numbered.join(offsets, [*group, block]).withColumn(out, (F.col("_off") + F.col("_in")).cast("int"))
            .drop("_off", "_in"))


def zip_titles_links(seqd: DataFrame) -> DataFrame:
    """Pair the i-th title with the i-th link of the archive; surplus links are dropped."""
    titles = seqd.where(F.col("kind") == "title").select(
        "office_id", "seq", F.col("value").alias("title"))
    links = seqd.where(F.col("kind") == "link").select(
        "office_id", "seq", F.col("value").alias("link"), F.col("abs_value").alias("link_abs"),
        F.col("page_no").alias("link_page_no"))
    z = titles.join(links, ["office_id", "seq"], "left")
    return z.withColumn("link_missing", F.col("link").isNull())


RANK_BLOCK = 1024  # listing entries per block when ranking report titles


def filter_report_titles(zipped: DataFrame, phrase: str = REPORT_PHRASE) -> DataFrame:
    """Keep report titles (folded title contains the phrase) and rank them per archive from 0."""
    kept = zipped.where(fold_key(F.lower("title")).contains(phrase))
    kept = kept.withColumn("_block", F.floor(F.col("seq") / RANK_BLOCK))
    return number_in_blocks(kept, ["office_id"], "_block", "seq", "rank").drop("_block")


def infer_month_sequence(reports: DataFrame) -> DataFrame:
    """Months counted back one per report from the first title whose month can be read.

    Expects ``rank`` and ``title_month``; adds ``month``.  The seed is one
    aggregation per archive, joined back.
    """
    seeds = (reports.where(F.col("title_month").isNotNull()).groupBy("office_id")
             .agg(F.min(F.struct(F.col("rank").alias("r"), F.col("title_month").alias("m"))).alias("_seed")))
    t = reports.join(seeds, "office_id", "left")
    k = F.col("rank") - F.col("_seed.r")
    month = F.when(k >= 0, F.pmod(F.col("_seed.m") - 1 - k, F.lit(12)) + 1).cast("int")
    return t.withColumn("month", month).drop("_seed")


def last_attachment(articles: DataFrame, links: DataFrame) -> DataFrame:
    """Per fetched article, the last link whose href ends in .xls or .xlsx (case-sensitive)."""
    href = F.col("href")
    ends = None
    for s in ATTACHMENT_SUFFIXES:
        ends = href.endswith(s) if ends is None else (ends | href.endswith(s))
    best = links.where(ends).groupBy("url").agg(
        F.max(F.struct("pos", "abs_href")).getField("abs_href").alias("file_url"))
    out = articles.select("url").join(best, "url", "left")
    return out.select("url", "file_url", P.file_name_of("file_url").alias("file_name"),
                      F.col("file_url").isNotNull().alias("has_attachment"))


def attach_status(link: Column, article_ok: Column, file_url: Column, download_ok: Column) -> Column:
    return (F.when(link.isNull(), "no_link").when(~article_ok, "no_article")
            .when(file_url.isNull(), "no_attachment").when(~download_ok, "no_download").otherwise("ok"))


class Crawl:
    """The crawl tables and every derived step, evaluated lazily."""

    def __init__(self, archive_pages: DataFrame, article_pages: DataFrame, downloads: DataFrame,
                 stop_token: str = STOP_TOKEN, phrase: str = REPORT_PHRASE):
        self.archive_pages = archive_pages
        self.article_pages = article_pages
        self.downloads = downloads
        self.stop_token = stop_token
        self.phrase = phrase

    def pages(self) -> DataFrame:
        return latest_archive_pages(self.archive_pages)

    @cached_property
    def _listing(self) -> DataFrame:
        # Parsed once: the archive-wide steps below read the listing several times.
        return materialize(H.extract_listing(self.pages()))

    def listing(self) -> DataFrame:
        return self._listing

    def sequenced(self) -> DataFrame:
        """Kept listing entries with their archive-wide number per kind."""
        return cut_and_number(self.listing(), self.stop_token)

    def kept(self) -> DataFrame:
        return self.sequenced().drop("seq")

    def zipped(self) -> DataFrame:
        return zip_titles_links(self.sequenced())

    @cached_property
    def _reports(self) -> DataFrame:
        r = filter_report_titles(self.zipped(), self.phrase)
        r = r.withColumn("year", P.year_from_title("title")).withColumn("title_month", P.month_from_title("title"))
        return materialize(infer_month_sequence(r))

    def reports(self) -> DataFrame:
        """Report titles with rank, year, title month and inferred month."""
        return self._reports

    def articles(self) -> DataFrame:
        return latest_articles(self.article_pages)

    @cached_property
    def _article_links(self) -> DataFrame:
        return materialize(H.extract_links(self.articles()))

    def article_links(self) -> DataFrame:
        return self._article_links

    def attachments(self) -> DataFrame:
        return last_attachment(self.articles(), self.article_links())

    def attached(self, with_content: bool = False, with_length: bool = True) -> DataFrame:
        """Report rows joined to their article, attachment and download, with a status."""
        r = self.reports().withColumnRenamed("link_abs", "article_url")
        art = self.attachments().select(F.col("url").alias("article_url"), "file_url", "file_name",
                                        F.lit(True).alias("_article_ok"))
        latest = latest_downloads(self.downloads, with_content, with_length)
        payload = [c for c in ("content_length", "content") if c in latest.columns]
        dl = latest.select(F.col("url").alias("file_url"), F.col("fetch_id").alias("download_fetch_id"), *payload,
                           F.lit(True).alias("_download_ok"))
        j = r.join(art, "article_url", "left").join(dl, "file_url", "left")
        art_ok = F.coalesce(F.col("_article_ok"), F.lit(False))
        dl_ok = F.coalesce(F.col("_download_ok"), F.lit(False))
        status = attach_status(F.col("link"), art_ok, F.col("file_url"), dl_ok)
        j = j.withColumn("attach_status", status)
        for name in {"content_length", "download_fetch_id"} & set(j.columns):
            j = j.withColumn(name, F.when(F.col("attach_status") == "ok", F.col(name)))
        return j.drop("_article_ok", "_download_ok")

    def manifest(self, with_content: bool = False) -> DataFrame:
        a = self.attached(with_content, with_length=False)
        key = P.object_key("office_id", "year", "month", "file_name")
        status = F.when((F.col("attach_status") == "ok") & (F.col("year").isNull() | F.col("month").isNull()),
                        F.lit("no_period")).otherwise(F.col("attach_status"))
        mismatch = F.col("title_month").isNotNull() & (F.col("title_month") != F.col("month"))
        return (a.withColumn("object_key", key).withColumn("status", status)
                .withColumn("month_mismatch", F.coalesce(mismatch, F.lit(False))))


MANIFEST_COLUMNS = ["office_id", "seq", "title", "article_url", "file_url", "file_name", "year", "month",
                    "title_month", "month_mismatch", "object_key", "status"]
