"""Jobs over the crawl tables (archive pages, articles and downloads under a data root)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgrid.functions import periods as P
from quillgrid.operators import crawl as C
from quillgrid.session import configure, new_output_dir
from quillgrid.sources.tables import read_table


def crawl(spark: SparkSession, root: str) -> C.Crawl:
    configure(spark)
    return C.Crawl(read_table(spark, root, "archive_pages"), read_table(spark, root, "article_pages"),
                   read_table(spark, root, "downloads"))


def latest_page_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Latest successful fetch per url of each crawl table, with fetch counts."""
    parts = [C.fetch_summary(read_table(spark, root, t).select("url", "fetch_id", "fetched_at", "http_status"), s)
             for t, s in (("archive_pages", "archive"), ("article_pages", "article"), ("downloads", "download"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def extract_listing(spark: SparkSession, root: str) -> DataFrame:
    return crawl(spark, root).listing().select("office_id", "page_no", "kind", "pos", "value")


def take_until(spark: SparkSession, root: str) -> DataFrame:
    return crawl(spark, root).kept().select("office_id", "page_no", "kind", "pos", "value")


def concat_pages(spark: SparkSession, root: str) -> DataFrame:
    return crawl(spark, root).sequenced().select("office_id", "kind", "seq", "page_no", "pos", "value")


def zip_titles_links(spark: SparkSession, root: str) -> DataFrame:
    return crawl(spark, root).zipped().select("office_id", "seq", "title", "link", "link_missing")


def filter_report_titles(spark: SparkSession, root: str) -> DataFrame:
    c = crawl(spark, root)
    r = C.filter_report_titles(c.zipped(), c.phrase)
    return r.select("office_id", "seq", "rank", "title", "link", "link_missing")


def year_from_title(spark: SparkSession, root: str) -> DataFrame:
    z = crawl(spark, root).zipped()
    return z.select("office_id", "seq", "title", P.year_from_title("title").alias("year"))


def month_from_title(spark: SparkSession, root: str) -> DataFrame:
    z = crawl(spark, root).zipped()
    return z.select("office_id", "seq", "title", P.month_from_title("title").alias("title_month"))


def infer_month_sequence(spark: SparkSession, root: str) -> DataFrame:
    return crawl(spark, root).reports().select("office_id", "seq", "rank", "title_month", "month")


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    return crawl(spark, root).article_links()


def last_attachment(spark: SparkSession, root: str) -> DataFrame:
    return crawl(spark, root).attachments()


def attach_responses(spark: SparkSession, root: str) -> DataFrame:
    a = crawl(spark, root).attached()
    return a.select("office_id", "seq", "article_url", "file_url", "download_fetch_id", "content_length",
                    F.col("attach_status").alias("status"))


def report_manifest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One row per listed report, written as the table `manifest` under `out_dir`."""
    out = os.path.join(out_dir or new_output_dir(configure(spark), "manifest"), "manifest")
    rows = crawl(spark, root).manifest().select(*C.MANIFEST_COLUMNS)
    rows.write.mode("overwrite").parquet(out)
    return spark.read.schema(rows.schema).parquet(out)


def object_key(spark: SparkSession, root: str) -> DataFrame:
    return crawl(spark, root).manifest().select("office_id", "seq", "file_name", "object_key")


def page_url(spark: SparkSession, root: str) -> DataFrame:
    """Each archive fetch's page number checked against the archive's paging rule."""
    configure(spark)
    pages = read_table(spark, root, "archive_pages").select("fetch_id", "office_id", "page_no", "url")
    # One row per office is joined to its fetches, however many those are.
    base = pages.where("page_no = 1").groupBy("office_id").agg(F.min("url").alias("_base"))
    t = pages.join(base, "office_id", "left")
    expected = F.when(F.col("_base").isNotNull(), P.page_url("_base", "page_no"))
    t = t.withColumn("expected_url", expected).withColumn("url_page_no", P.page_no_from_url("url"))
    consistent = F.when(F.col("_base").isNotNull(),
                        F.coalesce((F.col("url") == F.col("expected_url"))
                                   & (F.col("url_page_no") == F.col("page_no")), F.lit(False)))
    return t.select("fetch_id", "office_id", "page_no", "expected_url", "url_page_no",
                    consistent.alias("consistent"))


def manifest_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per archive: reports found, by status, month disagreements and shared storage keys."""
    c = crawl(spark, root)
    m = c.manifest()
    offices = c.archive_pages.where(F.col("http_status") == C.OK).select("office_id").distinct()
    shared = (m.where(F.col("object_key").isNotNull()).groupBy("office_id", "object_key").count()
              .where(F.col("count") > 1).groupBy("office_id").agg(F.count("*").alias("n_shared_keys")))
    st = F.col("status")
    period = F.when(F.col("year").isNotNull() & F.col("month").isNotNull(), F.col("year") * 100 + F.col("month"))
    g = m.groupBy("office_id").agg(
        F.count("*").alias("n_reports"),
        *[F.count(F.when(st == s, 1)).alias(f"n_{s}") for s in
          ("ok", "no_link", "no_article", "no_attachment", "no_download", "no_period")],
        F.count(F.when(F.col("month_mismatch"), 1)).alias("n_month_mismatch"),
        F.min(period).alias("first_period"), F.max(period).alias("last_period"),
    )
    out = offices.join(g, "office_id", "left").join(shared, "office_id", "left")
    counts = ["n_reports", "n_ok", "n_no_link", "n_no_article", "n_no_attachment", "n_no_download",
              "n_no_period", "n_month_mismatch", "n_shared_keys"]
    return out.select("office_id", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in counts],
                      F.col("first_period").cast("int"), F.col("last_period").cast("int"))


def crawl_restart_plan(spark: SparkSession, root: str) -> DataFrame:
    """What a restarted crawl still has to do for each listed report."""
    m = crawl(spark, root).manifest()
    stored = read_table(spark, root, "report_files").select(F.col("path").alias("object_key")).distinct().withColumn(
        "_stored", F.lit(True))
    j = m.join(stored, "object_key", "left")
    action = (F.when(F.col("object_key").isNull(), "unplaced").when(F.col("_stored"), "skip")
              .when(F.col("status") == "ok", "store").otherwise("retry"))
    return j.select("office_id", "seq", "object_key", "status", action.alias("action"))
