"""Sinks and streams: idempotent silver writes, resumable extraction, bronze storage, stream restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from quillgrid.jobs import crawl, grids, silver
from quillgrid.plans import silver as S
from quillgrid.sources import bronze
from quillgrid.sources.tables import SHEET_ROWS
from quillgrid.streaming.trade import TradeStream


def _table(spark, out, name):
    return spark.read.parquet(os.path.join(out, name))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_write_silver_twice_equals_once_and_partial_rerun(spark, odd):
    out = tempfile.mkdtemp(prefix="run-")
    first = sorted(map(tuple, silver.write_silver(spark, odd, out_dir=out).collect()), key=str)
    snap = {n: _table(spark, out, n).collect() for n in S.SUBJECTS}
    again = sorted(map(tuple, silver.write_silver(spark, odd, out_dir=out).collect()), key=str)
    assert first == again
    for n in S.SUBJECTS:
        assert sorted(map(tuple, _table(spark, out, n).collect()), key=str) == sorted(map(tuple, snap[n]), key=str)
    # Rerun one report month only: other partitions stay, that one is replaced.
    wb = grids.workbooks(spark, odd)
    one = wb.picks.where(F.col("valid")).select("year", "month").first()
    rows = spark.read.schema(SHEET_ROWS).parquet(os.path.join(odd, "sheet_rows.parquet"))
    y, m = one["year"], one["month"]
    subset = rows.where(F.col("path").contains(f"/economic_report_excel_files/{y}/{m}/"))
    some = grids.Workbooks(subset)
    S.write_silver(S.fact_tables(some), S.workbooks_of(some.outputs()), out)
    for n in S.SUBJECTS:
        assert sorted(map(tuple, _table(spark, out, n).collect()), key=str) == sorted(map(tuple, snap[n]), key=str)


def test_extract_all_from_grids_counts(spark, odd):
    out = tempfile.mkdtemp(prefix="run-")
    summary = silver.extract_all_from_grids(spark, odd, out_dir=out).toPandas().set_index("path")
    trade = grids.trade(spark, odd).groupBy("path").count().toPandas().set_index("path")["count"]
    for p, n in trade.items():
        assert summary.loc[p, "n_trade"] == n
    assert len(summary) == spark.read.parquet(os.path.join(odd, "sheet_rows.parquet")).select("path").distinct().count()


def test_resume_after_stop_equals_one_run(spark, odd):
    out = tempfile.mkdtemp(prefix="run-")
    rows = spark.read.schema(SHEET_ROWS).parquet(os.path.join(odd, "sheet_rows.parquet"))
    job = S.ResumableExtraction(spark, out, n_buckets=8)
    assert job.run(rows, max_buckets=3) == 3
    assert job.run(rows) == 5
    assert job.run(rows) == 0
    tables = S.fact_tables(grids.workbooks(spark, odd))
    for name in S.SUBJECTS:
        assert _same(job.table(name, tables[name].schema).select(*tables[name].columns), tables[name])
    ref_out = tempfile.mkdtemp(prefix="run-")
    assert _same(job.summary(), silver.extract_all_from_grids(spark, odd, out_dir=ref_out))


def test_crawl_to_bronze_rerun_and_restart(spark, sf):
    out = tempfile.mkdtemp(prefix="run-")
    first = silver.crawl_to_bronze(spark, sf, out_dir=out)
    first_rows = sorted(map(tuple, first.collect()), key=str)
    again = silver.crawl_to_bronze(spark, sf, out_dir=out)
    assert sorted(map(tuple, again.collect()), key=str) == first_rows
    m = crawl.report_manifest(spark, sf).where((F.col("status") == "ok") & F.col("object_key").isNotNull())
    assert first.count() == m.select("object_key").distinct().count()
    # The stored bytes are the chosen downloads' bytes.
    got = {r["object_key"]: r["size"] for r in first.collect()}
    att = crawl.attach_responses(spark, sf).where(F.col("status") == "ok")
    keyed = m.join(att.select("office_id", "seq", "content_length"), ["office_id", "seq"])
    for r in keyed.collect():
        assert got[r["object_key"]] in {x["content_length"] for x in keyed.where(
            F.col("object_key") == r["object_key"]).collect()}


def test_trade_stream_restart_from_checkpoint(spark, odd):
    tmp = tempfile.mkdtemp(prefix="run-")
    src = os.path.join(tmp, "src")
    rows = spark.read.schema(SHEET_ROWS).parquet(os.path.join(odd, "sheet_rows.parquet"))
    parts = rows.randomSplit([0.3, 0.3, 0.4], seed=7)
    job = TradeStream(spark, os.path.join(tmp, "out"), n_buckets=8)
    parts[0].write.parquet(os.path.join(src, "a"))
    stream = lambda: spark.readStream.schema(SHEET_ROWS).option("recursiveFileLookup", "true").option(
        "maxFilesPerTrigger", 2).parquet(src)
    job.start(stream()).awaitTermination()
    # The rest arrives later, including a workbook's rows a second time; the stream restarts from its checkpoint.
    parts[1].write.parquet(os.path.join(src, "b"))
    parts[2].unionByName(parts[0].limit(50)).write.parquet(os.path.join(src, "c"))
    job2 = TradeStream(spark, os.path.join(tmp, "out"), n_buckets=8)
    job2.start(stream()).awaitTermination()
    assert _same(job2.result(), grids.trade(spark, odd))


def test_extract_all_from_grids_matches_reference_sql(spark, sf):
    from conftest import assert_same, duck
    from quillgrid.plans.extract_sql import EXTRACT_ALL_FROM_GRIDS_SQL
    out = tempfile.mkdtemp(prefix="run-")
    assert_same(silver.extract_all_from_grids(spark, sf, out_dir=out), duck(sf, EXTRACT_ALL_FROM_GRIDS_SQL))


def test_manifest_and_download_streams_in_any_order(spark, sf):
    from quillgrid.sources.tables import ARCHIVE_PAGES, ARTICLE_PAGES, DOWNLOADS
    from quillgrid.streaming.downloads import DownloadLanding
    from quillgrid.streaming.manifest import ManifestStream, as_fetches
    tmp = tempfile.mkdtemp(prefix="run-")
    schemas = {"archive_pages": ARCHIVE_PAGES, "article_pages": ARTICLE_PAGES, "downloads": DOWNLOADS}
    # Fetches arrive in three waves; downloads and articles partly before the archive pages.
    waves = {name: spark.read.schema(sc).parquet(os.path.join(sf, f"{name}.parquet")).randomSplit([1.0, 1.0, 1.0], seed=3)
             for name, sc in schemas.items()}
    order = [("downloads", 0), ("article_pages", 0), ("downloads", 1), ("archive_pages", 0), ("article_pages", 1),
             ("archive_pages", 1), ("downloads", 2), ("article_pages", 2), ("archive_pages", 2)]

    def streams():
        read = lambda n: spark.readStream.schema(schemas[n]).option("maxFilesPerTrigger", 1).option(
            "recursiveFileLookup", "true").parquet(
            os.path.join(tmp, "src", n))
        return read("archive_pages"), read("article_pages"), read("downloads")

    out = os.path.join(tmp, "out")
    for name in schemas:
        os.makedirs(os.path.join(tmp, "src", name))
    for step, (name, i) in enumerate(order):
        waves[name][i].coalesce(1).write.parquet(os.path.join(tmp, "src", name, f"w{step}"))
        if step % 3 == 2:
            a, b, c = streams()
            job = ManifestStream(spark, out)
            u = as_fetches(a, "archive").unionByName(as_fetches(b, "article")).unionByName(as_fetches(c, "download"))
            job.start(u).awaitTermination()
            land = DownloadLanding(spark, os.path.join(tmp, "landing"))
            land.start(c).awaitTermination()
    assert _same(job.result(), crawl.report_manifest(spark, sf))
    from quillgrid.jobs import streams as ST
    batch_landing = ST.stream_download_landing(spark, sf, out_dir=os.path.join(tmp, "landing-once"))
    assert _same(land.result(), batch_landing)
    assert land.result().groupBy("url").count().where("count > 1").count() == 0


def test_newer_download_replaces_stored_bytes(spark, tmp_path):
    def manifest(content):
        return spark.createDataFrame(
            [("o", seq, 2024, 1, f"{key}.xlsx", bytearray(data), f"o/economic_report_excel_files/2024/1/{key}.xlsx", "ok")
             for seq, key, data in ((1, "f", content), (2, "g", b"same"))],
            "office_id string, seq int, year int, month int, file_name string, content binary, object_key string, status string")

    store = str(tmp_path / "store")
    S.store_bronze(manifest(b"old"), store)
    S.store_bronze(manifest(b"newer"), store)
    held = {r.file_name: r["size"] for r in S.stored_objects(spark, store).collect()}
    assert held == {"f.xlsx": 5, "g.xlsx": 4}
    assert bronze.read_objects(spark, store).count() == 3  # unchanged bytes are not written again


def test_resume_with_another_bucket_count(spark, data_dir, tmp_path):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/sheet_rows.parquet")
    S.ResumableExtraction(spark, str(tmp_path), n_buckets=3).run(rows, max_buckets=1)
    job = S.ResumableExtraction(spark, str(tmp_path), n_buckets=2)
    job.run(rows)
    assert job.summary().select("path").distinct().count() == rows.select("path").distinct().count()


def test_buckets_are_extracted_together(spark, odd, tmp_path, monkeypatch):
    import threading
    both = threading.Barrier(2, timeout=60)
    extract = S.extract_outputs

    def waiting(wb):
        both.wait()  # passes only while two buckets are under way
        return extract(wb)

    monkeypatch.setattr(S, "extract_outputs", waiting)
    rows = spark.read.schema(SHEET_ROWS).parquet(os.path.join(odd, "sheet_rows.parquet"))
    assert S.ResumableExtraction(spark, str(tmp_path), n_buckets=2).run(rows) == 2
