"""Keeping a bronze store and its fact tables up to date.

A refresh knows three things: the store (a base table of object versions that is only read,
and the versions that refreshes appended), its version index, and for every workbook the
digest of the bytes that its facts came from.  Whatever differs between the index and those
digests is extracted, so a run that stops half-way is made good by the next one, and
nothing else is ever decoded again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillgrid.plans import silver as S
from quillgrid.session import discard, exists, materialize
from quillgrid.sources import bronze as B
from quillgrid.sources import versions as V

COUNTS = list(S.COUNT_COLUMNS.values())
WORKBOOK_SCHEMA = ("path string, content_sha256 string, kind string, n_gdp long, n_trade long, n_investment long, "
                   "n_issues long, report_year int, report_month int")


class MaintainedStore:
    """A bronze store and its facts under `root`: `store/`, `index/`, `workbooks/` and one folder per fact table."""

    def __init__(self, base: DataFrame, root: str):
        self.spark, self.base, self.root = base.sparkSession, base, root
        self.added, self.index, self.workbooks = (os.path.join(root, d) for d in ("store", "index", "workbooks"))

    def objects(self) -> list[DataFrame]:
        return [self.base, *([B.read_objects(self.spark, self.added)] if exists(self.spark, self.added) else [])]

    def current(self) -> DataFrame:
        """(path, modified, content_sha256) of every current object, after indexing new versions."""
        for objects in self.objects():
            V.index_versions(objects, self.index)
        return V.current_digests(self.spark, self.index)

    def extracted(self) -> DataFrame:
        """The workbooks whose facts are written, with the digest of their bytes and their counts."""
        if not exists(self.spark, self.workbooks):
            return self.spark.createDataFrame([], WORKBOOK_SCHEMA)
        return self.spark.read.schema(WORKBOOK_SCHEMA).parquet(self.workbooks)

    def extract_changes(self) -> None:
        """Extract every current workbook whose bytes are not those that its facts came from."""
        todo = materialize(self.current().join(self.extracted(), ["path", "content_sha256"], "left_anti")
                           .select("path", "content_sha256"))
        if todo.limit(1).count():
            counts = S.extract_files(B.current_versions(*self.objects(), paths=todo), self.root)
            # Written last: only now do the workbooks count as extracted.
            done = counts.join(todo, "path").select(*self.spark.createDataFrame([], WORKBOOK_SCHEMA).columns)
            S.replace_workbooks(done, done, self.workbooks)
            discard(counts)
        discard(todo)

    def store_downloads(self, manifest: DataFrame, downloads: DataFrame) -> None:
        """Store each listed report's attachment whose key is new or held with other bytes.

        Of reports that share a key, the one with the greatest seq wins, as in `silver.bronze_files`.
        """
        ok = manifest.where((F.col("status") == "ok") & F.col("object_key").isNotNull())
        best = ok.groupBy("object_key").agg(F.max(F.struct("seq", "office_id", "year", "month", "download_fetch_id")).alias("_b"))
        chosen = best.select(F.col("object_key").alias("path"), "_b.year", "_b.month", F.col("_b.download_fetch_id").alias("fetch_id"))
        digests = downloads.where(F.col("content").isNotNull()).select("fetch_id", F.sha2("content", 256).alias("_digest"))
        held = self.current()
        new = materialize(chosen.join(digests, "fetch_id").join(held, "path", "left").where(
            ~F.col("_digest").eqNullSafe(F.col("content_sha256"))).select("path", "year", "month", "fetch_id", "modified"))
        if new.limit(1).count():
            files = downloads.select("fetch_id", "content").join(new.hint("shuffle_hash"), "fetch_id")
            # Later than the version it replaces, whatever the clock says.
            now = F.greatest(F.current_timestamp(), F.col("modified") + F.expr("INTERVAL 1 SECOND"))
            B.write_objects(files, self.added, now)
        discard(new)

    def refresh(self, manifest: DataFrame, downloads: DataFrame) -> DataFrame:
        """Store what a crawl brought, extract what changed, and report every object of the store.

        `action` is 'new', 'replaced' or 'unchanged' against the store before the crawl.
        """
        self.extract_changes()  # only the first time, or after a run that stopped
        before = materialize(self.current().select("path", F.col("content_sha256").alias("_before")))
        self.store_downloads(manifest, downloads)
        self.extract_changes()
        action = (F.when(F.col("_before").isNull(), "new").when(F.col("_before") != F.col("content_sha256"), "replaced")
                  .otherwise("unchanged"))
        return self.extracted().join(before, "path", "left").select(
            F.col("path").alias("object_key"), action.alias("action"), "content_sha256", *S.PARTITIONS, "kind", *COUNTS)
