"""Jobs that go on from what earlier runs wrote: reruns, refreshes, merges and the version index."""

from __future__ import annotations

import datetime as dt
import functools
import os

import pytest
from pyspark.sql import functions as F

from quillgrid.jobs import grids, series, store
from quillgrid.plans import merge as M
from quillgrid.plans import silver as S
from quillgrid.plans.extract import Workbooks
from quillgrid.plans.refresh import MaintainedStore
from quillgrid.sources import bronze as B
from quillgrid.sources import versions as V
from quillgrid.sources.tables import REPORT_FILES, SHEET_ROWS
from test_figures import trade_sheet, workbook
from xlsx_writer import write_xlsx

FOLDER = "o/economic_report_excel_files"
A, B_, C = (f"{FOLDER}/2020/5/{n}.xlsx" for n in "abc")


def rows(df, *cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=str)


def test_rerun_replaces_only_its_workbooks(spark, tmp_path):
    def write(*workbooks):
        wb = Workbooks(spark.createDataFrame(sum(workbooks, []), SHEET_ROWS))
        S.write_silver(S.fact_tables(wb), S.workbooks_of(wb.outputs()), str(tmp_path))

    table = lambda name, *cols: rows(spark.read.parquet(str(tmp_path / name)), *cols)
    rice, coal = [("XK", trade_sheet([None, "Gạo", 1, 2]))], [("XK", trade_sheet([None, "Than", 3, 4])), ("NK", trade_sheet([None, "Ô tô", 5, 6], ["."]))]
    write(workbook(A, rice), workbook(B_, rice), workbook(f"{FOLDER}/2020/13/d.xlsx", rice))
    assert table("issues", "path", "reason") == [(f"{FOLDER}/2020/13/d.xlsx", "bad_period"), (A, "missing_import"), (B_, "missing_import")]
    # A corrected workbook: the other one of its month keeps its rows, and the old issue goes.
    write(workbook(B_, coal))
    assert table("trade", "path", "label", "value") == [(A, "Gạo", 2.0), (B_, "Than", 4.0), (B_, "Ô tô và linh kiện", 6.0)]
    assert table("issues", "path", "reason") == [(f"{FOLDER}/2020/13/d.xlsx", "bad_period"), (A, "missing_import")]
    # Workbooks that lost their sheets leave the month empty.
    write(workbook(A, [("x", [["x"]])]), workbook(B_, [("x", [["x"]])]))
    assert table("trade", "path") == []
    write(workbook(A, rice))
    assert table("trade", "path", "label") == [(A, "Gạo")]


@functools.cache  # archives hold their time, so the same workbook made twice may differ
def xlsx(label: str, value: float) -> bytes:
    return write_xlsx([("XK", trade_sheet([None, label, 1, value])), ("NK", trade_sheet([None, label, 1, value], ["."]))])


def objects(spark, path, *versions):
    at = lambda day: dt.datetime(2026, 1, day)
    spark.createDataFrame([(p, len(c), at(day), c) for p, day, c in versions], REPORT_FILES).write.mode("append").parquet(path)
    return spark.read.schema(REPORT_FILES).parquet(path)


def test_refresh_redoes_only_changed_workbooks(spark, tmp_path, monkeypatch):
    base = objects(spark, str(tmp_path / "base"), (A, 1, b"PK\x03"), (A, 2, xlsx("Gạo", 1)), (B_, 1, xlsx("Than", 2)), (f"{FOLDER}/2020/5/B.xlsx", 1, b"x"))
    decoded = []
    monkeypatch.setattr(S, "extract_files", lambda files, out, f=S.extract_files: decoded.append(rows(files, "path")) or f(files, out))

    def refresh(*crawled):
        manifest = spark.createDataFrame([("o", i, p, 2020, 5, i, status) for i, (p, _, status) in enumerate(crawled)],
                                         "office_id string, seq int, object_key string, year int, month int, download_fetch_id long, status string")
        downloads = spark.createDataFrame([(i, c) for i, (_, c, _) in enumerate(crawled)], "fetch_id long, content binary")
        found = MaintainedStore(base, str(tmp_path / "out")).refresh(manifest, downloads)
        return {r.object_key[-6:]: (r.action, r.n_trade, r.n_issues) for r in found.collect()}

    crawl = [(A, xlsx("Dầu", 9), "ok"), (A, xlsx("Gạo", 5), "ok"), (B_, xlsx("Than", 2), "ok"), (C, xlsx("Sắt", 3), "ok"), (None, b"y", "no_period"),
             (f"{FOLDER}/2020/6/d.xlsx", None, "no_download")]
    facts = lambda: rows(spark.read.parquet(str(tmp_path / "out/trade")).where("flow = 'export'"), "path", "label", "value")
    assert refresh(*crawl) == {"a.xlsx": ("replaced", 2, 0), "b.xlsx": ("unchanged", 2, 0), "B.xlsx": ("unchanged", 0, 1), "c.xlsx": ("new", 2, 0)}
    assert facts() == [(A, "Gạo", 5.0), (B_, "Than", 2.0), (C, "Sắt", 3.0)]
    assert decoded[1] == [(A,), (C,)]
    assert {v[0] for v in refresh(*crawl).values()} == {"unchanged"} and len(decoded) == 2
    # A workbook that turns unreadable loses its facts and gains an issue.
    assert refresh((A, b"PK", "ok"))["a.xlsx"] == ("replaced", 0, 1)
    assert facts() == [(B_, "Than", 2.0), (C, "Sắt", 3.0)]
    assert (A, "corrupt") in rows(spark.read.parquet(str(tmp_path / "out/issues")), "path", "reason")


def test_refresh_after_a_stop(spark, tmp_path, monkeypatch):
    base = objects(spark, str(tmp_path / "base"), (A, 1, xlsx("Gạo", 1)))
    held = MaintainedStore(base, str(tmp_path / "out"))
    with monkeypatch.context() as m:
        m.setattr(S, "replace_workbooks", lambda *_: 1 / 0)  # stops before any fact is recorded
        with pytest.raises(ZeroDivisionError):
            held.extract_changes()
    held.extract_changes()
    assert rows(held.extracted(), "path", "n_trade") == [(A, 2)]


def test_refreshed_facts_equal_a_full_extraction(spark, sf, tmp_path):
    found = store.monthly_refresh(spark, sf, str(tmp_path / "out"))
    final = MaintainedStore(spark.read.schema(REPORT_FILES).parquet(f"{sf}/report_files.parquet"), str(tmp_path / "out"))
    counts = S.extract_files(B.current_versions(*final.objects()), str(tmp_path / "full"))
    assert rows(found, "object_key", "kind", "n_gdp", "n_trade", "n_issues") == rows(counts, "path", "kind", "n_gdp", "n_trade", "n_issues")
    for name in S.SUBJECTS:
        got, want = (spark.read.parquet(str(tmp_path / d / name)) for d in ("out", "full"))
        cols = [c for c in want.columns]
        assert got.select(cols).exceptAll(want).count() == want.exceptAll(got.select(cols)).count() == 0


def test_version_index_grows_as_one_run_would(spark, tmp_path):
    base, index = str(tmp_path / "base"), str(tmp_path / "index")
    V.index_versions(objects(spark, base, ("p", 2, b"a"), ("p", 2, b"a"), ("q", 1, b"z")), index)
    later = objects(spark, base, ("p", 5, b"b"), ("p", 3, b"a"), ("P", 1, b""), ("q", 1, b"z"))
    V.index_versions(later, index)
    V.index_versions(later, index)
    V.index_versions(later, str(tmp_path / "once"))
    got = V.version_history(V.read_index(spark, index))
    assert rows(got, "*") == rows(V.version_history(V.read_index(spark, str(tmp_path / "once"))), "*")
    assert rows(got, "path", "version", "size", "change", "is_current") == [
        ("P", 1, 0, "new", True), ("p", 1, 1, "new", False), ("p", 2, 1, "same", False), ("p", 3, 1, "changed", True), ("q", 1, 1, "new", True)]


def test_current_bytes_are_not_aggregated_or_sorted(spark, sf):
    plan = B.current_versions(spark.read.schema(REPORT_FILES).parquet(f"{sf}/report_files.parquet"))._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "content#" in line and ("Aggregate" in line or "Sort" in line)]


def test_merged_reissues(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    entries = lambda table, flag: M.series_entries(grids.workbooks(spark, root, table).outputs(), flag)
    old, new = entries("sheet_rows", False).toPandas(), entries("reissued_rows", True).toPandas()

    def latest(facts):
        facts = facts.astype(object).where(facts.notna(), None)
        best = {}
        for r in facts.itertuples(index=False):
            key, figures = tuple(r[:8]), tuple(r[8:])
            if key not in best or figures[:3] > best[key][:3]:
                best[key] = figures
        return best

    import pandas as pd
    before, after = latest(old), latest(pd.concat([old, new]))
    want = {k: ("added" if k not in before else "changed", after[k][2]) for k in after if k not in before or before[k][3:] != after[k][3:]}
    changes = series.apply_reissues(spark, root, str(tmp_path))
    assert {tuple(r[:8]): (r.change, r.source_path) for r in changes.collect()} == want and want
    again = M.merge_series(entries("reissued_rows", True), str(tmp_path / "series"))
    assert again.count() == 0
    assert spark.read.parquet(str(tmp_path / "series")).count() == len(after)


def test_folder_of_workbooks(spark, tmp_path):
    folder = tmp_path / "my files (1)"
    names = ["2020/5/a b (2).xlsx", "2020/6/c.XLSX", "2020/7/old.xls", "2020/8/broken.xlsx"]
    # The GDP sheet is not well-formed: it would fail if it were read.
    good = write_xlsx([("GDP", [["x"]]), ("XK", trade_sheet([None, "Gạo", 1, 2]))], extra_cells={(0, "B1"): "<c"})
    for name, content in zip(names, [good, xlsx("Than", 3), bytes.fromhex("D0CF11E0A1B11AE1"), good[:200]]):
        where = folder / FOLDER / name
        where.parent.mkdir(parents=True, exist_ok=True)
        where.write_bytes(content)
    got = store.trade_from_folder(spark, str(folder), str(tmp_path / "out"))
    assert rows(got, "path", "flow", "label") == [(f"{FOLDER}/{names[0]}", "export", "Gạo"), (f"{FOLDER}/{names[1]}", "export", "Than"),
                                                   (f"{FOLDER}/{names[1]}", "import", "Than")]
    assert rows(spark.read.parquet(str(tmp_path / "out/issues")), "path", "reason") == [
        (f"{FOLDER}/{names[2]}", "xls"), (f"{FOLDER}/{names[3]}", "corrupt")]
