"""Workbook decoding: real .xlsx bytes written from known grids, decoded by Spark, compared exactly."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from quillgrid.functions.text import trim_trailing_blanks
from quillgrid.sources import bronze as B
from quillgrid.sources.tables import REPORT_FILES
from quillgrid.sources.xlsx import decode_workbook, workbook_kind
from xlsx_writer import write_xlsx


def _grid(cells):
    return [(c["text"], c["num"]) for c in cells]


def test_decode_kinds_and_special_cells():
    rows = [["Tiêu đề", None, None], [], [None, "Sắt thép", 12.5, " 1.204,5 "], []]
    extra = {(0, "E3"): '<c r="E3"><f>C3*2</f><v>25</v></c>', (0, "F3"): '<c r="F3" t="e"><v>#DIV/0!</v></c>',
             (0, "G3"): '<c r="G3" t="str"><f>A1</f><v>Tiêu đề</v></c>',
             (0, "B4"): '<c r="B4" t="inlineStr"><is><r><t>Ô </t></r><r><t>tô</t></r></is></c>'}
    content = write_xlsx([("01.NK", rows), ("Trống", [])], extra_cells=extra)
    assert workbook_kind(content) == "xlsx"
    assert workbook_kind(content[: len(content) // 2]) == "corrupt"
    assert workbook_kind(bytes.fromhex("D0CF11E0A1B11AE1") + b"\0" * 64) == "xls"
    sheets = [s[1:] for s in decode_workbook(content)]
    assert [s[0] for s in sheets] == ["01.NK", "Trống"]
    name, grid, n_rows, n_cols = sheets[0]
    assert (n_rows, n_cols) == (4, 7)
    assert _grid(grid[0][1]) == [("Tiêu đề", None)]
    assert grid[1][1] == []
    assert _grid(grid[2][1]) == [(None, None), ("Sắt thép", None), (None, 12.5), (" 1.204,5 ", None), (None, 25.0),
                                 (None, None), ("Tiêu đề", None)]
    assert _grid(grid[3][1]) == [(None, None), ("Ô tô", None)]
    assert sheets[1][1:] == ([], 0, 0)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_round_trip_of_decoded_grids(spark, request, which):
    """Grids of the sheet_rows table, written as .xlsx and read back, are the same grids."""
    root = request.getfixturevalue(which)
    con = duckdb.connect()
    paths = [r[0] for r in con.execute(
        f"SELECT DISTINCT path FROM read_parquet('{root}/sheet_rows.parquet') ORDER BY path LIMIT 6").fetchall()]
    files, expected = [], []
    for i, p in enumerate(paths):
        rows = con.execute(
            f"SELECT DISTINCT ON (sheet_idx, row_idx) sheet_idx, sheet_name, row_idx, cells "
            f"FROM read_parquet('{root}/sheet_rows.parquet') WHERE path = ? ORDER BY sheet_idx, row_idx", [p]).fetchall()
        sheets: dict[int, tuple[str, dict]] = {}
        for sidx, name, ridx, cells in rows:
            sheets.setdefault(sidx, (name, {}))[1][ridx] = cells
        built = []
        for sidx in sorted(sheets):
            name, grid = sheets[sidx]
            n = max(grid) + 1
            built.append((name, [[c["text"] if c["text"] is not None else c["num"] for c in grid.get(r, [])]
                                 for r in range(n)]))
        files.append((f"ctk-x/economic_report_excel_files/2020/{i + 1}/f{i}.xlsx", write_xlsx(built, shared=i % 2 == 0),
                      built))
    now = dt.datetime(2026, 1, 1)
    df = spark.createDataFrame([(p, len(c), now, c) for p, c, _ in files], REPORT_FILES)
    got = B.sheet_rows(B.decode(df)).select("path", "sheet_idx", "sheet_name", "row_idx",
                                            trim_trailing_blanks("cells").alias("cells"))
    got_rows = {(r["path"], r["sheet_idx"], r["row_idx"]): (r["sheet_name"], [(c["text"], c["num"]) for c in r["cells"]])
                for r in got.collect()}
    want = {}
    for p, _, built in files:
        for sidx, (name, rows) in enumerate(built):
            last = max((i for i, r in enumerate(rows) if any(v is not None for v in r)), default=-1)
            for ridx in range(last + 1):
                vals = rows[ridx]
                width = max((j + 1 for j, v in enumerate(vals) if v is not None), default=0)
                want[(p, sidx, ridx)] = (name, [(v, None) if isinstance(v, str) else (None, v) if v is not None
                                                else (None, None) for v in vals[:width]])
    assert got_rows == want


def test_store_listing_and_current_versions(spark, tmp_path):
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    good = write_xlsx([("NK", [["a"]])])
    rows = [("o/economic_report_excel_files/2026/1/a.xlsx", len(good), t0, good),
            ("o/economic_report_excel_files/2026/1/a.xlsx", 3, t1, b"PK\x03"),
            ("o/economic_report_excel_files/2026/None/b.xls", 8, t0, bytes.fromhex("D0CF11E0A1B11AE1"))]
    spark.createDataFrame(rows, REPORT_FILES).write.parquet(str(tmp_path / "objects"))
    df = spark.read.schema(REPORT_FILES).parquet(str(tmp_path / "objects"))
    listed = {r["path"]: (r["size"], r["n_versions"]) for r in B.list_objects(df).collect()}
    assert listed == {rows[0][0]: (3, 2), rows[2][0]: (8, 1)}
    assert B.list_objects(df, "o/economic_report_excel_files/2026/1/").count() == 1
    scanned = {r["path"]: (r["year"], r["month"], r["kind"]) for r in B.scan_workbooks(df).collect()}
    assert scanned == {rows[0][0]: (2026, 1, "corrupt"), rows[2][0]: (2026, None, "xls")}
    cat = B.sheet_catalog(B.decode(B.current_versions(df))).collect()
    assert sorted((r["path"], r["error"]) for r in cat) == [(rows[0][0], "corrupt"), (rows[2][0], "xls")]


def test_bronze_store_round_trip(spark):
    out = tempfile.mkdtemp(prefix="run-")
    store = os.path.join(out, "store")
    files = spark.createDataFrame([("o/economic_report_excel_files/2026/3/a.xlsx", b"abc", 2026, 3)],
                                  "path string, content binary, year int, month int")
    B.write_objects(files, store)
    B.write_objects(files.withColumn("content", F.lit(b"abcd")), store)
    cur = B.current_versions(B.read_objects(spark, store)).collect()
    assert [(r["path"], bytes(r["content"])) for r in cur] == [("o/economic_report_excel_files/2026/3/a.xlsx",
                                                                 b"abcd")]
