"""Forecasts of made-up series, and workbooks filed by their own titles."""

from __future__ import annotations

import pytest

from quillgrid.plans.forecast import forecast_values
from quillgrid.plans.refile import refile
from quillgrid.sources import bronze as B
from xlsx_writer import write_xlsx

SCHEMA = "office_id string, flow string, label_key string, occ int, year int, month int, value_musd double"
FOLDER = "o/economic_report_excel_files"


def season(at: int) -> float:
    """Grows by a tenth a year, with a peak in June."""
    return (100 + 50 * (at % 12 == 5)) * 1.1 ** (at // 12)


def test_forecasts(spark):
    value = lambda at: 1000 * season(at) if at == 20 else season(at)  # one typing error
    rows = [("o", "export", "gao", 1, 2000 + at // 12, at % 12 + 1, value(at)) for at in range(48)]
    rows += [("o", "export", "che", 1, 2003, m, 5.0) for m in range(1, 12)]  # too few figures
    rows += [("p", "import", "than", 1, 2000 + at // 12, at % 12 + 1, None if at % 2 else 8.0) for at in range(30)]
    got = forecast_values(spark.createDataFrame(rows, SCHEMA)).collect()
    rice = {(r.year - 2000) * 12 + r.month - 1: r for r in got if r.label_key == "gao"}
    assert sorted(rice) == list(range(42, 54))
    for at, r in rice.items():
        assert r.is_test == (at < 48) and r.actual == (season(at) if at < 48 else None)
        assert r.forecast == pytest.approx(season(at), rel=0.01)
    assert {r.label_key for r in got} == {"gao", "than"}
    assert all(r.forecast == 8.0 for r in got if r.label_key == "than")
    changed = [(*r[:6], 1.0) if r[2] == "gao" and (r[4], r[5]) > (2003, 6) else r for r in rows]
    again = forecast_values(spark.createDataFrame(changed, SCHEMA)).where("is_test AND label_key = 'gao'").collect()
    assert {r.month: r.forecast for r in again} == {r.month: r.forecast for r in rice.values() if r.is_test}


def test_refiled_workbooks(spark, tmp_path):
    def book(*titles: str) -> bytes:
        return write_xlsx([("a", [[t, "Tháng 1 năm 1999"] for t in titles])])

    files = {f"{FOLDER}/2020/5/a b.xlsx": book("Xuất khẩu THÁNG 4\u00a0 NĂM 2020", "tha\u0301ng 4 năm 2020; tháng 3 năm 2020", "tháng 3 năm 2020"),
             f"{FOLDER}/2020/4/a b.xlsx": book("x"),  # keeps its place, and the first is displaced
             f"{FOLDER}/2020/6/c.xlsx": book("tháng 13 năm 2020", "tháng 7 năm 2020", "tháng 12 năm 2019"),
             f"{FOLDER}/2020/7/d.xls": b"x"}
    rows = [(path, content, 2020, 1) for path, content in files.items()]
    B.write_objects(spark.createDataFrame(rows, "path string, content binary, year int, month int"), str(tmp_path / "old"))
    got = {r.object_key[len(FOLDER) + 6:]: (r.sheet_month, r.final_key[len(FOLDER) + 6:], r.is_stored)
           for r in refile(B.read_objects(spark, str(tmp_path / "old")), str(tmp_path / "new")).collect()}
    assert got == {"5/a b.xlsx": (4, "4/a b.xlsx", False), "4/a b.xlsx": (None, "4/a b.xlsx", True),
                   "6/c.xlsx": (7, "7/c.xlsx", True), "7/d.xls": (None, "7/d.xls", True)}
    stored = B.read_objects(spark, str(tmp_path / "new/store"))
    assert {r.path: bytes(r.content) for r in stored.collect()}[f"{FOLDER}/2020/7/c.xlsx"] == files[f"{FOLDER}/2020/6/c.xlsx"]
    assert refile(stored, str(tmp_path / "again")).where("object_key <> final_key OR NOT is_stored").count() == 0
