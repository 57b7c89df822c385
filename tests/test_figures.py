"""Figures with their headings, units and text cells, on small sheets made up for the tests and on the test tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from quillgrid.functions.numbers import number_from_text
from quillgrid.functions.text import fold_py
from quillgrid.jobs import grids, series, silver
from quillgrid.plans import silver as S
from quillgrid.plans.extract import Workbooks
from quillgrid.sources.tables import SHEET_ROWS

FOLDER = "o/economic_report_excel_files"


def workbook(path: str, sheets: list[tuple[str, list[list]]]) -> list[tuple]:
    """Grid rows of a workbook; a cell is a str, a number or None."""
    cell = lambda v: (v, None) if isinstance(v, str) else (None, None if v is None else float(v))
    return [(path, "o", i, name, at, [cell(v) for v in row]) for i, (name, rows) in enumerate(sheets) for at, row in enumerate(rows)]


def trade_sheet(*lines: list, unit: str = "Triệu USD") -> list[list]:
    return [["Xuất khẩu"], [None, None, "Lượng", f"Trị giá ({unit})"], ["MẶT HÀNG CHỦ YẾU"], *lines]


@pytest.fixture(scope="module")
def grid(spark):
    labour = [["Lao động"], [None, None, "Kỳ này", "old", "Tháng "], [None, None, None, " % "], [None, "Nam", 1, None, "12,5", 7],
              ["x", None, 5], [], [None, " Nữ", None, 0]]
    rows = workbook(f"{FOLDER}/2020/5/a.xlsx", [("Lao dong", labour), ("XK", trade_sheet([None, "Gạo", 2, 3])), ("Trống", [["only"]])])
    rows += workbook(f"{FOLDER}/None/b.xlsx", [("Lao dong", labour)])
    return spark.createDataFrame(rows + rows[:4], SHEET_ROWS)


def test_figures_of_other_sheets(grid):
    got = Workbooks(grid).other_figures().orderBy("row_idx", "col").collect()
    assert [tuple(r)[1:9] for r in got] == [
        (0, "Lao dong", 3, 2, "Nam", "Kỳ này", 1.0, None), (0, "Lao dong", 3, 4, "Nam", "Tháng ", None, "12,5"),
        (0, "Lao dong", 3, 5, "Nam", None, 7.0, None), (0, "Lao dong", 6, 3, " Nữ", " % ", 0.0, None)]
    assert {(r.path, r.report_year, r.report_month) for r in got} == {(f"{FOLDER}/2020/5/a.xlsx", 2020, 5)}


def test_every_sheet_is_read_once(spark, odd, tmp_path):
    figures = silver.statistics_figures(spark, odd, str(tmp_path))
    wb = grids.workbooks(spark, odd)
    read = wb.bodies.where("role <> 'ttxh'").select("path", "sheet_idx").distinct()
    # Sheets that play a role give no figures here, unless not one of their lines has a label.
    assert figures.join(read, ["path", "sheet_idx"]).count() == 0
    assert figures.groupBy("path", "sheet_idx", "row_idx", "col").count().where("count > 1").count() == 0
    assert figures.count() > 1000


def test_values_in_million_usd(spark):
    rows = workbook(f"{FOLDER}/2018/8/a.xlsx", [("XK", [
        [None, None, None, "Nghìn USD", None, None, "Triệu USD"], [None, None, None, 5], ["Mặt hàng chủ yếu"], [None, "Gạo", 1, 2000, None, 3, 4]])])
    rows += workbook(f"{FOLDER}/2019/1/a.xlsx", [("XK", trade_sheet([None, "Gạo", 1, 3000], unit="nghìn  USD"))])
    rows += workbook(f"{FOLDER}/2019/2/a.xlsx", [("XK", trade_sheet([None, "Gạo", 1, None]))])
    rows += workbook(f"{FOLDER}/2019/3/a.xlsx", [("XK", trade_sheet([None, "Gạo", 1, 7], unit="tỷ đồng"))])
    rows += workbook(f"{FOLDER}/2019/4/a.xlsx", [("XK", [["MẶT HÀNG CHỦ YẾU"], [None, "Gạo", 1, 7]])])
    from quillgrid.plans.series import trade_in_usd
    got = trade_in_usd(Workbooks(spark.createDataFrame(rows, SHEET_ROWS)).trade_with_headings())
    assert [(r.year, r.month, r.unit_text, r.value_musd) for r in got.orderBy("year", "month").collect()] == [
        (2018, 7, "Nghìn USD", 2.0), (2018, 8, "Triệu USD", 4.0), (2019, 1, "Trị giá (nghìn  USD)", 3.0),
        (2019, 2, "Trị giá (Triệu USD)", None), (2019, 3, "Trị giá (tỷ đồng)", None), (2019, 4, None, None)]


def test_usd_series_has_the_rows_of_the_series(spark, odd):
    keys = ["office_id", "flow", "label_key", "occ", "year", "month"]
    usd = series.trade_in_usd(spark, odd).toPandas().set_index(keys).sort_index()
    plain = series.trade_monthly_series(spark, odd).toPandas().set_index(keys).sort_index()
    assert usd.index.equals(plain.index) and (usd.source_path == plain.source_path).all()
    for unit, musd, value in zip(usd.unit_text, usd.value_musd, plain.value):
        key = fold_py(unit) or ""
        want = value / 1000 if "nghinusd" in key else value if "trieuusd" in key else None
        assert musd == want or (musd != musd and (want is None or want != want))


TEXT_NUMBERS = {"15.204,5": 15204.5, "15204.5": 15204.5, "1.234": 1234, " -12 ": -12, "0,5": 0.5, "0.123": 0.123,
                "1.2345": 1.2345, "1234.567": 1234.567, "1.234.567": 1234567, "-": None, "..": None, "": None, "1,2,3": None,
                "12a": None, "1.23.456": None, "- 5": None, ",5": None, "٣": None, None: None}


def test_numbers_from_text(spark):
    got = spark.createDataFrame([(t,) for t in TEXT_NUMBERS], "t string").select("t", number_from_text(F.col("t"))).collect()
    assert {r[0]: r[1] for r in got} == TEXT_NUMBERS


def test_facts_with_recovered_numbers(spark, odd, tmp_path):
    rows = workbook(f"{FOLDER}/2020/5/a.xlsx", [("XK", trade_sheet([None, "Gạo", "1.000 ", "2,5"], [None, "Than", "..", "7"], [None, "Dầu", 1, 2]))])
    facts = S.recovered(Workbooks(spark.createDataFrame(rows, SHEET_ROWS)).facts_with_texts()).where("table = 'trade'")
    assert [(r.label, r.quantity, r.value, r.gained) for r in facts.orderBy("row_no").collect()] == [
        ("Gạo", 1000, 2.5, True), ("Than", None, 7, True), ("Dầu", 1, 2, False)]
    gained = silver.recover_text_figures(spark, odd, str(tmp_path))
    quarantined = silver.quarantine_measures(spark, odd, str(tmp_path))
    readable = [r for r in quarantined.collect() if re.search("[0-9]", r.raw_text)]
    assert 0 < gained.count() and readable
    written = spark.read.parquet(f"{tmp_path}/trade")
    before = grids.trade(spark, odd)
    n_gained = sum((r.value_text is not None and r.value is not None) for r in gained.where("subject = 'trade'").collect())
    assert written.count() == before.count()
    assert written.where("value IS NULL").count() == before.where("value IS NULL").count() - n_gained
