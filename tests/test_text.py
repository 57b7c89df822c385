"""Folding, title parsing and period functions, on hand-written cases and generated strings."""

from __future__ import annotations

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quillgrid.functions import periods as P
from quillgrid.functions.text import fold_key, fold_py

FOLD_CASES = [
    ("Tổng sản phẩm trong nước (GDP)!!!", "tongsanphamtrongnuocgdp", "tongsanphamtrongnuocgdp"),
    ("MẶT HÀNG CHỦ YẾU", "mathangchuyeu", "mathangchuyeu"),
    (unicodedata.normalize("NFD", "MẶT HÀNG CHỦ YẾU"), "mathangchuyeu", "mathangchuyeu"),
    ("Vốn đầu tư", "vondautu", "vonautu"),
    ("12.VĐTTXH", "vdttxh", "vttxh"),
    ("Straße", "strae", "strae"),
]


def _fold_spark(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", fold_key("t").alias("k"), fold_key("t", map_d=False).alias("s")).collect()
    return {r["t"]: (r["k"], r["s"]) for r in rows}


def test_fold_cases(spark):
    got = _fold_spark(spark, [t for t, _, _ in FOLD_CASES])
    for text, key, strict in FOLD_CASES:
        assert got[text] == (key, strict), text


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=0x2FFF), max_size=12),
                min_size=1, max_size=20))
def test_fold_agrees_with_unicode_decomposition(spark, texts):
    got = _fold_spark(spark, texts)
    for t in texts:
        assert got[t] == (fold_py(t), fold_py(t, map_d=False))
        # Laws: NFC and NFD give one key; folding a key changes nothing.
        assert fold_py(unicodedata.normalize("NFD", t)) == fold_py(unicodedata.normalize("NFC", t))
        assert fold_py(got[t][0]) == got[t][0]


TITLE = "Báo cáo tình hình kinh tế - xã hội "
TITLE_CASES = [
    ("quý I năm 2026", 2026, 3),
    ("quý III và 9 tháng năm 2025", 2025, 9),
    ("quý IV và năm 2025", 2025, 12),
    ("tháng Năm và 5 tháng đầu năm 2025", 2025, 5),
    ("tháng Mười Một năm 2025", 2025, 11),
    ("tháng 4/2025", 2025, None),
    ("tháng 4 năm 2025 (sửa)", None, 5),
    ("tháng 4 năm 2025 ", None, 4),
]


def test_titles(spark):
    df = spark.createDataFrame([(TITLE + e,) for e, _, _ in TITLE_CASES], "title string")
    rows = df.select("title", P.year_from_title("title").alias("y"), P.month_from_title("title").alias("m")).collect()
    got = {r["title"]: (r["y"], r["m"]) for r in rows}
    for e, y, m in TITLE_CASES:
        assert got[TITLE + e] == (y, m), e


def test_nfd_title_matches_only_unaccented_tokens(spark):
    t = unicodedata.normalize("NFD", TITLE + "tháng Mười năm 2025")
    df = spark.createDataFrame([(t,)], "title string")
    # Decomposed, "mười" no longer matches, but "Báo" now holds the plain token "ba" (March).
    assert df.select(P.month_from_title("title")).first()[0] == 3


def test_path_period(spark):
    cases = [
        ("ctk-1/economic_report_excel_files/2026/3/a.xlsx", 2026, 3, True),
        ("ctk-1/economic_report_excel_files/2026/03/a.xlsx", 2026, 3, True),
        ("ctk-1/economic_report_excel_files/2026/None/a.xlsx", 2026, None, False),
        ("ctk-1/economic_report_excel_files/2026/13/a.xlsx", 2026, 13, False),
        ("ctk-1/other/2026/3/a.xlsx", None, None, False),
    ]
    df = spark.createDataFrame([(p,) for p, *_ in cases], "path string")
    y, m = P.path_period("path")
    rows = df.select("path", y.alias("y"), m.alias("m")).withColumn("v", P.period_valid("y", "m")).collect()
    got = {r["path"]: (r["y"], r["m"], r["v"]) for r in rows}
    for p, yy, mm, v in cases:
        assert got[p] == (yy, mm, v), p


def test_layouts(spark):
    cases = [(2018, 9, "current", 3, "single"), (2018, 12, "current", 4, "annual"), (2019, 3, "current", 1, "single"),
             (2019, 6, "current", 2, "quarterly"), (2018, 8, "legacy", None, None), (2018, 6, "legacy", 2, "single")]
    df = spark.createDataFrame([(y, m) for y, m, *_ in cases], "year int, month int")
    q = P.quarter_of("month")
    rows = df.select("year", "month", P.trade_layout("year", "month").alias("t"), q.alias("q"),
                     P.gdp_layout("year", q).alias("g")).collect()
    got = {(r["year"], r["month"]): (r["t"], r["q"], r["g"]) for r in rows}
    for y, m, t, qq, g in cases:
        assert got[(y, m)] == (t, qq, g)


def test_month_shift(spark):
    df = spark.createDataFrame([(2018, 1), (2018, 12)], "y int, m int")
    py, pm = P.shift_month(F.col("y"), F.col("m"), -1)
    assert sorted(tuple(r) for r in df.select(py, pm).collect()) == [(2017, 12), (2018, 11)]
    qy, qq = P.shift_quarter(F.col("y"), F.lit(1), -1)
    assert df.select(qy, qq).first() == (2017, 4)
