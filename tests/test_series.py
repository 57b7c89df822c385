"""Series, revisions and catalogues against plain pandas computations over the same extracted facts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from conftest import assert_same
from quillgrid.functions.text import fold_py
from quillgrid.jobs import grids
from quillgrid.plans import series as S


@pytest.fixture(scope="module")
def facts(spark, odd):
    wb = grids.workbooks(spark, odd)
    return {"trade": wb.trade(), "gdp": wb.gdp(), "investment": wb.investment_by_title()}


def _keys(pdf: pd.DataFrame, period: list[str], extra: list[str]) -> pd.DataFrame:
    pdf = pdf.copy()
    pdf["office_id"] = pdf["path"].str.split("/").str[0]
    pdf["label_key"] = pdf["label"].map(fold_py)
    pdf = pdf.sort_values("row_no")
    pdf["occ"] = pdf.groupby(["path", *extra, *period, "label_key"], dropna=False).cumcount() + 1
    pdf["_rep"] = pdf["report_year"] * 100 + pdf["report_month"]
    return pdf


def _latest(pdf: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    return pdf.sort_values(["_rep", "path"]).groupby(keys, dropna=False).tail(1)


def test_trade_monthly_series(facts):
    t = _keys(facts["trade"].toPandas(), ["year", "month"], ["flow"])
    want = _latest(t, S.SERIES_KEYS).rename(columns={"path": "source_path"})
    assert_same(S.trade_monthly_series(facts["trade"]), want,
                [*S.SERIES_KEYS, "label", "quantity", "value", "source_path"])


def test_top_and_balance(facts):
    series = S.trade_monthly_series(facts["trade"])
    s = series.toPandas()
    nn = s[s["value"].notna()].sort_values(["value", "label_key", "occ"], ascending=[False, True, True])
    nn = nn.assign(rank=nn.groupby(["office_id", "flow", "year", "month"]).cumcount() + 1)
    assert_same(S.top_commodities(series), nn[nn["rank"] <= 10],
                ["office_id", "flow", "year", "month", "rank", "label_key", "occ", "label", "value"])
    g = s.groupby(["office_id", "year", "month"])
    want = pd.DataFrame({
        "export_value": g.apply(lambda d: d.loc[d.flow == "export", "value"].sum(min_count=1)),
        "import_value": g.apply(lambda d: d.loc[d.flow == "import", "value"].sum(min_count=1)),
        "n_export": g.apply(lambda d: (d.flow == "export").sum()),
        "n_import": g.apply(lambda d: (d.flow == "import").sum()),
    }).reset_index()
    want["balance"] = want["export_value"] - want["import_value"]
    assert_same(S.trade_balance(series), want, ["office_id", "year", "month", "export_value", "import_value",
                                                "balance", "n_export", "n_import"])


def test_derive_q4(facts):
    g = _keys(facts["gdp"].toPandas(), ["year", "quarter"], ["price_basis"])
    keys = ["office_id", "price_basis", "label_key", "occ", "year"]
    latest = _latest(g, [*keys, "quarter"])
    rows = []
    for k, d in latest.groupby(keys):
        annual = d.loc[d["quarter"].isna(), "value"]
        if annual.empty or pd.isna(annual.iloc[0]):
            continue
        q = {i: (d.loc[d["quarter"] == i, "value"].iloc[0] if (d["quarter"] == i).any() else np.nan)
             for i in (1, 2, 3)}
        a = annual.iloc[0]
        q4 = a - q[1] - q[2] - q[3] if all(pd.notna(q[i]) for i in q) else np.nan
        rows.append((*k, a, q[1], q[2], q[3], q4))
    want = pd.DataFrame(rows, columns=[*keys, "annual", "q1", "q2", "q3", "q4"])
    assert_same(S.derive_q4(facts["gdp"]), want)


def test_backfill_and_revisions(facts):
    i = _keys(facts["investment"].toPandas(), ["year", "quarter"], [])
    lag = (i["report_year"] * 4 + i["report_month"] // 3) - (i["year"] * 4 + i["quarter"])
    keys = S.INV_KEYS
    own = i[lag == 0].sort_values("path").groupby(keys).tail(1).set_index(keys)["value"]
    nxt = i[lag == 1].sort_values("path").groupby(keys).tail(1).set_index(keys)["value"]
    idx = own.index.union(nxt.index)
    rows = []
    for k in idx:
        o = own.get(k, np.nan) if k in own.index else np.nan
        has_next = k in nxt.index
        back = pd.isna(o) and has_next
        rows.append((*k, nxt[k] if back else o, back))
    want = pd.DataFrame(rows, columns=[*keys, "value", "is_backfilled"])
    assert_same(S.backfill_quarters(facts["investment"]), want)
    both = own.index.intersection(nxt.index)
    rev = pd.DataFrame([(*k, own[k], nxt[k]) for k in both], columns=[*keys, "estimate", "realised"])
    rev["revision"] = rev["realised"] - rev["estimate"]
    rev["revision_pct"] = np.where(rev["estimate"] != 0, 100 * rev["revision"] / rev["estimate"], np.nan)
    assert_same(S.investment_revisions(facts["investment"]), rev)


def test_label_catalog_and_approximations(facts):
    labels = S.subject_labels(facts["gdp"], facts["trade"], facts["investment"])
    pdf = labels.toPandas()
    pdf["label_key"] = pdf["label"].map(fold_py)
    pdf["rep"] = pdf["report_year"] * 100 + pdf["report_month"]
    got = S.label_catalog(labels).toPandas().set_index(["subject", "label_key"])
    for (subj, key), d in pdf.groupby(["subject", "label_key"]):
        row = got.loc[(subj, key)]
        assert row["n_rows"] == len(d) and row["n_paths"] == d["path"].nunique()
        assert list(row["spellings"]) == sorted(set(d["label"]), key=lambda s: s.encode())
        assert (row["first_report"], row["last_report"]) == (d["rep"].min(), d["rep"].max())
    pdf["office_id"] = pdf["path"].str.split("/").str[0]
    exact = pdf.groupby(["office_id", "subject"])["label_key"].nunique()
    approx = S.approx_distinct_labels(labels).toPandas().set_index(["office_id", "subject"])["approx_labels"]
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n
    series = S.trade_monthly_series(facts["trade"])
    s = series.toPandas()
    q = S.approx_value_quantiles(series).toPandas().set_index(["flow", "label_key"])
    for k, d in s[s["value"].notna()].groupby(["flow", "label_key"]):
        v = np.sort(d["value"].to_numpy())
        n = len(v)
        for p, col in ((0.5, "p50"), (0.9, "p90")):
            lo, hi = int(np.floor(p * n - 0.01 * n)), int(np.ceil(p * n + 0.01 * n))
            ranks = [r + 1 for r, x in enumerate(v) if x == q.loc[k, col]]
            assert any(max(lo, 1) <= r <= max(hi, 1) for r in ranks), (k, col)


def test_derive_q4_of_figures_since_january(spark):
    rows = [("o/2020/12/f.xlsx", y, q, "current", 0, "Tổng số", v, 2020, 12)
            for y, figures in ((2019, {1: 10.0, 2: 25.0, 3: 45.0, None: 70.0}), (2020, {3: 50.0, None: 80.0})) for q, v in figures.items()]
    gdp = spark.createDataFrame(rows, "path string, year int, quarter int, price_basis string, row_no int, label string, "
                                      "value double, report_year int, report_month int")
    got = {r["year"]: (r["annual"], r["q1"], r["q2"], r["q3"], r["q4"]) for r in S.derive_q4(gdp, cumulative=True).collect()}
    assert got == {2019: (70.0, 10.0, 15.0, 20.0, 25.0), 2020: (80.0, None, None, None, 30.0)}
