"""Similarity, alias groups, role learning and anomaly flags, on small made-up inputs with known answers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quillgrid.functions.text import fold_key
from quillgrid.jobs import grids
from quillgrid.plans.anomalies import flag_breaks
from quillgrid.plans.graph import connected_components
from quillgrid.plans.roles import sheet_role_classifier
from quillgrid.plans.workbook_similarity import duplicate_workbooks, near_duplicate_workbooks
from quillgrid.sources.tables import SHEET_ROWS


def _components_brute(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in parent}


def test_connected_components(spark):
    edges = [("e", "d"), ("d", "c"), ("c", "b"), ("b", "a"), ("x", "y"), ("z", "y"), ("q", "q")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    want = {k: v for k, v in _components_brute([e for e in edges if e[0] != e[1]]).items()}
    assert got == want


def test_near_duplicates_find_corrected_reissue(spark, odd):
    rows = spark.read.schema(SHEET_ROWS).parquet(os.path.join(odd, "sheet_rows.parquet"))
    path = rows.select("path").orderBy("path").first()[0]
    wb = rows.where(F.col("path") == path)
    # A made-up re-issue of one workbook under a new name with one corrected figure.
    fixed_row = wb.orderBy("sheet_idx", "row_idx").select("sheet_idx", "row_idx").collect()[5]
    reissue = wb.withColumn("path", F.lit(path + ".reissued")).withColumn(
        "cells", F.when((F.col("sheet_idx") == fixed_row[0]) & (F.col("row_idx") == fixed_row[1]),
                        F.array(F.struct(F.lit(None).cast("string").alias("text"), F.lit(1.5).alias("num"))))
        .otherwise(F.col("cells")))
    data = rows.unionByName(reissue)
    got = {r["path"]: (r["group_path"], r["jaccard"]) for r in near_duplicate_workbooks(data).collect()}
    assert got[path + ".reissued"][0] == path
    assert 0.8 <= got[path + ".reissued"][1] < 1.0
    exact = {r["path"] for r in duplicate_workbooks(data).collect()}
    assert path + ".reissued" not in exact


def test_near_duplicates_miss_no_similar_pair(spark):
    # Made-up workbooks by their rows: b and c are alike, a only resembles b; e is d with a row on top;
    # g is like f and h is like g, but h is less like f.
    books = {"a": [*range(83), *range(900, 917)], "b": range(100), "c": [*range(1, 100), 800],
             "d": range(1000, 1060), "e": [7, *range(1000, 1060)],
             "f": range(2000, 2100), "g": range(2010, 2110), "h": range(2020, 2120), "i": range(3000, 3050)}
    rows = [(path, 0, "s", i, [(None, float(v))]) for path, values in books.items() for i, v in enumerate(values)]
    data = spark.createDataFrame(rows, "path string, sheet_idx int, sheet_name string, row_idx int, "
                                       "cells array<struct<text:string,num:double>>")
    got = {r["path"]: (r["group_path"], round(r["jaccard"], 3), r["n_paths"]) for r in near_duplicate_workbooks(data).collect()}
    assert got == {"b": ("b", 1.0, 2), "c": ("b", 0.98, 2), "d": ("d", 1.0, 2), "e": ("d", 0.984, 2),
                   "f": ("f", 1.0, 3), "g": ("f", 0.818, 3), "h": ("f", 0.667, 3)}


def test_role_classifier_held_out_accuracy(spark, sf):
    wb = grids.workbooks(spark, sf)
    out = sheet_role_classifier(wb.frame)
    held = out.where(F.col("held_out") & F.col("rule_role").isNotNull())
    n = held.count()
    right = held.where(F.col("rule_role") == F.col("predicted_role")).count()
    assert n > 20 and right / n >= 0.9


def test_flag_breaks(spark):
    vals = [100.0, 110.0, 105.0, 98000.0, 101.0, 0.09, 99.0]
    df = spark.createDataFrame([("o", "k", i, v) for i, v in enumerate(vals)], "office_id string, label_key string, t int, value double")
    got = {r["t"]: r["reason"] for r in flag_breaks(df, ["office_id", "label_key"], ["t"]).collect()}
    assert got == {3: "spike_and_level", 5: "spike_and_level"}


def test_anomalous_figures_cover_every_measure_and_report(spark):
    from quillgrid.plans.anomalies import anomalous_figures
    # Made-up figures near 100, each series with one typing error in 2015; the report of the next year corrects it.
    trade, gdp, investment = [], [], []
    for y in range(2010, 2020):
        for later in (0, 1):
            v, path, report = 100.0 + y % 7, f"o/{y + later}/{later}.xlsx", (y + later, 3)
            bad = v * 1000 if y == 2015 and not later else v
            trade.append((path, y, 3, "import", "current", 0, "Gạo", bad, v, *report))
            gdp.append((path, y, None, "current", "annual", 0, "Tổng số", bad, "x", *report))
            gdp.append((path, y, 1, "current", "annual", 0, "Tổng số", v / 50, "x", *report))
            investment.append((path, y, 1, 0, "Tổng số", bad, True, *report))
    tail = "report_year int, report_month int"
    found = anomalous_figures(
        spark.createDataFrame(trade, "path string, year int, month int, flow string, layout string, row_no int, label string, "
                                     f"quantity double, value double, {tail}"),
        spark.createDataFrame(gdp, "path string, year int, quarter int, price_basis string, layout string, row_no int, label string, "
                                   f"value double, unit string, {tail}"),
        spark.createDataFrame(investment, "path string, year int, quarter int, row_no int, label string, value double, "
                                          f"prev_is_quarter boolean, {tail}"))
    got = sorted((r["subject"], r["measure"], r["year"], r["quarter"], r["path"]) for r in found.collect())
    assert got == [("gdp", "current", 2015, None, "o/2015/0.xlsx"), ("investment", "quarter", 2015, 1, "o/2015/0.xlsx"),
                   ("trade", "import_quantity", 2015, None, "o/2015/0.xlsx")]


def test_duplicate_workbooks_brute_force(spark, odd):
    import duckdb
    con = duckdb.connect()
    rows = con.execute(f"SELECT path, sheet_idx, sheet_name, row_idx, cells FROM "
                       f"read_parquet('{odd}/sheet_rows.parquet')").fetchall()
    content: dict[str, set] = {}
    for p, sidx, name, ridx, cells in rows:
        vals = [(c["text"], c["num"]) for c in cells]
        while vals and vals[-1] == (None, None):
            vals.pop()
        content.setdefault(p, set()).add((sidx, name, ridx, tuple(vals)))
    groups: dict[frozenset, list] = {}
    for p, c in content.items():
        groups.setdefault(frozenset(c), []).append(p)
    want = {p: (min(ps, key=lambda x: x.encode()), len(ps)) for ps in groups.values() if len(ps) > 1 for p in ps}
    rows_df = spark.read.schema(SHEET_ROWS).parquet(os.path.join(odd, "sheet_rows.parquet"))
    got = {r["path"]: (r["group_path"], r["n_paths"]) for r in duplicate_workbooks(rows_df).collect()}
    assert got == want


def test_layout_change_points_brute_force(spark, sf):
    from quillgrid.functions.text import fold_py
    wb = grids.workbooks(spark, sf)
    picks = {r["path"]: r for r in wb.picks.where(F.col("valid")).collect()}
    names = {(r["path"], r["sheet_idx"]): r["sheet_name"] for r in wb.stats.collect()}
    labels: dict = {}
    for r in wb.trade().select("path", "flow", "label").collect():
        labels.setdefault((r["path"], r["flow"]), set()).add(fold_py(r["label"]))
    want = set()
    for role in ("import", "export"):
        seqs: dict = {}
        for p, r in picks.items():
            idx = r[f"{role}_sheet_idx"]
            if idx is not None:
                seqs.setdefault(p.split("/")[0], []).append((r["year"], r["month"], p, idx))
        for office, items in seqs.items():
            items.sort(key=lambda t: (t[0], t[1], t[2].encode()))
            for (_, _, pp, pi), (y, m, p, i) in zip(items, items[1:]):
                a, b = labels.get((p, role), set()), labels.get((pp, role), set())
                changed = fold_py(names[(p, i)]) != fold_py(names[(pp, pi)])
                if changed or a - b or b - a:
                    want.add((office, role, p, y, m, pp, changed, len(a - b), len(b - a)))
    got = {tuple(r) for r in grids.layout_change_points(spark, sf).collect()}
    assert got == want


def label_groups(spark, lists):
    """Groups of more than one key, from made-up lists {(office, month): labels}."""
    from quillgrid.plans.labels import label_alias_groups
    rows = [("trade", "import", f"{office}/{m}", 2020, m, n, label, office) for (office, m), labels in lists.items() for n, label in enumerate(labels)]
    labels = spark.createDataFrame(rows, "subject string, role string, path string, report_year int, report_month int, row_no int, label string, office_id string")
    groups = {}
    for r in label_alias_groups(labels.withColumn("label_key", fold_key("label"))).collect():
        groups.setdefault(r.group_key, set()).add(r.label_key)
    return sorted(sorted(g) for g in groups.values() if len(g) > 1)


def test_labels_renamed_in_one_office(spark):
    # Rice takes another name between the same neighbours, twice; tea goes and coffee comes elsewhere.
    names = {1: "Lúa", 2: "Lúa", 3: "Gạo trắng", 4: "Gạo trắng", 5: "Thóc", 6: "Thóc"}
    lists = {("o1", m): ["Than", name, "Thép", *(["Chè"] if m < 3 else []), "Giày", "Túi", *(["Cà phê"] if m > 2 else [])] for m, name in names.items()}
    assert label_groups(spark, lists) == [["gaotrang", "lua", "thoc"]]
    # With one report on each side, a rename can't be told from a line that was dropped.
    assert label_groups(spark, {("o1", m): ["Than", n, "Thép"] for m, n in ((1, "Lúa"), (2, "Thóc"))}) == []


def test_labels_spelt_alike(spark):
    lists = {("o1", 1): ["Ô tô", "Hạt điều", "Xăng", "Xăng dầu"], ("o1", 2): ["x", "Hạt điêuu"], ("o1", 3): ["Vải", "Ô tô và linh kiện", "Xăng"]}
    # Petrol and petroleum stand in one list, so they are two series.
    assert label_groups(spark, lists) == [["hatdieu", "hatdieuu"], ["oto", "otovalinhkien"]]


def test_label_alias_groups_link_a_rename(spark):
    from quillgrid.plans.labels import label_alias_groups, positioned_labels
    from quillgrid.plans.extract import GDP_COLUMNS, INVESTMENT_COLUMNS, TRADE_COLUMNS
    rows = []
    # Made-up reports: in both offices the line at row 2 is renamed from month 3 on; the
    # commodity at row 1 varies at random, which must not link anything.
    for office in ("o1", "o2"):
        for m in range(1, 6):
            path = f"{office}/economic_report_excel_files/2020/{m}/f.xlsx"
            line = "Xe máy" if m < 3 else "Xe máy và linh kiện"
            other = ["Gạo", "Chè", "Cà phê", "Tiêu", "Điều"][(m * (2 if office == "o1" else 3)) % 5]
            for row_no, label in ((0, "Thủy sản"), (1, other), (2, line)):
                rows.append((path, 2020, m, "import", "current", row_no, label, 1.0, 2.0, 2020, m))
    trade = spark.createDataFrame(rows, "path string, year int, month int, flow string, layout string, row_no int, "
                                        "label string, quantity double, value double, report_year int, "
                                        "report_month int").select(*TRADE_COLUMNS)
    empty_gdp = spark.createDataFrame([], "path string, year int, quarter int, price_basis string, layout string, "
                                          "row_no int, label string, value double, unit string, report_year int, "
                                          "report_month int").select(*GDP_COLUMNS)
    empty_inv = spark.createDataFrame([], "path string, year int, quarter int, row_no int, label string, "
                                          "value double, prev_is_quarter boolean, report_year int, "
                                          "report_month int").select(*INVESTMENT_COLUMNS)
    out = {r["label_key"]: (r["group_key"], r["n_keys"]) for r in
           label_alias_groups(positioned_labels(empty_gdp, trade, empty_inv)).collect()}
    assert out["xemay"] == ("xemay", 2) and out["xemayvalinhkien"] == ("xemay", 2)
    assert all(n == 1 for k, (_, n) in out.items() if k not in ("xemay", "xemayvalinhkien"))


def test_workbooks_are_compared_by_hashes_not_cells(spark, sf):
    from quillgrid.plans.workbook_similarity import content_fingerprints, row_tokens
    rows = spark.read.schema(SHEET_ROWS).parquet(os.path.join(sf, "sheet_rows.parquet"))
    for compared in (content_fingerprints(rows), row_tokens(rows)):
        plan = compared._jdf.queryExecution().executedPlan().toString()
        shuffled = plan[:plan.rindex("Exchange")]
        assert "cells" not in shuffled


def test_role_prediction_sends_only_the_model_to_all_tasks(spark, sf):
    from quillgrid.plans.roles import predict, sheet_features, train
    from quillgrid.session import materialize
    features = materialize(sheet_features(grids.workbooks(spark, sf).frame))
    plan = predict(features, *train(features))._jdf.queryExecution().optimizedPlan().toString()
    hints = [line for line in plan.splitlines() if "Join" in line]
    assert len(hints) >= 3 and sum("strategy=broadcast" in line for line in hints) == 2
