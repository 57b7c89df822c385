"""Table extraction: decoded workbook grids in, tidy GDP, trade and investment facts out.

Each report layout is a rule for (a) which sheet holds the table, (b) where
its body starts and ends and (c) which column positions hold the label and
the measures.  :class:`Workbooks` evaluates those rules for every workbook in
one pass over the grid:

1. the rows are hash-partitioned by ``path`` (the only shuffle) and sorted
   by ``(path, sheet_idx, row_idx)`` (the only sort);
2. per-sheet windows find each sheet's body starts, markers, unit and
   candidate flags, and running windows number the body rows of every rule;
3. per-workbook windows pick the sheet of every role from those flags;
4. each extractor is a narrow projection: every row emits the facts of the
   roles its sheet plays (one sheet may be both the import and the export
   sheet) through a single ``inline`` of guarded structs.

Every window's partition keys are a prefix of the one sort order, so Spark
adds neither exchanges nor sorts after step 1, there are no joins, and a
workbook (a bounded unit) is the largest thing one task ever holds.  No
office or other coarse key is used as a partitioning key.

Measures are read only from numeric cells; a number stored as text gives a
NULL fact (see :meth:`Workbooks.quarantined_measures`, which keeps the text).
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillgrid.functions import periods as P
from quillgrid.functions.text import cell_num, cell_text, first_path_segment, fold_key
from quillgrid.operators import grid as G
from quillgrid.operators import locate as L

# Folded token of a quarter header cell ("quý").
QUARTER_TOKEN = "quy"

GDP_COLUMNS = ["path", "year", "quarter", "price_basis", "layout", "row_no", "label", "value", "unit",
               "report_year", "report_month"]
TRADE_COLUMNS = ["path", "year", "month", "flow", "layout", "row_no", "label", "quantity", "value",
                 "report_year", "report_month"]
INVESTMENT_COLUMNS = ["path", "year", "quarter", "row_no", "label", "value", "prev_is_quarter",
                      "report_year", "report_month"]

c = F.col


def _sheet() -> Window:
    return Window.partitionBy("path", "sheet_idx")


def _running() -> Window:
    return _sheet().orderBy("row_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _workbook() -> Window:
    return Window.partitionBy("path")


# Every field an output row can carry, in one order, so facts of several subjects share one struct type.
FIELD_TYPES = {
    "table": "string", "subject": "string", "year": "int", "month": "int", "quarter": "int", "price_basis": "string",
    "flow": "string", "layout": "string", "row_no": "int", "label": "string", "value": "double",
    "quantity": "double", "unit": "string", "prev_is_quarter": "boolean", "reason": "string",
    "value_text": "string", "quantity_text": "string", "value_heading": "string", "quantity_heading": "string",
}
# Fields of the outputs of one pass; the others describe the cells that figures come from.
OUTPUT_FIELDS = [f for f in FIELD_TYPES if not f.endswith(("_text", "_heading"))]
# Cells that hold measures.
MEASURE_CELLS = (2, 3, 5, 6)


def _fact(cond: Column, **fields: Column | str) -> tuple[Column, dict[str, Column | str]]:
    """A guarded output row: emitted when cond holds.  A measure is named by its cell, `_v3` for cell 3."""
    return cond, fields


def _beside(candidates: list, suffix: str, prefix: str) -> list:
    """Candidates that also carry, for each measure, another column of its cell."""
    return [(cond, {**f, **{f"{m}_{suffix}": prefix + f[m][2:] for m in ("quantity", "value") if m in f}})
            for cond, f in candidates]


def _facts(candidates: list[tuple[Column, dict[str, Column]]], fields: list[str] | None = None) -> Column:
    """Explode the candidates whose guard holds into rows with the given fields (missing ones NULL)."""
    names = fields or list(dict.fromkeys(k for _, f in candidates for k in f))
    # Most fields are missing in most candidates; one column for each keeps the plan quick to build.
    missing = {k: F.lit(None).cast(FIELD_TYPES[k]).alias(k) for k in names if k in FIELD_TYPES}

    def typed(k: str, value: Column | str) -> Column:
        value = c(value) if isinstance(value, str) else value
        return value.cast(FIELD_TYPES[k]) if k in FIELD_TYPES else value

    structs = [F.when(cond, F.struct(*[typed(k, f[k]).alias(k) if k in f else missing[k] for k in names]))
               for cond, f in candidates]
    return F.inline(F.filter(F.array(*structs), lambda x: x.isNotNull()))


def _count_from(cond: Column) -> Column:
    """0-based number of the row among the rows of its sheet meeting cond, in row order."""
    return (F.sum(F.when(cond, 1).otherwise(0)).over(_running()) - 1).cast("int")


class Workbooks:
    """All extraction rules over one set of decoded workbooks."""

    def __init__(self, sheet_rows: DataFrame, distinct: bool = False, n_partitions: int | None = None):
        self.source = sheet_rows
        self.distinct = distinct
        self.n_partitions = n_partitions

    @cached_property
    def rows(self) -> DataFrame:
        """Distinct grid rows, hash-partitioned by path and sorted by (path, sheet_idx, row_idx)."""
        if self.distinct:
            return self.source
        return G.distinct_rows(self.source, self.n_partitions)

    @cached_property
    def frame(self) -> DataFrame:
        """Every grid row with its sheet's statistics, its body numbers and its workbook's picks."""
        r = self.rows.select("path", "sheet_idx", "sheet_name", "row_idx", "cells")
        rid = c("row_idx")
        SHEET, WORKBOOK = _sheet(), _workbook()
        t0, t1, t3, t7 = cell_text(0), cell_text(1), cell_text(3), cell_text(7)
        r = r.withColumn("_k0", fold_key(t0))
        k0 = c("_k0")
        # Per sheet: body starts, markers, unit, title flags.
        r = r.select(
            "*",
            F.min(F.when(t1.isNotNull(), rid)).over(SHEET).alias("_c1"),
            F.min(F.when(t3.isNotNull(), rid)).over(SHEET).alias("_c3"),
            F.min(F.when(k0 == G.GDP_MARKER, rid)).over(SHEET).alias("_gm"),
            F.min(F.when(k0.contains(G.TRADE_MARKER), rid)).over(SHEET).alias("_tm"),
            F.min(rid).over(SHEET).alias("_first"),
            F.max(rid).over(SHEET).alias("_last"),
            F.max(F.when(t7.isNotNull(), F.struct(rid.alias("r"), t7.alias("u")))).over(SHEET)
            .getField("u").alias("_unit"),
            F.max(F.coalesce(k0.contains(L.GDP_CURRENT_TITLE), F.lit(False))).over(SHEET).alias("_t_cur"),
            F.max(F.coalesce(k0.contains(L.GDP_CONSTANT_TITLE), F.lit(False))).over(SHEET).alias("_t_con"),
            F.max(F.coalesce(L.contains_all(k0, L.INVESTMENT_TOKENS), F.lit(False))).over(SHEET).alias("_t_inv"),
            F.max(F.coalesce(L.contains_all(fold_key(t0, map_d=False), L.INVESTMENT_TOKENS), F.lit(False)))
            .over(SHEET).alias("_t_inv_s"),
        )
        r = r.withColumn("_c3c1", F.min(F.when(t1.isNotNull() & (rid >= c("_c3")), rid)).over(SHEET))
        # Body row numbers of every rule, by running counts in row order.
        r = r.select(
            "*",
            _count_from(rid >= c("_c1")).alias("_n_c1"),
            _count_from(rid > c("_gm")).alias("_n_gm"),
            _count_from(rid > c("_tm")).alias("_n_tm"),
            _count_from(rid >= c("_c3c1")).alias("_n_c3c1"),
            _count_from(rid >= c("_c3")).alias("_n_c3"),
        )
        r = r.withColumn("_header", F.max(F.when((c("_n_c3") == 1) & (rid >= c("_c3")), cell_text(2))).over(SHEET))
        # Sheet-name flags, evaluated once per sheet (on its first row).
        first = rid == c("_first")
        nk = F.when(first, fold_key("sheet_name"))
        r = r.select(
            "*",
            (first & F.coalesce(F.lower("sheet_name").contains(L.GDP_NAME_TOKEN), F.lit(False))).alias("_n_gdp"),
            (first & F.coalesce(nk.contains(L.TTXH_NAME_TOKEN), F.lit(False))).alias("_n_ttxh"),
            (first & F.coalesce(L.is_import_name(nk), F.lit(False))).alias("_n_imp"),
            (first & F.coalesce(L.is_export_name(nk), F.lit(False))).alias("_n_exp"),
        )
        # Per workbook: the sheet of every role, candidate counts and the chosen sheets' statistics.
        sidx = c("sheet_idx")

        def pick(flag: Column, last: bool, *fields: str) -> Column:
            s = F.when(flag, F.struct(sidx.alias("i"), *[c(f).alias(f) for f in fields]))
            return (F.max(s) if last else F.min(s)).over(WORKBOOK)

        f_cur, f_con = first & c("_t_cur"), first & c("_t_con")
        r = r.select(
            "*",
            pick(c("_n_gdp"), True).getField("i").alias("gdp_name_sheet_idx"),
            F.count(F.when(c("_n_gdp"), 1)).over(WORKBOOK).alias("n_gdp_name"),
            pick(c("_n_ttxh"), False, "_c3", "_header").alias("_ttxh"),
            F.count(F.when(c("_n_ttxh"), 1)).over(WORKBOOK).alias("n_ttxh"),
            pick(c("_n_imp"), True, "_tm").alias("_imp"),
            F.count(F.when(c("_n_imp"), 1)).over(WORKBOOK).alias("n_import"),
            pick(c("_n_exp"), True, "_tm").alias("_exp"),
            F.count(F.when(c("_n_exp"), 1)).over(WORKBOOK).alias("n_export"),
            pick(f_cur, False, "_gm", "_unit").alias("_cur"),
            F.count(F.when(f_cur, 1)).over(WORKBOOK).alias("n_gdp_current"),
            pick(f_con, False, "_gm").alias("_con"),
            F.count(F.when(f_con, 1)).over(WORKBOOK).alias("n_gdp_constant"),
            pick(first & c("_t_inv"), True).getField("i").alias("investment_sheet_idx"),
            F.count(F.when(first & c("_t_inv"), 1)).over(WORKBOOK).alias("n_investment"),
            pick(first & c("_t_inv_s"), True).getField("i").alias("investment_strict_sheet_idx"),
            F.count(F.when(first & c("_t_inv_s"), 1)).over(WORKBOOK).alias("n_investment_strict"),
            F.min(sidx).over(WORKBOOK).alias("_first_sheet"),
        )
        year, month = P.path_period("path")
        r = r.select(
            "*",
            c("_ttxh.i").alias("ttxh_sheet_idx"), c("_imp.i").alias("import_sheet_idx"),
            c("_exp.i").alias("export_sheet_idx"), c("_cur.i").alias("gdp_current_sheet_idx"),
            c("_con.i").alias("gdp_constant_sheet_idx"), year.alias("year"), month.alias("month"),
        )
        valid = P.period_valid("year", "month")
        r = r.withColumn("valid", valid).withColumn("quarter", F.when(c("valid"), P.quarter_of("month")))
        r = (r.withColumn("gdp_layout", F.when(c("quarter").isNotNull(), P.gdp_layout("year", "quarter")))
             .withColumn("trade_layout", F.when(c("valid"), P.trade_layout("year", "month"))))
        # Cell values and labels the extractors read, computed once per row (labels only where used).
        on_import = c("valid") & (c("sheet_idx") == c("import_sheet_idx"))
        return r.select(
            "*", t0.alias("_t0"), t1.alias("_t1"), *[cell_num(j).alias(f"_v{j}") for j in MEASURE_CELLS],
            F.when(on_import & (c("trade_layout") == "current"), G.rewrite_labels(t1)).alias("_lab_imp_cur"),
            F.when(on_import & (c("trade_layout") == "legacy"), G.override_label_at(t1, c("_n_tm")))
            .alias("_lab_imp_leg"),
            F.coalesce(t1, t0).alias("_lab_ann"),
        )

    # ---- Per sheet and per workbook views --------------------------------------------------

    @cached_property
    def stats(self) -> DataFrame:
        """One row per sheet with its candidate flags and body statistics."""
        f = self.frame.where(c("row_idx") == c("_first"))
        return f.select(
            "path", "sheet_idx", "sheet_name", c("_t_cur").alias("title_current"),
            c("_t_con").alias("title_constant"), c("_t_inv").alias("title_investment"),
            c("_t_inv_s").alias("title_investment_strict"), c("_tm").alias("trade_marker"),
            c("_gm").alias("gdp_marker"), c("_unit").alias("unit"), c("_last").alias("max_row_idx"),
            c("_n_gdp").alias("name_gdp"), c("_n_ttxh").alias("name_ttxh"), c("_n_imp").alias("name_import"),
            c("_n_exp").alias("name_export"), c("_c3").alias("first_c3"), c("_header").alias("header_text"),
        )

    @cached_property
    def picks(self) -> DataFrame:
        """One row per workbook: its report period, layouts and the sheet chosen for every role."""
        f = self.frame.where((c("sheet_idx") == c("_first_sheet")) & (c("row_idx") == c("_first")))
        roles = [f"{r}_sheet_idx" for r in L.ROLE_RULES] + [f"n_{r}" for r in L.ROLE_RULES]
        return f.select(
            "path", *roles, "year", "month", "valid", "quarter", "gdp_layout", "trade_layout",
            c("_cur._unit").alias("current_unit"), c("_cur._gm").alias("current_gdp_marker"),
            c("_con._gm").alias("constant_gdp_marker"), c("_imp._tm").alias("import_trade_marker"),
            c("_exp._tm").alias("export_trade_marker"), c("_ttxh._c3").alias("ttxh_first_c3"),
            c("_ttxh._header").alias("ttxh_header"),
        )

    # ---- Role membership of a row ------------------------------------------------------------

    def _both_gdp(self) -> Column:
        return c("gdp_current_sheet_idx").isNotNull() & c("gdp_constant_sheet_idx").isNotNull()

    def _is(self, role_idx: str) -> Column:
        return c("sheet_idx") == c(role_idx)

    @cached_property
    def bodies(self) -> DataFrame:
        """Numbered body rows of every (path, role, sheet), as the extractors read them."""
        rid, lay = c("row_idx"), c("gdp_layout")
        gdp_quarterly = lay.isin("quarterly", "annual") & self._both_gdp()
        annual = lay == "annual"
        roles = [
            ("gdp_single", (lay == "single") & self._is("gdp_name_sheet_idx") & (rid >= c("_c1")), "_n_c1"),
            ("gdp_current", gdp_quarterly & self._is("gdp_current_sheet_idx")
             & F.when(annual, rid > c("_gm")).otherwise(rid >= c("_c1")),
             F.when(annual, c("_n_gm")).otherwise(c("_n_c1"))),
            ("gdp_constant", gdp_quarterly & self._is("gdp_constant_sheet_idx")
             & F.when(annual, rid > c("_gm")).otherwise(rid >= c("_c1")),
             F.when(annual, c("_n_gm")).otherwise(c("_n_c1"))),
            ("import", c("valid") & self._is("import_sheet_idx") & (rid > c("_tm")) & (rid < c("_last")), "_n_tm"),
            ("export", c("valid") & self._is("export_sheet_idx") & (rid > c("_tm")), "_n_tm"),
            ("investment", c("quarter").isNotNull() & self._is("investment_sheet_idx") & (rid >= c("_c1")), "_n_c1"),
            ("ttxh", self._is("ttxh_sheet_idx") & (rid >= c("_c3c1")), "_n_c3c1"),
        ]
        cand = [_fact(F.coalesce(cond, F.lit(False)), role=F.lit(name),
                      row_no=(c(n) if isinstance(n, str) else n)) for name, cond, n in roles]
        return self.frame.select("*", _facts(cand))

    # ---- GDP -------------------------------------------------------------------------------

    def _gdp_candidates(self, layouts: tuple[str, ...]) -> list:
        rid, lay, t1 = c("row_idx"), c("gdp_layout"), c("_t1")
        y, q = c("year"), c("quarter")
        out: list = []
        null_s, null_i = F.lit(None).cast("string"), F.lit(None).cast("int")
        if "single" in layouts:
            cond = (lay == "single") & self._is("gdp_name_sheet_idx") & (rid >= c("_c1")) & t1.isNotNull()
            for basis, col in (("current", "_v2"), ("constant", "_v5")):
                out.append(_fact(cond, year=y, quarter=q, price_basis=F.lit(basis), layout=F.lit("single"),
                                 row_no=c("_n_c1"), label=t1, value=col, unit=null_s))
        for basis, idx in (("current", "gdp_current_sheet_idx"), ("constant", "gdp_constant_sheet_idx")):
            on_sheet = self._both_gdp() & self._is(idx)
            if "quarterly" in layouts:
                cond = (lay == "quarterly") & on_sheet & (rid >= c("_c1")) & t1.isNotNull()
                for dq, col in ((-1, "_v2"), (0, "_v3")):
                    out.append(_fact(cond, year=y, quarter=(q + dq).cast("int"), price_basis=F.lit(basis),
                                     layout=F.lit("quarterly"), row_no=c("_n_c1"), label=t1, value=col,
                                     unit=c("_cur._unit")))
            if "annual" in layouts:
                label = c("_lab_ann")
                cond = (lay == "annual") & on_sheet & (rid > c("_gm")) & label.isNotNull()
                for dy, col in ((-1, "_v2"), (0, "_v3")):
                    out.append(_fact(cond, year=(y + dy).cast("int"), quarter=null_i, price_basis=F.lit(basis),
                                     layout=F.lit("annual"), row_no=c("_n_gm"), label=label, value=col,
                                     unit=null_s))
        return out

    def _gdp(self, layouts: tuple[str, ...]) -> DataFrame:
        f = self.frame.select("path", c("year").alias("report_year"), c("month").alias("report_month"),
                              _facts(self._gdp_candidates(layouts)))
        return f.select(*GDP_COLUMNS)

    def gdp_single(self) -> DataFrame:
        return self._gdp(("single",))

    def gdp_quarterly(self) -> DataFrame:
        return self._gdp(("quarterly",))

    def gdp_annual(self) -> DataFrame:
        return self._gdp(("annual",))

    def gdp(self) -> DataFrame:
        return self._gdp(("single", "quarterly", "annual"))

    # ---- Trade -----------------------------------------------------------------------------

    def _trade_candidates(self, layouts: tuple[str, ...]) -> list:
        rid, tl, t1 = c("row_idx"), c("trade_layout"), c("_t1")
        y, m = c("year"), c("month")
        py, pm = P.shift_month(y, m, -1)
        in_body = {
            "import": c("valid") & self._is("import_sheet_idx") & (rid > c("_tm")) & (rid < c("_last")),
            "export": c("valid") & self._is("export_sheet_idx") & (rid > c("_tm")),
        }
        out: list = []
        for flow, body in in_body.items():
            if "current" in layouts:
                label = c("_lab_imp_cur") if flow == "import" else t1
                cond = (tl == "current") & body & label.isNotNull()
                out.append(_fact(cond, year=y, month=m, flow=F.lit(flow), layout=F.lit("current"),
                                 row_no=c("_n_tm"), label=label, quantity="_v2", value="_v3"))
            if "legacy" in layouts:
                label = c("_lab_imp_leg") if flow == "import" else t1
                cond = (tl == "legacy") & body & label.isNotNull()
                for (yy, mm), qc, vc in (((py, pm), "_v2", "_v3"), ((y, m), "_v5", "_v6")):
                    out.append(_fact(cond, year=yy, month=mm, flow=F.lit(flow), layout=F.lit("legacy"),
                                     row_no=c("_n_tm"), label=label, quantity=qc, value=vc))
        return out

    def _trade(self, layouts: tuple[str, ...]) -> DataFrame:
        f = self.frame.select("path", c("year").alias("report_year"), c("month").alias("report_month"),
                              _facts(self._trade_candidates(layouts)))
        return f.select(*TRADE_COLUMNS)

    def trade_current(self) -> DataFrame:
        return self._trade(("current",))

    def trade_legacy(self) -> DataFrame:
        return self._trade(("legacy",))

    def trade(self) -> DataFrame:
        return self._trade(("current", "legacy"))

    def trade_with_headings(self) -> DataFrame:
        """Trade facts with the text that heads each figure's own column, nearest above the trade marker."""
        above = c("row_idx") < c("_tm")
        heads = [F.max(F.when(above & cell_text(j).isNotNull(), F.struct("row_idx", cell_text(j).alias("t"))))
                 .over(_sheet()).getField("t").alias(f"_h{j}") for j in MEASURE_CELLS]
        cand = _beside(self._trade_candidates(("current", "legacy")), "heading", "_h")
        f = self.frame.select("*", *heads).select(
            "path", c("year").alias("report_year"), c("month").alias("report_month"), _facts(cand))
        return f.select(*TRADE_COLUMNS, "quantity_heading", "value_heading")

    # ---- Investment ------------------------------------------------------------------------

    def _investment_candidates(self, by_name: bool) -> list:
        rid, t1 = c("row_idx"), c("_t1")
        y, q = c("year"), c("quarter")
        py, pq = P.shift_quarter(y, q, -1)
        if by_name:
            cond = self._is("ttxh_sheet_idx") & (rid >= c("_c3c1"))
            row_no, piq = c("_n_c3c1"), self._prev_is_quarter(c("_ttxh._c3"), c("_ttxh._header"))
        else:
            cond = self._is("investment_sheet_idx") & (rid >= c("_c1"))
            row_no, piq = c("_n_c1"), F.lit(None).cast("boolean")
        cond = q.isNotNull() & cond & t1.isNotNull()
        return [_fact(cond, year=yy, quarter=qq, row_no=row_no, label=t1, value=col, prev_is_quarter=piq)
                for yy, qq, col in ((py, pq, "_v2"), (y, q, "_v3"))]

    def _investment(self, by_name: bool) -> DataFrame:
        f = self.frame.select("path", c("year").alias("report_year"), c("month").alias("report_month"),
                              _facts(self._investment_candidates(by_name)))
        return f.select(*INVESTMENT_COLUMNS)

    def investment_by_title(self) -> DataFrame:
        return self._investment(by_name=False)

    def investment_by_name(self) -> DataFrame:
        return self._investment(by_name=True)

    @staticmethod
    def _prev_is_quarter(first_c3: Column, header: Column) -> Column:
        return (F.when(first_c3.isNull(), F.lit(None).cast("boolean"))
                .otherwise(F.coalesce(fold_key(header).contains(QUARTER_TOKEN), F.lit(False))))

    def probe_header(self) -> DataFrame:
        """Whether the investment sheet's previous-period column is headed by a quarter."""
        p = self.picks.where(c("ttxh_sheet_idx").isNotNull())
        return p.select("path", c("ttxh_sheet_idx").alias("sheet_idx"), c("ttxh_header").alias("header_text"),
                        self._prev_is_quarter(c("ttxh_first_c3"), c("ttxh_header")).alias("prev_is_quarter"))

    def sheet_unit(self) -> DataFrame:
        """GDP unit of quarterly-layout workbooks: the last text in column 7 of the current-price sheet."""
        p = self.picks.where((c("gdp_layout") == "quarterly") & c("gdp_current_sheet_idx").isNotNull())
        return p.select("path", c("gdp_current_sheet_idx").alias("sheet_idx"), c("current_unit").alias("unit"))

    # ---- All subjects ----------------------------------------------------------------------

    def _fact_candidates(self) -> dict[str, list]:
        return {"gdp": self._gdp_candidates(("single", "quarterly", "annual")),
                "trade": self._trade_candidates(("current", "legacy")),
                "investment": self._investment_candidates(by_name=False)}

    def facts_with_texts(self) -> DataFrame:
        """GDP, trade and investment facts (`table` tells which), with the text of cells that hold text for a figure."""
        cand = [(cond, {"table": F.lit(t), **f}) for t, cs in self._fact_candidates().items()
                for cond, f in _beside(cs, "text", "_x")]
        f = self.frame.select("*", *[cell_text(j).alias(f"_x{j}") for j in MEASURE_CELLS])
        return f.select("path", c("year").alias("report_year"), c("month").alias("report_month"),
                        _facts(cand, [*OUTPUT_FIELDS, "value_text", "quantity_text"]))

    def other_figures(self) -> DataFrame:
        """Every figure of the sheets that give no GDP, trade or investment fact, with its line's label and column's heading.

        A sheet's body starts at its first row with text in cell 1.  A column's heading is the
        nearest text above the body.
        """
        taken = reduce(Column.__or__, [F.coalesce(cond, F.lit(False)) for cs in self._fact_candidates().values() for cond, _ in cs])
        f = self.frame.select("*", F.max(taken).over(_sheet()).alias("_taken")).where(
            c("valid") & ~c("_taken") & c("_c1").isNotNull())
        cells = f.select(
            "path", "sheet_idx", "sheet_name", "row_idx", "_c1", c("_t1").alias("label"), c("year").alias("report_year"),
            c("month").alias("report_month"), F.posexplode("cells").alias("col", "cell")).where(
            (c("col") >= 2) & (c("cell.text").isNotNull() | c("cell.num").isNotNull()))
        above = (c("row_idx") < c("_c1")) & c("cell.text").isNotNull()
        heading = F.max(F.when(above, F.struct("row_idx", c("cell.text").alias("t")))).over(Window.partitionBy("path", "sheet_idx", "col"))
        return cells.withColumn("heading", heading.getField("t")).where(
            (c("row_idx") >= c("_c1")) & c("label").isNotNull()).select(
            "path", "sheet_idx", "sheet_name", "row_idx", "col", "label", "heading", c("cell.num").alias("value"),
            c("cell.text").alias("raw_text"), "report_year", "report_month")

    # ---- Issues ----------------------------------------------------------------------------

    def _issue_candidates(self) -> list:
        """Issues of a workbook, emitted by its first row only."""
        first = (c("sheet_idx") == c("_first_sheet")) & (c("row_idx") == c("_first"))
        lay = c("gdp_layout")
        cur, con = c("gdp_current_sheet_idx"), c("gdp_constant_sheet_idx")
        quarterly = c("quarter").isNotNull()
        gdp_missing = ((lay == "single") & c("gdp_name_sheet_idx").isNull()) | (
            lay.isin("quarterly", "annual") & (cur.isNull() | con.isNull()))
        gdp_no_marker = (lay == "annual") & (
            (cur.isNotNull() & c("_cur._gm").isNull()) | (con.isNotNull() & c("_con._gm").isNull()))
        imp, exp = c("import_sheet_idx"), c("export_sheet_idx")
        trade_no_marker = (imp.isNotNull() & c("_imp._tm").isNull()) | (exp.isNotNull() & c("_exp._tm").isNull())
        valid = c("valid")
        issues = [
            (~valid, "period", "bad_period"),
            (valid & quarterly & gdp_missing, "gdp", "missing_sheet"),
            (valid & quarterly & gdp_no_marker, "gdp", "no_marker"),
            (valid & quarterly & c("investment_sheet_idx").isNull(), "investment", "missing_sheet"),
            (valid & imp.isNull(), "trade", "missing_import"),
            (valid & exp.isNull(), "trade", "missing_export"),
            (valid & trade_no_marker, "trade", "no_marker"),
        ]
        return [_fact(first & F.coalesce(cond, F.lit(False)), subject=F.lit(sub), reason=F.lit(r))
                for cond, sub, r in issues]

    def missing_sheets(self) -> DataFrame:
        """Why a subject cannot be extracted from a workbook: bad period, missing sheet or marker."""
        return self.frame.select("path", _facts(self._issue_candidates()))

    def outputs(self) -> DataFrame:
        """GDP, trade and investment facts, issues and one row per workbook, from one pass over the frame.

        ``table`` names the output each row belongs to ('gdp', 'trade',
        'investment', 'issues', 'workbook'); columns a table does not use are
        NULL.  Jobs that need several outputs read the grid once through this.
        """
        first = (c("sheet_idx") == c("_first_sheet")) & (c("row_idx") == c("_first"))
        groups = [
            *self._fact_candidates().items(),
            ("issues", self._issue_candidates()),
            ("workbook", [_fact(first)]),
        ]
        cand = [(cond, {"table": F.lit(t), **fields}) for t, cs in groups for cond, fields in cs]
        valid = c("valid")
        f = self.frame.withColumn("_ry", F.when(valid, c("year"))).withColumn("_rm", F.when(valid, c("month")))
        out = f.select("path", "_ry", "_rm", _facts(cand, OUTPUT_FIELDS))
        return out.withColumnRenamed("_ry", "report_year").withColumnRenamed("_rm", "report_month")

    def report_periods(self) -> DataFrame:
        """Per workbook: its report period, NULL when the path's period is invalid."""
        return self.picks.select(
            "path", first_path_segment("path").alias("office_id"),
            F.when(c("valid"), c("year")).alias("report_year"),
            F.when(c("valid"), c("month")).alias("report_month"),
        )

    # ---- Quarantine ------------------------------------------------------------------------

    def quarantined_measures(self) -> DataFrame:
        """Body cells in measure positions that hold text, with the label the extractor gives the row."""
        b = self.bodies
        role, lay, tl = c("role"), c("gdp_layout"), c("trade_layout")
        label = (
            F.when(role.isin("gdp_current", "gdp_constant") & (lay == "annual"), G.coalesce_label())
            .when((role == "import") & (tl == "current"), G.rewrite_labels(cell_text(1)))
            .when((role == "import") & (tl == "legacy"), G.override_label_at(cell_text(1), c("row_no")))
            .otherwise(cell_text(1))
        )
        measures = (
            F.when(role == "gdp_single", F.array(F.lit(2), F.lit(5)))
            .when(role.isin("import", "export") & (tl == "legacy"), F.array(*[F.lit(i) for i in (2, 3, 5, 6)]))
            .when(role == "ttxh", F.array().cast("array<int>"))
            .when((role == "investment") & c("quarter").isNull(), F.array().cast("array<int>"))
            .otherwise(F.array(F.lit(2), F.lit(3)))
        )
        subject = (F.when(role.startswith("gdp"), "gdp").when(role.isin("import", "export"), "trade")
                   .otherwise("investment"))
        q = b.select("path", subject.alias("subject"), "sheet_idx", "row_idx", label.alias("label"), "role",
                     "cells", F.explode(measures).alias("col"))
        q = q.select("path", "subject", "sheet_idx", "row_idx", "col", "label",
                     F.get(c("cells"), c("col")).getField("text").alias("raw_text"), "role").where(
            c("raw_text").isNotNull())
        # A sheet read as both import and export reports each cell once, with the import label.
        w = Window.partitionBy("path", "subject", "sheet_idx", "row_idx", "col").orderBy(
            F.when(c("role") == "import", 0).otherwise(1), "role")
        return (q.withColumn("_r", F.row_number().over(w)).where(c("_r") == 1)
                .select("path", "subject", "sheet_idx", "row_idx", "col", "label", "raw_text"))
