"""Finding the sheets that hold each table of a workbook.

Reports move their tables between sheets and rename them over the years, so
sheets are found by rules on the folded sheet name or on title text in
column 0.  Each rule marks *candidate* sheets; a pick takes the first or last
candidate by ``sheet_idx``.  The rules are Column expressions evaluated as
windows over the ``path``-partitioned grid (see
:class:`quillgrid.plans.extract.Workbooks`), so no rule adds a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillgrid.functions.text import fold_py

# Folded title phrases of the GDP sheets (current and constant prices).
GDP_CURRENT_TITLE = "tongsanphamtrongnuoctheogiahienhanh"
GDP_CONSTANT_TITLE = "tongsanphamtrongnuoctheogiasosanh"
# Folded tokens that must all occur in one column-0 cell of the investment sheet.
INVESTMENT_TOKENS = ("vondautu", "thuchientoanxahoi", "giahienhanh")
# Sheet-name tokens: GDP (plain lower case) and investment (folded).
GDP_NAME_TOKEN = "gdp"
TTXH_NAME_TOKEN = "ttxh"
# Folded sheet-name tokens of trade sheets; a candidate must contain none of the rejects.
IMPORT_TOKENS = ("nk", "nhapkhau")
EXPORT_TOKENS = ("xk", "xuatkhau")
TRADE_REJECT_TOKENS = ("quy", "gia")


def contains_any(c: Column, toks: tuple[str, ...]) -> Column:
    out = None
    for t in toks:
        out = c.contains(t) if out is None else (out | c.contains(t))
    return out


def contains_all(c: Column, toks: tuple[str, ...]) -> Column:
    out = None
    for t in toks:
        out = c.contains(t) if out is None else (out & c.contains(t))
    return out


def is_import_name(name_key: Column) -> Column:
    return contains_any(name_key, IMPORT_TOKENS) & ~contains_any(name_key, TRADE_REJECT_TOKENS)


def is_export_name(name_key: Column) -> Column:
    return contains_any(name_key, EXPORT_TOKENS) & ~contains_any(name_key, TRADE_REJECT_TOKENS)


def is_trade_sheet(name: str) -> bool:
    """Whether a sheet's name makes it a candidate for imports or exports; for use on the executors."""
    key = fold_py(name) or ""
    return any(t in key for t in IMPORT_TOKENS + EXPORT_TOKENS) and not any(t in key for t in TRADE_REJECT_TOKENS)


# role -> (candidate flag column of the sheet statistics, pick the last candidate?)
ROLE_RULES: dict[str, tuple[str, bool]] = {
    "gdp_name": ("name_gdp", True),
    "ttxh": ("name_ttxh", False),
    "import": ("name_import", True),
    "export": ("name_export", True),
    "gdp_current": ("title_current", False),
    "gdp_constant": ("title_constant", False),
    "investment": ("title_investment", True),
    "investment_strict": ("title_investment_strict", True),
}


def sheet_candidates(stats: DataFrame) -> DataFrame:
    """Long form: one row per (path, role, sheet_idx) for every sheet a role's rule accepts."""
    roles = F.array(*[
        F.when(F.col(flag), F.struct(F.lit(role).alias("role"))) for role, (flag, _) in ROLE_RULES.items()
    ])
    return (stats.select("path", "sheet_idx", "sheet_name",
                         F.explode(F.filter(roles, lambda r: r.isNotNull())).alias("r"))
            .select("path", F.col("r.role").alias("role"), "sheet_idx", "sheet_name"))
