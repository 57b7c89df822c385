"""Report periods, layout choice and title parsing as Column expressions.

A stored workbook's report period is read from its path
(``OFFICE/economic_report_excel_files/YEAR/MONTH/FILE``); the period decides
which sheet layout applies.  Titles of archive entries carry the year in their
last four characters and the month in words or digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STORE_PREFIX = "economic_report_excel_files"

# First month of the current trade layout (September 2018), as year*100+month.
TRADE_CURRENT_FROM = 201809
# Last year of the single-sheet / annual GDP layouts.
GDP_OLD_LAYOUT_UNTIL = 2018

# Month tokens of report titles, tested as raw substrings of the lower-cased
# title (composed spelling); each month also matches its own number.
MONTH_TOKENS: dict[int, tuple[str, ...]] = {
    1: ("1", "một"),
    2: ("2", "hai"),
    3: ("3", "ba", "quý i"),
    4: ("4", "bốn", "tư"),
    5: ("5", "năm"),
    6: ("6", "sáu", "quý ii"),
    7: ("7", "bảy"),
    8: ("8", "tám"),
    9: ("9", "chín", "quý iii"),
    10: ("10", "mười"),
    11: ("11", "mười một"),
    12: ("12", "mười hai", "quý iv"),
}
# Characters cut from the end of a title before the month tokens are tested
# (" năm 2026": otherwise "năm", the word for year, would read as May).
TITLE_SUFFIX_CHARS = 8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _digits_to_int(s: Column) -> Column:
    return F.when(s.rlike("^[0-9]+$"), s.try_cast("int"))


def path_period(path: Column | str = "path") -> tuple[Column, Column]:
    """(year, month) from the two segments after the store prefix; NULL unless plain digits."""
    parts = F.split(_col(path), "/")
    pos = F.array_position(parts, STORE_PREFIX)  # 1-based; 0 when absent
    year_s = F.when(pos > 0, F.get(parts, pos.cast("int")))
    month_s = F.when(pos > 0, F.get(parts, (pos + 1).cast("int")))
    return _digits_to_int(year_s), _digits_to_int(month_s)


def period_valid(year: Column | str, month: Column | str) -> Column:
    y, m = _col(year), _col(month)
    return (y.isNotNull() & m.isNotNull() & (m >= 1) & (m <= 12)).alias("valid")


def quarter_of(month: Column | str) -> Column:
    m = _col(month)
    return F.when((m % 3) == 0, (m / 3).cast("int"))


def gdp_layout(year: Column | str, quarter: Column | str) -> Column:
    """'single', 'quarterly' or 'annual' GDP layout of a quarterly report."""
    y, q = _col(year), _col(quarter)
    old = y <= GDP_OLD_LAYOUT_UNTIL
    return (
        F.when((q == 1) | (old & q.isin(2, 3)), F.lit("single"))
        .when(~old & (q >= 2), F.lit("quarterly"))
        .when(old & (q == 4), F.lit("annual"))
    )


def trade_layout(year: Column | str, month: Column | str) -> Column:
    """'current' from September 2018 on, else 'legacy'."""
    y, m = _col(year), _col(month)
    return F.when(y * 100 + m >= TRADE_CURRENT_FROM, F.lit("current")).otherwise(F.lit("legacy"))


def shift_month(year: Column, month: Column, delta: int) -> tuple[Column, Column]:
    """Move a (year, month) by delta months, rolling over year ends."""
    idx = year * 12 + (month - 1) + delta
    return F.floor(idx / 12).cast("int"), (F.pmod(idx, F.lit(12)) + 1).cast("int")


def shift_quarter(year: Column, quarter: Column, delta: int) -> tuple[Column, Column]:
    """Move a (year, quarter) by delta quarters, rolling over year ends."""
    idx = year * 4 + (quarter - 1) + delta
    return F.floor(idx / 4).cast("int"), (F.pmod(idx, F.lit(4)) + 1).cast("int")


def year_from_title(title: Column | str) -> Column:
    """The last four characters of the lower-cased title as a year; NULL unless four digits."""
    tail = F.right(F.lower(_col(title)), F.lit(4))
    return F.when(tail.rlike("^[0-9]{4}$"), tail.cast("int"))


def month_from_title(title: Column | str) -> Column:
    """Largest month whose word or number token occurs in the title, its last 8 characters cut."""
    low = F.lower(_col(title))
    head = F.substring(low, F.lit(1), F.length(low) - TITLE_SUFFIX_CHARS)
    hits = []
    for m, toks in MONTH_TOKENS.items():
        cond = None
        for t in toks:
            c = head.contains(t)
            cond = c if cond is None else (cond | c)
        hits.append(F.when(cond, F.lit(m)))
    return F.greatest(*hits)


def page_url(base: Column | str, page_no: Column | str) -> Column:
    """Archive page URL: the base for page 1, else base + '?paged=n'."""
    b, n = _col(base), _col(page_no)
    return F.when(n == 1, b).otherwise(F.concat(b, F.lit("?paged="), n.cast("string")))


# The 'paged' parameter in the query part of a url, whether or not the rest of the url is valid.
PAGED = r"^[^?#]*\?(?:[^#]*&)?paged=([^&#]*)"


def page_no_from_url(url: Column | str) -> Column:
    """Integer 'paged' query parameter; 1 when absent, NULL when not an integer."""
    p = F.regexp_extract(_col(url), PAGED, 1)
    return F.when(~_col(url).rlike(PAGED), F.lit(1)).otherwise(F.when(p.rlike("^-?[0-9]+$"), p.try_cast("int")))


def file_name_of(url: Column | str) -> Column:
    """The part of a URL after its last '/'."""
    u = _col(url)
    return F.when(u.isNotNull(), F.substring_index(u, "/", -1))


def object_key(office_id: Column | str, year: Column | str, month: Column | str, file_name: Column | str) -> Column:
    """Bronze key OFFICE/economic_report_excel_files/YEAR/MONTH/FILE; month not zero-padded.

    NULL when any part is NULL.
    """
    parts = [_col(office_id), F.lit(STORE_PREFIX), _col(year).cast("string"),
             _col(month).cast("string"), _col(file_name)]
    return F.concat(*[x for p in parts for x in (p, F.lit("/"))][:-1])
