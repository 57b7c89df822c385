"""Reference SQL (DuckDB dialect) for the series, revision and catalogue jobs, over the raw tables."""

from __future__ import annotations

from quillgrid.plans.extract_sql import GDP_SQL, INVESTMENT_BY_TITLE_SQL, TRADE_SQL, fold_sql


def _keyed(facts_sql: str, period: str, extra: str) -> str:
    part = ", ".join(x for x in ("path", extra, period, "label_key") if x)
    return f"""
SELECT *, (row_number() OVER (PARTITION BY {part} ORDER BY row_no))::INTEGER AS occ
FROM (SELECT *, split_part(path, '/', 1) AS office_id, {fold_sql("label")} AS label_key,
             report_year * 100 + report_month AS rep FROM ({facts_sql}))
"""


TRADE_KEYED = _keyed(TRADE_SQL, "year, month", "flow")
GDP_KEYED = _keyed(GDP_SQL, "year, quarter", "price_basis")
INVESTMENT_KEYED = _keyed(INVESTMENT_BY_TITLE_SQL, "year, quarter", "")

TRADE_MONTHLY_SERIES_SQL = f"""
SELECT office_id, flow, label_key, occ, year, month, label, quantity, value, path AS source_path FROM (
  SELECT *, row_number() OVER (PARTITION BY office_id, flow, label_key, occ, year, month
                               ORDER BY rep DESC, path DESC) AS pick
  FROM ({TRADE_KEYED})) WHERE pick = 1
"""

TRADE_YOY_GROWTH_SQL = f"""
WITH s AS ({TRADE_MONTHLY_SERIES_SQL})
SELECT a.office_id, a.flow, a.label_key, a.occ, a.year, a.month, a.value, b.value AS prev_value,
       CASE WHEN a.value IS NOT NULL AND b.value IS NOT NULL AND b.value <> 0
            THEN 100 * (a.value / b.value - 1) END AS growth_pct
FROM s a JOIN s b ON a.office_id = b.office_id AND a.flow = b.flow AND a.label_key = b.label_key
  AND a.occ = b.occ AND a.month = b.month AND a.year = b.year + 1
"""

TOP_COMMODITIES_SQL = f"""
SELECT office_id, flow, year, month, rank::INTEGER AS rank, label_key, occ, label, value FROM (
  SELECT *, row_number() OVER (PARTITION BY office_id, flow, year, month
                               ORDER BY value DESC, label_key, occ) AS rank
  FROM ({TRADE_MONTHLY_SERIES_SQL}) WHERE value IS NOT NULL) WHERE rank <= 10
"""

TRADE_BALANCE_SQL = f"""
SELECT office_id, year, month,
       sum(value) FILTER (WHERE flow = 'export') AS export_value,
       sum(value) FILTER (WHERE flow = 'import') AS import_value,
       sum(value) FILTER (WHERE flow = 'export') - sum(value) FILTER (WHERE flow = 'import') AS balance,
       count(*) FILTER (WHERE flow = 'export') AS n_export,
       count(*) FILTER (WHERE flow = 'import') AS n_import
FROM ({TRADE_MONTHLY_SERIES_SQL}) GROUP BY office_id, year, month
"""

TRADE_REVISIONS_SQL = f"""
WITH k AS (SELECT *, (report_year * 12 + report_month) - (year * 12 + month) AS lag FROM ({TRADE_KEYED})),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY office_id, flow, label_key, occ, year, month
                                                  ORDER BY path DESC) AS pick FROM k WHERE lag = 0) WHERE pick = 1),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY office_id, flow, label_key, occ, year, month
                                                  ORDER BY path DESC) AS pick FROM k WHERE lag = 1) WHERE pick = 1)
SELECT f.office_id, f.flow, f.label_key, f.occ, f.year, f.month, f.value AS first_value, r.value AS revised_value,
       r.value - f.value AS delta, f.quantity AS first_quantity, r.quantity AS revised_quantity
FROM f JOIN r USING (office_id, flow, label_key, occ, year, month)
"""

DERIVE_Q4_SQL = f"""
WITH l AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY office_id, price_basis, label_key, occ, year, quarter
                               ORDER BY rep DESC, path DESC) AS pick FROM ({GDP_KEYED})) WHERE pick = 1),
w AS (SELECT office_id, price_basis, label_key, occ, year,
             max(value) FILTER (WHERE quarter IS NULL) AS annual,
             count(*) FILTER (WHERE quarter IS NULL) AS has_annual,
             max(value) FILTER (WHERE quarter = 1) AS q1, max(value) FILTER (WHERE quarter = 2) AS q2,
             max(value) FILTER (WHERE quarter = 3) AS q3
      FROM l GROUP BY ALL)
SELECT office_id, price_basis, label_key, occ, year, annual, q1, q2, q3, annual - q1 - q2 - q3 AS q4
FROM w WHERE annual IS NOT NULL
"""

GDP_GROWTH_SQL = f"""
WITH l AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY office_id, label_key, occ, year, quarter
                               ORDER BY rep DESC, path DESC) AS pick
  FROM ({_keyed(f"SELECT * FROM ({GDP_SQL}) WHERE price_basis = 'constant' AND quarter IS NOT NULL",
                 "year, quarter", "price_basis")})) WHERE pick = 1)
SELECT a.office_id, a.label_key, a.occ, a.year, a.quarter, a.value, b.value AS prev_value,
       CASE WHEN a.value IS NOT NULL AND b.value IS NOT NULL AND b.value <> 0
            THEN 100 * (a.value / b.value - 1) END AS growth_pct
FROM l a JOIN l b ON a.office_id = b.office_id AND a.label_key = b.label_key AND a.occ = b.occ
  AND a.quarter = b.quarter AND a.year = b.year + 1
"""

_INV_PICKS = f"""
k AS (SELECT *, (report_year * 4 + report_month // 3) - (year * 4 + quarter) AS lag FROM ({INVESTMENT_KEYED})),
own AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY office_id, label_key, occ, year, quarter
                                                    ORDER BY path DESC) AS pick FROM k WHERE lag = 0) WHERE pick = 1),
nxt AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY office_id, label_key, occ, year, quarter
                                                    ORDER BY path DESC) AS pick FROM k WHERE lag = 1) WHERE pick = 1)
"""

BACKFILL_QUARTERS_SQL = f"""
WITH {_INV_PICKS}
SELECT coalesce(own.office_id, nxt.office_id) AS office_id, coalesce(own.label_key, nxt.label_key) AS label_key,
       coalesce(own.occ, nxt.occ) AS occ, coalesce(own.year, nxt.year) AS year,
       coalesce(own.quarter, nxt.quarter) AS quarter,
       CASE WHEN own.value IS NULL AND nxt.path IS NOT NULL THEN nxt.value ELSE own.value END AS value,
       (own.value IS NULL AND nxt.path IS NOT NULL) AS is_backfilled
FROM own FULL JOIN nxt USING (office_id, label_key, occ, year, quarter)
"""

INVESTMENT_REVISIONS_SQL = f"""
WITH {_INV_PICKS}
SELECT office_id, label_key, occ, year, quarter, own.value AS estimate, nxt.value AS realised,
       nxt.value - own.value AS revision,
       CASE WHEN own.value IS NOT NULL AND nxt.value IS NOT NULL AND own.value <> 0
            THEN 100 * (nxt.value - own.value) / own.value END AS revision_pct
FROM own JOIN nxt USING (office_id, label_key, occ, year, quarter)
"""

LABEL_CATALOG_SQL = f"""
WITH l AS (
  SELECT 'gdp' AS subject, path, label, report_year, report_month FROM ({GDP_SQL})
  UNION ALL SELECT 'trade', path, label, report_year, report_month FROM ({TRADE_SQL})
  UNION ALL SELECT 'investment', path, label, report_year, report_month FROM ({INVESTMENT_BY_TITLE_SQL}))
SELECT subject, {fold_sql("label")} AS label_key, count(*) AS n_rows, count(DISTINCT path) AS n_paths,
       list_sort(list_distinct(list(label))) AS spellings,
       min(report_year * 100 + report_month)::INTEGER AS first_report,
       max(report_year * 100 + report_month)::INTEGER AS last_report
FROM l GROUP BY ALL
"""
