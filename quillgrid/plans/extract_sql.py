"""Reference SQL (DuckDB dialect) for the grid extraction jobs.

Each constant states, over the raw ``sheet_rows`` table, what the job of the
same name returns.  The tests run these in DuckDB and compare them with the
Spark jobs, so the two sides share no code.  DuckDB lists are 1-based: cell
``i`` of a row is ``cells[i + 1]``.
"""

from __future__ import annotations


def fold_sql(x: str) -> str:
    """DuckDB form of the folded key: d-stroke mapped, accents stripped, letters kept, lower-cased."""
    return (f"lower(regexp_replace(strip_accents(replace(replace({x}, 'đ', 'd'), 'Đ', 'D')), "
            f"'[^a-zA-Z]', '', 'g'))")


def _int_seg(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]+') THEN TRY_CAST({x} AS INTEGER) END"


K0 = fold_sql("cells[1].text")
NK = fold_sql("sheet_name")

# Shared CTEs: distinct rows, per-path period and layouts, per-sheet flags, per-path picks.
BASE_CTES = f"""
r AS (SELECT DISTINCT ON (path, sheet_idx, row_idx) path, sheet_idx, sheet_name, row_idx, cells FROM sheet_rows),
pp AS (
  SELECT path, list_position(string_split(path, '/'), 'economic_report_excel_files') AS pos,
         string_split(path, '/') AS parts FROM (SELECT DISTINCT path FROM r)),
per AS (
  SELECT path, {_int_seg("parts[pos + 1]")} AS year, {_int_seg("parts[pos + 2]")} AS month FROM pp),
per2 AS (
  SELECT path, year, month,
         coalesce(year IS NOT NULL AND month IS NOT NULL AND month BETWEEN 1 AND 12, false) AS valid
  FROM per),
per3 AS (
  SELECT *, CASE WHEN valid AND month % 3 = 0 THEN month // 3 END AS quarter,
         CASE WHEN valid THEN CASE WHEN year * 100 + month >= 201809 THEN 'current' ELSE 'legacy' END END
           AS trade_layout
  FROM per2),
periods AS (
  SELECT *, CASE WHEN quarter = 1 OR (year <= 2018 AND quarter IN (2, 3)) THEN 'single'
                 WHEN year >= 2019 AND quarter >= 2 THEN 'quarterly'
                 WHEN year <= 2018 AND quarter = 4 THEN 'annual' END AS gdp_layout
  FROM per3),
sh AS (
  SELECT path, sheet_idx, min(sheet_name) AS sheet_name,
    bool_or(coalesce({K0} LIKE '%tongsanphamtrongnuoctheogiahienhanh%', false)) AS t_cur,
    bool_or(coalesce({K0} LIKE '%tongsanphamtrongnuoctheogiasosanh%', false)) AS t_con,
    bool_or(coalesce({K0} LIKE '%vondautu%' AND {K0} LIKE '%thuchientoanxahoi%' AND {K0} LIKE '%giahienhanh%',
            false)) AS t_inv,
    min(row_idx) FILTER (WHERE {K0} LIKE '%mathangchuyeu%') AS trade_marker,
    min(row_idx) FILTER (WHERE {K0} = 'tongso') AS gdp_marker,
    max(row_idx) AS max_row
  FROM r GROUP BY path, sheet_idx),
sh2 AS (
  SELECT *, coalesce(lower(sheet_name) LIKE '%gdp%', false) AS n_gdp,
         coalesce({NK} LIKE '%ttxh%', false) AS n_ttxh,
         coalesce(({NK} LIKE '%nk%' OR {NK} LIKE '%nhapkhau%') AND {NK} NOT LIKE '%quy%' AND {NK} NOT LIKE '%gia%',
                  false) AS n_imp,
         coalesce(({NK} LIKE '%xk%' OR {NK} LIKE '%xuatkhau%') AND {NK} NOT LIKE '%quy%' AND {NK} NOT LIKE '%gia%',
                  false) AS n_exp
  FROM sh),
pk AS (
  SELECT path,
    max(sheet_idx) FILTER (WHERE n_gdp) AS gdp_idx, count(*) FILTER (WHERE n_gdp) AS n_gdp,
    min(sheet_idx) FILTER (WHERE n_ttxh) AS ttxh_idx, count(*) FILTER (WHERE n_ttxh) AS n_ttxh,
    max(sheet_idx) FILTER (WHERE n_imp) AS imp_idx, count(*) FILTER (WHERE n_imp) AS n_import,
    max(sheet_idx) FILTER (WHERE n_exp) AS exp_idx, count(*) FILTER (WHERE n_exp) AS n_export,
    min(sheet_idx) FILTER (WHERE t_cur) AS cur_idx,
    min(sheet_idx) FILTER (WHERE t_con) AS con_idx,
    max(sheet_idx) FILTER (WHERE t_inv) AS inv_idx
  FROM sh2 GROUP BY path),
picks AS (SELECT pk.*, periods.* EXCLUDE (path) FROM pk JOIN periods USING (path))
"""

CLASSIFY_SHEETS_SQL = f"""
WITH {BASE_CTES}
SELECT path, imp_idx AS import_sheet_idx, n_import, exp_idx AS export_sheet_idx, n_export FROM picks
"""

SHEET_BY_NAME_SQL = f"""
WITH {BASE_CTES}
SELECT path, gdp_idx AS gdp_sheet_idx, n_gdp, ttxh_idx AS ttxh_sheet_idx, n_ttxh FROM picks
"""

SHEET_BY_TITLE_SQL = f"""
WITH {BASE_CTES}
SELECT path, cur_idx AS current_sheet_idx, con_idx AS constant_sheet_idx FROM picks
"""

QUARTERLY_REPORTS_SQL = f"""
WITH {BASE_CTES}
SELECT path, year, month, quarter FROM picks WHERE quarter IS NOT NULL
"""

GDP_LAYOUT_SQL = f"""
WITH {BASE_CTES}
SELECT path, year, quarter, gdp_layout AS layout FROM picks WHERE quarter IS NOT NULL
"""

TRADE_LAYOUT_SQL = f"""
WITH {BASE_CTES}
SELECT path, year, month, trade_layout AS layout FROM picks WHERE valid
"""

TRIM_AFTER_MARKER_SQL = f"""
WITH {BASE_CTES}
SELECT sh.path, sh.sheet_idx, trade_marker,
       (SELECT count(*) FROM r WHERE r.path = sh.path AND r.sheet_idx = sh.sheet_idx
          AND r.row_idx > sh.trade_marker) AS n_after_trade,
       gdp_marker,
       (SELECT count(*) FROM r WHERE r.path = sh.path AND r.sheet_idx = sh.sheet_idx
          AND r.row_idx > sh.gdp_marker) AS n_after_gdp
FROM sh
"""

CELL_KIND_SQL = """
WITH r AS (SELECT DISTINCT ON (path, sheet_idx, row_idx) * FROM sheet_rows)
SELECT path, sheet_idx, min(sheet_name) AS sheet_name, count(*) AS n_rows,
  sum(len(list_filter(cells, lambda c: c.text IS NOT NULL)))::BIGINT AS n_text,
  sum(len(list_filter(cells, lambda c: c.text IS NULL AND c.num IS NOT NULL)))::BIGINT AS n_number,
  sum(len(list_filter(cells, lambda c: c.text IS NULL AND c.num IS NULL)))::BIGINT AS n_blank
FROM r GROUP BY path, sheet_idx
"""

# Trade bodies: rows strictly after the marker; import sheets also lose their last row.
_TRADE_BODY = f"""
{BASE_CTES},
roles AS (
  SELECT path, 'import' AS flow, imp_idx AS sheet_idx, year, month, trade_layout FROM picks
   WHERE valid AND imp_idx IS NOT NULL
  UNION ALL
  SELECT path, 'export', exp_idx, year, month, trade_layout FROM picks WHERE valid AND exp_idx IS NOT NULL),
body AS (
  SELECT roles.*, r.row_idx, r.cells,
         row_number() OVER (PARTITION BY r.path, roles.flow ORDER BY r.row_idx) - 1 AS row_no
  FROM roles JOIN r USING (path, sheet_idx) JOIN sh USING (path, sheet_idx)
  WHERE r.row_idx > sh.trade_marker AND (roles.flow = 'export' OR r.row_idx < sh.max_row))
"""

TRADE_CURRENT_SQL = f"""
WITH {_TRADE_BODY},
lab AS (
  SELECT *, CASE WHEN flow = 'import' THEN
              CASE WHEN {fold_sql("cells[2].text")} = 'oto' THEN 'Ô tô và linh kiện'
                   WHEN contains(cells[2].text, 'Trong đó: Nguyên chiếc(*)') THEN 'Ô tô nguyên chiếc'
                   ELSE cells[2].text END
            ELSE cells[2].text END AS label
  FROM body WHERE trade_layout = 'current')
SELECT path, year, month, flow, 'current' AS layout, row_no::INTEGER AS row_no, label,
       cells[3].num AS quantity, cells[4].num AS value, year AS report_year, month AS report_month
FROM lab WHERE label IS NOT NULL
"""

TRADE_LEGACY_SQL = f"""
WITH {_TRADE_BODY},
lab AS (
  SELECT *, CASE WHEN flow = 'import' AND row_no = 29 THEN 'Ô tô-nguyên chiếc' ELSE cells[2].text END AS label
  FROM body WHERE trade_layout = 'legacy')
SELECT path, CASE WHEN month = 1 THEN year - 1 ELSE year END AS year,
       CASE WHEN month = 1 THEN 12 ELSE month - 1 END AS month, flow, 'legacy' AS layout,
       row_no::INTEGER AS row_no, label, cells[3].num AS quantity, cells[4].num AS value,
       year AS report_year, month AS report_month
FROM lab WHERE label IS NOT NULL
UNION ALL
SELECT path, year, month, flow, 'legacy', row_no::INTEGER, label, cells[6].num, cells[7].num, year, month
FROM lab WHERE label IS NOT NULL
"""

TRADE_SQL = f"""
SELECT * FROM ({TRADE_CURRENT_SQL}) UNION ALL SELECT * FROM ({TRADE_LEGACY_SQL})
"""

_GDP_BODY = f"""
{BASE_CTES},
roles AS (
  SELECT path, 'current' AS basis, gdp_idx AS sheet_idx, year, quarter, month, gdp_layout FROM picks
   WHERE gdp_layout = 'single' AND gdp_idx IS NOT NULL
  UNION ALL
  SELECT path, 'current', cur_idx, year, quarter, month, gdp_layout FROM picks
   WHERE gdp_layout IN ('quarterly', 'annual') AND cur_idx IS NOT NULL AND con_idx IS NOT NULL
  UNION ALL
  SELECT path, 'constant', con_idx, year, quarter, month, gdp_layout FROM picks
   WHERE gdp_layout IN ('quarterly', 'annual') AND cur_idx IS NOT NULL AND con_idx IS NOT NULL),
c1 AS (SELECT path, sheet_idx, min(row_idx) FILTER (WHERE cells[2].text IS NOT NULL) AS c1 FROM r
       GROUP BY path, sheet_idx),
body AS (
  SELECT roles.*, r.row_idx, r.cells,
         row_number() OVER (PARTITION BY r.path, roles.basis ORDER BY r.row_idx) - 1 AS row_no
  FROM roles JOIN r USING (path, sheet_idx) JOIN sh USING (path, sheet_idx) JOIN c1 USING (path, sheet_idx)
  WHERE CASE WHEN gdp_layout = 'annual' THEN r.row_idx > sh.gdp_marker ELSE r.row_idx >= c1.c1 END),
unit AS (
  SELECT path, arg_max(cells[8].text, row_idx) FILTER (WHERE cells[8].text IS NOT NULL) AS unit
  FROM r JOIN picks USING (path) WHERE sheet_idx = cur_idx GROUP BY path)
"""

GDP_SQL = f"""
WITH {_GDP_BODY}
SELECT path, year, quarter, 'current' AS price_basis, 'single' AS layout, row_no::INTEGER AS row_no,
       cells[2].text AS label, cells[3].num AS value, NULL::VARCHAR AS unit, year AS report_year,
       month AS report_month
FROM body WHERE gdp_layout = 'single' AND cells[2].text IS NOT NULL
UNION ALL
SELECT path, year, quarter, 'constant', 'single', row_no::INTEGER, cells[2].text, cells[6].num, NULL, year, month
FROM body WHERE gdp_layout = 'single' AND cells[2].text IS NOT NULL
UNION ALL
SELECT path, year, quarter - 1, basis, 'quarterly', row_no::INTEGER, cells[2].text, cells[3].num, unit.unit,
       year, month
FROM body LEFT JOIN unit USING (path) WHERE gdp_layout = 'quarterly' AND cells[2].text IS NOT NULL
UNION ALL
SELECT path, year, quarter, basis, 'quarterly', row_no::INTEGER, cells[2].text, cells[4].num, unit.unit, year, month
FROM body LEFT JOIN unit USING (path) WHERE gdp_layout = 'quarterly' AND cells[2].text IS NOT NULL
UNION ALL
SELECT path, year - 1, NULL, basis, 'annual', row_no::INTEGER, coalesce(cells[2].text, cells[1].text),
       cells[3].num, NULL, year, month
FROM body WHERE gdp_layout = 'annual' AND coalesce(cells[2].text, cells[1].text) IS NOT NULL
UNION ALL
SELECT path, year, NULL, basis, 'annual', row_no::INTEGER, coalesce(cells[2].text, cells[1].text),
       cells[4].num, NULL, year, month
FROM body WHERE gdp_layout = 'annual' AND coalesce(cells[2].text, cells[1].text) IS NOT NULL
"""

INVESTMENT_BY_TITLE_SQL = f"""
WITH {BASE_CTES},
c1 AS (SELECT path, sheet_idx, min(row_idx) FILTER (WHERE cells[2].text IS NOT NULL) AS c1 FROM r
       GROUP BY path, sheet_idx),
body AS (
  SELECT picks.path, picks.year, picks.quarter, picks.month, r.row_idx, r.cells,
         row_number() OVER (PARTITION BY r.path ORDER BY r.row_idx) - 1 AS row_no
  FROM picks JOIN r ON r.path = picks.path AND r.sheet_idx = picks.inv_idx
  JOIN c1 ON c1.path = r.path AND c1.sheet_idx = r.sheet_idx
  WHERE picks.quarter IS NOT NULL AND r.row_idx >= c1.c1)
SELECT path, CASE WHEN quarter = 1 THEN year - 1 ELSE year END AS year,
       CASE WHEN quarter = 1 THEN 4 ELSE quarter - 1 END AS quarter, row_no::INTEGER AS row_no,
       cells[2].text AS label, cells[3].num AS value, NULL::BOOLEAN AS prev_is_quarter,
       year AS report_year, month AS report_month
FROM body WHERE cells[2].text IS NOT NULL
UNION ALL
SELECT path, year, quarter, row_no::INTEGER, cells[2].text, cells[4].num, NULL, year, month
FROM body WHERE cells[2].text IS NOT NULL
"""

MISSING_SHEETS_SQL = f"""
WITH {BASE_CTES},
m AS (
  SELECT picks.*, a.gdp_marker AS cur_gm, b.gdp_marker AS con_gm, c.trade_marker AS imp_tm,
         d.trade_marker AS exp_tm
  FROM picks
  LEFT JOIN sh a ON a.path = picks.path AND a.sheet_idx = picks.cur_idx
  LEFT JOIN sh b ON b.path = picks.path AND b.sheet_idx = picks.con_idx
  LEFT JOIN sh c ON c.path = picks.path AND c.sheet_idx = picks.imp_idx
  LEFT JOIN sh d ON d.path = picks.path AND d.sheet_idx = picks.exp_idx)
SELECT path, 'period' AS subject, 'bad_period' AS reason FROM m WHERE NOT valid
UNION ALL
SELECT path, 'gdp', 'missing_sheet' FROM m WHERE valid AND quarter IS NOT NULL AND (
  (gdp_layout = 'single' AND gdp_idx IS NULL) OR
  (gdp_layout IN ('quarterly', 'annual') AND (cur_idx IS NULL OR con_idx IS NULL)))
UNION ALL
SELECT path, 'gdp', 'no_marker' FROM m WHERE valid AND gdp_layout = 'annual' AND (
  (cur_idx IS NOT NULL AND cur_gm IS NULL) OR (con_idx IS NOT NULL AND con_gm IS NULL))
UNION ALL
SELECT path, 'investment', 'missing_sheet' FROM m WHERE valid AND quarter IS NOT NULL AND inv_idx IS NULL
UNION ALL
SELECT path, 'trade', 'missing_import' FROM m WHERE valid AND imp_idx IS NULL
UNION ALL
SELECT path, 'trade', 'missing_export' FROM m WHERE valid AND exp_idx IS NULL
UNION ALL
SELECT path, 'trade', 'no_marker' FROM m WHERE valid AND (
  (imp_idx IS NOT NULL AND imp_tm IS NULL) OR (exp_idx IS NOT NULL AND exp_tm IS NULL))
"""

SHEET_BY_TITLE_TOKENS_SQL = f"""
WITH {BASE_CTES},
strict AS (
  SELECT path, max(sheet_idx) FILTER (WHERE k LIKE '%vondautu%' AND k LIKE '%thuchientoanxahoi%'
                                        AND k LIKE '%giahienhanh%') AS s_idx
  FROM (SELECT path, sheet_idx,
               lower(regexp_replace(strip_accents(replace(replace(cells[1].text, 'đ', ''), 'Đ', '')),
                                    '[^a-zA-Z]', '', 'g')) AS k FROM r)
  GROUP BY path)
SELECT path, inv_idx AS invest_sheet_idx, s_idx AS invest_sheet_idx_strict FROM picks JOIN strict USING (path)
"""

TRIM_TO_FIRST_TEXT_SQL = """
WITH r AS (SELECT DISTINCT ON (path, sheet_idx, row_idx) * FROM sheet_rows),
f AS (SELECT path, sheet_idx, min(row_idx) FILTER (WHERE cells[2].text IS NOT NULL) AS first_row
      FROM r GROUP BY path, sheet_idx)
SELECT f.path, f.sheet_idx, f.first_row,
       (SELECT count(*) FROM r WHERE r.path = f.path AND r.sheet_idx = f.sheet_idx
          AND r.row_idx >= f.first_row) AS n_kept
FROM f
"""

DROP_TRAILING_ROWS_SQL = """
WITH r AS (SELECT DISTINCT path, sheet_idx, row_idx FROM sheet_rows)
SELECT path, sheet_idx, row_idx FROM (
  SELECT *, max(row_idx) OVER (PARTITION BY path, sheet_idx) AS last FROM r)
WHERE row_idx <= last - 1
"""

RENUMBER_ROWS_SQL = f"""
WITH {BASE_CTES}
SELECT r.path, r.sheet_idx, r.row_idx,
       (row_number() OVER (PARTITION BY r.path, r.sheet_idx ORDER BY r.row_idx) - 1)::INTEGER AS row_no
FROM r JOIN sh USING (path, sheet_idx) WHERE r.row_idx > sh.trade_marker
"""

PICK_COLUMNS_SQL = """
WITH r AS (SELECT DISTINCT ON (path, sheet_idx, row_idx) * FROM sheet_rows)
SELECT path, sheet_idx, row_idx, cells[2].text AS label, cells[3].num AS m1, cells[4].num AS m2 FROM r
"""

COALESCE_LABEL_SQL = """
WITH r AS (SELECT DISTINCT ON (path, sheet_idx, row_idx) * FROM sheet_rows)
SELECT path, sheet_idx, row_idx, coalesce(cells[2].text, cells[1].text) AS label FROM r
"""

REWRITE_LABELS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (path, sheet_idx, row_idx) * FROM sheet_rows),
l AS (SELECT path, sheet_idx, row_idx, cells[2].text AS label FROM r WHERE cells[2].text IS NOT NULL),
n AS (SELECT *, CASE WHEN {fold_sql("label")} = 'oto' THEN 'Ô tô và linh kiện'
                     WHEN contains(label, 'Trong đó: Nguyên chiếc(*)') THEN 'Ô tô nguyên chiếc'
                     ELSE label END AS new_label FROM l)
SELECT path, sheet_idx, row_idx, label, new_label, new_label <> label AS changed FROM n
"""

PERIOD_FROM_PATH_SQL = f"""
WITH paths AS (SELECT path FROM report_files UNION SELECT path FROM sheet_rows),
pp AS (SELECT path, string_split(path, '/') AS parts,
              list_position(string_split(path, '/'), 'economic_report_excel_files') AS pos FROM paths),
per AS (SELECT path, {_int_seg("parts[pos + 1]")} AS year, {_int_seg("parts[pos + 2]")} AS month FROM pp)
SELECT path, year, month,
       coalesce(year IS NOT NULL AND month IS NOT NULL AND month BETWEEN 1 AND 12, false) AS valid FROM per
"""

SHEET_UNIT_SQL = f"""
WITH {BASE_CTES}
SELECT p.path, p.cur_idx AS sheet_idx,
       (SELECT arg_max(r.cells[8].text, r.row_idx) FROM r
         WHERE r.path = p.path AND r.sheet_idx = p.cur_idx AND r.cells[8].text IS NOT NULL) AS unit
FROM picks p WHERE gdp_layout = 'quarterly' AND cur_idx IS NOT NULL
"""

PROBE_HEADER_SQL = f"""
WITH {BASE_CTES},
c3 AS (SELECT p.path, p.ttxh_idx,
              (SELECT min(row_idx) FROM r WHERE r.path = p.path AND r.sheet_idx = p.ttxh_idx
                 AND r.cells[4].text IS NOT NULL) AS c3
       FROM picks p WHERE ttxh_idx IS NOT NULL),
h AS (SELECT c3.*, (SELECT r.cells[3].text FROM (
          SELECT r.*, row_number() OVER (ORDER BY r.row_idx) - 1 AS n FROM r
          WHERE r.path = c3.path AND r.sheet_idx = c3.ttxh_idx AND r.row_idx >= c3.c3) r WHERE n = 1) AS header_text
      FROM c3)
SELECT path, ttxh_idx AS sheet_idx, header_text,
       CASE WHEN c3 IS NULL THEN NULL ELSE coalesce({fold_sql("header_text")} LIKE '%quy%', false) END
         AS prev_is_quarter
FROM h
"""

GDP_SINGLE_SQL = f"SELECT * FROM ({GDP_SQL}) WHERE layout = 'single'"
GDP_QUARTERLY_SQL = f"SELECT * FROM ({GDP_SQL}) WHERE layout = 'quarterly'"
GDP_ANNUAL_SQL = f"SELECT * FROM ({GDP_SQL}) WHERE layout = 'annual'"

INVESTMENT_BY_NAME_SQL = f"""
WITH {PROBE_HEADER_SQL.replace("WITH ", "", 1).rsplit("SELECT path, ttxh_idx AS sheet_idx", 1)[0]},
probe AS (SELECT path, CASE WHEN c3 IS NULL THEN NULL
                            ELSE coalesce({fold_sql("header_text")} LIKE '%quy%', false) END AS piq FROM h),
start AS (SELECT c3.path, c3.ttxh_idx, (SELECT min(row_idx) FROM r WHERE r.path = c3.path
            AND r.sheet_idx = c3.ttxh_idx AND r.row_idx >= c3.c3 AND r.cells[2].text IS NOT NULL) AS s FROM c3),
body AS (
  SELECT picks.path, picks.year, picks.quarter, picks.month, r.row_idx, r.cells,
         row_number() OVER (PARTITION BY r.path ORDER BY r.row_idx) - 1 AS row_no
  FROM picks JOIN start USING (path) JOIN r ON r.path = picks.path AND r.sheet_idx = start.ttxh_idx
  WHERE picks.quarter IS NOT NULL AND r.row_idx >= start.s)
SELECT path, CASE WHEN quarter = 1 THEN year - 1 ELSE year END AS year,
       CASE WHEN quarter = 1 THEN 4 ELSE quarter - 1 END AS quarter, row_no::INTEGER AS row_no,
       cells[2].text AS label, cells[3].num AS value, piq AS prev_is_quarter, year AS report_year,
       month AS report_month
FROM body JOIN probe USING (path) WHERE cells[2].text IS NOT NULL
UNION ALL
SELECT path, year, quarter, row_no::INTEGER, cells[2].text, cells[4].num, piq, year, month
FROM body JOIN probe USING (path) WHERE cells[2].text IS NOT NULL
"""

OVERRIDE_LABEL_AT_SQL = f"""
WITH {_TRADE_BODY}
SELECT path, sheet_idx, row_idx, cells[2].text AS old_label, 'Ô tô-nguyên chiếc' AS new_label
FROM body WHERE flow = 'import' AND trade_layout = 'legacy' AND row_no = 29
"""

UNPIVOT_PERIODS_SQL = f"""
WITH {BASE_CTES}
SELECT r.path, r.sheet_idx, r.row_idx, -1 AS "offset",
       CASE WHEN month = 1 THEN year - 1 ELSE year END AS year, CASE WHEN month = 1 THEN 12 ELSE month - 1 END
         AS month, r.cells[3].num AS value
FROM r JOIN picks USING (path) WHERE valid
UNION ALL
SELECT r.path, r.sheet_idx, r.row_idx, 0, year, month, r.cells[4].num FROM r JOIN picks USING (path) WHERE valid
"""

EXTRACT_ALL_FROM_GRIDS_SQL = f"""
WITH {BASE_CTES},
g AS (SELECT path, count(*) AS n FROM ({GDP_SQL}) GROUP BY path),
t AS (SELECT path, count(*) AS n FROM ({TRADE_SQL}) GROUP BY path),
i AS (SELECT path, count(*) AS n FROM ({INVESTMENT_BY_TITLE_SQL}) GROUP BY path),
m AS (SELECT path, count(*) AS n FROM ({MISSING_SHEETS_SQL}) GROUP BY path)
SELECT picks.path, CASE WHEN valid THEN year END AS report_year, CASE WHEN valid THEN month END AS report_month,
       coalesce(g.n, 0) AS n_gdp, coalesce(t.n, 0) AS n_trade, coalesce(i.n, 0) AS n_investment,
       coalesce(m.n, 0) AS n_issues
FROM picks LEFT JOIN g USING (path) LEFT JOIN t USING (path) LEFT JOIN i USING (path) LEFT JOIN m USING (path)
"""

AMBIGUOUS_SHEETS_SQL = f"""
WITH {BASE_CTES},
cand AS (
  SELECT path, 'gdp_name' AS role, sheet_idx, sheet_name, true AS last FROM sh2 WHERE n_gdp
  UNION ALL SELECT path, 'ttxh', sheet_idx, sheet_name, false FROM sh2 WHERE n_ttxh
  UNION ALL SELECT path, 'import', sheet_idx, sheet_name, true FROM sh2 WHERE n_imp
  UNION ALL SELECT path, 'export', sheet_idx, sheet_name, true FROM sh2 WHERE n_exp
  UNION ALL SELECT path, 'gdp_current', sheet_idx, sheet_name, false FROM sh2 WHERE t_cur
  UNION ALL SELECT path, 'gdp_constant', sheet_idx, sheet_name, false FROM sh2 WHERE t_con
  UNION ALL SELECT path, 'investment', sheet_idx, sheet_name, true FROM sh2 WHERE t_inv)
SELECT path, role, count(*) AS n_candidates,
       (CASE WHEN bool_and(last) THEN max(sheet_idx) ELSE min(sheet_idx) END)::INTEGER AS chosen_sheet_idx,
       list(sheet_name ORDER BY sheet_idx) AS candidate_names
FROM cand GROUP BY path, role HAVING count(*) >= 2
"""

LAYOUT_DRIFT_SQL = f"""
WITH {BASE_CTES},
names AS (
  SELECT p.path, list_sort(list_distinct(list(s.sheet_name))) AS names
  FROM picks p JOIN sh s ON s.path = p.path AND (s.sheet_idx = p.imp_idx OR s.sheet_idx = p.exp_idx)
  GROUP BY p.path)
SELECT split_part(p.path, '/', 1) AS office_id, year, count(*) AS n_workbooks,
       count(*) FILTER (WHERE imp_idx IS NOT NULL) AS n_import,
       count(*) FILTER (WHERE exp_idx IS NOT NULL) AS n_export,
       count(*) FILTER (WHERE quarter IS NOT NULL) AS n_quarterly,
       count(*) FILTER (WHERE quarter IS NOT NULL AND CASE WHEN gdp_layout = 'single' THEN gdp_idx IS NOT NULL
                        ELSE cur_idx IS NOT NULL AND con_idx IS NOT NULL END) AS n_gdp,
       count(*) FILTER (WHERE quarter IS NOT NULL AND inv_idx IS NOT NULL) AS n_investment,
       list_sort(list_distinct(flatten(list(coalesce(n.names, []::VARCHAR[]))))) AS trade_sheet_names
FROM picks p LEFT JOIN names n USING (path) WHERE valid GROUP BY ALL
"""
