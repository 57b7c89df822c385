"""Reference SQL (DuckDB dialect) for the crawl-table jobs that need no HTML parsing."""

from __future__ import annotations


def _summary(table: str, source: str) -> str:
    return f"""
SELECT '{source}' AS source, url, arg_max(fetch_id, (fetched_at, fetch_id)) FILTER (WHERE http_status = 200)
         AS fetch_id,
       max(fetched_at) FILTER (WHERE http_status = 200) AS fetched_at, count(*) AS n_fetches,
       count(*) FILTER (WHERE http_status <> 200) AS n_failed
FROM {table} GROUP BY url HAVING count(*) FILTER (WHERE http_status = 200) > 0
"""


LATEST_PAGE_FETCHES_SQL = (_summary("archive_pages", "archive") + " UNION ALL " + _summary("article_pages", "article")
                           + " UNION ALL " + _summary("downloads", "download"))

PAGE_URL_SQL = """
WITH b AS (SELECT office_id, min(url) FILTER (WHERE page_no = 1) AS base FROM archive_pages GROUP BY office_id),
p AS (SELECT a.fetch_id, a.office_id, a.page_no, a.url, b.base,
             regexp_extract(a.url, '[?&]paged=([^&#]*)', 1) AS v,
             regexp_matches(a.url, '[?&]paged=') AS has_param
      FROM archive_pages a JOIN b USING (office_id)),
q AS (SELECT *, CASE WHEN base IS NULL THEN NULL WHEN page_no = 1 THEN base ELSE base || '?paged=' || page_no END
                  AS expected_url,
             CASE WHEN NOT has_param THEN 1 WHEN regexp_full_match(v, '-?[0-9]+') THEN TRY_CAST(v AS INTEGER) END
               AS url_page_no FROM p)
SELECT fetch_id, office_id, page_no, expected_url, url_page_no,
       CASE WHEN base IS NULL THEN NULL ELSE coalesce(url = expected_url AND url_page_no = page_no, false) END
         AS consistent
FROM q
"""
