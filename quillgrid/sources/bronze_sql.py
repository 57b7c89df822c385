"""Reference SQL (DuckDB dialect) for listing the bronze store."""

from __future__ import annotations

LIST_OBJECTS_SQL = """
SELECT path, arg_max(size, modified) AS size, max(modified) AS modified, count(*) AS n_versions
FROM report_files GROUP BY path
"""
