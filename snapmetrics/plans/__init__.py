"""Runnable jobs: each takes (spark, tables_dir) and returns the report as a DataFrame.

``tables_dir`` is a folder holding one Parquet table per name (``users.parquet``,
``photos.parquet``, ...). Beside some jobs lies ``<report>.sql``: the same report
written as plain SQL over views named after the tables, used by the test suite as an
independent statement of what the job must return.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def report_sql(name: str) -> str:
    """The plain-SQL statement of a report, if one exists beside the jobs."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reports_with_sql() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
