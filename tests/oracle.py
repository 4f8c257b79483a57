"""Compare a Spark job with the plain-SQL statement of the same report, run by DuckDB."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLE_NAMES = ("users", "photos", "likes", "comments", "follows", "tags", "photo_tags", "user_interactions", "photo_media", "interaction_targets")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, [tuple(r) for r in cursor.fetchall()]


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def diff(spark_df, tables_dir: str, sql: str, limit: int = 5) -> str | None:
    """None when the job and the SQL return the same columns and the same multiset of rows."""
    columns, expected = duckdb_rows(tables_dir, sql)
    if list(spark_df.columns) != columns:
        return f"columns differ: spark {spark_df.columns} sql {columns}"
    got = Counter(tuple(_norm(v) for v in row) for row in spark_df.collect())
    want = Counter(tuple(_norm(v) for v in row) for row in expected)
    if got == want:
        return None
    extra = list((got - want).items())[:limit]
    missing = list((want - got).items())[:limit]
    return f"rows differ: {sum(got.values())} vs {sum(want.values())}; extra {extra}; missing {missing}"
