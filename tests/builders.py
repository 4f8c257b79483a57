"""Small hand-made social tables for edge-case tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from snapmetrics.schema import TABLES
from snapmetrics.sources.tables import SocialTables

T0 = dt.datetime(2020, 1, 15, 9, 0, 0)


def frame(spark, name, rows):
    """Rows of one table; every column may hold NULL, as in files no writer checked."""
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in TABLES[name].spark_schema()])
    return spark.createDataFrame(rows, schema)


def tables(spark, **rows) -> SocialTables:
    """SocialTables with the given rows per table; omitted tables are empty."""
    frames = {}
    for name in TABLES:
        frames[name] = frame(spark, name, rows.get(name, []))
    return SocialTables.from_frames(**frames)


def users(n, start=1):
    return [(i, f"user_{i}", T0) for i in range(start, start + n)]
