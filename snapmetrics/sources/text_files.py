"""Lossless CSV and JSON exports of the social tables.

In CSV files, a missing value is an empty field and an empty string is a pair of quotes. Quotes inside a text are
doubled; line breaks, backslashes and white space stay as they are. Times have microseconds in both formats.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmetrics.schema import TABLES

FORMATS = ("csv", "json")
_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CSV = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "lineSep": "\n"}


def read_options(fmt: str) -> dict[str, str]:
    """Reader options under which no value changes.

    The CSV reader takes every text that equals its mark for missing values as missing, quoted or not, so
    the mark is new for each read and no text can be equal to it. Texts with line breaks need ``multiLine``, which
    reads each file in one task: exports should have many files.
    """
    if fmt == "csv":
        return {**_TIMES, **_CSV, "multiLine": "true", "nullValue": f"missing-{uuid.uuid4().hex}", "emptyValue": "", "mode": "FAILFAST"}
    return {**_TIMES, "mode": "FAILFAST"} if fmt == "json" else {}


def write_text(frame: DataFrame, path: str, fmt: str) -> None:
    """Write a table as CSV (with a header line per file) or as one JSON object per line, in gzip files."""
    options = {**_TIMES, **_CSV, "nullValue": "", "emptyValue": '""'} if fmt == "csv" else _TIMES
    frame.write.format(fmt).options(**options, compression="gzip").save(path)


def profile_columns(frame: DataFrame, fmt: str, name: str) -> DataFrame:
    """Per column of a loaded table: rows, NULLs, distinct values, and characters of string columns.

    Distinct values are counted from (column, value) rows, so a column with few or very frequent values is folded in
    each task first and one with many spreads over all.
    """
    values = F.array(*(F.struct(F.lit(f.name).alias("column_name"), F.lit(isinstance(f.dataType, T.StringType)).alias("text"), F.col(f.name).cast("string").alias("value")) for f in frame.schema))
    counted = frame.select(F.inline(values)).groupBy("column_name", "text", "value").agg(F.count("*").alias("n"))
    found = counted.groupBy("column_name").agg(
        F.sum("n").alias("rows_loaded"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_values"),
        F.sum(F.when(F.col("text"), F.coalesce(F.char_length("value"), F.lit(0)) * F.col("n"))).alias("characters"),
    )
    # Columns of a table without rows are listed too.
    listed = [F.struct(F.lit(f.name).alias("column_name"), F.lit(0 if isinstance(f.dataType, T.StringType) else None).cast("long").alias("none")) for f in frame.schema]
    columns = frame.sparkSession.range(1).select(F.inline(F.array(*listed)))
    zero = F.lit(0).cast("long")
    return columns.join(found, "column_name", "left").select(
        F.lit(fmt).alias("file_format"),
        F.lit(name).alias("table_name"),
        "column_name",
        *(F.coalesce(c, zero).alias(c) for c in ("rows_loaded", "null_count", "distinct_values")),
        F.coalesce("characters", "none").alias("characters"),
    )


def profile_tables(loaded: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Column profiles of all tables, given by file format and table name."""
    return reduce(DataFrame.unionByName, (profile_columns(frame, fmt, name) for (fmt, name), frame in loaded.items()))


def read_text(spark: SparkSession, path: str, name: str, fmt: str) -> DataFrame:
    """One exported table with its declared column types and stored column names."""
    return spark.read.schema(TABLES[name].spark_schema(stored=True)).format(fmt).options(**read_options(fmt)).load(path)
