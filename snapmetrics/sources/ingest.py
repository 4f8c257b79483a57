"""Typed ingest with quarantine.

Raw tables are read with their declared schemas. A row that breaks a column rule
(a required column is NULL, a string is longer than declared) is quarantined with the
rule it broke. Among the remaining rows, each key value and each unique name loads exactly
once; the others are quarantined as ``duplicate_key`` or ``duplicate_name``. References to missing parents
still load (the audits report them). Typed tables use canonical column names, so the
photo time column ``created_dat`` loads as ``created_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmetrics.schema import ALL_TABLES, TABLES
from snapmetrics.sources.store import ResultStore
from snapmetrics.sources.tables import SocialTables


def broken_rule(name: str) -> Column:
    """The first declared column rule a row breaks (``null:<col>`` / ``too_long:<col>``), else NULL."""
    table = TABLES[name]
    rule = None
    checks = [(F.col(c).isNull(), f"null:{c}") for c in table.required_columns]
    checks += [(F.length(F.col(c)) > F.lit(limit), f"too_long:{c}") for c, limit in table.length_rules]
    for condition, label in checks:
        rule = F.when(condition, F.lit(label)) if rule is None else rule.when(condition, F.lit(label))
    return rule if rule is not None else F.lit(None).cast("string")


def judged_rows(name: str, frame: DataFrame) -> DataFrame:
    """Distinct rows of one table (canonical names) with their number of ``_copies`` and the ``rule`` they break.

    A column rule comes first. Of the rows that pass, the smallest in column order of each unique name (ignoring
    case) and of each key has no rule; it loads once, and its other copies count as duplicates. Identical rows are
    folded before the comparison, so a key replayed many times is a single row by then.
    """
    table = TABLES[name]
    columns = table.column_names
    rows = frame.groupBy(*columns, broken_rule(name).alias("rule")).agg(F.count(F.lit(1)).alias("_copies"))
    unique = [("duplicate_name", [F.lower(F.col(c))]) for c in table.unique_ignoring_case] + [("duplicate_key", [F.col(c) for c in table.key])]
    for rule, key in unique:
        # Rows that already broke a rule stand in groups of their own and cannot take a key's place.
        order = Window.partitionBy(*key, F.col("rule").isNull()).orderBy(*[F.col(c).asc_nulls_last() for c in columns])
        rows = rows.withColumn("_later", F.row_number().over(order) > 1)
        rows = rows.withColumn("rule", F.when(F.col("rule").isNull() & F.col("_later"), rule).otherwise(F.col("rule"))).drop("_later")
    return rows


def split_table(name: str, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows to load, quarantined rows with ``rule``) from the judged rows of one table."""
    columns = TABLES[name].column_names
    loads = F.col("rule").isNull()
    extra = (F.col("_copies") - F.when(loads, 1).otherwise(0)).cast("int")
    others = rows.where(extra > 0).select(*columns, F.coalesce("rule", F.lit("duplicate_key")).alias("rule"), F.explode(F.sequence(F.lit(1), extra)).alias("_copy"))
    return rows.where(loads).select(*columns), others.drop("_copy")


def ingest_tables(tables: SocialTables, store: ResultStore, names: tuple[str, ...] = ALL_TABLES) -> DataFrame:
    """Load each table, store typed and quarantined rows, and return the load report.

    Stored results: ``<table>`` (typed rows) and ``quarantine_<table>`` (rows with
    table name and rule), one pair per table. The report is one row per table:
    rows_read, rows_loaded, rows_quarantined; loaded plus quarantined equals read.
    """
    spark = store.spark
    report = []
    for name in names:
        raw = tables.raw(name)
        rows = judged_rows(name, tables.table(name)).persist()
        loaded, quarantined = split_table(name, rows)
        # A table's typed rows and its quarantine are committed together.
        records = store.write_all(
            {name: loaded, f"quarantine_{name}": quarantined.select(F.lit(name).alias("table_name"), "*")}
        )
        loaded_rows, quarantined_rows = records[name]["rows"], records[f"quarantine_{name}"]["rows"]
        rows.unpersist()
        read_rows = raw.count()
        report.append((name, read_rows, loaded_rows, quarantined_rows))
    frame = spark.createDataFrame(
        report, "table_name string, rows_read bigint, rows_loaded bigint, rows_quarantined bigint"
    )
    store.write("load_report", frame)
    return store.read("load_report")
