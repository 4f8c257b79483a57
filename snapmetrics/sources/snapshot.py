"""A copy of the social tables in which every declared reference holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmetrics.schema import SOCIAL_TABLES, TABLES
from snapmetrics.sources.store import ResultStore
from snapmetrics.sources.tables import SocialTables


def parents_first(names: tuple[str, ...] = SOCIAL_TABLES) -> list[str]:
    """Tables in an order in which each comes after all that it refers to."""
    order: list[str] = []
    while len(order) < len(names):
        ready = [n for n in names if n not in order and all(r.parent_table in order for r in TABLES[n].references)]
        if not ready:
            raise ValueError("tables refer to each other in a circle")
        order += ready
    return order


def mark_broken(name: str, rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``broken_reference``: the first column without a parent row, else NULL. NULL references hold."""
    broken = F.lit(None).cast("string")
    columns = rows.columns
    for i, ref in reversed(list(enumerate(TABLES[name].references))):
        found = f"_found_{i}"
        keys = parents[ref.parent_table].select(F.col(ref.parent_column).alias(f"_key_{i}")).distinct().withColumn(found, F.lit(True))
        rows = rows.join(keys, rows[ref.column] == keys[f"_key_{i}"], "left")
        broken = F.when(F.col(ref.column).isNotNull() & F.col(found).isNull(), ref.column).otherwise(broken)
    return rows.select(*columns, broken.alias("broken_reference"))


def store_consistent(tables: SocialTables, store: ResultStore) -> DataFrame:
    """Store the tables without rows whose reference has no parent in the copy, and those rows as ``removed_<table>``.

    Parents are stored before their children refer to them, so a removed post takes its likes, comments and hashtags
    with it. Repeated rows stay. All results become visible at once. Returns ``table_name``, ``rows_read``, ``rows_kept`` and
    ``rows_removed`` for each table.
    """
    written, kept = [], {}
    for name in parents_first():
        marked = mark_broken(name, tables.table(name), kept).persist()
        good = store.write_attempt(name, marked.where("broken_reference is null").drop("broken_reference"))
        bad = store.write_attempt(f"removed_{name}", marked.where("broken_reference is not null").select(F.lit(name).alias("table_name"), "*"))
        marked.unpersist()
        kept[name] = store.spark.read.schema(TABLES[name].spark_schema()).parquet(good[1])
        written += [good, bad]
    records = store.commit_all(written)
    report = []
    for name in SOCIAL_TABLES:
        stays, goes = records[name]["rows"], records[f"removed_{name}"]["rows"]
        report.append((name, stays + goes, stays, goes))
    return store.spark.createDataFrame(report, "table_name string, rows_read long, rows_kept long, rows_removed long")
