"""Typed loading of the social tables.

Every table is read with its declared schema, so nothing is inferred and a scan only
reads the columns a job asks for. Loading is lazy: a job that needs three tables opens
three files, and Catalyst pushes filters and projections into each scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from snapmetrics.schema import TABLES
from snapmetrics.session import keep_tasks_small
from snapmetrics.sources.text_files import FORMATS, read_text

_EXTENSIONS = {"parquet": "parquet", "csv": "csv", "json": "json", "orc": "orc"}


def table_location(path: str, name: str, fmt: str = "parquet") -> str:
    """Location of one table below a base folder: ``<path>/<name>.<ext>``."""
    return f"{path.rstrip('/')}/{name}.{_EXTENSIONS.get(fmt, fmt)}"


def read_raw_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One table exactly as stored, with its declared column types and stored names."""
    if fmt in FORMATS:
        return read_text(spark, table_location(path, name, fmt), name, fmt)
    return spark.read.schema(TABLES[name].spark_schema(stored=True)).format(fmt).load(table_location(path, name, fmt))


def canonical(name: str, raw: DataFrame) -> DataFrame:
    """Rename stored column names to the canonical ones (``created_dat`` -> ``created_at``)."""
    table = TABLES[name]
    renames = {table.stored_name(c): c for c in table.column_names if table.stored_name(c) != c}
    return raw.withColumnsRenamed(renames) if renames else raw


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One table with canonical column names."""
    return canonical(name, read_raw_table(spark, path, name, fmt))


class SocialTables:
    """The tables of one data set, opened lazily on first use.

    Attributes hold canonical column names; ``raw(name)`` gives a table as stored.
    Instances can also be built from DataFrames with :meth:`from_frames`, which is how
    tests and streaming jobs hand their own relations to the operators.
    """

    def __init__(self, spark: SparkSession | None, path: str | None, fmt: str = "parquet"):
        self.spark = spark
        self.path = path
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def from_frames(cls, **frames: DataFrame) -> "SocialTables":
        """Wrap ready DataFrames (canonical names) given as keyword arguments."""
        tables = cls(None, None)
        tables._frames.update(frames)
        return tables

    def raw(self, name: str) -> DataFrame:
        if name in self._frames:
            frame = self._frames[name]
            table = TABLES[name]
            renames = {c: table.stored_name(c) for c in table.column_names if table.stored_name(c) != c}
            return frame.withColumnsRenamed(renames) if renames else frame
        if self.spark is None or self.path is None:
            raise KeyError(f"table {name!r} was not supplied")
        return read_raw_table(self.spark, self.path, name, self.fmt)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = canonical(name, self.raw(name))
        return self._frames[name]

    @cached_property
    def users(self) -> DataFrame:
        return self.table("users")

    @cached_property
    def photos(self) -> DataFrame:
        return self.table("photos")

    @cached_property
    def likes(self) -> DataFrame:
        return self.table("likes")

    @cached_property
    def comments(self) -> DataFrame:
        return self.table("comments")

    @cached_property
    def follows(self) -> DataFrame:
        return self.table("follows")

    @cached_property
    def tags(self) -> DataFrame:
        return self.table("tags")

    @cached_property
    def photo_tags(self) -> DataFrame:
        return self.table("photo_tags")

    @cached_property
    def user_interactions(self) -> DataFrame:
        return self.table("user_interactions")

    @cached_property
    def photo_media(self) -> DataFrame:
        return self.table("photo_media")

    @cached_property
    def interaction_targets(self) -> DataFrame:
        return self.table("interaction_targets")


def load_tables(spark: SparkSession, path: str, fmt: str = "parquet") -> SocialTables:
    """Open the tables stored below ``path`` in the given file format, to be read and grouped in small tasks."""
    keep_tasks_small(spark)
    return SocialTables(spark, path, fmt)
