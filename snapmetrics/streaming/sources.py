"""Tables read as file streams with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapmetrics.schema import TABLES
from snapmetrics.sources.tables import canonical, table_location


def stream_location(path: str, name: str, fmt: str = "parquet") -> str:
    """A glob that matches exactly the table's file or folder.

    A file stream source needs a folder or a glob; bracketing the first letter of the
    name turns the location into a glob without widening what it matches.
    """
    location = table_location(path, name, fmt)
    parent, _, leaf = location.rpartition("/")
    return f"{parent}/[{leaf[0]}]{leaf[1:]}"


def read_stream(
    spark: SparkSession, path: str, name: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """One table as a stream of new files, with canonical column names."""
    reader = spark.readStream.schema(TABLES[name].spark_schema(stored=True)).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return canonical(name, reader.load(stream_location(path, name, fmt)))
