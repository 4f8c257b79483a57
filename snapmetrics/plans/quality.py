"""Jobs for the data-quality audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapmetrics.operators import quality
from snapmetrics.sources.tables import load_tables


def column_profile(spark: SparkSession, path: str) -> DataFrame:
    """Type, nullability, key membership and null count of every column."""
    return quality.column_profile(load_tables(spark, path))


def null_timestamp_rows(spark: SparkSession, path: str) -> DataFrame:
    """Rows without a creation time."""
    return quality.null_timestamp_rows(load_tables(spark, path))


def duplicate_comments(spark: SparkSession, path: str) -> DataFrame:
    """Repeated comment texts per account and post."""
    return quality.duplicate_comments(load_tables(spark, path).comments)


def duplicate_photos(spark: SparkSession, path: str) -> DataFrame:
    """Repeated image URLs per account."""
    return quality.duplicate_photos(load_tables(spark, path).photos)


def duplicate_usernames(spark: SparkSession, path: str) -> DataFrame:
    """Usernames held by several accounts."""
    return quality.duplicate_usernames(load_tables(spark, path).users)


def key_violations(spark: SparkSession, path: str) -> DataFrame:
    """Repeated key values per declared key."""
    return quality.key_violations(load_tables(spark, path))


def orphan_rows(spark: SparkSession, path: str) -> DataFrame:
    """Foreign key values without a parent."""
    return quality.orphan_rows(load_tables(spark, path))


def column_violations(spark: SparkSession, path: str) -> DataFrame:
    """Missing required values and over-long strings."""
    return quality.column_violations(load_tables(spark, path))


def comment_text_quality(spark: SparkSession, path: str) -> DataFrame:
    """Length, emptiness and repetition profile of each account's comments."""
    return quality.comment_text_quality(load_tables(spark, path).comments)
