"""Jobs for monthly and lifetime engagement scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapmetrics.operators import engagement
from snapmetrics.sources.tables import load_tables


def monthly_engagement(spark: SparkSession, path: str) -> DataFrame:
    """Engagement per account and month of the year, ranked within the month."""
    t = load_tables(spark, path)
    return engagement.monthly_engagement(t.users, t.photos, t.likes, t.comments)


def year_month_engagement(spark: SparkSession, path: str) -> DataFrame:
    """Engagement per account and calendar month with its year, ranked within the month."""
    t = load_tables(spark, path)
    return engagement.year_month_engagement(t.users, t.photos, t.likes, t.comments)


def lifetime_engagement(spark: SparkSession, path: str) -> DataFrame:
    """Engagement per account over all months, ranked over all accounts."""
    t = load_tables(spark, path)
    return engagement.lifetime_engagement(t.users, t.photos, t.likes, t.comments)


def engagement_category(spark: SparkSession, path: str) -> DataFrame:
    """Lifetime engagement with its re-engagement band."""
    return engagement.engagement_category(lifetime_engagement(spark, path))
