"""Jobs for the approximate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapmetrics.operators import approx
from snapmetrics.sources.tables import load_tables


def approx_hashtag_reach(spark: SparkSession, path: str) -> DataFrame:
    """Approximate distinct engaged accounts per hashtag."""
    t = load_tables(spark, path)
    return approx.approx_hashtag_reach(t.likes, t.comments, t.photo_tags, t.tags)


def approx_post_like_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Approximate quantiles of likes per liked post."""
    return approx.approx_post_like_quantiles(load_tables(spark, path).likes)


def approx_top_liked_posts(spark: SparkSession, path: str) -> DataFrame:
    """The 100 most liked posts."""
    return approx.approx_top_liked_posts(load_tables(spark, path).likes)


def approx_monthly_active_users(spark: SparkSession, path: str) -> DataFrame:
    """Approximate distinct active accounts per calendar month."""
    t = load_tables(spark, path)
    return approx.approx_monthly_active_users(t.photos, t.likes, t.comments)
