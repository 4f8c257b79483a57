"""Jobs for per-account activity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapmetrics.operators import activity
from snapmetrics.sources.tables import load_tables


def _summary(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return activity.user_activity_summary(t.users, t.photos, t.likes, t.comments)


def user_activity_summary(spark: SparkSession, path: str) -> DataFrame:
    """Posts made and likes and comments received, for every account."""
    return _summary(spark, path)


def user_activity_type(spark: SparkSession, path: str) -> DataFrame:
    """Activity summary with each account's activity label."""
    return activity.user_activity_type(_summary(spark, path))


def top_engagement_user(spark: SparkSession, path: str) -> DataFrame:
    """The account with the highest received engagement per post."""
    return activity.top_engagement_user(_summary(spark, path))


def engagement_rate_per_post(spark: SparkSession, path: str) -> DataFrame:
    """Activity summary with received engagement per post."""
    return activity.engagement_rate_per_post(_summary(spark, path))


def users_never_liked(spark: SparkSession, path: str) -> DataFrame:
    """Accounts that never liked a post."""
    t = load_tables(spark, path)
    return activity.users_never_liked(t.users, t.likes)


def user_totals_with_tags(spark: SparkSession, path: str) -> DataFrame:
    """Activity summary with the hashtag uses on each account's posts."""
    t = load_tables(spark, path)
    summary = activity.user_activity_summary(t.users, t.photos, t.likes, t.comments)
    return activity.user_totals_with_tags(summary, t.photos, t.photo_tags)


def most_active_users(spark: SparkSession, path: str) -> DataFrame:
    """Accounts by number of posts, most prolific first."""
    t = load_tables(spark, path)
    return activity.most_active_users(t.users, t.photos)


def users_without_posts(spark: SparkSession, path: str) -> DataFrame:
    """Accounts that never posted."""
    t = load_tables(spark, path)
    return activity.users_without_posts(t.users, t.photos)


def signup_cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    """Share of each sign-up month's accounts active in each later month."""
    t = load_tables(spark, path)
    return activity.signup_cohort_retention(t.users, t.photos, t.likes, t.comments)


def dormant_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Accounts without a post, like or comment in the six months before the newest event."""
    t = load_tables(spark, path)
    return activity.dormant_accounts(t.users, t.photos, t.likes, t.comments, months=6)
