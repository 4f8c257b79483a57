"""Jobs for post, hashtag, time-of-day and platform reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapmetrics.operators import content, facts, interactions, media
from snapmetrics.sources.tables import load_tables


def post_engagement_counts(spark: SparkSession, path: str) -> DataFrame:
    """Per post: owner, likes, comments and hashtags."""
    t = load_tables(spark, path)
    return facts.post_engagement_counts(t.photos, t.likes, t.comments, t.photo_tags)


def avg_tags_per_post(spark: SparkSession, path: str) -> DataFrame:
    """Mean hashtags per post."""
    t = load_tables(spark, path)
    return content.avg_tags_per_post(t.photos, t.photo_tags)


def hashtag_engagement(spark: SparkSession, path: str) -> DataFrame:
    """Per hashtag, engagement over posts with both a like and a comment."""
    t = load_tables(spark, path)
    return content.hashtag_engagement(t.photo_tags, t.tags, t.likes, t.comments)


def hashtag_content_performance(spark: SparkSession, path: str) -> DataFrame:
    """Per hashtag, posts and mean likes and comments."""
    t = load_tables(spark, path)
    return content.hashtag_content_performance(t.photos, t.photo_tags, t.tags, t.likes, t.comments)


def top_hashtags_by_avg_likes(spark: SparkSession, path: str) -> DataFrame:
    """Hashtags tied for the highest mean likes per liked post."""
    t = load_tables(spark, path)
    return content.top_hashtags_by_avg_likes(t.photo_tags, t.tags, t.likes)


def hashtag_usage(spark: SparkSession, path: str) -> DataFrame:
    """Posts per hashtag, most used first."""
    t = load_tables(spark, path)
    return content.hashtag_usage(t.tags, t.photo_tags)


def hashtag_total_engagement(spark: SparkSession, path: str) -> DataFrame:
    """Per hashtag, total likes and comments over its posts."""
    t = load_tables(spark, path)
    return content.hashtag_total_engagement(t.photo_tags, t.tags, t.likes, t.comments)


def most_liked_posts(spark: SparkSession, path: str) -> DataFrame:
    """Likes per post, most liked first."""
    return content.most_liked_posts(load_tables(spark, path).likes)


def most_commented_posts(spark: SparkSession, path: str) -> DataFrame:
    """Comments per post, most commented first."""
    return content.most_commented_posts(load_tables(spark, path).comments)


def hourly_activity(spark: SparkSession, path: str) -> DataFrame:
    """Likes, comments and posts per hour of day."""
    t = load_tables(spark, path)
    return content.hourly_activity(t.likes, t.comments, t.photos)


def platform_totals(spark: SparkSession, path: str) -> DataFrame:
    """Accounts, posts, likes and comments on the platform."""
    t = load_tables(spark, path)
    return content.platform_totals(t.users, t.photos, t.likes, t.comments)


def hashtag_trend_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Tagged posts, likes and comments per hashtag and calendar month."""
    t = load_tables(spark, path)
    return content.hashtag_trend_by_month(t.photos, t.photo_tags, t.tags, t.likes, t.comments)


def weekday_activity(spark: SparkSession, path: str) -> DataFrame:
    """Likes, comments and posts per day of the week, to pick posting days."""
    t = load_tables(spark, path)
    return content.weekday_activity(t.likes, t.comments, t.photos)


def likes_around_shares(spark: SparkSession, path: str) -> DataFrame:
    """Likes of every shared post in the day before and the day after each share."""
    t = load_tables(spark, path)
    return interactions.likes_around_shares(t.user_interactions, t.interaction_targets, t.likes)


def content_type_engagement(spark: SparkSession, path: str) -> DataFrame:
    """Posts and engagement per activity level and content type."""
    t = load_tables(spark, path)
    return media.content_type_engagement(t.users, t.photos, t.likes, t.comments, t.photo_media)


def engagement_dashboard_cube(spark: SparkSession, path: str) -> DataFrame:
    """Activity by month, content type and hour of day with all subtotals."""
    t = load_tables(spark, path)
    return media.engagement_cube(t.photos, t.likes, t.comments, t.photo_media)
