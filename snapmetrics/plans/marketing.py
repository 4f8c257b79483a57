"""Jobs for marketing scores, segments and combined campaign reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapmetrics.operators import activity, engagement, graph, marketing, reports
from snapmetrics.sources.tables import SocialTables, load_tables


def _lifetime(t: SocialTables) -> DataFrame:
    return engagement.lifetime_totals(t.users, t.photos, t.likes, t.comments)


def _affinity(t: SocialTables) -> DataFrame:
    return marketing.user_tag_affinity(t.likes, t.comments, t.photo_tags, t.tags)


def influencer_scores(spark: SparkSession, path: str) -> DataFrame:
    """Influencer score of every account with followers."""
    t = load_tables(spark, path)
    return marketing.influencer_scores(_lifetime(t), graph.in_degrees(t.follows))


def brand_ambassadors(spark: SparkSession, path: str) -> DataFrame:
    """Advocacy score, rank, tier and audience quality of every account with followers."""
    t = load_tables(spark, path)
    return marketing.brand_ambassadors(_lifetime(t), graph.in_degrees(t.follows))


def user_tag_affinity(spark: SparkSession, path: str) -> DataFrame:
    """Likes and comments each account gave per hashtag."""
    return _affinity(load_tables(spark, path))


def interest_segments(spark: SparkSession, path: str) -> DataFrame:
    """Dominant hashtag interest, segment and audience of each account."""
    return marketing.interest_segments(_affinity(load_tables(spark, path)))


def campaign_hashtag_report(spark: SparkSession, path: str) -> DataFrame:
    """Usage, reach and engagement per hashtag in one table."""
    t = load_tables(spark, path)
    return reports.campaign_hashtag_report(t.photos, t.likes, t.comments, t.tags, t.photo_tags)


def user_engagement_profile(spark: SparkSession, path: str) -> DataFrame:
    """One wide profile row per account."""
    return reports.user_engagement_profile(load_tables(spark, path))


def audience_segment_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Accounts per audience type and engagement segment."""
    return reports.audience_segment_sizes(marketing.dominant_interests(_affinity(load_tables(spark, path))))


def ambassador_tier_summary(spark: SparkSession, path: str) -> DataFrame:
    """Accounts per ambassador tier and interaction quality."""
    t = load_tables(spark, path)
    return reports.ambassador_tier_summary(
        marketing.brand_ambassadors(_lifetime(t), graph.in_degrees(t.follows), ordered=False)
    )


def reengagement_targets(spark: SparkSession, path: str) -> DataFrame:
    """Low-engagement accounts with their dominant interest."""
    t = load_tables(spark, path)
    categories = engagement.engagement_category(_lifetime(t))
    return reports.reengagement_targets(categories, marketing.dominant_interests(_affinity(t)))


def activity_level_distribution(spark: SparkSession, path: str) -> DataFrame:
    """Accounts per activity label and per engagement category."""
    t = load_tables(spark, path)
    types = activity.user_activity_type(activity.user_activity_summary(t.users, t.photos, t.likes, t.comments))
    return reports.activity_level_distribution(types, engagement.engagement_category(_lifetime(t)))
