"""Combined reports built on the base operators: campaign tables, profiles, segment sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmetrics.operators import activity, engagement, graph, marketing
from snapmetrics.operators.facts import distinct_likes, join_posts, photo_engagement, tag_uses
from snapmetrics.sources.tables import SocialTables


def campaign_hashtag_report(
    photos: DataFrame, likes: DataFrame, comments: DataFrame, tags: DataFrame, photo_tags: DataFrame
) -> DataFrame:
    """One campaign row per hashtag: usage, reach and engagement, unused tags with zeros.

    Post-level measures are aggregated per tag id, distinct likers and commenters are
    counted over (tag, account) pairs, and the small per-tag results are joined to the
    tag table.
    """
    uses = tag_uses(photo_tags)
    present = photos.select(F.col("id").alias("photo_id"), F.lit(1).alias("_in_photos")).distinct()
    per_post = (
        uses.join(photo_engagement(likes, comments), "photo_id", "left")
        .join(present, "photo_id", "left")
        .groupBy("tag_id")
        .agg(
            F.count(F.lit(1)).alias("total_usage"),
            F.count("_in_photos").alias("no_of_posts"),
            F.sum(F.coalesce("likes", F.lit(0))).cast("long").alias("likes"),
            F.sum(F.coalesce("comments", F.lit(0))).cast("long").alias("comments"),
            F.count_if((F.col("likes") > 0) & (F.col("comments") > 0)).alias("engaged_posts"),
        )
    )

    def reach(events: DataFrame, name: str) -> DataFrame:
        pairs = events.where(F.col("user_id").isNotNull()).select("photo_id", "user_id").distinct()
        return (
            join_posts(pairs, uses)
            .select("tag_id", "user_id")
            .distinct()
            .groupBy("tag_id")
            .agg(F.count(F.lit(1)).alias(name))
        )

    per_tag = (
        per_post.join(reach(distinct_likes(likes), "distinct_likers"), "tag_id", "left")
        .join(reach(comments, "distinct_commenters"), "tag_id", "left")
    )
    counts = ["total_usage", "no_of_posts", "likes", "comments", "engaged_posts", "distinct_likers", "distinct_commenters"]
    return (
        tags.select(F.col("id").alias("tag_id"), "tag_name")
        .join(per_tag, "tag_id", "left")
        .select("tag_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
    )


def user_engagement_profile(tables: SocialTables) -> DataFrame:
    """One wide row per account: activity, lifetime engagement, degrees and dominant interest.

    Every joined relation is keyed by user id, so each side is shuffled once by the
    same key and the joins line up partition by partition.
    """
    t = tables
    summary = activity.user_activity_type(activity.user_activity_summary(t.users, t.photos, t.likes, t.comments))
    category = engagement.engagement_category(engagement.lifetime_totals(t.users, t.photos, t.likes, t.comments))
    interests = marketing.dominant_interests(marketing.user_tag_affinity(t.likes, t.comments, t.photo_tags, t.tags))
    return (
        t.users.select(F.col("id").alias("user_id"), "username")
        .join(summary, "user_id", "left")
        .join(category.select("user_id", "total_engagement", "user_category"), "user_id", "left")
        .join(graph.in_degrees(t.follows), "user_id", "left")
        .join(graph.out_degrees(t.follows), "user_id", "left")
        .join(interests.select("user_id", "dominant_interest", "audience_type"), "user_id", "left")
        .select(
            "user_id",
            "username",
            "count_post",
            "likes_got",
            "comments_got",
            "user_activity_type",
            "total_engagement",
            "user_category",
            F.coalesce("followers_count", F.lit(0)).cast("long").alias("followers_count"),
            F.coalesce("following_count", F.lit(0)).cast("long").alias("following_count"),
            "dominant_interest",
            "audience_type",
        )
    )


def audience_segment_sizes(segments: DataFrame) -> DataFrame:
    """Accounts and summed interest score per (audience type, engagement segment)."""
    return segments.groupBy("audience_type", "user_segment").agg(
        F.count(F.lit(1)).alias("users"), F.sum("engagement_score").cast("long").alias("total_score")
    )


def ambassador_tier_summary(ambassadors: DataFrame) -> DataFrame:
    """Accounts and best rank per (ambassador tier, interaction quality)."""
    return ambassadors.groupBy("ambassador_tier", "engagement_quality").agg(
        F.count(F.lit(1)).alias("users"), F.min("ambassador_rank").cast("long").alias("best_rank")
    )


def reengagement_targets(categories: DataFrame, segments: DataFrame) -> DataFrame:
    """Accounts with little or no lifetime engagement, with their dominant interest if known."""
    low = categories.where(F.col("user_category").isin("Inactive User", "Low Activity User"))
    return low.select("user_id", "user_category", "total_engagement").join(
        segments.select("user_id", "dominant_interest", "audience_type"), "user_id", "left"
    )


def activity_level_distribution(activity_types: DataFrame, categories: DataFrame) -> DataFrame:
    """Accounts per activity label and per lifetime engagement category, stacked."""
    by_type = activity_types.groupBy(F.col("user_activity_type").alias("label")).agg(F.count(F.lit(1)).alias("users"))
    by_category = categories.groupBy(F.col("user_category").alias("label")).agg(F.count(F.lit(1)).alias("users"))
    return by_type.select(F.lit("user_activity_type").alias("label_kind"), "label", "users").unionByName(
        by_category.select(F.lit("user_category").alias("label_kind"), "label", "users")
    )
