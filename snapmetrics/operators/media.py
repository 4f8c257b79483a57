"""Reports by content type: photos, videos and reels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmetrics.functions.numeric import round_ratio
from snapmetrics.operators.activity import user_activity_summary, user_activity_type
from snapmetrics.operators.facts import distinct_likes, join_posts, photo_engagement


def _with_type(posts: DataFrame, media: DataFrame) -> DataFrame:
    """``posts`` with the ``media_type`` of their ``photo_id``; 'unknown' where nothing is known."""
    types = media.where("photo_id is not null").groupBy("photo_id").agg(F.min(F.lower(F.trim("media_type"))).alias("media_type"))
    return join_posts(posts, types, "left").withColumn("media_type", F.coalesce("media_type", F.lit("unknown")))


def content_type_engagement(users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame, media: DataFrame) -> DataFrame:
    """What accounts of each activity level post, by content type, and what engagement that gets.

    One row per ``user_activity_type`` and ``media_type`` with a post: ``accounts``, ``posts``, ``total_likes``,
    ``total_comments``, their means per post (half up to 2 decimals), and ``post_share``, the part of the level's posts (4
    decimals). Posts whose owner is not in ``users`` are left out.
    """
    levels = user_activity_type(user_activity_summary(users, photos, likes, comments)).select("user_id", "user_activity_type")
    posts = photos.select(F.col("id").alias("photo_id"), "user_id").join(photo_engagement(likes, comments), "photo_id", "left")
    # One row per account and type first: a prolific account is one row when it meets its level.
    owned = _with_type(posts, media).groupBy("user_id", "media_type").agg(
        F.count("*").alias("posts"), F.coalesce(F.sum("likes"), F.lit(0)).alias("likes"), F.coalesce(F.sum("comments"), F.lit(0)).alias("comments")
    )
    totals = owned.join(levels, "user_id").groupBy("user_activity_type", "media_type").agg(
        F.count_distinct("user_id").alias("accounts"), F.sum("posts").alias("posts"), F.sum("likes").alias("total_likes"), F.sum("comments").alias("total_comments")
    )
    # A few rows per level are left here.
    per_level = totals.groupBy("user_activity_type").agg(F.sum("posts").alias("level_posts"))
    return totals.join(per_level, "user_activity_type").select(
        *totals.columns,
        round_ratio(F.col("total_likes"), F.col("posts"), 2).alias("avg_likes_per_post"),
        round_ratio(F.col("total_comments"), F.col("posts"), 2).alias("avg_comments_per_post"),
        round_ratio(F.col("posts"), F.col("level_posts"), 4).alias("post_share"),
    )


def engagement_cube(photos: DataFrame, likes: DataFrame, comments: DataFrame, media: DataFrame) -> DataFrame:
    """Posts, likes, comments and active accounts by month, content type and hour of day, with every subtotal.

    NULL in ``year_month``, ``media_type`` or ``hour_of_day`` means all values. Each event counts in the month and hour of its
    own time; untimed events are left out. ``active_accounts`` counts an account once in each row, so it does not add up.

    Events are first counted per post and account action, then per account and cell, so that the rows multiplied by the eight
    groupings are those that the distinct accounts need and no more.
    """
    actions = (
        photos.select(F.col("id").alias("photo_id"), "user_id", "created_at", F.lit("posts").alias("action"))
        .unionByName(distinct_likes(likes).withColumn("action", F.lit("likes")))
        .unionByName(comments.select("photo_id", "user_id", "created_at", F.lit("comments").alias("action")))
        .where("created_at is not null")
    )
    counts = ("posts", "likes", "comments")
    typed = _with_type(actions, media).select("user_id", "action", "media_type", F.date_format("created_at", "yyyy-MM").alias("year_month"), F.hour("created_at").cast("long").alias("hour_of_day"))
    cells = typed.groupBy("year_month", "media_type", "hour_of_day", "user_id").agg(*(F.count_if(F.col("action") == c).alias(c) for c in counts))
    return cells.cube("year_month", "media_type", "hour_of_day").agg(*(F.sum(c).alias(c) for c in counts), F.count_distinct("user_id").alias("active_accounts"))
