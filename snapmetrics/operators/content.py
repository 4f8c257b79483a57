"""Content reports: hashtags, most engaged posts, time of day and platform totals.

The hashtag reports deliberately cover different posts: ``hashtag_engagement`` keeps
posts with at least one like and one comment, ``top_hashtags_by_avg_likes`` posts with
a like, ``hashtag_content_performance`` tagged posts present in the photo table and
``hashtag_total_engagement`` every tagged post. All of them start from the same
per-post counts, so a hot post is one row before it meets the tag table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmetrics.functions.numeric import ratio_units, round_ratio, units_to_double
from snapmetrics.operators.facts import distinct_likes, named_tag_uses, photo_engagement, tag_uses, tagged_posts


def avg_tags_per_post(photos: DataFrame, photo_tags: DataFrame) -> DataFrame:
    """Mean hashtags per post over all posts, untagged posts counting zero (4 decimals)."""
    post_ids = photos.select(F.col("id").alias("photo_id"))
    uses = tag_uses(photo_tags).join(post_ids.distinct(), "photo_id", "left_semi").agg(F.count(F.lit(1))).scalar()
    return photos.agg(F.count(F.lit(1)).alias("_posts")).select(
        round_ratio(uses, F.col("_posts"), 4, default=None).alias("average_number_of_tags_per_post")
    )


def hashtag_engagement(photo_tags: DataFrame, tags: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Per hashtag, likes and comments over its posts that have both, with the mean per post."""
    eligible = photo_engagement(likes, comments).where((F.col("likes") > 0) & (F.col("comments") > 0))
    per_tag = (
        tagged_posts(photo_tags, tags)
        .join(eligible, "photo_id")
        .groupBy("tag_name")
        .agg(
            F.sum("likes").cast("long").alias("count_likes"),
            F.sum("comments").cast("long").alias("count_comments"),
            F.count(F.lit(1)).alias("count_post"),
        )
    )
    total = F.col("count_likes") + F.col("count_comments")
    return per_tag.select(
        "tag_name",
        "count_likes",
        "count_comments",
        "count_post",
        total.alias("total_engagement"),
        round_ratio(total, F.col("count_post"), 2).alias("avg_engagement_per_post"),
    ).orderBy(F.col("avg_engagement_per_post").desc(), F.col("tag_name").asc())


def hashtag_content_performance(
    photos: DataFrame, photo_tags: DataFrame, tags: DataFrame, likes: DataFrame, comments: DataFrame
) -> DataFrame:
    """Per hashtag: posts, total and mean likes and comments over its posts in the photo table."""
    posts = photos.select(F.col("id").alias("photo_id")).distinct()
    per_photo = posts.join(photo_engagement(likes, comments), "photo_id", "left")
    per_tag = (
        tagged_posts(photo_tags, tags)
        .join(per_photo, "photo_id")
        .groupBy("tag_name")
        .agg(
            F.count(F.lit(1)).alias("no_of_posts"),
            F.sum(F.coalesce("likes", F.lit(0))).cast("long").alias("total_likes"),
            F.sum(F.coalesce("comments", F.lit(0))).cast("long").alias("total_comments"),
        )
    )
    return per_tag.select(
        "tag_name",
        "no_of_posts",
        "total_likes",
        "total_comments",
        round_ratio(F.col("total_likes"), F.col("no_of_posts"), 2).alias("avg_likes_per_post"),
        round_ratio(F.col("total_comments"), F.col("no_of_posts"), 2).alias("avg_comments_per_post"),
    ).orderBy(F.col("avg_likes_per_post").desc(), F.col("tag_name").asc())


def top_hashtags_by_avg_likes(photo_tags: DataFrame, tags: DataFrame, likes: DataFrame) -> DataFrame:
    """Hashtags tied for the highest mean likes per liked post (4 decimals), all ties kept."""
    liked = distinct_likes(likes).groupBy("photo_id").agg(F.count(F.lit(1)).alias("likes"))
    per_tag = (
        tagged_posts(photo_tags, tags)
        .join(liked, "photo_id")
        .groupBy("tag_name")
        .agg(F.sum("likes").alias("_likes"), F.count(F.lit(1)).alias("_posts"))
        .withColumn("_units", ratio_units(F.col("_likes"), F.col("_posts"), 4))
    )
    top = per_tag.agg(F.max("_units")).scalar()
    return per_tag.where(F.col("_units") == top).select("tag_name", units_to_double(F.col("_units"), 4).alias("avg_likes"))


def hashtag_usage(tags: DataFrame, photo_tags: DataFrame) -> DataFrame:
    """Number of posts carrying each hashtag, most used first; unused tags are absent."""
    return (
        named_tag_uses(photo_tags, tags)
        .groupBy("tag_name")
        .agg(F.count(F.lit(1)).alias("total_usage"))
        .orderBy(F.col("total_usage").desc(), F.col("tag_name").asc())
    )


def hashtag_total_engagement(photo_tags: DataFrame, tags: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Per hashtag, likes, comments and their sum over all its tagged posts."""
    per_tag = (
        tagged_posts(photo_tags, tags)
        .join(photo_engagement(likes, comments), "photo_id", "left")
        .groupBy("tag_name")
        .agg(
            F.sum(F.coalesce("likes", F.lit(0))).cast("long").alias("likes"),
            F.sum(F.coalesce("comments", F.lit(0))).cast("long").alias("comments"),
        )
    )
    return per_tag.withColumn("total_engagement", F.col("likes") + F.col("comments")).orderBy(
        F.col("total_engagement").desc(), F.col("tag_name").asc()
    )


def likers_per_post(likes: DataFrame) -> DataFrame:
    """Distinct likers per liked post, in no order."""
    return distinct_likes(likes).groupBy("photo_id").agg(F.count(F.lit(1)).alias("total_likes"))


def most_liked_posts(likes: DataFrame) -> DataFrame:
    """Distinct likers per liked post, most liked first; no limit."""
    return likers_per_post(likes).orderBy(F.col("total_likes").desc(), F.col("photo_id").asc())


def most_commented_posts(comments: DataFrame) -> DataFrame:
    """Comment rows per commented post, most commented first; no limit."""
    return (
        comments.where(F.col("photo_id").isNotNull())
        .groupBy("photo_id")
        .agg(F.count(F.lit(1)).alias("total_comments"))
        .orderBy(F.col("total_comments").desc(), F.col("photo_id").asc())
    )


def hourly_activity(likes: DataFrame, comments: DataFrame, photos: DataFrame) -> DataFrame:
    """Likes, comments and posts per hour of day, each by its own time.

    Only hours with all three kinds of event appear. The three streams are unioned
    and counted in one aggregate of at most 24 groups.
    """

    def by_hour(frame: DataFrame, kind: int) -> DataFrame:
        return frame.where(F.col("created_at").isNotNull()).select(
            F.hour("created_at").cast("long").alias("posting_hour"),
            *[F.lit(1 if i == kind else 0).alias(f"_k{i}") for i in range(3)],
        )

    events = by_hour(distinct_likes(likes), 0).unionByName(by_hour(comments, 1)).unionByName(by_hour(photos, 2))
    return (
        events.groupBy("posting_hour")
        .agg(
            F.sum("_k0").cast("long").alias("total_likes"),
            F.sum("_k1").cast("long").alias("total_comments"),
            F.sum("_k2").cast("long").alias("total_post"),
        )
        .where((F.col("total_likes") > 0) & (F.col("total_comments") > 0) & (F.col("total_post") > 0))
        .orderBy("posting_hour")
    )


def weekday_activity(likes: DataFrame, comments: DataFrame, photos: DataFrame) -> DataFrame:
    """Likes, comments and posts per day of the week, each by its own time.

    ``day_of_week`` runs from 1 (Monday) to 7 (Sunday) with its English ``day_name``.
    Every weekday with at least one timed event appears, the missing kinds as zero;
    likes count once per (account, post), timed by their earliest time. The three
    streams are unioned and counted in one aggregate of at most seven groups, so each
    task reduces its rows to seven before the shuffle.
    """

    def by_weekday(frame: DataFrame, kind: int) -> DataFrame:
        ts = F.col("created_at")
        return frame.where(ts.isNotNull()).select(
            ((F.dayofweek(ts) + 5) % 7 + 1).cast("long").alias("day_of_week"),
            F.date_format(ts, "EEEE").alias("day_name"),
            *[F.lit(1 if i == kind else 0).alias(f"_k{i}") for i in range(3)],
        )

    events = by_weekday(distinct_likes(likes), 0).unionByName(by_weekday(comments, 1)).unionByName(by_weekday(photos, 2))
    return (
        events.groupBy("day_of_week", "day_name")
        .agg(
            F.sum("_k0").cast("long").alias("total_likes"),
            F.sum("_k1").cast("long").alias("total_comments"),
            F.sum("_k2").cast("long").alias("total_posts"),
        )
        .orderBy("day_of_week")
    )


def platform_totals(users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """One row: accounts, posts, distinct likes and comments."""
    return users.agg(F.count(F.lit(1)).alias("total_users")).select(
        "total_users",
        photos.agg(F.count(F.lit(1))).scalar().alias("total_posts"),
        distinct_likes(likes).agg(F.count(F.lit(1))).scalar().alias("total_likes"),
        comments.agg(F.count(F.lit(1))).scalar().alias("total_comments"),
    )


def hashtag_trend_by_month(
    photos: DataFrame, photo_tags: DataFrame, tags: DataFrame, likes: DataFrame, comments: DataFrame
) -> DataFrame:
    """Per hashtag and calendar month 'YYYY-MM': tagged posts, likes and comments on them.

    Each event is dated by its own time: a post by its creation, a like or comment on
    a tagged post by when it was given, so a post keeps drawing engagement into later
    months. A like counts once per (account, post); events without a time are left
    out. One row per (tag_name, year_month) with any post, like or comment, with
    ``total_engagement`` = likes + comments.

    Posts, likes and comments are folded to one row per (post, month) before the
    tag table is joined, so a viral post meets it as a handful of monthly rows.
    """
    month = F.date_format("created_at", "yyyy-MM")
    post_rows = photos.where(F.col("id").isNotNull() & F.col("created_at").isNotNull()).select(
        F.col("id").alias("photo_id"), month.alias("year_month"), F.lit(1).alias("_p"), F.lit(0).alias("_l"), F.lit(0).alias("_c")
    )
    like_rows = distinct_likes(likes).where(F.col("created_at").isNotNull()).select(
        "photo_id", month.alias("year_month"), F.lit(0).alias("_p"), F.lit(1).alias("_l"), F.lit(0).alias("_c")
    )
    comment_rows = comments.where(F.col("photo_id").isNotNull() & F.col("created_at").isNotNull()).select(
        "photo_id", month.alias("year_month"), F.lit(0).alias("_p"), F.lit(0).alias("_l"), F.lit(1).alias("_c")
    )
    per_post_month = (
        post_rows.unionByName(like_rows)
        .unionByName(comment_rows)
        .groupBy("photo_id", "year_month")
        .agg(F.sum("_p").alias("_p"), F.sum("_l").alias("_l"), F.sum("_c").alias("_c"))
    )
    return (
        per_post_month.join(tagged_posts(photo_tags, tags), "photo_id")
        .groupBy("tag_name", "year_month")
        .agg(
            F.sum("_p").cast("long").alias("posts"),
            F.sum("_l").cast("long").alias("likes"),
            F.sum("_c").cast("long").alias("comments"),
        )
        .withColumn("total_engagement", F.col("likes") + F.col("comments"))
    )
