"""Canonical facts shared by the reports.

Raw likes and follows can hold replays of the same edge, and a replay may have lost
its time. Every report counts an edge once, timed by its earliest known time. The
per-post fact table counts likes and comments per post in one aggregate so that a
viral post is reduced to one row before any join touches it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Events of one post that are joined in one piece.
EVENTS_PER_PIECE = 100_000
#: One account in so many is counted to find busy posts.
COUNTED_ACCOUNTS = 64


def distinct_likes(likes: DataFrame) -> DataFrame:
    """One row per (user_id, photo_id) like, timed by its earliest non-null time.

    The grouping key is the pair, so a post with millions of likes spreads over many
    keys. The rows are dealt out by it first: most pairs come once, so grouping them
    already in the task that reads a file would only fill its memory.
    """
    return (
        likes.where(F.col("user_id").isNotNull() & F.col("photo_id").isNotNull())
        .repartition("user_id", "photo_id")
        .groupBy("user_id", "photo_id")
        .agg(F.min("created_at").alias("created_at"))
    )


def distinct_follows(follows: DataFrame) -> DataFrame:
    """One row per (follower_id, followee_id) edge, timed by its earliest non-null time."""
    return (
        follows.where(F.col("follower_id").isNotNull() & F.col("followee_id").isNotNull())
        .repartition("follower_id", "followee_id")
        .groupBy("follower_id", "followee_id")
        .agg(F.min("created_at").alias("created_at"))
    )


def join_posts(
    events: DataFrame, posts: DataFrame, how: str = "inner", account: str = "user_id", per_piece: int = EVENTS_PER_PIECE
) -> DataFrame:
    """``events`` joined with ``posts`` on ``photo_id``, an inner or left join, with busy posts dealt over many tasks.

    A viral post can hold a tenth of all events, which would meet in one task. They are dealt by account into pieces of
    about ``per_piece`` events, and the post's rows are repeated for each piece. How busy a post is, is estimated from
    one account in 64: that only decides how rows are dealt, and every event is joined.
    """
    counted = events.where(F.pmod(F.xxhash64(account), F.lit(COUNTED_ACCOUNTS)) == 0).groupBy("photo_id").agg(F.count("*").alias("n"))
    pieces = F.ceil(F.col("n") * COUNTED_ACCOUNTS / per_piece).cast("int")
    # At most one row for every per_piece events.
    busy = counted.select("photo_id", pieces.alias("_pieces")).where("photo_id is not null and _pieces > 1").collect()
    if not busy:
        return events.join(posts, "photo_id", how)
    busy = F.broadcast(events.sparkSession.createDataFrame(busy, "photo_id long, _pieces int"))
    pieces = F.coalesce("_pieces", F.lit(1))
    dealt = events.join(busy, "photo_id", "left").withColumn("_piece", F.pmod(F.xxhash64(account), pieces).cast("int")).drop("_pieces")
    repeated = posts.join(busy, "photo_id", "left").withColumn("_piece", F.explode(F.sequence(F.lit(0), pieces - 1))).drop("_pieces")
    return dealt.join(repeated, ["photo_id", "_piece"], how).drop("_piece")


def tag_uses(photo_tags: DataFrame) -> DataFrame:
    """Distinct (photo_id, tag_id) pairs: one row per hashtag on a post."""
    return (
        photo_tags.where(F.col("photo_id").isNotNull() & F.col("tag_id").isNotNull())
        .select("photo_id", "tag_id")
        .distinct()
    )


def named_tag_uses(photo_tags: DataFrame, tags: DataFrame) -> DataFrame:
    """Tag uses whose tag exists, with its name: (photo_id, tag_id, tag_name).

    The tag table is small and fixed in size; the join is left to the optimizer,
    which broadcasts it after measuring it at run time.
    """
    names = tags.where(F.col("id").isNotNull()).select(F.col("id").alias("tag_id"), "tag_name")
    return tag_uses(photo_tags).join(names, "tag_id")


def tagged_posts(photo_tags: DataFrame, tags: DataFrame) -> DataFrame:
    """Distinct (tag_name, photo_id): the posts carrying each named hashtag."""
    return named_tag_uses(photo_tags, tags).select("tag_name", "photo_id").distinct()


def photo_engagement(likes: DataFrame, comments: DataFrame) -> DataFrame:
    """(photo_id, likes, comments) for every post id with at least one like or comment.

    ``likes`` counts distinct likers and ``comments`` comment rows. Post ids need not
    exist in the photo table. Both sides are unioned and aggregated once, so a hot
    post collapses to one row inside each map task.
    """
    like_rows = distinct_likes(likes).select("photo_id", F.lit(1).alias("_l"), F.lit(0).alias("_c"))
    comment_rows = comments.where(F.col("photo_id").isNotNull()).select(
        "photo_id", F.lit(0).alias("_l"), F.lit(1).alias("_c")
    )
    return (
        like_rows.unionByName(comment_rows)
        .groupBy("photo_id")
        .agg(F.sum("_l").cast("long").alias("likes"), F.sum("_c").cast("long").alias("comments"))
    )


def post_engagement_counts(photos: DataFrame, likes: DataFrame, comments: DataFrame, photo_tags: DataFrame) -> DataFrame:
    """Per post of the photo table: owner, likes, comments and hashtags, zero-filled."""
    per_photo = photo_engagement(likes, comments)
    tag_counts = tag_uses(photo_tags).groupBy("photo_id").agg(F.count(F.lit(1)).alias("tag_uses"))
    return (
        photos.select(F.col("id").alias("photo_id"), F.col("user_id").alias("owner_id"))
        .join(per_photo, "photo_id", "left")
        .join(tag_counts, "photo_id", "left")
        .select(
            "photo_id",
            "owner_id",
            F.coalesce("likes", F.lit(0)).cast("long").alias("likes"),
            F.coalesce("comments", F.lit(0)).cast("long").alias("comments"),
            F.coalesce("tag_uses", F.lit(0)).cast("long").alias("tag_uses"),
        )
    )
