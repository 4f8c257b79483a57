"""Follow-graph measures: degrees, accounts tied for the top degree, follow-backs, and
how much of an account's engagement comes from its follow connections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmetrics.operators.facts import distinct_follows, distinct_likes, join_posts


def in_degrees(follows: DataFrame) -> DataFrame:
    """(user_id, followers_count): distinct followers of every followed account, unordered."""
    return (
        distinct_follows(follows)
        .groupBy(F.col("followee_id").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("followers_count"))
    )


def out_degrees(follows: DataFrame) -> DataFrame:
    """(user_id, following_count): distinct followees of every following account, unordered."""
    return (
        distinct_follows(follows)
        .groupBy(F.col("follower_id").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("following_count"))
    )


def follower_counts(follows: DataFrame) -> DataFrame:
    """In-degree of every followed account, most followed first (ties by user id)."""
    return in_degrees(follows).orderBy(F.col("followers_count").desc(), F.col("user_id").asc())


def following_counts(follows: DataFrame) -> DataFrame:
    """Out-degree of every following account, most following first (ties by user id)."""
    return out_degrees(follows).orderBy(F.col("following_count").desc(), F.col("user_id").asc())


def tied_for_max(counts: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` equals its maximum (a scalar subquery), all ties kept."""
    top = counts.agg(F.max(column)).scalar()
    return counts.where(F.col(column) == top)


def max_follower_users(follows: DataFrame) -> DataFrame:
    """Every account tied for the most followers."""
    return tied_for_max(in_degrees(follows), "followers_count")


def max_following_users(follows: DataFrame) -> DataFrame:
    """Every account tied for following the most accounts."""
    return tied_for_max(out_degrees(follows), "following_count")


def follow_backs(follows: DataFrame) -> DataFrame:
    """Pairs where ``user_b`` followed ``user_a`` and ``user_a`` followed back strictly later.

    Both directions of a pair meet in one group keyed by the unordered pair, so the
    reciprocity test is one aggregation instead of a self-join; a celebrity's edges
    spread over as many keys as it has partners. Equal times, missing times and
    self-follows give no row.
    """
    lo = F.least("follower_id", "followee_id")
    hi = F.greatest("follower_id", "followee_id")
    pairs = (
        follows.where(F.col("follower_id").isNotNull() & F.col("followee_id").isNotNull())
        .where(F.col("follower_id") != F.col("followee_id"))
        .withColumns({"lo": lo, "hi": hi})
        .groupBy("lo", "hi")
        .agg(
            F.min(F.when(F.col("follower_id") == F.col("lo"), F.col("created_at"))).alias("t_lo"),
            F.min(F.when(F.col("follower_id") == F.col("hi"), F.col("created_at"))).alias("t_hi"),
        )
        .where(F.col("t_lo").isNotNull() & F.col("t_hi").isNotNull() & (F.col("t_lo") != F.col("t_hi")))
    )
    lo_first = F.col("t_lo") < F.col("t_hi")
    return pairs.select(
        F.when(lo_first, F.col("hi")).otherwise(F.col("lo")).alias("user_a"),
        F.when(lo_first, F.col("lo")).otherwise(F.col("hi")).alias("user_b"),
        F.least("t_lo", "t_hi").alias("first_follow_time"),
        F.greatest("t_lo", "t_hi").alias("follow_back_time"),
    )


def follower_growth_by_month(follows: DataFrame) -> DataFrame:
    """New and cumulative followers per followed account and calendar month 'YYYY-MM'.

    A follow edge counts once, in the month of its earliest known time; edges without
    any time are left out. One row per (account, month) in which the account gained a
    follower: ``new_followers`` in that month and ``total_followers`` up to and
    including it.

    The edges are folded per (account, month) before anything is keyed by account
    alone, with partial aggregation on each task, so an account followed by a third
    of the network reaches the running total as one row per month of history.
    """
    monthly = (
        distinct_follows(follows)
        .where(F.col("created_at").isNotNull())
        .groupBy(F.col("followee_id").alias("user_id"), F.date_format("created_at", "yyyy-MM").alias("year_month"))
        .agg(F.count(F.lit(1)).alias("new_followers"))
    )
    so_far = Window.partitionBy("user_id").orderBy("year_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "user_id",
        "year_month",
        F.col("new_followers").cast("long").alias("new_followers"),
        F.sum("new_followers").over(so_far).cast("long").alias("total_followers"),
    )


def engagement_reciprocity(photos: DataFrame, likes: DataFrame, comments: DataFrame, follows: DataFrame) -> DataFrame:
    """Share of the likes and comments an account receives that come from its connections.

    A connection of an account is any other account that follows it or that it
    follows. For every account that received engagement from another account on a
    post it owns: ``likes_received`` (distinct likers per post), ``comments_received``
    (comment rows), the parts of each from connections, and ``connection_share``, the
    connected fraction of all received engagement. Engagement on one's own posts,
    rows with a missing account or post, and posts absent from the photo table are
    left out; a post id listed twice with the same owner counts once.

    Events meet their post's owner in a join on the post id, those of a viral post in
    several tasks. Engagement and follow edges are then keyed by the
    unordered account pair and folded in one aggregation, so the connection test needs
    no join of the follow graph against itself or against the events, and a celebrity's
    rows spread over as many keys as it has partners. The last fold per account
    aggregates partially on each task before its shuffle.
    """
    owners = (
        photos.where(F.col("id").isNotNull() & F.col("user_id").isNotNull())
        .select(F.col("id").alias("photo_id"), F.col("user_id").alias("owner_id"))
        .distinct()
    )
    events = distinct_likes(likes).select(
        F.col("user_id").alias("engager_id"), "photo_id", F.lit(1).alias("_l"), F.lit(0).alias("_c")
    ).unionByName(
        comments.where(F.col("user_id").isNotNull() & F.col("photo_id").isNotNull()).select(
            F.col("user_id").alias("engager_id"), "photo_id", F.lit(0).alias("_l"), F.lit(1).alias("_c")
        )
    )
    received = join_posts(events, owners, account="engager_id").where(F.col("engager_id") != F.col("owner_id"))
    lo = F.least("owner_id", "engager_id")
    to_lo = F.col("owner_id") == lo
    engagement_rows = received.select(
        lo.alias("lo"),
        F.greatest("owner_id", "engager_id").alias("hi"),
        F.when(to_lo, F.col("_l")).otherwise(0).alias("lo_likes"),
        F.when(to_lo, F.col("_c")).otherwise(0).alias("lo_comments"),
        F.when(to_lo, 0).otherwise(F.col("_l")).alias("hi_likes"),
        F.when(to_lo, 0).otherwise(F.col("_c")).alias("hi_comments"),
        F.lit(0).alias("linked"),
    )
    follow_rows = follows.where(
        F.col("follower_id").isNotNull() & F.col("followee_id").isNotNull() & (F.col("follower_id") != F.col("followee_id"))
    ).select(
        F.least("follower_id", "followee_id").alias("lo"),
        F.greatest("follower_id", "followee_id").alias("hi"),
        *[F.lit(0).alias(c) for c in ("lo_likes", "lo_comments", "hi_likes", "hi_comments")],
        F.lit(1).alias("linked"),
    )
    pairs = (
        engagement_rows.unionByName(follow_rows)
        .groupBy("lo", "hi")
        .agg(
            *[F.sum(c).cast("long").alias(c) for c in ("lo_likes", "lo_comments", "hi_likes", "hi_comments")],
            F.max("linked").alias("linked"),
        )
    )
    per_owner = pairs.select(
        F.inline(
            F.array(
                F.struct(F.col("lo").alias("user_id"), F.col("lo_likes").alias("likes"), F.col("lo_comments").alias("comments"), "linked"),
                F.struct(F.col("hi").alias("user_id"), F.col("hi_likes").alias("likes"), F.col("hi_comments").alias("comments"), "linked"),
            )
        )
    ).where((F.col("likes") + F.col("comments")) > 0)
    totals = per_owner.groupBy("user_id").agg(
        F.sum("likes").cast("long").alias("likes_received"),
        F.sum("comments").cast("long").alias("comments_received"),
        F.sum(F.col("likes") * F.col("linked")).cast("long").alias("connected_likes"),
        F.sum(F.col("comments") * F.col("linked")).cast("long").alias("connected_comments"),
    )
    return totals.select(
        "*",
        (
            (F.col("connected_likes") + F.col("connected_comments")).cast("double")
            / (F.col("likes_received") + F.col("comments_received")).cast("double")
        ).alias("connection_share"),
    )
