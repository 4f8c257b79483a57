"""Per-account activity: posts made and engagement received."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmetrics.functions import labels
from snapmetrics.functions.numeric import ratio_units, round_ratio
from snapmetrics.operators.facts import distinct_likes, photo_engagement, tag_uses


def user_activity_summary(users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """For every account: posts made, and distinct likes and comments received on them.

    Engagement is counted per post first, joined to the post's owner, then summed per
    owner; accounts without posts get zeros. Events on posts missing from the photo
    table credit nobody.
    """
    per_photo = photo_engagement(likes, comments)
    per_owner = (
        photos.select(F.col("id").alias("photo_id"), "user_id")
        .join(per_photo, "photo_id", "left")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("count_post"),
            F.sum(F.coalesce("likes", F.lit(0))).alias("likes_got"),
            F.sum(F.coalesce("comments", F.lit(0))).alias("comments_got"),
        )
    )
    return (
        users.select(F.col("id").alias("user_id"))
        .join(per_owner, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("count_post", F.lit(0)).cast("long").alias("count_post"),
            F.coalesce("likes_got", F.lit(0)).cast("long").alias("likes_got"),
            F.coalesce("comments_got", F.lit(0)).cast("long").alias("comments_got"),
        )
    )


def user_activity_type(summary: DataFrame) -> DataFrame:
    """Add the activity label to an activity summary."""
    return summary.withColumn(
        "user_activity_type",
        labels.user_activity_type(F.col("count_post"), F.col("likes_got"), F.col("comments_got")),
    )


def _received(summary: DataFrame):
    return F.col("likes_got") + F.col("comments_got")


def engagement_rate_per_post(summary: DataFrame) -> DataFrame:
    """Add received likes and comments per post, half up to 4 decimals, 0 without posts."""
    return summary.withColumn(
        "engagement_rate_per_post", round_ratio(_received(summary), F.col("count_post"), 4)
    )


def top_engagement_user(summary: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` accounts with the highest received engagement per post, with their rank.

    Ties on the rounded rate share a rank; the smaller user ids are taken first. A distributed top-k: each task
    keeps its best ``k`` rows and only those reach the final merge.
    """
    units = F.coalesce(ratio_units(_received(summary), F.col("count_post"), 4), F.lit(0))
    ranked = summary.withColumn("_units", units).orderBy(F.col("_units").desc(), F.col("user_id").asc()).limit(k)
    return ranked.select(
        "user_id",
        "count_post",
        "likes_got",
        "comments_got",
        (F.col("_units").cast("double") / F.lit(10000.0)).alias("engagement_rate"),
        # At most k rows are left to number.
        F.rank().over(Window.orderBy(F.col("_units").desc())).cast("long").alias("rnk"),
    )


def users_never_liked(users: DataFrame, likes: DataFrame) -> DataFrame:
    """Accounts that have given no like at all.

    Likers are made distinct before the anti join, so a heavy liker is one row by the
    time it is shuffled.
    """
    likers = likes.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("id")).distinct()
    return users.join(likers, "id", "left_anti").select("id", "username")


def user_totals_with_tags(summary: DataFrame, photos: DataFrame, photo_tags: DataFrame) -> DataFrame:
    """Add the number of hashtag uses on each account's posts (one tag on two posts is two)."""
    per_photo = tag_uses(photo_tags).groupBy("photo_id").agg(F.count(F.lit(1)).alias("_uses"))
    per_owner = (
        photos.select(F.col("id").alias("photo_id"), "user_id")
        .join(per_photo, "photo_id")
        .groupBy("user_id")
        .agg(F.sum("_uses").alias("_tags"))
    )
    return summary.join(per_owner, "user_id", "left").select(
        *summary.columns, F.coalesce("_tags", F.lit(0)).cast("long").alias("tags_count")
    )


def _posts_per_owner(photos: DataFrame) -> DataFrame:
    return photos.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_posts"))


def most_active_users(users: DataFrame, photos: DataFrame) -> DataFrame:
    """All accounts with their number of posts, most prolific first (ties by user id)."""
    return (
        users.select(F.col("id").alias("user_id"), "username")
        .join(_posts_per_owner(photos), "user_id", "left")
        .select("user_id", "username", F.coalesce("total_posts", F.lit(0)).cast("long").alias("total_posts"))
        .orderBy(F.col("total_posts").desc(), F.col("user_id").asc())
    )


def users_without_posts(users: DataFrame, photos: DataFrame) -> DataFrame:
    """Accounts that have never posted."""
    owners = photos.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("id")).distinct()
    return users.join(owners, "id", "left_anti").select(F.col("id").alias("user_id"), "username")


def _month_index(ts: Column) -> Column:
    """Months since year 0 of a timestamp: consecutive integers across year ends."""
    return F.year(ts) * F.lit(12) + F.month(ts) - F.lit(1)


def signup_cohort_retention(users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Share of each sign-up month's accounts that were active in each later month.

    An account's cohort is the calendar month of its creation; it is active in a month
    when it posted, liked or commented then (a like timed by its earliest known time).
    Accounts or events without a time are left out, and so is activity dated before
    the account's sign-up month. One row per (cohort_month, activity_month) with any
    active account: ``months_since_signup``, ``cohort_size``, ``active_users`` and
    ``retention`` = active_users / cohort_size, rounded half up to 4 places.

    Activity is reduced to distinct (account, month) pairs first, partially on each
    task, so a very active account weighs one row per month in the later joins.
    """
    cohorts = users.where(F.col("id").isNotNull() & F.col("created_at").isNotNull()).select(
        F.col("id").alias("user_id"), _month_index(F.col("created_at")).alias("_cohort")
    )
    sizes = cohorts.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    events = (
        photos.select("user_id", "created_at")
        .unionByName(distinct_likes(likes).select("user_id", "created_at"))
        .unionByName(comments.select("user_id", "created_at"))
        .where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    )
    active = events.select("user_id", _month_index(F.col("created_at")).alias("_active")).distinct()
    per_month = (
        active.join(cohorts, "user_id")
        .where(F.col("_active") >= F.col("_cohort"))
        .groupBy("_cohort", "_active")
        .agg(F.count(F.lit(1)).alias("active_users"))
        .join(sizes, "_cohort")
    )

    def label(index: Column) -> Column:
        return F.format_string("%04d-%02d", F.floor(index / F.lit(12)).cast("int"), (F.pmod(index, F.lit(12)) + F.lit(1)).cast("int"))

    return per_month.select(
        label(F.col("_cohort")).alias("cohort_month"),
        label(F.col("_active")).alias("activity_month"),
        (F.col("_active") - F.col("_cohort")).cast("long").alias("months_since_signup"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        F.col("active_users").cast("long").alias("active_users"),
        round_ratio(F.col("active_users"), F.col("cohort_size"), 4).alias("retention"),
    )


def dormant_accounts(users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame, months: int = 6) -> DataFrame:
    """Accounts with no post, like or comment in the last ``months`` months of the data.

    The reference point is the newest timed event of any kind, so the report does not
    depend on the day it runs. One row per account id of the user table, with its
    smallest username and ``last_activity_at``, the time of its newest timed post, like
    or comment (a replayed like counts at its earliest time); an account qualifies when that time is before the newest event minus
    ``months`` calendar months, or when it has no timed activity at all. Events without
    a time cannot date activity and are left out.

    The three event tables are unioned and folded per account with partial aggregation
    on each task, so a very active account reaches the shuffle as one row per task. The
    fold, one row per account, is checkpointed in the session's shared folder because
    two branches read it: the newest event (a scalar over it) and the join with the
    accounts. Without it the optimizer plans the branches differently and the event
    tables would be scanned and shuffled twice.
    """
    from snapmetrics.session import checkpoint

    # Likes of unknown accounts date the newest event, so they are kept here.
    first_likes = likes.where(F.col("photo_id").isNotNull()).groupBy("user_id", "photo_id").agg(F.min("created_at").alias("created_at"))
    events = (
        photos.select("user_id", "created_at")
        .unionByName(first_likes.select("user_id", "created_at"))
        .unionByName(comments.select("user_id", "created_at"))
        .where(F.col("created_at").isNotNull())
    )
    last_seen = checkpoint(events.groupBy("user_id").agg(F.max("created_at").alias("last_activity_at")))
    newest = last_seen.agg(F.max("last_activity_at")).scalar()
    cutoff = newest - F.make_ym_interval(F.lit(0), F.lit(months))
    accounts = (
        users.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("user_id"))
        .agg(F.min("username").alias("username"))
    )
    return (
        accounts.join(last_seen, "user_id", "left")
        .where(F.col("last_activity_at").isNull() | (F.col("last_activity_at") < cutoff))
        .select("user_id", "username", "last_activity_at")
    )
