"""Reports on the interaction log: what happens around shares, and how the log and the stored tables differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmetrics.operators.facts import distinct_likes

#: Kind of stored interaction that each logged type stands for.
KINDS = {"like": "like", "heart": "like", "comment": "comment"}


def _type() -> Column:
    return F.lower(F.trim("engagement_type"))


def likes_around_shares(interactions: DataFrame, targets: DataFrame, likes: DataFrame) -> DataFrame:
    """Per shared post: ``shares``, and likes in the 24 hours before and after each share, summed over its shares.

    A like at the very time of a share counts as after it. Shares without a post or time and untimed likes are left out.

    Both sides are cut into calendar days. A share looks at its own day, the day before and the next one, each time
    at its own time of day: the likes up to that time, and the rest of the day's, are exactly those of its 24 hours.
    So likes and shares of a post and day are sorted together once and counted in one running sum; no share
    is ever paired with a like.
    """
    times = targets.where("photo_id is not null and created_at is not null").select(F.col("interaction_id").alias("id"), "photo_id", "created_at")
    shared = interactions.where(_type() == "share").select("id").join(times, "id")
    shares = shared.groupBy("photo_id", "created_at").agg(F.count("*").alias("shares"))
    timed = distinct_likes(likes).where("created_at is not null").join(shares.select("photo_id").distinct(), "photo_id", "left_semi")
    timed = timed.groupBy("photo_id", "created_at").agg(F.count("*").alias("likes"))

    day = F.to_date("created_at")
    clock = F.col("created_at") - day.cast("timestamp_ntz")
    asked = shares.select("photo_id", day.alias("own_day"), clock.alias("clock"), "shares", F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias("away"))
    asked = asked.select("photo_id", F.date_add("own_day", F.col("away")).alias("day"), "clock", F.lit(0).alias("likes"), "shares", "away")
    given = timed.select("photo_id", day.alias("day"), clock.alias("clock"), "likes", F.lit(0).alias("shares"), F.lit(None).cast("int").alias("away"))
    whole_day = Window.partitionBy("photo_id", "day")
    # Shares come before likes of the same moment.
    so_far = whole_day.orderBy("clock", F.col("away").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = asked.unionByName(given).select("photo_id", "shares", "away", F.sum("likes").over(so_far).alias("earlier"), F.sum("likes").over(whole_day).alias("all"))
    later = F.col("all") - F.col("earlier")
    before = F.when(F.col("away") == -1, later).when(F.col("away") == 0, F.col("earlier")).otherwise(0)
    after = F.when(F.col("away") == 0, later).when(F.col("away") == 1, F.col("earlier")).otherwise(0)
    return counted.where("away is not null").groupBy("photo_id").agg(
        F.sum(F.when(F.col("away") == 0, F.col("shares")).otherwise(0)).cast("long").alias("shares"),
        F.sum(before * F.col("shares")).cast("long").alias("likes_before"),
        F.sum(after * F.col("shares")).cast("long").alias("likes_after"),
    )


def compared_interactions(interactions: DataFrame, targets: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Distinct (``photo_id``, ``kind``, ``user_id``) of both sides, with ``in_log`` and ``in_table``.

    Kinds are ``like`` (logged as Like or Heart) and ``comment``. Other types, and interactions without an account or a
    post, are left out. Both sides are folded in one aggregation, so repeated entries of either weigh nothing.
    """
    kind = F.element_at(F.create_map(*(F.lit(x) for pair in KINDS.items() for x in pair)), _type())
    logged = interactions.select(F.col("id").alias("interaction_id"), "user_id", kind.alias("kind")).where("kind is not null")
    logged = logged.join(targets.select("interaction_id", "photo_id"), "interaction_id").select("photo_id", "kind", "user_id", F.lit(True).alias("log"))
    stored = likes.select("photo_id", F.lit("like").alias("kind"), "user_id").unionByName(comments.select("photo_id", F.lit("comment").alias("kind"), "user_id"))
    both = logged.unionByName(stored.withColumn("log", F.lit(False))).where("photo_id is not null and user_id is not null")
    return both.groupBy("photo_id", "kind", "user_id").agg(F.bool_or("log").alias("in_log"), F.bool_or(~F.col("log")).alias("in_table"))


def reconcile_interaction_log(compared: DataFrame) -> DataFrame:
    """Per post and kind: pairs ``in_both``, ``only_in_log`` and ``only_in_table``, from :func:`compared_interactions`."""
    return compared.groupBy("photo_id", "kind").agg(
        F.count_if(F.col("in_log") & F.col("in_table")).alias("in_both"),
        F.count_if(~F.col("in_table")).alias("only_in_log"),
        F.count_if(~F.col("in_log")).alias("only_in_table"),
    )
