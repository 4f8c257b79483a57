"""Given and received engagement per account and period, scored and ranked.

Five kinds of contribution are counted for an account: posts made, likes and comments
given (by the actor, at the event's time) and likes and comments received (credited
to the post's owner, at the like's or comment's time). The weighted score is

    5 * posts + 3 * comments_given + likes_given + comments_got + 0.5 * likes_got

kept as an integer count of halves for exact ranking.

The period is the month of the year (all Januaries together) or the calendar month
with its year. Every account gets a row for every period that has any event, zero
filled. An event without a time lands in a NULL period that matches no account, so
every account shows zeros there, exactly as an equality join behaves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmetrics.functions import labels
from snapmetrics.functions.numeric import weighted_units
from snapmetrics.functions.ranking import score_ranks
from snapmetrics.operators.facts import distinct_likes

COUNTS = ("total_posts", "likes_given", "comments_given", "likes_got", "comments_got")

# Score weights in halves: 5 per post, 3 per comment given, 1 per like given,
# 1 per comment received, 0.5 per like received.
SCORE_HALVES = {"total_posts": 10, "comments_given": 6, "likes_given": 2, "comments_got": 2, "likes_got": 1}

PeriodFn = Callable[[Column], Column]


def month_of_year(ts: Column) -> Column:
    """Month of the year, 1 to 12, as bigint."""
    return F.month(ts).cast("long")


def year_month(ts: Column) -> Column:
    """Calendar month with its year, 'YYYY-MM'."""
    return F.date_format(ts, "yyyy-MM")


def _zeros(*names: str) -> list[Column]:
    return [F.lit(0).cast("long").alias(n) for n in names]


def contributions(photos: DataFrame, likes: DataFrame, comments: DataFrame, period: PeriodFn) -> DataFrame:
    """Unaggregated (user_id, period, five counts) rows, one or more per event.

    Received engagement is first counted per (post, period), so a viral post becomes a
    handful of rows before it is joined to its owner.
    """
    likes_d = distinct_likes(likes)
    posts = photos.select("user_id", period(F.col("created_at")).alias("period"), F.lit(1).cast("long").alias("total_posts"),
                          *_zeros("likes_given", "comments_given", "likes_got", "comments_got"))
    given_likes = likes_d.select("user_id", period(F.col("created_at")).alias("period"), *_zeros("total_posts"),
                                 F.lit(1).cast("long").alias("likes_given"), *_zeros("comments_given", "likes_got", "comments_got"))
    given_comments = comments.select("user_id", period(F.col("created_at")).alias("period"), *_zeros("total_posts", "likes_given"),
                                     F.lit(1).cast("long").alias("comments_given"), *_zeros("likes_got", "comments_got"))
    received_per_post = (
        likes_d.select("photo_id", period(F.col("created_at")).alias("period"), F.lit(1).alias("_l"), F.lit(0).alias("_c"))
        .unionByName(
            comments.select("photo_id", period(F.col("created_at")).alias("period"), F.lit(0).alias("_l"), F.lit(1).alias("_c"))
        )
        .groupBy("photo_id", "period")
        .agg(F.sum("_l").cast("long").alias("likes_got"), F.sum("_c").cast("long").alias("comments_got"))
    )
    owners = photos.select(F.col("id").alias("photo_id"), "user_id")
    received = received_per_post.join(owners, "photo_id").select(
        "user_id", "period", *_zeros("total_posts", "likes_given", "comments_given"), "likes_got", "comments_got"
    )
    return posts.unionByName(given_likes).unionByName(given_comments).unionByName(received)


def sum_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Sum the five counts per key."""
    return rows.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in COUNTS])


def _score_halves() -> Column:
    return weighted_units([(w, F.col(c)) for c, w in SCORE_HALVES.items()])


def _periods_array(aggregated: DataFrame) -> Column:
    """Scalar subquery: every period present, NULL included when some event has no time.

    At most twelve months (or one entry per calendar month of history) plus NULL.
    """
    summary = aggregated.agg(
        F.collect_set("period").alias("_set"), F.max(F.col("period").isNull()).alias("_has_null")
    ).select(
        F.when(F.col("_has_null"), F.concat(F.col("_set"), F.array(F.lit(None).cast(aggregated.schema["period"].dataType))))
        .otherwise(F.col("_set"))
    )
    return summary.scalar()


def period_engagement(
    users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame, period: PeriodFn, period_name: str
) -> DataFrame:
    """Scored and ranked engagement for every account and every active period."""
    aggregated = sum_counts(contributions(photos, likes, comments, period), ["user_id", "period"])
    return rank_periods(users, aggregated, period_name)


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint a relation that several branches read, in the session's shared folder.

    The per-(account, period) counts feed the period list, the rank table and the
    grid; each branch is optimized differently, so without a checkpoint the counts
    would be recomputed for each. The checkpoint also cuts the lineage, so a lost
    executor does not send the job back to the raw events.
    """
    from snapmetrics.session import checkpoint

    return checkpoint(frame)


# Zero-score rows are spread over this many join keys so that no task receives all
# idle accounts of a period.
ZERO_SALT = 256


def _ranked_by_active(
    filled: DataFrame, active: DataFrame, partition_by: list[str], out: str
) -> DataFrame:
    """Rank ``filled`` rows by ``_halves`` descending, from the scores of ``active`` rows.

    ``active`` holds exactly the rows of ``filled`` with a positive score; every other
    row of ``filled`` scores 0. Positive scores get their rank from a table with one
    row per distinct positive score (rank = 1 + active rows scoring higher). Rows
    scoring 0, usually most accounts, would all share one join key, so they are given
    distinct negative salt keys that match nothing and take the rank of their
    partition from a table with one row per partition (1 + active rows in it). A
    partition without active rows ranks everyone 1.
    """
    positive = score_ranks(active, "_halves", partition_by, out=out).withColumnRenamed("_halves", "_key")
    zero = active.groupBy(*partition_by).agg((F.count(F.lit(1)) + F.lit(1)).cast("long").alias("_zero_rank"))
    salt = F.lit(-1) - F.pmod(F.xxhash64("user_id"), F.lit(ZERO_SALT))
    keyed = filled.withColumn("_key", F.when(F.col("_halves") > 0, F.col("_halves")).otherwise(salt))
    joined = keyed.join(positive, [*partition_by, "_key"], "left")
    if partition_by:
        # One row per period: bounded by the number of active periods.
        joined = joined.join(F.broadcast(zero), partition_by, "left")
    else:
        joined = joined.withColumn("_zero_rank", zero.select("_zero_rank").scalar())
    rank = F.when(F.col("_halves") > 0, F.col(out)).otherwise(F.coalesce("_zero_rank", F.lit(1)))
    return joined.withColumn(out, rank.cast("long")).drop("_key", "_zero_rank")


def rank_periods(users: DataFrame, aggregated: DataFrame, period_name: str) -> DataFrame:
    """Zero-fill (account x active period) from per-(user_id, period) counts, then score and rank.

    ``aggregated`` has one row per (user_id, period) with the five counts; its periods
    are the active periods. The grid is made by exploding the small list of active
    periods on each account row (no join); the counts are joined on (user_id, period),
    unique on both sides. Ranks come from counts per distinct score of the active rows
    (see ``snapmetrics.functions.ranking``), never from a window over all accounts.
    """
    user_ids = users.select(F.col("id").alias("user_id"))
    scored = materialize(aggregated.withColumn("_halves", _score_halves()))
    active = scored.where(F.col("period").isNotNull()).join(user_ids, "user_id", "left_semi")
    grid = user_ids.withColumn("period", F.explode(_periods_array(scored)))
    filled = grid.join(scored, ["user_id", "period"], "left").select(
        "user_id",
        "period",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS],
        F.coalesce("_halves", F.lit(0)).cast("long").alias("_halves"),
    )
    ranked = _ranked_by_active(filled, active, ["period"], "engagement_rank")
    return ranked.select(
        "user_id",
        F.col("period").alias(period_name),
        *COUNTS,
        (F.col("_halves").cast("double") / F.lit(2.0)).alias("total_engagement"),
        "engagement_rank",
    )


def monthly_engagement(users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Engagement per account and month of the year (years merged), ranked within the month."""
    return period_engagement(users, photos, likes, comments, month_of_year, "month")


def year_month_engagement(users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Engagement per account and calendar month 'YYYY-MM', ranked within the month."""
    return period_engagement(users, photos, likes, comments, year_month, "year_month")


def _lifetime_per_user(photos: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Five counts and score halves per account that has any timed event."""
    rows = contributions(photos, likes, comments, month_of_year).where(F.col("period").isNotNull())
    return sum_counts(rows, ["user_id"]).withColumn("_halves", _score_halves())


def _all_accounts(users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame, per_user: DataFrame) -> DataFrame:
    """Every account with its counts from ``per_user``, zero-filled.

    When no event exists at all there is no monthly row and hence no lifetime row
    either; a scalar test on at most one event row keeps the accounts only when some
    event exists.
    """
    user_ids = users.select(F.col("id").alias("user_id"))
    any_event = (
        photos.select(F.lit(1).alias("_e")).unionByName(likes.select(F.lit(1).alias("_e")))
        .unionByName(comments.select(F.lit(1).alias("_e"))).limit(1).agg(F.count(F.lit(1))).scalar()
    )
    present = user_ids.where(any_event > 0)
    return present.join(per_user, "user_id", "left").select(
        "user_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS],
        F.coalesce("_halves", F.lit(0)).cast("long").alias("_halves"),
    )


def lifetime_totals(users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Each account's engagement summed over all months and rescored, without the rank.

    The same rows as ``lifetime_engagement`` minus ``engagement_rank``, as one lazy
    plan: reports that only need the counts or the score (influencer and ambassador
    scores, categories, profiles) leave the ranking stages out entirely.
    """
    filled = _all_accounts(users, photos, likes, comments, _lifetime_per_user(photos, likes, comments))
    return filled.select(
        "user_id", *COUNTS, (F.col("_halves").cast("double") / F.lit(2.0)).alias("total_engagement")
    )


def lifetime_engagement(users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Each account's engagement summed over all months, rescored and ranked globally.

    Equal to summing the monthly rows per account, without building the grid: events
    without a time are dropped, counts are summed per account, and accounts without
    events get zeros.
    """
    per_user = materialize(_lifetime_per_user(photos, likes, comments))
    user_ids = users.select(F.col("id").alias("user_id"))
    active = per_user.join(user_ids, "user_id", "left_semi")
    filled = _all_accounts(users, photos, likes, comments, per_user)
    ranked = _ranked_by_active(filled, active, [], "engagement_rank")
    return ranked.select(
        "user_id",
        *COUNTS,
        (F.col("_halves").cast("double") / F.lit(2.0)).alias("total_engagement"),
        "engagement_rank",
    )


def lifetime_from_monthly(monthly: DataFrame) -> DataFrame:
    """Lifetime engagement from an already computed monthly table.

    Cheaper than starting from the events when the monthly table is stored: it has
    one row per account and active month. Counts of the NULL month are left out, and
    every account of the monthly table keeps a row, zero-filled.
    """
    timed = F.col("month").isNotNull()
    per_user = monthly.groupBy("user_id").agg(
        *[F.sum(F.when(timed, F.col(c)).otherwise(F.lit(0))).cast("long").alias(c) for c in COUNTS]
    ).withColumn("_halves", _score_halves())
    filled = materialize(per_user)
    active = filled.where(F.col("_halves") > 0)
    ranked = _ranked_by_active(filled, active, [], "engagement_rank")
    return ranked.select(
        "user_id",
        *COUNTS,
        (F.col("_halves").cast("double") / F.lit(2.0)).alias("total_engagement"),
        "engagement_rank",
    )


def engagement_category(lifetime: DataFrame) -> DataFrame:
    """Add the lifetime engagement band used for re-engagement work."""
    halves = (F.col("total_engagement") * F.lit(2.0)).cast("long")
    return lifetime.withColumn("user_category", labels.user_category(halves))
