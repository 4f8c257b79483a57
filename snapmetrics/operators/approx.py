"""Approximate reports with bounded error, built on mergeable sketches.

* Hashtag reach: one HLL sketch of likers and commenters per post, unioned per tag.
  A viral post is one sketch, not millions of rows, when it meets the tag table.
* Like quantiles: ``percentile_approx`` with a rank error of 1/accuracy.
* Monthly active accounts: one HLL sketch per calendar month. The sketch starts in an
  exact list mode and only turns into registers once a month has many accounts.
* Top liked posts: exact per-post counts and a distributed top-k, well within the
  allowed error and no more expensive than a sketch at this grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmetrics.operators.content import likers_per_post, most_liked_posts
from snapmetrics.operators.engagement import year_month
from snapmetrics.operators.facts import distinct_likes, named_tag_uses

# log2 of HLL buckets for hashtag reach: relative standard error about 0.8%.
REACH_LG_K = 14
# log2 of HLL buckets for monthly active accounts: relative standard error about 0.4%.
MONTHLY_LG_K = 16
# Rank accuracy of like quantiles: rank error at most 1/10000.
QUANTILE_ACCURACY = 10000


def approx_hashtag_reach(likes: DataFrame, comments: DataFrame, photo_tags: DataFrame, tags: DataFrame) -> DataFrame:
    """Approximate distinct accounts that liked or commented on posts carrying each hashtag."""
    actors = likes.select("user_id", "photo_id").unionByName(comments.select("user_id", "photo_id")).where(
        F.col("user_id").isNotNull() & F.col("photo_id").isNotNull()
    )
    per_post = actors.groupBy("photo_id").agg(F.hll_sketch_agg("user_id", REACH_LG_K).alias("_sketch"))
    per_tag = (
        per_post.join(named_tag_uses(photo_tags, tags).select("photo_id", "tag_name"), "photo_id")
        .groupBy("tag_name")
        .agg(F.hll_union_agg("_sketch").alias("_sketch"))
    )
    return per_tag.select("tag_name", F.greatest(F.hll_sketch_estimate("_sketch"), F.lit(1)).cast("long").alias("reach"))


def approx_post_like_quantiles(likes: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of likes per liked post."""
    counts = likers_per_post(likes)
    quantiles = F.percentile_approx("total_likes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return counts.agg(quantiles.alias("_q")).select(
        *[F.col("_q")[i].cast("long").alias(name) for i, name in enumerate(("p50", "p90", "p99"))]
    )


def approx_top_liked_posts(likes: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most liked posts with their like counts."""
    return most_liked_posts(likes).limit(k).select("photo_id", F.col("total_likes").alias("est_likes"))


def approx_monthly_active_users(photos: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Approximate distinct active accounts per calendar month 'YYYY-MM'."""
    events = (
        photos.select("user_id", "created_at")
        .unionByName(distinct_likes(likes).select("user_id", "created_at"))
        .unionByName(comments.select("user_id", "created_at"))
        .where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    )
    return events.groupBy(year_month(F.col("created_at")).alias("year_month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", MONTHLY_LG_K)).cast("long").alias("active_users")
    )
