"""Marketing scores and segments: influencers, brand ambassadors, hashtag interests.

Scores with decimal weights are computed as integers in tenths and converted to
double for output, so equal scores compare equal and ranks never split true ties:

* influencer score = 0.4 * likes_got + 0.4 * comments_got + 0.2 * total_posts
* advocacy score   = 0.5 * (likes_got + comments_got) + 0.3 * total_posts + 0.2 * followers
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmetrics.functions import labels
from snapmetrics.functions.numeric import ratio_units, round_ratio, weighted_units
from snapmetrics.functions.ranking import with_rank
from snapmetrics.operators.facts import distinct_likes, join_posts, named_tag_uses


def _tenths_to_double(column):
    return column.cast("double") / F.lit(10.0)


def _scored_followed_users(lifetime: DataFrame, followers: DataFrame) -> DataFrame:
    """Lifetime counts of accounts with at least one follower, with the shared metrics."""
    fc = followers.select("user_id", "followers_count").where(F.col("followers_count") >= 1)
    received = F.col("likes_got") + F.col("comments_got")
    return (
        lifetime.select("user_id", "total_posts", "likes_got", "comments_got")
        .join(fc, "user_id")
        .select(
            "user_id",
            "followers_count",
            "total_posts",
            "likes_got",
            "comments_got",
            round_ratio(F.col("likes_got"), F.col("total_posts"), 2).alias("avg_likes_per_post"),
            round_ratio(F.col("comments_got"), F.col("total_posts"), 2).alias("avg_comments_per_post"),
            received.cast("long").alias("total_engagement"),
            round_ratio(received * F.lit(100), F.col("followers_count"), 2, default=None).alias("engagement_rate"),
            weighted_units([(4, F.col("likes_got")), (4, F.col("comments_got")), (2, F.col("total_posts"))]).alias(
                "_influence_tenths"
            ),
        )
    )


def influencer_scores(lifetime: DataFrame, followers: DataFrame) -> DataFrame:
    """Score accounts that have followers by received engagement and posts.

    ``lifetime`` is the lifetime engagement table and ``followers`` the follower
    counts. Sorted by influencer score, then engagement rate, both descending.
    """
    scored = _scored_followed_users(lifetime, followers)
    return scored.select(
        "user_id",
        "followers_count",
        "total_posts",
        "likes_got",
        "comments_got",
        "avg_likes_per_post",
        "avg_comments_per_post",
        "total_engagement",
        "engagement_rate",
        _tenths_to_double(F.col("_influence_tenths")).alias("influencer_score"),
    ).orderBy(F.col("influencer_score").desc(), F.col("engagement_rate").desc(), F.col("user_id").asc())


def brand_ambassadors(lifetime: DataFrame, followers: DataFrame, ordered: bool = True) -> DataFrame:
    """Rank accounts with followers by advocacy score and label tier and audience quality.

    ``ambassador_rank`` is a dense rank of the advocacy score over all accounts,
    computed from counts per distinct score. The interaction quality tests the
    rounded comment/like ratio, so 0.795 counts as 0.80.
    """
    scored = _scored_followed_users(lifetime, followers).withColumns(
        {
            "_ratio_units": F.coalesce(ratio_units(F.col("comments_got"), F.col("likes_got"), 2), F.lit(0).cast("long")),
            "_advocacy_tenths": weighted_units(
                [
                    (5, F.col("likes_got")),
                    (5, F.col("comments_got")),
                    (3, F.col("total_posts")),
                    (2, F.col("followers_count")),
                ]
            ),
        }
    )
    ranked = with_rank(scored, "_advocacy_tenths", dense=True, out="ambassador_rank")
    result = ranked.select(
        "user_id",
        "followers_count",
        "total_posts",
        "likes_got",
        "comments_got",
        "avg_likes_per_post",
        "avg_comments_per_post",
        "total_engagement",
        "engagement_rate",
        (F.col("_ratio_units").cast("double") / F.lit(100.0)).alias("comment_like_ratio"),
        _tenths_to_double(F.col("_influence_tenths")).alias("influencer_score"),
        (F.col("total_posts") * F.lit(10)).cast("long").alias("consistency_score"),
        _tenths_to_double(F.col("_advocacy_tenths")).alias("advocacy_score"),
        "ambassador_rank",
        labels.ambassador_tier(F.col("_advocacy_tenths")).alias("ambassador_tier"),
        labels.engagement_quality(F.col("_ratio_units")).alias("engagement_quality"),
    )
    return result.orderBy(F.col("advocacy_score").desc(), F.col("engagement_rate").desc(), F.col("user_id").asc()) if ordered else result


def user_tag_affinity(likes: DataFrame, comments: DataFrame, photo_tags: DataFrame, tags: DataFrame) -> DataFrame:
    """Likes and comments each account gave on posts carrying each hashtag.

    Events are first folded to one row per (account, post); those of a post with many
    likers meet its tags in several tasks. An event counts once for each tag on its post.
    """
    events = (
        distinct_likes(likes)
        .select("user_id", "photo_id", F.lit(1).alias("_l"), F.lit(0).alias("_c"))
        .unionByName(
            comments.where(F.col("user_id").isNotNull() & F.col("photo_id").isNotNull()).select(
                "user_id", "photo_id", F.lit(0).alias("_l"), F.lit(1).alias("_c")
            )
        )
        .groupBy("user_id", "photo_id")
        .agg(F.sum("_l").alias("_l"), F.sum("_c").alias("_c"))
    )
    per_tag = (
        join_posts(events, named_tag_uses(photo_tags, tags).select("photo_id", "tag_name"))
        .groupBy("user_id", "tag_name")
        .agg(
            F.sum("_l").cast("long").alias("total_likes_on_tag"),
            F.sum("_c").cast("long").alias("total_comments_on_tag"),
        )
    )
    return per_tag.withColumn("engagement_score", F.col("total_likes_on_tag") + F.col("total_comments_on_tag"))


def interest_segments(affinity: DataFrame) -> DataFrame:
    """Each account's dominant hashtag with segment and audience, highest score first."""
    return dominant_interests(affinity).orderBy(F.col("engagement_score").desc(), F.col("user_id").asc())


def dominant_interests(affinity: DataFrame) -> DataFrame:
    """Each account's dominant hashtag with an intensity segment and an audience type, unordered.

    The top tag is picked with an aggregate (``min_by`` on (-score, tag name)), which
    combines partially per task instead of sorting every account's tags.
    """
    order_key = F.struct((-F.col("engagement_score")).alias("s"), F.col("tag_name").alias("t"))
    best = affinity.groupBy("user_id").agg(
        F.min_by(F.struct("tag_name", "total_likes_on_tag", "total_comments_on_tag", "engagement_score"), order_key).alias(
            "_top"
        )
    )
    return best.select(
        "user_id",
        F.col("_top.tag_name").alias("dominant_interest"),
        F.col("_top.total_likes_on_tag").alias("total_likes_on_tag"),
        F.col("_top.total_comments_on_tag").alias("total_comments_on_tag"),
        F.col("_top.engagement_score").alias("engagement_score"),
        labels.user_segment(F.col("_top.engagement_score")).alias("user_segment"),
        labels.audience_type(F.col("_top.tag_name")).alias("audience_type"),
    )
