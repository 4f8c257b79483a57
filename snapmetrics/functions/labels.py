"""Label rules of the reports, as ordered lists of (condition, label); first match wins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hashtag names that define each audience type, matched ignoring case.
AUDIENCE_TAGS: dict[str, tuple[str, ...]] = {
    "Food Lovers": ("food", "foodie", "delicious"),
    "Travel Enthusiasts": ("beach", "sunrise", "sunset", "landscape"),
    "Fashion Audience": ("fashion", "style", "beauty", "hair"),
    "Entertainment Audience": ("party", "concert", "fun", "lol"),
    "Lifestyle Audience": ("smile", "happy", "dreamy"),
}
GENERAL_AUDIENCE = "General Users"


def first_match(rules: list[tuple[Column, str]], otherwise: str) -> Column:
    """``CASE WHEN c1 THEN l1 WHEN c2 THEN l2 ... ELSE otherwise END``."""
    expr = None
    for condition, label in rules:
        expr = F.when(condition, F.lit(label)) if expr is None else expr.when(condition, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def user_activity_type(count_post: Column, likes_got: Column, comments_got: Column) -> Column:
    """Activity level from posts and received engagement.

    Five or more posts with fewer than 150 likes and fewer than 140 comments falls
    through to 'Inactive User', exactly as the rules read.
    """
    return first_match(
        [
            ((count_post >= 5) & ((likes_got >= 150) | (comments_got >= 140)), "Highly Active User"),
            (count_post.between(1, 4), "Moderately Active User"),
        ],
        "Inactive User",
    )


def user_category(score_halves: Column) -> Column:
    """Lifetime engagement band; ``score_halves`` is twice the engagement score."""
    return first_match(
        [
            (score_halves == 0, "Inactive User"),
            (score_halves < 700, "Low Activity User"),
            (score_halves <= 1400, "Moderately Active User"),
        ],
        "Highly Active User",
    )


def user_segment(engagement_score: Column) -> Column:
    """Intensity of a user's interest in their dominant hashtag."""
    return first_match(
        [
            (engagement_score >= 80, "Highly Engaged Users"),
            (engagement_score >= 40, "Moderately Engaged Users"),
        ],
        "Low Engaged Users",
    )


def audience_type(tag_name: Column) -> Column:
    """Audience type of a dominant hashtag, ignoring case."""
    name = F.lower(tag_name)
    return first_match([(name.isin(*tags), label) for label, tags in AUDIENCE_TAGS.items()], GENERAL_AUDIENCE)


def ambassador_tier(advocacy_tenths: Column) -> Column:
    """Tier of an advocacy score given in tenths."""
    return first_match(
        [
            (advocacy_tenths >= 2500, "Top Brand Ambassador"),
            (advocacy_tenths >= 1500, "Potential Brand Advocate"),
            (advocacy_tenths >= 800, "Emerging Influencer"),
        ],
        "Regular User",
    )


def engagement_quality(ratio_hundredths: Column) -> Column:
    """Audience interaction quality on the rounded comment/like ratio, in hundredths."""
    return first_match(
        [
            (ratio_hundredths >= 80, "Highly Interactive Audience"),
            (ratio_hundredths >= 50, "Moderately Interactive Audience"),
        ],
        "Low Interaction Audience",
    )
