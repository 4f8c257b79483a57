"""Combined reports over a few made-up accounts, with results worked out by hand."""

import pytest

from snapmetrics.operators import activity, facts
from snapmetrics.plans import marketing
from tests.builders import T0, tables, users


@pytest.fixture
def social(spark, monkeypatch):
    """Five accounts: two with some engagement, one that only reacts, one silent, one that posts without an echo."""
    t = tables(
        spark,
        users=users(5),
        photos=[(1, "a", 1, T0), (2, "b", 1, T0), (3, "c", 2, T0), *((100 + i, f"p{i}", 5, T0) for i in range(70))],
        # A replayed like counts once; photo 99 does not exist.
        likes=[(2, 1, T0), (2, 1, T0), (3, 1, T0), (3, 2, T0), (3, 99, T0), (1, 3, T0), (5, 3, T0)],
        comments=[(1, "x", 2, 1, T0), (2, "y", 2, 1, T0), (3, "z", 3, 3, T0)],
        follows=[(2, 1, T0), (3, 1, T0), (3, 1, T0), (1, 2, T0), (1, 5, T0)],
        tags=[(1, "Food", T0), (2, "beach", T0), (3, "misc", T0), (4, "idle", T0)],
        photo_tags=[(1, 1), (1, 2), (2, 2), (3, 3), (3, 3)],
    )
    monkeypatch.setattr(marketing, "load_tables", lambda spark, path: t)
    return t


PROFILES = [
    (1, "user_1", 2, 3, 2, "Moderately Active User", 14.5, "Low Activity User", 2, 2, "misc", "General Users"),
    (2, "user_2", 1, 2, 1, "Moderately Active User", 14.0, "Low Activity User", 1, 1, "Food", "Food Lovers"),
    (3, "user_3", 0, 0, 0, "Inactive User", 6.0, "Low Activity User", 0, 1, "beach", "Travel Enthusiasts"),
    (4, "user_4", 0, 0, 0, "Inactive User", 0.0, "Inactive User", 0, 0, None, None),
    (5, "user_5", 70, 0, 0, "Inactive User", 351.0, "Moderately Active User", 1, 0, "misc", "General Users"),
]
EXPECTED = {
    "user_engagement_profile": PROFILES,
    "audience_segment_sizes": [
        ("Food Lovers", "Low Engaged Users", 1, 3),
        ("General Users", "Low Engaged Users", 2, 2),
        ("Travel Enthusiasts", "Low Engaged Users", 1, 2),
    ],
    "ambassador_tier_summary": [
        ("Regular User", "Low Interaction Audience", 1, 1),
        ("Regular User", "Moderately Interactive Audience", 2, 2),
    ],
    "reengagement_targets": [(p[0], p[7], p[6], p[10], p[11]) for p in PROFILES[:4]],
    "activity_level_distribution": [
        ("user_activity_type", "Inactive User", 3),
        ("user_activity_type", "Moderately Active User", 2),
        ("user_category", "Inactive User", 1),
        ("user_category", "Low Activity User", 3),
        ("user_category", "Moderately Active User", 1),
    ],
    "campaign_hashtag_report": [
        ("Food", 1, 1, 2, 2, 1, 2, 1),
        ("beach", 2, 2, 3, 2, 1, 2, 1),
        ("idle", 0, 0, 0, 0, 0, 0, 0),
        ("misc", 1, 1, 2, 1, 1, 2, 1),
    ],
}


@pytest.mark.parametrize("report", EXPECTED)
def test_report_of_made_up_accounts(spark, social, report):
    assert sorted(tuple(r) for r in getattr(marketing, report)(spark, "").collect()) == EXPECTED[report]


def test_accounts_by_posts_and_posts_by_engagement(social):
    posts = [tuple(r) for r in activity.most_active_users(social.users, social.photos).collect()]
    assert posts == [(5, "user_5", 70), (1, "user_1", 2), (2, "user_2", 1), (3, "user_3", 0), (4, "user_4", 0)]
    counts = facts.post_engagement_counts(social.photos, social.likes, social.comments, social.photo_tags)
    assert sorted(tuple(r) for r in counts.where("photo_id < 100").collect()) == [(1, 1, 2, 2, 2), (2, 1, 1, 0, 1), (3, 2, 2, 1, 1)]
