"""Quality audits and plain counts on small made-up tables, with results worked out by hand."""

import pytest
from pyspark.sql import functions as F

from snapmetrics.operators import activity, content, engagement, graph, marketing, quality
from snapmetrics.session import shared_folder
from snapmetrics.sources import batch
from snapmetrics.sources.store import ResultStore
from tests.builders import T0, tables


def rows(frame, *columns):
    return sorted((tuple(r) for r in frame.select(*(columns or frame.columns)).collect()), key=str)


@pytest.fixture
def small(spark):
    return tables(
        spark,
        users=[(1, "Ann", T0), (2, "ann", None), (3, "x" * 256, T0), (3, None, T0)],
        photos=[(10, "U", 1, T0), (11, "u", 1, T0), (12, "u", 2, None), (13, "v", 99, T0)],
        likes=[(1, 10, T0), (1, 10, T0), (2, 10, T0), (2, 77, None)],
        comments=[(1, "Hi", 1, 10, T0), (2, "hi", 1, 10, T0), (3, "hi", 2, 10, T0), (4, "no", 1, 12, T0)],
        follows=[(1, 2, T0), (3, 2, T0), (2, 1, T0), (1, 2, T0), (2, 3, T0), (1, 3, T0)],
        tags=[(1, "sun", T0), (2, "Sun", T0), (3, "sea", T0)],
        photo_tags=[(10, 1), (10, 1), (10, 3), (11, 3), (12, 3)],
    )


def test_duplicates_ignore_case(small):
    assert rows(quality.duplicate_comments(small.comments), "user_id", "photo_id", "n") == [(1, 10, 2)]
    assert rows(quality.duplicate_photos(small.photos), "user_id", "n") == [(1, 2)]
    assert rows(quality.duplicate_usernames(small.users), "n") == [(2,)]


def test_missing_times_and_nulls_are_listed(small):
    assert rows(quality.null_timestamp_rows(small), "table_name", "id1", "id2") == [("likes", 2, 77), ("photos", 12, None), ("users", 2, None)]
    profile = quality.column_profile(small).where("null_count > 0")
    assert rows(profile, "table_name", "null_count") == [("likes", 1), ("photos", 1), ("users", 1), ("users", 1)]


def test_broken_keys_references_and_columns_are_counted(small):
    assert rows(quality.key_violations(small).where("duplicate_keys > 0")) == [
        ("follows", "follower_id,followee_id", 1),
        ("likes", "user_id,photo_id", 1),
        ("photo_tags", "photo_id,tag_id", 1),
        ("tags", "tag_name", 1),
        ("users", "id", 1),
    ]
    assert rows(quality.orphan_rows(small)) == [("likes", "photo_id", 77, 1), ("photos", "user_id", 99, 1)]
    assert rows(quality.column_violations(small)) == [("users", "username", "null", 1), ("users", "username", "too_long", 1)]


def test_plain_counts(small):
    users = small.users.where("id < 3")
    assert rows(content.platform_totals(users, small.photos, small.likes, small.comments)) == [(2, 4, 3, 4)]
    assert [tuple(r)[-1] for r in content.most_commented_posts(small.comments).collect()] == [3, 1]
    assert rows(activity.users_without_posts(small.users, small.photos), "user_id") == [(3,), (3,)]
    assert rows(graph.max_follower_users(small.follows)) == [(2, 2), (3, 2)]
    used = [tuple(r) for r in content.hashtag_usage(small.tags, small.photo_tags).collect()]
    assert [r for r in used if 0 not in r] == [("sea", 3), ("sun", 1)]


def test_tags_on_own_posts_and_affinity(small):
    users = small.users.where("id < 3")
    summary = activity.user_activity_summary(users, small.photos, small.likes, small.comments)
    assert rows(activity.user_totals_with_tags(summary, small.photos, small.photo_tags), "user_id", "tags_count") == [(1, 3), (2, 1)]
    given = marketing.user_tag_affinity(small.likes, small.comments, small.photo_tags, small.tags)
    assert given.count() == 4  # account 1: sun and sea, account 2: sun and sea


def test_top_accounts_share_ranks(spark):
    t = tables(
        spark,
        users=[(i, f"u{i}", T0) for i in (1, 2, 3)],
        photos=[(10 * i, "u", i, T0) for i in (1, 2, 3)],
        likes=[(1, 10, T0), (1, 20, T0), (1, 30, T0), (2, 30, T0)],
    )
    summary = activity.user_activity_summary(t.users, t.photos, t.likes, t.comments)
    assert [(r.user_id, r.rnk) for r in activity.top_engagement_user(summary, 3).collect()] == [(3, 1), (1, 2), (2, 2)]


def test_year_months_are_kept_apart(spark):
    t = tables(spark, users=[(1, "a", T0)], photos=[(5, "u", 1, T0), (6, "u", 1, T0.replace(year=2021))])
    found = engagement.year_month_engagement(t.users, t.photos, t.likes, t.comments)
    assert found.where("total_posts = 1").count() == 2


def test_chunk_ranges_reach_the_file_scan(spark, scratch, capfd):
    spark.range(1000).write.parquet(f"{scratch}/ids")
    spark.read.parquet(f"{scratch}/ids").where(batch.chunk_filter("id", 100, 200)).explain("formatted")
    printed = capfd.readouterr().out
    assert "GreaterThanOrEqual(id,100)" in printed and "LessThan(id,200)" in printed


def test_later_commits_win_whatever_the_clock_says(spark, scratch):
    ResultStore(spark, scratch).write("x", spark.range(1))
    ResultStore(spark, scratch).write("x", spark.range(2))
    assert ResultStore(spark, scratch).read("x").count() == 2


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(Session())


def test_replayed_likes_count_once_per_post(small):
    assert content.likers_per_post(small.likes).where(F.col("photo_id") == 10).first()["total_likes"] == 2
