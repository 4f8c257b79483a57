"""Hand-made inputs for every threshold and semantic trap of the reports."""

import datetime as dt

from pyspark.sql import functions as F

from snapmetrics.functions import labels
from snapmetrics.functions.numeric import round_ratio
from snapmetrics.functions.ranking import with_rank
from snapmetrics.operators import activity, content, engagement, graph, marketing, quality
from tests.builders import T0, tables, users


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_activity_type_rules_fall_through(spark):
    cases = [(1, 5, 150, 0), (2, 5, 0, 140), (3, 5, 149, 139), (4, 4, 999, 999), (5, 0, 0, 0)]
    df = spark.createDataFrame(cases, "user_id long, count_post long, likes_got long, comments_got long")
    got = rows(activity.user_activity_type(df).select("user_id", "user_activity_type"), "user_id")
    assert [label for _, label in got] == [
        "Highly Active User",
        "Highly Active User",
        "Inactive User",
        "Moderately Active User",
        "Inactive User",
    ]


def test_rate_is_zero_without_posts_and_top_user_breaks_ties_by_id(spark):
    df = spark.createDataFrame(
        [(3, 2, 3, 1), (1, 4, 6, 2), (2, 0, 0, 0)], "user_id long, count_post long, likes_got long, comments_got long"
    )
    rates = dict(rows(activity.engagement_rate_per_post(df).select("user_id", "engagement_rate_per_post")))
    assert rates == {1: 2.0, 2: 0.0, 3: 2.0}
    top = rows(activity.top_engagement_user(df))
    assert top == [(1, 4, 6, 2, 2.0, 1)]


def test_half_up_rounding_is_exact(spark):
    df = spark.createDataFrame([(201, 200), (2, 3), (1, 0), (5, 8)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [1.01, 0.67, 0.0, 0.63]


def test_rank_and_dense_rank_from_score_counts(spark):
    df = spark.createDataFrame([(1, 9), (2, 9), (3, 7), (4, 0)], "user_id long, score long")
    assert rows(with_rank(df, "score").select("user_id", "rank"), "user_id") == [(1, 1), (2, 1), (3, 3), (4, 4)]
    dense = with_rank(df, "score", dense=True).select("user_id", "rank")
    assert rows(dense, "user_id") == [(1, 1), (2, 1), (3, 2), (4, 3)]


def test_rank_partitions_keep_null_apart(spark):
    df = spark.createDataFrame([(1, None, 5), (2, None, 5), (3, 1, 5), (4, 1, 6)], "user_id long, m long, score long")
    got = rows(with_rank(df, "score", partition_by=["m"]).select("user_id", "rank"), "user_id")
    assert got == [(1, 1), (2, 1), (3, 2), (4, 1)]


def test_months_merge_across_years(spark):
    t = tables(
        spark,
        users=users(1),
        photos=[(1, "u", 1, dt.datetime(2020, 1, 5)), (2, "v", 1, dt.datetime(2021, 1, 7))],
    )
    got = rows(engagement.monthly_engagement(t.users, t.photos, t.likes, t.comments))
    assert got == [(1, 1, 2, 0, 0, 0, 0, 10.0, 1)]


def test_received_engagement_is_dated_by_the_like(spark):
    t = tables(
        spark,
        users=users(1),
        photos=[(1, "u", 1, dt.datetime(2020, 1, 5))],
        likes=[(1, 1, dt.datetime(2020, 2, 1))],
    )
    got = {r.month: r.total_engagement for r in engagement.monthly_engagement(t.users, t.photos, t.likes, t.comments).collect()}
    assert got == {1: 5.0, 2: 1.5}


def test_like_without_time_counts_in_summary_but_not_in_lifetime(spark):
    t = tables(spark, users=users(2), photos=[(1, "u", 1, T0)], likes=[(2, 1, None)])
    summary = rows(activity.user_activity_summary(t.users, t.photos, t.likes, t.comments), "user_id")
    assert summary == [(1, 1, 1, 0), (2, 0, 0, 0)]
    lifetime = {r.user_id: r.likes_got for r in engagement.lifetime_engagement(t.users, t.photos, t.likes, t.comments).collect()}
    assert lifetime == {1: 0, 2: 0}
    monthly = engagement.monthly_engagement(t.users, t.photos, t.likes, t.comments)
    null_rows = monthly.where(F.col("month").isNull()).collect()
    assert len(null_rows) == 2 and all(r.total_engagement == 0 and r.engagement_rank == 1 for r in null_rows)


def test_no_events_give_no_engagement_rows(spark):
    t = tables(spark, users=users(3))
    assert engagement.monthly_engagement(t.users, t.photos, t.likes, t.comments).count() == 0
    assert engagement.lifetime_engagement(t.users, t.photos, t.likes, t.comments).count() == 0


def test_replayed_like_counts_once_with_its_earliest_time(spark):
    early, late = dt.datetime(2020, 3, 1), dt.datetime(2020, 5, 1)
    t = tables(spark, users=users(2), photos=[(1, "u", 1, T0)], likes=[(2, 1, late), (2, 1, None), (2, 1, early)])
    monthly = engagement.monthly_engagement(t.users, t.photos, t.likes, t.comments)
    given = {(r.user_id, r.month): r.likes_given for r in monthly.collect() if r.likes_given}
    assert given == {(2, 3): 1}
    assert rows(content.most_liked_posts(t.likes)) == [(1, 1)]


def test_category_bands(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 349.5), (3, 350.0), (4, 700.0), (5, 700.5)], "user_id long, total_engagement double")
    got = [r.user_category for r in engagement.engagement_category(df).orderBy("user_id").collect()]
    assert got == ["Inactive User", "Low Activity User", "Moderately Active User", "Moderately Active User", "Highly Active User"]


def _tag_fixture(spark):
    likes = [(10 + i, 1, T0) for i in range(4)] + [(20 + i, 2, T0) for i in range(2)]
    comments = [(100, "nice", 10, 1, T0), (101, "ok", 11, 1, T0)]
    return tables(
        spark,
        users=users(1),
        photos=[(1, "a", 1, T0), (2, "b", 1, T0), (3, "c", 1, T0)],
        tags=[(1, "beach", T0)],
        photo_tags=[(1, 1), (2, 1), (3, 1)],
        likes=likes,
        comments=comments,
    )


def test_hashtag_reports_cover_different_posts(spark):
    t = _tag_fixture(spark)
    assert rows(content.hashtag_engagement(t.photo_tags, t.tags, t.likes, t.comments)) == [("beach", 4, 2, 1, 6, 6.0)]
    perf = rows(content.hashtag_content_performance(t.photos, t.photo_tags, t.tags, t.likes, t.comments))
    assert perf == [("beach", 3, 6, 2, 2.0, 0.67)]
    assert rows(content.top_hashtags_by_avg_likes(t.photo_tags, t.tags, t.likes)) == [("beach", 3.0)]
    assert rows(content.hashtag_total_engagement(t.photo_tags, t.tags, t.likes, t.comments)) == [("beach", 6, 2, 8)]


def test_average_tags_counts_untagged_posts(spark):
    t = tables(spark, photos=[(1, "a", 1, T0), (2, "b", 1, T0), (3, "c", 1, T0)], photo_tags=[(1, 1), (1, 2), (1, 2)])
    assert rows(content.avg_tags_per_post(t.photos, t.photo_tags)) == [(0.6667,)]


def test_hour_without_posts_is_absent(spark):
    nine, ten = dt.datetime(2020, 1, 1, 9), dt.datetime(2020, 1, 1, 10)
    t = tables(
        spark,
        photos=[(1, "a", 1, nine)],
        likes=[(2, 1, nine), (3, 1, ten)],
        comments=[(1, "x", 2, 1, nine), (2, "y", 2, 1, ten)],
    )
    assert rows(content.hourly_activity(t.likes, t.comments, t.photos)) == [(9, 1, 1, 1)]


def test_follow_back_needs_a_strictly_later_time(spark):
    nine, ten = dt.datetime(2020, 1, 1, 9), dt.datetime(2020, 1, 1, 10)
    t = tables(
        spark,
        follows=[
            (1, 2, nine), (2, 1, ten),  # followed back an hour later
            (3, 4, nine), (4, 3, nine),  # equal times
            (5, 6, None), (6, 5, ten),  # missing time
            (7, 8, nine),  # one way
            (9, 9, nine),  # self-follow
            (1, 2, None),  # replay without a time
        ],
    )
    assert rows(graph.follow_backs(t.follows)) == [(2, 1, nine, ten)]


def test_degrees_count_distinct_edges_and_keep_ties(spark):
    t = tables(spark, follows=[(1, 3, T0), (1, 3, T0), (2, 3, T0), (1, 4, T0), (2, 4, T0), (3, 3, T0)])
    assert rows(graph.follower_counts(t.follows)) == [(3, 3), (4, 2)]
    assert rows(graph.max_following_users(t.follows), "user_id") == [(1, 2), (2, 2)]


def test_ambassador_example_and_users_without_followers(spark):
    lifetime = spark.createDataFrame(
        [(1, 10, 90, 60), (2, 3, 200, 159), (3, 1, 0, 5), (4, 5, 50, 50)],
        "user_id long, total_posts long, likes_got long, comments_got long",
    )
    followers = spark.createDataFrame([(1, 10), (2, 1), (3, 2)], "user_id long, followers_count long")
    got = {r.user_id: r for r in marketing.brand_ambassadors(lifetime, followers).collect()}
    assert set(got) == {1, 2, 3}
    one = got[1]
    assert (one.engagement_rate, one.influencer_score, one.consistency_score, one.advocacy_score) == (1500.0, 62.0, 100, 80.0)
    assert one.ambassador_tier == "Emerging Influencer"
    assert (got[2].comment_like_ratio, got[2].engagement_quality) == (0.8, "Highly Interactive Audience")
    assert (got[3].comment_like_ratio, got[3].engagement_quality) == (0.0, "Low Interaction Audience")
    assert [got[u].ambassador_rank for u in (2, 1, 3)] == [1, 2, 3]
    scores = marketing.influencer_scores(lifetime, followers)
    assert [r.user_id for r in scores.collect()] == [2, 1, 3]


def test_interest_ties_go_to_the_smaller_tag_name(spark):
    df = spark.createDataFrame(
        [(1, "food", 3, 0, 3), (1, "beach", 2, 1, 3), (2, "Party", 50, 30, 80), (3, "misc", 39, 0, 39), (4, "x", 40, 0, 40)],
        "user_id long, tag_name string, total_likes_on_tag long, total_comments_on_tag long, engagement_score long",
    )
    got = {r.user_id: (r.dominant_interest, r.user_segment, r.audience_type) for r in marketing.interest_segments(df).collect()}
    assert got == {
        1: ("beach", "Low Engaged Users", "Travel Enthusiasts"),
        2: ("Party", "Highly Engaged Users", "Entertainment Audience"),
        3: ("misc", "Low Engaged Users", "General Users"),
        4: ("x", "Moderately Engaged Users", "General Users"),
    }


def test_users_never_liked_ignores_null_likers(spark):
    t = tables(spark, users=users(3), likes=[(1, 5, T0), (None, 5, T0)])
    assert rows(activity.users_never_liked(t.users, t.likes), "id") == [(2, "user_2"), (3, "user_3")]


def test_audience_lookup_ignores_case(spark):
    df = spark.createDataFrame([("FOOD",), ("Sunset",), ("hair",), ("other",)], "t string")
    got = [r[0] for r in df.select(labels.audience_type(F.col("t"))).collect()]
    assert got == ["Food Lovers", "Travel Enthusiasts", "Fashion Audience", "General Users"]


def test_lifetime_from_monthly_keeps_accounts_with_only_untimed_events(spark):
    t = tables(spark, users=users(2), photos=[(1, "u", 1, None)], likes=[(2, 1, None)])
    monthly = engagement.monthly_engagement(t.users, t.photos, t.likes, t.comments)
    derived = rows(engagement.lifetime_from_monthly(monthly), "user_id")
    direct = rows(engagement.lifetime_engagement(t.users, t.photos, t.likes, t.comments), "user_id")
    assert derived == direct == [(1, 0, 0, 0, 0, 0, 0.0, 1), (2, 0, 0, 0, 0, 0, 0.0, 1)]


def test_follower_growth_counts_each_edge_once_in_its_first_month(spark):
    jan, feb, mar = dt.datetime(2020, 1, 5), dt.datetime(2020, 2, 5), dt.datetime(2021, 3, 5)
    t = tables(
        spark,
        follows=[
            (1, 9, feb), (1, 9, jan), (1, 9, None),  # replays: counted once, in January
            (2, 9, feb),
            (3, 9, mar), (4, 9, mar),
            (5, 9, None),  # never timed: left out
            (1, 8, feb),
        ],
    )
    got = rows(graph.follower_growth_by_month(t.follows), "user_id", "year_month")
    assert got == [(8, "2020-02", 1, 1), (9, "2020-01", 1, 1), (9, "2020-02", 1, 2), (9, "2021-03", 2, 4)]


def test_hashtag_trend_dates_each_event_by_its_own_time(spark):
    jan, feb = dt.datetime(2020, 1, 5), dt.datetime(2020, 2, 5)
    t = tables(
        spark,
        photos=[(1, "a", 1, jan), (2, "b", 1, feb), (3, "c", 1, None)],
        tags=[(1, "beach", T0), (2, "sunset", T0)],
        photo_tags=[(1, 1), (1, 1), (2, 1), (3, 1), (1, 2), (4, 2)],
        likes=[(5, 1, feb), (5, 1, jan), (6, 1, None), (7, 3, feb), (8, 2, feb)],
        comments=[(1, "x", 5, 1, feb), (2, "y", 6, 4, jan), (3, "z", 6, 2, None)],
    )
    got = rows(content.hashtag_trend_by_month(t.photos, t.photo_tags, t.tags, t.likes, t.comments), "tag_name", "year_month")
    assert got == [
        ("beach", "2020-01", 1, 1, 0, 1),
        ("beach", "2020-02", 1, 2, 1, 3),
        ("sunset", "2020-01", 1, 1, 1, 2),
        ("sunset", "2020-02", 0, 0, 1, 1),
    ]


def test_cohort_retention_counts_accounts_once_per_month_after_sign_up(spark):
    dec, jan, feb = dt.datetime(2019, 12, 20), dt.datetime(2020, 1, 5), dt.datetime(2020, 2, 5)
    t = tables(
        spark,
        users=[(1, "a", dec), (2, "b", dec), (3, "c", dec), (4, "d", jan), (5, "e", None)],
        photos=[(1, "p", 1, dec), (2, "q", 1, jan), (3, "r", 4, dec)],  # user 4 posted before signing up
        likes=[(1, 3, jan), (2, 1, feb), (2, 1, jan), (5, 1, jan)],  # user 2's replay keeps its January time
        comments=[(1, "x", 3, 2, None), (2, "y", 4, 1, feb)],
    )
    got = rows(activity.signup_cohort_retention(t.users, t.photos, t.likes, t.comments), "cohort_month", "activity_month")
    assert got == [
        ("2019-12", "2019-12", 0, 3, 1, 0.3333),
        ("2019-12", "2020-01", 1, 3, 2, 0.6667),
        ("2020-01", "2020-02", 1, 1, 1, 1.0),
    ]


def test_comment_quality_counts_empty_and_repeated_texts(spark):
    t = tables(
        spark,
        comments=[
            (1, "Nice", 1, 1, T0),
            (2, "nice", 1, 2, T0),  # the same text in other letter case, on another post
            (3, "   ", 1, 1, T0),  # only spaces
            (4, "", 1, 3, T0),
            (5, "NICE", 1, 1, T0),
            (6, "ok", 2, 1, T0),
            (7, "hello", None, 1, T0),  # no author: left out
        ],
    )
    got = rows(quality.comment_text_quality(t.comments), "user_id")
    assert got == [(1, 5, 2, 2, 3.0, 4), (2, 1, 0, 0, 2.0, 2)]


def test_binned_ranks_equal_window_ranks_over_wide_scores(spark):
    import random

    from pyspark.sql import Window

    rng = random.Random(7)
    data = []
    for i in range(3000):
        group = rng.choice(["a", "b", None])
        score = rng.choice([rng.randint(-50, 50), rng.randint(0, 10**9), 0, 12345])
        data.append((i, group, score))
    df = spark.createDataFrame(data, "user_id long, g string, score long")
    w = Window.partitionBy("g").orderBy(F.col("score").desc())
    expected = rows(df.select("user_id", F.rank().over(w), F.dense_rank().over(w)), "user_id")
    got_rank = with_rank(df, "score", partition_by=["g"]).select("user_id", "rank")
    got_dense = with_rank(df, "score", partition_by=["g"], dense=True).select("user_id", F.col("rank").alias("dense"))
    got = rows(got_rank.join(got_dense, "user_id"), "user_id")
    assert got == expected


def test_engagement_reciprocity_counts_connections_in_either_direction(spark):
    t = tables(
        spark,
        photos=[(1, "a", 9, T0), (1, "a", 9, T0), (2, "b", 8, T0), (3, "c", None, T0)],
        likes=[
            (1, 1, T0), (1, 1, None),  # replay of one like: counted once
            (2, 1, T0),
            (3, 1, T0),
            (9, 1, T0),  # own post: left out
            (4, 2, T0),
            (5, 3, T0),  # post without owner: credits nobody
            (6, 7, T0),  # post missing from the photo table
            (None, 1, T0),
        ],
        comments=[(1, "x", 2, 1, T0), (2, "y", 2, 1, T0), (3, "z", 4, 1, T0), (4, "w", 1, 2, None)],
        follows=[
            (1, 9, T0),  # 1 follows the owner
            (9, 2, T0), (9, 2, None),  # the owner follows 2, replayed
            (4, 8, T0), (8, 4, T0),  # mutual
            (3, 3, T0),  # self-follow: no connection
        ],
    )
    got = rows(graph.engagement_reciprocity(t.photos, t.likes, t.comments, t.follows), "user_id")
    # Account 8: like from 4 (connected), comment from 1 (not connected).
    # Account 9: likes from 1, 2 (connected) and 3; comments from 2, 2 (connected) and 4.
    assert got == [(8, 1, 1, 1, 0, 0.5), (9, 3, 3, 2, 2, 4 / 6)]


def test_dormant_accounts_count_months_back_from_the_newest_event(spark):
    newest = dt.datetime(2020, 8, 31, 12, 0)
    cutoff = dt.datetime(2020, 2, 29, 12, 0)  # six calendar months back, clamped to the month's end
    t = tables(
        spark,
        users=users(5) + [(2, "another_2", T0), (None, "no_id", T0)],
        photos=[(1, "a", 1, newest - dt.timedelta(days=3)), (2, "b", 3, cutoff)],
        likes=[
            (2, 1, cutoff - dt.timedelta(minutes=1)),
            (2, 1, None),
            (5, 1, None),  # untimed: cannot date activity
            (None, 1, newest),  # an unknown account still sets the newest event
        ],
        comments=[(1, "x", 3, 1, cutoff - dt.timedelta(days=30))],
    )
    got = rows(activity.dormant_accounts(t.users, t.photos, t.likes, t.comments, months=6), "user_id")
    assert got == [
        (2, "another_2", cutoff - dt.timedelta(minutes=1)),
        (4, "user_4", None),
        (5, "user_5", None),
    ]


def test_weekday_activity_numbers_days_from_monday_and_zero_fills(spark):
    monday, saturday, sunday = dt.datetime(2020, 1, 6, 23, 59), dt.datetime(2020, 1, 11), dt.datetime(2020, 1, 12)
    t = tables(
        spark,
        photos=[(1, "a", 1, monday), (2, "b", 1, None)],
        likes=[(5, 1, sunday), (5, 1, monday), (6, 1, sunday), (7, 2, None)],  # the replay counts on Monday
        comments=[(1, "x", 5, 1, saturday), (2, "y", 6, 1, saturday)],
    )
    got = rows(content.weekday_activity(t.likes, t.comments, t.photos))
    assert got == [(1, "Monday", 1, 0, 1), (6, "Saturday", 0, 2, 0), (7, "Sunday", 1, 0, 0)]
