"""Physical plans stay on the JVM, avoid Cartesian products and prune scanned columns."""

import pytest

from snapmetrics.plans import content, quality


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, data_root):
    plan = plan_text(content.most_liked_posts(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<user_id:bigint,photo_id:bigint>" in plan
    plan = plan_text(quality.comment_text_quality(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<comment_text:string,user_id:bigint>" in plan


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_lifetime_totals_equal_ranked_lifetime_without_rank(spark, data_root, data_set):
    from snapmetrics.operators import engagement as ops
    from snapmetrics.sources.tables import load_tables

    t = load_tables(spark, f"{data_root}/{data_set}")
    ranked = ops.lifetime_engagement(t.users, t.photos, t.likes, t.comments).drop("engagement_rank")
    totals = ops.lifetime_totals(t.users, t.photos, t.likes, t.comments)
    assert ranked.exceptAll(totals).count() == 0 and totals.exceptAll(ranked).count() == 0


def test_results_do_not_depend_on_partitioning(spark, data_root):
    from snapmetrics.operators import engagement as ops
    from snapmetrics.sources.tables import load_tables

    t = load_tables(spark, f"{data_root}/sf0.001")
    a = ops.lifetime_engagement(t.users, t.photos, t.likes, t.comments)
    b = ops.lifetime_engagement(t.users.repartition(3), t.photos.repartition(5), t.likes.repartition(7), t.comments.repartition(2))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_engagement_invariants(spark, data_root):
    from pyspark.sql import functions as F

    from snapmetrics.operators import activity as act
    from snapmetrics.operators import engagement as ops
    from snapmetrics.sources.tables import load_tables

    t = load_tables(spark, f"{data_root}/sf0.01")
    monthly = ops.monthly_engagement(t.users, t.photos, t.likes, t.comments)
    lifetime = ops.lifetime_engagement(t.users, t.photos, t.likes, t.comments)
    summed = monthly.where(F.col("month").isNotNull()).groupBy("user_id").agg(
        *[F.sum(c).alias(c) for c in ("total_posts", "likes_given", "comments_given", "likes_got", "comments_got")]
    )
    cols = ["user_id", "total_posts", "likes_given", "comments_given", "likes_got", "comments_got"]
    assert summed.select(*cols).exceptAll(lifetime.select(*cols)).count() == 0
    summary = act.user_activity_summary(t.users, t.photos, t.likes, t.comments)
    assert summary.count() == lifetime.count() == t.users.count()


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_lifetime_from_monthly_equals_lifetime(spark, data_root, data_set):
    from snapmetrics.operators import engagement as ops
    from snapmetrics.sources.tables import load_tables

    t = load_tables(spark, f"{data_root}/{data_set}")
    direct = ops.lifetime_engagement(t.users, t.photos, t.likes, t.comments)
    derived = ops.lifetime_from_monthly(ops.monthly_engagement(t.users, t.photos, t.likes, t.comments))
    assert direct.exceptAll(derived).count() == 0 and derived.exceptAll(direct).count() == 0
