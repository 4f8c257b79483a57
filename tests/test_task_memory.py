"""Settings and plans that keep the memory of a task small on large tables."""

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from urllib.parse import urlparse
from urllib.request import url2pathname

from pyspark.sql import functions as F

from snapmetrics.operators import quality
from snapmetrics.operators.facts import distinct_follows, distinct_likes, join_posts
from snapmetrics.session import checkpoint
from snapmetrics.sources.tables import load_tables
from tests.builders import T0, tables, users

SHUFFLED = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_loading_tables_bounds_task_sizes_that_the_session_leaves_open(spark, scratch):
    fresh, tuned = spark.newSession(), spark.newSession()
    tuned.conf.set(SHUFFLED, "3m")
    for session in (fresh, tuned):
        load_tables(session, scratch)
    assert fresh.conf.get(SHUFFLED) == "8m"
    assert fresh.conf.get("spark.sql.files.maxPartitionBytes") == "16m"
    assert tuned.conf.get(SHUFFLED) == "3m"


def test_large_shuffles_are_split_however_few_partitions_the_session_has(spark, scratch):
    few, many, tuned = (spark.newSession() for _ in range(3))
    few.conf.set("spark.sql.shuffle.partitions", "2")
    many.conf.set("spark.sql.shuffle.partitions", "5000")
    tuned.conf.set(FIRST_PARTITIONS, "7")
    for session in (few, many, tuned):
        load_tables(session, scratch)
    few.conf.set(SHUFFLED, "64k")
    few.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
    assert few.range(200_000).repartition("id").rdd.getNumPartitions() > 2
    assert many.conf.get(FIRST_PARTITIONS, None) in (None, "5000")
    assert tuned.conf.get(FIRST_PARTITIONS) == "7"


def test_repeated_edges_are_grouped_after_the_shuffle_only(spark):
    likes = spark.createDataFrame([(1, 2, None), (1, 2, None)], "user_id long, photo_id long, created_at timestamp_ntz")
    follows = likes.withColumnsRenamed({"user_id": "follower_id", "photo_id": "followee_id"})
    for distinct in (distinct_likes(likes), distinct_follows(follows)):
        assert distinct.count() == 1
        with redirect_stdout(StringIO()) as plan:
            distinct.explain()
        assert "Aggregate" not in plan.getvalue().split("Exchange", 1)[1]


def test_audited_keys_and_texts_are_grouped_after_the_shuffle_only(spark):
    t = tables(spark, users=users(3), comments=[(1, "Nice", 1, 1, T0), (2, "nice", 1, 1, T0)])
    for found in (quality.duplicate_comments(t.comments), quality.key_violations(t)):
        with redirect_stdout(StringIO()) as plan:
            found.explain()
        for shuffled in plan.getvalue().split("REPARTITION_BY_COL")[1:]:
            assert "Aggregate" not in shuffled.splitlines()[1]
        assert "REPARTITION_BY_COL" in plan.getvalue()
    assert [tuple(r) for r in quality.duplicate_comments(t.comments).collect()] == [(1, 1, "Nice", 2)]


def test_events_of_a_busy_post_are_joined_in_several_pieces(spark):
    events = spark.range(20_000).select(F.col("id").alias("user_id"), F.when(F.col("id") % 4 > 0, 7).otherwise(F.col("id")).alias("photo_id"))
    posts = spark.createDataFrame([(7, "a"), (7, "b"), (8, "a")], "photo_id long, tag string")
    for how in ("inner", "left"):
        dealt = join_posts(events, posts, how, per_piece=1_000)
        assert sorted(dealt.collect(), key=str) == sorted(events.join(posts, "photo_id", how).collect(), key=str)
        with redirect_stdout(StringIO()) as plan:
            dealt.explain()
        assert "_piece" in plan.getvalue()


def test_checkpoints_take_little_more_space_than_their_values(spark):
    rows = spark.range(100_000).select("id", F.lit(1).cast("long").alias("a"), F.lit(None).cast("long").alias("b"))
    kept = checkpoint(rows)
    assert kept.exceptAll(rows).count() == rows.exceptAll(kept).count() == 0
    files = [Path(url2pathname(urlparse(file).path)) for file in kept.inputFiles()]
    assert 0 < sum(file.stat().st_size for file in files) < 1_000_000
