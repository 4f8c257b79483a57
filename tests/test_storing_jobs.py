"""Stored results: resume after a stop, replacement, idempotence and the load laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapmetrics.plans import pipeline
from snapmetrics.sources import batch, ingest
from snapmetrics.sources.store import ResultStore
from snapmetrics.sources.tables import load_tables
from tests.builders import T0, tables


def test_full_run_resumes_after_a_stop(spark, data_root, scratch):
    path = f"{data_root}/sf0.001"
    with pytest.raises(pipeline.RunStopped):
        pipeline.full_analysis_run(spark, path, f"{scratch}/a", run_id="r1", stop_after=4)
    stopped = ResultStore(spark, f"{scratch}/a").latest(run="r1")
    assert len(stopped) == 4
    resumed = {r.report_name: r.row_count for r in pipeline.full_analysis_run(spark, path, f"{scratch}/a", run_id="r1").collect()}
    straight = {r.report_name: r.row_count for r in pipeline.full_analysis_run(spark, path, f"{scratch}/b", run_id="r1").collect()}
    assert resumed == straight
    assert len(resumed) == 40
    store = ResultStore(spark, f"{scratch}/a")
    assert store.read("brand_ambassadors").count() == resumed["brand_ambassadors"]


def test_chunked_load_resumes_without_losing_or_doubling(spark, data_root, scratch):
    comments = load_tables(spark, f"{data_root}/odd").comments
    with pytest.raises(batch.LoadInterrupted):
        batch.chunked_load(comments, scratch, "id", chunks=5, stop_after=2)
    with pytest.raises(batch.LoadInterrupted):
        batch.chunked_load(comments, scratch, "id", chunks=5, stop_after=1)
    loaded = batch.chunked_load(comments, scratch, "id", chunks=5)
    assert loaded.count() == comments.count()
    assert loaded.select("id").distinct().count() == comments.count()
    assert loaded.exceptAll(comments).count() == 0 and comments.exceptAll(loaded).count() == 0


def test_merge_is_idempotent_and_rejects_existing_keys(spark):
    early, later = dt.datetime(2023, 5, 1), dt.datetime(2024, 3, 1)
    existing = tables(spark, likes=[(1, 1, early), (1, 1, None), (2, 1, early)]).likes
    incoming = tables(spark, likes=[(1, 1, later), (3, 1, later), (3, 1, None), (3, 1, later), (4, 2, None)]).likes
    merged, rejected = batch.merge_keyed_batch(existing, incoming, ["user_id", "photo_id"])
    got = sorted(tuple(r) for r in merged.collect())
    assert got == [(1, 1, early), (2, 1, early), (3, 1, later), (4, 2, None)]
    assert rejected.count() == 3
    again, rejected_again = batch.merge_keyed_batch(merged, incoming, ["user_id", "photo_id"])
    assert sorted(tuple(r) for r in again.collect()) == got
    assert rejected_again.count() == incoming.count()


def test_assign_ids_follow_the_order_without_gaps(spark, data_root):
    users = load_tables(spark, f"{data_root}/odd").users.withColumnRenamed("id", "old_id").repartition(7)
    order = [F.col("username").asc_nulls_last(), F.col("created_at").asc_nulls_last(), F.col("old_id")]
    numbered = batch.assign_ids(users, order)
    n = users.count()
    stats = numbered.agg(F.min("id"), F.max("id"), F.countDistinct("id")).first()
    assert tuple(stats) == (1, n, n)
    ids_in_order = [r.id for r in numbered.orderBy(*order).select("id").collect()]
    assert ids_in_order == list(range(1, n + 1))


def test_stamp_only_fills_an_omitted_column(spark):
    likes = tables(spark, likes=[(1, 1, None), (2, 1, T0)]).likes
    load_time = dt.datetime(2025, 1, 1)
    assert batch.stamp_load_time(likes, load_time) is likes
    stamped = batch.stamp_load_time(likes.drop("created_at"), load_time)
    assert [r.created_at for r in stamped.collect()] == [load_time, load_time]


def test_relabel_is_idempotent(spark):
    df = spark.createDataFrame(
        [(1, 1, "Like"), (2, 1, "LIKE"), (3, 1, " like"), (4, 1, "Likes"), (5, 1, None), (6, 1, "Comment")],
        "id long, user_id long, engagement_type string",
    )
    once = batch.replace_value(df, "engagement_type", "Like", "Heart")
    assert [r.engagement_type for r in once.orderBy("id").collect()] == ["Heart", "Heart", " like", "Likes", None, "Comment"]
    twice = batch.replace_value(once, "engagement_type", "Like", "Heart")
    assert once.exceptAll(twice).count() == 0


def test_ingest_laws(spark, data_root, scratch):
    report = pipeline.ingest_social_tables(spark, f"{data_root}/odd", scratch)
    store = ResultStore(spark, scratch)
    for row in report.collect():
        assert row.rows_loaded + row.rows_quarantined == row.rows_read
        loaded = store.read(row.table_name)
        from snapmetrics.schema import TABLES

        key = list(TABLES[row.table_name].key)
        assert loaded.select(*key).distinct().count() == loaded.count() == row.rows_loaded
        assert store.read(f"quarantine_{row.table_name}").count() == row.rows_quarantined
    assert "created_at" in store.read("photos").columns


def test_tag_names_that_differ_in_case_load_once(spark, scratch):
    tags = [(1, "food", T0), (2, "Food", T0), (3, "beach", T0), (3, "beach", T0), (4, None, T0), (4, "beaches", None)]
    report = {r.table_name: tuple(r)[1:] for r in ingest.ingest_tables(tables(spark, tags=tags), ResultStore(spark, scratch)).collect()}
    assert report["tags"] == (6, 3, 3) and report["users"] == (0, 0, 0)
    store = ResultStore(spark, scratch)
    assert sorted(r.id for r in store.read("tags").collect()) == [1, 3, 4]
    assert sorted((r.id, r.rule) for r in store.read("quarantine_tags").collect()) == [(2, "duplicate_name"), (3, "duplicate_key"), (4, "null:tag_name")]


def test_published_views_are_replaced(spark, data_root, scratch):
    path = f"{data_root}/sf0.001"
    first = {r.view_name: r.row_count for r in pipeline.publish_engagement_views(spark, path, scratch).collect()}
    second = {r.view_name: r.row_count for r in pipeline.publish_engagement_views(spark, path, scratch).collect()}
    assert first == second
    assert spark.table("lifetime_engagement").count() == first["lifetime_engagement"]
    commits = ResultStore(spark, scratch).commits()
    assert sum(1 for c in commits if c["name"] == "monthly_engagement") == 2


def test_audit_summary_matches_its_finding_lists(spark, data_root, scratch):
    summary = pipeline.data_quality_audit(spark, f"{data_root}/odd", scratch)
    store = ResultStore(spark, scratch)
    found = {(r.check_name, r.table_name): r.findings for r in summary.collect()}
    assert found[("duplicate_usernames", "users")] == store.read("duplicate_usernames").count()
    orphans = store.read("orphan_rows").where("table_name = 'likes'").count()
    assert found[("orphan_rows", "likes")] == orphans
    keys = store.read("key_violations").where("table_name = 'tags'").agg(F.sum("duplicate_keys")).first()[0]
    assert found[("key_violations", "tags")] == keys
    assert len(found) == 8 + 6 + 1 + 1 + 1 + 7 + 5 + 7


def test_a_stopped_load_goes_on_when_started_again(spark, data_root):
    path = f"{data_root}/odd"
    with pytest.raises(batch.LoadInterrupted):
        pipeline.resume_interrupted_load(spark, path, stop_after=3)
    with pytest.raises(batch.LoadInterrupted):  # five of eight chunks are left, not eight
        pipeline.resume_interrupted_load(spark, path, stop_after=4)
    comments = load_tables(spark, path).comments
    loaded = pipeline.resume_interrupted_load(spark, path)
    assert loaded.exceptAll(comments).count() == 0 and comments.exceptAll(loaded).count() == 0
    with pytest.raises(batch.LoadInterrupted):  # the next one is a new load
        pipeline.resume_interrupted_load(spark, path, stop_after=7)
