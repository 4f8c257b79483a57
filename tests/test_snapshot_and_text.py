"""Stored copies of the tables: consistent snapshots and lossless text exports. All rows are made up for the tests."""

import datetime as dt
from pathlib import Path

import pytest

from snapmetrics.operators import interactions, quality
from snapmetrics.plans import pipeline
from snapmetrics.schema import ALL_TABLES, SOCIAL_TABLES
from snapmetrics.sources import snapshot, text_files
from snapmetrics.sources.store import ResultStore
from snapmetrics.sources.tables import SocialTables, load_tables
from tests.builders import T0, frame, tables, users

TEXTS = ["", " ", None, "missing", "NULL", "\\N", '"', '""', 'a "b" c', "a,b", "\\", 'x\\"y', "tab\there", "two\nlines", "win\r\nlines", " padded ", "ünï ☃ 😀", "'", "#no comment", '\n"', "{}", "null"]


def test_a_missing_account_takes_its_posts_and_all_that_hangs_on_them(spark, scratch):
    t = tables(
        spark,
        users=users(2),
        photos=[(1, "a", 1, T0), (2, "b", 9, T0), (3, "c", None, T0)],
        likes=[(1, 1, T0), (1, 1, T0), (1, 2, T0), (8, 1, T0), (8, 2, None), (None, 3, T0)],
        comments=[(1, "x", 2, 2, T0), (2, "y", 2, 3, T0)],
        follows=[(1, 2, T0), (1, 9, T0)],
        tags=[(5, "food", T0)],
        photo_tags=[(1, 5), (2, 5), (1, 6)],
    )
    store = ResultStore(spark, scratch)
    report = {r.table_name: tuple(r)[1:] for r in snapshot.store_consistent(t, store).collect()}
    assert report == {"users": (2, 2, 0), "photos": (3, 2, 1), "comments": (2, 1, 1), "likes": (6, 3, 3), "follows": (2, 1, 1), "tags": (1, 1, 0), "photo_tags": (3, 1, 2)}
    removed = sorted(tuple(r) for r in store.read("removed_likes").select("table_name", "user_id", "photo_id", "broken_reference").collect())
    assert removed == [("likes", 1, 2, "photo_id"), ("likes", 8, 1, "user_id"), ("likes", 8, 2, "user_id")]


def test_a_snapshot_is_consistent_and_stays_as_it_is(spark, data_root, scratch):
    pipeline.consistent_snapshot(spark, f"{data_root}/odd", scratch)
    store = ResultStore(spark, scratch)
    copy = SocialTables.from_frames(**{name: store.read(name) for name in SOCIAL_TABLES})
    assert quality.orphan_rows(copy).count() == 0
    again = snapshot.store_consistent(copy, ResultStore(spark, f"{scratch}/again")).collect()
    assert all(r.rows_removed == 0 for r in again)


@pytest.mark.parametrize("fmt", text_files.FORMATS)
def test_text_exports_keep_every_value(spark, scratch, fmt):
    times = [None, T0, dt.datetime(1969, 12, 31, 23, 59, 59, 999999), dt.datetime(2024, 2, 29, 0, 0, 0, 1)]
    rows = [(i, text, 7, 2**62, times[i % 4]) for i, text in enumerate(TEXTS)] + [(3, "twice", 1, None, T0)] * 2
    comments = frame(spark, "comments", rows)
    text_files.write_text(comments.repartition(3), f"{scratch}/comments.{fmt}", fmt)
    got = load_tables(spark, scratch, fmt).comments
    assert got.exceptAll(comments).count() == 0 and comments.exceptAll(got).count() == 0
    profile = {r.column_name: tuple(r)[3:] for r in text_files.profile_columns(got, fmt, "comments").collect()}
    assert profile["comment_text"] == (len(rows), 1, len(TEXTS), sum(len(r[1] or "") for r in rows))
    assert profile["photo_id"] == (len(rows), 2, 1, None)


@pytest.mark.parametrize("fmt", text_files.FORMATS)
def test_text_exports_are_compressed(spark, scratch, fmt):
    likes = frame(spark, "likes", [(i, 7, T0) for i in range(5_000)]).coalesce(1)
    text_files.write_text(likes, f"{scratch}/likes.{fmt}", fmt)
    assert sum(f.stat().st_size for f in Path(scratch).rglob("part-*")) < 50_000
    assert load_tables(spark, scratch, fmt).likes.exceptAll(likes).count() == 0


def test_loaded_exports_equal_the_tables_they_were_written_from(spark, data_root, scratch):
    source = load_tables(spark, f"{data_root}/odd")
    for fmt in text_files.FORMATS:
        for name in ALL_TABLES:
            text_files.write_text(source.raw(name), f"{scratch}/{fmt}/{name}.{fmt}", fmt)
    profile = pipeline.load_text_exports(spark, {fmt: f"{scratch}/{fmt}" for fmt in text_files.FORMATS}, f"{scratch}/loaded")
    store = ResultStore(spark, f"{scratch}/loaded")
    for name in ALL_TABLES:
        for fmt in text_files.FORMATS:
            got = store.read(f"{fmt}_{name}")
            assert got.exceptAll(source.table(name)).count() == 0 and got.count() == source.table(name).count()
    nulls = {(r.table_name, r.column_name): r.null_count for r in profile.where("file_format = 'csv'").collect()}
    assert nulls["photos", "created_at"] == source.photos.where("created_at is null").count()


def test_an_empty_export_still_lists_its_columns(spark):
    rows = {r.column_name: tuple(r)[3:] for r in text_files.profile_columns(tables(spark).users, "csv", "users").collect()}
    assert rows == {"id": (0, 0, 0, None), "username": (0, 0, 0, 0), "created_at": (0, 0, 0, None)}


def test_likes_at_the_borders_of_a_share(spark):
    share = dt.datetime(2020, 3, 1, 0, 0)
    day, tick = dt.timedelta(days=1), dt.timedelta(microseconds=1)
    t = tables(
        spark,
        user_interactions=[(1, 1, " SHARE "), (2, 1, "share"), (3, 1, "Shares"), (4, 1, "Share"), (5, None, "Share")],
        interaction_targets=[(1, 7, share), (2, 7, share), (3, 7, share), (4, 8, None), (5, 9, share + tick)],
        likes=[(1, 7, share - day), (2, 7, share - day - tick), (3, 7, share), (4, 7, share + day - tick), (5, 7, share + day), (6, 7, None)],
    )
    got = sorted(map(tuple, interactions.likes_around_shares(t.user_interactions, t.interaction_targets, t.likes).collect()))
    assert got == [(7, 2, 2, 4), (9, 1, 0, 0)]


def test_one_sided_pairs_are_stored_with_their_side(spark, data_root, scratch):
    report = pipeline.reconcile_interaction_log(spark, f"{data_root}/odd", scratch)
    sides = {r.side: r["count"] for r in ResultStore(spark, scratch).read("one_sided").groupBy("side").count().collect()}
    total = report.selectExpr("sum(only_in_log) as log", "sum(only_in_table) as tab").first()
    assert sides == {"log": total.log, "table": total.tab}
