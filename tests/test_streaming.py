"""Streaming jobs survive stops and restarts and accept rows in any order.

The tables are cut into shuffled files that land in two waves; each job runs once
after the first wave, stops, and runs again from its checkpoint after the second.
The final result must equal the batch report over the whole tables.
"""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from snapmetrics.operators import activity, content, engagement
from snapmetrics.sources.tables import load_tables
from snapmetrics.streaming import jobs

TABLES = ("users", "photos", "likes", "comments", "follows")


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def waves(data_root):
    """Each table cut into six shuffled files: three per arrival wave."""
    rng = np.random.default_rng(7)
    cut = {}
    for name in TABLES:
        table = pq.read_table(f"{data_root}/odd/{name}.parquet")
        cut[name] = [table.take(part) for part in np.array_split(rng.permutation(table.num_rows), 6)]
    return cut


def _land(folder, waves, wave):
    for name, parts in waves.items():
        os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
        for i in range(3 * wave, 3 * wave + 3):
            pq.write_table(parts[i], f"{folder}/{name}.parquet/part-{i}.parquet")


def _two_waves(spark, waves, root, job, *args):
    landing = f"{root}/landing"
    _land(landing, waves, 0)
    job(jobs.StreamRun(spark, landing, f"{root}/job", max_files_per_trigger=1), *args)
    _land(landing, waves, 1)
    return job(jobs.StreamRun(spark, landing, f"{root}/job", max_files_per_trigger=2), *args)


def test_like_dedup_and_counts(spark, waves, data_root, scratch):
    t = load_tables(spark, f"{data_root}/odd")
    deduplicated = _two_waves(spark, waves, f"{scratch}/dedup", jobs.like_dedup)
    from snapmetrics.operators.facts import distinct_likes

    assert same_rows(deduplicated, distinct_likes(t.likes))
    counts = _two_waves(spark, waves, f"{scratch}/counts", jobs.post_like_counts)
    assert same_rows(counts, content.most_liked_posts(t.likes))


def test_hourly_and_summary(spark, waves, data_root, scratch):
    t = load_tables(spark, f"{data_root}/odd")
    hourly = _two_waves(spark, waves, f"{scratch}/hourly", jobs.hourly_activity)
    assert same_rows(hourly, content.hourly_activity(t.likes, t.comments, t.photos))
    summary = _two_waves(spark, waves, f"{scratch}/summary", jobs.user_activity_summary, t.users)
    assert same_rows(summary, activity.user_activity_summary(t.users, t.photos, t.likes, t.comments))


def test_monthly_engagement(spark, waves, data_root, scratch):
    t = load_tables(spark, f"{data_root}/odd")
    monthly = _two_waves(spark, waves, f"{scratch}/monthly", jobs.monthly_engagement, t.users)
    assert same_rows(monthly, engagement.monthly_engagement(t.users, t.photos, t.likes, t.comments))


def test_no_rows_before_the_first_file(spark, scratch):
    os.makedirs(f"{scratch}/empty/likes.parquet")
    counts = jobs.post_like_counts(jobs.StreamRun(spark, f"{scratch}/empty", f"{scratch}/empty-job"))
    assert counts.columns == ["photo_id", "total_likes"] and counts.count() == 0
