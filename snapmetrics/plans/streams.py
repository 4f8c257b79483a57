"""Jobs that read the event tables as streams and return the maintained result."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from snapmetrics.session import shared_folder
from snapmetrics.sources.tables import load_tables
from snapmetrics.streaming import jobs


def _run(spark: SparkSession, path: str, job: str, output_root: str | None) -> jobs.StreamRun:
    """The job's run below ``output_root``, by default a folder that the same tables always get.

    So a job that is started again goes on from its checkpoint.
    """
    source = hashlib.sha1(path.encode()).hexdigest()[:16]
    root = output_root or f"{shared_folder(spark)}/snapmetrics/streams/{job}/{source}"
    return jobs.StreamRun(spark, path, root)


def streaming_like_dedup(spark: SparkSession, path: str, output_root: str | None = None) -> DataFrame:
    """Deduplicated likes kept from the like stream."""
    return jobs.like_dedup(_run(spark, path, "like_dedup", output_root))


def streaming_post_like_counts(spark: SparkSession, path: str, output_root: str | None = None) -> DataFrame:
    """Running distinct likers per post."""
    return jobs.post_like_counts(_run(spark, path, "post_like_counts", output_root))


def streaming_follower_counts(spark: SparkSession, path: str, output_root: str | None = None) -> DataFrame:
    """Running distinct followers per account."""
    return jobs.follower_counts(_run(spark, path, "follower_counts", output_root))


def streaming_hourly_activity(spark: SparkSession, path: str, output_root: str | None = None) -> DataFrame:
    """Running likes, comments and posts per hour of day."""
    return jobs.hourly_activity(_run(spark, path, "hourly_activity", output_root))


def streaming_user_activity_summary(spark: SparkSession, path: str, output_root: str | None = None) -> DataFrame:
    """Running posts and received engagement per account."""
    run = _run(spark, path, "user_activity_summary", output_root)
    return jobs.user_activity_summary(run, load_tables(spark, path).users)


def streaming_monthly_engagement(spark: SparkSession, path: str, output_root: str | None = None) -> DataFrame:
    """Running monthly engagement scores and ranks."""
    run = _run(spark, path, "monthly_engagement", output_root)
    return jobs.monthly_engagement(run, load_tables(spark, path).users)
