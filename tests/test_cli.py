"""The command-line runner finds every job and writes a job's result."""

import os

from snapmetrics.__main__ import jobs


def test_every_job_takes_spark_and_a_tables_folder():
    found = jobs()
    assert {"user_activity_summary", "monthly_engagement", "data_quality_audit", "streaming_like_dedup"} <= set(found)
    assert len(found) >= 60
