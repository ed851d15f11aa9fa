"""Results do not depend on the shuffle partitioning or on the session time zone."""

import os

import pytest

from devpulse import jobs

JOBS = ["latest_question_snapshot", "repo_activity_batch", "language_correlation_by_tag", "landing_delay_stats",
        "question_view_growth", "repo_weekly_commits", "newest_questions_per_tag", "stream_tag_daily_counts"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_same_rows_for_other_partitioning_and_time_zone(spark, data_root, folder, name):
    sf_dir = os.path.join(data_root, folder)
    baseline = sorted(getattr(jobs, name)(spark, sf_dir).collect(), key=repr)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other = sorted(getattr(jobs, name)(spark, sf_dir).collect(), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert other == baseline
