"""Weekly commit analyses on small series, and where their plans turn lists into rows."""

import datetime

import pytest

from devpulse import jobs
from devpulse.plans import commits
from devpulse.sources import parse
from devpulse.sources.landing import LANDING_SCHEMA

WEEK = 7 * 86400
SUNDAY = 1_704_585_600  # 2024-01-07


def day(n):
    return datetime.date(2024, 1, 7) + datetime.timedelta(weeks=n)


@pytest.fixture()
def series(spark):
    # Made up for the test: an older series, then one with a repeated, an undated and an impossible week, out of order, sent twice.
    def week(n, total, days="[0,1,2]"):
        return f'{{"week": {SUNDAY + n * WEEK}, "total": {total}, "days": {days}}}'

    at = [datetime.datetime(2024, 6, d) for d in (1, 2)]
    latest = "[" + ",".join([week(5, 50), week(0, 1), week(1, 2), week(0, 4, "[3]"), week(2, "null", "null"), week(3, 9),
                             '{"total": 7}', '{"week": 999999999999999, "total": 8}', "5"]) + "]"
    rows = [(1, at[0].date(), "o/a", 0, 200, at[0], at[0], "[" + week(9, 99) + "]"),
            (2, at[1].date(), "o/a", 0, 200, at[1], at[1], latest), (2, at[1].date(), "o/a", 0, 200, at[1], at[1], latest),
            (3, at[1].date(), "o/b", 1, 200, at[1], at[1], "{}"), (4, at[1].date(), "o/c", 2, 200, at[1], at[1], "[" + week(0, 3) + "]")]
    return parse.parse_commit_weeks(spark.createDataFrame(rows, LANDING_SCHEMA), dedup=False)


def test_weeks_of_the_latest_series_add_up(series):
    lists = commits.latest_weekly_lists(series, ["week_starts", "commits", "active_days"])
    got = {(r.repository, r.week_start): (r.commits, r.active_days) for r in commits.weekly_rows(lists).collect()}
    assert got == {("o/a", day(5)): (50, 2), ("o/a", day(0)): (5, 3), ("o/a", day(1)): (2, 2), ("o/a", day(2)): (0, 0),
                   ("o/a", day(3)): (9, 2), ("o/a", None): (8, 0), ("o/c", day(0)): (3, 2)}


def test_rolling_mean_takes_the_row_and_three_before(series):
    rows = commits.repo_commit_rolling_avg(commits.latest_weekly_lists(series)).where("repository = 'o/a'").collect()
    assert {r.week_start: r.rolling_avg for r in rows} == {
        None: 8.0, day(0): 6.5, day(1): 5.0, day(2): 3.75, day(3): 4.0, day(5): 15.25}


def test_language_weeks_count_each_repository_once(spark, series):
    snapshot = spark.createDataFrame([("o/a", " Go"), ("o/c", "go"), ("o/d", None)], "repository string, language string")
    rows = commits.language_weekly_commits(commits.latest_weekly_lists(series), snapshot).where("week_start = '2024-01-07'").collect()
    assert [tuple(r) for r in rows] == [("go", day(0), 2, 8)]


def steps_after_weeks_become_rows(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan[:plan.rindex("Generate explode")]


@pytest.mark.parametrize("job", [jobs.repo_weekly_commits, jobs.repo_commit_rolling_avg])
def test_rows_per_week_are_never_sorted_or_grouped(spark, sf_dir, job):
    steps = steps_after_weeks_become_rows(job(spark, sf_dir))
    assert not [s for s in ("Sort", "Aggregate", "Exchange", "Window") if s in steps]


def test_repositories_find_their_language_before_weeks_become_rows(spark, sf_dir):
    assert "Join" not in steps_after_weeks_become_rows(jobs.language_weekly_commits(spark, sf_dir))
