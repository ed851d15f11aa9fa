"""Every searched repository is either in its run's batch or among the rejects; late responses replace only their runs."""

import datetime

import pytest
from pyspark.sql import functions as F

from devpulse import jobs
from devpulse.plans import activity, loads
from devpulse.sources.run_table import RunTable


def files(table):
    return {run: {r[0] for r in table.spark.read.parquet(path).select(F.input_file_name()).distinct().collect()}
            for run, path in table.folders().items()}


def test_batch_and_rejects_share_out_the_searched_repositories(spark, sf_dir):
    hits, details, commits = jobs._activity_landings(spark, sf_dir)
    outcomes = activity.activity_outcomes(hits, details, commits)
    kept = {(r.run_date, r.repository) for r in activity.outcome_batches(outcomes).collect()}
    left = {(r.run_date, r.request_key) for r in activity.outcome_rejects(outcomes).collect()}
    assert kept and left and not kept & left
    assert kept | left == {(r.run_date, r.repository) for r in outcomes.collect()}


def test_loads_write_what_they_leave_out(spark, sf_dir, scratch_dir):
    wh = loads.Warehouse(spark, scratch_dir)
    rejects = jobs.load_rejects(spark, sf_dir)
    for name in (loads.POPULAR_REPOS, loads.REPO_ANALYSIS, loads.POPULAR_REPOS):
        loads.record_rejects(wh, name, rejects)
    assert sorted(map(str, wh.read(loads.REJECTS).collect())) == sorted(map(str, rejects.collect()))


def test_merging_a_landing_day_replaces_only_its_runs(spark, sf_dir, scratch_dir):
    landings = jobs._activity_landings(spark, sf_dir, with_landed_at=True)
    table = RunTable(spark, f"{scratch_dir}/activity", loads.ACTIVITY_BATCH_SCHEMA)
    report = {}
    for r in jobs.late_run_merge(spark, sf_dir).collect():
        report.setdefault(r.landed_on, set()).add(r.run_date)
    before = {}
    for day in sorted(report)[-4:] + [datetime.date(2030, 1, 1)]:
        landed = activity.activity_versions(*[df.where(F.to_date("landed_at") <= F.lit(day)) for df in landings])
        replaced = set(activity.merge_landed_runs(table, landed))
        after = files(table)
        if before:
            assert replaced == report.get(day, set())
            assert all(after[run] == before[run] for run in before if run not in replaced)
        assert activity.merge_landed_runs(table, landed) == []
        before = after
    batch = activity.activity_batches(*landings)
    assert sorted(map(str, table.read().select(batch.columns).collect())) == sorted(map(str, batch.collect()))


def test_a_run_can_lose_all_its_rows(spark, scratch_dir):
    rows = spark.createDataFrame([(datetime.date(2025, 1, d), d) for d in (1, 1, 8)], "run_date date, v int")
    table = RunTable(spark, f"{scratch_dir}/t", rows.schema)
    assert table.read().count() == 0
    table.replace_runs(rows, [datetime.date(2025, 1, 1), datetime.date(2025, 1, 8)])
    assert table.differing_runs(rows.where("v = 1")) == [datetime.date(2025, 1, 8)]
    table.replace_runs(rows.limit(0), [datetime.date(2025, 1, 1)])
    assert [tuple(r) for r in table.read().collect()] == [(datetime.date(2025, 1, 8), 8)]


@pytest.mark.parametrize("query, expected", [
    ("SELECT count(*) AS n FROM repo_analysis a JOIN popular_repos p ON p.name = a.repository;", None),
    ("WITH x AS (SELECT max(id) AS top FROM github_stack_correlation) SELECT top > 0 AS filled FROM x", [(True,)]),
])
def test_any_query_runs_over_the_stored_tables(spark, sf_dir, query, expected):
    spark.range(3).createOrReplaceTempView("repo_analysis")
    rows = [tuple(r) for r in jobs.stored_tables_sql(spark, sf_dir, query).collect()]
    joined = spark.read.parquet(f"{sf_dir}/repo_analysis_state.parquet").join(
        spark.read.parquet(f"{sf_dir}/popular_repos_state.parquet"), F.col("name") == F.col("repository")).count()
    assert rows == (expected or [(joined,)])
    assert spark.table("repo_analysis").count() == 3
    spark.catalog.dropTempView("repo_analysis")
