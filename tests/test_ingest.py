"""Analyses over the typed landing tables give what they give over the raw landings."""

from devpulse.config import LANDED_TABLES
from devpulse.operators.latest import pick_row
from devpulse.plans import commits, ingest, snapshots
from devpulse.sources import parse
from devpulse.sources.landing import read_landed
from pyspark.sql import functions as F


def test_typed_tables_feed_the_same_analyses(spark, sf_dir, scratch_dir):
    landings = {t: read_landed(spark, sf_dir, t) for t in LANDED_TABLES}
    typed = ingest.read_typed(spark, ingest.ingest_landings(landings, scratch_dir))

    def same(a, b):
        assert sorted(a.collect()) == sorted(b.select(*a.columns).collect())

    same(snapshots.latest_repo_snapshot(parse.parse_repo_details(landings["repo_detail_responses"])),
         snapshots.latest_repo_snapshot(typed["detail_records"]))
    same(snapshots.latest_question_snapshot(parse.question_hits(landings["question_pages"])),
         snapshots.latest_question_snapshot(typed["question_hits"]))
    same(parse.answer_records(landings["answer_pages"]), parse.latest_answers(typed["answer_hits"]))
    latest = pick_row(typed["commit_weeks"], ["repository"], [F.col("fetched_at"), F.col("response_id")],
                      ["run_date", "status", "weeks"])
    same(commits.repo_weekly_commits(parse.latest_commit_weeks(landings["commit_activity_responses"])),
         commits.repo_weekly_commits(latest))


def test_typed_summary_counts_rows_and_runs(spark, sf_dir):
    from devpulse import jobs
    summary = {r.table_name: (r.rows, r.runs) for r in jobs.typed_landing_tables(spark, sf_dir).collect()}
    hits = parse.repo_search_hits(read_landed(spark, sf_dir, "repo_search_pages"))
    assert summary["search_hits"] == (hits.count(), hits.select("run_date").distinct().count())
    assert set(summary) == set(ingest.TYPED_TABLES)
