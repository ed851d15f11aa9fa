"""Physical plans stay JVM-side, avoid quadratic joins and prune columns at the scan."""

import contextlib
import io

import pytest

from devpulse import jobs

READ_ONLY_JOBS = [
    "repo_search_hits", "repo_detail_records", "commit_activity_series", "question_hits", "answer_records",
    "latest_repo_snapshot", "latest_question_snapshot", "response_status_daily", "landing_delay_stats",
    "duplicate_deliveries", "language_star_leaderboard", "recently_updated_repos", "owner_portfolio",
    "repo_topic_counts", "license_by_language", "repo_language_changes", "repo_star_deltas",
    "trending_repos_by_language", "missing_or_moved_repos", "weekly_repo_growth",
    "approx_star_percentiles_by_language", "approx_distinct_repos_per_language_run", "analysis_staleness",
    "activity_rank_within_language", "repo_weekly_commits", "language_weekly_commits", "repo_commit_rolling_avg",
    "repo_commit_trend", "dormant_popular_repos", "pending_stats_repos", "language_weekly_questions_vs_commits",
    "weekly_commit_forecast", "tagset_question_stats", "tag_cooccurrence_pairs", "tag_daily_new_questions",
    "unanswered_share_by_tag", "accepted_answer_rate_by_tag", "first_answer_latency_by_tag",
    "newest_questions_per_tag", "top_scored_questions_weekly", "title_word_counts", "question_view_growth",
    "approx_distinct_askers_by_tag", "tag_neighbors_jaccard", "language_repo_stats", "language_correlation_by_tag",
    "stars_questions_pearson", "language_activity", "dashboard_question_fanout", "table_quality_report",
    "repo_activity_batch",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_python_udf_or_quadratic_join(spark, sf_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, sf_dir))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert operator not in plan, f"{name} plans {operator}"


def test_scan_reads_only_needed_columns(spark, sf_dir):
    plan = plan_text(jobs.language_activity(spark, sf_dir))
    assert "ReadSchema: struct<language:string,activity_score:decimal(10,2)>" in plan


def test_envelope_filters_reach_the_scan(spark, sf_dir):
    plan = plan_text(jobs.repo_activity_batch(spark, sf_dir))
    assert "EqualTo(request_key,pushed:>2024-12-01 stars:>1000)" in plan
    assert "EqualTo(status,200)" in plan


def test_top_k_per_group_limits_before_the_shuffle(spark, sf_dir):
    plan = plan_text(jobs.newest_questions_per_tag(spark, sf_dir))
    assert "WindowGroupLimit" in plan
