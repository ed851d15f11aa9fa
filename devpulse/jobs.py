"""One entry point per query: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds one parquet table per name (the landed responses and the
stored tables left by earlier runs). Jobs that write tables or staging files
put them in a fresh folder under the shared work root (``session.work_root``)
and return what they read back from there.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.config import LANDED_TABLES
from devpulse.operators.graph import connected_components, pagerank
from devpulse.operators.quality import check_table_quality
from devpulse.plans import (activity, commits, completeness, correlation, correlation_history, dashboard, ingest, landing_health,
                            loads, model, question_matching, questions, repos, snapshots, staging)
from devpulse.session import new_work_dir
from devpulse.sources import parse
from devpulse.sources.landing import read_landed, read_table, table_path
from devpulse.sources.run_table import RunTable
from devpulse.sources.stored_sql import LEADERBOARD_ACTIVITY_SQL, run_sql
from devpulse.sources.warehouse import Warehouse
from devpulse.streaming import incremental


# --------------------------------------------------------------------------- shared inputs

def _landings(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_landed(spark, data_dir, name) for name in LANDED_TABLES}


def _search_hits(spark, d):
    return parse.repo_search_hits(read_landed(spark, d, "repo_search_pages"))


def _details(spark, d):
    return parse.parse_repo_details(read_landed(spark, d, "repo_detail_responses"))


def _repo_snapshot(spark, d):
    return snapshots.latest_repo_snapshot_full(_details(spark, d))


def _question_hits(spark, d):
    return parse.question_hits(read_landed(spark, d, "question_pages"))


def _question_snapshot(spark, d):
    return snapshots.latest_question_snapshot_full(_question_hits(spark, d))


def _question_table(spark, d):
    return snapshots.question_table(_question_snapshot(spark, d))


def _answers(spark, d):
    return parse.answer_records(read_landed(spark, d, "answer_pages"))


def _latest_weeks(spark, d):
    return parse.latest_commit_weeks(read_landed(spark, d, "commit_activity_responses"), days=False)


def _weekly_lists(spark, d, lists=("week_starts", "commits")):
    # A re-delivered copy cannot change which series is the latest.
    weeks = parse.parse_commit_weeks(read_landed(spark, d, "commit_activity_responses"), dedup=False)
    return commits.latest_weekly_lists(weeks, lists)


def _weekly(spark, d):
    return commits.weekly_rows(_weekly_lists(spark, d, ("week_starts", "commits", "active_days")))


def _state(spark, d):
    return read_table(spark, d, "repo_analysis_state")


def _warehouse(spark, name):
    root = new_work_dir(spark, name)
    return Warehouse(spark, f"{root}/warehouse"), root


# --------------------------------------------------------------------------- parsing

def repo_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per repository listed on a valid search page, with request order and position."""
    return _search_hits(spark, data_dir)


def repo_detail_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable repository lookups as typed records, telling an absent language from a null one."""
    return parse.repo_detail_records(read_landed(spark, data_dir, "repo_detail_responses"))


def commit_activity_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weekly-commit series per usable response, with its week totals; pending and broken responses left out."""
    return parse.commit_activity_series(read_landed(spark, data_dir, "commit_activity_responses"))


def question_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per question listed on a question page, in page order."""
    return _question_hits(spark, data_dir)


def answer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest known state of every landed answer."""
    return _answers(spark, data_dir)


def latest_repo_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each repository's latest usable detail, with first and last sighting and number of lookups."""
    return _repo_snapshot(spark, data_dir).select(*snapshots.LATEST_REPO_SNAPSHOT_COLUMNS)


def latest_question_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question's latest listing, projected like the stored question table."""
    return _question_snapshot(spark, data_dir).select(*snapshots.QUESTION_TABLE_COLUMNS)


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the quarantine table and returns its rows."""
    wh, _ = _warehouse(spark, "quarantine")
    return wh.replace("quarantine", landing_health.rejected_responses(_landings(spark, data_dir)))


# --------------------------------------------------------------------------- landing health

def response_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct responses per landed table, fetch day and status."""
    return landing_health.response_status_daily(_landings(spark, data_dir))


def landing_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late responses reach the landing, per landed table and landing day."""
    return landing_health.landing_delay_stats(_landings(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many landed rows re-deliver a response, per landed table."""
    return landing_health.duplicate_deliveries(_landings(spark, data_dir))


def run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every scheduled run of the loads, the expected searches without a usable page."""
    return completeness.run_completeness(read_landed(spark, data_dir, "repo_search_pages"), read_landed(spark, data_dir, "question_pages"))


# --------------------------------------------------------------------------- repositories

def language_star_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most-starred current repositories of each searched language."""
    return repos.language_star_leaderboard(_repo_snapshot(spark, data_dir))


def recently_updated_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently updated popular repositories pushed after the cutoff."""
    return repos.recently_updated_repos(_repo_snapshot(spark, data_dir))


def owner_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner: repositories, total stars, languages and the flagship repository."""
    return repos.owner_portfolio(_repo_snapshot(spark, data_dir))


def repo_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories per language and topic."""
    return repos.repo_topic_counts(_repo_snapshot(spark, data_dir))


def license_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """License mix of the current repositories of each language."""
    return repos.license_by_language(_repo_snapshot(spark, data_dir))


def repo_language_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookups whose reported language differs from the repository's previous one."""
    return repos.repo_language_changes(_details(spark, data_dir))


def repo_star_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stars per repository and run with the change since its previous run."""
    return repos.repo_star_deltas(_details(spark, data_dir))


def trending_repos_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories gaining the most stars over the last four runs, per language."""
    landing = read_landed(spark, data_dir, "repo_detail_responses")
    return repos.trending_repos_by_language(landing, parse.parse_repo_details(landing))


def missing_or_moved_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories whose latest lookup says gone (404) or moved (301)."""
    return repos.missing_or_moved_repos(read_landed(spark, data_dir, "repo_detail_responses"))


def weekly_repo_growth(spark: SparkSession, data_dir: str, language: str = "python") -> DataFrame:
    """New repositories of a language per week of first sighting, with running total and growth rate."""
    return repos.weekly_repo_growth(_repo_snapshot(spark, data_dir), language)


def approx_star_percentiles_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of stars per language."""
    return repos.approx_star_percentiles_by_language(_repo_snapshot(spark, data_dir))


def approx_distinct_repos_per_language_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct repositories listed per language and run."""
    return repos.approx_distinct_repos_per_language_run(_search_hits(spark, data_dir))


def analysis_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored activity rows beside the latest landed details of the same repository."""
    return repos.analysis_staleness(_state(spark, data_dir), _repo_snapshot(spark, data_dir))


def activity_rank_within_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of stored repositories by activity score within their language."""
    return repos.activity_rank_within_language(_state(spark, data_dir))


# --------------------------------------------------------------------------- commits

def repo_weekly_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each repository's latest commit series, one row per week."""
    return _weekly(spark, data_dir)


def language_weekly_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly commit volume per repository language."""
    return commits.language_weekly_commits(_weekly_lists(spark, data_dir), _repo_snapshot(spark, data_dir))


def repo_commit_rolling_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-week trailing mean of commits for every repository week."""
    return commits.repo_commit_rolling_avg(_weekly_lists(spark, data_dir))


def repo_commit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend of each repository's latest weekly commits."""
    return commits.repo_commit_trend(_latest_weeks(spark, data_dir))


def dormant_popular_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popular repositories with no commits in their last twelve weeks."""
    return commits.dormant_popular_repos(_latest_weeks(spark, data_dir), _repo_snapshot(spark, data_dir))


def pending_stats_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories left out of a run because their commit statistics were still pending."""
    return commits.pending_stats_repos(read_landed(spark, data_dir, "commit_activity_responses"))


def language_weekly_questions_vs_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """New questions per language tag per week beside that language's weekly commits."""
    lang_weekly = commits.language_weekly_commits(_weekly_lists(spark, data_dir), _repo_snapshot(spark, data_dir))
    return commits.language_weekly_questions_vs_commits(_question_snapshot(spark, data_dir), lang_weekly)


def weekly_commit_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next week's commits per language from the trends of its repositories."""
    return commits.weekly_commit_forecast(_weekly(spark, data_dir), _repo_snapshot(spark, data_dir))


# --------------------------------------------------------------------------- questions

def tagset_question_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question count, mean answers, mean score and answered share per stored tag string."""
    return questions.tagset_question_stats(_question_table(spark, data_dir))


def tag_cooccurrence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many questions carry each pair of tags."""
    return questions.tag_cooccurrence_pairs(_question_snapshot(spark, data_dir))


def tag_daily_new_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """New questions per tag per creation day."""
    return questions.tag_daily_new_questions(_question_snapshot(spark, data_dir))


def unanswered_share_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: questions, unanswered ones and ones without any answer."""
    return questions.unanswered_share_by_tag(_question_snapshot(spark, data_dir))


def accepted_answer_rate_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: share of questions with answers whose answers include an accepted one."""
    return questions.accepted_answer_rate_by_tag(_question_snapshot(spark, data_dir), _answers(spark, data_dir))


def first_answer_latency_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and lower-median seconds from a question to its first answer, per tag."""
    return questions.first_answer_latency_by_tag(_question_snapshot(spark, data_dir), _answers(spark, data_dir))


def newest_questions_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest questions carrying each harvested tag."""
    return questions.newest_questions_per_tag(_question_snapshot(spark, data_dir))


def top_scored_questions_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-scored new questions of each week per harvested tag."""
    return questions.top_scored_questions_weekly(_question_snapshot(spark, data_dir))


def title_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions per harvested tag and title word."""
    return questions.title_word_counts(_question_table(spark, data_dir))


def question_view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """View growth of each question between its first and last observation."""
    return questions.question_view_growth(_question_hits(spark, data_dir))


def approx_distinct_askers_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct question authors per requested tag."""
    return questions.approx_distinct_askers_by_tag(_question_hits(spark, data_dir))


def tag_weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """New questions per tag per week with running total and growth rate."""
    return questions.tag_weekly_growth(_question_snapshot(spark, data_dir))


def tag_neighbors_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tag's five most similar tags by shared questions."""
    return questions.tag_neighbors_jaccard(_question_snapshot(spark, data_dir))


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of tags asked about together (at least three shared questions per edge)."""
    labels = connected_components(questions.cooccurrence_edges(_question_snapshot(spark, data_dir)))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias("tag"), "component", "component_size")


def tag_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each tag in the weighted co-occurrence graph, by PageRank."""
    ranks = pagerank(questions.cooccurrence_edges(_question_snapshot(spark, data_dir)))
    return ranks.select(F.col("node").alias("tag"), "rank")


def duplicate_question_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each question, the most similar earlier one with a nearly equal title and a common tag."""
    return question_matching.duplicate_candidates(_question_snapshot(spark, data_dir))


def question_search(spark: SparkSession, data_dir: str,
                    texts: Sequence[str] = ("dataframe merge error", "async timeout in Java")) -> DataFrame:
    """The ten questions whose titles are most relevant to each search text."""
    return question_matching.search_titles(_question_snapshot(spark, data_dir), texts)


def unanswered_backlog_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag and day: questions opened, closed by a first answer, and still waiting."""
    pages = read_landed(spark, data_dir, "answer_pages")
    return questions.unanswered_backlog_by_tag(_question_snapshot(spark, data_dir), parse.asked_questions(pages), parse.answer_records(pages))


def tag_experts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answerers of each tag, ranked by accepted answers and score."""
    answers = parse.latest_answers(parse.answer_hits(read_landed(spark, data_dir, "answer_pages")))
    return questions.tag_experts(_question_snapshot(spark, data_dir), answers)


def answer_likelihood_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains an answered-or-not model on tags, title and timing and scores every question."""
    return model.answer_likelihood(_question_snapshot(spark, data_dir))


# --------------------------------------------------------------------------- correlation and dashboard

def language_repo_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repository count, mean stars and summed commits per stored language value."""
    return correlation.language_repo_stats(_state(spark, data_dir))


def language_correlation_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corrected correlation of repository and question statistics per language."""
    return correlation.language_correlation_by_tag(_state(spark, data_dir), _question_table(spark, data_dir))


def correlation_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds the corrected correlation of every past run into a dated table and returns it."""
    batches = _activity_batches(spark, data_dir).persist()
    runs = sorted(r["run_date"] for r in batches.select("run_date").distinct().collect())
    table = RunTable(spark, f"{new_work_dir(spark, 'correlation-history')}/language_correlation", correlation_history.DATED_CORRELATION_SCHEMA)
    if runs:
        hits = parse.question_hits(read_landed(spark, data_dir, "question_pages"), dedup=False)
        table.replace_runs(correlation_history.correlation_by_run(batches, hits, runs), runs)
    batches.unpersist()
    return table.read()


def stars_questions_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson's r of mean stars and question count over the corrected correlation."""
    return correlation.stars_questions_pearson(language_correlation_by_tag(spark, data_dir))


def language_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean activity score per stored language value."""
    return dashboard.language_activity(_state(spark, data_dir))


def dashboard_question_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the dashboard's literal join per repository language."""
    return dashboard.dashboard_question_fanout(_state(spark, data_dir), _question_table(spark, data_dir),
                                               read_table(spark, data_dir, "correlation_history"))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces dashboard_data with the dashboard of the stored tables and returns it."""
    wh, _ = _warehouse(spark, "dashboard")
    return loads.refresh_dashboard(wh, _state(spark, data_dir), _question_table(spark, data_dir),
                                   read_table(spark, data_dir, "correlation_history"))


def dashboard_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces dashboard_data with the corrected dashboard and returns it."""
    wh, _ = _warehouse(spark, "dashboard-normalized")
    state, q = _state(spark, data_dir), _question_table(spark, data_dir)
    fresh = correlation.language_correlation_by_tag(state, q)
    return wh.replace(loads.DASHBOARD, dashboard.dashboard_normalized(state, q, fresh))


def table_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing required columns, NULL keys and repeated keys of the stored tables."""
    checks = [
        check_table_quality(read_table(spark, data_dir, "repo_analysis_state"), "repo_analysis",
                            ["repository", "stars", "language"], "repository"),
        check_table_quality(read_table(spark, data_dir, "popular_repos_state"), "popular_repos", ["name"], "name"),
        check_table_quality(read_table(spark, data_dir, "correlation_history"), "github_stack_correlation",
                            ["id"], "id"),
    ]
    return reduce(lambda a, b: a.unionByName(b), checks)


# --------------------------------------------------------------------------- loads

def popular_repos_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads every landed run into the leaderboard with insert-ignore and returns the table.

    Search pages that the load cannot read go to the table of rejects beside it.
    """
    wh, _ = _warehouse(spark, "popular-repos-load")
    loads.record_rejects(wh, loads.POPULAR_REPOS, activity.search_page_rejects(read_landed(spark, data_dir, "repo_search_pages")))
    return loads.load_popular_repos(wh, _search_hits(spark, data_dir),
                                    read_table(spark, data_dir, "popular_repos_state"))


def popular_repos_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads every landed run into the leaderboard with upsert and returns the table."""
    wh, _ = _warehouse(spark, "popular-repos-refresh")
    return loads.load_popular_repos(wh, _search_hits(spark, data_dir),
                                    read_table(spark, data_dir, "popular_repos_state"), refresh=True)


def _activity_landings(spark, d, with_landed_at=False):
    """Search hits with details and commit statistics as landed; re-delivered rows do no harm to what reads them."""
    hits = parse.repo_search_hits(read_landed(spark, d, "repo_search_pages"), dedup=False, with_landed_at=with_landed_at)
    return hits, read_landed(spark, d, "repo_detail_responses"), read_landed(spark, d, "commit_activity_responses")


def _activity_batches(spark, d):
    return activity.activity_batches(*_activity_landings(spark, d))


def repo_activity_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity rows each run builds before its upsert."""
    return _activity_batches(spark, data_dir)


def repo_activity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run's activity row per repository with validity dates."""
    return loads.repo_activity_history(_activity_batches(spark, data_dir))


def repo_activity_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts every run's activity rows into the activity table, keeping ids, and returns it.

    What the load leaves out goes to the table of rejects beside it.
    """
    wh, root = _warehouse(spark, "repo-activity-load")
    outcomes = activity.activity_outcomes(*_activity_landings(spark, data_dir)).persist()
    loaded = loads.load_repo_activity(wh, activity.outcome_batches(outcomes), f"{root}/staging/repo_activity", _state(spark, data_dir))
    loads.record_rejects(wh, loads.REPO_ANALYSIS, activity.outcome_rejects(outcomes))
    outcomes.unpersist()
    return loaded


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes what the two repository loads leave out, run by run and with reasons, and returns it."""
    wh, _ = _warehouse(spark, "load-rejects")
    pages = activity.search_page_rejects(read_landed(spark, data_dir, "repo_search_pages"))
    repositories = activity.outcome_rejects(activity.activity_outcomes(*_activity_landings(spark, data_dir)))
    return wh.replace(loads.REJECTS, pages.unionByName(repositories))


def late_run_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges all landed responses into the per-run activity table and reports what each landing day changed."""
    versions = activity.activity_versions(*_activity_landings(spark, data_dir, with_landed_at=True)).persist()
    table = RunTable(spark, f"{new_work_dir(spark, 'late-runs')}/repo_activity", loads.ACTIVITY_BATCH_SCHEMA)
    activity.merge_landed_runs(table, versions)
    return activity.run_changes(versions)


def stored_tables_sql(spark: SparkSession, data_dir: str, query: str | None = None) -> DataFrame:
    """Runs SQL text over the stored tables by name; by default, how leaderboard repositories fare in the activity table."""
    tables = {loads.POPULAR_REPOS: "popular_repos_state", loads.REPO_ANALYSIS: "repo_analysis_state", loads.CORRELATION: "correlation_history"}
    return run_sql({name: read_table(spark, data_dir, stored) for name, stored in tables.items()}, query or LEADERBOARD_ACTIVITY_SQL)


def questions_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drops and reloads the question table from the newest run's extract and returns it."""
    wh, root = _warehouse(spark, "questions-load")
    extract = loads.latest_question_extract(_question_hits(spark, data_dir))
    return loads.load_questions(wh, extract, f"{root}/staging/questions")


def language_correlation_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends this week's correlation rows to the correlation table and returns them."""
    wh, root = _warehouse(spark, "correlation-append")
    return loads.append_correlation(wh, _state(spark, data_dir), _question_table(spark, data_dir),
                                    f"{root}/staging/correlation", read_table(spark, data_dir, "correlation_history"))


def weekly_refresh_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the five weekly loads in order and returns each table's row count."""
    wh, root = _warehouse(spark, "weekly-refresh")
    return loads.weekly_refresh(
        wh, _search_hits(spark, data_dir), read_landed(spark, data_dir, "repo_detail_responses"),
        read_landed(spark, data_dir, "commit_activity_responses"), _question_hits(spark, data_dir),
        f"{root}/staging", read_table(spark, data_dir, "popular_repos_state"), _state(spark, data_dir),
        read_table(spark, data_dir, "correlation_history"))


# --------------------------------------------------------------------------- typed landing tables

def typed_landing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parses each landing once into typed tables partitioned by run and reports their sizes."""
    root = new_work_dir(spark, "typed-landing")
    paths = ingest.ingest_landings(_landings(spark, data_dir), root)
    return ingest.typed_table_summary(spark, paths)


# --------------------------------------------------------------------------- staged files

def questions_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stages the question table as a header CSV and returns what reads back."""
    root = new_work_dir(spark, "questions-csv")
    return staging.questions_csv_round_trip(spark, _question_table(spark, data_dir), f"{root}/questions_csv")


def repo_detail_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stages the activity table as CSV and reports the types a reader infers."""
    root = new_work_dir(spark, "activity-csv")
    table = _state(spark, data_dir).drop("id")
    return staging.inferred_schema_report(spark, table, f"{root}/repo_analysis_csv")


# --------------------------------------------------------------------------- streams

def _paths(data_dir: str, names) -> dict[str, str]:
    return {name: table_path(data_dir, name) for name in names}


def stream_dedup_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the landings into copies that hold each response once."""
    root = new_work_dir(spark, "stream-dedup")
    return incremental.dedup_deliveries(spark, _paths(data_dir, LANDED_TABLES), f"{root}/landing_dedup",
                                        f"{root}/checkpoint")


def stream_rejects_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams every unusable landed response into quarantine with its reason."""
    root = new_work_dir(spark, "stream-quarantine")
    return incremental.quarantine_rejects(spark, _paths(data_dir, LANDED_TABLES), f"{root}/out", f"{root}/checkpoint")


def stream_tag_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams distinct questions per tag and fetch day, with a 30-day lateness limit."""
    wh, root = _warehouse(spark, "stream-tag-days")
    return incremental.tag_daily_counts(spark, table_path(data_dir, "question_pages"), wh, f"{root}/checkpoint")


def stream_status_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the hourly error share per landing and flags high ones."""
    wh, root = _warehouse(spark, "stream-alerts")
    return incremental.status_alerts(spark, _paths(data_dir, LANDED_TABLES), wh, f"{root}/checkpoint")


def stream_commit_latest_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams each repository's latest usable commit series into a table."""
    wh, root = _warehouse(spark, "stream-commit-series")
    return incremental.commit_latest_series(spark, table_path(data_dir, "commit_activity_responses"), wh,
                                            f"{root}/checkpoint")


def stream_popular_repos_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams landed search pages into the leaderboard with insert-ignore."""
    wh, root = _warehouse(spark, "stream-popular-repos")
    return incremental.popular_repos_insert(spark, table_path(data_dir, "repo_search_pages"), wh,
                                            f"{root}/checkpoint", read_table(spark, data_dir, "popular_repos_state"))


def stream_questions_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams question pages and rebuilds the question table from the newest run."""
    wh, root = _warehouse(spark, "stream-questions")
    return incremental.questions_refresh(spark, table_path(data_dir, "question_pages"), wh, f"{root}/out",
                                         f"{root}/checkpoint")


def stream_repo_activity_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams search, detail and commit responses into the activity table by upsert."""
    wh, root = _warehouse(spark, "stream-activity")
    paths = _paths(data_dir, ["repo_search_pages", "repo_detail_responses", "commit_activity_responses"])
    return incremental.repo_activity_upsert(spark, paths, wh, f"{root}/out", f"{root}/checkpoint",
                                            _state(spark, data_dir))
