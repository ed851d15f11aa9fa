"""The weekly and daily loads of the stored tables.

Each load computes the new table state as one DataFrame plan, stages it where
the load calls for a staging file, and writes it through the warehouse, which
switches the table over only after the write succeeded. Landed runs are
applied in one pass: the load-mode operators order a multi-run batch by run
first, which gives the same table as loading the runs one after another.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from devpulse.config import HARVESTED_TAGS, LEADERBOARD_K, MIN_STARS, NEWEST_QUESTIONS_K, SEARCHED_LANGUAGES
from devpulse.functions.columns import parse_bool, quantize, stars_forks_ratio
from devpulse.operators.latest import first_row
from devpulse.operators.loads import assign_ids, enforce_schema, full_refresh, insert_ignore, max_id, upsert
from devpulse.operators.topk import top_k_per_group
from devpulse.plans.activity import REJECTS_SCHEMA, activity_batches
from devpulse.plans.correlation import CORRELATION_SCHEMA, CORRELATION_TABLE_SCHEMA, language_correlation
from devpulse.plans.dashboard import dashboard_refresh
from devpulse.plans.snapshots import QUESTION_TABLE_COLUMNS, QUESTION_TABLE_SCHEMA, project_questions
from devpulse.sources.csvio import read_csv_typed, stage_csv
from devpulse.sources.warehouse import Warehouse

POPULAR_REPOS_SCHEMA = StructType([
    StructField("name", StringType()),
    StructField("language", StringType()),
    StructField("stars", IntegerType()),
    StructField("forks", IntegerType()),
    StructField("open_issues", IntegerType()),
    StructField("last_updated", TimestampNTZType()),
    StructField("stars_forks_ratio", DecimalType(10, 2)),
])

REPO_ANALYSIS_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("repository", StringType()),
    StructField("stars", IntegerType()),
    StructField("forks", IntegerType()),
    StructField("total_commits_last_year", IntegerType()),
    StructField("avg_weekly_commits", DecimalType(10, 2)),
    StructField("open_issues", IntegerType()),
    StructField("language", StringType()),
    StructField("last_updated", TimestampNTZType()),
    StructField("analysis_date", DateType()),
    StructField("commits_per_star", DecimalType(10, 4)),
    StructField("activity_score", DecimalType(10, 2)),
])

# The activity batch: the table's columns without id, with the run instead of analysis_date.
ACTIVITY_BATCH_SCHEMA = StructType(
    [StructField("run_date", DateType())]
    + [f for f in REPO_ANALYSIS_SCHEMA.fields if f.name not in ("id", "analysis_date")])

# Order in which rows of the same run were fetched: first wins for insert-ignore, last for upsert.
FETCH_ORDER = ["run_date", "request_order", "fetched_at", "position"]

POPULAR_REPOS = "popular_repos"
REPO_ANALYSIS = "repo_analysis"
QUESTIONS = "stackoverflow_questions"
CORRELATION = "github_stack_correlation"
DASHBOARD = "dashboard_data"
REJECTS = "load_rejects"


# --------------------------------------------------------------------------- leaderboard

def leaderboard_candidates(hits: DataFrame, languages: Sequence[str] = SEARCHED_LANGUAGES,
                           k: int = LEADERBOARD_K, min_stars: int = MIN_STARS,
                           per: Sequence[str] = ("run_date", "request_key")) -> DataFrame:
    """Leaderboard rows of each run and searched language (or of each ``per`` group).

    Hits whose item language (lower-cased) is the searched term and whose stars
    are above ``min_stars``; a hit without a name, a count or a parsable update
    time is rejected. Each name counts once per group (its first listing), and
    the k most-starred names per group are kept, ties by name.
    """
    per = list(per)
    rows = hits.where(F.col("request_key").isin(list(languages)))
    complete = (F.col("full_name").isNotNull() & F.col("stargazers_count").isNotNull()
                & F.col("forks_count").isNotNull() & F.col("open_issues_count").isNotNull()
                & F.col("updated_at").isNotNull())
    selected = rows.where(complete & (F.lower("language") == F.col("request_key"))
                          & (F.col("stargazers_count") > min_stars))
    group = per + ["full_name"]
    values = [c for c in ("run_date", "request_key", "request_order", "fetched_at", "position", "response_id",
                          "landed_at", "stargazers_count", "forks_count", "open_issues_count", "updated_at")
              if c in selected.columns and c not in group]
    once = first_row(selected, group, [F.col("request_order"), F.col("fetched_at"), F.col("position")], values)
    top = top_k_per_group(once, per, [F.col("stargazers_count").desc(), F.col("full_name").asc()], k, "_rank")
    return top.select(
        *[c for c in ("run_date", "request_order", "fetched_at", "position", "response_id", "landed_at")
          if c in top.columns],
        F.col("full_name").alias("name"),
        F.col("request_key").alias("language"),
        F.col("stargazers_count").cast("int").alias("stars"),
        F.col("forks_count").cast("int").alias("forks"),
        F.col("open_issues_count").cast("int").alias("open_issues"),
        F.col("updated_at").alias("last_updated"),
        quantize(stars_forks_ratio("stargazers_count", "forks_count"), 2).alias("stars_forks_ratio"),
    )


def _seed(wh: Warehouse, table: str, schema: StructType, initial: DataFrame | None) -> None:
    """Creates the table if missing, from ``initial`` rows when given."""
    if wh.exists(table):
        return
    if initial is None:
        wh.ensure(table, schema)
    else:
        wh.replace(table, enforce_schema(initial, schema))


def _current(wh: Warehouse, table: str, schema: StructType, initial: DataFrame | None) -> DataFrame:
    """The table's rows, or the rows it starts from when it does not exist yet.

    A missing table is created by the load's own write, so seeding costs no extra pass.
    """
    if wh.exists(table):
        return wh.read(table)
    if initial is None:
        return wh.spark.createDataFrame([], schema)
    return enforce_schema(initial, schema)


def load_popular_repos(wh: Warehouse, hits: DataFrame, initial: DataFrame | None = None,
                       refresh: bool = False) -> DataFrame:
    """Weekly leaderboard load: insert-ignore (names keep their first figures), or upsert with ``refresh``."""
    target = _current(wh, POPULAR_REPOS, POPULAR_REPOS_SCHEMA, initial)
    batch = leaderboard_candidates(hits)
    order = [F.col(c) for c in FETCH_ORDER]
    cols = POPULAR_REPOS_SCHEMA.fieldNames()
    if refresh:
        state = upsert(target, batch.select(*FETCH_ORDER, *cols), "name", order)
    else:
        state = insert_ignore(target, batch.select(*FETCH_ORDER, *cols), "name", order)
    return wh.replace(POPULAR_REPOS, enforce_schema(state, POPULAR_REPOS_SCHEMA))


# --------------------------------------------------------------------------- activity

def load_repo_activity(wh: Warehouse, batches: DataFrame, staging_dir: str,
                       initial: DataFrame | None = None) -> DataFrame:
    """Weekly activity load: stage the batch as CSV, then upsert it by repository keeping ids.

    The batch is computed once, by the staging write; an empty one leaves the
    table and an earlier staging file as they were.
    """
    target = _current(wh, REPO_ANALYSIS, REPO_ANALYSIS_SCHEMA, initial)
    if not stage_csv(enforce_schema(batches, ACTIVITY_BATCH_SCHEMA), staging_dir):
        _seed(wh, REPO_ANALYSIS, REPO_ANALYSIS_SCHEMA, initial)
        return wh.read(REPO_ANALYSIS)
    batch = read_csv_typed(wh.spark, staging_dir, ACTIVITY_BATCH_SCHEMA).withColumn("analysis_date", F.col("run_date"))
    state = upsert(target, batch.select("run_date", *[c for c in target.columns if c != "id"]), "repository",
                   [F.col("run_date")], id_col="id")
    return wh.replace(REPO_ANALYSIS, enforce_schema(state, REPO_ANALYSIS_SCHEMA))


def record_rejects(wh: Warehouse, load_name: str, rejects: DataFrame) -> DataFrame:
    """Replaces what the table of rejects holds of one load; those of other loads stay."""
    _seed(wh, REJECTS, REJECTS_SCHEMA, None)
    others = wh.read(REJECTS).where(F.col("load_name") != load_name)
    return wh.replace(REJECTS, enforce_schema(others.unionByName(rejects.where(F.col("load_name") == load_name)), REJECTS_SCHEMA))


# --------------------------------------------------------------------------- questions

def question_extracts(hits: DataFrame, tags: Sequence[str] = HARVESTED_TAGS,
                      k: int = NEWEST_QUESTIONS_K) -> DataFrame:
    """Each daily run's extract: per harvested tag the k newest items, then one row per question.

    Items without an id or creation time are rejected. Within a run the first
    listing of a question, by request order, fetch time and position, wins.
    """
    rows = _extract_items(hits, tags)
    newest = top_k_per_group(
        rows, ["run_date", "request_key"],
        [F.col("creation_ts").desc(), F.col("question_id").asc(), F.col("request_order"), F.col("fetched_at"),
         F.col("position")], k, "_rank")
    values = ["title", "tags", "view_count", "answer_count", "score", "creation_ts", "is_answered"]
    first = first_row(newest, ["run_date", "question_id"],
                      [F.col("request_order"), F.col("fetched_at"), F.col("position")], values)
    return project_questions(first, keep=["run_date"])


def _extract_items(hits: DataFrame, tags: Sequence[str]) -> DataFrame:
    return hits.where(F.col("request_key").isin(list(tags)) & F.col("question_id").isNotNull()
                      & F.col("creation_ts").isNotNull())


def latest_question_extract(hits: DataFrame, tags: Sequence[str] = HARVESTED_TAGS,
                            k: int = NEWEST_QUESTIONS_K) -> DataFrame:
    """The extract that drop-and-reload leaves after all runs: that of the latest run with a usable item.

    A run's extract is empty exactly when it has no usable item, so the run is
    found with one aggregate and the per-tag top-k only runs over that run.
    """
    last = _extract_items(hits, tags).agg(F.max("run_date").alias("run_date"))
    return question_extracts(hits.join(F.broadcast(last), "run_date"), tags, k).select(*QUESTION_TABLE_COLUMNS)


def latest_nonempty_run(extracts: DataFrame) -> DataFrame:
    """The extract of the latest run that has rows: what drop-and-reload leaves after all runs."""
    last = extracts.agg(F.max("run_date").alias("run_date"))
    return extracts.join(F.broadcast(last), "run_date").select(*QUESTION_TABLE_COLUMNS)


def load_questions(wh: Warehouse, extract: DataFrame, staging_dir: str) -> DataFrame:
    """Daily question load: stage as quoted CSV, check the key, drop and reload the table.

    An empty extract keeps the previous table and staging file.
    """
    if not stage_csv(extract.select(*QUESTION_TABLE_COLUMNS), staging_dir):
        _seed(wh, QUESTIONS, QUESTION_TABLE_SCHEMA, None)
        return wh.read(QUESTIONS)
    # The flag is read as text: only 'true' counts, whatever else an edited file may hold.
    as_text = StructType([StructField(f.name, StringType()) if f.name == "is_answered" else f for f in QUESTION_TABLE_SCHEMA.fields])
    staged = read_csv_typed(wh.spark, staging_dir, as_text).withColumn("is_answered", parse_bool("is_answered"))
    staged = full_refresh(staged, "question_id")
    return wh.replace(QUESTIONS, enforce_schema(staged, QUESTION_TABLE_SCHEMA))


# --------------------------------------------------------------------------- correlation and dashboard

def append_correlation(wh: Warehouse, repos: DataFrame, questions: DataFrame, staging_dir: str,
                       initial: DataFrame | None = None) -> DataFrame:
    """Weekly correlation: compute, stage as CSV, append with ids above the stored maximum.

    Returns the rows appended by this run (without their ids).
    """
    _seed(wh, CORRELATION, CORRELATION_TABLE_SCHEMA, initial)
    rows = language_correlation(repos, questions)
    if not stage_csv(rows, staging_dir):
        return wh.spark.createDataFrame([], CORRELATION_SCHEMA)
    staged = read_csv_typed(wh.spark, staging_dir, CORRELATION_SCHEMA)
    start = max_id(wh.read(CORRELATION))
    with_ids = assign_ids(staged, CORRELATION_SCHEMA.fieldNames(), start, "id")
    wh.append(CORRELATION, enforce_schema(with_ids, CORRELATION_TABLE_SCHEMA))
    return wh.read(CORRELATION).where(F.col("id") > start).select(*CORRELATION_SCHEMA.fieldNames())


def refresh_dashboard(wh: Warehouse, repos: DataFrame, questions: DataFrame, correlation: DataFrame) -> DataFrame:
    """Replaces the dashboard table, rows and schema, with the dashboard of the given tables."""
    return wh.replace(DASHBOARD, dashboard_refresh(repos, questions, correlation))


# --------------------------------------------------------------------------- the weekly chain

WEEKLY_TABLES = (POPULAR_REPOS, REPO_ANALYSIS, QUESTIONS, CORRELATION, DASHBOARD)


def weekly_refresh(wh: Warehouse, search_hits: DataFrame, details: DataFrame, commits: DataFrame,
                   question_hits: DataFrame, staging_root: str, popular_initial: DataFrame | None = None,
                   analysis_initial: DataFrame | None = None,
                   correlation_initial: DataFrame | None = None) -> DataFrame:
    """One scheduled week: the five loads in dependency order, then each table's row count.

    A failing step raises before its table is switched, so it and every later
    table keep their previous state. The dashboard runs after the question and
    correlation loads. Re-running a week repeats only the correlation's append.
    """
    load_popular_repos(wh, search_hits, popular_initial)
    repos = load_repo_activity(wh, activity_batches(search_hits, details, commits),
                               f"{staging_root}/repo_activity", analysis_initial)
    questions = load_questions(wh, latest_question_extract(question_hits), f"{staging_root}/questions")
    append_correlation(wh, repos, questions, f"{staging_root}/correlation", correlation_initial)
    refresh_dashboard(wh, repos, questions, wh.read(CORRELATION))
    counts = [wh.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
              for t in WEEKLY_TABLES]
    return reduce(lambda a, b: a.unionByName(b), counts)


def repo_activity_history(batches: DataFrame) -> DataFrame:
    """Every run's activity row per repository as a history with validity dates.

    One row per (repository, run): the figures of that run, valid from the run
    until the repository's next run (NULL while current), and the change in
    stars and activity score since its previous run. The window per repository
    only sees one row per run, so its size is bounded by the number of runs.
    """
    w = Window.partitionBy("repository").orderBy("run_date")
    return batches.select(
        "repository", F.col("run_date").alias("valid_from"),
        F.lead("run_date").over(w).alias("valid_to"),
        "stars", "total_commits_last_year", "avg_weekly_commits", "activity_score",
        (F.col("stars") - F.lag("stars").over(w)).alias("stars_change"),
        (F.col("activity_score") - F.lag("activity_score").over(w)).alias("activity_change"),
    ).withColumn("is_current", F.col("valid_to").isNull())
