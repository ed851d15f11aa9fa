"""Repository analyses over the landed details and the stored activity table."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devpulse.config import MIN_STARS, PUSHED_AFTER, RECENT_K, LEADERBOARD_K, SEARCHED_LANGUAGES
from devpulse.functions.columns import monday_of, normalize_key, normalize_or_unknown, ratio_or_null
from devpulse.operators.latest import pick_row
from devpulse.operators.topk import top_k, top_k_per_group
from devpulse.sources.parse import detail_usable


def language_star_leaderboard(snapshot: DataFrame, languages: Sequence[str] = SEARCHED_LANGUAGES,
                              k: int = LEADERBOARD_K, min_stars: int = MIN_STARS) -> DataFrame:
    """The k most-starred repositories of each searched language (stars strictly above ``min_stars``)."""
    rows = (snapshot.withColumn("language", normalize_key("language"))
            .where(F.col("language").isin(list(languages)) & (F.col("stars") > min_stars)))
    ranked = top_k_per_group(rows, ["language"], [F.col("stars").desc(), F.col("repository").asc()], k)
    return ranked.select("language", F.col("rank").cast("int").alias("rank"), "repository", "stars", "forks")


def recently_updated_repos(snapshot: DataFrame, k: int = RECENT_K, after: datetime.date = PUSHED_AFTER,
                           min_stars: int = MIN_STARS) -> DataFrame:
    """What the activity search selects: pushed after ``after``, enough stars, most recently updated first."""
    rows = snapshot.where((F.to_date("pushed_at") > F.lit(after)) & (F.col("stars") > min_stars))
    ranked = top_k(rows, [F.col("updated_at").desc_nulls_last(), F.col("repository").asc()], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "repository", "stars", "updated_at", "pushed_at")


def owner_portfolio(snapshot: DataFrame) -> DataFrame:
    """Per owner (case-insensitive): repositories, total stars, languages and the flagship repository."""
    rows = snapshot.withColumn("owner", F.lower(F.substring_index("repository", "/", 1)))
    flagship = F.min(F.struct(F.col("stars").isNull().alias("_no_stars"), (-F.col("stars")).alias("_neg"),
                              F.col("repository").alias("repository")))
    return rows.groupBy("owner").agg(
        F.count(F.lit(1)).alias("repos"),
        F.sum("stars").alias("total_stars"),
        F.count_distinct(normalize_key("language")).alias("languages"),
        flagship["repository"].alias("top_repository"),
    )


def repo_topic_counts(snapshot: DataFrame) -> DataFrame:
    """Per language and topic: repositories carrying the topic (topics compared exactly)."""
    rows = snapshot.select("repository", normalize_or_unknown("language").alias("language"),
                           F.explode(F.array_distinct(F.coalesce("topics", F.array().cast("array<string>"))))
                           .alias("topic"))
    # One snapshot row per repository and distinct topics per row, so each (repository, topic) occurs once.
    return rows.groupBy("language", "topic").agg(F.count(F.lit(1)).alias("repos"))


def license_by_language(snapshot: DataFrame) -> DataFrame:
    """License mix per language: repositories per license and their share of the language."""
    # One snapshot row per repository, so counting rows counts distinct repositories. The share's
    # window runs over the aggregated rows: a few licenses per language.
    rows = snapshot.select("repository", normalize_or_unknown("language").alias("language"), "license")
    counts = rows.groupBy("language", "license").agg(F.count(F.lit(1)).alias("repos"))
    return counts.select("language", "license", "repos",
                         (F.col("repos") / F.sum("repos").over(Window.partitionBy("language"))).alias("share"))


def repo_language_changes(details: DataFrame, slice_days: int = 7) -> DataFrame:
    """Lookups whose normalized language differs from the repository's previous lookup with a language.

    A segmented lag, so that a repository looked up far more often than others
    is not sorted in one task: lookups are cut into time slices of
    ``slice_days`` per repository and lagged within their slice; the first
    lookup of a slice takes the last language of the repository's previous
    non-empty slice, found from a per-slice aggregate (one row per repository
    and slice).
    """
    seconds = F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col("fetched_at"))
    rows = details.where(F.col("language").isNotNull()).select(
        "repository", "fetched_at", "response_id", normalize_key("language").alias("language"),
        F.floor(seconds / (slice_days * 86400)).alias("_slice"))
    in_slice = Window.partitionBy("repository", "_slice").orderBy("fetched_at", "response_id")
    rows = rows.withColumn("_prev", F.lag("language").over(in_slice))
    slice_last = rows.groupBy("repository", "_slice").agg(
        F.max(F.struct("fetched_at", "response_id", "language"))["language"].alias("_last"))
    by_slice = Window.partitionBy("repository").orderBy("_slice")
    slice_prev = slice_last.select("repository", "_slice", F.lag("_last").over(by_slice).alias("_before"))
    with_prev = rows.join(slice_prev, ["repository", "_slice"]) \
        .withColumn("old_language", F.coalesce("_prev", "_before"))
    return with_prev.where(F.col("old_language").isNotNull() & (F.col("old_language") != F.col("language"))) \
        .select("repository", F.col("fetched_at").alias("changed_at"), "old_language",
                F.col("language").alias("new_language"))


def star_history(details: DataFrame) -> DataFrame:
    """Stars per repository and run: the latest-fetched record of the run with stars."""
    rows = details.where(F.col("stars").isNotNull())
    return pick_row(rows, ["repository", "run_date"], [F.col("fetched_at"), F.col("response_id")], ["stars"])


def repo_star_deltas(details: DataFrame) -> DataFrame:
    """Stars per repository and run with the change since its previous observed run.

    The window only sees one row per repository and run, so its size per key is
    bounded by the number of runs, however often a repository is looked up.
    """
    history = star_history(details)
    w = Window.partitionBy("repository").orderBy("run_date")
    return history.select(
        "repository", "run_date", "stars",
        F.lag("run_date").over(w).alias("prev_run_date"),
        F.lag("stars").over(w).alias("prev_stars"),
    ).withColumn("delta", F.col("stars") - F.col("prev_stars"))


def repo_run_state(details: DataFrame) -> DataFrame:
    """One row per repository and run: the run's latest record, its latest record with stars, and
    the run's sightings. A plan that needs both a repository's star history and its current
    state can aggregate this once instead of parsing the details twice."""
    from devpulse.plans.snapshots import SNAPSHOT_VALUES
    latest = F.struct(F.col("fetched_at").alias("_o0"), F.col("response_id").alias("_o1"),
                      *[F.col(v) for v in SNAPSHOT_VALUES])
    with_stars = F.when(F.col("stars").isNotNull(),
                        F.struct(F.col("fetched_at").alias("_o0"), F.col("response_id").alias("_o1"), "stars"))
    return details.groupBy("repository", "run_date").agg(
        F.max(latest).alias("_latest"), F.max(with_stars).alias("_stars"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
        F.count(F.lit(1)).alias("n_lookups"))


def trending_repos_by_language(landing: DataFrame, details: DataFrame, runs: int = 4, k: int = 10) -> DataFrame:
    """Repositories gaining the most stars over the last ``runs`` weekly runs, per language.

    Gain is the stars at the latest run inside the window minus the stars at the
    latest run before it; the language is that of the repository's latest
    record. Both come from one aggregate per repository over the per-run state,
    so the details are parsed once. The window's runs come from the distinct
    run dates, whose number grows with time, not with the data.
    """
    run_dates = landing.select("run_date").distinct()
    ranked_runs = run_dates.withColumn("_recency", F.dense_rank().over(Window.orderBy(F.col("run_date").desc())))
    state = repo_run_state(details).join(F.broadcast(ranked_runs), "run_date")
    inside = F.col("_recency") <= runs
    has_stars = F.col("_stars").isNotNull()
    stars_at = F.struct("run_date", F.col("_stars.stars").alias("stars"))
    per_repo = state.groupBy("repository").agg(
        F.max("_latest")["language"].alias("language"),
        F.max(F.when(inside & has_stars, stars_at)).alias("_in"),
        F.max(F.when(~inside & has_stars, stars_at)).alias("_before"),
    ).where(F.col("_in").isNotNull() & F.col("_before").isNotNull())
    gains = per_repo.select("repository", normalize_key("language").alias("language"),
                            (F.col("_in.stars") - F.col("_before.stars")).alias("gain")) \
        .where(F.col("language").isNotNull())
    ranked = top_k_per_group(gains, ["language"], [F.col("gain").desc(), F.col("repository").asc()], k)
    return ranked.select("language", F.col("rank").cast("int").alias("rank"), "repository", "gain")


def missing_or_moved_repos(landing: DataFrame) -> DataFrame:
    """Repositories whose latest answered lookup says 404 or 301, with when they last looked fine.

    One aggregate per repository over the landing: the latest lookup with a
    status, and the latest lookup whose body is a usable detail. Re-delivered
    copies cannot change either maximum.
    """
    rows = landing.withColumnRenamed("request_key", "repository")
    answered = F.when(F.col("status").isNotNull(), F.struct("fetched_at", "response_id", "status"))
    agg = rows.groupBy("repository").agg(
        F.max(answered).alias("_latest"),
        F.max(F.when(detail_usable(F.col("body")), F.col("fetched_at"))).alias("last_ok_at"))
    return agg.where(F.col("_latest.status").isin(404, 301)).select(
        "repository", F.col("_latest.status").alias("status"), F.col("_latest.fetched_at").alias("checked_at"),
        "last_ok_at")


def weekly_repo_growth(snapshot: DataFrame, language: str = "python") -> DataFrame:
    """New repositories of a language per Monday-start week of first sighting, gaps filled with 0.

    Aggregated to one row per week before any window, so the windows run over
    the weeks of the time span, not over repositories. Each week also emits the
    empty weeks up to the next week with repositories, so the series is filled
    in the same pass.
    """
    rows = snapshot.where(normalize_key("language") == F.lit(language.lower().strip()))
    weekly = rows.groupBy(monday_of(F.to_date("first_seen")).alias("week_start")) \
        .agg(F.count(F.lit(1)).cast("bigint").alias("new_repos"))
    by_week = Window.orderBy("week_start")
    nxt = F.col("_next")
    gaps = F.when(nxt > F.date_add("week_start", 7),
                  F.sequence(F.date_add("week_start", 7), F.date_sub(nxt, 7), F.expr("INTERVAL 7 DAYS"))) \
        .otherwise(F.array().cast("array<date>"))
    filled = weekly.withColumn("_next", F.lead("week_start").over(by_week)).select(F.explode(F.concat(
        F.array(F.struct("week_start", "new_repos")),
        F.transform(gaps, lambda d: F.struct(d.alias("week_start"), F.lit(0).cast("bigint").alias("new_repos")))
    )).alias("w")).select("w.*")
    running = filled.withColumn("running_total",
                                F.sum("new_repos").over(by_week.rowsBetween(Window.unboundedPreceding, 0)))
    return running.withColumn(
        "growth_rate", F.col("new_repos") / F.lag("running_total").over(by_week)
    ).select("week_start", "new_repos", F.col("running_total").cast("bigint").alias("running_total"),
             F.col("growth_rate").cast("double").alias("growth_rate"))


def approx_star_percentiles_by_language(snapshot: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of current stars per language (mergeable sketches)."""
    rows = snapshot.where(F.col("stars").isNotNull()).withColumn("language", normalize_or_unknown("language"))
    q = F.percentile_approx("stars", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("language").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "language", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_distinct_repos_per_language_run(hits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct repositories listed per item language and run (HyperLogLog++)."""
    rows = hits.withColumn("language", normalize_or_unknown("language"))
    return rows.groupBy("language", "run_date").agg(
        F.approx_count_distinct("full_name", rsd).alias("approx_repos"))


def analysis_staleness(state: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Stored activity rows beside the latest landed details of the same repository."""
    current = snapshot.select("repository", F.col("stars").alias("current_stars"), "last_seen")
    return state.join(current, "repository", "left").select(
        "repository", "analysis_date",
        F.col("stars").alias("stored_stars"),
        "current_stars",
        (F.col("current_stars") - F.col("stars")).alias("star_delta"),
        F.datediff(F.to_date("last_seen"), F.col("analysis_date")).alias("days_since_analysis"),
    )


def activity_rank_within_language(state: DataFrame) -> DataFrame:
    """Dense rank of stored repositories by activity score within their normalized language.

    Ranks and language totals come from one aggregate per (language, score):
    its windows see the distinct scores of a language, not its rows, so a
    language holding a third of all repositories stays cheap. The figures are
    joined back to the rows on (language, score).
    """
    rows = state.where(F.col("activity_score").isNotNull()).select(
        "repository", normalize_or_unknown("language").alias("language"), "activity_score")
    values = rows.groupBy("language", "activity_score").agg(F.count(F.lit(1)).alias("_n"))
    per_language = Window.partitionBy("language")
    ranked = values.select(
        "language", "activity_score",
        F.dense_rank().over(per_language.orderBy(F.col("activity_score").desc())).cast("int").alias("dense_rank"),
        F.sum(F.col("activity_score") * F.col("_n")).over(per_language).alias("_total"))
    return rows.join(ranked, ["language", "activity_score"]).select(
        "repository", "language", "activity_score", "dense_rank",
        ratio_or_null("activity_score", "_total").alias("share_of_language"))
