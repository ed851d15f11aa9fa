"""Repository activity of every run: what becomes of each searched repository, and how late responses change it.

One classification decides about a repository: it either gets its row in the run's
batch or a reason why it was left out. The batch, the reject report and the merge of
late responses all read it, so they cannot disagree.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from devpulse.config import ACTIVITY_SEARCH_KEY, MIN_STARS, PUSHED_AFTER, SEARCHED_LANGUAGES
from devpulse.functions.columns import activity_score, avg_weekly_commits, commits_per_star, iso_to_ts
from devpulse.sources.landing import distinct_responses
from devpulse.sources.parse import (DETAIL_BODY, SEARCH_BODY, body_items, commit_series_usable, commit_weeks, object_keys,
                                    week_totals)
from devpulse.sources.run_table import RunTable

KEY = ["run_date", "repository"]
NEWS = ["listed", "detail", "stats"]

REJECTS_SCHEMA = StructType([
    StructField("load_name", StringType()),
    StructField("run_date", DateType()),
    StructField("request_key", StringType()),
    StructField("response_id", LongType()),
    StructField("reason", StringType()),
])


def _news(hits: DataFrame, details: DataFrame, commits: DataFrame, search_key: str, pushed_after: datetime.date,
          min_stars: int, keys: Sequence[str]) -> DataFrame:
    """What the responses say about each repository: listed by the search, its latest detail, its latest statistics.

    Each response is reduced to its figures before the shuffle. Re-delivered copies cannot change a maximum, so the
    landings need no de-duplication.
    """
    def keyed(df: DataFrame, name: str) -> list:
        own = {"run_date": F.col("run_date"), "repository": F.col(name), "landed_on": F.to_date("landed_at") if "landed_on" in keys else None}
        return [own[k].alias(k) for k in keys]

    def others(name: str, like: DataFrame) -> list:
        return [F.col(n) if n == name else F.lit(None).cast(types[n]).alias(n) for n in NEWS]

    listed = hits.where((F.col("request_key") == search_key) & (F.to_date("pushed_at") > F.lit(pushed_after))
                        & (F.col("stargazers_count") > min_stars) & F.col("full_name").isNotNull()) \
        .select(*keyed(hits, "full_name"), F.lit(True).alias("listed"))
    fields = details.withColumn("keys", object_keys(F.col("body"))).withColumn("d", F.from_json("body", DETAIL_BODY))
    detail = fields.select(*keyed(details, "request_key"), F.struct(
        "fetched_at", "response_id",
        F.coalesce(~F.array_contains("keys", "message"), F.lit(False)).alias("usable"),
        F.coalesce("d.stargazers_count", F.lit(0)).alias("stars"),
        F.coalesce("d.forks_count", F.lit(0)).alias("forks"),
        F.coalesce("d.open_issues_count", F.lit(0)).alias("open_issues"),
        F.when(~F.array_contains("keys", "language"), F.lit("Unknown")).otherwise(F.col("d.language")).alias("language"),
        iso_to_ts("d.updated_at").alias("last_updated")).alias("detail"))
    series = commits.withColumn("weeks", commit_weeks(F.col("body")))
    totals = week_totals(F.col("weeks"))
    stats = series.select(*keyed(commits, "request_key"), F.struct(
        "fetched_at", "response_id",
        F.coalesce(F.col("status") == 202, F.lit(False)).alias("pending"),
        commit_series_usable(F.col("status"), None, F.col("weeks")).alias("usable"),
        F.aggregate(totals, F.lit(0).cast("bigint"), lambda a, x: a + x).alias("total"),
        F.size("weeks").alias("n_weeks")).alias("stats"))
    types = {"listed": "boolean", "detail": detail.schema["detail"].dataType, "stats": stats.schema["stats"].dataType}
    frames = [df.select(*keys, *others(name, df)) for name, df in zip(NEWS, (listed, detail, stats))]
    return frames[0].unionByName(frames[1]).unionByName(frames[2]).groupBy(*keys).agg(*[F.max(n).alias(n) for n in NEWS])


def _judged(news: DataFrame) -> DataFrame:
    """Adds the first reason that leaves a searched repository out, and the response at fault."""
    reason = F.when(F.col("detail").isNull(), "detail_missing").when(~F.col("detail.usable"), "detail_rejected") \
        .when(F.col("stats").isNull(), "stats_missing").when(F.col("stats.pending"), "stats_pending") \
        .when(~F.col("stats.usable"), "stats_rejected")
    fault = F.when(F.col("reason") == "detail_rejected", F.col("detail.response_id")) \
        .when(F.col("reason").startswith("stats_"), F.col("stats.response_id"))
    return news.withColumn("reason", reason).withColumn("response_id", fault)


def _figures() -> list:
    """The batch columns of a repository that is not left out, after its run and name."""
    average = avg_weekly_commits("stats.total", "stats.n_weeks")
    return [
        F.col("detail.stars").cast("int").alias("stars"),
        F.col("detail.forks").cast("int").alias("forks"),
        F.col("stats.total").cast("int").alias("total_commits_last_year"),
        average.alias("avg_weekly_commits"),
        F.col("detail.open_issues").cast("int").alias("open_issues"),
        F.col("detail.language").alias("language"), F.col("detail.last_updated").alias("last_updated"),
        commits_per_star("stats.total", "detail.stars").alias("commits_per_star"),
        activity_score(average, "detail.open_issues").alias("activity_score"),
    ]


def activity_outcomes(hits: DataFrame, details: DataFrame, commits: DataFrame, search_key: str = ACTIVITY_SEARCH_KEY,
                      pushed_after: datetime.date = PUSHED_AFTER, min_stars: int = MIN_STARS) -> DataFrame:
    """One row per run and searched repository, with its latest responses and the reason if it is left out."""
    news = _news(hits, details, commits, search_key, pushed_after, min_stars, KEY)
    return _judged(news.where("listed"))


def outcome_batches(outcomes: DataFrame) -> DataFrame:
    """The activity rows of every run, before any upsert: one per repository that is not left out."""
    return outcomes.where(F.col("reason").isNull()).select(*KEY, *_figures())


def activity_batches(hits: DataFrame, details: DataFrame, commits: DataFrame, **selection) -> DataFrame:
    """The activity rows of every run, before any upsert: one row per run and searched repository.

    A repository is kept when the run's latest detail lookup is usable and the run's latest commit poll is a usable
    series (not pending, not an error).
    """
    return outcome_batches(activity_outcomes(hits, details, commits, **selection))


def outcome_rejects(outcomes: DataFrame) -> DataFrame:
    """The searched repositories that a run leaves out."""
    return outcomes.where(F.col("reason").isNotNull()).select(
        F.lit("repo_analysis").alias("load_name"), "run_date", F.col("repository").alias("request_key"), "response_id", "reason")


def search_page_rejects(pages: DataFrame, languages: Sequence[str] = SEARCHED_LANGUAGES,
                        search_key: str = ACTIVITY_SEARCH_KEY) -> DataFrame:
    """The search pages that the leaderboard and activity loads cannot read."""
    load = F.when(F.col("request_key") == search_key, "repo_analysis").when(F.col("request_key").isin(list(languages)), "popular_repos")
    reason = F.when(F.coalesce(F.col("status") != 200, F.lit(True)), "bad_status") \
        .when(body_items(F.col("body"), SEARCH_BODY).isNull(), "no_items")
    asked = distinct_responses(pages.where(F.col("request_key").isin([search_key, *languages])))
    return asked.select(load.alias("load_name"), "run_date", "request_key", "response_id", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


# --------------------------------------------------------------------------- late responses

def activity_versions(hits: DataFrame, details: DataFrame, commits: DataFrame) -> DataFrame:
    """Every version of every activity row: one per landing day that brought news of the repository.

    ``row`` holds the figures as known at the end of that day, NULL while the repository is left out, and ``before``
    those of the version before. The window of a repository and run only sees its landing days.
    """
    news = _news(hits, details, commits, ACTIVITY_SEARCH_KEY, PUSHED_AFTER, MIN_STARS, [*KEY, "landed_on"])
    days = Window.partitionBy(*KEY).orderBy("landed_on")
    so_far = days.rowsBetween(Window.unboundedPreceding, 0)
    known = _judged(news.select(*KEY, "landed_on", *[F.max(n).over(so_far).alias(n) for n in NEWS]))
    row = F.when(F.col("listed") & F.col("reason").isNull(), F.struct(*_figures()))
    return known.select(*KEY, "landed_on", row.alias("row")).withColumn("before", F.lag("row").over(days))


def run_changes(versions: DataFrame) -> DataFrame:
    """Per landing day and run that it changed: repositories added, removed and changed, and how many the run has then."""
    kinds = {"added": F.col("before").isNull(), "removed": F.col("row").isNull()}
    kinds["changed"] = ~kinds["added"] & ~kinds["removed"]
    daily = versions.where(~F.col("row").eqNullSafe(F.col("before"))).groupBy("landed_on", "run_date") \
        .agg(*[F.count_if(c).alias(n) for n, c in kinds.items()])
    so_far = Window.partitionBy("run_date").orderBy("landed_on").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("repositories", F.sum(F.col("added") - F.col("removed")).over(so_far))


def merge_landed_runs(table: RunTable, versions: DataFrame) -> list[datetime.date]:
    """Brings the activity table up to the landed responses and returns the runs that it had to replace.

    Stored and recomputed rows are compared by a digest per run, so merging the same responses again replaces nothing.
    """
    latest = versions.groupBy(*KEY).agg(F.max_by(F.struct("row"), "landed_on").alias("last")).where(F.col("last.row").isNotNull()) \
        .select(*KEY, "last.row.*").persist()
    try:
        runs = table.differing_runs(latest)
        if runs:
            table.replace_runs(latest.where(F.col("run_date").isin(runs)), runs)
        return runs
    finally:
        latest.unpersist()
