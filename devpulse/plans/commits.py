"""Weekly commit analyses over the landed commit-activity responses.

The commit landing is the largest table and one repository is polled far more
often than the rest. Everything here first reduces it to one series per
repository with a grouped max (map-side combined), and only then explodes weeks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.config import MAPPED_LANGUAGES
from devpulse.functions.columns import epoch_to_day, monday_of, normalize_or_unknown
from devpulse.functions.text import split_tags
from devpulse.operators.latest import last_row
from devpulse.sources.parse import week_totals


def _zero() -> F.Column:
    return F.lit(0).cast("bigint")


def _sum_array(arr) -> F.Column:
    return F.aggregate(arr, _zero(), lambda acc, x: acc + x)


def weekly_lists(series: DataFrame) -> DataFrame:
    """Replaces the parsed ``weeks`` of each series by three lists: ``week_starts``, ``commits`` and ``active_days``.

    Elements without a week are skipped; two elements of the same week add up.
    Plain lists take a sixth of the memory of the parsed weeks, so they are what
    is sorted, shuffled and joined; rows per week are made last.
    """
    dated = F.filter("weeks", lambda w: w["week"].isNotNull())
    days = F.transform(dated, lambda w: epoch_to_day(w["week"]))
    totals = week_totals(dated)
    active = F.transform(dated, lambda w: F.size(F.filter(
        F.coalesce(w["days"], F.array().cast("array<bigint>")), lambda d: d > 0)))
    rest = [c for c in series.columns if c != "weeks"]
    lists = series.select(*rest, days.alias("_days"), totals.alias("_totals"), active.alias("_active"))

    def by_week(values: str, kind: str) -> F.Column:
        pairs = F.arrays_zip(F.col("_days").alias("day"), F.col(values).alias("value"))
        added = F.transform(F.array_distinct("_days"), lambda day: F.aggregate(
            F.filter(pairs, lambda p: p["day"].eqNullSafe(day)), F.lit(0).cast(kind), lambda acc, p: acc + p["value"]))
        return F.when(F.size(F.array_distinct("_days")) == F.size("_days"), F.col(values)).otherwise(added)

    return lists.select(*rest, F.array_distinct("_days").alias("week_starts"), by_week("_totals", "bigint").alias("commits"),
                        by_week("_active", "int").alias("active_days"))


def latest_weekly_lists(series: DataFrame, lists: Sequence[str] = ("week_starts", "commits")) -> DataFrame:
    """Those ``lists`` of ``weekly_lists`` for each repository's latest series (latest fetched_at, ties larger response_id).

    ``series`` is ``sources.parse.parse_commit_weeks``; re-delivered copies may stay in it.
    """
    return last_row(weekly_lists(series), ["repository"], [F.col("fetched_at"), F.col("response_id")], lists)


def weekly_rows(lists: DataFrame) -> DataFrame:
    """One row per repository and week of its ``weekly_lists``."""
    rows = lists.select("repository", F.explode(F.arrays_zip("week_starts", "commits", "active_days")).alias("w"))
    return rows.select("repository", F.col("w.week_starts").alias("week_start"), "w.commits", "w.active_days")


def repo_weekly_commits(latest_weeks: DataFrame) -> DataFrame:
    """One row per repository and week of its latest usable series.

    ``latest_weeks`` is ``sources.parse.latest_commit_weeks``, one row per repository.
    """
    return weekly_rows(weekly_lists(latest_weeks))


def language_weekly_commits(lists: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Weekly commit volume per normalized repository language (repositories without details left out).

    ``lists`` is ``latest_weekly_lists``: a repository finds its language once, not once a week.
    """
    langs = snapshot.select("repository", normalize_or_unknown("language").alias("language"))
    weeks = lists.join(langs, "repository").select("language", F.explode(F.arrays_zip("week_starts", "commits")).alias("w"))
    # A repository has one element per week, so counting elements counts distinct repositories.
    return weeks.groupBy("language", F.col("w.week_starts").alias("week_start")).agg(
        F.count(F.lit(1)).alias("repos"), F.sum("w.commits").alias("commits"))


def repo_commit_rolling_avg(lists: DataFrame, weeks: int = 4) -> DataFrame:
    """Trailing mean over the row and up to ``weeks - 1`` earlier rows of the same repository.

    ``lists`` is ``latest_weekly_lists``. Each repository has one series of about a year
    of weeks, so the means are taken within its list and no rows are sorted.
    """
    ordered = lists.select("repository", F.sort_array(F.arrays_zip("week_starts", "commits")).alias("s"))

    def mean(i: F.Column) -> F.Column:
        values = [F.coalesce(F.get("s", i - back)["commits"].cast("double"), F.lit(0.0)) for back in reversed(range(weeks))]
        return reduce(add, values) / F.least(i + 1, F.lit(weeks))

    rows = ordered.select("repository", F.explode(F.transform("s", lambda w, i: F.struct(
        w["week_starts"].alias("week_start"), w["commits"].alias("commits"), mean(i).alias("rolling_avg")))).alias("w"))
    return rows.select("repository", "w.week_start", "w.commits", "w.rolling_avg")


def repo_commit_trend(latest_weeks: DataFrame) -> DataFrame:
    """Least-squares line through each latest series (x = week index, y = week total)."""
    y = F.transform(week_totals(F.col("weeks")), lambda v: v.cast("double"))
    rows = latest_weeks.select("repository", y.alias("y")).withColumn("n", F.size("y")).where(F.col("n") >= 2)
    n = F.col("n").cast("double")
    sx = n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    sy = F.aggregate("y", F.lit(0.0), lambda a, v: a + v)
    sxy = F.aggregate(F.transform("y", lambda v, i: v * i), F.lit(0.0), lambda a, v: a + v)
    fit = rows.withColumn("sy", sy).withColumn("sxy", sxy)
    slope = (n * F.col("sxy") - sx * F.col("sy")) / (n * sxx - sx * sx)
    fit = fit.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * sx) / n)
    mean = F.col("sy") / n
    ss_tot = F.aggregate(F.transform("y", lambda v: (v - mean) * (v - mean)), F.lit(0.0), lambda a, v: a + v)
    ss_res = F.aggregate(
        F.transform("y", lambda v, i: (v - (F.col("intercept") + F.col("slope") * i)) *
                    (v - (F.col("intercept") + F.col("slope") * i))),
        F.lit(0.0), lambda a, v: a + v)
    constant = F.array_max("y") == F.array_min("y")
    return fit.select(
        "repository", F.col("n").cast("int").alias("n_weeks"), "slope", "intercept",
        F.when(constant, F.lit(None).cast("double")).otherwise(1 - ss_res / ss_tot).alias("r2"))


def dormant_popular_repos(latest_weeks: DataFrame, snapshot: DataFrame, weeks: int = 12,
                          min_stars: int = 1000) -> DataFrame:
    """Repositories with at least ``min_stars`` stars and no commits in their last ``weeks`` weeks."""
    totals = week_totals(F.col("weeks"))
    series = latest_weeks.select("repository", "weeks", totals.alias("totals")) \
        .where(F.size("totals") >= weeks)
    dormant = series.where(_sum_array(F.slice("totals", -weeks, weeks)) == 0)
    active_weeks = F.filter("weeks", lambda w: F.coalesce(w["total"], _zero()) > 0)
    last_active = F.array_max(F.transform(active_weeks, lambda w: w["week"]))
    dormant = dormant.select("repository", epoch_to_day(last_active).alias("last_active_week"))
    popular = snapshot.where(F.col("stars") >= min_stars).select("repository", "stars", "language")
    return dormant.join(popular, "repository").select("repository", "stars", "language", "last_active_week")


def pending_stats_repos(landing: DataFrame) -> DataFrame:
    """Repositories whose latest commit poll of a run was still pending (202), with polling effort.

    One grouped aggregate per (run, repository); partial aggregation keeps the
    repository that is polled over and over from landing whole in one task.
    Re-delivered copies are counted once by counting distinct response ids.
    """
    rows = landing.withColumnRenamed("request_key", "repository")
    pending = F.coalesce(F.col("status") == 202, F.lit(False))
    agg = rows.groupBy("run_date", "repository").agg(
        F.max(F.struct("fetched_at", "response_id", "status")).alias("_latest"),
        F.count_distinct(F.when(pending, F.col("response_id"))).alias("polls"),
        F.min(F.when(pending, F.col("fetched_at"))).alias("first_poll"),
        F.max(F.when(pending, F.col("fetched_at"))).alias("last_poll"),
    )
    return agg.where(F.col("_latest.status") == 202).select("run_date", "repository", "polls", "first_poll",
                                                            "last_poll")


def language_weekly_questions_vs_commits(snapshot: DataFrame, lang_weekly: DataFrame,
                                         languages: Sequence[str] = MAPPED_LANGUAGES) -> DataFrame:
    """New questions per language tag per Monday week beside that language's weekly commits.

    Commit weeks start on Sunday; a Sunday week is reported under the Monday after it.
    """
    langs = list(languages)
    questions = snapshot.select(F.explode(split_tags("tags")).alias("language"),
                                monday_of("creation_date").alias("week_start")) \
        .where(F.col("language").isin(langs)) \
        .groupBy("language", "week_start").agg(F.count(F.lit(1)).alias("questions"))
    commits = lang_weekly.where(F.col("language").isin(langs)).select(
        "language", monday_of(F.date_add("week_start", 1)).alias("week_start"), "commits") \
        .groupBy("language", "week_start").agg(F.sum("commits").alias("commits"))
    joined = questions.join(commits, ["language", "week_start"], "full_outer")
    return joined.select("language", "week_start",
                         F.coalesce("questions", _zero()).alias("questions"),
                         F.coalesce("commits", _zero()).alias("commits"))


def weekly_commit_forecast(weekly: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Next week's commits per language: the sum of its repositories' own forecasts.

    Repositories are polled in different weeks, so the last weeks of a language's
    total miss some of them. Each repository's whole series gets its own
    least-squares line, which is read off at the week after the newest one of
    all, never below zero; a series of one week stays at its value.
    """
    target = weekly.agg(F.date_add(F.max("week_start"), 7)).scalar()
    x = (F.datediff("week_start", F.lit("1970-01-04").cast("date")) / 7).cast("double")
    y = F.col("commits").cast("double")
    fit = weekly.groupBy("repository").agg(F.avg(x).alias("x"), F.avg(y).alias("y"), F.var_pop(x).alias("spread"),
                                           F.covar_pop(x, y).alias("shared"))
    slope = F.when(F.col("spread") > 0, F.col("shared") / F.col("spread")).otherwise(F.lit(0.0))
    lines = fit.withColumn("slope", slope).withColumn("forecast_week_start", target)
    ahead = F.datediff("forecast_week_start", F.lit("1970-01-04").cast("date")) / 7 - F.col("x")
    expected = F.greatest(F.col("y") + F.col("slope") * ahead, F.lit(0.0))
    languages = snapshot.select("repository", normalize_or_unknown("language").alias("language"))
    return lines.withColumn("expected", expected).join(languages, "repository") \
        .groupBy("language", "forecast_week_start").agg(
            F.sum("expected").alias("forecast_commits"), F.sum("y").alias("mean_weekly_commits"),
            F.sum("slope").alias("trend_slope"), F.count(F.lit(1)).alias("repos"))
