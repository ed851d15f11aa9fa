"""Whether every scheduled run of the loads has all the pages it needs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.config import ACTIVITY_SEARCH_KEY, HARVESTED_TAGS, SEARCHED_LANGUAGES
from devpulse.sources.parse import QUESTION_BODY, SEARCH_BODY, body_items


def _load_runs(pages: DataFrame, usable: F.Column, load_name: str, keys: Sequence[str], every_days: int) -> DataFrame:
    """One row per run that took place or should have, with the expected keys it has no usable page for."""
    landed = pages.where(F.col("request_key").isin(list(keys))).groupBy("run_date").agg(F.collect_set(F.when(usable, F.col("request_key"))).alias("found"))
    span = landed.agg(F.min("run_date").alias("first"), F.max("run_date").alias("last")).where(F.col("first").isNotNull())
    due = span.select(F.explode(F.sequence("first", "last", F.expr(f"INTERVAL {every_days} DAYS"))).alias("run_date"))
    expected = F.array_sort(F.array(*[F.lit(k) for k in keys]))
    missing = F.array_except(expected, F.coalesce("found", F.array().cast("array<string>")))
    return due.join(landed, "run_date", "full").select(
        F.lit(load_name).alias("load_name"), "run_date", F.size(expected).cast("int").alias("expected"), missing.alias("missing"),
        (F.size(missing) == 0).alias("complete"))


def run_completeness(search_pages: DataFrame, question_pages: DataFrame) -> DataFrame:
    """Every run of the leaderboard, activity and question loads, also those of which nothing landed."""
    searched = (F.col("status") == 200) & body_items(F.col("body"), SEARCH_BODY).isNotNull()
    asked = body_items(F.col("body"), QUESTION_BODY).isNotNull()
    return _load_runs(search_pages, searched, "popular_repos", SEARCHED_LANGUAGES, 7) \
        .unionByName(_load_runs(search_pages, searched, "repo_analysis", [ACTIVITY_SEARCH_KEY], 7)) \
        .unionByName(_load_runs(question_pages, asked, "stackoverflow_questions", HARVESTED_TAGS, 1))
