"""Incremental loads and monitors over landing folders read as streams.

Each function drains what has landed (``availableNow``), so a scheduler can run
it as often as it likes; a long-running deployment uses the same plans with a
processing-time trigger. Results do not depend on how the landing is split
into micro-batches or where a stream was stopped and restarted:

* re-delivered responses are dropped with streaming state or are harmless to
  the merge that follows;
* merges are order-independent (latest or earliest by an explicit key), so a
  late micro-batch cannot undo a newer one;
* every ``foreachBatch`` write goes to a folder named after the batch id or
  through a table switch, so replaying a batch after a failure rewrites the
  same result.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from devpulse.functions.columns import hour_of
from devpulse.operators.latest import first_row, pick_row
from devpulse.operators.loads import assign_ids, enforce_schema, max_id
from devpulse.operators.validate import REJECT_COLUMNS, parse_body, rejected, rejection_reason
from devpulse.plans.loads import (ACTIVITY_BATCH_SCHEMA, POPULAR_REPOS_SCHEMA, REPO_ANALYSIS_SCHEMA, activity_batches,
                                  latest_nonempty_run, leaderboard_candidates, load_questions, question_extracts)
from devpulse.plans.snapshots import QUESTION_TABLE_SCHEMA
from devpulse.sources import parse
from devpulse.sources.landing import LANDING_SCHEMA, read_landing_stream
from devpulse.sources.run_table import RunTable
from devpulse.sources.warehouse import Warehouse
from devpulse.streaming.sinks import drain, read_batches, write_batch

ENVELOPE_COLUMNS = ["response_id", "run_date", "request_key", "status", "fetched_at", "landed_at"]
DEDUP_SCHEMA = StructType([StructField("source_table", StringType())]
                          + [f for f in LANDING_SCHEMA.fields if f.name in ENVELOPE_COLUMNS])
REJECT_SCHEMA = StructType([
    StructField("source_table", StringType()), StructField("response_id", LongType()),
    StructField("request_key", StringType()), StructField("status", IntegerType()),
    StructField("reason", StringType()),
])
SOURCED_LANDING_SCHEMA = StructType([StructField("source_table", StringType())] + LANDING_SCHEMA.fields)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _sourced_streams(spark: SparkSession, landing_paths: Mapping[str, str], max_files: int | None) -> DataFrame:
    return _union([read_landing_stream(spark, path, max_files).withColumn("source_table", F.lit(name))
                   for name, path in landing_paths.items()])


# --------------------------------------------------------------------------- de-duplicated landing copies

def dedup_deliveries(spark: SparkSession, landing_paths: Mapping[str, str], out_dir: str, checkpoint: str,
                     max_files: int | None = None) -> DataFrame:
    """Passes each landed response on exactly once, into a copy partitioned by landed table.

    Streaming ``dropDuplicates`` keeps the ids seen so far in the state store
    and the file sink commits each micro-batch through its log, so a restart
    neither repeats nor loses a response.
    """
    stream = _sourced_streams(spark, landing_paths, max_files).select("source_table", *ENVELOPE_COLUMNS)
    drain(stream.dropDuplicates(["source_table", "response_id"]), checkpoint, path=out_dir,
          partition_by=["source_table"])
    return read_batches(spark, out_dir, DEDUP_SCHEMA)


# --------------------------------------------------------------------------- quarantine

def quarantine_rejects(spark: SparkSession, landing_paths: Mapping[str, str], out_root: str, checkpoint: str,
                       max_files: int | None = None) -> DataFrame:
    """Routes every unusable response to quarantine with its reason; usable ones go on to ``usable``."""
    streams = []
    for name, path in landing_paths.items():
        s = read_landing_stream(spark, path, max_files).withColumn("_parsed", parse_body(F.col("body")))
        streams.append(s.select(F.lit(name).alias("source_table"), *LANDING_SCHEMA.fieldNames(),
                                rejection_reason(name, F.col("status"), F.col("body"), F.col("_parsed"))
                                .alias("reason")))
    unique = _union(streams).dropDuplicates(["source_table", "response_id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS), f"{out_root}/quarantine",
                    batch_id)
        write_batch(batch.where(F.col("reason").isNull()).select(*SOURCED_LANDING_SCHEMA.fieldNames()),
                    f"{out_root}/usable", batch_id, partition_by=["source_table"])
        batch.unpersist()

    drain(unique, checkpoint, sink)
    return read_batches(spark, f"{out_root}/quarantine", REJECT_SCHEMA)


# --------------------------------------------------------------------------- event-time counts

def _recount_days(wh: Warehouse, table: str, seen_schema: StructType, batch: DataFrame,
                  count: Callable[[DataFrame], DataFrame], day: Column) -> None:
    """Keeps a micro-batch's keys by day and counts the days it touched again, from all their keys.

    A replayed micro-batch keeps its keys twice, which ``count`` must not mind.
    ``day`` gives the day of a row of ``table``.
    """
    seen = f"{wh.root}/{table}_seen"
    batch.persist()
    batch.write.mode("append").partitionBy("day").parquet(seen)
    days = [r["day"] for r in batch.select("day").distinct().collect()]
    batch.unpersist()
    if days:
        recounted = count(read_batches(wh.spark, seen, seen_schema).where(F.col("day").isin(days)))
        wh.replace(table, wh.read(table).where(~day.isin(days)).unionByName(recounted))


TAG_DAY_SCHEMA = StructType([StructField("tag", StringType()), StructField("day", DateType()),
                             StructField("questions", LongType())])
TAG_DAY_TABLE = "tag_daily_counts"
LISTING_SCHEMA = StructType([StructField("tag", StringType()), StructField("question_id", LongType()),
                             StructField("day", DateType())])


def tag_daily_counts(spark: SparkSession, question_path: str, wh: Warehouse, checkpoint: str,
                     lateness_days: int = 30, max_files: int | None = None) -> DataFrame:
    """Distinct questions listed per requested tag and UTC fetch day, with a lateness limit.

    A response that reached the landing more than ``lateness_days`` after it was
    fetched is ignored; every other one counts, in whatever order they arrive.
    """
    wh.ensure(TAG_DAY_TABLE, TAG_DAY_SCHEMA)
    landing = read_landing_stream(spark, question_path, max_files)
    on_time = landing.where(F.col("landed_at") <= F.col("fetched_at") + F.expr(f"INTERVAL {lateness_days} DAYS"))
    listings = parse.question_hits(on_time, dedup=False).where(F.col("question_id").isNotNull()).select(
        F.col("request_key").alias("tag"), "question_id", F.to_date("fetched_at").alias("day"))

    def count(seen: DataFrame) -> DataFrame:
        return seen.distinct().groupBy("tag", "day").agg(F.count(F.lit(1)).alias("questions"))

    drain(listings, checkpoint, lambda batch, _: _recount_days(wh, TAG_DAY_TABLE, LISTING_SCHEMA, batch.distinct(), count,
                                                               F.col("day")))
    return wh.read(TAG_DAY_TABLE)


HOURLY_SCHEMA = StructType([StructField("source_table", StringType()), StructField("window_start", TimestampNTZType()),
                            StructField("responses", LongType()), StructField("errors", LongType())])
HOURLY_TABLE = "hourly_responses"
RESPONSE_SCHEMA = StructType([StructField("source_table", StringType()), StructField("response_id", LongType()),
                              StructField("status", IntegerType()), StructField("window_start", TimestampNTZType()),
                              StructField("day", DateType())])


def status_alerts(spark: SparkSession, landing_paths: Mapping[str, str], wh: Warehouse,
                  checkpoint: str, lateness_hours: int = 48, min_responses: int = 10, max_error_share: float = 0.2,
                  max_files: int | None = None) -> DataFrame:
    """Hourly error share per landed table, flagged when it is high on enough responses.

    Errors are responses with no status or a status other than 200 and 202. A
    response landing more than ``lateness_hours`` after the end of its hour is
    ignored; every other one counts once, in whatever order they arrive. Returns
    (and writes to the ``api_alerts`` table) every hour with a counted response
    and its alert flag.
    """
    responses = _sourced_streams(spark, landing_paths, max_files).withColumn("window_start", hour_of("fetched_at")) \
        .where(F.col("landed_at") <= F.col("window_start") + F.expr(f"INTERVAL {lateness_hours + 1} HOURS")) \
        .select("source_table", "response_id", "status", "window_start", F.to_date("window_start").alias("day"))
    error = ~F.coalesce(F.col("status").isin(200, 202), F.lit(False))

    def count(seen: DataFrame) -> DataFrame:
        return seen.dropDuplicates(["source_table", "response_id"]).groupBy("source_table", "window_start").agg(
            F.count(F.lit(1)).alias("responses"), F.count_if(error).alias("errors"))

    wh.ensure(HOURLY_TABLE, HOURLY_SCHEMA)
    drain(responses, checkpoint, lambda batch, _: _recount_days(wh, HOURLY_TABLE, RESPONSE_SCHEMA, batch, count,
                                                                F.to_date("window_start")))
    alerts = wh.read(HOURLY_TABLE).withColumn(
        "alert", (F.col("responses") >= min_responses) & (F.col("errors") / F.col("responses") > max_error_share))
    return wh.replace("api_alerts", alerts)


# --------------------------------------------------------------------------- latest commit series

LATEST_SERIES_SCHEMA = StructType([
    StructField("repository", StringType()), StructField("response_id", LongType()),
    StructField("fetched_at", TimestampNTZType()), StructField("n_weeks", IntegerType()),
    StructField("total_commits", LongType()),
])
LATEST_SERIES = "commit_latest_series"


def commit_latest_series(spark: SparkSession, commit_path: str, wh: Warehouse, checkpoint: str,
                         max_files: int | None = None) -> DataFrame:
    """Each repository's latest usable commit series, kept current as responses land.

    A streaming max per repository (state: one row per repository) emits the
    repositories that changed in each micro-batch, which are upserted into the
    table. Pending and rejected responses never enter the max.
    """
    series = parse.commit_activity_series(read_landing_stream(spark, commit_path, max_files), dedup=False)
    latest = series.groupBy("repository").agg(
        F.max(F.struct("fetched_at", "response_id", "n_weeks", "total_commits")).alias("l"))
    wh.ensure(LATEST_SERIES, LATEST_SERIES_SCHEMA)

    def sink(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("repository", "l.response_id", "l.fetched_at", "l.n_weeks", "l.total_commits")
        current = wh.read(LATEST_SERIES)
        merged = current.join(changed.select("repository"), "repository", "left_anti").unionByName(changed)
        wh.replace(LATEST_SERIES, enforce_schema(merged, LATEST_SERIES_SCHEMA))

    drain(latest, checkpoint, sink, output_mode="update")
    return wh.read(LATEST_SERIES)


# --------------------------------------------------------------------------- leaderboard insert-ignore

LEADERBOARD_STREAM = "popular_repos_incremental"
_ORDER = ["_from_stream", "_landed_at", "_response_id", "_position"]


def popular_repos_insert(spark: SparkSession, search_path: str, wh: Warehouse, checkpoint: str,
                         initial: DataFrame, max_files: int | None = None) -> DataFrame:
    """Folds landed language-search pages into the leaderboard with insert-ignore.

    Each page's own top-20 are its candidates. A stored name keeps its row; a
    new name gets its earliest-landed candidate (landed_at, response_id,
    position). The merge keeps that order key beside each row, so applying the
    pages in any grouping or order, or applying one twice, gives the same table.
    """
    cols = POPULAR_REPOS_SCHEMA.fieldNames()
    if not wh.exists(LEADERBOARD_STREAM):
        seeded = enforce_schema(initial, POPULAR_REPOS_SCHEMA).select(
            *cols, F.lit(False).alias("_from_stream"), F.lit(None).cast("timestamp_ntz").alias("_landed_at"),
            F.lit(None).cast("bigint").alias("_response_id"), F.lit(None).cast("int").alias("_position"))
        wh.replace(LEADERBOARD_STREAM, seeded)

    def sink(batch: DataFrame, batch_id: int) -> None:
        hits = parse.repo_search_hits(batch, dedup=False, with_landed_at=True)
        candidates = leaderboard_candidates(hits, per=["response_id"]).select(
            *cols, F.lit(True).alias("_from_stream"), F.col("landed_at").alias("_landed_at"),
            F.col("response_id").alias("_response_id"), F.col("position").alias("_position"))
        current = wh.read(LEADERBOARD_STREAM)
        merged = first_row(current.unionByName(candidates), ["name"], [F.col(c) for c in _ORDER],
                           [c for c in cols if c != "name"] + _ORDER)
        wh.replace(LEADERBOARD_STREAM, merged.select(*current.columns))

    drain(read_landing_stream(spark, search_path, max_files), checkpoint, sink)
    return enforce_schema(wh.read(LEADERBOARD_STREAM), POPULAR_REPOS_SCHEMA)


# --------------------------------------------------------------------------- question table refresh

QUESTION_RUN = "stackoverflow_questions_run"


def questions_refresh(spark: SparkSession, question_path: str, wh: Warehouse, out_root: str, checkpoint: str,
                      max_files: int | None = None) -> DataFrame:
    """Rebuilds the question table from the newest daily run once its landed pages are all in.

    Micro-batches only append their pages to a copy partitioned by run (a replay
    may append them twice, which the extract's de-duplication absorbs). The table
    is replaced after the drain, so readers never see a run of which a part is
    still being read. Only runs not older than the table's are read again; late
    pages of an older run are kept but never replace a newer run's table.
    """
    pages_root = f"{out_root}/pages"
    wh.ensure(QUESTION_RUN, StructType([StructField("run_date", DateType())]))
    wh.ensure("stackoverflow_questions", QUESTION_TABLE_SCHEMA)
    drain(read_landing_stream(spark, question_path, max_files), checkpoint,
          lambda batch, _: batch.write.mode("append").partitionBy("run_date").parquet(pages_root))
    pages = read_batches(spark, pages_root, LANDING_SCHEMA)
    current = wh.read(QUESTION_RUN).agg(F.max("run_date").alias("run_date")).first()["run_date"]
    if current is not None:
        pages = pages.where(F.col("run_date") >= F.lit(current))
    extracts = question_extracts(parse.question_hits(pages)).persist()
    newest = extracts.agg(F.max("run_date").alias("run_date")).first()["run_date"]
    if newest is not None:
        load_questions(wh, latest_nonempty_run(extracts), f"{out_root}/staging/{uuid.uuid4().hex[:12]}")
        wh.replace(QUESTION_RUN, spark.createDataFrame([(newest,)], "run_date date"))
    extracts.unpersist()
    return wh.read("stackoverflow_questions")


# --------------------------------------------------------------------------- activity upsert

ACTIVITY_TABLE = "repo_analysis"
ACTIVITY_BASE = "repo_analysis_base"
ACTIVITY_PER_RUN = "repo_activity_per_run"


def repo_activity_upsert(spark: SparkSession, landing_paths: Mapping[str, str], wh: Warehouse, out_root: str,
                         checkpoint: str, initial: DataFrame, max_files: int | None = None) -> DataFrame:
    """Folds landed search, detail and commit responses into the activity table by upsert.

    ``landing_paths`` maps repo_search_pages, repo_detail_responses and
    commit_activity_responses to their landing folders. A micro-batch appends
    its rows to a copy partitioned by source and run (a replay may append them
    twice; the activity rows take maxima and distinct names, so copies do not
    matter), quarantines its unusable responses, and recomputes the activity
    rows of every run it touched from all rows of those runs, replacing those
    runs in a per-run table. The activity table is then the stored rows
    upserted with each repository's row from its newest run, so a late
    response of an older run cannot overwrite a newer run. Stored ids are kept;
    a new repository keeps the id it first got, above every stored id.
    """
    landing_root = f"{out_root}/landing"
    if not wh.exists(ACTIVITY_BASE):
        wh.replace(ACTIVITY_BASE, enforce_schema(initial, REPO_ANALYSIS_SCHEMA))
    if not wh.exists(ACTIVITY_TABLE):
        wh.replace(ACTIVITY_TABLE, wh.read(ACTIVITY_BASE))
    per_run = RunTable(spark, f"{wh.root}/{ACTIVITY_PER_RUN}", ACTIVITY_BATCH_SCHEMA)
    stream = _sourced_streams(spark, landing_paths, max_files)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.write.mode("append").partitionBy("source_table", "run_date").parquet(landing_root)
        rejects = _union([rejected(batch.where(F.col("source_table") == name).drop("source_table"), name)
                          for name in landing_paths])
        write_batch(rejects.dropDuplicates(["source_table", "response_id"]), f"{out_root}/quarantine", batch_id)
        runs = [r["run_date"] for r in batch.select("run_date").distinct().collect()]
        batch.unpersist()
        if not runs:
            return
        landed = read_batches(spark, landing_root, SOURCED_LANDING_SCHEMA).where(F.col("run_date").isin(runs))

        def source(name: str) -> DataFrame:
            return landed.where(F.col("source_table") == name).drop("source_table")

        recomputed = activity_batches(parse.repo_search_hits(source("repo_search_pages")),
                                      source("repo_detail_responses"), source("commit_activity_responses"))
        per_run.replace_runs(recomputed, runs)
        _rebuild_activity_table(wh, per_run.read())

    drain(stream, checkpoint, sink)
    return wh.read(ACTIVITY_TABLE)


def _rebuild_activity_table(wh: Warehouse, per_run: DataFrame) -> None:
    """Base rows upserted with each repository's newest-run row; ids kept across rebuilds."""
    values = [c for c in ACTIVITY_BATCH_SCHEMA.fieldNames() if c not in ("repository",)]
    latest = pick_row(per_run, ["repository"], [F.col("run_date")], values) \
        .withColumn("analysis_date", F.col("run_date"))
    base = wh.read(ACTIVITY_BASE)
    previous = wh.read(ACTIVITY_TABLE)
    known = base.select("repository", "id").unionByName(
        previous.join(base.select("repository"), "repository", "left_anti").select("repository", "id"))
    cols = REPO_ANALYSIS_SCHEMA.fieldNames()
    untouched = base.join(latest.select("repository"), "repository", "left_anti")
    matched = latest.join(known, "repository")
    new = latest.join(known.select("repository"), "repository", "left_anti")
    fresh = assign_ids(new, ["repository"], max_id(known), "id")
    table = untouched.select(*cols).unionByName(matched.select(*cols)).unionByName(fresh.select(*cols))
    wh.replace(ACTIVITY_TABLE, enforce_schema(table, REPO_ANALYSIS_SCHEMA))


# --------------------------------------------------------------------------- by load mode

LOAD_MODES = ("insert_ignore", "upsert", "full_refresh")


def incremental_refresh(spark: SparkSession, landing_paths: Mapping[str, str], wh: Warehouse, out_root: str,
                        checkpoint: str, load_mode: str, initial: DataFrame | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Folds newly landed responses into a stored table with that table's load mode.

    insert_ignore feeds the leaderboard from language-search pages, upsert the
    activity table from search, detail and commit responses, full_refresh the
    question table from question pages. Append is not offered: a replayed
    micro-batch would append its rows twice.
    """
    if load_mode == "insert_ignore":
        return popular_repos_insert(spark, landing_paths["repo_search_pages"], wh, checkpoint, initial, max_files)
    if load_mode == "upsert":
        return repo_activity_upsert(spark, landing_paths, wh, out_root, checkpoint, initial, max_files)
    if load_mode == "full_refresh":
        return questions_refresh(spark, landing_paths["question_pages"], wh, out_root, checkpoint, max_files)
    raise ValueError(f"load_mode must be one of {LOAD_MODES}, not {load_mode!r}")
