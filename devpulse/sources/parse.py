"""Parsers of the five landed response kinds into typed rows.

Bodies are parsed with declared schemas (``from_json``). A field of the wrong
JSON type becomes NULL on its own, and so do the fields of a list element that
is no object; a body that does not parse gives NULL for every field. Shape checks use the first character of the text and
``json_object_keys`` (top-level keys of an object, NULL for text of another
shape), so an absent key can be told from an explicit null and each body is
parsed as few times as possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, LongType, StringType, StructField, StructType)

from devpulse.functions.columns import epoch_to_ts, iso_to_ts
from devpulse.operators.latest import pick_row
from devpulse.sources.landing import distinct_responses

SEARCH_ITEM = StructType([
    StructField("full_name", StringType()),
    StructField("language", StringType()),
    StructField("stargazers_count", LongType()),
    StructField("forks_count", LongType()),
    StructField("open_issues_count", LongType()),
    StructField("created_at", StringType()),
    StructField("updated_at", StringType()),
    StructField("pushed_at", StringType()),
])
SEARCH_BODY = StructType([StructField("items", ArrayType(SEARCH_ITEM))])

DETAIL_BODY = StructType([
    StructField("full_name", StringType()),
    StructField("language", StringType()),
    StructField("stargazers_count", LongType()),
    StructField("forks_count", LongType()),
    StructField("open_issues_count", LongType()),
    StructField("archived", BooleanType()),
    StructField("topics", ArrayType(StringType())),
    StructField("license", StructType([StructField("key", StringType()), StructField("name", StringType())])),
    StructField("created_at", StringType()),
    StructField("updated_at", StringType()),
    StructField("pushed_at", StringType()),
])

WEEK = StructType([
    StructField("days", ArrayType(LongType())),
    StructField("total", LongType()),
    StructField("week", LongType()),
])
WEEKS = ArrayType(WEEK)

QUESTION_ITEM = StructType([
    StructField("question_id", LongType()),
    StructField("title", StringType()),
    StructField("tags", ArrayType(StringType())),
    StructField("view_count", LongType()),
    StructField("answer_count", LongType()),
    StructField("score", LongType()),
    StructField("is_answered", BooleanType()),
    StructField("owner", StructType([StructField("user_id", LongType())])),
    StructField("creation_date", LongType()),
    StructField("last_activity_date", LongType()),
])
QUESTION_BODY = StructType([StructField("items", ArrayType(QUESTION_ITEM))])

ANSWER_ITEM = StructType([
    StructField("answer_id", LongType()),
    StructField("question_id", LongType()),
    StructField("is_accepted", BooleanType()),
    StructField("score", LongType()),
    StructField("creation_date", LongType()),
    StructField("owner", StructType([StructField("user_id", LongType())])),
])
ANSWER_BODY = StructType([StructField("items", ArrayType(ANSWER_ITEM))])

ENVELOPE = ["response_id", "run_date", "request_key", "request_order", "status", "fetched_at"]


def is_json_object(body: Column) -> Column:
    """True when the text is a JSON object (checked cheaply before parsing it)."""
    return F.coalesce(body.rlike(r"^\s*\{"), F.lit(False))


def object_keys(body: Column) -> Column:
    """Top-level keys of a JSON object; NULL for any other or broken text."""
    return F.json_object_keys(body)


def _each_element(texts: Column, element: StructType) -> Column:
    """JSON texts parsed one by one, so that a broken one costs only its own fields."""
    return F.transform(texts, lambda text: F.from_json(text, element))


def body_items(body: Column, schema: StructType) -> Column:
    """The ``items`` list of a JSON object; NULL when the body is no object or has no such list.

    An element that is no object makes the typed parse drop the whole list. Only then are the elements parsed on their own.
    """
    texts = F.from_json(body, "items array<string>")["items"]
    items = F.coalesce(F.from_json(body, schema)["items"], _each_element(texts, schema["items"].dataType.elementType))
    return F.when(is_json_object(body), items)


def _items_pages(landing: DataFrame, schema: StructType, require_ok_status: bool, dedup: bool = True) -> DataFrame:
    pages = distinct_responses(landing) if dedup else landing
    if require_ok_status:
        pages = pages.where(F.col("status") == 200)
    extra = [c for c in ("landed_at",) if c in landing.columns]
    parsed = pages.where(is_json_object(F.col("body"))).select(
        *ENVELOPE, *extra, body_items(F.col("body"), schema).alias("items"))
    return parsed.where(F.col("items").isNotNull())


def repo_search_hits(landing: DataFrame, dedup: bool = True, with_landed_at: bool = False) -> DataFrame:
    """One typed row per repository listed on a valid search page, with its 0-based position.

    With ``dedup`` off, re-delivered pages are not dropped (a stream drops them with state).
    """
    pages = _items_pages(landing, SEARCH_BODY, require_ok_status=True, dedup=dedup)
    extra = ["landed_at"] if with_landed_at else []
    hits = pages.select(*ENVELOPE, *extra, F.posexplode("items").alias("position", "item"))
    return hits.select(
        "response_id", "run_date", "request_key", "request_order", "fetched_at", *extra,
        F.col("position").cast("int").alias("position"),
        F.col("item.full_name").alias("full_name"),
        F.col("item.language").alias("language"),
        F.col("item.stargazers_count").alias("stargazers_count"),
        F.col("item.forks_count").alias("forks_count"),
        F.col("item.open_issues_count").alias("open_issues_count"),
        iso_to_ts("item.created_at").alias("created_at"),
        iso_to_ts("item.updated_at").alias("updated_at"),
        iso_to_ts("item.pushed_at").alias("pushed_at"),
    )


def detail_usable(body: Column) -> Column:
    """A detail is usable when its body is a JSON object without a top-level ``message`` key."""
    keys = object_keys(body)
    return F.coalesce(keys.isNotNull() & ~F.array_contains(keys, "message"), F.lit(False))


def parse_repo_details(landing: DataFrame) -> DataFrame:
    """Usable repository details with every field the analyses read (topics and license included)."""
    responses = distinct_responses(landing).withColumn("keys", object_keys(F.col("body")))
    usable = responses.where(F.col("keys").isNotNull() & ~F.array_contains("keys", "message"))
    parsed = usable.select(*ENVELOPE, "keys", F.from_json("body", DETAIL_BODY).alias("d"))
    return parsed.select(
        "response_id", "run_date",
        F.col("request_key").alias("repository"),
        "fetched_at", "status",
        F.col("d.full_name").alias("full_name"),
        F.col("d.stargazers_count").alias("stars"),
        F.col("d.forks_count").alias("forks"),
        F.col("d.open_issues_count").alias("open_issues"),
        F.col("d.language").alias("language"),
        (~F.array_contains("keys", "language")).alias("language_absent"),
        F.col("d.archived").alias("archived"),
        iso_to_ts("d.created_at").alias("created_at"),
        iso_to_ts("d.updated_at").alias("updated_at"),
        iso_to_ts("d.pushed_at").alias("pushed_at"),
        F.col("d.topics").alias("topics"),
        F.when(F.col("d.license").isNull(), F.lit("none"))
         .otherwise(F.coalesce(F.col("d.license.key"), F.lit("none"))).alias("license"),
    )


REPO_DETAIL_RECORD_COLUMNS = [
    "response_id", "run_date", "repository", "fetched_at", "full_name", "stars", "forks", "open_issues",
    "language", "language_absent", "archived", "created_at", "updated_at", "pushed_at",
]


def repo_detail_records(landing: DataFrame) -> DataFrame:
    return parse_repo_details(landing).select(*REPO_DETAIL_RECORD_COLUMNS)


def _array_text(body: Column) -> Column:
    return F.coalesce(body.rlike(r"^\s*\["), F.lit(False))


def _empty_object_text(body: Column) -> Column:
    return F.coalesce(body.rlike(r"^\s*\{\s*\}\s*$"), F.lit(False))


def commit_weeks(body: Column) -> Column:
    """The week structs of a commit body: parsed for an array, empty for ``{}``, NULL for anything else.

    A body that starts like an array but does not parse gives NULL, so one
    parse both validates and reads the series.
    """
    weeks = F.coalesce(F.from_json(body, WEEKS), _each_element(F.from_json(body, "array<string>"), WEEK))
    return F.when(_array_text(body), weeks) \
        .when(_empty_object_text(body), F.array().cast(WEEKS))


def commit_series_usable(status: Column, body: Column, weeks: Column | None = None) -> Column:
    """Not pending (202), and the body is a JSON array or an object with no keys."""
    weeks = commit_weeks(body) if weeks is None else weeks
    return F.coalesce(status != 202, F.lit(True)) & weeks.isNotNull()


def parse_commit_weeks(landing: DataFrame, dedup: bool = True) -> DataFrame:
    """Usable commit-activity responses with their parsed week structs (one parse per body)."""
    responses = distinct_responses(landing) if dedup else landing
    parsed = responses.select(*ENVELOPE, commit_weeks(F.col("body")).alias("weeks"))
    usable = parsed.where(commit_series_usable(F.col("status"), None, F.col("weeks")))
    return usable.select(*ENVELOPE, F.col("request_key").alias("repository"), "weeks")


def week_totals(weeks: Column) -> Column:
    """Each week's total in array order, a missing or null total counting as 0."""
    return F.transform(weeks, lambda w: F.coalesce(w["total"], F.lit(0).cast("bigint")))


def commit_activity_series(landing: DataFrame, dedup: bool = True) -> DataFrame:
    """One row per usable weekly-commit response with its totals; pending and broken responses give none."""
    weeks = parse_commit_weeks(landing, dedup)
    totals = week_totals(F.col("weeks"))
    return weeks.select(
        "response_id", "run_date", "repository", "status", "fetched_at",
        F.size("weeks").cast("int").alias("n_weeks"),
        totals.alias("week_totals"),
        F.aggregate(totals, F.lit(0).cast("bigint"), lambda acc, x: acc + x).alias("total_commits"),
    )


def latest_commit_weeks(landing: DataFrame, days: bool = True) -> DataFrame:
    """Each repository's latest usable series (latest fetched_at, ties larger response_id).

    A grouped max of a struct: partial aggregation keeps one candidate per
    repository per task, so a repository that is polled over and over does not
    pile up in one task. Re-delivered copies are equal, so the landing is not
    de-duplicated first; that saves a shuffle of the largest landing. The max
    sorts whole series in memory: without the ``days`` of each week they take a
    third of the room.
    """
    weeks = parse_commit_weeks(landing, dedup=False)  # a re-delivered copy cannot change a max
    if not days:
        weeks = weeks.withColumn("weeks", F.transform("weeks", lambda w: F.struct(w["total"].alias("total"), w["week"].alias("week"))))
    return pick_row(weeks, ["repository"], [F.col("fetched_at"), F.col("response_id")],
                    ["run_date", "status", "weeks"])


def question_hits(landing: DataFrame, dedup: bool = True) -> DataFrame:
    """One typed row per question listed on a page whose body holds an items array (status not checked)."""
    pages = _items_pages(landing, QUESTION_BODY, require_ok_status=False, dedup=dedup)
    hits = pages.select(*ENVELOPE, F.posexplode("items").alias("position", "item"))
    return hits.select(
        "response_id", "run_date", "request_key", "request_order", "fetched_at",
        F.col("position").cast("int").alias("position"),
        F.col("item.question_id").alias("question_id"),
        F.col("item.title").alias("title"),
        F.col("item.tags").alias("tags"),
        F.col("item.view_count").alias("view_count"),
        F.col("item.answer_count").alias("answer_count"),
        F.col("item.score").alias("score"),
        F.col("item.is_answered").alias("is_answered"),
        F.col("item.owner.user_id").alias("owner_user_id"),
        epoch_to_ts("item.creation_date").alias("creation_ts"),
        epoch_to_ts("item.last_activity_date").alias("last_activity_ts"),
    )


def answer_hits(landing: DataFrame) -> DataFrame:
    pages = _items_pages(landing, ANSWER_BODY, require_ok_status=False)
    hits = pages.select(*ENVELOPE, F.posexplode("items").alias("position", "item"))
    return hits.select(
        "response_id", "run_date", "fetched_at", F.col("position").cast("int").alias("position"),
        F.col("item.answer_id").alias("answer_id"),
        F.col("item.question_id").alias("question_id"),
        epoch_to_ts("item.creation_date").alias("creation_ts"),
        F.col("item.score").alias("score"),
        F.col("item.is_accepted").alias("is_accepted"),
        F.col("item.owner.user_id").alias("owner_user_id"),
    )


def answer_records(landing: DataFrame) -> DataFrame:
    """Latest known state of every answer: the item of the latest-fetched page listing it."""
    return latest_answers(answer_hits(landing)).drop("owner_user_id")


def asked_questions(landing: DataFrame) -> DataFrame:
    """(question_id, fetched_at) for every question that a readable page of answers was requested for."""
    pages = _items_pages(landing, ANSWER_BODY, require_ok_status=False, dedup=False)
    ids = F.transform(F.split("request_key", ";"), lambda i: i.try_cast("bigint"))
    return pages.select(F.explode(F.array_distinct(ids)).alias("question_id"), "fetched_at").where(F.col("question_id").isNotNull())


def latest_answers(answer_items: DataFrame) -> DataFrame:
    """One row per answer id from its listing in the latest-fetched page (ties: larger response id,
    then smaller position)."""
    hits = answer_items.where(F.col("answer_id").isNotNull())
    return pick_row(hits, ["answer_id"],
                    [F.col("fetched_at"), F.col("response_id"), -F.col("position")],
                    ["question_id", "creation_ts", "score", "is_accepted", "owner_user_id"])
