"""Current state of repositories and questions from the landed responses.

A repository is looked up in many runs and a question is listed under each of
its tags in many daily fetches. The snapshots keep the latest usable state per
key with a grouped max (see ``operators.latest``), never a window, so a key
that is fetched far more often than others stays cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DecimalType, IntegerType, LongType, StringType,
                               StructField, StructType)

from devpulse.config import HARVESTED_TAGS
from devpulse.functions.columns import answers_per_view, quantize
from devpulse.functions.text import join_tags
from devpulse.operators.latest import pick_row

SNAPSHOT_VALUES = ["full_name", "stars", "forks", "open_issues", "language", "language_absent", "updated_at",
                   "pushed_at", "archived", "topics", "license"]

LATEST_REPO_SNAPSHOT_COLUMNS = ["repository", "stars", "forks", "open_issues", "language", "updated_at",
                                "archived", "first_seen", "last_seen", "n_lookups"]

QUESTION_TABLE_SCHEMA = StructType([
    StructField("question_id", LongType()),
    StructField("title", StringType()),
    StructField("tags", StringType()),
    StructField("view_count", IntegerType()),
    StructField("answer_count", IntegerType()),
    StructField("score", IntegerType()),
    StructField("creation_date", DateType()),
    StructField("is_answered", BooleanType()),
    StructField("answer_ratio", DecimalType(10, 4)),
])
QUESTION_TABLE_COLUMNS = QUESTION_TABLE_SCHEMA.fieldNames()


def latest_repo_snapshot_full(details: DataFrame) -> DataFrame:
    """Per repository: its latest usable detail (latest fetched_at, ties larger response_id) with
    first and last sighting and lookup count. ``details`` is ``sources.parse.parse_repo_details``."""
    return pick_row(
        details, ["repository"], [F.col("fetched_at"), F.col("response_id")], SNAPSHOT_VALUES,
        extra=[F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
               F.count(F.lit(1)).alias("n_lookups")])


def latest_repo_snapshot(details: DataFrame) -> DataFrame:
    return latest_repo_snapshot_full(details).select(*LATEST_REPO_SNAPSHOT_COLUMNS)


def project_questions(items: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Question items to the stored question table's columns and types.

    Absent or null text becomes '', counts become 0, ``is_answered`` false.
    ``answer_ratio`` is answers per view, 0 unless views are positive.
    """
    views = F.coalesce(F.col("view_count"), F.lit(0))
    answers = F.coalesce(F.col("answer_count"), F.lit(0))
    return items.select(
        F.col("question_id").cast("bigint").alias("question_id"),
        F.coalesce(F.col("title"), F.lit("")).alias("title"),
        join_tags("tags").alias("tags"),
        views.cast("int").alias("view_count"),
        answers.cast("int").alias("answer_count"),
        F.coalesce(F.col("score"), F.lit(0)).cast("int").alias("score"),
        F.to_date("creation_ts").alias("creation_date"),
        F.coalesce(F.col("is_answered"), F.lit(False)).alias("is_answered"),
        quantize(answers_per_view(answers, views), 4).alias("answer_ratio"),
        *keep,
    )


def latest_question_items(hits: DataFrame) -> DataFrame:
    """Per question: the item of the latest fetch (ties larger response_id, then smaller position)."""
    valid = hits.where(F.col("question_id").isNotNull() & F.col("creation_ts").isNotNull())
    return pick_row(
        valid, ["question_id"], [F.col("fetched_at"), F.col("response_id"), -F.col("position")],
        ["title", "tags", "view_count", "answer_count", "score", "creation_ts", "is_answered"])


def latest_question_snapshot_full(hits: DataFrame) -> DataFrame:
    """The question snapshot plus the raw tag array (``tag_list``) and ``creation_ts`` of the same item."""
    items = latest_question_items(hits).withColumn("tag_list", F.col("tags"))
    return project_questions(items, keep=["tag_list", "creation_ts"])


def latest_question_snapshot(hits: DataFrame) -> DataFrame:
    return latest_question_snapshot_full(hits).select(*QUESTION_TABLE_COLUMNS)


def carries_any_tag(tag_list: str, tags: Sequence[str]) -> F.Column:
    """The raw tag array holds one of ``tags`` as an exact element."""
    return F.coalesce(F.arrays_overlap(F.col(tag_list), F.array(*[F.lit(t) for t in tags])), F.lit(False))


def question_table(snapshot_full: DataFrame, tags: Sequence[str] = HARVESTED_TAGS) -> DataFrame:
    """The stored question table: snapshot rows carrying one of the harvested tags."""
    return snapshot_full.where(carries_any_tag("tag_list", tags))
