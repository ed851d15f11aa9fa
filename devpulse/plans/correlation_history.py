"""The corrected language correlation of every past run, rebuilt from the landing.

Every run is seen as it was: each repository with its latest activity row up to the run, each question with its latest
listing up to the run. A repository or question only changes some runs, so each change is counted once, as a difference
against what it replaces, and the runs follow by running sums. All summed figures are whole numbers, so nothing is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from devpulse.config import HARVESTED_TAGS, MAPPED_LANGUAGES
from devpulse.functions.columns import answered_flag, normalize_key
from devpulse.functions.text import join_tags, split_tags_normalized
from devpulse.plans.correlation import CORRELATION_SCHEMA, round_figures
from devpulse.plans.snapshots import carries_any_tag

DATED_CORRELATION_SCHEMA = StructType([StructField("run_date", DateType()), *CORRELATION_SCHEMA.fields])


def _changes(versions: DataFrame, languages: Column, figures: Sequence[str]) -> DataFrame:
    """Sums per run and language of what each version adds and takes away.

    ``versions`` has ``now`` and ``before``, structs of the figures and the ``languages`` they count for.
    """
    def signed(version: str, sign: int) -> Column:
        own = F.filter(F.coalesce(F.col(f"{version}.languages"), F.array().cast("array<string>")), lambda t: F.array_contains(languages, t))
        return F.transform(own, lambda t: F.struct(t.alias("language"), F.lit(sign).cast("long").alias("items"),
                                                   *[(sign * F.col(f"{version}.{f}")).alias(f) for f in figures]))

    return versions.select("run_date", F.explode(F.concat(signed("now", 1), signed("before", -1))).alias("c")) \
        .groupBy("run_date", "c.language").agg(*[F.sum(f"c.{f}").alias(f) for f in ("items", *figures)])


def correlation_by_run(batches: DataFrame, hits: DataFrame, runs: Sequence, languages: Sequence[str] = MAPPED_LANGUAGES,
                       tags: Sequence[str] = HARVESTED_TAGS) -> DataFrame:
    """One row per run of ``runs`` (ascending, those of ``batches``) and language with repositories and questions by then."""
    known = F.array(*[F.lit(x) for x in languages])
    order = Window.partitionBy("repository").orderBy("run_date")
    repo = F.struct(F.array(normalize_key("language")).alias("languages"), F.col("stars").cast("long").alias("stars"),
                    F.col("total_commits_last_year").cast("long").alias("commits"))
    repos = _changes(batches.select("run_date", "repository", repo.alias("now")).withColumn("before", F.lag("now").over(order)), known, ["stars", "commits"])

    calendar = F.array(*[F.lit(r) for r in runs])
    listed = hits.where(F.col("question_id").isNotNull() & F.col("creation_ts").isNotNull()) \
        .withColumn("run_date", F.array_min(F.filter(calendar, lambda r: r >= F.col("run_date")))).where(F.col("run_date").isNotNull())
    counted = F.when(carries_any_tag("tags", tags), split_tags_normalized(join_tags("tags"))).otherwise(F.array().cast("array<string>"))
    item = F.struct("fetched_at", "response_id", (-F.col("position")).alias("place"), counted.alias("languages"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(a) for c, a in (("answer_count", "answers"), ("score", "score"))],
                    answered_flag("is_answered").cast("long").alias("answered"))
    order = Window.partitionBy("question_id").orderBy("run_date")
    latest = listed.groupBy("question_id", "run_date").agg(F.max(item).alias("item")) \
        .withColumn("now", F.max("item").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    questions = _changes(latest.withColumn("before", F.lag("now").over(order)), known, ["answers", "score", "answered"])

    grid = batches.sparkSession.range(1).select(F.explode(calendar).alias("run_date")).select("run_date", F.explode(known).alias("language"))
    so_far = Window.partitionBy("language").orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    sums = grid.join(repos.withColumnRenamed("items", "repos"), ["run_date", "language"], "left") \
        .join(questions.withColumnRenamed("items", "questions"), ["run_date", "language"], "left") \
        .select("run_date", "language", *[F.sum(c).over(so_far).alias(c) for c in ("repos", "stars", "commits", "questions", "answers", "score", "answered")])
    means = {"avg_stars": ("stars", "repos"), "avg_answers": ("answers", "questions"), "avg_score": ("score", "questions"), "answer_ratio": ("answered", "questions")}
    rows = sums.where((F.col("repos") > 0) & (F.col("questions") > 0)).select(
        "run_date", "language", F.col("commits").alias("total_commits"), F.col("questions").alias("question_count"),
        *[(F.col(a) / F.col(b)).alias(name) for name, (a, b) in means.items()])
    return round_figures(rows, keep=["run_date"])
