"""Question analyses over the question snapshot, the landed pages and the answers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devpulse.config import HARVESTED_TAGS, NEWEST_QUESTIONS_K
from devpulse.functions.columns import answered_flag, exact_seconds_between, monday_of, seconds_between
from devpulse.functions.text import split_tags, title_words
from devpulse.operators.latest import pick_row
from devpulse.operators.quantiles import lower_medians
from devpulse.operators.ranking import rank_all
from devpulse.operators.topk import top_k_per_group


def lower_median(c: str) -> F.Column:
    """The lower median: for an even count, the smaller of the two middle values."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})")


def question_tags(snapshot: DataFrame, *cols: str) -> DataFrame:
    """One row per question and distinct exact part of its tags text (empty parts dropped)."""
    return snapshot.select(*cols, F.explode(split_tags("tags")).alias("tag"))


def tagset_question_stats(questions: DataFrame) -> DataFrame:
    """Per raw tags text: question count, mean answers, mean score and answered share."""
    return questions.groupBy("tags").agg(
        F.count(F.lit(1)).alias("question_count"),
        F.avg(F.col("answer_count").cast("double")).alias("avg_answers"),
        F.avg(F.col("score").cast("double")).alias("avg_score"),
        F.avg(answered_flag("is_answered").cast("double")).alias("answer_ratio"),
    )


def tag_pairs(tags: F.Column) -> F.Column:
    """All unordered pairs of a question's distinct tags as (tag_a < tag_b) structs.

    A question carries a handful of tags, so this stays a few structs per row.
    """
    s = F.array_sort(tags)
    return F.flatten(F.transform(
        s, lambda a, i: F.transform(F.slice(s, i + 2, F.size(s) - i - 1),
                                    lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))


def tag_cooccurrence_pairs(snapshot: DataFrame) -> DataFrame:
    """How many questions carry each pair of different tags."""
    pairs = snapshot.select(F.explode(tag_pairs(split_tags("tags"))).alias("p"))
    return pairs.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b")) \
        .agg(F.count(F.lit(1)).alias("questions"))


def tag_daily_new_questions(snapshot: DataFrame) -> DataFrame:
    return question_tags(snapshot, "question_id", "creation_date") \
        .groupBy("tag", "creation_date").agg(F.count(F.lit(1)).alias("questions"))


def unanswered_share_by_tag(snapshot: DataFrame) -> DataFrame:
    rows = question_tags(snapshot, "question_id", "is_answered", "answer_count")
    return rows.groupBy("tag").agg(
        F.count(F.lit(1)).alias("questions"),
        F.count_if(~F.col("is_answered")).alias("unanswered"),
        F.count_if(F.col("answer_count") == 0).alias("no_answers"),
    ).withColumn("unanswered_share", F.col("unanswered") / F.col("questions"))


def accepted_answer_rate_by_tag(snapshot: DataFrame, answers: DataFrame) -> DataFrame:
    """Per tag: questions with answer records, and the share of them with an accepted answer."""
    per_question = answers.groupBy("question_id").agg(
        F.max(F.coalesce(F.col("is_accepted"), F.lit(False))).alias("has_accepted"))
    rows = question_tags(snapshot, "question_id").join(per_question, "question_id")
    return rows.groupBy("tag").agg(
        F.count(F.lit(1)).alias("with_answers"),
        F.count_if("has_accepted").alias("with_accepted"),
    ).withColumn("accepted_rate", F.col("with_accepted") / F.col("with_answers"))


def first_answer_latency_by_tag(snapshot_full: DataFrame, answers: DataFrame) -> DataFrame:
    """Seconds from a question's creation to its first answer: mean and lower median per tag."""
    first = answers.where(F.col("creation_ts").isNotNull()).groupBy("question_id") \
        .agg(F.min("creation_ts").alias("first_answer_ts"))
    questions = snapshot_full.select(
        "question_id", "creation_ts",
        F.explode(F.array_distinct(F.filter(F.coalesce("tag_list", F.array().cast("array<string>")),
                                            lambda t: t.isNotNull()))).alias("tag"))
    rows = questions.join(first, "question_id").withColumn(
        "latency", seconds_between("creation_ts", "first_answer_ts"))
    means = rows.groupBy("tag").agg(
        F.count(F.lit(1)).alias("answered_questions"),
        F.avg(F.col("latency").cast("double")).alias("avg_seconds"))
    medians = lower_medians(rows, "tag", "latency")
    return means.join(medians, "tag").select("tag", "answered_questions", "avg_seconds", F.col("median").cast("bigint").alias("median_seconds"))


def newest_questions_per_tag(snapshot_full: DataFrame, tags: Sequence[str] = HARVESTED_TAGS,
                             k: int = NEWEST_QUESTIONS_K) -> DataFrame:
    rows = question_tags(snapshot_full, "question_id", "creation_ts", "creation_date", "title") \
        .where(F.col("tag").isin(list(tags)))
    ranked = top_k_per_group(rows, ["tag"], [F.col("creation_ts").desc(), F.col("question_id").asc()], k)
    return ranked.select("tag", F.col("rank").cast("int").alias("rank"), "question_id", "creation_date", "title")


def top_scored_questions_weekly(snapshot: DataFrame, tags: Sequence[str] = HARVESTED_TAGS, k: int = 5) -> DataFrame:
    rows = question_tags(snapshot, "question_id", "score", monday_of("creation_date").alias("week_start")) \
        .where(F.col("tag").isin(list(tags)))
    ranked = top_k_per_group(rows, ["tag", "week_start"], [F.col("score").desc(), F.col("question_id").asc()], k)
    return ranked.select("tag", "week_start", F.col("rank").cast("int").alias("rank"), "question_id", "score")


def title_word_counts(questions: DataFrame, tags: Sequence[str] = HARVESTED_TAGS) -> DataFrame:
    """Per harvested tag and title word: distinct questions whose title has the word."""
    rows = questions.select("question_id", F.explode(split_tags("tags")).alias("tag"), "title") \
        .where(F.col("tag").isin(list(tags)))
    # One row per question, distinct tags and distinct words per row: each (tag, question, word) occurs once.
    words = rows.select("tag", "question_id", F.explode(title_words("title")).alias("word"))
    return words.groupBy("tag", "word").agg(F.count(F.lit(1)).alias("questions"))


def question_view_growth(hits: DataFrame) -> DataFrame:
    """View growth per question between its earliest and latest observation."""
    obs = hits.where(F.col("question_id").isNotNull() & F.col("view_count").isNotNull())
    obs = pick_row(obs, ["response_id", "question_id"], [F.col("position")], ["fetched_at", "view_count"],
                   latest=False)
    per_q = obs.groupBy("question_id").agg(
        F.min(F.struct("fetched_at", "response_id", "view_count")).alias("_first"),
        F.max(F.struct("fetched_at", "response_id", "view_count")).alias("_last"),
    ).where(F.col("_first.fetched_at") != F.col("_last.fetched_at"))
    days = exact_seconds_between("_first.fetched_at", "_last.fetched_at") / 86400
    return per_q.select(
        "question_id",
        F.col("_first.view_count").alias("first_views"),
        F.col("_last.view_count").alias("last_views"),
        days.alias("days"),
    ).withColumn("views_per_day", (F.col("last_views") - F.col("first_views")) / F.col("days"))


def approx_distinct_askers_by_tag(hits: DataFrame, rsd: float = 0.01) -> DataFrame:
    return hits.where(F.col("owner_user_id").isNotNull()).groupBy(F.col("request_key").alias("tag")) \
        .agg(F.approx_count_distinct("owner_user_id", rsd).alias("approx_askers"))


def tag_neighbors_jaccard(snapshot: DataFrame, k: int = 5) -> DataFrame:
    """For each tag, its k most similar tags by Jaccard similarity of their question sets.

    Each question emits every ordered pair of its tags, itself included, so one
    aggregate holds the shared counts and, on the diagonal, each tag's question
    count. Two windows over that aggregate (rows per tag: its neighbours) read
    both tags' counts, so the questions are parsed and shuffled once.
    """
    tags = split_tags("tags")
    ordered = F.flatten(F.transform(tags, lambda a: F.transform(
        tags, lambda b: F.struct(a.alias("tag"), b.alias("neighbor")))))
    counts = snapshot.select(F.explode(ordered).alias("p")) \
        .groupBy(F.col("p.tag").alias("tag"), F.col("p.neighbor").alias("neighbor")) \
        .agg(F.count(F.lit(1)).alias("questions"))
    own = F.max(F.when(F.col("tag") == F.col("neighbor"), F.col("questions")))
    scored = counts.withColumn("n_tag", own.over(Window.partitionBy("tag"))) \
        .withColumn("n_neighbor", own.over(Window.partitionBy("neighbor"))) \
        .where(F.col("tag") != F.col("neighbor"))
    scored = scored.withColumn(
        "jaccard", F.col("questions") / (F.col("n_tag") + F.col("n_neighbor") - F.col("questions")))
    ranked = top_k_per_group(scored, ["tag"], [F.col("jaccard").desc(), F.col("neighbor").asc()], k)
    return ranked.select("tag", F.col("rank").cast("int").alias("rank"), "neighbor", "jaccard",
                         F.col("questions").alias("shared"))


def cooccurrence_edges(snapshot: DataFrame, min_weight: int = 3) -> DataFrame:
    """Tag graph edges (tag_a < tag_b) weighted by shared questions, kept from ``min_weight`` on."""
    return tag_cooccurrence_pairs(snapshot).where(F.col("questions") >= min_weight) \
        .select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"), F.col("questions").alias("weight"))


def tag_weekly_growth(snapshot: DataFrame) -> DataFrame:
    """New questions per tag per Monday week, gaps filled with 0, with running total and growth rate.

    Counts are first reduced to one row per tag and week; the per-tag week
    sequence and the running window then only see the weeks of the time span.
    """
    weekly = question_tags(snapshot, "question_id", monday_of("creation_date").alias("week_start")) \
        .groupBy("tag", "week_start").agg(F.count(F.lit(1)).alias("new_questions"))
    bounds = weekly.groupBy("tag").agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))
    weeks = bounds.select("tag", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    filled = weeks.join(weekly, ["tag", "week_start"], "left") \
        .withColumn("new_questions", F.coalesce("new_questions", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("tag").orderBy("week_start")
    running = filled.withColumn("running_total",
                                F.sum("new_questions").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return running.select(
        "tag", "week_start", "new_questions", F.col("running_total").cast("bigint").alias("running_total"),
        (F.col("new_questions") / F.lag("running_total").over(w)).cast("double").alias("growth_rate"))


def unanswered_backlog_by_tag(snapshot: DataFrame, asked: DataFrame, answers: DataFrame) -> DataFrame:
    """Per tag and day: questions opened, closed by a first answer, and still waiting at the end of the day.

    ``asked`` has the questions whose answers were requested, with the time of each request; the others take no part.
    Openings and closings are counted per day first, so the running sum of a tag only sees the days of the calendar.
    """
    first = answers.where(F.col("creation_ts").isNotNull()).groupBy("question_id").agg(F.to_date(F.min("creation_ts")).alias("answered_on"))
    followed = snapshot.join(asked.select("question_id").distinct(), "question_id").join(first, "question_id", "left")
    closed_on = F.when(F.col("answered_on").isNotNull(), F.greatest("answered_on", "creation_date"))
    events = question_tags(followed.withColumn("closed_on", closed_on), "tags", "creation_date", "closed_on") \
        .select("tag", F.explode(F.array(F.struct(F.col("creation_date").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
                                         F.struct(F.col("closed_on").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))).alias("e")) \
        .where(F.col("e.day").isNotNull()).groupBy("tag", "e.day").agg(F.sum("e.opened").alias("opened"), F.sum("e.closed").alias("closed"))
    end = F.lit(asked.agg(F.max(F.to_date("fetched_at")).alias("end")).first()["end"]).cast("date")
    starts = events.groupBy("tag").agg(F.min("day").alias("start")).where(F.col("start") <= end)
    days = starts.select("tag", F.explode(F.sequence("start", end)).alias("day"))
    filled = days.join(events, ["tag", "day"], "left").na.fill(0, ["opened", "closed"])
    so_far = Window.partitionBy("tag").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select("tag", "day", "opened", "closed", F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("backlog"))


def tag_experts(snapshot: DataFrame, answers: DataFrame) -> DataFrame:
    """All answerers of each tag, ranked by accepted answers, then by score."""
    rows = question_tags(snapshot, "question_id").join(answers.where(F.col("owner_user_id").isNotNull()).drop("tag"), "question_id")
    users = rows.groupBy("tag", F.col("owner_user_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("answers"), F.count_if(F.col("is_accepted")).alias("accepted"),
        F.sum(F.coalesce("score", F.lit(0))).alias("total_score"))
    return rank_all(users, "tag", [F.col("accepted").desc(), F.col("total_score").desc(), F.col("user_id")], "expert_rank")
