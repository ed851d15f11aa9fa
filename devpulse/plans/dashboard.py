"""The dashboard table and the stored-table summaries it is read with.

The dashboard as the project defines it joins every repository row to every
question row whose tag list contains its language and to every stored
correlation row of the language, then averages. Taken literally that join is
repositories x questions x correlation rows per language, on a key with few,
hot values. Here each side is aggregated to one row per language first and the
figures are recombined; every row of a language is repeated equally often in
the literal join, so the means are the same and the count is a product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.functions.columns import normalize_key
from devpulse.functions.text import split_tags_as_stored_text, split_tags_normalized

DASHBOARD_COLUMNS = ["language", "avg_stars", "avg_commits", "question_count", "answer_ratio", "questions_per_star"]

# The separator the dashboard splits stored tags on. Tags are stored joined with
# ',' alone, so in practice every tags text is a single element.
DASHBOARD_TAG_SEPARATOR = ", "


def _repo_side(repos: DataFrame, key) -> DataFrame:
    return repos.groupBy(key.alias("language")).agg(
        F.count(F.lit(1)).alias("n_r"),
        F.sum(F.col("stars").cast("double")).alias("_stars_sum"),
        F.count("stars").alias("_stars_n"),
        F.sum(F.col("avg_weekly_commits").cast("double")).alias("_commits_sum"),
        F.count("avg_weekly_commits").alias("_commits_n"),
    )


def _question_side(questions: DataFrame, elements) -> DataFrame:
    rows = questions.select("question_id", "answer_ratio", F.explode(elements).alias("language"))
    return rows.groupBy("language").agg(
        F.count("question_id").alias("n_q"),
        F.sum(F.col("answer_ratio").cast("double")).alias("_ratio_sum"),
        F.count("answer_ratio").alias("_ratio_n"),
    )


def _mean(sum_col: str, n_col: str) -> F.Column:
    return F.try_divide(F.col(sum_col), F.col(n_col).cast("double"))


def dashboard_refresh(repos: DataFrame, questions: DataFrame, correlation: DataFrame,
                      tag_separator: str = DASHBOARD_TAG_SEPARATOR) -> DataFrame:
    """Per (stored repository language, correlation questions_per_star): the dashboard figures.

    A repository row matches a question when its language equals one of the
    question's tags split on ``tag_separator``.
    """
    r = _repo_side(repos, F.col("language"))
    q = _question_side(questions, split_tags_as_stored_text("tags", tag_separator))
    c = correlation.groupBy("language", "questions_per_star").agg(F.count(F.lit(1)).alias("n_c"))
    joined = r.join(q, "language", "left").join(c, "language", "left")
    q_rows = F.coalesce(F.col("n_q"), F.lit(0))
    c_rows = F.coalesce(F.col("n_c"), F.lit(1))
    return joined.select(
        "language",
        _mean("_stars_sum", "_stars_n").alias("avg_stars"),
        _mean("_commits_sum", "_commits_n").alias("avg_commits"),
        (F.col("n_r") * q_rows * c_rows).cast("bigint").alias("question_count"),
        _mean("_ratio_sum", "_ratio_n").alias("answer_ratio"),
        F.col("questions_per_star").cast("double").alias("questions_per_star"),
    )


def dashboard_question_fanout(repos: DataFrame, questions: DataFrame, correlation: DataFrame,
                              tag_separator: str = DASHBOARD_TAG_SEPARATOR) -> DataFrame:
    """Per raw repository language: the size of the literal dashboard join and its factors."""
    r = repos.groupBy("language").agg(F.count(F.lit(1)).alias("repos"))
    q = _question_side(questions, split_tags_as_stored_text("tags", tag_separator)) \
        .select("language", F.col("n_q").alias("matched_questions"))
    c = correlation.groupBy("language").agg(F.count(F.lit(1)).alias("matched_correlations"))
    joined = r.join(q, "language", "left").join(c, "language", "left")
    mq = F.coalesce(F.col("matched_questions"), F.lit(0)).cast("bigint")
    mc = F.coalesce(F.col("matched_correlations"), F.lit(0)).cast("bigint")
    return joined.select(
        "language", "repos", mq.alias("matched_questions"), mc.alias("matched_correlations"),
        (F.col("repos") * F.greatest(mq, F.lit(1)) * F.greatest(mc, F.lit(1))).alias("join_rows"))


def dashboard_normalized(repos: DataFrame, questions: DataFrame, correlation_by_tag: DataFrame) -> DataFrame:
    """The corrected dashboard: one row per normalized language, each question counted once."""
    r = _repo_side(repos.where(F.col("language").isNotNull()), normalize_key("language"))
    q = _question_side(questions, split_tags_normalized("tags", drop_empty=True))
    c = correlation_by_tag.select("language", F.col("questions_per_star").cast("double").alias("questions_per_star"))
    joined = r.join(q, "language", "left").join(c, "language", "left")
    return joined.select(
        "language",
        _mean("_stars_sum", "_stars_n").alias("avg_stars"),
        _mean("_commits_sum", "_commits_n").alias("avg_commits"),
        F.coalesce(F.col("n_q"), F.lit(0)).cast("bigint").alias("question_count"),
        _mean("_ratio_sum", "_ratio_n").alias("answer_ratio"),
        "questions_per_star",
    )


def language_activity(repos: DataFrame) -> DataFrame:
    """Mean activity score per stored language value, exactly as stored (NULL its own row)."""
    return repos.groupBy("language").agg(
        F.try_divide(F.sum(F.col("activity_score").cast("double")),
                     F.count("activity_score").cast("double")).alias("avg_activity"))
