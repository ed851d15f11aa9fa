"""Repository statistics per language beside question statistics per tag.

Both sides are aggregated before they are joined, so the join only sees one
row per language and one row per tag; the language-to-tag map is a literal
map expression, not a join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from devpulse.config import LANGUAGE_TAG_MAP, MAPPED_LANGUAGES
from devpulse.functions.columns import answered_flag, map_language_to_tag, normalize_key, quantize, ratio_or_null
from devpulse.functions.text import split_tags_normalized

CORRELATION_SCHEMA = StructType([
    StructField("language", StringType()),
    StructField("avg_stars", DecimalType(10, 2)),
    StructField("total_commits", LongType()),
    StructField("question_count", LongType()),
    StructField("avg_answers", DecimalType(10, 2)),
    StructField("avg_score", DecimalType(10, 2)),
    StructField("answer_ratio", DecimalType(10, 4)),
    StructField("questions_per_star", DecimalType(10, 4)),
    StructField("commits_per_question", DecimalType(10, 2)),
])
CORRELATION_COLUMNS = CORRELATION_SCHEMA.fieldNames()
CORRELATION_TABLE_SCHEMA = StructType([StructField("id", LongType())] + CORRELATION_SCHEMA.fields)


def language_repo_stats(repos: DataFrame) -> DataFrame:
    """Per raw stored language (NULL its own group): repositories, mean stars, summed commits."""
    return repos.groupBy("language").agg(
        F.count(F.lit(1)).alias("repo_count"),
        F.avg(F.col("stars").cast("double")).alias("avg_stars"),
        F.sum(F.col("total_commits_last_year").cast("bigint")).alias("total_commits"),
    )


def _question_side(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("question_count"),
        F.avg(F.col("answer_count").cast("double")).alias("avg_answers"),
        F.avg(F.col("score").cast("double")).alias("avg_score"),
        F.avg(answered_flag("is_answered").cast("double")).alias("answer_ratio"),
    )


def round_figures(joined: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Ratios from the unrounded means, then every figure rounded to its stored type."""
    return joined.select(
        *keep,
        "language",
        quantize("avg_stars", 2).alias("avg_stars"),
        F.col("total_commits").cast("bigint").alias("total_commits"),
        F.col("question_count").cast("bigint").alias("question_count"),
        quantize("avg_answers", 2).alias("avg_answers"),
        quantize("avg_score", 2).alias("avg_score"),
        quantize("answer_ratio", 4).alias("answer_ratio"),
        quantize(F.when(F.col("avg_stars") != 0, F.col("question_count") / F.col("avg_stars")), 4)
        .alias("questions_per_star"),
        quantize(ratio_or_null("total_commits", "question_count"), 2).alias("commits_per_question"),
    )


def language_correlation(repos: DataFrame, questions: DataFrame,
                         tag_map: Mapping[str, str] = LANGUAGE_TAG_MAP) -> DataFrame:
    """The weekly correlation as the project stores it.

    Repositories are grouped by their raw language and normalized afterwards, so
    'Java' and 'java' stay two rows; questions are grouped by their whole tags
    text, so only questions with a single tag match a language.
    """
    per_language = repos.groupBy("language").agg(
        F.avg(F.col("stars").cast("double")).alias("avg_stars"),
        F.sum(F.col("total_commits_last_year").cast("bigint")).alias("total_commits"))
    per_language = per_language.withColumn("language", normalize_key("language")) \
        .where(F.col("language").isin(list(tag_map))) \
        .withColumn("tag", map_language_to_tag("language", tag_map))
    per_tags = _question_side(questions, "tags").withColumn("tag", normalize_key("tags")).drop("tags")
    return round_figures(per_language.join(per_tags, "tag"))


def language_correlation_by_tag(repos: DataFrame, questions: DataFrame,
                                languages: Sequence[str] = MAPPED_LANGUAGES) -> DataFrame:
    """The corrected correlation: languages normalized before grouping, each question counted
    under every one of its tags, and c# matched to the c# tag."""
    per_language = repos.withColumn("language", normalize_key("language")) \
        .where(F.col("language").isin(list(languages))) \
        .groupBy("language").agg(
            F.avg(F.col("stars").cast("double")).alias("avg_stars"),
            F.sum(F.col("total_commits_last_year").cast("bigint")).alias("total_commits"))
    tagged = questions.select("answer_count", "score", "is_answered",
                              F.explode(split_tags_normalized("tags")).alias("language"))
    return round_figures(per_language.join(_question_side(tagged, "language"), "language"))


def stars_questions_pearson(correlation: DataFrame) -> DataFrame:
    """Pearson's r of mean stars and question count over the corrected correlation rows."""
    x = F.col("avg_stars").cast("double")
    y = F.col("question_count").cast("double")
    stats = correlation.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp(x, y).alias("cov"),
        F.stddev_samp(x).alias("sx"),
        F.stddev_samp(y).alias("sy"),
    )
    defined = (F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0)
    return stats.select(
        "n", F.when(defined, F.try_divide(F.col("cov"), F.col("sx") * F.col("sy"))).alias("pearson_r"))
