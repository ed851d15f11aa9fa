"""Finding questions by the words of their titles: duplicates and full-text search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.functions.text import split_tags, title_word_list, title_words
from devpulse.operators.set_similarity import similar_sets
from devpulse.operators.topk import top_k_per_group


def duplicate_candidates(snapshot: DataFrame, threshold: float = 0.8) -> DataFrame:
    """For each question, the most similar earlier question that shares a tag and nearly all title words.

    Questions with the same words are one set, so a title that many share is compared once. Of such a set only the
    earliest question of each tag can be an answer: it precedes whatever any other of them precedes.
    """
    titled = snapshot.select("question_id", "creation_date", F.array_sort(title_words("title")).alias("words"), split_tags("tags").alias("tags")) \
        .where((F.size("words") > 0) & (F.size("tags") > 0)) \
        .withColumn("id", F.array_join("words", " ")).withColumn("asked", F.struct("creation_date", "question_id"))
    tagged = titled.select("id", "asked", F.explode("tags").alias("tag"))
    first = tagged.groupBy("id", "tag").agg(F.min("asked").alias("first"))
    sets = titled.select("id", F.col("words").alias("elements")).distinct()
    near = similar_sets(sets, threshold)
    links = near.join(first.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id"), "tag", "similarity").agg(F.min("first").alias("first")) \
        .unionByName(first.withColumn("similarity", F.lit(1.0)))
    found = tagged.join(links, ["id", "tag"]).where(F.col("first") < F.col("asked"))
    # The highest similarity wins, then the earliest candidate.
    best = found.groupBy("asked.question_id").agg(F.min(F.struct((-F.col("similarity")).alias("distance"), "first")).alias("best"))
    return best.select("question_id", F.col("best.first.question_id").alias("duplicate_of"), (-F.col("best.distance")).alias("similarity"))


#: Okapi BM25: how soon repeats of a word stop counting, and how much a title's length matters.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def search_titles(snapshot: DataFrame, texts: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` titles most relevant to each search text, by Okapi BM25, best first.

    Only the searched words become postings (word, question, repeats); the other words of a title count by their number.
    """
    spark = snapshot.sparkSession
    asked = spark.createDataFrame([(t,) for t in dict.fromkeys(texts)], "search_text string") \
        .select("search_text", F.explode(title_words("search_text")).alias("word"))
    titles = snapshot.select("question_id", title_word_list("title").alias("words")).withColumn("length", F.size("words")).where(F.col("length") > 0)
    size = titles.agg(F.count(F.lit(1)).alias("titles"), F.avg("length").alias("mean_length")).first()
    # The search texts come from the caller, so their words are few and reach every task.
    wanted = F.broadcast(asked.select("word").distinct())
    postings = titles.select("question_id", "length", F.explode("words").alias("word")).join(wanted, "word") \
        .groupBy("word", "question_id", "length").agg(F.count(F.lit(1)).alias("f"))
    spread = postings.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (size["titles"] - F.col("n") + 0.5) / (F.col("n") + 0.5))
    damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / (size["mean_length"] or 1.0))
    weight = rarity * (SATURATION + 1) * F.col("f") / (F.col("f") + damping)
    scored = postings.join(F.broadcast(spread), "word").join(F.broadcast(asked), "word") \
        .groupBy("search_text", "question_id").agg(F.round(F.sum(weight), 6).alias("score"))
    ranked = top_k_per_group(scored, ["search_text"], [F.col("score").desc(), F.col("question_id")], k)
    return ranked.select("search_text", F.col("rank").cast("int").alias("rank"), "question_id", "score")
