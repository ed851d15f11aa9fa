"""Preparation of a document corpus for language-model training, stage by stage.

Every stage takes the documents that the one before it left. ``run`` writes each
stage's result to the shared work folder, so that a stage is computed once and a
failure does not repeat the earlier ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.llm import decontaminate, exact_dedup, language_id, packing, simhash
from devpulse.llm.queries import table, tokenizer_definition
from devpulse.llm.storage import written
from devpulse.session import new_work_dir


#: A key for every row, since document ids may be missing or repeated.
ROW = "__corpus_row__"
#: Row keys that are sent to every task at most, about 32 MB.
MOST_SENT = 2_000_000


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Writes the documents with a key of their own each, so that every later read sees the same keys."""
    return written(docs.withColumn(ROW, F.monotonically_increasing_id()), "keyed-documents")


def without(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose row keys are not among ``dropped``.

    Up to ``MOST_SENT`` keys are counted and then sent to every task, so that the texts stay where they are; more are
    matched by a shuffle.
    """
    dropped = written(dropped, "dropped-rows")
    return keyed.join(F.broadcast(dropped) if dropped.count() <= MOST_SENT else dropped, ROW, "left_anti")


def keep_first(keyed: DataFrame, groups: DataFrame) -> DataFrame:
    """Keeps one row of each group: the one with the smallest document id. ``groups`` has the key and group of every row."""
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    first = groups.join(keyed.select(ROW, "doc_id"), ROW).groupBy("group").agg(F.min_by(ROW, order).alias(ROW)).select(ROW)
    copies = groups.select(ROW).join(first, ROW, "left_anti")
    return without(keyed, copies).drop(ROW)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without letters and those whose text fits no known language better than chance.

    Without any labels no language is known, and only texts without letters go.
    """
    languages, trigrams = language_id.fit_trigrams(docs)
    if not languages:
        return docs.where(language_id.has_letters(F.col("text")))
    keyed = with_row_keys(docs)
    found = language_id.identify(keyed, languages, trigrams, ROW, F.col("text"), F.col("source"), F.lower("lang"))
    rejected = found.where(F.col("language") == language_id.UNDETERMINED).select(ROW)
    return without(keyed, rejected).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of those with the same text up to white space."""
    index = f"text_digests_{uuid.uuid4().hex[:12]}"
    exact_dedup.open_index(spark, index, new_work_dir(spark, "digest-index"))
    keyed = with_row_keys(docs)
    groups = written(exact_dedup.deduplicate(keyed, index, ROW).select(ROW, F.col("text_sha256").alias("group")), "exact-groups")
    return keep_first(keyed, groups).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    keyed = with_row_keys(docs)
    groups = written(simhash.near_duplicates(keyed, id_col=ROW).select(ROW, F.col("component_id").alias("group")), "near-groups")
    return keep_first(keyed, groups).select(docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts benchmark passages out of the texts; a document that consists of nothing else goes."""
    found = decontaminate.find_passages(docs, table(spark, data_dir, "benchmark"), clean=True)
    kept = found.where((F.col("n_hit") == 0) | (F.col("n_hit") < F.col("n_words")))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assigns every document's tokens their place in training sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_definition("word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact de-duplication", drop_exact_copies),
    ("near de-duplication", drop_near_copies),
    ("benchmark decontamination", cut_benchmark_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder and returns the packed pieces."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
