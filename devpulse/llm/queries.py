"""The operators applied to the tables of a data folder: ``query(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.llm import (collocations, context_mixing, decontaminate, exact_dedup, language_id, packing, simhash, token_counts, toxicity,
                          url_filter)
from devpulse.session import new_work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file; ``folder`` defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts among all documents, through a new digest index."""
    index = f"text_digests_{uuid.uuid4().hex[:12]}"
    exact_dedup.open_index(spark, index, new_work_dir(spark, "digest-index"))
    return exact_dedup.deduplicate(table(spark, data_dir, "documents"), index)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages of ten words, and of which items."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, table(spark, data_dir, "benchmark"))
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose fingerprints of 3-word shingles differ in at most 3 bits, directly or in steps."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, by its text, its markup and its address."""
    languages, trigrams = language_id.fit_trigrams(table(spark, data_dir, "documents"))
    pages = table(spark, data_dir, "pages")
    return language_id.identify(pages, languages, trigrams, "page_id", language_id.visible_text(F.col("html")),
                                language_id.url_host(F.col("url")), language_id.declared_language(F.col("html")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens go when all documents are packed into sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_definition("word_bpe_49k.json"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, through a new count cache."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer_definition("byte_bpe_50k.json"),
                                     new_work_dir(spark, "token-count-cache"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is; a quarter of them, by a checksum of the id, is held out from learning."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    weights, intercept = toxicity.train(docs.where(~held_out), table(spark, data_dir, "labels").where(~held_out))
    found = toxicity.score(docs, weights, intercept)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a language model; a fifth of them, by a checksum of the id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    found = context_mixing.score_texts(table(spark, data_dir, "documents"), ~held_out)
    return found.withColumn("held_out", held_out)


#: Address rules for web pages: sections in some languages, and three corners of one site.
PAGE_RULES = [url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "example.org", "/es/"), url_filter.Rule("block", "example.org", "/en/1"),
              url_filter.Rule("allow", "com", "/fr/"), url_filter.Rule("block", "com", "/de/")]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each web page may enter the corpus, by its address and its host's place in the link graph."""
    return url_filter.judge_pages(table(spark, data_dir, "pages"), PAGE_RULES)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of two or three words in each language."""
    return collocations.top_collocations(collocations.mine_collocations(table(spark, data_dir, "documents")))
