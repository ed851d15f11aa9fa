"""Token counts with a persistent cache keyed by content and tokenizer digests.

A count depends on nothing but the text and the tokenizer's definition, so it is
stored under the SHA-256 of both. A run joins its documents to the stored
counts, encodes each distinct text that is missing once, and appends those
counts for later runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.llm.text_arrays import text_slices
from devpulse.llm.tokenizing import piece_tokenizer

CACHE_SCHEMA = "text_sha256 string, n_tokens bigint, tokenizer_sha256 string"


def read_cache(spark: SparkSession, path: str, tokenizer_sha256: str) -> DataFrame:
    """The stored counts of one tokenizer version; an empty table before the first run."""
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").partitionBy("tokenizer_sha256").parquet(path)
    return spark.read.schema(CACHE_SCHEMA).parquet(path).where(F.col("tokenizer_sha256") == tokenizer_sha256) \
        .select("text_sha256", "n_tokens")


def encode_counts(texts: DataFrame, definition: str) -> DataFrame:
    """(text_sha256, n_tokens) for each row of (text_sha256, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_tokenizer(definition)
        for batch in batches:
            for part in text_slices(batch, "text"):
                _, offsets = tokenizer.encode(part["text"])
                yield pa.RecordBatch.from_arrays([part["text_sha256"], pa.array(np.diff(offsets), pa.int64())],
                                                 names=["text_sha256", "n_tokens"])

    return texts.select("text_sha256", "text").mapInArrow(count, "text_sha256 string, n_tokens bigint")


def count_tokens(docs: DataFrame, definition: str, cache_path: str, limit: int = 512, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Counts the tokens of every whole text, as the ``tokenizers`` library gives them without added special tokens.

    ``definition`` is the JSON text of the tokenizer file, ``cache_path`` a
    folder on shared storage that outlives the run. Null counts as empty, and
    the content is normalised no further, since the tokenizer sees every byte.
    Returns one row per input row: ``id_col``, n_bytes (UTF-8), n_tokens,
    over_limit (more than ``limit`` tokens).
    """
    spark = docs.sparkSession
    version = hashlib.sha256(definition.encode()).hexdigest()
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.sha2(text.cast("binary"), 256).alias("text_sha256"))
    cache = read_cache(spark, cache_path, version)
    missing = keyed.select("text_sha256", "text").join(cache.select("text_sha256"), "text_sha256", "left_anti") \
        .groupBy("text_sha256").agg(F.first("text").alias("text"))
    encode_counts(missing, definition).withColumn("tokenizer_sha256", F.lit(version)) \
        .write.mode("append").partitionBy("tokenizer_sha256").parquet(cache_path)
    counts = read_cache(spark, cache_path, version).dropDuplicates(["text_sha256"])
    return keyed.select("id", F.octet_length("text").cast("long").alias("n_bytes"), "text_sha256") \
        .join(counts, "text_sha256") \
        .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
