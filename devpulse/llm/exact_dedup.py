"""Exact de-duplication against a persistent index of text digests.

The index is a table with one row per distinct text (``text_sha256``,
``keep_id``), bucketed and sorted by digest. New documents are reduced to one
candidate per digest, anti-joined with the index bucket by bucket (a sort-merge
join that reads the index without shuffling it), and appended. Texts themselves
are never shuffled: only digests and ids are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.llm.storage import written

INDEX_BUCKETS = 64
#: Any run of white space except a lone space, which already is its own replacement.
WHITE_RUN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the text with each run of white space as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_RUN, " ").cast("binary"), 256)


def open_index(spark: SparkSession, table: str, location: str, buckets: int = INDEX_BUCKETS) -> None:
    """Makes the index table, or attaches the one that an earlier session left at ``location``."""
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {table} (text_sha256 STRING, keep_id BIGINT)
                  USING parquet CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS
                  LOCATION '{location}'""")


def unseen(keyed: DataFrame, table: str) -> DataFrame:
    """One row (text_sha256, keep_id) per digest of ``keyed`` that the index lacks, with its smallest id."""
    candidates = keyed.groupBy("text_sha256").agg(F.min("id").alias("keep_id"))
    stored = keyed.sparkSession.table(table).select("text_sha256").hint("merge")
    return candidates.join(stored, "text_sha256", "left_anti")


def add_to_index(keyed: DataFrame, table: str, buckets: int) -> None:
    """Appends the unseen digests, each bucket as one sorted file."""
    unseen(keyed, table).repartition(buckets, "text_sha256").write.format("parquet").mode("append") \
        .bucketBy(buckets, "text_sha256").sortBy("text_sha256").saveAsTable(table)


def deduplicate(docs: DataFrame, table: str, id_col: str = "doc_id", text_col: str = "text",
                buckets: int = INDEX_BUCKETS) -> DataFrame:
    """Finds the copies among ``docs`` and every document that the index has seen, and extends the index.

    Texts are equal when they are identical after replacing each run of ASCII
    white space by one space; null counts as empty, so null and empty texts are
    copies of each other. Of equal new texts the smallest id stays; a text that
    the index already holds keeps the id stored there. Returns one row per input
    row: ``id_col``, keep_id, group_size (equal rows in ``docs``), kept,
    text_sha256. Rows repeated with the same id are all marked as kept or not
    alike. Other columns of ``docs`` are not read.
    """
    keyed = written(docs.select(F.col(id_col).alias("id"), normalised_digest(F.col(text_col)).alias("text_sha256")),
                    "text-digests")
    add_to_index(keyed, table, buckets)
    sizes = keyed.groupBy("text_sha256").agg(F.count(F.lit(1)).alias("group_size"))
    groups = sizes.join(docs.sparkSession.table(table), "text_sha256")
    return keyed.join(groups, "text_sha256").select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
