"""Replay-safe micro-batch sinks and a helper to drain a stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Writes one micro-batch to ``root/batch_id=<id>``, replacing what an earlier attempt left there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All micro-batches written under ``root`` (empty with ``schema`` before the first one)."""
    try:
        df = spark.read.parquet(root)
        df.schema
    except AnalysisException as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "UNABLE_TO_INFER_SCHEMA" in text or "Unable to infer schema" in text:
            return spark.createDataFrame([], schema)
        raise
    return df.select(*schema.fieldNames())


def drain(stream: DataFrame, checkpoint: str, foreach_batch: Callable[[DataFrame, int], None] | None = None,
          output_mode: str = "append", path: str | None = None, partition_by: list[str] | None = None,
          query_name: str | None = None) -> None:
    """Runs a stream over everything available now, then stops; progress stays in ``checkpoint``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode) \
        .trigger(availableNow=True)
    if query_name:
        writer = writer.queryName(query_name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format("parquet").option("path", path)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
