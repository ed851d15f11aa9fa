"""Landed API responses.

Every landed response shares one envelope. ``body`` stays raw JSON text so
that an absent key can be told from an explicit null, and so that a truncated
body can be recognised instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

LANDING_SCHEMA = StructType([
    StructField("response_id", LongType()),
    StructField("run_date", DateType()),
    StructField("request_key", StringType()),
    StructField("request_order", IntegerType()),
    StructField("status", IntegerType()),
    StructField("fetched_at", TimestampNTZType()),
    StructField("landed_at", TimestampNTZType()),
    StructField("body", StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    """Where a table of a data folder lives (one parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Reads landed responses with the declared envelope schema (no inference)."""
    return spark.read.schema(LANDING_SCHEMA).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_landing(spark, table_path(data_dir, name))


def distinct_responses(landing: DataFrame) -> DataFrame:
    """One row per response. Re-delivered rows are whole copies, so any copy will do.

    The key is every envelope column, not just ``response_id``: copies agree on
    all of them, and filters on envelope columns (request key, status, run)
    can then be pushed below the de-duplication into the parquet scan. The
    shuffle has a map-side partial aggregation, so repeated deliveries are
    dropped before they cross the network.
    """
    return landing.dropDuplicates([c for c in landing.columns if c != "body"])


def tag_source(landing: DataFrame, source_table: str) -> DataFrame:
    return landing.withColumn("source_table", F.lit(source_table))


def read_landing_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Reads a landing folder (or one landed file) as a stream with the declared schema."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A stream takes a folder or a pattern, not a single file; this pattern matches exactly the given path, be it either.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
