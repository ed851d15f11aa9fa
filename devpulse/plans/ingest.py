"""Parse each landing once into typed tables.

Every analysis can start from the raw landings, but parsing JSON bodies is the
most expensive step of most plans. A scheduled ingest parses each landing once
into typed parquet tables partitioned by run, and analyses then scan only the
columns and runs they need (the functions in ``plans`` take these typed
DataFrames as they are). The commit table keeps the parsed week structs, so
the bodies, the largest column of the largest landing, are not carried on.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.sources import parse

TYPED_TABLES = {
    "search_hits": ("repo_search_pages", parse.repo_search_hits),
    "detail_records": ("repo_detail_responses", parse.parse_repo_details),
    "commit_weeks": ("commit_activity_responses", parse.parse_commit_weeks),
    "question_hits": ("question_pages", parse.question_hits),
    "answer_hits": ("answer_pages", parse.answer_hits),
}


def ingest_landings(landings: Mapping[str, DataFrame], out_root: str) -> dict[str, str]:
    """Writes one typed table per landing under ``out_root``, partitioned by run; returns their paths.

    Rows are sorted by run within each task before the write, so each task
    keeps one open file at a time however many runs it holds.
    """
    paths = {}
    for name, (landing, parser) in TYPED_TABLES.items():
        path = f"{out_root}/{name}"
        parser(landings[landing]).sortWithinPartitions("run_date") \
            .write.mode("overwrite").partitionBy("run_date").parquet(path)
        paths[name] = path
    return paths


def read_typed(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def typed_table_summary(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Rows and runs of each typed table, read back from storage."""
    frames = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"),
                                           F.count_distinct("run_date").alias("runs"))
              .select(F.lit(name).alias("table_name"), "rows", "runs")
              for name, path in paths.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
