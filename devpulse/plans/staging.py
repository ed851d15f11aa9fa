"""Staged CSV files: round trips for outside tools and inferred-schema reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.plans.snapshots import QUESTION_TABLE_COLUMNS, QUESTION_TABLE_SCHEMA
from devpulse.sources.csvio import read_csv_inferred, read_csv_typed, write_csv


def questions_csv_round_trip(spark: SparkSession, questions: DataFrame, folder: str) -> DataFrame:
    """Writes the question table as a header CSV (overwriting ``folder``) and reads it back typed.

    The read fails on a value that does not fit its declared type. Empty text
    was written quoted, so it comes back as '' rather than NULL.
    """
    write_csv(questions.select(*QUESTION_TABLE_COLUMNS), folder)
    back = read_csv_typed(spark, folder, QUESTION_TABLE_SCHEMA)
    return back.withColumn("title", F.coalesce("title", F.lit(""))).withColumn("tags", F.coalesce("tags", F.lit("")))


def inferred_schema_report(spark: SparkSession, table: DataFrame, folder: str) -> DataFrame:
    """Stages ``table`` as CSV, reads it back with inferred types, and reports per column the
    declared type, the inferred type, whether they agree, and the non-empty values read back."""
    write_csv(table, folder)
    inferred = read_csv_inferred(spark, folder)
    declared = {f.name: f.dataType.simpleString() for f in table.schema.fields}
    fields = inferred.schema.fields
    counts = inferred.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                     F.lit(declared.get(f.name)).alias("declared_type"),
                     F.lit(f.dataType.simpleString()).alias("inferred_type"),
                     F.lit(declared.get(f.name) == f.dataType.simpleString()).alias("same_type"),
                     F.col(f"c{i}").alias("non_null_values"))
            for i, f in enumerate(fields)]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
