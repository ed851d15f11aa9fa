"""Data-quality checks of stored tables: required columns, NULL keys, repeated keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_table_quality(df: DataFrame, table_name: str, required: Sequence[str], key: str) -> DataFrame:
    """One row: missing required columns (sorted), row count, NULL keys, repeated keys and a pass flag.

    The counts come from one pass: a grouped count per key value, then one
    aggregate over those groups.
    """
    present = set(df.columns)
    missing = sorted(c for c in required if c not in present)
    missing_col = F.array(*[F.lit(c) for c in missing]).cast("array<string>")
    if key not in present:
        counts = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            "row_count", F.lit(None).cast("bigint").alias("null_keys"),
            F.lit(None).cast("bigint").alias("repeated_keys"))
    else:
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        counts = per_key.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
            F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("repeated_keys"),
        )
    passed = (F.size(missing_col) == 0) & F.coalesce((F.col("null_keys") == 0) & (F.col("repeated_keys") == 0),
                                                     F.lit(False))
    return counts.select(F.lit(table_name).alias("table_name"), missing_col.alias("missing_columns"),
                         "row_count", "null_keys", "repeated_keys", passed.alias("passed"))
