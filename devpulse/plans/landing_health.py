"""Health of the landing area: statuses, delays, re-deliveries and rejects."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.functions.columns import seconds_between
from devpulse.operators.validate import rejected
from devpulse.plans.questions import lower_median
from devpulse.sources.landing import distinct_responses


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def response_status_daily(landings: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct responses per landed table, UTC fetch day and status (NULL status its own group)."""
    frames = [distinct_responses(df).select(F.lit(name).alias("source_table"),
                                            F.to_date("fetched_at").alias("day"), "status")
              for name, df in landings.items()]
    return _union_all(frames).groupBy("source_table", "day", "status").agg(F.count(F.lit(1)).alias("responses"))


def landing_delay_stats(landings: Mapping[str, DataFrame], late_after_seconds: int = 86400) -> DataFrame:
    """Per landed table and landing day: responses, lower-median and max delay, and late responses."""
    frames = [distinct_responses(df).select(F.lit(name).alias("source_table"),
                                            F.to_date("landed_at").alias("landed_day"),
                                            seconds_between("fetched_at", "landed_at").alias("delay"))
              for name, df in landings.items()]
    return _union_all(frames).groupBy("source_table", "landed_day").agg(
        F.count(F.lit(1)).alias("responses"),
        lower_median("delay").cast("bigint").alias("median_delay"),
        F.max("delay").cast("bigint").alias("max_delay"),
        F.count_if(F.col("delay") > late_after_seconds).alias("late"),
    )


def duplicate_deliveries(landings: Mapping[str, DataFrame]) -> DataFrame:
    """Per landed table: rows, distinct responses, responses delivered more than once, extra rows."""
    frames = [df.groupBy("response_id").agg(F.count(F.lit(1)).alias("copies"))
              .select(F.lit(name).alias("source_table"), "copies") for name, df in landings.items()]
    return _union_all(frames).groupBy("source_table").agg(
        F.sum("copies").alias("landed_rows"),
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("copies") > 1).alias("repeated_responses"),
    ).withColumn("extra_rows", F.col("landed_rows") - F.col("responses"))


def rejected_responses(landings: Mapping[str, DataFrame]) -> DataFrame:
    """Every distinct landed response that no load can use, with the first reason that applies."""
    return _union_all([rejected(distinct_responses(df), name) for name, df in landings.items()])
