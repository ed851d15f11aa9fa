"""Ranking that survives a hot group.

A dense rank only depends on the distinct values of a group. We rank the
distinct (group, value) pairs, which are few even when one group holds a third
of all rows, and join the ranks back on (group, value).

A full ranking numbers every row. The rows are dealt to tasks by ranges of group
and order, numbered within their range, and moved on by the sizes of the ranges
of the same group before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.session import work_root


def dense_rank_desc(df: DataFrame, group: str, value: str, rank_col: str = "dense_rank") -> DataFrame:
    values = df.select(group, value).where(F.col(value).isNotNull()).distinct()
    ranks = values.withColumn(
        rank_col, F.dense_rank().over(Window.partitionBy(group).orderBy(F.col(value).desc())).cast("int"))
    return df.join(ranks, [group, value], "left")


def rank_all(df: DataFrame, group: str, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Numbers the rows of each group from 1 without gaps. ``order`` must leave no ties within a group."""
    work_root(df.sparkSession)
    # The checkpoint fixes which rows lie in which range.
    dealt = df.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    within = dealt.withColumn("_place", F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order)))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_n")) \
        .select(group, "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return within.join(sizes, [group, "_range"]).withColumn(rank_col, F.col("_before") + F.col("_place")).drop("_range", "_place", "_before")
