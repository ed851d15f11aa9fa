"""Exact medians of groups of any size.

The values of a group are first counted by wide ranges. The median's range follows from
these counts, and only the values inside it are counted one by one, so neither step holds
more than one entry per range or per value of one range for a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Values per range; a group with a span of a year in seconds has about 8,000 ranges.
RANGE_WIDTH = 4096


def _first_reaching(counts: DataFrame, group: str, key: str, before: Column, half: Column) -> DataFrame:
    """Per group, the smallest ``key`` up to which at least ``half`` of its values lie, with how many lie before it."""
    so_far = Window.partitionBy(group).orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    reached = counts.withColumn("_upto", before + F.sum("_n").over(so_far)).where(F.col("_upto") >= half)
    return reached.groupBy(group).agg(F.min(F.struct(key, (F.col("_upto") - F.col("_n")).alias("_before"))).alias("_first")) \
        .select(group, "_first.*")


def lower_medians(df: DataFrame, group: str, value: str) -> DataFrame:
    """(group, median) of a whole-number column; of an even count, the smaller of the two middle values. NULLs do not count."""
    counts = df.where(F.col(value).isNotNull()).groupBy(group, F.col(value).alias("median")).agg(F.count(F.lit(1)).alias("_n")) \
        .withColumn("_range", F.floor(F.col("median") / RANGE_WIDTH))
    ranges = counts.groupBy(group, "_range").agg(F.sum("_n").alias("_n")) \
        .withColumn("_half", F.ceil(F.sum("_n").over(Window.partitionBy(group)) / 2))
    halves = ranges.groupBy(group).agg(F.first("_half").alias("_half"))
    middle = _first_reaching(ranges, group, "_range", F.lit(0), F.col("_half")).join(halves, group)
    inside = counts.join(middle, [group, "_range"])
    return _first_reaching(inside, group, "median", F.col("_before"), F.col("_half")).select(group, "median")
