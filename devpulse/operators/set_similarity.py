"""Exact join of similar sets.

Two sets with a Jaccard similarity of ``threshold`` share most of their elements, so they
must share one of their few rarest ones. Only those are indexed. Sets meet under a shared
rare element and a size that allows the similarity, and are then compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SLACK = 1e-9  # keeps products such as 0.8 * 15 from rounding past a whole number


def similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """(a, b, similarity) for every pair of different sets, in both directions, that are similar enough.

    ``sets`` has one row per set: a unique ``id`` and the array ``elements``, distinct and not empty.
    """
    each = sets.select("id", F.explode("elements").alias("element"))
    counts = each.groupBy("element").agg(F.count(F.lit(1)).alias("n"))
    rarest_first = each.join(counts, "element").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "element"))).alias("s")) \
        .select("id", F.col("s.element").alias("elements"), F.size("s").alias("size"))
    indexed = rarest_first.withColumn("rare", F.slice("elements", 1, (F.col("size") - F.ceil(threshold * F.col("size") - _SLACK) + 1).cast("int")))
    small = indexed.select(*[F.col(c).alias(f"{c}_a") for c in indexed.columns], F.explode("rare").alias("element")) \
        .withColumn("size", F.explode(F.sequence("size_a", F.floor(F.col("size_a") / threshold + _SLACK).cast("int"))))
    large = indexed.select(F.col("id").alias("id_b"), F.col("elements").alias("elements_b"), F.col("rare").alias("rare_b"), "size", F.explode("rare").alias("element"))
    shared = F.size(F.array_intersect("elements_a", "elements_b"))
    pairs = small.join(large, ["element", "size"]) \
        .where((F.col("size_a") < F.col("size")) | (F.col("id_a") < F.col("id_b"))) \
        .where(F.col("element") == F.array_intersect("rare_a", "rare_b")[0]) \
        .withColumn("similarity", shared / (F.col("size_a") + F.col("size") - shared)).where(F.col("similarity") >= threshold)
    return pairs.select(F.explode(F.array(F.struct(F.col("id_a").alias("a"), F.col("id_b").alias("b")),
                                          F.struct(F.col("id_b").alias("a"), F.col("id_a").alias("b")))).alias("p"), "similarity") \
        .select("p.*", "similarity")
