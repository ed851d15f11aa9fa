"""Iterative graph algorithms as DataFrame joins and aggregates.

Both algorithms keep one row per node and one row per directed edge, and each
iteration is one join plus one grouped aggregate. Every few iterations the
state is written with ``checkpoint()`` to the session's checkpoint folder,
which cuts the lineage and lets a lost executor resume from the last
checkpoint instead of recomputing from the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.session import work_root


def _materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` as a reliable checkpoint, computing it once.

    ``checkpoint()`` would otherwise compute the plan twice: once to count it
    and once to write it.
    """
    cached = df.persist()
    saved = cached.checkpoint()
    cached.unpersist()
    return saved


def _both_directions(edges: DataFrame) -> DataFrame:
    cols = [c for c in edges.columns if c not in ("src", "dst")]
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), *cols)
    return edges.unionByName(back)


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Labels every node of an undirected graph with the smallest node of its component.

    Each round contracts the graph: every root hooks onto the smallest root next
    to it, pointers are followed to their end, and edges are redrawn between the
    roots that are left. A root that neither hooks nor is hooked onto has a
    neighbour that joined a smaller root, so it hooks in the next round: two
    rounds at least halve the roots, whatever the shape of the component. Returns (node,
    component); raises if ``max_rounds`` is not enough.
    """
    work_root(edges.sparkSession)
    left = _materialize(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    labels = _materialize(_both_directions(edges.select("src", "dst")).select(F.col("src").alias("node")).distinct()
                          .withColumn("label", F.col("node")))
    for _ in range(max_rounds):
        if left.isEmpty():
            return labels.select("node", F.col("label").alias("component"))
        hooks = _both_directions(left).groupBy("src").agg(F.min("dst").alias("dst")) \
            .select(F.col("src").alias("root"), F.least("src", "dst").alias("parent"))
        hooks = _follow_pointers(_materialize(hooks))
        labels = _materialize(
            labels.join(hooks.withColumnRenamed("root", "label"), "label", "left")
            .select("node", F.coalesce("parent", "label").alias("label")))
        left = _materialize(
            left.join(hooks.select(F.col("root").alias("src"), F.col("parent").alias("new_src")), "src")
            .join(hooks.select(F.col("root").alias("dst"), F.col("parent").alias("new_dst")), "dst")
            .where(F.col("new_src") != F.col("new_dst"))
            .select(F.col("new_src").alias("src"), F.col("new_dst").alias("dst")).distinct())
    if left.isEmpty():
        return labels.select("node", F.col("label").alias("component"))
    raise RuntimeError(f"components still change after {max_rounds} rounds")


def _follow_pointers(hooks: DataFrame) -> DataFrame:
    """Points every root at the end of its chain, halving the chains' length in each pass."""
    while True:
        above = hooks.select(F.col("root").alias("parent"), F.col("parent").alias("above"))
        jumped = _materialize(hooks.join(above, "parent").select("root", F.col("above").alias("parent"),
                                                                 (F.col("above") != F.col("parent")).alias("moved")))
        if jumped.where("moved").isEmpty():
            return jumped.select("root", "parent")
        hooks = jumped.select("root", "parent")


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8,
             max_iterations: int = 500, check_every: int = 10) -> DataFrame:
    """PageRank of an undirected weighted graph (``src``, ``dst``, ``weight``), ranks summing to 1.

    rank(v) = (1 - d) / N + d * sum over neighbours u of rank(u) * w(u, v) / W(u).
    The iteration starts from the weighted-degree distribution, the fixed point
    without teleporting, and stops once no rank moves by more than ``tolerance``
    relative to itself between checks; the error left is then within a small
    multiple of that. Every node has an edge, so none dangles. Raises if
    ``max_iterations`` is not enough.
    Returns (node, rank).
    """
    work_root(edges.sparkSession)
    directed = _both_directions(edges.select("src", "dst", F.col("weight").cast("double").alias("weight")))
    out_weight = directed.groupBy("src").agg(F.sum("weight").alias("out_w"))
    transitions = _materialize(directed.join(out_weight, "src")
                               .select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p")))
    total = out_weight.agg(F.sum("out_w").alias("total"), F.count(F.lit(1)).alias("n"))
    stats = total.first()
    n_nodes, total_weight = stats["n"], stats["total"]
    if not n_nodes:
        return out_weight.select(F.col("src").alias("node"), F.lit(0.0).alias("rank")).limit(0)
    ranks = _materialize(out_weight.select(F.col("src").alias("node"),
                                           (F.col("out_w") / F.lit(total_weight)).alias("rank")))
    teleport = (1.0 - damping) / n_nodes
    done = 0
    while done < max_iterations:
        previous = ranks
        for _ in range(check_every):
            # Edges run both ways, so every node receives a contribution from its neighbours.
            ranks = transitions.join(ranks.withColumnRenamed("node", "src"), "src") \
                .groupBy(F.col("dst").alias("node")) \
                .agg((F.lit(teleport) + F.lit(damping) * F.sum(F.col("p") * F.col("rank"))).alias("rank"))
        ranks = _materialize(ranks)
        done += check_every
        moved = ranks.join(previous.withColumnRenamed("rank", "old"), "node") \
            .agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("m")).first()["m"]
        if moved is None or moved < tolerance:
            return ranks
    raise RuntimeError(f"ranks still move after {max_iterations} iterations")
