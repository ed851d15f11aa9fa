"""Training conversations from reply trees.

A tree's messages name the message they answer. Self-joins that double the
distance they bridge (1, 2, 4, ... replies up) give every leaf the score of its
whole branch in a number of rounds that grows with the logarithm of the depth.
Only ids and scores take part; the chosen branches are then listed message by
message through the same links, and texts are joined last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.llm.storage import written

OPEN, CLOSE = "<s>", "</s>"
#: First characters of the control strings that chat templates use: <s> </s> [INST] [/INST] <<SYS>> <</SYS>>
_CONTROL = r"(<(?=/?s>|</?SYS>>)|\[(?=/?INST\]))"


def escape(text: Column) -> Column:
    r"""Doubles backslashes and puts one inside every control string, so that none is left: ``<\s>``."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _links(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The links that bridge 1, 2, 4, ... replies, and every message's branch score and length from the root."""
    limit = max(1, nodes.count())
    state = nodes.select("tree", "node", F.col("parent").alias("up"), F.col("score").alias("total"), F.lit(1).cast("long").alias("depth"))
    known = nodes.select(F.col("tree").alias("t"), F.col("node").alias("n"))
    # A reply to a message that is not there begins a branch of its own.
    state = state.join(known, F.col("tree").eqNullSafe(F.col("t")) & (F.col("up") == F.col("n")), "left") \
        .select("tree", "node", F.col("n").alias("up"), "total", "depth")
    links, bridged = [], 1
    while True:
        state = written(state, "reply-links")
        open_links = state.where(F.col("up").isNotNull())
        if open_links.isEmpty():
            return links, state.drop("up")
        if bridged > limit:
            raise ValueError("messages answer each other in a circle")
        links.append(open_links.select("tree", "node", "up"))
        above = state.select(F.col("tree").alias("t"), F.col("node").alias("n"), F.col("up").alias("next"),
                             F.col("total").alias("more"), F.col("depth").alias("higher"))
        state = state.join(above, F.col("tree").eqNullSafe(F.col("t")) & (F.col("up") == F.col("n")), "left") \
            .select("tree", "node", F.col("next").alias("up"), (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
                    (F.col("depth") + F.coalesce("higher", F.lit(0))).alias("depth"))
        bridged *= 2


def ranked_branches(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Every root-to-leaf branch of each tree, ranked by its mean score; ties go to the longer one, then the smaller leaf."""
    links, branches = _links(nodes)
    answered = nodes.where(F.col("parent").isNotNull()).select(F.col("tree").alias("t"), F.col("parent").alias("p")).distinct()
    leaves = branches.join(answered, F.col("tree").eqNullSafe(F.col("t")) & (F.col("node") == F.col("p")), "left_anti")
    order = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("depth")), F.desc("depth"), "node")
    return links, leaves.withColumn("branch", F.row_number().over(order))


def format_branches(messages: DataFrame, branches: int | None = 1, loss_role: str = "assistant") -> DataFrame:
    r"""Formats the best ``branches`` (None: all) of each reply tree as one conversation each.

    ``messages``: tree, node (unique in its tree), parent (null at a root),
    role, text, score; other columns are ignored. A null text or role counts as
    empty, a null score as 0, and a null tree is a tree like any other. A turn is
    written as ``<s>role``, a line break, the text and ``</s>``; control strings
    and backslashes inside are escaped, see ``escape``.

    Returns per conversation: tree, branch (1 is the best), score (mean),
    formatted, and loss_spans, the character ranges [start, end) of the
    ``loss_role`` texts that a model is trained on.
    """
    nodes = written(messages.select("tree", F.col("node").cast("long").alias("node"), F.col("parent").cast("long").alias("parent"),
                                    F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")), "reply-nodes")
    links, ranked = ranked_branches(nodes)
    chosen = ranked if branches is None else ranked.where(F.col("branch") <= branches)
    path = chosen.select("tree", "branch", (F.col("total") / F.col("depth")).alias("mean"), "node", F.col("depth").alias("place"))
    for k, link in enumerate(links):
        up = link.select(F.col("tree").alias("t"), F.col("node").alias("n"), "up")
        higher = path.join(up, F.col("tree").eqNullSafe(F.col("t")) & (F.col("node") == F.col("n"))) \
            .select("tree", "branch", "mean", F.col("up").alias("node"), (F.col("place") - (1 << k)).alias("place"))
        path = written(path.unionByName(higher), "branch-messages")

    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = messages.select(
        F.col("tree").alias("t"), F.col("node").cast("long").alias("n"), (role == loss_role).alias("loss"),
        F.concat(F.lit(OPEN), F.regexp_replace(escape(role), "\n", "\\\\\n"), F.lit("\n")).alias("head"), escape(text).alias("body"))
    turn = path.join(turns, F.col("tree").eqNullSafe(F.col("t")) & (F.col("node") == F.col("n"))) \
        .withColumn("size", F.length("head") + F.length("body") + len(CLOSE))
    before = Window.partitionBy("tree", "branch").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("size").over(before), F.lit(0)) + F.length("head")
    placed = turn.withColumn("start", start).select(
        "tree", "branch", "mean", F.struct("place", F.concat("head", "body", F.lit(CLOSE)).alias("turn"), "loss", "start",
                                           (F.col("start") + F.length("body")).alias("end")).alias("turn"))
    found = placed.groupBy("tree", "branch").agg(F.first("mean").alias("score"), F.sort_array(F.collect_list("turn")).alias("turns"))
    return found.select(
        "tree", "branch", "score", F.array_join("turns.turn", "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"))).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    parts = F.filter(F.split(formatted, CLOSE), lambda p: p != "")
    head = r"(?s)^<s>((?:\\.|[^\\\n])*+)\n"
    return F.transform(parts, lambda p: F.struct(unescape(F.regexp_extract(p, head, 1)).alias("role"),
                                                 unescape(F.regexp_replace(p, head, "")).alias("text")))


def text_under_loss(formatted: Column, spans: Column) -> Column:
    """The unescaped text inside the loss spans, end to end."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int")))), "")
