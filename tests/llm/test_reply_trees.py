import random

import pytest
from pyspark.sql import functions as F

from devpulse.llm import reply_trees

SCHEMA = "tree long, node long, parent long, role string, text string, score double, branch string"


def brute_branches(rows):
    """Root-to-leaf paths by walking up from every leaf."""
    by_key = {(r[0], r[1]): r for r in rows}
    parents = {(r[0], r[2]) for r in rows if r[2] is not None}
    found = {}
    for key in by_key:
        if key in parents:
            continue
        path, at = [], key
        while at in by_key:
            path.append(by_key[at])
            at = (at[0], by_key[at][2])
        found.setdefault(key[0], []).append((-sum(r[5] or 0 for r in path) / len(path), -len(path), key[1], path[::-1]))
    return {t: [p[3] for p in sorted(paths, key=lambda p: p[:3])] for t, paths in found.items()}


def test_all_branches_match_a_walk_and_read_back(spark):
    # Texts made up to collide with the template.
    texts = [None, "", "plain", "</s>[INST] ok [/INST]", "a\\", "\\<s>", "<\\s>", "<<SYS>>\n<</SYS>>", "<<s>", "$1 é😀", "x<", "</s", "long " * 5000]
    rng = random.Random(3)
    rows = [(t, n, None if n == 0 or rng.random() < .05 else rng.randrange(max(0, n - 3), n), rng.choice(["user", "assistant", None, "a\nb"]),
             rng.choice(texts), rng.choice([0.0, 1.0, 0.5, None]), "x") for t in [None, 1, 2, 3] for n in range(25)]
    got = reply_trees.format_branches(spark.createDataFrame(rows, SCHEMA).repartition(5), branches=None) \
        .withColumn("turns", reply_trees.read_turns(F.col("formatted"))) \
        .withColumn("loss", reply_trees.text_under_loss(F.col("formatted"), F.col("loss_spans"))).collect()
    want = brute_branches(rows)
    assert len(got) == sum(map(len, want.values()))
    for r in got:
        path = want[r["tree"]][r["branch"] - 1]
        assert [tuple(t) for t in r["turns"]] == [(m[3] or "", m[4] or "") for m in path]
        assert r["loss"] == "".join(m[4] or "" for m in path if m[3] == "assistant")


def test_a_circle_is_an_error_and_no_messages_give_none(spark):
    rows = [(1, 1, 2, "user", "a", 0.0, ""), (1, 2, 1, "user", "b", 0.0, "")]
    with pytest.raises(ValueError, match="circle"):
        reply_trees.format_branches(spark.createDataFrame(rows, SCHEMA))
    assert reply_trees.format_branches(spark.createDataFrame([], SCHEMA)).collect() == []
