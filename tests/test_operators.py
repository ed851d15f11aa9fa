"""Core operators against brute force on small generated frames (ties and NULLs included)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
import random

from pyspark.sql import functions as F

from devpulse.operators.latest import pick_row
from devpulse.operators.quantiles import lower_medians
from devpulse.operators.ranking import dense_rank_desc, rank_all
from devpulse.operators.set_similarity import similar_sets
from devpulse.operators.topk import top_k_per_group

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 5), st.integers(0, 3),
              st.one_of(st.none(), st.integers(-3, 3))),
    min_size=0, max_size=25)
SCHEMA = "k string, t int, id int, v int"
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def with_ids(rows):
    # Make (k, t, id) unique so that "latest" is well defined, as response ids are.
    return [(k, t, i, v) for i, (k, t, _, v) in enumerate(rows)]


@SETTINGS
@given(ROWS)
def test_pick_row_takes_the_latest_row_per_key(spark, rows):
    rows = with_ids(rows)
    got = {r.k: (r.id, r.v) for r in pick_row(spark.createDataFrame(rows, SCHEMA), ["k"],
                                              [F.col("t"), F.col("id")], ["id", "v"]).collect()}
    want = {}
    for k, t, i, v in rows:
        if k not in want or (t, i) > want[k][0]:
            want[k] = ((t, i), (i, v))
    assert got == {k: val for k, (_, val) in want.items()}


@SETTINGS
@given(ROWS)
def test_pick_row_earliest_with_extra_aggregates(spark, rows):
    rows = with_ids(rows)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.k: (r.id, r.n) for r in pick_row(df, ["k"], [F.col("t"), -F.col("id")], ["id"], latest=False,
                                              extra=[F.count(F.lit(1)).alias("n")]).collect()}
    want = {}
    for k, t, i, _ in rows:
        best = want.get(k)
        if best is None or (t, -i) < best[0]:
            want[k] = ((t, -i), i)
    counts = {}
    for k, *_ in rows:
        counts[k] = counts.get(k, 0) + 1
    assert got == {k: (i, counts[k]) for k, (_, i) in want.items()}


@SETTINGS
@given(ROWS)
def test_dense_rank_matches_brute_force(spark, rows):
    rows = [(k or "z", t, i, v) for k, t, i, v in with_ids(rows) if v is not None]
    got = {r.id: r.dense_rank for r in dense_rank_desc(spark.createDataFrame(rows, SCHEMA), "k", "v").collect()}
    want = {}
    for k, t, i, v in rows:
        distinct = sorted({v2 for k2, _, _, v2 in rows if k2 == k}, reverse=True)
        want[i] = distinct.index(v) + 1
    assert got == want


def _order(row):
    key, rank, ident = row
    return ("" if key is None else "~" + key, rank, ident)


@SETTINGS
@given(ROWS, st.integers(1, 4))
def test_top_k_per_group_matches_sorting(spark, rows, k):
    rows = with_ids(rows)
    got = [(r.k, r.rank, r.id) for r in top_k_per_group(
        spark.createDataFrame(rows, SCHEMA), ["k"], [F.col("t").desc(), F.col("id").asc()], k).collect()]
    want = []
    for key in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == key), key=lambda r: (-r[1], r[2]))[:k]
        want += [(key, n + 1, r[2]) for n, r in enumerate(members)]
    assert sorted(got, key=_order) == sorted(want, key=_order)


def test_full_ranking_of_a_hot_group_has_no_gaps(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 == 0, F.col("id") % 7).otherwise(F.lit(1)).alias("g"),
                                    (F.col("id") * 7919 % 101).alias("v"), "id").repartition(7)
    got = {}
    for r in rank_all(rows, "g", [F.col("v").desc(), F.col("id")]).collect():
        got.setdefault(r.g, []).append((r["rank"], -r.v, r.id))
    for ranked in got.values():
        ranked.sort()
        assert [k for k, _, _ in ranked] == list(range(1, len(ranked) + 1))
        assert [r[1:] for r in ranked] == sorted(r[1:] for r in ranked)


def test_similar_sets_equal_comparison_of_all_pairs(spark):
    rng = random.Random(1)
    # "w0" stands in nearly every set.
    sets = {k: {f"w{min(int(rng.expovariate(0.15)), 30)}" for _ in range(rng.randint(1, 12))} | ({"w0"} if k % 9 else set()) for k in range(220)}
    frame = spark.createDataFrame([(k, sorted(s)) for k, s in sets.items()], "id long, elements array<string>")
    for threshold in (0.8, 0.6):
        want = {(a, b, len(x & y) / len(x | y)) for a, x in sets.items() for b, y in sets.items() if a != b and len(x & y) / len(x | y) >= threshold}
        assert {tuple(r) for r in similar_sets(frame, threshold).collect()} == want


def test_medians_equal_sorting(spark, monkeypatch):
    monkeypatch.setattr("devpulse.operators.quantiles.RANGE_WIDTH", 5)
    rng = random.Random(2)
    groups = {g: [rng.choice([rng.randint(-40, 40), 3]) for _ in range(n)] for g, n in (("a", 1), ("b", 2), ("c", 501), ("d", 80))}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("a", None), ("e", None)]
    got = {r.g: r["median"] for r in lower_medians(spark.createDataFrame(rows, "g string, v long"), "g", "v").collect()}
    assert got == {g: sorted(v)[(len(v) - 1) // 2] for g, v in groups.items()}
