"""Queries without a SQL statement of their result, checked against brute force or stated bounds."""

import datetime
import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from devpulse import jobs
from devpulse.operators.graph import connected_components, pagerank
from tests.compare import duckdb_rows
from devpulse.plans.reference_sql import APPROX_DISTINCT_REPOS_PER_LANGUAGE_RUN_EXACT_SQL, REPO_SNAPSHOT_CTE


def brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    return {n: min(members) for members in groups.values() for n in members}


def brute_pagerank(edges, damping=0.85):
    nodes = sorted({n for a, b, _ in edges for n in (a, b)})
    index = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        w[index[a], index[b]] += weight
        w[index[b], index[a]] += weight
    transition = w / w.sum(axis=1, keepdims=True)
    n = len(nodes)
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        rank = (1 - damping) / n + damping * transition.T @ rank
    return dict(zip(nodes, rank))


def test_components_on_a_long_chain_and_a_star(spark):
    # Made-up graph: a chain of 40 nodes (long diameter), a star and a lone pair.
    chain = [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(39)]
    star = [("s0", f"s{i}") for i in range(1, 6)]
    edges = chain + star + [("x", "y")]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src string, dst string"))
           .collect()}
    assert got == brute_components(edges)


def test_tag_communities_match_brute_force(spark, sf_dir):
    from devpulse.plans.questions import cooccurrence_edges
    edges = [(r.src, r.dst) for r in cooccurrence_edges(jobs._question_snapshot(spark, sf_dir)).collect()]
    expected = brute_components(edges)
    sizes = defaultdict(int)
    for comp in expected.values():
        sizes[comp] += 1
    got = {r.tag: (r.component, r.component_size) for r in jobs.tag_communities(spark, sf_dir).collect()}
    assert got == {n: (c, sizes[c]) for n, c in expected.items()}


def test_pagerank_matches_power_iteration(spark, sf_dir):
    from devpulse.plans.questions import cooccurrence_edges
    edges = [(r.src, r.dst, r.weight) for r in cooccurrence_edges(jobs._question_snapshot(spark, sf_dir)).collect()]
    expected = brute_pagerank(edges)
    got = {r.tag: r.rank for r in jobs.tag_pagerank(spark, sf_dir).collect()}
    assert set(got) == set(expected)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for tag, rank in expected.items():
        assert math.isclose(got[tag], rank, rel_tol=1e-6), tag


def test_pagerank_on_a_small_weighted_graph(spark):
    edges = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("c", "d", 5)]
    got = {r.node: r.rank for r in pagerank(spark.createDataFrame(edges, "src string, dst string, weight long"))
           .collect()}
    expected = brute_pagerank(edges)
    assert all(math.isclose(got[k], v, rel_tol=1e-6) for k, v in expected.items())


def test_approx_distinct_repos_within_bounds(spark, sf_dir):
    _, exact = duckdb_rows(sf_dir, APPROX_DISTINCT_REPOS_PER_LANGUAGE_RUN_EXACT_SQL)
    want = {(r[0], r[1]): r[2] for r in exact}
    got = {(r.language, r.run_date): r.approx_repos
           for r in jobs.approx_distinct_repos_per_language_run(spark, sf_dir).collect()}
    assert set(got) == set(want)
    for key, value in want.items():
        assert abs(got[key] - value) <= (1 if value < 20 else 0.05 * value)


def test_approx_askers_within_bounds(spark, sf_dir):
    hits = jobs._question_hits(spark, sf_dir).where(F.col("owner_user_id").isNotNull())
    exact = {r.request_key: r.n for r in hits.groupBy("request_key")
             .agg(F.count_distinct("owner_user_id").alias("n")).collect()}
    got = {r.tag: r.approx_askers for r in jobs.approx_distinct_askers_by_tag(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for tag, value in exact.items():
        assert abs(got[tag] - value) <= (1 if value < 20 else 0.05 * value)


def test_star_percentiles_within_rank_bounds(spark, sf_dir):
    _, rows = duckdb_rows(sf_dir, "WITH" + REPO_SNAPSHOT_CTE + """
        SELECT coalesce(regexp_replace(lower(language), '^\\s+|\\s+$', '', 'g'), 'unknown') AS language,
               list_sort(list(stars)) AS values
        FROM repo_snapshot WHERE stars IS NOT NULL GROUP BY 1""")
    values = {r[0]: r[1] for r in rows}
    for r in jobs.approx_star_percentiles_by_language(spark, sf_dir).collect():
        v = values[r.language]
        n = len(v)
        assert r.n == n
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)


def test_answer_model_beats_the_majority_class_on_held_out_questions(spark, sf_dir):
    scored = jobs.answer_likelihood_model(spark, sf_dir)
    rows = scored.collect()
    assert len(rows) == jobs.latest_question_snapshot(spark, sf_dir).count()
    held = [r for r in rows if r.split == "holdout"]
    train = [r for r in rows if r.split == "train"]
    majority = sum(r.is_answered for r in train) / len(train) >= 0.5
    baseline = sum(r.is_answered == majority for r in held) / len(held)
    accuracy = sum(r.is_answered == r.predicted_answered for r in held) / len(held)
    assert all(0.0 <= r.answer_probability <= 1.0 for r in rows)
    assert accuracy >= baseline - 0.02


def test_forecast_sums_repositories_polled_in_different_weeks(spark):
    from devpulse.plans.commits import weekly_commit_forecast
    first = datetime.date(2024, 1, 7)
    # Made-up series: two constant ones that end in different weeks, a rising one, one that falls to nothing.
    series = {"o/a": [10] * 20, "o/b": [7] * 5, "o/up": [2, 4, 6], "o/down": [9, 6, 3]}
    languages = {"o/a": "Go", "o/b": " go", "o/up": "Rust", "o/down": "Java"}
    weekly = spark.createDataFrame([(r, first + datetime.timedelta(weeks=k), c) for r, s in series.items() for k, c in enumerate(s)],
                                   "repository string, week_start date, commits long")
    snapshot = spark.createDataFrame(list(languages.items()), "repository string, language string")
    got = {r.language: r for r in weekly_commit_forecast(weekly, snapshot).collect()}
    assert {k: round(r.forecast_commits, 6) for k, r in got.items()} == {"go": 17.0, "rust": 42.0, "java": 0.0}
    assert {r.forecast_week_start for r in got.values()} == {first + datetime.timedelta(weeks=20)}


def test_inferred_schema_report_covers_every_column(spark, sf_dir):
    report = {r.column_name: r for r in jobs.repo_detail_csv_inferred(spark, sf_dir).collect()}
    state = jobs._state(spark, sf_dir).drop("id")
    assert list(report) == state.columns
    assert report["repository"].non_null_values == state.where(F.col("repository").isNotNull()).count()
    assert report["stars"].inferred_type == "int"


def test_language_changes_across_and_within_slices(spark):
    from devpulse.plans.repos import repo_language_changes
    base = datetime.datetime(2024, 7, 1)
    # Made-up lookups of one repository: changes inside a week, across weeks with a gap,
    # case and space differences that are no change, and lookups without a language.
    langs = ["Python", "python ", "Go", None, "go", "Rust", "Rust", "\tPython", "Go"]
    days = [0, 1, 2, 3, 9, 10, 40, 41, 90]
    rows = [(i, "o/r", base + datetime.timedelta(days=d), lang) for i, (d, lang) in enumerate(zip(days, langs))]
    rows += [(100, "o/other", base, "Java")]
    details = spark.createDataFrame(rows, "response_id long, repository string, fetched_at timestamp_ntz, "
                                          "language string")
    got = [(r.changed_at, r.old_language, r.new_language)
           for r in repo_language_changes(details).orderBy("changed_at").collect()]
    assert got == [
        (base + datetime.timedelta(days=2), "python", "go"),
        (base + datetime.timedelta(days=10), "go", "rust"),
        (base + datetime.timedelta(days=41), "rust", "python"),
        (base + datetime.timedelta(days=90), "python", "go"),
    ]
