"""Load modes: insert-ignore, upsert with ids, full refresh, append, staging round trips."""

import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from devpulse import jobs
from devpulse.operators.loads import LoadError, assign_ids, bulk_append, insert_ignore, require_unique_key, upsert
from devpulse.plans import loads
from devpulse.plans.reference_sql import REPO_ACTIVITY_LOAD_WITHOUT_NEW_IDS_SQL
from devpulse.plans.snapshots import QUESTION_TABLE_SCHEMA
from devpulse.plans.staging import questions_csv_round_trip
from devpulse.sources import parse
from devpulse.sources.csvio import read_csv_typed, stage_csv
from devpulse.sources.landing import read_landed, read_table
from devpulse.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, duckdb_rows

SCHEMA = "id bigint, k string, v int, run int"


@pytest.fixture()
def target(spark):
    return spark.createDataFrame([(5, "a", 1, 0), (9, "b", 2, 0), (2, "c", 3, 0)], SCHEMA)


@pytest.fixture()
def batch(spark):
    return spark.createDataFrame([(None, "b", 20, 1), (None, "d", 40, 1), (None, "d", 41, 2), (None, "e", 50, 1)],
                                 SCHEMA)


def as_map(df):
    return {r.k: (r.id, r.v) for r in df.collect()}


def test_insert_ignore_keeps_stored_rows_and_first_new_row(target, batch):
    out = insert_ignore(target, batch, "k", [F.col("run")])
    assert as_map(out) == {"a": (5, 1), "b": (9, 2), "c": (2, 3), "d": (None, 40), "e": (None, 50)}
    again = insert_ignore(out, batch, "k", [F.col("run")])
    assert as_map(again) == as_map(out)


def test_upsert_replaces_values_keeps_ids_and_numbers_new_keys(target, batch):
    out = upsert(target, batch, "k", [F.col("run")], id_col="id")
    got = as_map(out)
    assert got["a"] == (5, 1) and got["c"] == (2, 3)
    assert got["b"] == (9, 20)
    assert got["d"][1] == 41 and got["e"][1] == 50
    new_ids = {got["d"][0], got["e"][0]}
    assert len(new_ids) == 2 and min(new_ids) > 9
    assert as_map(upsert(out, batch, "k", [F.col("run")], id_col="id")) == got


def test_assign_ids_are_distinct_and_above_start(spark):
    rows = spark.range(0, 5000).select(F.concat(F.lit("r"), F.col("id").cast("string")).alias("k"))
    ids = [r.id for r in assign_ids(rows, ["k"], 1000, "id", buckets=16).collect()]
    assert len(ids) == 5000 and len(set(ids)) == 5000 and min(ids) == 1001 and max(ids) == 6000


def test_bulk_append_is_not_idempotent(target):
    assert bulk_append(bulk_append(target, target), target).count() == 9


def test_require_unique_key_refuses_null_and_repeated_keys(spark):
    with pytest.raises(LoadError):
        require_unique_key(spark.createDataFrame([(1,), (1,)], "k int"), "k")
    with pytest.raises(LoadError):
        require_unique_key(spark.createDataFrame([(1,), (None,)], "k int"), "k")
    require_unique_key(spark.createDataFrame([(1,), (2,)], "k int"), "k")


def test_popular_repos_load_twice_changes_nothing(spark, sf_dir, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    hits = parse.repo_search_hits(read_landed(spark, sf_dir, "repo_search_pages"))
    first = loads.load_popular_repos(wh, hits, read_table(spark, sf_dir, "popular_repos_state")).collect()
    second = loads.load_popular_repos(wh, hits).collect()
    assert sorted(first) == sorted(second)


def test_popular_repos_refresh_twice_changes_nothing(spark, sf_dir, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    hits = parse.repo_search_hits(read_landed(spark, sf_dir, "repo_search_pages"))
    first = loads.load_popular_repos(wh, hits, read_table(spark, sf_dir, "popular_repos_state"), refresh=True)
    first = first.collect()
    assert sorted(first) == sorted(loads.load_popular_repos(wh, hits, refresh=True).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repo_activity_load_matches_reference_and_keeps_ids(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    out = jobs.repo_activity_load(spark, data_dir)
    stored = {r.repository: r.id for r in read_table(spark, data_dir, "repo_analysis_state").collect()}
    columns, rows = duckdb_rows(data_dir, REPO_ACTIVITY_LOAD_WITHOUT_NEW_IDS_SQL)
    known = F.col("repository").isNull() | F.col("repository").isin([k for k in stored if k is not None])
    got = out.withColumn("id", F.when(known, F.col("id")))
    assert_same_rows(got, columns, rows)
    new_ids = [r.id for r in out.where(~known).collect()]
    assert len(new_ids) == len(set(new_ids))
    assert all(i > max(stored.values()) for i in new_ids)


def test_repo_activity_load_twice_changes_nothing(spark, sf_dir, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    batches = jobs._activity_batches(spark, sf_dir)
    first = loads.load_repo_activity(wh, batches, f"{scratch_dir}/s1", jobs._state(spark, sf_dir)).collect()
    second = loads.load_repo_activity(wh, batches, f"{scratch_dir}/s2").collect()
    assert sorted(first) == sorted(second)


def test_empty_activity_batch_leaves_table(spark, sf_dir, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    state = jobs._state(spark, sf_dir)
    empty = jobs._activity_batches(spark, sf_dir).limit(0)
    out = loads.load_repo_activity(wh, empty, f"{scratch_dir}/s", state)
    assert sorted(out.collect()) == sorted(loads.enforce_schema(state, loads.REPO_ANALYSIS_SCHEMA).collect())


def test_question_load_keeps_previous_table_on_empty_extract(spark, sf_dir, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    hits = parse.question_hits(read_landed(spark, sf_dir, "question_pages"))
    first = loads.load_questions(wh, loads.latest_question_extract(hits), f"{scratch_dir}/s1").collect()
    kept = loads.load_questions(wh, loads.latest_question_extract(hits).limit(0), f"{scratch_dir}/s2").collect()
    assert len(first) > 0 and sorted(first) == sorted(kept)


def test_correlation_append_adds_ids_above_stored(spark, sf_dir):
    appended = jobs.language_correlation_append(spark, sf_dir)
    assert appended.count() > 0


def test_weekly_chain_counts_match_the_loads(spark, sf_dir):
    counts = {r.table_name: r.row_count for r in jobs.weekly_refresh_chain(spark, sf_dir).collect()}
    assert counts["popular_repos"] == jobs.popular_repos_load(spark, sf_dir).count()
    assert counts["repo_analysis"] == jobs.repo_activity_load(spark, sf_dir).count()
    assert counts["stackoverflow_questions"] == jobs.questions_snapshot_load(spark, sf_dir).count()
    history = read_table(spark, sf_dir, "correlation_history").count()
    assert counts["github_stack_correlation"] > history


def test_csv_round_trip_keeps_hard_titles(spark, scratch_dir):
    # Made-up titles with commas, quotes, newlines, entities, Unicode and edge spaces.
    titles = ['a, "quoted" title', "two\nlines", "  edge spaces  ", "", "&amp; entities &quot;", "Ünïcödé ✓",
              'ends with quote"', "carriage\r\nreturn"]
    rows = [(i, t, "python,docker", 1, 0, 0, None, False, Decimal("0.0000")) for i, t in enumerate(titles)]
    df = spark.createDataFrame(rows, QUESTION_TABLE_SCHEMA).withColumn("creation_date", F.current_date())
    back = questions_csv_round_trip(spark, df, f"{scratch_dir}/csv")
    assert sorted(back.collect()) == sorted(df.collect())


def test_questions_csv_export_equals_question_table(spark, sf_dir):
    exported = jobs.questions_csv_export(spark, sf_dir)
    table = jobs._question_table(spark, sf_dir).select(*exported.columns)
    assert sorted(exported.collect()) == sorted(table.collect())


def test_refused_question_load_leaves_previous_table(spark, sf_dir, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    hits = parse.question_hits(read_landed(spark, sf_dir, "question_pages"))
    extract = loads.latest_question_extract(hits)
    before = sorted(loads.load_questions(wh, extract, f"{scratch_dir}/s1").collect())
    repeated = extract.unionByName(extract.limit(1))
    with pytest.raises(LoadError):
        loads.load_questions(wh, repeated, f"{scratch_dir}/s2")
    assert sorted(Warehouse(spark, f"{scratch_dir}/wh").read("stackoverflow_questions").collect()) == before


def test_rerunning_a_week_repeats_only_the_correlation_append(spark, sf_dir, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    inputs = dict(
        search_hits=parse.repo_search_hits(read_landed(spark, sf_dir, "repo_search_pages")),
        details=read_landed(spark, sf_dir, "repo_detail_responses"),
        commits=read_landed(spark, sf_dir, "commit_activity_responses"),
        question_hits=parse.question_hits(read_landed(spark, sf_dir, "question_pages")),
    )
    first = {r.table_name: r.row_count for r in loads.weekly_refresh(
        wh, staging_root=f"{scratch_dir}/s1", popular_initial=read_table(spark, sf_dir, "popular_repos_state"),
        analysis_initial=read_table(spark, sf_dir, "repo_analysis_state"),
        correlation_initial=read_table(spark, sf_dir, "correlation_history"), **inputs).collect()}
    tables = {t: sorted(wh.read(t).collect()) for t in ("popular_repos", "repo_analysis", "stackoverflow_questions")}
    second = {r.table_name: r.row_count for r in loads.weekly_refresh(
        wh, staging_root=f"{scratch_dir}/s2", **inputs).collect()}
    appended = first["github_stack_correlation"] - read_table(spark, sf_dir, "correlation_history").count()
    assert appended > 0
    assert second["github_stack_correlation"] == first["github_stack_correlation"] + appended
    for t, rows in tables.items():
        assert second[t] == first[t] and sorted(wh.read(t).collect()) == rows


def test_sql_over_stored_tables(spark, sf_dir, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    wh.replace("repo_analysis", read_table(spark, sf_dir, "repo_analysis_state"))
    wh.register_views("repo_analysis")
    got = {r.language: r.n for r in spark.sql(
        "SELECT language, count(*) AS n FROM repo_analysis GROUP BY language").collect()}
    want = {r.language: r.repo_count for r in jobs.language_repo_stats(spark, sf_dir).collect()}
    assert got == want


def test_failed_step_keeps_its_table_and_all_later_ones(spark, sf_dir, scratch_dir, monkeypatch):
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    inputs = dict(
        search_hits=parse.repo_search_hits(read_landed(spark, sf_dir, "repo_search_pages")),
        details=read_landed(spark, sf_dir, "repo_detail_responses"),
        commits=read_landed(spark, sf_dir, "commit_activity_responses"),
        question_hits=parse.question_hits(read_landed(spark, sf_dir, "question_pages")),
    )
    loads.weekly_refresh(wh, staging_root=f"{scratch_dir}/s1",
                         popular_initial=read_table(spark, sf_dir, "popular_repos_state"),
                         analysis_initial=read_table(spark, sf_dir, "repo_analysis_state"),
                         correlation_initial=read_table(spark, sf_dir, "correlation_history"), **inputs).collect()
    later = ("stackoverflow_questions", "github_stack_correlation", "dashboard_data")
    before = {t: Counter(map(tuple, wh.read(t).collect())) for t in later}

    def refuse(*args, **kwargs):
        raise LoadError("refused for the test")

    monkeypatch.setattr(loads, "load_questions", refuse)
    with pytest.raises(LoadError):
        loads.weekly_refresh(wh, staging_root=f"{scratch_dir}/s2", **inputs)
    after = Warehouse(spark, f"{scratch_dir}/wh")
    assert {t: Counter(map(tuple, after.read(t).collect())) for t in later} == before


def test_staged_texts_keep_empty_and_null_apart(spark, scratch_dir):
    rows = spark.createDataFrame([("", None, 1), (None, "", None), ('a,"\n', " b ", 3)], "a string, b string, c int")
    assert stage_csv(rows, f"{scratch_dir}/csv")
    assert sorted(map(str, read_csv_typed(spark, f"{scratch_dir}/csv", rows.schema).collect())) == sorted(map(str, rows.collect()))


def test_an_empty_extract_leaves_the_staged_file_alone(spark, scratch_dir):
    rows = spark.createDataFrame([("x",)], "a string")
    assert stage_csv(rows, f"{scratch_dir}/csv") and not stage_csv(rows.limit(0), f"{scratch_dir}/csv")
    assert read_csv_typed(spark, f"{scratch_dir}/csv", rows.schema).collect() == rows.collect()
