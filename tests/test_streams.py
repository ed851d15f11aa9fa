"""Streams give the batch result however the landing is split and wherever they are restarted.

Each landed table is cut into shuffled part files. A first run sees only the first part, a second run
with the same checkpoint and a fresh handle on the same tables (as a restarted
process would have) sees all of them.
"""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from devpulse.config import LANDED_TABLES
from devpulse.plans.reference_sql import (REFERENCE_SQL, REJECTED_RESPONSES_SQL, REPO_ACTIVITY_LOAD_WITHOUT_NEW_IDS_SQL,
                                          STREAM_COMMIT_LATEST_SERIES_SQL, STREAM_DEDUP_DELIVERIES_SQL,
                                          STREAM_POPULAR_REPOS_INSERT_SQL, STREAM_STATUS_ALERTS_SQL,
                                          STREAM_TAG_DAILY_COUNTS_SQL)
from devpulse.sources.landing import read_table
from devpulse.sources.warehouse import Warehouse
from devpulse.streaming import incremental
from tests.compare import assert_same_rows, duckdb_rows

PARTS = 3


def split(src_dir, table, out_root, seed=3):
    """Writes ``table`` in shuffled order as PARTS part files; returns the list of part paths."""
    data = pq.read_table(f"{src_dir}/{table}.parquet")
    idx = np.random.default_rng(seed).permutation(data.num_rows)
    chunks = np.array_split(idx, PARTS)
    os.makedirs(f"{out_root}/parts/{table}", exist_ok=True)
    paths = []
    for i, chunk in enumerate(chunks):
        path = f"{out_root}/parts/{table}/part-{i:03d}.parquet"
        pq.write_table(data.take(chunk), path)
        paths.append(path)
    return paths


class Landing:
    """A landing folder per table that receives part files over time (hard links, no copies)."""

    def __init__(self, src_dir, root, tables):
        self.root = root
        self.parts = {t: split(src_dir, t, root) for t in tables}
        for t in tables:
            os.makedirs(self.path(t), exist_ok=True)

    def path(self, table):
        return f"{self.root}/landing/{table}"

    def deliver(self, upto):
        for t, parts in self.parts.items():
            for p in parts[:upto]:
                target = f"{self.path(t)}/{os.path.basename(p)}"
                if not os.path.exists(target):
                    os.link(p, target)


def run_twice(landing, run):
    landing.deliver(1)
    run()
    landing.deliver(PARTS)
    return run()


def reference(sf_dir, sql):
    return duckdb_rows(sf_dir, sql)


@pytest.fixture(params=["sf0.01", "odd"])
def sf_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_dedup_deliveries(spark, sf_dir, scratch_dir):
    landing = Landing(sf_dir, scratch_dir, LANDED_TABLES)
    paths = {t: landing.path(t) for t in LANDED_TABLES}
    out = run_twice(landing, lambda: incremental.dedup_deliveries(
        spark, paths, f"{scratch_dir}/out", f"{scratch_dir}/ckpt", max_files=1))
    assert_same_rows(out, *reference(sf_dir, STREAM_DEDUP_DELIVERIES_SQL))


def test_quarantine(spark, sf_dir, scratch_dir):
    landing = Landing(sf_dir, scratch_dir, LANDED_TABLES)
    paths = {t: landing.path(t) for t in LANDED_TABLES}
    out = run_twice(landing, lambda: incremental.quarantine_rejects(
        spark, paths, f"{scratch_dir}/out", f"{scratch_dir}/ckpt", max_files=1))
    assert_same_rows(out, *reference(sf_dir, REJECTED_RESPONSES_SQL))


def test_popular_repos_insert(spark, sf_dir, scratch_dir):
    landing = Landing(sf_dir, scratch_dir, ["repo_search_pages"])
    state = read_table(spark, sf_dir, "popular_repos_state")
    out = run_twice(landing, lambda: incremental.popular_repos_insert(
        spark, landing.path("repo_search_pages"), Warehouse(spark, f"{scratch_dir}/wh"), f"{scratch_dir}/ckpt",
        state, max_files=1))
    assert_same_rows(out, *reference(sf_dir, STREAM_POPULAR_REPOS_INSERT_SQL))


def test_commit_latest_series(spark, sf_dir, scratch_dir):
    landing = Landing(sf_dir, scratch_dir, ["commit_activity_responses"])
    out = run_twice(landing, lambda: incremental.commit_latest_series(
        spark, landing.path("commit_activity_responses"), Warehouse(spark, f"{scratch_dir}/wh"),
        f"{scratch_dir}/ckpt", max_files=1))
    assert_same_rows(out, *reference(sf_dir, STREAM_COMMIT_LATEST_SERIES_SQL))


def test_questions_refresh(spark, sf_dir, scratch_dir):
    landing = Landing(sf_dir, scratch_dir, ["question_pages"])
    out = run_twice(landing, lambda: incremental.questions_refresh(
        spark, landing.path("question_pages"), Warehouse(spark, f"{scratch_dir}/wh"), f"{scratch_dir}/out",
        f"{scratch_dir}/ckpt", max_files=1))
    assert_same_rows(out, *reference(sf_dir, REFERENCE_SQL["questions_snapshot_load"]))


def test_tag_daily_counts(spark, sf_dir, scratch_dir):
    landing = Landing(sf_dir, scratch_dir, ["question_pages"])
    out = run_twice(landing, lambda: incremental.tag_daily_counts(
        spark, landing.path("question_pages"), Warehouse(spark, f"{scratch_dir}/wh"), f"{scratch_dir}/ckpt",
        max_files=1))
    assert_same_rows(out, *reference(sf_dir, STREAM_TAG_DAILY_COUNTS_SQL))


def test_status_alerts(spark, sf_dir, scratch_dir):
    landing = Landing(sf_dir, scratch_dir, LANDED_TABLES)
    paths = {t: landing.path(t) for t in LANDED_TABLES}
    out = run_twice(landing, lambda: incremental.status_alerts(
        spark, paths, Warehouse(spark, f"{scratch_dir}/wh"), f"{scratch_dir}/ckpt", max_files=1))
    assert_same_rows(out, *reference(sf_dir, STREAM_STATUS_ALERTS_SQL))


def test_repo_activity_upsert(spark, sf_dir, scratch_dir):
    tables = ["repo_search_pages", "repo_detail_responses", "commit_activity_responses"]
    landing = Landing(sf_dir, scratch_dir, tables)
    state = read_table(spark, sf_dir, "repo_analysis_state")
    paths = {t: landing.path(t) for t in tables}
    out = run_twice(landing, lambda: incremental.repo_activity_upsert(
        spark, paths, Warehouse(spark, f"{scratch_dir}/wh"), f"{scratch_dir}/out", f"{scratch_dir}/ckpt", state,
        max_files=1))
    stored = {r.repository: r.id for r in state.collect()}
    known = F.col("repository").isNull() | F.col("repository").isin([k for k in stored if k is not None])
    assert_same_rows(out.withColumn("id", F.when(known, F.col("id"))),
                     *reference(sf_dir, REPO_ACTIVITY_LOAD_WITHOUT_NEW_IDS_SQL))
    new_ids = [r.id for r in out.where(~known).collect()]
    assert len(new_ids) == len(set(new_ids)) and min(new_ids) > max(stored.values())


def test_incremental_refresh_refuses_append(spark, scratch_dir):
    with pytest.raises(ValueError):
        incremental.incremental_refresh(spark, {}, Warehouse(spark, scratch_dir), scratch_dir, scratch_dir, "append")


def test_incremental_refresh_full_refresh_mode(spark, sf_dir, scratch_dir):
    landing = Landing(sf_dir, scratch_dir, ["question_pages"])
    paths = {"question_pages": landing.path("question_pages")}
    out = run_twice(landing, lambda: incremental.incremental_refresh(
        spark, paths, Warehouse(spark, f"{scratch_dir}/wh"), f"{scratch_dir}/out", f"{scratch_dir}/ckpt",
        "full_refresh", max_files=1))
    assert_same_rows(out, *reference(sf_dir, REFERENCE_SQL["questions_snapshot_load"]))


def test_streams_over_an_empty_landing(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    paths = {t: landing for t in LANDED_TABLES}
    assert incremental.dedup_deliveries(spark, paths, f"{scratch_dir}/d", f"{scratch_dir}/c1").count() == 0
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    assert incremental.questions_refresh(spark, landing, wh, f"{scratch_dir}/q", f"{scratch_dir}/c2").count() == 0
    assert incremental.tag_daily_counts(spark, landing, wh, f"{scratch_dir}/c3").count() == 0
