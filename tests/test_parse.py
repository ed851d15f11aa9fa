"""Parsing and validation of landed responses, on small made-up responses."""

import datetime

import pytest

from devpulse.operators.validate import rejected
from devpulse.functions.columns import iso_to_ts
from devpulse.plans.activity import activity_batches
from devpulse.plans.snapshots import latest_question_snapshot
from devpulse.sources import parse
from devpulse.sources.landing import LANDING_SCHEMA

T0 = datetime.datetime(2025, 1, 6, 1, 0, 0)


def landing(spark, rows):
    """Rows of (response_id, request_key, status, body) on one run, fetched a second apart.

    A repeated response id is a whole copy, as re-deliveries are.
    """
    full = [(rid, datetime.date(2025, 1, 6), key, rid, status, T0 + datetime.timedelta(seconds=rid),
             T0 + datetime.timedelta(seconds=rid + 60), body)
            for rid, key, status, body in rows]
    return spark.createDataFrame(full, LANDING_SCHEMA)


def test_search_pages_without_ok_status_or_items_are_skipped(spark):
    df = landing(spark, [
        (1, "python", 200, '{"items":[{"full_name":"a/x","stargazers_count":1500,"forks_count":0,'
                           '"open_issues_count":1,"updated_at":"2025-01-01T00:00:00Z","language":"Python"},'
                           '{"full_name":"a/y","stargazers_count":"many"}]}'),
        (2, "java", 403, '{"message":"rate limited"}'),
        (3, "go", 200, '{"total_count":0}'),
        (4, "rust", 200, '{"items":[{"full_name":"a/z"'),
        (1, "python", 200, '{"items":[{"full_name":"a/x","stargazers_count":1500,"forks_count":0,'
                           '"open_issues_count":1,"updated_at":"2025-01-01T00:00:00Z","language":"Python"},'
                           '{"full_name":"a/y","stargazers_count":"many"}]}'),
    ])
    hits = parse.repo_search_hits(df).orderBy("position").collect()
    assert [(h.full_name, h.position, h.stargazers_count) for h in hits] == [("a/x", 0, 1500), ("a/y", 1, None)]
    reasons = {r.response_id: r.reason for r in rejected(df.dropDuplicates(["response_id"]),
                                                         "repo_search_pages").collect()}
    assert reasons == {2: "api_error", 3: "no_items", 4: "malformed"}


def test_details_tell_absent_language_from_null(spark):
    df = landing(spark, [
        (1, "o/absent", 200, '{"full_name":"o/absent","stargazers_count":10}'),
        (2, "o/null", 200, '{"full_name":"o/null","language":null,"forks_count":null}'),
        (3, "o/gone", 404, '{"message":"Not Found"}'),
        (4, "o/moved", None, None),
    ])
    rows = {r.repository: r for r in parse.repo_detail_records(df).collect()}
    assert set(rows) == {"o/absent", "o/null"}
    assert rows["o/absent"].language_absent and rows["o/absent"].language is None
    assert not rows["o/null"].language_absent and rows["o/null"].forks is None


@pytest.mark.parametrize("status,body,expected", [
    (200, "[]", (0, [], 0)),
    (200, "{}", (0, [], 0)),
    (200, '[{"total":3},{}]', (2, [3, 0], 3)),
    (200, '[{"total":null,"week":1},{"total":5}]', (2, [0, 5], 5)),
    (202, "{}", None),
    (200, '{"message":"x"}', None),
    (403, '{"message":"rate limited"}', None),
    (204, None, None),
    (200, '[{"total":1}', None),
])
def test_commit_series_shapes(spark, status, body, expected):
    rows = parse.commit_activity_series(landing(spark, [(1, "o/r", status, body)])).collect()
    if expected is None:
        assert rows == []
    else:
        assert (rows[0].n_weeks, rows[0].week_totals, rows[0].total_commits) == expected


def test_commit_rejection_reasons(spark):
    df = landing(spark, [(1, "o/r", 202, "{}"), (2, "o/r", 200, '{"message":"x"}'), (3, "o/r", 200, '"text"'),
                         (4, "o/r", 200, "[]"), (5, "o/r", None, None), (6, "o/r", 204, None)])
    reasons = {r.response_id: r.reason for r in rejected(df, "commit_activity_responses").collect()}
    assert reasons == {1: "pending", 2: "api_error", 3: "not_a_series", 5: "no_response", 6: "empty_body"}


def test_question_defaults_when_only_id_and_date(spark):
    df = landing(spark, [(1, "python", 200, '{"items":[{"question_id":7,"creation_date":1735775999}]}')])
    row = latest_question_snapshot(parse.question_hits(df)).first()
    assert (row.title, row.tags, row.view_count, row.answer_count, row.score, row.is_answered) == \
        ("", "", 0, 0, 0, False)
    assert row.creation_date == datetime.date(2025, 1, 1)


def test_question_snapshot_takes_the_latest_fetch(spark):
    df = landing(spark, [
        (1, "python", 200, '{"items":[{"question_id":7,"creation_date":1735775999,"view_count":3}]}'),
        (2, "docker", 200, '{"items":[{"question_id":7,"creation_date":1735775999,"view_count":9}]}'),
    ])
    assert latest_question_snapshot(parse.question_hits(df)).first().view_count == 9


def test_activity_batch_drops_pending_and_broken_responses(spark):
    search = landing(spark, [(1, "pushed:>2024-12-01 stars:>1000", 200,
                              '{"items":[' + ",".join(
                                  f'{{"full_name":"o/{n}","stargazers_count":2000,'
                                  f'"pushed_at":"2025-01-02T00:00:00Z"}}' for n in "abcde") + "]}")])
    details = landing(spark, [
        (11, "o/a", 200, '{"stargazers_count":2000,"open_issues_count":5}'),
        (12, "o/b", 200, '{"stargazers_count":2000,"language":null}'),
        (13, "o/c", 404, '{"message":"Not Found"}'),
        (14, "o/d", 200, '{"stargazers_count":2000,"language":"Go"}'),
        (15, "o/e", 200, '{"stargazers_count":0,"language":"Go"}'),
    ])
    commits = landing(spark, [
        (21, "o/a", 200, '[{"total":3},{}]'), (22, "o/b", 200, "{}"), (23, "o/c", 200, "[]"),
        (24, "o/d", 202, "{}"), (25, "o/e", 200, '[{"total":1},{},{},{},{},{},{},{}]'),
    ])
    rows = {r.repository: r for r in activity_batches(parse.repo_search_hits(search), details, commits).collect()}
    assert set(rows) == {"o/a", "o/b", "o/e"}
    assert rows["o/a"].language == "Unknown" and rows["o/b"].language is None
    assert (rows["o/a"].total_commits_last_year, str(rows["o/a"].avg_weekly_commits)) == (3, "1.50")
    assert str(rows["o/a"].activity_score) == "2.90"
    assert (str(rows["o/e"].avg_weekly_commits), str(rows["o/e"].commits_per_star)) == ("0.12", "0.0000")


def test_a_bad_element_costs_only_itself(spark):
    page = '{"items":[{"full_name":"o/a","stargazers_count":5},7,null,{"full_name":"o/b"}]}'
    hits = parse.repo_search_hits(landing(spark, [(1, "python", 200, page), (2, "python", 200, '{"items":[1,{"full_na'), (3, "python", 200, "[1]")]))
    assert [(r.position, r.full_name) for r in hits.orderBy("position").collect()] == [(0, "o/a"), (1, None), (2, None), (3, "o/b")]
    series = parse.commit_activity_series(landing(spark, [(1, "o/a", 200, '[1,{"total":5}]')])).first()
    assert (series.n_weeks, series.week_totals, series.total_commits) == (2, [0, 5], 5)


def test_a_time_out_of_range_is_null(spark):
    page = '{"items":[{"question_id":1,"creation_date":99999999999999},{"question_id":2,"creation_date":0}]}'
    rows = {r.question_id: r.creation_ts for r in parse.question_hits(landing(spark, [(1, "python", 200, page)])).collect()}
    assert rows == {1: None, 2: datetime.datetime(1970, 1, 1)}


def test_times_with_another_offset_move_to_utc(spark):
    texts = spark.createDataFrame([("2024-06-28T21:30:21Z",), ("2024-06-28T21:30:21+02:00",), ("2024-06-28T21:30:21",), ("soon",)], "t string")
    got = [r[0] for r in texts.select(iso_to_ts("t")).collect()]
    assert got == [datetime.datetime(2024, 6, 28, 21, 30, 21), datetime.datetime(2024, 6, 28, 19, 30, 21), datetime.datetime(2024, 6, 28, 21, 30, 21), None]
