"""Reference SQL for DuckDB, stating what some queries return.

Each constant is a self-contained DuckDB query over views named after the
tables (``repo_search_pages``, ``repo_analysis_state``, ...). They are written
the plain way, row by row and with the literal joins, so that comparing them
with the Spark jobs checks the jobs' rewrites. ``tests/`` runs both and
compares; DuckDB is not used by the jobs themselves.
"""

from __future__ import annotations


def _guarded(body: str) -> str:
    """JSON type of a text, NULL when it does not parse."""
    return f"CASE WHEN json_valid({body}) THEN json_type({body}) END"


def _int(j: str, path: str) -> str:
    return (f"CASE WHEN json_type({j}, '{path}') IN ('UBIGINT', 'BIGINT') "
            f"THEN CAST(json_extract({j}, '{path}') AS BIGINT) END")


def _str(j: str, path: str) -> str:
    return f"json_extract_string({j}, '{path}')"


def _bool(j: str, path: str) -> str:
    return f"CASE WHEN json_type({j}, '{path}') = 'BOOLEAN' THEN CAST(json_extract({j}, '{path}') AS BOOLEAN) END"


def _iso(j: str, path: str) -> str:
    return f"TRY_CAST(json_extract_string({j}, '{path}') AS TIMESTAMP)"


def _epoch(j: str, path: str) -> str:
    return f"make_timestamp({_int(j, path)} * 1000000)"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _norm(x: str) -> str:
    return _trim(f"lower({x})")


def _dec(x: str, scale: int) -> str:
    """Half away from zero on the shortest decimal text of a double, like a NUMERIC load."""
    return f"CAST(CAST(CAST({x} AS DOUBLE) AS VARCHAR) AS DECIMAL(10, {scale}))"


def _items(table: str, ok_status: bool) -> str:
    status = "AND status = 200" if ok_status else ""
    return f"""
    pages AS (
        SELECT DISTINCT * FROM {table}
    ), typed AS (
        SELECT *, {_guarded('body')} AS jt FROM pages
    ), valid AS (
        SELECT *, json_extract(body, '$.items[*]') AS items FROM typed
        WHERE jt = 'OBJECT' {status}
          AND (CASE WHEN jt = 'OBJECT' THEN json_type(body, '$.items') END) = 'ARRAY'
    ), listed AS (
        SELECT *, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS position FROM valid
    )"""


SEARCH_HITS_CTE = _items("repo_search_pages", True) + f""", search_hits AS (
        SELECT response_id, run_date, request_key, request_order, fetched_at, CAST(position AS INTEGER) AS position,
               {_str('item', '$.full_name')} AS full_name,
               {_str('item', '$.language')} AS language,
               {_int('item', '$.stargazers_count')} AS stargazers_count,
               {_int('item', '$.forks_count')} AS forks_count,
               {_int('item', '$.open_issues_count')} AS open_issues_count,
               {_iso('item', '$.created_at')} AS created_at,
               {_iso('item', '$.updated_at')} AS updated_at,
               {_iso('item', '$.pushed_at')} AS pushed_at
        FROM listed
    )"""

REPO_SEARCH_HITS_SQL = "WITH" + SEARCH_HITS_CTE + " SELECT * FROM search_hits"

DETAIL_RECORDS_CTE = f"""
    detail_typed AS (
        SELECT *, {_guarded('body')} AS jt FROM (SELECT DISTINCT * FROM repo_detail_responses)
    ), detail_records AS (
        SELECT response_id, run_date, request_key AS repository, fetched_at,
               {_str('body', '$.full_name')} AS full_name,
               {_int('body', '$.stargazers_count')} AS stars,
               {_int('body', '$.forks_count')} AS forks,
               {_int('body', '$.open_issues_count')} AS open_issues,
               {_str('body', '$.language')} AS language,
               NOT list_contains(json_keys(body), 'language') AS language_absent,
               {_bool('body', '$.archived')} AS archived,
               {_iso('body', '$.created_at')} AS created_at,
               {_iso('body', '$.updated_at')} AS updated_at,
               {_iso('body', '$.pushed_at')} AS pushed_at,
               CASE WHEN json_type(body, '$.license') = 'OBJECT'
                    THEN coalesce({_str('body', '$.license.key')}, 'none') ELSE 'none' END AS license,
               CASE WHEN json_type(body, '$.topics') = 'ARRAY' THEN json_extract_string(body, '$.topics[*]') END
                   AS topics
        FROM detail_typed
        WHERE jt = 'OBJECT'
          AND (CASE WHEN jt = 'OBJECT' THEN NOT list_contains(json_keys(body), 'message') END)
    )"""

REPO_DETAIL_RECORDS_SQL = "WITH" + DETAIL_RECORDS_CTE + """
    SELECT response_id, run_date, repository, fetched_at, full_name, stars, forks, open_issues, language,
           language_absent, archived, created_at, updated_at, pushed_at
    FROM detail_records"""

REPO_SNAPSHOT_CTE = DETAIL_RECORDS_CTE + """, repo_snapshot AS (
        SELECT d.repository, d.stars, d.forks, d.open_issues, d.language, d.updated_at, d.archived,
               d.pushed_at, d.license, d.topics, s.first_seen, s.last_seen, s.n_lookups
        FROM (SELECT * FROM detail_records
              QUALIFY row_number() OVER (PARTITION BY repository ORDER BY fetched_at DESC, response_id DESC) = 1) d
        JOIN (SELECT repository, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
                     count(DISTINCT response_id) AS n_lookups
              FROM detail_records GROUP BY repository) s USING (repository)
    )"""

LATEST_REPO_SNAPSHOT_SQL = "WITH" + REPO_SNAPSHOT_CTE + """
    SELECT repository, stars, forks, open_issues, language, updated_at, archived, first_seen, last_seen, n_lookups
    FROM repo_snapshot"""

_WEEK_TOTALS = ("list_transform(json_extract(body, '$[*]'), lambda w: CASE WHEN json_type(w, '$.total') "
                "IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(w, '$.total') AS BIGINT) ELSE 0 END)")

COMMIT_SERIES_CTE = f"""
    commit_typed AS (
        SELECT *, {_guarded('body')} AS jt FROM (SELECT DISTINCT * FROM commit_activity_responses)
    ), commit_series AS (
        SELECT response_id, run_date, request_key AS repository, status, fetched_at,
               CAST(CASE WHEN jt = 'ARRAY' THEN json_array_length(body) ELSE 0 END AS INTEGER) AS n_weeks,
               CASE WHEN jt = 'ARRAY' THEN {_WEEK_TOTALS} ELSE CAST([] AS BIGINT[]) END AS week_totals,
               body
        FROM commit_typed
        WHERE coalesce(status <> 202, true)
          AND (jt = 'ARRAY' OR (jt = 'OBJECT' AND (CASE WHEN jt = 'OBJECT' THEN len(json_keys(body)) = 0 END)))
    )"""

COMMIT_ACTIVITY_SERIES_SQL = "WITH" + COMMIT_SERIES_CTE + """
    SELECT * EXCLUDE (body), CAST(coalesce(list_sum(week_totals), 0) AS BIGINT) AS total_commits
    FROM commit_series"""

QUESTION_HITS_CTE = _items("question_pages", False) + f""", question_hits AS (
        SELECT response_id, run_date, request_key, request_order, fetched_at, CAST(position AS INTEGER) AS position,
               {_int('item', '$.question_id')} AS question_id,
               {_str('item', '$.title')} AS title,
               CASE WHEN json_type(item, '$.tags') = 'ARRAY' THEN json_extract_string(item, '$.tags[*]') END AS tags,
               {_int('item', '$.view_count')} AS view_count,
               {_int('item', '$.answer_count')} AS answer_count,
               {_int('item', '$.score')} AS score,
               {_bool('item', '$.is_answered')} AS is_answered,
               {_int('item', '$.owner.user_id')} AS owner_user_id,
               {_epoch('item', '$.creation_date')} AS creation_ts,
               {_epoch('item', '$.last_activity_date')} AS last_activity_ts
        FROM listed
    )"""

QUESTION_HITS_SQL = "WITH" + QUESTION_HITS_CTE + " SELECT * FROM question_hits"

QUESTION_SNAPSHOT_CTE = QUESTION_HITS_CTE + f""", latest_items AS (
        SELECT * FROM question_hits
        WHERE question_id IS NOT NULL AND creation_ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY question_id
                                   ORDER BY fetched_at DESC, response_id DESC, position ASC) = 1
    ), question_snapshot AS (
        SELECT question_id,
               coalesce(title, '') AS title,
               coalesce(array_to_string(tags, ','), '') AS tags,
               CAST(coalesce(view_count, 0) AS INTEGER) AS view_count,
               CAST(coalesce(answer_count, 0) AS INTEGER) AS answer_count,
               CAST(coalesce(score, 0) AS INTEGER) AS score,
               CAST(creation_ts AS DATE) AS creation_date,
               coalesce(is_answered, false) AS is_answered,
               CASE WHEN coalesce(view_count, 0) > 0
                    THEN {_dec('coalesce(answer_count, 0) / view_count', 4)}
                    ELSE CAST(0 AS DECIMAL(10, 4)) END AS answer_ratio,
               tags AS tag_list, creation_ts
        FROM latest_items
    ), question_table AS (
        SELECT * FROM question_snapshot
        WHERE list_has_any(tag_list, ['python', 'javascript', 'java', 'docker'])
    )"""

_SNAPSHOT_COLUMNS = ("question_id, title, tags, view_count, answer_count, score, creation_date, is_answered, "
                     "answer_ratio")

LATEST_QUESTION_SNAPSHOT_SQL = "WITH" + QUESTION_SNAPSHOT_CTE + f" SELECT {_SNAPSHOT_COLUMNS} FROM question_snapshot"

QUESTIONS_CSV_EXPORT_SQL = "WITH" + QUESTION_SNAPSHOT_CTE + f" SELECT {_SNAPSHOT_COLUMNS} FROM question_table"

ANSWER_RECORDS_SQL = "WITH" + _items("answer_pages", False) + f""", answer_hits AS (
        SELECT fetched_at, response_id, position,
               {_int('item', '$.answer_id')} AS answer_id,
               {_int('item', '$.question_id')} AS question_id,
               {_epoch('item', '$.creation_date')} AS creation_ts,
               {_int('item', '$.score')} AS score,
               {_bool('item', '$.is_accepted')} AS is_accepted
        FROM listed
    )
    SELECT answer_id, question_id, creation_ts, score, is_accepted FROM answer_hits
    WHERE answer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY answer_id ORDER BY fetched_at DESC, response_id DESC, position ASC) = 1"""

# --------------------------------------------------------------------------- stored tables

LANGUAGE_ACTIVITY_SQL = """
    SELECT language, AVG(CAST(activity_score AS DOUBLE)) AS avg_activity
    FROM repo_analysis_state GROUP BY language"""

LANGUAGE_REPO_STATS_SQL = """
    SELECT language, count(*) AS repo_count, AVG(CAST(stars AS DOUBLE)) AS avg_stars,
           CAST(SUM(total_commits_last_year) AS BIGINT) AS total_commits
    FROM repo_analysis_state GROUP BY language"""

ACTIVITY_RANK_WITHIN_LANGUAGE_SQL = f"""
    WITH r AS (
        SELECT repository, coalesce({_norm('language')}, 'unknown') AS language, activity_score
        FROM repo_analysis_state WHERE activity_score IS NOT NULL
    )
    SELECT repository, language, activity_score,
           CAST(dense_rank() OVER (PARTITION BY language ORDER BY activity_score DESC) AS INTEGER) AS dense_rank,
           CASE WHEN SUM(activity_score) OVER (PARTITION BY language) = 0 THEN NULL
                ELSE CAST(activity_score AS DOUBLE) / CAST(SUM(activity_score) OVER (PARTITION BY language) AS DOUBLE)
           END AS share_of_language
    FROM r"""

TABLE_QUALITY_REPORT_SQL = """
    SELECT 'repo_analysis' AS table_name, CAST([] AS VARCHAR[]) AS missing_columns, count(*) AS row_count,
           count(*) FILTER (WHERE repository IS NULL) AS null_keys,
           (SELECT count(*) FROM (SELECT repository FROM repo_analysis_state WHERE repository IS NOT NULL
                                  GROUP BY repository HAVING count(*) > 1)) AS repeated_keys,
           count(*) FILTER (WHERE repository IS NULL) = 0
             AND (SELECT count(*) FROM (SELECT repository FROM repo_analysis_state WHERE repository IS NOT NULL
                                        GROUP BY repository HAVING count(*) > 1)) = 0 AS passed
    FROM repo_analysis_state
    UNION ALL
    SELECT 'popular_repos', CAST([] AS VARCHAR[]), count(*), count(*) FILTER (WHERE name IS NULL),
           (SELECT count(*) FROM (SELECT name FROM popular_repos_state WHERE name IS NOT NULL
                                  GROUP BY name HAVING count(*) > 1)),
           count(*) FILTER (WHERE name IS NULL) = 0
             AND (SELECT count(*) FROM (SELECT name FROM popular_repos_state WHERE name IS NOT NULL
                                        GROUP BY name HAVING count(*) > 1)) = 0
    FROM popular_repos_state
    UNION ALL
    SELECT 'github_stack_correlation', CAST([] AS VARCHAR[]), count(*), count(*) FILTER (WHERE id IS NULL),
           (SELECT count(*) FROM (SELECT id FROM correlation_history WHERE id IS NOT NULL
                                  GROUP BY id HAVING count(*) > 1)),
           count(*) FILTER (WHERE id IS NULL) = 0
             AND (SELECT count(*) FROM (SELECT id FROM correlation_history WHERE id IS NOT NULL
                                        GROUP BY id HAVING count(*) > 1)) = 0
    FROM correlation_history"""

# --------------------------------------------------------------------------- correlation and dashboard

_MAPPED = "('python', 'javascript', 'typescript', 'c#', 'c++', 'java', 'php', 'go', 'ruby', 'rust', 'kotlin', 'swift')"


def _correlation_select(source: str) -> str:
    return f"""
    SELECT language,
           {_dec('avg_stars', 2)} AS avg_stars,
           CAST(total_commits AS BIGINT) AS total_commits,
           CAST(question_count AS BIGINT) AS question_count,
           {_dec('avg_answers', 2)} AS avg_answers,
           {_dec('avg_score', 2)} AS avg_score,
           {_dec('answer_ratio', 4)} AS answer_ratio,
           CASE WHEN avg_stars = 0 THEN NULL ELSE {_dec('question_count / avg_stars', 4)} END AS questions_per_star,
           {_dec('total_commits / question_count', 2)} AS commits_per_question
    FROM {source}"""


LANGUAGE_CORRELATION_APPEND_SQL = "WITH" + QUESTION_SNAPSHOT_CTE + f""", g AS (
        SELECT {_norm('language')} AS language, avg_stars, total_commits FROM (
            SELECT language, AVG(CAST(stars AS DOUBLE)) AS avg_stars,
                   SUM(total_commits_last_year) AS total_commits
            FROM repo_analysis_state GROUP BY language)
        WHERE {_norm('language')} IN {_MAPPED}
    ), s AS (
        SELECT {_norm('tags')} AS tag_key, count(*) AS question_count,
               AVG(CAST(answer_count AS DOUBLE)) AS avg_answers, AVG(CAST(score AS DOUBLE)) AS avg_score,
               AVG(CASE WHEN is_answered THEN 1.0 ELSE 0.0 END) AS answer_ratio
        FROM question_table GROUP BY tags
    ), joined AS (
        SELECT g.language, g.avg_stars, g.total_commits, s.question_count, s.avg_answers, s.avg_score,
               s.answer_ratio
        FROM g JOIN s ON (CASE WHEN g.language = 'c#' THEN 'c-sharp' ELSE g.language END) = s.tag_key
    )""" + _correlation_select("joined")

CORRELATION_BY_TAG_CTE = QUESTION_SNAPSHOT_CTE + f""", g AS (
        SELECT {_norm('language')} AS language, AVG(CAST(stars AS DOUBLE)) AS avg_stars,
               SUM(total_commits_last_year) AS total_commits
        FROM repo_analysis_state WHERE {_norm('language')} IN {_MAPPED} GROUP BY 1
    ), qt AS (
        SELECT DISTINCT question_id, answer_count, score, is_answered, {_norm('t')} AS tag
        FROM (SELECT *, unnest(string_split(tags, ',')) AS t FROM question_table)
        WHERE {_norm('t')} <> ''
    ), s AS (
        SELECT tag, count(*) AS question_count, AVG(CAST(answer_count AS DOUBLE)) AS avg_answers,
               AVG(CAST(score AS DOUBLE)) AS avg_score, AVG(CASE WHEN is_answered THEN 1.0 ELSE 0.0 END) AS answer_ratio
        FROM qt GROUP BY tag
    ), corr_by_tag AS (""" + _correlation_select(
    "(SELECT g.*, s.question_count, s.avg_answers, s.avg_score, s.answer_ratio FROM g JOIN s ON g.language = s.tag)"
) + ")"

LANGUAGE_CORRELATION_BY_TAG_SQL = "WITH" + CORRELATION_BY_TAG_CTE + " SELECT * FROM corr_by_tag"

STARS_QUESTIONS_PEARSON_SQL = "WITH" + CORRELATION_BY_TAG_CTE + """
    SELECT count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_samp(CAST(avg_stars AS DOUBLE)) > 0
                     AND stddev_samp(CAST(question_count AS DOUBLE)) > 0
                THEN covar_samp(CAST(avg_stars AS DOUBLE), CAST(question_count AS DOUBLE))
                     / (stddev_samp(CAST(avg_stars AS DOUBLE)) * stddev_samp(CAST(question_count AS DOUBLE)))
           END AS pearson_r
    FROM corr_by_tag"""

# For each repository language: its repositories, the questions whose whole tag text names it, and its stored correlation rows by ratio.
_DASHBOARD_PARTS = """, stored AS (
        SELECT language, count(*) AS repos, AVG(CAST(stars AS DOUBLE)) AS avg_stars,
               AVG(CAST(avg_weekly_commits AS DOUBLE)) AS avg_commits
        FROM repo_analysis_state GROUP BY language
    ), asked AS (
        SELECT tag AS language, count(question_id) AS questions, AVG(CAST(answer_ratio AS DOUBLE)) AS answer_ratio
        FROM (SELECT question_id, answer_ratio, unnest(list_distinct(string_split(tags, ', '))) AS tag
              FROM question_table WHERE tags <> '')
        GROUP BY tag
    ), ratios AS (
        SELECT language, questions_per_star, count(*) AS copies FROM correlation_history GROUP BY ALL
    )"""

DASHBOARD_REFRESH_SQL = "WITH" + QUESTION_SNAPSHOT_CTE + _DASHBOARD_PARTS + """
    SELECT language, avg_stars, avg_commits,
           CAST(repos * coalesce(questions, 0) * coalesce(copies, 1) AS BIGINT) AS question_count,
           answer_ratio, CAST(questions_per_star AS DOUBLE) AS questions_per_star
    FROM stored LEFT JOIN asked USING (language) LEFT JOIN ratios USING (language)"""

DASHBOARD_QUESTION_FANOUT_SQL = "WITH" + QUESTION_SNAPSHOT_CTE + _DASHBOARD_PARTS + """, stored_ratios AS (
        SELECT language, count(*) AS n FROM correlation_history GROUP BY language
    )
    SELECT language, repos, coalesce(questions, 0) AS matched_questions, coalesce(n, 0) AS matched_correlations,
           repos * greatest(coalesce(questions, 0), 1) * greatest(coalesce(n, 0), 1) AS join_rows
    FROM stored LEFT JOIN asked USING (language) LEFT JOIN stored_ratios USING (language)"""

DASHBOARD_NORMALIZED_SQL = "WITH" + CORRELATION_BY_TAG_CTE + f""", r AS (
        SELECT {_norm('language')} AS language, AVG(CAST(stars AS DOUBLE)) AS avg_stars,
               AVG(CAST(avg_weekly_commits AS DOUBLE)) AS avg_commits
        FROM repo_analysis_state WHERE language IS NOT NULL GROUP BY 1
    ), qn AS (
        SELECT DISTINCT question_id, answer_ratio, {_norm('t')} AS tag
        FROM (SELECT *, unnest(string_split(tags, ',')) AS t FROM question_table) WHERE {_norm('t')} <> ''
    )
    SELECT r.language, r.avg_stars, r.avg_commits,
           count(qn.question_id) AS question_count,
           AVG(CAST(qn.answer_ratio AS DOUBLE)) AS answer_ratio,
           CAST(ANY_VALUE(c.questions_per_star) AS DOUBLE) AS questions_per_star
    FROM r LEFT JOIN qn ON r.language = qn.tag LEFT JOIN corr_by_tag c ON r.language = c.language
    GROUP BY r.language, r.avg_stars, r.avg_commits"""

TAGSET_QUESTION_STATS_SQL = "WITH" + QUESTION_SNAPSHOT_CTE + """
    SELECT tags, count(*) AS question_count, AVG(CAST(answer_count AS DOUBLE)) AS avg_answers,
           AVG(CAST(score AS DOUBLE)) AS avg_score, AVG(CASE WHEN is_answered THEN 1.0 ELSE 0.0 END) AS answer_ratio
    FROM question_table GROUP BY tags"""

# --------------------------------------------------------------------------- questions by tag

_SNAPSHOT_TAGS = """, snapshot_tags AS (
        SELECT DISTINCT question_id, t AS tag, creation_date, is_answered, answer_count, score, title, creation_ts
        FROM (SELECT *, unnest(string_split(tags, ',')) AS t FROM question_snapshot) WHERE t <> ''
    )"""

TAG_DAILY_NEW_QUESTIONS_SQL = "WITH" + QUESTION_SNAPSHOT_CTE + _SNAPSHOT_TAGS + """
    SELECT tag, creation_date, count(*) AS questions FROM snapshot_tags GROUP BY tag, creation_date"""

UNANSWERED_SHARE_BY_TAG_SQL = "WITH" + QUESTION_SNAPSHOT_CTE + _SNAPSHOT_TAGS + """
    SELECT tag, count(*) AS questions, count(*) FILTER (WHERE NOT is_answered) AS unanswered,
           count(*) FILTER (WHERE answer_count = 0) AS no_answers,
           count(*) FILTER (WHERE NOT is_answered) / count(*) AS unanswered_share
    FROM snapshot_tags GROUP BY tag"""

TAG_COOCCURRENCE_PAIRS_SQL = "WITH" + QUESTION_SNAPSHOT_CTE + _SNAPSHOT_TAGS + """
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS questions
    FROM snapshot_tags a JOIN snapshot_tags b ON a.question_id = b.question_id AND a.tag < b.tag
    GROUP BY a.tag, b.tag"""

NEWEST_QUESTIONS_PER_TAG_SQL = "WITH" + QUESTION_SNAPSHOT_CTE + _SNAPSHOT_TAGS + """
    SELECT tag, CAST(rank AS INTEGER) AS rank, question_id, creation_date, title FROM (
        SELECT *, row_number() OVER (PARTITION BY tag ORDER BY creation_ts DESC, question_id ASC) AS rank
        FROM snapshot_tags WHERE tag IN ('python', 'javascript', 'java', 'docker'))
    WHERE rank <= 50"""

TOP_SCORED_QUESTIONS_WEEKLY_SQL = "WITH" + QUESTION_SNAPSHOT_CTE + _SNAPSHOT_TAGS + """
    SELECT tag, week_start, CAST(rank AS INTEGER) AS rank, question_id, score FROM (
        SELECT *, CAST(date_trunc('week', creation_date) AS DATE) AS week_start,
               row_number() OVER (PARTITION BY tag, date_trunc('week', creation_date)
                                  ORDER BY score DESC, question_id ASC) AS rank
        FROM snapshot_tags WHERE tag IN ('python', 'javascript', 'java', 'docker'))
    WHERE rank <= 5"""

# --------------------------------------------------------------------------- repositories

LANGUAGE_STAR_LEADERBOARD_SQL = "WITH" + REPO_SNAPSHOT_CTE + f"""
    SELECT language, CAST(rank AS INTEGER) AS rank, repository, stars, forks FROM (
        SELECT {_norm('language')} AS language, repository, stars, forks,
               row_number() OVER (PARTITION BY {_norm('language')} ORDER BY stars DESC, repository ASC) AS rank
        FROM repo_snapshot
        WHERE {_norm('language')} IN ('python', 'javascript', 'java', 'go', 'typescript', 'c++', 'c#', 'ruby',
                                      'rust', 'kotlin', 'php', 'swift', 'scala', 'dart', 'shell', 'r', 'elixir',
                                      'haskell', 'objective-c', 'perl')
          AND stars > 1000)
    WHERE rank <= 20"""

RECENTLY_UPDATED_REPOS_SQL = "WITH" + REPO_SNAPSHOT_CTE + """
    SELECT CAST(row_number() OVER (ORDER BY updated_at DESC NULLS LAST, repository ASC) AS INTEGER) AS rank,
           repository, stars, updated_at, pushed_at
    FROM repo_snapshot
    WHERE CAST(pushed_at AS DATE) > DATE '2024-12-01' AND stars > 1000
    ORDER BY updated_at DESC NULLS LAST, repository ASC
    LIMIT 75"""

OWNER_PORTFOLIO_SQL = "WITH" + REPO_SNAPSHOT_CTE + f"""
    SELECT lower(split_part(repository, '/', 1)) AS owner, count(*) AS repos, CAST(SUM(stars) AS BIGINT) AS total_stars,
           count(DISTINCT {_norm('language')}) AS languages,
           first(repository ORDER BY stars DESC NULLS LAST, repository ASC) AS top_repository
    FROM repo_snapshot GROUP BY 1"""

LICENSE_BY_LANGUAGE_SQL = "WITH" + REPO_SNAPSHOT_CTE + f"""
    SELECT language, license, count(DISTINCT repository) AS repos,
           count(DISTINCT repository) / SUM(count(DISTINCT repository)) OVER (PARTITION BY language) AS share
    FROM (SELECT coalesce({_norm('language')}, 'unknown') AS language, license, repository FROM repo_snapshot)
    GROUP BY language, license"""

MISSING_OR_MOVED_REPOS_SQL = "WITH" + DETAIL_RECORDS_CTE + """, latest AS (
        SELECT request_key AS repository, status, fetched_at FROM (SELECT DISTINCT * FROM repo_detail_responses)
        WHERE status IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC, response_id DESC) = 1
    )
    SELECT l.repository, l.status, l.fetched_at AS checked_at,
           (SELECT max(d.fetched_at) FROM detail_records d WHERE d.repository = l.repository) AS last_ok_at
    FROM latest l WHERE l.status IN (404, 301)"""

REPO_STAR_DELTAS_SQL = "WITH" + DETAIL_RECORDS_CTE + """, per_run AS (
        SELECT repository, run_date, stars FROM detail_records WHERE stars IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY repository, run_date ORDER BY fetched_at DESC, response_id DESC) = 1
    )
    SELECT repository, run_date, stars,
           lag(run_date) OVER (PARTITION BY repository ORDER BY run_date) AS prev_run_date,
           lag(stars) OVER (PARTITION BY repository ORDER BY run_date) AS prev_stars,
           stars - lag(stars) OVER (PARTITION BY repository ORDER BY run_date) AS delta
    FROM per_run"""

APPROX_DISTINCT_REPOS_PER_LANGUAGE_RUN_EXACT_SQL = "WITH" + SEARCH_HITS_CTE + f"""
    SELECT coalesce({_norm('language')}, 'unknown') AS language, run_date, count(DISTINCT full_name) AS approx_repos
    FROM search_hits GROUP BY 1, 2"""

RESPONSE_STATUS_DAILY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, CAST(fetched_at AS DATE) AS day, status, count(DISTINCT response_id) AS responses "
    f"FROM {t} GROUP BY 2, 3"
    for t in ("repo_search_pages", "repo_detail_responses", "commit_activity_responses", "question_pages",
              "answer_pages"))

DUPLICATE_DELIVERIES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, count(*) AS landed_rows, count(DISTINCT response_id) AS responses, "
    f"(SELECT count(*) FROM (SELECT response_id FROM {t} GROUP BY 1 HAVING count(*) > 1)) AS repeated_responses, "
    f"count(*) - count(DISTINCT response_id) AS extra_rows FROM {t}"
    for t in ("repo_search_pages", "repo_detail_responses", "commit_activity_responses", "question_pages",
              "answer_pages"))

LANDING_DELAY_STATS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, CAST(landed_at AS DATE) AS landed_day, count(*) AS responses, "
    f"CAST(quantile_disc(delay, 0.5) AS BIGINT) AS median_delay, CAST(max(delay) AS BIGINT) AS max_delay, "
    f"count(*) FILTER (WHERE delay > 86400) AS late "
    f"FROM (SELECT DISTINCT response_id, landed_at, date_diff('second', fetched_at, landed_at) AS delay FROM {t}) "
    f"GROUP BY 2"
    for t in ("repo_search_pages", "repo_detail_responses", "commit_activity_responses", "question_pages",
              "answer_pages"))

# --------------------------------------------------------------------------- loads

_LANGS20 = ("('python', 'javascript', 'java', 'go', 'typescript', 'c++', 'c#', 'ruby', 'rust', 'kotlin', 'php', "
            "'swift', 'scala', 'dart', 'shell', 'r', 'elixir', 'haskell', 'objective-c', 'perl')")


def _leaderboard_candidates(per: str) -> str:
    """Leaderboard candidates of each ``per`` group (a run and searched language, or one page)."""
    return f""", lb_candidates AS (
        SELECT * FROM search_hits
        WHERE request_key IN {_LANGS20}
          AND full_name IS NOT NULL AND stargazers_count IS NOT NULL AND forks_count IS NOT NULL
          AND open_issues_count IS NOT NULL AND updated_at IS NOT NULL
          AND lower(language) = request_key AND stargazers_count > 1000
    ), lb_once AS (
        SELECT * FROM lb_candidates
        QUALIFY row_number() OVER (PARTITION BY {per}, full_name ORDER BY request_order, fetched_at, position) = 1
    ), lb_batch AS (
        SELECT run_date, request_order, fetched_at, position, landed_at, response_id,
               full_name AS name, request_key AS language,
               CAST(stargazers_count AS INTEGER) AS stars, CAST(forks_count AS INTEGER) AS forks,
               CAST(open_issues_count AS INTEGER) AS open_issues, updated_at AS last_updated,
               {_dec('stargazers_count / CASE WHEN forks_count <> 0 THEN forks_count ELSE 1 END', 2)}
                   AS stars_forks_ratio
        FROM lb_once
        QUALIFY row_number() OVER (PARTITION BY {per} ORDER BY stargazers_count DESC, full_name ASC) <= 20
    )"""


SEARCH_HITS_WITH_LANDING_CTE = SEARCH_HITS_CTE.replace(
    "SELECT response_id, run_date, request_key, request_order, fetched_at, CAST(position AS INTEGER) AS position,",
    "SELECT response_id, run_date, request_key, request_order, fetched_at, landed_at, "
    "CAST(position AS INTEGER) AS position,")

LEADERBOARD_BATCH_CTE = SEARCH_HITS_WITH_LANDING_CTE + _leaderboard_candidates("run_date, request_key")

_LB_COLUMNS = "name, language, stars, forks, open_issues, last_updated, stars_forks_ratio"

POPULAR_REPOS_LOAD_SQL = "WITH" + LEADERBOARD_BATCH_CTE + f"""
    SELECT {_LB_COLUMNS} FROM popular_repos_state
    UNION ALL
    SELECT {_LB_COLUMNS} FROM lb_batch
    WHERE name NOT IN (SELECT name FROM popular_repos_state)
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY run_date, request_order, fetched_at, position) = 1"""

POPULAR_REPOS_REFRESH_SQL = "WITH" + LEADERBOARD_BATCH_CTE + f"""
    SELECT {_LB_COLUMNS} FROM popular_repos_state WHERE name NOT IN (SELECT name FROM lb_batch)
    UNION ALL
    SELECT {_LB_COLUMNS} FROM lb_batch
    QUALIFY row_number() OVER (PARTITION BY name
                               ORDER BY run_date DESC, request_order DESC, fetched_at DESC, position DESC) = 1"""

STREAM_POPULAR_REPOS_INSERT_SQL = "WITH" + SEARCH_HITS_WITH_LANDING_CTE + _leaderboard_candidates("response_id") + \
    f"""
    SELECT {_LB_COLUMNS} FROM popular_repos_state
    UNION ALL
    SELECT {_LB_COLUMNS} FROM lb_batch
    WHERE name NOT IN (SELECT name FROM popular_repos_state)
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY landed_at, response_id, position) = 1"""

ACTIVITY_BATCH_CTE = SEARCH_HITS_CTE + f""", searched AS (
        SELECT DISTINCT run_date, full_name AS repository FROM search_hits
        WHERE request_key = 'pushed:>2024-12-01 stars:>1000' AND CAST(pushed_at AS DATE) > DATE '2024-12-01'
          AND stargazers_count > 1000 AND full_name IS NOT NULL
    ), det AS (
        SELECT run_date, request_key AS repository, body, {_guarded('body')} AS jt
        FROM (SELECT DISTINCT * FROM repo_detail_responses)
        QUALIFY row_number() OVER (PARTITION BY run_date, request_key ORDER BY fetched_at DESC, response_id DESC) = 1
    ), det_ok AS (
        SELECT * FROM det
        WHERE jt = 'OBJECT' AND (CASE WHEN jt = 'OBJECT' THEN NOT list_contains(json_keys(body), 'message') END)
    ), com AS (
        SELECT run_date, request_key AS repository, status, body, {_guarded('body')} AS jt
        FROM (SELECT DISTINCT * FROM commit_activity_responses)
        QUALIFY row_number() OVER (PARTITION BY run_date, request_key ORDER BY fetched_at DESC, response_id DESC) = 1
    ), com_ok AS (
        SELECT run_date, repository,
               CASE WHEN jt = 'ARRAY' THEN {_WEEK_TOTALS} ELSE CAST([] AS BIGINT[]) END AS totals
        FROM com
        WHERE coalesce(status <> 202, true)
          AND (jt = 'ARRAY' OR (jt = 'OBJECT' AND (CASE WHEN jt = 'OBJECT' THEN len(json_keys(body)) = 0 END)))
    ), base AS (
        SELECT s.run_date, s.repository,
               coalesce({_int('d.body', '$.stargazers_count')}, 0) AS stars,
               coalesce({_int('d.body', '$.forks_count')}, 0) AS forks,
               coalesce({_int('d.body', '$.open_issues_count')}, 0) AS open_issues,
               CASE WHEN NOT list_contains(json_keys(d.body), 'language') THEN 'Unknown'
                    ELSE {_str('d.body', '$.language')} END AS language,
               {_iso('d.body', '$.updated_at')} AS last_updated,
               CAST(coalesce(list_sum(c.totals), 0) AS BIGINT) AS total, len(c.totals) AS n
        FROM searched s JOIN det_ok d USING (run_date, repository) JOIN com_ok c USING (run_date, repository)
    ), rounded AS (
        SELECT *,
               CASE WHEN n = 0 THEN 0
                    ELSE (total * 100) // n + CASE WHEN 2 * ((total * 100) % n) > n THEN 1
                                                   WHEN 2 * ((total * 100) % n) = n THEN ((total * 100) // n) % 2
                                                   ELSE 0 END END AS avg_cents
        FROM base
    ), activity_batch AS (
        SELECT run_date, repository, CAST(stars AS INTEGER) AS stars, CAST(forks AS INTEGER) AS forks,
               CAST(total AS INTEGER) AS total_commits_last_year,
               CAST(CAST(avg_cents AS DECIMAL(18, 0)) / 100 AS DECIMAL(10, 2)) AS avg_weekly_commits,
               CAST(open_issues AS INTEGER) AS open_issues, language, last_updated,
               CASE WHEN stars > 0 THEN {_dec('total / stars', 4)} ELSE CAST(0 AS DECIMAL(10, 4)) END
                   AS commits_per_star,
               {_dec('0.6 * (avg_cents / 100.0) + 0.4 * open_issues', 2)} AS activity_score
        FROM rounded
    )"""

REPO_ACTIVITY_BATCH_SQL = "WITH" + ACTIVITY_BATCH_CTE + " SELECT * FROM activity_batch"

# The activity table after the load. New repositories may get any distinct ids above the stored maximum, so
# their id is left NULL here and tests check those ids apart.
REPO_ACTIVITY_LOAD_WITHOUT_NEW_IDS_SQL = "WITH" + ACTIVITY_BATCH_CTE + """, latest AS (
        SELECT * FROM activity_batch QUALIFY row_number() OVER (PARTITION BY repository ORDER BY run_date DESC) = 1
    )
    SELECT id, repository, stars, forks, total_commits_last_year, avg_weekly_commits, open_issues, language,
           last_updated, analysis_date, commits_per_star, activity_score
    FROM repo_analysis_state WHERE repository IS NULL OR repository NOT IN (SELECT repository FROM latest)
    UNION ALL
    SELECT s.id, l.repository, l.stars, l.forks, l.total_commits_last_year, l.avg_weekly_commits,
           l.open_issues, l.language, l.last_updated, l.run_date, l.commits_per_star, l.activity_score
    FROM latest l LEFT JOIN repo_analysis_state s ON l.repository = s.repository"""

QUESTION_EXTRACT_CTE = QUESTION_HITS_CTE + f""", qe_items AS (
        SELECT * FROM question_hits
        WHERE request_key IN ('python', 'javascript', 'java', 'docker')
          AND question_id IS NOT NULL AND creation_ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY run_date, request_key
                                   ORDER BY creation_ts DESC, question_id ASC, request_order, fetched_at, position)
                <= 50
    ), qe_first AS (
        SELECT * FROM qe_items
        QUALIFY row_number() OVER (PARTITION BY run_date, question_id ORDER BY request_order, fetched_at, position) = 1
    ), question_load AS (
        SELECT question_id,
               coalesce(title, '') AS title,
               coalesce(array_to_string(tags, ','), '') AS tags,
               CAST(coalesce(view_count, 0) AS INTEGER) AS view_count,
               CAST(coalesce(answer_count, 0) AS INTEGER) AS answer_count,
               CAST(coalesce(score, 0) AS INTEGER) AS score,
               CAST(creation_ts AS DATE) AS creation_date,
               coalesce(is_answered, false) AS is_answered,
               CASE WHEN coalesce(view_count, 0) > 0
                    THEN {_dec('coalesce(answer_count, 0) / view_count', 4)}
                    ELSE CAST(0 AS DECIMAL(10, 4)) END AS answer_ratio
        FROM qe_first WHERE run_date = (SELECT max(run_date) FROM qe_first)
    )"""

QUESTIONS_SNAPSHOT_LOAD_SQL = "WITH" + QUESTION_EXTRACT_CTE + " SELECT * FROM question_load"

ANALYSIS_STALENESS_SQL = "WITH" + REPO_SNAPSHOT_CTE + """
    SELECT s.repository, s.analysis_date, s.stars AS stored_stars, r.stars AS current_stars,
           r.stars - s.stars AS star_delta,
           CAST(CAST(r.last_seen AS DATE) - s.analysis_date AS INTEGER) AS days_since_analysis
    FROM repo_analysis_state s LEFT JOIN repo_snapshot r ON s.repository = r.repository"""

REPO_TOPIC_COUNTS_SQL = "WITH" + REPO_SNAPSHOT_CTE + f"""
    SELECT language, topic, count(DISTINCT repository) AS repos FROM (
        SELECT coalesce({_norm('language')}, 'unknown') AS language, repository, unnest(topics) AS topic
        FROM repo_snapshot)
    GROUP BY language, topic"""

REPO_LANGUAGE_CHANGES_SQL = "WITH" + DETAIL_RECORDS_CTE + f"""
    SELECT repository, changed_at, old_language, new_language FROM (
        SELECT repository, fetched_at AS changed_at, {_norm('language')} AS new_language,
               lag({_norm('language')}) OVER (PARTITION BY repository ORDER BY fetched_at, response_id) AS old_language
        FROM detail_records WHERE language IS NOT NULL)
    WHERE old_language IS NOT NULL AND old_language <> new_language"""

TRENDING_REPOS_BY_LANGUAGE_SQL = "WITH" + REPO_SNAPSHOT_CTE + f""", runs AS (
        SELECT run_date, dense_rank() OVER (ORDER BY run_date DESC) AS recency
        FROM (SELECT DISTINCT run_date FROM repo_detail_responses)
    ), per_run AS (
        SELECT repository, run_date, stars FROM detail_records WHERE stars IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY repository, run_date ORDER BY fetched_at DESC, response_id DESC) = 1
    ), g AS (
        SELECT repository, arg_max(stars, run_date) FILTER (WHERE recency <= 4) AS s_in,
               arg_max(stars, run_date) FILTER (WHERE recency > 4) AS s_before
        FROM per_run JOIN runs USING (run_date) GROUP BY repository
    ), ranked AS (
        SELECT {_norm('sn.language')} AS language, g.repository, g.s_in - g.s_before AS gain,
               row_number() OVER (PARTITION BY {_norm('sn.language')}
                                  ORDER BY g.s_in - g.s_before DESC, g.repository ASC) AS rank
        FROM g JOIN repo_snapshot sn ON g.repository = sn.repository
        WHERE g.s_in IS NOT NULL AND g.s_before IS NOT NULL AND sn.language IS NOT NULL
    )
    SELECT language, CAST(rank AS INTEGER) AS rank, repository, gain FROM ranked WHERE rank <= 10"""

WEEKLY_REPO_GROWTH_SQL = "WITH" + REPO_SNAPSHOT_CTE + f""", wk AS (
        SELECT CAST(date_trunc('week', CAST(first_seen AS DATE)) AS DATE) AS week_start, count(*) AS new_repos
        FROM repo_snapshot WHERE {_norm('language')} = 'python' GROUP BY 1
    ), weeks AS (
        SELECT CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE) AS week_start
        FROM wk
    ), filled AS (
        SELECT weeks.week_start, coalesce(wk.new_repos, 0) AS new_repos FROM weeks LEFT JOIN wk USING (week_start)
    ), running AS (
        SELECT *, SUM(new_repos) OVER (ORDER BY week_start) AS running_total FROM filled
    )
    SELECT week_start, CAST(new_repos AS BIGINT) AS new_repos, CAST(running_total AS BIGINT) AS running_total,
           new_repos / lag(running_total) OVER (ORDER BY week_start) AS growth_rate
    FROM running"""

ANSWERS_CTE = f"""
    apages AS (
        SELECT DISTINCT * FROM answer_pages
    ), atyped AS (
        SELECT *, {_guarded('body')} AS jt FROM apages
    ), avalid AS (
        SELECT *, json_extract(body, '$.items[*]') AS items FROM atyped
        WHERE jt = 'OBJECT' AND (CASE WHEN jt = 'OBJECT' THEN json_type(body, '$.items') END) = 'ARRAY'
    ), alisted AS (
        SELECT *, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS position FROM avalid
    ), answers AS (
        SELECT answer_id, question_id, creation_ts, is_accepted FROM (
            SELECT fetched_at, response_id, position,
                   {_int('item', '$.answer_id')} AS answer_id, {_int('item', '$.question_id')} AS question_id,
                   {_epoch('item', '$.creation_date')} AS creation_ts, {_bool('item', '$.is_accepted')} AS is_accepted
            FROM alisted)
        WHERE answer_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY answer_id ORDER BY fetched_at DESC, response_id DESC, position ASC) = 1
    )"""

ACCEPTED_ANSWER_RATE_BY_TAG_SQL = "WITH" + QUESTION_SNAPSHOT_CTE + _SNAPSHOT_TAGS + "," + ANSWERS_CTE + """
    , per_q AS (SELECT question_id, bool_or(coalesce(is_accepted, false)) AS has_accepted FROM answers GROUP BY 1)
    SELECT tag, count(*) AS with_answers, count(*) FILTER (WHERE has_accepted) AS with_accepted,
           count(*) FILTER (WHERE has_accepted) / count(*) AS accepted_rate
    FROM snapshot_tags JOIN per_q USING (question_id) GROUP BY tag"""

FIRST_ANSWER_LATENCY_BY_TAG_SQL = "WITH" + QUESTION_SNAPSHOT_CTE + "," + ANSWERS_CTE + """
    , fa AS (SELECT question_id, min(creation_ts) AS first_ts FROM answers WHERE creation_ts IS NOT NULL GROUP BY 1)
    , qt AS (SELECT DISTINCT question_id, creation_ts, tag
             FROM (SELECT question_id, creation_ts, unnest(tag_list) AS tag FROM question_snapshot)
             WHERE tag IS NOT NULL)
    SELECT tag, count(*) AS answered_questions, AVG(CAST(latency AS DOUBLE)) AS avg_seconds,
           CAST(quantile_disc(latency, 0.5) AS BIGINT) AS median_seconds
    FROM (SELECT qt.tag, date_diff('second', qt.creation_ts, fa.first_ts) AS latency
          FROM qt JOIN fa USING (question_id))
    GROUP BY tag"""

QUESTION_VIEW_GROWTH_SQL = "WITH" + QUESTION_HITS_CTE + """, obs AS (
        SELECT * FROM question_hits WHERE question_id IS NOT NULL AND view_count IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY response_id, question_id ORDER BY position) = 1
    ), g AS (
        SELECT question_id,
               first(view_count ORDER BY fetched_at, response_id) AS first_views,
               first(view_count ORDER BY fetched_at DESC, response_id DESC) AS last_views,
               date_diff('microsecond', min(fetched_at), max(fetched_at)) / 1e6 / 86400 AS days
        FROM obs GROUP BY question_id HAVING count(DISTINCT fetched_at) >= 2
    )
    SELECT question_id, first_views, last_views, days, (last_views - first_views) / days AS views_per_day FROM g"""

TITLE_WORD_COUNTS_SQL = "WITH" + QUESTION_SNAPSHOT_CTE + r""", qt AS (
        SELECT DISTINCT question_id, t AS tag, title
        FROM (SELECT *, unnest(string_split(tags, ',')) AS t FROM question_table)
        WHERE t IN ('python', 'javascript', 'java', 'docker')
    ), words AS (
        SELECT tag, question_id,
               unnest(regexp_split_to_array(lower(replace(replace(replace(replace(replace(title,
                   '&quot;', '"'), '&#39;', chr(39)), '&lt;', '<'), '&gt;', '>'), '&amp;', '&')),
                   '[^\p{L}\p{Nd}]+')) AS word
        FROM qt
    )
    SELECT tag, word, count(DISTINCT question_id) AS questions FROM words WHERE word <> '' GROUP BY tag, word"""

TAG_NEIGHBORS_JACCARD_SQL = "WITH" + QUESTION_SNAPSHOT_CTE + _SNAPSHOT_TAGS + """, sizes AS (
        SELECT tag, count(*) AS n FROM snapshot_tags GROUP BY tag
    ), pairs AS (
        SELECT a.tag, b.tag AS neighbor, count(*) AS shared
        FROM snapshot_tags a JOIN snapshot_tags b ON a.question_id = b.question_id AND a.tag <> b.tag
        GROUP BY a.tag, b.tag
    ), scored AS (
        SELECT p.tag, p.neighbor, p.shared / (sa.n + sb.n - p.shared) AS jaccard, p.shared
        FROM pairs p JOIN sizes sa ON p.tag = sa.tag JOIN sizes sb ON p.neighbor = sb.tag
    )
    SELECT tag, CAST(rank AS INTEGER) AS rank, neighbor, jaccard, shared FROM (
        SELECT *, row_number() OVER (PARTITION BY tag ORDER BY jaccard DESC, neighbor ASC) AS rank FROM scored)
    WHERE rank <= 5"""

# --------------------------------------------------------------------------- commit series

LATEST_SERIES_CTE = COMMIT_SERIES_CTE + """, latest_series AS (
        SELECT * FROM commit_series
        QUALIFY row_number() OVER (PARTITION BY repository ORDER BY fetched_at DESC, response_id DESC) = 1
    ), series_weeks AS (
        SELECT repository, w FROM (SELECT repository, unnest(json_extract(body, '$[*]')) AS w FROM latest_series
                                   WHERE json_type(body) = 'ARRAY')
        WHERE json_type(w, '$.week') IN ('UBIGINT', 'BIGINT')
    ), weekly AS (
        SELECT repository, CAST(make_timestamp(CAST(json_extract(w, '$.week') AS BIGINT) * 1000000) AS DATE)
                   AS week_start,
               SUM(CASE WHEN json_type(w, '$.total') IN ('UBIGINT', 'BIGINT')
                        THEN CAST(json_extract(w, '$.total') AS BIGINT) ELSE 0 END) AS commits,
               CAST(SUM(CASE WHEN json_type(w, '$.days') = 'ARRAY'
                             THEN len(list_filter(json_extract(w, '$.days[*]'),
                                                  lambda d: TRY_CAST(d AS BIGINT) > 0)) ELSE 0 END) AS INTEGER)
                   AS active_days
        FROM series_weeks GROUP BY 1, 2
    )"""

REPO_WEEKLY_COMMITS_SQL = "WITH" + LATEST_SERIES_CTE + """
    SELECT repository, week_start, CAST(commits AS BIGINT) AS commits, active_days FROM weekly"""

REPO_COMMIT_ROLLING_AVG_SQL = "WITH" + LATEST_SERIES_CTE + """
    SELECT repository, week_start, CAST(commits AS BIGINT) AS commits,
           AVG(CAST(commits AS DOUBLE)) OVER (PARTITION BY repository ORDER BY week_start
                                              ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS rolling_avg
    FROM weekly"""

LANGUAGE_WEEKLY_COMMITS_CTE = LATEST_SERIES_CTE + "," + REPO_SNAPSHOT_CTE + f""", lang_weekly AS (
        SELECT coalesce({_norm('s.language')}, 'unknown') AS language, w.week_start,
               count(DISTINCT w.repository) AS repos, SUM(w.commits) AS commits
        FROM weekly w JOIN repo_snapshot s ON w.repository = s.repository GROUP BY 1, 2
    )"""

LANGUAGE_WEEKLY_COMMITS_SQL = "WITH" + LANGUAGE_WEEKLY_COMMITS_CTE + """
    SELECT language, week_start, repos, CAST(commits AS BIGINT) AS commits FROM lang_weekly"""

LANGUAGE_WEEKLY_QUESTIONS_VS_COMMITS_SQL = "WITH" + LANGUAGE_WEEKLY_COMMITS_CTE + "," + QUESTION_SNAPSHOT_CTE + \
    f""", q AS (
        SELECT t AS language, CAST(date_trunc('week', creation_date) AS DATE) AS week_start, count(*) AS questions
        FROM (SELECT DISTINCT question_id, creation_date, t
              FROM (SELECT *, unnest(string_split(tags, ',')) AS t FROM question_snapshot))
        WHERE t IN {_MAPPED} GROUP BY 1, 2
    ), c AS (
        SELECT language, CAST(date_trunc('week', week_start + 1) AS DATE) AS week_start, SUM(commits) AS commits
        FROM lang_weekly WHERE language IN {_MAPPED} GROUP BY 1, 2
    )
    SELECT coalesce(q.language, c.language) AS language, coalesce(q.week_start, c.week_start) AS week_start,
           CAST(coalesce(q.questions, 0) AS BIGINT) AS questions, CAST(coalesce(c.commits, 0) AS BIGINT) AS commits
    FROM q FULL OUTER JOIN c ON q.language = c.language AND q.week_start = c.week_start"""

REPO_COMMIT_TREND_SQL = "WITH" + COMMIT_SERIES_CTE + """, latest_series AS (
        SELECT * FROM commit_series
        QUALIFY row_number() OVER (PARTITION BY repository ORDER BY fetched_at DESC, response_id DESC) = 1
    ), pts AS (
        SELECT repository, n_weeks, unnest(week_totals) AS y, generate_subscripts(week_totals, 1) - 1 AS x
        FROM latest_series WHERE n_weeks >= 2
    )
    SELECT repository, n_weeks, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
           CASE WHEN var_pop(y) = 0 THEN NULL ELSE regr_r2(y, x) END AS r2
    FROM pts GROUP BY repository, n_weeks"""

DORMANT_POPULAR_REPOS_SQL = "WITH" + LATEST_SERIES_CTE + "," + REPO_SNAPSHOT_CTE + """, dormant AS (
        SELECT repository FROM latest_series
        WHERE len(week_totals) >= 12 AND list_sum(week_totals[-12:]) = 0
    ), last_active AS (
        SELECT repository,
               max(CASE WHEN json_type(w, '$.total') IN ('UBIGINT', 'BIGINT')
                         AND CAST(json_extract(w, '$.total') AS BIGINT) > 0
                        THEN CAST(make_timestamp(CAST(json_extract(w, '$.week') AS BIGINT) * 1000000) AS DATE)
                   END) AS last_active_week
        FROM (SELECT repository, unnest(json_extract(body, '$[*]')) AS w FROM latest_series
              WHERE json_type(body) = 'ARRAY')
        GROUP BY repository
    )
    SELECT d.repository, s.stars, s.language, a.last_active_week
    FROM dormant d JOIN repo_snapshot s ON d.repository = s.repository
    LEFT JOIN last_active a ON d.repository = a.repository
    WHERE s.stars >= 1000"""

PENDING_STATS_REPOS_SQL = """
    WITH r AS (SELECT DISTINCT * FROM commit_activity_responses),
    latest AS (
        SELECT run_date, request_key, status FROM r
        QUALIFY row_number() OVER (PARTITION BY run_date, request_key ORDER BY fetched_at DESC, response_id DESC) = 1
    ),
    p AS (
        SELECT run_date, request_key, count(*) AS polls, min(fetched_at) AS first_poll, max(fetched_at) AS last_poll
        FROM r WHERE status = 202 GROUP BY 1, 2
    )
    SELECT l.run_date, l.request_key AS repository, p.polls, p.first_poll, p.last_poll
    FROM latest l JOIN p USING (run_date, request_key) WHERE l.status = 202"""

STREAM_COMMIT_LATEST_SERIES_SQL = "WITH" + COMMIT_SERIES_CTE + """
    SELECT repository, response_id, fetched_at, n_weeks,
           CAST(coalesce(list_sum(week_totals), 0) AS BIGINT) AS total_commits
    FROM commit_series
    QUALIFY row_number() OVER (PARTITION BY repository ORDER BY fetched_at DESC, response_id DESC) = 1"""

_LANDED5 = ("repo_search_pages", "repo_detail_responses", "commit_activity_responses", "question_pages",
            "answer_pages")


def _reason_case(t: str) -> str:
    pending = "WHEN status = 202 THEN 'pending'" if t == "commit_activity_responses" else ""
    items = ("WHEN NOT (json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.items') = 'ARRAY', false)) "
             "THEN 'no_items'") if t in ("repo_search_pages", "question_pages", "answer_pages") else ""
    series = ("WHEN NOT (json_type(body) = 'ARRAY' OR (json_type(body) = 'OBJECT' AND len(json_keys(body)) = 0)) "
              "THEN 'not_a_series'") if t == "commit_activity_responses" else ""
    status = "WHEN status <> 200 THEN 'bad_status'" if t == "repo_search_pages" else ""
    return f"""CASE
            WHEN status IS NULL THEN 'no_response'
            WHEN body IS NULL THEN 'empty_body'
            {pending}
            WHEN NOT json_valid(body) THEN 'malformed'
            WHEN json_type(body) = 'OBJECT' AND (list_contains(json_keys(body), 'message')
                                                 OR list_contains(json_keys(body), 'error_id')) THEN 'api_error'
            {items}
            {series}
            {status}
        END"""


REJECTED_RESPONSES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS source_table, response_id, request_key, status, reason FROM (
        SELECT *, {_reason_case(t)} AS reason FROM (SELECT DISTINCT * FROM {t}))
        WHERE reason IS NOT NULL""" for t in _LANDED5)

STREAM_DEDUP_DELIVERIES_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{t}' AS source_table, response_id, run_date, request_key, status, fetched_at, landed_at "
    f"FROM {t}" for t in _LANDED5)

STREAM_TAG_DAILY_COUNTS_SQL = "WITH" + QUESTION_HITS_CTE.replace(
    "FROM listed\n    )", "FROM listed WHERE landed_at <= fetched_at + INTERVAL 30 DAY\n    )") + """
    SELECT request_key AS tag, CAST(fetched_at AS DATE) AS day, count(DISTINCT question_id) AS questions
    FROM question_hits WHERE question_id IS NOT NULL GROUP BY 1, 2"""

STREAM_STATUS_ALERTS_SQL = "WITH r AS (" + " UNION ALL ".join(
    f"SELECT DISTINCT '{t}' AS source_table, response_id, status, fetched_at, landed_at FROM {t}"
    for t in _LANDED5) + """)
    SELECT source_table, date_trunc('hour', fetched_at) AS window_start, count(*) AS responses,
           count(*) FILTER (WHERE status IS NULL OR status NOT IN (200, 202)) AS errors,
           count(*) >= 10 AND count(*) FILTER (WHERE status IS NULL OR status NOT IN (200, 202)) / count(*) > 0.2
               AS alert
    FROM r WHERE landed_at <= date_trunc('hour', fetched_at) + INTERVAL 1 HOUR + INTERVAL 48 HOUR
    GROUP BY 1, 2"""


REPO_ACTIVITY_HISTORY_SQL = "WITH" + ACTIVITY_BATCH_CTE + """
    SELECT repository, run_date AS valid_from,
           lead(run_date) OVER (PARTITION BY repository ORDER BY run_date) AS valid_to,
           stars, total_commits_last_year, avg_weekly_commits, activity_score,
           stars - lag(stars) OVER (PARTITION BY repository ORDER BY run_date) AS stars_change,
           activity_score - lag(activity_score) OVER (PARTITION BY repository ORDER BY run_date) AS activity_change,
           lead(run_date) OVER (PARTITION BY repository ORDER BY run_date) IS NULL AS is_current
    FROM activity_batch"""

TAG_WEEKLY_GROWTH_SQL = "WITH" + QUESTION_SNAPSHOT_CTE + _SNAPSHOT_TAGS + """, wk AS (
        SELECT tag, CAST(date_trunc('week', creation_date) AS DATE) AS week_start, count(*) AS new_questions
        FROM snapshot_tags GROUP BY 1, 2
    ), weeks AS (
        SELECT tag, CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE)
                   AS week_start
        FROM wk GROUP BY tag
    ), filled AS (
        SELECT weeks.tag, weeks.week_start, coalesce(wk.new_questions, 0) AS new_questions
        FROM weeks LEFT JOIN wk ON weeks.tag = wk.tag AND weeks.week_start = wk.week_start
    ), running AS (
        SELECT *, SUM(new_questions) OVER (PARTITION BY tag ORDER BY week_start) AS running_total FROM filled
    )
    SELECT tag, week_start, CAST(new_questions AS BIGINT) AS new_questions,
           CAST(running_total AS BIGINT) AS running_total,
           new_questions / lag(running_total) OVER (PARTITION BY tag ORDER BY week_start) AS growth_rate
    FROM running"""

LOAD_REJECTS_SQL = "WITH" + ACTIVITY_BATCH_CTE + f""", latest_detail AS (
        SELECT * FROM repo_detail_responses
        QUALIFY row_number() OVER (PARTITION BY run_date, request_key ORDER BY fetched_at DESC, response_id DESC) = 1
    ), latest_stats AS (
        SELECT * FROM commit_activity_responses
        QUALIFY row_number() OVER (PARTITION BY run_date, request_key ORDER BY fetched_at DESC, response_id DESC) = 1
    ), judged AS (
        SELECT s.run_date, s.repository, d.response_id AS detail_id, c.response_id AS stats_id,
               CASE WHEN d.response_id IS NULL THEN 'detail_missing'
                    WHEN (s.run_date, s.repository) NOT IN (SELECT (run_date, repository) FROM det_ok) THEN 'detail_rejected'
                    WHEN c.response_id IS NULL THEN 'stats_missing'
                    WHEN c.status = 202 THEN 'stats_pending'
                    WHEN (s.run_date, s.repository) NOT IN (SELECT (run_date, repository) FROM com_ok) THEN 'stats_rejected' END AS reason
        FROM searched s
        LEFT JOIN latest_detail d ON d.run_date = s.run_date AND d.request_key = s.repository
        LEFT JOIN latest_stats c ON c.run_date = s.run_date AND c.request_key = s.repository
    )
    SELECT CASE WHEN request_key LIKE 'pushed:%' THEN 'repo_analysis' ELSE 'popular_repos' END AS load_name, run_date, request_key,
           response_id, CASE WHEN status = 200 THEN 'no_items' ELSE 'bad_status' END AS reason
    FROM typed
    WHERE (request_key IN {_LANGS20} OR request_key = 'pushed:>2024-12-01 stars:>1000')
      AND response_id NOT IN (SELECT response_id FROM valid)
    UNION ALL
    SELECT 'repo_analysis', run_date, repository,
           CASE WHEN reason LIKE 'detail%' THEN detail_id ELSE stats_id END, reason
    FROM judged WHERE reason IS NOT NULL"""

# Every landed table as it was at the end of each day that brought news of a run; the run's key then holds both days.
_AS_LANDED = ", ".join(f"""{t} AS (
        SELECT p.* REPLACE ({{'day': d.day, 'run': p.run_date}} AS run_date)
        FROM main.{t} p JOIN news d ON d.run = p.run_date AND CAST(p.landed_at AS DATE) <= d.day
    )""" for t in ("repo_search_pages", "repo_detail_responses", "commit_activity_responses"))

LATE_RUN_MERGE_SQL = """WITH news AS (
        SELECT DISTINCT run_date AS run, CAST(landed_at AS DATE) AS day FROM (
            SELECT run_date, landed_at FROM main.repo_search_pages UNION ALL
            SELECT run_date, landed_at FROM main.repo_detail_responses UNION ALL
            SELECT run_date, landed_at FROM main.commit_activity_responses)
    ), """ + _AS_LANDED + "," + ACTIVITY_BATCH_CTE + """, state AS (
        SELECT b.run_date.day AS day, b.run_date.run AS run, b.repository,
               (b.stars, b.forks, b.total_commits_last_year, b.avg_weekly_commits, b.open_issues, b.language, b.last_updated,
                b.commits_per_star, b.activity_score) AS figures
        FROM activity_batch b
    ), steps AS (
        SELECT run, day, lag(day) OVER (PARTITION BY run ORDER BY day) AS earlier FROM news
    ), both_days AS (
        SELECT day, run, repository, max(new) AS new, max(old) AS old FROM (
            SELECT s.day, s.run, n.repository, n.figures AS new, NULL AS old FROM steps s JOIN state n ON n.run = s.run AND n.day = s.day
            UNION ALL
            SELECT s.day, s.run, o.repository, NULL, o.figures FROM steps s JOIN state o ON o.run = s.run AND o.day = s.earlier)
        GROUP BY ALL
    )
    SELECT day AS landed_on, run AS run_date, count(*) FILTER (WHERE old IS NULL) AS added, count(*) FILTER (WHERE new IS NULL) AS removed,
           count(*) FILTER (WHERE old IS NOT NULL AND new IS NOT NULL AND new IS DISTINCT FROM old) AS changed, count(new) AS repositories
    FROM both_days GROUP BY ALL HAVING count(*) FILTER (WHERE new IS DISTINCT FROM old) > 0"""

STORED_TABLES_SQL = """
    WITH pairs AS (
        SELECT p.language, a.activity_score, a.stars - p.stars AS drift
        FROM popular_repos_state p JOIN repo_analysis_state a ON a.repository = p.name
    )
    SELECT language, count(*) AS leaderboard_repos,
           count(*) FILTER (WHERE name IN (SELECT repository FROM repo_analysis_state WHERE repository IS NOT NULL)) AS analysed_repos,
           (SELECT avg(CAST(activity_score AS DOUBLE)) FROM pairs WHERE pairs.language IS NOT DISTINCT FROM p.language) AS avg_activity,
           (SELECT CAST(sum(drift) AS BIGINT) FROM pairs WHERE pairs.language IS NOT DISTINCT FROM p.language) AS star_drift
    FROM popular_repos_state p GROUP BY language"""

CORRELATION_BACKFILL_SQL = "WITH" + ACTIVITY_BATCH_CTE + "," + QUESTION_HITS_CTE.replace("pages AS", "qpages AS").replace("FROM pages", "FROM qpages") \
    .replace("typed AS", "qtyped AS").replace("FROM typed", "FROM qtyped").replace("valid AS", "qvalid AS").replace("FROM valid", "FROM qvalid") \
    .replace("listed AS", "qlisted AS").replace("FROM listed", "FROM qlisted") + f""", runs AS (
        SELECT DISTINCT run_date AS run FROM activity_batch
    ), repos AS (
        SELECT run, {_norm('language')} AS language, stars, total_commits_last_year
        FROM runs JOIN activity_batch b ON b.run_date <= run
        QUALIFY row_number() OVER (PARTITION BY run, repository ORDER BY run_date DESC) = 1
    ), per_language AS (
        SELECT run, language, avg(stars) AS avg_stars, sum(total_commits_last_year) AS total_commits
        FROM repos WHERE language IN {_MAPPED} GROUP BY ALL
    ), asked AS (
        SELECT run, question_id, tags, coalesce(answer_count, 0) AS answers, coalesce(score, 0) AS score, coalesce(is_answered, false) AS answered
        FROM runs JOIN question_hits h ON h.run_date <= run
        WHERE question_id IS NOT NULL AND creation_ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY run, question_id ORDER BY fetched_at DESC, response_id DESC, position) = 1
    ), tagged AS (
        SELECT DISTINCT run, question_id, answers, score, answered, {_norm('tag')} AS language
        FROM (SELECT *, unnest(string_split(array_to_string(tags, ','), ',')) AS tag FROM asked
              WHERE list_has_any(tags, ['python', 'javascript', 'java', 'docker']))
    ), per_tag AS (
        SELECT run, language, count(*) AS questions, avg(answers) AS avg_answers, avg(score) AS avg_score, avg(CAST(answered AS INT)) AS answer_ratio
        FROM tagged GROUP BY ALL
    )
    SELECT run AS run_date, language, {_dec('avg_stars', 2)} AS avg_stars, CAST(total_commits AS BIGINT) AS total_commits, questions AS question_count,
           {_dec('avg_answers', 2)} AS avg_answers, {_dec('avg_score', 2)} AS avg_score, {_dec('answer_ratio', 4)} AS answer_ratio,
           {_dec('questions / nullif(avg_stars, 0)', 4)} AS questions_per_star, {_dec('total_commits / questions', 2)} AS commits_per_question
    FROM per_language JOIN per_tag USING (run, language)"""

_TITLE_WORDS = r"""list_filter(regexp_split_to_array(lower(replace(replace(replace(replace(replace(title,
                   '&quot;', '"'), '&#39;', chr(39)), '&lt;', '<'), '&gt;', '>'), '&amp;', '&')),
                   '[^\p{L}\p{Nd}]+'), lambda w: w <> '')"""

DUPLICATE_QUESTION_CANDIDATES_SQL = "WITH" + QUESTION_SNAPSHOT_CTE + f""", q AS (
        SELECT question_id, creation_date, list_filter(string_split(tags, ','), lambda t: t <> '') AS tags, list_distinct({_TITLE_WORDS}) AS words
        FROM question_snapshot
    ), pairs AS (
        SELECT a.question_id, b.question_id AS duplicate_of, b.creation_date,
               len(list_intersect(a.words, b.words)) / len(list_distinct(list_concat(a.words, b.words))) AS similarity
        FROM q a JOIN q b ON (b.creation_date, b.question_id) < (a.creation_date, a.question_id) AND list_has_any(a.tags, b.tags)
        WHERE len(a.words) > 0 AND len(b.words) > 0
    )
    SELECT question_id, duplicate_of, similarity FROM pairs WHERE similarity >= 0.8
    QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY similarity DESC, creation_date, duplicate_of) = 1"""

QUESTION_SEARCH_SQL = "WITH" + QUESTION_SNAPSHOT_CTE + f""", t AS (
        SELECT question_id, {_TITLE_WORDS} AS words FROM question_snapshot
    ), titles AS (
        SELECT *, len(words) AS length, count(*) OVER () AS total, avg(len(words)) OVER () AS mean_length FROM t WHERE len(words) > 0
    ), terms AS (
        SELECT title AS search_text, unnest(list_distinct({_TITLE_WORDS})) AS word
        FROM (VALUES ('dataframe merge error'), ('async timeout in Java')) v(title)
    ), held AS (
        SELECT search_text, word, question_id, length, total, mean_length, len(list_filter(words, lambda w: w = word)) AS f,
               count(*) OVER (PARTITION BY search_text, word) AS n
        FROM terms JOIN titles ON list_contains(words, word)
    ), scored AS (
        SELECT search_text, question_id, round(sum(ln(1 + (total - n + 0.5) / (n + 0.5))
               * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean_length))), 6) AS score
        FROM held GROUP BY ALL
    )
    SELECT search_text, CAST(row_number() OVER (PARTITION BY search_text ORDER BY score DESC, question_id) AS INTEGER) AS rank, question_id, score
    FROM scored QUALIFY rank <= 10"""

UNANSWERED_BACKLOG_BY_TAG_SQL = "WITH" + QUESTION_SNAPSHOT_CTE + _SNAPSHOT_TAGS + "," + ANSWERS_CTE + """
    , asked AS (SELECT DISTINCT CAST(unnest(string_split(request_key, ';')) AS BIGINT) AS question_id FROM avalid)
    , q AS (
        SELECT tag, creation_date AS opened_on, greatest(creation_date, (
                   SELECT CAST(min(a.creation_ts) AS DATE) FROM answers a WHERE a.question_id = s.question_id)) AS closed_on,
               (SELECT min(a.creation_ts) FROM answers a WHERE a.question_id = s.question_id) AS answered_at
        FROM snapshot_tags s JOIN asked USING (question_id)
    ), days AS (
        SELECT tag, CAST(unnest(generate_series(min(opened_on), (SELECT CAST(max(fetched_at) AS DATE) FROM avalid), INTERVAL 1 DAY)) AS DATE) AS day
        FROM q GROUP BY tag
    )
    SELECT d.tag, d.day, count(*) FILTER (WHERE opened_on = day) AS opened,
           count(*) FILTER (WHERE answered_at IS NOT NULL AND closed_on = day) AS closed,
           count(*) FILTER (WHERE opened_on <= day AND (answered_at IS NULL OR closed_on > day)) AS backlog
    FROM days d JOIN q USING (tag) GROUP BY ALL"""

TAG_EXPERTS_SQL = "WITH" + QUESTION_SNAPSHOT_CTE + _SNAPSHOT_TAGS + "," + ANSWERS_CTE.split("), answers AS (")[0] + f""")
    , a AS (
        SELECT {_int('item', '$.question_id')} AS question_id, {_int('item', '$.owner.user_id')} AS user_id,
               coalesce({_int('item', '$.score')}, 0) AS score, coalesce({_bool('item', '$.is_accepted')}, false) AS accepted
        FROM alisted WHERE {_int('item', '$.answer_id')} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {_int('item', '$.answer_id')} ORDER BY fetched_at DESC, response_id DESC, position) = 1
    ), users AS (
        SELECT tag, user_id, count(*) AS answers, count(*) FILTER (WHERE a.accepted) AS accepted, CAST(sum(a.score) AS BIGINT) AS total_score
        FROM a JOIN snapshot_tags USING (question_id) WHERE user_id IS NOT NULL GROUP BY ALL
    )
    SELECT *, row_number() OVER (PARTITION BY tag ORDER BY accepted DESC, total_score DESC, user_id) AS expert_rank FROM users"""


def _completeness(load: str, table: str, keys: str, days: int, status: str) -> str:
    usable = f"{status} AND (CASE WHEN {_guarded('body')} = 'OBJECT' THEN json_type(body, '$.items') END) = 'ARRAY'"
    return f"""
    SELECT '{load}' AS load_name, run_date, CAST(len({keys}) AS INTEGER) AS expected,
           list_sort(list_filter({keys}, lambda k: NOT list_contains(found, k))) AS missing, len(missing) = 0 AS complete
    FROM (SELECT run_date, coalesce(list(DISTINCT request_key) FILTER (WHERE {usable}), []) AS found
          FROM (SELECT run_date, request_key, status, body FROM {table} WHERE list_contains({keys}, request_key)
                UNION ALL SELECT CAST(unnest(generate_series(min(run_date), max(run_date), INTERVAL {days} DAY)) AS DATE), NULL, NULL, NULL
                FROM {table} WHERE list_contains({keys}, request_key))
          GROUP BY run_date)"""


RUN_COMPLETENESS_SQL = " UNION ALL ".join([
    _completeness("popular_repos", "repo_search_pages", f"[{_LANGS20.strip('()')}]", 7, "status = 200"),
    _completeness("repo_analysis", "repo_search_pages", "['pushed:>2024-12-01 stars:>1000']", 7, "status = 200"),
    _completeness("stackoverflow_questions", "question_pages", "['python', 'javascript', 'java', 'docker']", 1, "true")])

REFERENCE_SQL: dict[str, str] = {
    "repo_search_hits": REPO_SEARCH_HITS_SQL,
    "repo_detail_records": REPO_DETAIL_RECORDS_SQL,
    "commit_activity_series": COMMIT_ACTIVITY_SERIES_SQL,
    "question_hits": QUESTION_HITS_SQL,
    "answer_records": ANSWER_RECORDS_SQL,
    "latest_repo_snapshot": LATEST_REPO_SNAPSHOT_SQL,
    "latest_question_snapshot": LATEST_QUESTION_SNAPSHOT_SQL,
    "questions_csv_export": QUESTIONS_CSV_EXPORT_SQL,
    "language_activity": LANGUAGE_ACTIVITY_SQL,
    "language_repo_stats": LANGUAGE_REPO_STATS_SQL,
    "activity_rank_within_language": ACTIVITY_RANK_WITHIN_LANGUAGE_SQL,
    "table_quality_report": TABLE_QUALITY_REPORT_SQL,
    "language_correlation_append": LANGUAGE_CORRELATION_APPEND_SQL,
    "language_correlation_by_tag": LANGUAGE_CORRELATION_BY_TAG_SQL,
    "stars_questions_pearson": STARS_QUESTIONS_PEARSON_SQL,
    "dashboard_refresh": DASHBOARD_REFRESH_SQL,
    "dashboard_question_fanout": DASHBOARD_QUESTION_FANOUT_SQL,
    "dashboard_normalized": DASHBOARD_NORMALIZED_SQL,
    "tagset_question_stats": TAGSET_QUESTION_STATS_SQL,
    "tag_daily_new_questions": TAG_DAILY_NEW_QUESTIONS_SQL,
    "unanswered_share_by_tag": UNANSWERED_SHARE_BY_TAG_SQL,
    "tag_cooccurrence_pairs": TAG_COOCCURRENCE_PAIRS_SQL,
    "newest_questions_per_tag": NEWEST_QUESTIONS_PER_TAG_SQL,
    "top_scored_questions_weekly": TOP_SCORED_QUESTIONS_WEEKLY_SQL,
    "language_star_leaderboard": LANGUAGE_STAR_LEADERBOARD_SQL,
    "recently_updated_repos": RECENTLY_UPDATED_REPOS_SQL,
    "license_by_language": LICENSE_BY_LANGUAGE_SQL,
    "owner_portfolio": OWNER_PORTFOLIO_SQL,
    "missing_or_moved_repos": MISSING_OR_MOVED_REPOS_SQL,
    "repo_star_deltas": REPO_STAR_DELTAS_SQL,
    "response_status_daily": RESPONSE_STATUS_DAILY_SQL,
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
    "landing_delay_stats": LANDING_DELAY_STATS_SQL,
    "popular_repos_load": POPULAR_REPOS_LOAD_SQL,
    "popular_repos_refresh": POPULAR_REPOS_REFRESH_SQL,
    "repo_activity_batch": REPO_ACTIVITY_BATCH_SQL,
    "questions_snapshot_load": QUESTIONS_SNAPSHOT_LOAD_SQL,
    "analysis_staleness": ANALYSIS_STALENESS_SQL,
    "repo_topic_counts": REPO_TOPIC_COUNTS_SQL,
    "repo_language_changes": REPO_LANGUAGE_CHANGES_SQL,
    "trending_repos_by_language": TRENDING_REPOS_BY_LANGUAGE_SQL,
    "weekly_repo_growth": WEEKLY_REPO_GROWTH_SQL,
    "accepted_answer_rate_by_tag": ACCEPTED_ANSWER_RATE_BY_TAG_SQL,
    "first_answer_latency_by_tag": FIRST_ANSWER_LATENCY_BY_TAG_SQL,
    "question_view_growth": QUESTION_VIEW_GROWTH_SQL,
    "title_word_counts": TITLE_WORD_COUNTS_SQL,
    "tag_neighbors_jaccard": TAG_NEIGHBORS_JACCARD_SQL,
    "repo_weekly_commits": REPO_WEEKLY_COMMITS_SQL,
    "repo_commit_rolling_avg": REPO_COMMIT_ROLLING_AVG_SQL,
    "language_weekly_commits": LANGUAGE_WEEKLY_COMMITS_SQL,
    "language_weekly_questions_vs_commits": LANGUAGE_WEEKLY_QUESTIONS_VS_COMMITS_SQL,
    "repo_commit_trend": REPO_COMMIT_TREND_SQL,
    "dormant_popular_repos": DORMANT_POPULAR_REPOS_SQL,
    "pending_stats_repos": PENDING_STATS_REPOS_SQL,
    "rejected_responses": REJECTED_RESPONSES_SQL,
    "stream_dedup_deliveries": STREAM_DEDUP_DELIVERIES_SQL,
    "stream_rejects_quarantine": REJECTED_RESPONSES_SQL,
    "stream_popular_repos_insert": STREAM_POPULAR_REPOS_INSERT_SQL,
    "stream_questions_refresh": QUESTIONS_SNAPSHOT_LOAD_SQL,
    "stream_commit_latest_series": STREAM_COMMIT_LATEST_SERIES_SQL,
    "stream_tag_daily_counts": STREAM_TAG_DAILY_COUNTS_SQL,
    "stream_status_alerts": STREAM_STATUS_ALERTS_SQL,
    "repo_activity_history": REPO_ACTIVITY_HISTORY_SQL,
    "tag_weekly_growth": TAG_WEEKLY_GROWTH_SQL,
    "load_rejects": LOAD_REJECTS_SQL,
    "late_run_merge": LATE_RUN_MERGE_SQL,
    "stored_tables_sql": STORED_TABLES_SQL,
    "correlation_backfill": CORRELATION_BACKFILL_SQL,
    "duplicate_question_candidates": DUPLICATE_QUESTION_CANDIDATES_SQL,
    "question_search": QUESTION_SEARCH_SQL,
    "unanswered_backlog_by_tag": UNANSWERED_BACKLOG_BY_TAG_SQL,
    "tag_experts": TAG_EXPERTS_SQL,
    "run_completeness": RUN_COMPLETENESS_SQL,
}
