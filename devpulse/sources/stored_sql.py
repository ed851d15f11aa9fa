"""SQL text over named tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame

#: Per stored leaderboard language: its repositories, those that the activity table also has, and how they fare there.
LEADERBOARD_ACTIVITY_SQL = """
    SELECT p.language,
           count(*) AS leaderboard_repos,
           count(a.repository) AS analysed_repos,
           CAST(sum(a.score) AS DOUBLE) / nullif(sum(a.scored), 0) AS avg_activity,
           CAST(sum(a.stars - a.counted * p.stars) AS BIGINT) AS star_drift
    FROM popular_repos p
    LEFT JOIN (SELECT repository, sum(activity_score) AS score, count(activity_score) AS scored,
                      sum(stars) AS stars, count(stars) AS counted
               FROM repo_analysis GROUP BY repository) a ON a.repository = p.name
    GROUP BY p.language"""


def run_sql(tables: Mapping[str, DataFrame], query: str) -> DataFrame:
    """Runs ``query``, in which every key of ``tables`` names its table.

    The tables are bound as common table expressions over temporary views with names of their own, so views of the
    same names in the session stay as they are and several queries can run side by side.
    """
    spark = next(iter(tables.values())).sparkSession
    views = {name: f"{name}_{uuid.uuid4().hex[:12]}" for name in tables}
    for name, view in views.items():
        tables[name].createOrReplaceTempView(view)
    try:
        bound = ", ".join(f"`{name}` AS (SELECT * FROM `{view}`)" for name, view in views.items())
        return spark.sql(f"WITH {bound} SELECT * FROM (\n{query.strip().rstrip(';')}\n)")
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)
