"""The correlation and dashboard on a small case worked out by hand (rows made up for the test)."""

from decimal import Decimal

import pytest

from devpulse.plans.correlation import language_correlation, language_correlation_by_tag
from devpulse.plans.dashboard import dashboard_normalized, dashboard_refresh

REPOS = [
    ("a/one", "Python", 2000, 520, Decimal("10.00"), 50),
    ("a/two", "Python", 4000, 104, Decimal("2.00"), 0),
    ("b/three", "C#", 1500, 0, Decimal("0.00"), 10),
    ("c/four", "java", 3000, 52, Decimal("1.00"), 5),
    ("c/five", "java", 5000, 156, Decimal("3.00"), 15),
    ("d/six", "Zig", 1200, 26, Decimal("0.50"), 1),
]
QUESTIONS = [
    (1, "python", 100, 2, 3, True, Decimal("0.0200")),
    (2, "python", 0, 1, -1, False, Decimal("0.0000")),
    (3, "python,docker", 50, 1, 0, True, Decimal("0.0200")),
    (4, "java", 10, 1, 2, True, Decimal("0.1000")),
    (5, "java,c#", 40, 2, 1, False, Decimal("0.0500")),
]


@pytest.fixture()
def repos(spark):
    return spark.createDataFrame(REPOS, "repository string, language string, stars int, total_commits_last_year int, "
                                        "avg_weekly_commits decimal(10,2), open_issues int")


@pytest.fixture()
def questions(spark):
    return spark.createDataFrame(QUESTIONS, "question_id bigint, tags string, view_count int, answer_count int, "
                                            "score int, is_answered boolean, answer_ratio decimal(10,4)")


def rows(df, key="language"):
    return {r[key]: tuple(r) for r in df.collect()}


def test_stored_correlation_keeps_single_tag_questions_only(repos, questions):
    got = rows(language_correlation(repos, questions))
    assert got == {
        "java": ("java", Decimal("4000.00"), 208, 1, Decimal("1.00"), Decimal("2.00"), Decimal("1.0000"),
                 Decimal("0.0003"), Decimal("208.00")),
        "python": ("python", Decimal("3000.00"), 624, 2, Decimal("1.50"), Decimal("1.00"), Decimal("0.5000"),
                   Decimal("0.0007"), Decimal("312.00")),
    }


def test_corrected_correlation_counts_every_tag(repos, questions):
    got = rows(language_correlation_by_tag(repos, questions))
    assert got == {
        "c#": ("c#", Decimal("1500.00"), 0, 1, Decimal("2.00"), Decimal("1.00"), Decimal("0.0000"),
               Decimal("0.0007"), Decimal("0.00")),
        "java": ("java", Decimal("4000.00"), 208, 2, Decimal("1.50"), Decimal("1.50"), Decimal("0.5000"),
                 Decimal("0.0005"), Decimal("104.00")),
        "python": ("python", Decimal("3000.00"), 624, 3, Decimal("1.33"), Decimal("0.67"), Decimal("0.6667"),
                   Decimal("0.0010"), Decimal("208.00")),
    }


def test_dashboard_as_stored_counts_join_rows(repos, questions):
    correlation = language_correlation(repos, questions)
    got = rows(dashboard_refresh(repos, questions, correlation))
    assert got["C#"] == ("C#", 1500.0, 0.0, 0, None, None)
    assert got["Python"] == ("Python", 3000.0, 6.0, 0, None, None)
    assert got["Zig"] == ("Zig", 1200.0, 0.5, 0, None, None)
    assert got["java"][:5] == ("java", 4000.0, 2.0, 2, 0.1) and got["java"][5] == pytest.approx(0.0003)
    doubled = dashboard_refresh(repos, questions, correlation.unionByName(correlation))
    assert rows(doubled)["java"][3] == 4


def test_corrected_dashboard_counts_each_question_once(repos, questions):
    fresh = language_correlation_by_tag(repos, questions)
    got = rows(dashboard_normalized(repos, questions, fresh))
    assert got["c#"] == pytest.approx(("c#", 1500.0, 0.0, 1, 0.05, 0.0007))
    assert got["java"] == pytest.approx(("java", 4000.0, 2.0, 2, 0.075, 0.0005))
    assert got["python"] == pytest.approx(("python", 3000.0, 6.0, 3, 0.04 / 3, 0.001))
    assert got["zig"] == ("zig", 1200.0, 0.5, 0, None, None)


def test_dashboard_with_comma_separator_matches_each_tag(repos, questions):
    correlation = language_correlation(repos, questions)
    got = rows(dashboard_refresh(repos, questions, correlation, tag_separator=","))
    # 'java' now also matches 'java,c#': 2 repositories x 2 questions x 1 correlation row.
    assert got["java"][3] == 4 and got["java"][4] == pytest.approx(0.075)
