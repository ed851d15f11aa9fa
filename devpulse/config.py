"""Default parameters of the loads and analyses.

Every value here is a default only; the functions that use them take the value
as a parameter.
"""

import datetime

# Languages the weekly leaderboard searches for, in the order they are requested.
SEARCHED_LANGUAGES = (
    "python", "javascript", "java", "go", "typescript", "c++", "c#", "ruby", "rust", "kotlin",
    "php", "swift", "scala", "dart", "shell", "r", "elixir", "haskell", "objective-c", "perl",
)

# Question tags harvested by the daily question load.
HARVESTED_TAGS = ("python", "javascript", "java", "docker")

# Repository language -> question tag used by the weekly correlation as stored.
# Identity except c#, which the stored correlation maps to "c-sharp".
LANGUAGE_TAG_MAP = {
    "python": "python",
    "javascript": "javascript",
    "typescript": "typescript",
    "c#": "c-sharp",
    "c++": "c++",
    "java": "java",
    "php": "php",
    "go": "go",
    "ruby": "ruby",
    "rust": "rust",
    "kotlin": "kotlin",
    "swift": "swift",
}

# The languages the correlation keeps, in the map's order.
MAPPED_LANGUAGES = tuple(LANGUAGE_TAG_MAP)

# The activity search: repositories pushed after a day with more than a number of stars.
ACTIVITY_SEARCH_KEY = "pushed:>2024-12-01 stars:>1000"
PUSHED_AFTER = datetime.date(2024, 12, 1)
MIN_STARS = 1000

LEADERBOARD_K = 20
RECENT_K = 75
NEWEST_QUESTIONS_K = 50

# Names of the five landed-response tables.
LANDED_TABLES = (
    "repo_search_pages",
    "repo_detail_responses",
    "commit_activity_responses",
    "question_pages",
    "answer_pages",
)
