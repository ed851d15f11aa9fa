"""Scalar column functions: keys, time, ratios and rounding.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Edge whitespace in the Unicode sense: spaces, tabs, newlines and the like.
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: Column | str) -> Column:
    """Removes all leading and trailing whitespace (``trim`` only removes spaces)."""
    return F.regexp_replace(col_of(c), _EDGE_WHITESPACE, "")


def normalize_key(c: Column | str) -> Column:
    """Lower-cases and strips edge whitespace; NULL stays NULL."""
    return strip_edges(F.lower(col_of(c)))


def normalize_or_unknown(c: Column | str) -> Column:
    """``normalize_key`` with NULL mapped to ``'unknown'``."""
    return F.coalesce(normalize_key(c), F.lit("unknown"))


def _dated(seconds: Column) -> Column:
    """Epoch seconds within the years 1 to 9999; NULL for any other number."""
    return F.when(seconds.between(-62135596800, 253402300799), seconds)


def epoch_to_ts(c: Column | str) -> Column:
    """Epoch seconds to a zoneless timestamp holding the UTC wall time; NULL outside the years 1 to 9999."""
    return F.timestamp_add("SECOND", _dated(col_of(c)), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def epoch_to_day(c: Column | str) -> Column:
    """Epoch seconds to the UTC calendar day; NULL outside the years 1 to 9999."""
    return F.date_from_unix_date(F.floor(_dated(col_of(c)) / 86400).cast("int"))


def iso_to_ts(c: Column | str) -> Column:
    """ISO-8601 text such as ``2024-06-28T21:30:21Z`` to a zoneless UTC timestamp; NULL if unparseable.

    Text with another offset (``+02:00``) is moved to UTC; text without one is read as UTC.
    """
    text = col_of(c)
    other_offset = text.rlike(r":\d{2}(\.\d+)?\s*[+-]\d{1,2}(:?\d{2})?$")
    return F.when(other_offset, instant_to_ntz(text.try_cast("timestamp"))).otherwise(text.try_cast("timestamp_ntz"))


def monday_of(day: Column | str) -> Column:
    """The Monday starting the ISO week that holds ``day``."""
    d = col_of(day)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (zoneless timestamps)."""
    return F.timestamp_diff("SECOND", col_of(start), col_of(end))


def exact_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` with the fractional part."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end)) / F.lit(1_000_000.0)


def quantize(c: Column | str, scale: int, precision: int = 10) -> Column:
    """Rounds half away from zero to ``scale`` places as the stored DECIMAL type.

    Casting a double goes through its shortest decimal text, which is how a
    value written out as text and loaded into a NUMERIC column is rounded.
    An overflow raises under ANSI mode instead of storing a wrong value.
    """
    return col_of(c).cast(DecimalType(precision, scale))


def round_half_even(c: Column | str, scale: int) -> Column:
    return F.bround(col_of(c), scale)


def stars_forks_ratio(stars: Column | str, forks: Column | str) -> Column:
    """Stars over forks, where zero forks count as one."""
    f = col_of(forks)
    return col_of(stars) / F.when(f != 0, f).otherwise(F.lit(1))


def ratio_or_zero(num: Column | str, den: Column | str) -> Column:
    """``num / den`` when the denominator is positive, else 0 (commits per star, answers per view)."""
    d = col_of(den)
    return F.when(d > 0, col_of(num) / d).otherwise(F.lit(0.0))


def ratio_or_null(num: Column | str, den: Column | str) -> Column:
    """``num / den``, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def answers_per_view(answers: Column | str, views: Column | str) -> Column:
    """The per-question ``answer_ratio``: answers over views, 0 unless views are positive."""
    return ratio_or_zero(answers, views)


def answered_flag(c: Column | str) -> Column:
    """1 for an answered question, 0 for false or NULL."""
    return F.when(col_of(c), F.lit(1)).otherwise(F.lit(0))


def mean_as_double(c: Column | str) -> Column:
    """Mean as a double computed from the exact sum, also for DECIMAL inputs."""
    x = col_of(c)
    return F.try_divide(F.sum(x).cast("double"), F.count(x).cast("double"))


def hour_of(c: Column | str) -> Column:
    """A zoneless timestamp truncated to its hour. ``date_trunc`` would go through the session time zone and its summer time."""
    hours = F.floor(F.timestamp_diff("SECOND", _epoch_ntz(), col_of(c)) / 3600)
    return F.timestamp_add("HOUR", hours, _epoch_ntz())


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def ntz_to_instant(c: Column | str) -> Column:
    """A zoneless UTC wall time as an instant (TIMESTAMP), whatever the session time zone.

    Streaming watermarks and event-time windows need instants.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), col_of(c)))


def instant_to_ntz(c: Column | str) -> Column:
    """An instant as its zoneless UTC wall time, whatever the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col_of(c)), _epoch_ntz())


def avg_weekly_commits(total: Column | str, weeks: Column | str) -> Column:
    """Total over the number of weeks, rounded half to even to 2 places on the exact decimal; 0 for no weeks."""
    n = col_of(weeks)
    exact = col_of(total).cast("decimal(20,0)") / n
    return F.when(n > 0, F.bround(exact, 2)).otherwise(F.lit(0)).cast(DecimalType(10, 2))


def commits_per_star(total: Column | str, stars: Column | str) -> Column:
    """Commits over stars, 0 unless stars are positive, stored with 4 places."""
    return quantize(ratio_or_zero(total, stars), 4)


def activity_score(avg_weekly: Column | str, open_issues: Column | str) -> Column:
    """0.6 x the (already rounded) weekly mean + 0.4 x open issues, stored with 2 places."""
    from decimal import Decimal
    exact = col_of(avg_weekly) * F.lit(Decimal("0.6")) + col_of(open_issues) * F.lit(Decimal("0.4"))
    return quantize(exact, 2)


def parse_bool(text: Column | str) -> Column:
    """True only for the text 'true' in any case; anything else, NULL included, is false.

    A cast would also accept 'yes', 'y' and '1'.
    """
    return F.coalesce(F.lower(col_of(text)) == F.lit("true"), F.lit(False))


def map_language_to_tag(language: Column | str, mapping: dict[str, str]) -> Column:
    """Looks a normalized language up in a literal map; NULL when the language is not mapped."""
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    return F.element_at(F.create_map(*pairs), col_of(language))
