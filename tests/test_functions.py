"""Column functions on small rows built here."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from devpulse.functions import columns as C
from devpulse.functions import text as T


def one(spark, expr, schema="x int", row=(0,)):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()["v"]


def test_stars_forks_ratio_counts_zero_forks_as_one(spark):
    assert one(spark, C.quantize(C.stars_forks_ratio(F.lit(1500), F.lit(0)), 2)) == Decimal("1500.00")
    assert one(spark, C.quantize(C.stars_forks_ratio(F.lit(1000), F.lit(3)), 2)) == Decimal("333.33")


def test_commits_per_star_is_zero_without_stars(spark):
    assert one(spark, C.commits_per_star(F.lit(52), F.lit(0))) == Decimal("0.0000")
    assert one(spark, C.commits_per_star(F.lit(52), F.lit(3000))) == Decimal("0.0173")


def test_quantize_rounds_half_away_from_zero(spark):
    # 57/800 = 0.07125 and 1/4000 = 0.00025 are exact ties.
    assert one(spark, C.quantize(F.lit(57) / F.lit(800), 4)) == Decimal("0.0713")
    assert one(spark, C.quantize(F.lit(1) / F.lit(4000), 4)) == Decimal("0.0003")


def test_weekly_mean_rounds_half_to_even(spark):
    assert one(spark, C.avg_weekly_commits(F.lit(1), F.lit(8))) == Decimal("0.12")
    assert one(spark, C.avg_weekly_commits(F.lit(107), F.lit(40))) == Decimal("2.68")
    assert one(spark, C.avg_weekly_commits(F.lit(3), F.lit(2))) == Decimal("1.50")
    assert one(spark, C.avg_weekly_commits(F.lit(0), F.lit(0))) == Decimal("0.00")


def test_activity_score(spark):
    assert one(spark, C.activity_score(F.lit(Decimal("10.00")), F.lit(50))) == Decimal("26.00")
    assert one(spark, C.activity_score(F.lit(Decimal("0.50")), F.lit(1))) == Decimal("0.70")


def test_answers_per_view(spark):
    assert one(spark, C.quantize(C.answers_per_view(F.lit(2), F.lit(100)), 4)) == Decimal("0.0200")
    assert one(spark, C.quantize(C.answers_per_view(F.lit(1), F.lit(0)), 4)) == Decimal("0.0000")


def test_epoch_day_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert one(spark, C.epoch_to_day(F.lit(1735775999))) == datetime.date(2025, 1, 1)
            assert one(spark, C.epoch_to_ts(F.lit(1735775999))) == datetime.datetime(2025, 1, 1, 23, 59, 59)
            assert one(spark, F.to_date(C.iso_to_ts(F.lit("2024-06-28T23:30:21Z")))) == datetime.date(2024, 6, 28)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_iso_text_that_does_not_parse_is_null(spark):
    assert one(spark, C.iso_to_ts(F.lit("not a time"))) is None


def test_normalize_key_strips_tabs_and_newlines(spark):
    assert one(spark, C.normalize_key(F.lit(" \tJava\n"))) == "java"
    assert one(spark, C.normalize_or_unknown(F.lit(None).cast("string"))) == "unknown"


def test_monday_of(spark):
    assert one(spark, C.monday_of(F.lit(datetime.date(2025, 1, 5)))) == datetime.date(2024, 12, 30)  # Sunday
    assert one(spark, C.monday_of(F.lit(datetime.date(2024, 12, 30)))) == datetime.date(2024, 12, 30)


def test_tags_join_and_split(spark):
    assert one(spark, T.join_tags(F.lit(None).cast("array<string>"))) == ""
    assert one(spark, T.join_tags(F.array(F.lit("python"), F.lit("docker")))) == "python,docker"
    assert sorted(one(spark, T.split_tags(F.lit("a,,b,a")))) == ["a", "b"]
    assert one(spark, T.split_tags_as_stored_text(F.lit(""), ", ")) == []
    assert one(spark, T.split_tags_as_stored_text(F.lit("python,docker"), ", ")) == ["python,docker"]
    assert sorted(one(spark, T.split_tags_normalized(F.lit(" Python ,c#")))) == ["c#", "python"]


def test_title_words_decode_entities_in_one_pass(spark):
    # Made-up title: '&amp;quot;' must decode to the text '&quot;', not to a quote.
    words = one(spark, T.title_words(F.lit("Why &quot;Ünïcode&quot; &amp;quot; fails: x2 &lt;b&gt;")))
    assert sorted(words) == sorted(["why", "ünïcode", "quot", "fails", "x2", "b"])


def test_parse_bool_accepts_only_true(spark):
    values = ["true", "TRUE", "True", "yes", "1", "false", None]
    got = [r.v for r in spark.createDataFrame([(v,) for v in values], "x string")
           .select(C.parse_bool("x").alias("v")).collect()]
    assert got == [True, True, True, False, False, False, False]
