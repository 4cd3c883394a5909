"""Column functions on hand-made rows with known answers."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tripflow.functions import columns as C


def one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr.alias("x")).collect()]


def test_money_keeps_cents(spark):
    assert one(spark, C.money("v"), [(12.35,), (None,), (-3.5,)], "v double") == \
        [Decimal("12.350"), None, Decimal("-3.500")]


def test_strict_int_rejects_fractions_and_overflow(spark):
    assert one(spark, C.strict_int("v"), [(2.0,), (None,)], "v double") == [2, None]
    with pytest.raises(Exception):
        one(spark, C.strict_int("v"), [(2.5,)], "v double")
    with pytest.raises(Exception):
        one(spark, C.strict_int("v"), [(3_000_000_000,)], "v bigint")


def test_safe_int_gives_null_for_unusable_values(spark):
    got = one(spark, C.safe_int("v"), [(1.0,), (2.0,), (2.5,), (None,), (1e12,), (float("nan"),)], "v double")
    assert got == [1, 2, None, None, None, None]


def test_vendor_names(spark):
    assert one(spark, C.vendor_name("v"), [(1,), (2,), (3,), (4,), (None,)], "v int") == \
        ["Creative Mobile Technologies", "VeriFone Inc.", None, "Unknown/Other", None]


def test_trip_key_matches_known_hash(spark):
    df = spark.createDataFrame([(1, dt.datetime(2020, 1, 1, 0, 0, 59), 74, "Green")],
                               "v int, p timestamp_ntz, loc int, s string")
    got = df.select(C.trip_key("v", "p", "loc", "s")).first()[0]
    assert got == "de371d2d0dbb2f98352c1a1406cc133c"


def test_surrogate_key_fills_nulls(spark):
    df = spark.createDataFrame([(None, "a")], "x string, y string")
    assert df.select(C.surrogate_key("x", "y")).first()[0] == \
        df.select(F.md5(F.lit("_dbt_utils_surrogate_key_null_-a"))).first()[0]


@pytest.mark.parametrize("start,end,minutes", [
    ("00:00:59", "00:01:01", 1), ("00:00:00", "00:00:59", 0), ("00:01:01", "00:00:59", -1)])
def test_duration_counts_minute_boundaries(spark, start, end, minutes):
    day = "2024-03-10 "
    df = spark.createDataFrame([(dt.datetime.fromisoformat(day + start), dt.datetime.fromisoformat(day + end))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(C.duration_minutes("a", "b")).first()[0] == minutes


def test_duration_ignores_session_time_zone(spark):
    # 02:30 does not exist on a New York spring-forward day; wall-clock values must not shift.
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 1, 59), dt.datetime(2024, 3, 10, 2, 30))],
                                   "a timestamp_ntz, b timestamp_ntz")
        row = df.select(C.duration_minutes("a", "b"), C.duration_hours("a", "b"), C.month_start("b")).first()
        assert row[0] == 31 and row[1] == pytest.approx(31 / 60) and row[2] == dt.date(2024, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_is_credit_text_and_numeric(spark):
    texts = one(spark, C.is_credit("p", numeric=False), [("Credit",), ("CRD",), ("Cash",), (None,), (" Credit",)],
                "p string")
    assert texts == [True, True, False, None, False]
    assert one(spark, C.is_credit("p", numeric=True), [(1,), (2,)], "p int") == [True, False]


def test_month_series_and_file_names(spark):
    from tripflow.sources.monthly import monthly_file_names, months_touched
    assert months_touched("2022-01-15", "2022-03-01") == [(2022, 1), (2022, 2), (2022, 3)]
    assert monthly_file_names("yellow", "2024-02-15", "2024-04-01") == [
        "yellow_tripdata_2024-02.parquet", "yellow_tripdata_2024-03.parquet", "yellow_tripdata_2024-04.parquet"]
    df = spark.createDataFrame([("yellow_tripdata_2024-03.parquet",)], "f string")
    row = df.select(C.file_service("f"), C.file_year("f"), C.file_month("f")).first()
    assert tuple(row) == ("yellow", 2024, 3)


def test_trip_key_and_freshness_ignore_session_time_zone(spark):
    from tripflow.quality.checks import freshness
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 5),)], "p timestamp_ntz")
        assert df.select(C.ts_text("p")).first()[0] == "2024-03-10 02:30:05"
        age = freshness(df, "s", "p", "2024-03-10 04:30:05").first()["age_hours"]
        assert age == pytest.approx(2.0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
