"""Analyses of the trip facts on hand-made trips with known answers."""

import datetime as dt
from decimal import Decimal

import pytest

from tripflow.plans import analysis


def ts(text):
    return dt.datetime.fromisoformat(text)


def trips(spark, *spans, service="Yellow"):
    return spark.createDataFrame([(service, ts(a), b and ts(b)) for a, b in spans],
                                 "service_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")


def under_way(facts):
    return {r["hour_start"]: (r["peak_trips"], r["peak_time"], round(r["trip_hours"], 9))
            for r in analysis.trips_under_way(facts).collect()}


def test_a_dropoff_frees_the_taxi_for_a_pickup_at_the_same_moment(spark):
    got = under_way(trips(spark, ("2024-01-01 10:50:00", "2024-01-01 11:10:00"), ("2024-01-01 11:10:00", "2024-01-01 11:20:00")))
    assert got == {ts("2024-01-01 10:00"): (1, ts("2024-01-01 10:50"), round(1 / 6, 9)),
                   ts("2024-01-01 11:00"): (1, ts("2024-01-01 11:00"), round(1 / 3, 9))}


def test_hours_without_pickups_or_dropoffs_and_ends_on_the_hour(spark):
    got = under_way(trips(spark, ("1969-12-31 22:30:00", "1970-01-01 02:00:00"), ("1969-12-31 22:30:00", "1969-12-31 23:00:00"),
                          ("2024-01-01 10:00:00", "2024-01-01 10:00:00.000001"),
                          ("2024-01-02 10:00:00", "2024-01-02 10:00:00"), ("2024-01-02 10:00:00", "2024-01-02 09:00:00"),
                          ("2024-01-02 10:00:00", None)))
    hours = [ts("1969-12-31 22:00") + dt.timedelta(hours=h) for h in range(4)]
    assert got == {hours[0]: (2, ts("1969-12-31 22:30"), 1.0), **{h: (1, h, 1.0) for h in hours[1:]},
                   ts("2024-01-01 10:00"): (1, ts("2024-01-01 10:00"), 0.0)}


def test_services_are_counted_apart_and_no_trips_give_no_hours(spark):
    span = ("2024-01-01 10:00:00", "2024-01-01 10:30:00")
    both = trips(spark, span, span).unionByName(trips(spark, span, service="Green"))
    assert {(r["service_type"], r["peak_trips"]) for r in analysis.trips_under_way(both).collect()} == {("Yellow", 2), ("Green", 1)}
    assert analysis.trips_under_way(both.limit(0)).count() == 0


def fares(spark, *routes):
    rows = [(f"{i}-{n}", "Green", ts("2024-01-01 10:00"), a, b, None if f is None else Decimal(f))
            for i, (a, b, values) in enumerate(routes) for n, f in enumerate(values)]
    return spark.createDataFrame(rows, "trip_id string, service_type string, pickup_datetime timestamp_ntz, "
                                       "pickup_location_id int, dropoff_location_id int, fare_amount decimal(18,3)")


def test_usual_fare_is_the_lower_median_of_paid_fares(spark):
    got = analysis.usual_fares(fares(spark, (1, 2, [30, 10, 20, 12, 0, -5, None]), (2, 1, [7]))).collect()
    assert {(r["pickup_location_id"], r["usual_fare"], r["route_trips"]) for r in got} == {(1, Decimal(12), 4), (2, Decimal(7), 1)}


def test_overcharged_means_more_than_the_factor_on_a_busy_route(spark):
    ten = [10] * 8
    got = analysis.overcharged_trips(fares(spark, (1, 2, [*ten, 30, "30.001"]), (2, 1, [*ten, 99]), (None, 1, [*ten, 10, 50]))).collect()
    assert {(r["trip_id"], r["usual_fare"], r["route_trips"]) for r in got} == {("0-9", Decimal(10), 10), ("2-9", Decimal(10), 10)}


def test_forecast_follows_the_past_only(spark):
    first, end = dt.datetime(2024, 12, 1), dt.datetime(2024, 12, 8)
    past = [(1, first - dt.timedelta(weeks=w) + dt.timedelta(hours=10)) for w in range(1, 53)]
    zones = spark.createDataFrame([(1,), (2,)], "location_id int")

    def forecast(rows):
        facts = spark.createDataFrame(rows, "pickup_location_id int, pickup_datetime timestamp_ntz")
        return {(r["location_id"], r["pickup_hour"]): r for r in
                analysis.forecast_zone_pickups(facts, zones, first, end).collect()}

    quiet, busy = forecast(past), forecast(past + [(2, first), (2, first), (9, first), (1, end)])
    assert len(quiet) == len(busy) == 2 * 7 * 24
    assert {k: r["expected_trips"] for k, r in quiet.items()} == {k: r["expected_trips"] for k, r in busy.items()}
    assert sum(r["actual_trips"] for r in busy.values()) == busy[2, first]["actual_trips"] == 2
    assert quiet[1, dt.datetime(2024, 12, 1, 10)]["expected_trips"] == pytest.approx(1)
    assert sum(r["expected_trips"] for r in quiet.values()) == pytest.approx(1)
