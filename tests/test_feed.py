"""The paged feed: stop at the first empty page, data-driven names and types, profile answers."""

import datetime as dt

import pytest

from tripflow.plans import api
from tripflow.sources.paged_feed import normalized_names, pages_before_first_empty, snake_case


def pages(spark, rows):
    return spark.createDataFrame(rows, "endpoint string, page int, body string")


def obj(pickup, payment, tip):
    # A made-up feed object.
    pay = "null" if payment is None else f'"{payment}"'
    return (f'{{"vendor_name":"VTS","Trip_Pickup_DateTime":"{pickup}","Passenger_Count":1,'
            f'"Payment_Type":{pay},"Tip_Amt":{tip},"Rate_Code":null}}')


def test_stops_at_first_empty_page(spark):
    p = pages(spark, [("e1", 1, f"[{obj('2009-06-01 00:00:00', 'Cash', 1.5)}]"),
                      ("e1", 2, f"[{obj('2009-06-02 00:00:00', 'Cash', 1.5)}]"),
                      ("e1", 3, "[]"),
                      ("e1", 4, f"[{obj('2009-06-04 00:00:00', 'Cash', 1.5)}]"),
                      ("e2", 1, f"[{obj('2009-06-05 00:00:00', 'Cash', 1.5)}]")])
    kept = sorted((r["endpoint"], r["page"]) for r in pages_before_first_empty(p).collect())
    assert kept == [("e1", 1), ("e1", 2), ("e2", 1)]


def test_names_types_and_answers(spark):
    body = "[" + ",".join([obj("2009-06-01 10:00:00", "Credit", 1.25), obj("2009-06-03 11:00:00", "CRD", 2),
                           obj("2009-06-02 12:00:00", "Cash", 0.5), obj("2009-06-02 12:30:00", None, 0)]) + "]"
    trips = api.feed_trips(pages(spark, [("e", 1, body), ("e", 2, "[]")]))
    assert trips.columns == ["vendor_name", "trip_pickup_date_time", "passenger_count", "payment_type", "tip_amt"]
    types = dict(trips.dtypes)
    assert types["trip_pickup_date_time"] == "timestamp_ntz" and types["passenger_count"] == "bigint"
    assert types["tip_amt"] == "double"
    assert tuple(api.date_span(trips).first()) == (dt.date(2009, 6, 1), dt.date(2009, 6, 3))
    assert tuple(api.credit_share(trips).first()) == (0.5, 50.0)
    assert api.total_tips(trips).first()[0] == pytest.approx(3.75)
    assert api.sample_values(trips, "payment_type").count() == 4


def test_snake_case_and_collisions():
    assert snake_case("Trip_Pickup_DateTime") == "trip_pickup_date_time"
    assert snake_case("Tip_Amt") == "tip_amt"
    assert snake_case("vendor_name") == "vendor_name"
    with pytest.raises(ValueError):
        normalized_names(["TipAmt", "Tip_Amt"])


def test_pick_column_requires_a_candidate(spark):
    with pytest.raises(ValueError):
        api.total_tips(spark.createDataFrame([(1.0,)], "tip_amount double"))
