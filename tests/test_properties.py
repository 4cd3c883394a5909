"""Property tests: the Spark models against brute-force Python on random small trip sets."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.test_models import payment_types, unioned_rows, zones
from tripflow.plans import warehouse

BASE = dt.datetime(2024, 1, 31, 23, 58)

trip = st.fixed_dictionaries({
    "vendor_id": st.integers(1, 2),
    "pickup_datetime": st.integers(0, 3).map(lambda m: BASE + dt.timedelta(minutes=m)),
    "dropoff_datetime": st.one_of(st.none(), st.integers(0, 5).map(lambda m: BASE + dt.timedelta(minutes=m))),
    "pickup_location_id": st.sampled_from([56, 57, 999]),
    "service_type": st.sampled_from(["Green", "Yellow"]),
    "fare_amount": st.integers(-2, 3).map(lambda v: Decimal(v).quantize(Decimal("0.001"))),
    "passenger_count": st.one_of(st.none(), st.integers(0, 3)),
    "payment_type": st.one_of(st.none(), st.integers(0, 3)),
})

settings.register_profile("spark", max_examples=15, deadline=None,
                          suppress_health_check=[HealthCheck.function_scoped_fixture])
settings.load_profile("spark")


def brute_force_survivors(rows):
    """Earliest dropoff per key (nulls last), then the least remaining fields."""
    groups = {}
    for r in rows:
        key = (r["vendor_id"], r["pickup_datetime"], r["pickup_location_id"], r["service_type"])
        groups.setdefault(key, []).append(r)
    out = {}
    for key, members in groups.items():
        def order(r):
            d = r["dropoff_datetime"]
            p = 0 if r["payment_type"] is None else r["payment_type"]
            pc = r["passenger_count"]
            return (d is None, d or BASE, pc is None, pc or 0, r["fare_amount"], p)
        out[key] = min(members, key=order)
    return out


@given(st.lists(trip, min_size=1, max_size=12))
def test_clean_trips_matches_brute_force(spark, rows):
    clean = warehouse.clean_trips(unioned_rows(spark, rows), payment_types(spark)).collect()
    want = brute_force_survivors(rows)
    assert len(clean) == len(want)
    for r in clean:
        w = want[(r["vendor_id"], r["pickup_datetime"], r["pickup_location_id"], r["service_type"])]
        assert r["dropoff_datetime"] == w["dropoff_datetime"]
        assert r["fare_amount"] == w["fare_amount"] and r["passenger_count"] == w["passenger_count"]
        assert r["payment_type"] == (0 if w["payment_type"] is None else w["payment_type"])


@given(st.lists(trip, min_size=1, max_size=12))
def test_revenue_matches_brute_force(spark, rows):
    facts = warehouse.trip_facts(warehouse.clean_trips(unioned_rows(spark, rows), payment_types(spark)),
                                 zones(spark))
    got = {(r["pickup_zone"], r["revenue_month"], r["service_type"]): r
           for r in warehouse.monthly_zone_revenue(facts).collect()}
    names = {56: "Corona", 57: "Corona"}
    want = {}
    for w in brute_force_survivors(rows).values():
        key = (names.get(w["pickup_location_id"], "Unknown Zone"), w["pickup_datetime"].date().replace(day=1),
               w["service_type"])
        acc = want.setdefault(key, {"trips": 0, "fare": Decimal(0), "pcs": []})
        acc["trips"] += 1
        acc["fare"] += w["fare_amount"]
        if w["passenger_count"] is not None:
            acc["pcs"].append(w["passenger_count"])
    assert set(got) == set(want)
    for key, acc in want.items():
        r = got[key]
        assert r["total_monthly_trips"] == acc["trips"] and r["revenue_monthly_fare"] == acc["fare"]
        avg = sum(acc["pcs"]) / len(acc["pcs"]) if acc["pcs"] else None
        assert r["avg_monthly_passenger_count"] == avg


raw_trip = st.fixed_dictionaries({
    "pickup": st.integers(0, 3).map(lambda h: dt.datetime(2024, 3, 31, 22) + dt.timedelta(hours=h)),
    "dropoff": st.integers(0, 1).map(lambda m: dt.datetime(2024, 4, 1, 5, m)),
    "pu": st.integers(1, 2),
    "fare": st.sampled_from([-1.5, 0.0, 2.25, 2.25]),
    "payment": st.one_of(st.none(), st.integers(0, 7)),
})


@given(st.lists(raw_trip, min_size=1, max_size=15))
def test_interval_and_daily_report_match_brute_force(spark, rows):
    from tripflow.plans.backfill import daily_payment_report, interval_trips
    names = {1: "card", 2: "cash", 3: "no_charge"}
    raw = spark.createDataFrame(
        [("yellow", r["pickup"], r["dropoff"], r["pu"], 7, r["fare"], r["payment"]) for r in rows],
        "taxi_type string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "PULocationID bigint, DOLocationID bigint, fare_amount double, payment_type bigint")
    lookup = spark.createDataFrame(list(names.items()), "payment_type_id int, payment_type_name string")
    start, end = "2024-03-31 23:00:00", "2024-04-01 01:00:00"
    staged = interval_trips(raw, lookup, start, end)
    want = {}
    for r in rows:
        if dt.datetime(2024, 3, 31, 23) <= r["pickup"] < dt.datetime(2024, 4, 1, 1):
            key = (r["pickup"], r["dropoff"], r["pu"], 7, r["fare"])
            want.setdefault(key, []).append(names.get(r["payment"], "unknown"))
    got = {tuple(x[:5]): x["payment_type_name"] for x in staged.collect()}
    assert set(got) == set(want) and all(got[k] == min(v) for k, v in want.items())
    report = {(x["trip_date"], x["payment_type"]): (x["trip_count"], x["total_fare"])
              for x in daily_payment_report(staged, start, end).collect()}
    expect = {}
    for key, labels in want.items():
        day, label = key[0].date(), min(labels)
        n, total = expect.get((day, label), (0, 0.0))
        expect[(day, label)] = (n + 1, total + key[4])
    assert report == expect


pages_strategy = st.lists(st.tuples(st.sampled_from(["e1", "e2", "e3"]), st.integers(1, 6), st.booleans()),
                          min_size=1, max_size=14, unique_by=lambda x: (x[0], x[1]))


@given(pages_strategy)
def test_first_empty_page_matches_brute_force(spark, pages):
    from tripflow.sources.paged_feed import pages_before_first_empty
    df = spark.createDataFrame([(e, p, "[]" if empty else '[{"a": 1}]') for e, p, empty in pages],
                               "endpoint string, page int, body string")
    got = sorted((r["endpoint"], r["page"]) for r in pages_before_first_empty(df).collect())
    first_empty = {}
    for e, p, empty in pages:
        if empty:
            first_empty[e] = min(p, first_empty.get(e, p))
    want = sorted((e, p) for e, p, _ in pages if e not in first_empty or p < first_empty[e])
    assert got == want
