"""Warehouse models and reports on hand-made trips with known answers."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tripflow.operators.joins import join_zones, newer_than, rows_at_max
from tripflow.plans import reports, warehouse
from tripflow.plans.staging import stage_green, stage_yellow
from tripflow.schemas import UNIONED


def ts(text):
    return dt.datetime.fromisoformat(text)


def unioned_rows(spark, rows):
    """Rows of the unioned trip table from a few fields; the rest are fixed."""
    full = []
    for r in rows:
        base = dict(vendor_id=1, rate_code_id=1, pickup_location_id=10, dropoff_location_id=20,
                    pickup_datetime=ts("2024-01-01 10:00:00"), dropoff_datetime=ts("2024-01-01 10:30:00"),
                    store_and_fwd_flag="N", passenger_count=1, trip_distance=Decimal("1.000"), trip_type=1,
                    fare_amount=Decimal("10.000"), extra=Decimal("0.000"), mta_tax=Decimal("0.500"),
                    tip_amount=Decimal("1.000"), tolls_amount=Decimal("0.000"), ehail_fee=None,
                    improvement_surcharge=Decimal("0.300"), total_amount=Decimal("11.800"), payment_type=1,
                    service_type="Green")
        base.update(r)
        full.append(tuple(base[f.name] for f in UNIONED.fields))
    return spark.createDataFrame(full, UNIONED)


def payment_types(spark):
    return spark.createDataFrame([(0, "Unknown"), (1, "Card"), (2, "Cash")], "payment_type int, description string")


def test_dedup_keeps_earliest_dropoff_nulls_last(spark):
    trips = unioned_rows(spark, [{"dropoff_datetime": None}, {"dropoff_datetime": ts("2024-01-01 10:20:00")},
                                 {"dropoff_datetime": ts("2024-01-01 10:10:00")}])
    out = warehouse.clean_trips(trips, payment_types(spark)).collect()
    assert len(out) == 1 and out[0]["dropoff_datetime"] == ts("2024-01-01 10:10:00")


def test_payment_code_defaults(spark):
    trips = unioned_rows(spark, [{"payment_type": None, "vendor_id": 1}, {"payment_type": 1, "vendor_id": 2},
                                 {"payment_type": 9, "vendor_id": 3}])
    got = sorted((r["payment_type"], r["payment_type_description"])
                 for r in warehouse.clean_trips(trips, payment_types(spark)).collect())
    assert got == [(0, "Unknown"), (1, "Card"), (9, "Unknown")]


def zones(spark):
    return spark.createDataFrame([(56, "Queens", "Corona", "Boro Zone"), (57, "Queens", "Corona", "Boro Zone"),
                                  (20, "Bronx", "Far", "Boro Zone")],
                                 "locationid int, borough string, zone string, service_zone string")


def test_revenue_merges_shared_names_and_reports_unknown_zones(spark):
    trips = unioned_rows(spark, [{"pickup_location_id": 56, "vendor_id": 1}, {"pickup_location_id": 57, "vendor_id": 2},
                                 {"pickup_location_id": 999, "vendor_id": 3}])
    facts = warehouse.trip_facts(warehouse.clean_trips(trips, payment_types(spark)), zones(spark))
    rows = {r["pickup_zone"]: r for r in warehouse.monthly_zone_revenue(facts).collect()}
    assert set(rows) == {"Corona", "Unknown Zone"}
    assert rows["Corona"]["total_monthly_trips"] == 2
    assert rows["Corona"]["revenue_monthly_fare"] == Decimal("20.000")
    assert rows["Corona"]["revenue_monthly_ehail_fee"] is None
    assert rows["Corona"]["revenue_month"] == dt.date(2024, 1, 1)


def test_yellow_gets_zero_ehail_fee(spark):
    trips = unioned_rows(spark, [{}])
    yellow = trips.where("false").drop("trip_type", "ehail_fee", "service_type")
    green = trips.drop("service_type")
    u = warehouse.union_trips(green, yellow.unionByName(green.drop("trip_type", "ehail_fee")))
    got = sorted((r["service_type"], r["ehail_fee"]) for r in u.collect())
    assert got == [("Green", None), ("Yellow", Decimal("0.000"))]


def test_zone_joins_keep_or_drop_unknown_ends(spark):
    trips = spark.createDataFrame([(56, 20), (56, 999)], "PULocationID bigint, DOLocationID bigint")
    left = join_zones(trips, zones(spark), "PULocationID", "DOLocationID", how="left").collect()
    inner = join_zones(trips, zones(spark), "PULocationID", "DOLocationID", how="inner").collect()
    assert len(left) == 2 and [r["dropoff_zone"] for r in left if r["DOLocationID"] == 999] == [None]
    assert len(inner) == 1


def test_rows_at_max_keeps_ties(spark):
    df = spark.createDataFrame([(100.0,), (100.0,), (100.01,), (3.0,)], "trip_distance double")
    assert sorted(r[0] for r in rows_at_max(df, "trip_distance", 100).collect()) == [100.0, 100.0]


def test_open_range_excludes_first_midnight(spark):
    green = spark.createDataFrame(
        [(ts("2024-11-01 00:00:00"), 0.5, 1), (ts("2024-11-01 00:00:01"), 0.5, None), (ts("2024-12-01 00:00:00"), 0.5, 1)],
        "lpep_pickup_datetime timestamp_ntz, trip_distance double, VendorID int")
    got = {r["column_name"]: r["non_null_count"] for r in reports.short_trip_counts(green).collect()}
    assert got == {"lpep_pickup_datetime": 1, "trip_distance": 1, "VendorID": 0}


def test_staging_drops_null_vendors_and_keeps_repeats(spark):
    raw = spark.createDataFrame(
        [(1, ts("2024-01-01 10:00:00"), 2.0, 7.0, 1.0), (1, ts("2024-01-01 10:00:00"), 2.0, 7.0, 1.0),
         (None, ts("2024-01-01 11:00:00"), 1.0, 7.5, 1.0)],
        "VendorID bigint, lpep_pickup_datetime timestamp_ntz, RatecodeID double, trip_type double, "
        "passenger_count double")
    for c in ("lpep_dropoff_datetime", "store_and_fwd_flag", "PULocationID", "DOLocationID", "trip_distance",
              "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
              "improvement_surcharge", "total_amount", "payment_type"):
        raw = raw.withColumn(c, F.lit(None).cast("double" if c not in ("lpep_dropoff_datetime", "store_and_fwd_flag")
                                                   else ("timestamp_ntz" if c.startswith("lpep") else "string")))
    out = stage_green(raw).collect()
    assert len(out) == 2 and out[0]["rate_code_id"] == 2 and out[0]["trip_type"] == 7


def test_strict_staging_stops_on_bad_value(spark):
    import pytest
    raw = spark.createDataFrame([(1, 3_000_000_000)], "VendorID bigint, RatecodeID bigint")
    for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime"):
        raw = raw.withColumn(c, F.lit(None).cast("timestamp_ntz"))
    for c in ("PULocationID", "DOLocationID", "passenger_count", "payment_type"):
        raw = raw.withColumn(c, F.lit(1).cast("bigint"))
    raw = raw.withColumn("store_and_fwd_flag", F.lit("N"))
    for c in ("trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
              "improvement_surcharge", "total_amount"):
        raw = raw.withColumn(c, F.lit(1.0))
    with pytest.raises(Exception):
        stage_yellow(raw).collect()


def test_green_strict_cast_rejects_fractional_passengers(spark):
    import pytest
    raw = spark.createDataFrame([(1, 1.5)], "VendorID bigint, passenger_count double")
    for c in ("lpep_pickup_datetime", "lpep_dropoff_datetime"):
        raw = raw.withColumn(c, F.lit(None).cast("timestamp_ntz"))
    for c in ("RatecodeID", "trip_type", "payment_type", "trip_distance", "fare_amount", "extra", "mta_tax",
              "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount"):
        raw = raw.withColumn(c, F.lit(1.0))
    for c in ("PULocationID", "DOLocationID"):
        raw = raw.withColumn(c, F.lit(1).cast("bigint"))
    raw = raw.withColumn("store_and_fwd_flag", F.lit("N"))
    with pytest.raises(Exception, match="does not fit"):
        stage_green(raw).collect()
    assert stage_green(raw.withColumn("passenger_count", F.lit(2.0))).first()["passenger_count"] == 2


def test_hot_repeated_trip_collapses(spark):
    # One trip repeated across a third of the rows, beside many distinct trips.
    hot = [{"dropoff_datetime": ts("2024-01-01 10:30:00")}] * 40
    cold = [{"vendor_id": 2, "pickup_datetime": ts("2024-01-01 10:00:00") + dt.timedelta(minutes=i)}
            for i in range(80)]
    out = warehouse.clean_trips(unioned_rows(spark, hot + cold), payment_types(spark))
    assert out.count() == 81
    assert out.where("vendor_id = 1").count() == 1


def test_newer_than_compares_within_the_plan(spark):
    rows = spark.createDataFrame([(ts("2024-01-01 10:00:00"),), (ts("2024-01-01 11:00:00"),), (ts("2024-01-01 12:00:00"),)],
                                 "at timestamp_ntz")
    newer = newer_than(rows, rows.where("at < '2024-01-01 12:00:00'"), "at")
    assert [r["at"] for r in newer.collect()] == [ts("2024-01-01 12:00:00")]
    assert "scalar-subquery" in newer._jdf.queryExecution().optimizedPlan().toString()
    assert newer_than(rows, rows.limit(0), "at").count() == newer_than(rows, None, "at").count() == 3
