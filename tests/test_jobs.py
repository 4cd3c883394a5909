"""Whole jobs: reruns change nothing, incremental rules, the backfill's replacement of days."""

import datetime as dt
import os
import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from tests.conftest import tables
from tests.test_models import payment_types, unioned_rows, zones
from tripflow.plans import backfill, build, warehouse
from tripflow.sinks.writers import ensure_namespace
from tripflow.sources.tables import read_table


def fresh_namespace(spark, scratch_dir):
    name = f"j_{uuid.uuid4().hex[:8]}"
    ensure_namespace(spark, name, os.path.join(scratch_dir, name))
    return name


def snapshot(spark, table):
    return sorted(map(tuple, spark.table(table).collect()), key=str)


def test_rebuild_changes_no_table(spark, scratch_dir):
    t = tables()
    raw = build._raw(spark, t)
    names = build.WarehouseTables(fresh_namespace(spark, scratch_dir))
    args = (raw, read_table(spark, t, "taxi_zones"), read_table(spark, t, "payment_types"), names)
    build.build_trip_warehouse(*args)
    first = {tbl: snapshot(spark, tbl) for tbl in (names.facts, names.zones, names.vendors, names.fhv, names.revenue)}
    build.build_trip_warehouse(*args)
    assert {tbl: snapshot(spark, tbl) for tbl in first} == first
    tests = spark.table(names.tests)
    assert tests.count() == 33
    failing = {r["test_name"] for r in tests.where("status = 'fail'").collect()}
    assert failing <= {"relationships"}


def test_high_water_mark_adds_only_later_trips(spark, scratch_dir):
    table = f"{fresh_namespace(spark, scratch_dir)}.fct_trips"
    def facts(hours):
        rows = [{"pickup_datetime": dt.datetime(2024, 1, 1, h), "dropoff_datetime": dt.datetime(2024, 1, 1, h, 30),
                 "vendor_id": h} for h in hours]
        return warehouse.trip_facts(warehouse.clean_trips(unioned_rows(spark, rows), payment_types(spark)),
                                    zones(spark))
    first = build.load_facts_incremental(facts([8, 10]), table)
    second = build.load_facts_incremental(facts([9, 10, 11]), table)
    assert sorted(r["pickup_datetime"].hour for r in spark.table(table).collect()) == [8, 10, 11]
    assert (first.hour, second.hour) == (10, 11)
    assert build.high_water_mark(spark, table) == second
    assert build.load_facts_incremental(facts([7]), table) == second


def test_backfill_rerun_keeps_staged_and_report(spark, scratch_dir):
    t = tables()
    names = backfill.BackfillTables(fresh_namespace(spark, scratch_dir))
    raw = {"yellow": read_table(spark, t, "yellow_trips")}
    lookup = read_table(spark, t, "payment_lookup")
    backfill.run_backfill(raw, lookup, names)
    staged, report = snapshot(spark, names.staged), snapshot(spark, names.report)
    raw_rows = spark.table(names.raw).count()
    backfill.run_backfill(raw, lookup, names)
    assert snapshot(spark, names.staged) == staged and snapshot(spark, names.report) == report
    assert spark.table(names.raw).count() == 2 * raw_rows


def test_part_day_backfill_reports_whole_days(spark):
    staged = spark.createDataFrame(
        [(dt.datetime(2024, 3, 10, 1), 10.0, "yellow", "card"), (dt.datetime(2024, 3, 10, 23), -2.0, "yellow", "card"),
         (dt.datetime(2024, 3, 11, 1), 4.0, "yellow", "cash")],
        "pickup_datetime timestamp_ntz, fare_amount double, taxi_type string, payment_type_name string")
    got = [tuple(r) for r in backfill.daily_payment_report(staged, "2024-03-10 06:00:00", "2024-03-10 12:00:00")
           .collect()]
    assert got == [(dt.date(2024, 3, 10), "yellow", "card", 2, 8.0, 4.0)]


def test_interval_dedup_collapses_five_column_repeats(spark):
    raw = spark.createDataFrame(
        [("yellow", dt.datetime(2024, 3, 1, 1), dt.datetime(2024, 3, 1, 2), 1, 2, 5.0, 1),
         ("yellow", dt.datetime(2024, 3, 1, 1), dt.datetime(2024, 3, 1, 2), 1, 2, 5.0, 2),
         ("yellow", dt.datetime(2024, 3, 1, 1), dt.datetime(2024, 3, 1, 2), 1, 2, 5.5, None),
         ("green", dt.datetime(2024, 3, 1, 1), dt.datetime(2024, 3, 1, 2), 1, 2, 5.0, 1)],
        "taxi_type string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "PULocationID bigint, DOLocationID bigint, fare_amount double, payment_type bigint")
    lookup = spark.createDataFrame([(1, "card"), (2, "cash")], "payment_type_id int, payment_type_name string")
    got = sorted((r["fare_amount"], r["payment_type_name"]) for r in backfill.interval_trips(raw, lookup).collect())
    assert got == [(5.0, "card"), (5.5, "unknown")]


def test_revenue_sum_types(spark):
    rev = warehouse.monthly_zone_revenue_query(spark, tables())
    types = dict(rev.dtypes)
    assert types["revenue_monthly_fare"] == "decimal(28,3)" and types["total_monthly_trips"] == "bigint"
    assert types["avg_monthly_trip_distance"] == "double" and types["revenue_month"] == "date"
    assert rev.agg(F.sum("total_monthly_trips")).first()[0] == warehouse.trip_facts_query(spark, tables()).count()
    assert isinstance(rev.first()["revenue_monthly_fare"], Decimal)


def test_one_pass_replay_equals_month_by_month_loads(spark, scratch_dir):
    t = tables()
    raw, z, p = build._raw(spark, t), read_table(spark, t, "taxi_zones"), read_table(spark, t, "payment_types")
    table = f"{fresh_namespace(spark, scratch_dir)}.fct_trips"
    looped = build.backfill_facts_by_month(raw, z, p, table)
    replayed = build.replay_monthly_loads(raw, z, p)
    assert looped.count() == replayed.count()
    assert looped.exceptAll(replayed).count() == 0 and replayed.exceptAll(looped).count() == 0


def test_in_order_monthly_loads_equal_a_full_build(spark, scratch_dir):
    t = tables()
    raw = build._raw(spark, t)
    in_order = {}
    for service, col in (("green", "lpep_pickup_datetime"), ("yellow", "tpep_pickup_datetime")):
        month = F.regexp_extract("source_file", r"_tripdata_(\d{4}-\d{2})", 1)
        in_order[service] = raw[service].where(
            (F.date_format(F.col(col).cast("date"), "yyyy-MM") == month) & (month <= "2023-06"))
    z, p = read_table(spark, t, "taxi_zones"), read_table(spark, t, "payment_types")
    table = f"{fresh_namespace(spark, scratch_dir)}.fct_trips"
    looped = build.backfill_facts_by_month(in_order, z, p, table, "2023-01", "2023-06")
    full = warehouse.trip_facts(warehouse.clean_trips(
        warehouse.union_trips(build.stage_green(in_order["green"]), build.stage_yellow(in_order["yellow"])), p), z)
    assert looped.count() == full.count() > 0
    assert looped.exceptAll(full).count() == 0


def test_results_do_not_depend_on_the_session_time_zone(spark):
    from tripflow.plans import reports
    from tripflow.quality import warehouse as wq
    t = tables()
    jobs = [warehouse.trip_facts_query, warehouse.monthly_zone_revenue_query, reports.trips_on_day_query,
            reports.longest_trip_hours_query, wq.check_source_freshness_query, backfill.daily_payment_report_query]
    previous = spark.conf.get("spark.sql.session.timeZone")
    results = {}
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results[zone] = [sorted(map(tuple, job(spark, t).collect()), key=str) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert results["UTC"] == results["America/New_York"]
