"""A corrected delivery leaves the stored warehouse as a full rebuild would."""

import glob
import os

from pyspark.sql import functions as F

from tests.conftest import tables
from tests.oracle import spark_rows
from tripflow.plans import warehouse
from tripflow.plans.build import FACT_COLUMNS, WarehouseTables
from tripflow.plans.correction import PICKUPS, correct_trip_warehouse, write_warehouse
from tripflow.session import fresh_namespace
from tripflow.sources.tables import read_table


def files_of(folder, table, month):
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{folder}/{table}/*={month}/*.parquet")}


def test_correction_equals_a_rebuild(spark):
    data = tables("sf0.001")
    raw = {s: read_table(spark, data, f"{s}_trips") for s in PICKUPS}
    zones, payment_types = read_table(spark, data, "taxi_zones"), read_table(spark, data, "payment_types")
    namespace, folder = fresh_namespace(spark, "correction_test")
    raw_tables, stored = {s: f"{namespace}.{s}_trips" for s in PICKUPS}, WarehouseTables(namespace)
    write_warehouse(raw, zones, payment_types, raw_tables, stored)

    # The yellow file comes back with half of its trips, the green file is withdrawn.
    files = {s: [f"{s}_tripdata_2024-05.parquet"] for s in PICKUPS}
    half = raw["yellow"].where(F.col("source_file").isin(files["yellow"]) & (F.dayofmonth("tpep_pickup_datetime") > 15))
    delivery = {"yellow": half, "green": raw["green"].limit(0)}
    untouched = files_of(folder, "fct_trips", "2023-07-01")
    changes = correct_trip_warehouse(delivery, files, zones, payment_types, raw_tables, stored)

    others = {s: raw[s].where(~F.col("source_file").isin(files[s])) for s in PICKUPS}
    corrected = {s: others[s].unionByName(delivery[s]) for s in PICKUPS}
    for s in PICKUPS:
        assert spark_rows(spark.table(raw_tables[s]).select(raw[s].columns)) == spark_rows(corrected[s])
    facts = warehouse.trip_facts(warehouse.clean_trips(warehouse.union_trips(
        warehouse.stage_green(corrected["green"]), warehouse.stage_yellow(corrected["yellow"])), payment_types), zones)
    assert spark_rows(spark.table(stored.facts).select(FACT_COLUMNS)) == spark_rows(facts)
    report = warehouse.monthly_zone_revenue(facts)
    assert spark_rows(spark.table(stored.revenue).select(report.columns)) == spark_rows(report)
    assert untouched and files_of(folder, "fct_trips", "2023-07-01") == untouched
    lost = changes.agg(F.sum(F.col("trips_before") - F.col("trips_after"))).first()[0]
    assert lost > 0 and changes.where("trips_after > trips_before").count() == 0

    assert correct_trip_warehouse(delivery, files, zones, payment_types, raw_tables, stored).count() == 0
