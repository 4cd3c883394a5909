"""The warehouse's declared data tests and the checks that read its models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.columns import epoch_seconds
from tripflow.operators.joins import broadcast_if_small
from tripflow.plans.warehouse import facts_from_tables, monthly_zone_revenue, trip_keys
from tripflow.quality.checks import (Check, check_accepted_values, check_not_null, check_relationships,
                                     check_unique, check_unique_combination, freshness, run_checks)
from tripflow.sources.tables import read_table

SERVICE_TYPES = ("Green", "Yellow")
REVENUE_KEY = ("pickup_zone", "revenue_month", "service_type")


def warehouse_tests(zones_dim: DataFrame) -> list[Check]:
    """The 33 declared tests of the staging, intermediate, mart and reporting models and the seed."""
    checks = []
    for model in ("stg_green_tripdata", "stg_yellow_tripdata"):
        checks += [Check(model, "not_null", "vendor_id"), Check(model, "not_null", "pickup_datetime")]
    for model in ("int_trips", "fct_trips"):
        checks += [Check(model, "unique", "trip_id"), Check(model, "not_null", "trip_id"),
                   Check(model, "not_null", "vendor_id"), Check(model, "not_null", "service_type"),
                   Check(model, "accepted_values", "service_type", values=SERVICE_TYPES),
                   Check(model, "not_null", "pickup_datetime"), Check(model, "not_null", "total_amount")]
    checks += [Check("fct_trips", "relationships", "pickup_location_id", parent=zones_dim, field="location_id"),
               Check("fct_trips", "relationships", "dropoff_location_id", parent=zones_dim, field="location_id")]
    checks += [Check("dim_zones", "unique", "location_id"), Check("dim_zones", "not_null", "location_id"),
               Check("dim_vendors", "unique", "vendor_id"), Check("dim_vendors", "not_null", "vendor_id")]
    checks += [Check("fct_monthly_zone_revenue", "unique_combination", None, columns=list(REVENUE_KEY))]
    checks += [Check("fct_monthly_zone_revenue", "not_null", c) for c in
               ("pickup_zone", "revenue_month", "service_type", "revenue_monthly_total_amount",
                "total_monthly_trips")]
    checks += [Check("fct_monthly_zone_revenue", "accepted_values", "service_type", values=SERVICE_TYPES)]
    checks += [Check("payment_type_lookup", "unique", "payment_type"),
               Check("payment_type_lookup", "not_null", "payment_type")]
    return checks


def run_warehouse_tests(spark: SparkSession, models: dict[str, DataFrame]) -> DataFrame:
    """Run the 33 tests over materialised models; one row per test with its failure count."""
    report = run_checks(spark, models, warehouse_tests(models["dim_zones"]),
                        table_col="model", check_col="test_name")
    return report


def duplicated_trip_ids(keyed: DataFrame) -> DataFrame:
    """trip_ids held by more than one trip before deduplication, with their counts."""
    return check_unique(keyed, "trip_id")


def duplicated_revenue_keys(revenue: DataFrame) -> DataFrame:
    return check_unique_combination(revenue, list(REVENUE_KEY))


def unaccepted_service_types(facts: DataFrame) -> DataFrame:
    return check_accepted_values(facts, "service_type", SERVICE_TYPES)


def orphan_zone_ids(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Fact rows whose pickup or dropoff location id has no zone: (trip_id, column_name, location_id)."""
    return check_relationships(facts, "trip_id", ["pickup_location_id", "dropoff_location_id"],
                               zones, "locationid")


def source_freshness(yellow: DataFrame, green: DataFrame, fhv: DataFrame,
                     as_of: str = "2025-01-02 00:00:00") -> DataFrame:
    """Freshness of each raw trip source from its newest pickup."""
    return (freshness(yellow, "yellow_tripdata", "tpep_pickup_datetime", as_of)
            .unionByName(freshness(green, "green_tripdata", "lpep_pickup_datetime", as_of))
            .unionByName(freshness(fhv, "fhv_tripdata", "pickup_datetime", as_of)))


def missing_vendor_rows(yellow: DataFrame) -> DataFrame:
    return check_not_null(yellow, "VendorID")


def trip_anomaly_counts(trips: DataFrame, zones: DataFrame, service: str, pickup: str, dropoff: str) -> DataFrame:
    """Counts of suspicious raw rows per monthly file of one service, in one pass.

    Per file: rows, dropoffs at or before the pickup, trips over 24 hours,
    zero and over-100-mile distances, zero fares, negative totals (refunds),
    pickup or dropoff ids without a zone, and pickups outside the file's
    month (late or odd rows).  The zone ids are a broadcast lookup and the
    aggregate combines map-side, so a hot file or zone is no hot spot.
    """
    ids = broadcast_if_small(zones.select(F.col("locationid").alias("_zone")).distinct())
    flagged = (trips.join(ids.withColumnRenamed("_zone", "_pu"), F.col("PULocationID") == F.col("_pu"), "left")
               .join(ids.withColumnRenamed("_zone", "_do"), F.col("DOLocationID") == F.col("_do"), "left"))
    seconds = epoch_seconds(dropoff) - epoch_seconds(pickup)
    file_month = F.regexp_extract("source_file", r"_tripdata_(\d{4}-\d{2})", 1)
    return (flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(seconds <= 0).alias("non_positive_duration"),
        F.count_if(seconds > 86400).alias("over_a_day"),
        F.count_if(F.col("trip_distance") == 0).alias("zero_distance"),
        F.count_if(F.col("trip_distance") > 100).alias("over_100_miles"),
        F.count_if(F.col("fare_amount") == 0).alias("zero_fare"),
        F.count_if(F.col("total_amount") < 0).alias("negative_total"),
        F.count_if(F.col("PULocationID").isNotNull() & F.col("_pu").isNull()).alias("unknown_pickup_zone"),
        F.count_if(F.col("DOLocationID").isNotNull() & F.col("_do").isNull()).alias("unknown_dropoff_zone"),
        F.count_if(F.date_format(F.col(pickup).cast("date"), "yyyy-MM") != file_month).alias("pickup_outside_file_month"),
    ).select(F.lit(service).alias("service"), "*"))


# ------------------------------------------------------------- table jobs

def check_not_null_vendor_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_vendor_rows(read_table(spark, tables_dir, "yellow_trips"))


def check_unique_trip_id_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicated_trip_ids(trip_keys(read_table(spark, tables_dir, "green_trips"),
                                         read_table(spark, tables_dir, "yellow_trips")))


def check_unique_revenue_keys_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicated_revenue_keys(monthly_zone_revenue(facts_from_tables(spark, tables_dir)))


def check_accepted_service_types_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unaccepted_service_types(facts_from_tables(spark, tables_dir))


def check_zone_relationships_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_zone_ids(facts_from_tables(spark, tables_dir), read_table(spark, tables_dir, "taxi_zones"))


def trip_anomaly_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    zones = read_table(spark, tables_dir, "taxi_zones")
    yellow = trip_anomaly_counts(read_table(spark, tables_dir, "yellow_trips"), zones, "yellow",
                                 "tpep_pickup_datetime", "tpep_dropoff_datetime")
    green = trip_anomaly_counts(read_table(spark, tables_dir, "green_trips"), zones, "green",
                                "lpep_pickup_datetime", "lpep_dropoff_datetime")
    return yellow.unionByName(green)


def check_source_freshness_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_freshness(read_table(spark, tables_dir, "yellow_trips"),
                            read_table(spark, tables_dir, "green_trips"),
                            read_table(spark, tables_dir, "fhv_trips"))
