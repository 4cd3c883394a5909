"""Analytical reports over raw trips and over the monthly zone revenue report.

Each report is a function of DataFrames plus parameters (the defaults are the
usual questions asked of the data); each ``*_query`` function runs it over the
tables in a folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.columns import duration_hours, file_month, file_service, file_year, month_start, ntz_literal
from tripflow.operators.aggregates import exact_sum, non_null_counts
from tripflow.operators.joins import broadcast_if_small, join_lookup, join_zones, rows_at_max
from tripflow.operators.windows import running_total
from tripflow.plans.staging import stage_fhv
from tripflow.plans.warehouse import UNKNOWN_ZONE, facts_from_tables, monthly_zone_revenue
from tripflow.schemas import MONEY
from tripflow.sources.tables import read_table


def _ts(value) -> F.Column:
    return ntz_literal(value)


# ------------------------------------------------------------ raw-trip reports

def longest_trip_pickups(green: DataFrame, cap: float = 100.0) -> DataFrame:
    """Pickup times of the trips whose distance is the largest at most ``cap`` (ties kept)."""
    return rows_at_max(green, "trip_distance", cap).select("lpep_pickup_datetime", "trip_distance")


def short_trip_counts(green: DataFrame, lo: str = "2024-11-01 00:00:00", hi: str = "2024-12-01 00:00:00",
                      miles: float = 1.0) -> DataFrame:
    """Non-null count of every column over short trips picked up strictly between ``lo`` and ``hi``."""
    pickup = F.col("lpep_pickup_datetime")
    short = green.where((pickup > _ts(lo)) & (pickup < _ts(hi)) & (F.col("trip_distance") <= miles))
    return non_null_counts(short, green.columns)


def top_pickup_zones(green: DataFrame, zones: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` pickup zones with the largest total amount (trips without a zone are dropped)."""
    side = broadcast_if_small(zones.select(F.col("locationid"), F.col("zone").alias("pickup_zone")))
    joined = green.join(side, green["PULocationID"] == side["locationid"], "inner")
    totals = (joined.groupBy("PULocationID", "pickup_zone")
              .agg(F.coalesce(exact_sum("total_amount"), F.lit(0.0)).alias("total_amount")))
    return totals.orderBy(F.col("total_amount").desc(), F.col("PULocationID").asc()).limit(k)


def max_tip_by_dropoff(green: DataFrame, zones: DataFrame, pickup_zone: str = "Midtown Terminal",
                       lo: str = "2024-11-01 00:00:00", hi: str = "2024-12-01 00:00:00") -> DataFrame:
    """Largest tip per dropoff zone name for trips from one pickup zone name, largest first."""
    pickup = F.col("lpep_pickup_datetime")
    in_month = green.where((pickup > _ts(lo)) & (pickup < _ts(hi)))
    origin = broadcast_if_small(zones.where(F.col("zone") == pickup_zone).select(F.col("locationid").alias("_pu")))
    from_origin = in_month.join(origin, in_month["PULocationID"] == origin["_pu"], "left_semi")
    dest = broadcast_if_small(zones.select(F.col("locationid").alias("_do"), F.col("zone").alias("dropoff_zone")))
    joined = from_origin.join(dest, from_origin["DOLocationID"] == dest["_do"], "inner")
    return (joined.groupBy("dropoff_zone").agg(F.max("tip_amount").alias("max_tip"))
            .orderBy(F.col("max_tip").desc_nulls_last(), F.col("dropoff_zone").asc()))


def monthly_file_row_counts(trips: DataFrame, service: str = "yellow", year: int = 2024) -> DataFrame:
    """Rows per monthly file of one service and year, with the running total over the year.

    Rows count with the file that delivered them, whatever their pickup time.
    The running total is a window over at most twelve aggregated rows.
    """
    src = F.col("source_file")
    files = (trips.where((file_service(src) == service) & (file_year(src) == year))
             .groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))
             .withColumn("month", file_month("source_file"))
             .withColumn("_year", F.lit(year)))
    return (running_total(files, ["_year"], ["month", "source_file"], "row_count")
            .select("source_file", "month", "row_count", F.col("running_total").cast("bigint")))


def zero_fare_count(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("fare_amount") == 0).agg(F.count(F.lit(1)).alias("zero_fare_trips"))


def trips_on_day(trips: DataFrame, day: str = "2024-11-15", ts: str = "tpep_pickup_datetime") -> DataFrame:
    """Trips picked up on one calendar day; no row when there are none.

    The day is also stated as a timestamp range so the Parquet scan can skip row groups.
    """
    start = dt.datetime.fromisoformat(day)
    end = start + dt.timedelta(days=1)
    on_day = trips.where((F.col(ts) >= _ts(start)) & (F.col(ts) < _ts(end)))
    return (on_day.groupBy(F.to_date(ts).alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trip_count")))


def longest_trip_hours(trips: DataFrame, start: str = "tpep_pickup_datetime",
                       end: str = "tpep_dropoff_datetime") -> DataFrame:
    return trips.agg(F.max(duration_hours(start, end)).alias("trip_hours"))


def rarest_pickup_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """The pickup zone name with the fewest trips among trips with a zone at both ends."""
    joined = join_zones(trips, zones, "PULocationID", "DOLocationID", how="inner", columns=("zone",))
    counts = joined.groupBy(F.col("pickup_zone")).agg(F.count(F.lit(1)).alias("trip_count"))
    return counts.orderBy(F.col("trip_count").asc(), F.col("pickup_zone").asc()).limit(1)


def count_distinct_values(trips: DataFrame, col: str = "PULocationID",
                          out: str = "distinct_pickup_locations") -> DataFrame:
    return trips.agg(F.count_distinct(col).alias(out))


# ------------------------------------------------------- reports on revenue

def revenue_row_count(revenue: DataFrame) -> DataFrame:
    return revenue.agg(F.count(F.lit(1)).alias("total_row"))


def zone_revenue_ranking(revenue: DataFrame, year: int = 2024, service: str = "Green") -> DataFrame:
    """Every pickup zone by one service's yearly revenue, highest first (no limit)."""
    return (revenue.where((F.col("service_type") == service) & (F.year("revenue_month") == year))
            .groupBy("pickup_zone").agg(F.sum("revenue_monthly_total_amount").alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("pickup_zone").asc()))


def service_month_trips(revenue: DataFrame, service: str = "Green", month: str = "2024-10-01") -> DataFrame:
    """Trips of one service in one month; null when the month has no row."""
    return (revenue.where((F.col("service_type") == service)
                          & (F.col("revenue_month") == F.lit(month).cast("date")))
            .agg(F.sum("total_monthly_trips").cast("bigint").alias("sum_total_monthly_trips")))


def fhv_row_count(staged_fhv: DataFrame) -> DataFrame:
    return staged_fhv.agg(F.count(F.lit(1)).alias("total_records"))


def fhv_monthly_trips(staged_fhv: DataFrame) -> DataFrame:
    """For-hire trips and shared rides per dispatching base and pickup month.

    Base numbers are compared upper-cased and trimmed, so 'b07731 ' and
    'B07731' are one base.  The aggregate combines map-side, so the base
    that dispatches a fifth of all trips is no hot spot.
    """
    base = F.upper(F.trim(F.col("dispatching_base_num")))
    return (staged_fhv.groupBy(base.alias("dispatching_base"),
                               F.trunc(F.col("pickup_datetime").cast("date"), "month").alias("trip_month"))
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 F.count_if(F.col("sr_flag") == "1").alias("shared_rides")))


def payment_mix_by_month(facts: DataFrame) -> DataFrame:
    """Trips per pickup month, service and payment label, with their share of the month's trips.

    The share divides by the month's total through a window over the
    aggregated rows (a handful of labels per month), not over trips.
    """
    counts = (facts.groupBy(F.trunc(F.col("pickup_datetime").cast("date"), "month").alias("revenue_month"),
                            "service_type", "payment_type_description")
              .agg(F.count(F.lit(1)).alias("trip_count"), F.sum("total_amount").alias("total_amount")))
    month = Window.partitionBy("revenue_month", "service_type")
    return counts.withColumn("trip_share", F.col("trip_count") / F.sum("trip_count").over(month))


def zone_pair_trips(facts: DataFrame) -> DataFrame:
    """Trips between each pickup and dropoff zone name (unknown ends as 'Unknown Zone'), all pairs.

    Per pair: trips, total amount and the average duration in minutes.  A
    map-side combined aggregate, so the busiest pair is no hot spot.
    """
    unknown = F.lit("Unknown Zone")
    return (facts.groupBy(F.coalesce("pickup_zone", unknown).alias("pickup_zone"),
                          F.coalesce("dropoff_zone", unknown).alias("dropoff_zone"))
            .agg(F.count(F.lit(1)).alias("trip_count"), F.sum("total_amount").alias("total_amount"),
                 (F.sum("trip_duration_minutes").cast("double") / F.count("trip_duration_minutes"))
                 .alias("avg_duration_minutes")))


def reconcile_trip_facts(yellow: DataFrame, green: DataFrame, facts: DataFrame) -> DataFrame:
    """Where every raw trip and its money went, per service and pickup month.

    Raw rows either lack a vendor, repeat another trip or are in the facts; the three counts add up to
    the raw rows.  One map-side combined aggregate over the raw rows and the facts.
    """
    def side(rows: DataFrame, service, pickup: str, is_fact: bool, no_vendor) -> DataFrame:
        amount, none = F.col("total_amount").cast(MONEY), F.lit(None).cast(MONEY)
        return rows.select(service.alias("service_type"), month_start(pickup).alias("pickup_month"),
                           F.lit(int(is_fact)).alias("is_fact"), no_vendor.cast("int").alias("no_vendor"),
                           (none if is_fact else amount).alias("raw"), (amount if is_fact else none).alias("fact"))

    no_vendor = F.col("VendorID").isNull()
    rows = (side(yellow, F.lit("Yellow"), "tpep_pickup_datetime", False, no_vendor)
            .unionByName(side(green, F.lit("Green"), "lpep_pickup_datetime", False, no_vendor))
            .unionByName(side(facts, F.col("service_type"), "pickup_datetime", True, F.lit(False))))
    counts = rows.groupBy("service_type", "pickup_month").agg(
        F.sum(1 - F.col("is_fact")).alias("raw_rows"), F.sum("no_vendor").alias("no_vendor_rows"),
        F.sum("is_fact").alias("fact_rows"), F.sum("raw").alias("raw_amount"), F.sum("fact").alias("fact_amount"))
    repeats = F.col("raw_rows") - F.col("no_vendor_rows") - F.col("fact_rows")
    return counts.select("service_type", "pickup_month", "raw_rows", "no_vendor_rows", repeats.alias("duplicate_rows"),
                         "fact_rows", "raw_amount", "fact_amount")


def zone_service_mix(facts: DataFrame, fhv: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups per zone name and month of all three services side by side, with the for-hire share.

    ``fhv`` are staged for-hire trips.  They are counted per zone id before the zone names are attached,
    so the lookup joins few rows.
    """
    month = month_start("pickup_datetime").alias("pickup_month")
    metered = facts.groupBy("pickup_zone", month).agg(
        F.count_if(F.col("service_type") == "Yellow").alias("yellow"),
        F.count_if(F.col("service_type") == "Green").alias("green"), F.lit(0).cast("long").alias("fhv"))
    by_id = fhv.groupBy("pickup_location_id", month).agg(F.count(F.lit(1)).alias("fhv"))
    names = zones.select("locationid", F.col("zone").alias("pickup_zone"))
    zero = F.lit(0).cast("long")
    hired = join_lookup(by_id, names, "pickup_location_id", "locationid").select(
        "pickup_zone", "pickup_month", zero.alias("yellow"), zero.alias("green"), "fhv")
    return (metered.unionByName(hired)
            .groupBy(F.coalesce("pickup_zone", F.lit(UNKNOWN_ZONE)).alias("pickup_zone"), "pickup_month")
            .agg(F.sum("yellow").alias("yellow_trips"), F.sum("green").alias("green_trips"),
                 F.sum("fhv").alias("fhv_trips"))
            .withColumn("fhv_share", F.col("fhv_trips") / (F.col("yellow_trips") + F.col("green_trips") + F.col("fhv_trips"))))


# ------------------------------------------------------------- table jobs

def longest_trip_pickups_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return longest_trip_pickups(read_table(spark, tables_dir, "green_trips"))


def short_trip_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return short_trip_counts(read_table(spark, tables_dir, "green_trips"))


def top_pickup_zones_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_pickup_zones(read_table(spark, tables_dir, "green_trips"),
                            read_table(spark, tables_dir, "taxi_zones"))


def max_tip_by_dropoff_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return max_tip_by_dropoff(read_table(spark, tables_dir, "green_trips"),
                              read_table(spark, tables_dir, "taxi_zones"))


def monthly_file_row_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_file_row_counts(read_table(spark, tables_dir, "yellow_trips"))


def zero_fare_count_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zero_fare_count(read_table(spark, tables_dir, "yellow_trips"))


def trips_on_day_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips_on_day(read_table(spark, tables_dir, "yellow_trips"))


def longest_trip_hours_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return longest_trip_hours(read_table(spark, tables_dir, "yellow_trips"))


def rarest_pickup_zone_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rarest_pickup_zone(read_table(spark, tables_dir, "yellow_trips"),
                              read_table(spark, tables_dir, "taxi_zones"))


def count_distinct_pickup_locations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_distinct_values(read_table(spark, tables_dir, "yellow_trips"))


def revenue_row_count_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_row_count(monthly_zone_revenue(facts_from_tables(spark, tables_dir)))


def zone_revenue_ranking_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_revenue_ranking(monthly_zone_revenue(facts_from_tables(spark, tables_dir)))


def service_month_trips_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return service_month_trips(monthly_zone_revenue(facts_from_tables(spark, tables_dir)))


def fhv_row_count_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fhv_row_count(stage_fhv(read_table(spark, tables_dir, "fhv_trips")))


def payment_mix_by_month_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_mix_by_month(facts_from_tables(spark, tables_dir))


def zone_pair_trips_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_pair_trips(facts_from_tables(spark, tables_dir))


def fhv_monthly_trips_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fhv_monthly_trips(stage_fhv(read_table(spark, tables_dir, "fhv_trips")))


def reconcile_trip_facts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile_trip_facts(read_table(spark, tables_dir, "yellow_trips"), read_table(spark, tables_dir, "green_trips"),
                                facts_from_tables(spark, tables_dir))


def zone_service_mix_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_service_mix(facts_from_tables(spark, tables_dir), stage_fhv(read_table(spark, tables_dir, "fhv_trips")),
                            read_table(spark, tables_dir, "taxi_zones"))
