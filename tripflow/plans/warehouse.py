"""Warehouse models: union, cleaned trips, dimensions, trip facts and monthly zone revenue.

From raw files to the revenue report the models form one lazy plan with two
shuffles (the deduplication window and the final aggregate); the zone and
payment lookups are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.columns import duration_minutes, fits_int, month_start, require, trip_key, vendor_name
from tripflow.operators.joins import join_default_key, join_zones
from tripflow.operators.windows import dedup_keep_first
from tripflow.plans.staging import stage_green, stage_yellow
from tripflow.schemas import CLEAN_TRIP_COLUMNS, MONEY, TRIP_FACTS, UNIONED
from tripflow.sources.tables import read_table

# The deduplication key, most selective column first: the sort behind the
# window compares a fixed-width prefix of the first column, so a timestamp
# there settles almost every comparison without touching the rest of the row.
DEDUP_KEY = ("pickup_datetime", "pickup_location_id", "vendor_id", "service_type")

REVENUE_SUMS = {
    "fare_amount": "revenue_monthly_fare",
    "extra": "revenue_monthly_extra",
    "mta_tax": "revenue_monthly_mta_tax",
    "tip_amount": "revenue_monthly_tip_amount",
    "tolls_amount": "revenue_monthly_tolls_amount",
    "ehail_fee": "revenue_monthly_ehail_fee",
    "improvement_surcharge": "revenue_monthly_improvement_surcharge",
    "total_amount": "revenue_monthly_total_amount",
}
UNKNOWN_ZONE = "Unknown Zone"


def union_trips(green: DataFrame, yellow: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Bag union of staged green and yellow trips, tagged by service (20 columns).

    Yellow trips get trip type 1 (street hail) and an e-hail fee of 0.
    ``carry`` names extra columns passed through.
    """
    order = [f.name for f in UNIONED.fields] + list(carry)
    g = green.withColumn("service_type", F.lit("Green")).select(*order)
    y = (yellow.withColumn("trip_type", F.lit(1).cast("int"))
         .withColumn("ehail_fee", F.lit(0).cast(MONEY))
         .withColumn("service_type", F.lit("Yellow"))
         .select(*order))
    return g.unionByName(y)


def trip_keys(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """``trip_id`` of every raw trip with a vendor, repeats included; only the key's columns are read."""
    def keys(raw: DataFrame, pickup: str, service: str) -> DataFrame:
        codes = ("VendorID", "PULocationID")
        vendor, location = (F.col(c).cast("int") for c in codes)
        return (raw.where(F.col("VendorID").isNotNull()).where(require([fits_int(c) for c in codes], list(codes)))
                .select(trip_key(vendor, pickup, location, F.lit(service)).alias("trip_id")))

    return keys(green, "lpep_pickup_datetime", "Green").unionByName(keys(yellow, "tpep_pickup_datetime", "Yellow"))


def clean_trips(unioned: DataFrame, payment_types: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Key, label and deduplicate trips: one row per vendor, pickup time, pickup zone and service.

    The survivor of a group has the earliest dropoff (nulls last), then the
    least remaining columns in output order, so reruns pick the same row.
    The payment label is a function of the code, so it is attached after the
    deduplication, on fewer rows.

    The window is hash-partitioned on the key, and Spark applies its
    keep-first limit inside each task before the shuffle, so even a trip
    repeated across a third of all rows is reduced to one row per task before
    any row moves.  ``carry`` names extra columns that also split groups
    (such as a batch label) and are passed through.
    """
    rows = unioned.withColumn("payment_type", F.coalesce(F.col("payment_type"), F.lit(0)))
    tiebreak = [c for c in CLEAN_TRIP_COLUMNS
                if c not in DEDUP_KEY and c not in ("trip_id", "dropoff_datetime", "payment_type_description")]
    survivors = dedup_keep_first(rows, [*DEDUP_KEY, *carry], ["dropoff_datetime", *tiebreak])
    # The key is a function of the grouping columns, so it is computed once per survivor.
    keyed = survivors.withColumn("trip_id", trip_key("vendor_id", "pickup_datetime", "pickup_location_id",
                                                     "service_type"))
    labelled = join_default_key(keyed, payment_types)
    return labelled.select(*CLEAN_TRIP_COLUMNS, *carry)


def zone_dimension(zones: DataFrame) -> DataFrame:
    """The zone lookup keyed by ``location_id``; texts such as 'NA' stay text."""
    return zones.select(F.col("locationid").cast("int").alias("location_id"),
                        "borough", "zone", "service_zone")


def trip_facts(clean: DataFrame, zones: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned trips with borough and zone at both ends and the duration in minutes (27 columns)."""
    joined = join_zones(clean, zones, "pickup_location_id", "dropoff_location_id", how="left")
    return (joined.withColumn("trip_duration_minutes",
                              duration_minutes("pickup_datetime", "dropoff_datetime"))
            .select(*[f.name for f in TRIP_FACTS.fields], *carry))


def vendor_dimension(facts: DataFrame) -> DataFrame:
    """Distinct vendors seen in the facts, with their names (null for unnamed codes)."""
    return (facts.select("vendor_id").distinct()
            .select("vendor_id", vendor_name("vendor_id").alias("vendor_name")))


def monthly_zone_revenue(facts: DataFrame) -> DataFrame:
    """Per pickup zone name, month and service: eight money sums, trips and two averages.

    Zone ids that share a name share a row; trips without a zone report under
    'Unknown Zone'.  Averages divide exact sums by non-null counts.  The
    aggregate combines map-side, so a hot zone costs no more than a cold one.
    """
    return _revenue(facts)


def monthly_zone_revenue_by_id(facts: DataFrame) -> DataFrame:
    """The revenue report per pickup zone id, so that zones sharing a name stay apart.

    Ids without a zone keep their own rows under 'Unknown Zone'.
    """
    return _revenue(facts, "pickup_location_id")


def _revenue(facts: DataFrame, *by: str) -> DataFrame:
    """Revenue measures per pickup zone name, month and service, and the columns ``by``."""
    sums = [F.sum(c).alias(name) for c, name in REVENUE_SUMS.items()]
    return (facts
            .groupBy(*by, F.coalesce(F.col("pickup_zone"), F.lit(UNKNOWN_ZONE)).alias("pickup_zone"),
                     month_start("pickup_datetime").alias("revenue_month"),
                     F.col("service_type"))
            .agg(*sums,
                 F.count(F.lit(1)).alias("total_monthly_trips"),
                 (F.sum("passenger_count").cast("double") / F.count("passenger_count"))
                 .alias("avg_monthly_passenger_count"),
                 (F.sum("trip_distance").cast("double") / F.count("trip_distance"))
                 .alias("avg_monthly_trip_distance")))


# ---------------------------------------------------------------- table jobs

def unioned_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return union_trips(stage_green(read_table(spark, tables_dir, "green_trips")),
                       stage_yellow(read_table(spark, tables_dir, "yellow_trips")))


def clean_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_trips(unioned_from_tables(spark, tables_dir),
                       read_table(spark, tables_dir, "payment_types"))


def facts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_facts(clean_from_tables(spark, tables_dir), read_table(spark, tables_dir, "taxi_zones"))


def union_trips_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unioned_from_tables(spark, tables_dir)


def clean_trips_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_from_tables(spark, tables_dir)


def zone_dimension_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_dimension(read_table(spark, tables_dir, "taxi_zones"))


def trip_facts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts_from_tables(spark, tables_dir)


def vendor_dimension_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendor_dimension(facts_from_tables(spark, tables_dir))


def monthly_zone_revenue_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_zone_revenue(facts_from_tables(spark, tables_dir))


def monthly_zone_revenue_by_id_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_zone_revenue_by_id(facts_from_tables(spark, tables_dir))
