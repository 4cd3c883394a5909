"""Staging models: standard names and types for each raw trip service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.columns import fits_decimal, fits_int, require, safe_int
from tripflow.schemas import MONEY, MONEY_COLUMNS
from tripflow.sources.tables import read_table

_YELLOW_MONEY = tuple(c for c in MONEY_COLUMNS if c != "ehail_fee")


_YELLOW_INTS = ("VendorID", "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "payment_type")
_GREEN_STRICT_INTS = ("VendorID", "PULocationID", "DOLocationID", "passenger_count")
_DECIMALS = ("trip_distance", *MONEY_COLUMNS)


def _dec(c: str) -> F.Column:
    return F.col(c).cast(MONEY).alias(c)


def stage_yellow(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Raw yellow trips → 17 typed columns; rows without a vendor are dropped.

    Every cast is strict: a value that does not fit its type stops the job
    (checked once per row before the casts).  ``carry`` names extra input
    columns passed through unchanged.
    """
    decimals = [c for c in _DECIMALS if c != "ehail_fee"]
    checks = [fits_int(c) for c in _YELLOW_INTS] + [fits_decimal(c) for c in decimals]
    shown = [*_YELLOW_INTS, *decimals]
    return (raw.where(F.col("VendorID").isNotNull()).where(require(checks, shown)).select(
        F.col("VendorID").cast("int").alias("vendor_id"),
        F.col("RatecodeID").cast("int").alias("rate_code_id"),
        F.col("PULocationID").cast("int").alias("pickup_location_id"),
        F.col("DOLocationID").cast("int").alias("dropoff_location_id"),
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        F.col("passenger_count").cast("int").alias("passenger_count"),
        _dec("trip_distance"),
        *[_dec(c) for c in _YELLOW_MONEY],
        F.col("payment_type").cast("int").alias("payment_type"),
        *carry,
    ))


def stage_green(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Raw green trips → 19 typed columns; rows without a vendor are dropped.

    Rate code, trip type and payment type are safe casts (null unless a whole
    number in int range); the other integer casts and the decimal casts are
    strict.
    """
    checks = [fits_int(c) for c in _GREEN_STRICT_INTS] + [fits_decimal(c) for c in _DECIMALS]
    shown = [*_GREEN_STRICT_INTS, *_DECIMALS]
    return (raw.where(F.col("VendorID").isNotNull()).where(require(checks, shown)).select(
        F.col("VendorID").cast("int").alias("vendor_id"),
        safe_int("RatecodeID").alias("rate_code_id"),
        F.col("PULocationID").cast("int").alias("pickup_location_id"),
        F.col("DOLocationID").cast("int").alias("dropoff_location_id"),
        F.col("lpep_pickup_datetime").alias("pickup_datetime"),
        F.col("lpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        F.col("passenger_count").cast("int").alias("passenger_count"),
        _dec("trip_distance"),
        safe_int("trip_type").alias("trip_type"),
        *[_dec(c) for c in MONEY_COLUMNS],
        safe_int("payment_type").alias("payment_type"),
        *carry,
    ))


def stage_fhv(raw: DataFrame) -> DataFrame:
    """Raw for-hire trips → 7 renamed columns; rows without a dispatching base are dropped.

    Empty or blank base numbers pass; values are not changed.
    """
    return raw.where(F.col("dispatching_base_num").isNotNull()).select(
        F.col("dispatching_base_num"),
        F.col("pickup_datetime"),
        F.col("dropOff_datetime").alias("dropoff_datetime"),
        F.col("PUlocationID").cast("int").alias("pickup_location_id"),
        F.col("DOlocationID").cast("int").alias("dropoff_location_id"),
        F.col("SR_Flag").alias("sr_flag"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"),
    )


def stage_yellow_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_yellow(read_table(spark, tables_dir, "yellow_trips"))


def stage_green_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_green(read_table(spark, tables_dir, "green_trips"))


def stage_fhv_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_fhv(read_table(spark, tables_dir, "fhv_trips"))
