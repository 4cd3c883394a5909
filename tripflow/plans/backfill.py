"""Date-range backfill: monthly files → raw table → staged interval → daily payment report.

A run appends the raw rows of every monthly file the range touches, replaces
the staged trips of ``[start, end)`` and the report's days, then runs the
declared checks and stops on a failure.  Reruns leave the staged table and the
report unchanged even though the raw table holds the rows again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.columns import ntz_literal
from tripflow.operators.aggregates import exact_sum
from tripflow.operators.joins import join_default_label
from tripflow.quality.checks import (Check, assert_checks_pass, check_non_negative, check_not_empty,
                                     check_positive, run_checks)
from tripflow.session import checkpointed, fresh_namespace
from tripflow.sinks.writers import append_table, create_table_as, ensure_namespace, replace_range
from tripflow.sources.monthly import RAW_TRIP_COLUMNS, raw_trip_table, read_monthly_files, select_monthly
from tripflow.sources.tables import read_table

INTERVAL_KEY = ("pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id",
                "fare_amount")
STAGED_COLUMNS = (*INTERVAL_KEY, "taxi_type", "payment_type_name")
REPORT_COLUMNS = ("trip_date", "taxi_type", "payment_type", "trip_count", "total_fare", "avg_fare")

DEFAULT_START, DEFAULT_END = "2024-03-01 00:00:00", "2024-04-01 00:00:00"


def _as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)


def whole_days(start, end) -> tuple[dt.datetime, dt.datetime]:
    """Widen ``[start, end)`` to whole days."""
    s, e = _as_datetime(start), _as_datetime(end)
    lo = dt.datetime(s.year, s.month, s.day)
    hi = dt.datetime(e.year, e.month, e.day)
    if hi < e:
        hi += dt.timedelta(days=1)
    return lo, hi


def days_between(start, end) -> list[dt.date]:
    """Calendar days that ``[start, end)`` overlaps."""
    lo, hi = whole_days(start, end)
    return [(lo + dt.timedelta(days=i)).date() for i in range((hi - lo).days)]


RAW_PARTITION = "pickup_month"


def raw_pickup(raw: DataFrame) -> F.Column:
    """The pickup time of a raw row of any service."""
    return F.coalesce(*[F.col(c) for c in ("tpep_pickup_datetime", "lpep_pickup_datetime") if c in raw.columns])


def with_raw_partition(raw: DataFrame) -> DataFrame:
    return raw.withColumn(RAW_PARTITION, F.trunc(raw_pickup(raw).cast("date"), "month"))


def fetch_monthly_trips(spark: SparkSession, root: str, table: str, start, end,
                        services: Sequence[str] = ("yellow",)) -> DataFrame:
    """Append the monthly files of a range below ``root``, whose column types may drift, to the raw table."""
    rows = raw_trip_table(read_monthly_files(spark, root, start, end, services))
    append_table(with_raw_partition(rows), table, partition_by=[RAW_PARTITION])
    return spark.table(table).select(*RAW_TRIP_COLUMNS)


def interval_trips(raw: DataFrame, payment_lookup: DataFrame, start=DEFAULT_START, end=DEFAULT_END,
                   taxi_type: str = "yellow") -> DataFrame:
    """Trips of one taxi type picked up in ``[start, end)``, with payment names, deduplicated.

    Trips equal in both times, both locations and fare collapse to one row.
    The collapse is a hash aggregate (map-side combined), and the payment
    name of a collapsed group is the least of its names.
    """
    pickup = raw_pickup(raw)
    dropoff = F.coalesce(*[F.col(c) for c in ("tpep_dropoff_datetime", "lpep_dropoff_datetime")
                           if c in raw.columns])
    lo, hi = _as_datetime(start), _as_datetime(end)
    if RAW_PARTITION in raw.columns:
        # The raw table is partitioned by pickup month: read only the months of the interval.
        raw = raw.where(F.col(RAW_PARTITION).between(F.lit(dt.date(lo.year, lo.month, 1)),
                                                     F.lit(dt.date(hi.year, hi.month, 1))))
    rows = (raw.where((F.col("taxi_type") == taxi_type)
                      & (pickup >= ntz_literal(lo)) & (pickup < ntz_literal(hi)))
            .select(pickup.alias("pickup_datetime"), dropoff.alias("dropoff_datetime"),
                    F.col("PULocationID").alias("pickup_location_id"),
                    F.col("DOLocationID").alias("dropoff_location_id"),
                    "fare_amount", "taxi_type", "payment_type"))
    labelled = join_default_label(rows, payment_lookup, "payment_type", "payment_type_id",
                                  "payment_type_name", "payment_type_name")
    return (labelled.groupBy(*INTERVAL_KEY)
            .agg(F.min("taxi_type").alias("taxi_type"), F.min("payment_type_name").alias("payment_type_name"))
            .select(*STAGED_COLUMNS))


def daily_payment_report(staged: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per pickup date, taxi type and payment name: trips, total fare and average fare.

    The interval is widened to whole days, so a part-day run reports whole days.
    """
    lo, hi = whole_days(start, end)
    if "pickup_date" in staged.columns:
        # The staged table is partitioned by pickup date: read only the interval's days.
        staged = staged.where(F.col("pickup_date").between(F.lit(lo.date()), F.lit(hi.date())))
    rows = staged.where((F.col("pickup_datetime") >= ntz_literal(lo)) & (F.col("pickup_datetime") < ntz_literal(hi)))
    return (rows.groupBy(F.to_date("pickup_datetime").alias("trip_date"), F.col("taxi_type"),
                         F.col("payment_type_name").alias("payment_type"))
            .agg(F.count(F.lit(1)).alias("trip_count"), exact_sum("fare_amount").alias("total_fare"),
                 F.count("fare_amount").alias("_fares"))
            .withColumn("avg_fare", F.col("total_fare") / F.col("_fares"))
            .select(*REPORT_COLUMNS))


def backfill_checks(lookup: DataFrame, staged: DataFrame, report: DataFrame) -> DataFrame:
    """The six declared checks of the backfill job, one row each."""
    checks = [Check("payment_lookup", "not_null", "payment_type_id"),
              Check("payment_lookup", "not_null", "payment_type_name"),
              Check("payment_lookup", "unique", "payment_type_id"),
              Check("staging_trips", "not_null", "pickup_datetime"),
              Check("staging_trips", "not_empty"),
              Check("trips_report", "non_negative", "trip_count")]
    return run_checks(lookup.sparkSession,
                      {"payment_lookup": lookup, "staging_trips": staged, "trips_report": report}, checks)


class BackfillTables:
    """Names of the backfill job's tables inside one namespace."""

    def __init__(self, namespace: str):
        self.namespace = namespace
        self.raw = f"{namespace}.raw_trips"
        self.lookup = f"{namespace}.payment_lookup"
        self.staged = f"{namespace}.staging_trips"
        self.report = f"{namespace}.trips_report"


def run_backfill(raw_by_service: Mapping[str, DataFrame], payment_lookup: DataFrame, tables: BackfillTables,
                 start=DEFAULT_START, end=DEFAULT_END, services: Sequence[str] = ("yellow",),
                 location: str | None = None) -> DataFrame:
    """Run one backfill of ``[start, end)`` and return the daily report's rows afterwards."""
    spark = payment_lookup.sparkSession
    ensure_namespace(spark, tables.namespace, location)
    append_table(with_raw_partition(raw_trip_table(select_monthly(raw_by_service, start, end, services))), tables.raw,
                 partition_by=[RAW_PARTITION])
    create_table_as(payment_lookup, tables.lookup)
    lookup = spark.table(tables.lookup)
    staged_new = checkpointed(interval_trips(spark.table(tables.raw), lookup, start, end))
    # The new rows are checked before they replace any others.
    assert_checks_pass(backfill_checks(lookup, staged_new, daily_payment_report(staged_new, start, end)))
    days = days_between(start, end)
    replace_range(staged_new.withColumn("pickup_date", F.to_date("pickup_datetime")), tables.staged,
                  "pickup_datetime", ntz_literal(_as_datetime(start)), ntz_literal(_as_datetime(end)),
                  "pickup_date", days)
    report_new = daily_payment_report(spark.table(tables.staged), start, end)
    lo, hi = whole_days(start, end)
    replace_range(report_new, tables.report, "trip_date", F.lit(lo.date()), F.lit(hi.date()),
                  "trip_date", days)
    return spark.table(tables.report).select(*REPORT_COLUMNS)


# ------------------------------------------------------------- table jobs

def _yellow_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "yellow_trips").withColumn("taxi_type", F.lit("yellow"))


def interval_trips_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interval_trips(_yellow_raw(spark, tables_dir), read_table(spark, tables_dir, "payment_lookup"))


def daily_payment_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_payment_report(interval_trips_query(spark, tables_dir))


def check_staging_not_empty_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_not_empty(interval_trips_query(spark, tables_dir))


def check_positive_fares_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_positive(interval_trips_query(spark, tables_dir), "fare_amount")


def check_non_negative_trip_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_non_negative(daily_payment_report_query(spark, tables_dir), "trip_count")


def backfill_check_suite_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = checkpointed(interval_trips_query(spark, tables_dir))
    return backfill_checks(read_table(spark, tables_dir, "payment_lookup"), staged,
                           daily_payment_report(staged))


def ingest_monthly_trips_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the yellow and green files of February to April 2024 to a fresh raw table; return the rows read."""
    raw = {s: read_table(spark, tables_dir, f"{s}_trips") for s in ("yellow", "green")}
    rows = select_monthly(raw, "2024-02-15", "2024-04-01", services=("yellow", "green"))
    namespace, _ = fresh_namespace(spark, "ingest")
    append_table(with_raw_partition(rows), f"{namespace}.raw_trips", partition_by=[RAW_PARTITION])
    return spark.table(f"{namespace}.raw_trips").select(*rows.columns)


def backfill_trip_interval_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole backfill of March 2024 into fresh tables."""
    tables = BackfillTables(fresh_namespace(spark, "backfill")[0])
    raw = {"yellow": read_table(spark, tables_dir, "yellow_trips")}
    return run_backfill(raw, read_table(spark, tables_dir, "payment_lookup"), tables)
