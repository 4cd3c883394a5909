"""Jobs over trip files and tables: external tables, day-partitioned copies, n-file rewrites and raw landing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.columns import ntz_literal
from tripflow.session import fresh_namespace, work_dir
from tripflow.sinks.layouts import land_raw, write_n_files, write_partitioned_by_day
from tripflow.sinks.writers import external_table
from tripflow.sources.tables import read_table, table_path


def vendors_in_range(trips: DataFrame, lo: str = "2024-03-01 00:00:00", hi: str = "2024-03-15 00:00:00",
                     ts: str = "tpep_dropoff_datetime", day_col: str | None = "trip_date") -> DataFrame:
    """Distinct vendors with ``lo <= ts <= hi``, ascending with null first.

    On a table partitioned by the day of ``ts``, the implied day predicate is
    added so that only the days in the range are read.
    """
    lo_t, hi_t = dt.datetime.fromisoformat(lo), dt.datetime.fromisoformat(hi)
    rows = trips.where((F.col(ts) >= ntz_literal(lo_t)) & (F.col(ts) <= ntz_literal(hi_t)))
    if day_col and day_col in trips.columns:
        rows = rows.where(F.col(day_col).between(F.lit(lo_t.date()), F.lit(hi_t.date())))
    return rows.select("VendorID").distinct().orderBy(F.col("VendorID").asc_nulls_first())


def partitioned_trip_table_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy yellow trips into a table partitioned by dropoff day, clustered by vendor."""
    namespace, _ = fresh_namespace(spark, "partitioned")
    table = f"{namespace}.yellow_trips_by_dropoff_day"
    write_partitioned_by_day(read_table(spark, tables_dir, "yellow_trips"), table, "tpep_dropoff_datetime",
                             cluster_by=["VendorID"])
    return spark.table(table)


def vendors_in_range_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendors with a dropoff from 1 to 15 March 2024, read from the day-partitioned copy."""
    return vendors_in_range(partitioned_trip_table_query(spark, tables_dir))


def count_trip_rows_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the yellow trips through an external table over their files (nothing copied)."""
    namespace, _ = fresh_namespace(spark, "external")
    table = external_table(spark, f"{namespace}.yellow_tripdata_external",
                           table_path(tables_dir, "yellow_trips"))
    return table.agg(F.count(F.lit(1)).alias("total_rows"))


def rewrite_as_n_files_query(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    return write_n_files(read_table(spark, tables_dir, "yellow_trips"), work_dir(spark, "nfiles"), n)


def land_raw_trip_files_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the three services' raw rows under service/year/month folders; rows per file month."""
    root = work_dir(spark, "landing")
    for service in ("yellow", "green", "fhv"):
        landed = land_raw(read_table(spark, tables_dir, f"{service}_trips"), root)
    return landed.select("service", F.col("year").cast("int"), F.col("month").cast("int"), "row_count")
