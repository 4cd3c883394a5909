"""Corrected re-deliveries of monthly trip files, carried through the stored warehouse.

A re-delivered file replaces all rows of the file of that name: trips may change, move to another month or be
withdrawn.  Pickups lie in other months than their file's now and then, so the rows decide which months change.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.columns import month_start
from tripflow.plans.build import FACT_COLUMNS, FACT_PARTITION, WarehouseTables, with_fact_partition
from tripflow.plans.staging import stage_green, stage_yellow
from tripflow.plans.warehouse import clean_trips, monthly_zone_revenue, trip_facts, union_trips
from tripflow.session import checkpointed
from tripflow.sinks.writers import create_table_as, replace_partitions

PICKUPS = {"green": "lpep_pickup_datetime", "yellow": "tpep_pickup_datetime"}
REVENUE_PARTITION = "revenue_month"
REPORT_KEY = ("pickup_zone", REVENUE_PARTITION, "service_type")


def write_warehouse(raw: Mapping[str, DataFrame], zones: DataFrame, payment_types: DataFrame,
                    raw_tables: Mapping[str, str], tables: WarehouseTables) -> None:
    """Store the raw trips by file, the trip facts by pickup month and the revenue report by month."""
    spark = zones.sparkSession
    for service in PICKUPS:
        create_table_as(raw[service], raw_tables[service], partition_by=["source_file"])
    facts = _facts({s: spark.table(raw_tables[s]) for s in PICKUPS}, zones, payment_types)
    create_table_as(with_fact_partition(facts), tables.facts, partition_by=[FACT_PARTITION])
    create_table_as(monthly_zone_revenue(spark.table(tables.facts)), tables.revenue, partition_by=[REVENUE_PARTITION])


def correct_trip_warehouse(delivery: Mapping[str, DataFrame], files: Mapping[str, list[str]], zones: DataFrame,
                           payment_types: DataFrame, raw_tables: Mapping[str, str], tables: WarehouseTables) -> DataFrame:
    """Replace the delivered ``files`` of ``green`` and ``yellow`` trips and bring facts and report up to date.

    Afterwards facts and report equal a full rebuild from the corrected raw tables, though only months with a
    pickup among the old or new rows of the files are computed again; the others keep their files.  A listed file
    without delivered rows is withdrawn whole.  Returns the rows of the report whose trips or total amount
    changed, with both values.

    The raw tables are replaced last.  So a job that dies half-way can run again: the old rows still tell which
    months they touched.  Applying the delivery again changes nothing.  The tables are laid out as
    ``write_warehouse`` does.
    """
    spark = zones.sparkSession
    held = {s: spark.table(raw_tables[s]) for s in PICKUPS}
    delivery = {s: checkpointed(delivery[s].where(F.col("source_file").isin(files[s])).select(held[s].columns)) for s in PICKUPS}
    replaced = {s: held[s].where(F.col("source_file").isin(files[s])) for s in PICKUPS}
    pickups = [rows[s].select(month_start(PICKUPS[s]).alias("month")) for rows in (replaced, delivery) for s in PICKUPS]
    # Months only: no more than the calendar has between the first and the last pickup.
    months = [row[0] for row in reduce(DataFrame.unionByName, pickups).distinct().collect()]
    report = spark.table(tables.revenue).where(F.col(REVENUE_PARTITION).isin(months))
    before = checkpointed(_measures(report, "before"))
    if months:
        corrected = {s: held[s].where(~F.col("source_file").isin(files[s])).unionByName(delivery[s])
                     .where(month_start(PICKUPS[s]).isin(months)) for s in PICKUPS}
        facts = checkpointed(with_fact_partition(_facts(corrected, zones, payment_types)))
        replace_partitions(facts, tables.facts, months)
        replace_partitions(checkpointed(monthly_zone_revenue(facts)), tables.revenue, months)
        for s in PICKUPS:
            if files[s]:
                replace_partitions(delivery[s], raw_tables[s], files[s])
    after = _measures(spark.table(tables.revenue).where(F.col(REVENUE_PARTITION).isin(months)), "after")
    none = F.lit(0).cast("long")
    return (before.join(after, list(REPORT_KEY), "full")
            .select(*REPORT_KEY, F.coalesce("trips_before", none).alias("trips_before"),
                    F.coalesce("trips_after", none).alias("trips_after"), "amount_before", "amount_after")
            .where(~F.col("trips_before").eqNullSafe(F.col("trips_after")) | ~F.col("amount_before").eqNullSafe(F.col("amount_after"))))


def _facts(raw: Mapping[str, DataFrame], zones: DataFrame, payment_types: DataFrame) -> DataFrame:
    staged = union_trips(stage_green(raw["green"]), stage_yellow(raw["yellow"]))
    return trip_facts(clean_trips(staged, payment_types), zones).select(*FACT_COLUMNS)


def _measures(report: DataFrame, when: str) -> DataFrame:
    return report.select(*REPORT_KEY, F.col("total_monthly_trips").alias(f"trips_{when}"),
                         F.col("revenue_monthly_total_amount").alias(f"amount_{when}"))
