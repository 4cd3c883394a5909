"""The whole warehouse build and the incremental fact loads.

``build_trip_warehouse`` stages, unions, keys, deduplicates and enriches the
trips, checks the fact's contract, writes the star schema (the fact
partitioned by pickup month), runs the declared data tests and returns the
monthly zone revenue report read back from its table.  Every table is
replaced whole, so a rerun on unchanged input changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.columns import month_start
from tripflow.operators.joins import newer_than
from tripflow.plans.staging import stage_fhv, stage_green, stage_yellow
from tripflow.plans.warehouse import (clean_trips, monthly_zone_revenue, trip_facts, union_trips,
                                      vendor_dimension, zone_dimension)
from tripflow.quality.checks import enforce_contract
from tripflow.quality.warehouse import run_warehouse_tests
from tripflow.schemas import TRIP_FACTS
from tripflow.session import checkpointed, fresh_namespace
from tripflow.sinks.writers import create_table_as, ensure_namespace, merge_into, table_exists
from tripflow.sources.monthly import month_range
from tripflow.sources.tables import read_table

FACT_PARTITION = "pickup_month"
FACT_COLUMNS = [f.name for f in TRIP_FACTS.fields]


class WarehouseTables:
    """Names of the warehouse tables inside one namespace."""

    def __init__(self, namespace: str):
        self.namespace = namespace
        self.facts = f"{namespace}.fct_trips"
        self.zones = f"{namespace}.dim_zones"
        self.vendors = f"{namespace}.dim_vendors"
        self.fhv = f"{namespace}.stg_fhv_tripdata"
        self.revenue = f"{namespace}.fct_monthly_zone_revenue"
        self.tests = f"{namespace}.data_test_results"


def with_fact_partition(facts: DataFrame) -> DataFrame:
    return facts.withColumn(FACT_PARTITION, month_start("pickup_datetime"))


def build_trip_warehouse(raw: Mapping[str, DataFrame], zones: DataFrame, payment_types: DataFrame,
                         tables: WarehouseTables, location: str | None = None) -> DataFrame:
    """Build the star schema from raw ``green``, ``yellow`` and ``fhv`` trips; return the revenue report."""
    spark = zones.sparkSession
    ensure_namespace(spark, tables.namespace, location)
    staged_green, staged_yellow = stage_green(raw["green"]), stage_yellow(raw["yellow"])
    clean = clean_trips(union_trips(staged_green, staged_yellow), payment_types)
    facts = enforce_contract(trip_facts(clean, zones), TRIP_FACTS)
    create_table_as(with_fact_partition(facts), tables.facts, partition_by=[FACT_PARTITION])
    written = spark.table(tables.facts).select(*FACT_COLUMNS)
    create_table_as(zone_dimension(zones), tables.zones)
    create_table_as(vendor_dimension(written), tables.vendors)
    create_table_as(stage_fhv(raw["fhv"]), tables.fhv)
    create_table_as(monthly_zone_revenue(written), tables.revenue)
    models = {
        "stg_green_tripdata": staged_green,
        "stg_yellow_tripdata": staged_yellow,
        # The fact holds every cleaned trip once with the same columns, so the
        # cleaned-trip tests read it instead of recomputing the deduplication.
        "int_trips": written,
        "fct_trips": written,
        "dim_zones": spark.table(tables.zones),
        "dim_vendors": spark.table(tables.vendors),
        "fct_monthly_zone_revenue": spark.table(tables.revenue),
        "payment_type_lookup": payment_types,
    }
    create_table_as(run_warehouse_tests(spark, models), tables.tests)
    return spark.table(tables.revenue)


# ------------------------------------------------------------ incremental loads

def contract_subset(df: DataFrame) -> None:
    """The declared 27 columns must be present with their types; additional new columns are allowed."""
    enforce_contract(df.select(*[c for c in df.columns if c.lower() in {n.lower() for n in FACT_COLUMNS}]),
                     TRIP_FACTS)


def high_water_mark(spark: SparkSession, table: str):
    """Latest pickup in the fact table (one mark for every service); None when empty or missing.

    The latest pickup lies in the latest pickup month, so only that partition's
    pickup column is scanned, not the whole table.
    """
    if not table_exists(spark, table):
        return None
    facts = spark.table(table)
    # The latest month comes from the partition listing alone; no file is opened.
    previous = spark.conf.get("spark.sql.optimizer.metadataOnly")
    spark.conf.set("spark.sql.optimizer.metadataOnly", "true")
    try:
        top = facts.agg(F.max(FACT_PARTITION)).first()[0]
    finally:
        spark.conf.set("spark.sql.optimizer.metadataOnly", previous)
    if top is None:
        return None
    latest = facts.where(F.col(FACT_PARTITION) == F.lit(top)).agg(F.max("pickup_datetime")).first()[0]
    # The newest month may exist without rows; then the others decide.
    return latest or facts.agg(F.max("pickup_datetime")).first()[0]


def load_facts_incremental(new_facts: DataFrame, table: str, mark=None, mark_known: bool = False):
    """Add the trips newer than the table's latest pickup, merged on trip_id; return the new mark.

    Trips at or before the mark are never added, even when missing (late
    trips stay out).  An empty or missing table loads everything.  Only the
    pickup months present in the new trips are rewritten.  A caller that
    knows the mark (such as a loop over months) passes it with ``mark_known``.
    """
    contract_subset(new_facts)
    spark = new_facts.sparkSession
    if mark_known:
        delta = new_facts if mark is None else new_facts.where(F.col("pickup_datetime") > F.lit(mark))
    else:
        delta = newer_than(new_facts, _latest_month(spark, table), "pickup_datetime")
    delta = checkpointed(with_fact_partition(delta))
    latest = delta.agg(F.max("pickup_datetime")).first()[0]
    merge_into(delta, table, "trip_id", [FACT_PARTITION], materialised=True)
    if latest is None:
        return mark if mark_known else high_water_mark(spark, table)
    return latest  # every added trip is later than the old mark


def _latest_month(spark: SparkSession, table: str) -> DataFrame | None:
    """The facts of the latest pickup month that has any; None when the table is missing."""
    if not table_exists(spark, table):
        return None
    facts = spark.table(table)
    return facts.where(F.col(FACT_PARTITION) == facts.agg(F.max(FACT_PARTITION)).scalar())


def facts_of_files(raw: Mapping[str, DataFrame], zones: DataFrame, payment_types: DataFrame,
                   file_months: Sequence[tuple[int, int]]) -> DataFrame:
    """trip_facts over the green and yellow rows delivered in the given monthly files."""
    batch = {}
    for service in ("green", "yellow"):
        names = [f"{service}_tripdata_{y:04d}-{m:02d}.parquet" for y, m in file_months]
        batch[service] = raw[service].where(F.col("source_file").isin(names))
    clean = clean_trips(union_trips(stage_green(batch["green"]), stage_yellow(batch["yellow"])), payment_types)
    return trip_facts(clean, zones)


def backfill_facts_by_month(raw: Mapping[str, DataFrame], zones: DataFrame, payment_types: DataFrame,
                            table: str, first: str = "2023-01", last: str = "2024-12") -> DataFrame:
    """Load the fact table file month by file month, in order, with the incremental rule.

    Each month's batch is staged, keyed, deduplicated and enriched on its own
    and merged before the next one is read.  Each load's scan is filtered to
    that month's files.
    """
    spark = zones.sparkSession
    months = month_range(first, last)
    mark = high_water_mark(spark, table)
    for y, m in months:
        if mark is not None and not _has_pickup_after(raw, [(y, m)], mark):
            continue  # nothing in this batch can pass the mark
        batch = facts_of_files(raw, zones, payment_types, [(y, m)])
        # Each load returns the raised mark, so the table is not re-read for it.
        mark = load_facts_incremental(batch, table, mark, mark_known=True)
    return spark.table(table).select(*FACT_COLUMNS)


def facts_by_file_month(raw: Mapping[str, DataFrame], zones: DataFrame, payment_types: DataFrame,
                        months: list[tuple[int, int]]) -> DataFrame:
    """trip_facts of each monthly file batch on its own, with the batch's 'YYYY-MM' in ``_batch``."""
    batch = {}
    for service in ("green", "yellow"):
        names = [f"{service}_tripdata_{y:04d}-{m:02d}.parquet" for y, m in months]
        batch[service] = (raw[service].where(F.col("source_file").isin(names))
                          .withColumn("_batch", F.regexp_extract("source_file", r"_tripdata_(\d{4}-\d{2})", 1)))
    carry = ("_batch",)
    unioned = union_trips(stage_green(batch["green"], carry), stage_yellow(batch["yellow"], carry), carry)
    return trip_facts(clean_trips(unioned, payment_types, carry), zones, carry)


def replay_monthly_loads(raw: Mapping[str, DataFrame], zones: DataFrame, payment_types: DataFrame,
                         first: str = "2023-01", last: str = "2024-12") -> DataFrame:
    """The table that month-by-month incremental loads would leave, computed in one pass.

    A month's trip survives when its pickup is later than every pickup of the
    earlier months' batches (the first month loads whole), because each load
    raises the mark to the latest pickup it has seen.  Batches are deduplicated
    on their own (the batch month joins the key), the per-month latest pickups
    form a running maximum over one row per month, and that small table is
    joined back by broadcast.  Use it to backfill history in one job; use
    ``load_facts_incremental`` for each new month.
    """
    facts = facts_by_file_month(raw, zones, payment_types, month_range(first, last))
    latest = facts.groupBy("_batch").agg(F.max("pickup_datetime").alias("_latest"))
    before = Window.orderBy("_batch").rowsBetween(Window.unboundedPreceding, -1)
    marks = latest.select("_batch", F.max("_latest").over(before).alias("_mark"))
    kept = facts.join(F.broadcast(marks), "_batch").where(
        F.col("_mark").isNull() | (F.col("pickup_datetime") > F.col("_mark")))
    return kept.select(*FACT_COLUMNS)


def _has_pickup_after(raw: Mapping[str, DataFrame], file_months, mark) -> bool:
    """Whether any raw green or yellow row of the files has a pickup later than ``mark`` (one small job)."""
    probes = []
    for service, col in (("green", "lpep_pickup_datetime"), ("yellow", "tpep_pickup_datetime")):
        names = [f"{service}_tripdata_{y:04d}-{m:02d}.parquet" for y, m in file_months]
        probes.append(raw[service].where(F.col("source_file").isin(names) & (F.col(col) > F.lit(mark)))
                      .select(F.lit(1).alias("hit")).limit(1))
    return probes[0].unionByName(probes[1]).limit(1).count() > 0


# ------------------------------------------------------------- table jobs

def _raw(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {s: read_table(spark, tables_dir, f"{s}_trips") for s in ("green", "yellow", "fhv")}


def build_trip_warehouse_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    namespace, folder = fresh_namespace(spark, "warehouse")
    return build_trip_warehouse(_raw(spark, tables_dir), read_table(spark, tables_dir, "taxi_zones"),
                                read_table(spark, tables_dir, "payment_types"), WarehouseTables(namespace), folder)


def warehouse_test_suite_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the warehouse into fresh tables and report its 33 data tests."""
    namespace, folder = fresh_namespace(spark, "warehouse")
    tables = WarehouseTables(namespace)
    build_trip_warehouse(_raw(spark, tables_dir), read_table(spark, tables_dir, "taxi_zones"),
                         read_table(spark, tables_dir, "payment_types"), tables, folder)
    return spark.table(tables.tests)


def incremental_fact_backfill_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    namespace, _ = fresh_namespace(spark, "incremental")
    return backfill_facts_by_month(_raw(spark, tables_dir), read_table(spark, tables_dir, "taxi_zones"),
                                   read_table(spark, tables_dir, "payment_types"), f"{namespace}.fct_trips")
