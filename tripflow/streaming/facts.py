"""Keep the trip fact table up to date from streams of raw trips, in whatever order they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.joins import broadcast_if_small
from tripflow.operators.windows import dedup_keep_first
from tripflow.plans.build import FACT_COLUMNS, FACT_PARTITION, with_fact_partition
from tripflow.plans.staging import stage_green, stage_yellow
from tripflow.plans.warehouse import clean_trips, trip_facts, union_trips
from tripflow.quality.checks import enforce_contract
from tripflow.schemas import CLEAN_TRIP_COLUMNS, TRIP_FACTS
from tripflow.session import checkpointed, fresh_namespace
from tripflow.sinks.writers import append_table, create_table_as, merge_into, staged_table, table_exists
from tripflow.sources.tables import read_table, table_path


def merge_trip_facts(facts: DataFrame, table: str) -> None:
    """Merge facts into the table on trip_id; of several versions of a trip the same one always stays.

    The earliest dropoff wins, then the least remaining columns, as within one batch of cleaned trips.  So
    neither the order of batches nor a repeated batch changes the result, and no late trip is lost.  New trips
    are added to their months; only months where a stored trip gives way to a better version are rewritten.
    """
    spark = facts.sparkSession
    new = with_fact_partition(enforce_contract(facts, TRIP_FACTS))
    if not table_exists(spark, table):
        create_table_as(new, table, partition_by=[FACT_PARTITION])
        return
    with staged_table(new, table, [FACT_PARTITION]) as batch:
        # The key holds the pickup time and the service, so only the batch's months and services are searched.
        months, services = ([row[0] for row in batch.select(c).distinct().collect()] for c in (FACT_PARTITION, "service_type"))
        held = spark.table(table).where(F.col("service_type").isin(services)
                                        & (F.col(FACT_PARTITION).isin(months) | F.col(FACT_PARTITION).isNull()))
        known = broadcast_if_small(checkpointed(
            broadcast_if_small(held.select("trip_id")).join(batch.select("trip_id"), "trip_id").distinct()))
        if not known.isEmpty():
            versions = (batch.join(known, "trip_id", "left_semi").withColumn("_new", F.lit(True))
                        .unionByName(held.join(known, "trip_id", "left_semi").withColumn("_new", F.lit(False))))
            order = ["dropoff_datetime", *(c for c in CLEAN_TRIP_COLUMNS if c not in ("trip_id", "dropoff_datetime")), "_new"]
            better = checkpointed(dedup_keep_first(versions, ["trip_id"], order).where("_new").drop("_new"))
            merge_into(better, table, "trip_id", [FACT_PARTITION], materialised=True)
        # A batch that runs again finds these trips in the table, so none is added twice.
        append_table(batch.join(known, "trip_id", "left_anti"), table)


def stream_trip_facts(spark: SparkSession, sources: dict[str, str], schemas: dict, zones: DataFrame,
                      payment_types: DataFrame, table: str, checkpoint: str, files_per_batch: int = 1000) -> None:
    """Drain the Parquet files now at ``sources`` (by service: green, yellow) into the fact table, then stop.

    A restart resumes after the last batch committed in ``checkpoint``.  One service follows the other, as
    both write the same table.
    """
    for service, path in sources.items():
        def write(batch: DataFrame, _: int, service: str = service) -> None:
            raw = {s: batch if s == service else batch.sparkSession.createDataFrame([], schemas[s]) for s in schemas}
            trips = union_trips(stage_green(raw["green"]), stage_yellow(raw["yellow"]))
            merge_trip_facts(trip_facts(clean_trips(trips, payment_types), zones), table)

        stream = spark.readStream.schema(schemas[service]).option("maxFilesPerTrigger", files_per_batch).parquet(path)
        (stream.writeStream.option("checkpointLocation", f"{checkpoint}/{service}").trigger(availableNow=True)
         .foreachBatch(write).start().awaitTermination())


def stream_trip_facts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table after streaming all green and yellow trips into a new one."""
    namespace, folder = fresh_namespace(spark, "facts")
    services = ("green", "yellow")
    # A glob, so that a table may be one file or a folder of files.
    sources = {s: table_path(tables_dir, f"{s}_trips").replace(".parquet", "*.parquet") for s in services}
    schemas = {s: read_table(spark, tables_dir, f"{s}_trips").schema for s in services}
    stream_trip_facts(spark, sources, schemas, read_table(spark, tables_dir, "taxi_zones"),
                      read_table(spark, tables_dir, "payment_types"), f"{namespace}.fct_trips", f"{folder}/checkpoint")
    return spark.table(f"{namespace}.fct_trips").select(*FACT_COLUMNS)
