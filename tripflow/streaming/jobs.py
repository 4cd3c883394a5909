"""Message-topic jobs over a folder of tables: decode, stream into a table, publish rows as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.columns import to_epoch_millis
from tripflow.session import fresh_namespace, work_dir
from tripflow.sources.topic_files import read_topic
from tripflow.sources.tables import read_table, table_path
from tripflow.streaming.event_time import EventTables, drain, minute_counter, minute_counts
from tripflow.streaming.messages import (bad_messages, classify_messages, decode_fields, decode_messages, publish_json,
                                         read_message_stream, stream_events,
                                         table_sink, to_messages)


def decode_ride_messages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_messages(read_table(spark, tables_dir, "ride_messages"))


def quarantined_ride_messages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages the event stream routes to quarantine: undecodable, or with an unusable field."""
    return bad_messages(classify_messages(read_table(spark, tables_dir, "ride_messages")))


def fresh_sink_tables(spark: SparkSession, label: str) -> tuple[str, str, str]:
    """A new namespace with an events table and a quarantine table, and a checkpoint folder."""
    namespace, folder = fresh_namespace(spark, label)
    return f"{namespace}.processed_events", f"{namespace}.quarantined_messages", f"{folder}/checkpoint"


def run_events_stream(spark: SparkSession, source: str, events_table: str, quarantine_table: str,
                      checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Drain the message files now present in ``source`` into the tables, then stop."""
    stream = read_message_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    query = stream_events(stream, table_sink(events_table), checkpoint, quarantine=table_sink(quarantine_table),
                          available_now=True)
    query.awaitTermination()


def stream_events_to_table_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the message table into a keyless events table; return the table once the input is drained."""
    events, quarantine, checkpoint = fresh_sink_tables(spark, "events")
    # A glob, so the message data set may be one file or a folder of files.
    source = table_path(tables_dir, "ride_messages").replace("ride_messages.parquet", "ride_messages*.parquet")
    run_events_stream(spark, source, events, quarantine, checkpoint)
    return spark.table(events)


def publish_trips_as_json_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the for-hire trips as JSON messages to a text sink; return the messages."""
    fhv = read_table(spark, tables_dir, "fhv_trips")
    publish_json(fhv, path=work_dir(spark, "topic"))
    return to_messages(fhv)


def publish_ride_events_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the stored ride events as JSON messages with epoch milliseconds; return the messages read back."""
    events, topic = stream_events_to_table_query(spark, tables_dir), work_dir(spark, "topic")
    publish_json(events.select("test_data", to_epoch_millis("event_timestamp").alias("event_timestamp")), path=topic)
    fields = decode_fields(F.col("value"))
    return spark.read.text(topic).select(F.lit(None).cast("binary").alias("key"), "value",
                                         *[fields[name].alias(name) for name in ("test_data", "event_timestamp_ms")])


def stream_events_watermarked_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per minute of the busy topic, without those that come too late for their minute."""
    namespace, folder = fresh_namespace(spark, "minutes")
    tables = EventTables(namespace)
    drain(read_topic(spark, table_path(tables_dir, "busy_messages"), "earliest"), minute_counter(tables), f"{folder}/checkpoint")
    return minute_counts(spark, tables)
