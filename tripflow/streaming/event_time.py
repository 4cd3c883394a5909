"""Streams of events that keep state in tables: counts per minute behind a watermark, and events stored once.

Every batch reads the state that earlier batches left and writes its own rows as one replaceable batch, so
neither a restart nor the way messages fall into batches changes a result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.windows import running_over_ranges
from tripflow.session import checkpointed
from tripflow.sinks.writers import BATCH, table_exists, write_batch
from tripflow.streaming.messages import bad_messages, classify_messages

BatchWriter = Callable[[DataFrame, int], None]


class EventTables:
    """Names of the tables that one stream of events writes."""

    def __init__(self, namespace: str):
        self.counts = f"{namespace}.minute_counts"
        self.late = f"{namespace}.late_events"
        self.marks = f"{namespace}.watermarks"
        self.events = f"{namespace}.events"
        self.quarantine = f"{namespace}.quarantined_messages"


def _earlier(spark: SparkSession, table: str, batch_id: int) -> DataFrame | None:
    """The rows that batches before ``batch_id`` wrote; None if there is no table yet."""
    return spark.table(table).where(F.col(BATCH) < batch_id) if table_exists(spark, table) else None


def minute_counter(tables: EventTables, delay: str = "5 seconds") -> BatchWriter:
    """A ``foreachBatch`` function that counts good events by minute and writes late ones to a table of their own.

    A topic partition's watermark is the latest event time at lower offsets, less ``delay``.  An event is late
    if its minute ended at or before that watermark.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        good = classify_messages(batch).where("_good").select("msg_partition", "msg_offset", "test_data", "event_timestamp")
        seen = running_over_ranges(good, ["msg_partition"], ["msg_offset"], "event_timestamp", how="max", before=True, out="latest")
        marks = spark.createDataFrame([], "msg_partition int, mark timestamp")
        if (held := _earlier(spark, tables.marks, batch_id)) is not None:
            # Each batch writes the marks of all topic partitions, so the last batch has them all.
            last = held.agg(F.max(BATCH)).first()[0]
            marks = held.where(F.col(BATCH) == F.lit(last)).select("msg_partition", "mark")
        minute = F.date_trunc("minute", "event_timestamp")
        late = minute + F.expr("INTERVAL 1 MINUTE") <= F.greatest("latest", "mark") - F.expr(f"INTERVAL {delay}")
        judged = checkpointed(seen.join(marks, "msg_partition", "left").withColumn("late", F.coalesce(late, F.lit(False))))
        write_batch(judged.where("late").select(good.columns), tables.late, batch_id)
        write_batch(judged.where("not late").groupBy(minute.alias("event_minute")).agg(F.count("*").alias("event_count")),
                    tables.counts, batch_id)
        newest = judged.select("msg_partition", F.col("event_timestamp").alias("mark")).unionByName(marks)
        # Last, so that marks always belong to a batch whose other rows are written.
        write_batch(newest.groupBy("msg_partition").agg(F.max("mark").alias("mark")), tables.marks, batch_id)
    return write


def minute_counts(spark: SparkSession, tables: EventTables) -> DataFrame:
    """Events that weren't late, by minute: ``event_minute, event_count``."""
    return spark.table(tables.counts).groupBy("event_minute").agg(F.sum("event_count").alias("event_count"))


def event_store(tables: EventTables) -> BatchWriter:
    """A ``foreachBatch`` function that stores each event once and routes bad messages to quarantine.

    Messages of a topic partition with the same value are deliveries of one event, however far apart.  They
    have the same event time, so only the stored days that occur in a batch are searched for them.  Batches
    must follow the offsets, so that the first delivery is the one that stays.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, kept = batch.sparkSession, F.struct("msg_offset", "test_data", "event_timestamp")
        classified = checkpointed(classify_messages(batch))
        digest = F.unhex(F.sha2(F.col("value").cast("binary"), 256))
        new = (classified.where("_good").groupBy("msg_partition", digest.alias("digest")).agg(F.min(kept).alias("first"))
               .select("msg_partition", "digest", F.col("first.msg_offset").alias("first_offset"), "first.test_data",
                       "first.event_timestamp", F.to_date("first.event_timestamp").alias("event_day")))
        if (stored := _earlier(spark, tables.events, batch_id)) is not None:
            new = checkpointed(new)
            days = [row[0] for row in new.select("event_day").distinct().collect()]  # no more than there are days
            new = new.join(stored.where(F.col("event_day").isin(days)), ["event_day", "msg_partition", "digest"], "left_anti")
        write_batch(checkpointed(new), tables.events, batch_id, ["event_day"])
        write_batch(bad_messages(classified), tables.quarantine, batch_id)
    return write


def stored_events(spark: SparkSession, tables: EventTables) -> DataFrame:
    return spark.table(tables.events).select("msg_partition", "first_offset", "test_data", "event_timestamp")


def drain(messages: DataFrame, write: BatchWriter, checkpoint: str) -> None:
    """Run batches until every message now in the topic is committed, then stop."""
    query = (messages.writeStream.option("checkpointLocation", checkpoint).trigger(processingTime="0 seconds")
             .foreachBatch(write).start())
    try:
        query.processAllAvailable()
    finally:
        query.stop()
