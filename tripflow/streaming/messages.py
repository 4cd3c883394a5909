"""The ride message topic: JSON values with a test value and an event time in epoch milliseconds.

Decoding parses each value once into a VARIANT and inspects the JSON type of
each field, so a quoted number, a fractional test value or a value out of int
range is told apart from a good one without a Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions.columns import INT_MAX, INT_MIN
from tripflow.schemas import EXACT_TIMES, MESSAGE_SCHEMA
from tripflow.sinks.writers import append_jdbc, append_table

_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER_KINDS = _INTEGER_KINDS + ("DOUBLE", "FLOAT")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def decode_fields(value: Column) -> dict[str, Column]:
    """Typed fields of a message value (string or UTF-8 bytes)."""
    v = F.try_parse_json(value.cast("string"))
    parsed = F.coalesce(_kind(v).startswith("OBJECT"), F.lit(False))
    ts_kind = _kind(F.variant_get(v, "$.event_timestamp", "variant"))
    ts_is_number = ts_kind.isin(*_NUMBER_KINDS) | ts_kind.startswith("DECIMAL")
    ts_ms = F.when(parsed & ts_is_number,
                   F.try_variant_get(v, "$.event_timestamp", "decimal(38,18)").try_cast("bigint"))
    td_kind = _kind(F.variant_get(v, "$.test_data", "variant"))
    td_long = F.try_variant_get(v, "$.test_data", "bigint")
    td_ok = td_kind.isin(*_INTEGER_KINDS) & td_long.between(INT_MIN, INT_MAX)
    test_data = F.when(parsed & td_ok, td_long.cast("int"))
    # A present, non-null test value that is not an int-range integer makes the message bad.
    td_bad = td_kind.isNotNull() & (td_kind != "VOID") & ~F.coalesce(td_ok, F.lit(False))
    good = parsed & ts_ms.isNotNull() & ~td_bad
    return {"parsed": parsed, "test_data": test_data, "event_timestamp_ms": ts_ms, "good": good}


def decode_messages(messages: DataFrame) -> DataFrame:
    """One row per message: (msg_offset, parsed, test_data, event_timestamp_ms); null where unusable."""
    f = decode_fields(F.col("value"))
    return messages.select("msg_offset", f["parsed"].alias("parsed"), f["test_data"].alias("test_data"),
                           f["event_timestamp_ms"].alias("event_timestamp_ms"))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Messages with their decoded event row and a good/bad flag; null values are dropped."""
    f = decode_fields(F.col("value"))
    return (messages.where(F.col("value").isNotNull())
            .select("*", f["test_data"].alias("test_data"),
                    F.timestamp_millis(f["event_timestamp_ms"]).alias("event_timestamp"),
                    f["good"].alias("_good")))


def good_events(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("_good")).select("test_data", "event_timestamp")


def bad_messages(classified: DataFrame) -> DataFrame:
    return classified.where(~F.col("_good")).drop("_good", "test_data", "event_timestamp")


class BadMessage(ValueError):
    """Raised in strict mode when a micro-batch holds a message that cannot be decoded."""


def events_batch_writer(sink: Callable[[DataFrame], None], quarantine: Callable[[DataFrame], None] | None = None,
                        strict: bool = False) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: good events go to ``sink``, bad messages to ``quarantine``.

    In strict mode the first batch holding a bad message stops the query
    before anything of that batch is written.  The write is an append, so a
    batch replayed after an unclean stop may be written twice (at-least-once).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds up to three actions; keep it so the source is read once.
        classified = batch.persist()
        try:
            if strict and bad_messages(classified).limit(1).count() > 0:
                raise BadMessage(f"batch {batch_id} holds a message that cannot be decoded")
            sink(good_events(classified))
            if quarantine is not None:
                quarantine(bad_messages(classified))
        finally:
            classified.unpersist()
    return write


def table_sink(table: str) -> Callable[[DataFrame], None]:
    return lambda df: append_table(df, table)


def jdbc_sink(url: str, table: str, properties: dict[str, str] | None = None) -> Callable[[DataFrame], None]:
    return lambda df: append_jdbc(df, url, table, properties)


def read_message_stream(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                        options: dict[str, str] | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the topic.

    ``fmt="kafka"`` with ``kafka.bootstrap.servers``, ``subscribe`` and
    ``startingOffsets`` options reads a broker (the connector must be on the
    classpath); a file format reads message files as they arrive in ``path``.
    """
    reader = spark.readStream.format(fmt)
    if fmt != "kafka":
        reader = reader.schema(MESSAGE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.load(path) if path else reader.load()
    if fmt == "kafka":
        # Broker records carry their own column names; map them to the topic's.
        df = df.select(F.col("offset").alias("msg_offset"), F.col("partition").alias("msg_partition"),
                       F.col("timestamp").alias("publish_time"), F.col("key").cast("string").alias("msg_key"),
                       F.col("value").cast("string").alias("value"))
    return df


def stream_events(messages: DataFrame, sink: Callable[[DataFrame], None], checkpoint: str,
                  quarantine: Callable[[DataFrame], None] | None = None, strict: bool = False,
                  every: str | None = "10 seconds", available_now: bool = False,
                  watermark: str = "5 seconds") -> StreamingQuery:
    """Decode the topic and append good events to a sink in micro-batches.

    Offsets and commits live in ``checkpoint``, so a restarted query resumes
    after the last committed batch.  The event-time watermark trails by
    ``watermark``; the query keeps no state, so late events are still written.
    """
    classified = classify_messages(messages).withWatermark("event_timestamp", watermark)
    writer = (classified.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(events_batch_writer(sink, quarantine, strict)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    return writer.start()


def to_messages(df: DataFrame) -> DataFrame:
    """Rows as keyless UTF-8 JSON messages: (key binary null, value string).

    Null columns are left out of the object; numbers stay numbers and
    timestamps become text that parses back to the same wall-clock value.
    """
    return df.select(F.lit(None).cast("binary").alias("key"),
                     F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), EXACT_TIMES).alias("value"))


def publish_json(df: DataFrame, topic: str | None = None, servers: str | None = None,
                 path: str | None = None, checkpoint: str | None = None) -> StreamingQuery | None:
    """Write messages to a broker topic, or as text lines to ``path`` when no broker is given.

    A streaming ``df`` is published continuously (a checkpoint folder is then
    required) and the running query is returned.
    """
    messages = to_messages(df)
    if df.isStreaming:
        if not checkpoint:
            raise ValueError("publishing a stream needs a checkpoint folder")
        if servers:
            return (messages.writeStream.option("checkpointLocation", checkpoint).format("kafka")
                    .option("kafka.bootstrap.servers", servers).option("topic", topic).start())
        return (messages.select("value").writeStream.option("checkpointLocation", checkpoint)
                .format("text").option("path", path).start())
    if servers:
        (messages.write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
    else:
        messages.select("value").write.mode("append").text(path)
    return None
