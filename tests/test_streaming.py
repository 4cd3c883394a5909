"""Message decoding, the event stream against its batch result, restarts and JSON publishing."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tripflow.sinks.writers import ensure_namespace
from tripflow.streaming import messages as M

# Made-up topic messages covering good, late, quoted, fractional, oversized and broken values.
MESSAGES = [
    (0, '{"test_data": 5, "event_timestamp": 1700000000123.789}'),
    (1, '{"test_data": 6, "event_timestamp": 1700000000000}'),
    (2, '{"test_data": 7, "event_timestamp": "1700000000000"}'),
    (3, '{"test_data": 1.5, "event_timestamp": 1700000000000}'),
    (4, '{"test_data": 99999999999, "event_timestamp": 1700000000000}'),
    (5, '{"test_data": null, "event_timestamp": 1700000000000, "note": "x"}'),
    (6, '{"test_data": 8, "event_t'),
    (7, None),
    (8, '[1, 2]'),
    (9, '{"event_timestamp": 1600000000000.5}'),
    (10, '{"test_data": 9}'),
]


def messages_df(spark, rows=MESSAGES):
    return (spark.createDataFrame(rows, "msg_offset bigint, value string")
            .withColumn("msg_partition", F.lit(0))
            .withColumn("publish_time", F.lit(dt.datetime(2024, 1, 1)).cast("timestamp"))
            .withColumn("msg_key", F.lit(None).cast("string"))
            .select("msg_offset", "msg_partition", "publish_time", "msg_key", "value"))


def test_decode_fields(spark):
    got = {r["msg_offset"]: (r["parsed"], r["test_data"], r["event_timestamp_ms"])
           for r in M.decode_messages(messages_df(spark)).collect()}
    assert got[0] == (True, 5, 1700000000123)
    assert got[2] == (True, 7, None)
    assert got[3] == (True, None, 1700000000000)
    assert got[4] == (True, None, 1700000000000)
    assert got[6] == (False, None, None)
    assert got[7] == (False, None, None)
    assert got[8] == (False, None, None)
    assert got[9] == (True, None, 1600000000000)


def test_good_and_bad_split(spark):
    classified = M.classify_messages(messages_df(spark))
    good = sorted(r["test_data"] if r["test_data"] is not None else -1 for r in M.good_events(classified).collect())
    assert good == [-1, -1, 5, 6]
    bad = sorted(r["msg_offset"] for r in M.bad_messages(classified).collect())
    assert bad == [2, 3, 4, 6, 8, 10]


def _tables(spark, scratch):
    ns = f"s_{uuid.uuid4().hex[:8]}"
    ensure_namespace(spark, ns, os.path.join(scratch, ns))
    return f"{ns}.events", f"{ns}.quarantine"


def _run(spark, source, events, quarantine, checkpoint, strict=False, per_trigger=None):
    stream = M.read_message_stream(spark, source, max_files_per_trigger=per_trigger)
    q = M.stream_events(stream, M.table_sink(events), checkpoint, quarantine=M.table_sink(quarantine),
                        strict=strict, available_now=True)
    q.awaitTermination()


def test_stream_equals_batch_and_restart_adds_nothing(spark, scratch_dir):
    source = os.path.join(scratch_dir, "topic")
    df = messages_df(spark)
    df.where("msg_offset < 5").repartition(2).write.parquet(os.path.join(source, "wave=0"))
    events, quarantine = _tables(spark, scratch_dir)
    checkpoint = os.path.join(scratch_dir, "cp")
    glob = os.path.join(source, "wave=*", "*.parquet")
    _run(spark, glob, events, quarantine, checkpoint, per_trigger=1)
    df.where("msg_offset >= 5").write.parquet(os.path.join(source, "wave=1"))
    _run(spark, glob, events, quarantine, checkpoint, per_trigger=1)
    _run(spark, glob, events, quarantine, checkpoint, per_trigger=1)
    batch = sorted(map(tuple, M.good_events(M.classify_messages(df)).collect()), key=str)
    streamed = sorted(map(tuple, spark.table(events).collect()), key=str)
    assert streamed == batch
    assert spark.table(quarantine).count() == 6


def test_strict_mode_stops_on_bad_message(spark, scratch_dir):
    source = os.path.join(scratch_dir, "topic")
    messages_df(spark).write.parquet(source)
    events, quarantine = _tables(spark, scratch_dir)
    with pytest.raises(Exception):
        _run(spark, source, events, quarantine, os.path.join(scratch_dir, "cp"), strict=True)


def test_published_messages_decode_back_to_rows(spark, scratch_dir):
    rows = spark.createDataFrame(
        [("B00001 ", dt.datetime(2024, 1, 1, 10, 0, 1), None, 7, "1"), ("b00002", None, 5.25, None, None),
         ("B00001 ", dt.datetime(2024, 1, 1, 10, 0, 1), None, 7, "1")],
        "base string, pickup timestamp_ntz, amount double, zone int, flag string")
    messages = M.to_messages(rows)
    assert messages.schema.simpleString() == "struct<key:binary,value:string>"
    back = messages.select(F.from_json("value", rows.schema).alias("r")).select("r.*")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)
    path = os.path.join(scratch_dir, "topic")
    M.publish_json(rows, path=path)
    assert spark.read.text(path).count() == 3


def test_publishing_a_stream(spark, scratch_dir):
    source = os.path.join(scratch_dir, "rows")
    rows = spark.createDataFrame([("B1", 1), ("B2", None)], "base string, zone int")
    rows.write.parquet(source)
    stream = spark.readStream.schema(rows.schema).parquet(source)
    out = os.path.join(scratch_dir, "topic")
    query = M.publish_json(stream, path=out, checkpoint=os.path.join(scratch_dir, "cp"))
    query.processAllAvailable()
    query.stop()
    assert sorted(r[0] for r in spark.read.text(out).collect()) == ['{"base":"B1","zone":1}', '{"base":"B2"}']


def test_streamed_trip_facts_do_not_depend_on_batches(spark, scratch_dir):
    from tripflow.plans.warehouse import facts_from_tables
    from tripflow.streaming.facts import stream_trip_facts
    folder, sources, schemas = tables(), {}, {}
    for service in ("green", "yellow"):
        trips = spark.read.parquet(f"{folder}/{service}_trips.parquet")
        sources[service], schemas[service] = f"{scratch_dir}/{service}", trips.schema
        trips.repartition(3).write.parquet(sources[service])
    lookups = [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("taxi_zones", "payment_types")]
    namespace = f"facts_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {namespace} LOCATION '{scratch_dir}/db'")
    stream_trip_facts(spark, sources, schemas, *lookups, f"{namespace}.facts", f"{scratch_dir}/log", files_per_batch=2)
    want = facts_from_tables(spark, folder)
    got = spark.table(f"{namespace}.facts").select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_new_trips_leave_the_stored_files_of_their_months(spark, scratch_dir):
    from tripflow.plans.warehouse import facts_from_tables
    from tripflow.streaming.facts import merge_trip_facts
    facts, namespace = facts_from_tables(spark, tables()), f"facts_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {namespace} LOCATION '{scratch_dir}/db'")
    merge_trip_facts(facts.where("service_type = 'Green'"), f"{namespace}.facts")
    stored = set(spark.table(f"{namespace}.facts").inputFiles())
    for _ in range(2):  # the second time changes nothing
        merge_trip_facts(facts.where("service_type = 'Yellow'"), f"{namespace}.facts")
        assert stored < set(spark.table(f"{namespace}.facts").inputFiles())
        assert spark.table(f"{namespace}.facts").count() == facts.count()
