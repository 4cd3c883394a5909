"""Event streams by offset equal plain loops over the messages, however they are batched or interrupted."""

import collections
import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from tripflow.operators.windows import running_over_ranges
from tripflow.schemas import MESSAGE_SCHEMA
from tripflow.session import fresh_namespace
from tripflow.sources.topic_files import read_topic
from tripflow.streaming.event_time import EventTables, drain, event_store, minute_counter, minute_counts, stored_events

START = 1_730_736_000_000


def invented_messages(count: int, seed: int = 1) -> list[tuple]:
    """Made-up messages of three topic partitions, some late, repeated or broken."""
    rnd, rows = random.Random(seed), []
    for i in range(count):
        event = START + i * 900 - rnd.choice([0, 0, 0, rnd.randint(0, 200_000)])
        value = rnd.choice([None, "{broken", *[json.dumps({"test_data": rnd.randint(1, 9), "event_timestamp": event})] * 20])
        if rows and rnd.random() < 0.1:
            value = rnd.choice(rows)[4]
        rows.append((3 * i + 7, rnd.choice([0, 0, 0, 1, 5]), dt.datetime(2024, 11, 4), None, value))
    return rows


def good(rows):
    """Offset, partition, value, test value and event time in milliseconds of usable messages, by offset."""
    return [(offset, part, value, *json.loads(value).values()) for offset, part, _, _, value in sorted(rows, key=lambda r: r[0])
            if value and value != "{broken"]


def counted(rows):
    counts, late, latest = collections.Counter(), 0, {}
    for _, part, _, _, event in good(rows):
        minute = event // 60_000
        if part in latest and (minute + 1) * 60_000 <= latest[part] - 5000:
            late += 1
        else:
            counts[minute * 60] += 1
        latest[part] = max(event, latest.get(part, 0))
    return dict(counts), late


@pytest.fixture()
def topic(spark, scratch_dir):
    """Write messages to a folder, unsorted and in several files; later ones arrive in a second call."""
    def write(rows, name):
        random.Random(2).shuffle(rows := list(rows))
        spark.createDataFrame(rows, MESSAGE_SCHEMA).repartition(3).write.parquet(f"{scratch_dir}/topic/{name}")
        return f"{scratch_dir}/topic"
    return write


def results(spark, tables):
    return ({int(r.event_minute.replace(tzinfo=dt.timezone.utc).timestamp()): r.event_count
             for r in minute_counts(spark, tables).withColumn("event_minute", F.col("event_minute").cast("timestamp_ntz")).collect()},
            spark.table(tables.late).count())


@pytest.mark.parametrize("most", [None, 500])
def test_counts_behind_a_watermark_with_a_restart(spark, topic, most):
    rows = invented_messages(900)
    namespace, folder = fresh_namespace(spark, "counts")
    tables = EventTables(namespace)
    for wave, part in enumerate((rows[:500], rows[500:])):
        source = topic(part, f"wave{wave}")
        drain(read_topic(spark, source, "earliest", most), minute_counter(tables), f"{folder}/checkpoint")
    assert results(spark, tables) == counted(rows)
    assert counted(rows)[1] > 10


def test_events_are_stored_once_though_the_job_dies(spark, topic):
    rows = invented_messages(600, 3)
    namespace, folder = fresh_namespace(spark, "store")
    tables, source, died = EventTables(namespace), topic(rows, "all"), []

    def dies_once(batch, batch_id):
        event_store(tables)(batch, batch_id)
        if batch_id == 1 and not died:
            died.append(batch_id)
            raise RuntimeError("stopped before the commit")

    for _ in range(2):
        try:
            drain(read_topic(spark, source, "earliest", 600), dies_once, f"{folder}/checkpoint")
        except Exception as error:
            assert "stopped before the commit" in str(error)
    expected = {}
    for offset, part, value, test, event in good(rows):
        expected.setdefault((part, value), (part, offset, test, event))
    got = stored_events(spark, tables).withColumn("event_timestamp", F.unix_millis("event_timestamp")).collect()
    assert died and sorted(map(tuple, got)) == sorted(expected.values())
    assert spark.table(tables.quarantine).count() == sum(row[4] == "{broken" for row in rows)


def test_a_new_query_may_start_at_the_latest_offset(spark, topic):
    rows = invented_messages(200, 4)
    namespace, folder = fresh_namespace(spark, "latest")
    tables = EventTables(namespace)
    for wave, part in enumerate((rows[:100], rows[100:])):
        source = topic(part, f"wave{wave}")
        drain(read_topic(spark, source), event_store(tables), f"{folder}/checkpoint")
    assert {row.first_offset for row in stored_events(spark, tables).collect()} <= {row[0] for row in rows[100:]}
    assert stored_events(spark, tables).count() == len({(m[1], m[2]) for m in good(rows[100:])})


@pytest.mark.parametrize("how, before", [("sum", False), ("sum", True), ("max", True)])
def test_one_large_group_is_run_by_several_tasks(spark, how, before):
    from pyspark.sql import Window
    rows = spark.range(50_000).select(F.when(F.col("id") % 100 > 0, "hot").alias("k"), "id", (F.hash("id") % 1000).alias("v"))
    window = Window.partitionBy("k").orderBy("id").rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    got = running_over_ranges(rows, ["k"], ["id"], "v", how, before, ranges=6)
    expected = rows.withColumn("running_total", {"sum": F.sum, "max": F.max}[how]("v").over(window))
    assert got.exceptAll(expected).count() == 0 and got.count() == 50_000
