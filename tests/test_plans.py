"""Physical plans: broadcast lookups, pruned columns, pushed filters, pruned partitions, no Python."""

import contextlib
import io

from tests.conftest import tables
from tripflow.plans import files, reports, warehouse


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_fact_joins_are_broadcast_and_stay_in_the_jvm(spark):
    text = plan(warehouse.trip_facts_query(spark, tables()))
    assert text.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in text
    assert "EvalPython" not in text and "ArrowEvalPython" not in text


def tree(text: str) -> list[str]:
    return text.split("\n\n")[0].splitlines()


def test_revenue_report_shuffles_twice(spark):
    text = plan(warehouse.monthly_zone_revenue_query(spark, tables()))
    shuffles = [line for line in tree(text) if "Exchange (" in line and "BroadcastExchange" not in line]
    assert len(shuffles) == 2
    # The keep-first limit runs once inside each task before the shuffle and once after it.
    limits = [line for line in tree(text) if "WindowGroupLimit" in line]
    assert len(limits) == 2


def test_projection_reads_only_its_column(spark):
    text = plan(reports.count_distinct_pickup_locations_query(spark, tables()))
    assert "ReadSchema: struct<PULocationID:bigint>" in text


def test_day_filter_reaches_the_scan(spark):
    text = plan(reports.trips_on_day_query(spark, tables()))
    assert "PushedFilters" in text and "tpep_pickup_datetime" in text.split("PushedFilters")[1].splitlines()[0]


def test_date_range_reads_only_its_partitions(spark):
    text = plan(files.vendors_in_range_query(spark, tables()))
    line = [x for x in text.splitlines() if "PartitionFilters" in x][0]
    assert "trip_date" in line


def test_backfill_reads_only_the_interval_months(spark, scratch_dir):
    import os
    import uuid
    from tripflow.plans import backfill
    from tripflow.sinks.writers import ensure_namespace
    from tripflow.sources.tables import read_table
    ns = f"p_{uuid.uuid4().hex[:8]}"
    ensure_namespace(spark, ns, os.path.join(scratch_dir, ns))
    names = backfill.BackfillTables(ns)
    t = tables()
    backfill.run_backfill({"yellow": read_table(spark, t, "yellow_trips")}, read_table(spark, t, "payment_lookup"),
                          names)
    text = plan(backfill.interval_trips(spark.table(names.raw), spark.table(names.lookup)))
    line = [x for x in text.splitlines() if "PartitionFilters" in x][0]
    assert "pickup_month" in line
    report = plan(backfill.daily_payment_report(spark.table(names.staged)))
    assert "pickup_date" in [x for x in report.splitlines() if "PartitionFilters" in x][0]


def test_trip_key_check_reads_only_the_key(spark):
    from tripflow.quality.warehouse import check_unique_trip_id_query
    scans = [line for line in plan(check_unique_trip_id_query(spark, tables())).splitlines() if "ReadSchema" in line]
    assert len(scans) == 2 and all(line.count(":") == 4 for line in scans)  # the label and three columns
