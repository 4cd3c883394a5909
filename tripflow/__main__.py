"""Run one job over a folder of tables and write or show its result.

    spark-submit --py-files tripflow.zip tripflow/__main__.py build_trip_warehouse \\
        --tables <shared folder of tables> --output <shared folder>/monthly_zone_revenue

Locally: ``python -m tripflow monthly_zone_revenue --tables /data/trips --master local[8] --show 20``.
"""

from __future__ import annotations

import argparse

from tripflow.plans import analysis, api, backfill, build, files, reports, staging, warehouse
from tripflow.quality import warehouse as checks
from tripflow.session import build_session
from tripflow.streaming import facts
from tripflow.streaming import jobs as streams

JOBS = {
    "stage_yellow_trips": staging.stage_yellow_trips,
    "stage_green_trips": staging.stage_green_trips,
    "stage_fhv_trips": staging.stage_fhv_trips,
    "union_trips": warehouse.union_trips_query,
    "clean_trips": warehouse.clean_trips_query,
    "zone_dimension": warehouse.zone_dimension_query,
    "trip_facts": warehouse.trip_facts_query,
    "vendor_dimension": warehouse.vendor_dimension_query,
    "monthly_zone_revenue": warehouse.monthly_zone_revenue_query,
    "monthly_zone_revenue_by_id": warehouse.monthly_zone_revenue_by_id_query,
    "stream_trip_facts": facts.stream_trip_facts_query,
    "build_trip_warehouse": build.build_trip_warehouse_query,
    "warehouse_test_suite": build.warehouse_test_suite_query,
    "incremental_fact_backfill": build.incremental_fact_backfill_query,
    "revenue_row_count": reports.revenue_row_count_query,
    "zone_revenue_ranking": reports.zone_revenue_ranking_query,
    "service_month_trips": reports.service_month_trips_query,
    "fhv_row_count": reports.fhv_row_count_query,
    "fhv_monthly_trips": reports.fhv_monthly_trips_query,
    "payment_mix_by_month": reports.payment_mix_by_month_query,
    "zone_pair_trips": reports.zone_pair_trips_query,
    "zone_service_mix": reports.zone_service_mix_query,
    "reconcile_trip_facts": reports.reconcile_trip_facts_query,
    "publish_ride_events": streams.publish_ride_events_query,
    "trips_under_way": analysis.trips_under_way_query,
    "overcharged_trips": analysis.overcharged_trips_query,
    "forecast_zone_pickups": analysis.forecast_zone_pickups_query,
    "longest_trip_pickups": reports.longest_trip_pickups_query,
    "short_trip_counts": reports.short_trip_counts_query,
    "top_pickup_zones": reports.top_pickup_zones_query,
    "max_tip_by_dropoff": reports.max_tip_by_dropoff_query,
    "monthly_file_row_counts": reports.monthly_file_row_counts_query,
    "zero_fare_count": reports.zero_fare_count_query,
    "trips_on_day": reports.trips_on_day_query,
    "longest_trip_hours": reports.longest_trip_hours_query,
    "rarest_pickup_zone": reports.rarest_pickup_zone_query,
    "count_distinct_pickup_locations": reports.count_distinct_pickup_locations_query,
    "check_not_null_vendor": checks.check_not_null_vendor_query,
    "check_unique_trip_id": checks.check_unique_trip_id_query,
    "check_unique_revenue_keys": checks.check_unique_revenue_keys_query,
    "check_accepted_service_types": checks.check_accepted_service_types_query,
    "check_zone_relationships": checks.check_zone_relationships_query,
    "check_source_freshness": checks.check_source_freshness_query,
    "trip_anomaly_counts": checks.trip_anomaly_counts_query,
    "interval_trips": backfill.interval_trips_query,
    "daily_payment_report": backfill.daily_payment_report_query,
    "backfill_trip_interval": backfill.backfill_trip_interval_query,
    "backfill_check_suite": backfill.backfill_check_suite_query,
    "ingest_monthly_trips": backfill.ingest_monthly_trips_query,
    "partitioned_trip_table": files.partitioned_trip_table_query,
    "vendors_in_range": files.vendors_in_range_query,
    "count_trip_rows": files.count_trip_rows_query,
    "rewrite_as_n_files": files.rewrite_as_n_files_query,
    "land_raw_trip_files": files.land_raw_trip_files_query,
    "decode_ride_messages": streams.decode_ride_messages_query,
    "quarantined_ride_messages": streams.quarantined_ride_messages_query,
    "stream_events_to_table": streams.stream_events_to_table_query,
    "publish_trips_as_json": streams.publish_trips_as_json_query,
    "feed_pages_read": api.feed_pages_read_query,
    "load_paged_api": api.load_paged_api_query,
    "api_date_span": api.api_date_span_query,
    "api_credit_share": api.api_credit_share_query,
    "api_total_tips": api.api_total_tips_query,
    "sample_payment_values": api.sample_payment_values_query,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tripflow", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet (replaced)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; omit under spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()
