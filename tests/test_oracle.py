"""Every query that SQL can state is compared with that SQL run in DuckDB over the same tables."""

import pytest

from tests.conftest import odd_tables, tables
from tests.oracle import assert_same, duck
from tripflow.plans import analysis, analysis_sql, api, api_sql, backfill, backfill_sql, build_sql, files, files_sql, reports, reports_sql
from tripflow.plans import staging, warehouse, warehouse_sql
from tripflow.quality import warehouse as wq
from tripflow.quality import warehouse_sql as wq_sql
from tripflow.streaming import facts as stream_facts
from tripflow.streaming import jobs as stream_jobs
from tripflow.streaming import messages_sql

CASES = {
    "stage_yellow_trips": (staging.stage_yellow_trips, warehouse_sql.STAGE_YELLOW_SQL),
    "stage_green_trips": (staging.stage_green_trips, warehouse_sql.STAGE_GREEN_SQL),
    "stage_fhv_trips": (staging.stage_fhv_trips, warehouse_sql.STAGE_FHV_SQL),
    "union_trips": (warehouse.union_trips_query, warehouse_sql.UNION_TRIPS_SQL),
    "clean_trips": (warehouse.clean_trips_query, warehouse_sql.CLEAN_TRIPS_SQL),
    "zone_dimension": (warehouse.zone_dimension_query, warehouse_sql.ZONE_DIMENSION_SQL),
    "trip_facts": (warehouse.trip_facts_query, warehouse_sql.TRIP_FACTS_SQL),
    "vendor_dimension": (warehouse.vendor_dimension_query, warehouse_sql.VENDOR_DIMENSION_SQL),
    "monthly_zone_revenue": (warehouse.monthly_zone_revenue_query, warehouse_sql.MONTHLY_ZONE_REVENUE_SQL),
    "monthly_zone_revenue_by_id": (warehouse.monthly_zone_revenue_by_id_query,
                                   warehouse_sql.MONTHLY_ZONE_REVENUE_BY_ID_SQL),
    "reconcile_trip_facts": (reports.reconcile_trip_facts_query, reports_sql.RECONCILE_TRIP_FACTS_SQL),
    "zone_service_mix": (reports.zone_service_mix_query, reports_sql.ZONE_SERVICE_MIX_SQL),
    "publish_ride_events": (stream_jobs.publish_ride_events_query, messages_sql.PUBLISH_RIDE_EVENTS_SQL),
    "stream_trip_facts": (stream_facts.stream_trip_facts_query, warehouse_sql.TRIP_FACTS_SQL),
    "trips_under_way": (analysis.trips_under_way_query, analysis_sql.TRIPS_UNDER_WAY_SQL),
    "overcharged_trips": (analysis.overcharged_trips_query, analysis_sql.OVERCHARGED_TRIPS_SQL),
    "revenue_row_count": (reports.revenue_row_count_query, reports_sql.REVENUE_ROW_COUNT_SQL),
    "zone_revenue_ranking": (reports.zone_revenue_ranking_query, reports_sql.ZONE_REVENUE_RANKING_SQL),
    "service_month_trips": (reports.service_month_trips_query, reports_sql.SERVICE_MONTH_TRIPS_SQL),
    "fhv_row_count": (reports.fhv_row_count_query, reports_sql.FHV_ROW_COUNT_SQL),
    "fhv_monthly_trips": (reports.fhv_monthly_trips_query, reports_sql.FHV_MONTHLY_TRIPS_SQL),
    "payment_mix_by_month": (reports.payment_mix_by_month_query, reports_sql.PAYMENT_MIX_BY_MONTH_SQL),
    "zone_pair_trips": (reports.zone_pair_trips_query, reports_sql.ZONE_PAIR_TRIPS_SQL),
    "longest_trip_pickups": (reports.longest_trip_pickups_query, reports_sql.LONGEST_TRIP_PICKUPS_SQL),
    "short_trip_counts": (reports.short_trip_counts_query, reports_sql.SHORT_TRIP_COUNTS_SQL),
    "top_pickup_zones": (reports.top_pickup_zones_query, reports_sql.TOP_PICKUP_ZONES_SQL),
    "max_tip_by_dropoff": (reports.max_tip_by_dropoff_query, reports_sql.MAX_TIP_BY_DROPOFF_SQL),
    "monthly_file_row_counts": (reports.monthly_file_row_counts_query, reports_sql.MONTHLY_FILE_ROW_COUNTS_SQL),
    "zero_fare_count": (reports.zero_fare_count_query, reports_sql.ZERO_FARE_COUNT_SQL),
    "trips_on_day": (reports.trips_on_day_query, reports_sql.TRIPS_ON_DAY_SQL),
    "longest_trip_hours": (reports.longest_trip_hours_query, reports_sql.LONGEST_TRIP_HOURS_SQL),
    "rarest_pickup_zone": (reports.rarest_pickup_zone_query, reports_sql.RAREST_PICKUP_ZONE_SQL),
    "count_distinct_pickup_locations": (reports.count_distinct_pickup_locations_query,
                                        reports_sql.COUNT_DISTINCT_PICKUP_LOCATIONS_SQL),
    "check_not_null_vendor": (wq.check_not_null_vendor_query, wq_sql.CHECK_NOT_NULL_VENDOR_SQL),
    "check_unique_trip_id": (wq.check_unique_trip_id_query, wq_sql.CHECK_UNIQUE_TRIP_ID_SQL),
    "check_unique_revenue_keys": (wq.check_unique_revenue_keys_query, wq_sql.CHECK_UNIQUE_REVENUE_KEYS_SQL),
    "check_accepted_service_types": (wq.check_accepted_service_types_query,
                                     wq_sql.CHECK_ACCEPTED_SERVICE_TYPES_SQL),
    "check_zone_relationships": (wq.check_zone_relationships_query, wq_sql.CHECK_ZONE_RELATIONSHIPS_SQL),
    "check_source_freshness": (wq.check_source_freshness_query, wq_sql.CHECK_SOURCE_FRESHNESS_SQL),
    "trip_anomaly_counts": (wq.trip_anomaly_counts_query, wq_sql.TRIP_ANOMALY_COUNTS_SQL),
    "interval_trips": (backfill.interval_trips_query, backfill_sql.INTERVAL_TRIPS_SQL),
    "daily_payment_report": (backfill.daily_payment_report_query, backfill_sql.DAILY_PAYMENT_REPORT_SQL),
    "check_staging_not_empty": (backfill.check_staging_not_empty_query, backfill_sql.CHECK_STAGING_NOT_EMPTY_SQL),
    "check_positive_fares": (backfill.check_positive_fares_query, backfill_sql.CHECK_POSITIVE_FARES_SQL),
    "check_non_negative_trip_counts": (backfill.check_non_negative_trip_counts_query,
                                       backfill_sql.CHECK_NON_NEGATIVE_TRIP_COUNTS_SQL),
    "backfill_check_suite": (backfill.backfill_check_suite_query, backfill_sql.BACKFILL_CHECK_SUITE_SQL),
    "ingest_monthly_trips": (backfill.ingest_monthly_trips_query, backfill_sql.INGEST_MONTHLY_TRIPS_SQL),
    "backfill_trip_interval": (backfill.backfill_trip_interval_query, backfill_sql.BACKFILL_TRIP_INTERVAL_SQL),
    "vendors_in_range": (files.vendors_in_range_query, files_sql.VENDORS_IN_RANGE_SQL),
    "count_trip_rows": (files.count_trip_rows_query, files_sql.COUNT_TRIP_ROWS_SQL),
    "land_raw_trip_files": (files.land_raw_trip_files_query, files_sql.LAND_RAW_TRIP_FILES_SQL),
    "partitioned_trip_table": (files.partitioned_trip_table_query, files_sql.PARTITIONED_TRIP_TABLE_SQL),
    "decode_ride_messages": (stream_jobs.decode_ride_messages_query, messages_sql.DECODE_RIDE_MESSAGES_SQL),
    "quarantined_ride_messages": (stream_jobs.quarantined_ride_messages_query,
                                  messages_sql.QUARANTINED_RIDE_MESSAGES_SQL),
    "feed_pages_read": (api.feed_pages_read_query, api_sql.FEED_PAGES_READ_SQL),
    "stream_events_to_table": (stream_jobs.stream_events_to_table_query, messages_sql.STREAM_EVENTS_TO_TABLE_SQL),
    "load_paged_api": (api.load_paged_api_query, api_sql.LOAD_PAGED_API_SQL),
    "api_date_span": (api.api_date_span_query, api_sql.API_DATE_SPAN_SQL),
    "api_credit_share": (api.api_credit_share_query, api_sql.API_CREDIT_SHARE_SQL),
    "api_total_tips": (api.api_total_tips_query, api_sql.API_TOTAL_TIPS_SQL),
    "sample_payment_values": (api.sample_payment_values_query, api_sql.SAMPLE_PAYMENT_VALUES_SQL),
}

ORDERED = {"max_tip_by_dropoff", "zone_revenue_ranking", "vendors_in_range"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name):
    query, sql = CASES[name]
    folder = tables("sf0.001")
    assert_same(query(spark, folder), duck(folder), sql, ordered=name in ORDERED)


ODD_CASES = ["stage_yellow_trips", "stage_green_trips", "stage_fhv_trips", "clean_trips", "trip_facts",
             "monthly_zone_revenue", "interval_trips", "daily_payment_report", "check_zone_relationships",
             "decode_ride_messages", "stream_events_to_table", "quarantined_ride_messages", "feed_pages_read", "load_paged_api", "top_pickup_zones",
             "monthly_file_row_counts", "check_unique_trip_id", "fhv_monthly_trips",
             "trip_anomaly_counts", "monthly_zone_revenue_by_id", "reconcile_trip_facts", "zone_service_mix",
             "publish_ride_events", "trips_under_way", "overcharged_trips"]


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_sql_on_odd_rows(spark, name):
    query, sql = CASES[name]
    folder = odd_tables()
    assert_same(query(spark, folder), duck(folder), sql, ordered=name in ORDERED)


def test_incremental_backfill_equals_its_closed_form(spark):
    from tripflow.plans import build
    folder = tables("sf0.001")
    assert_same(build.incremental_fact_backfill_query(spark, folder), duck(folder),
                build_sql.INCREMENTAL_FACT_BACKFILL_SQL)


def test_build_returns_the_revenue_report(spark):
    from tripflow.plans import build
    folder = tables("sf0.001")
    assert_same(build.build_trip_warehouse_query(spark, folder), duck(folder), build_sql.BUILD_TRIP_WAREHOUSE_SQL)
