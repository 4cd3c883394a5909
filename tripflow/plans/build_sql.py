"""Reference SQL (DuckDB) for the whole build and the month-by-month incremental load."""

from tripflow.plans.warehouse_sql import MONTHLY_ZONE_REVENUE_SQL, trip_facts_sql

BUILD_TRIP_WAREHOUSE_SQL = MONTHLY_ZONE_REVENUE_SQL

_FACT_COLUMNS = ("trip_id, vendor_id, service_type, rate_code_id, pickup_location_id, pickup_borough, "
                 "pickup_zone, dropoff_location_id, dropoff_borough, dropoff_zone, pickup_datetime, "
                 "dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type, "
                 "trip_duration_minutes, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, "
                 "improvement_surcharge, total_amount, payment_type, payment_type_description")

# Closed form of the month-by-month load: a batch's trip is kept when no
# earlier batch holds a pickup at or after it.
INCREMENTAL_FACT_BACKFILL_SQL = f"""
WITH f AS (
  SELECT regexp_extract(batch_file, '_tripdata_(\\d{{4}}-\\d{{2}})', 1) AS batch, *
  FROM ({trip_facts_sql('batch_file')}) x
  WHERE regexp_extract(batch_file, '_tripdata_(\\d{{4}}-\\d{{2}})', 1) BETWEEN '2023-01' AND '2024-12'),
bm AS (SELECT batch, max(pickup_datetime) AS bmax FROM f GROUP BY batch),
marks AS (SELECT batch, max(bmax) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
          FROM bm)
SELECT {_FACT_COLUMNS} FROM f JOIN marks USING (batch)
WHERE marks.mark IS NULL OR f.pickup_datetime > marks.mark
"""
