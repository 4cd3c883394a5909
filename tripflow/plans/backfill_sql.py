"""Reference SQL (DuckDB) for the backfill models, over the raw tables."""

INTERVAL_TRIPS_SQL = """
SELECT y.tpep_pickup_datetime AS pickup_datetime, y.tpep_dropoff_datetime AS dropoff_datetime,
       y.PULocationID AS pickup_location_id, y.DOLocationID AS dropoff_location_id, y.fare_amount,
       min('yellow') AS taxi_type, min(coalesce(p.payment_type_name, 'unknown')) AS payment_type_name
FROM yellow_trips y LEFT JOIN payment_lookup p ON y.payment_type = p.payment_type_id
WHERE y.tpep_pickup_datetime >= TIMESTAMP '2024-03-01 00:00:00'
  AND y.tpep_pickup_datetime < TIMESTAMP '2024-04-01 00:00:00'
GROUP BY 1, 2, 3, 4, 5
"""

DAILY_PAYMENT_REPORT_SQL = f"""
SELECT CAST(pickup_datetime AS DATE) AS trip_date, taxi_type, payment_type_name AS payment_type,
       CAST(count(*) AS BIGINT) AS trip_count,
       CAST(sum(CAST(fare_amount AS DECIMAL(24,6))) AS DOUBLE) AS total_fare,
       CAST(sum(CAST(fare_amount AS DECIMAL(24,6))) AS DOUBLE) / count(fare_amount) AS avg_fare
FROM ({INTERVAL_TRIPS_SQL}) s
GROUP BY 1, 2, 3
"""

CHECK_STAGING_NOT_EMPTY_SQL = f"""
SELECT 'row_count_greater_than_zero' AS check_name,
       CAST(CASE WHEN count(*) > 0 THEN 1 ELSE 0 END AS INTEGER) AS value, CAST(1 AS INTEGER) AS expected,
       count(*) > 0 AS passed
FROM ({INTERVAL_TRIPS_SQL}) s
"""

CHECK_POSITIVE_FARES_SQL = f"SELECT * FROM ({INTERVAL_TRIPS_SQL}) s WHERE fare_amount <= 0"

CHECK_NON_NEGATIVE_TRIP_COUNTS_SQL = f"SELECT * FROM ({DAILY_PAYMENT_REPORT_SQL}) r WHERE trip_count < 0"

BACKFILL_CHECK_SUITE_SQL = f"""
WITH s AS ({INTERVAL_TRIPS_SQL}), r AS ({DAILY_PAYMENT_REPORT_SQL}),
checks AS (
  SELECT 'payment_lookup' AS table_name, 'not_null' AS check_name, 'payment_type_id' AS column_name,
         CAST(count(*) FILTER (WHERE payment_type_id IS NULL) AS BIGINT) AS failures FROM payment_lookup
  UNION ALL
  SELECT 'payment_lookup', 'not_null', 'payment_type_name',
         CAST(count(*) FILTER (WHERE payment_type_name IS NULL) AS BIGINT) FROM payment_lookup
  UNION ALL
  SELECT 'payment_lookup', 'unique', 'payment_type_id', CAST(count(*) AS BIGINT)
  FROM (SELECT payment_type_id FROM payment_lookup WHERE payment_type_id IS NOT NULL
        GROUP BY 1 HAVING count(*) > 1) d
  UNION ALL
  SELECT 'staging_trips', 'not_null', 'pickup_datetime',
         CAST(count(*) FILTER (WHERE pickup_datetime IS NULL) AS BIGINT) FROM s
  UNION ALL
  SELECT 'staging_trips', 'row_count_greater_than_zero', NULL,
         CAST(CASE WHEN count(*) > 0 THEN 0 ELSE 1 END AS BIGINT) FROM s
  UNION ALL
  SELECT 'trips_report', 'non_negative', 'trip_count',
         CAST(count(*) FILTER (WHERE trip_count < 0) AS BIGINT) FROM r)
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM checks
"""

BACKFILL_TRIP_INTERVAL_SQL = DAILY_PAYMENT_REPORT_SQL

_INGEST_FILES = ", ".join(f"'{s}_tripdata_2024-{m:02d}.parquet'" for s in ("yellow", "green") for m in (2, 3, 4))

INGEST_MONTHLY_TRIPS_SQL = f"""
SELECT 'yellow' AS taxi_type, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(NULL AS TIMESTAMP) AS lpep_pickup_datetime, CAST(NULL AS TIMESTAMP) AS lpep_dropoff_datetime,
       CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance, CAST(RatecodeID AS DOUBLE) AS RatecodeID,
       store_and_fwd_flag, PULocationID, DOLocationID, CAST(payment_type AS DOUBLE) AS payment_type, fare_amount,
       extra, mta_tax, tip_amount, tolls_amount, CAST(NULL AS DOUBLE) AS ehail_fee, improvement_surcharge,
       total_amount, congestion_surcharge, CAST(NULL AS DOUBLE) AS trip_type, source_file
FROM yellow_trips WHERE source_file IN ({_INGEST_FILES})
UNION ALL
SELECT 'green', VendorID, NULL, NULL, lpep_pickup_datetime, lpep_dropoff_datetime, passenger_count,
       trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount,
       extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, NULL,
       trip_type, source_file
FROM green_trips WHERE source_file IN ({_INGEST_FILES})
"""
