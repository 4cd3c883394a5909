"""Reference SQL (DuckDB) for the warehouse checks, over the raw tables."""

from tripflow.plans.warehouse_sql import KEYED_TRIPS_SQL, MONTHLY_ZONE_REVENUE_SQL, TRIP_FACTS_SQL

CHECK_NOT_NULL_VENDOR_SQL = "SELECT * FROM yellow_trips WHERE VendorID IS NULL"

CHECK_UNIQUE_TRIP_ID_SQL = f"""
SELECT trip_id, CAST(count(*) AS BIGINT) AS occurrences FROM ({KEYED_TRIPS_SQL}) k
WHERE trip_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

CHECK_UNIQUE_REVENUE_KEYS_SQL = f"""
SELECT pickup_zone, revenue_month, service_type, CAST(count(*) AS BIGINT) AS occurrences
FROM ({MONTHLY_ZONE_REVENUE_SQL}) r GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

CHECK_ACCEPTED_SERVICE_TYPES_SQL = f"""
SELECT service_type, CAST(count(*) AS BIGINT) AS occurrences FROM ({TRIP_FACTS_SQL}) f
WHERE service_type IS NOT NULL AND service_type NOT IN ('Green', 'Yellow') GROUP BY 1
"""

CHECK_ZONE_RELATIONSHIPS_SQL = f"""
WITH f AS ({TRIP_FACTS_SQL})
SELECT trip_id, 'pickup_location_id' AS column_name, pickup_location_id AS location_id FROM f
WHERE pickup_location_id IS NOT NULL AND pickup_location_id NOT IN (SELECT locationid FROM taxi_zones)
UNION ALL
SELECT trip_id, 'dropoff_location_id', dropoff_location_id FROM f
WHERE dropoff_location_id IS NOT NULL AND dropoff_location_id NOT IN (SELECT locationid FROM taxi_zones)
"""

CHECK_SOURCE_FRESHNESS_SQL = """
WITH m AS (
  SELECT 'yellow_tripdata' AS source_name, max(tpep_pickup_datetime) AS max_loaded_at FROM yellow_trips
  UNION ALL SELECT 'green_tripdata', max(lpep_pickup_datetime) FROM green_trips
  UNION ALL SELECT 'fhv_tripdata', max(pickup_datetime) FROM fhv_trips)
SELECT source_name, max_loaded_at,
       (epoch(TIMESTAMP '2025-01-02 00:00:00') - epoch(max_loaded_at)) / 3600.0 AS age_hours,
       CASE WHEN (epoch(TIMESTAMP '2025-01-02 00:00:00') - epoch(max_loaded_at)) / 3600.0 > 48 THEN 'error'
            WHEN (epoch(TIMESTAMP '2025-01-02 00:00:00') - epoch(max_loaded_at)) / 3600.0 > 24 THEN 'warn'
            ELSE 'pass' END AS status
FROM m
"""


def _anomalies(table: str, service: str, pickup: str, dropoff: str) -> str:
    seconds = f"(epoch({dropoff}) - epoch({pickup}))"
    return f"""
SELECT '{service}' AS service, t.source_file, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE {seconds} <= 0) AS BIGINT) AS non_positive_duration,
       CAST(count(*) FILTER (WHERE {seconds} > 86400) AS BIGINT) AS over_a_day,
       CAST(count(*) FILTER (WHERE trip_distance = 0) AS BIGINT) AS zero_distance,
       CAST(count(*) FILTER (WHERE trip_distance > 100) AS BIGINT) AS over_100_miles,
       CAST(count(*) FILTER (WHERE fare_amount = 0) AS BIGINT) AS zero_fare,
       CAST(count(*) FILTER (WHERE total_amount < 0) AS BIGINT) AS negative_total,
       CAST(count(*) FILTER (WHERE PULocationID IS NOT NULL AND pz.locationid IS NULL) AS BIGINT) AS unknown_pickup_zone,
       CAST(count(*) FILTER (WHERE DOLocationID IS NOT NULL AND dz.locationid IS NULL) AS BIGINT) AS unknown_dropoff_zone,
       CAST(count(*) FILTER (WHERE strftime(CAST({pickup} AS DATE), '%Y-%m')
                                   <> regexp_extract(t.source_file, '_tripdata_(\\d{{4}}-\\d{{2}})', 1)) AS BIGINT)
         AS pickup_outside_file_month
FROM {table} t
LEFT JOIN taxi_zones pz ON t.PULocationID = pz.locationid
LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.locationid
GROUP BY t.source_file"""


TRIP_ANOMALY_COUNTS_SQL = (_anomalies("yellow_trips", "yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime")
                           + "\nUNION ALL\n"
                           + _anomalies("green_trips", "green", "lpep_pickup_datetime", "lpep_dropoff_datetime"))
