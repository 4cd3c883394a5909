"""Reference SQL (DuckDB) for the reports, over the raw tables."""

from tripflow.plans.warehouse_sql import MONTHLY_ZONE_REVENUE_SQL, STAGE_FHV_SQL, TRIP_FACTS_SQL

LONGEST_TRIP_PICKUPS_SQL = """
SELECT lpep_pickup_datetime, trip_distance FROM green_trips
WHERE trip_distance = (SELECT max(trip_distance) FROM green_trips WHERE trip_distance <= 100)
"""

_GREEN_COLUMNS = ("VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
                  "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
                  "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
                  "improvement_surcharge", "total_amount", "payment_type", "trip_type", "source_file")

SHORT_TRIP_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS non_null_count FROM green_trips "
    "WHERE lpep_pickup_datetime > TIMESTAMP '2024-11-01 00:00:00' "
    "AND lpep_pickup_datetime < TIMESTAMP '2024-12-01 00:00:00' AND trip_distance <= 1"
    for c in _GREEN_COLUMNS)

TOP_PICKUP_ZONES_SQL = """
SELECT g.PULocationID, z.zone AS pickup_zone,
       coalesce(CAST(sum(CAST(g.total_amount AS DECIMAL(24,6))) AS DOUBLE), 0.0) AS total_amount
FROM green_trips g JOIN taxi_zones z ON g.PULocationID = z.locationid
GROUP BY 1, 2 ORDER BY total_amount DESC, g.PULocationID ASC LIMIT 5
"""

MAX_TIP_BY_DROPOFF_SQL = """
SELECT dz.zone AS dropoff_zone, max(g.tip_amount) AS max_tip
FROM green_trips g
JOIN taxi_zones dz ON g.DOLocationID = dz.locationid
WHERE g.PULocationID IN (SELECT locationid FROM taxi_zones WHERE zone = 'Midtown Terminal')
  AND g.lpep_pickup_datetime > TIMESTAMP '2024-11-01 00:00:00'
  AND g.lpep_pickup_datetime < TIMESTAMP '2024-12-01 00:00:00'
GROUP BY 1 ORDER BY max_tip DESC NULLS LAST, dropoff_zone ASC
"""

MONTHLY_FILE_ROW_COUNTS_SQL = """
WITH f AS (
  SELECT source_file, CAST(regexp_extract(source_file, '_tripdata_(\\d{4})-(\\d{2})', 2) AS INTEGER) AS month,
         CAST(count(*) AS BIGINT) AS row_count
  FROM yellow_trips
  WHERE regexp_extract(source_file, '([a-z]+)_tripdata_', 1) = 'yellow'
    AND regexp_extract(source_file, '_tripdata_(\\d{4})-', 1) = '2024'
  GROUP BY 1)
SELECT source_file, month, row_count,
       CAST(sum(row_count) OVER (ORDER BY month, source_file ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS BIGINT) AS running_total
FROM f
"""

ZERO_FARE_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS zero_fare_trips FROM yellow_trips WHERE fare_amount = 0"

TRIPS_ON_DAY_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, CAST(count(*) AS BIGINT) AS trip_count
FROM yellow_trips WHERE CAST(tpep_pickup_datetime AS DATE) = DATE '2024-11-15' GROUP BY 1
"""

LONGEST_TRIP_HOURS_SQL = """
SELECT max((epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime)) / 3600.0) AS trip_hours FROM yellow_trips
"""

RAREST_PICKUP_ZONE_SQL = """
SELECT pz.zone AS pickup_zone, CAST(count(*) AS BIGINT) AS trip_count
FROM yellow_trips y
JOIN taxi_zones pz ON y.PULocationID = pz.locationid
JOIN taxi_zones dz ON y.DOLocationID = dz.locationid
GROUP BY 1 ORDER BY trip_count ASC, pickup_zone ASC LIMIT 1
"""

COUNT_TRIP_ROWS_SQL = "SELECT CAST(count(*) AS BIGINT) AS total_rows FROM yellow_trips"

COUNT_DISTINCT_PICKUP_LOCATIONS_SQL = """
SELECT CAST(count(DISTINCT PULocationID) AS BIGINT) AS distinct_pickup_locations FROM yellow_trips
"""

VENDORS_IN_RANGE_SQL = """
SELECT DISTINCT VendorID FROM yellow_trips
WHERE tpep_dropoff_datetime BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-15 00:00:00'
ORDER BY VendorID ASC NULLS FIRST
"""

REVENUE_ROW_COUNT_SQL = f"SELECT CAST(count(*) AS BIGINT) AS total_row FROM ({MONTHLY_ZONE_REVENUE_SQL}) r"

ZONE_REVENUE_RANKING_SQL = f"""
SELECT pickup_zone, CAST(sum(revenue_monthly_total_amount) AS DECIMAL(38,3)) AS revenue
FROM ({MONTHLY_ZONE_REVENUE_SQL}) r
WHERE service_type = 'Green' AND year(revenue_month) = 2024
GROUP BY 1 ORDER BY revenue DESC NULLS LAST, pickup_zone ASC
"""

SERVICE_MONTH_TRIPS_SQL = f"""
SELECT CAST(sum(total_monthly_trips) AS BIGINT) AS sum_total_monthly_trips
FROM ({MONTHLY_ZONE_REVENUE_SQL}) r
WHERE service_type = 'Green' AND revenue_month = DATE '2024-10-01'
"""

FHV_ROW_COUNT_SQL = f"SELECT CAST(count(*) AS BIGINT) AS total_records FROM ({STAGE_FHV_SQL}) f"

FHV_MONTHLY_TRIPS_SQL = f"""
SELECT upper(trim(dispatching_base_num)) AS dispatching_base,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS trip_month,
       CAST(count(*) AS BIGINT) AS trip_count, CAST(count(*) FILTER (WHERE sr_flag = '1') AS BIGINT) AS shared_rides
FROM ({STAGE_FHV_SQL}) f GROUP BY 1, 2
"""

PAYMENT_MIX_BY_MONTH_SQL = f"""
WITH c AS (
  SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month, service_type, payment_type_description,
         CAST(count(*) AS BIGINT) AS trip_count, CAST(sum(total_amount) AS DECIMAL(28,3)) AS total_amount
  FROM ({TRIP_FACTS_SQL}) f GROUP BY 1, 2, 3)
SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY revenue_month, service_type) AS trip_share FROM c
"""

ZONE_PAIR_TRIPS_SQL = f"""
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone, coalesce(dropoff_zone, 'Unknown Zone') AS dropoff_zone,
       CAST(count(*) AS BIGINT) AS trip_count, CAST(sum(total_amount) AS DECIMAL(28,3)) AS total_amount,
       CAST(sum(trip_duration_minutes) AS DOUBLE) / count(trip_duration_minutes) AS avg_duration_minutes
FROM ({TRIP_FACTS_SQL}) f GROUP BY 1, 2
"""

RECONCILE_TRIP_FACTS_SQL = f"""
WITH raw AS (
  SELECT 'Yellow' AS service_type, tpep_pickup_datetime AS pickup, VendorID, total_amount FROM yellow_trips
  UNION ALL SELECT 'Green', lpep_pickup_datetime, VendorID, total_amount FROM green_trips),
r AS (
  SELECT service_type, CAST(date_trunc('month', pickup) AS DATE) AS pickup_month, count(*) AS raw_rows,
         count(*) - count(VendorID) AS no_vendor_rows, sum(CAST(total_amount AS DECIMAL(18,3))) AS raw_amount
  FROM raw GROUP BY 1, 2),
f AS (
  SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, count(*) AS fact_rows,
         sum(total_amount) AS fact_amount
  FROM ({TRIP_FACTS_SQL}) t GROUP BY 1, 2)
SELECT r.service_type, r.pickup_month, raw_rows, no_vendor_rows,
       raw_rows - no_vendor_rows - coalesce(fact_rows, 0) AS duplicate_rows, coalesce(fact_rows, 0) AS fact_rows,
       CAST(raw_amount AS DECIMAL(28,3)) AS raw_amount, CAST(fact_amount AS DECIMAL(28,3)) AS fact_amount
FROM r LEFT JOIN f ON r.service_type = f.service_type AND r.pickup_month IS NOT DISTINCT FROM f.pickup_month
"""

ZONE_SERVICE_MIX_SQL = f"""
WITH t AS (
  SELECT pickup_location_id, pickup_datetime, service_type FROM ({TRIP_FACTS_SQL}) f
  UNION ALL SELECT pickup_location_id, pickup_datetime, 'Fhv' FROM ({STAGE_FHV_SQL}) h)
SELECT coalesce(z.zone, 'Unknown Zone') AS pickup_zone, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
       count(*) FILTER (WHERE service_type = 'Yellow') AS yellow_trips,
       count(*) FILTER (WHERE service_type = 'Green') AS green_trips,
       count(*) FILTER (WHERE service_type = 'Fhv') AS fhv_trips,
       count(*) FILTER (WHERE service_type = 'Fhv') / count(*) AS fhv_share
FROM t LEFT JOIN taxi_zones z ON t.pickup_location_id = z.locationid GROUP BY 1, 2
"""
