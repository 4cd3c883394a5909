"""Reference SQL (DuckDB) of the analyses in ``analysis``."""

from tripflow.plans.warehouse_sql import TRIP_FACTS_SQL

TRIPS_UNDER_WAY_SQL = f"""
WITH t AS (
  SELECT service_type, pickup_datetime AS a, dropoff_datetime AS b FROM ({TRIP_FACTS_SQL}) f
  WHERE dropoff_datetime > pickup_datetime),
touched AS (
  SELECT service_type, a, b, unnest(generate_series(date_trunc('hour', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h
  FROM t),
pieces AS (
  SELECT service_type, h, greatest(a, h) AS a, least(b, h + INTERVAL 1 HOUR) AS b FROM touched),
changes AS (
  SELECT service_type, h, moment, sum(change) AS change
  FROM (SELECT service_type, h, a AS moment, 1 AS change FROM pieces UNION ALL SELECT service_type, h, b, -1 FROM pieces) c
  GROUP BY 1, 2, 3),
levels AS (
  SELECT service_type, h, moment, sum(change) OVER (PARTITION BY service_type, h ORDER BY moment) AS level FROM changes),
peaks AS (
  SELECT service_type, h, level, moment FROM levels
  QUALIFY row_number() OVER (PARTITION BY service_type, h ORDER BY level DESC, moment) = 1),
hours AS (
  SELECT service_type, h, sum(epoch_us(b) - epoch_us(a)) / 3600000000.0 AS trip_hours FROM pieces GROUP BY 1, 2)
SELECT service_type, h AS hour_start, CAST(level AS BIGINT) AS peak_trips, moment AS peak_time, CAST(trip_hours AS DOUBLE) AS trip_hours
FROM peaks JOIN hours USING (service_type, h)
"""

OVERCHARGED_TRIPS_SQL = f"""
WITH t AS (SELECT * FROM ({TRIP_FACTS_SQL}) f WHERE fare_amount > 0),
r AS (
  SELECT pickup_location_id, dropoff_location_id, quantile_disc(fare_amount, 0.5) AS usual_fare, count(*) AS route_trips
  FROM t GROUP BY 1, 2)
SELECT trip_id, service_type, pickup_datetime, t.pickup_location_id, t.dropoff_location_id, fare_amount, usual_fare, route_trips
FROM t JOIN r ON t.pickup_location_id IS NOT DISTINCT FROM r.pickup_location_id
             AND t.dropoff_location_id IS NOT DISTINCT FROM r.dropoff_location_id
WHERE route_trips >= 10 AND fare_amount > 3 * usual_fare
"""
