"""Reference SQL (DuckDB) for the paged feed."""

_FEED_OBJECTS = """
WITH p AS (SELECT *, coalesce(json_array_length(body), 0) AS n FROM api_pages),
f AS (SELECT endpoint, min(page) AS first_empty FROM p WHERE n = 0 GROUP BY 1),
r AS (SELECT p.* FROM p LEFT JOIN f USING (endpoint) WHERE f.first_empty IS NULL OR p.page < f.first_empty),
o AS (SELECT unnest(CAST(body AS JSON[])) AS j FROM r)
SELECT j->>'vendor_name' AS vendor_name,
       strptime(j->>'Trip_Pickup_DateTime', '%Y-%m-%d %H:%M:%S') AS trip_pickup_date_time,
       strptime(j->>'Trip_Dropoff_DateTime', '%Y-%m-%d %H:%M:%S') AS trip_dropoff_date_time,
       CAST(j->>'Passenger_Count' AS BIGINT) AS passenger_count,
       CAST(j->>'Trip_Distance' AS DOUBLE) AS trip_distance,
       CAST(j->>'Start_Lon' AS DOUBLE) AS start_lon, CAST(j->>'Start_Lat' AS DOUBLE) AS start_lat,
       CAST(j->>'End_Lon' AS DOUBLE) AS end_lon, CAST(j->>'End_Lat' AS DOUBLE) AS end_lat,
       j->>'Payment_Type' AS payment_type,
       CAST(j->>'Fare_Amt' AS DOUBLE) AS fare_amt, CAST(j->>'surcharge' AS DOUBLE) AS surcharge,
       CAST(j->>'Tip_Amt' AS DOUBLE) AS tip_amt, CAST(j->>'Tolls_Amt' AS DOUBLE) AS tolls_amt,
       CAST(j->>'Total_Amt' AS DOUBLE) AS total_amt
FROM o
"""

LOAD_PAGED_API_SQL = _FEED_OBJECTS

API_DATE_SPAN_SQL = f"""
SELECT CAST(min(trip_pickup_date_time) AS DATE) AS start_date, CAST(max(trip_pickup_date_time) AS DATE) AS end_date
FROM ({_FEED_OBJECTS}) t
"""

API_CREDIT_SHARE_SQL = f"""
SELECT avg(CASE WHEN lower(payment_type) IN ('credit card', 'credit', 'card', 'crd', 'cc') THEN 1.0 ELSE 0.0 END)
         AS credit_share,
       round(avg(CASE WHEN lower(payment_type) IN ('credit card', 'credit', 'card', 'crd', 'cc')
                 THEN 1.0 ELSE 0.0 END) * 100, 2) AS credit_pct
FROM ({_FEED_OBJECTS}) t
"""

API_TOTAL_TIPS_SQL = f"""
SELECT CAST(sum(CAST(tip_amt AS DECIMAL(24,6))) AS DOUBLE) AS total_tips FROM ({_FEED_OBJECTS}) t
"""

SAMPLE_PAYMENT_VALUES_SQL = f"""
SELECT DISTINCT payment_type FROM ({_FEED_OBJECTS}) t ORDER BY payment_type NULLS FIRST LIMIT 50
"""

FEED_PAGES_READ_SQL = """
WITH p AS (SELECT *, coalesce(json_array_length(body), 0) AS n FROM api_pages),
f AS (SELECT endpoint, min(page) AS first_empty FROM p WHERE n = 0 GROUP BY 1)
SELECT p.page_id, p.endpoint, p.page, p.fetched_at, p.body
FROM p LEFT JOIN f USING (endpoint) WHERE f.first_empty IS NULL OR p.page < f.first_empty
"""
