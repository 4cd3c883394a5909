"""Reference SQL for the warehouse models, written for DuckDB over the raw tables.

Each constant states in plain SQL what the matching DataFrame model returns;
the tests run it in DuckDB over the same Parquet files and compare results.
"""

_MONEY_CAST = ", ".join(
    f"CAST({c} AS DECIMAL(18,3)) AS {c}"
    for c in ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount"))

def stage_yellow_sql(carry: str = "", where: str = "") -> str:
    return f"""
SELECT {carry}CAST(VendorID AS INTEGER) AS vendor_id, CAST(RatecodeID AS INTEGER) AS rate_code_id,
       CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, CAST(passenger_count AS INTEGER) AS passenger_count,
       CAST(trip_distance AS DECIMAL(18,3)) AS trip_distance, {_MONEY_CAST},
       CAST(improvement_surcharge AS DECIMAL(18,3)) AS improvement_surcharge,
       CAST(total_amount AS DECIMAL(18,3)) AS total_amount, CAST(payment_type AS INTEGER) AS payment_type
FROM yellow_trips WHERE VendorID IS NOT NULL {("AND " + where) if where else ""}
"""


STAGE_YELLOW_SQL = stage_yellow_sql()


def _safe_int(c: str) -> str:
    return (f"CASE WHEN {c} = floor({c}) AND {c} BETWEEN -2147483648 AND 2147483647 "
            f"THEN CAST({c} AS INTEGER) END")


def stage_green_sql(carry: str = "", where: str = "") -> str:
    return f"""
SELECT {carry}CAST(VendorID AS INTEGER) AS vendor_id, {_safe_int('RatecodeID')} AS rate_code_id,
       CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, CAST(passenger_count AS INTEGER) AS passenger_count,
       CAST(trip_distance AS DECIMAL(18,3)) AS trip_distance, {_safe_int('trip_type')} AS trip_type,
       {_MONEY_CAST}, CAST(ehail_fee AS DECIMAL(18,3)) AS ehail_fee,
       CAST(improvement_surcharge AS DECIMAL(18,3)) AS improvement_surcharge,
       CAST(total_amount AS DECIMAL(18,3)) AS total_amount, {_safe_int('payment_type')} AS payment_type
FROM green_trips WHERE VendorID IS NOT NULL {("AND " + where) if where else ""}
"""


STAGE_GREEN_SQL = stage_green_sql()

STAGE_FHV_SQL = """
SELECT dispatching_base_num, pickup_datetime, dropOff_datetime AS dropoff_datetime,
       CAST(PUlocationID AS INTEGER) AS pickup_location_id, CAST(DOlocationID AS INTEGER) AS dropoff_location_id,
       SR_Flag AS sr_flag, Affiliated_base_number AS affiliated_base_number
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
"""

_UNION_COLUMNS = ("vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime, "
                  "dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type, "
                  "fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, "
                  "improvement_surcharge, total_amount, payment_type")

def union_trips_sql(carry: str = "", where: str = "") -> str:
    c = f"{carry}, " if carry else ""
    src = f"source_file AS {carry}, " if carry else ""
    return f"""
WITH g AS ({stage_green_sql(src, where)}), y AS ({stage_yellow_sql(src, where)})
SELECT {c}{_UNION_COLUMNS}, 'Green' AS service_type FROM g
UNION ALL
SELECT {c}vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime,
       dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, CAST(1 AS INTEGER) AS trip_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, CAST(0 AS DECIMAL(18,3)) AS ehail_fee,
       improvement_surcharge, total_amount, payment_type, 'Yellow' AS service_type FROM y
"""


UNION_TRIPS_SQL = union_trips_sql()


def keyed_trips_sql(carry: str = "", where: str = "") -> str:
    c = f"{carry}, " if carry else ""
    return f"""
SELECT {c}md5(concat_ws('-', CAST(vendor_id AS VARCHAR), strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'),
                     CAST(pickup_location_id AS VARCHAR), service_type)) AS trip_id,
       vendor_id, service_type, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime,
       dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount,
       coalesce(payment_type, 0) AS payment_type
FROM ({union_trips_sql(carry, where)}) u
"""


KEYED_TRIPS_SQL = keyed_trips_sql()

_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in (
    "dropoff_datetime", "rate_code_id", "dropoff_location_id", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "ehail_fee", "improvement_surcharge", "total_amount", "payment_type"))

def clean_trips_sql(carry: str = "", where: str = "") -> str:
    c = f"r.{carry}, " if carry else ""
    p = f", {carry}" if carry else ""
    return f"""
WITH k AS ({keyed_trips_sql(carry, where)}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vendor_id, pickup_datetime, pickup_location_id, service_type{p}
                               ORDER BY {_ORDER}) AS rn
  FROM k)
SELECT {c}r.trip_id, r.vendor_id, r.service_type, r.rate_code_id, r.pickup_location_id, r.dropoff_location_id,
       r.pickup_datetime, r.dropoff_datetime, r.store_and_fwd_flag, r.passenger_count, r.trip_distance,
       r.trip_type, r.fare_amount, r.extra, r.mta_tax, r.tip_amount, r.tolls_amount, r.ehail_fee,
       r.improvement_surcharge, r.total_amount, r.payment_type,
       coalesce(p.description, 'Unknown') AS payment_type_description
FROM ranked r LEFT JOIN payment_types p ON r.payment_type = p.payment_type
WHERE r.rn = 1
"""


CLEAN_TRIPS_SQL = clean_trips_sql()

ZONE_DIMENSION_SQL = """
SELECT CAST(locationid AS INTEGER) AS location_id, borough, zone, service_zone FROM taxi_zones
"""

def trip_facts_sql(carry: str = "") -> str:
    c = f"c.{carry}, " if carry else ""
    return f"""
SELECT {c}c.trip_id, c.vendor_id, c.service_type, c.rate_code_id, c.pickup_location_id,
       pz.borough AS pickup_borough, pz.zone AS pickup_zone, c.dropoff_location_id,
       dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, c.pickup_datetime, c.dropoff_datetime,
       c.store_and_fwd_flag, c.passenger_count, c.trip_distance, c.trip_type,
       CAST(date_diff('minute', c.pickup_datetime, c.dropoff_datetime) AS BIGINT) AS trip_duration_minutes,
       c.fare_amount, c.extra, c.mta_tax, c.tip_amount, c.tolls_amount, c.ehail_fee,
       c.improvement_surcharge, c.total_amount, c.payment_type, c.payment_type_description
FROM ({clean_trips_sql(carry)}) c
LEFT JOIN taxi_zones pz ON c.pickup_location_id = pz.locationid
LEFT JOIN taxi_zones dz ON c.dropoff_location_id = dz.locationid
"""


TRIP_FACTS_SQL = trip_facts_sql()

VENDOR_DIMENSION_SQL = f"""
SELECT DISTINCT vendor_id,
       CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
                      WHEN 4 THEN 'Unknown/Other' END AS vendor_name
FROM ({TRIP_FACTS_SQL}) f
"""

_SUM_COLUMNS = (("fare_amount", "revenue_monthly_fare"), ("extra", "revenue_monthly_extra"),
                ("mta_tax", "revenue_monthly_mta_tax"), ("tip_amount", "revenue_monthly_tip_amount"),
                ("tolls_amount", "revenue_monthly_tolls_amount"), ("ehail_fee", "revenue_monthly_ehail_fee"),
                ("improvement_surcharge", "revenue_monthly_improvement_surcharge"),
                ("total_amount", "revenue_monthly_total_amount"))

_REVENUE_MEASURES = f"""
       {", ".join(f"CAST(sum({c}) AS DECIMAL(28,3)) AS {n}" for c, n in _SUM_COLUMNS)},
       CAST(count(*) AS BIGINT) AS total_monthly_trips,
       CAST(sum(passenger_count) AS DOUBLE) / count(passenger_count) AS avg_monthly_passenger_count,
       CAST(sum(trip_distance) AS DOUBLE) / count(trip_distance) AS avg_monthly_trip_distance
"""

MONTHLY_ZONE_REVENUE_SQL = f"""
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month, service_type, {_REVENUE_MEASURES}
FROM ({TRIP_FACTS_SQL}) f
GROUP BY 1, 2, 3
"""

MONTHLY_ZONE_REVENUE_BY_ID_SQL = f"""
SELECT pickup_location_id, coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month, service_type, {_REVENUE_MEASURES}
FROM ({TRIP_FACTS_SQL}) f
GROUP BY 1, 2, 3, 4
"""
