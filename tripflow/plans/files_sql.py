"""Reference SQL (DuckDB) for the file and table layout jobs."""

from tripflow.plans.reports_sql import COUNT_TRIP_ROWS_SQL, VENDORS_IN_RANGE_SQL

PARTITIONED_TRIP_TABLE_SQL = "SELECT *, CAST(tpep_dropoff_datetime AS DATE) AS trip_date FROM yellow_trips"

LAND_RAW_TRIP_FILES_SQL = "\nUNION ALL\n".join(
    f"""SELECT regexp_extract(source_file, '([a-z]+)_tripdata_', 1) AS service,
       CAST(regexp_extract(source_file, '_tripdata_(\\d{{4}})-', 1) AS INTEGER) AS year,
       CAST(regexp_extract(source_file, '_tripdata_\\d{{4}}-(\\d{{2}})', 1) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS row_count
FROM {t} GROUP BY 1, 2, 3""" for t in ("yellow_trips", "green_trips", "fhv_trips"))

__all__ = ["COUNT_TRIP_ROWS_SQL", "VENDORS_IN_RANGE_SQL", "PARTITIONED_TRIP_TABLE_SQL", "LAND_RAW_TRIP_FILES_SQL"]
