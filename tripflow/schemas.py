"""Schemas of the raw inputs and of the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 3)

# Money columns of a staged trip, in table order.
MONEY_COLUMNS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                 "ehail_fee", "improvement_surcharge", "total_amount")


_SIMPLE_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(), "date": T.DateType(),
    "timestamp": T.TimestampType(), "timestamp_ntz": T.TimestampNTZType(), "binary": T.BinaryType(),
}


def type_of(name: str) -> T.DataType:
    """A flat Spark type from its SQL name, e.g. 'bigint' or 'decimal(18,3)'."""
    name = name.strip().lower()
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def _struct(spec: str) -> T.StructType:
    """Build a flat StructType from 'name type, name type, ...' without needing a session."""
    fields, depth, current = [], 0, ""
    for ch in spec + ",":
        if ch == "," and depth == 0:
            if current.strip():
                name, kind = current.strip().split(None, 1)
                fields.append(T.StructField(name, type_of(kind)))
            current = ""
            continue
        depth += ch == "("
        depth -= ch == ")"
        current += ch
    return T.StructType(fields)


# Raw yellow trip record as delivered in monthly files (18 columns).
RAW_YELLOW = _struct(
    "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count bigint, trip_distance double, RatecodeID bigint, store_and_fwd_flag string, "
    "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double")

ZONES = _struct("locationid int, borough string, zone string, service_zone string")
PAYMENT_TYPES = _struct("payment_type int, description string")
PAYMENT_LOOKUP = _struct("payment_type_id int, payment_type_name string")

_STAGED_HEAD = ("vendor_id int, rate_code_id int, pickup_location_id int, dropoff_location_id int, "
                "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
                "store_and_fwd_flag string, passenger_count int, trip_distance decimal(18,3)")

STAGED_GREEN = _struct(
    _STAGED_HEAD + ", trip_type int, fare_amount decimal(18,3), extra decimal(18,3), "
    "mta_tax decimal(18,3), tip_amount decimal(18,3), tolls_amount decimal(18,3), "
    "ehail_fee decimal(18,3), improvement_surcharge decimal(18,3), total_amount decimal(18,3), "
    "payment_type int")

STAGED_YELLOW = T.StructType([f for f in STAGED_GREEN.fields if f.name not in ("trip_type", "ehail_fee")])

UNIONED = T.StructType(STAGED_GREEN.fields + [T.StructField("service_type", T.StringType())])

STAGED_FHV = _struct(
    "dispatching_base_num string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    "pickup_location_id int, dropoff_location_id int, sr_flag string, affiliated_base_number string")

# The trip fact table's declared contract: 27 names and types, in order.
TRIP_FACTS = _struct(
    "trip_id string, vendor_id int, service_type string, rate_code_id int, pickup_location_id int, "
    "pickup_borough string, pickup_zone string, dropoff_location_id int, dropoff_borough string, "
    "dropoff_zone string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, passenger_count int, trip_distance decimal(18,3), trip_type int, "
    "trip_duration_minutes bigint, fare_amount decimal(18,3), extra decimal(18,3), "
    "mta_tax decimal(18,3), tip_amount decimal(18,3), tolls_amount decimal(18,3), "
    "ehail_fee decimal(18,3), improvement_surcharge decimal(18,3), total_amount decimal(18,3), "
    "payment_type int, payment_type_description string")

CLEAN_TRIP_COLUMNS = (
    "trip_id", "vendor_id", "service_type", "rate_code_id", "pickup_location_id",
    "dropoff_location_id", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag",
    "passenger_count", "trip_distance", "trip_type", *MONEY_COLUMNS, "payment_type",
    "payment_type_description")

# Message on the ride topic: a test value and an event time in epoch milliseconds.
RIDE_MESSAGE_SINK = _struct("test_data int, event_timestamp timestamp")

# Topic rows as delivered (message table or broker records).
MESSAGE_SCHEMA = "msg_offset bigint, msg_partition int, publish_time timestamp, msg_key string, value string"

# Trips of the paged feed, for feeds that hold no object to take the columns from.
FEED_TRIPS = _struct(
    "vendor_name string, trip_pickup_date_time timestamp_ntz, trip_dropoff_date_time timestamp_ntz, passenger_count bigint, "
    "trip_distance double, start_lon double, start_lat double, end_lon double, end_lat double, payment_type string, "
    "fare_amt double, surcharge double, tip_amt double, tolls_amt double, total_amt double")

# Formats for times as text with all their microseconds; Spark's own stop at milliseconds.
EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
