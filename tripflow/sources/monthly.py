"""Monthly trip files: which files a date range touches, and reading them as one raw table."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column order of the raw trip table that holds every service.
RAW_TRIP_COLUMNS = (
    "taxi_type", "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "lpep_pickup_datetime",
    "lpep_dropoff_datetime", "passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag",
    "PULocationID", "DOLocationID", "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "congestion_surcharge",
    "trip_type", "source_file")

# Files whose header or schema is looked up at once.
LOOKS = 16

_TEXTS = ("taxi_type", "store_and_fwd_flag", "source_file")


def raw_trip_table(trips: DataFrame) -> DataFrame:
    """Trips with every column of the raw trip table, in types that suit all services.

    Whichever service is loaded first, the table gets the same columns.
    """
    have = {c.lower() for c in trips.columns}

    def column(name: str) -> Column:
        if name in _TEXTS:
            kind = "string"
        elif name.endswith("datetime"):
            kind = "timestamp_ntz"
        elif name in ("VendorID", "PULocationID", "DOLocationID"):
            kind = "bigint"
        else:
            kind = "double"
        return (F.col(name) if name.lower() in have else F.lit(None)).cast(kind).alias(name)

    return trips.select(*map(column, RAW_TRIP_COLUMNS))


def _month_start(value: str | dt.date | dt.datetime) -> dt.date:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return dt.date(value.year, value.month, 1)


def months_touched(start, end) -> list[tuple[int, int]]:
    """Every (year, month) from start's month to end's month, both included."""
    first, last = _month_start(start), _month_start(end)
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def month_range(first: str, last: str) -> list[tuple[int, int]]:
    """Every (year, month) from 'YYYY-MM' to 'YYYY-MM', both included."""
    return months_touched(f"{first}-01", f"{last}-01")


def monthly_file_names(service: str, start, end, suffix: str = ".parquet") -> list[str]:
    """File names ``{service}_tripdata_{yyyy}-{mm}{suffix}`` for the months a range touches."""
    return [f"{service}_tripdata_{y:04d}-{m:02d}{suffix}" for y, m in months_touched(start, end)]


_NUMERIC_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4, T.FloatType: 5, T.DoubleType: 6}


def wider_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """The type that holds the values of both; TypeError if there is none."""
    if a == b:
        return a
    ra, rb = _NUMERIC_RANK.get(type(a)), _NUMERIC_RANK.get(type(b))
    if ra and rb:
        return a if ra >= rb else b
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    raise TypeError(f"cannot combine column types {a.simpleString()} and {b.simpleString()}")


def common_schema(frames: Sequence[DataFrame]) -> dict[str, T.DataType]:
    """Column name → widest type over all frames (integers and doubles widen to double)."""
    out: dict[str, T.DataType] = {}
    for df in frames:
        for f in df.schema.fields:
            out[f.name] = wider_type(out[f.name], f.dataType) if f.name in out else f.dataType
    return out


def concat_by_name(frames: Sequence[DataFrame], order: Sequence[str] | None = None) -> DataFrame:
    """Bag union of frames by column name; absent columns are null and numeric types widen."""
    types = common_schema(frames)
    names = list(order) if order else list(types)
    aligned = []
    for df in frames:
        have = set(df.columns)
        aligned.append(df.select(*[(F.col(n) if n in have else F.lit(None)).cast(types[n]).alias(n)
                                   for n in names]))
    result = aligned[0]
    for df in aligned[1:]:
        result = result.unionByName(df)
    return result


def select_monthly(raw_by_service: Mapping[str, DataFrame], start, end,
                   services: Sequence[str] = ("yellow",)) -> DataFrame:
    """Rows of the chosen services whose monthly file lies in the months the range touches.

    Each raw table carries ``source_file``; late rows count with their file.
    The result is tagged with ``taxi_type`` (the lower-case service name).
    """
    frames = []
    for service in services:
        names = monthly_file_names(service, start, end)
        frames.append(raw_by_service[service].where(F.col("source_file").isin(names))
                      .withColumn("taxi_type", F.lit(service)))
    order = [c for c in RAW_TRIP_COLUMNS if c in common_schema(frames)]
    return concat_by_name(frames, order)


def side_by_side(look: Callable, paths: Sequence[str]) -> list:
    """``look`` at each path, several at once: each look is a small job of its own that leaves most cores idle."""
    with ThreadPoolExecutor(LOOKS) as pool:
        return list(pool.map(look, paths))


def scans_by_schema(spark: SparkSession, paths: Sequence[str]) -> list[DataFrame]:
    """One scan for each distinct schema of the given Parquet files or folders, read by Spark at any address."""
    groups: dict[str, list[str]] = {}
    for path, schema in zip(paths, side_by_side(lambda path: spark.read.parquet(path).schema.json(), paths)):
        groups.setdefault(schema, []).append(path)
    return [spark.read.parquet(*group) for group in groups.values()]


def read_monthly_files(spark: SparkSession, root: str, start, end, services: Sequence[str] = ("yellow",),
                       suffix: str = ".parquet") -> DataFrame:
    """Read the monthly Parquet files ``{root}/{service}_tripdata_{yyyy}-{mm}.parquet`` of a range.

    Column types may differ between files: each file's schema is read, files with
    equal schemas are one scan, and the scans are combined by name.  The month's file name
    becomes ``source_file``, also where it is a folder of part files.  A missing month is an error.
    """
    frames = []
    for service in services:
        name = rf"{service}_tripdata_\d{{4}}-\d{{2}}{re.escape(suffix)}"
        paths = [f"{root.rstrip('/')}/{name}" for name in monthly_file_names(service, start, end, suffix)]
        frames += [df.withColumn("source_file", F.regexp_extract(F.col("_metadata.file_path"), name, 0)).withColumn("taxi_type", F.lit(service))
                   for df in scans_by_schema(spark, paths)]
    order = [c for c in RAW_TRIP_COLUMNS if c in common_schema(frames)]
    return concat_by_name(frames, order)
