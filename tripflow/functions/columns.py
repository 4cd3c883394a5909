"""Column-level building blocks.

Everything here returns a ``Column`` built from Spark's own expressions, so it
stays inside whole-stage code generation and is visible to Catalyst.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.schemas import MONEY

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1

# Fill value for null parts of a surrogate key (the same text dbt-utils uses).
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

# Vendor codes and their names.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
    4: "Unknown/Other",
}

# Payment texts that mean a card payment (compared lower-cased, not trimmed).
CREDIT_TEXTS = ("credit card", "credit", "card", "crd", "cc")


def ntz_literal(value: str | _dt.datetime) -> Column:
    """A wall-clock timestamp literal (no zone conversion)."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast(T.TimestampNTZType())


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_name(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def _fail(message: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), F.coalesce(value.cast("string"), F.lit("null"))))


def _whole_int(c: Column) -> Column:
    return (c == F.floor(c)) & c.between(INT_MIN, INT_MAX)


# The casts below take a column name or a Column.  For a name the whole CASE
# expression is one SQL text parsed once by Spark, which keeps building wide
# staging projections cheap; for a Column it is composed from functions.

def strict_int(c: str | Column, name: str = "value") -> Column:
    """Cast a number to int; a fraction or an out-of-range value stops the job."""
    if isinstance(c, str):
        v = _sql_name(c)
        return F.expr(f"CASE WHEN {v} IS NULL THEN CAST(NULL AS INT) "
                      f"WHEN {v} = floor({v}) AND {v} BETWEEN {INT_MIN} AND {INT_MAX} THEN CAST({v} AS INT) "
                      f"ELSE CAST(raise_error(concat('cannot cast {name} to int: ', CAST({v} AS STRING))) AS INT) END")
    return (F.when(c.isNull(), F.lit(None).cast("int"))
            .when(_whole_int(c), c.cast("int"))
            .otherwise(_fail(f"cannot cast {name} to int: ", c)))


def safe_int(c: str | Column) -> Column:
    """Cast a number to int, or null when it is not a whole number in int range."""
    if isinstance(c, str):
        v = _sql_name(c)
        return F.expr(f"CASE WHEN {v} = floor({v}) AND {v} BETWEEN {INT_MIN} AND {INT_MAX} THEN CAST({v} AS INT) END")
    return F.when(_whole_int(c), c.cast("int"))


def strict_decimal(c: str | Column, name: str = "value", precision: int = 18, scale: int = 3) -> Column:
    """Cast a number to decimal(precision, scale); a value that does not fit stops the job."""
    kind = T.DecimalType(precision, scale)
    bound = 10 ** (precision - scale)
    if isinstance(c, str):
        v, t = _sql_name(c), kind.simpleString()
        return F.expr(f"CASE WHEN {v} IS NULL THEN CAST(NULL AS {t}) WHEN abs({v}) < {bound} THEN CAST({v} AS {t}) "
                      f"ELSE CAST(raise_error(concat('cannot cast {name} to {t}: ', CAST({v} AS STRING))) AS {t}) END")
    return (F.when(c.isNull(), F.lit(None).cast(kind))
            .when(F.abs(c) < bound, c.cast(kind))
            .otherwise(_fail(f"cannot cast {name} to {kind.simpleString()}: ", c)))


def fits_int(c: str) -> str:
    """SQL condition: the named number is null or a whole number in int range."""
    v = _sql_name(c)
    return f"({v} IS NULL OR ({v} = floor({v}) AND {v} BETWEEN {INT_MIN} AND {INT_MAX}))"


def fits_decimal(c: str, precision: int = 18, scale: int = 3) -> str:
    """SQL condition: the named number is null or fits decimal(precision, scale)."""
    v = _sql_name(c)
    return f"({v} IS NULL OR abs({v}) < {10 ** (precision - scale)})"


def require_sql(conditions: list[str], shown: list[str], what: str = "a value does not fit its type") -> str:
    """SQL condition: true when every condition holds; otherwise the job stops, naming the offending row."""
    row = ", ".join(_sql_name(c) for c in shown)
    return (f"CASE WHEN {' AND '.join(conditions)} THEN true "
            f"ELSE raise_error(concat('{what}: ', to_json(struct({row})))) END")


def require(conditions: list[str], shown: list[str], what: str = "a value does not fit its type") -> Column:
    """True when every condition holds; otherwise the job stops, naming the offending row.

    Used as a filter in front of plain casts: one compact check per row instead
    of an error branch in every cast, which keeps a wide projection small
    enough for whole-stage code generation to compile it.
    """
    return F.expr(require_sql(conditions, shown, what))


def money(c: str | Column, name: str = "value") -> Column:
    return strict_decimal(c, name, MONEY.precision, MONEY.scale)


def default_if_null(c: str | Column, value) -> Column:
    return F.coalesce(col_of(c), F.lit(value))


def vendor_name(c: str | Column) -> Column:
    """Vendor name for a vendor code; null for codes without a name."""
    c = col_of(c)
    expr = None
    for code, name in VENDOR_NAMES.items():
        expr = F.when(c == code, F.lit(name)) if expr is None else expr.when(c == code, F.lit(name))
    return expr


def ts_text(c: str | Column) -> Column:
    """Wall-clock timestamp as 'YYYY-MM-DD HH:MM:SS'.

    Casting a wall-clock timestamp to text involves no time zone, unlike
    ``date_format``, which formats through the session zone.
    """
    return F.substring(col_of(c).cast("string"), 1, 19)


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-'; a null part becomes a fixed marker."""
    parts = []
    for c in cols:
        c = col_of(c)
        parts.append(F.coalesce(c.cast("string"), F.lit(SURROGATE_NULL)))
    return F.md5(F.concat_ws("-", *parts))


def trip_key(vendor_id, pickup_datetime, pickup_location_id, service_type) -> Column:
    """trip_id: the surrogate key of vendor, pickup time (to the second), pickup zone and service."""
    return surrogate_key(vendor_id, ts_text(pickup_datetime), pickup_location_id, service_type)


def epoch_seconds(c: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a wall-clock timestamp, with no zone shift.

    Built from the calendar fields, which carry no zone; Spark's own
    timestamp differences go through the session zone even for wall-clock
    values, so a daylight-saving change would add or drop an hour.
    """
    c = col_of(c)
    days = F.datediff(c.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def epoch_micros(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock timestamp, with no zone shift."""
    c = col_of(c)
    fraction = F.extract(F.lit("SECOND"), c) - F.second(c)
    return epoch_seconds(c) * 1_000_000 + (fraction * 1_000_000).cast("bigint")


def from_epoch_micros(c: str | Column) -> Column:
    """The wall-clock timestamp that many microseconds after 1970-01-01 00:00:00."""
    seconds = (col_of(c).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return ntz_literal("1970-01-01 00:00:00") + F.make_dt_interval(secs=seconds)


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    """Minute boundaries crossed from start to end (negative when end precedes start)."""
    return (F.floor(epoch_seconds(end) / 60) - F.floor(epoch_seconds(start) / 60)).cast("bigint")


def duration_hours(start: str | Column, end: str | Column) -> Column:
    """Whole-second difference in hours, as double."""
    return (epoch_seconds(end) - epoch_seconds(start)) / F.lit(3600.0)


def to_day(c: str | Column) -> Column:
    return F.to_date(col_of(c))


def month_start(c: str | Column) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(col_of(c).cast("date"), "month")


def from_epoch_millis(c: str | Column) -> Column:
    return F.timestamp_millis(col_of(c))


def to_epoch_millis(c: str | Column) -> Column:
    return F.unix_millis(col_of(c).cast("timestamp"))


def is_credit(c: str | Column, numeric: bool) -> Column:
    """Card payment: code 1 for a numeric column, a card text for a text column."""
    c = col_of(c)
    if numeric:
        return c == 1
    return F.lower(c).isin(*CREDIT_TEXTS)


def indicator(pred: Column) -> Column:
    return F.when(pred, F.lit(1.0)).otherwise(F.lit(0.0))


def monthly_file_name(service, year, month, suffix: str = "") -> Column:
    """'{service}_tripdata_{yyyy}-{mm}' plus an optional suffix such as '.parquet'."""
    return F.format_string("%s_tripdata_%04d-%02d" + suffix.replace("%", "%%"),
                           col_of(service), col_of(year), col_of(month))


# A match starts where a run of letters does, so long paths are searched once and not from each letter.
FILE_NAME_PATTERN = r"(?<![a-z])([a-z]+)_tripdata_(\d{4})-(\d{2})"


def file_service(c: str | Column) -> Column:
    return F.regexp_extract(col_of(c), FILE_NAME_PATTERN, 1)


def file_year(c: str | Column) -> Column:
    return F.regexp_extract(col_of(c), FILE_NAME_PATTERN, 2).cast("int")


def file_month(c: str | Column) -> Column:
    return F.regexp_extract(col_of(c), FILE_NAME_PATTERN, 3).cast("int")


def scale_round(c: str | Column, factor: float, digits: int = 2) -> Column:
    return F.round(col_of(c) * F.lit(factor), digits)


def month_series(start: str | Column, end: str | Column) -> Column:
    """Every month start from start's month to end's month, inclusive, as an array of dates."""
    return F.sequence(month_start(start), month_start(end), F.expr("INTERVAL 1 MONTH"))
