"""The paged trip feed: a full-replace load and the profile questions asked of it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.columns import indicator, is_credit
from tripflow.operators.aggregates import exact_sum
from tripflow.session import fresh_namespace
from tripflow.sinks.writers import create_table_as
from tripflow.sources.paged_feed import feed_objects, pages_before_first_empty
from tripflow.sources.tables import read_table

PICKUP_CANDIDATES = ("trip_pickup_date_time", "tpep_pickup_datetime", "lpep_pickup_datetime", "pickup_time")
PAYMENT_CANDIDATES = ("payment_type", "payment", "payment_type_description")
TIP_CANDIDATES = ("tip_amt", "tip", "tips")


def pick_column(df: DataFrame, candidates: Sequence[str]) -> str:
    """The first candidate present in ``df``; ValueError when none is."""
    for c in candidates:
        if c in df.columns:
            return c
    raise ValueError(f"none of {list(candidates)} is a column; columns are {df.columns}")


def feed_trips(pages: DataFrame) -> DataFrame:
    """Trips of the feed: the objects of every page before each endpoint's first empty page."""
    return feed_objects(pages_before_first_empty(pages))


def load_feed(pages: DataFrame, table: str) -> DataFrame:
    """Fully replace ``table`` with the feed's trips (previous rows and state are dropped)."""
    create_table_as(feed_trips(pages), table)
    return pages.sparkSession.table(table)


def date_span(trips: DataFrame) -> DataFrame:
    pickup = pick_column(trips, PICKUP_CANDIDATES)
    day = F.to_date(pickup)
    return trips.agg(F.min(day).alias("start_date"), F.max(day).alias("end_date"))


def credit_share(trips: DataFrame) -> DataFrame:
    """Share of trips paid by card (nulls count as not card) and the same as a rounded percentage."""
    payment = pick_column(trips, PAYMENT_CANDIDATES)
    numeric = isinstance(trips.schema[payment].dataType, T.NumericType)
    card = F.coalesce(is_credit(payment, numeric), F.lit(False))
    share = trips.agg(F.avg(indicator(card)).alias("credit_share"))
    return share.withColumn("credit_pct", F.round(F.col("credit_share") * 100, 2))


def total_tips(trips: DataFrame) -> DataFrame:
    tip = pick_column(trips, TIP_CANDIDATES)
    return trips.agg(exact_sum(tip).alias("total_tips"))


def sample_values(trips: DataFrame, column: str = "payment_type", n: int = 50) -> DataFrame:
    """Up to ``n`` distinct values of a column (null is a value), in a repeatable order."""
    return trips.select(column).distinct().orderBy(F.col(column).asc_nulls_first()).limit(n)


# ------------------------------------------------------------- table jobs

def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_pages")


def feed_pages_read_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fetched pages a paged reader keeps: per endpoint, the pages before its first empty page."""
    return pages_before_first_empty(_pages(spark, tables_dir))


def load_paged_api_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    namespace, _ = fresh_namespace(spark, "feed")
    return load_feed(_pages(spark, tables_dir), f"{namespace}.rides")


def api_date_span_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return date_span(feed_trips(_pages(spark, tables_dir)))


def api_credit_share_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credit_share(feed_trips(_pages(spark, tables_dir)))


def api_total_tips_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return total_tips(feed_trips(_pages(spark, tables_dir)))


def sample_payment_values_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_values(feed_trips(_pages(spark, tables_dir)), "payment_type")
