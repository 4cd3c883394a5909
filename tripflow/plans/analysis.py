"""Analyses of the trip facts: trips under way at once, overcharged trips and a forecast of pickups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.columns import epoch_micros, epoch_seconds, from_epoch_micros, ntz_literal
from tripflow.plans.warehouse import facts_from_tables, zone_dimension
from tripflow.sources.tables import read_table

HOUR = 3600
HOUR_MICROS = HOUR * 1_000_000
HOURS_A_WEEK = 168

# A fare is suspicious above this multiple of what its route usually costs.
OVERCHARGE_FACTOR = 3
# Routes with fewer trips have no usual fare.
MIN_ROUTE_TRIPS = 10

# Weeks of past trips behind a forecast: long enough to average out chance, short enough to follow demand.
HISTORY_WEEKS = 52
# Weeks of evidence that the city-wide rhythm counts for against a zone's own trips in one hour of the week.
RHYTHM_WEEKS = 26


def trips_under_way(facts: DataFrame) -> DataFrame:
    """Per service and clock hour: the most trips under way at one moment, its first moment, and their hours in all.

    A trip is under way from its pickup up to, not including, its dropoff; trips that end at or before their
    pickup are left out.  Only hours with a trip under way have a row.

    Trips are never spread over the hours that they last.  Pickups and dropoffs at the same moment are summed
    first, then each hour is followed on its own, counting from zero; a running total over the hours, which the
    calendar bounds, adds the trips that were under way before.  Hours in which nobody got in or out follow
    from the hour before them.
    """
    start, end = epoch_micros("pickup_datetime"), epoch_micros("dropoff_datetime")
    moments = (facts.select("service_type", start.alias("start"), end.alias("end")).where("start < end")
               .select("service_type", F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                                                         F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))))
               .groupBy("service_type", F.floor(F.col("col.at") / HOUR_MICROS).alias("hour"), F.col("col.at").alias("at"))
               .agg(F.sum("col.change").alias("change")))
    in_hour = Window.partitionBy("service_type", "hour").orderBy("at")
    opens = F.col("hour") * HOUR_MICROS
    # Least struct: the largest number of trips, then the earliest moment.
    highest = F.min(F.struct((-F.col("level")).alias("below"), F.col("at")))
    unchanged = F.when(F.min("at") > opens, F.struct(F.lit(0).cast("long").alias("below"), opens.alias("at")))
    hours = (moments.withColumn("level", F.sum("change").over(in_hour))
             .groupBy("service_type", "hour")
             .agg(F.sum("change").alias("change"), F.least(highest, unchanged).alias("peak"),
                  F.sum(F.col("change") * (opens + HOUR_MICROS - F.col("at"))).alias("micros")))
    by_hour = Window.partitionBy("service_type").orderBy("hour")
    followed = (hours.withColumn("after", F.sum("change").over(by_hour)).withColumn("next", F.lead("hour").over(by_hour))
                .withColumn("before", F.col("after") - F.col("change")))
    busy = followed.select("service_type", "hour", (F.col("before") - F.col("peak.below")).alias("peak_trips"),
                           F.col("peak.at").alias("at"), (F.col("before") * HOUR_MICROS + F.col("micros")).alias("micros"))
    quiet = (followed.where((F.col("after") > 0) & (F.col("next") > F.col("hour") + 1))
             .select("service_type", F.explode(F.sequence(F.col("hour") + 1, F.col("next") - 1)).alias("hour"),
                     F.col("after").alias("peak_trips"))
             .select("service_type", "hour", "peak_trips", opens.alias("at"),
                     (F.col("peak_trips") * HOUR_MICROS).alias("micros")))
    return (busy.where("peak_trips > 0").unionByName(quiet)
            .select("service_type", from_epoch_micros(opens).alias("hour_start"), "peak_trips",
                    from_epoch_micros("at").alias("peak_time"), (F.col("micros") / HOUR_MICROS).alias("trip_hours")))


def usual_fares(facts: DataFrame) -> DataFrame:
    """Median fare and number of trips of every route with a paid fare.

    The median is the least fare that at least half of the route's trips don't exceed.  Equal fares are counted
    before they are sorted, so a route costs as much as it has different fares, however busy it is.
    """
    route = ("pickup_location_id", "dropoff_location_id")
    fares = facts.where("fare_amount > 0").groupBy(*route, "fare_amount").agg(F.count(F.lit(1)).alias("trips"))
    whole, rising = Window.partitionBy(*route), Window.partitionBy(*route).orderBy("fare_amount")
    return (fares.withColumn("upto", F.sum("trips").over(rising)).withColumn("route_trips", F.sum("trips").over(whole))
            .where(F.col("upto") * 2 >= F.col("route_trips"))
            .groupBy(*route).agg(F.min("fare_amount").alias("usual_fare"), F.first("route_trips").alias("route_trips")))


def overcharged_trips(facts: DataFrame, factor: int = OVERCHARGE_FACTOR, min_trips: int = MIN_ROUTE_TRIPS) -> DataFrame:
    """Trips whose fare is more than ``factor`` times the usual fare of their route, on routes with ``min_trips``.

    A route is a pair of pickup and dropoff zone ids in this direction; a missing id counts as an id of its own.
    """
    usual = (usual_fares(facts).where(F.col("route_trips") >= min_trips)
             .withColumnsRenamed({"pickup_location_id": "_from", "dropoff_location_id": "_to"}))
    same_route = F.col("pickup_location_id").eqNullSafe(F.col("_from")) & F.col("dropoff_location_id").eqNullSafe(F.col("_to"))
    return (facts.where("fare_amount > 0").join(usual, same_route & (F.col("fare_amount") > F.col("usual_fare") * factor))
            .select("trip_id", "service_type", "pickup_datetime", "pickup_location_id", "dropoff_location_id",
                    "fare_amount", "usual_fare", "route_trips"))


def forecast_zone_pickups(facts: DataFrame, zones: DataFrame, first: dt.datetime, end: dt.datetime,
                          history_weeks: int = HISTORY_WEEKS, rhythm_weeks: int = RHYTHM_WEEKS) -> DataFrame:
    """Expected and actual pickups of every zone for each hour from ``first`` up to ``end``.

    Only trips before ``first`` enter the forecast.  Each hour of the week expects the zone's own average in that
    hour, drawn towards the zone's share of the city-wide rhythm: single hours of quiet zones hold too few trips
    to be trusted alone.  A zone without past trips expects none.  The facts should reach ``history_weeks`` back.  ``zones`` is the zone dimension.
    """
    hour = F.floor(epoch_seconds("pickup_datetime") / HOUR)
    trips = facts.select(F.col("pickup_location_id").alias("location_id"), "pickup_datetime", hour.alias("hour"))
    since = first - dt.timedelta(weeks=history_weeks)
    past = (trips.where((F.col("pickup_datetime") >= ntz_literal(since)) & (F.col("pickup_datetime") < ntz_literal(first)))
            .groupBy("location_id", F.pmod("hour", F.lit(HOURS_A_WEEK)).alias("week_hour")).agg(F.count(F.lit(1)).alias("own")))
    rhythm = past.groupBy("week_hour").agg(F.sum("own").alias("city"))
    rhythm = rhythm.withColumn("share", F.col("city") / F.sum("city").over(Window.partitionBy()))  # 168 rows at most
    totals = past.groupBy("location_id").agg(F.sum("own").alias("zone_trips"))
    actual = (trips.where((F.col("pickup_datetime") >= ntz_literal(first)) & (F.col("pickup_datetime") < ntz_literal(end)))
              .groupBy("location_id", "hour").agg(F.count(F.lit(1)).alias("actual")))
    span = [F.floor(epoch_seconds(ntz_literal(t)) / HOUR) for t in (first, end - dt.timedelta(microseconds=1))]
    grid = (zones.select("location_id").distinct().withColumn("hour", F.explode(F.sequence(*span)))
            .withColumn("week_hour", F.pmod("hour", F.lit(HOURS_A_WEEK))))
    nothing = F.lit(0)
    own, share, total = (F.coalesce(c, nothing) for c in ("own", "share", "zone_trips"))
    expected = (own + total * share * rhythm_weeks / history_weeks) / (history_weeks + rhythm_weeks)
    return (grid.join(totals, "location_id", "left").join(rhythm, "week_hour", "left")
            .join(past, ["location_id", "week_hour"], "left").join(actual, ["location_id", "hour"], "left")
            .select("location_id", from_epoch_micros(F.col("hour") * HOUR_MICROS).alias("pickup_hour"),
                    F.coalesce("actual", nothing).cast("long").alias("actual_trips"),
                    expected.cast("double").alias("expected_trips")))


# ---------------------------------------------------------------- table jobs

def trips_under_way_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips_under_way(facts_from_tables(spark, tables_dir))


def overcharged_trips_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overcharged_trips(facts_from_tables(spark, tables_dir))


def forecast_zone_pickups_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast for December 2024."""
    return forecast_zone_pickups(facts_from_tables(spark, tables_dir), zone_dimension(read_table(spark, tables_dir, "taxi_zones")),
                                 dt.datetime(2024, 12, 1), dt.datetime(2025, 1, 1))
