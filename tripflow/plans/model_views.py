"""The warehouse models as views in the catalog, around one stored fact table.

A view stores no rows, so raw trips that arrive later show in every model above them at once; the fact table,
and the models that read it, change when the fact is built again.  Views are kept as SQL: any session on
the catalog can read them, without this library.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tripflow.functions.columns import SURROGATE_NULL, VENDOR_NAMES, fits_decimal, fits_int, require_sql
from tripflow.plans.build import FACT_COLUMNS, FACT_PARTITION, with_fact_partition
from tripflow.plans.warehouse import DEDUP_KEY, REVENUE_SUMS, UNKNOWN_ZONE, trip_facts
from tripflow.quality.checks import enforce_contract
from tripflow.schemas import CLEAN_TRIP_COLUMNS, MONEY, MONEY_COLUMNS, TRIP_FACTS, UNIONED
from tripflow.sinks.writers import create_table_as, ensure_namespace, quote

FACTS = "trip_facts"


def _ints(columns: Mapping[str, str]) -> str:
    return ", ".join(f"CAST({source} AS INT) AS {name}" for source, name in columns.items())


def _safe(column: str, name: str) -> str:
    return f"CASE WHEN {fits_int(column)} THEN CAST({column} AS INT) END AS {name}"


def _decimals(columns: list[str]) -> str:
    return ", ".join(f"CAST({c} AS {MONEY.simpleString()}) AS {c}" for c in columns)


def _trips(raw: str, times: str, ints: Mapping[str, str], decimals: list[str], more: str) -> str:
    checks = [*map(fits_int, ints), *map(fits_decimal, decimals)]
    return (f"SELECT {_ints(ints)}, {times}_pickup_datetime AS pickup_datetime, {times}_dropoff_datetime AS dropoff_datetime, "
            f"store_and_fwd_flag, {_decimals(decimals)}{more} FROM {raw} "
            f"WHERE VendorID IS NOT NULL AND {require_sql(checks, [*ints, *decimals])}")


def view_definitions(namespace: str, raw: Mapping[str, str]) -> dict[str, str]:
    """Spark SQL of each view by name, in the order in which they build on each other.

    ``raw`` names the tables ``yellow``, ``green``, ``fhv``, ``zones`` and ``payment_types``.
    """
    def model(name: str) -> str:
        return quote(f"{namespace}.{name}")

    raw = {name: quote(table) for name, table in raw.items()}
    codes = {"VendorID": "vendor_id", "PULocationID": "pickup_location_id", "DOLocationID": "dropoff_location_id",
             "passenger_count": "passenger_count"}
    amounts = ["trip_distance", *MONEY_COLUMNS]
    unioned = ", ".join(f.name for f in UNIONED.fields if f.name != "service_type")
    key = ", ".join(f"coalesce({part}, '{SURROGATE_NULL}')" for part in (
        "CAST(vendor_id AS STRING)", "substring(CAST(pickup_datetime AS STRING), 1, 19)",
        "CAST(pickup_location_id AS STRING)", "service_type"))
    derived = ("trip_id", "payment_type_description")
    order = ["dropoff_datetime", *(c for c in CLEAN_TRIP_COLUMNS if c not in (*DEDUP_KEY, *derived, "dropoff_datetime"))]
    vendors = " ".join(f"WHEN {code} THEN '{name}'" for code, name in VENDOR_NAMES.items())
    averages = ", ".join(f"CAST(sum({c}) AS DOUBLE) / count({c}) AS avg_monthly_{c}" for c in ("passenger_count", "trip_distance"))
    return {
        "stage_yellow_trips": _trips(raw["yellow"], "tpep", {**codes, "RatecodeID": "rate_code_id", "payment_type": "payment_type"},
                                     [c for c in amounts if c != "ehail_fee"], ""),
        "stage_green_trips": _trips(raw["green"], "lpep", codes, amounts, "".join(
            f", {_safe(source, name)}" for source, name in
            (("RatecodeID", "rate_code_id"), ("trip_type", "trip_type"), ("payment_type", "payment_type")))),
        "stage_fhv_trips": f"""
            SELECT dispatching_base_num, pickup_datetime, dropOff_datetime AS dropoff_datetime,
                   {_ints({"PUlocationID": "pickup_location_id", "DOlocationID": "dropoff_location_id"})},
                   SR_Flag AS sr_flag, Affiliated_base_number AS affiliated_base_number
            FROM {raw["fhv"]} WHERE dispatching_base_num IS NOT NULL""",
        "union_trips": f"""
            SELECT {unioned}, 'Green' AS service_type FROM {model("stage_green_trips")}
            UNION ALL
            SELECT {unioned}, 'Yellow' FROM (
                SELECT *, 1 AS trip_type, CAST(0 AS {MONEY.simpleString()}) AS ehail_fee FROM {model("stage_yellow_trips")})""",
        "clean_trips": f"""
            SELECT {", ".join(CLEAN_TRIP_COLUMNS)} FROM (
                SELECT trips.* EXCEPT (nth), md5(concat_ws('-', {key})) AS trip_id,
                       coalesce(labels.description, 'Unknown') AS payment_type_description
                FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(DEDUP_KEY)}
                                                   ORDER BY {", ".join(f"{c} ASC NULLS LAST" for c in order)}) AS nth
                      FROM (SELECT * EXCEPT (payment_type), coalesce(payment_type, 0) AS payment_type
                            FROM {model("union_trips")})) AS trips
                LEFT JOIN {raw["payment_types"]} AS labels ON trips.payment_type = labels.payment_type
                WHERE nth = 1)""",
        "zone_dimension": f"SELECT CAST(locationid AS INT) AS location_id, borough, zone, service_zone FROM {raw['zones']}",
        "vendor_dimension": f"""
            SELECT vendor_id, CASE vendor_id {vendors} END AS vendor_name
            FROM (SELECT DISTINCT vendor_id FROM {model(FACTS)})""",
        "monthly_zone_revenue": f"""
            SELECT coalesce(pickup_zone, '{UNKNOWN_ZONE}') AS pickup_zone,
                   CAST(trunc(CAST(pickup_datetime AS DATE), 'month') AS DATE) AS revenue_month, service_type,
                   {", ".join(f"sum({c}) AS {name}" for c, name in REVENUE_SUMS.items())},
                   count(*) AS total_monthly_trips, {averages}
            FROM {model(FACTS)} GROUP BY ALL""",
    }


def build_facts(spark: SparkSession, namespace: str) -> DataFrame:
    """Store the trip facts from the views ``clean_trips`` and ``zone_dimension``; a rerun replaces them."""
    zones = spark.table(f"{namespace}.zone_dimension").withColumnRenamed("location_id", "locationid")
    facts = enforce_contract(trip_facts(spark.table(f"{namespace}.clean_trips"), zones), TRIP_FACTS)
    create_table_as(with_fact_partition(facts), f"{namespace}.{FACTS}", partition_by=[FACT_PARTITION])
    return spark.table(f"{namespace}.{FACTS}").select(*FACT_COLUMNS)


def define_models(spark: SparkSession, namespace: str, raw: Mapping[str, str]) -> list[str]:
    """Create or replace the eight views and the stored fact table; return all their names."""
    ensure_namespace(spark, namespace)
    made = []
    for name, sql in view_definitions(namespace, raw).items():
        if name == "vendor_dimension":  # the first view that reads the facts
            build_facts(spark, namespace)
            made.append(FACTS)
        spark.sql(f"CREATE OR REPLACE VIEW {quote(f'{namespace}.{name}')} AS {sql}")
        made.append(name)
    return made
