"""Views in the catalog give the models' rows, and show new raw trips without a rebuild."""

import pytest

from tests.conftest import odd_tables, tables
from tripflow.plans import warehouse as W
from tripflow.plans.model_views import FACTS, build_facts, define_models
from tripflow.plans.staging import stage_fhv_trips, stage_green_trips, stage_yellow_trips
from tripflow.session import fresh_namespace
from tripflow.sinks.writers import create_table_as

MODELS = {"stage_yellow_trips": stage_yellow_trips, "stage_green_trips": stage_green_trips, "stage_fhv_trips": stage_fhv_trips,
          "union_trips": W.union_trips_query, "clean_trips": W.clean_trips_query, "zone_dimension": W.zone_dimension_query,
          FACTS: W.trip_facts_query, "vendor_dimension": W.vendor_dimension_query,
          "monthly_zone_revenue": W.monthly_zone_revenue_query}


def stored_raw(spark, namespace, folder, where="true"):
    names = {"yellow": "yellow_trips", "green": "green_trips", "fhv": "fhv_trips", "zones": "taxi_zones", "payment_types": "payment_types"}
    for name, table in names.items():
        rows = spark.read.parquet(f"{folder}/{table}.parquet")
        create_table_as(rows.where(where) if "source_file" in rows.columns else rows, f"{namespace}.raw_{name}")
    return {name: f"{namespace}.raw_{name}" for name in names}


@pytest.mark.parametrize("folder", [tables, odd_tables])
def test_views_hold_the_models_rows(spark, folder):
    namespace, _ = fresh_namespace(spark, "views")
    made = define_models(spark, namespace, stored_raw(spark, namespace, folder()))
    assert sorted(made) == sorted(MODELS)
    for name, model in MODELS.items():
        got, expected = spark.table(f"{namespace}.{name}"), model(spark, folder())
        got = got.select(expected.columns)
        assert [f.dataType for f in got.schema] == [f.dataType for f in expected.schema], name
        assert got.exceptAll(expected).count() == 0 and got.count() == expected.count(), name


def test_new_trips_show_in_another_session_without_a_rebuild(spark):
    namespace, _ = fresh_namespace(spark, "views")
    raw = stored_raw(spark, namespace, tables(), "source_file < 'green_tripdata_2024-01'")
    define_models(spark, namespace, raw)
    before = {name: spark.table(f"{namespace}.{name}").count() for name in MODELS}
    later = spark.read.parquet(f"{tables()}/green_trips.parquet").where("source_file >= 'green_tripdata_2024-01'")
    later.write.insertInto(raw["green"])
    other = spark.newSession()
    after = {name: other.table(f"{namespace}.{name}").count() for name in MODELS}
    assert after["stage_green_trips"] > before["stage_green_trips"] and after["clean_trips"] > before["clean_trips"]
    assert all(after[name] == before[name] for name in (FACTS, "vendor_dimension", "monthly_zone_revenue"))
    assert build_facts(spark, namespace).count() == after["clean_trips"]
