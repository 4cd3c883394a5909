"""Checks seen both passing and failing."""

import datetime as dt

from pyspark.sql import types as T

from tripflow.quality import checks as Q
from tripflow.quality.warehouse import warehouse_tests
from tripflow.schemas import TRIP_FACTS


def test_row_checks_pass_and_fail(spark):
    df = spark.createDataFrame([(1, "Green", 5.0), (1, "Blue", -1.0), (None, None, 0.0), (2, "Green", None)],
                               "k int, s string, v double")
    assert Q.check_not_null(df, "k").count() == 1
    assert [tuple(r) for r in Q.check_unique(df, "k").collect()] == [(1, 2)]
    assert [tuple(r) for r in Q.check_accepted_values(df, "s", ["Green", "Yellow"]).collect()] == [("Blue", 1)]
    assert Q.check_non_negative(df, "v").count() == 1
    assert Q.check_positive(df, "v").count() == 2
    assert Q.check_unique_combination(df.select("k", "s").union(df.select("k", "s").where("k is null")),
                                      ["k", "s"]).count() == 1
    good = spark.createDataFrame([(1, "Green", 5.0)], "k int, s string, v double")
    assert Q.check_not_null(good, "k").count() == 0 and Q.check_unique(good, "k").count() == 0


def test_relationships_report_each_failing_end(spark):
    facts = spark.createDataFrame([("a", 1, 2), ("b", 999, None), ("c", 0, 266)], "trip_id string, pu int, do int")
    zones = spark.createDataFrame([(1,), (2,)], "locationid int")
    got = sorted(tuple(r) for r in Q.check_relationships(facts, "trip_id", ["pu", "do"], zones, "locationid").collect())
    assert got == [("b", "pu", 999), ("c", "do", 266), ("c", "pu", 0)]


def test_scalar_and_not_empty(spark):
    empty = spark.createDataFrame([], "x int")
    assert tuple(Q.check_not_empty(empty).first()) == ("row_count_greater_than_zero", 0, 1, False)
    assert Q.check_not_empty(spark.range(3)).first()["passed"] is True


def test_freshness_grades(spark):
    as_of = dt.datetime(2025, 1, 2)
    statuses = []
    for hours in (23, 25, 49):
        df = spark.createDataFrame([(as_of - dt.timedelta(hours=hours),)], "p timestamp_ntz")
        statuses.append(Q.freshness(df, "s", "p", as_of).first()["status"])
    assert statuses == ["pass", "warn", "error"]


def test_contract_differences_and_enforcement(spark):
    import pytest
    fields = [f for f in TRIP_FACTS.fields if f.name != "ehail_fee"]
    fields = [T.StructField(f.name, T.IntegerType()) if f.name == "trip_duration_minutes" else f for f in fields]
    actual = T.StructType(fields + [T.StructField("NOTE", T.StringType())])
    got = sorted(tuple(r) for r in Q.contract_differences(spark, actual, TRIP_FACTS).collect())
    assert got == [("NOTE", None, "string", "unexpected"), ("ehail_fee", "decimal(18,3)", None, "missing"),
                   ("trip_duration_minutes", "bigint", "int", "type")]
    assert Q.contract_differences(spark, TRIP_FACTS, TRIP_FACTS).count() == 0
    with pytest.raises(Q.ContractViolation):
        Q.enforce_contract(spark.createDataFrame([], actual), TRIP_FACTS)


def test_suite_counts_and_statuses(spark):
    zones = spark.createDataFrame([(1,)], "location_id int")
    assert len(warehouse_tests(zones)) == 33
    lookup = spark.createDataFrame([(1, "a"), (1, None)], "id int, name string")
    report = Q.run_checks(spark, {"lookup": lookup}, [Q.Check("lookup", "not_null", "id"),
                                                       Q.Check("lookup", "not_null", "name"),
                                                       Q.Check("lookup", "unique", "id"),
                                                       Q.Check("lookup", "not_empty")])
    got = {(r["check_name"], r["column_name"]): (r["failures"], r["status"]) for r in report.collect()}
    assert got == {("not_null", "id"): (0, "pass"), ("not_null", "name"): (1, "fail"),
                   ("unique", "id"): (1, "fail"), ("row_count_greater_than_zero", None): (0, "pass")}
