"""Declared data checks.

Row-level checks return the violating rows (or violating keys with their
counts), so a caller can inspect them; ``summarise`` turns any of them into a
failure count.  Suites fold many checks on one table into few passes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.columns import epoch_seconds, ntz_literal
from tripflow.operators.joins import broadcast_if_small


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is null (empty strings pass)."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str, out: str = "occurrences") -> DataFrame:
    """Each non-null value that occurs more than once, with its count.

    A grouped count with map-side combining: even a value held by a third of
    all rows is reduced to one partial count per task before the shuffle.
    """
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(out))
            .where(F.col(out) > 1))


def check_unique_combination(df: DataFrame, cols: Sequence[str], out: str = "occurrences") -> DataFrame:
    """Each combination occurring more than once; nulls group together."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(out)).where(F.col(out) > 1)


def check_accepted_values(df: DataFrame, col: str, values: Sequence, out: str = "occurrences") -> DataFrame:
    """Each distinct non-null value outside ``values`` (case-sensitive), with its count."""
    bad = df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
    return bad.groupBy(col).agg(F.count(F.lit(1)).alias(out))


def check_relationships(child: DataFrame, key: str, fks: Sequence[str], parent: DataFrame, pk: str,
                        name_col: str = "column_name", value_col: str = "location_id") -> DataFrame:
    """Rows whose non-null foreign key has no parent: (key, column name, value), one per failing column.

    All foreign keys are checked in one pass over ``child``: each joins a
    broadcast copy of the parent's keys and failures are exploded afterwards.
    """
    parent_keys = broadcast_if_small(parent.select(F.col(pk).alias("_pk")).distinct())
    flagged = child.select(key, *fks)
    for i, fk in enumerate(fks):
        side = parent_keys.select(F.col("_pk").alias(f"_pk{i}"))
        flagged = flagged.join(side, flagged[fk] == side[f"_pk{i}"], "left")
    failures = F.array(*[
        F.when(F.col(fk).isNotNull() & F.col(f"_pk{i}").isNull(),
               F.struct(F.lit(fk).alias(name_col), F.col(fk).alias(value_col)))
        for i, fk in enumerate(fks)])
    return (flagged.select(key, F.explode(F.filter(failures, lambda x: x.isNotNull())).alias("_f"))
            .select(key, F.col(f"_f.{name_col}").alias(name_col), F.col(f"_f.{value_col}").alias(value_col)))


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col) < 0)


def check_positive(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col) <= 0)


def check_scalar(value: DataFrame, name: str, expected: int) -> DataFrame:
    """A one-value query compared with a constant: (check_name, value, expected, passed)."""
    v = F.col(value.columns[0]).cast("int")
    return value.select(F.lit(name).alias("check_name"), v.alias("value"),
                        F.lit(expected).cast("int").alias("expected"),
                        v.eqNullSafe(F.lit(expected)).alias("passed"))


def has_rows(df: DataFrame) -> DataFrame:
    """One row holding 1 when ``df`` has a row, else 0 (reads at most one row)."""
    return df.limit(1).agg(F.count(F.lit(1)).cast("int").alias("value"))


def check_not_empty(df: DataFrame, name: str = "row_count_greater_than_zero") -> DataFrame:
    return check_scalar(has_rows(df), name, 1)


def freshness(df: DataFrame, source_name: str, ts: str, as_of: str | dt.datetime,
              warn_hours: float = 24, error_hours: float = 48) -> DataFrame:
    """Age of the newest ``ts`` at ``as_of`` (wall clock), graded pass, warn or error.

    A source without any timestamp is graded error.
    """
    newest = df.agg(F.max(ts).alias("max_loaded_at"))
    age = (epoch_seconds(ntz_literal(as_of)) - epoch_seconds("max_loaded_at")) / F.lit(3600.0)
    return (newest.select(F.lit(source_name).alias("source_name"), "max_loaded_at", age.alias("age_hours"))
            .withColumn("status", F.when(F.col("age_hours").isNull() | (F.col("age_hours") > error_hours), "error")
                        .when(F.col("age_hours") > warn_hours, "warn").otherwise("pass")))


def contract_differences(spark: SparkSession, actual: T.StructType, expected: T.StructType) -> DataFrame:
    """Differences between a schema and its contract: (column_name, expected_type, actual_type, problem).

    Names compare case-insensitively.  Schemas are metadata, so the comparison
    runs on the driver and yields a DataFrame of at most a few rows.
    """
    have = {f.name.lower(): f for f in actual.fields}
    want = {f.name.lower(): f for f in expected.fields}
    rows = []
    for key, f in want.items():
        if key not in have:
            rows.append((f.name, f.dataType.simpleString(), None, "missing"))
        elif have[key].dataType != f.dataType:
            rows.append((f.name, f.dataType.simpleString(), have[key].dataType.simpleString(), "type"))
    for key, f in have.items():
        if key not in want:
            rows.append((f.name, None, f.dataType.simpleString(), "unexpected"))
    schema = "column_name string, expected_type string, actual_type string, problem string"
    return spark.createDataFrame(rows, schema)


class ContractViolation(ValueError):
    """Raised when a table does not match its declared columns and types."""


def enforce_contract(df: DataFrame, expected: T.StructType) -> DataFrame:
    """Return ``df`` unchanged when it matches the contract; raise otherwise (blocks a write)."""
    have = [(f.name.lower(), f.dataType) for f in df.schema.fields]
    want = [(f.name.lower(), f.dataType) for f in expected.fields]
    if sorted(have, key=lambda x: x[0]) != sorted(want, key=lambda x: x[0]):
        missing = {n for n, _ in want} - {n for n, _ in have}
        extra = {n for n, _ in have} - {n for n, _ in want}
        raise ContractViolation(f"schema contract broken: missing {sorted(missing)}, unexpected {sorted(extra)}, "
                                f"or a type differs")
    return df


# ------------------------------------------------------------------ suites

class Check:
    """One declared check on one table: kind is not_null, unique, accepted_values,
    relationships, unique_combination, non_negative, positive or not_empty."""

    def __init__(self, table: str, kind: str, column: str | None = None, **params):
        self.table, self.kind, self.column, self.params = table, kind, column, params

    @property
    def name(self) -> str:
        return self.kind


def _row_level_condition(check: Check) -> Column | None:
    c = F.col(check.column) if check.column else None
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "non_negative":
        return c < 0
    if check.kind == "positive":
        return c <= 0
    return None


def run_checks(spark: SparkSession, tables: dict[str, DataFrame], checks: Sequence[Check],
               table_col: str = "table_name", check_col: str = "check_name",
               column_col: str = "column_name") -> DataFrame:
    """Run checks and report (table, check, column, failures, status), one row per check.

    Row-level and relationship checks on the same table share one aggregate
    pass (parents' keys are joined by broadcast); uniqueness and
    accepted-values checks each add one grouped pass.
    Callers should pass materialised tables (written or checkpointed) when a
    table feeds several checks.
    """
    # Tables given as one DataFrame are checked together; a check declared for several of them runs once.
    groups: dict[int, dict[tuple, tuple[Check, list[str]]]] = {}
    for check in checks:
        same = (check.kind, check.column, *(id(v) if isinstance(v, DataFrame) else str(v) for v in check.params.values()))
        groups.setdefault(id(tables[check.table]), {}).setdefault(same, (check, []))[1].append(check.table)

    def report(counts: DataFrame, columns: Sequence[tuple[str, Check, list[str]]]) -> DataFrame:
        """Turn one row of counts into a row for each check, so that one scan serves all of them."""
        return counts.select(F.inline(F.array(*[
            F.struct(F.lit(table).alias(table_col), F.lit(label).alias(check_col),
                     F.lit(chk.column).cast("string").alias(column_col), F.col(count).cast("bigint").alias("failures"))
            for count, chk, names in columns for table in names
            for label in ["row_count_greater_than_zero" if chk.kind == "not_empty" else chk.name]])))

    parts: list[DataFrame] = []
    for group in groups.values():
        declared = list(group.values())
        df = tables[declared[0][1][0]]
        row_level = [(chk, names, _row_level_condition(chk)) for chk, names in declared
                     if _row_level_condition(chk) is not None]
        # Relationship checks join the parent's distinct keys (broadcast when small) and count
        # orphans in the same pass as the row-level checks.
        joined = df
        for i, (chk, names) in enumerate([x for x in declared if x[0].kind == "relationships"]):
            keys = broadcast_if_small(chk.params["parent"].select(F.col(chk.params["field"]).alias(f"_rk{i}"))
                                      .distinct())
            joined = joined.join(keys, joined[chk.column] == keys[f"_rk{i}"], "left")
            row_level.append((chk, names, F.col(chk.column).isNotNull() & F.col(f"_rk{i}").isNull()))
        if row_level:
            wide = joined.agg(*[F.count_if(cond).alias(f"_c{i}") for i, (_, _, cond) in enumerate(row_level)])
            parts.append(report(wide, [(f"_c{i}", chk, names) for i, (chk, names, _) in enumerate(row_level)]))
        for chk, names in declared:
            if chk.kind == "unique":
                bad = check_unique(df, chk.column)
            elif chk.kind == "unique_combination":
                bad = check_unique_combination(df, chk.params["columns"])
            elif chk.kind == "accepted_values":
                bad = check_accepted_values(df, chk.column, chk.params["values"])
            elif chk.kind == "not_empty":
                parts.append(report(has_rows(df).select((F.lit(1) - F.col("value")).alias("_n")), [("_n", chk, names)]))
                continue
            else:
                continue
            parts.append(report(bad.agg(F.count(F.lit(1)).alias("_n")), [("_n", chk, names)]))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def assert_checks_pass(report: DataFrame, status_col: str = "status") -> None:
    """Raise when any check in a report failed (reads only the failing rows)."""
    failed = report.where(F.col(status_col) != "pass").collect()
    if failed:
        raise AssertionError(f"data checks failed: {[tuple(r) for r in failed]}")
