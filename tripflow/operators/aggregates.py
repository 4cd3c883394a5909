"""Aggregation helpers shared by reports and checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.columns import col_of

# Scale used to sum money held as double: amounts carry at most a few decimals,
# so an exact decimal sum followed by one rounding to double is both exact and
# independent of the order in which partitions are combined.
_EXACT_MONEY = T.DecimalType(24, 6)


def exact_sum(c: str | Column) -> Column:
    """Sum of a double money column, computed exactly in decimal and returned as double."""
    return F.sum(col_of(c).cast(_EXACT_MONEY)).cast("double")


def non_null_counts(df: DataFrame, columns: Sequence[str] | None = None,
                    name_col: str = "column_name", count_col: str = "non_null_count") -> DataFrame:
    """One row per column with the number of non-null values, from a single pass over ``df``."""
    columns = list(columns or df.columns)
    wide = df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in columns])
    return wide.unpivot([], columns, name_col, count_col)


def count_rows(df: DataFrame, out: str = "count") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(out))


def group_count(df: DataFrame, keys: Sequence[str | Column], out: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))
