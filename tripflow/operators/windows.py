"""Window operators: keep-first deduplication and running totals."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.session import checkpointed


def _asc_nulls_last(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.asc_nulls_last()


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the first by ``order`` (ascending, nulls last).

    Rows are hash-partitioned on the key and sorted within partitions; Spark
    also applies the row-number limit before the shuffle, so repeated rows are
    dropped map-side.  Keys are fine-grained (they include a timestamp), so a
    hot zone or vendor cannot form one huge group.
    """
    w = Window.partitionBy(*keys).orderBy(*[_asc_nulls_last(c) for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove exact repeated rows, keeping stored values as they are.

    ``distinct()`` returns its grouping keys normalised (-0.0 becomes 0.0);
    numbering rows within each group of equal rows keeps the original values.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    w = Window.partitionBy(*cols).orderBy(*cols)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_any(df: DataFrame, keys: Sequence[str], pick_min: Sequence[str]) -> DataFrame:
    """One row per key; the other columns take their least value within the key.

    A hash aggregate with map-side combining, so it needs no sort.  Use it where
    the kept value of a non-key column may come from any row of the key.
    """
    return df.groupBy(*keys).agg(*[F.min(c).alias(c) for c in pick_min])


def running_total(df: DataFrame, partition: Sequence[str], order: Sequence[str], col: str,
                  out: str = "running_total") -> DataFrame:
    """Cumulative sum of ``col`` over rows up to the current one."""
    w = (Window.partitionBy(*partition).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(out, F.sum(col).over(w))


def running_over_ranges(df: DataFrame, partition: Sequence[str], order: Sequence[str], col: str, how: str = "sum",
                        before: bool = False, ranges: int | None = None, out: str = "running_total") -> DataFrame:
    """Cumulative ``sum`` or ``max`` of ``col``, for groups too large for one task.

    Rows are dealt out by ranges of group and order.  The first pass aggregates each range; the second adds
    what the group's earlier ranges hold to the running value within the range.  Up to and including the
    current row, or only the rows ``before`` it; null where no value was seen yet.  The order must be total.
    """
    spark, agg = df.sparkSession, {"sum": F.sum, "max": F.max}[how]
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once, so that both passes see the same ranges.
    dealt = checkpointed(df.repartitionByRange(ranges, *partition, *order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(*partition).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    held = (dealt.groupBy(*partition, "_range").agg(agg(col).alias("_total"))
            .withColumn("_held", agg("_total").over(earlier)).where("_held is not null")
            .select(*[F.col(c).alias(f"_key{i}") for i, c in enumerate([*partition, "_range"])], "_held"))
    own = (Window.partitionBy(*partition, "_range").orderBy(*order)
           .rowsBetween(Window.unboundedPreceding, -1 if before else Window.currentRow))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_key{i}")) for i, c in enumerate([*partition, "_range"])])
    within = dealt.withColumn("_own", agg(col).over(own)).join(held, same, "left")
    both = F.greatest("_own", "_held") if how == "max" else F.coalesce(F.col("_own") + F.col("_held"), "_own", "_held")
    return within.select(*df.columns, both.alias(out))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in a total order (Spark plans a map-side top-k)."""
    return df.orderBy(*order).limit(k)
