"""Joins between trips and their small lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped whole to every task.  Above it the
# join falls back to a shuffled sort-merge join chosen by Spark.
BROADCAST_MAX_ROWS = 2_000_000


# Outcome of size checks by the plan's semantic hash and its input files, so a
# loop that joins the same lookup many times checks it once, while a lookup
# whose files change is checked again.
_SIZE_CHECKS: dict[tuple, bool] = {}


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the side turns out to be large; then the plan keeps a shuffle join.
    """
    key = (df.semanticHash(), tuple(sorted(df.inputFiles())), max_rows)
    small = _SIZE_CHECKS.get(key)
    if small is None:
        small = df.limit(max_rows + 1).count() <= max_rows
        if len(_SIZE_CHECKS) > 10_000:
            _SIZE_CHECKS.clear()
        _SIZE_CHECKS[key] = small
    return F.broadcast(df) if small else df


def join_lookup(fact: DataFrame, dim: DataFrame, fk: str, pk: str, how: str = "left") -> DataFrame:
    """Many-to-one equi-join of a fact to a lookup on ``fact.fk = dim.pk``; the key column is dropped."""
    dim = broadcast_if_small(dim)
    return fact.join(dim, fact[fk] == dim[pk], how).drop(dim[pk])


def zones_for(zones: DataFrame, prefix: str, key: str = "locationid",
              columns: tuple[str, ...] = ("borough", "zone")) -> DataFrame:
    """The zone lookup with its columns renamed for one role (pickup or dropoff)."""
    return zones.select(F.col(key).alias(f"_{prefix}_zone_id"),
                        *[F.col(c).alias(f"{prefix}_{c}") for c in columns])


def join_zones(trips: DataFrame, zones: DataFrame, pickup_col: str, dropoff_col: str,
               how: str = "left", key: str = "locationid",
               columns: tuple[str, ...] = ("borough", "zone")) -> DataFrame:
    """Attach pickup and dropoff zone attributes; ``how='inner'`` drops a trip if either end is unknown."""
    for prefix, col in (("pickup", pickup_col), ("dropoff", dropoff_col)):
        side = broadcast_if_small(zones_for(zones, prefix, key, columns))
        trips = trips.join(side, trips[col] == side[f"_{prefix}_zone_id"], how).drop(f"_{prefix}_zone_id")
    return trips


def join_default_key(trips: DataFrame, payments: DataFrame, fk: str = "payment_type",
                     pk: str = "payment_type", label: str = "description",
                     out: str = "payment_type_description", default_code: int = 0,
                     default_label: str = "Unknown") -> DataFrame:
    """Replace a null code by ``default_code`` and attach its label, ``default_label`` when unmatched."""
    trips = trips.withColumn(fk, F.coalesce(F.col(fk), F.lit(default_code)))
    side = broadcast_if_small(payments.select(F.col(pk).alias("_code"), F.col(label).alias("_label")))
    return (trips.join(side, trips[fk] == side["_code"], "left")
            .withColumn(out, F.coalesce(F.col("_label"), F.lit(default_label)))
            .drop("_code", "_label"))


def join_default_label(trips: DataFrame, lookup: DataFrame, fk: str, pk: str, label: str,
                       out: str, default_label: str = "unknown") -> DataFrame:
    """Attach a lookup label on the raw code; a null or unmatched code gets ``default_label``."""
    side = broadcast_if_small(lookup.select(F.col(pk).alias("_code"), F.col(label).alias("_label")))
    return (trips.join(side, trips[fk] == side["_code"], "left")
            .withColumn(out, F.coalesce(F.col("_label"), F.lit(default_label)))
            .drop("_code", "_label"))


def rows_at_max(df: DataFrame, col: str, cap: float | None = None) -> DataFrame:
    """All rows whose ``col`` equals the largest value at most ``cap``; ties are all kept."""
    candidates = df.where(F.col(col) <= cap) if cap is not None else df
    top = candidates.agg(F.max(col).alias("_top"))  # exactly one row
    return df.join(F.broadcast(top), F.col(col) == F.col("_top"), "left_semi")


def newer_than(df: DataFrame, target: DataFrame | None, ts: str) -> DataFrame:
    """Rows strictly later than the target's latest ``ts``; an empty or missing target keeps all rows.

    The latest time is a scalar subquery of the plan, found by the same job that reads the rows.
    """
    if target is None:
        return df
    mark = target.agg(F.max(ts)).scalar()
    return df.where(mark.isNull() | (F.col(ts) > mark))
