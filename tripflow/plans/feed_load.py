"""Load a paged feed into a table bit by bit: what is loaded is remembered for each endpoint."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.sinks.writers import BATCH, drop_table, table_exists, write_batch
from tripflow.sources.paged_feed import feed_objects, first_ends
from tripflow.sources.paged_http import DEFAULT_URL, fetch_pages


class IncompleteFeed(ValueError):
    """An endpoint came to no end; the pages before the gap are loaded."""


def state_table(table: str) -> str:
    """The table with the pages that ``table`` holds: ``endpoint, page, row_count, batch_id``.

    ``batch_id`` is the number of the load that added the page.  An endpoint's last row is its empty page.
    """
    return f"{table}_loaded_pages"


def loaded_pages(spark: SparkSession, table: str) -> DataFrame:
    """The pages whose rows ``table`` holds."""
    return spark.table(state_table(table)).where("row_count > 0")


def load_new_pages(spark: SparkSession, endpoints: Sequence[str], table: str, url: str = DEFAULT_URL,
                   full_refresh: bool = False, max_page: int = 100_000) -> DataFrame:
    """Add the trips of pages that ``table`` doesn't hold yet; return all its trips.

    Each endpoint goes on after its last loaded page, until its first empty page.  If a page before that is
    missing or broken, or none of the first ``max_page`` is empty, the pages before the gap are loaded and
    ``IncompleteFeed`` is raised; the next load goes on from there.  A load that dies half-way is replaced
    by the next one, so no trip is there twice.  ``full_refresh`` drops trips and load state first.
    """
    state = state_table(table)
    if full_refresh:
        drop_table(spark, state)
        drop_table(spark, table)
    done, number = {}, 0
    if table_exists(spark, state):
        held = spark.table(state)
        number = (held.agg(F.max(BATCH)).first()[0] or 0) + 1
        # One small row for each endpoint.
        done = {row["endpoint"]: row for row in held.groupBy("endpoint").agg(
            F.max("page").alias("page"), (F.min("row_count") == 0).alias("ended")).collect()}
    starts = {e: done[e]["page"] + 1 if e in done else 1 for e in endpoints if e not in done or not done[e]["ended"]}
    pages, failed = fetch_pages(spark, starts, url, max_page=max_page)
    ends = first_ends(pages).select("endpoint", F.least("empty", "broken").alias("end"), "empty")
    # Pages up to the first gap; the first empty page ends an endpoint and is remembered too.
    sound = pages.join(ends, "endpoint").where((F.col("end").isNull()) | (F.col("page") < F.col("end"))
                                               | ((F.col("page") == F.col("empty")) & (F.col("empty") == F.col("end"))))
    write_batch(feed_objects(sound.select("body")), table, number)
    size = F.array_size(F.try_variant_get(F.try_parse_json("body"), "$", "array<variant>")).cast("long")
    write_batch(sound.select("endpoint", "page", size.alias("row_count")), state, number)
    if failed:
        raise IncompleteFeed(f"feed is incomplete: {dict(list(failed.items())[:5])}")
    return spark.table(table).drop(BATCH)
