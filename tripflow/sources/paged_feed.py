"""A paged JSON feed: pages 1, 2, ... per endpoint, read until the first empty page.

``feed_objects`` works on fetched pages held as rows (endpoint, page, body);
the data-driven schema step mirrors how a loader names and types fields it
has not been told about: field types come from the data, fields that are null
in every object are left out, and names become snake case.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators.joins import broadcast_if_small
from tripflow.schemas import FEED_TRIPS
from tripflow.session import checkpointed

# Whole numbers by meaning; every other number of the feed is a double, even if all its values are whole.
WHOLE_NUMBERS = ("passenger_count",)


def _elements(body: str) -> Column:
    """Number of elements of a page's JSON array; null if the page is missing or no array."""
    return F.array_size(F.try_variant_get(F.try_parse_json(F.col(body)), "$", "array<variant>"))


def first_ends(pages: DataFrame, endpoint: str = "endpoint", page: str = "page", body: str = "body") -> DataFrame:
    """Per endpoint its first empty page and its first broken one (missing or no JSON array), null if none."""
    sized = pages.select(endpoint, page, _elements(body).alias("_size"))
    return sized.groupBy(endpoint).agg(F.min(F.when(F.col("_size") == 0, F.col(page))).alias("empty"),
                                       F.min(F.when(F.col("_size").isNull(), F.col(page))).alias("broken"))


def pages_before_first_empty(pages: DataFrame, endpoint: str = "endpoint", page: str = "page",
                             body: str = "body") -> DataFrame:
    """Pages that precede the first empty page of their endpoint; later pages are stale and ignored.

    Only an empty JSON array ends an endpoint.  A page before it that is no
    array stops the job.  The first empty page per endpoint is a grouped
    minimum (combined map-side, so a large endpoint is no hot spot), joined
    back on the endpoint.
    """
    ends = first_ends(pages, endpoint, page, body).select(endpoint, "empty", "broken")
    joined = pages.join(broadcast_if_small(ends), endpoint, "left")
    sound = F.when(F.col("broken").isNull() | (F.col("broken") > F.col("empty")), F.lit(True)).otherwise(F.raise_error(
        F.concat(F.lit("page is no JSON array: "), F.col(endpoint), F.lit(" "), F.col("broken").cast("string"))).cast("boolean"))
    before = F.col("empty").isNull() | (F.col(page) < F.col("empty"))
    return joined.where(before & sound).select(*pages.columns)


def snake_case(name: str) -> str:
    """Trip_Pickup_DateTime → trip_pickup_date_time; Tip_Amt → tip_amt."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name)
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", s)
    s = re.sub(r"[^0-9a-zA-Z]+", "_", s).strip("_").lower()
    return re.sub(r"_+", "_", s)


def normalized_names(names: list[str]) -> dict[str, str]:
    """Source name → snake-case name; two names normalising alike is an error."""
    out: dict[str, str] = {}
    seen: dict[str, str] = {}
    for n in names:
        s = snake_case(n)
        if s in seen:
            raise ValueError(f"fields {seen[s]!r} and {n!r} both normalise to {s!r}")
        seen[s] = n
        out[n] = s
    return out


def _object_fields(schema_text: str) -> list[tuple[str, str]]:
    """(name, kind) pairs of a variant OBJECT<...> schema string."""
    inner = schema_text[schema_text.index("<") + 1: schema_text.rindex(">")]
    fields, depth, current = [], 0, ""
    for ch in inner + ",":
        if ch == "," and depth == 0:
            if current.strip():
                name, kind = current.split(":", 1)
                fields.append((name.strip().strip("`"), kind.strip()))
            current = ""
            continue
        depth += ch in "<("
        depth -= ch in ">)"
        current += ch
    return fields


def _target_type(name: str, kind: str) -> str | None:
    if kind == "VOID":
        return None
    if kind in ("BIGINT", "INT", "SMALLINT", "TINYINT"):
        return "bigint" if snake_case(name) in WHOLE_NUMBERS else "double"
    if kind in ("DOUBLE", "FLOAT") or kind.startswith("DECIMAL"):
        return "double"
    if kind == "BOOLEAN":
        return "boolean"
    return "string"


def feed_objects(pages: DataFrame, body: str = "body") -> DataFrame:
    """One row per object of the pages, with snake-case names and types taken from the data.

    The schema is the merge of every object's JSON shape, computed by one
    distributed aggregate; only that schema text reaches the driver.  Text
    fields named like date-times are parsed as wall-clock timestamps.  Without any object, the columns are the
    declared ones; an element that is no object raises ValueError.
    """
    # Parsed once; the schema, the field order and the rows come from the checkpoint.
    texts = pages.select(F.explode(F.from_json(F.col(body), "array<string>")).alias("_text"))
    objects = checkpointed(texts.select(F.parse_json("_text").alias("_obj"), F.json_object_keys("_text").alias("_keys")))
    schema_text = objects.agg(F.schema_of_variant_agg("_obj")).first()[0]
    if schema_text in (None, "VOID"):
        return pages.sparkSession.createDataFrame([], FEED_TRIPS)
    if not schema_text.startswith("OBJECT"):
        raise ValueError(f"the feed holds elements that are no objects: {schema_text[:200]}")
    # Field order: where each field first appears within an object (one small grouped result).
    positions = (objects.select(F.posexplode("_keys").alias("pos", "key"))
                 .groupBy("key").agg(F.min("pos").alias("pos")).collect())
    order = {r["key"]: (r["pos"], r["key"]) for r in positions}
    fields = [(n, k) for n, k in _object_fields(schema_text) if _target_type(n, k)]
    fields.sort(key=lambda f: order.get(f[0], (1 << 30, f[0])))
    names = normalized_names([n for n, _ in fields])
    cols = []
    for n, k in fields:
        kind = _target_type(n, k)
        path = "$." + n if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", n) else f"$['{n}']"
        value = F.try_variant_get("_obj", path, kind)
        out = names[n]
        if kind == "string" and re.search(r"date_?time$", out):
            value = F.to_timestamp_ntz(value, F.lit("yyyy-MM-dd HH:mm:ss"))
        cols.append(value.alias(out))
    return objects.select(*cols)
