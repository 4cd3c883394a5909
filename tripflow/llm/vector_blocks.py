"""Search a stated set of query vectors against all vectors, block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Vectors and queries that one task holds at once.
BLOCK_ROWS = 8192
QUERY_ROWS = 1024


def usable(vector: str, zero: bool) -> Column:
    """Whether a vector has components, all of them finite; ``zero``: whether all may be zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    known = F.col(vector).isNotNull() & (F.size(vector) > 0) & finite
    return F.coalesce(known if zero else known & F.exists(vector, lambda x: x != 0), F.lit(False))


def _once(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block by id; of rows with the same id, the one with the smallest vector stays."""
    if rows["id"].duplicated().any():
        rows = rows.assign(key=rows["vector"].map(tuple)).sort_values(["id", "key"]).drop_duplicates("id")
    rows = rows.sort_values("id")
    return rows["id"].to_numpy(np.int64), np.stack(rows["vector"].to_numpy())


def search_blocks(vectors: DataFrame, queries: Column, prepare: Callable, most: int, score: str) -> DataFrame:
    """The ``most`` best matches of each query among all vectors but its own: ``query_id, rank, vec_id, score``.

    ``vectors`` has the columns ``id`` (long) and ``vector`` (array of numbers); ``queries`` is a
    condition on them.  Vectors are compared with those of equal length.  ``prepare(ids, vectors)``
    gets a block's vectors and returns a function from a query's id and vector to the positions and
    scores of candidates that hold the block's ``most`` best.  Higher scores come first, ties by
    smaller id.
    """
    rows = vectors.where("id is not null").withColumn("length", F.size("vector"))
    total, asked = rows.agg(F.count("*"), F.count_if(queries)).first()
    blocks, batches = max(1, -(-total // BLOCK_ROWS)), max(1, -(-asked // QUERY_ROWS))

    def part(of: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(of))

    def every(of: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(of - 1).cast("long")))

    held = rows.withColumn("block", part(blocks)).withColumn("batch", every(batches))
    sent = rows.where(queries).withColumn("batch", part(batches)).withColumn("block", every(blocks))

    def match(batch: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(batch) and len(block):
            ids, own = _once(block)
            search = prepare(ids, own)
            for query, vector in zip(*_once(batch)):
                at, scores = search(query, vector)
                other = ids[at] != query
                at, scores = at[other], scores[other]
                best = np.lexsort((ids[at], -scores))[:most]
                found.append((query, ids[at[best]], scores[best]))
        return pd.DataFrame(found, columns=["query_id", "ids", "scores"])

    keys = ["length", "block", "batch"]
    matches = (sent.groupBy(*keys).cogroup(held.groupBy(*keys))
               .applyInPandas(match, f"query_id long, ids array<long>, scores array<{score}>"))
    pairs = F.flatten(F.collect_list(F.transform(
        F.arrays_zip("ids", "scores"), lambda x: F.struct((-x["scores"]).alias("down"), x["ids"].alias("vec_id")))))
    best = matches.groupBy("query_id").agg(F.slice(F.array_sort(pairs), 1, most).alias("best"))
    return (best.select("query_id", F.posexplode("best").alias("place", "match"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "match.vec_id", (-F.col("match.down")).alias("score")))
