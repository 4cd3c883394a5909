"""Exact top-k search by integer inner product, with a table of distances to pivots.

Vectors get one more component that makes them equally long; then the largest inner product is the
smallest distance.  Distances between the vectors and many pivots are computed once.  By the triangle
inequality, each pivot bounds a vector's distance to a query from below, and the largest of these
bounds is its rank in line: candidates are evaluated in that order until no bound can beat the results.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.vector_blocks import search_blocks, usable

PIVOTS = 32
# Candidates evaluated between two looks at the bounds.
STRIDE = 512


class PivotTable:
    """A block of whole-number vectors with their distances to pivots."""

    def __init__(self, vectors: np.ndarray, most: int):
        self.vectors, self.most = vectors, most
        self.real = vectors.astype(float)
        # Double precision holds every partial sum exactly while it stays below 2^53.
        self.largest = np.abs(self.real).max()
        square = np.einsum("ij,ij->i", self.real, self.real)
        self.radius = square.max()
        self.points = np.c_[self.real, np.sqrt(self.radius - square)]
        chosen = [int(square.argmax())]
        nearest = np.full(len(vectors), np.inf)
        table = []
        while True:  # each next pivot is the point farthest from those before it
            table.append(np.sqrt(((self.points - self.points[chosen[-1]]) ** 2).sum(axis=1)))
            nearest = np.minimum(nearest, table[-1])
            if len(chosen) == PIVOTS or not nearest.max() > 0:
                break
            chosen.append(int(nearest.argmax()))
        self.pivots, self.table = self.points[chosen], np.array(table)

    def search(self, query: int, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of evaluated candidates, among them the best ones."""
        real = vector.astype(float)
        own = np.sqrt(((self.pivots - np.r_[real, 0]) ** 2).sum(axis=1))
        bound = np.zeros(len(self.vectors))
        for to_query, distances in zip(own, self.table):
            np.maximum(bound, np.abs(distances - to_query), out=bound)
        reach = real @ real + self.radius
        # The highest score that a candidate can have, with room for rounding.
        highest = (reach - bound ** 2) / 2 + 1e-9 * reach + 0.5
        order = np.argsort(-highest, kind="stable")
        exact = self.largest * np.abs(real).max() * len(real) < 2 ** 53
        scores = np.zeros(0, np.int64)
        for start in range(0, len(order), STRIDE):
            if len(scores) > self.most:  # one more, as the query itself may be among them
                last = np.partition(scores, -self.most - 1)[-self.most - 1]
                if highest[order[start]] < last:
                    break
            at = order[start:start + STRIDE]
            new = (self.real[at] @ real).astype(np.int64) if exact else self.vectors[at] @ vector
            scores = np.r_[scores, new]
        return order[:len(scores)], scores


def exact_top_vectors(table: DataFrame, queries: Column, most: int = 10, id_column: str = "vec_id",
                      vector_column: str = "vector") -> DataFrame:
    """The ``most`` vectors with the highest inner product to each query vector, itself excluded, exactly.

    Vectors are arrays of whole numbers whose inner products fit a long.  Returns ``query_id, rank,
    vec_id, score``, highest first, ties to the smaller id.  ``queries`` is a condition on ``id`` that picks
    the query rows.  Null and empty vectors and those with null components take no part, nor do rows with
    a null id.  Rows with the same id count once.  Vectors of different length are never matched.  A query
    without candidates has no rows.
    """
    rows = table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")) \
        .where(usable("vector", zero=True)).withColumn("vector", F.col("vector").cast("array<long>"))

    def prepare(ids: np.ndarray, vectors: np.ndarray) -> Callable:
        return PivotTable(vectors, most).search

    return search_blocks(rows, queries, prepare, most, "long")


def whole_numbers(table: DataFrame, column: str, scale: int = 1024) -> DataFrame:
    """Turn each component of usable vectors into floor(scale * component); other vectors become null."""
    scaled = F.transform(column, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    return table.withColumn(column, F.when(usable(column, zero=True), scaled))


def embedding_top_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every 100th embedding by the inner product of components in 1024ths."""
    table = whole_numbers(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "embedding")
    return exact_top_vectors(table, F.col("id") % 100 == 0, vector_column="embedding")
