"""Approximate nearest neighbours by inner product, with multi-index hashing of learned binary codes.

Vectors are placed on a sphere so that a larger inner product means a smaller angle, rotated by a
learned rotation and cut to 64 signs.  Each code's eight bytes are indexed apart.  By the pigeonhole
principle a code within r bits of a query's has a byte within r // 8 bits of the query's byte, so
probing such bytes retrieves every code within the radius.  Retrieved codes are ranked by the original
vectors, and the radius grows until the neighbours found make closer ones unlikely outside it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.vector_blocks import search_blocks, usable

BITS = 64
# Rows that the rotation is learned from, about; all rows are indexed.
SAMPLE_ROWS = 10_000
# Standard deviations of a code distance by which the radius exceeds the expected distance of the last neighbour.
MARGIN = 1.25
_MASKS = [np.flatnonzero(np.bitwise_count(np.arange(256, dtype=np.uint8)) == d) for d in range(9)]


def on_sphere(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Unit vectors with one more component, whose angles to a query order the vectors by inner product."""
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", scaled, scaled)))
    return np.c_[scaled, rest]


def learn_rotation(points: np.ndarray, turns: int = 30) -> np.ndarray:
    """Directions whose signs lose little of the points: principal axes, rotated towards the corners of the cube.

    Short vectors get several rotations, each from another start, until there are 64 directions.
    """
    random, length = np.random.default_rng(7), points.shape[1]
    axes = np.linalg.eigh(points.T @ points)[1][:, ::-1]
    found = np.zeros((length, 0))
    while found.shape[1] < BITS:
        own = axes[:, :min(length, BITS - found.shape[1])]
        seen = points @ own
        rotation = np.linalg.qr(random.normal(size=(own.shape[1],) * 2))[0]
        for _ in range(turns):
            u, _, v = np.linalg.svd(np.sign(seen @ rotation).T @ seen)
            rotation = (u @ v).T
        found = np.c_[found, own @ rotation]
    return found


class CodeIndex:
    """A block of vectors, indexed by the bytes of their codes."""

    def __init__(self, vectors: np.ndarray, rotation: np.ndarray, longest: float, most: int):
        self.vectors, self.rotation, self.longest, self.most = vectors.astype(float), rotation, longest, most
        codes = np.packbits(on_sphere(self.vectors, longest) @ rotation > 0, axis=1)
        self.codes = codes.view(np.uint64).ravel()
        self.lists = []
        for byte in codes.T:
            order = np.argsort(byte, kind="stable")
            self.lists.append(np.split(order, np.searchsorted(byte[order], np.arange(1, 256))))

    def search(self, query: int, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and inner products of the vectors whose codes lie within the final radius of the query's."""
        vector = vector.astype(float)
        length = np.sqrt(vector @ vector)
        code = np.packbits(np.r_[vector / length, 0] @ self.rotation > 0)
        away = np.full(len(self.codes), BITS + 1)
        at, scores, ranked = np.zeros(0, np.int64), np.zeros(0), -1
        for step in range(9):
            probed = [lists[value] for lists, own in zip(self.lists, code.tolist()) for value in (own ^ _MASKS[step]).tolist()]
            new = np.concatenate(probed)
            away[new] = np.bitwise_count(self.codes[new] ^ code.view(np.uint64)[0])
            reach = 8 * step + 7  # every code up to this distance has been retrieved
            while ranked < reach:
                needed = self._radius(scores, length)
                if needed <= ranked:
                    return self._exact(at, scores, vector)
                # A first look at few codes may show that a small radius will do.
                radius = min(reach, needed, ranked + 4 if len(scores) > self.most else reach)
                near = np.flatnonzero((away > ranked) & (away <= radius))
                at, ranked = np.r_[at, near], radius
                scores = np.r_[scores, self.vectors[near] @ vector]
        return self._exact(at, scores, vector)

    def _exact(self, at: np.ndarray, scores: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best candidates with scores that are equal for equal vectors, which matrix products don't ensure."""
        if len(scores) > self.most:
            last = np.partition(scores, -self.most - 1)[-self.most - 1]
            at = at[scores >= last - 1e-9 * max(1.0, np.abs(scores).max())]
        return at, (self.vectors[at] * vector).sum(axis=1)

    def _radius(self, scores: np.ndarray, length: float) -> int:
        """Distance within which the codes of closer neighbours than the last one found are expected."""
        if len(scores) <= self.most:
            return BITS
        last = np.partition(scores, -self.most - 1)[-self.most - 1]  # one more, as the query itself may be among them
        share = np.arccos(np.clip(last / (length * self.longest), -1, 1)) / np.pi
        return int(np.ceil(BITS * share + MARGIN * np.sqrt(BITS * share * (1 - share))))


def nearest_vectors(table: DataFrame, queries: Column, most: int = 20, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """The ``most`` vectors found with the largest inner product to each query vector, itself excluded.

    Returns ``query_id, rank, vec_id, score``, nearest first, ties to the smaller id; the score is the
    inner product of the original vectors in double precision.  ``queries`` is a condition on ``id`` that
    picks the query rows.  Null, empty and zero vectors, and those with null or non-finite components,
    take no part, nor do rows with a null id.  Rows with the same id count once.  Vectors of different
    length are never matched.  A query without candidates has no rows.
    """
    rows = table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")) \
        .where(usable("vector", zero=False)).withColumn("vector", F.col("vector").cast("array<double>"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    total, longest = rows.agg(F.count("*"), F.sqrt(F.max(square))).first()
    share = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) < 1_000_000 * SAMPLE_ROWS / max(total, 1)
    sample: dict[int, list] = {}
    for row in rows.where(share).select("vector").toLocalIterator():
        sample.setdefault(len(row.vector), []).append(row.vector)
    rotations = {length: learn_rotation(on_sphere(np.array(own), longest)) for length, own in sample.items()}

    def prepare(ids: np.ndarray, vectors: np.ndarray) -> Callable:
        length = vectors.shape[1]
        # A length that the sample missed is rare enough for a rotation learned from the block.
        rotation = rotations[length] if length in rotations else learn_rotation(on_sphere(vectors, longest))
        return CodeIndex(vectors, rotation, longest, most).search

    return search_blocks(rows, queries, prepare, most, "double")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every 20th embedding."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_vectors(table, F.col("id") % 20 == 0)
