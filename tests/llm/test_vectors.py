"""Vector searches against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.llm import vector_blocks
from tripflow.llm.exact_top_vectors import exact_top_vectors, whole_numbers
from tripflow.llm.nearest_vectors import nearest_vectors

SCHEMA = "vec_id long, embedding array<double>, length string, block string"


@pytest.fixture()
def vectors(monkeypatch):
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", 150)
    monkeypatch.setattr(vector_blocks, "QUERY_ROWS", 20)
    points = np.random.default_rng(1).normal(size=(600, 24)) * np.random.default_rng(2).uniform(0.5, 2, (600, 1))
    points[100:160] = points[100]  # equal scores
    return points


def table(spark, points):
    rows = [(i, p.tolist(), "x", "y") for i, p in enumerate(points)]
    odd = [(9000, None), (9010, []), (9020, [None] * 24), (9030, [float("nan")] * 24), (9040, [float("inf")] * 24), (None, [1.0] * 24)]
    return spark.createDataFrame(rows + [(i, v, None, None) for i, v in odd] + rows[:3], SCHEMA)


def matches(result):
    found = {}
    for row in sorted(result.collect(), key=lambda row: (row.query_id, row.rank)):
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(found[row.query_id])
    return found


def test_exact_search_equals_brute_force(spark, vectors):
    found = matches(exact_top_vectors(whole_numbers(table(spark, vectors), "embedding"), F.col("id") % 10 == 0,
                                      vector_column="embedding"))
    whole = np.floor(1024 * vectors).astype(int)
    assert sorted(found) == list(range(0, 600, 10))
    for query, got in found.items():
        scores = whole @ whole[query]
        assert got == [(int(i), int(scores[i])) for i in np.lexsort((np.arange(600), -scores)) if i != query][:10]


def test_approximate_search_finds_nearly_all(spark, vectors):
    found = matches(nearest_vectors(table(spark, vectors), F.col("id") % 10 == 0, most=20))
    hits = []
    for query, got in found.items():
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != query][:20]
        hits.append(len(set(best) & {i for i, _ in got}) / 20)
        assert len(got) == 20 and all(abs(score - scores[i]) < 1e-9 for i, score in got)
    assert len(found) == 60 and np.mean(hits) >= 0.9


def test_few_or_no_candidates(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0, 1.0]), (2, [1.0]), (3, [0.0, 0.0])], "vec_id long, embedding array<double>")
    assert matches(nearest_vectors(few, F.col("id") < 9)) == {0: [(1, 5.0)], 1: [(0, 5.0)]}
    assert nearest_vectors(few.where("vec_id < 0"), F.col("id") < 9).count() == 0
    assert exact_top_vectors(few.where("vec_id < 0"), F.col("id") < 9, vector_column="embedding").count() == 0
