import math
import random

import numpy as np
from pyspark.sql import functions as F

from tablero.llm import vector_search
from tablero.llm.vector_search import NONE, BallTree, largest_products, usable, whole_numbers


def plain(rows, queries, k=5):
    found = {}
    for q, a in queries:
        scores = sorted((-sum(x * y for x, y in zip(a, b)), v) for v, b in rows if v != q and len(b) == len(a))
        found[q] = [(v, -s) for s, v in scores[:k]]
    return {q: best for q, best in found.items() if best}


def test_matches_brute_force_with_ties_and_several_shards(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(i, [rng.randrange(-3, 4) for _ in range(6)]) for i in range(1200)]
    rows += [(2000 + i, rows[7][1]) for i in range(300)] + [(5000, [1, 2]), (5050, [3, 4]), (6000, [9] * 9)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    monkeypatch.setattr(vector_search, "LEAF", 16)
    for shard, block in ((10_000, 4096), (200, 9)):
        monkeypatch.setattr(vector_search, "SHARD", shard)
        monkeypatch.setattr(vector_search, "QUERY_BLOCK", block)
        found = {}
        for r in largest_products(vectors, vectors.filter("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
            found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert found == plain(rows, [r for r in rows if r[0] % 50 == 0])


def test_bounds_skip_most_balls_of_clustered_vectors():
    rng = np.random.default_rng(5)
    vectors = (rng.normal(0, 1, (40, 8))[rng.integers(0, 40, 8000)] * 200 + rng.normal(0, 3, (8000, 8))).astype(np.int64)
    tree, ids = BallTree(np.arange(8000), vectors), np.arange(0, 8000, 400)
    scores, found = tree.search(ids, vectors[ids], 5, np.full(len(ids), NONE))
    for q, s, f in zip(ids, scores, found):
        products = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(8000), -products)) if i != q][:5]
        assert f.tolist() == order and s.tolist() == products[order].tolist()


def test_large_numbers_stay_exact():
    vectors = np.array([[2**30, 1], [2**30, 0], [2**30, 2]])
    scores, found = BallTree(np.arange(3), vectors).search(np.array([9]), vectors[:1], 2, np.array([NONE]))
    assert found.tolist() == [[2, 0]] and scores.tolist() == [[2**60 + 2, 2**60 + 1]]


def test_unusable_vectors_and_empty_tables(spark):
    rows = [(0, [0.5, -0.001]), (1, None), (2, [1.0, None]), (3, [math.nan, 1.0]), (4, [math.inf, 1.0]), (5, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    kept = table.filter(usable(F.col("embedding"))).select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    assert {r.vec_id: r.vector for r in kept.collect()} == {0: [128, -1], 5: [256, 256]}
    assert [tuple(r) for r in largest_products(kept, kept.filter("vec_id = 0")).collect()] == [(0, 1, 5, 128 * 256 - 256)]
    assert largest_products(kept.limit(0), kept.limit(0)).count() == 0
