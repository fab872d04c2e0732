"""Exact search for the largest inner products, with ball trees.

Vectors are dealt into shards, and each shard gets a tree of balls.  For a query
no vector of a ball can score more than the centre's product plus the query's
length times the radius.  Balls whose bound is below the query's present k-th
score are skipped, the others are visited from the highest bound down.  Each
query first searches its own shard, and takes the k-th score found there along
to all others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablero.llm.frames import settle
from tablero.sources.tables import read_table

TOP = 5
LEAF = 128              # vectors of a ball that is not parted further
SHARD = 8192            # vectors of a shard
QUERY_BLOCK = 4096      # queries that search a shard together
EXACT = 2.0 ** 53       # whole numbers up to here are exact as doubles
NONE = np.iinfo(np.int64).min


class BallTree:
    """Balls over whole-number vectors; ``left`` is -1 for a leaf."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = LEAF):
        self.order = np.arange(len(ids))
        points, nodes, waiting = vectors.astype(np.float64), [], [(0, len(ids), -1, 0)]
        while waiting:
            start, end, parent, side = waiting.pop()
            rows = self.order[start:end]
            centre = points[rows].mean(axis=0)
            away = np.linalg.norm(points[rows] - centre, axis=1)
            if parent >= 0:
                nodes[parent][4 + side] = len(nodes)
            if end - start > leaf and away.max() > 0:
                # Part the ball halfway along the line through two far points.
                one = points[rows[away.argmax()]]
                two = points[rows[np.linalg.norm(points[rows] - one, axis=1).argmax()]]
                middle = (end - start) // 2
                self.order[start:end] = rows[np.argpartition(points[rows] @ (two - one), middle)]
                waiting += [(start, start + middle, len(nodes), 0), (start + middle, end, len(nodes), 1)]
            nodes.append([start, end, centre, away.max(), -1, -1])
        self.start, self.end, centres, self.radius, self.left, self.right = map(np.array, zip(*nodes))
        self.centres = np.stack(centres)
        self.ids, self.vectors = ids[self.order], vectors[self.order]

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int,
               floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best scores and ids for each query, ties by smaller id.

        ``floor`` is a score that a query has ``k`` of already; what is below
        need not be found.  A vector never meets the query of its own id.  Unused
        places hold the smallest number."""
        scores = np.full((len(queries), k), NONE)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)
        points = queries.astype(np.float64)
        lengths = np.linalg.norm(points, axis=1)
        exact = float(lengths.max(initial=0)) * np.linalg.norm(self.vectors.astype(np.float64), axis=1).max() < EXACT
        numbers = np.float64 if exact else np.int64
        # Down the tree, all queries level by level: (query, ball) pairs that may matter.
        rows, balls = np.arange(len(queries)), np.zeros(len(queries), np.int64)
        leaves = []
        while len(rows):
            bound = np.einsum("ij,ij->i", points[rows], self.centres[balls]) + lengths[rows] * self.radius[balls]
            bound += 1e-9 * np.abs(bound) + 1e-6
            open_ = bound >= floor[rows]
            rows, balls, bound = rows[open_], balls[open_], bound[open_]
            leaf = self.left[balls] < 0
            leaves.append((rows[leaf], balls[leaf], bound[leaf]))
            rows, balls = np.repeat(rows[~leaf], 2), np.stack(
                [self.left[balls[~leaf]], self.right[balls[~leaf]]], axis=1).ravel()
        rows, balls, bound = map(np.concatenate, zip(*leaves))
        order = np.lexsort((-bound, rows))
        rows, balls, bound = rows[order], balls[order], bound[order]
        turn = np.arange(len(rows)) - np.searchsorted(rows, rows)  # 0: a query's best ball
        for step in range(int(turn.max(initial=-1)) + 1):
            now = np.flatnonzero(turn == step)
            now = now[bound[now] >= np.maximum(floor[rows[now]], scores[rows[now], -1])]
            now = now[np.argsort(balls[now], kind="stable")]
            for part in np.split(now, np.flatnonzero(np.diff(balls[now])) + 1) if len(now) else []:
                here, ball = rows[part], slice(self.start[balls[part[0]]], self.end[balls[part[0]]])
                products = (queries[here].astype(numbers) @ self.vectors[ball].T.astype(numbers)).astype(np.int64)
                theirs = np.broadcast_to(self.ids[ball], products.shape)
                products = np.where(theirs == ids[here, None], NONE, products)
                both = np.concatenate([scores[here], products], axis=1)
                names = np.concatenate([found[here], theirs], axis=1)
                # Unused places and the query itself sort last; -NONE would overflow.
                best = np.lexsort((names, ~both), axis=1)[:, :k]
                scores[here] = np.take_along_axis(both, best, axis=1)
                found[here] = np.take_along_axis(names, best, axis=1)
        return scores, found


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def usable(vector: Column) -> Column:
    """Vectors that are not null and hold finite numbers only."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (
        F.abs(x.cast("double")) < float("inf")))


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: for each query the
    ``k`` vectors of other ids with the largest inner products, ties by smaller id.

    Both tables hold ``vec_id`` and ``vector`` (whole numbers); queries meet the
    vectors of their own length only.  With fewer than ``k`` others all are given.
    Of rows that share an id one counts; rows without an id take no part."""
    spark = vectors.sparkSession
    rows = settle(vectors.filter("vec_id is not null").select(
        F.col("vec_id").cast("long"), "vector", F.size("vector").alias("dims")))
    asked = settle(queries.filter("vec_id is not null").select(
        F.col("vec_id").cast("long").alias("query_id"), F.col("vector").alias("query"),
        F.size("vector").alias("dims")))
    shards = max(1, -(-rows.count() // SHARD))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))

    def deal(key: str, n: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    dealt = rows.select("*", deal("vec_id", shards).alias("shard"),
                        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = asked.select("*", deal("query_id", shards).alias("home"), deal("query_id", blocks).alias("block"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        left, right = left.drop_duplicates("vec_id"), right.drop_duplicates("query_id")
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        tree = BallTree(left["vec_id"].to_numpy(), np.stack(left["vector"]))
        ids = right["query_id"].to_numpy()
        scores, found = tree.search(ids, np.stack(right["query"]), k, right["floor"].to_numpy())
        row, place = np.nonzero(scores != NONE)
        return pd.DataFrame({"query_id": ids[row], "vec_id": found[row, place], "score": scores[row, place]})

    def meet(some: DataFrame) -> DataFrame:
        keys = ["dims", "shard", "block"]
        return dealt.groupBy(*keys).cogroup(some.groupBy(*keys)).applyInPandas(
            search, "query_id long, vec_id long, score long")

    own = settle(meet(asked.select("*", F.col("home").alias("shard"), F.lit(int(NONE)).alias("floor"))))
    if shards > 1:
        reached = own.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n"))
        others = (asked.join(reached, "query_id", "left")
                  .withColumn("floor", F.when(F.col("n") >= k, F.col("least")).otherwise(int(NONE)))
                  .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
                  .filter("shard <> home")
                  .select("query_id", "query", "dims", "home", "block", "shard", "floor"))
        own = own.union(meet(others))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (own.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five largest inner products for every fiftieth embedding."""
    rows = read_table(spark, root, "embeddings", ["vec_id", "embedding"]).filter(
        usable(F.col("embedding"))).select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return largest_products(rows, rows.filter("vec_id % 50 = 0"))
