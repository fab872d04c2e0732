"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablero.llm.frames import settle


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``links`` (columns ``a``, ``b``).

    ``component`` is the smallest node that can be reached.  Links to itself and
    repeated links change nothing; links with a null end are ignored; no links
    give no rows.

    Every round first hangs the larger neighbours of each node on its smallest
    one, then the smaller neighbours (large-star and small-star contraction),
    until each node hangs directly on its component.  The rounds grow with the
    logarithm of the longest path.  A node with very many links is only ever
    grouped by a minimum or met in a join that Spark can split."""
    edges = (links.filter("a <> b")
             .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())
    edges, before = settle(edges), None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if mark == before or mark[0] == 0:
            break
        before = mark
        edges = settle(_small_star(_large_star(edges)))
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    ends = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    least = ends.groupBy("u").agg(F.min("v").alias("m")).select(
        "u", F.least("u", "m").alias("m"))
    return (ends.filter("v > u").join(least, "u")
            .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    hung = edges.join(least, "hi").filter("lo <> m").select(
        F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return hung.union(least.select("hi", F.col("m").alias("lo"))).distinct()
