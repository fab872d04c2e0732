"""A Merkle manifest: one hash that stands for a whole table of documents, and a
proof for each document that it belongs to it.

Each document is a leaf.  Within a language leaves stand in the order of their
ids, and eight neighbours at a time are hashed into one node until one is left;
the languages' last nodes are hashed together in the same way.

No table is sorted to number the leaves.  The ids of a language are merged into a
bitmap, kept as those words of 64 bits that have any, and a directory holds how
many ids lie before each word.  An id's number is what the directory says plus the
bits before its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablero.llm.frames import settle

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN = 8  # nodes hashed into one; a power of two
FAN_BITS = 3

# Stands for null ids, which come first; rows that share an id are told apart anyway.
NO_ID = -(1 << 63)


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts one after the other."""
    return F.sha2(F.concat(*parts), 256)


def leaf(fields: Sequence[Column]) -> Column:
    """Hash of a row: each field as its length in bytes, ':' and its value, or '-' for null."""
    texts = [c.cast("string") for c in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                    for t in texts])


def manifest(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the columns to ``keep``, ``leaf``, ``subroot`` (of the language),
    ``root`` and ``siblings``: for each level up to the root what stands before and
    after the own hash.

    ``docs`` has the columns of ``FIELDS``.  Null ids come first, and so does the null
    language.  Rows that share an id in a language stand in the order of their
    hashes; rows that are equal in all fields are one leaf.  No documents give no rows.
    A column to keep that has the name of a result is replaced by it."""
    kept = ["doc_id", *[c for c in keep if c not in ("doc_id", "leaf", "subroot", "root", "siblings")]]
    rows = settle(docs.select(
        F.struct(*kept).alias("kept"), leaf([F.col(c) for c in FIELDS]).alias("hash"),
        F.when(F.col("lang").isNull(), "").otherwise(F.concat(F.lit("="), "lang")).alias("tree"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id")))
    placed, nodes = _place(rows)
    levels, tops = _grow(nodes)
    in_order = Window.orderBy("tree")  # one row for each language
    languages = settle(tops.select(
        F.lit("").alias("tree"), F.col("tree").alias("language"), "hash",
        (F.row_number().over(in_order) - 1).cast("long").alias("place"), F.count("*").over(Window.partitionBy()).alias("size")))
    upper, root = _grow(languages)
    none = F.array().cast("array<struct<before:string,after:string>>")
    above = _with_siblings(languages, upper, root.select(
        "tree", F.col("hash").alias("root"), F.lit("").alias("subroot"), none.alias("siblings")))
    bases = above.select(F.col("language").alias("tree"), "root", F.col("hash").alias("subroot"), "siblings")
    return _with_siblings(placed, levels, settle(bases)).select(
        "kept.*", F.col("hash").alias("leaf"), "subroot", "root", "siblings")


def fold(own: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(siblings, own, lambda found, level: digest(level["before"], found, level["after"]))


def siblings_digest(siblings: Column) -> Column:
    """One hash of all siblings, from the leaf's neighbours up, left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda x: F.concat(x["before"], x["after"])), ""), 256)


def _place(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with their ``place`` among the leaves of their tree and its ``size``; and
    the leaves, each once."""
    rows = rows.withColumn("word", F.shiftright("id", 6))
    bit = F.expr("shiftleft(1L, cast(id & 63 as int))")
    words = settle(rows.groupBy("tree", "word").agg(F.bit_or(bit).alias("bits"), F.count("*").alias("n")))
    shared = words.filter("n > bit_count(bits)").select("tree", "word")
    within = F.expr("bit_count(bits & ~shiftleft(-1L, cast(id & 63 as int)))").cast("long")
    if shared.isEmpty():
        placed = settle(rows.join(_directory(words), ["tree", "word"])
                        .select("kept", "tree", "hash", "size", (F.col("before") + within).alias("place")))
        return placed, placed
    # Some ids belong to several rows: number the rows of their words by id and hash.
    leaves = settle(rows.join(shared, ["tree", "word"], "left_semi").select("tree", "word", "id", "hash").distinct())
    parts = leaves.groupBy("tree", "word", "id", F.substring("hash", 1, 3).alias("part")).agg(F.count("*").alias("n"))
    parts = parts.withColumn("ahead", _sum_before(["tree", "word"], ["id", "part"]))
    order = Window.partitionBy("tree", "word", "id", "part").orderBy("hash")
    leaves = (leaves.withColumn("part", F.substring("hash", 1, 3)).withColumn("number", F.row_number().over(order) - 1)
              .join(parts.drop("n"), ["tree", "word", "id", "part"])
              .select("tree", "word", "id", "hash", (F.col("ahead") + F.col("number")).alias("inside")))
    counts = leaves.groupBy("tree", "word").agg(F.count("*").alias("leaves"))
    words = words.join(counts, ["tree", "word"], "left").withColumn("n", F.coalesce("leaves", "n")).drop("leaves")
    placed = settle(rows.join(_directory(words), ["tree", "word"]).join(leaves, ["tree", "word", "id", "hash"], "left")
                    .select("kept", "tree", "hash", "size",
                            (F.col("before") + F.coalesce("inside", within)).alias("place")))
    return placed, placed.dropDuplicates(["tree", "place"])


def _sum_before(keys: list[str], order: list[str]) -> Column:
    """Sum of ``n`` over the rows before this one."""
    window = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("n").over(window), F.lit(0))


def _directory(words: DataFrame) -> DataFrame:
    """Words with the number of leaves ``before`` them in their tree and its ``size``.

    Words are counted in blocks of ids that agree in all but 16 bits, the blocks in
    larger ones, and so on: no more than 65,536 of them are ever summed up in one
    place, however the ids are spread."""
    levels = [words.withColumn("key", F.col("word")).withColumn("block", F.shiftright("word", 10))]
    for _ in range(3):
        upper = levels[-1].groupBy("tree", F.col("block").alias("key")).agg(F.sum("n").alias("n"))
        levels.append(upper.withColumn("block", F.shiftright("key", 16)))
    levels[-1] = levels[-1].withColumn("block", F.lit(0))  # these are all there are
    sizes = F.sum("n").over(Window.partitionBy("tree"))
    found = levels.pop().select("tree", "key", _sum_before(["tree"], ["key"]).alias("before"), sizes.alias("size"))
    for level in reversed(levels):
        inner = level.withColumn("inner", _sum_before(["tree", "block"], ["key"]))
        found = (inner.join(found.withColumnRenamed("key", "block"), ["tree", "block"])
                 .withColumn("before", F.col("before") + F.col("inner")).drop("inner", "block", "n"))
    return found.drop("key")


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels above ``nodes`` (tree, place, size, hash), each node with the hashes
    in its ``slots``; and the last node of each tree."""
    nodes, levels, tops = nodes.select("tree", "place", "size", "hash"), [], []
    while True:
        tops.append(nodes.filter("size = 1").select("tree", "hash"))
        if nodes.filter("size > 1").isEmpty():
            return levels, reduce(DataFrame.union, tops)
        slot = F.struct(F.col("place").bitwiseAND(FAN - 1).alias("slot"), "hash")
        nodes = settle(nodes.filter("size > 1")
                       .groupBy("tree", F.shiftright("place", FAN_BITS).alias("place"),
                                F.shiftright(F.col("size") + (FAN - 1), FAN_BITS).alias("size"))
                       .agg(F.array_sort(F.collect_list(slot))["hash"].alias("slots"))
                       .withColumn("hash", F.sha2(F.array_join("slots", ""), 256)))
        levels.append(nodes)


def _with_siblings(nodes: DataFrame, levels: list[DataFrame], bases: DataFrame) -> DataFrame:
    """``nodes`` with the columns of their tree in ``bases`` and their own siblings put
    before those of the tree.

    Going down from the top, each node gets what its parent has; a parent travels
    once for all its children."""
    result = ["root", "subroot", "siblings"]
    last = bases.select("tree", F.lit(0).cast("long").alias("parent"),
                        F.lit(None).cast("array<string>").alias("slots"), *result)
    known = None
    for level in [*reversed(levels), nodes]:
        parents = last.withColumn("top", F.lit(True))
        if known is not None:
            parents = parents.union(known.select("tree", F.col("place").alias("parent"), "slots", *result, F.lit(False)))
        level = level.withColumns({"top": F.col("size") == 1, "parent": F.shiftright("place", FAN_BITS)})
        slot = F.col("place").bitwiseAND(FAN - 1).cast("int")
        own = F.struct(F.array_join(F.slice("above", 1, slot), "").alias("before"),
                       F.array_join(F.slice("above", slot + 2, FAN), "").alias("after"))
        known = (level.join(parents.withColumnRenamed("slots", "above"), ["tree", "parent", "top"])
                 .withColumn("siblings", F.when(F.col("top"), F.col("siblings"))
                             .otherwise(F.concat(F.array(own), "siblings"))).drop("above", "parent", "top"))
    return known
