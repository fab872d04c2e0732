"""Mixing sources to target weights by balanced sampling.

Each source gets a target number of words.  Its documents are then taken whole:
all of them as often as the target covers the source fully, plus a balanced
sample for the remaining fraction.  The sample is drawn by the cube method:
fractional inclusion probabilities move through the null space of the
constraints (number of documents and of words), so both totals stay exactly as
they are while one document after the other is settled as in or out.  Only the
two documents that are left at the end are rounded.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablero.llm.frames import settle
from tablero.sources.tables import read_table

WEIGHTS = (3, 1, 2)   # by the order of the sources, repeating
SHARE = 1.5           # words of the mix for each word of the corpus
MOST_COPIES = 2       # a source gives at most this many times its words

# Documents of one source that are balanced in one task.  The few that stay
# undecided in each meet in a further pass.
UNITS = 2_000
EPS = 1e-9


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size``, ``docs`` and ``target`` of each source.

    ``sizes`` holds one row per document with ``source`` and ``size``.  Sources
    are ordered by code point, null last, and weigh ``weights`` in turn.  They
    share ``share`` times all words; what a source would get beyond ``most``
    times its own is shared out again by weight until none is above."""
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    turn = (F.row_number().over(order) - 1) % len(weights)
    sources = settle(sizes.groupBy("source")
                     .agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
                     .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)
                                 .cast("double")))
    goal = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0  # words for each unit of weight; rises until no further source is full
    while True:
        full = F.col("weight") * level > most * F.col("source_size")
        given, open_weight = sources.agg(
            F.sum(F.when(full, most * F.col("source_size"))),
            F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight or (risen := (goal - (given or 0)) / open_weight) <= level:
            break
        level = risen
    target = F.least(F.col("weight") * level, most * F.col("source_size").cast("double"))
    return sources.select("source", "source_size", "docs", target.alias("target"))


def cube_sample(chance: np.ndarray, size: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Move chances to 0 or 1 while their sum and their size-weighted sum hold.

    Three undecided units at a time move along the one direction that changes
    neither sum, until one of them is settled; ``draws`` (0 to 1) choose between
    both ways so that each unit keeps its chance on average.  At most two units
    stay undecided."""
    p = [float(x) for x in chance]
    s = [float(x) for x in size]
    held: list[int] = []
    for unit, draw in enumerate(draws):
        if not EPS < p[unit] < 1 - EPS:
            p[unit] = float(round(p[unit]))
            continue
        held.append(unit)
        if len(held) < 3:
            continue
        a, b, c = held
        way = [s[c] - s[b], s[a] - s[c], s[b] - s[a]]
        if not any(way):  # equal sizes
            way = [1.0, -1.0, 0.0]
        up = min((1 - p[i] if w > 0 else p[i]) / abs(w) for i, w in zip(held, way) if w)
        down = min((p[i] if w > 0 else 1 - p[i]) / abs(w) for i, w in zip(held, way) if w)
        step = up if draw * (up + down) < down else -down
        for i, w in zip(held, way):
            p[i] += step * w
            if not EPS < p[i] < 1 - EPS:
                p[i] = float(round(p[i]))
        held = [i for i in held if 0 < p[i] < 1]
    return np.array(p)


def land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Round the last undecided units so that the words come nearest."""
    rest = np.flatnonzero((chance > 0) & (chance < 1))
    best = min(range(2 ** len(rest)), key=lambda way: abs(
        sum(((way >> i & 1) - chance[u]) * size[u] for i, u in enumerate(rest))))
    chance = chance.copy()
    for i, unit in enumerate(rest):
        chance[unit] = best >> i & 1
    return chance


def balancer(last: bool):
    """Settles one group of units, the largest first, so that those which stay
    undecided are small; the last pass rounds them too."""
    def balance(units: pd.DataFrame) -> pd.DataFrame:
        units = units.sort_values(["size", "draw", "doc_id"], ascending=[False, True, True], kind="stable")
        chance = cube_sample(units["chance"], units["size"], units["draw"])
        return units.assign(chance=land(chance, units["size"].to_numpy()) if last else chance)
    return balance


def mix(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
        most: float = MOST_COPIES, keep: Sequence[str] = ()) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``size`` (words),
    ``source_size``, ``target`` (both of its source) and ``copies``.

    Null texts and those without words have size 0 and may be taken or not.
    Null is a source of its own.  Repeated rows are documents of their own.
    Draws come from a hash of ``doc_id``, so a rerun takes the same documents.
    The columns to ``keep`` come first, others are not read; no documents give no rows."""
    sizes = settle(docs.select(*keep, "doc_id", "source", word_count(F.col("text")).alias("size")))
    targets = settle(source_targets(sizes, weights, share, most))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    known = targets.select(F.col("source").alias("from"), "source_size", "docs", "target")
    units = sizes.join(known, F.col("source").eqNullSafe(F.col("from"))).select(
        *keep, "doc_id", "source", "size", "source_size", "target", "docs",
        F.floor(ratio).alias("whole"), (ratio - F.floor(ratio)).alias("chance"),
        (F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 30)) / (1 << 30)).alias("draw"))

    most_docs = targets.agg(F.max("docs")).first()[0] or 0
    settled, last = [], False
    while not last:
        last = most_docs <= UNITS
        part = F.pmod(F.xxhash64("draw", "doc_id", *keep), F.ceil(F.col("docs") / UNITS))
        dealt = units.withColumn("part", part)
        out = dealt.groupBy("source", "part").applyInPandas(
            balancer(last), dealt.schema).drop("part")
        if last:
            settled.append(out)
            break
        out = settle(out)
        undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled.append(out.filter(~undecided))
        # At most two units stay in each part.
        left = 2 * F.ceil(F.col("docs") / UNITS)
        units = out.filter(undecided).withColumn("docs", left)
        most_docs = 2 * -(-most_docs // UNITS)
    taken = settled[0]
    for rows in settled[1:]:
        taken = taken.union(rows)
    return taken.select(*keep, "doc_id", "size", "source_size", "target",
                        (F.col("whole") + F.col("chance")).cast("int").alias("copies"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the training mix takes from every document."""
    docs = read_table(spark, root, "documents", ["doc_id", "source", "text"])
    return mix(docs).select("doc_id", "size", "source_size", "target",
                            (F.col("size") * F.col("copies")).alias("taken"))
