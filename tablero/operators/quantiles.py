"""Exact quantiles per group in bounded memory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablero.session import checkpoint_root

# Up to so many values of a group are sorted in one place.
SORTED = 10_000

# Bins of a histogram; each has about as many values as the others.
BINS = 32


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float],
                    most_sorted: int = SORTED) -> DataFrame:
    """``keys`` with a column for each of ``quantiles`` (name to share): the interpolated
    quantile of the non-null values, as ``percentile`` gives it.

    A group of at most ``most_sorted`` values is aggregated at once.  In a larger one the
    values are counted in a histogram, then those inside the bin that holds the wanted
    rank in another one, until few are left or the bin's edge is the answer.  A group's
    state is thus one histogram, however many different values it has.  A group
    without values has no row."""
    names, keys = keys, [f"key_{i}" for i in range(len(keys))]
    rows = df.select(*[F.col(n).alias(k) for n, k in zip(names, keys)], F.col(value).cast("double").alias("value")).filter("value is not null")
    counts = rows.groupBy(*keys).agg(F.count("*").alias("n"))
    checkpoint_root(df.sparkSession)
    large = counts.filter(F.col("n") > most_sorted).checkpoint()
    at_once = F.percentile("value", F.array(*map(F.lit, quantiles.values())))
    if large.isEmpty():
        found = rows.groupBy(*keys).agg(at_once.alias("found"))
    else:
        small = _join(rows, large.select(*keys), keys, "left_anti").groupBy(*keys).agg(at_once.alias("found"))
        found = small.unionByName(_select_ranks(rows, large, keys, list(quantiles.values()), most_sorted))
    return found.select(*[F.col(k).alias(n) for n, k in zip(names, keys)], *[F.col("found")[i].alias(name) for i, name in enumerate(quantiles)])


def _join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
          more: Column | None = None) -> DataFrame:
    """Join on keys that may be null; the right side's keys are dropped."""
    right = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys] + ([] if more is None else [more])
    return left.join(right, same, how).drop(*[f"_{k}" for k in keys])


def _select_ranks(rows: DataFrame, groups: DataFrame, keys: Sequence[str], shares: list[float],
                  most_sorted: int) -> DataFrame:
    """``found``: the quantiles of ``groups`` (keys and ``n``), by selecting the two ranks
    beside each."""
    place = F.element_at(F.array(*map(F.lit, shares)), F.col("q") + 1) * (F.col("n") - 1)
    ranks = F.array(F.struct(F.floor(place).alias("rank"), F.lit(False).alias("upper")),
                    F.struct(F.ceil(place).alias("rank"), F.lit(True).alias("upper")))
    targets = groups.withColumn("q", F.explode(F.array(*map(F.lit, range(len(shares)))))).select(
        *keys, "q", place.alias("place"), F.inline(ranks), F.col("n").alias("inside"),
        F.lit(float("-inf")).alias("low"), F.lit(None).cast("double").alias("high"))
    id_ = [*keys, "q", "upper"]
    within = (F.col("value") > F.col("low")) & (F.col("high").isNull() | (F.col("value") < F.col("high")))
    within |= (F.col("low") == float("-inf")) & (F.col("value") == float("-inf"))
    selected = None
    while True:
        targets = targets.checkpoint()
        few = targets.filter(F.col("inside") <= most_sorted)
        ended = (_join(rows, few, keys, more=within).groupBy(*id_, "place", "rank")
                 .agg(F.array_sort(F.collect_list("value")).alias("values"))
                 .select(*id_, "place", F.get("values", F.col("rank").cast("int")).alias("value")))
        selected = ended if selected is None else selected.unionByName(ended)
        targets = targets.filter(F.col("inside") > most_sorted)
        if targets.isEmpty():
            break
        inside = _join(rows, targets, keys, more=within)
        edges = inside.groupBy(*id_).agg(F.array_distinct(F.percentile_approx(
            "value", [i / BINS for i in range(BINS + 1)], 50 * BINS)).alias("edges"))
        edges = _join(targets, edges, id_).checkpoint()
        # Classes in order: below an edge, then equal to it.
        below = F.size(F.filter("edges", lambda e: e < F.col("value")))
        kind = 2 * below + F.array_contains("edges", F.col("value")).cast("int")
        classes = _join(rows, edges, keys, more=within).groupBy(*id_, kind.alias("kind")).agg(F.count("*").alias("n"))
        until = F.sum("n").over(Window.partitionBy(*id_).orderBy("kind"))
        held = _join(edges, classes.withColumn("until", until), id_,
                     more=(F.col("rank") < F.col("until")) & (F.col("rank") >= F.col("until") - F.col("n"))).checkpoint()
        edge = F.get("edges", F.floor(F.col("kind") / 2).cast("int"))
        selected = selected.unionByName(held.filter("kind % 2 = 1").select(*id_, "place", edge.alias("value")))
        targets = held.filter("kind % 2 = 0").select(
            *keys, "q", "place", (F.col("rank") - F.col("until") + F.col("n")).alias("rank"), "upper",
            F.col("n").alias("inside"),
            F.coalesce(F.get("edges", (F.col("kind") / 2).cast("int") - 1), "low").alias("low"),
            F.coalesce(edge, "high").alias("high"))
    # Between the two ranks, as far as the quantile's place lies from the lower one.
    low, high = (F.max(F.when(F.col("upper") == side, F.col("value"))) for side in (False, True))
    place = F.first("place")
    value = F.when(low == high, low).otherwise((F.ceil(place) - place) * low + (place - F.floor(place)) * high)
    by_q = selected.groupBy(*keys, "q").agg(value.alias("value"))
    return by_q.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("q", "value")))["value"].alias("found"))
