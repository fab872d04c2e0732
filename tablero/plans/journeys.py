"""What customers do one step after another: campaign funnels in true order, and the
credit that each campaign flow earns for later visits to the target sections."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablero.functions.dates import in_days
from tablero.functions.numbers import ratio_half_up
from tablero.operators.quantiles import exact_quantiles
from tablero.period import Period
from tablero.plans import DEFAULT_MONTH
from tablero.plans.campaigns import LABEL, STAGES, campaign_dimension, labelled_events, section_views
from tablero.session import checkpoint_root
from tablero.sources.tables import read_table


def campaign_ordered_funnel(campaigns: DataFrame, events: DataFrame, period: Period | str) -> DataFrame:
    """Per flow, country and channel the users who were sent a message, then got it, then
    opened it, with the median seconds of both steps.

    Each stage is the earliest event at or after the stage before, for each campaign id
    and user.  The events of a stage meet the stage before in a join and are reduced to
    their minimum, so a user with very many events is never gathered in one place."""
    p = Period.parse(period)
    rows = labelled_events(events.filter(in_days(events, "ds_dt", p.start, p.end) & F.col("event_ts").isNotNull()
                                         & F.col("user_id").isNotNull()), campaigns)
    keys = ["campaign_id", "user_id"]

    def stage(name: str) -> DataFrame:
        return rows.filter(F.col("event_type").isin(list(STAGES[name])))
    reached = stage("enviados").groupBy(*keys, *LABEL).agg(F.min("event_ts").alias("t1"))
    for n, name in ((2, "entregados"), (3, "abiertos")):
        before = reached.select(*keys, F.col(f"t{n - 1}").alias("since"))
        later = (stage(name).select(*keys, "event_ts").join(before, keys).filter("event_ts >= since")
                 .groupBy(*keys).agg(F.min("event_ts").alias(f"t{n}")))
        reached = reached.join(later, keys, "left")
    checkpoint_root(events.sparkSession)
    reached = reached.checkpoint()
    # One row per user and flow: a user counts once, whatever the number of campaign ids.
    per_user = reached.groupBy(*LABEL, "user_id").agg(F.count("t2").alias("t2"), F.count("t3").alias("t3"))
    counts = per_user.groupBy(*LABEL).agg(F.count("*").alias("enviados"), F.count_if(F.col("t2") > 0).alias("entregados"),
                                          F.count_if(F.col("t3") > 0).alias("abiertos"))
    for column, first, last in (("seg_entrega", "t1", "t2"), ("seg_apertura", "t2", "t3")):
        seconds = F.timestamp_diff("MICROSECOND", F.col(first), F.col(last)) / 1_000_000
        median = exact_quantiles(reached.withColumn("seconds", seconds), LABEL, "seconds", {column: 0.5})
        counts = counts.join(median, LABEL, "left")
    return counts.select(*LABEL, "enviados", "entregados", "abiertos",
                         ratio_half_up(F.col("abiertos"), F.col("entregados"), 1, scale=100).alias("pct_open_rate"),
                         "seg_entrega", "seg_apertura")


def campaign_ordered_funnel_job(spark: SparkSession, root: str, month: str = DEFAULT_MONTH,
                                campaigns: Sequence[tuple] | None = None) -> DataFrame:
    """The ordered funnel of the tracked campaigns, or of a list of (id, flow, country,
    channel) rows."""
    listed = read_table(spark, root, "campaigns") if campaigns is None else campaign_dimension(spark, campaigns)
    events = read_table(spark, root, "campaign_events", ["campaign_id", "user_id", "event_type", "event_ts", "ds_dt"])
    return campaign_ordered_funnel(listed, events, month)


START, CONVERSION, LOSS = "start", "conversion", "loss"


def journey_steps(touches: DataFrame, visits: DataFrame) -> DataFrame:
    """Steps (``kind``, ``place``, ``next_kind``, ``next_place``) of all journeys, with
    ``user_id``.

    ``touches`` holds ``user_id``, ``at`` and ``place``, ``visits`` ``user_id`` and ``at``.  A
    journey is a user's touches in order of time up to the first visit at or after the
    first of them; without such a visit it has all touches and is lost."""
    touches = touches.distinct()
    begun = touches.groupBy("user_id").agg(F.min("at").alias("begun"))
    ended = (visits.withColumnRenamed("at", "visit").join(begun, "user_id").filter("visit >= begun")
             .groupBy("user_id").agg(F.min("visit").alias("visit")))
    kept = touches.join(ended, "user_id", "left").filter("visit is null or at <= visit")
    order = Window.partitionBy("user_id").orderBy("at", "place")
    moves = kept.select("user_id", "place", F.lead("place").over(order).alias("next"),
                        (F.row_number().over(order) == 1).alias("first"), F.col("visit").isNotNull().alias("converted"))
    end = F.when(F.col("next").isNotNull(), "touch").when(F.col("converted"), CONVERSION).otherwise(LOSS)

    def step(kind: Column, place: Column, next_kind: Column, next_place: Column) -> Column:
        return F.struct(kind.alias("kind"), place.alias("place"), next_kind.alias("next_kind"), next_place.alias("next_place"))
    touch, none = F.lit("touch"), F.lit(None).cast("string")
    own = step(touch, F.col("place"), end, F.col("next"))
    both = F.array(own, step(F.lit(START), none, touch, F.col("place")))
    return moves.select("user_id", F.inline(F.when(F.col("first"), both).otherwise(F.array(own))))


def removal_effects(steps: list[tuple]) -> tuple[dict[str, float], float]:
    """By how much the chance of a conversion falls without each place, and that chance.

    ``steps`` are (kind, place, next kind, next place, count); the next step depends on the
    current place alone."""
    places = sorted({s[1] for s in steps if s[0] == "touch"})
    index = {("touch", p): i + 1 for i, p in enumerate(places)} | {(START, None): 0}
    moves, wins = np.zeros((len(index), len(index))), np.zeros(len(index))
    total = np.zeros(len(index))
    for kind, place, next_kind, next_place, n in steps:
        here = index[kind, place]
        total[here] += n
        if next_kind == CONVERSION:
            wins[here] += n
        elif next_kind == "touch":
            moves[here, index[next_kind, next_place]] += n
    moves, wins = moves / total[:, None], wins / total

    def chance(without: int | None = None) -> float:
        kept = moves.copy()
        if without is not None:
            kept[:, without] = 0  # those steps lead to a loss
        return float(np.linalg.solve(np.eye(len(kept)) - kept, wins)[0])
    whole = chance()
    return {p: 1 - chance(i + 1) / whole if whole else 0.0 for i, p in enumerate(places)}, whole


def campaign_conversion_credit(campaigns: DataFrame, events: DataFrame, tracks: DataFrame,
                               period: Period | str) -> DataFrame:
    """Per flow: journeys that hold it, the effect of removing it, and its share of the
    month's conversions.  The counts of steps between flows come to the driver: there are
    at most as many as pairs of flows."""
    p = Period.parse(period)
    opens = events.filter(in_days(events, "ds_dt", p.start, p.end) & F.col("event_ts").isNotNull()
                          & F.col("user_id").isNotNull())
    touches = labelled_events(opens, campaigns, ["open"]).select("user_id", F.col("event_ts").alias("at"),
                                                                 F.col("campana").alias("place"))
    visits = section_views(tracks.filter(in_days(tracks, "ds", p.start, p.end)), ["tracked_at"]).select(
        "user_id", F.col("tracked_at").alias("at"))
    checkpoint_root(events.sparkSession)
    steps = journey_steps(touches, visits).checkpoint()
    counts = [tuple(r) for r in steps.groupBy("kind", "place", "next_kind", "next_place").count().collect()]
    effects, _ = removal_effects(counts) if counts else ({}, 0.0)
    conversions = sum(c[4] for c in counts if c[2] == CONVERSION)
    whole = sum(effects.values())
    rows = [(p, float(e) if conversions else None, conversions * e / whole if conversions else None)
            for p, e in effects.items()]
    held = steps.filter("kind = 'touch'").groupBy("place").agg(F.count_distinct("user_id").alias("recorridos"))
    credit = events.sparkSession.createDataFrame(rows, "campana string, efecto double, credito double")
    return held.withColumnRenamed("place", "campana").join(credit, "campana").select(
        "campana", "recorridos", "efecto", "credito")


def campaign_conversion_credit_job(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return campaign_conversion_credit(
        read_table(spark, root, "campaigns"),
        read_table(spark, root, "campaign_events", ["campaign_id", "user_id", "event_type", "event_ts", "ds_dt"]),
        read_table(spark, root, "page_tracks", ["usr", "ds", "path", "event_data", "tracked_at"]), month)
